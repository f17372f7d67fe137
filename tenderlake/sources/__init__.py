"""Raw sources: zipped CSV archives, the download manifest and the portal catalogue."""
