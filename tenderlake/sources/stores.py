"""Files on any store that Arrow opens by its address, read piece by piece inside tasks."""

from __future__ import annotations

import hashlib
import sys

from pyarrow import fs
from pyspark import cloudpickle

# These functions travel to the Python workers by value, so the workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECE_BYTES = 1 << 22


def opened_store(address: str) -> tuple[fs.FileSystem, str]:
    """The file system of an address and the path there; ``file:/x`` and plain paths are local."""
    if address.startswith("file:"):
        address = "/" + address.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(address)


def sha256_of(address: str) -> str:
    """The SHA-256 of a file of any size, of which one piece at a time is held."""
    store, path = opened_store(address)
    digest = hashlib.sha256()
    with store.open_input_file(path) as opened:
        while piece := opened.read(PIECE_BYTES):
            digest.update(piece)
    return digest.hexdigest()
