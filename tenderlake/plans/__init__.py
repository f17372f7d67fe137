"""End-to-end jobs that compose the operators and write their results."""
