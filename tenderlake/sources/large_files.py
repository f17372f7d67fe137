"""Records of large CSV files, with many tasks for each file.

A quoted value may hold line breaks, so a task that starts in the middle of a file can't tell
whether a line begins a record. Each range of a file is therefore read twice. The first time, a
task finds out whether the range ends inside quotes, both for a start inside and for one outside
of them; from these answers, one for each range, follows how every range really starts. The second
time, each task returns the records that begin in its range, the last one to its end.
"""

from __future__ import annotations

import io
import re
import sys
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.sources.stores import PIECE_BYTES, opened_store

# These functions travel to the Python workers by value, so the workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_RECORDS = 1024
#: The rest of a quoted value with its closing quote, and what stands between that and the next separator.
REST = rb'[^"\\]*+(?:\\.[^"\\]*+)*+"[^;]*+'
FIELDS = rb'(?:"' + REST + rb'|(?!")[^;]*+)(?:;(?:"' + REST + rb'|(?!")[^;]*+))*+'
#: Lines that end outside of quotes, by whether they start inside.
COMPLETE = {False: re.compile(FIELDS, re.DOTALL), True: re.compile(REST + rb"(?:;" + FIELDS + rb")?+", re.DOTALL)}


def ends_quoted(line: bytes, quoted: bool) -> bool:
    """Whether a line ends inside quotes, if it starts inside (``quoted``) or outside of them."""
    return quoted if b'"' not in line else not COMPLETE[quoted].fullmatch(line)


def lines_from(address: str, start: int) -> Iterator[tuple[int, bytes]]:
    """Place and bytes of each line that begins at ``start`` or later."""
    store, path = opened_store(address)
    with store.open_input_file(path) as opened, io.BufferedReader(opened, PIECE_BYTES) as lines:
        at = max(0, start - 1)
        lines.seek(at)
        if start:
            at += len(lines.readline())
        for line in lines:
            yield at, line
            at += len(line)


def range_ends(address: str, start: int, end: int) -> tuple[bool, bool]:
    """Whether a range ends inside quotes, for a start outside and for one inside of them."""
    outside, inside = False, True
    for at, line in lines_from(address, start):
        if at >= end:
            break
        same = outside == inside
        outside = ends_quoted(line, outside)
        inside = outside if same else ends_quoted(line, inside)
    return outside, inside


def range_records(address: str, start: int, end: int, quoted: bool) -> Iterator[bytes]:
    """The records that begin in a range, which itself starts inside quotes or not."""
    held = None if quoted else []  # None: the lines of a record that began before the range
    for at, line in lines_from(address, start):
        if at >= end and not held:
            return
        quoted = ends_quoted(line, quoted)
        if held is not None:
            held.append(line)
        if not quoted:
            if held:
                yield b"".join(held)
            held = []
    if held:
        yield b"".join(held)


def checked_header(record: bytes, columns: list[str], address: str) -> None:
    """Refuse a file whose header has other names, or the same in another order."""
    text = record.decode("utf-8-sig", "replace").rstrip("\r\n")
    names = [name.strip('"').lower() for name in text.split(";")]
    if names != [name.lower() for name in columns]:
        raise ValueError(f"the header of {address} is not {';'.join(columns)}")


def large_file_records(files: DataFrame, columns: list[str], range_bytes: int) -> DataFrame:
    """``path`` and text of every ``record`` of the files (``path``, ``length``), without headers and empty lines."""
    spark = files.sparkSession
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long")))
    ranges = [tuple(row) for row in files.select("path", starts.alias("start")).orderBy("path", "start").collect()]

    def find_ends(batches):
        for batch in batches:
            ends = [range_ends(path, start, start + range_bytes) for path, start in zip(*batch.to_pydict().values())]
            outside, inside = zip(*ends) if ends else ((), ())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(outside, pa.bool_()), pa.array(inside, pa.bool_())],
                                             names=["path", "start", "outside", "inside"])

    def find_records(batches):
        for batch in batches:
            for path, start, quoted in zip(*batch.to_pydict().values()):
                records = range_records(path, start, start + range_bytes, quoted)
                if start == 0:
                    checked_header(next(records, b""), columns, path)
                texts = (record.decode("utf-8", "replace").removesuffix("\n").removesuffix("\r") for record in records)
                for held in batched((text for text in texts if text), BATCH_RECORDS):
                    yield pa.RecordBatch.from_arrays([pa.array([path] * len(held)), pa.array(held, pa.string())],
                                                     names=["path", "record"])

    def spread(rows: list[tuple], schema: str) -> DataFrame:
        """Each range in a partition of its own."""
        return spark.createDataFrame(spark.sparkContext.parallelize(rows, len(rows)), schema)

    found = spread(ranges, "path string, start long").mapInArrow(
        find_ends, "path string, start long, outside boolean, inside boolean")
    started, quoted = [], False
    for path, start, outside, inside in sorted(map(tuple, found.collect())):  # one small row for each range
        quoted = quoted and start > 0
        started.append((path, start, quoted))
        quoted = inside if quoted else outside
    return spread(started, "path string, start long, quoted boolean").mapInArrow(find_records, "path string, record string")
