"""The data source over a mirror's folder: the same rows as from a table of archives, in little memory."""

from __future__ import annotations

import tracemalloc
import zipfile

import pytest
from tenderlake.sources import mirror_files as F


def test_a_folder_without_archives(spark, tmp_path):
    assert F.mirror_records(spark, str(tmp_path)).count() == 0


def test_memory_does_not_grow_with_the_member(tmp_path):
    def peak(rows: int) -> int:
        folder = tmp_path / str(rows) / "anac" / "cig"
        folder.mkdir(parents=True)
        with zipfile.ZipFile(folder / "20260901-cig_csv.zip", "w", zipfile.ZIP_DEFLATED) as packed:
            with packed.open("20260901-cig_csv.csv", "w") as member:
                member.write(b"cig;oggetto_gara\n")
                for first in range(0, rows, 1000):
                    member.write(b"".join(b"A%09d;%s\n" % (n, b"x" * 500) for n in range(first, first + 1000)))
        reader = F.ArchiveReader(str(tmp_path / str(rows)), F.CONTRACTS)
        tracemalloc.start()
        read = sum(batch.num_rows for part in reader.partitions() for batch in reader.read(part))
        used = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert read == rows
        return used

    small, large = peak(30_000), peak(90_000)  # members of 15 and 45 MB, several batches each
    assert large < 1.1 * small
