"""Reading archives in ranges against reading them whole, on pages made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
from collections import Counter

import pyarrow as pa
import pyarrow.fs as pafs
import pytest

from regsync.llm import warc


class Counted:
    """A file that counts the bytes read from it."""

    def __init__(self, data: bytes) -> None:
        self.file, self.read_bytes = pa.BufferReader(data), 0

    def seek(self, place: int) -> None:
        self.file.seek(place)

    def read(self, size: int) -> bytes:
        data = self.file.read(size)
        self.read_bytes += len(data)
        return data


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> tuple[bytes, list]:
    """Small and very long pages, bytes that look like a member's beginning, repeated rows and clashing columns."""
    rng = random.Random(1)
    rows = [(i, f"https://a.example/{i}", "".join(rng.choices("abc <>é\x1f", k=rng.choice([0, 5, 90, 3000]))), "mine") for i in range(400)]
    rows += [(500, "u", "".join(rng.choices("abcdefghijklmnop", k=3_000_000)), "mine"), (501, None, None, None), rows[3], rows[3]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string").coalesce(1)
    folder = str(tmp_path_factory.mktemp("archive"))
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        files = warc.write_archives(pages.withColumnRenamed("payload", "size"), folder, "2027-01-01T00:00:00Z").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(files) == 1
    return pafs.LocalFileSystem().open_input_stream(files[0].path, compression=None).read(), rows


def test_ranges_give_each_record_once_and_read_little_more(archive):
    data, rows = archive
    whole = Counter(hashlib.sha256(r).hexdigest() for r in gzip.decompress(data).split(b"WARC/1.1\r\n")[1:])
    assert whole.total() == len(rows)
    for size in (1 << 16, 300_001, 1 << 20, 1 << 30):
        found, read = Counter(), 0
        for start in range(0, len(data), size):
            file = Counted(data)
            for fields, block in warc.records_in_range(file, start, start + size):
                found[fields["WARC-Record-ID"], hashlib.sha256(block).hexdigest()] += 1
            read += file.read_bytes
        assert found.total() == len(rows)
        assert found["<urn:page:500>", next(h for i, h in found if i == "<urn:page:500>")] == 1
        if size >= 1 << 20:
            assert read <= 2 * len(data)


def test_equal_pages_are_stored_once(spark, tmp_path):
    page = "equal " * 30
    rows = [(i, "u", page) for i in (7, 3, 3, 9)] + [(1, "u", "short"), (2, "u", "short"), (4, "u", page + "!")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = warc.read_archives(spark, warc.write_archives(table, str(tmp_path), "2027-01-01T00:00:00Z")).collect()
    kinds = Counter((r.record_id.rsplit(":", 1)[1], r.record_type, r.refers_to) for r in got)
    assert kinds == {
        ("3", "response", None): 2, ("7", "revisit", "urn:page:3"): 1, ("9", "revisit", "urn:page:3"): 1,
        ("1", "response", None): 1, ("2", "response", None): 1, ("4", "response", None): 1,
    }


def test_an_empty_table_gives_no_records(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    archives = warc.write_archives(none, os.fspath(tmp_path), "2027-01-01T00:00:00Z")
    assert warc.read_archives(spark, archives).count() == 0
