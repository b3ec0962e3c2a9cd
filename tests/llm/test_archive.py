"""Archives: round trip, revisits, equal files for any layout, damage."""

import gzip
import hashlib
import os

import pytest

from tiplake.llm.warc import read_archive, write_archive

SCHEMA = "page_id long, url string, html string, digest string"


def pages(spark):
    long, other = "<p>" + "é" * 200, "<p>" + "b" * 150
    rows = [(9, "http://a/9", long), (2, "http://a/2 x", long), (4, None, long), (1, "http://a/1", "short"), (3, "u", "short"),
            (5, "u", None), (6, "u", ""), (7, "u", other), (7, "u", other), (8, "u", other), (None, "u", other), (10, "u", "WARC/1.1\r\n\r\n" * 9)]
    rows += [(i, f"http://b/{i}", f"{i} " * i) for i in range(20, 120)]
    return rows, spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA)


def expected(rows):
    first = {}
    for page, _, html in rows:
        data = (html or "").encode()
        if page is not None and len(data) >= 100:
            first[data] = min(page, first.get(data, page))
    out = []
    for page, _, html in rows:
        data = (html or "").encode()
        to = first.get(data)
        again = to is not None and to != page
        out.append((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", to if again else None))
    return sorted(out, key=str)


def test_round_trip_and_same_files_for_any_layout(spark, scratch):
    rows, table = pages(spark)
    sums = []
    for parts in (1, 7):
        folder = f"{scratch}/archive-{parts}"
        files = write_archive(table.repartition(parts), folder, shard_bytes=2000, file_bytes=1500)
        sums.append(sorted(map(tuple, files.collect())))
        got = read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
        assert sorted(map(tuple, got.collect()), key=str) == expected(rows)
    assert sums[0] == sums[1] and len(sums[0]) > 5
    for name, _, size, digest in sums[0]:
        data = open(f"{scratch}/archive-1/{name}", "rb").read()
        assert (len(data), hashlib.sha256(data).hexdigest()) == (size, digest)
    assert not [f for f in os.listdir(f"{scratch}/archive-1") if ".warc.gz." in f]


def test_damage_is_noticed(spark, scratch):
    _, table = pages(spark)
    name = write_archive(table, f"{scratch}/a").first()["file"]
    path = f"{scratch}/a/{name}"
    text = gzip.open(path).read()
    with open(path, "wb") as out:  # deliberately corrupted for the test
        out.write(gzip.compress(text.replace(b"short", b"shirt")))
    with pytest.raises(Exception, match="damaged"):
        read_archive(spark, f"{scratch}/a").collect()


def test_no_pages(spark, scratch):
    write_archive(spark.createDataFrame([], SCHEMA), f"{scratch}/none")
    assert read_archive(spark, f"{scratch}/none").count() == 0
