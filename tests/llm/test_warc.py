"""WARC archives: round trips, revisits, file rolling and equal files for equal input."""

import gzip
import os
import random
import tempfile

import pytest

from meterlens.llm.warc import read_warc, record_id, record_uri, write_warc


def pages_of(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, url string, html string, shard string")


def made_up_pages(n=200):
    rng = random.Random(1)
    bodies = [None, "", "<p>é\r\n\r\n</p>", "WARC/1.1\r\n\r\n", "x" * 300_000] + [f"<html>{rng.random()}</html>" * 20 for _ in range(n // 2)]
    return [(i * 7 - 50, rng.choice([None, "http://a.example/ x\n", f"http://b.example/{i}"]), rng.choice(bodies), "s") for i in range(n)]


def archive(spark, rows, **options):
    folder = "file://" + tempfile.mkdtemp(prefix="warc-test-")
    return folder, write_warc(pages_of(spark, rows), folder, **options).collect()


@pytest.mark.parametrize("least", [0, 10])
def test_round_trip(spark, least):
    rows = made_up_pages()
    folder, manifest = archive(spark, rows, min_revisit_bytes=least, file_bytes=20_000, shard_bytes=100_000)
    assert len(manifest) > 3 and sum(m.records for m in manifest) == len(rows)
    got = {r.record_id: r for r in read_warc(spark, folder).collect()}
    response = {}
    for page_id, _, html, _ in rows:
        response[html or ""] = max(page_id, response.get(html or "", page_id))
    for page_id, _, html, _ in rows:
        r, payload = got[page_id], (html or "").encode()
        target = response[html or ""] if len(payload) >= least else page_id
        assert r.payload_bytes == len(payload)
        assert (r.record_type, r.refers_to) == (("response", None) if target == page_id else ("revisit", target))
        assert target != page_id or bytes(r.payload) == payload
        assert r.payload_digest == got[target].payload_digest


def test_equal_input_gives_equal_files(spark):
    rows = made_up_pages()
    one = archive(spark, rows, file_bytes=20_000, shard_bytes=100_000)
    two = archive(spark, rows[::-1], file_bytes=20_000, shard_bytes=100_000)
    assert {(m.name, m.sha256) for m in one[1]} == {(m.name, m.sha256) for m in two[1]}
    name = one[1][0].name
    assert gzip.open(os.path.join(one[0].removeprefix("file://"), name)).read(8) == b"WARC/1.1"


def test_shards_are_even_however_ids_are_spread(spark):
    rng = random.Random(2)
    body = lambda: "".join(rng.choices("abcdefgh", k=1000))
    rows = [(i, None, body(), None) for i in range(300)] + [(2**62, None, body(), None), (-(2**62), None, body(), None)]
    folder, manifest = archive(spark, rows, shard_bytes=30_000)
    assert len(manifest) == 11 and all(m.records <= 31 for m in manifest)
    read = read_warc(spark, folder)
    assert read.rdd.getNumPartitions() == len(manifest) and read.count() == len(rows)


def test_empty_table(spark):
    folder, manifest = archive(spark, [])
    assert manifest == [] and read_warc(spark, folder).count() == 0


def test_ids_survive_record_uris():
    for value in (0, 1, -1, 2**63 - 1, -(2**63), 123456789012345):
        assert record_id(f"<{record_uri(value)}>") == value
