"""Shards and web archives."""

import base64
import gzip
import hashlib
import random
import zlib

import numpy as np

from pairsim.llm import files
from pairsim.llm.sharding import balanced_shards, place
from pairsim.llm.warc import read_archives, record, salvage, write_archives
from pairsim.storage import new_run_path


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rng = random.Random(3)
    rows = [(i, "x " * rng.randint(1, 400), 5) for i in range(1500)]
    rows += [(2000 + i, "hot " * 90, 5) for i in range(900)]
    rows += [(5000, None, 5), (5001, "", 5), (5001, "", 5), (None, "é", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    got = balanced_shards(docs, 8).collect()
    size = lambda t: len((t or "").encode()) + 1
    assert sorted((r.doc_id or 0, r.size, r.text_crc32) for r in got) == sorted((i or 0, size(t), zlib.crc32((t or "").encode())) for i, t, _ in rows)
    for shard in range(8):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    loads = np.array([sum(r.size for r in got if r.shard == s) for s in range(8)])
    assert np.abs(loads / loads.mean() - 1).max() < 0.01
    homes = {}
    for r in got:
        homes.setdefault((r.size, r.text_crc32), set()).add(r.shard)
    assert len(homes.pop((361, zlib.crc32(b"hot " * 90)))) > 1, "too many copies for one shard"
    assert all(len(h) == 1 for h in homes.values())


def test_shards_of_tiny_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one"), (2, None)], "doc_id long, text string")
    assert sorted(r.doc_id for r in balanced_shards(docs, 8).collect()) == [1, 2]
    assert balanced_shards(docs.limit(0), 8).count() == 0


def test_units_go_where_the_room_fits_them():
    units = np.array([[10.0, 0, 1], [0, 10.0, 1], [10.0, 0, 1], [0, 10.0, 1]])
    chosen, loads = place(units, 2)
    assert np.allclose(loads, 1)
    assert {chosen[0], chosen[2]} == {0, 1} == {chosen[1], chosen[3]}


LONG = "<p>" + "same page " * 20 + "</p>"
PAGES = [(3, "http://a.example/x y\r\nz", LONG), (1, None, LONG), (7, "http://b.example/", LONG), (4, "u", "short"), (5, "u", "short")]
PAGES += [(6, "u", None), (8, "ü", "é" * 5000), (9, "u", "WARC/1.1\r\n\r\n" * 20)]


def test_archives_round_trip(spark):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string")
    folder = new_run_path(spark, "archives")
    got = read_archives(write_archives(pages, folder), folder).collect()
    assert [r.gap for r in got if r.gap] == []
    by_id = {int(r.record_id.split(":")[-1]): r for r in got}
    assert len(got) == len(PAGES)
    for page_id, _, html in PAGES:
        row, payload = by_id[page_id], (html or "").encode()
        copy = page_id in (3, 7)
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", "urn:page:1") if copy else ("response", None))
        assert row.payload == (None if copy else payload)
    empty = new_run_path(spark, "archives")
    assert read_archives(write_archives(pages.limit(0), empty), empty).count() == 0


def members(n):
    payloads = [f"page {i} ".encode() * 200 for i in range(n)]
    return [record(i, "u", p, len(p), hashlib.sha256(p).hexdigest(), None) for i, p in enumerate(payloads)]


def test_records_after_damage_are_recovered():
    """The archives are corrupted on purpose."""
    whole = members(6)
    for packed in (True, False):
        parts = whole if packed else [gzip.decompress(m) for m in whole]
        flipped = bytearray(parts[1])
        flipped[len(flipped) // 2] ^= 0xFF
        broken = [parts[0], bytes(flipped), parts[2], b"\x1f\x8b\x08 noise WARC/1.1\r\n", parts[3], parts[4][:-9], parts[5], parts[0][:40]]
        data = b"".join(broken)
        rows = list(salvage(memoryview(data)))
        assert [r["record_id"] for r in rows if "gap" not in r] == [f"urn:page:{i}" for i in (0, 2, 3, 5)]
        assert sum(r["length"] for r in rows) == len(data)
        assert [r["length"] for r in rows if "gap" in r] == [len(broken[i]) for i in (1, 3, 5, 7)]


def test_one_bad_record_costs_no_other_of_its_member():
    """The archives are corrupted on purpose."""
    parts = [gzip.decompress(m) for m in members(6)]
    ids = lambda data: [int(r["record_id"].split(":")[-1]) for r in salvage(memoryview(data)) if "gap" not in r]
    bad = parts[2].replace(b"page 2", b"page x", 1)
    packed = gzip.compress(b"".join([*parts[:2], bad, *parts[3:]]))
    assert ids(packed + members(1)[0]) == [0, 1, 3, 4, 5, 0]
    gaps = [(r["member_offset"], r["member_length"]) for r in salvage(memoryview(packed)) if "gap" in r]
    assert gaps == [(len(parts[0] + parts[1]), len(bad))]
    noise = random.Random(1).randbytes(3000).hex().encode()
    long = [record(i, "u", noise, len(noise), hashlib.sha256(noise).hexdigest(), None) for i in range(3)]
    for level in (0, 6):
        whole = gzip.compress(b"".join(map(gzip.decompress, long)), level)
        cut = whole[:-20]
        assert ids(cut) == [0, 1]
        assert ids(cut + members(1)[0]) == [0, 1, 0]
        rows = list(salvage(memoryview(cut)))
        assert rows[-1]["gap"] and rows[-1]["offset"] + rows[-1]["length"] == len(cut)


def test_digests_of_other_archives_are_checked():
    """The payload of the middle record is changed on purpose."""
    payload = b"text of a page " * 20
    made = hashlib.sha1(payload).digest()
    plain = gzip.decompress(record(1, "u", payload, len(payload), "0", None))
    for name in (b"sha1:" + base64.b32encode(made), b"SHA-1:" + made.hex().encode(), b"sha256:" + hashlib.sha256(payload).hexdigest().encode()):
        whole = plain.replace(b"sha256:0", name)
        bad = whole.replace(b"a page", b"a pagf", 1)
        rows = list(salvage(memoryview(whole + bad + whole)))
        assert [r.get("gap") for r in rows] == [None, "the payload differs from its digest", None]
    block = plain[plain.index(b"HTTP/") : -4]
    named = b"WARC-Block-Digest: sha1:" + base64.b32encode(hashlib.sha1(block).digest()) + b"\r\nWARC-Payload-Digest: xyz:0"
    whole = plain.replace(b"WARC-Payload-Digest: sha256:0", named)
    rows = list(salvage(memoryview(whole + whole.replace(b"text/html", b"text/htmm"))))
    assert [r.get("gap") for r in rows] == [None, "the block differs from its digest"]


def test_a_member_with_many_records_and_other_files(tmp_path):
    joined = gzip.compress(b"".join(gzip.decompress(m) for m in members(3)))
    assert len(list(salvage(memoryview(joined)))) == 3
    assert [r["gap"] for r in salvage(memoryview(b"no archive at all"))] == ["no version line"]
    fs, root = files.opened(f"file://{tmp_path}")
    assert root == str(tmp_path)
    (tmp_path / "empty").touch()
    assert len(files.mapped(fs, f"{root}/empty", "u1")) == 0
