"""Archives survive a round trip and can be read by any gzip reader."""

import glob
import gzip
import hashlib

import pytest

from tidewater.llm import warc


def test_round_trip(spark, scratch):
    same = "é\r\n\r\nWARC/1.1\r\n" * 20
    pages = [(5, same), (3, same), (9, same), (3, same), (1, None), (2, ""), (4, "short"), (6, "short"), (7, "x" * 3_000_000), (8, "\x00\x1f " * 99), (None, "y" * 200)]
    docs = spark.createDataFrame([(k, f"http://a b/{k}", t, "z") for k, t in pages], "page_id long, url string, html string, digest string")
    rows = sorted(warc.archive_pages(docs).collect(), key=lambda r: (r.page_id or 0, r.payload_bytes))
    want = []
    for k, text in pages:
        payload = (text or "").encode()
        revisit = text == same and k != 3
        want.append((k, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response", 3 if revisit else None))
    assert [tuple(r) for r in rows] == sorted(want, key=lambda r: (r[0] or 0, r[1]))
    warc.write_archive(docs, f"{scratch}/archive")
    plain = b"".join(gzip.open(x).read() for x in glob.glob(f"{scratch}/archive/part*"))
    assert plain.count(b"WARC-Record-ID: ") == len(pages)
    assert warc.archive_pages(docs.limit(0)).count() == 0


def test_damaged_archives_are_noticed():
    good = warc.record("1", None, b"abc", "0", None, "2026-01-01T00:00:00Z")
    assert [r.block[-3:] for r in warc.records(good + good)] == [b"abc"] * 2
    for bad in (good[:-20], gzip.compress(b"nothing\r\n\r\n"), gzip.compress(gzip.decompress(good)[:-5])):
        with pytest.raises((ValueError, KeyError)):
            list(warc.records(bad))
