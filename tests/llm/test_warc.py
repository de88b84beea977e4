"""Archives written and read back: every payload survives, equal ones are stored once."""

import gzip
import hashlib
import io
import random
import zlib
from pathlib import Path

import pytest

from wardflow.llm import warc


def test_round_trip(spark, scratch):
    rng = random.Random(1)
    big = "".join(rng.choice("abcé\n") for _ in range(2000))
    rows = [(1, big), (9, big), (4, big), (None, big), (9, big), (2, None), (3, ""), (5, "short"), (6, "short"), (-7, "x" * 999), (8, "x" * 999),
            (10, "y" * 17_000_000), (None, "z" * 1500), (None, "z" * 1500)]
    pages = spark.createDataFrame(rows, "page_id long, html string").selectExpr("*", "'http://a/ b' as url", "1 as digest", "2 as payload")
    warc.write_archives(pages.repartition(3), f"{scratch}/archives")
    got = warc.read_archives(spark, f"{scratch}/archives").collect()
    key = lambda r: tuple((x is None, x or 0) for x in r)
    want = []
    for page_id, page in rows:
        data = (page or "").encode()
        refers_to = 9 if page == big and page_id != 9 else None
        want.append((page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if refers_to else "response", refers_to))
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got), key=key) == sorted(want, key=key)
    assert all(r.payload is None if r.refers_to else hashlib.sha1(r.payload).hexdigest() == r.payload_digest for r in got)
    for file in Path(f"{scratch}/archives").glob("part-*"):
        assert gzip.decompress(file.read_bytes()).count(b"WARC/1.1\r\n") == len(list(warc.read_records(io.BytesIO(file.read_bytes()))))
    warc.write_archives(pages.limit(0), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0


def test_damage_is_found():
    members = [warc.record_member(i, None, b"some text %d" % i, None, "2020-01-01T00:00:00Z") for i in range(3)]
    assert len(list(warc.read_records(io.BytesIO(b"\0".join(members) + b"\0\0")))) == 3
    with pytest.raises((EOFError, ValueError)):
        list(warc.read_records(io.BytesIO(b"".join(members)[:-9])))
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)  # a record whose text was changed on purpose
    changed = packer.compress(gzip.decompress(members[0]).replace(b"some", b"same")) + packer.flush()
    with pytest.raises(ValueError, match="digest"):
        list(warc.read_records(io.BytesIO(members[1] + changed)))
