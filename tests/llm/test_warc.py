"""Archives round trip, revisits, rolling and repeated runs."""

import base64
import hashlib
from pathlib import Path

from refinery.llm import warc

ODD = [(5, "http://a.test/é x\n", "<p>ü</p>", 1), (3, None, "<p>ü</p>", 1), (9, "http://b.test/", None, 1), (8, "", "", 1), (None, "u", "<p>ü</p>", 1),
       (3, "http://c.test/", "<p>ü</p>", 1), (3, "http://c.test/", "other", 1), (7, "x", "other", 1), (11, "y", "WARC/1.1\r\n\r\n" * 9000, 1)]
COLUMNS = "page_id long, url string, html string, digest int"


def expected(rows, least=0):
    result, seen = [], set()
    for page, _, html, _ in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        data = (html or "").encode()
        revisit = page is not None and len(data) >= least and data in seen
        first = min(p for p, _, h, _ in rows if p is not None and (h or "").encode() == data) if revisit else None
        if page is not None:
            seen.add(data)
        result.append((page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if revisit else "response", first))
    return sorted(result, key=repr)


def listed(manifest):
    return sorted(map(tuple, warc.read_archives(manifest).drop("url", "html").collect()), key=repr)


def test_round_trip(spark, scratch):
    rows = ODD + [(i, f"http://p.test/{i}", f"<p>{i % 40}</p>" * 5, 1) for i in range(20, 200)]
    pages = spark.createDataFrame(rows, COLUMNS)
    for name, settings in {"one": {}, "many": {"shard_ids": 30, "file_bytes": 4000}, "large": {"least": 9}}.items():
        manifest = warc.write_archives(pages, f"{scratch}/{name}", **settings)
        assert listed(manifest) == expected(rows, settings.get("least", 0))
        files = manifest.collect()
        assert sum(f.records for f in files) == len(rows)
        assert sorted(p.name for p in Path(scratch, name).iterdir()) == sorted(Path(f.path).name for f in files)
        assert all(f.bytes == Path(f.path).stat().st_size for f in files)
    texts = {(r.page_id, r.html) for r in warc.read_archives(manifest).collect() if r.html is not None}
    assert texts <= {(p, h or "") for p, _, h, _ in rows} and (11, ODD[-1][2]) in texts


def test_same_pages_give_the_same_files(spark, scratch):
    rows = ODD + [(i, "u", str(i), 1) for i in range(100)]
    for name, parts in (("a", 2), ("b", 5)):
        warc.write_archives(spark.createDataFrame(rows, COLUMNS).repartition(parts), f"{scratch}/{name}", shard_ids=20)
    a, b = ({p.name: p.read_bytes() for p in Path(scratch, name).iterdir()} for name in "ab")
    assert a == b and len(a) > 3


def test_no_pages(spark, scratch):
    assert listed(warc.write_archives(spark.createDataFrame([], COLUMNS), f"{scratch}/none")) == []
