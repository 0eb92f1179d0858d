import base64
import glob
import gzip
import hashlib
import zlib

from carelake.llm import warc

# Made up for the test; one page is over 16 MB.
PAGES = [(1, "http://a/1", "<p>é same</p>"), (7, "http://a/7", "<p>é same</p>"), (3, "http://a b\n/3", "other\r\n\r\nWARC/1.1\r\n"),
         (4, None, None), (5, "http://a/5", ""), (7, "http://a/7", "<p>é same</p>"), (None, "http://n", "<p>é same</p>"),
         (8, "http://a/8", "x" * (17 << 20)), (9, "http://a/9", "last")]


def expected(rows):
    out = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        twins = [i for i, _, other in rows if (other or "") == (html or "") and i is not None]
        first = max(twins, default=None)
        revisit = first is not None and page_id != first
        out.append((page_id, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                    "revisit" if revisit else "response", first if revisit else None))
    return sorted(out, key=repr)


def test_archives_round_trip(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string")
    warc.write_archives(pages, f"{scratch}/raw")
    warc.normalise_archives(spark, f"{scratch}/raw", f"{scratch}/members")
    index = warc.index_archives(spark, f"{scratch}/members", f"{scratch}/index").collect()
    fields = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted((tuple(r[f] for f in fields) for r in index), key=repr) == expected(PAGES)
    html = {(i, h or "") for i, _, h in PAGES}
    for row in index:  # each record can be read alone, by its place in the file
        with open(row["file"].removeprefix("file:"), "rb") as fh:
            fh.seek(row["offset"])
            record = zlib.decompress(fh.read(row["length"]), 31)
        head, _, block = record.partition(b"\r\n\r\n")
        assert record.endswith(b"\r\n\r\n") and int(warc.headers(head)["content-length"]) == len(block) - 4
        if row["record_type"] == "response":
            assert (row["page_id"], block.partition(b"\r\n\r\n")[2][:-4].decode()) in html
    for file in glob.glob(f"{scratch}/members/part-*"):  # and each file is valid gzip
        with gzip.open(file) as fh:
            assert fh.read().startswith(b"WARC/1.1")


def test_small_payloads_can_be_stored_each_time_and_no_pages(spark, scratch):
    pages = spark.createDataFrame(PAGES[:3] + PAGES[5:7], "page_id bigint, url string, html string")
    warc.write_archives(pages, f"{scratch}/raw", least_bytes=1000)
    warc.normalise_archives(spark, f"{scratch}/raw", f"{scratch}/members")
    index = warc.index_archives(spark, f"{scratch}/members", f"{scratch}/index")
    assert {r["record_type"] for r in index.collect()} == {"response"}
    warc.write_archives(pages.limit(0), f"{scratch}/raw0")
    warc.normalise_archives(spark, f"{scratch}/raw0", f"{scratch}/members0")
    assert warc.index_archives(spark, f"{scratch}/members0", f"{scratch}/index0").count() == 0
