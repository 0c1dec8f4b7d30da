import base64
import glob
import gzip
import hashlib

import pytest

from claimkit.llm import warc

PAGES = [(3, "http://a.example/3", "<p>same</p>"), (1, "http://a.example/1", "<p>same</p>"), (2, None, None), (5, "u", ""),
         (7, "http://ü.example", "é\r\n\r\nWARC/1.1\r\n" * 50_000), (9, "u", "own"), (9, "u", "own"), (None, "n", "<p>same</p>")]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('warc')}/archive"
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, sha256 string")
    warc.write_archive(pages, path, "2025-01-01T00:00:00Z")
    return path


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_records_come_back_whole(spark, archive):
    got = [(r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, bytes(r.payload))
           for r in warc.read_archive(spark, archive).collect()]
    first = {3: 1, None: 1, 5: 2}
    want = [(i, "revisit" if i in first else "response", first.get(i), len((h or "").encode()), digest(h), (h or "").encode())
            for i, _, h in PAGES]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_each_payload_is_stored_once(spark, archive):
    assert spark.read.parquet(f"{archive}/payloads").count() == 4


def test_small_payloads_are_all_responses(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    warc.write_archive(pages, f"{tmp_path}/a", "2025-01-01T00:00:00Z", revisit_from=5)
    types = {r.page_id: r.record_type for r in warc.read_archive(spark, f"{tmp_path}/a").collect()}
    assert {i for i, t in types.items() if t == "revisit"} == {3, None}


def test_damage_is_noticed(spark, archive, tmp_path):
    stored = spark.read.parquet(f"{archive}/payloads").replace("own", "won")
    stored.selectExpr("sha256", "encode(replace(decode(payload, 'UTF-8'), 'own', 'won'), 'UTF-8') payload").write.parquet(f"{tmp_path}/payloads")
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_payloads(spark, str(tmp_path)).collect()


def test_exported_files_are_valid_warc(spark, archive, tmp_path):
    warc.export_warc(spark, archive, f"{tmp_path}/out")
    found = {}
    for name in glob.glob(f"{tmp_path}/out/*.gz"):
        data = gzip.open(name).read()
        while data:
            head, data = data.split(b"\r\n\r\n", 1)
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            size = int(fields["Content-Length"])
            found[fields["WARC-Record-ID"]] = data[:size]
            assert data[size:size + 4] == b"\r\n\r\n"
            data = data[size + 4:]
    assert found["<urn:page:7>"] == PAGES[4][2].encode() and found["<urn:page:3>"] == b"" and len(found) == 7


def test_empty_table(spark, tmp_path):
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/a", "2025-01-01T00:00:00Z")
    assert warc.read_archive(spark, f"{tmp_path}/a").count() == 0
