"""Test WARC round trips through the capture index and file compatibility with other readers."""

import gzip
import json
import re

import pytest
from pyspark.sql import functions as F

from ridetide.llm import capture_index, warc
from tests.llm.corpus import sort_rows, random_text, to_sorted_rows

# Synthetic pages, including a payload that resembles a WARC record and a header-injection URL.
EDGE_CASE_PAGES = [
    (1, "https://example.com/a", "<p>é 星</p>"),
    (2, "http://www.example.com/A#top", "<p>é 星</p>"),
    (3, None, None),
    (4, "", ""),
    (5, "https://blog.example.com/x\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (6, "https://example.org/é?b=2&a=1", random_text(0, 900_000)),
    (7, "https://examples.com/twice", "same row"),
    (7, "https://examples.com/twice", "same row"),
    (None, "https://example.com:8080/", "same row"),
]


def make_pages_df(spark, rows):
    df = spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).repartition(3)
    return df.withColumns(
        {name: F.lit(0) for name in ("key", "payload", "content", "original")}
    )


def make_single_column_df(spark, name, *values):
    return spark.createDataFrame([(value,) for value in values], f"{name} string")


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "odd pages"
    warc.write_archives(
        make_pages_df(spark, EDGE_CASE_PAGES), str(archive_dir), block_lines=2
    )
    return archive_dir


def test_edge_case_pages_round_trip(spark, archive):
    result_df = warc.fetch_pages(make_pages_df(spark, EDGE_CASE_PAGES), str(archive))
    revisits = {2: 1, 4: 3, None: 7}
    payloads = [
        (page_id, (html or "").encode()) for page_id, _, html in EDGE_CASE_PAGES
    ]
    assert to_sorted_rows(result_df.drop("url", "payload_digest")) == sort_rows(
        (
            (page_id, "revisit", revisits[page_id], len(payload), None)
            if page_id in revisits
            else (page_id, "response", None, len(payload), payload)
        )
        for page_id, payload in payloads
    )


def test_archives_are_valid_gzip_and_revisits_reference_responses(archive):
    records = []
    for path in archive.glob("*.warc.gz"):
        with gzip.open(path) as stream:
            while version := stream.readline():
                lines = iter(stream.readline, b"\r\n")
                records.append(
                    dict(line[:-2].decode().split(": ", 1) for line in lines)
                )
                stream.read(int(records[-1]["Content-Length"]))
                assert (version, stream.read(4)) == (b"WARC/1.1\r\n", b"\r\n\r\n")
    responses = {
        r["WARC-Record-ID"]: r for r in records if r["WARC-Type"] == "response"
    }
    revisits = [record for record in records if record["WARC-Type"] == "revisit"]
    assert len(revisits) == 3
    for revisit in revisits:
        digest = responses[revisit["WARC-Refers-To"]]["WARC-Payload-Digest"]
        assert digest == revisit["WARC-Payload-Digest"]
        assert re.fullmatch("sha1:[A-Z2-7]{32}", digest)


def test_lookup_by_url_and_host(spark, archive):
    urls_df = make_single_column_df(
        spark, "url", "EXAMPLE.com:443/a", "example.org/é?a=1&b=2", "a.a", "zz.zz"
    )
    assert to_sorted_rows(
        warc.fetch_pages(urls_df, str(archive)).select("page_id")
    ) == [(1,), (2,), (6,)]
    hosts_df = make_single_column_df(spark, "host", "example.com", "blog.example.com")
    locations_df = capture_index.lookup_hosts(hosts_df, warc.index_folder(str(archive)))
    result_df = warc.read_records(locations_df, str(archive)).select("page_id")
    assert to_sorted_rows(result_df) == [(1,), (2,), (5,), (None,)]


def test_url_key_reverses_host(spark):
    urls_df = make_single_column_df(
        spark, "url", "https://me@www.Blog.example.com:80/P q?b=2&a=1#x", "a.b:81", None
    )
    keys = to_sorted_rows(urls_df.select(capture_index.url_key(F.col("url"))))
    assert keys == [(")/",), ("b,a:81)/",), ("com,example,blog)/p%20q?a=1&b=2",)]


def test_hot_url_lookup_spans_blocks_and_skips_unrelated_blocks(spark, tmp_path):
    rows = [
        (i, "hot.example" if i % 3 else f"p{i:03}.example", "x" * (i % 4))
        for i in range(300)
    ]
    archive_dir = tmp_path / "archive"
    warc.write_archives(
        make_pages_df(spark, rows),
        str(archive_dir),
        min_revisit_bytes=3,
        block_lines=10,
    )
    block_index_path = max((archive_dir / "index").glob("*.json"))
    with open(block_index_path.with_suffix(""), "r+b") as shard:
        # Simulate corruption of the last block, which contains none of the requested keys.
        shard.truncate(json.loads(block_index_path.read_text())[-1][2])
    result_df = warc.fetch_pages(
        make_single_column_df(spark, "url", "hot.example"), str(archive_dir)
    )
    assert to_sorted_rows(result_df.select("page_id", "refers_to")) == [
        (i, 3 if i % 4 == 3 else None) for i in range(300) if i % 3
    ]


def test_rejects_corrupted_record():
    record = gzip.decompress(
        warc._build_page_record("2020-01-01T00:00:00Z", 1, "a.b", b"body", None)
    )
    assert warc.parse_record(record)["payload"] == b"body"
    with pytest.raises(ValueError, match="damaged"):
        warc.parse_record(record.replace(b"body", b"bode"))


def test_write_accepts_empty_input_and_rejects_existing_directory(spark, tmp_path):
    warc.write_archives(make_pages_df(spark, []), str(tmp_path / "none"))
    assert (
        to_sorted_rows(
            warc.fetch_pages(
                make_single_column_df(spark, "url", "a.b"), str(tmp_path / "none")
            )
        )
        == []
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(make_pages_df(spark, []), str(tmp_path / "none"))
