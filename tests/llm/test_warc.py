"""Tests for WARC I/O and indexing. Pages are synthetic, and some archives are deliberately corrupt."""

import base64
import gzip
import hashlib
import io
import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import rows_equal_unordered, with_conflicting_columns
from tests.support import collect_tuples
from tillwatch.llm import queries
from tillwatch.llm.capture_index import index_captures, merge_runs, url_key
from tillwatch.llm.warc import read_archives, read_record, write_archives
from tillwatch.llm.warc_records import parse_records

DIGEST_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)
PAGE_SCHEMA = "page_id long, url string, html string"


def reference_records(pages, min_revisit_bytes=0):
    records = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        matching_ids = [
            other_id
            for other_id, _, other_html in pages
            if other_id is not None and (other_html or "") == (html or "")
        ]
        original_id = (
            max(matching_ids, default=None)
            if len(payload) >= min_revisit_bytes
            else page_id
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        records.append((page_id, len(payload), digest, *type_and_ref))
    return records


def test_query_returns_all_pages_sorted_by_url_key(spark, shop_dir):
    pages = collect_tuples(queries.read_corpus_table(spark, shop_dir, "pages"))
    index = queries.archived_captures(spark, shop_dir).orderBy("position").toArrow()
    assert rows_equal_unordered(
        collect_tuples(index, *DIGEST_COLUMNS), reference_records(pages)
    )
    assert collect_tuples(index, "url_key", "page_id") == sorted(
        collect_tuples(index, "url_key", "page_id")
    )
    assert index["position"].to_pylist() == list(range(len(pages)))


@pytest.mark.parametrize("min_revisit_bytes", [0, 5])
def test_edge_case_pages_round_trip(spark, tmp_path, as_if_large, min_revisit_bytes):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    pages = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a.invalid/x y\r\nWARC-Type: revisit", warc_like_html),
        (None, "http://a.invalid/ü", warc_like_html),
        *[(-4, "http://b.invalid", "twice")] * 2,
        (-5, "http://b.invalid", "twice"),
        (None, "http://c.invalid", "no id"),
        (6, "http://d.invalid", random.Random(0).randbytes(1_500_000).hex()),
    ]
    archive_dir = tmp_path / "crawl [1]"
    pages_df = with_conflicting_columns(spark.createDataFrame(pages, PAGE_SCHEMA))
    write_archives(
        pages_df,
        str(archive_dir),
        min_revisit_bytes=min_revisit_bytes,
        archive_bytes=600,
    )
    captures = read_archives(spark, str(archive_dir), payloads=True).toArrow()
    assert rows_equal_unordered(
        collect_tuples(captures, *DIGEST_COLUMNS),
        reference_records(pages, min_revisit_bytes),
    )

    stored_payloads = {payload for (payload,) in collect_tuples(captures, "payload")}
    assert stored_payloads == {None, *((html or "").encode() for _, _, html in pages)}
    urls = dict(collect_tuples(captures, "page_id", "url"))
    assert (urls[1], urls[3]) == (
        None,
        "http://a.invalid/x%20y%0D%0AWARC-Type:%20revisit",
    )
    for page_id, file_name, offset, length in collect_tuples(
        captures, "page_id", "file", "offset", "length"
    ):
        assert read_record(f"{archive_dir}/{file_name}", offset)["page_id"] == page_id
        gzip_member = (archive_dir / file_name).read_bytes()[offset : offset + length]
        assert gzip.decompress(gzip_member).startswith(b"WARC/1.1\r\n")
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(archive_dir))


def test_detects_corrupt_archives(spark, tmp_path):
    write_archives(
        spark.createDataFrame([(1, "http://a.invalid", "abc")], PAGE_SCHEMA),
        str(tmp_path),
    )
    (valid_archive,) = (path.read_bytes() for path in tmp_path.glob("*.warc.gz"))
    altered_archive = gzip.compress(
        gzip.decompress(valid_archive).replace(b"\nabc", b"\nabd")
    )
    for corrupt_archive in (
        valid_archive[:-9],
        valid_archive[:-5] + b"\xff" * 5,
        altered_archive,
    ):
        with pytest.raises(ValueError):
            list(parse_records(io.BytesIO(corrupt_archive)))


def test_capture_numbers_continue_across_range_partitions(spark, tmp_path):
    rng = random.Random(0)
    start = datetime(2024, 11, 3, 5, tzinfo=UTC)
    hosts = rng.choices("abbbbbbc", k=300)
    timestamps = [start + timedelta(minutes=rng.randrange(120)) for _ in hosts]
    pages = [
        (n, f"http://{hosts[n]}.invalid", str(n % 7), timestamps[n]) for n in range(300)
    ]
    pages_df = spark.createDataFrame(pages, f"{PAGE_SCHEMA}, seen timestamp")
    write_archives(pages_df, str(tmp_path), time_column="seen")
    index_df = index_captures(read_archives(spark, str(tmp_path)), range_captures=20)
    sorted_ids = sorted(range(300), key=lambda n: (hosts[n], timestamps[n]))
    expected = [
        (n, timestamps[n], position, position - sorted(hosts).index(hosts[n]))
        for position, n in enumerate(sorted_ids)
    ]
    actual = collect_tuples(
        index_df, "page_id", "captured_at", "position", "capture_number"
    )
    assert rows_equal_unordered(actual, expected)


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "HTTPS://user@WWW.Shop.invalid:443/A/b?z=1&a=2#top": "invalid,shop)/a/b?a=2&z=1",
        "http://blog.shop.invalid:8080": "invalid,shop,blog:8080)/",
        "shop.invalid?x": "invalid,shop)/?x",
        None: "",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_keys], "url string")
    assert (
        dict(collect_tuples(urls_df.select("url", url_key(col("url")).alias("key"))))
        == expected_keys
    )


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(0)
    for num_runs in range(40):
        runs = [
            sorted(rng.choices(range(30), k=rng.randint(0, 9))) for _ in range(num_runs)
        ]
        assert list(merge_runs(runs)) == sorted(sum(runs, []))
