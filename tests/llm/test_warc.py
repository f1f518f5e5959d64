"""Tests that archives are valid WARC and every page can be read back through the index. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import random
from collections import Counter
from http.client import parse_headers

import pytest

from deckmeet.llm import queries, urls
from deckmeet.llm.capture_index import Shard, locate_blocks
from deckmeet.llm.warc import read_captures, write_archive
from deckmeet.session import temporary_settings
from deckmeet.sources.folders import read_completion_metadata
from tests.builders import make_df
from tests.llm.corpus import generate_prose, run_corpus_sql, with_conflicting_columns
from tests.support import sort_rows, collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
FORGED_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nPage-ID: 0\r\n\r\n"
ROWS = [
    *(
        (
            page_id,
            f"https://s{page_id % 7}.example.org/{page_id}",
            f"<p>{page_id} é</p>",
        )
        for page_id in range(200)
    ),
    *(
        (page_id, "http://www.hot.org/", "<p>the same page</p>")
        for page_id in range(200, 300)
    ),
    (300, "http://a.org/long", generate_prose(random.Random(1), 300_000)),
    (301, f"http://a.org/a b{FORGED_WARC_HEADER}\u2028", FORGED_WARC_HEADER),
    (302, None, None),
    (303, "", ""),
    (None, "no scheme", ""),
    (None, "http://a.org/anonymous", "no id"),
    *[(304, "http://a.org/twice", "twice")] * 2,
    (-5, "http://A.org:443/twice#again", "twice"),
]


def sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def reference_captures(rows, min_revisit_bytes=0):
    payloads = [
        (page_id, url, (html or "").encode()) for page_id, url, html in sort_rows(rows)
    ]
    last_id_by_payload = {payload: page_id for page_id, _, payload in payloads}
    for page_id, url, payload in payloads:
        is_revisit = (
            page_id != last_id_by_payload[payload] and len(payload) >= min_revisit_bytes
        )
        type_and_ref = (
            ("revisit", last_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        yield page_id, url, *type_and_ref, sha1(payload), payload


def read_warc_records(path):
    """Parse a WARC file sequentially without the index, yielding (header, block) for each record."""
    stream = io.BytesIO(gzip.decompress(path.read_bytes()))
    while version := stream.readline():
        header = parse_headers(stream)
        block = stream.read(int(header["Content-Length"]))
        assert version == b"WARC/1.1\r\n" and stream.read(4) == b"\r\n\r\n"
        yield header, block


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "an archivé"
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_archive(
            with_conflicting_columns(make_df(spark, PAGES_SCHEMA, ROWS)),
            str(archive_dir),
            file_bytes=8000,
            block_lines=8,
        )
    return archive_dir


def test_round_trip_returns_each_page_once(spark, archive):
    assert collect_sorted_rows(
        read_captures(make_df(spark, PAGES_SCHEMA, ROWS), str(archive))
    ) == sort_rows(reference_captures(ROWS))


def test_warc_files_are_readable_without_index(archive):
    files = [list(read_warc_records(path)) for path in (archive / "records").iterdir()]
    assert len(files) > 8 and all(
        records[0][0]["WARC-Type"] == "warcinfo" for records in files
    )
    records = [record for records in files for record in records[1:]]
    assert Counter(header["WARC-Type"] for header, _ in records) == Counter(
        row[2] for row in reference_captures(ROWS)
    )
    payloads = {
        header["WARC-Record-ID"]: block.split(b"\r\n\r\n", 1)[1]
        for header, block in records
    }
    for header, _ in records:
        payload = payloads[header["WARC-Refers-To"] or header["WARC-Record-ID"]]
        assert header["WARC-Payload-Digest"] == f"sha1:{sha1(payload)}"
        assert (
            header["WARC-Type"] == "response" or not payloads[header["WARC-Record-ID"]]
        )


def test_lookup_returns_all_captures_for_requested_urls_only(spark, archive):
    lookup_urls = [
        "https://hot.org",
        "http://s1.example.org/1#part",
        "http://absent.aaa/",
        "http://absent.zzz/",
    ]
    captures = read_captures(
        make_df(spark, "url string", [(url,) for url in lookup_urls]), str(archive)
    )
    assert collect_sorted_rows(captures, "page_id") == [
        (1,),
        *((page_id,) for page_id in range(200, 300)),
    ]


def test_lookup_prunes_index_blocks_by_key(spark, archive):
    shards = [
        Shard(*shard)
        for shard in read_completion_metadata(spark, str(archive))["shards"]
    ]
    keys = make_df(spark, "key string", [("org,example,s3)/17",), ("org,hot)/",)])
    blocks = collect_sorted_rows(locate_blocks(keys, archive.as_uri(), shards), "keys")
    block_counts = Counter(key for (lookup_keys,) in blocks for key in lookup_keys)
    assert (
        len(shards) > 1
        and block_counts["org,example,s3)/17"] <= 2
        and 13 <= block_counts["org,hot)/"] <= 16
    )


def test_payloads_below_min_revisit_bytes_are_written_as_responses(spark, tmp_path):
    rows = [(page_id, "http://a.org/", "é" * (page_id // 2)) for page_id in range(6)]
    write_archive(
        make_df(spark, PAGES_SCHEMA, rows),
        str(tmp_path / "archive"),
        min_revisit_bytes=4,
    )
    assert collect_sorted_rows(
        read_captures(make_df(spark, PAGES_SCHEMA, rows), str(tmp_path / "archive"))
    ) == list(reference_captures(rows, 4))


def test_empty_archive_has_no_captures_and_is_not_overwritten(spark, tmp_path):
    write_archive(make_df(spark, PAGES_SCHEMA, []), str(tmp_path / "archive"))
    assert (
        collect_sorted_rows(
            read_captures(
                make_df(spark, PAGES_SCHEMA, ROWS[:3]), str(tmp_path / "archive")
            )
        )
        == []
    )
    with pytest.raises(FileExistsError):
        write_archive(make_df(spark, PAGES_SCHEMA, []), str(tmp_path / "archive"))


def test_sort_key_reverses_host_labels(spark):
    expected = {
        "HTTP://user@WWW.A.org:80/B?c#d": "org,a)/B?c",
        "x://b.a.org:81": "org,a,b:81)/",
    }
    expected |= {"x://a/b c": "a)/b%20c", None: ")/"}
    result = make_df(spark, "url string", [(url,) for url in expected]).selectExpr(
        "url", urls.sort_key("url")
    )
    assert dict(collect_sorted_rows(result)) == expected


def test_archived_pages_query_returns_metadata_for_every_page(spark, sample_tables):
    table_dir = f"{sample_tables}/sf0.01"
    captures = reference_captures(
        collect_sorted_rows(
            run_corpus_sql(table_dir, "SELECT page_id, url, html FROM pages")
        )
    )
    expected = [
        (page_id, len(payload), digest, *type_and_ref)
        for page_id, _, *type_and_ref, digest, payload in captures
    ]
    assert collect_sorted_rows(queries.archived_pages(spark, table_dir)) == expected
