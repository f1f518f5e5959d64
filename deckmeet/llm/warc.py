"""Read and write WARC 1.1 archives with payload deduplication and a URL index.

An archive is a folder with ``records/*.warc.gz`` (one gzip member per record) and a ``capture_index``. Records are
built and parsed with Spark expressions; Python only handles compression and I/O. The index is the archive's manifest:
orphaned files from retried tasks are not part of the archive.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import batched, chain
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame

from deckmeet.functions import exprs, let, evaluate_once
from deckmeet.llm import urls
from deckmeet.llm.capture_index import BLOCK_LINES, Shard, lookup_keys, write_index
from deckmeet.llm.shared_files import SharedFolder
from deckmeet.operators.hot_keys import SkewProfile, salted_join
from deckmeet.session import get_shuffle_partitions
from deckmeet.sources.folders import read_completion_metadata, writing
from deckmeet.sources.paths import resolve_folder_uri
from deckmeet.sources.scratch import materialize

FILE_BYTES = 1 << 30

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_WARCINFO_FIELDS = "software: deckmeet\r\nformat: WARC File Format 1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_EXTENT_SCHEMA = "struct<file string, offset bigint, length bigint>"
_BATCH_ROWS = 10_000
_BATCH_BYTES = 16 << 20
# Avoids rereading the original record from storage for each revisit of a very common page.
_RECORD_CACHE_SIZE = 32


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
    block_lines: int = BLOCK_LINES,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new folder, ignoring other columns.

    The payload is the UTF-8 HTML, or empty for null. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the row with the largest ``page_id`` becomes a response record and the others become revisits of it.
    Rows tied for that id are all responses, a null id sorts lowest, and exact duplicate rows produce identical records.
    A null or empty URL is recorded as ``about:blank``. Records are dated ``captured_at`` (default: now), and each task
    rolls over to a new file after ``file_bytes``. Payloads are never truncated, and empty input writes an empty archive.
    """
    spark = pages.sparkSession
    date = (captured_at or datetime.now(UTC)).astimezone(UTC)
    uri = resolve_folder_uri(spark, folder)
    warc_date = f"{date:%Y-%m-%dT%H:%M:%SZ}"
    with writing(spark, folder) as metadata:
        records = _build_records(_with_originals(pages, min_revisit_bytes), warc_date)
        write_partition = partial(
            _write_records, uri=uri, file_bytes=file_bytes, date=warc_date
        )
        locations = records.mapInArrow(
            write_partition,
            f"url string, id string, original_id string, record {_EXTENT_SCHEMA}",
        )
        locations = materialize(locations)
        responses = locations.filter("original_id IS NULL")
        originals = responses.groupBy(*exprs("id AS original_id")).agg(
            *exprs("min(record) AS original")
        )
        revisits = salted_join(
            locations.filter("original_id IS NOT NULL"),
            materialize(originals),
            ["original_id"],
        )
        entries = responses.unionByName(revisits, allowMissingColumns=True)
        index_line = f"concat({urls.sort_key('url')}, ' {date:%Y%m%d%H%M%S} ', to_json(struct(url, record, original))) line"
        metadata["shards"] = write_index(
            materialize(entries.selectExpr(index_line)), uri, block_lines
        )


def read_captures(lookup_urls: DataFrame, folder: str) -> DataFrame:
    """Look up each ``url`` in the index and fetch every matching capture once, using range reads.

    URLs are matched by ``urls.sort_key``, so scheme, ``www.`` and fragment are ignored, and a null URL matches
    captures without a host. Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (for a revisit, the
    ``page_id`` of its response), the record's ``stated_digest``, and the full ``payload``, even for revisits.
    """
    spark = lookup_urls.sparkSession
    uri = resolve_folder_uri(spark, folder)
    shards = [
        Shard(*shard) for shard in read_completion_metadata(spark, folder)["shards"]
    ]
    index_lines = lookup_keys(
        lookup_urls.selectExpr(f"{urls.sort_key('url')} AS key"), uri, shards
    )
    entry = f"from_json(split(line, ' ', 3)[2], 'url string, record {_EXTENT_SCHEMA}, original {_EXTENT_SCHEMA}')"
    entries = materialize(index_lines.selectExpr(f"inline(array({entry}))"))
    sorted_entries = entries.repartitionByRange(
        get_shuffle_partitions(spark), "record"
    ).sortWithinPartitions("record")
    read_partition = partial(_read_records, uri=uri)
    return sorted_entries.mapInArrow(
        read_partition, "url string, header string, original string, payload binary"
    ).selectExpr(
        f"bigint({_header_field_sql('header', 'Page-ID')}) AS page_id",
        "url",
        f"{_header_field_sql('header', 'WARC-Type')} AS record_type",
        f"bigint({_header_field_sql('original', 'Page-ID')}) AS refers_to",
        f"substring_index({_header_field_sql('header', 'WARC-Payload-Digest')}, ':', -1) AS stated_digest",
        "payload",
    )


def payload_digest(payload: str) -> str:
    """Return SQL for the uppercase base32 SHA-1 of ``payload``. Every ten hex digits encode to eight characters."""
    groups = ", ".join(
        f"lpad(conv(substring(digits, {start}, 10), 16, 32), 8, '0')"
        for start in (1, 11, 21, 31)
    )
    alphabets = "'0123456789ABCDEFGHIJKLMNOPQRSTUV', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'"
    return let(
        "digits", f"sha1({payload})", f"translate(concat({groups}), {alphabets})"
    )


def _with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add the ``original`` capture to each page with a duplicated payload of at least ``min_bytes``.

    Payloads are compared by SHA-256, because crafted SHA-1 collisions exist on the web. The join is salted to spread
    very common payloads, such as the empty page, across many tasks.
    """
    captures = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(nvl(html, '')) AS payload"
    )
    captures = captures.selectExpr("*", "sha2(payload, 256) AS content")
    original = f"max(struct(page_id, url)) FILTER (WHERE length(payload) >= {min_bytes}) AS original"
    duplicates = materialize(
        captures.groupBy("content")
        .agg(*exprs(original, "count(*) AS copies"))
        .filter("copies > 1")
    )
    return SkewProfile(duplicates, ["content"], "copies").join(
        captures, duplicates.drop("copies"), "left"
    )


def _build_records(captures: DataFrame, date: str) -> DataFrame:
    """Serialize each capture as a WARC record, with its ``id`` and, for a revisit, its response's ``original_id``."""
    is_revisit = "page_id IS DISTINCT FROM original.page_id AND original IS NOT NULL"
    http_template = r"concat('HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ', {}, '\r\n\r\n')"
    blocks = captures.selectExpr(
        "*",
        evaluate_once(
            f"{_record_id(date, 'page_id', 'url')} AS id",
            f"if({is_revisit}, {_record_id(date, 'original.page_id', 'original.url')}, NULL) AS original_id",
            f"concat(binary({http_template.format('length(payload)')}), if({is_revisit}, X'', payload)) AS block",
        ),
    )
    revisit_fields = {
        "WARC-Profile": f"'{_REVISIT_PROFILE}'",
        "WARC-Refers-To": "original_id",
        "WARC-Refers-To-Target-URI": _target_uri("original.url"),
        "WARC-Refers-To-Date": f"'{date}'",
    }
    fields = {
        "WARC-Type": "if(original_id IS NULL, 'response', 'revisit')",
        "WARC-Record-ID": "id",
        "WARC-Date": f"'{date}'",
        "WARC-Target-URI": _target_uri("url"),
        "WARC-Payload-Digest": f"concat('sha1:', {payload_digest('payload')})",
        **{
            name: f"if(original_id IS NULL, NULL, {value})"
            for name, value in revisit_fields.items()
        },
        "Page-ID": "string(page_id)",
        "Content-Type": "'application/http; msgtype=response'",
        "Content-Length": "string(length(block))",
    }
    header_lines = ", ".join(
        f"concat('{name}: ', {value})" for name, value in fields.items()
    )
    header = rf"binary(concat_ws('\r\n', 'WARC/1.1', {header_lines}))"
    record = f"concat({header}, X'{_BLANK_LINE.hex()}', block, X'{_BLANK_LINE.hex()}') AS record"
    return blocks.selectExpr("url", "id", "original_id", record)


def _record_id(date: str, page_id: str, url: str) -> str:
    """Return SQL for a name-based UUID, so a revisit can derive its response's id without a lookup."""
    digest = (
        f"md5(concat_ws(' ', '{date}', content, nvl(string({page_id}), ''), {url}))"
    )
    return f"regexp_replace({digest}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.+)', '<urn:uuid:$1-$2-3$3-8$4-$5>')"


def _target_uri(url: str) -> str:
    """Return SQL that percent-encodes spaces and control characters in the URL to prevent header injection."""
    runs = rf"regexp_extract_all({url}, r'[\x00-\x20]|[^\x00-\x20]+', 0)"
    escaped = (
        f"transform({runs}, run -> if(ascii(run) <= 32, concat('%', hex(run)), run))"
    )
    return f"if({url} != '', array_join({escaped}, ''), 'about:blank')"


def _header_field_sql(header: str, name: str) -> str:
    return rf"nullif(regexp_extract({header}, r'\r\n{name}: ([^\r]*)'), '')"


def _write_records(
    batches: Iterator[pa.RecordBatch], uri: str, file_bytes: int, date: str
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)

    def write_files(folder: SharedFolder) -> Iterator[dict]:
        for first_row in rows:
            with folder.create("records", ".warc.gz") as file:
                file.append(_build_warcinfo_record(f"{uri}/{file.name}", date))
                for row in chain([first_row], rows):
                    yield row | {"record": file.append(row["record"])}
                    if file.size >= file_bytes:
                        break

    extent_type = pa.struct(
        {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
    )
    schema = pa.schema(
        {
            "url": pa.string(),
            "id": pa.string(),
            "original_id": pa.string(),
            "record": extent_type,
        }
    )
    with SharedFolder(uri) as folder:
        for entries in batched(write_files(folder), _BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(entries, schema)


def _build_warcinfo_record(file_uri: str, date: str) -> bytes:
    header = (
        f"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <{uuid5(NAMESPACE_URL, file_uri).urn}>\r\n"
        f"WARC-Date: {date}\r\nContent-Type: application/warc-fields\r\nContent-Length: {len(_WARCINFO_FIELDS)}"
    )
    return _BLANK_LINE.join([header.encode(), _WARCINFO_FIELDS.encode(), b""])


def _read_records(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "url": pa.string(),
            "header": pa.string(),
            "original": pa.string(),
            "payload": pa.binary(),
        }
    )
    captures, buffered_bytes = [], 0
    with SharedFolder(uri) as folder:
        cached_read = lru_cache(_RECORD_CACHE_SIZE)(folder.read)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            header, payload = _split_record(cached_read(**entry["record"]))
            original_header, payload = (
                _split_record(cached_read(**entry["original"]))
                if entry["original"]
                else (None, payload)
            )
            captures.append(
                {
                    "url": entry["url"],
                    "header": header,
                    "original": original_header,
                    "payload": payload,
                }
            )
            buffered_bytes += len(header) + len(payload)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(captures, schema)
                captures, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(captures, schema)


def _split_record(record: bytes) -> tuple[bytes, bytes]:
    """Return a record's WARC header and HTTP payload."""
    header, _, payload = record.removesuffix(_BLANK_LINE).split(_BLANK_LINE, 2)
    return header, payload
