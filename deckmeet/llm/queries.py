"""Named queries that apply the corpus operators to a directory of tables.

Most take ``(spark, table_dir)``; some take their input DataFrame directly. Where an operator's output is large, the
query returns digests of it so that two runs can be compared.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from deckmeet.functions import exprs, evaluate_once, sum_columns
from deckmeet.llm import quality, secret_scan
from deckmeet.llm.chat import format_conversations, extract_loss_span_texts, parse_turns
from deckmeet.llm.columns import WORDS, literal
from deckmeet.llm.decontamination import find_leaks, split_question_answer
from deckmeet.llm.hard_negatives import mine_hard_negatives
from deckmeet.llm.license_scan import label_licenses
from deckmeet.llm.near_dedup import group_near_duplicates
from deckmeet.llm.packing import SEQUENCE_TOKENS, pack
from deckmeet.llm.periodic_runs import collapse_runs
from deckmeet.llm.secret_examples import generate_synthetic_findings
from deckmeet.llm.substring_dedup import remove_duplicate_spans
from deckmeet.llm.tokenizing import tokenize_and_chunk
from deckmeet.llm.top_k import top_k
from deckmeet.llm.url_filter import (
    ALLOW,
    BLOCK,
    infer_canonical_links,
    apply_url_rules,
    extract_page_links,
    build_rule_table,
)
from deckmeet.llm.vectors import quantize
from deckmeet.llm.warc import payload_digest, read_captures, write_archive
from deckmeet.operators.frames import ensure_min_parallelism
from deckmeet.sources.scratch import new_scratch_path

TOKENIZER_NAME = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2

URL_RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)

# License phrases whose exact matches ``license_labels`` counts.
BASE_PHRASES = ("under the MIT license", "Apache License, Version 2", "CC BY-NC")

# DuckDB reference query for ``substring_dedup``.
SUBSTRING_DEDUP_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM placed
),
judged AS (SELECT *, len(run) = 13 AND min(doc_id) OVER (PARTITION BY run) < doc_id AS repeated FROM windows),
covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

# Reference query for ``chat_digests`` on ``conversations``.
CHAT_DIGESTS_SQL = r"""
WITH turns AS (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations),
placed AS (
    SELECT *, row_number() OVER spoken AS place, place = 1 AS opens_chat,
        opens_chat OR role != lag(role) OVER spoken AS opens_block,
        len(regexp_extract_all(text, '<\\*/?s>|\[\\*(/?INST|SEP)\]')) AS escapes
    FROM turns
    WINDOW spoken AS (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text)
)
SELECT conv_id, count(*) AS n_turns,
    sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY place)) AS turns_sha256,
    coalesce(sum(length(text)) FILTER (role = 'assistant'), 0)::BIGINT AS loss_chars,
    sha256(coalesce(string_agg(text, '' ORDER BY place) FILTER (role = 'assistant'), '')) AS loss_sha256,
    sum(escapes + length(
        if(opens_chat, '<s>', '') || if(opens_block, '[INST][/INST]</s>' || role, '[SEP]') || text
    ))::BIGINT AS formatted_chars
FROM placed
GROUP BY conv_id
"""

# Reference query for ``url_verdicts``, valid for pages whose HTML has no links.
URL_VERDICTS_SQL = rf"""
WITH RECURSIVE rules(verdict, rule) AS (VALUES {", ".join(map(str, URL_RULES))}),
parsed AS (
    SELECT page_id, lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        regexp_extract(url, '://[^?#]*([^#]*)', 1) AS query, host || coalesce(nullif(path, ''), '/') || query AS address
    FROM pages
),
ruled AS (
    SELECT parsed.*, arg_max(rule, length(rule)) AS rule, arg_max(verdict, length(rule)) AS verdict
    FROM parsed LEFT JOIN rules
        ON ends_with('.' || host, '.' || split_part(rule, '/', 1)) AND starts_with(path, regexp_extract(rule, '/.*'))
    GROUP BY ALL
),
links(source, target) AS (
    SELECT address, regexp_replace(host, '^(.*@)?((www|m)\.)?|\.?(:80|:443)?$', '', 'g')
        || coalesce(nullif(regexp_replace(path, '(/index\.(html?|php)|\.html?|/)$', ''), ''), '/')
        || regexp_replace(regexp_replace(query, '[?&](utm_\w+|fbclid|gclid|msclkid)=[^&]*', '', 'g'), '^&', '?')
    FROM parsed WHERE host != ''
),
neighbours AS (SELECT source, target FROM links UNION SELECT target, source FROM links),
tainted(address) AS (
    SELECT source FROM neighbours JOIN rules
        ON ends_with('.' || split_part(source, '/', 1), '.' || split_part(rule, '/', 1))
        AND starts_with(regexp_extract(source, '/[^?]*'), regexp_extract(rule, '/.*'))
    GROUP BY source HAVING arg_max(verdict, length(rule)) = 'block'
    UNION SELECT target FROM neighbours JOIN tainted ON source = address
)
SELECT page_id, host, path, rule,
    coalesce(verdict, if(address IN (SELECT address FROM tainted), 'block', 'allow')) AS verdict
FROM ruled
"""

# Reference query for ``nearest_vectors``.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id, list_dot_product(asking.weights, other.weights)::BIGINT AS score
    FROM vectors AS asking JOIN vectors AS other ON asking.vec_id % 50 = 0 AND asking.vec_id != other.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""

# Reference query for the ``license_labels`` columns that describe exact matches of ``BASE_PHRASES``.
BASE_LICENSES_SQL = r"""
WITH phrases(label, phrase) AS (
    VALUES ('mit', 'under the mit license'), ('apache-2', 'apache license version 2'), ('cc-by-nc', 'cc by nc')
),
split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
following AS (
    SELECT doc_id, place - 1 AS place,
        string_agg(word || ' ', '') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 3 FOLLOWING)
            AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
),
places AS (SELECT doc_id, place, label FROM following JOIN phrases ON starts_with(run, phrase || ' '))
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id)
GROUP BY doc_id, n_words
"""

# Reference query for ``hard_negative_triples`` on ``embeddings``.
HARD_NEGATIVE_TRIPLES_SQL = """
WITH vectors AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE label NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS alike,
        list_dot_product(anchor.weights, other.weights)::BIGINT AS score
    FROM vectors AS anchor JOIN vectors AS other ON anchor.vec_id % 50 = 0 AND anchor.vec_id != other.vec_id
),
positives AS (
    SELECT anchor_id, vec_id AS positive_id, score AS positive_score FROM scored WHERE alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positive_id,
    (row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id AS negative_id, positive_score, score AS negative_score
FROM positives JOIN scored USING (anchor_id)
WHERE NOT alike AND 100 * score BETWEEN 50 * positive_score AND 95 * positive_score
QUALIFY rank <= 3
"""


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``table_dir`` with enough partitions to use all cores."""
    return ensure_min_parallelism(spark.read.parquet(f"{table_dir}/{name}.parquet"))


def tokenize_with_defaults(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run ``tokenize_and_chunk`` with the default tokenizer. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_NAME}"
    return tokenize_and_chunk(docs, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS)


def substring_dedup(spark: SparkSession, table_dir: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents; return total and removed word counts and a digest of the rest."""
    deduplicated_df = remove_duplicate_spans(read_table(spark, table_dir, "documents"))
    return deduplicated_df.selectExpr(
        "doc_id", "n_removed", evaluate_once(f"{WORDS} AS kept")
    ).selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(array_join(kept, ' '), 256) AS kept_sha256",
    )


def simhash_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 4)."""
    groups_df = group_near_duplicates(read_table(spark, table_dir, "documents"))
    return groups_df.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def secret_findings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each candidate secret's position, a digest of its value, and the random forest's score and prediction."""
    model = secret_scan.fit_secret_model(generate_synthetic_findings(spark))
    candidates_df = secret_scan.find_candidates(
        read_table(spark, table_dir, "documents"), model, path="source"
    )
    return candidates_df.selectExpr(
        "doc_id",
        "start",
        "length(value) AS length",
        "sha2(value, 256) AS value_sha256",
        "score",
        f"score >= {secret_scan.MIN_SCORE} AS is_secret",
    )


def quality_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fit a quality model on the corpus and return each document's score and whether it passes the filter."""
    docs = read_table(spark, table_dir, "documents")
    scored_df = docs.select(
        "doc_id",
        quality.quality_score("text", quality.fit_quality_model(docs)).alias("score"),
    )
    return scored_df.selectExpr("*", f"score >= {quality.MIN_SCORE} AS keep")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and return digests of each one's turns and loss span text."""
    turns_expr = evaluate_once(
        f"{parse_turns('formatted', open_role='open_role')} AS turns"
    )
    chats_df = format_conversations(turns).selectExpr(
        "*", "part = 0 AND is_last AS is_whole", turns_expr
    )
    parsed_df = chats_df.selectExpr(
        "conv_id",
        "part",
        "is_whole",
        "size(turns) AS n_turns",
        r"concat_ws('', transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))) AS said",
        f"array_join({extract_loss_span_texts('formatted', 'loss_spans')}, '') AS loss",
        "length(formatted) AS formatted_chars",
    )
    # SHA-256 digests cannot be merged, so the parts of a very long conversation are concatenated, only for hashing.
    concat_aggs = exprs(
        *(
            f"listagg({name}) WITHIN GROUP (ORDER BY part) AS {name}"
            for name in ("said", "loss")
        )
    )
    multipart_df = (
        parsed_df.filter("NOT is_whole")
        .groupBy("conv_id")
        .agg(*concat_aggs, *sum_columns("n_turns", "formatted_chars"))
    )
    conversations_df = (
        parsed_df.filter("is_whole").drop("part", "is_whole").unionByName(multipart_df)
    )
    return conversations_df.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(said, 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
    )


def url_verdicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page's URL, following aliases declared in its HTML or inferred from the URL."""
    pages = read_table(spark, table_dir, "pages")
    verdicts_df = apply_url_rules(
        pages,
        build_rule_table(spark, URL_RULES),
        extract_page_links(pages).union(infer_canonical_links(pages)),
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def archived_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read them back through the index, and return record and payload metadata."""
    pages = read_table(spark, table_dir, "pages")
    archive_dir = new_scratch_path(spark)
    write_archive(pages, archive_dir)
    return read_captures(pages, archive_dir).selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        f"{payload_digest('payload')} AS payload_digest",
        "record_type",
        "refers_to",
    )


def nearest_vectors(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for every 50th embedding, quantized to steps of 1/256."""
    vectors = quantize(read_table(spark, table_dir, "embeddings"), scale=256)
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def packed_pieces(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return a checksum of each document chunk's token ids and its position in a packed 1,024-token sequence."""
    chunks_df = tokenize_with_defaults(read_table(spark, table_dir, "documents"))
    return pack(chunks_df.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"))


def benchmark_leaks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each contaminated (document, benchmark item) pair with the matched fractions of question and answer."""
    return find_leaks(
        read_table(spark, table_dir, "documents"),
        split_question_answer(read_table(spark, table_dir, "benchmark")),
    )


def license_labels(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each document's exact ``BASE_PHRASES`` match positions and labels, all labels, and best match score."""
    is_base_match = f"own -> own.edits = 0 AND own.phrase IN ({', '.join(map(literal, BASE_PHRASES))})"
    labelled_df = label_licenses(
        read_table(spark, table_dir, "documents").select("doc_id", "text")
    )
    return labelled_df.selectExpr(
        "*", f"filter(notices, {is_base_match}) AS base"
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(licenses, ',') AS labels",
        "nvl(array_max(notices.score), 0D) AS score",
    )


def hard_negative_triples(embeddings: DataFrame) -> DataFrame:
    """Mine five positives with three hard negatives each for every 50th labelled embedding, quantized to 1/256."""
    vectors = quantize(embeddings, 256, "label")
    return mine_hard_negatives(vectors.filter("vec_id % 50 = 0"), vectors)


def run_digests(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, its longest run, and digests of all runs and the collapsed text."""
    longest_run_sql = "array_min(transform(runs, run -> named_struct('order', -run.length, 'run', run))).run AS longest"
    serialized_runs_sql = r"transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n'))"
    collapsed_df = collapse_runs(docs.select("doc_id", "text")).selectExpr(
        "*", longest_run_sql
    )
    return collapsed_df.selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "longest.*",
        "1000 * longest.length div longest.period AS exponent_milli",
        f"sha2(array_join({serialized_runs_sql}, ''), 256) AS runs_sha256",
        f"sha2(array_join({WORDS}, ' '), 256) AS collapsed_sha256",
    )
