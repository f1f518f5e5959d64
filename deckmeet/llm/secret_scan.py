"""Detect and redact credentials, using a random forest to filter out false positives.

Several broad regexes extract candidates, which may overlap. An MLlib random forest trained on labelled findings scores
each candidate on its length, character transitions, dictionary coverage, document path and surrounding words. Overlaps
are merged only after scoring, so a false positive cannot mask a secret nested inside it. The trees are compiled to SQL,
so a scan is a single projection in the JVM, with no shuffle and no join back to the documents.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deckmeet.functions import let, evaluate_once
from deckmeet.llm.columns import (
    literal,
    restore_columns,
    prefix_sums,
    stash_columns,
    span_gaps,
)

MAX_TRAINING_ROWS = 50_000
NUM_TREES = 25
MAX_DEPTH = 12
MIN_SCORE = 0.5
CONTEXT_CHARS = 48
REDACTED = "[SECRET]"

_TEXT_BYTES_SQL = "binary(make_valid_utf8(text))"
_MAX_CHAR_BYTES = 4

# Words that are common in identifiers, placeholders and URLs, but rare in keys.
DICTIONARY = """
abstract access account admin and api app application article auth base blog buffer build cache change class client
code config connection content context create data default delete demo docs dummy element enter env error event
example factory fake false field file for format from function get handler header here home http image index input
insert item key list load local login manager message model name new news none null number object page pass
password path placeholder post private product provider public read redacted replace request required response
result sample search secret server service session set settings source static string style test text the this time
todo token true type undefined update url user util value version view with word write your
""".split()

# Context keywords: those that indicate a credential before a value, and those that indicate a non-secret near it.
PASSWORD_WORDS = "password passwd passphrase pwd _pass secret".split()
SECRET_WORDS = (
    PASSWORD_WORDS
    + "token key credential credentials bearer basic authorization auth".split()
)
HARMLESS_WORDS = """
checksum commit digest etag example hash id integrity md5 order public revision sample sha sha1 sha256 sha512 uuid
version
""".split()

# Path substrings that indicate sample content and live configuration, respectively.
SAMPLE_PATHS = "test example sample fixture mock doc readme tutorial lock".split()
CONFIG_PATHS = "env config credential secret settings deploy prod".split()

# Prefixes of well-known API keys, JWTs and private key files.
KEY_PREFIXES = """
AKIA ASIA AIza ghp_ gho_ ghs_ github_pat_ glpat- hf_ npm_ sk- sk_live_ xoxb- xoxp- eyJ -----BEGIN
""".split()


def _regex_alternation(words: Sequence[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, sorted(words, key=len, reverse=True)))})"


_TERMINATED_KEY_BODY = r"(?:[^-]++|-(?!----))*+-----END [A-Z0-9 ]*+-----"
# Headers and base64 lines, possibly quoted or with escaped newlines, followed by an optional short, truncated line.
_UNTERMINATED_KEY_BODY = (
    r"""(?:(?:[\s"',>#*]|\+\s|\\[nr])*+(?:(?:Proc-Type|DEK-Info|Version|Comment): [^\n\\]*+|[A-Za-z0-9+/=]{16,}+))++"""
    r"""(?:(?:\s*\n[ \t]*+|\\n)[A-Za-z0-9+/=]++(?![ ,] ?[a-z]))?"""
)
_DOTTED_PARTS = r"(?:\.[\w-]{10,}+)*+={0,2}"
# An ampersand ends an unquoted value only if it starts the next URL query parameter.
_UNQUOTED = r"""(?:[^\s"',;&]|&(?!amp;|[\w.%-]++=))"""
_QUOTED = r"""(?<=")(?:[^"\\\n]++|\\.)++(?=")|(?<=')(?:[^'\\\n]++|\\.)++(?=')"""
# Leave the password in user:password@host to the URL password pattern, which stops before the host.
_NOT_URL_CREDENTIALS = rf"(?<!://[^\s:/]{{0,{CONTEXT_CHARS}}}:(?=[^\s/]+@))"
# Matching the operator and then looking behind for the keyword is much faster than trying every keyword at every offset.
_SECRET_ASSIGNMENT = rf"""(?:[=:]| is )(?<=(?i:{_regex_alternation(SECRET_WORDS)})["']?[ \t]{{0,{CONTEXT_CHARS}}}(?:[=:]| is ))"""

# Each pattern has one capture group, the candidate, which ends where the match ends. Candidate length is unbounded.
PATTERNS = {
    "key file": rf"(-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----(?:{_TERMINATED_KEY_BODY}|{_UNTERMINATED_KEY_BODY}))",
    "password in a URL": r"""://[^\s:/]*+:([^\s/"'<>]+)(?=@)""",
    "announced value": rf"{_SECRET_ASSIGNMENT}[=>]?+[ \t]*+({_UNQUOTED}++)",
    "announced quote": rf"""{_SECRET_ASSIGNMENT}[=>]?+[ \t]*+["']({_QUOTED}|{_UNQUOTED}++)""",
    "assigned value": rf"""[=:]{_NOT_URL_CREDENTIALS} ?+["']?+(?!/|\w{{1,9}}://)({_UNQUOTED}{{8,}}+)""",
    "known prefix": rf"(?<![A-Za-z0-9])({_regex_alternation(KEY_PREFIXES)}[\w-]{{12,}}+{_DOTTED_PARTS})",
    "long token": rf"(?<![\w+/-])(?=[\w+/-]{{16}})(?=[\w+/-]*?(?:\d|[a-z][A-Z]|[A-Z]{{20}}))([\w+/-]++{_DOTTED_PARTS})",
}


class SecretModel(NamedTuple):
    """A compiled forest: one SQL expression per tree over the feature array ``x``, and the training dictionary."""

    trees: tuple[str, ...]
    dictionary: tuple[str, ...]

    def score(self, finding: str) -> str:
        """Build SQL for the fraction of trees that classify a finding as a secret.

        ``finding`` is SQL for a struct of ``value``, ``before``, ``after`` and ``path``.
        """
        votes = f"aggregate(array({', '.join(self.trees)}), 0D, (votes, vote) -> votes + vote)"
        return let(
            "x", features(finding, self.dictionary), f"{votes} / {len(self.trees)}"
        )


def fit_secret_model(
    findings: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    dictionary: Sequence[str] = DICTIONARY,
    seed: int = 0,
) -> SecretModel:
    """Train on ``value``, ``before``, ``after`` and ``path`` from ``find_candidates``, with ``is_secret`` as the label.

    Uses at most ``max_rows`` distinct findings, sampled by hash. Findings without a value or a label are dropped.
    Raises ``ValueError`` if none remain.
    """
    return compile_forest(
        train_forest(findings, max_rows, dictionary, seed), dictionary
    )


def train_forest(
    findings: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    dictionary: Sequence[str] = DICTIONARY,
    seed: int = 0,
) -> RandomForestClassificationModel:
    """Train the MLlib random forest used by ``fit_secret_model``."""
    labelled = findings.filter("value != '' AND is_secret IS NOT NULL")
    labelled = labelled.selectExpr(
        "struct(value, before, after, path) AS finding", "double(is_secret) AS label"
    )
    sample = labelled.distinct().orderBy(F.xxhash64("finding", "label")).limit(max_rows)
    feature_vector = array_to_vector(F.expr(features("finding", dictionary)))
    training_data = sample.select(feature_vector.alias("features"), "label").cache()
    classifier = RandomForestClassifier(
        numTrees=NUM_TREES,
        maxDepth=MAX_DEPTH,
        minInstancesPerNode=3,
        featureSubsetStrategy="0.5",
        seed=seed,
    )
    try:
        if not training_data.count():
            raise ValueError("there are no labelled findings to learn from")
        return classifier.fit(training_data)
    finally:
        training_data.unpersist()


def compile_forest(
    forest: RandomForestClassificationModel, dictionary: Sequence[str] = DICTIONARY
) -> SecretModel:
    """Compile a forest's trees to SQL. ``dictionary`` must be the one used for training."""
    trees = (
        _tree_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in forest.trees
    )
    return SecretModel(tuple(trees), tuple(dictionary))


def find_candidates(
    docs: DataFrame, model: SecretModel, path: str = "NULL"
) -> DataFrame:
    """Return one row per distinct span matched by any of the ``PATTERNS``. Null and empty texts produce no rows.

    The columns are ``doc_id``, ``start`` (0-based character offset), ``value``, its context ``before`` and ``after``,
    ``path`` and the model's ``score``. ``path`` is SQL for a document's file path or source, and may be null. Each row
    is scanned independently and in full, even if its id is null or duplicated. Other columns are ignored, and empty
    input gives empty output.
    """
    scanned = _scan_texts(
        docs.selectExpr("doc_id", "text", f"string({path}) AS path"), model
    )
    candidates = scanned.selectExpr(
        "doc_id",
        "inline(arrays_zip(spans, findings, scores)) AS (span, finding, score)",
    )
    return candidates.selectExpr(
        "doc_id", "span.chars_before AS start", "finding.*", "score"
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    path: str = "NULL",
    min_score: float = MIN_SCORE,
    replacement: str = REDACTED,
) -> DataFrame:
    """Replace candidates in ``text`` that score at least ``min_score``, merging overlapping and adjacent ones.

    All rows and other columns are preserved. Each row is scanned independently and in full, regardless of length or
    duplicates. Texts without secrets, including null and empty ones, are unchanged. Empty input gives empty output.
    """
    kept_segments = f"transform({span_gaps('secrets', 'length(bytes)')}, gap -> {_byte_slice_sql('gap.start', 'gap.stop')})"
    redacted = let(
        "bytes", _TEXT_BYTES_SQL, f"array_join({kept_segments}, {literal(replacement)})"
    )
    secrets = f"filter(spans, (span, at) -> scores[at] >= {min_score})"
    text = let("secrets", secrets, f"if(size(secrets) > 0, {redacted}, text)")
    scanned = _scan_texts(stash_columns(docs, "text", f"string({path}) AS path"), model)
    return restore_columns(scanned.withColumn("text", F.expr(text)), docs, "text")


def features(finding: str, dictionary: Sequence[str] = DICTIONARY) -> str:
    """Build SQL for a finding's feature array."""
    value = f"{finding}.value"
    length = f"length({finding}.value)"
    before, after, path = (
        f"lower(nvl({finding}.{field}, ''))" for field in ("before", "after", "path")
    )
    url_user_regex = rf"(?:://[^ :/]*|[^ :/]{{{CONTEXT_CHARS - 3}}}):\z"
    secret_regex, password_regex = (
        rf"{_regex_alternation(words)}(?: is)?[^a-z0-9]+\z|{url_user_regex}"
        for words in (SECRET_WORDS, PASSWORD_WORDS)
    )
    harmless_regex = f"(?<![a-z]){_regex_alternation(HARMLESS_WORDS)}(?![a-z])"
    frequency_patterns = (r"(.)(?=\1)", "[0-9]", "[A-Z]", "[-_./:<>(){}]", " ")
    indicator_patterns = (
        (value, f"^{_regex_alternation(KEY_PREFIXES)}"),
        (value, r"^(?:[<{\[]|[$%][{(]|\$[A-Za-z_]++\z|[\w.]++[(\[])"),
        (path, _regex_alternation(SAMPLE_PATHS)),
        (path, _regex_alternation(CONFIG_PATHS)),
        (before, secret_regex),
        (before, password_regex),
        (before, url_user_regex),
        (
            before,
            rf"""{_regex_alternation(SECRET_WORDS)}(?:\d|[_-]\w++)?["']? *+[=:][^a-z0-9]*\z""",
        ),
        (before, rf"{harmless_regex}[^a-z0-9]+\z"),
        (f"concat({before}, ' ', {after})", harmless_regex),
        (before, r"[=:][^a-z0-9]{0,6}\z"),
        (before, r"""["']\z"""),
        (before, r"\S=\z"),
        (after, r"^[,.]? [a-z]"),
    )
    feature_exprs = (
        length,
        f"(regexp_count({value}, '[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+') - 1) / {length}",
        f"1 - length(regexp_replace(lower({value}), {literal(_regex_alternation(dictionary))}, '')) / {length}",
        *(
            f"regexp_count({value}, {literal(pattern)}) / {length}"
            for pattern in frequency_patterns
        ),
        *(f"{text} RLIKE {literal(pattern)}" for text, pattern in indicator_patterns),
    )
    return f"array({', '.join(f'double({expr})' for expr in feature_exprs)})"


def _scan_texts(texts: DataFrame, model: SecretModel) -> DataFrame:
    """Add the array columns ``spans`` (with ``start`` and ``stop`` as byte offsets), ``findings`` and ``scores``."""
    patterns = dict(enumerate(PATTERNS.values()))
    extract_exprs = (
        f"regexp_extract_all(text, {literal(pattern)}, 1) AS found_{i}"
        for i, pattern in patterns.items()
    )
    matches = ", ".join(
        _candidates_with_segments_sql(f"found_{i}", pattern)
        for i, pattern in patterns.items()
    )
    byte_ends, char_ends = (
        let(
            "sizes",
            f"transform(hits.passed, passed -> bigint({length_fn}(passed)))",
            prefix_sums("sizes"),
        )
        for length_fn in ("octet_length", "length")
    )
    span = """named_struct(
        'start', stops[at] - octet_length(value), 'stop', stops[at], 'chars_before', ends[at] - length(value))"""
    pattern_spans = let(
        "stops",
        byte_ends,
        let("ends", char_ends, f"transform(hits.found, (value, at) -> {span})"),
    )
    sorted_spans = f"sort_array(flatten(transform(array_compact(array({matches})), hits -> {pattern_spans})))"
    spans = let(
        "ordered",
        sorted_spans,
        "filter(ordered, (span, at) -> at = 0 OR span != ordered[at - 1])",
    )
    context_bytes = _MAX_CHAR_BYTES * CONTEXT_CHARS
    finding = f"""named_struct(
        'value', {_byte_slice_sql("span.start", "span.stop")},
        'before', right({_byte_slice_sql(f"greatest(span.start - {context_bytes}, 0)", "span.start")}, {CONTEXT_CHARS}),
        'after', left({_byte_slice_sql("span.stop", f"span.stop + {context_bytes}")}, {CONTEXT_CHARS}),
        'path', path)"""
    findings = let(
        "bytes",
        f"if(size(spans) > 0, {_TEXT_BYTES_SQL}, NULL)",
        f"transform(spans, span -> {finding})",
    )
    return (
        texts.selectExpr("*", evaluate_once(*extract_exprs))
        .selectExpr("*", evaluate_once(f"{spans} AS spans"))
        .selectExpr("*", evaluate_once(f"{findings} AS findings"))
        .selectExpr(
            "*",
            evaluate_once(
                f"transform(findings, finding -> {model.score('finding')}) AS scores"
            ),
        )
    )


def _candidates_with_segments_sql(candidates: str, pattern: str) -> str:
    """Build SQL for a struct of a pattern's candidates and text segments, or null if there are no candidates.

    ``found`` holds the candidates, and ``passed`` the text from the end of one candidate to the end of the next.
    """
    segments = f"regexp_extract_all(text, {literal(rf'\G(?s:.*?){pattern}')}, 0)"
    return f"if(size({candidates}) > 0, named_struct('found', {candidates}, 'passed', {segments}), NULL)"


def _byte_slice_sql(start: str, stop: str) -> str:
    """Build SQL to slice the text's ``bytes``. Slicing by character would rescan the text from the start each time."""
    return f"string(substring(bytes, int({start}) + 1, int({stop} - ({start}))))"


def _tree_sql(lines: Iterator[str]) -> str:
    """Parse the next subtree of an MLlib tree's debug string into nested SQL conditionals."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return f"{line.split()[-1]}D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left = _tree_sql(lines)
    _ = next(lines)
    right = _tree_sql(lines)
    return f"if(x[{feature}] <= {threshold}D, {left}, {right})"
