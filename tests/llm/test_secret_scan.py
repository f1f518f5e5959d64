"""Tests that credentials are redacted and similar non-secrets are preserved. All keys and passwords are fake."""

import random
import re
import string

import pytest
import regex
from pyspark.ml.linalg import Vectors

from deckmeet.llm import queries, secret_scan
from deckmeet.llm.secret_examples import generate_synthetic_findings
from deckmeet.llm.secret_scan import (
    REDACTED,
    SecretModel,
    find_candidates,
    fit_secret_model,
    redact_secrets,
)
from tests.builders import make_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_docs_df,
    get_physical_plan,
    generate_prose,
    run_corpus_sql,
    with_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


def drawn(length, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(length).choices(alphabet, k=length))


HEX_TOKEN = drawn(40, "0123456789abcdef")
PEM_KEY_TYPE = "RSA PRIVATE KEY"


def make_pem_key_prefix(length, line_break="\n"):
    body = drawn(length, string.ascii_letters + string.digits + "+/")
    return line_break.join(
        [f"-----BEGIN {PEM_KEY_TYPE}-----", *re.findall(".{1,64}", body)]
    )


# (template, secret) pairs. Each template has a placeholder for its secret.
SECRETS = [
    ('api_token = "{}" # rotate', HEX_TOKEN),
    (
        "export AWS_ACCESS_KEY_ID={}\n",
        "AKIA" + drawn(16, string.ascii_uppercase + "234567"),
    ),
    ("I pasted {} by mistake.", "ghp_" + drawn(36)),
    ("Authorization: Bearer {}", f"eyJ{drawn(20)}.eyJ{drawn(50)}.{drawn(43)}"),
    ("mysql://root:{}@db.internal/app", drawn(14)),
    ('{{"password": "{}"}}', "q7!Lx9#vB2"),
    (
        "id_rsa:\n{}\nThanks",
        f"-----BEGIN {PEM_KEY_TYPE}-----\n{drawn(64)}\n{drawn(63)}=\n-----END {PEM_KEY_TYPE}-----",
    ),
    ("{}\nThanks", f"{make_pem_key_prefix(400_000)}\n-----END {PEM_KEY_TYPE}-----"),
    ("cut off:\n{}", make_pem_key_prefix(1605)),
    ("{}\nThat was all I got.", make_pem_key_prefix(640)),
    ('{{"private_key": "{}"}}', make_pem_key_prefix(330, r"\n")),
    ("https://api.example.com/v1?format=json&token={}", "ghp_" + drawn(36)),
    ("https://example.com/?user=bob&api_key={}&page=2", drawn(32)),
    ("https://example.com/hooks/2024/{}/status", "ghp_" + drawn(36)),
    ("redis://:{}@cache.internal", drawn(500)),
    ("Cookie: jwe={}", ".".join([f"eyJ{drawn(20)}", *map(drawn, range(30, 38))])),
    ("DB_PASSWORD={}", "hunter2"),
    ('key = "the default login with password={} for this test server"', "hunter2"),
    ("SECRET_KEY_BASE={}", HEX_TOKEN),
    ("mysql --password={}", drawn(12, string.ascii_letters)),
    ('password = "{}"', "correcthorsebattery"),
    ("passphrase: '{}'", "correct horse battery staple"),
    ("db:\n  password: {}\n  port: 5432", "swordfish"),
    ("JAVA_OPTS=-Ddb.password={} -Xmx1g", "Tr0ub4dor&3"),
]
NON_SECRETS = [
    "DB_PASSWORD=${DB_PASSWORD}",
    "Fetch sk-learn-compatible-estimators with hf_hub_download(repo).",
    'password = os.environ["PASSWORD"]',
    "Password: choose something long. The key is practice.",
    f'token = "{REDACTED}", key=5, password: null',
    f"A key file starts with -----BEGIN {PEM_KEY_TYPE}----- and must be kept safe.",
    "https://example.com/search?format=json&query=weather&page=2",
    f"Fixed in commit {HEX_TOKEN}.",
    'api_key = "YOUR_API_KEY_HERE"',
    "password = request.form.get_value",
    "token: xxxxxxxxxxxxxxxxxxxxxxxx",
    "request id: 123e4567-e89b-12d3-a456-426614174000",
    "class AbstractSessionFactoryProvider extends Base",
    "Order 4000123412341234 has shipped. Note: unfortunately late.",
    "See https://example.com/blog/2024/article-index-17 for more.",
]


@pytest.fixture(scope="module")
def forest(spark):
    return secret_scan.train_forest(generate_synthetic_findings(spark))


@pytest.fixture(scope="module")
def model(forest):
    return secret_scan.compile_forest(forest)


def test_compiled_forest_matches_trained_tree_predictions(spark, forest, model):
    findings = generate_synthetic_findings(spark, 74, seed=2).selectExpr(
        "struct(value, before, after, path) AS finding"
    )
    rows = findings.selectExpr(
        secret_scan.features("finding"), model.score("finding")
    ).collect()
    trees = forest.trees
    for features, score in rows:
        assert score == sum(
            tree.predict(Vectors.dense(features)) for tree in trees
        ) / len(trees)
    assert len({score for _, score in rows}) > 3


def test_classifies_held_out_findings(spark, model):
    findings = generate_synthetic_findings(spark, 2000, seed=1).selectExpr(
        "*", "struct(value, before, after, path) AS finding"
    )
    predictions = findings.selectExpr(
        "is_secret", f"int({model.score('finding')} >= 0.5) AS flagged"
    )
    positive_rates = dict(
        collect_sorted_rows(predictions.groupBy("is_secret").avg("flagged"))
    )
    assert positive_rates[True] > 0.97 and positive_rates[False] < 0.03


def test_redacts_secrets_and_preserves_other_content(spark, model):
    long_text = generate_prose(random.Random(1), 50_000)
    clean_rows = [
        *enumerate(NON_SECRETS),
        (None, None),
        (0, ""),
        (0, ""),
        (None, long_text),
        (1, "x" * 200_000),
    ]
    cases = [
        *SECRETS,
        SECRETS[0],
        (long_text + ' secret="{}"', HEX_TOKEN),
        ('key="{0}" and ' * 3000, HEX_TOKEN),
    ]
    docs = make_docs_df(
        spark,
        [*clean_rows, *((7, template.format(secret)) for template, secret in cases)],
    )
    result = redact_secrets(
        with_conflicting_columns(docs), model, path="source"
    ).toArrow()
    redacted_rows = [(7, template.format(REDACTED)) for template, _ in cases]
    assert collect_sorted_rows(result, "doc_id", "text") == sort_rows(
        clean_rows + redacted_rows
    )
    assert_conflicting_columns_preserved(result)


def test_candidates_include_offset_and_context(spark, model):
    text = f'é😀 token = "{HEX_TOKEN}", commit {HEX_TOKEN}'
    docs = make_df(
        spark,
        "doc_id bigint, text string, file string",
        [(1, text, None), (2, None, "a"), (3, "plain", "b")],
    )
    candidates = find_candidates(with_conflicting_columns(docs), model, path="file")
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(candidates))
    assert collect_sorted_rows(
        candidates.selectExpr(
            "doc_id", "start", "value", "before", "after", "score >= 0.5"
        )
    ) == [
        (
            1,
            text.index(HEX_TOKEN),
            HEX_TOKEN,
            'é😀 token = "',
            f'", commit {HEX_TOKEN}'[:48],
            True,
        ),
        (
            1,
            text.rindex(HEX_TOKEN),
            HEX_TOKEN,
            f'{HEX_TOKEN}", commit '[-48:],
            "",
            False,
        ),
    ]


def test_redacts_secret_when_key_name_is_also_a_candidate(spark, model):
    cases = [
        ("OAUTH2_CLIENT_SECRET={}", HEX_TOKEN),
        ('awsSecretAccessKey = "{}"', drawn(40)),
    ]
    docs = make_docs_df(
        spark,
        [
            (doc_id, template.format(secret))
            for doc_id, (template, secret) in enumerate(cases)
        ],
    )
    expected = [
        (doc_id, template.format(REDACTED))
        for doc_id, (template, _) in enumerate(cases)
    ]
    assert (
        collect_sorted_rows(redact_secrets(docs, model), "doc_id", "text") == expected
    )


def test_overlapping_candidates_and_redactions_match_reference_scanner(spark):
    fragments = [
        HEX_TOKEN,
        drawn(16),
        "=12345678",
        "://a:bcde@",
        "é😀",
        generate_prose(random.Random(2), 12),
        make_pem_key_prefix(70),
        "ghp_",
    ]
    fragments += ["&token=", "pwd: '", *"'\n ,/", " ", " "]
    rng = random.Random(2)
    length_model = SecretModel(("if(x[0] % 3 = 0, 0D, 1D)", "0D"), ("word",))
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(60)
    ] + ["=12345678," * 20]
    expected_candidates = []
    redacted_rows = []
    patterns = [
        regex.compile(pattern, regex.ASCII) for pattern in secret_scan.PATTERNS.values()
    ]
    for doc_id, text in enumerate(texts):
        spans = {
            match.span(1) for pattern in patterns for match in pattern.finditer(text)
        }
        expected_candidates += [
            (doc_id, start, text[start:stop], text[:start][-48:], text[stop:][:48])
            for start, stop in spans
        ]
        secret_offsets = {
            offset
            for start, stop in spans
            if (stop - start) % 3
            for offset in range(start, stop)
        }
        masked = "".join(
            "\0" if offset in secret_offsets else char
            for offset, char in enumerate(text)
        )
        redacted_rows.append((doc_id, re.sub("\0+", REDACTED, masked)))
    docs = make_docs_df(spark, enumerate(texts))
    assert collect_sorted_rows(
        find_candidates(docs, length_model),
        "doc_id",
        "start",
        "value",
        "before",
        "after",
    ) == sorted(expected_candidates)
    # Only one of the two trees votes positive, so each secret scores exactly at the threshold.
    assert (
        collect_sorted_rows(redact_secrets(docs, length_model, min_score=0.5))
        == redacted_rows
    )
    assert len(expected_candidates) > 200


def test_model_learns_path_features_from_labelled_findings(spark):
    labels_by_path = {".env": True, "tests/a.py": False}
    train_rows = [
        (drawn(length), "key=", None, *path_label)
        for length in range(20, 70)
        for path_label in labels_by_path.items()
    ]
    custom_model = fit_secret_model(
        make_df(
            spark,
            FINDINGS_SCHEMA,
            [*train_rows, (None, "", "", "", True), (HEX_TOKEN, "", "", None, None)],
        )
    )
    docs = make_df(
        spark,
        "text string, file string",
        [(f"key={drawn(80)}", file) for file in ("prod/.env", "test_b.py")],
    )
    assert collect_sorted_rows(
        redact_secrets(docs, custom_model, path="file"), "file", "text"
    ) == [
        ("prod/.env", f"key={REDACTED}"),
        ("test_b.py", f"key={drawn(80)}"),
    ]


def test_empty_tables(spark, model):
    empty_df = make_docs_df(spark, [])
    assert (
        collect_sorted_rows(find_candidates(empty_df, model))
        == collect_sorted_rows(redact_secrets(empty_df, model))
        == []
    )
    with pytest.raises(ValueError, match="no labelled findings"):
        fit_secret_model(make_df(spark, FINDINGS_SCHEMA, []))


def test_secret_findings_query_flags_assigned_tokens_but_not_long_numbers(
    spark, sample_tables
):
    table_dir = f"{sample_tables}/sf0.01"
    sql = """SELECT doc_id, sha256(unnest(regexp_extract_all(text, '(?i)token = "([0-9a-f]+)"', 1))) FROM documents"""
    findings = collect_sorted_rows(
        queries.secret_findings(spark, table_dir), "is_secret", "doc_id", "value_sha256"
    )
    assert [row[1:] for row in findings if row[0]] == collect_sorted_rows(
        run_corpus_sql(table_dir, sql)
    )
    assert not all(row[0] for row in findings)
