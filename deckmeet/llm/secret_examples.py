"""Labelled findings for bootstrapping a secret model until reviewed findings from the target corpus are available.

All values are synthetic. They are derived from hashes of row numbers and follow the public formats of credentials
and of common false positives.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from deckmeet.llm.columns import literal
from deckmeet.llm.secret_scan import (
    DICTIONARY,
    HARMLESS_WORDS,
    KEY_PREFIXES,
    PASSWORD_WORDS,
    REDACTED,
    SECRET_WORDS,
)

DEFAULT_NUM_EXAMPLES = 12_000

_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX = string.hexdigits[:16]
_QUOTED_ASSIGNMENTS = (' = "', '="', '": "', " = '", ": '")
_ASSIGNMENTS = (*_QUOTED_ASSIGNMENTS, "=", "=", " = ", ": ", " ")
_PROSE_PREFIXES = (
    "",
    "see ",
    "and so on. ",
    "as in\n",
    "we then use ",
    "of the ",
    "example.com/v1?id=7&",
)
_NEUTRAL_WORDS = ("name", "title", "note", "class", "href", "type", "status", "contact")
_TRAILING_CONTEXTS = (
    "",
    '"\n',
    '", ',
    " and then",
    ";\n",
    ". The",
    " (example)",
    "&page=2",
)
_CONNECTION_URL_PREFIX = literal("postgres://service:")
_PATHS = (
    "",
    "",
    "",
    "web",
    "src/main.py",
    ".env",
    "config/prod.yml",
    "tests/test_api.py",
    "docs/readme.md",
)
_PLACEHOLDERS = (
    "${%s}",
    "$%s",
    "{{ %s }}",
    "{%s}",
    "%%(%s)s",
    "get_%s(",
    "os.environ[",
    "null",
    "None",
    "true",
    REDACTED,
)


class _ExampleTemplate(NamedTuple):
    """SQL expressions that generate a value and its surrounding context."""

    value: str
    before: str
    after: str = "following"


def generate_synthetic_findings(
    spark: SparkSession, num_rows: int = DEFAULT_NUM_EXAMPLES, seed: int = 0
) -> DataFrame:
    """Generate training data for ``fit_secret_model``. Each seed gives different findings from the same templates."""
    template_exprs = [
        f"struct({value} AS value, {before} AS before, {after} AS after, {is_secret} AS is_secret)"
        for is_secret, templates in (
            (True, _keys() + _password_templates()),
            (False, _hard_negative_templates()),
        )
        for value, before, after in templates
    ]
    when_clauses = " ".join(
        f"WHEN {index} THEN {template_expr}"
        for index, template_expr in enumerate(template_exprs)
    )
    seeds_df = spark.range(num_rows, numPartitions=1).selectExpr(
        f"id % {len(template_exprs)} AS kind", f"xxhash64({seed}, id) AS draw"
    )
    contexts_df = seeds_df.selectExpr(
        "*",
        f"{_assignment_prefix_sql(SECRET_WORDS, _ASSIGNMENTS)} AS announced",
        f"{_assignment_prefix_sql(['secret_key_base', 'api_key_prod', 'token2'], _ASSIGNMENTS[:-1])} AS hinted",
        f"{_assignment_prefix_sql([*HARMLESS_WORDS, 'key_id', 'password_hash'], _ASSIGNMENTS)} AS disclaimed",
        f"{_assignment_prefix_sql(_NEUTRAL_WORDS, _ASSIGNMENTS)} AS assigned",
        f"{_random_literal_sql(_PROSE_PREFIXES, 1)} AS bare",
        f"{_random_literal_sql(_TRAILING_CONTEXTS, 4)} AS following",
        f"transform(sequence(1, {_random_int_sql(2, 5)}), at -> {_random_literal_sql(DICTIONARY, 'at + 10')}) AS words",
    )
    return contexts_df.selectExpr(
        f"inline(array(CASE kind {when_clauses} END))",
        f"{_random_literal_sql(_PATHS, 5)} AS path",
    )


def _keys() -> list[_ExampleTemplate]:
    any_context = _random_expression_sql("announced", "assigned", "bare")
    pem_body = _random_string_sql(f"{_ALPHANUMERIC}+/", 40, 700)
    pem_footer = _random_literal_sql(("\n-----END PRIVATE KEY-----", ""), 6)
    aws_access_key = f"concat('AKIA', {_random_string_sql(string.ascii_uppercase + '234567', 16, 16)})"
    return [
        _ExampleTemplate(_random_string_sql(_HEX, 16, 64), "announced"),
        _ExampleTemplate(_random_string_sql(_HEX.upper(), 16, 64), "announced"),
        _ExampleTemplate(_random_string_sql(_ALPHANUMERIC, 12, 64), "announced"),
        _ExampleTemplate(
            _random_string_sql(f"{_ALPHANUMERIC}+/", 24, 400), "announced"
        ),
        _ExampleTemplate(
            _random_expression_sql(
                _random_string_sql(string.ascii_letters, 8, 40),
                _random_string_sql(string.ascii_lowercase, 25, 48),
            ),
            "announced",
        ),
        _ExampleTemplate(_random_uuid_sql(), "announced"),
        _ExampleTemplate(
            _random_expression_sql(
                _random_string_sql(_HEX, 20, 128),
                _random_string_sql(_ALPHANUMERIC, 20, 64),
            ),
            "hinted",
        ),
        _ExampleTemplate(
            aws_access_key, _random_expression_sql("disclaimed", any_context)
        ),
        _ExampleTemplate(
            f"concat({_random_literal_sql(KEY_PREFIXES[:-1], 6)}, {_random_string_sql(_ALPHANUMERIC, 24, 120)})",
            any_context,
        ),
        _ExampleTemplate(
            f"concat({_random_literal_sql(KEY_PREFIXES[:-1], 6)}, {_random_string_sql(_HEX, 24, 48)})",
            any_context,
        ),
        _ExampleTemplate(
            f"concat('-----BEGIN PRIVATE KEY-----\\n', {pem_body}, {pem_footer})",
            any_context,
        ),
    ]


def _password_templates() -> list[_ExampleTemplate]:
    """Return password templates. User-chosen passwords resemble ordinary words, so only context identifies them."""
    word = _random_string_sql(string.ascii_lowercase, 3, 28)
    passphrase = _random_string_sql(f"{string.ascii_lowercase}    -", 12, 40)
    base_word = _random_expression_sql(
        _random_string_sql(string.ascii_lowercase, 4, 10), "words[0]"
    )
    suffixed_word = f"concat({_random_expression_sql(base_word, f'initcap({base_word})', base_word)}, {_random_string_sql(string.digits + '!', 1, 4)})"
    password_context = _assignment_prefix_sql(
        PASSWORD_WORDS, (*_ASSIGNMENTS[:-1], " is ")
    )
    return [
        _ExampleTemplate(
            _random_string_sql(f"{_ALPHANUMERIC}{string.digits}!#%&*@", 8, 24),
            "announced",
        ),
        _ExampleTemplate(suffixed_word, password_context),
        _ExampleTemplate(
            _random_expression_sql(
                _random_string_sql(string.digits, 4, 12),
                _random_string_sql(string.ascii_letters, 6, 16),
            ),
            password_context,
        ),
        _ExampleTemplate(
            _random_expression_sql(word, f"initcap({word})", passphrase),
            _assignment_prefix_sql(PASSWORD_WORDS, _QUOTED_ASSIGNMENTS),
        ),
        _ExampleTemplate(word, _assignment_prefix_sql(PASSWORD_WORDS, ["="])),
        _ExampleTemplate(
            _random_string_sql(string.ascii_lowercase, 6, 28),
            _assignment_prefix_sql(PASSWORD_WORDS, [": "]),
            _random_literal_sql(("", "\nport: 1"), 4),
        ),
        _ExampleTemplate(
            _random_expression_sql(
                _random_string_sql(_ALPHANUMERIC, 6, 24),
                _random_string_sql(_ALPHANUMERIC, 6, 300),
                word,
                suffixed_word,
            ),
            _CONNECTION_URL_PREFIX,
        ),
    ]


def _hard_negative_templates() -> list[_ExampleTemplate]:
    non_secret_context = _random_expression_sql("disclaimed", "assigned", "bare")
    any_context = _random_expression_sql(
        "announced", "announced", "hinted", "assigned", "bare"
    )
    key_names = [name for name in SECRET_WORDS if name not in PASSWORD_WORDS]
    masked = f"repeat({_random_literal_sql('xX*0', 7)}, {_random_int_sql(3, 40)})"
    word = _random_expression_sql(
        _random_string_sql(string.ascii_lowercase, 1, 22),
        f"initcap({_random_string_sql(string.ascii_lowercase, 1, 22)})",
    )
    identifier = f"array_join(transform(words, own -> {_random_expression_sql('own', 'reverse(own)')}), {_random_literal_sql('_-', 8)})"
    placeholder = f"format_string({_random_literal_sql(_PLACEHOLDERS, 6)}, {_random_expression_sql('words[0]', f'upper({word})', word)})"
    return [
        _ExampleTemplate(_random_string_sql(_HEX, 16, 64), non_secret_context),
        _ExampleTemplate(_random_string_sql(_HEX.upper(), 16, 64), non_secret_context),
        _ExampleTemplate(
            _random_string_sql(f"{_ALPHANUMERIC}+/", 24, 600), non_secret_context
        ),
        _ExampleTemplate(_random_uuid_sql(), non_secret_context),
        _ExampleTemplate(_random_string_sql(string.digits, 8, 24), non_secret_context),
        _ExampleTemplate(
            _random_string_sql(string.ascii_uppercase, 8, 30), non_secret_context
        ),
        _ExampleTemplate(
            f"concat_ws('/', words, {_random_string_sql(string.digits, 2, 6)})",
            _random_expression_sql(non_secret_context, "hinted"),
        ),
        _ExampleTemplate(
            f"concat(words[0], {_random_string_sql(string.digits, 1, 3)}, '@', words[1], '.example.com')",
            non_secret_context,
        ),
        _ExampleTemplate(
            f"concat_ws('.', {_random_string_sql(string.digits, 1, 3)}, '168.10', {_random_string_sql(string.digits, 1, 2)})",
            any_context,
        ),
        _ExampleTemplate(
            "concat(words[0], replace(initcap(array_join(slice(words, 2, 4), ' ')), ' '))",
            any_context,
        ),
        _ExampleTemplate(
            _random_expression_sql(
                "upper(array_join(words, '_'))",
                "concat('<', array_join(words, '-'), '>')",
            ),
            any_context,
        ),
        _ExampleTemplate(
            f"concat(array_join(words, {_random_literal_sql('._ ', 8)}), {_random_literal_sql(('', '()', '2'), 9)})",
            any_context,
        ),
        _ExampleTemplate(
            f"concat({_random_literal_sql(('', '', *KEY_PREFIXES[:-1]), 6)}, {masked}, {masked})",
            any_context,
        ),
        _ExampleTemplate(
            f"concat({_random_literal_sql(KEY_PREFIXES[:-1], 6)}, {_random_expression_sql(identifier, identifier, f'upper({identifier})')})",
            non_secret_context,
        ),
        _ExampleTemplate(
            _random_expression_sql(masked, "words[0]"),
            _random_expression_sql("announced", "announced", _CONNECTION_URL_PREFIX),
        ),
        _ExampleTemplate(
            placeholder,
            _random_expression_sql(
                "announced",
                "announced",
                "announced",
                "announced",
                _CONNECTION_URL_PREFIX,
            ),
        ),
        _ExampleTemplate(
            _random_string_sql(f"{_ALPHANUMERIC}{string.digits * 4}-?.", 1, 2),
            "announced",
        ),
        _ExampleTemplate(
            f"concat({word}, {_random_literal_sql(('', '.'), 7)})", non_secret_context
        ),
        _ExampleTemplate(
            f"concat({word}, {_random_literal_sql(('', '', '.', '1', ' word'), 7)})",
            _assignment_prefix_sql(key_names, (*_ASSIGNMENTS, " is ")),
        ),
        _ExampleTemplate(
            _random_string_sql(string.ascii_lowercase, 3, 22),
            _assignment_prefix_sql(key_names, ("=", '="', ": ")),
        ),
        _ExampleTemplate(
            _random_string_sql(f"{string.ascii_lowercase * 3}{' ' * 18}A1.,=", 20, 120),
            _assignment_prefix_sql(key_names, _QUOTED_ASSIGNMENTS),
        ),
        _ExampleTemplate(
            f"concat({word}, {_random_literal_sql(('', '.'), 7)})",
            _assignment_prefix_sql(PASSWORD_WORDS, (" is ", " = ")),
        ),
        _ExampleTemplate(
            _random_string_sql(string.ascii_lowercase, 2, 4),
            _assignment_prefix_sql(PASSWORD_WORDS, [": "]),
        ),
        _ExampleTemplate(
            word,
            _assignment_prefix_sql(PASSWORD_WORDS, [": "]),
            _random_literal_sql((" and then", ", or", " the"), 4),
        ),
    ]


def _assignment_prefix_sql(names: Sequence[str], operators: Sequence[str]) -> str:
    return f"concat({_random_literal_sql(_PROSE_PREFIXES, 1)}, {_random_literal_sql(names, 2)}, {_random_literal_sql(operators, 3)})"


def _random_literal_sql(options: Sequence[str], salt: int | str) -> str:
    return f"array({', '.join(map(literal, options))})[int(pmod(xxhash64(draw, {salt}), {len(options)}))]"


def _random_expression_sql(*expressions: str) -> str:
    return f"array({', '.join(expressions)})[int(pmod(xxhash64(draw, {-len(expressions)}), {len(expressions)}))]"


def _random_int_sql(min_value: int, max_value: int) -> str:
    return f"int({min_value} + pmod(draw, {max_value - min_value + 1}))"


def _random_string_sql(alphabet: str, min_length: int, max_length: int) -> str:
    char_sql = f"substring({literal(alphabet)}, int(1 + pmod(xxhash64(at, draw), {len(alphabet)})), 1)"
    return f"array_join(transform(sequence(1, {_random_int_sql(min_length, max_length)}), at -> {char_sql}), '')"


def _random_uuid_sql() -> str:
    return f"regexp_replace({_random_string_sql(_HEX, 32, 32)}, '^(.{{8}})(.{{4}})(.{{4}})(.{{4}})', '$1-$2-$3-$4-')"
