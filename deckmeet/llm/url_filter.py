"""Filter URLs with allow and block rules, propagating blocks to URL aliases.

URLs connected by redirects or canonical links serve the same content. Distributed connected components over those
links groups the aliases, so a blocked page cannot reappear under another URL. Only DataFrame operations are used, so
the rule and link tables can be any size. Joins are salted where a hot key can cover much of a crawl: a top-level
domain, a large site, a null URL, or a component of parked domains.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from deckmeet.functions import exprs, evaluate_once
from deckmeet.llm import urls
from deckmeet.llm.columns import literal, restore_columns, stash_columns
from deckmeet.operators.components import connected_components
from deckmeet.operators.hot_keys import SkewProfile, salted_join
from deckmeet.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Also match comments and scripts, so that tags inside them are skipped.
_TAGS = literal(
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|(?:link|meta)\s[^<>]*+>)"
)
_CANONICAL = literal(
    r"""(?is)^<link(?=.*?\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s>]+)"""
)
_REFRESH = literal(
    r"""(?is)^<meta(?=.*?\shttp-equiv\s*=\s*["']?refresh\b).*?[;,]\s*url\s*=\s*["']?([^"'\s>]+)"""
)

# URL parts stripped during canonicalization because they do not change which page is identified.
_HOST_STRIP_PATTERN = literal(
    r"(?s)^(?:.*@)?(?:(?:www|m)\.(?=.+\..))?|\.?(?::80|:443)?\z"
)
_PATH_STRIP_PATTERN = literal(r"(?:/index\.(?:html?|php)|\.html?|/)\z")
_TRACKING_PARAMS = literal(r"[?&](?:utm_\w+|fbclid|gclid|msclkid)=[^&]*")


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build a DataFrame of ``verdict``, ``host`` and ``path`` from pairs such as ``(BLOCK, "example.org/ads/")``."""
    parsed_rules = ((verdict, *rule.partition("/")) for verdict, rule in rules)
    structs = (
        f"struct({literal(verdict)}, {literal(host)}, {literal(''.join(path))})"
        for verdict, host, *path in parsed_rules
    )
    rules_array = f"cast(array({', '.join(structs)}) AS array<struct<verdict string, host string, path string>>)"
    return spark.range(1, numPartitions=1).selectExpr(f"inline({rules_array})")


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Extract canonical links and meta refresh redirects from ``html`` as ``source`` (the ``url``) and ``target``.

    Null or empty pages yield no links, and long pages are scanned in full. Each matching tag yields a row, so duplicate
    pages produce duplicate links. If ``url`` is null, so are the source and any relative target. Other columns are
    ignored, and empty input returns no rows.
    """
    raw_link = (
        f"concat(regexp_extract(tag, {_CANONICAL}), regexp_extract(tag, {_REFRESH}))"
    )
    return (
        pages.selectExpr(
            "url AS source", f"explode(regexp_extract_all(html, {_TAGS}, 0)) AS tag"
        )
        .selectExpr(
            "source", evaluate_once(f"replace({raw_link}, '&amp;', '&') AS link")
        )
        .filter("link != ''")
        .selectExpr(
            "source", evaluate_once(f"{urls.resolve('source', 'link')} AS target")
        )
    )


def infer_canonical_links(pages: DataFrame) -> DataFrame:
    """Link each ``url`` (``source``) to its conventional canonical form (``target``).

    These links substitute for canonical links and redirects missing from the crawl. Canonicalization strips userinfo,
    ``www.``, ``m.``, a trailing dot and default ports from the host; an index file, ``.html`` or trailing slash from
    the path; and tracking parameters. URLs that are already canonical, have no host or are null yield no row, and
    duplicates are preserved. URLs may be any length, other columns are ignored, and empty input returns no rows.
    """
    host = f"regexp_replace({urls.host('url')}, {_HOST_STRIP_PATTERN}, '')"
    path = f"regexp_replace({urls.path('url')}, {_PATH_STRIP_PATTERN}, '')"
    query = f"regexp_replace(regexp_replace({urls.query('url')}, {_TRACKING_PARAMS}, ''), '^&', '?')"
    links = pages.selectExpr(
        "url AS source",
        evaluate_once(f"concat('https://', {host}, {path}, {query}) AS target"),
    )
    return links.filter(f"{urls.address('source')} != {urls.address('target')}")


def apply_url_rules(df: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` based on each row's ``url``.

    A rule (``verdict``, ``host``, ``path``) matches URLs on its host or any subdomain by path prefix. The longest
    match takes precedence, and allow wins ties, so an explicit allow applies regardless of a URL's aliases. A URL
    with no matching rule is blocked if ``links`` (``source``, ``target``) connect it, transitively and in either
    direction, to a URL that a rule blocks; ``blocked_alias`` is then the smallest such address. Otherwise it is allowed.

    A null URL, or one without ``://``, has an empty host and path and no aliases. Each input row yields one output row,
    even with duplicate rows, rules or links. Rules without a host or a known verdict are ignored; a null path is
    treated as empty. URLs may be any length, other columns are preserved, and any of the three inputs may be empty.
    """
    rules = materialize(_deduplicate_rules(rules))
    edges = links.selectExpr(
        evaluate_once(
            f"{urls.address('source')} AS source", f"{urls.address('target')} AS target"
        )
    ).dropna()
    components = materialize(connected_components(edges))
    vertices = components.selectExpr("*", *_host_and_path("concat('://', vertex)"))
    blocked_components = (
        _with_matching_rule(vertices, rules)
        .filter("NOT allows")
        .groupBy("component")
        .agg(*exprs("min(vertex) AS alias"))
    )
    aliases = materialize(
        salted_join(components, blocked_components, ["component"]).selectExpr(
            "vertex AS address", "alias"
        )
    )

    parsed = stash_columns(
        df, *_host_and_path("url"), f"{urls.address('url')} AS address"
    )
    classified = SkewProfile(parsed, ["address"]).join(
        _with_matching_rule(parsed, rules), aliases, "left"
    )
    classified = classified.selectExpr(
        "*",
        f"if(coalesce(allows, alias IS NULL), '{ALLOW}', '{BLOCK}') AS verdict",
        "if(rule IS NULL, alias, NULL) AS blocked_alias",
    )
    return restore_columns(
        classified, df, "host", "path", "rule", "verdict", "blocked_alias"
    )


def _host_and_path(url: str) -> tuple[str, str]:
    return f"{urls.host(url)} AS host", f"{urls.path(url)} AS path"


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter(f"host != '' AND verdict IN ('{ALLOW}', '{BLOCK}')")
    group_keys = exprs(
        f"""{urls.host("concat('://', host)")} AS domain""", "nvl(path, '') AS prefix"
    )
    return valid_rules.groupBy(*group_keys).agg(
        *exprs(f"bool_or(verdict = '{ALLOW}') AS allows")
    )


def _with_matching_rule(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest matching ``rule`` and its ``allows`` flag for each ``host`` and ``path``.

    Each path is truncated to every prefix length used by the rules for its domains, and the prefixes are equi-joined
    to the rules. This avoids a Cartesian product for sites with many URLs and many rules.
    """
    prefix_lengths = rules.groupBy("domain").agg(
        *exprs("collect_set(length(prefix)) AS lengths")
    )
    domains = "transform(sequence(1, size(split(host, '[.]'))), labels -> substring_index(host, '.', -labels))"
    longest_match = "max(struct(length(domain) + length(prefix), allows, concat(domain, prefix) AS rule)) AS best"
    prefixes = "explode(transform(lengths, length -> left(path, length))) AS prefix"
    url_domains = df.selectExpr("host", "path", f"explode({domains}) AS domain")
    domain_skew = SkewProfile(url_domains, ["domain"])
    url_prefixes = domain_skew.join(url_domains, prefix_lengths).selectExpr(
        "host", "path", "domain", prefixes
    )
    matches = (
        domain_skew.join(url_prefixes, rules, also=["prefix"])
        .groupBy("host", "path")
        .agg(*exprs(longest_match))
    )
    matched_rules = materialize(
        matches.select("host", "path", "best.rule", "best.allows")
    )
    return salted_join(df, matched_rules, ["host", "path"], "left")
