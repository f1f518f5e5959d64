"""Tests that explicit URL rules take precedence and blocks propagate to aliases. All sites and pages are synthetic."""

import random
import re
from urllib.parse import urldefrag, urljoin

import pytest

from deckmeet.llm import queries, urls
from deckmeet.llm.url_filter import (
    ALLOW,
    BLOCK,
    infer_canonical_links,
    apply_url_rules,
    extract_page_links,
    build_rule_table,
)
from tests.builders import make_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    get_physical_plan,
    run_corpus_sql,
    with_conflicting_columns,
    write_corpus_table,
)
from tests.support import sort_rows, collect_sorted_rows, reference_connected_components

LINKS_SCHEMA = "source string, target string"


def make_urls_df(spark, values):
    return make_df(spark, "url string", [(value,) for value in values])


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        (ALLOW, "org", "/"),
        (BLOCK, "Ex.org", "/es/"),
        (ALLOW, "a.ex.org", "/es/1"),
        (BLOCK, "tie.net", None),
    ]
    rules += [(ALLOW, "tie.net", ""), (BLOCK, "ex.org", "/es/")]
    rules += [(None, "com", "/"), (BLOCK, None, "/"), (BLOCK, "", "")]
    expected = [
        ("https://B.EX.org/es/1?x=/#y", "b.ex.org", "/es/1", "ex.org/es/", BLOCK),
        ("http://a.ex.org/es/12", "a.ex.org", "/es/12", "a.ex.org/es/1", ALLOW),
        ("http://a.ex.org/es/12", "a.ex.org", "/es/12", "a.ex.org/es/1", ALLOW),
        ("http://index.org/es/", "index.org", "/es/", "org/", ALLOW),
        ("http://ex.org/ES/", "ex.org", "/ES/", "org/", ALLOW),
        ("http://ex.org?/es/", "ex.org", "", None, ALLOW),
        ("http://ex.org:80/es/", "ex.org:80", "/es/", None, ALLOW),
        ("x://É.com/r://ex.org/es/", "É.com", "/r://ex.org/es/", None, ALLOW),
        ("ftp://tie.net", "tie.net", "", "tie.net", ALLOW),
        (
            f"http://ex.org/es/{'x' * 100_000}",
            "ex.org",
            f"/es/{'x' * 100_000}",
            "ex.org/es/",
            BLOCK,
        ),
        *((url, "", "", None, ALLOW) for url in (None, "", "ex.org/es/")),
    ]
    urls_df = with_conflicting_columns(
        make_urls_df(spark, [row[0] for row in expected]).selectExpr(
            "*", "1 AS verdict"
        )
    )
    result = apply_url_rules(
        urls_df,
        make_df(spark, "verdict string, host string, path string", rules),
        make_df(spark, LINKS_SCHEMA, []),
    )
    assert not re.search("Python|Arrow", get_physical_plan(result))
    assert collect_sorted_rows(
        result := result.toArrow(), "url", "host", "path", "rule", "verdict"
    ) == sort_rows(expected)
    assert_conflicting_columns_preserved(result)


@pytest.mark.usefixtures("like_a_cluster")
def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    rng = random.Random(1)
    pages = [
        f"{rng.choices(['bad.com', 'good.org', 'other.net'], [1, 3, 16])[0]}/{i}"
        for i in range(600)
    ]
    chain = [(f"hop.net/{i}", f"hop.net/{i + 1}") for i in range(40)] + [
        ("hop.net/40", "bad.com/end")
    ]
    links = [
        *chain,
        *((page, "hub.net/") for page in pages[:200]),
        *(rng.sample(pages[200:], 2) for _ in range(150)),
    ]
    components = reference_connected_components(links)
    first_blocked = {
        components[page]: page
        for page in sorted(components, reverse=True)
        if page.startswith("bad.com")
    }
    expected = []
    for page in [*pages, "hop.net/0"]:
        alias = first_blocked.get(components.get(page)) if ".net" in page else None
        expected.append(
            (
                f"https://{page}#top",
                BLOCK if alias or page.startswith("bad.com") else ALLOW,
                alias,
            )
        )
    edges = [(f"http://{source}", f"https://{target}") for source, target in links * 2]
    edges += [
        (None, "http://bad.com/"),
        ("nonsense", "http://bad.com/"),
        ("nonsense", f"http://{pages[-1]}"),
    ]
    rules = build_rule_table(spark, [(BLOCK, "bad.com/"), (ALLOW, "good.org/")])
    result = apply_url_rules(
        make_urls_df(spark, [row[0] for row in expected]),
        rules,
        make_df(spark, LINKS_SCHEMA, edges),
    )
    assert collect_sorted_rows(result, "url", "verdict", "blocked_alias") == sort_rows(
        expected
    )


def test_empty_tables(spark):
    rules = build_rule_table(spark, [])
    links = make_df(spark, LINKS_SCHEMA, [])
    assert (
        collect_sorted_rows(apply_url_rules(make_urls_df(spark, []), rules, links))
        == []
    )
    assert collect_sorted_rows(
        apply_url_rules(make_urls_df(spark, ["http://a.org/"]), rules, links), "verdict"
    ) == [(ALLOW,)]


def test_extracts_links_only_from_canonical_and_refresh_tags(spark):
    tag = '<link rel="canonical" href="/hidden">'
    html_docs = [
        "<LINK href='//b.org/x?a=1&amp;b=2' REL=canonical>",
        '<meta content="0; URL=next.html" http-equiv="Refresh"><link rel="stylesheet" href="s.css">',
        f"<!-- {tag} --><script>'{tag}'</script>{'<p>text</p>' * 50_000}<link\nrel='canonical' href=https://c.org/>",
        "",
        None,
    ]
    links = extract_page_links(
        make_df(
            spark,
            "url string, html string",
            [("http://a.org/d/p", html) for html in html_docs],
        )
    )
    assert collect_sorted_rows(links, "target") == [
        ("http://a.org/d/next.html",),
        ("http://b.org/x?a=1&b=2",),
        ("https://c.org/",),
    ]


def test_pages_with_null_url_resolve_only_absolute_targets(spark):
    rows = [
        (None, f'<link rel="canonical" href="{link}">')
        for link in ("/a", "http://b.org/", "http://b.org/")
    ]
    pages = with_conflicting_columns(make_df(spark, "url string, html string", rows))
    assert collect_sorted_rows(extract_page_links(pages)) == [
        (None, None),
        *[(None, "http://b.org/")] * 2,
    ]
    assert (
        collect_sorted_rows(extract_page_links(pages.limit(0)))
        == collect_sorted_rows(infer_canonical_links(pages))
        == []
    )


def test_infers_link_from_url_to_canonical_form(spark):
    expected = [
        (
            "http://me@WWW.a.org.:80/b/index.html?utm_source=x&id=1&gclid=2#c",
            "https://a.org/b?id=1",
        ),
        *[("https://m.a.org/b/", "https://a.org/b")] * 2,
        (f"https://a.org/{'b' * 100_000}.html", f"https://a.org/{'b' * 100_000}"),
    ]
    unlinked_urls = [
        None,
        "",
        "a.org/b/",
        "http://a.org/",
        "http://m.org:8080/b?utm=1#c",
    ]
    pages = with_conflicting_columns(
        make_urls_df(spark, [*(url for url, _ in expected), *unlinked_urls])
    )
    assert collect_sorted_rows(infer_canonical_links(pages)) == sorted(expected)


def test_relative_link_resolution_matches_urljoin(spark):
    links = "g ./g g/ /g //h/g ?y #s .. ../g?x=/../ ../../../g /./g g/../.h https://z/a".split()
    cases = [
        (base, link) for base in ("http://a/b/c/d?q", "http://a") for link in links
    ]
    resolved = make_df(spark, "base string, link string", cases).selectExpr(
        "*", urls.resolve("base", "link")
    )
    assert collect_sorted_rows(resolved) == sorted(
        (*case, urldefrag(urljoin(*case)).url) for case in cases
    )


def reference_url_parts(url):
    host, path, query = re.match(
        r"(?:.*?://([^/?#]*)([^?#]*)([^#]*))?", url or ""
    ).groups("")
    return host.lower(), path, query


def reference_matching_rule(host, path, *_):
    rules = (
        (*rule.partition("/"), rule, verdict) for verdict, rule in queries.URL_RULES
    )
    matches = (
        entry[3:]
        for entry in rules
        if f".{host}".endswith(f".{entry[0]}") and path.startswith(f"/{entry[2]}")
    )
    return max(matches, key=lambda match: len(match[0]), default=(None, None))


def reference_canonical_url(host, path, query):
    host = (
        host.rpartition("@")[2]
        .removesuffix(":443")
        .removesuffix(".")
        .removeprefix("www.")
        .removeprefix("m.")
    )
    filtered_query = "&".join(
        param for param in query[1:].split("&") if not param.startswith("utm_")
    )
    return (
        host,
        path.removesuffix("index.html").removesuffix(".html").removesuffix("/") or "/",
        filtered_query and f"?{filtered_query}",
    )


def test_url_verdicts_query_matches_python_and_sql_references(
    spark, sample_tables, tmp_path
):
    pages = collect_sorted_rows(
        run_corpus_sql(f"{sample_tables}/sf0.1", "SELECT page_id, url, html FROM pages")
    )
    noncanonical_urls = [
        "http://example.org:443/es/5",
        "http://A.com./de/index.html",
        "http://a.com:443/de/x/?utm_id=1",
    ]
    pages += [
        (-1 - i, url, None)
        for i, url in enumerate([*noncanonical_urls, "http://a.org", "com/de/", None])
    ]
    expected = []
    for page_id, url, _ in sorted(pages):
        host, path, query = reference_url_parts(url)
        (rule, verdict), (_, inherited_verdict) = reference_matching_rule(
            host, path
        ), reference_matching_rule(*reference_canonical_url(host, path, query))
        expected.append(
            (page_id, host, path, rule, verdict or inherited_verdict or ALLOW)
        )
    table_dir = write_corpus_table(
        tmp_path, "pages", "page_id bigint, url string, html string", pages
    )
    assert collect_sorted_rows(queries.url_verdicts(spark, table_dir)) == expected
    assert (
        collect_sorted_rows(run_corpus_sql(table_dir, queries.URL_VERDICTS_SQL))
        == expected
    )
    assert [
        page_id
        for page_id, *_, rule, verdict in expected
        if (rule, verdict) == (None, BLOCK)
    ] == [-3, -1]
