"""SQL expression builders for parsing URLs. None of the expressions fails on a malformed URL."""

import string

from deckmeet.functions import let

# Percent-encoding and other escapes are not decoded, so URLs are compared as written.
_SCHEME_PREFIX = r"(?s)^.*?://"


def host(url: str) -> str:
    """Extract the host, from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII lowercased; empty if absent."""
    raw_host = f"regexp_extract(nvl({url}, ''), r'{_SCHEME_PREFIX}([^/?#]*)', 1)"
    return (
        f"translate({raw_host}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )


def path(url: str) -> str:
    """Extract the path, from the end of the host to ``?`` or ``#``; empty if the URL has no ``://``."""
    return f"regexp_extract(nvl({url}, ''), r'{_SCHEME_PREFIX}[^/?#]*([^?#]*)', 1)"


def query(url: str) -> str:
    """Extract the query string, including its leading ``?``; empty if absent."""
    return f"regexp_extract(nvl({url}, ''), r'{_SCHEME_PREFIX}[^?#]*([^#]*)', 1)"


def address(url: str) -> str:
    """Normalize a URL to its host, path and query, dropping the scheme and fragment; null if it has no host."""
    return f"concat(nullif({host(url)}, ''), nvl(nullif({path(url)}, ''), '/'), {query(url)})"


def sort_key(url: str) -> str:
    """Build a SURT-style key that sorts a site's URLs together: ``http://www.a.org:80/b?c#d`` becomes ``org,a)/b?c``.

    The key contains no spaces or control characters. Null URLs and URLs without a host share the key ``)/``.
    """
    normalized_host = rf"regexp_replace({host(url)}, r'^(.*@)?(www\.)?|:(80|443)$', '')"
    reversed_labels = (
        rf"array_join(reverse(split(substring_index(name, ':', 1), r'\.')), ',')"
    )
    host_key = let(
        "name",
        normalized_host,
        f"concat({reversed_labels}, regexp_extract(name, ':.*', 0))",
    )
    key = f"concat({host_key}, ')', nvl(nullif({path(url)}, ''), '/'), {query(url)})"
    return rf"regexp_replace({key}, r'[\x00-\x20]', '%20')"


def resolve(base: str, link: str) -> str:
    """Resolve ``link`` against ``base`` to an absolute URL, removing ``.`` and ``..`` path segments."""
    origin = f"regexp_extract({base}, r'{_SCHEME_PREFIX}[^/?#]*', 0)"
    absolute_url = rf"""CASE
        WHEN {link} RLIKE '^[A-Za-z][A-Za-z0-9+.-]*:' THEN {link}
        WHEN startswith({link}, '//') THEN concat(substring_index({base}, '//', 1), {link})
        WHEN startswith({link}, '/') THEN concat({origin}, {link})
        WHEN startswith({link}, '?') THEN concat({origin}, {path(base)}, {link})
        WHEN startswith({link}, '#') THEN {base}
        ELSE concat({origin}, regexp_extract({path(base)}, '(?s)^(.*)/', 1), '/', {link}) END"""
    merge_template = "CASE segment WHEN '.' THEN kept WHEN '..' THEN regexp_extract(kept, '(?s)^(.*)/', 1) ELSE {} END"
    segments = rf"regexp_extract_all(regexp_replace({path('joined')}, r'/\.\.?$', '$0/'), '/([^/]*)', 1)"
    normalized_path = f"""aggregate({segments}, '', (kept, segment) -> {merge_template.format("concat(kept, '/', segment)")})"""
    normalized_url = f"concat(regexp_extract(joined, r'{_SCHEME_PREFIX}[^/?#]*', 0), {normalized_path}, {query('joined')})"
    return let(
        "joined",
        absolute_url,
        f"if(contains({path('joined')}, '/.'), {normalized_url}, joined)",
    )
