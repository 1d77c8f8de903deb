"""Column expressions for parsing URLs, resolving links, and extracting canonical and meta refresh links from HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_URL_PARTS = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_TRACKING_PARAMETER = r"^(utm_[^=]*|gclid|fbclid)(=|$)|^$"

# Comments and scripts are matched only to skip them, so that tags inside them are ignored.
_LINK_OR_META_TAG = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_IS_CANONICAL = (
    r"""(?is)^link.*\srel\s*=\s*(?:["'][^"']*?)?(?<![\w-])canonical(?![\w-])"""
)
_HREF = r"""(?is)\shref\s*=\s*(?:["']\s*)?([^"'\s]*)"""
_IS_REFRESH = r"""(?is)^meta.*\shttp-equiv\s*=\s*["']?refresh"""
_REFRESH_TARGET = (
    r"""(?is)\scontent\s*=\s*["']?[\s\d.]*[;,]\s*(?:url\s*=\s*)?["']?([^"'\s]*)"""
)


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if missing."""
    return translate(_extract_url_part(url, 1), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """Return the path, from the end of the host up to ``?`` or ``#``; empty if missing."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Normalize a URL by removing its scheme, default port, fragment and tracking parameters.

    Returns null for a URL without a host.
    """
    params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: ~param.rlike(_TRACKING_PARAMETER),
    )
    location = concat(
        regexp_replace(extract_host(url), ":(80|443)$", ""),
        regexp_replace(path(url), "^$", "/"),
    )
    return when(
        _extract_url_part(url, 1) != "",
        concat_ws("?", location, nullif(array_join(params, "&"), lit(""))),
    )


def resolve_url(base_url: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base_url`` to an absolute URL."""
    origin = regexp_extract(base_url, "^(.*?://[^/?#]*)", 1)
    link_path, query_and_fragment = regexp_extract(
        link, "^([^?#]*)", 1
    ), regexp_extract(link, "([?#].*)", 1)
    base_dir = regexp_replace(path(base_url), "/[^/]*$", "")
    full_path = when(link_path.startswith("/"), link_path).otherwise(
        concat(base_dir, lit("/"), link_path)
    )
    return (
        when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), concat(substring_index(base_url, "//", 1), link))
        .when(link.startswith("#"), base_url)
        .when(link.startswith("?"), concat(origin, path(base_url), link))
        .otherwise(concat(origin, _remove_dot_segments(full_path), query_and_fragment))
    )


def extract_alias_links(html: Column) -> Column:
    """The targets, as written, of a page's ``<link rel="canonical">`` and ``<meta http-equiv="refresh">`` tags."""

    def extract_target(tag: Column) -> Column:
        raw_target = when(tag.rlike(_IS_CANONICAL), regexp_extract(tag, _HREF, 1)).when(
            tag.rlike(_IS_REFRESH), regexp_extract(tag, _REFRESH_TARGET, 1)
        )
        return replace(raw_target, lit("&amp;"), lit("&"))

    return F.filter(
        transform(regexp_extract_all(html, lit(_LINK_OR_META_TAG)), extract_target),
        lambda link: link != "",
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS, group)


def _remove_dot_segments(absolute_path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "..", regexp_replace(acc, "/[^/]*$", ""))
            .when(segment == ".", acc)
            .otherwise(concat(acc, lit("/"), segment))
        )

    terminated_path = regexp_replace(absolute_path, r"(/\.\.?)$", "$1/")
    return aggregate(
        split(substr(terminated_path, lit(2)), "/"), lit(""), apply_segment
    )
