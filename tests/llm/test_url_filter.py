"""URL filter tests. All hosts and pages are synthetic."""

import re
from urllib.parse import urljoin

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    FIXED_SHUFFLE_CONF,
    JOB_FAILURES,
    assert_rows,
    create_df,
    get_physical_plan,
    settings,
)
from varve.llm import queries, urls
from varve.llm.corpus import COLUMNS
from varve.llm.url_filter import classify_urls, create_rule_table


def run_url_filter(spark, pages, rules=queries.URL_RULES, redirects=None):
    pages_df = with_conflicting_columns(create_df(spark, COLUMNS["pages"], pages))
    return classify_urls(
        pages_df,
        create_rule_table(spark, rules),
        redirects and create_df(spark, "url string, location string", redirects),
    )


def expected_rule_match(url: str | None) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (domain + path_prefix, verdict)
        for domain, path_prefix, verdict in queries.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def make_canonical_html(url: str) -> str:
    return f'<head><link rel="canonical" href="{url}"></head>'


def test_longest_matching_rule_takes_precedence(spark):
    page_urls = [
        *(
            None,
            "",
            "example.com/en/",
            "http://",
            "http://example.com",
            "http://example.com?x=/en/",
        ),
        *(
            "http://EXAMPLE.com/en/1",
            "http://example.com/EN/2",
            "http://example.com/en",
            "http://notexample.com/en/3",
        ),
        *(
            "https://a.www.example.com/en/4#top",
            "ftp://net/es/",
            "http://É.net/fr/?u=http://a.com/",
            "http://a.net:8/es/",
        ),
        *(
            "http://a.org/" + "x" * 100_000,
            "http://" + "a." * 50_000 + "net/es/",
            "http://a.net/es/line\nbreak",
        ),
    ]
    pages = [(page_id, url, None) for page_id, url in enumerate(page_urls)] * 2 + [
        (None, "http://a.net/fr/", "")
    ]
    assert_rows(
        run_url_filter(spark, pages).drop("blocked_alias"),
        [(page_id, *expected_rule_match(url)) for page_id, url, _ in pages],
    )


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    pages = [
        (
            1,
            "http://a.org/1",
            make_canonical_html("https://A.net:443/es/gone?utm_source=x#top"),
        ),
        (2, "http://a.org/dir/2", '<META HTTP-EQUIV=refresh CONTENT="0; URL=../1">'),
        (3, "http://a.com/3", make_canonical_html("http://a.org/1")),
        (4, "http://b.org/4", make_canonical_html("//a.com/3")),
        (5, "http://c.org/5", make_canonical_html("/6")),
        (6, "http://c.org/6", make_canonical_html("/5")),
        (
            7,
            "http://d.org/7",
            f"<!-- {make_canonical_html('http://a.org/1')} --><script>'{make_canonical_html('http://a.org/1')}'</script>",
        ),
        (8, "http://b.net/fr/8", make_canonical_html("http://e.org/9")),
        (9, "https://e.org/9#part", None),
        (10, "http://e.org/9?page=2", None),
        (11, None, make_canonical_html("http://a.org/1")),
    ]
    classified_df = run_url_filter(spark, pages)
    assert {
        row.page_id for row in classified_df.collect() if row.verdict == "block"
    } == {1, 2, 4, 8, 9}
    assert classified_df.where("page_id = 9").first().blocked_alias == "b.net/fr/8"
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(classified_df)
    )


def test_resolves_long_redirect_chains_and_high_fan_in(spark):
    redirects = [(f"http://a.org/{hop}", f"/{hop + 1}") for hop in range(300)] + [
        ("http://a.org/300", "//x.net/es/")
    ]
    redirects += [
        (f"http://a.org/{page_id}", "http://hub.org") for page_id in range(1000, 4000)
    ] + [(None, None)]
    pages = [(page_id, f"http://a.org/{page_id}", None) for page_id in range(4000)]
    with settings(spark, FIXED_SHUFFLE_CONF):
        blocked_df = run_url_filter(spark, pages, redirects=redirects).where(
            "verdict = 'block'"
        )
        assert_rows(blocked_df.select("page_id"), zip(range(301)))


def test_handles_many_rules_and_pages_for_single_host(spark):
    ids_df = spark.range(60_000)
    rules_df = ids_df.where("id % 2 = 0").selectExpr(
        "'a.org' AS host", "'/' || id || '/' AS path", "'block' AS verdict"
    )
    pages_df = ids_df.selectExpr(
        "id AS page_id", "'http://www.a.org/' || id || '/x' AS url", "'' AS html"
    )
    verdict_counts_df = (
        classify_urls(pages_df, rules_df).groupBy(col("page_id") % 2, "verdict").count()
    )
    assert_rows(verdict_counts_df, [(0, "block", 30_000), (1, "allow", 30_000)])


def test_ties_resolve_to_allow_and_invalid_verdicts_are_rejected(spark):
    pages = [(1, "http://a.org/x", None)]
    assert (
        run_url_filter(spark, pages, [("A.org", "/", "allow"), ("a.org", "/", "block")])
        .first()
        .verdict
        == "allow"
    )
    assert run_url_filter(spark, pages, []).first().verdict == "allow"
    assert run_url_filter(spark, []).count() == 0
    with pytest.raises(JOB_FAILURES, match="allow or block"):
        run_url_filter(spark, pages, [("a.org", "/", "maybe")])


def test_resolve_url_matches_urljoin(spark):
    links = [
        "g",
        "./g",
        "g/",
        "/g",
        "//g/h",
        "?y",
        "g?y/../x#s",
        ".",
        "..",
        "../",
        "../g",
        "../../../g",
        "https://o/p",
    ]
    cases = [
        (base, link)
        for base in ("http://a/b/c/d?q", "http://a", "http://a/b/")
        for link in links
    ]
    resolved_df = create_df(spark, "base string, link string", cases).select(
        "*", urls.resolve_url(col("base"), col("link"))
    )
    assert_rows(resolved_df, [(*case, urljoin(*case)) for case in cases])


def test_extracts_alias_links_from_common_tag_variants(spark):
    cases = [
        ("<link href='/a?x=1&amp;y=2'\nrel=canonical>", ["/a?x=1&y=2"]),
        ('<LINK REL="nofollow canonical" HREF=/b />', ["/b"]),
        ("""<meta content="5;url='/c'" http-equiv="Refresh">""", ["/c"]),
        (
            '<link rel="stylesheet" href="canonical"><meta http-equiv="refresh" content="30">',
            [],
        ),
        ('<link rel="canonical" href="" id="x"><link rel="canonical">', []),
        ("<link " * 50_000 + "<!--" * 50_000, []),
    ]
    assert_rows(
        create_df(spark, "html string", [case[:1] for case in cases]).select(
            "*", urls.extract_alias_links(col("html"))
        ),
        cases,
    )


def test_url_verdicts_query_applies_rules(spark, sample_data):
    pages = pq.read_table(f"{sample_data}/pages.parquet").to_pylist()
    classified_df = queries.url_verdicts(spark, sample_data).drop("blocked_alias")
    assert_rows(
        classified_df,
        [(page["page_id"], *expected_rule_match(page["url"])) for page in pages],
    )
