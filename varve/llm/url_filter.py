"""URL filtering with allow and block rules, where a block propagates to every alias of the blocked URL.

Redirects and canonical links indicate that two URLs serve the same content. Aliases are grouped by the connected
components of these links, regardless of chain length. Only built-in Spark functions are used, and rules, links and
components stay in DataFrames, so the blocklist can be of any size.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    lit,
    raise_error,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from varve.llm import urls
from varve.operators.graphs import connected_components
from varve.operators.joins import lookup, salted_lookup
from varve.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a small list of (host, path, verdict) tuples."""
    column_names = ("host", "path", "verdict")
    columns = {
        name: pa.array([rule[i] for rule in rules], pa.string())
        for i, name in enumerate(column_names)
    }
    return spark.createDataFrame(pa.table(columns))


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Classify each row of ``pages`` (``page_id``, ``url``, ``html``) as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias``.

    A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains if its path is a prefix of the URL's.
    The longest matching rule applies, and allow wins ties. A page with no matching rule is blocked if a rule blocks
    any of its aliases (reported in ``blocked_alias``), and is allowed otherwise. An explicit allow therefore
    overrides blocks inherited from aliases, but only for the URLs that it matches.

    Aliases come from the pages' canonical links and meta refresh tags, and from a crawl's ``redirects`` (``url``,
    ``location``). An alias does not have to appear in ``pages``, and cycles are supported.

    A null URL, or one without ``://``, has an empty host and path and no aliases. Null HTML has no links. Duplicate
    rows are each classified, the full HTML is scanned, extra columns are ignored, and empty input returns no rows.
    """
    links = transform(
        urls.extract_alias_links(col("html")),
        lambda link: urls.resolve_url(col("url"), link),
    )
    page_links = materialize(pages.select("page_id", "url", links.alias("targets")))
    edges = page_links.select("url", explode("targets").alias("target"))
    if redirects is not None:
        edges = edges.union(
            redirects.select("url", urls.resolve_url(col("url"), col("location")))
        )

    normalized_edges = edges.select(
        urls.normalize_url(col("url")).alias("a"),
        urls.normalize_url(col("target")).alias("b"),
    )
    aliases = normalized_edges.select(
        explode(array("a", "b")).alias("address")
    ).distinct()
    all_urls = page_links.select(
        "page_id", "url", lit(True).alias("is_page")
    ).unionByName(
        aliases.select(concat(lit("://"), "address").alias("url")),
        allowMissingColumns=True,
    )
    components = connected_components(normalized_edges).withColumnRenamed(
        "node", "address"
    )
    classified = materialize(
        lookup(
            _with_matching_rule(all_urls, rules), components, ["address"]
        ).withColumn("component", coalesce("component", "address"))
    )
    blocked = (
        classified.where(col("verdict") == BLOCK)
        .groupBy("component")
        .agg(F.min("address").alias("blocked_alias"))
    )
    inherited_block = when(col("rule").isNull(), col("blocked_alias"))
    return salted_lookup(classified.where("is_page"), blocked, ["component"]).select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("verdict", when(inherited_block.isNotNull(), BLOCK), lit(ALLOW)).alias(
            "verdict"
        ),
        inherited_block.alias("blocked_alias"),
    )


def _with_matching_rule(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``host``, ``path`` and ``address`` for each ``url``, plus the best matching ``rule`` and its ``verdict``.

    Each URL is joined on its host suffixes, then on the path prefixes whose lengths occur in that domain's rules.
    The cost per URL therefore doesn't grow with the number of rules, even if one domain has millions.
    """
    url = col("url")
    ranked_rules = _rank_rules(rules)
    parsed = df.withColumns(
        {
            "host": urls.extract_host(url),
            "path": urls.path(url),
            "address": urls.normalize_url(url),
        }
    )
    prefix_lengths = ranked_rules.groupBy("domain").agg(
        collect_set(F.length("start")).alias("lengths")
    )
    # No rule's domain has more labels than this, so longer host suffixes cannot match.
    max_depth = ranked_rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    suffixes = array_distinct(
        array(
            *(substring_index("host", ".", -depth) for depth in range(1, max_depth + 1))
        )
    )
    prefixes = array_distinct(transform("lengths", lambda length: left("path", length)))

    domains = parsed.select("host", "path", explode(suffixes).alias("domain"))
    candidates = lookup(domains, prefix_lengths, ["domain"], "inner").withColumn(
        "start", explode(prefixes)
    )
    matches = lookup(candidates, ranked_rules, ["domain", "start"], "inner")
    best_matches = matches.groupBy("host", "path").agg(F.max("ranked").alias("best"))
    return lookup(parsed, best_matches, ["host", "path"]).select(
        *parsed.columns, "best.rule", "best.verdict"
    )


def _rank_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by ``domain`` and path prefix ``start``. The greatest ``ranked`` struct takes precedence."""
    verdict = when(col("verdict").isin(ALLOW, BLOCK), col("verdict")).otherwise(
        raise_error(f"a rule's verdict is {ALLOW} or {BLOCK}")
    )
    domain = urls.extract_host(concat(lit("://"), "host"))
    prefix = coalesce("path", lit(""))
    rule_name = concat(domain, prefix)
    ranked = struct(
        F.length(rule_name),
        verdict == ALLOW,
        rule_name.alias("rule"),
        verdict.alias("verdict"),
    )
    grouped_rules = rules.where(domain != "").groupBy(
        domain.alias("domain"), prefix.alias("start")
    )
    return materialize(grouped_rules.agg(F.max(ranked).alias("ranked")))
