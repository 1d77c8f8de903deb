"""Cluster near-duplicate documents with a grouped prefix join (Bouros, Ge and Mamoulis, 2012).

1. Documents with identical shingle sets are deduplicated to one representative.
2. Shingles are sorted by the exact number of sets containing them, rarest first. Two sets that meet the threshold must
   share a shingle in their *prefixes*, the rarest ``size - ceil(threshold * size) + 1`` shingles. A shingle unique to
   one set can never match, so it counts towards the size and the prefix but is not stored.
3. Sets with the same prefix and size form a *group*. The prefix index and the filters operate only on groups.
4. Group pairs that pass the filters are expanded to their members, whose overlaps are then computed.

Pairs are never materialized as rows. Each group is assigned to an *anchor*, its prefix shingle that occurs in the most
prefixes, so a cluster of near duplicates has very few anchors. An anchor's members are split into blocks of bounded
size, and step 4 runs on one pair of blocks (a *tile*) at a time. A tile returns one row per member, with its link
count and a member it is connected to.

Shingles are compared by 64-bit hash. The collision probability between two texts of a million words is 5e-8.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    md5,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from varve.llm.corpus import build_id_set, deduplicate_by_id, exclude_ids
from varve.llm.jaccard_tiles import LINKS_SCHEMA, TILE_KEYS, SetBlock, verify_tiles
from varve.llm.postings import (
    CountingSpec,
    Postings,
    PostingsWithTotals,
    map_with_corpus_totals,
)
from varve.llm.ragged import RaggedArray
from varve.llm.tasks import Batches, Columns, map_batches, split_text_batches
from varve.llm.words import hash_windows, hash_words
from varve.operators.graphs import connected_components
from varve.operators.joins import lookup, salted_lookup
from varve.storage.scratch import materialize, materialize_and_count

# Approximate block size limits, in sets and in shingles. Whichever is reached first applies.
SETS_PER_BLOCK = 1024
BLOCK_SHINGLES = 2**20
# Minimum cluster size at which giving a cluster dedicated blocks saves work.
_SETTLED_SETS = 512


def cluster_near_duplicates(
    documents: DataFrame, shingle_size: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the smallest id in the cluster) and ``n_links`` for each ``doc_id``.

    A document's shingle set contains the distinct ``shingle_size``-word n-grams of its ``text``, after ASCII
    lowercasing. A shorter text forms a single shingle. Two documents are linked if the Jaccard similarity of their
    sets is at least ``min_percent`` percent.

    Texts are never truncated. A text that is null or has no words has an empty set and no links. Rows with a null id
    are dropped, and duplicate ids are deduplicated by keeping the maximum text. Other columns are ignored, and empty
    input returns no rows.
    """
    members, sets = _prepare_sets(
        deduplicate_by_id(documents.select("doc_id", "text")), shingle_size, min_percent
    )
    clusters = _build_clusters(
        _link_similar_sets(sets, _build_routes(sets, min_percent), min_percent)
    )
    return salted_lookup(members, clusters, ["set_id"]).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("class_id", "set_id").alias("component_id"),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_size: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns.

    The clusters match ``cluster_near_duplicates``, but link counts aren't needed, so even a huge cluster takes linear
    work. The first pass compares only blocks with equal or adjacent indices, which connects most of a cluster. The
    second covers the remaining tiles, skipping those within one large cluster because they can't change the result.
    """
    documents = deduplicate_by_id(documents)
    members, sets = _prepare_sets(documents, shingle_size, min_percent)
    is_hot = greatest("blocks", "partner_blocks") > 2
    routes, hot_route_count = materialize_and_count(
        _build_routes(sets, min_percent), is_hot
    )
    clusters = _build_clusters(_link_similar_sets(sets, routes, min_percent, reach=1))
    if hot_route_count:
        large = clusters.where(col("class_size") >= _SETTLED_SETS).select(
            "set_id", col("class_id").alias("settled")
        )
        pending = lookup(
            sets.drop("settled"),
            routes.where(is_hot).select("group").distinct(),
            ["group"],
            "left_semi",
        )
        pending = materialize(_with_group_key(pending.join(large, "set_id", "left")))
        links = clusters.select("set_id", col("class_id").alias("root"), "links")
        clusters = _build_clusters(
            links.unionByName(
                _link_similar_sets(
                    pending, _build_routes(pending, min_percent), min_percent
                )
            )
        )
    duplicate_ids = members.where(col("doc_id") != col("set_id")).select("doc_id")
    duplicate_ids = duplicate_ids.union(
        clusters.where(col("set_id") != col("class_id")).select("set_id")
    )
    return exclude_ids(documents, build_id_set(duplicate_ids))


def _prepare_sets(
    documents: DataFrame, shingle_size: int, min_percent: int
) -> tuple[DataFrame, DataFrame]:
    if shingle_size < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "a shingle needs a word, and the threshold is a percentage above 0"
        )
    texts = documents.select(col("doc_id").cast("bigint"), "text")
    members = _group_identical_sets(texts, shingle_size)
    return members, _build_prefixed_sets(texts, members, shingle_size, min_percent)


def _build_clusters(links: DataFrame) -> DataFrame:
    """Return each linked ``set_id`` with its total ``links`` and its connected component's smallest id and size."""
    components = connected_components(
        links.select(col("set_id").alias("a"), col("root").alias("b"))
    )
    link_counts = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    nodes = materialize(
        link_counts.join(components.withColumnRenamed("node", "set_id"), "set_id")
    )
    cluster_stats = nodes.groupBy("component").agg(
        F.min("set_id").alias("class_id"), count("*").alias("class_size")
    )
    return lookup(nodes, cluster_stats, ["component"])


def _build_shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    return hash_windows(hash_words(pc.ascii_lower(texts)), shingle_size).tally()[0]


def _group_identical_sets(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Return each ``doc_id`` with its set's ``size``, document count (``copies``) and smallest id (``set_id``)."""

    def fingerprint_sets(batches: Batches) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            sets = _build_shingle_sets(batch["text"], shingle_size)
            yield batch["doc_id"], sets.lengths, [
                xxhash.xxh3_128_digest(shingles) for shingles in sets
            ]

    fingerprints = materialize(
        map_batches(
            texts, fingerprint_sets, "doc_id bigint, size bigint, digest binary"
        )
    )
    duplicates = (
        fingerprints.where(col("size") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("set_id"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    singleton_defaults = {
        "set_id": coalesce("set_id", "doc_id"),
        "copies": coalesce("copies", lit(1)),
    }
    return materialize(
        lookup(fingerprints, duplicates, ["digest"])
        .withColumns(singleton_defaults)
        .drop("digest")
    )


def _build_prefixed_sets(
    texts: DataFrame, members: DataFrame, shingle_size: int, min_percent: int
) -> DataFrame:
    """Return candidate sets with their ``shared`` shingles, rarest first. The first ``n_prefix`` form the prefix."""

    def build_postings(batch: pa.RecordBatch) -> Iterator[Postings]:
        shingles = _build_shingle_sets(batch["text"], shingle_size)
        keys = shingles.values
        doc_ids = batch["doc_id"].to_numpy()[shingles.rows]
        yield Postings(
            keys,
            np.zeros(len(keys), np.uint8),
            doc_ids,
            np.ones((len(keys), 1), np.uint8),
        )

    def filter_shared_shingles(
        postings_with_totals: PostingsWithTotals,
    ) -> Iterator[Columns]:
        for postings, totals in postings_with_totals:
            shared = np.flatnonzero(totals.of_key[:, 0] > 1)
            yield postings.doc_ids[shared], totals.of_key[shared, 0], postings.keys[
                shared
            ].view(np.int64)

    is_duplicate = col("doc_id") != col("set_id")
    sets = members.where(~is_duplicate).drop("doc_id")
    shared_postings = map_with_corpus_totals(
        exclude_ids(texts, build_id_set(members.where(is_duplicate))),
        CountingSpec(
            build_postings,
            counters=1,
            expected_postings=sets.agg(F.sum("size")).first()[0] or 0,
        ),
        filter_shared_shingles,
        "set_id bigint, frequency bigint, shingle bigint",
    )
    sorted_shingles = sort_array(collect_list(struct("frequency", "shingle")))[
        "shingle"
    ]
    min_overlap = call_function("div", col("size") * min_percent + 99, lit(100))
    prefixed_sets = (
        # Partial aggregation doesn't shrink collect_list data, so shuffle the raw rows.
        shared_postings.repartition("set_id")
        .groupBy("set_id")
        .agg(sorted_shingles.alias("shared"), count("*").alias("n_shared"))
        .join(sets, "set_id")
        .withColumn("n_prefix", (col("n_shared") - min_overlap + 1).cast("int"))
        .where(col("n_prefix") > 0)
        .withColumn("settled", lit(None).cast("bigint"))
    )
    return materialize(_with_group_key(prefixed_sets))


def _with_group_key(sets: DataFrame) -> DataFrame:
    return sets.withColumn(
        "group", unhex(md5(to_json(struct("size", "settled", _prefix()))))
    )


def _prefix() -> Column:
    return F.slice("shared", 1, col("n_prefix"))


def _build_routes(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return one row per ``group`` and candidate ``partner`` anchor, with the block counts of both anchors.

    Sets already in a large cluster use its id (``settled``) as their anchor and aren't compared with each other.
    """
    groups = materialize(
        sets.groupBy("group", "size", "settled").agg(
            any_value(_prefix()).alias("prefix"),
            F.min("set_id").alias("group_id"),
            count("*").alias("members"),
            F.sum(greatest("n_shared", lit(BLOCK_SHINGLES // SETS_PER_BLOCK))).alias(
                "load"
            ),
        )
    )
    prefix_index = groups.select(
        "group_id", "members", explode("prefix").alias("shingle")
    )
    frequencies = (
        prefix_index.groupBy("shingle")
        .agg(F.sum("members").alias("holders"))
        .where(col("holders") > 1)
    )
    most_frequent = F.max(struct("holders", "shingle"))["shingle"].alias("anchor")
    anchors = (
        lookup(prefix_index, frequencies, ["shingle"], "inner")
        .groupBy("group_id")
        .agg(most_frequent)
    )
    groups = materialize(
        groups.join(anchors, "group_id").withColumn(
            "anchor", coalesce("settled", "anchor")
        )
    )
    blocks = groups.groupBy("anchor").agg(
        ceil(F.sum("load") / BLOCK_SHINGLES).alias("blocks")
    )
    partners = lookup(
        _find_partner_anchors(groups, min_percent),
        blocks.toDF("partner", "partner_blocks"),
        ["partner"],
    )
    return lookup(
        groups.select("group", "group_id", "anchor"), blocks, ["anchor"]
    ).join(partners, "group_id")


def _link_similar_sets(
    sets: DataFrame, routes: DataFrame, min_percent: int, reach: int = 2**62
) -> DataFrame:
    """Replicate each set to the partner blocks within ``reach`` of its own block index, then verify the tiles.

    Each pair of sets is compared in at most one tile.
    """
    block = pmod(xxhash64("set_id"), col("blocks"))
    first = greatest(block - reach, lit(0))
    last = least(block + reach, col("partner_blocks") - 1)
    own = struct(col("anchor"), block.alias("block"))
    partner = struct(
        col("partner").alias("anchor"), col("partner_block").alias("block")
    )
    keys = [
        side[field]
        for side in (least(own, partner), greatest(own, partner))
        for field in ("anchor", "block")
    ]
    tiles = (
        sets.join(routes, "group")
        .withColumn(
            "partner_block", explode(when(first <= last, sequence(first, last)))
        )
        .select(
            *(key.alias(name) for key, name in zip(keys, TILE_KEYS)),
            (own <= partner).alias("on_left"),
            (own >= partner).alias("on_right"),
            *SetBlock._fields,
        )
    )
    verify = partial(verify_tiles, min_percent=min_percent)
    return materialize(
        map_batches(
            tiles.repartition(*TILE_KEYS).sortWithinPartitions(*TILE_KEYS),
            verify,
            LINKS_SCHEMA,
        )
    )


def _find_partner_anchors(groups: DataFrame, min_percent: int) -> DataFrame:
    """Return each group's ``partner`` anchors: its own (unless settled) and any passing the prefix and size filters."""
    prefix_index = groups.select(
        "group_id", "size", "anchor", explode("prefix").alias("shingle")
    )
    size_bounds = prefix_index.groupBy("shingle", col("anchor").alias("partner")).agg(
        F.min("size").alias("smallest"), F.max("size").alias("largest")
    )
    other_anchors = prefix_index.join(size_bounds, "shingle").where(
        (col("partner") != col("anchor"))
        & (100 * col("largest") >= min_percent * col("size"))
        & (100 * col("size") >= min_percent * col("smallest"))
    )
    own_anchors = groups.where(isnull("settled")).select(
        "group_id", col("anchor").alias("partner")
    )
    return own_anchors.unionByName(
        other_anchors.select("group_id", "partner")
    ).distinct()
