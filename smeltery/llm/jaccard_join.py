"""Exact Jaccard self-join of shingle sets, using the size-aware method of Deng, Tao and Li (SIGMOD 2018).

A set's signature consists of its rarest shingles, and two sets that meet the similarity threshold
share at least c signature shingles. A light set (one with a small signature) enumerates its
subsets of size c and joins other light sets on them. A heavy set scans the posting lists of its
shingles and counts its overlap with every other set. The light/heavy boundary is chosen to
minimize the estimated cost. Every candidate pair is then verified against the full sets.

Sets that are already connected need no comparison. While posting lists are long, each set is
therefore compared with only one leader from its lists. This merges a large group of near
duplicates in linear time, after which all remaining cross-group candidate pairs are generated.
"""

from __future__ import annotations

import math
from collections import defaultdict
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.corpus import document_key
from smeltery.llm.groups import find_components, min_id_per_component
from smeltery.llm.shingles import shingle
from smeltery.operators.joins import skew_join
from smeltery.operators.sizing import materialize

MAX_SIZE_BOUNDARY = 64
COST_SAMPLE_SIZE = 1000
PAIRS_PER_ENTRY = 2


def find_similar_groups(
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    subset_size: int = 2,
    boundary: int | None = None,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``text_hash`` per row.

    A document's shingles are its distinct n-grams of ``width`` words, with ASCII letters lowercased;
    a shorter document forms a single shingle. Two documents match if their Jaccard similarity is at
    least ``threshold``, and ``component_id`` is the lowest id in their connected component.
    ``subset_size`` and ``boundary`` (by default chosen by cost) only affect performance.

    A null, empty or blank text has no shingles and matches nothing. Every row is compared by its
    own text, even if its id is duplicated or null; a group with only null ids has a null component.
    """
    share, subset_size = _resolve_settings(threshold, subset_size)
    members, sets = shingle(docs, width, share)
    groups = _cluster_sets(
        sets,
        _build_inverted_index(sets, share, subset_size, boundary),
        share,
        subset_size,
    )
    component_ids = min_id_per_component(
        members.groupBy("set_id").agg(F.min("key.doc_id").alias("doc_id")), groups
    )
    return skew_join(members, component_ids, ["set_id"]).select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("lowest_id"))
        .otherwise(F.col("key.doc_id"))
        .alias("component_id"),
        "key.text_hash",
    )


def find_similar_pairs(
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    subset_size: int = 2,
    boundary: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return all pairs of distinct sets that match as in ``find_similar_groups``, and the sets' members.

    The pairs contain the set ids ``left`` and ``right`` and their ``similarity``. The members have one
    row per document: ``doc_id``, ``set_id`` and ``n_links``, the number of other documents it matches.
    Near duplicates in a large group all match each other, so runtime is quadratic in the group size.
    """
    share, subset_size = _resolve_settings(threshold, subset_size)
    members, sets = shingle(docs, width, share)
    entries = materialize(
        _unresolved_entries(
            _build_inverted_index(sets, share, subset_size, boundary),
            _empty_groups(sets),
        )
    )
    pairs = materialize(_verified(_all_candidates(entries, subset_size), sets, share))
    doc_counts = members.filter(F.col("size") > 0).groupBy("set_id").count()
    symmetric_pairs = (
        pairs.select("left", "right")
        .union(pairs.select("right", "left"))
        .toDF("own", "set_id")
    )
    neighbour_counts = skew_join(symmetric_pairs, doc_counts, ["set_id"]).select(
        "own", "count"
    )
    link_counts = (
        doc_counts.union(neighbour_counts)
        .groupBy("set_id")
        .agg((F.sum("count") - 1).alias("n_links"))
    )
    members_with_counts = skew_join(members, link_counts, ["set_id"], "left").fillna(
        0, "n_links"
    )
    return pairs, members_with_counts.select("key.doc_id", "set_id", "n_links")


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Deduplicate with ``find_similar_groups``, keeping each group's lowest-id row (one copy if it is repeated)."""
    representatives = find_similar_groups(docs, **options).filter(
        F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
    keys_to_keep = representatives.select(
        F.struct("doc_id", "text_hash").alias("key")
    ).distinct()
    rows = docs.select(
        document_key().alias("key"), F.struct("*").alias("row")
    ).dropDuplicates(["key"])
    return rows.join(keys_to_keep, "key", "left_semi").select("row.*")


def choose_size_boundary(signatures: DataFrame, subset_size: int) -> int:
    """Return the light-set ``signature`` size limit that minimizes join cost, estimated from a bounded sample.

    Treating a set as light costs one row per subset. In return, two light sets sharing k shingles
    produce one join row per subset of those shingles instead of k rows, which usually means none.
    """
    eligible = signatures.filter(F.size("signature") <= MAX_SIZE_BOUNDARY)
    sample = [
        row.signature
        for row in eligible.orderBy("set_id").select("signature").take(COST_SAMPLE_SIZE)
    ]
    scale = (
        eligible.count() / COST_SAMPLE_SIZE if len(sample) == COST_SAMPLE_SIZE else 1
    )
    postings = defaultdict(list)
    for index, signature in enumerate(sample):
        for element in signature:
            postings[element].append(index)
    overlaps = np.zeros((len(sample), len(sample)), np.int8)
    for indices in postings.values():
        overlaps[np.ix_(indices, indices)] += 1
    left, right = np.nonzero(np.triu(overlaps, 1))
    sizes = np.fromiter(map(len, sample), int)
    overlap = overlaps[left, right]
    subset_counts = np.array(
        [math.comb(size, subset_size) for size in range(MAX_SIZE_BOUNDARY + 1)], float
    )
    index_cost = np.bincount(sizes, subset_counts[sizes], len(subset_counts))
    join_cost_delta = np.bincount(
        np.maximum(sizes[left], sizes[right]),
        subset_counts[overlap] - overlap,
        len(subset_counts),
    )
    return int(np.argmin(np.cumsum(scale * index_cost + scale**2 * join_cost_delta)))


def _resolve_settings(threshold: float, subset_size: int) -> tuple[Fraction, int]:
    """Convert the threshold to a fraction and cap the subset size at the minimum overlap of distinct matching sets."""
    if not 0 < threshold <= 1 or subset_size < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a subset cannot be empty"
        )
    share = Fraction(threshold).limit_denominator(10**6)
    return share, (
        min(subset_size, math.ceil(share / (1 - share))) if share < 1 else subset_size
    )


def _empty_groups(sets: DataFrame) -> DataFrame:
    return sets.select("set_id", F.col("set_id").alias("group")).limit(0)


def _cluster_sets(
    sets: DataFrame, entries: DataFrame, share: Fraction, subset_size: int
) -> DataFrame:
    """Map each matched ``set_id`` to its ``group``, omitting the root set whose id identifies the group."""
    pair_budget = PAIRS_PER_ENTRY * entries.count()
    previous_pair_count = math.inf
    groups = _empty_groups(sets)
    while True:
        entries = materialize(_unresolved_entries(entries, groups))
        pair_count = (
            entries.filter(F.col("group") != F.col("leader.group"))
            .agg(F.sum(F.col("length") - 1))
            .first()[0]
        )
        if not pair_count:
            return groups
        is_last_pass = pair_count <= pair_budget or pair_count > previous_pair_count / 2
        edges = _verified(
            (
                _all_candidates(entries, subset_size)
                if is_last_pass
                else _leader_candidates(entries)
            ),
            sets,
            share,
        )
        groups = find_components(edges.drop("similarity").union(groups)).toDF(
            "set_id", "group"
        )
        if is_last_pass:
            return groups
        entries = entries.drop("group", "leader", "length")
        previous_pair_count = pair_count


def _build_inverted_index(
    sets: DataFrame, share: Fraction, subset_size: int, boundary: int | None
) -> DataFrame:
    """Index every set by its signature shingles, and every light set by its signature subsets as well.

    ``list`` is the posting list key, ``scans`` marks the entries that probe for matches, and
    ``weight`` is the number of shared shingles that a hit implies. ``room`` is the positional filter
    bound: the size of the largest set that the shingles from the entry's position on could still match.
    """
    numerator, denominator = share.as_integer_ratio()
    slack = F.expr(
        f"size(shared) - ({numerator} * size + {denominator - 1}) div {denominator}"
    )
    signatures = sets.withColumns(
        {
            "signature": F.slice("shared", 1, (slack + subset_size).cast("int")),
            "shared": F.size("shared"),
        }
    )
    is_light = F.size("signature") <= (
        choose_size_boundary(signatures, subset_size) if boundary is None else boundary
    )

    def build_postings(
        df: DataFrame, kind: str, num_shingles: int, scans: Column
    ) -> DataFrame:
        df = df.withColumns({"scans": scans, "list": F.lit(kind), "place": F.lit(0)})
        for remaining in reversed(range(num_shingles)):
            df = df.withColumn(
                "place",
                F.explode(
                    F.sequence(F.col("place") + 1, F.size("signature") - remaining)
                ),
            )
            df = df.withColumn(
                "list", F.xxhash64("list", F.element_at("signature", F.col("place")))
            )
        max_size = F.expr(
            f"least(shared - place + {subset_size}, shared) * {numerator + denominator}L div {numerator} - size"
        )
        weight = F.lit(num_shingles).alias("weight")
        return df.select(
            "list",
            "set_id",
            "size",
            "commonness",
            "scans",
            weight,
            max_size.alias("room"),
        )

    signatures = signatures.filter(F.col("shared") >= subset_size)
    return build_postings(signatures, "shingle", 1, ~is_light).union(
        build_postings(signatures.filter(is_light), "subset", subset_size, F.lit(True))
    )


def _unresolved_entries(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """Return entries that may still match another ``group``, with their posting list's ``leader`` and ``length``."""
    grouped = entries.join(groups, "set_id", "left").withColumn(
        "group", F.coalesce("group", "set_id")
    )
    # The smaller set of any pair has room >= size, so every entry must satisfy this or pair with one that does.
    can_be_smaller = F.col("room") >= F.col("size")
    list_stats = grouped.groupBy("list").agg(
        F.max(F.struct("commonness", "set_id", "group", "size", "room", "scans")).alias(
            "leader"
        ),
        F.count("*").alias("length"),
        F.min(F.when(can_be_smaller, F.col("size"))).alias("least_size"),
        F.max(F.when(can_be_smaller, F.col("room"))).alias("most_room"),
        (F.bool_or("scans") & (F.min("group") != F.max("group"))).alias("open"),
    )
    unresolved = skew_join(
        grouped, list_stats.filter("open"), ["list"], like=entries, spread_by=["set_id"]
    )
    return unresolved.filter("room >= least_size AND size <= most_room").drop(
        "least_size", "most_room", "open"
    )


def _is_candidate_pair(other: Column) -> Column:
    sizes_compatible = (F.col("size") <= other["room"]) & (
        other["size"] <= F.col("room")
    )
    return (
        sizes_compatible
        & (F.col("scans") | other["scans"])
        & (F.col("group") != other["group"])
    )


def _leader_candidates(entries: DataFrame) -> DataFrame:
    """Pair each set with the eligible leader outside its group that has the highest ``commonness``."""
    best_leaders = (
        entries.filter(_is_candidate_pair(F.col("leader")))
        .groupBy("set_id")
        .agg(F.max("leader")["set_id"])
    )
    return best_leaders.toDF("left", "right")


def _all_candidates(entries: DataFrame, subset_size: int) -> DataFrame:
    """Return cross-group candidate pairs that share at least ``subset_size`` signature shingles.

    At least one set in each pair is outside the leader's group.
    """
    outside_leader_group = F.col("group") != F.col("leader.group")
    other = F.col("other")
    others = entries.filter(outside_leader_group).select(
        "list", F.struct("set_id", "group", "size", "room", "scans").alias("other")
    )
    joined = skew_join(entries, others, ["list"], spread_by=["set_id"])
    unique_hits = joined.filter(
        _is_candidate_pair(other)
        & (~outside_leader_group | (F.col("set_id") < other["set_id"]))
    )
    pair_key = F.least("set_id", "other.set_id").alias("left"), F.greatest(
        "set_id", "other.set_id"
    ).alias("right")
    return (
        unique_hits.groupBy(*pair_key)
        .agg(F.sum("weight").alias("met"))
        .filter(F.col("met") >= subset_size)
        .drop("met")
    )


def _verified(candidates: DataFrame, sets: DataFrame, share: Fraction) -> DataFrame:
    """Return the candidate pairs whose full sets have a Jaccard similarity of at least ``share``."""
    pairs = candidates = materialize(candidates)
    for side in ("left", "right"):
        side_sets = sets.select(
            F.col("set_id").alias(side), F.struct("size", "shared").alias(f"{side}_set")
        )
        pairs = skew_join(
            pairs, side_sets, [side], like=candidates, spread_by=["left", "right"]
        )
    overlap = F.size(F.array_intersect("left_set.shared", "right_set.shared")).cast(
        "bigint"
    )
    union_size = F.col("left_set.size") + F.col("right_set.size") - overlap
    matches = pairs.filter(overlap * share.denominator >= union_size * share.numerator)
    return matches.select("left", "right", (overlap / union_size).alias("similarity"))
