"""Exact and approximate set similarity joins that avoid comparing all pairs.

The exact join uses prefix filtering with length and position bounds (Xiao et al., "Efficient
similarity joins for near duplicate detection", 2008). With members ordered rarest first, two sets
can be similar only if their prefixes overlap. This relies on rare members: when member cardinality
is low, a large fraction of all pairs become candidates. MinHash LSH doesn't have this limitation.
"""

import math

from pyspark.sql import DataFrame

from latchlog.functions.sql import columns, to_aliased_columns
from latchlog.operators import ordered
from latchlog.operators.joins import lookup
from latchlog.storage.workspace import materialize

_ROUNDING_TOLERANCE = 1e-9
_BAND_WIDTH = 4
_FALSE_NEGATIVE_RATE = 0.01
_SETS_PER_BLOCK = 256


def similar_sets(
    memberships: DataFrame, threshold: float, least_size: int = 1
) -> DataFrame:
    """Return all pairs (a, b, shared, similarity) with Jaccard similarity >= ``threshold``.

    ``memberships`` must have distinct (owner, member) rows. In each pair, a < b. Sets are never
    collected into a single row, so they can be of any size.
    """
    ranked_df = materialize(_rank_members_by_rarity(memberships, least_size))
    candidates_df = _prefix_filter_candidates(
        ranked_df, threshold - _ROUNDING_TOLERANCE
    )
    return _verify_candidates(
        candidates_df, ranked_df.select("owner", "member"), threshold
    )


def likely_similar_sets(
    memberships: DataFrame, threshold: float, least_size: int = 1
) -> DataFrame:
    """Approximate ``similar_sets`` using LSH, with a 1% false negative rate at the threshold.

    Returned values are exact. Pairs with higher similarity are missed far less often. Identical
    sets are never missed, because they are deduplicated to one representative before the search.
    """
    hash_exprs = (f"bit_xor(xxhash64({seed}, member))" for seed in (-1, -2))
    fingerprint_cols = to_aliased_columns(
        content=f"struct(count(*) AS size, {', '.join(hash_exprs)})"
    )
    sets_df = memberships.groupBy("owner").agg(*fingerprint_cols)
    sets_df = materialize(sets_df.filter(f"content.size >= {least_size}"))
    representatives_df = sets_df.groupBy("content").agg(
        *to_aliased_columns(first="min(owner)")
    )
    owners_df = lookup(sets_df, representatives_df, ["content"], "inner")
    owners_df = materialize(owners_df.selectExpr("owner", "first", "content.size"))
    members_df = materialize(
        lookup(memberships, owners_df.filter("owner = first"), ["owner"], "inner")
    )

    candidates_df = _lsh_candidates(members_df, threshold)
    pairs_df = _verify_candidates(
        candidates_df, members_df.select("owner", "member"), threshold
    )
    identical_df = (
        owners_df.filter("owner != first")
        .selectExpr("first", "first", "size", "1D")
        .distinct()
    )
    return (
        pairs_df.union(identical_df)
        .join(owners_df.selectExpr("first AS a", "owner AS one"), "a")
        .join(owners_df.selectExpr("first AS b", "owner AS other"), "b")
        .filter("a != b OR one < other")
        .select(
            *to_aliased_columns(a="least(one, other)", b="greatest(one, other)"),
            "shared",
            "similarity",
        )
    )


def _lsh_candidates(members_df: DataFrame, threshold: float) -> DataFrame:
    """Return pairs that collide in any MinHash band. Large buckets are salted to avoid skew."""
    collision_probability = min(threshold, 0.99) ** _BAND_WIDTH
    num_bands = math.ceil(
        math.log(_FALSE_NEGATIVE_RATE) / math.log(1 - collision_probability)
    )
    minhashes = ", ".join(
        f"min(xxhash64(band, {seed}, member))" for seed in range(_BAND_WIDTH)
    )
    banded_df = members_df.selectExpr("*", f"explode(sequence(1, {num_bands})) AS band")
    buckets_df = banded_df.groupBy("owner", "size", "band").agg(
        *to_aliased_columns(bucket=f"xxhash64({minhashes})")
    )
    buckets_df = materialize(buckets_df.drop("band"))
    shared_buckets_df = buckets_df.groupBy("bucket").count().filter("count > 1")
    entries_df = lookup(buckets_df, shared_buckets_df, ["bucket"], "inner")

    def build_join_side(alias: str, salt_expr: str) -> DataFrame:
        return entries_df.select(
            "bucket",
            *to_aliased_columns(block=salt_expr, **{alias: "struct(size, owner)"}),
        )

    num_salts = f"ceil(count / {_SETS_PER_BLOCK})"
    return (
        build_join_side("one", f"pmod(xxhash64(owner), {num_salts})")
        .join(
            build_join_side("other", f"explode(sequence(0, {num_salts} - 1))"),
            ["bucket", "block"],
        )
        .filter(
            f"one < other AND one.size >= {threshold - _ROUNDING_TOLERANCE}D * other.size"
        )
        .select(
            *to_aliased_columns(
                small="one.owner",
                large="other.owner",
                both_sizes="one.size + other.size",
            )
        )
        .distinct()
    )


def _verify_candidates(
    candidates_df: DataFrame, members_df: DataFrame, threshold: float
) -> DataFrame:
    small_set_members_df = candidates_df.join(
        members_df.toDF("small", "member"), "small"
    )
    return (
        lookup(
            small_set_members_df,
            members_df.toDF("large", "member"),
            ["large", "member"],
            "left_semi",
        )
        .groupBy(
            *to_aliased_columns(a="least(small, large)", b="greatest(small, large)")
        )
        .agg(
            *to_aliased_columns(
                shared="count(*)", similarity="count(*) / (max(both_sizes) - count(*))"
            )
        )
        .filter(f"similarity >= {threshold}D")
    )


def _rank_members_by_rarity(memberships: DataFrame, least_size: int) -> DataFrame:
    """Rank each set's members rarest first, returning (owner, member, size, remaining).

    ``remaining`` is the suffix length: the number of members ranked at or after this one.
    """
    sizes_df = memberships.groupBy("owner").agg(*to_aliased_columns(size="count(*)"))
    eligible_owners_df = sizes_df.filter(f"size >= {least_size}")
    members_df = materialize(
        lookup(memberships, eligible_owners_df, ["owner"], "inner")
    )
    # Members unique to one set rank first and can't overlap, so they only count toward its size.
    shared_members_df = (
        members_df.groupBy("member")
        .agg(*to_aliased_columns(owners="count(*)"))
        .filter("owners > 1")
    )
    ranked_df = ordered.running(
        materialize(lookup(members_df, shared_members_df, ["member"], "inner")),
        ["owner"],
        ["-owners", "member"],
        commoner=ordered.total("1"),
    )
    return ranked_df.selectExpr("owner", "member", "size", "commoner + 1 AS remaining")


def _prefix_filter_candidates(ranked_df: DataFrame, threshold: float) -> DataFrame:
    """Return pairs whose prefixes overlap and whose suffixes are long enough to be similar."""
    min_overlap_ratio = threshold / (1 + threshold)

    def build_join_side(alias: str, min_suffix_ratio: float) -> DataFrame:
        prefix_df = ranked_df.filter(f"remaining >= {min_suffix_ratio}D * size")
        return prefix_df.toDF(alias, "member", f"{alias}_size", f"{alias}_remaining")

    return (
        build_join_side("small", 2 * min_overlap_ratio)
        .join(build_join_side("large", threshold), "member")
        .filter("(small_size, small) < (large_size, large)")
        .withColumns(columns(both_sizes="small_size + large_size"))
        .filter(
            f"least(small_remaining, large_remaining) >= {min_overlap_ratio}D * both_sizes"
        )
        .select("small", "large", "both_sizes")
        .distinct()
    )
