"""Set similarity join that uses prefix filtering to avoid comparing all pairs of owners."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railwatch.functions.timestamps import floor_div
from railwatch.operators.joins import join_lookup
from railwatch.operators.ordered import with_preceding_aggregate
from railwatch.sources.folders import materialize

# Members are ranked in blocks of this size so that no task sorts an owner's entire set.
_STRETCH = 2**16


def find_similar_sets(
    memberships: DataFrame, min_overlap: int, jaccard_denom: int
) -> tuple[DataFrame, DataFrame]:
    """Link owners with at least ``min_overlap`` shared members and Jaccard similarity >= ``1 / jaccard_denom``.

    ``memberships`` holds distinct pairs of ``owner`` and integer ``member``. Owners with identical sets are
    deduplicated into one ``node``, identified by the smallest owner. Returns two materialized DataFrames. The first
    maps each ``owner`` with enough members to its node and the node's owner count, ``twins``. The second holds the
    edges from ``node`` to ``neighbour``, in both directions, with the latter's owner count, ``neighbour_twins``.

    Filtering causes no false negatives: linked sets have similar sizes and share one of their rarest members, so only
    those pairs are compared. Very frequent members rank last, which keeps them from generating candidate pairs.
    """
    memberships = materialize(memberships, "memberships")
    signature_aggs = [
        F.count("*").alias("size"),
        *(F.bit_xor(F.xxhash64(F.lit(n), "member")).alias(f"hash{n}") for n in (1, 2)),
    ]
    signatures = (
        memberships.groupBy("owner")
        .agg(*signature_aggs)
        .filter(F.col("size") >= min_overlap)
    )
    nodes = signatures.groupBy("size", "hash1", "hash2").agg(
        F.min("owner").alias("node"), F.count("*").alias("twins")
    )
    owner_nodes = materialize(
        signatures.join(nodes, ["size", "hash1", "hash2"]).select(
            "owner", "node", "twins", "size"
        ),
        "twin-sets",
    )
    members = join_lookup(
        memberships, owner_nodes.filter(F.col("owner") == F.col("node")), ["owner"]
    ).drop("owner")

    candidates = _prefix_filter_pairs(
        materialize(members, "distinct-sets"), min_overlap, jaccard_denom
    )
    # Pack 64 consecutive member IDs into each bitmap word so that overlap is counted one word at a time.
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod("member", F.lit(64)).cast("int")
    )
    bitmaps = members.groupBy("node", floor_div(F.col("member"), 64).alias("word")).agg(
        F.bit_or(mask).alias("bits")
    )
    joined = candidates.join(bitmaps, "node").join(
        bitmaps.toDF("neighbour", "word", "neighbour_bits"), ["neighbour", "word"]
    )
    overlap_agg = F.sum(
        F.bit_count(F.col("bits").bitwiseAND(F.col("neighbour_bits")))
    ).alias("shared")
    overlap = F.col("shared")
    union_size = F.col("size") + F.col("neighbour_size") - F.col("shared")
    edges = (
        joined.groupBy(*candidates.columns)
        .agg(overlap_agg)
        .filter((overlap >= min_overlap) & (overlap * jaccard_denom >= union_size))
    )
    both_directions = F.array(
        F.struct("node", "neighbour", "neighbour_twins"),
        F.struct(
            F.col("neighbour").alias("node"),
            F.col("node").alias("neighbour"),
            F.col("twins").alias("neighbour_twins"),
        ),
    )
    return owner_nodes.drop("size"), materialize(
        edges.select(F.inline(both_directions)), "set-links"
    )


def _prefix_filter_pairs(
    members: DataFrame, min_overlap: int, jaccard_denom: int
) -> DataFrame:
    """Return candidate pairs of similarly sized nodes whose prefixes share a member.

    A prefix omits a set's most frequent members, which are too few to reach the required overlap on their own.
    """
    with_counts = join_lookup(
        members,
        materialize(members.groupBy("member").count(), "member-counts"),
        ["member"],
    )
    blocks = [F.col("count"), floor_div(F.col("member"), _STRETCH)]
    ranked = with_preceding_aggregate(
        with_counts,
        "rarer",
        F.sum,
        F.lit(1),
        keys=["node"],
        order=["member"],
        blocks=blocks,
    )
    required_overlap = F.greatest(
        F.lit(min_overlap), F.ceil(F.col("size") / jaccard_denom)
    )
    prefixes = ranked.filter(
        F.coalesce("rarer", F.lit(0)) <= F.col("size") - required_overlap
    ).select("member", "node", "twins", "size")
    prefixes = materialize(prefixes, "rarest-members")
    pairs = prefixes.join(
        prefixes.toDF("member", "neighbour", "neighbour_twins", "neighbour_size"),
        "member",
    )
    has_similar_size = F.least("size", "neighbour_size") * jaccard_denom >= F.greatest(
        "size", "neighbour_size"
    )
    return (
        pairs.filter((F.col("node") < F.col("neighbour")) & has_similar_size)
        .drop("member")
        .distinct()
    )
