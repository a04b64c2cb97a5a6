"""Build a trie of conversation prefixes to measure the savings from training on each shared prefix only once.

Turns are hashed to 128-bit fingerprints, and conversations are sorted by them. Each sorted range partition (the
``stretch`` column) yields a forest (:mod:`railwatch.llm.trie_forest`), and the contracted forests are merged across
partition boundaries, a few dozen at a time. The sort breaks ties by id, so a common first turn or a heavily duplicated
conversation does not cause partition skew.

To bound row size, long conversations are split into *bands* of turns. Each band is inserted into the trie of all bands
with the same preceding turns. Deeper tries are built first so that their subtree totals can be propagated upwards.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from railwatch.functions.outcomes import sum_columns
from railwatch.llm.expressions import integer_divide
from railwatch.llm.staging import Scratch, broadcast_if_small
from railwatch.llm.trie_forest import STEP_BYTES, Forest, Node
from railwatch.operators.joins import join_lookup
from railwatch.operators.ordered import with_preceding_aggregate

_NODE_FIELDS = {
    "band": pa.int64(),
    "stem": pa.string(),
    "path": pa.binary(),
    "sizes": pa.list_(pa.int32()),
    **dict.fromkeys(
        ("conv_id", "n_convs", "n_ends", "n_children", "forks", "saved"), pa.int64()
    ),
    "ended": pa.list_(pa.int64()),
    "was_open": pa.bool_(),
}
_FOREST_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        **_NODE_FIELDS,
        **dict.fromkeys(("stretch", "depth", "parent_conv_id"), pa.int64()),
        **dict.fromkeys(("key", "parent_key"), pa.binary()),
        "savings": pa.list_(pa.int64()),
    }
)

# Subtree totals that later bands contribute to a band's last node.
_SUBTREE_TOTAL_COLUMNS = ("n_children", "forks", "saved")

# Turn positions and running sums over bands are computed per conversation in blocks of 2 ** _BLOCK_BITS.
_BLOCK_BITS = 12


@dataclass(frozen=True)
class TrieLayout:
    """Partitioning settings that do not affect results: turns per band, bands per task, and forests per merge."""

    band_turns: int = 64
    stretch_rows: int = 200_000
    fan_in: int = 64

    def __post_init__(self) -> None:
        if min(self.band_turns, self.stretch_rows, self.fan_in - 1) < 1:
            raise ValueError(
                "bands and stretches cannot be empty, and at least two forests must be merged at a time"
            )


@dataclass(frozen=True)
class PrefixTrie:
    """A trie as two materialised tables. Nodes are keyed by ``depth`` in turns and their minimum ``conv_id``.

    ``nodes`` has one row per distinct prefix, including the empty root at depth 0, with ``parent_conv_id`` (null for
    the root), ``n_convs`` (conversations with that prefix), ``n_children``, and the subtree totals ``n_leaves`` and
    ``saved_bytes``. The latter sums the UTF-8 byte length of each node's last text times its ``n_convs`` - 1.
    ``endings`` maps each ``conv_id`` to its terminal node: ``node_conv_id`` and ``depth``.
    """

    nodes: DataFrame
    endings: DataFrame


def build_trie(
    turns: DataFrame,
    extra_convs: DataFrame | None = None,
    layout: TrieLayout = TrieLayout(),
) -> PrefixTrie:
    """Build the trie of the conversations in ``turns`` and each ``conv_id`` in ``extra_convs``, which may lack turns.

    Turns are equal when role and text match. Ordering and null and duplicate handling follow :func:`number_turns`.
    Texts and conversations may be any length. With no conversations, the trie is empty and has no root.
    """
    with Scratch(turns.sparkSession, "prefix-trie") as scratch:
        bands = _build_bands(
            _fingerprint_turns(turns, scratch), extra_convs, layout.band_turns, scratch
        )
        if (
            deeper_bands := _with_zero_totals(bands.where(F.col("band") > 0))
        ).isEmpty():
            with_totals = _with_zero_totals(bands)
        else:
            subtree_totals = scratch.store(
                _subtree_totals(
                    deeper_bands, _build_forests(deeper_bands, layout, scratch)
                )
            )
            with_totals = bands.join(
                broadcast_if_small(subtree_totals), ["conv_id", "band"], "left"
            ).fillna(0)
        forests = _build_forests(with_totals, layout, scratch)
        parent_ids = forests.select(
            F.col("key").alias("parent_key"), F.col("conv_id").alias("final_parent")
        )
        parent_lookup = scratch.store(parent_ids.dropna(subset="parent_key"))
        forests = _with_parent(
            forests.withColumn(
                "depth", F.col("band") * layout.band_turns + F.col("depth")
            ),
            parent_lookup,
        )
        endings = forests.where(F.col("kind") == "ending").select(
            F.explode("ended").alias("conv_id"),
            F.col("parent_conv_id").alias("node_conv_id"),
            "depth",
        )
        return PrefixTrie(
            scratch.keep(_expand_branches(forests.where(F.col("kind") == "branch"))),
            scratch.keep(endings),
        )


def number_turns(turns: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``turn``, ``role``, ``text`` and each turn's 0-based ``position`` in its conversation.

    Turns are ordered by ``turn`` (nulls first), then role and text. Duplicate rows count as separate turns. Null roles
    and texts become empty strings. Rows with a null ``conv_id`` are dropped, and other columns are ignored.
    """
    return _with_positions(_clean_turns(turns), "role", "text")


def _clean_turns(turns: DataFrame) -> DataFrame:
    text_cols = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    return turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *text_cols
    ).dropna(subset="conv_id")


def _with_positions(turns: DataFrame, *tiebreakers: str) -> DataFrame:
    order = ["turn", *tiebreakers]
    blocks = [F.shiftright("turn", _BLOCK_BITS)]
    numbered = with_preceding_aggregate(
        turns, "position", F.sum, F.lit(1), keys=["conv_id"], order=order, blocks=blocks
    )
    return numbered.fillna({"position": 0})


def _fingerprint_turns(turns: DataFrame, scratch: Scratch) -> DataFrame:
    """Compute each turn's ``position``, fingerprint (``step``) and ``size``. Text is shuffled only to break ties."""
    fingerprint = F.substring(
        F.sha2(F.concat_ws(":", F.octet_length("role"), "role", "text"), 256),
        1,
        2 * STEP_BYTES,
    )
    fingerprinted = _clean_turns(turns).withColumns(
        {"step": fingerprint, "size": F.octet_length("text")}
    )
    without_text = scratch.store(fingerprinted.drop("role", "text"))
    if (
        without_text.groupBy("conv_id", "turn")
        .count()
        .where(F.col("count") > 1)
        .isEmpty()
    ):
        return _with_positions(without_text)
    return _with_positions(fingerprinted, "role", "text")


def _build_bands(
    turns: DataFrame, extra_convs: DataFrame | None, band_turns: int, scratch: Scratch
) -> DataFrame:
    """Materialise each conversation's bands with ``path``, ``sizes`` and ``stem``, a hash of all preceding turns.

    Every conversation ends in exactly one partial band, which may be empty.
    """
    band = integer_divide(F.col("position"), band_turns).alias("band")
    grouped = turns.groupBy("conv_id", band).agg(
        F.sort_array(F.collect_list(F.struct("position", "step", "size"))).alias(
            "turns"
        )
    )
    path = F.unhex(F.array_join("turns.step", ""))
    paths = scratch.store(
        grouped.select(
            "conv_id", "band", path.alias("path"), F.col("turns.size").alias("sizes")
        )
    )

    def slice_digest(start: int) -> Column:
        digest = F.sha2(F.concat_ws(":", "band", F.hex("path")), 256)
        return F.conv(F.substring(digest, start, 12), 16, 10).cast("decimal(15,0)")

    # A sum of 96-bit hashes can be accumulated across blocks and fits in a Spark decimal for any conversation.
    full_bands = paths.where(F.size("sizes") == band_turns).select(
        "conv_id", "band", (slice_digest(1) * 2**48 + slice_digest(13)).alias("own")
    )
    running_sums = _with_band_running_sum(full_bands, "earlier", F.col("own"))
    prefix_hash = (F.col("earlier") + F.col("own")).cast("string")
    later_bands = running_sums.select(
        "conv_id", (F.col("band") + 1).alias("band"), prefix_hash.alias("stem")
    )
    ids = (
        paths.select("conv_id")
        if extra_convs is None
        else paths.select("conv_id").union(extra_convs.select("conv_id"))
    )
    first_bands = (
        ids.dropna()
        .distinct()
        .select("conv_id", F.lit(0).alias("band"), F.lit("").alias("stem"))
    )
    bands = later_bands.union(first_bands).join(paths, ["conv_id", "band"], "left")
    defaults = {
        "path": F.coalesce("path", F.lit(b"")),
        "sizes": F.coalesce("sizes", F.array()),
    }
    return scratch.store(bands.withColumns(defaults))


def _with_zero_totals(bands: DataFrame) -> DataFrame:
    return bands.withColumns(dict.fromkeys(_SUBTREE_TOTAL_COLUMNS, F.lit(0)))


def _with_band_running_sum(
    bands: DataFrame, name: str, value: Column, later: bool = False
) -> DataFrame:
    """Add the running sum of ``value`` over a conversation's preceding bands, or its following bands if ``later``."""
    order = ["band"]
    blocks = [F.shiftright("band", _BLOCK_BITS)]
    running_sums = with_preceding_aggregate(
        bands,
        name,
        F.sum,
        value,
        keys=["conv_id"],
        order=order,
        blocks=blocks,
        descending=later,
    )
    return running_sums.withColumn(name, F.coalesce(name, F.lit(0)))


def _build_forests(bands: DataFrame, layout: TrieLayout, scratch: Scratch) -> DataFrame:
    """Sort ``bands``, which must include subtree totals, and return the branches and endings from every merge level."""
    ended = F.when(F.size("sizes") < layout.band_turns, F.array("conv_id")).otherwise(
        F.array()
    )
    nodes = bands.withColumns(
        {
            "n_convs": F.lit(1),
            "n_ends": F.lit(1),
            "ended": ended,
            "was_open": F.lit(False),
        }
    )
    sort_keys = ("stem", "path", "conv_id")
    n_cores = bands.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(n_cores, math.ceil(bands.count() / layout.stretch_rows))
    sorted_nodes = nodes.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    schema = from_arrow_schema(_FOREST_SCHEMA)
    levels = [
        scratch.store(
            sorted_nodes.withColumn("stretch", F.spark_partition_id()).mapInArrow(
                _contract_batches, schema
            )
        )
    ]
    is_final_merge = False
    while not is_final_merge:
        n_partitions = math.ceil(n_partitions / layout.fan_in)
        is_final_merge = n_partitions == 1
        contracted = levels[-1].where(F.col("kind") == "open")
        regrouped = contracted.select(
            *_NODE_FIELDS,
            integer_divide(F.col("stretch"), layout.fan_in).alias("stretch"),
        )
        levels.append(
            scratch.store(
                regrouped.groupBy("stretch").applyInArrow(
                    _make_merge_fn(is_final_merge), schema
                )
            )
        )
    return reduce(DataFrame.union, levels).where(F.col("kind") != "open")


def _contract_batches(
    batches: Iterable[pa.RecordBatch], whole: bool = False
) -> Iterator[pa.RecordBatch]:
    """Process a sorted partition batch by batch, keeping only the contracted forest of earlier batches in memory."""
    contracted, partition_id = [], None
    for batch in filter(len, batches):
        partition_id = batch["stretch"][0].as_py()
        forest = Forest(
            contracted
            + [Node(**row) for row in batch.select(list(_NODE_FIELDS)).to_pylist()],
            whole=False,
        )
        contracted = forest.open
        yield pa.RecordBatch.from_pylist(forest.rows, _FOREST_SCHEMA)
    if whole:
        remaining_rows = Forest(contracted, whole=True).rows
    else:
        remaining_rows = [
            vars(node) | {"kind": "open", "stretch": partition_id}
            for node in contracted
        ]
    yield pa.RecordBatch.from_pylist(remaining_rows, _FOREST_SCHEMA)


def _make_merge_fn(whole: bool):
    def merge(forests: pa.Table) -> pa.Table:
        ordered = forests.sort_by([("stem", "ascending"), ("path", "ascending")])
        return pa.Table.from_batches(
            _contract_batches(ordered.to_batches(), whole), _FOREST_SCHEMA
        )

    return merge


def _subtree_totals(deeper_bands: DataFrame, forests: DataFrame) -> DataFrame:
    """For each conversation and band, aggregate the nodes in later bands for which it has the minimum ``conv_id``.

    Each node has exactly one such conversation, so summing over an ancestor's conversations counts its subtree once.
    """
    forks = F.greatest(F.col("n_children") - 1, F.lit(0))
    branches = forests.where(F.col("kind") == "branch").select(
        "conv_id",
        "band",
        F.when(F.col("depth") == 0, F.col("n_children")).otherwise(0),
        forks,
        F.element_at("savings", -1) - F.col("saved"),
    )
    band_totals = (
        deeper_bands.select("conv_id", "band", *_SUBTREE_TOTAL_COLUMNS)
        .union(branches)
        .groupBy("conv_id", "band")
        .agg(*sum_columns(*_SUBTREE_TOTAL_COLUMNS))
    )
    running_sums = _with_band_running_sum(
        band_totals, "later_forks", F.col("forks"), later=True
    )
    running_sums = _with_band_running_sum(
        running_sums, "later_saved", F.col("saved"), later=True
    )
    # A band's root is the previous band's last node, which already counts its own forks.
    return running_sums.select(
        "conv_id",
        (F.col("band") - 1).alias("band"),
        "n_children",
        (F.col("forks") - forks + F.col("later_forks")).alias("forks"),
        (F.col("saved") + F.col("later_saved")).alias("saved"),
    )


def _with_parent(forests: DataFrame, parent_lookup: DataFrame) -> DataFrame:
    """Backfill ``parent_conv_id`` for rows emitted while their parent was open, as most of the root's children are."""
    is_unresolved = F.col("parent_key").isNotNull()
    resolved = join_lookup(
        forests.where(is_unresolved).drop("parent_conv_id"),
        parent_lookup,
        ["parent_key"],
    )
    return forests.where(~is_unresolved).unionByName(
        resolved.withColumnRenamed("final_parent", "parent_conv_id")
    )


def _expand_branches(branches: DataFrame) -> DataFrame:
    """Expand each path-compressed branch into one row per node. Roots of later bands are duplicates and are dropped."""
    deduplicated = branches.where(
        (F.col("band") == 0) | F.col("parent_conv_id").isNotNull()
    )
    exploded = deduplicated.select(
        "*",
        (F.size("savings") - 1).alias("top"),
        F.posexplode("savings").alias("height", "saving"),
    )
    height = F.col("height")
    return exploded.select(
        "conv_id",
        (F.col("depth") - height).alias("depth"),
        F.when(height == F.col("top"), F.col("parent_conv_id"))
        .otherwise(F.col("conv_id"))
        .alias("parent_conv_id"),
        "n_convs",
        F.when(height == 0, F.col("n_children")).otherwise(1).alias("n_children"),
        (F.col("forks") + F.greatest("n_children", F.lit(1))).alias("n_leaves"),
        F.col("saving").alias("saved_bytes"),
    )
