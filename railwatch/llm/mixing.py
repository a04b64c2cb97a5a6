"""Mix sources to target weights and split the result into shards that are each a representative sample.

Each source's documents are concatenated in a seeded order and chunked into blocks of words. Its target becomes an exact
quota of blocks. A binary tree over the shards then splits the quotas: each node assigns a multivariate hypergeometric
sample of its blocks to its left child and the remainder to its right child. This matches the distribution of a global
shuffle of all blocks while propagating only counts. Each shard receives a disjoint range of every source's draw
indices. A keyed permutation maps draws to blocks, and each shard shuffles its blocks locally.

A node holds counts for at most a few hundred sources. Larger sets are split into source groups (the ``team`` column),
each with its own tree that distributes the group's blocks evenly over the leaves. The work is therefore linear in the
number of sources and runs in parallel across tasks.

All randomness is hashed from the seed, so the mix is deterministic across reruns, repartitioning and task retries.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railwatch.llm.expressions import integer_divide, let
from railwatch.llm.staging import (
    Scratch,
    broadcast_or_salted_join,
    deduplicate_by_key,
    temp_column_name,
)
from railwatch.operators.joins import join_null_safe
from railwatch.operators.ordered import with_preceding_aggregate
from railwatch.sources.folders import materialize

# Matches a word and its trailing whitespace.
_WORD_PATTERN = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"

# Each source is split into 2 ** _LAYOUT_BITS buckets, each sorted by a single task.
_LAYOUT_BITS = 10

# Number of tree levels to process between repartitions of the nodes.
_LEVELS_PER_STAGE = 4

# Average sources per group. A source number is its group id followed by _SOURCE_GROUP_BITS bits of in-group index.
_SOURCES_PER_GROUP = 128
_SOURCE_GROUP_BITS = 20

# Maximum number of nodes to split, or shards to draw blocks for, per task.
_PER_TASK = 512

_PERMUTATION_ROUNDS = 24


@dataclass(frozen=True)
class MixLayout:
    """Mix configuration: words per block, maximum blocks per shard, and the random seed."""

    block_words: int = 1024
    shard_blocks: int = 2048
    seed: int = 0


def document_sizes(docs: DataFrame) -> DataFrame:
    """Materialise ``doc_id``, ``source`` and ``size``, the number of words delimited by ASCII whitespace.

    Null or empty text has size 0, long text is not truncated, and a null source is treated as a distinct source. Rows
    with a null ``doc_id`` are dropped, duplicate ids keep the greatest text, and other columns are ignored.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    deduplicated = deduplicate_by_key(docs.select("doc_id", "source", "text"))
    return materialize(
        deduplicated.select("doc_id", "source", size.alias("size")), "document-sizes"
    )


def source_targets(
    sizes: DataFrame, weights: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Materialise each ``source`` with its ``source_size`` and ``target`` word count.

    A budget of ``total_share`` times the total word count is allocated in proportion to ``weight`` in ``weights``.
    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed by weight until all caps
    hold. Sources without a positive weight get a zero target, and duplicate weight rows are summed. Empty input returns
    no rows.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    size = F.col("source_size")
    weight = F.greatest(F.col("weight"), F.lit(0.0))
    cap = size * float(max_epochs)
    with Scratch(sizes.sparkSession, "source-targets") as scratch:
        sources = scratch.store(join_null_safe(totals, weights, ["source"], "left"))
        # Water-filling: uncapped sources share the remaining budget at one level per unit of weight, which may cap more
        # of them. This is Newton's method on the total, so it converges in a few iterations for any number of sources.
        level = 0.0
        while True:
            is_capped = (weight > 0) & (cap <= level * weight)
            remaining = F.sum(size) * total_share - F.sum(
                F.when(is_capped, size).otherwise(0)
            ) * float(max_epochs)
            uncapped_weight = F.sum(
                F.when(~is_capped, weight).cast("decimal(38,18)")
            ).cast("double")
            next_level = sources.agg(F.try_divide(remaining, uncapped_weight)).first()[
                0
            ]
            if next_level is None or next_level <= level:
                return scratch.keep(
                    sources.select(
                        "source", size, F.least(cap, level * weight).alias("target")
                    )
                )
            level = next_level


def plan_mix(
    sizes: DataFrame, targets: DataFrame, layout: MixLayout = MixLayout()
) -> DataFrame:
    """Materialise the mix plan as document chunks: ``doc_id``, ``first_word`` (0-based), ``n_words`` and ``epoch``.

    Each chunk is located by its ``shard``, its block's ``slot`` in that shard, and its ``offset`` in the block. Every
    source contributes exactly its target, rounded to whole words, and is sampled without replacement within each epoch.
    Documents without words produce no chunks, so an empty corpus produces an empty plan.
    """
    with Scratch(sizes.sparkSession, "mix") as scratch:
        quotas = scratch.store(_compute_quotas(targets, layout.block_words))
        n_shards = max(
            1,
            math.ceil(
                (quotas.agg(F.sum("quota")).first()[0] or 0) / layout.shard_blocks
            ),
        )
        ranges = scratch.store(_split_quotas(quotas, n_shards, layout.seed))
        ranges = broadcast_or_salted_join(
            ranges, quotas.drop("source"), "source_no", weight="quota", by="shard"
        )
        draws = _draw_blocks(_repartition_groups(ranges, n_shards, "shard"), layout)
        source_ids = _with_null_safe_source(
            quotas.select("source", "source_no", "quota")
        )
        doc_sizes = broadcast_or_salted_join(
            _with_null_safe_source(sizes.filter(F.col("size") > 0)),
            source_ids,
            "source",
        )
        chunks = _pack_into_blocks(doc_sizes, layout).join(
            draws, ["source_no", "block"]
        )
        # Truncate the last block drawn from each source to meet the target exactly.
        n_words = F.least("n_words", F.col("words_wanted") - F.col("offset"))
        chunks = chunks.withColumn("n_words", n_words).filter(F.col("n_words") > 0)
        return scratch.keep(
            chunks.select(
                "shard", "slot", "offset", "doc_id", "first_word", "n_words", "epoch"
            )
        )


def _with_null_safe_source(df: DataFrame) -> DataFrame:
    """Encode ``source`` as a collision-free, non-null join key so that an equi-join matches null sources."""
    return df.withColumn("source", F.concat_ws("=", F.lit("source"), "source"))


def _repartition_groups(df: DataFrame, n_groups: int, *keys: str) -> DataFrame:
    """Repartition with an explicit partition count, since AQE would coalesce these few but expensive rows."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(1, min(n_groups, 2 * n_cores), math.ceil(n_groups / _PER_TASK)), *keys
    )


def _compute_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Assign a ``source_no`` to each contributing source and convert its target to a ``quota`` of blocks."""

    def count_blocks(n_words: Column) -> Column:
        return integer_divide(n_words + (block_words - 1), block_words)

    size = F.col("source_size")
    target = F.col("target_words")
    active_sources = targets.withColumn(
        "target_words", F.round("target").cast("long")
    ).filter((target > 0) & (size > 0))
    group_id = F.pmod(
        F.xxhash64("source"),
        F.lit(max(1, math.ceil(active_sources.count() / _SOURCES_PER_GROUP))),
    )
    index_in_group = (
        F.row_number().over(Window.partitionBy(group_id).orderBy("source")) - 1
    )
    return active_sources.select(
        "source",
        (F.shiftleft(group_id, _SOURCE_GROUP_BITS) + index_in_group).alias("source_no"),
        "source_size",
        "target_words",
        count_blocks(size).alias("epoch_blocks"),
        (
            integer_divide(target, size) * count_blocks(size)
            + count_blocks(target % size)
        ).alias("quota"),
    )


def _split_quotas(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Split quotas down each group's tree and return ``first_draw`` and ``n_draws`` per ``shard`` and ``source_no``."""
    n_groups = math.ceil(quotas.count() / _SOURCES_PER_GROUP)
    counts = F.sort_array(F.collect_list(F.struct("source_no", "quota")))["quota"]
    groups = quotas.groupBy(F.shiftright("source_no", _SOURCE_GROUP_BITS).alias("team"))
    groups = groups.agg(counts.alias("counts"), F.sum("quota").alias("team_blocks"))
    buckets = [F.shiftright("team", _LAYOUT_BITS)]
    groups = with_preceding_aggregate(
        groups,
        "before",
        F.sum,
        F.col("team_blocks"),
        keys=[],
        order=["team"],
        blocks=buckets,
    )
    nodes = groups.fillna({"before": 0}).withColumns(
        {
            "shard": F.lit(0).cast("long"),
            "n_shards": F.lit(n_shards).cast("long"),
            "firsts": F.transform("counts", lambda count: count * 0),
        }
    )
    children = F.inline(_split_node(seed, n_shards))
    for level in range((n_shards - 1).bit_length()):
        if level % _LEVELS_PER_STAGE == 0:
            nodes = _repartition_groups(
                nodes, min(n_groups * 2**level, n_shards * _PER_TASK), "team", "shard"
            )
        nodes = nodes.select("team", "before", "team_blocks", children).filter(
            F.array_max("counts") > 0
        )
    ranges = nodes.select(
        "team",
        "shard",
        F.posexplode(F.arrays_zip("firsts", "counts")).alias("place", "share"),
    )
    return ranges.filter(F.col("share.counts") > 0).select(
        "shard",
        (F.shiftleft("team", _SOURCE_GROUP_BITS) + F.col("place")).alias("source_no"),
        F.col("share.firsts").alias("first_draw"),
        F.col("share.counts").alias("n_draws"),
    )


def _split_node(seed: int, total_shards: int) -> Column:
    """Halve a node's shard range and split each source's blocks between the halves by sampling without replacement."""
    shard, n_shards, counts, first_draws = map(
        F.col, ("shard", "n_shards", "counts", "firsts")
    )
    left_shards = integer_divide(n_shards, 2)

    def make_state(
        population: Column, remaining_draws: Column, drawn: Column
    ) -> Column:
        return F.struct(
            population.alias("pool"),
            remaining_draws.alias("wanted"),
            drawn.alias("drawn"),
        )

    def sample_source(acc: Column, count: Column) -> Column:
        key = F.xxhash64(F.lit(seed), shard, n_shards, F.size(acc["drawn"]))
        return let(
            sample_hypergeometric(acc["pool"], count, acc["wanted"], key),
            lambda drawn: make_state(
                acc["pool"] - count,
                acc["wanted"] - drawn,
                F.array_append(acc["drawn"], drawn),
            ),
        )

    def make_child(
        first_shard: Column, width: Column, child_counts: Column, starts: Column
    ) -> Column:
        return F.struct(
            first_shard.alias("shard"),
            width.alias("n_shards"),
            child_counts.alias("counts"),
            starts.alias("firsts"),
        )

    def make_children(left: Column) -> Column:
        right = F.zip_with(counts, left, lambda a, b: a - b)
        right_first_draws = F.zip_with(first_draws, left, lambda a, b: a + b)
        return F.array(
            make_child(shard, left_shards, left, first_draws),
            make_child(
                shard + left_shards, n_shards - left_shards, right, right_first_draws
            ),
        )

    def count_left_blocks(n_blocks: Column) -> Column:
        """Count the blocks the left shards would receive if ``n_blocks`` were assigned round-robin to all shards."""
        last_round = F.least(
            F.greatest(n_blocks % total_shards - shard, F.lit(0)), left_shards
        )
        return integer_divide(n_blocks, total_shards) * left_shards + last_round

    total = F.aggregate(counts, F.lit(0).cast("long"), lambda acc, count: acc + count)
    left_total = count_left_blocks(
        F.col("before") + F.col("team_blocks")
    ) - count_left_blocks(F.col("before"))
    initial_state = make_state(total, left_total, F.array().cast("array<long>"))
    return let(
        F.aggregate(counts, initial_state, sample_source)["drawn"], make_children
    )


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample how many of ``draws`` items, drawn from ``population`` without replacement, are among its ``successes``.

    Uses the Gumbel-max trick: iterate over the possible counts using the ratio of consecutive probabilities, and select
    the count that maximises log probability plus Gumbel noise hashed from ``key``. Tail counts whose combined
    probability is at most 1e-13 by Hoeffding's bound are skipped.
    """
    mean = F.coalesce(
        F.try_divide(draws.cast("double") * successes, population), F.lit(0.0)
    )
    max_deviation = 4 * F.sqrt(F.least(successes, draws))
    min_count = F.greatest(
        F.lit(0), draws - (population - successes), F.floor(mean - max_deviation)
    )
    max_count = F.least(successes, draws, F.ceil(mean + max_deviation))

    def make_state(
        log_weight: Column, best_score: Column, best_count: Column
    ) -> Column:
        return F.struct(
            log_weight.alias("log_weight"),
            best_score.alias("best"),
            best_count.alias("choice"),
        )

    def update_state(acc: Column, count: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, count), 12) + 0.5) / 2.0**52
        score = acc["log_weight"] - F.log(-F.log(uniform))
        pmf_ratio = (
            (successes - count).cast("double")
            * (draws - count)
            / (count + 1)
            / (population - successes - draws + count + 1)
        )
        best_count = F.when(score > acc["best"], count).otherwise(acc["choice"])
        return make_state(
            acc["log_weight"] + F.log(pmf_ratio),
            F.greatest(score, acc["best"]),
            best_count,
        )

    initial_state = make_state(F.lit(0.0), F.lit(-math.inf), min_count)
    return F.aggregate(F.sequence(min_count, max_count), initial_state, update_state)[
        "choice"
    ]


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a permutation of 0 to ``size`` - 1, using the swap-or-not shuffle keyed by ``key``."""

    def swap_or_not(position: Column, round_no: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_no), size) - position, size)
        return F.when(
            F.xxhash64(key, round_no, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_PERMUTATION_ROUNDS)), index, swap_or_not
    )


def _draw_blocks(ranges: DataFrame, layout: MixLayout) -> DataFrame:
    """Map each shard's draw ranges to blocks and assign the blocks to slots in a seeded random order."""
    last_draw = F.col("first_draw") + F.col("n_draws") - 1
    draws = ranges.select(
        "*", F.explode(F.sequence("first_draw", last_draw)).alias("draw")
    )
    draws = draws.withColumn(
        "epoch", integer_divide(F.col("draw"), F.col("epoch_blocks"))
    )
    draw_in_epoch = F.col("draw") % F.col("epoch_blocks")
    # A source's partial block always comes last in the epoch, so the word count preceding any block is known.
    full_blocks = integer_divide(F.col("source_size"), layout.block_words)
    key = F.xxhash64(F.lit(layout.seed), "source_no", "epoch")
    block = F.when(
        draw_in_epoch < full_blocks, permute_index(draw_in_epoch, full_blocks, key)
    ).otherwise(draw_in_epoch)
    words_before = (
        F.col("epoch") * F.col("source_size") + draw_in_epoch * layout.block_words
    )
    shuffle_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(layout.seed), "source_no", "draw"), "source_no", "draw"
    )
    return draws.select(
        "shard",
        (F.row_number().over(shuffle_window) - 1).alias("slot"),
        "source_no",
        "epoch",
        block.alias("block"),
        (F.col("target_words") - words_before).alias("words_wanted"),
    )


def _pack_into_blocks(sizes: DataFrame, layout: MixLayout) -> DataFrame:
    """Concatenate each source's documents and split them at block boundaries."""
    hashed = sizes.select(
        "doc_id",
        "source_no",
        "size",
        F.xxhash64(F.lit(layout.seed), "doc_id").alias("place"),
    )
    bucket = F.shiftright("place", 64 - _LAYOUT_BITS)
    with_offsets = with_preceding_aggregate(
        hashed,
        "start",
        F.sum,
        F.col("size"),
        keys=["source_no"],
        order=["place", "doc_id"],
        blocks=[bucket],
    )
    start = F.coalesce("start", F.lit(0))
    end = start + F.col("size")
    block_ids = F.sequence(
        integer_divide(start, layout.block_words),
        integer_divide(end - 1, layout.block_words),
    )
    block_start = F.col("block") * layout.block_words
    chunk_start = F.greatest(start, block_start)
    return with_offsets.select("*", F.explode(block_ids).alias("block")).select(
        "source_no",
        "block",
        (chunk_start - block_start).alias("offset"),
        "doc_id",
        (chunk_start - start).alias("first_word"),
        (F.least(end, block_start + layout.block_words) - chunk_start).alias("n_words"),
    )


def materialise_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Extract the chunks in ``plan`` from the documents, partitioned by shard and sorted in plan order.

    Each row has its document's columns, with ``text`` sliced to the chunk, plus the plan's columns, which overwrite any
    of the same name. Words keep their trailing whitespace. Write the result partitioned by ``shard``.
    """
    plan_columns = [name for name in plan.columns if name != "doc_id"]
    chunks_col = temp_column_name("pieces")
    chunk_col = temp_column_name("piece")
    chunks_by_doc = plan.groupBy("doc_id").agg(
        F.collect_list(F.struct(*plan_columns)).alias(chunks_col)
    )

    def extract_chunks(words: Column) -> Column:
        def slice_text(chunk: Column) -> Column:
            return F.array_join(
                F.slice(
                    words,
                    chunk["first_word"].cast("int") + 1,
                    chunk["n_words"].cast("int"),
                ),
                "",
            )

        return F.transform(
            chunks_col, lambda chunk: chunk.withField("text", slice_text(chunk))
        )

    chunks = let(
        F.regexp_extract_all("text", F.lit(_WORD_PATTERN), F.lit(0)), extract_chunks
    )
    df = (
        deduplicate_by_key(docs)
        .join(chunks_by_doc, "doc_id")
        .select("*", F.explode(chunks).alias(chunk_col))
    )
    df = df.withColumns(
        {name: F.col(chunk_col)[name] for name in ("text", *plan_columns)}
    ).drop(chunks_col, chunk_col)
    return df.repartition("shard").sortWithinPartitions("shard", "slot", "offset")
