"""Grouping of rare spelling variants with frequent words at edit distance 1, using permuterm rotations.

Each word gets a terminator and is rotated so that each character comes last in turn: one rotation of ``colour`` is
``r$colou``. Dropping the last character leaves the prefix ``r$colo``, equivalent to the wildcard "colo?r". Once all
rotations are sorted, a prefix's range contains the words that differ by a substitution at that position, preceded by
the word with that character deleted, if it exists: ``color``, for which the prefix is a full rotation.

A range has at most one word per character of the alphabet for any corpus, so there are no hot keys. A single scan of
each range gives every word its neighbour count and its most frequent neighbour there, without enumerating pairs.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railwatch.llm.expressions import lower_ascii
from railwatch.llm.staging import Scratch
from railwatch.operators.joins import join_lookup

# ASCII letters and the upper quarter of Latin-1.
LETTERS = r"[A-Za-z\u00C0-\u00FF]"

# Sentinels for the end of a word and the end of a digest. Words must not contain them.
_TERMINATOR, _ABRIDGED = "\x00", "\x01"

# Block size in characters. On each side of a rotation's split point, complete blocks are replaced by a single digest.
_BLOCK = 32

_BATCH_ROWS = 2**15


def word_occurrences(
    docs: DataFrame, min_length: int = 1, letters: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` ``letters``, ASCII-lowercased.

    Texts are read in full; null or empty text yields no words. Duplicate rows and rows with a null id are included.
    Other columns are ignored.
    """
    tokens = F.regexp_extract_all(
        "text", F.lit(f"{letters}{{{min_length},}}+"), F.lit(0)
    )
    occurrences = docs.select("doc_id", F.explode_outer(tokens).alias("word")).filter(
        F.col("word").isNotNull()
    )
    return occurrences.withColumn("word", lower_ascii(F.col("word")))


def count_words(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2
) -> DataFrame:
    """Return the count ``n`` of each ``word`` with at least ``min_length`` characters and ``min_count`` occurrences."""
    counts = (
        occurrences.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    return counts.filter(F.col("n") >= min_count)


def group_variants(vocabulary: DataFrame, ratio: float = 10) -> DataFrame:
    """Group spelling variants into a materialized table of ``word``, ``n``, ``n_near``, ``form``, ``form_n``, ``root``.

    Two words are neighbours if they differ by one code point insertion, deletion or substitution. A word's canonical
    ``form`` is its most frequent neighbour (ties broken by code point order) if that is at least ``ratio`` times as
    frequent, and null otherwise. Its ``root`` is the end of the chain of forms, or the word itself if it has no form.

    Words may be of any length. Counts of duplicate words are summed. Null or empty words and words without a positive
    count are dropped; other columns are ignored. An empty vocabulary yields no rows.
    """
    if ratio <= 1:
        raise ValueError(
            "a form must be more common than its variant, or following forms would never end"
        )
    with Scratch(vocabulary.sparkSession, "spelling-variants") as scratch:
        counts = (
            vocabulary.filter(F.col("word") != "")
            .groupBy("word")
            .agg(F.sum("n").cast("long").alias("n"))
        )
        ordered = scratch.store(counts.filter(F.col("n") > 0)).orderBy(
            F.desc("n"), "word"
        )
        # A lower rank means a better canonical form, so only the rank needs to be shuffled with each rotation.
        words = scratch.store(
            ordered.withColumn("rank", F.monotonically_increasing_id())
        )
        neighbours = scratch.store(words.join(_find_neighbours(words), "rank"))
        form_lookup = words.select(
            *(F.col(name).alias(f"form_{name}") for name in words.columns)
        )
        candidates = join_lookup(
            neighbours.select("rank", "n", "form_rank"), form_lookup, ["form_rank"]
        )
        forms = scratch.store(
            candidates.filter(F.col("form_n") >= F.col("n") * ratio).drop("n")
        )
        roots = _with_roots(forms, scratch)
        report = words.join(neighbours.select("rank", "n_near"), "rank", "left").join(
            roots, "rank", "left"
        )
        return scratch.keep(
            report.select(
                "word",
                F.col("form_word").alias("form"),
                F.coalesce("root_word", "word").alias("root"),
                "n",
                F.zeroifnull("n_near").alias("n_near"),
                "form_n",
            )
        )


def rotations(word: str) -> Iterator[tuple[str, bool, bool]]:
    """Yield each permuterm prefix of a word, whether it skips a character, and whether it can form an indel pair.

    Deleting either letter of a doubled pair gives the same word, so only the first is eligible for an indel pair.

    The text on each side of the split point is hashed in complete blocks, starting from the word boundary. Each hash
    depends only on that side's text, so equal prefixes stay equal and generating all rotations takes linear time.
    """
    prefixes = _compact_prefixes(word)
    suffixes = [text[::-1] for text in reversed(_compact_prefixes(word[::-1]))]
    for pos in range(len(word) + 1):
        yield f"{suffixes[pos]}{_TERMINATOR}{prefixes[pos]}", False, True
    for pos in range(len(word)):
        yield f"{suffixes[pos + 1]}{_TERMINATOR}{prefixes[pos]}", True, pos == 0 or word[
            pos - 1
        ] != word[
            pos
        ]


def _compact_prefixes(text: str) -> list[str]:
    prefixes, head, digest = [], "", hashlib.sha256()
    for start in range(0, len(text) + 1, _BLOCK):
        if start:
            digest.update(text[start - _BLOCK : start].encode())
            head = digest.hexdigest()[:32] + _ABRIDGED
        prefixes += (
            head + text[start:end]
            for end in range(start, min(start + _BLOCK, len(text) + 1))
        )
    return prefixes


def _rotation_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    word_ranks = (
        pair
        for batch in batches
        for pair in zip(*batch.to_pydict().values(), strict=True)
    )
    for rows in batched(
        (
            (*rotation, rank)
            for word, rank in word_ranks
            for rotation in rotations(word)
        ),
        _BATCH_ROWS,
    ):
        yield pa.record_batch(
            list(zip(*rows, strict=True)), names=["prefix", "skips", "pairs", "rank"]
        )


def _find_neighbours(words: DataFrame) -> DataFrame:
    """Return the neighbour count ``n_near`` and lowest neighbour rank for each ``rank`` that has neighbours."""
    spark = words.sparkSession
    # Repartition explicitly: rotations multiply the row count by about 20, which the input size does not reflect.
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    repartitioned = words.select("word", "rank").repartition(n_partitions, "rank")
    rotated = repartitioned.mapInArrow(
        _rotation_batches, "prefix string, skips boolean, pairs boolean, rank long"
    )

    skips = F.col("skips")
    pairs = F.col("pairs")
    rank = F.col("rank")
    prefix_window = Window.partitionBy("prefix").orderBy(F.desc("skips"), "rank")
    prefix_window = prefix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    stats = rotated.select(
        "*",
        F.count_if(skips).over(prefix_window).alias("n_longer"),
        F.count_if(skips & pairs).over(prefix_window).alias("n_pairing"),
        F.min(F.when(skips & pairs, rank)).over(prefix_window).alias("best_pairing"),
        F.min(F.when(~skips, rank)).over(prefix_window).alias("shorter"),
        F.first(rank).over(prefix_window).alias("best"),
        F.nth_value(F.when(skips, rank), 2).over(prefix_window).alias("second"),
    )
    deletion = F.when(pairs, F.col("shorter"))
    substitution = F.when(F.col("best") == rank, F.col("second")).otherwise(
        F.col("best")
    )
    n_near = F.when(
        skips, F.col("n_longer") - 1 + deletion.isNotNull().cast("int")
    ).otherwise(F.col("n_pairing"))
    best = F.when(skips, F.least(substitution, deletion)).otherwise(
        F.col("best_pairing")
    )
    return (
        stats.filter(n_near > 0)
        .groupBy("rank")
        .agg(F.sum(n_near).alias("n_near"), F.min(best).alias("form_rank"))
    )


def _with_roots(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """Resolve roots by pointer jumping. Counts grow geometrically along a chain, so this converges in a few passes."""
    roots = forms.withColumns(
        {"root_rank": F.col("form_rank"), "root_word": F.col("form_word")}
    )
    while True:
        target_ranks = roots.select(F.col("root_rank").alias("rank")).distinct()
        next_hops = roots.join(target_ranks, "rank", "left_semi").select(
            F.col("rank").alias("root_rank"),
            F.struct("root_rank", "root_word").alias("next"),
        )
        if (next_hops := scratch.store(next_hops)).isEmpty():
            return roots
        updates = {
            name: F.coalesce(f"next.{name}", name)
            for name in ("root_rank", "root_word")
        }
        roots = scratch.store(
            join_lookup(roots, next_hops, ["root_rank"], "left")
            .withColumns(updates)
            .drop("next")
        )
