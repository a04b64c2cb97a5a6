"""Remove long duplicate substrings from a corpus, using suffix arrays over shards of bounded size.

A window is the ``min_length`` bytes starting at a position. Identical windows must land in the same shard, so each is
partitioned by its anchor (minimizer): its short substring with the smallest hash. Consecutive windows usually share an
anchor and are shuffled together as one piece. Three optimizations apply, none of which affects the result:

1. A piece with a unique anchor contains no duplicates, so its bytes are never shuffled.
2. Only the earliest of identical pieces can contain a first occurrence, so the rest are dropped before the shuffle.
3. A skewed anchor, one with too many distinct pieces, is split by its surrounding bytes as many times as needed.

Each shard then finds the first occurrences among its windows (:mod:`railwatch.llm.bwt`). Every other window with a
shared anchor is a duplicate.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railwatch.llm import bwt
from railwatch.llm.byte_arrays import (
    eight_byte_windows,
    concat_ranges,
    find_runs,
    mix64,
)
from railwatch.llm.expressions import indices, let
from railwatch.llm.staging import (
    Scratch,
    broadcast_if_small,
    salted_join,
    deduplicate_by_key,
)

# Anchors are computed for 2**_CHUNK_BITS windows at a time and emitted in batches of about _BATCH_PIECES pieces.
_CHUNK_BITS = 18
_BATCH_PIECES = 2**17

# The low bits of a hash are replaced by its position in the chunk, so a single minimum yields both hash and position.
_POSITION_MASK = np.uint64(2**24 - 1)

_SPANS_TYPE = "array<struct<start: int, end: int>>"


def deduplicate_substrings(
    docs: DataFrame, min_length: int = 100, shard_bytes: int = 2**20
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position; they may overlap but never cross documents. Returns
    ``doc_id``, ``n_bytes`` (the UTF-8 length), ``spans`` (the maximal removed ranges, as ``start`` and exclusive
    ``end``) and ``kept``, the remaining bytes. ``kept`` is binary because a span may end inside a character.
    Null text is treated as empty. Rows with a null ``doc_id`` are dropped, duplicate IDs resolve to the greatest text,
    and other columns are ignored. ``shard_bytes`` controls memory per task and does not affect the result.
    Cost is linear in the length of a text, even a very long one, and empty input returns no rows.
    """
    texts = deduplicate_by_key(docs.select("doc_id", "text")).select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).cast("binary").alias("data"),
    )
    joined = texts.join(
        broadcast_if_small(_find_duplicate_spans(texts, min_length, shard_bytes)),
        "doc_id",
        "left",
    )
    joined = joined.withColumn(
        "spans", F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    )
    return joined.select(
        "doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        "spans",
        _text_outside_spans().alias("kept"),
    )


def _text_outside_spans() -> Column:
    """Concatenate the gaps between the spans. They are joined as Latin-1, which maps each byte to one character."""
    spans = F.col("spans")

    def concat_gaps(data: Column) -> Column:
        def extract_gap(index: Column) -> Column:
            start = F.coalesce(F.get(spans, index - 1)["end"], F.lit(0))
            end = F.coalesce(F.get(spans, index)["start"], F.length(data))
            return F.decode(F.substring(data, start + 1, end - start), "ISO-8859-1")

        return F.encode(
            F.array_join(F.transform(indices(F.size(spans) + 1), extract_gap), ""),
            "ISO-8859-1",
        )

    return F.when(F.size(spans) == 0, F.col("data")).otherwise(
        let(F.col("data"), concat_gaps)
    )


def _find_duplicate_spans(texts: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    anchor_bytes = min(32, (length + 2) // 3)
    with Scratch(texts.sparkSession, "repeated-substrings") as scratch:
        candidates = _pieces_with_shared_anchors(texts, length, anchor_bytes, scratch)
        pieces = scratch.store(_extract_pieces(texts, candidates, length, anchor_bytes))
        pieces = _split_skewed_anchors(pieces, length, shard_bytes // 4, scratch)
        n_shards = max(
            1,
            math.ceil(
                (pieces.agg(F.sum(F.length("piece"))).first()[0] or 0) / shard_bytes
            ),
        )
        first_occurrences = (
            pieces.select(
                F.pmod("key", F.lit(n_shards)).alias("shard"),
                "key",
                "doc_id",
                "start",
                "piece",
            )
            .repartition(min(n_shards, 2**16), "shard")
            .groupBy("shard")
            .applyInArrow(
                _make_first_windows_fn(length), "doc_id long, start int, n_windows int"
            )
        )
        marks = candidates.select(
            "doc_id", "start", "n_windows", F.lit(1).alias("sign")
        )
        marks = marks.unionByName(first_occurrences.withColumn("sign", F.lit(-1)))
        by_document = marks.groupBy("doc_id").agg(
            F.collect_list(F.struct("start", "n_windows", "sign")).alias("marks")
        )
        spans = by_document.select(
            "doc_id", _make_covered_bytes_udf(length)("marks").alias("spans")
        )
        return scratch.keep(spans.filter(F.size("spans") > 0))


def _pieces_with_shared_anchors(
    texts: DataFrame, length: int, anchor_bytes: int, output_scratch: Scratch
) -> DataFrame:
    """Materialize the pieces that share an anchor with another. ``lead`` is the anchor's offset in the first window."""
    with Scratch(texts.sparkSession, "anchors") as scratch:
        map_fn = partial(_anchor_batches, length=length, anchor_bytes=anchor_bytes)
        anchors = scratch.store(
            texts.mapInArrow(
                map_fn, "anchor long, doc_id long, start int, n_windows int, lead int"
            )
        )
        # A corpus has one shared anchor every few hundred bytes, which is too many to broadcast.
        shared = scratch.store(
            anchors.groupBy("anchor").count().filter(F.col("count") > 1)
        )
        return output_scratch.store(
            salted_join(anchors, shared, "anchor", "left_semi", weight="count").drop(
                "anchor"
            )
        )


def _anchor_batches(
    batches: Iterator[pa.RecordBatch], length: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    def build_batch(buffer: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        anchor, doc_id, *int_columns = map(np.concatenate, zip(*buffer, strict=True))
        columns = [
            anchor.view(np.int64),
            doc_id,
            *(column.astype(np.int32) for column in int_columns),
        ]
        return pa.record_batch(
            columns, names=["anchor", "doc_id", "start", "n_windows", "lead"]
        )

    buffer, n_buffered = [], 0
    for batch in batches:
        for doc_id, value in zip(
            batch["doc_id"].to_pylist(), batch["data"], strict=True
        ):
            data = value.as_py()
            for offset in range(0, len(data) - length + 1, 2**_CHUNK_BITS):
                chunk = data[offset : offset + 2**_CHUNK_BITS + length - 1]
                anchors, starts, counts, anchor_offsets = split_by_anchor(
                    chunk, length, anchor_bytes
                )
                buffer.append(
                    (
                        anchors,
                        np.full(len(starts), doc_id),
                        starts + offset,
                        counts,
                        anchor_offsets,
                    )
                )
                n_buffered += len(starts)
                if n_buffered >= _BATCH_PIECES:
                    yield build_batch(buffer)
                    buffer, n_buffered = [], 0
    if buffer:
        yield build_batch(buffer)


def split_by_anchor(
    data: bytes, length: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Group consecutive windows by anchor and return each run's anchor hash, start, window count and anchor offset.

    Ties go to the leftmost hash, so the anchor depends only on the window's own bytes.
    """
    hashes = eight_byte_windows(data) << np.uint64(8 * max(0, 8 - anchor_bytes))
    width = min(8, anchor_bytes)
    while width < anchor_bytes:
        step = min(width, anchor_bytes - width)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        width += step
    hashes = mix64(hashes[: len(data) - anchor_bytes + 1])
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    width, n_candidates = 1, length - anchor_bytes + 1
    while width < n_candidates:
        step = min(width, n_candidates - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width += step
    starts = np.flatnonzero(np.append(True, minimizers[1:] != minimizers[:-1]))
    positions = (minimizers[starts] & _POSITION_MASK).astype(np.int64)
    return (
        hashes[positions],
        starts,
        np.diff(starts, append=len(minimizers)),
        positions - starts,
    )


def _extract_pieces(
    texts: DataFrame, candidates: DataFrame, length: int, anchor_bytes: int
) -> DataFrame:
    """Extract the bytes of each candidate piece. ``low`` and ``high`` bound the anchor's offset within its windows."""
    locations = candidates.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "n_windows", "lead")).alias("places")
    )

    def slice_piece(data: Column, location: Column) -> Column:
        piece = F.substring(
            data, location["start"] + 1, location["n_windows"] + (length - 1)
        )
        return F.struct(
            location["start"].alias("start"),
            location["lead"].alias("lead"),
            piece.alias("piece"),
        )

    piece_structs = let(
        F.col("data"),
        lambda data: F.transform(
            "places", lambda location: slice_piece(data, location)
        ),
    )
    pieces = texts.join(locations, "doc_id").select("doc_id", F.inline(piece_structs))
    return pieces.withColumns({"low": F.lit(0), "high": F.lit(length - anchor_bytes)})


def _split_skewed_anchors(
    pieces: DataFrame, length: int, max_key_bytes: int, scratch: Scratch
) -> DataFrame:
    """Deduplicate pieces, keeping the earliest, and add a partition ``key`` that identical windows share.

    The key hashes the context around the anchor that is common to all windows with an anchor offset from ``low`` to
    ``high``. For keys over ``max_key_bytes``, bisecting that range extends the context, at most until it is the whole
    window and only one piece remains per key.
    """
    low = F.col("low")
    high = F.col("high")
    lead = F.col("lead")
    key = F.xxhash64(
        low, high, F.substring("piece", lead - low + 1, length - (high - low))
    )
    unskewed_dfs = []
    while True:
        earliest = pieces.groupBy("piece", "lead", "low", "high").agg(
            F.min(F.struct("doc_id", "start")).alias("at")
        )
        keyed = scratch.store(
            earliest.select("at.*", "piece", "lead", "low", "high", key.alias("key"))
        )
        bytes_per_key = (
            keyed.filter(low < high)
            .groupBy("key")
            .agg(F.sum(F.length("piece")).alias("load"))
        )
        skewed_keys = scratch.store(
            bytes_per_key.filter(F.col("load") > max_key_bytes).select("key")
        )
        if skewed_keys.isEmpty():
            return reduce(DataFrame.unionByName, unskewed_dfs, keyed)
        skewed_keys = broadcast_if_small(skewed_keys)
        unskewed_dfs.append(keyed.join(skewed_keys, "key", "left_anti"))
        pieces = _bisect_pieces(keyed.join(skewed_keys, "key", "left_semi"), length)


def _bisect_pieces(pieces: DataFrame, length: int) -> DataFrame:
    """Split each piece in two, by whether a window's anchor falls in the lower or upper half of the offset range."""
    middle = F.shiftright(F.col("low") + F.col("high"), 1)
    bounds = F.array(
        F.struct("low", middle.alias("high")),
        F.struct((middle + 1).alias("low"), "high"),
    )
    halves = pieces.select("doc_id", "start", "piece", "lead", F.inline(bounds))
    first = F.greatest(F.col("lead") - F.col("high"), F.lit(0))
    last = F.least(F.col("lead") - F.col("low"), F.length("piece") - length)
    return halves.filter(first <= last).select(
        "doc_id",
        (F.col("start") + first).alias("start"),
        F.substring("piece", first + 1, last - first + length).alias("piece"),
        (F.col("lead") - first).alias("lead"),
        "low",
        "high",
    )


def _make_first_windows_fn(length: int):
    def find_first_windows(shard: pa.Table) -> pa.Table:
        """Sort the shard's pieces in corpus order and return the runs of windows that are first occurrences."""
        shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        pieces = shard["piece"].to_pylist()
        sizes = np.array([len(piece) + 1 for piece in pieces])
        ends = np.cumsum(sizes)
        symbols = (
            np.frombuffer(b"\0".join([*pieces, b""]), np.uint8).astype(np.uint16) + 1
        )
        symbols[ends - 1] = bwt.SEPARATOR
        # A piece with a unique key shares no window with any other, so it can skip the suffix sort.
        _, key_indices, key_counts = np.unique(
            shard["key"].to_numpy(), return_inverse=True, return_counts=True
        )
        has_shared_key = np.repeat(key_counts[key_indices] > 1, sizes)
        is_first = np.ones(len(symbols), bool)
        if has_shared_key.any():
            is_first[has_shared_key] = bwt.first_occurrences(
                symbols[has_shared_key], length
            )
        is_first[concat_ranges(ends - length, np.full(len(ends), length))] = False
        positions, counts = find_runs(is_first)
        piece_indices = np.searchsorted(ends, positions, side="right")
        starts = (
            shard["start"].to_numpy()[piece_indices]
            + positions
            - (ends - sizes)[piece_indices]
        )
        doc_ids = shard["doc_id"].to_numpy()[piece_indices]
        return pa.table(
            {
                "doc_id": doc_ids,
                "start": starts.astype(np.int32),
                "n_windows": counts.astype(np.int32),
            }
        )

    return find_first_windows


def _make_covered_bytes_udf(length: int):
    @F.arrow_udf(_SPANS_TYPE)
    def merge_duplicate_windows(documents: pa.Array) -> pa.Array:
        """Subtract each document's first occurrences from its candidate windows and merge the rest into byte spans."""
        marks = documents.flatten()
        doc_indices = documents.value_parent_indices().to_numpy().astype(np.int64)
        # Offset each document into its own range so that a single sweep-line pass handles all of them.
        starts = (doc_indices << 32) + marks.field("start").to_numpy()
        signs = marks.field("sign").to_numpy()
        bounds, inverse = np.unique(
            np.append(starts, starts + marks.field("n_windows").to_numpy()),
            return_inverse=True,
        )
        duplicates = np.flatnonzero(
            np.cumsum(np.bincount(inverse, np.append(signs, -signs), len(bounds))) > 0
        )
        begins = bounds[duplicates]
        ends = bounds[duplicates + 1] + (length - 1)
        has_gap = begins[1:] > ends[:-1]
        begins = np.append(begins[:1], begins[1:][has_gap])
        ends = np.append(ends[:-1][has_gap], ends[-1:])
        spans = pa.StructArray.from_arrays(
            [begins.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
        )
        offsets = np.searchsorted(begins >> 32, np.arange(len(documents) + 1))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), spans)

    return merge_duplicate_windows.asNondeterministic()
