"""Find near-duplicate documents with a Jaccard similarity self-join on word shingles.

Documents with identical shingle sets are deduplicated to one representative, the smallest ``doc_id``. MinHash LSH
banding assigns the representatives to buckets. Pairs are never enumerated per bucket, since a skewed bucket may hold a
third of the corpus. Instead, documents that share buckets are grouped into blocks of bounded size, and one task handles
each tile: two blocks that share a bucket, or a block paired with itself. Each candidate pair belongs to one tile, where
it is pruned or verified (:mod:`railwatch.llm.minhash`). The task emits only a link count and a component per document.

A near-duplicate cluster larger than one block would still need a tile for every pair of its blocks. To avoid this, its
documents are first compared with the cluster's centroid. Those close enough are guaranteed to be pairwise similar, so
they are counted as a clique and only compared with documents outside it.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from railwatch.llm import minhash
from railwatch.llm.minhash import JoinSettings
from railwatch.llm.staging import (
    Scratch,
    broadcast_if_small,
    broadcast_or_salted_join,
    deduplicate_by_key,
    exclude_documents,
)
from railwatch.operators.components import connected_components

# A document's weight is its size in bytes, with this minimum to bound the number of documents per block.
_LEAST_WEIGHT = 4096
BLOCK_BYTES = 4 * 2**20


@dataclass(frozen=True)
class _BandedCorpus:
    """A corpus after LSH banding.

    ``members`` maps each document to its ``representative`` and group size, ``copies``. ``entries`` lists the shared
    buckets of each representative. ``followers`` maps each of those representatives to its ``leader``, the smallest ID
    in any of its buckets, which is used to co-locate near duplicates.
    """

    texts: DataFrame
    members: DataFrame
    entries: DataFrame
    followers: DataFrame


def near_duplicate_classes(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster near duplicates, returning ``n_links``, ``class_id`` and ``representative`` for each ``doc_id``.

    ``n_links`` counts the other documents that meet the similarity threshold, including exact duplicates. ``class_id``
    is the smallest ID in the connected component, and ``representative`` is the smallest ID with the same shingles.
    A very short text is a single shingle, a text with no words matches only identical texts, and a null text matches
    nothing. Rows with a null ``doc_id`` are dropped, duplicate IDs keep the greatest text in sort order, and other
    columns are ignored. Long texts are not truncated, and empty input returns no rows. ``block_bytes`` controls memory
    use per task and does not affect the result.
    """
    with Scratch(docs.sparkSession, "jaccard-join") as scratch:
        corpus = _build_lsh_buckets(docs, settings, scratch)
        followers = scratch.store(_mark_cliques(corpus, settings, block_bytes, scratch))
        tiles = _tiles(corpus, followers, block_bytes, scratch)
        schedule = minhash.pruning_schedule(settings)

        def summarise_tile(tile: pa.Table) -> pa.Table:
            ids, copies, links = _compare_tile(tile, settings, schedule)
            counts = np.zeros(len(ids), np.int64)
            components = np.arange(len(ids))
            for left, neighbours, _ in links:
                counts[left] += copies[neighbours].sum()
                counts[neighbours] += copies[left]
                merge_mask = np.zeros(len(ids), bool)
                merge_mask[components[neighbours]] = True
                components[merge_mask[components]] = components[left]
            min_ids = np.full(len(ids), ids.max())
            np.minimum.at(min_ids, components, ids)
            return pa.table(
                {"node": ids, "neighbour": min_ids[components], "n_links": counts}
            ).filter(counts > 0)

        tile_edges = tiles.applyInArrow(
            summarise_tile, "node long, neighbour long, n_links long"
        )
        edges = scratch.store(tile_edges.unionByName(_clique_links(followers, scratch)))
        symmetric_edges = edges.select("node", "neighbour").union(
            edges.select("neighbour", "node")
        )
        classes = connected_components(scratch.store(symmetric_edges.distinct()))
        link_counts = (
            edges.groupBy("node")
            .agg(F.sum("n_links").alias("n_links"))
            .join(classes, "node")
        )
        link_counts = scratch.store(
            link_counts.withColumnRenamed("node", "representative")
        )
        return scratch.keep(
            corpus.members.join(
                broadcast_if_small(link_counts), "representative", "left"
            ).select(
                "doc_id",
                F.coalesce("component", "representative").alias("class_id"),
                (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias(
                    "n_links"
                ),
                "representative",
            )
        )


def similar_pairs(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return similar pairs of representatives: ``doc_id``, a greater ``other_id``, and their exact ``similarity``.

    The number of pairs is quadratic in cluster size, so prefer :func:`near_duplicate_classes` on a raw corpus. Nulls,
    duplicate IDs and other edge cases are handled as in that function.
    """
    with Scratch(docs.sparkSession, "jaccard-join") as scratch:
        corpus = _build_lsh_buckets(docs, settings, scratch)
        tiles = _tiles(
            corpus,
            corpus.followers.withColumn("in_clique", F.lit(False)),
            block_bytes,
            scratch,
        )
        schedule = minhash.pruning_schedule(settings)

        def emit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, _, links = _compare_tile(
                pa.Table.from_batches(batches), settings, schedule
            )
            for left, neighbours, similarity in links:
                pair_ids = [
                    np.minimum(ids[left], ids[neighbours]),
                    np.maximum(ids[left], ids[neighbours]),
                ]
                yield pa.record_batch(
                    [*pair_ids, similarity], names=["doc_id", "other_id", "similarity"]
                )

        return scratch.keep(
            tiles.applyInArrow(
                emit_pairs, "doc_id long, other_id long, similarity double"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each near-duplicate cluster, preserving all columns."""
    docs = deduplicate_by_key(docs)
    return exclude_documents(
        docs,
        near_duplicate_classes(docs, settings).filter(
            F.col("doc_id") != F.col("class_id")
        ),
    )


def _build_lsh_buckets(
    docs: DataFrame, settings: JoinSettings, scratch: Scratch
) -> _BandedCorpus:
    """Compute MinHash signatures, deduplicate by fingerprint, and find buckets with multiple representatives."""
    texts = deduplicate_by_key(docs.select("doc_id", "text")).select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("data")
    )
    hash_docs = partial(_signature_batches, settings=settings)
    hashed = scratch.store(
        texts.mapInArrow(
            hash_docs, "doc_id long, fingerprint binary, weight long, signature binary"
        )
    )
    counts = hashed.groupBy("fingerprint").agg(
        F.min("doc_id").alias("representative"), F.count("*").alias("copies")
    )
    duplicates = scratch.store(
        counts.filter(F.col("fingerprint").isNotNull() & (F.col("copies") > 1))
    )
    members = broadcast_or_salted_join(
        hashed, duplicates, "fingerprint", "left", weight="copies"
    ).withColumns(
        {
            "representative": F.coalesce("representative", "doc_id"),
            "copies": F.coalesce("copies", F.lit(1)),
        }
    )
    representatives = members.filter(
        (F.col("doc_id") == F.col("representative")) & F.col("signature").isNotNull()
    )

    band_bytes = 2 * settings.band_size
    band = F.explode(F.sequence(F.lit(0), F.lit(settings.bands - 1))).alias("band")
    bucket = F.xxhash64(
        "band", F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    ).alias("bucket")
    doc_cols = ["doc_id", "weight", "copies"]
    entries = representatives.select(*doc_cols, "signature", band).select(
        *doc_cols, bucket
    )
    shared_buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("size")
    )
    shared_buckets = scratch.store(shared_buckets.filter(F.col("size") > 1))
    entries = scratch.store(
        broadcast_or_salted_join(entries, shared_buckets, "bucket", weight="size").drop(
            "size"
        )
    )
    followers = scratch.store(
        entries.groupBy(*doc_cols).agg(F.min("leader").alias("leader"))
    )
    return _BandedCorpus(texts, members, entries.select("doc_id", "bucket"), followers)


def _signature_batches(
    batches: Iterator[pa.RecordBatch], settings: JoinSettings
) -> Iterator[pa.RecordBatch]:
    permutations = minhash.hash_multipliers(settings.n_hashes)

    def hash_document(data: bytes | None) -> tuple[bytes | None, int, bytes | None]:
        if data is None:
            return None, 0, None
        shingles = minhash.shingle_set(data, settings.shingle_words)
        fingerprint = hashlib.blake2b(shingles, digest_size=16).digest()
        return (
            fingerprint,
            max(len(data), _LEAST_WEIGHT),
            minhash.signature(shingles, permutations).tobytes(),
        )

    for batch in filter(len, batches):
        fingerprints, weights, signatures = zip(
            *(hash_document(value.as_py()) for value in batch["data"]), strict=True
        )
        columns = [
            pa.array(fingerprints, pa.binary()),
            pa.array(weights, pa.int64()),
            pa.array(signatures, pa.binary()),
        ]
        yield pa.record_batch(
            [batch["doc_id"], *columns],
            names=["doc_id", "fingerprint", "weight", "signature"],
        )


def _assign_blocks(
    followers: DataFrame, keys: list[str], block_bytes: int, scratch: Scratch
) -> DataFrame:
    """Hash-partition each group into ``n_blocks`` based on its total weight. ``slot`` is the zero-based block index."""
    block_counts = scratch.store(
        followers.groupBy(*keys).agg(
            F.ceil(F.sum("weight") / block_bytes).alias("n_blocks")
        )
    )
    slot = F.pmod(F.xxhash64("doc_id"), F.col("n_blocks"))
    return followers.join(broadcast_if_small(block_counts), keys).withColumn(
        "slot", slot
    )


def _mark_cliques(
    corpus: _BandedCorpus, settings: JoinSettings, block_bytes: int, scratch: Scratch
) -> DataFrame:
    """Add an ``in_clique`` flag to ``followers``. Flagged documents with the same leader are pairwise similar.

    A group's centroid is the set of shingles found in most documents of its first block. The similarity bound holds for
    any centroid, so this choice only affects performance.
    """

    def compute_centroid(block: pa.Table) -> pa.Table:
        centroid = minhash.majority_shingles(
            block["data"].to_pylist(), settings.shingle_words
        )
        return pa.table(
            {
                "leader": block["leader"][:1],
                "centre": pa.array([centroid.tobytes()], pa.binary()),
            }
        )

    @F.arrow_udf("boolean")
    def is_near_centroid(texts: pa.Array, centroids: pa.Array) -> pa.Array:
        shingle_sets = (
            minhash.shingle_set(text.as_py(), settings.shingle_words) for text in texts
        )
        centroid_sets = (
            np.frombuffer(centroid.as_py(), np.uint64) for centroid in centroids
        )
        return pa.array(
            [
                bound >= settings.threshold
                for bound in map(minhash.similarity_floor, shingle_sets, centroid_sets)
            ],
            "bool",
        )

    large_groups = _assign_blocks(
        corpus.followers, ["leader"], block_bytes, scratch
    ).filter(F.col("n_blocks") > 1)
    large_groups = broadcast_if_small(
        scratch.store(large_groups.select("doc_id", "leader", "slot"))
    )
    texts = scratch.store(corpus.texts.join(large_groups, "doc_id"))
    first_blocks = texts.filter(F.col("slot") == 0).groupBy("leader")
    centroids = scratch.store(
        first_blocks.applyInArrow(compute_centroid, "leader long, centre binary")
    )
    with_centroids = texts.join(broadcast_if_small(centroids), "leader")
    clique_flags = scratch.store(
        with_centroids.select(
            "doc_id", is_near_centroid("data", "centre").alias("in_clique")
        )
    )
    return corpus.followers.join(
        broadcast_if_small(clique_flags), "doc_id", "left"
    ).fillna({"in_clique": False})


def _clique_links(followers: DataFrame, scratch: Scratch) -> DataFrame:
    """Link each clique ``node`` to the clique's smallest ID (``neighbour``) and count its in-clique ``n_links``."""
    clique_members = followers.filter("in_clique")
    cliques = clique_members.groupBy("leader").agg(
        F.min("doc_id").alias("neighbour"), F.sum("copies").alias("size")
    )
    return clique_members.join(
        broadcast_if_small(scratch.store(cliques)), "leader"
    ).select(
        F.col("doc_id").alias("node"),
        "neighbour",
        (F.col("size") - F.col("copies")).alias("n_links"),
    )


def _tiles(
    corpus: _BandedCorpus, followers: DataFrame, block_bytes: int, scratch: Scratch
) -> GroupedData:
    """Replicate each follower, with its signature and text, to every tile it belongs to, and group by tile."""
    assignments = broadcast_if_small(
        scratch.store(_assign_tiles(corpus.entries, followers, block_bytes, scratch))
    )
    candidates = corpus.members.select("doc_id", "copies", "signature").join(
        assignments, "doc_id"
    )
    rows = corpus.texts.join(assignments.select("doc_id"), "doc_id", "left_semi").join(
        candidates, "doc_id"
    )
    rows = rows.select(
        "doc_id",
        "copies",
        "signature",
        "data",
        "block",
        F.explode("partner_blocks").alias("partner"),
    )
    tile_keys = {
        "left": F.least("block", "partner"),
        "right": F.greatest("block", "partner"),
    }
    return rows.withColumns(tile_keys).drop("partner").groupBy("left", "right")


def _assign_tiles(
    entries: DataFrame, followers: DataFrame, block_bytes: int, scratch: Scratch
) -> DataFrame:
    """Assign each follower a ``block`` and the ``partner_blocks`` outside its clique that share a bucket with it."""
    blocks = _assign_blocks(
        followers, ["leader", "in_clique"], block_bytes, scratch
    ).select(
        "doc_id",
        F.xxhash64("leader", "in_clique", "slot").alias("block"),
        F.when(F.col("in_clique"), F.col("leader")).alias("clique"),
    )
    block_entries = entries.join(broadcast_if_small(scratch.store(blocks)), "doc_id")

    bucket_blocks = (
        block_entries.select("bucket", "clique", "block")
        .distinct()
        .toDF("met_in", "met_clique", "block")
    )
    bucket_blocks = scratch.store(
        bucket_blocks.groupBy("met_in", "met_clique").agg(
            F.collect_list("block").alias("blocks")
        )
    )
    outside_clique = F.coalesce(F.col("clique") != F.col("met_clique"), F.lit(True))
    pairs = block_entries.join(
        broadcast_if_small(bucket_blocks),
        (F.col("bucket") == F.col("met_in")) & outside_clique,
    )
    return pairs.groupBy("doc_id", "block").agg(
        F.array_distinct(F.flatten(F.collect_list("blocks"))).alias("partner_blocks")
    )


def _compare_tile(
    tile: pa.Table, settings: JoinSettings, schedule: list[tuple[slice, int]]
):
    """Return a tile's document IDs, copy counts, and similar pairs as indices into those arrays."""
    blocks = tile["block"].to_numpy()
    order = np.argsort(blocks, kind="stable")
    tile = tile.take(order)
    signatures = np.frombuffer(
        b"".join(tile["signature"].to_pylist()), np.uint16
    ).reshape(len(tile), -1)
    n_left = int(np.count_nonzero(blocks == blocks.min()))
    links = minhash.find_similar_pairs_in_tile(
        signatures, tile["data"].to_pylist(), n_left, settings, schedule
    )
    return tile["doc_id"].to_numpy(), tile["copies"].to_numpy(), links
