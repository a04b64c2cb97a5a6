"""Detect benchmark contamination in training documents with a positional inverted index.

The index is partitioned by document: each file holds the postings for its own documents. Building it needs no shuffle,
and a term's posting list is never collected into a single task. A persistent index is also clustered by term, so a
query for a few terms skips most of the data. A temporary index built for a single benchmark is not clustered.

Phrase search starts from the rarest terms and makes two passes over the postings. The first intersects the posting
lists of the two rarest terms, each shifted by the term's offset in the phrase. The second fetches the longer posting
lists of the remaining terms, but only near the candidate matches.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railwatch.llm.expressions import cased_words, let, lower_ascii, word_ngrams, words
from railwatch.llm.staging import (
    Scratch,
    broadcast_if_small,
    broadcast_or_salted_join,
    deduplicate_by_key,
    exclude_documents,
)
from railwatch.session import session_settings
from railwatch.sources.folders import materialize

Store = Callable[[DataFrame], DataFrame]

# Sentinel term appended after the last word, so the index also records every document and its length.
END_OF_DOCUMENT = ""

# Long posting lists are read in ranges of 2 ** _STRETCH_BITS positions around each candidate.
_STRETCH_BITS = 5

# Terms are hashed into 2 ** _BUCKET_BITS buckets.
_BUCKET_BITS = 12

# Unsorted terms do not benefit from run-length encoding, so they need a stronger codec to reach the same size on disk.
_STRONG_COMPRESSION = {"spark.sql.parquet.compression.codec": "zstd"}

_POSTING_COLUMNS = ["doc_id", "position", "term"]
_PROBE_KEYS = ["lead_term", "second_term", "gap"]


@dataclass(frozen=True)
class InvertedIndex:
    """Materialized index tables: ``postings`` (term, doc_id, position, bucket) and ``frequencies`` (term, count)."""

    postings: DataFrame
    frequencies: DataFrame

    def in_buckets_of(self, terms: DataFrame) -> DataFrame:
        """Read the postings that share a bucket with any ``term``. If they are clustered, Parquet skips the rest."""
        buckets = ", ".join(
            str(row[0])
            for row in terms.select(_term_bucket(F.col("term"))).distinct().collect()
        )
        return self.postings.filter(f"bucket IN ({buckets or 'NULL'})").select(
            *_POSTING_COLUMNS
        )

    def lengths(self) -> DataFrame:
        """Return every ``doc_id`` with its ``n_words``."""
        is_end = (F.col("bucket") == _term_bucket(F.lit(END_OF_DOCUMENT))) & (
            F.col("term") == END_OF_DOCUMENT
        )
        return self.postings.filter(is_end).select(
            "doc_id", F.col("position").cast("long").alias("n_words")
        )


def _term_bucket(term: Column) -> Column:
    return F.shiftright(F.hash(term), 32 - _BUCKET_BITS)


def build_index(
    docs: DataFrame, store: Store | None = None, store_postings: Store | None = None
) -> InvertedIndex:
    """Build a positional inverted index over the full text of every document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Positions are zero-based.
    A null or empty text has only its ``END_OF_DOCUMENT`` posting. Rows with a null ``doc_id`` are dropped, duplicate
    IDs keep the greatest text in sort order, and other columns are ignored.

    ``store`` writes a table and reads it back; by default the table is permanent. ``store_postings`` writes the
    postings and reads them back with a ``bucket`` column; by default they are clustered by term.
    """
    store = store or partial(materialize, purpose="term-index")
    store_postings = store_postings or partial(_store_clustered, store=store)
    terms = F.array_append(cased_words(F.col("text")), END_OF_DOCUMENT)
    postings = deduplicate_by_key(docs.select("doc_id", "text")).select(
        "doc_id", F.posexplode(terms).alias("position", "word")
    )
    stored = store_postings(
        postings.select(lower_ascii(F.col("word")).alias("term"), "doc_id", "position")
    )
    frequencies = (
        stored.filter(F.col("term") != END_OF_DOCUMENT).groupBy("term").count()
    )
    return InvertedIndex(stored, store(frequencies))


def _store_clustered(postings: DataFrame, store: Store) -> DataFrame:
    """Write postings clustered by term. Sorting by term hash clusters equally well and allows a radix sort."""
    return store(
        postings.sortWithinPartitions(F.hash("term")).withColumn(
            "bucket", _term_bucket(F.col("term"))
        )
    )


def _store_unsorted(postings: DataFrame, scratch: Scratch) -> DataFrame:
    """Write postings unsorted, so tasks do not have to buffer a row for every word in their documents.

    Even after sorting, a benchmark's terms would appear on nearly every Parquet page. Only the end-of-document postings
    are read on their own, so they go in separate files and Parquet statistics let the reader skip the rest.
    """
    with session_settings(postings.sparkSession, _STRONG_COMPRESSION):
        stored = scratch.store_split(
            postings.withColumn("is_end", F.col("term") == END_OF_DOCUMENT), "is_end"
        )
    return stored.drop("is_end").withColumn("bucket", _term_bucket(F.col("term")))


def find_phrases(index: InvertedIndex, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find and materialize all phrase matches: ``phrase``, ``doc_id``, ``start``, ``positions`` and ``n_skipped``.

    A ``phrase`` consists of index terms joined by single spaces. Null and empty phrases match nothing, and duplicates
    are ignored. A match has the terms in order, at distinct positions, with at most ``slop`` intervening words in
    total. For each ``start``, only the match with the earliest positions is returned. ``n_skipped`` is the number of
    intervening words, which is 0 for an exact match.
    """
    with Scratch(phrases.sparkSession, "phrase-search") as scratch:
        return scratch.keep(_find_occurrences(index, phrases, slop, scratch))


def _find_occurrences(
    index: InvertedIndex, phrases: DataFrame, slop: int, scratch: Scratch
) -> DataFrame:
    distinct = phrases.select("phrase").filter(F.col("phrase") != "").distinct()
    terms = scratch.store(
        distinct.select(
            "phrase", F.posexplode(F.split("phrase", " ")).alias("offset", "term")
        )
    )
    plans = scratch.store(
        _rank_terms(index, terms, scratch).withColumn(
            "phrase_no", F.monotonically_increasing_id()
        )
    )
    lead_hits = broadcast_or_salted_join(
        _intersect_two_rarest(index, plans, slop, scratch),
        plans,
        "probe",
        weight="count",
    )
    base = F.col("lead_position") - F.col("lead_offset")
    candidates = scratch.store(
        lead_hits.select(
            "phrase_no", "phrase", "lead_offset", "doc_id", base.alias("base")
        )
    )

    expected = (
        candidates.select(
            "*", F.posexplode(F.split("phrase", " ")).alias("offset", "term")
        )
        .select(
            "*",
            F.explode(
                _slop_offsets(F.col("offset") - F.col("lead_offset"), slop)
            ).alias("shift"),
        )
        .withColumn("position", F.col("base") + F.col("offset") + F.col("shift"))
    )
    range_id = F.shiftright("position", _STRETCH_BITS).alias("stretch")
    ranges = broadcast_if_small(
        scratch.store(expected.select("doc_id", range_id).distinct())
    )
    nearby = (
        index.in_buckets_of(terms)
        .select("*", range_id)
        .join(ranges, ["doc_id", "stretch"], "left_semi")
    )
    grouped_hits = expected.join(
        nearby.select(*_POSTING_COLUMNS), _POSTING_COLUMNS, "left_semi"
    ).groupBy("phrase_no", "doc_id", "base")
    hits = grouped_hits.agg(
        F.sort_array(F.collect_list(F.struct("offset", "position"))).alias("hits")
    )

    starts = broadcast_or_salted_join(
        hits, plans.select("phrase_no", "phrase", "count"), "phrase_no", weight="count"
    ).select(
        "phrase",
        "doc_id",
        "hits",
        F.explode(F.sequence(F.col("base") - slop, "base")).alias("start"),
    )
    matches = starts.withColumn(
        "positions",
        F.explode(F.array(_earliest_match_positions(F.col("hits"), F.col("start")))),
    )
    n_skipped = (
        F.try_element_at("positions", F.lit(-1))
        - F.col("start")
        + 1
        - F.size("positions")
    )
    full_matches = matches.filter(
        (F.size("positions") == F.size(F.split("phrase", " "))) & (n_skipped <= slop)
    )
    earliest_matches = full_matches.groupBy("phrase", "doc_id", "start").agg(
        F.min("positions").alias("positions")
    )
    return earliest_matches.withColumn("n_skipped", n_skipped)


def _slop_offsets(gap: Column, slop: int) -> Column:
    """Return the allowed shifts for a term ``gap`` positions after the lead term. Skips only increase the distance."""
    return F.sequence(F.lit(0), F.signum(gap).cast("int") * slop)


def _earliest_match_positions(hits: Column, start: Column) -> Column:
    """Greedily match offsets to increasing positions from ``start``. ``hits`` must be sorted by offset and position."""

    def extend_match(acc: Column, hit: Column) -> Column:
        is_in_order = F.coalesce(
            hit["position"] > F.try_element_at(acc, F.lit(-1)), hit["position"] == start
        )
        is_next = (hit["offset"] == F.size(acc)) & is_in_order
        return F.when(is_next, F.array_append(acc, hit["position"])).otherwise(acc)

    return F.aggregate(hits, F.array().cast("array<int>"), extend_match)


def _rank_terms(index: InvertedIndex, terms: DataFrame, scratch: Scratch) -> DataFrame:
    """Find the two rarest terms of each phrase, leaving out phrases with a term that occurs nowhere."""
    frequencies = index.frequencies.join(
        broadcast_if_small(terms.select("term").distinct()), "term", "left_semi"
    )
    term_counts = broadcast_or_salted_join(
        terms, scratch.store(frequencies), "term", "left", by="phrase"
    )
    entry = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "term")
    ranked = term_counts.groupBy("phrase").agg(
        F.sort_array(F.collect_list(entry)).alias("by")
    )
    lead = F.col("by")[0]
    second = F.coalesce(F.get("by", 1), lead)
    plans = ranked.filter(lead["count"] > 0).select(
        "phrase",
        lead["term"].alias("lead_term"),
        lead["offset"].alias("lead_offset"),
        lead["count"].alias("count"),
        second["term"].alias("second_term"),
        second["count"].alias("second_count"),
        (second["offset"] - lead["offset"]).alias("gap"),
    )
    return plans.withColumn("probe", F.concat_ws(" ", *_PROBE_KEYS))


def _intersect_two_rarest(
    index: InvertedIndex, plans: DataFrame, slop: int, scratch: Scratch
) -> DataFrame:
    """Find where a probe's second term occurs ``gap`` positions after its lead. Overlapping phrases share probes."""
    terms = plans.select(F.col("lead_term").alias("term"), "count").union(
        plans.select("second_term", "second_count")
    )
    terms = scratch.store(terms.distinct())
    postings = scratch.store(
        broadcast_or_salted_join(
            index.in_buckets_of(terms), terms, "term", "left_semi", weight="count"
        )
    )
    lead_postings = postings.withColumnsRenamed(
        {"term": "lead_term", "position": "lead_position"}
    )
    probes = scratch.store(plans.select("probe", *_PROBE_KEYS, "count").distinct())
    expected = broadcast_or_salted_join(
        lead_postings, probes, "lead_term", weight="count"
    ).select(
        "*",
        F.col("second_term").alias("term"),
        F.explode(_slop_offsets(F.col("gap"), slop)).alias("shift"),
    )
    expected = expected.withColumn(
        "position", F.col("lead_position") + F.col("gap") + F.col("shift")
    )
    return (
        expected.join(postings.hint("merge"), _POSTING_COLUMNS, "left_semi")
        .select("doc_id", "lead_position", "probe")
        .distinct()
    )


def benchmark_ngrams(benchmark: DataFrame, ngram_size: int = 10) -> DataFrame:
    """Return one row per ``item_id`` and distinct ``phrase`` of ``ngram_size`` consecutive words in its text.

    A shorter item yields a single phrase, and an item with no words yields none.
    """
    phrases = let(
        words(F.col("text")),
        lambda terms: F.when(
            F.size(terms) >= ngram_size, word_ngrams(terms, ngram_size)
        ).otherwise(F.array(F.array_join(terms, " "))),
    )
    return (
        benchmark.select("item_id", F.explode(phrases).alias("phrase"))
        .filter(F.col("phrase") != "")
        .distinct()
    )


def contamination(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Report the words that match a benchmark n-gram for each ``doc_id``.

    Returns ``n_words``, ``n_hit``, ``spans`` (maximal runs of matched words, with inclusive ``start`` and exclusive
    ``end``) and sorted ``item_ids``. A match may skip up to ``slop`` words, which do not count as hits. ``n_exact`` and
    ``exact_item_ids`` cover exact matches only. Documents with no words or hits get zeros and empty arrays. All items
    sharing a matched n-gram are listed; an item with a null ID produces hits but is not listed. Long texts, nulls and
    duplicates in ``docs`` are handled as in :func:`build_index`. Empty ``docs`` yields no rows, and an empty
    ``benchmark`` yields no hits.
    """

    def collect_all_and_exact(column: str, name: str) -> list[Column]:
        exact = F.when(F.col("n_skipped") == 0, F.col(column))
        return [
            F.collect_set(column).alias(name),
            F.collect_set(exact).alias(f"exact_{name}"),
        ]

    def sort_or_empty(name: str) -> Column:
        return F.sort_array(F.coalesce(name, F.array()))

    with Scratch(docs.sparkSession, "contamination") as scratch:
        index = build_index(
            docs, scratch.store, partial(_store_unsorted, scratch=scratch)
        )
        ngrams = scratch.store(benchmark_ngrams(benchmark, ngram_size))
        matches = scratch.store(_find_occurrences(index, ngrams, slop, scratch))
        positions = matches.select(
            "doc_id", "n_skipped", F.explode("positions").alias("position")
        )
        doc_hits = positions.groupBy("doc_id").agg(
            *collect_all_and_exact("position", "positions")
        )
        doc_items = (
            broadcast_or_salted_join(matches, ngrams, "phrase")
            .groupBy("doc_id")
            .agg(*collect_all_and_exact("item_id", "item_ids"))
        )
        report = (
            index.lengths()
            .join(doc_hits, "doc_id", "left")
            .join(doc_items, "doc_id", "left")
        )
        return scratch.keep(
            report.select(
                "doc_id",
                "n_words",
                F.size(sort_or_empty("positions")).cast("long").alias("n_hit"),
                _positions_to_runs(sort_or_empty("positions")).alias("spans"),
                sort_or_empty("item_ids").alias("item_ids"),
                F.size(sort_or_empty("exact_positions")).cast("long").alias("n_exact"),
                sort_or_empty("exact_item_ids").alias("exact_item_ids"),
            )
        )


def _positions_to_runs(positions: Column) -> Column:
    """Merge distinct positions into maximal contiguous spans."""
    next_positions = F.transform(positions, lambda position: position + 1)
    starts = F.sort_array(F.array_except(positions, next_positions))
    ends = F.sort_array(F.array_except(next_positions, positions))
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = 10
) -> DataFrame:
    """Drop documents in which :func:`contamination` finds a match, preserving all columns."""
    docs = deduplicate_by_key(docs)
    return exclude_documents(
        docs, contamination(docs, benchmark, ngram_size).filter(F.col("n_hit") > 0)
    )
