"""Boilerplate line removal using template mining, as in log parsers.

Each line is routed through a fixed-depth parse tree: first by token count, then by each of its leading tokens. A leading
token may itself be a variable field, so every node also has a wildcard branch, which skips that token and routes on
the next one. A line takes the wildcard branch if it has far more lines than the branch for the line's own token.

Lines in a leaf are compared position by position. A token that is frequent at its position is a constant, and any other
is a variable field, so ``Posted by ann in News`` and ``Posted by bob in Art`` become ``Posted by <*> in <*>``.
Unlike an online parser, this produces the same templates regardless of input order.

Frequency thresholds are relative to the leaf size and to the support of the line's own words. A field therefore stays
variable however often its values recur in a large corpus, and a rare template is still found in the leaf of a common one.

The tree is implemented as a grouping key and all counts are partially aggregated before the shuffle, so no single task
has to process a whole leaf or every copy of a line.
"""

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railwatch.functions.json_values import prevent_filter_pushdown
from railwatch.llm.expressions import indices, let
from railwatch.llm.staging import (
    Scratch,
    broadcast_if_small,
    broadcast_or_salted_join,
    deduplicate_by_key,
    temp_column_name,
)

WILDCARD = "<*>"

# Tokens with a digit or an at sign are numbers, dates, versions or addresses, and are always treated as variable.
_FIELD_MARK = "[0-9@]"
_FIELD = rf"(?<![^ ])[^ 0-9@]*+{_FIELD_MARK}[^ ]*"

# A template with fewer constants is too general: it would match every row of numbers, or all those with the same label.
_MIN_CONSTANTS = 2

# A leaf under a wildcard branch needs this many times as many lines, per wildcard, to be preferred.
_WILDCARD_PENALTY = 2


@dataclass(frozen=True)
class TemplateRules:
    """Settings for classifying a line as boilerplate.

    ``leading_tokens`` is the depth of the tree below the token count. A token's support is the number of lines in the
    leaf that have it at that position. A line's words are its tokens without a digit or an at sign.

    Words found in over half of the leaf's lines are the line's constants, provided they make up over half of its words,
    outnumber ``leading_tokens``, and enclose a variable field. The last condition excludes prose that merely starts with
    a stock phrase.

    Otherwise constants are derived from the line's wording: its highest-support words, at least two and enough to make
    up ``min_constant_share`` of its words. A word is a constant if its support reaches both ``min_documents`` and
    ``min_relative_support`` times the minimum support in the wording. A line with too few constants to form a wording
    is used verbatim as its own template.

    A template is recurring if it appears in at least ``min_documents`` documents. Documents with identical text count
    once, both here and for support. With ``keep_first``, a recurring template is retained in the document with the
    smallest ``doc_id`` and its exact duplicates, so that no content is removed from the corpus entirely.
    """

    leading_tokens: int = 2
    min_documents: int = 10
    min_constant_share: float = 0.7
    keep_first: bool = True
    min_relative_support: float = 0.5


def find_recurring_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return the lines to drop: ``doc_id``, ``line_no`` (zero-based), ``template_id`` and its ``n_documents``.

    Lines are split on line feeds and tokens on ASCII whitespace. Blank lines are never returned, and repeats within one
    document do not make a line recurring. Rows with a null ``doc_id`` are skipped, duplicate IDs are resolved by taking
    the maximum text, and other columns are ignored. Null texts, empty texts and empty tables produce no rows. Texts and
    lines may be of any length.
    """
    texts = deduplicate_by_key(docs.select("doc_id", "text")).withColumn(
        "text_key", F.xxhash64("text")
    )
    lines = texts.select(
        "doc_id",
        "text_key",
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    with Scratch(docs.sparkSession, "line-templates") as scratch:
        # A large fraction of all lines is assigned a leaf, so this table is too big to broadcast.
        leaves = scratch.store(_assign_frequent_leaves(lines, rules, scratch)).hint(
            "shuffle_hash"
        )
        assigned = _normalise_whitespace(lines.join(leaves, ["doc_id", "line_no"]))
        masked = assigned.withColumns(
            {"line_key": F.xxhash64("line"), "shape": _mask_fields(F.col("line"))}
        ).drop("line")
        templated = scratch.store(
            _with_template_ids(scratch.store(masked), rules, scratch)
        )
        template_docs = templated.groupBy("template_id", "text_key").agg(
            F.min("doc_id").alias("doc_id")
        )
        recurring = scratch.store(
            template_docs.groupBy("template_id")
            .agg(
                F.count("*").alias("n_documents"),
                F.min_by("text_key", "doc_id").alias("first_text"),
            )
            .filter(F.col("n_documents") >= rules.min_documents)
        )
        matched = broadcast_or_salted_join(templated, recurring, "template_id")
        if rules.keep_first:
            matched = matched.filter(F.col("text_key") != F.col("first_text"))
        return scratch.keep(
            matched.select("doc_id", "line_no", "template_id", "n_documents")
        )


def _normalise_whitespace(lines: DataFrame) -> DataFrame:
    """Trim each ``line``, collapse its whitespace to single spaces, and drop blank lines."""
    normalised = F.trim(F.regexp_replace("line", r"\s{2,}|[\t\x0B\f\r]", " "))
    return lines.withColumn("line", prevent_filter_pushdown(normalised)).filter(
        "line != ''"
    )


def _mask_fields(text: Column) -> Column:
    return F.when(
        text.rlike(_FIELD_MARK), F.regexp_replace(text, _FIELD, WILDCARD)
    ).otherwise(text)


def _branches(depth: int) -> list[tuple[list[int], int]]:
    """List the paths through the tree, each as the token positions it routes on and its number of wildcards."""
    literal_positions = (
        [pos for pos in range(depth) if mask[pos]]
        for mask in product((True, False), repeat=depth)
    )
    return [
        ([*path, *range(depth, 2 * depth - len(path))], depth - len(path))
        for path in literal_positions
    ]


def _assign_frequent_leaves(
    lines: DataFrame, rules: TemplateRules, scratch: Scratch
) -> DataFrame:
    """Assign a ``leaf`` to each line, keyed by ``doc_id`` and ``line_no``. Omit lines with no frequent leaf."""

    def build_leaf_keys(n_tokens: Column, prefix: Column) -> Column:
        def build_leaf_key(branch_no: int, positions: list[int]) -> Column:
            key = F.xxhash64(
                F.lit(branch_no), n_tokens, *(F.get(prefix, pos) for pos in positions)
            )
            return F.when(n_tokens > max(positions), key) if branch_no else key

        return F.array(
            *(
                build_leaf_key(branch_no, positions)
                for branch_no, (positions, _) in enumerate(branches)
            )
        )

    branches = _branches(rules.leading_tokens)
    line = F.col("line")
    token_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "))) + 1
    prefix_tokens = let(
        F.substring_index(line, " ", 2 * rules.leading_tokens),
        lambda text: F.split(_mask_fields(text), " "),
    )
    leaf_keys = let(
        token_count,
        lambda n_tokens: let(
            prefix_tokens, lambda prefix: build_leaf_keys(n_tokens, prefix)
        ),
    )
    paths = scratch.store(
        _normalise_whitespace(lines).select(
            "doc_id", "line_no", leaf_keys.alias("leaves")
        )
    )
    paths = paths.select(
        "doc_id", "line_no", F.posexplode("leaves").alias("branch", "leaf")
    ).dropna(subset="leaf")
    frequent_leaves = scratch.store(
        paths.groupBy("leaf").count().filter(F.col("count") >= rules.min_documents)
    )
    penalty = F.lit([_WILDCARD_PENALTY**n_wildcards for _, n_wildcards in branches])[
        F.col("branch")
    ]
    priority = F.struct(F.col("count") / penalty, -F.col("branch"))
    candidates = broadcast_or_salted_join(
        paths, frequent_leaves, "leaf", weight="count"
    )
    return candidates.groupBy("doc_id", "line_no").agg(
        F.max_by("leaf", priority).alias("leaf")
    )


def _with_template_ids(
    lines: DataFrame, rules: TemplateRules, scratch: Scratch
) -> DataFrame:
    """Assign each line a ``template_id``: a hash of its constants within the leaf, falling back to the line's hash."""

    # Prepend an empty sentinel token to every line, so that the sentinel's support equals the leaf size.
    def explode_cells(df: DataFrame, *keep_cols: str) -> DataFrame:
        tokens = F.split(F.concat(F.lit(" "), "shape"), " ")
        exploded = df.select(
            "leaf", *keep_cols, F.posexplode(tokens).alias("position", "token")
        )
        cell = F.xxhash64("leaf", "position", "token")
        return exploded.filter(F.col("token") != WILDCARD).select(
            *keep_cols, "position", cell.alias("cell")
        )

    counts = (
        explode_cells(lines.select("leaf", "text_key", "shape").distinct())
        .groupBy("cell")
        .count()
    )
    frequent = counts.filter(F.col("count") >= rules.min_documents).withColumnRenamed(
        "count", "support"
    )
    group_cols = ["doc_id", "text_key", "line_no", "line_key", "n_words"]
    with_n_words = lines.withColumn(
        "n_words", F.size(F.array_remove(F.split("shape", " "), WILDCARD))
    )
    joined = broadcast_or_salted_join(
        explode_cells(with_n_words, *group_cols),
        scratch.store(frequent),
        "cell",
        "left",
        weight="support",
    )
    is_frequent = F.col("support").isNotNull()
    cell_list = F.collect_list(
        F.when(
            is_frequent & (F.col("position") > 0),
            F.struct("support", "cell", "position"),
        )
    )
    line_cells = joined.filter(is_frequent | (F.col("position") == 0)).groupBy(
        *group_cols
    )
    line_cells = line_cells.agg(
        cell_list.alias("held"), F.max("support").alias("leaf_size")
    )

    def hash_constants(ranked_cells: Column) -> Column:
        constants = F.coalesce(
            _constants_by_leaf(ranked_cells, rules),
            _constants_by_wording(ranked_cells, rules),
        )
        return F.aggregate(
            constants, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x["cell"])
        )

    template_id = F.coalesce(
        let(F.sort_array("held", asc=False), hash_constants), F.col("line_key")
    )
    return line_cells.select(
        "doc_id", "text_key", "line_no", template_id.alias("template_id")
    )


def _constants_by_leaf(ranked_cells: Column, rules: TemplateRules) -> Column:
    """Return the cells a line shares with most lines in its leaf, or null if they do not form a template."""

    def validate_template(common_cells: Column) -> Column:
        count = F.size(common_cells)
        positions = common_cells["position"]
        encloses_field = F.array_max(positions) - F.array_min(positions) >= count
        return F.when(
            (2 * count > F.col("n_words"))
            & (count > rules.leading_tokens)
            & encloses_field,
            common_cells,
        )

    return let(
        F.filter(ranked_cells, lambda cell: 2 * cell["support"] > F.col("leaf_size")),
        validate_template,
    )


def _constants_by_wording(ranked_cells: Column, rules: TemplateRules) -> Column:
    """Select constants from a line's frequent cells, sorted by descending support. Return null if there are too few."""

    def filter_by_support(min_support: Column) -> Column:
        constants = F.filter(
            ranked_cells,
            lambda cell: cell["support"] >= min_support * rules.min_relative_support,
        )
        return F.when(min_support.isNotNull(), constants)

    def has_enough_words(_: Column, rank: Column) -> Column:
        return (rank + 1 >= _MIN_CONSTANTS) & (
            (rank + 1) / F.col("n_words") >= rules.min_constant_share
        )

    return let(
        F.get(F.filter(ranked_cells, has_enough_words), 0)["support"], filter_by_support
    )


def drop_recurring_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Remove the lines found by :func:`find_recurring_lines` from each document and add ``n_lines_dropped``.

    All other lines and columns are unchanged, except that an existing ``n_lines_dropped`` column is replaced. A null
    text stays null, and a text with every line removed becomes empty.
    """
    docs = deduplicate_by_key(docs)
    dropped_col = temp_column_name("dropped")
    lines_to_drop = (
        find_recurring_lines(docs, rules)
        .groupBy("doc_id")
        .agg(F.collect_list("line_no").alias(dropped_col))
    )
    joined = docs.join(broadcast_if_small(lines_to_drop), "doc_id", "left")
    text = F.when(F.col(dropped_col).isNull(), F.col("text")).otherwise(
        _without_lines(F.col("text"), F.col(dropped_col))
    )
    n_dropped = F.coalesce(F.array_size(dropped_col), F.lit(0)).cast("long")
    return joined.withColumns({"text": text, "n_lines_dropped": n_dropped}).drop(
        dropped_col
    )


def _without_lines(text: Column, line_numbers: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(indices(F.size(lines)), line_numbers),
            lambda line_no: lines[line_no],
        )

    return F.array_join(let(F.split(text, "\n"), filter_lines), "\n")
