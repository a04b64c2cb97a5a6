"""Find the first occurrences of long substrings in a shard using its Burrows-Wheeler transform (BWT).

Longest common prefixes (LCP) of adjacent suffixes are computed by increasing length, as in Beller, Gog, Ohlebusch and
Schnattinger, "Computing the longest common prefix array based on the Burrows-Wheeler transform" (2013).
"""

import numpy as np

from railwatch.llm.byte_arrays import concat_ranges

# Terminates each string in a shard; byte values are offset by one. Separators compare unequal, so no match crosses one.
SEPARATOR = 0


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``symbols``, which must end with a separator. Separators are ordered by position.

    Each pass packs the ranks of several consecutive substrings into one sort key, and sorts only tied suffixes.
    """
    size = len(symbols)
    separators = np.flatnonzero(symbols == SEPARATOR)
    rank = symbols.astype(np.int64) + len(separators)
    rank[separators] = np.arange(len(separators))
    bits_per_rank = int(max(size, rank.max())).bit_length()
    ranks_per_key = 63 // bits_per_rank
    order = np.arange(size)
    tied = np.arange(size)
    prefix_length = 1
    while len(tied):
        suffixes = order[tied]
        key = rank[suffixes]
        for i in range(1, ranks_per_key):
            key = key << bits_per_rank | rank.take(
                suffixes + i * prefix_length, mode="clip"
            )
        key_order = np.argsort(key)
        suffixes = suffixes[key_order]
        key = key[key_order]
        is_group_start = np.append(True, key[1:] != key[:-1])
        order[tied] = suffixes
        rank[suffixes] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        prefix_length *= ranks_per_key
    return order


def bounded_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``max_lcp``.

    Suffixes that share a prefix form an interval of rows, and backward extension finds the intervals obtained by
    prepending each symbol to that prefix. In breadth-first order, an interval for a prefix of length n + 1 that ends
    at an unvisited boundary marks an LCP of n. Only those intervals are extended, and none beyond ``max_lcp``.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable").astype(np.int32)
    first_column = bwt[symbol_order]
    is_same_symbol = first_column[1:] == first_column[:-1]
    lf_mapping, next_occurrence, prev_occurrence = np.empty((3, size), np.int32)
    lf_mapping[symbol_order] = np.arange(size, dtype=np.int32)
    next_occurrence[symbol_order] = np.append(
        np.where(is_same_symbol, symbol_order[1:], size), size
    )
    prev_occurrence[symbol_order] = np.append(
        -1, np.where(is_same_symbol, symbol_order[:-1], -1)
    )

    lcp = np.full(size + 1, max_lcp, np.int32)
    first_rows = np.flatnonzero(
        np.append(True, ~is_same_symbol | (first_column[1:] == SEPARATOR))
    )
    last_rows = np.append(first_rows[1:], size) - 1
    lcp[first_rows] = lcp[size] = 0
    for length in range(1, max_lcp):
        widths = last_rows - first_rows + 1
        rows = concat_ranges(first_rows, widths)
        # A symbol's first and last occurrences within an interval bound its backward extension.
        first_rows = np.sort(
            lf_mapping[rows[prev_occurrence[rows] < np.repeat(first_rows, widths)]]
        )
        last_rows = np.sort(
            lf_mapping[rows[next_occurrence[rows] > np.repeat(last_rows, widths)]]
        )
        unvisited = lcp[last_rows + 1] == max_lcp
        first_rows = first_rows[unvisited]
        last_rows = last_rows[unvisited]
        if not len(first_rows):
            break
        lcp[last_rows + 1] = length
    return lcp[:size]


def first_occurrences(symbols: np.ndarray, length: int) -> np.ndarray:
    """Return a mask that is false only where a separator-free substring of ``length`` repeats an earlier one."""
    order = suffix_array(symbols)
    lcp = bounded_lcp_array(symbols[order - 1], length)
    mask = np.zeros(len(symbols), bool)
    mask[np.minimum.reduceat(order, np.flatnonzero(lcp < length))] = True
    return mask
