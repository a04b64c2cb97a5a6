"""Word shingling, MinHash signatures, and pairwise comparison of two document blocks with Bayesian pruning.

The pruning follows Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for fast similarity search"
(2012), using the variant that verifies the remaining candidates exactly.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from railwatch.llm.byte_arrays import hash_runs, mix64

# Words are runs of ASCII letters, digits and non-ASCII bytes.
_IS_WORD_BYTE = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])
_WORD_DELIMITER = re.compile(rb"[^0-9A-Za-z\x80-\xff]")

# Chunk sizes for tokenising long texts and hashing large shingle sets.
_PART_BYTES = 2**20
_PART_SHINGLES = 1024


@dataclass(frozen=True)
class JoinSettings:
    """Similarity threshold, LSH banding and pruning parameters for the similarity join.

    Two documents match if the Jaccard similarity of their sets of ``shingle_words``-word shingles is at least
    ``threshold``. A pair becomes a candidate if all ``band_size`` values agree in any of the ``bands`` bands. With the
    defaults, the false negative probability is 3e-6 at the threshold and 7e-9 at a similarity of 0.85. Candidates are
    compared ``step`` values at a time, and pruned once their probability of reaching the threshold falls below
    ``tolerance``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5
    step: int = 32
    tolerance: float = 1e-6

    @property
    def n_hashes(self) -> int:
        """The length of a signature."""
        return self.bands * self.band_size


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's shingles, with ASCII letters lower-cased.

    A text with fewer than ``shingle_words`` words forms one shingle. A text with no words forms one shingle from its
    raw bytes, so it only matches exact duplicates.
    """
    chunk_hashes, start = [], 0
    while start < len(text):
        boundary = _WORD_DELIMITER.search(text, start + _PART_BYTES)
        chunk = text[start : boundary.start() if boundary else len(text)].lower()
        chunk_hashes.append(
            hash_runs(chunk, _IS_WORD_BYTE.take(np.frombuffer(chunk, np.uint8)))
        )
        start += len(chunk)
    if not any(map(len, chunk_hashes)):
        return hash_runs(b" " + text, np.ones(len(text) + 1, bool))
    word_hashes = np.concatenate(chunk_hashes)
    n_shingles = max(1, len(word_hashes) - shingle_words + 1)
    shingles = word_hashes[:n_shingles]
    for offset in range(1, min(shingle_words, len(word_hashes))):
        shingles = (
            shingles * np.uint64(0xD6E8FEB86659FD93)
            + word_hashes[offset : offset + n_shingles]
        )
    shingles = np.sort(mix64(shingles))
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def majority_shingles(texts: Sequence[bytes], shingle_words: int) -> np.ndarray:
    """Return the shingles found in over half of ``texts``. For near-duplicates, these approximate the source text."""
    all_shingles = np.concatenate([shingle_set(text, shingle_words) for text in texts])
    distinct, doc_counts = np.unique(all_shingles, return_counts=True)
    return distinct[2 * doc_counts > len(texts)]


def similarity_floor(shingles: np.ndarray, centre: np.ndarray) -> float:
    """Score a set against ``centre`` so that the smaller of two sets' scores lower-bounds their Jaccard similarity.

    Their intersection is at least the centre minus what either lacks, and their union is at most the centre plus what
    either adds. The ratio of these bounds is the mediant of the two scores, so it lies between them.
    """
    n_shared = len(np.intersect1d(shingles, centre, assume_unique=True))
    n_missing = len(centre) - n_shared
    n_added = len(shingles) - n_shared
    return (len(centre) - 2 * n_missing) / (len(centre) + 2 * n_added)


def hash_multipliers(n_hashes: int) -> np.ndarray:
    """Return odd multipliers, each of which defines a permutation of 32-bit hashes."""
    return mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)


def signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the low 16 bits of the minimum hash under each permutation. Collisions can only add candidates."""
    hashes32 = shingles.astype(np.uint32)
    chunk_minima = [
        np.multiply.outer(multipliers, hashes32[start : start + _PART_SHINGLES]).min(
            axis=1
        )
        for start in range(0, len(hashes32), _PART_SHINGLES)
    ]
    return np.minimum.reduce(chunk_minima).astype(np.uint16)


def probability_at_least(threshold: float, matches: int, n_compared: int) -> float:
    """Return the posterior probability, under a uniform prior, that the similarity is at least ``threshold``.

    The posterior is a beta distribution, whose upper tail equals the lower tail of a binomial distribution.
    """
    trials = n_compared + 1
    return sum(
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(matches + 1)
    )


def pruning_schedule(settings: JoinSettings) -> list[tuple[slice, int]]:
    """Return each step's signature slice and the minimum cumulative matches a pair needs to avoid pruning."""
    schedule = []
    for start in range(0, settings.n_hashes, settings.step):
        end = min(start + settings.step, settings.n_hashes)
        passing_counts = (
            m
            for m in range(end)
            if probability_at_least(settings.threshold, m, end) >= settings.tolerance
        )
        schedule.append((slice(start, end), next(passing_counts, end)))
    return schedule


def find_similar_pairs_in_tile(
    signatures: np.ndarray,
    texts: Sequence[bytes],
    n_left: int,
    settings: JoinSettings,
    schedule: list[tuple[slice, int]],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the index, matching indices and exact similarities for each of the first ``n_left`` documents with a match.

    Each is compared with the documents after the first ``n_left`` or, if there are none, with those after itself.
    """
    n_docs = len(signatures)
    weights = mix64(np.arange(1, settings.band_size + 1, dtype=np.uint64))
    band_hashes = (
        signatures.reshape(n_docs, settings.bands, settings.band_size) @ weights
    )
    candidates_by_doc = {}
    for left in range(n_left):
        right_start = n_left if n_left < n_docs else left + 1
        candidates = right_start + np.flatnonzero(
            (band_hashes[right_start:] == band_hashes[left]).any(axis=1)
        )
        matches = np.zeros(len(candidates), np.int64)
        for hash_slice, min_matches in schedule:
            matches += np.count_nonzero(
                signatures[candidates, hash_slice] == signatures[left, hash_slice],
                axis=1,
            )
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
        if len(candidates):
            candidates_by_doc[left] = candidates
    if candidates_by_doc:
        yield from _verify_candidates(candidates_by_doc, texts, settings)


def _verify_candidates(
    candidates_by_doc: dict[int, np.ndarray],
    texts: Sequence[bytes],
    settings: JoinSettings,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Filter candidates by exact Jaccard similarity. Shingles get tile-local IDs so a membership test is one lookup."""
    doc_indices = np.unique(
        np.concatenate([list(candidates_by_doc), *candidates_by_doc.values()])
    )
    shingle_sets = [
        shingle_set(texts[doc_index], settings.shingle_words)
        for doc_index in doc_indices
    ]
    sizes = np.zeros(len(texts), np.int64)
    sizes[doc_indices] = list(map(len, shingle_sets))
    distinct, shingle_ids = np.unique(np.concatenate(shingle_sets), return_inverse=True)
    ids_by_doc = np.split(shingle_ids, np.cumsum(sizes)[:-1])
    in_left = np.zeros(len(distinct), np.int32)
    for left, candidates in candidates_by_doc.items():
        in_left[ids_by_doc[left]] = 1
        hits = in_left.take(
            np.concatenate([ids_by_doc[right] for right in candidates.tolist()])
        )
        in_left[ids_by_doc[left]] = 0
        n_shared = np.add.reduceat(
            hits, np.cumsum(sizes[candidates]) - sizes[candidates]
        )
        similarity = n_shared / (sizes[left] + sizes[candidates] - n_shared)
        is_match = similarity >= settings.threshold
        if is_match.any():
            yield left, candidates[is_match], similarity[is_match]
