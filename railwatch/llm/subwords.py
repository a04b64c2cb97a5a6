"""A text classifier over hashed subword embeddings, implemented in NumPy.

A text is a bag of features: its words, word bigrams and character n-grams. Each feature hashes to one of a fixed
number of embeddings. The text's vector is their mean, and a softmax layer turns it into class probabilities.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from railwatch.llm.byte_arrays import MULTIPLIER, eight_byte_windows, hash_runs

# Long texts are split at word boundaries into chunks of about this many bytes, to bound memory per task.
_PART_BYTES = 2**20
_BLANK = re.compile(rb"[\x00-\x20]")

# Shared feature for all bigrams of a repeated word. Their individual hashes would not generalize to unseen words.
_REPEATED_WORD = np.uint64(1)


@dataclass(frozen=True)
class SubwordSettings:
    """Model size and training hyperparameters.

    N-gram lengths are in UTF-8 bytes, 8 at most. Training runs full epochs until it has processed ``steps`` examples.
    """

    bucket_bits: int = 18
    dimensions: int = 8
    ngram_lengths: tuple[int, ...] = (2, 4)
    steps: int = 12_000
    learning_rate: float = 1.0
    seed: int = 0


def feature_buckets(text: bytes, settings: SubwordSettings) -> Iterator[np.ndarray]:
    """Yield the hash bucket of every feature of ``text``, one array per chunk. Even an empty text has a feature."""
    start, last_word = 0, np.empty(0, np.uint64)
    while True:
        boundary = _BLANK.search(text, start + _PART_BYTES, start + 2 * _PART_BYTES)
        end = boundary.start() if boundary else min(len(text), start + 2 * _PART_BYTES)
        chunk = b" " + text[start:end] + b" "
        words = hash_runs(chunk, np.frombuffer(chunk, np.uint8) > 0x20)
        tokens = np.concatenate([last_word, words])
        bigrams = np.where(
            tokens[1:] == tokens[:-1],
            _REPEATED_WORD,
            tokens[:-1] * np.uint64(31) + tokens[1:],
        )
        windows = eight_byte_windows(chunk)
        ngrams = [
            windows[: max(0, len(chunk) - length + 1)] & np.uint64(256**length - 1)
            for length in settings.ngram_lengths
        ]
        hashes = np.concatenate([words, bigrams, *ngrams])
        hashes *= MULTIPLIER
        hashes >>= np.uint64(64 - settings.bucket_bits)
        yield hashes.view(np.int64)
        if end == len(text):
            return
        start, last_word = end, tokens[-1:]


@dataclass(frozen=True)
class SubwordModel:
    """One embedding per hash bucket, and a softmax layer over the mean-pooled embeddings."""

    settings: SubwordSettings
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def bucket_logits(self) -> np.ndarray:
        """Precompute each bucket's logits. The output layer commutes with the mean, so scoring needs only these."""
        return np.ascontiguousarray((self.embeddings @ self.output + self.bias).T)


def class_probabilities(
    text: bytes, bucket_logits: np.ndarray, settings: SubwordSettings
) -> np.ndarray:
    """Return the probability of each class for the full ``text``."""
    total, count = np.zeros(len(bucket_logits)), 0
    for buckets in feature_buckets(text, settings):
        total += [
            logits.take(buckets).sum(dtype=np.float64) for logits in bucket_logits
        ]
        count += len(buckets)
    return _softmax(total / max(count, 1))


def train(
    texts: Sequence[bytes],
    labels: Sequence[int],
    n_classes: int,
    settings: SubwordSettings,
) -> SubwordModel:
    """Train the embeddings and output layer with SGD, one text at a time, using linear learning rate decay.

    Training is deterministic for the same examples in the same order. With no examples, all classes are equally likely.
    """
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((2**settings.bucket_bits, settings.dimensions), np.float32)
    output = rng.normal(0, 1, (settings.dimensions, n_classes)).astype(np.float32)
    bias = np.zeros(n_classes, np.float32)
    # Viewing each vector as a single element makes write-back several times faster than assigning rows.
    packed_embeddings = embeddings.view(f"V{embeddings[0].nbytes}")
    bags = [_bag_of_features(text, settings) for text in texts]
    epochs = math.ceil(settings.steps / len(bags)) if bags else 0
    order = [example for _ in range(epochs) for example in rng.permutation(len(bags))]
    for step, example in enumerate(order):
        learning_rate = np.float32(settings.learning_rate * (1 - step / len(order)))
        buckets, frequencies = bags[example]
        vectors = embeddings.take(buckets, axis=0)
        mean = frequencies @ vectors
        error = _softmax(mean @ output + bias)
        error[labels[example]] -= 1
        # A plain gradient step barely changes the mean of many vectors, so rescale it to move the mean by a full step.
        step_scales = frequencies / (frequencies @ frequencies)
        vectors -= (
            step_scales[:, None]
            @ ((learning_rate / settings.dimensions) * (output @ error))[None, :]
        )
        packed_embeddings.put(buckets, vectors.view(packed_embeddings.dtype))
        output -= (0.01 * learning_rate) * np.outer(mean, error)
        bias -= (0.01 * learning_rate) * error
    return SubwordModel(settings, embeddings, output, bias)


def _bag_of_features(
    text: bytes, settings: SubwordSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature buckets of a text and their relative frequencies."""
    buckets, counts = np.unique(
        np.concatenate(list(feature_buckets(text, settings))), return_counts=True
    )
    return buckets.astype(np.int32), (counts / counts.sum()).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()
