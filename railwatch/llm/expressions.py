"""Column expressions shared by the corpus operators."""

import json
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    A column expression inside a lambda is re-evaluated for every array element, which takes quadratic time on long
    texts.
    """
    return F.transform(F.array(value), body)[0]


def nested_literal(value: object, data_type: str) -> Column:
    """Build a single literal from a nested value, such as model weights, without a JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def indices(count: Column) -> Column:
    """Return the array 0, 1, ... ``count`` - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, discarding the remainder."""
    return F.call_function("div", dividend, F.lit(divisor))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def cased_words(text: Column) -> Column:
    """Tokenize ``text`` into words, preserving case. Null text yields an empty array."""
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(_WORD_PATTERN), F.lit(0)
    )


def words(text: Column) -> Column:
    """Tokenize ``text`` into words, lowercasing ASCII letters. Null text yields an empty array."""
    return F.transform(cased_words(text), lower_ascii)


def word_ngrams(terms: Column, length: int) -> Column:
    """Return all n-grams of ``length`` consecutive ``terms`` as space-separated strings."""
    return let(
        terms,
        lambda arr: F.transform(
            indices(F.size(arr) - length + 1),
            lambda start: F.array_join(F.slice(arr, start + 1, length), " "),
        ),
    )
