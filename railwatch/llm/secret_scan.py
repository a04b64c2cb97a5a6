"""Credential detection and redaction, using a single automaton for all rules (:mod:`railwatch.llm.automaton`).

Rules are compiled once and their transition tables are shipped to every task. A single backward pass over the bytes
finds the match start offsets for all rules, so adding rules does not slow the scan. Forward matching runs only from
those few offsets, to find where each match ends. There is no backtracking and no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from railwatch.llm.automaton import (
    SEPARATOR,
    Automaton,
    compile_anchored,
    compile_start_finder,
)


@dataclass(frozen=True)
class Rule:
    """Detection rule for one ``kind`` of secret: the ``secret`` pattern between the ``before`` and ``after`` patterns.

    All three patterns match possessively (greedily, without backtracking). Matches are leftmost and non-overlapping.
    Secrets shorter than ``min_length`` bytes are filtered out afterwards, which needs far fewer states than encoding
    the length in the pattern. A finding spans the secret, or all three parts if ``whole_match`` is set.
    """

    kind: str
    secret: str
    min_length: int = 1
    before: str = ""
    after: str = ""
    whole_match: bool = False


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""

# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    Rule("assign", "[A-Za-z0-9+/_.=-]+", 8, before=_ASSIGNMENT),
    Rule("access", "AKIA[A-Z0-9]+", 16),
    Rule("hex", "[0-9a-f]{32,}"),
)

# Credentials identified by their published formats.
FORMAT_RULES = (
    Rule("github", "gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("gitlab", "glpat-[A-Za-z0-9_-]+", 26),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]+", 24),
    Rule("stripe", "[rs]k_live_[A-Za-z0-9]+", 24),
    Rule("google", "AIza[A-Za-z0-9_-]+", 39),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("bearer", "[A-Za-z0-9+/_.=-]+", 16, before="(?i)authorization: *bearer +"),
    Rule("url_password", r"[^\s:/@]+", 3, before=r"://[^\s:/@]+:", after="@"),
    Rule(
        "private_key",
        r"[A-Za-z0-9+/=\s]+",
        64,
        before="-----BEGIN [A-Z ]*PRIVATE KEY-----",
        after="-----END",
    ),
)

RULES = GENERIC_RULES + FORMAT_RULES

_FINDINGS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)

# Scan in blocks of this size to bound working memory regardless of text length.
_BLOCK_BYTES = 2**21


@dataclass(frozen=True)
class Scanner:
    """Compiled ``rules``: a shared automaton to find match ``starts``, and one for each of a rule's three ``parts``."""

    rules: tuple[Rule, ...]
    starts: Automaton
    parts: tuple[tuple[Automaton, ...], ...]

    def findings(self, texts: Sequence[bytes]) -> list[list[dict]]:
        """Return each text's findings with code point offsets, sorted by start offset and then by rule order."""
        data = bytes([SEPARATOR]).join(texts)
        offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        starts, rule_masks = self._match_starts(np.frombuffer(data, np.uint8))
        spans = sorted(
            (int(offsets.searchsorted(start, "right")) - 1, start, rule_idx, end)
            for rule_idx in range(len(self.rules))
            for start, end in self._secrets(
                data, rule_idx, starts[rule_masks & np.uint64(1 << rule_idx) != 0]
            )
        )
        results = [[] for _ in texts]
        for text_idx, text_spans in groupby(spans, itemgetter(0)):
            byte_pos, char_pos = int(offsets[text_idx]), 0
            for _, start, rule_idx, end in text_spans:
                byte_pos, char_pos = start, char_pos + _count_code_points(
                    data[byte_pos:start]
                )
                length = _count_code_points(data[start:end])
                results[text_idx].append(
                    {
                        "kind": self.rules[rule_idx].kind,
                        "start": char_pos,
                        "end": char_pos + length,
                    }
                )
        return results

    def _match_starts(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the match start offsets in ascending order, and a bitmask of the matching rules at each offset."""
        is_accepting, state = self.starts.accepts != 0, 0
        offsets = [np.empty(0, np.int64)]
        accepting_states = [np.empty(0, np.uint16)]
        for end in range(len(data), 0, -_BLOCK_BYTES):
            states = self.starts.states_along(
                data[max(end - _BLOCK_BYTES, 0) : end][::-1], state
            )
            hits = np.flatnonzero(is_accepting[states])
            state = int(states[-1])
            offsets.append(end - 1 - hits)
            accepting_states.append(states[hits])
        return (
            np.concatenate(offsets)[::-1],
            self.starts.accepts[np.concatenate(accepting_states)[::-1]],
        )

    def _secrets(
        self, data: bytes, rule_idx: int, starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        rule, start_idx = self.rules[rule_idx], 0
        while start_idx < len(starts):
            bounds = [int(starts[start_idx])]
            for part in self.parts[rule_idx]:
                if (end := part.longest_match(data, bounds[-1])) is None:
                    start_idx += 1
                    break
                bounds.append(end)
            else:
                if bounds[2] - bounds[1] >= rule.min_length:
                    yield (
                        (bounds[0], bounds[3])
                        if rule.whole_match
                        else (bounds[1], bounds[2])
                    )
                start_idx = int(starts.searchsorted(bounds[3]))


def _count_code_points(data: bytes) -> int:
    return len(data.decode(errors="replace"))


@cache
def compile_rules(rules: tuple[Rule, ...]) -> Scanner:
    """Compile rules into a scanner. Raise ``ValueError`` if any secret pattern matches the empty string."""
    parts = tuple(
        tuple(map(compile_anchored, (rule.before, rule.secret, rule.after)))
        for rule in rules
    )
    if any(secret.accepts[0] for _, secret, _ in parts):
        raise ValueError("a rule's secret must not match the empty text")
    full_patterns = [
        "".join(map(_as_group, (rule.before, rule.secret, rule.after)))
        for rule in rules
    ]
    return Scanner(rules, compile_start_finder(full_patterns), parts)


def _as_group(pattern: str) -> str:
    return (
        f"(?i:{pattern.removeprefix('(?i)')})"
        if pattern.startswith("(?i)")
        else f"(?:{pattern})"
    )


def find_secrets(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Return all secrets in ``text`` as ``kind``, ``start`` and ``end`` (0-based code point offsets, end exclusive).

    Findings are sorted by start offset and then by rule order; findings from different rules may overlap. Null or empty
    text yields an empty array. Runtime is linear in the text length.
    """
    scanner = compile_rules(tuple(rules))

    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            scanner.findings(texts.fill_null(b"").to_pylist()), _FINDINGS_TYPE
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate it into every filter on its result.
    return scan.asNondeterministic()(text.cast("binary"))


def scan_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add or replace the ``secrets`` column with the output of :func:`find_secrets`.

    Rows are scanned independently, so duplicates and rows with a null id are preserved. Empty input yields no rows.
    """
    return docs.withColumn("secrets", find_secrets(F.col("text"), rules))


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, placeholder: str = "<{kind}>"
) -> DataFrame:
    """Replace every secret in ``text`` with ``placeholder``. Overlapping findings merge and use the first one's kind.

    All rows and other columns are preserved. Text without secrets, including null text, is unchanged.
    """
    scanner = compile_rules(tuple(rules))

    def redact_text(data: bytes, secrets: list[dict]) -> bytes:
        text = data.decode(errors="replace")
        segments = []
        cursor = 0
        for secret in secrets:
            if secret["start"] >= cursor:
                segments += text[cursor : secret["start"]], placeholder.format(
                    kind=secret["kind"]
                )
            cursor = max(cursor, secret["end"])
        return "".join([*segments, text[cursor:]]).encode()

    @F.arrow_udf("binary")
    def redact(texts: pa.Array) -> pa.Array:
        raw_texts = texts.to_pylist()
        scanned = zip(
            raw_texts,
            scanner.findings([data or b"" for data in raw_texts]),
            strict=True,
        )
        return pa.array(
            [
                redact_text(data, secrets) if secrets else data
                for data, secrets in scanned
            ],
            pa.binary(),
        )

    return docs.withColumn("text", redact(F.col("text").cast("binary")).cast("string"))
