"""Credential detection and masking in a single pass over the bytes, with all rules compiled into one DFA.

The scan runs backwards to find where matches start. Only the bytes of a match are reread, to find where it ends.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marque.llm.automata import compile_patterns
from marque.llm.batches import (
    counts_to_offsets,
    to_binary_array,
    get_byte_buffer,
    with_text_results,
)
from marque.plans.joins import unique_column_name

# Separator byte between texts. It never occurs in valid UTF-8.
_BARRIER = 0xFF


class SecretRule(NamedTuple):
    """A rule that matches the prefix pattern ``lead`` followed by a ``value`` match of at least ``min_bytes`` bytes.

    Both patterns are greedy. Using ``min_bytes`` instead of a counted repetition keeps the automaton small.
    """

    kind: str
    value: str
    min_bytes: int = 1
    lead: str = ""


# Assignments to credential-like names, and the published formats of common keys and tokens.
RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        6,
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("repository_token", r"gh[pousr]_[A-Za-z0-9]+", 40),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    SecretRule("payment_key", r"[sr]k_live_[A-Za-z0-9]+", 24),
    SecretRule("cloud_api_key", r"AIza[A-Za-z0-9_-]+", 39),
    SecretRule(
        "web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30
    ),
    SecretRule("bearer", r"[A-Za-z0-9+/_.=-]+", 20, r"Authorization:\x20*Bearer\x20+"),
    SecretRule("url_login", r"[A-Za-z0-9%_.-]+:[A-Za-z0-9%_.!$*+=-]+@", 8, r"://"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\r\n]*(-----END [A-Z ]*KEY-----)?",
    ),
)


class _Matches(NamedTuple):
    """Matches in a batch, sorted by start and then rule. Positions are byte offsets into the concatenated texts."""

    start: np.ndarray
    rule: np.ndarray
    value_start: np.ndarray
    end: np.ndarray
    text: np.ndarray


class _SecretScanner:
    def __init__(self, rules: Sequence[SecretRule]):
        patterns = [f"(?:{rule.lead})(?:{rule.value})" for rule in rules]
        self.rules = rules
        self.whole = [compile_patterns([pattern]) for pattern in patterns]
        if not rules or any(
            automaton.accepts[automaton.start, 0] for automaton in self.whole
        ):
            raise ValueError("There must be a rule, and none may match empty text.")
        self.leads = [compile_patterns([rule.lead]) for rule in rules]
        self.starts = compile_patterns(patterns, backwards=True, barrier=_BARRIER)

    def scan(self, data: np.ndarray, offsets: np.ndarray) -> _Matches:
        states = self.starts.states(np.insert(data, offsets[1:], _BARRIER)[::-1])[::-1]
        starts = np.flatnonzero(self.starts.accepts.any(axis=1).take(states))
        text_ids = (
            np.searchsorted(offsets + np.arange(len(offsets)), starts, side="right") - 1
        )
        matches = [
            match
            for rule_id, hits in enumerate(self.starts.accepts[states[starts]].T)
            for match in self._leftmost(
                rule_id,
                memoryview(data),
                (starts - text_ids)[hits],
                text_ids[hits],
                offsets,
            )
        ]
        return _Matches(
            *np.array(sorted(matches), np.int64).reshape(-1, len(_Matches._fields)).T
        )

    def _leftmost(
        self,
        rule_id: int,
        data: memoryview,
        starts: np.ndarray,
        text_ids: np.ndarray,
        offsets: np.ndarray,
    ) -> Iterator[tuple]:
        """Yield a rule's leftmost non-overlapping matches. A match rejected as too short still consumes its bytes."""
        end = 0
        for start, text_id in zip(starts.tolist(), text_ids.tolist()):
            if start >= end:
                end = self.whole[rule_id].longest_match(
                    data, start, offsets[text_id + 1]
                )
                value_start = self.leads[rule_id].longest_match(data, start, end - 1)
                if end - value_start >= self.rules[rule_id].min_bytes:
                    yield start, rule_id, value_start, end, text_id

    def spans(self, texts: pa.Array) -> dict:
        data, offsets = get_byte_buffer(texts)
        matches = self.scan(data, offsets)
        continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

        kinds = pa.array([rule.kind for rule in self.rules]).take(matches.rule)
        names = ["start", "value_start", "end"]
        columns = [
            to_char_offsets(getattr(matches, name))
            - to_char_offsets(offsets[matches.text])
            for name in names
        ]
        spans = pa.StructArray.from_arrays([kinds, *columns], ["kind", *names])
        return {
            "secrets": pa.ListArray.from_arrays(
                np.searchsorted(matches.text, np.arange(len(offsets))), spans
            )
        }

    def masked(self, texts: pa.Array, mask: bytes) -> dict:
        data, offsets = get_byte_buffer(texts)
        matches = self.scan(data, offsets)
        parts, lengths, cursor = [], np.diff(offsets), 0
        for start, end, text in sorted(
            zip(matches.value_start, matches.end, matches.text)
        ):
            if start >= cursor:
                parts += [data[cursor:start], np.frombuffer(mask, np.uint8)]
                lengths[text] += len(mask)
            lengths[text] -= max(end, cursor) - max(start, cursor)
            cursor = max(end, cursor)
        text = to_binary_array(
            np.concatenate([*parts, data[cursor:]]), counts_to_offsets(lengths)
        )
        return {
            "text": text,
            "n_secrets": np.bincount(matches.text, minlength=len(texts)),
        }


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, value_start, end)`` sorted by start and then by rule order.

    Offsets are zero-based and in code points, and ``end`` is exclusive. ``start`` refers to the full match, including
    the ``lead`` prefix. Each rule's matches are leftmost and non-overlapping, but those of different rules may overlap.
    Null text is treated as empty. Rows are scanned independently, without a shuffle.
    """
    schema = "secrets array<struct<kind: string, start: bigint, value_start: bigint, end: bigint>>"
    return with_text_results(docs, _SecretScanner(rules).spans, schema)


def mask_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret value in ``text`` with ``mask``, and add ``n_secrets``.

    Overlapping values share one mask, and prefixes such as ``password=`` are preserved. Null text stays null.
    """
    scanner = _SecretScanner(rules)
    null_flag_col = unique_column_name(docs, "was_null")
    flagged = docs.withColumn(null_flag_col, F.col("text").isNull())
    masked = with_text_results(
        flagged,
        partial(scanner.masked, mask=mask.encode()),
        "text string, n_secrets bigint",
    )
    return masked.withColumn("text", F.when(~F.col(null_flag_col), F.col("text"))).drop(
        null_flag_col
    )
