"""Licence detection: find notice phrases and SPDX tags in one Aho-Corasick pass, then evaluate the SPDX expressions."""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marque.llm.batches import get_byte_buffer, with_text_results
from marque.llm.license_expressions import (
    evaluate,
    leading_tokens,
    licenses_in,
    to_postfix,
)

UNKNOWN = "unknown"

# Maps each notice phrase to its licence family.
NOTICES = {
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license": "apache",
    "apache software license": "apache",
    "general public license": "gpl",
    "gnu gpl": "gpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "cc0 1 0": "cc0",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "attribution sharealike": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "attribution noderivatives": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "attribution noncommercial": "cc-by-nc",
    "all rights reserved": "proprietary",
}

# Permissiveness of each licence family, from 0 (no reuse) to 1 (requires attribution at most).
PERMISSIVENESS_SCORES = {
    **dict.fromkeys(
        ("mit", "apache", "bsd", "0bsd", "isc", "zlib", "unlicense", "cc0", "cc-by"),
        1.0,
    ),
    **dict.fromkeys(("lgpl", "mpl", "epl"), 0.7),
    **dict.fromkeys(("gpl", "agpl", "gfdl", "cc-by-sa"), 0.4),
    **dict.fromkeys(("cc-by-nc", "cc-by-nd"), 0.1),
    **dict.fromkeys(("proprietary", UNKNOWN), 0.0),
}

# Minimum permissiveness score for a licence with the given exception.
EXCEPTION_SCORES = {
    "classpath-exception-2.0": 0.7,
    "gcc-exception-3.1": 0.7,
    "linux-syscall-note": 0.7,
}

_SPDX_TAG = "spdx license identifier"
_SPDX_VALUE_PATTERN = re.compile(
    rb"[ \t]*:?((?:(?!spdx-license-identifier)[ \ta-z0-9().:+-])*+)"
)
_WORD_PATTERN = re.compile(rb"[0-9a-z\x80-\xff]+")
_IS_WORD_BYTE = np.array(
    [bool(_WORD_PATTERN.match(bytes([byte]))) for byte in range(256)]
)

_SCHEMA = (
    "n_words bigint, notices array<struct<phrase: string, label: string, word: bigint>>, "
    "expressions array<string>, labels array<string>, score double"
)


@dataclass(frozen=True)
class LicensePolicy:
    """Notice phrases and scoring rules. ``unmarked`` is the score for a text with no detected licence."""

    notices: Mapping[str, str] = field(default_factory=NOTICES.copy)
    freedom: Mapping[str, float] = field(default_factory=PERMISSIVENESS_SCORES.copy)
    exceptions: Mapping[str, float] = field(default_factory=EXCEPTION_SCORES.copy)
    unmarked: float = 0.5

    def family(self, identifier: str) -> str:
        """Return an identifier's family by longest prefix match, e.g. ``gpl`` for ``gpl-2.0-only``."""
        matches = (
            family
            for family in self.freedom
            if f"{identifier.rstrip('+')}-".startswith(f"{family}-")
        )
        return max(matches, key=len, default=UNKNOWN)

    def rate(self, identifier: str, exception: str | None = None) -> float:
        """Return the permissiveness score of a licence or family."""
        return max(
            self.freedom.get(self.family(identifier), 0.0),
            self.exceptions.get(exception, 0.0),
        )


def _build_phrase_matcher(policy: LicensePolicy) -> ahocorasick.Automaton:
    """Build a phrase matcher for UTF-8 bytes normalized to a single space around each word."""
    matcher = ahocorasick.Automaton()
    for phrase in (*policy.notices, _SPDX_TAG):
        words = _WORD_PATTERN.findall(phrase.encode().lower())
        matcher.add_word(
            b" ".join([b"", *words, b""]).decode("latin-1"), (phrase, len(words))
        )
    matcher.make_automaton()
    return matcher


class _TextBatch:
    """A batch of lowercased texts concatenated into one buffer, with word offsets."""

    def __init__(self, texts: pa.Array):
        # Append a newline to each text so its last word does not merge with the first word of the next.
        data, offsets = get_byte_buffer(pc.ascii_lower(texts))
        self.data = np.insert(data, offsets[1:], ord("\n"))
        in_word = _IS_WORD_BYTE.take(self.data)
        after_word = np.concatenate([[False], in_word[:-1]])
        self.spaced = np.where(in_word, self.data, np.uint8(ord(" ")))[
            in_word | after_word
        ]
        self.word_ends = np.flatnonzero(after_word & ~in_word)
        self.first_words = np.searchsorted(
            self.word_ends, offsets + np.arange(len(offsets))
        )

    def hits(
        self, matcher: ahocorasick.Automaton
    ) -> Iterator[tuple[int, str, int, int]]:
        """Yield (text index, phrase, first word index, end offset in ``data``) for each match within a single text."""
        spaces = np.flatnonzero(self.spaced == ord(" "))
        for end, (phrase, n_words) in matcher.iter(
            " " + self.spaced.tobytes().decode("latin-1")
        ):
            last_word = np.searchsorted(spaces, end - 1)
            text_idx = np.searchsorted(self.first_words, last_word, side="right") - 1
            word_idx = last_word - n_words + 1 - self.first_words[text_idx]
            if word_idx >= 0:
                yield int(text_idx), phrase, int(word_idx), int(
                    self.word_ends[last_word]
                )


def _score_expression(
    expression: str, policy: LicensePolicy
) -> tuple[list[str], float]:
    try:
        postfix = to_postfix(expression.split())
    except ValueError:
        return [UNKNOWN], policy.rate(UNKNOWN)
    return [policy.family(name) for name in licenses_in(postfix)], evaluate(
        postfix, policy.rate
    )


def _scan(
    texts: pa.Array, matcher: ahocorasick.Automaton, policy: LicensePolicy
) -> dict:
    batch = _TextBatch(texts)
    notices, expressions, labels, scores = (defaultdict(list) for _ in range(4))
    for text_idx, phrase, word_idx, end in batch.hits(matcher):
        if phrase == _SPDX_TAG:
            expressions[text_idx].append(
                " ".join(
                    leading_tokens(
                        bytes(_SPDX_VALUE_PATTERN.match(batch.data, end)[1]).decode()
                    )
                )
            )
            families, score = _score_expression(expressions[text_idx][-1], policy)
        else:
            notices[text_idx].append((phrase, policy.notices[phrase], word_idx))
            families = [policy.notices[phrase]]
            score = policy.rate(policy.notices[phrase])
        labels[text_idx] += families
        scores[text_idx].append(score)
    indices = range(len(texts))
    return {
        "n_words": np.diff(batch.first_words),
        "notices": [notices[text_idx] for text_idx in indices],
        "expressions": [expressions[text_idx] for text_idx in indices],
        "labels": [sorted(set(labels[text_idx])) for text_idx in indices],
        "score": [
            min(scores[text_idx], default=policy.unmarked) for text_idx in indices
        ],
    }


def scan_licenses(
    docs: DataFrame, policy: LicensePolicy = LicensePolicy()
) -> DataFrame:
    """Add ``n_words``, ``notices``, ``expressions``, ``labels`` (sorted licence families) and a ``score`` from 0 to 1.

    Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased. A notice matches where
    its words appear consecutively and includes the zero-based index of its first word. Expressions are read from
    ``SPDX-License-Identifier`` tags; malformed expressions and unrecognized licences are labelled ``unknown``. The
    most restrictive match sets the score. Null is treated as empty. Rows are scanned independently, without a shuffle.
    """
    matcher = _build_phrase_matcher(policy)
    return with_text_results(docs, lambda texts: _scan(texts, matcher, policy), _SCHEMA)
