"""URL filtering with explicit host and path rules, falling back to a weighted term blocklist."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marque.llm.batches import to_python_list, with_batch_results
from marque.llm.columns import ascii_lower, text_or_empty

ALLOW, BLOCK = "allow", "block"

# Terms for which a single match identifies an adult, gambling, piracy or scam site.
STRICT_TERMS = (
    "porn",
    "porno",
    "xxx",
    "hentai",
    "camgirl",
    "camgirls",
    "warez",
    "keygen",
    "phishing-kit",
    "online-casino",
    "buy-viagra",
    "payday-loans",
    "crypto-doubler",
)

# Terms that also have legitimate uses, mapped to their weights.
SOFT_TERMS = {
    "adult": 1.0,
    "sex": 1.0,
    "nude": 1.5,
    "escort": 1.5,
    "erotic": 1.5,
    "webcam": 0.5,
    "dating": 0.5,
    "casino": 1.5,
    "bet": 1.0,
    "bets": 1.5,
    "betting": 1.5,
    "poker": 1.0,
    "slots": 1.0,
    "jackpot": 1.0,
    "crack": 1.0,
    "torrent": 1.0,
    "pills": 1.0,
    "viagra": 1.5,
    "replica": 1.0,
    "ads": 1.0,
    "track": 1.0,
    "popup": 1.0,
    "click": 0.5,
    "free": 0.5,
    "bonus": 0.5,
    "cheap": 0.5,
}

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_SEPARATORS = re.compile(r"[\W_]+")


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class TermBlocklist:
    """Terms and thresholds for blocking URLs.

    A URL is blocked if it contains any strict term, or at least ``soft_count`` distinct soft terms with a total weight
    of at least ``soft_weight``.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    soft_count: int = 2
    soft_weight: float = 2.0


def _normalize_url_text(text: str) -> str:
    """Percent-decode and lowercase the text, replacing each run of punctuation with a single hyphen."""
    return _SEPARATORS.sub("-", unquote(text).lower())


def _build_term_matcher(vocabulary: TermBlocklist) -> ahocorasick.Automaton:
    matcher = ahocorasick.Automaton()
    for term in (*vocabulary.soft, *vocabulary.strict):
        matcher.add_word(
            _normalize_url_text(term), (term, len(_normalize_url_text(term)))
        )
    matcher.make_automaton()
    return matcher


def _find_terms(url: str, matcher: ahocorasick.Automaton) -> list[str]:
    """Return the distinct terms that occur with no adjacent letter, so "essex" does not match "sex"."""
    text = f"-{_normalize_url_text(url)}-"
    matches = matcher.iter(text) if len(matcher) else ()
    return sorted(
        {
            term
            for end, (term, size) in matches
            if not (text[end - size].isalpha() or text[end + 1].isalpha())
        }
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return ``(rule, verdict)`` for the longest rule matching the ``host`` and ``path`` columns, or null."""

    def match_rule(rule: Rule) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host.lower()}")
        result = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        return F.when(host_matches & F.col("path").startswith(rule.path), result)

    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    return F.coalesce(
        *map(match_rule, sorted_rules),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    vocabulary: TermBlocklist = TermBlocklist(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``strict_terms``, ``soft_terms`` and ``soft_weight`` for ``url``.

    The host follows the first ``://`` and is ASCII-lowercased, and the path ends at ``?`` or ``#``. Both are empty if
    the URL is null or has no ``://``. The longest matching rule sets the verdict, and block rules win ties. If no rule
    matches, the term blocklist is applied to the full URL. Rows are classified independently, without a shuffle.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict is '{ALLOW}' or '{BLOCK}'.")
    matcher = _build_term_matcher(vocabulary)
    strict_terms = frozenset(vocabulary.strict)

    def score_urls(urls: pa.Array) -> dict:
        matched_terms = [_find_terms(url, matcher) for url in to_python_list(urls)]
        soft_matches = [
            [term for term in terms if term not in strict_terms]
            for terms in matched_terms
        ]
        return {
            "strict_terms": [
                [term for term in terms if term in strict_terms]
                for terms in matched_terms
            ],
            "soft_terms": soft_matches,
            "soft_weight": [
                sum(map(vocabulary.soft.get, terms), 0.0) for terms in soft_matches
            ],
        }

    url = text_or_empty("url")
    matched_rule = _match_longest_rule(rules)
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    meets_thresholds = (F.size("soft_terms") >= vocabulary.soft_count) & (
        F.col("soft_weight") >= vocabulary.soft_weight
    )
    term_verdict = F.when(
        (F.size("strict_terms") > 0) | meets_thresholds, BLOCK
    ).otherwise(ALLOW)
    schema = "strict_terms array<string>, soft_terms array<string>, soft_weight double"
    return (
        with_batch_results(pages, url, score_urls, schema)
        .withColumns({"host": ascii_lower(host), "path": path})
        .withColumns(
            {
                "rule": matched_rule["rule"],
                "verdict": F.coalesce(matched_rule["verdict"], term_verdict),
            }
        )
    )
