"""Tests that the automaton-based secret scanner agrees with ``re``. All credentials are fake test data."""

import hashlib
import re
from itertools import product

import numpy as np
import pytest

from marque.llm.automata import compile_patterns
from marque.llm.queries import BASE_SECRETS, secret_findings
from marque.llm.secret_scan import RULES, SecretRule, find_secrets, mask_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_random_strings,
    generate_text,
)
from tests.support import read_table_rows

FAKE_SECRETS = {
    "assign": "API_Key' = \"made-up-value",
    "access": "AKIA" + "MADEUP00" * 2,
    "hex": "0123456789abcdef" * 2,
    "repository_token": "ghp_" + "madeUP" * 6,
    "chat_token": "xoxb-" + "made-up-" * 3,
    "payment_key": "sk_live_" + "madeUP" * 4,
    "cloud_api_key": "AIza" + "made_up" * 5,
    "web_token": ".".join(["eyJmadeup", "eyJmadeup", "madeup" * 3]),
    "bearer": "Authorization: Bearer " + "made.up" * 3,
    "url_login": "://nobody:made-up@",
    "private_key": "\n".join(
        f"-----{boundary} MADE UP PRIVATE KEY-----" for boundary in ("BEGIN", "END")
    ),
}


def reference_secret_spans(text):
    matches = [
        (
            match.start(),
            rule_index,
            (rule.kind, match.start(), match.start("value"), match.end()),
        )
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(
            f"{rule.lead}(?P<value>{rule.value})", text or "", re.ASCII
        )
        if len(match["value"]) >= rule.min_bytes
    ]
    return [span for _, _, span in sorted(matches)]


def test_each_rule_detects_its_secret_type(spark):
    actual = collect_by_doc_id(
        find_secrets(
            documents(spark, [f"é🚗 {secret} ok" for secret in FAKE_SECRETS.values()])
        ),
        "secrets",
    )
    expected = [[(kind, 3, 3 + len(secret))] for kind, secret in FAKE_SECRETS.items()]
    assert [
        [(span.kind, span.start, span.end) for span in spans] for spans in actual
    ] == expected


def test_spans_match_per_rule_regex_search(spark):
    fragments = [
        *"=:  '\"\né🚗ſK",
        "token",
        "ToKen=",
        "ſecret=",
        "apikey:",
        "AKIA",
        "A1B2C3D4",
        "abcdef012345",
        "x.y",
    ]
    extra_texts = [
        f"{generate_text(0, 250_000)} passwd:{'Z' * 5000} {'f' * 5000}",
        "token=token: abcdefg",
        "password=",
        "abcdefgh",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_strings(0, fragments, 3000, 30),
        *generate_random_strings(1, [*fragments, *FAKE_SECRETS.values()], 500, 9),
        *extra_texts,
    ]
    assert collect_by_doc_id(find_secrets(documents(spark, texts)), "secrets") == list(
        map(reference_secret_spans, texts)
    )


def test_secret_findings_match_reference_on_sample(spark, folders):
    expected = []
    for row in sorted(
        read_table_rows(folders["sf0.01"], "documents"), key=lambda row: row["doc_id"]
    ):
        spans = [
            f"{kind}:{start}:{end}"
            for kind, start, _, end in reference_secret_spans(row["text"])
        ]
        counts = [sum(span.startswith(kind) for span in spans) for kind in BASE_SECRETS]
        base_spans = ",".join(span for span in spans if span.startswith(BASE_SECRETS))
        expected.append(
            (*counts, hashlib.sha256(base_spans.encode()).hexdigest(), ",".join(spans))
        )
    findings_df = secret_findings(spark, folders["sf0.01"])
    assert collect_by_doc_id(findings_df, *findings_df.columns[1:]) == expected


def test_masking_replaces_only_secret_values(spark):
    expected = {
        None: (None, 0),
        "nothing é here": ("nothing é here", 0),
        f'é token = "{FAKE_SECRETS["hex"]}" and {FAKE_SECRETS["access"]}': (
            'é token = "[SECRET]" and [SECRET]',
            3,
        ),
        FAKE_SECRETS["hex"]: ("[SECRET]", 1),
        f"AKIA{'0' * 20}abcd 🚗": ("[SECRET] 🚗", 2),
    }
    masked_df = mask_secrets(documents(spark, expected))
    assert collect_by_doc_id(masked_df, "text", "n_secrets") == list(expected.values())
    assert not any(collect_by_doc_id(find_secrets(masked_df), "secrets"))


@pytest.mark.parametrize(
    "pattern",
    ["a(b|c)*a", "(a|ab)(c|bc)?", "a{2,3}[^a]+", "(?i:A)b{2,}|(|c).", "(a*b*)*c", ""],
)
def test_automata_agree_with_regex_matching(pattern):
    forward_dfa = compile_patterns([pattern])
    reverse_dfa = compile_patterns(["b+c", pattern or "c"], backwards=True)
    for text in (
        bytes(letters)
        for length in range(1, 7)
        for letters in product(b"abc", repeat=length)
    ):
        match_ends = [
            end
            for end in range(len(text) + 1)
            if re.fullmatch(pattern.encode(), text[:end])
        ]
        assert forward_dfa.longest_match(memoryview(text), 0, len(text)) == max(
            match_ends, default=None
        )
    text = "".join(
        generate_random_strings(0, ["a", "b", "c", "b" * 300], 20, 20)
    ).encode()
    is_match_start = reverse_dfa.accepts[
        reverse_dfa.states(np.frombuffer(text, np.uint8)[::-1])[::-1]
    ]
    regexes = [
        re.compile(source.encode())
        for source in ("b+c", (pattern or "c").replace("(a*b*)*", "[ab]*"))
    ]
    assert is_match_start.tolist() == [
        [bool(regex.match(text, offset)) for regex in regexes]
        for offset in range(len(text))
    ]


def test_automata_are_minimal():
    assert len(compile_patterns(["(a|b)*abb"]).transitions) == 5
    assert len(compile_patterns(["xa+|ya+|zaa*"]).transitions) == 4


@pytest.mark.parametrize("value", ["a*", r"\bword", "(a)\\1", "a+?"])
def test_rejects_unsupported_rule_patterns(spark, value):
    with pytest.raises((ValueError, re.error)):
        find_secrets(documents(spark, []), [SecretRule("odd", value)])
