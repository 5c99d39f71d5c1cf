"""Tests for detecting license notices and SPDX tags, and for parsing SPDX expressions. All texts are synthetic."""

import re
from itertools import product

import pytest

from marque.llm.license_expressions import evaluate, to_postfix
from marque.llm.licenses import scan_licenses
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    lower,
    generate_random_strings,
    generate_text,
)

TAG = "SPDX-License-Identifier:"


def test_scan_returns_labels_and_most_restrictive_score(spark):
    expected = {
        f"// {TAG} MIT\nOR GPL-2.0": (["mit"], ["mit"], 1.0),
        f"/* {TAG} MIT OR GPL-2.0+ */": (["mit or gpl-2.0+"], ["gpl", "mit"], 1.0),
        f"<!-- {TAG} MIT AND CC-BY-NC-SA-4.0-->": (
            ["mit and cc-by-nc-sa-4.0"],
            ["cc-by-nc", "mit"],
            0.1,
        ),
        f"é {TAG} (GPL-2.0 WITH Linux-syscall-note). Text": (
            ["( gpl-2.0 with linux-syscall-note )"],
            ["gpl"],
            0.7,
        ),
        f"{TAG} LicenseRef-Own the rest {TAG} ISC": (
            ["licenseref-own", "isc"],
            ["isc", "unknown"],
            0.0,
        ),
        f"{TAG} (MIT OR": (["( mit or"], ["unknown"], 0.0),
        TAG: ([""], ["unknown"], 0.0),
        "GNU Lesser General Public License": ([], ["gpl", "lgpl"], 0.4),
        f"{generate_text(0, 300_000)} Licensed under CC BY-NC 4.0.": (
            [],
            ["cc-by-nc"],
            0.1,
        ),
        "ends with mit": ([], [], 0.5),
        "license begins the next text": ([], [], 0.5),
        None: ([], [], 0.5),
    }
    assert collect_by_doc_id(
        scan_licenses(documents(spark, expected)), "expressions", "labels", "score"
    ) == list(expected.values())


def test_notice_positions_match_brute_force_search(spark):
    texts = generate_random_strings(
        0,
        [
            "MIT ",
            "mit",
            "license",
            " License",
            "general-public_",
            "\n",
            ".",
            "é",
            "7",
            " ",
        ],
        1500,
        14,
    )
    expected = []
    for words in (
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)) for text in texts
    ):
        candidates = product(
            range(len(words)), (["mit", "license"], ["general", "public", "license"])
        )
        expected.append(
            (
                len(words),
                [
                    start
                    for start, phrase in candidates
                    if words[start:][: len(phrase)] == phrase
                ],
            )
        )
    assert sum(len(positions) for _, positions in expected) > 100
    assert (
        collect_by_doc_id(
            scan_licenses(documents(spark, texts)), "n_words", "notices.word"
        )
        == expected
    )


def is_well_formed(tokens):
    """Check whether the tokens form a valid expression by applying grammar reductions to a fixed point."""
    text = re.sub(r"\b[ab]( with [ab])?\b", "E", " ".join(tokens))
    previous = None
    while text != previous:
        text, previous = re.sub(r"\( E \)|E (and|or) E", "E", text), text
    return text == "E"


def test_parsing_and_evaluation_match_reference_for_all_short_expressions():
    def score_license(name, exception):
        return float(name == "a" or exception == "a")

    for tokens in (
        tokens
        for size in range(7)
        for tokens in product([*"ab()", "and", "or", "with"], repeat=size)
    ):
        if is_well_formed(tokens):
            python_expr = re.sub(r"(\w) with (\w)", r"(\1 or \2)", " ".join(tokens))
            assert evaluate(to_postfix(tokens), score_license) == eval(
                python_expr, {"a": 1.0, "b": 0.0}
            )
        else:
            with pytest.raises(ValueError):
                to_postfix(tokens)


def test_parentheses_override_operator_precedence_at_any_depth():
    score_license = {"a": 1.0, "b": 0.0}.get
    assert evaluate(to_postfix("a or b and b".split()), score_license) == 1.0
    assert (
        evaluate(
            to_postfix([*"(" * 5000, "a", "or", "b", *")" * 5000, "and", "b"]),
            score_license,
        )
        == 0.0
    )
