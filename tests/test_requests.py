"""Test that request validation matches a strict JSON parser. All payloads are synthetic, and most are corrupted."""

import json
import random
from itertools import product

from marque.jobs.scoring import validate_requests
from marque.operators.requests import check_requests
from tests.awkward import CUTOFF, PAYLOADS
from tests.support import assert_same_rows, table


def compute_expected_validation_result(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        body = json.loads(payload, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return "malformed", None
    if not isinstance(body, dict) or not isinstance(body.get("vins"), list):
        return "malformed", None
    vins = [
        item.get("vin") if isinstance(item, dict) else None for item in body["vins"]
    ]
    if not vins:
        return "empty_list", None
    return (
        ("accepted", vins)
        if all(isinstance(vin, str) and vin for vin in vins)
        else ("bad_vin", None)
    )


def create_requests_df(spark, payloads):
    return table(
        spark,
        "predict_requests",
        [(n, CUTOFF, payload) for n, payload in enumerate(payloads)],
    )


def test_known_payloads_have_expected_outcomes(spark):
    expected = [
        (payload, outcome)
        for outcome, payloads in PAYLOADS.items()
        for payload in payloads
    ]
    validated = check_requests(
        create_requests_df(spark, [payload for payload, _ in expected])
    )
    assert_same_rows(validated.select("payload", "outcome"), expected)


def test_fuzzed_payloads_match_reference_validator(spark):
    rng = random.Random(3)
    valid_payload = '{"a": [1, {"b": null}], "vins": [{"vin": "A\\n", "c": 2.5}, {"vin": "B"}], "d": "e"}'
    tokens = [
        *"{}[]\",:\\' \t\n01-.e",
        "",
        "",
        "",
        "null",
        "NaN",
        "true",
        "[]",
        "{}",
        '""',
        "/**/",
        " ",
    ]

    def mutate(payload):
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(payload) + 1)
            payload = (
                payload[:start]
                + rng.choice(tokens)
                + payload[start + rng.choice([0, 1, 1, 3, 12]) :]
            )
        return payload

    payloads = [mutate(valid_payload) for _ in range(5000)]
    validated = check_requests(create_requests_df(spark, payloads)).select(
        "payload", "outcome", "vins"
    )
    assert_same_rows(
        validated,
        [
            (payload, *compute_expected_validation_result(payload))
            for payload in payloads
        ],
    )


def test_duplicate_json_keys_use_last_value(spark):
    values = [
        "1",
        "null",
        '""',
        '"A"',
        "[]",
        "{}",
        '{"a": 1, "a": 2}',
        "[1]",
        '[{"vin": "A"}]',
        '[{"vin": "B"}, {}]',
    ]
    payloads = [
        f'{{"vins": {first}, "vins": {last}}}'
        for first, last in product(values, repeat=2)
    ]
    payloads += [
        f'{{"vins": [{{"vin": {first}, "v\\u0069n": {last}}}]}}'
        for first, last in product(values, repeat=2)
    ]
    validated = check_requests(create_requests_df(spark, payloads)).select(
        "payload", "outcome", "vins"
    )
    assert_same_rows(
        validated,
        [
            (payload, *compute_expected_validation_result(payload))
            for payload in payloads
        ],
    )


def test_ignored_fields_allow_any_depth_and_length_but_must_be_valid_json(spark):
    nested = '[{"]": ' * 20_000 + "VALUE" + "}]" * 20_000
    valid = [f'"a": {nested.replace("VALUE", "1")}', f'"a": {"9" * 9000}']
    valid += [f'"{"n" * 60_000}": 1', f'"a": "{"s" * 21_000_000}"']
    invalid = [
        f'"a": {nested.replace("VALUE", "1,")}',
        f'"a": {nested.replace("VALUE", "[1")}',
        f'"a": 0{"9" * 9000}',
    ]
    invalid += [f'"a": {"[" * 300}{"]" * 200}']
    templates = ('{MEMBER, "vins": [{"vin": "A"}]}', '{"vins": [{"vin": "A", MEMBER}]}')
    payloads = [
        template.replace("MEMBER", member)
        for member in valid + invalid
        for template in templates
    ]
    validated = sorted(
        check_requests(create_requests_df(spark, payloads))
        .select("request_id", "outcome", "vins")
        .collect()
    )
    assert [row[1:] for row in validated] == [("accepted", ["A"])] * 8 + [
        ("malformed", None)
    ] * 8


def test_rejected_requests_are_stored_once_with_payload_and_reason(spark, workspace):
    requests = create_requests_df(spark, ['{"vins": []}', '{"vins": [{"vin": "A"}]}'])
    validate_requests(workspace, requests.union(requests))
    assert_same_rows(
        workspace.requests.read(),
        [(0, "empty_list", None, '{"vins": []}'), (1, "accepted", ["A"], None)],
    )
