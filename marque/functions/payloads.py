"""Parse JSON payloads with no limits on nesting depth, numbers or keys. Duplicate keys resolve to the last value."""

import json
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]', re.DOTALL)
_MAX_PARSE_DEPTH = 100


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON.")


def _parse_json(text: str) -> object:
    """Parse JSON without converting numbers, since their values are unused and very long ones would raise."""
    return json.loads(
        text, parse_constant=_reject_json_constant, parse_int=len, parse_float=len
    )


def _split_nested_json(text: str) -> Iterator[str]:
    """Yield depth-limited JSON fragments, innermost first and root last, replacing each with null in its parent."""
    stack, depth, offset = [[]], 0, 0
    for token in _STRING_OR_BRACKET.finditer(text):
        depth += token[0] in "[{"
        if token[0] in "[{" and depth > 0 and depth % _MAX_PARSE_DEPTH == 0:
            stack[-1] += [text[offset : token.start()], " null "]
            stack.append([])
            offset = token.start()
        elif token[0] in "]}" and depth > 0 and depth % _MAX_PARSE_DEPTH == 0:
            yield "".join([*stack.pop(), text[offset : token.end()]])
            offset = token.end()
        depth -= token[0] in "]}"
    yield "".join([*map("".join, stack), text[offset:]])


def _parse_payload_vins(payload: str) -> list[bytes | None] | None:
    try:
        for fragment in _split_nested_json(payload):
            body = _parse_json(fragment)
    except ValueError:
        return None
    if not isinstance(body, dict) or not isinstance(body.get("vins"), list):
        return None
    vins = (
        item.get("vin") if isinstance(item, dict) else None for item in body["vins"]
    )
    return [
        vin.encode(errors="replace") if isinstance(vin, str) else None for vin in vins
    ]


def extract_vins(payload: Column) -> Column:
    """Extract each item's ``vin`` string (or null) from the ``vins`` list. Return null if there is no such list."""

    @F.arrow_udf("array<string>")
    def parse_vins(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [
                _parse_payload_vins(text) if text else None
                for text in payloads.to_pylist()
            ],
            pa.list_(pa.string()),
        )

    return parse_vins(payload)


# Pickle this module by value so that the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
