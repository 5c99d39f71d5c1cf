"""Helper expressions for array columns."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: list, element_type: str) -> Column:
    """Build an array literal from a single JSON string, since ``lit`` would call the JVM once per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def occurrences(items: Column, item: Column) -> Column:
    """Count the occurrences of ``item`` in ``items``."""
    return F.size(items) - F.size(F.array_remove(items, item))


def l2_normalize(values: Column) -> Column:
    """Divide the values by their L2 norm."""
    norm = F.sqrt(
        F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value * value)
    )
    # Referencing the norm inside the lambda would recompute it for every element.
    return F.zip_with(
        values,
        F.array_repeat(norm, F.size(values)),
        lambda value, divisor: value / divisor,
    )
