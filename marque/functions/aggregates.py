"""Aggregates with constant state per group, mostly for detecting label conflicts.

A group has multiple distinct non-null values if and only if its min and max differ. Both support partial
aggregation regardless of group size, whereas a distinct count would need a second shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def unique_value_or_null(label: str) -> Column:
    """Return the group's only distinct non-null value, or null if it has none or several."""
    return F.when(F.min(label) == F.max(label), F.min(label))


def is_labelled(label: str, key: str) -> Column:
    """Check whether the group has a non-null label. False for null keys, which do not identify a vehicle."""
    return (F.count(key) > 0) & F.min(label).isNotNull()


def is_conflicting(label: str, key: str) -> Column:
    """Check whether the group has two or more distinct label values."""
    return is_labelled(label, key) & (F.min(label) != F.max(label))


def conflicting_labels(labels: Sequence[str], key: str) -> Column:
    """Return the names of the labels with conflicting values in the group, in the given order."""
    return F.array_compact(
        F.array(*(F.when(is_conflicting(label, key), label) for label in labels))
    )


def conflicting_labels_by_window(labels: Sequence[str], key: str) -> Column:
    """Compute ``conflicting_labels`` over a window. Unsuitable for hot keys, as one task gets all rows of a key."""
    window = Window.partitionBy(key)
    has_key = F.col(key).isNotNull()
    names = (
        F.when(
            has_key & (F.min(label).over(window) != F.max(label).over(window)), label
        )
        for label in labels
    )
    return F.array_compact(F.array(*names))


def most_frequent(value: Column | str, count_col: str) -> Column:
    """Return the value from the row with the highest ``count_col``, breaking ties by lowest value."""
    value = F.col(value) if isinstance(value, str) else value
    return F.min(F.struct((-F.col(count_col)).alias("lead"), value.alias("value")))[
        "value"
    ]


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 instead of null if there are none."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))
