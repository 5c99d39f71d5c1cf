"""Column expressions and helpers shared by the corpus operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marque.plans.joins import unique_column_name

WHITE_SPACE = " \t\n\v\f\r"


def text_or_empty(name: str) -> Column:
    """Replace a text column's nulls with empty strings and its invalid UTF-8 with the replacement character."""
    return F.make_valid_utf8(F.coalesce(F.col(name), F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. Pure ASCII strings use the much faster ``lower``."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def left_join_results(
    df: DataFrame, results: DataFrame, keys: dict[str, Column]
) -> DataFrame:
    """Left-join the non-key columns of ``results`` (one row per key) onto ``df``, avoiding ambiguous column names.

    ``keys`` maps each join key in ``results`` to the matching expression on ``df``. The join is null-safe.
    """
    temp_col = unique_column_name(df, "attached")
    conditions = [value.eqNullSafe(F.col(temp_col)[key]) for key, value in keys.items()]
    joined = df.join(results.select(F.struct("*").alias(temp_col)), conditions, "left")
    return joined.withColumns(
        {name: F.col(temp_col)[name] for name in results.columns if name not in keys}
    ).drop(temp_col)
