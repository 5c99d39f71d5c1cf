"""Sparse character n-gram features.

These functions take rows with a ``grams`` array and add ``features``, an array of ``(term, value)`` structs in which
values for the same term are additive. Operating on per-row arrays avoids shuffles when counting and normalizing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marque.functions.arrays import occurrences
from marque.functions.hashing import hashed_features
from marque.functions.vins import char_ngrams, section

HASH_BUCKETS = 1 << 20


def with_ngrams(
    rows: DataFrame, key: str = "vin", ngram_range: tuple[int, int] = (2, 2)
) -> DataFrame:
    """Add a ``grams`` column with the character n-grams of the key's attribute section."""
    return rows.withColumn("grams", char_ngrams(section(key), *ngram_range))


def build_feature_array(terms: Column, values: Column) -> Column:
    """Zip equal-length arrays of terms and values into a ``features`` array."""
    return F.arrays_zip(terms.alias("term"), values.alias("value"))


def with_count_features(rows: DataFrame) -> DataFrame:
    """Add n-gram count features, with one entry of value 1 per occurrence.

    Summing them here would require a lambda, which Spark's codegen does not support, and would double the cost per row.
    """
    ones = F.array_repeat(F.lit(1), F.size("grams"))
    return rows.withColumn("features", build_feature_array(F.col("grams"), ones))


def with_hashed_features(rows: DataFrame, buckets: int = HASH_BUCKETS) -> DataFrame:
    """Add unit-norm hashed features whose terms are bucket indices."""
    return rows.withColumn("features", hashed_features("grams", buckets))


def explode_features(
    rows: DataFrame, keep: Sequence[str], term_col: str, value_col: str
) -> DataFrame:
    """Explode ``features`` into one row per entry, with the ``keep`` columns, ``term_col`` and ``value_col``."""
    # With a plain inline, Spark would infer a filter on empty arrays and compute all features twice.
    return rows.select(
        *keep, F.inline_outer("features").alias(term_col, value_col)
    ).filter(F.col(term_col).isNotNull())


def count_ngrams(rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per input row and distinct ``gram``, with its ``occurrences`` in that input row."""
    ngrams = rows.select(
        *keep, "grams", F.explode(F.array_distinct("grams")).alias("gram")
    )
    return ngrams.select(
        *keep, "gram", occurrences(F.col("grams"), F.col("gram")).alias("occurrences")
    )
