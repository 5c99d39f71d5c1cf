"""Many-to-one joins on skewed keys, where a single key may account for most of the rows.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a shuffle, which is not
the case for an aggregate. These joins therefore salt hot keys explicitly. Hot keys are detected in one pass over the
keys. Only their rows are salted, and only their lookup rows are replicated, once per salt. Hot key detection affects
how work is distributed, never the result.

The input is read more than once, so materialize it if it is expensive to compute. ``salt_by`` names columns with
exact values that vary among the rows of a key. All joins are null-safe.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marque.plans.ordering import row_index_in_partition
from marque.plans.staging import materialize, get_shuffle_partitions

BROADCAST_BYTES = 32 << 20

_SALT = "_salt"
_SAMPLE_FRACTION = 1 / 64
_MIN_SAMPLE_COUNT = 4
_TOP_KEYS_PER_PARTITION = 32

# A key is hot once it reaches 1/4 of an average shuffle partition. Each salt gets at most 1/8 of a partition.
_HOT_PER_PARTITION = 4
_SALTS_PER_PARTITION = 8


def unique_column_name(rows: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    while candidate.lower() in existing_names:
        candidate = f"_{candidate}"
    return candidate


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: unique_column_name(left, f"_right_{key}") for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def _salt_counts(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return the salt count for each row's key, or None if no key is hot. Collects only a few keys per partition."""
    sampled_keys = rows.select(F.xxhash64(*keys).alias("fingerprint")).sample(
        _SAMPLE_FRACTION, seed=1
    )
    top_key_counts = dict(
        sampled_keys.rollup("fingerprint")
        .count()
        .filter(F.col("count") >= _MIN_SAMPLE_COUNT)
        .sortWithinPartitions(F.desc("count"))
        .filter(row_index_in_partition() < _TOP_KEYS_PER_PARTITION)
        .collect()
    )
    samples_per_partition = top_key_counts.pop(None, 0) / get_shuffle_partitions(
        rows.sparkSession
    )
    hashes_by_salt_count = defaultdict(list)
    for fingerprint, count in top_key_counts.items():
        if count >= max(_MIN_SAMPLE_COUNT, samples_per_partition / _HOT_PER_PARTITION):
            num_salts = (
                1
                << int(
                    _SALTS_PER_PARTITION * count / samples_per_partition
                ).bit_length()
            )
            hashes_by_salt_count[num_salts].append(f"{fingerprint}L")
    # Cast the keys so that equal values hash the same on both sides of the join, even if their types differ.
    casts = ", ".join(
        f"try_cast(`{key}` AS {dtype})" for key, dtype in rows.select(*keys).dtypes
    )
    cases = " ".join(
        f"WHEN xxhash64({casts}) IN ({', '.join(hot)}) THEN {n}"
        for n, hot in hashes_by_salt_count.items()
    )
    return F.expr(f"CASE {cases} ELSE 1 END") if cases else None


def is_hot_key(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a non-null boolean column that flags the keys detected as hot in ``rows``."""
    num_salts = _salt_counts(rows, keys)
    return F.lit(False) if num_salts is None else num_salts > 1


def salt_join_sides(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], salt_by: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys of ``rows`` and replicate their matches in ``table``. Return both sides and the join keys."""
    num_salts = _salt_counts(rows, keys)
    if num_salts is None:
        return rows, table, list(keys)
    salted = rows.withColumn(_SALT, F.pmod(F.xxhash64(*salt_by), num_salts).cast("int"))
    return (
        salted,
        table.withColumn(_SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))),
        [*keys, _SALT],
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``table`` to ``rows``, salting hot keys. Both sides may be large."""
    return null_safe_join(*salt_join_sides(rows, table, keys, salt_by), how).drop(_SALT)


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    salt_by: Sequence[str],
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without sending a whole group to one task.

    The new columns are null for groups that fail ``having``.
    """
    aggregated = rows.groupBy(*keys).agg(*aggregates)
    return salted_join(
        rows, aggregated if having is None else aggregated.filter(having), keys, salt_by
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a materialized table fits the broadcast threshold, using its size as JSON as the estimate."""
    size_bytes = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= BROADCAST_BYTES


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], salt_by: Sequence[str]
) -> DataFrame:
    """Left-join a typically small lookup table. Broadcast it if it fits, otherwise fall back to a salted join."""
    table = materialize(table)
    if fits_broadcast(table):
        return null_safe_join(rows, F.broadcast(table), keys, "left")
    return salted_join(rows, table, keys, salt_by)


def build_key_filter(
    filter_keys: DataFrame, keep: bool = True
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that semi-joins on all columns of ``filter_keys``, or anti-joins if ``keep`` is false.

    The keys are broadcast if they are small enough. Otherwise both sides are shuffled directly from storage, which
    lets AQE split skewed partitions.
    """
    filter_keys = materialize(filter_keys.distinct())
    if fits_broadcast(filter_keys):
        filter_keys = F.broadcast(filter_keys)
    return lambda rows: null_safe_join(
        rows, filter_keys, filter_keys.columns, "left_semi" if keep else "left_anti"
    )
