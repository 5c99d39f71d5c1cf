"""Test helpers for building inputs, computing expected results without Spark, and comparing results."""

import math
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from marque.schemas import TABLE_SCHEMAS
from marque.sources.tables import create_local_dataframe

# Fictional vehicle models, mapped to the code in characters 7 and 8 of their VINs.
MODEL_CODES = {"Anvo": "6P", "Belto": "7T", "Cirra": "9H"}


def make_learnable_pairs(count, seed=0):
    """Generate synthetic ``(pair_id, vin, model)`` rows where the VIN determines the model."""
    rng = random.Random(seed)

    def generate_filler(length):
        return "".join(rng.choices("ABCDY123", k=length))

    models = rng.choices(list(MODEL_CODES), [5, 3, 2], k=count)
    return [
        (
            pair_id,
            f"QVE{generate_filler(3)}{MODEL_CODES[model]}{generate_filler(4)}XXXXX",
            model,
        )
        for pair_id, model in enumerate(models)
    ]


def table(spark, name, rows):
    """Create a DataFrame with the named input table's schema, padding short rows with trailing nulls."""
    n_columns = len(create_local_dataframe(spark, [], TABLE_SCHEMAS[name]).columns)
    return create_local_dataframe(
        spark,
        [(*row, *[None] * (n_columns - len(row))) for row in rows],
        TABLE_SCHEMAS[name],
    )


def make_conflicting_records(n_vins):
    """Generate two synthetic records per VIN with conflicting makes."""
    return [
        (n, f"V{n % n_vins}", "Audi" if n < n_vins else "BMW")
        for n in range(2 * n_vins)
    ]


def read_table_rows(input_dir, name):
    """Read an input table as a list of dictionaries without using Spark."""
    return pq.read_table(f"{input_dir}/{name}.parquet").to_pylist()


def run_sql(input_dir, sql):
    """Run a DuckDB query over a directory of input tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        relation = connection.sql(sql)
        return list(relation.columns), relation.fetchall()


def bigrams(vin):
    """Return the character bigrams of a VIN's attribute section."""
    text = re.sub(r"\s{2,}", " ", vin[3:10].lower())
    return [text[start : start + 2] for start in range(len(text) - 1)]


def grouped(pairs):
    """Group ``(key, value)`` pairs into a list of values per key."""
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def values_by_vin(records, label_column):
    """Return the distinct non-null values of a label column for each VIN."""
    groups = grouped(
        (record["vin"], record[label_column])
        for record in records
        if record["vin"] is not None
    )
    return {vin: set(values) - {None} for vin, values in groups.items()}


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(
        row.partition
        for row in df.withColumn("partition", F.spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


def max_rows_per_file(directory):
    """Return the largest row count of any Parquet file under a directory. Each file is written by one task."""
    return max(
        pq.read_metadata(path).num_rows
        for path in Path(directory).rglob("part-*.parquet")
    )


def assert_balanced(labelled_folds, n_splits):
    """Assert that fold sizes in ``(label, fold)`` pairs differ by at most 1, both per label and overall."""
    folds_by_label = grouped(labelled_folds)
    for folds in (*folds_by_label.values(), sum(folds_by_label.values(), [])):
        sizes = [folds.count(fold) for fold in range(1, n_splits + 1)]
        assert sum(sizes) == len(folds)
        assert max(sizes) - min(sizes) <= 1


def _sort_key(row):
    non_float_values = [value for value in row if not isinstance(value, float)]
    return repr(non_float_values), [
        round(value, 9) for value in row if isinstance(value, float)
    ]


def _equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or row lists are equal as multisets, allowing for floating-point rounding."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if hasattr(rows, "collect") else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
