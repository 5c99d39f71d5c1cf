"""Connected components using large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce").

The number of iterations is logarithmic in the component size, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marque.plans.joins import salted_join
from marque.plans.staging import materialize_to_parquet


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to the minimum node in its neighbourhood."""
    joined = salted_join(
        edges, _find_min_neighbours(edges, "low"), ["low"], salt_by=["high"]
    )
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum node in its neighbourhood."""
    joined = salted_join(
        edges, _find_min_neighbours(edges, "high"), ["high"], salt_by=["low"]
    )
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def _check_star_violations(edges: DataFrame) -> tuple[bool, bool]:
    """Return whether any node has multiple lower neighbours, and whether any has both lower and higher neighbours."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("downwards", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("downwards").alias("down"), F.count("*").alias("both")
    )
    n_lower = F.col("down")
    return tuple(
        map(
            bool,
            degrees.agg(
                F.bool_or(n_lower > 1),
                F.bool_or((n_lower > 0) & (n_lower < F.col("both"))),
            ).first(),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges ``(high, low)``, with ``high > low``, to one edge from each node to its component's minimum node.

    The minimum node itself has no output row.
    """
    edges = materialize_to_parquet(edges.select("high", "low").distinct())
    while any(violations := _check_star_violations(edges)):
        has_multiple_parents, _ = violations
        if has_multiple_parents:
            edges = materialize_to_parquet(_small_star(edges))
        edges = materialize_to_parquet(_large_star(edges))
    return edges
