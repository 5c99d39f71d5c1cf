"""Split skewed LSH buckets without losing edges, using prefix filtering (Xiao et al., "Efficient Similarity Joins").

Shared boilerplate puts many documents in the same buckets, whether or not they are near-duplicates. With each shingle
set ordered by ascending frequency, the overlap of two sets is bounded by the suffix starting at their rarest shared
shingle. To form an edge, that shingle must be in a prefix of both sets, and in a shorter prefix of the smaller set: the
first fifth and the first ninth at a threshold of 0.8. Only prefix shingles need buckets, and boilerplate sorts last.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marque.llm.batches import get_byte_buffer, with_batch_results
from marque.plans.joins import salted_join
from marque.plans.staging import materialize_to_parquet

# Sentinel band for shingle buckets. Two sets in such a bucket are a candidate pair if they match in any band.
ANY_BAND = -1

# Relative cost of a pair: similarity is estimated in every shared shingle bucket, but only once across band buckets.
SHINGLE_MEETING_COST = 8

# Tests whether the given intersection and union sizes meet the similarity threshold for an edge.
EdgePredicate = Callable[[Column, Column], Column]


def roles(host: Column, visitor: Column) -> Column:
    """Return a bucket member's roles: false for the index side (``host``), true for the probe side (``visitor``)."""
    return F.array_compact(F.array(F.when(host, False), F.when(visitor, True)))


def _decode_shingles(sets: pa.Array) -> dict:
    data, offsets = get_byte_buffer(sets)
    return {"shingles": pa.ListArray.from_arrays(offsets // 8, data.view(np.int64))}


def _get_prefix_shingles(sets: DataFrame, meets_threshold: EdgePredicate) -> DataFrame:
    """Return each set's prefix shingles. ``rest`` is the maximum overlap if that is the rarest shared shingle."""
    postings = with_batch_results(
        sets, F.col("shingles"), _decode_shingles, "shingles array<bigint>"
    )
    postings = materialize_to_parquet(
        postings.select(
            "doc_id",
            "component_id",
            "n_shingles",
            F.explode("shingles").alias("shingle"),
        )
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            (F.min("component_id") < F.max("component_id")).alias("is_common"),
        )
        .filter("is_common")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("holders"), "shingle"
    )
    return (
        salted_join(
            postings, shared_shingles, ["shingle"], salt_by=["doc_id"], how="inner"
        )
        .withColumn("rest", F.row_number().over(frequency_window).cast("bigint"))
        .filter(meets_threshold(F.col("rest"), F.col("n_shingles")))
        .drop("holders", "is_common")
    )


def _build_shingle_buckets(
    prefixes: DataFrame, meets_threshold: EdgePredicate
) -> DataFrame:
    """Bucket sets by prefix shingle, indexing those that could be the smaller set of a matching pair.

    Each shingle gets two buckets, so its largest component is never compared with itself: one indexes that
    component's sets, and the other indexes the rest.
    """
    size = F.col("n_shingles")
    max_overlap = F.col("rest")
    is_indexed = meets_threshold(max_overlap, 2 * size - max_overlap)
    in_largest = F.col("component_id") == F.col("largest.component_id")
    candidate_shingles = (
        prefixes.groupBy("shingle", "component_id")
        .agg(
            F.count("*").alias("count"), F.min(F.when(is_indexed, size)).alias("least")
        )
        .groupBy("shingle")
        .agg(
            F.max(F.struct("count", "component_id")).alias("largest"),
            F.min("least").alias("smallest_host"),
            F.count("*").alias("components"),
        )
        .filter((F.col("components") > 1) & F.col("smallest_host").isNotNull())
    )
    bucket_roles = F.array(
        roles(is_indexed & in_largest, ~in_largest),
        roles(is_indexed & ~in_largest, F.lit(True)),
    )
    return (
        salted_join(
            prefixes, candidate_shingles, ["shingle"], salt_by=["doc_id"], how="inner"
        )
        .filter(
            meets_threshold(max_overlap, size + F.col("smallest_host") - max_overlap)
        )
        .select("*", F.posexplode(bucket_roles).alias("side", "roles"))
        .filter(F.size("roles") > 0)
        .select(
            F.xxhash64("shingle", "side").alias("bucket"),
            F.lit(ANY_BAND).alias("band"),
            "doc_id",
            "component_id",
            F.col("largest.component_id").alias("pivot"),
            "roles",
        )
    )


def _count_candidate_pairs(members: DataFrame) -> float:
    """Count the index-probe pairs across all buckets."""
    n_indexed, n_probes = (
        F.count_if(F.array_contains("roles", role)).cast("double")
        for role in (False, True)
    )
    return (
        members.groupBy("bucket")
        .agg((n_indexed * n_probes).alias("met"))
        .agg(F.sum("met"))
        .first()[0]
        or 0.0
    )


def split_skewed_buckets(
    members: DataFrame, profiles: DataFrame, meets_threshold: EdgePredicate
) -> DataFrame:
    """Return assignments ``(bucket, band, doc_id, component_id, pivot, roles)`` covering every edge among ``members``.

    Documents that cannot form an edge are pruned. The rest move to shingle buckets, unless their current buckets are
    cheaper to process. ``profiles`` provides ``n_shingles`` and ``shingles`` for each ``doc_id``.
    """
    sets = members.select("doc_id", "component_id").distinct().join(profiles, "doc_id")
    rebucketed = materialize_to_parquet(
        _build_shingle_buckets(
            materialize_to_parquet(_get_prefix_shingles(sets, meets_threshold)),
            meets_threshold,
        )
    )
    filtered = materialize_to_parquet(
        members.join(
            rebucketed.select("doc_id").distinct(), "doc_id", "left_semi"
        ).select(*rebucketed.columns)
    )
    return (
        rebucketed
        if SHINGLE_MEETING_COST * _count_candidate_pairs(rebucketed)
        <= _count_candidate_pairs(filtered)
        else filtered
    )
