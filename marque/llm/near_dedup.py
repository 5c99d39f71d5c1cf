"""Near-duplicate detection using SetSketch LSH banding, joint-likelihood estimates and exact Jaccard verification.

1. Documents with identical shingle sets are deduplicated before any comparison.
2. Sets that match on a band of registers share a bucket. Each is compared with the pivot (lowest id) of each of its
   buckets, and the best estimate is verified. This connects most of any near-duplicate cluster, however large, in
   linear work. Skewed buckets repeat this against their largest component while each pass halves the unlinked members.
3. Buckets that still span multiple components are searched exhaustively in bounded tiles, skipping pairs within the
   largest component. A skewed bucket is therefore neither truncated nor exploded into pairs.
   Where shared boilerplate puts many unlinked documents in the same buckets, those buckets are first split by each
   document's rarest shingles, which loses no edges.

In a tiled comparison, hosts are the build side and visitors are the probe side.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marque.llm.batches import (
    to_python_list,
    counts_to_offsets,
    to_binary_array,
    offsets_to_segment_ids,
    concat_ranges,
    get_byte_buffer,
    with_text_results,
)
from marque.llm.components import connected_components
from marque.llm.crowds import ANY_BAND, roles, split_skewed_buckets
from marque.llm.setsketch import JointLikelihood, band_keys, shingle_sets, sketch
from marque.llm.tiles import compare_in_tiles
from marque.plans.joins import build_key_filter, salted_join
from marque.plans.ordering import with_exclusive_prefix_sum
from marque.plans.staging import materialize_to_parquet
from marque.sources.tables import create_local_dataframe

# Size of one side of a tile, for sketch comparisons and full-set comparisons respectively.
TILE_SKETCHES = 512
TILE_SHINGLES = 1 << 17

# A pivot is the only host in its group and is cheap to replicate, so its visitor tiles are smaller by this factor.
_PIVOT_TILE_DIVISOR = 16

# Skew threshold: with at least this many unlinked members, comparing all pairs in a bucket costs more than extra passes.
CROWD = 256

_PAIR_BATCH_SIZE = 1 << 14
_EDGE_SCHEMA = "high bigint, low bigint"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and candidate search parameters for near-duplicate detection.

    With the defaults, the probability that a pair shares no band is 3 in a million at the threshold and 2 in a billion
    at 0.85. A pair is pruned only if its estimate is ``sigmas`` standard deviations below the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 42
    band_registers: int = 6
    sigmas: float = 5.0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_registers) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "Shingles and bands cannot be empty, and the threshold must be above 0 and at most 1."
            )

    def sets_and_sketches(
        self, texts: pa.Array
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return each text's binary-encoded shingle set, set size and sketch registers."""
        shingles, offsets = shingle_sets(pc.ascii_lower(texts), self.shingle_words)
        registers = sketch(shingles, offsets, self.bands * self.band_registers)
        return (
            to_binary_array(shingles, offsets * shingles.itemsize),
            np.diff(offsets),
            registers,
        )

    def is_reached(
        self, intersection_size: np.ndarray | Column, union_size: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Return whether the Jaccard similarity meets the threshold, using exact arithmetic."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )


def _decode_registers(column: pa.Array, similarity: SimilarityConfig) -> np.ndarray:
    return (
        get_byte_buffer(column)[0]
        .view("<u2")
        .reshape(len(column), similarity.bands * similarity.band_registers)
    )


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's ``n_shingles``, 128-bit shingle set ``digest`` and LSH ``buckets``."""

    def compute_batch(texts: pa.Array) -> dict:
        sets, sizes, registers = similarity.sets_and_sketches(texts)
        buckets = pa.FixedSizeListArray.from_arrays(
            band_keys(registers, similarity.bands).ravel(), similarity.bands
        )
        return {
            "n_shingles": sizes,
            "digest": list(map(xxhash.xxh3_128_digest, to_python_list(sets))),
            "buckets": buckets,
        }

    return with_text_results(
        docs, compute_batch, "n_shingles bigint, digest binary, buckets array<bigint>"
    ).drop("text")


def _compute_profiles(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's ``n_shingles``, ``registers`` and full set of ``shingles``."""

    def compute_batch(texts: pa.Array) -> dict:
        sets, sizes, registers = similarity.sets_and_sketches(texts)
        return {
            "n_shingles": sizes,
            "registers": [row.tobytes() for row in registers],
            "shingles": sets,
        }

    return with_text_results(
        docs, compute_batch, "n_shingles bigint, registers binary, shingles binary"
    ).drop("text")


def _get_bucket_members(sets: DataFrame) -> DataFrame:
    """Return ``(bucket, band, doc_id, pivot)`` for buckets with multiple sets. The pivot is the bucket's lowest id."""
    entries = sets.select("doc_id", F.posexplode("buckets").alias("band", "bucket"))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.min("doc_id").alias("pivot"), F.count("*").alias("sets"))
        .where(F.col("sets") > 1)
        .drop("sets")
    )
    return salted_join(
        entries,
        materialize_to_parquet(shared_buckets),
        ["bucket"],
        salt_by=["doc_id"],
        how="inner",
    )


def _find_spanning_edges(
    visitor_matches: Iterator[tuple[int, np.ndarray]], hosts: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield edges from each visitor to its matching hosts, one per component formed by earlier visitors."""
    labels = np.arange(len(hosts))
    for visitor, matches in visitor_matches:
        matched_labels, first_idx = np.unique(labels[matches], return_index=True)
        if len(matched_labels) > 1:
            labels[np.isin(labels, matched_labels)] = matched_labels[0]
        yield from (
            (max(visitor, host), min(visitor, host))
            for host in hosts[matches[first_idx]]
            if host != visitor
        )


def _verify_tile(
    tile: pa.Table, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Find edges by intersecting each visitor's set with every host's, using an inverted index of host shingles."""
    data, offsets = get_byte_buffer(tile["shingles"].combine_chunks())
    shingles, offsets = data.view(np.uint64), offsets // 8
    ids = tile["doc_id"].to_numpy()
    sizes = np.diff(offsets)
    n_hosts = len(tile) - pc.sum(tile["visitor"]).as_py()
    order = np.argsort(shingles[: offsets[n_hosts]], kind="stable")
    index = shingles[order]
    postings = offsets_to_segment_ids(offsets[: n_hosts + 1])[order]

    def find_matches(row: int) -> np.ndarray:
        query = shingles[offsets[row] : offsets[row + 1]]
        starts = np.searchsorted(index, query)
        overlap = np.bincount(
            postings[
                concat_ranges(starts, np.searchsorted(index, query, "right") - starts)
            ],
            minlength=n_hosts,
        )
        return np.flatnonzero(
            similarity.is_reached(overlap, sizes[:n_hosts] + sizes[row] - overlap)
        )

    return _find_spanning_edges(
        ((ids[row], find_matches(row)) for row in range(n_hosts, len(tile))),
        ids[:n_hosts],
    )


def _find_verified_edges(
    candidates: DataFrame,
    profiles: DataFrame,
    similarity: SimilarityConfig,
    tile_shingles: int,
) -> DataFrame:
    """Return ``(high, low)`` edges that transitively connect each visitor to every similar host in its group."""

    def verify_tiles(rows: pa.Table, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
        edges = [
            edge
            for start, end in zip(offsets, offsets[1:])
            for edge in _verify_tile(rows[start:end], similarity)
        ]
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["high", "low"]
        )

    sets = profiles.select("doc_id", "shingles")
    candidates = materialize_to_parquet(candidates.distinct())
    return compare_in_tiles(
        candidates, sets, F.col("n_shingles"), tile_shingles, verify_tiles, _EDGE_SCHEMA
    )


def _best_pivots(
    members: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return candidate rows for verifying each document against the pivot with the highest estimated similarity."""

    @F.arrow_udf("double")
    def estimate_jaccard(
        left: pa.Array, right: pa.Array, left_sizes: pa.Array, right_sizes: pa.Array
    ) -> pa.Array:
        sketches = _decode_registers(left, similarity), _decode_registers(
            right, similarity
        )
        likelihood = JointLikelihood(
            *sketches, left_sizes.to_numpy(), right_sizes.to_numpy()
        )
        return pa.array(
            likelihood.screen(similarity.threshold, similarity.sigmas), from_pandas=True
        )

    def build_candidate(id_col: str, size_col: str, is_visitor: bool) -> Column:
        return F.struct(
            F.col(id_col).alias("doc_id"),
            F.lit(is_visitor).alias("visitor"),
            F.col(size_col).alias("n_shingles"),
        )

    sketches = profiles.select("doc_id", "registers", "n_shingles")
    pairs = (
        members.where(F.col("doc_id") != F.col("pivot"))
        .select("doc_id", "pivot")
        .repartition("doc_id")
        .distinct()
    )
    pivots = sketches.toDF("pivot", "pivot_registers", "pivot_size")
    best_matches = (
        salted_join(
            pairs.join(sketches, "doc_id"),
            pivots,
            ["pivot"],
            salt_by=["doc_id"],
            how="inner",
        )
        .withColumn(
            "estimate",
            estimate_jaccard(
                "registers", "pivot_registers", "n_shingles", "pivot_size"
            ),
        )
        .groupBy("doc_id", "n_shingles")
        .agg(F.max(F.struct("estimate", "pivot", "pivot_size")).alias("best"))
        .where(F.col("best.estimate").isNotNull())
    )
    candidate_pair = F.array(
        build_candidate("doc_id", "n_shingles", True),
        build_candidate("best.pivot", "best.pivot_size", False),
    )
    return best_matches.select(
        F.col("best.pivot").alias("group"), F.inline(candidate_pair)
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    labels = components.toDF("doc_id", "component_id")
    return rows.join(labels, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )


def _filter_multi_component_buckets(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Members of a bucket's largest component are hosts only, and their lowest id becomes the new ``pivot``. All others
    get both host and visitor ``roles``. The bucket is flagged ``crowded`` if there are at least ``CROWD`` of those.
    """
    members = materialize_to_parquet(
        _with_component(members.select("bucket", "band", "doc_id"), components)
    )
    n_unlinked = F.sum("count") - F.max("count")
    unresolved_buckets = (
        members.groupBy("bucket", "component_id")
        .agg(F.count("*").alias("count"), F.min("doc_id").alias("pivot"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "component_id", "pivot")).alias("largest"),
            n_unlinked.alias("others"),
        )
        .where(F.col("others") > 0)
    )
    new_columns = {
        "roles": roles(
            host=F.lit(True),
            visitor=F.col("component_id") != F.col("largest.component_id"),
        ),
        "pivot": F.col("largest.pivot"),
        "crowded": F.col("others") >= CROWD,
    }
    return (
        salted_join(members, unresolved_buckets, ["bucket"], ["doc_id"], "inner")
        .withColumns(new_columns)
        .drop("largest", "others")
    )


def _blocks(members: DataFrame, profiles: DataFrame) -> DataFrame:
    """Assign documents to bounded-size blocks, co-locating related ones so that one probe covers many candidates."""
    docs = members.groupBy("doc_id", "component_id").agg(F.min("pivot").alias("pivot"))
    doc_sizes = materialize_to_parquet(
        docs.join(profiles.select("doc_id", "n_shingles"), "doc_id")
    )
    doc_offsets = with_exclusive_prefix_sum(
        doc_sizes, ["pivot", "component_id", "doc_id"], "n_shingles", "before"
    )
    return doc_offsets.select(
        "doc_id", F.floor(F.col("before") / TILE_SHINGLES).alias("block")
    )


def _iter_candidate_pairs(
    is_visitor: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of row indices that pair each visitor with every host in its tile."""
    tile_ids = offsets_to_segment_ids(offsets)
    visitors = np.flatnonzero(is_visitor)
    n_hosts = np.bincount(tile_ids[~is_visitor], minlength=len(offsets) - 1)
    batch_ids = counts_to_offsets(n_hosts[tile_ids[visitors]])[:-1] // _PAIR_BATCH_SIZE
    for batch in np.split(visitors, np.flatnonzero(np.diff(batch_ids)) + 1):
        yield np.repeat(batch, n_hosts[tile_ids[batch]]), concat_ranges(
            offsets[tile_ids[batch]], n_hosts[tile_ids[batch]]
        )


def _screen_tiles(
    rows: pa.Table, offsets: np.ndarray, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield candidate rows, grouped by host block, for the pairs that the similarity estimate does not prune."""
    names = (
        "doc_id",
        "visitor",
        "mutual",
        "component_id",
        "band",
        "block",
        "n_shingles",
    )
    ids, is_visitor, mutual, component, band, block, sizes = (
        rows[name].to_numpy() for name in names
    )
    registers = _decode_registers(rows["registers"].combine_chunks(), similarity)
    keys = band_keys(registers, similarity.bands)

    for visitor, host in _iter_candidate_pairs(is_visitor, offsets):
        should_compare = (component[visitor] != component[host]) & (
            ~mutual[host] | (ids[visitor] > ids[host])
        )
        visitor = visitor[should_compare]
        host = host[should_compare]
        # A pair that collides in several bands is compared only in the first.
        band_matches = keys[visitor] == keys[host]
        in_band = np.where(
            band[host] == ANY_BAND,
            band_matches.any(axis=1),
            band_matches.argmax(axis=1) == band[host],
        )
        visitor, host = visitor[in_band], host[in_band]
        likelihood = JointLikelihood(
            registers[visitor], registers[host], sizes[visitor], sizes[host]
        )
        is_candidate = ~np.isnan(
            likelihood.screen(similarity.threshold, similarity.sigmas)
        )
        candidates = np.column_stack(
            [
                np.tile(block[host[is_candidate]], 2),
                np.concatenate([visitor[is_candidate], host[is_candidate]]),
            ]
        )
        groups, row_idx = np.unique(candidates, axis=0).T
        columns = {
            "group": groups,
            "doc_id": ids[row_idx],
            "visitor": is_visitor[row_idx],
            "n_shingles": sizes[row_idx],
        }
        yield pa.record_batch(columns)


def _remaining_candidates(
    members: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return candidate rows for all members of multi-component buckets that could connect two components."""
    # In a band bucket, two members with both roles are paired in both directions, so one comparison is enough.
    mutual = ((F.col("band") != ANY_BAND) & (F.size("roles") == 2)).alias("mutual")
    columns = (
        F.col("bucket").alias("group"),
        "band",
        "doc_id",
        "component_id",
        mutual,
        F.explode("roles").alias("visitor"),
    )
    return compare_in_tiles(
        members.select(*columns),
        profiles.drop("shingles").join(_blocks(members, profiles), "doc_id"),
        F.lit(1),
        TILE_SKETCHES,
        lambda rows, offsets: _screen_tiles(rows, offsets, similarity),
        "group bigint, doc_id bigint, visitor boolean, n_shingles bigint",
    )


def _join_pivots(
    members: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the components formed by edges to pivots, and the members of buckets that may contain more edges."""
    components = create_local_dataframe(members.sparkSession, [], _EDGE_SCHEMA)
    pending = members
    n_pending = math.inf
    while True:
        candidates = _best_pivots(pending, profiles, similarity)
        edges = _find_verified_edges(
            candidates, profiles, similarity, TILE_SHINGLES // _PIVOT_TILE_DIVISOR
        )
        components = connected_components(components.union(edges))
        members = materialize_to_parquet(
            _filter_multi_component_buckets(members, components)
        )
        pending = members.where(F.col("crowded") & F.array_contains("roles", True))
        prev_n_pending = n_pending
        n_pending = pending.count()
        if not n_pending:
            return components, members
        if 2 * n_pending > prev_n_pending:
            split_members = split_skewed_buckets(
                members.where("crowded"),
                profiles.drop("registers"),
                similarity.is_reached,
            )
            return components, split_members.union(
                members.where(~F.col("crowded")).select(*split_members.columns)
            )


def _cluster_shingle_sets(
    sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    members = materialize_to_parquet(_get_bucket_members(sets))
    # Full shingle sets are larger than their texts, so compute them only for documents that share a bucket.
    profiles = materialize_to_parquet(
        _compute_profiles(build_key_filter(members.select("doc_id"))(texts), similarity)
    )
    components, unresolved = _join_pivots(members, profiles, similarity)
    if unresolved.isEmpty():
        return components
    edges = _find_verified_edges(
        _remaining_candidates(unresolved, profiles, similarity),
        profiles,
        similarity,
        TILE_SHINGLES,
    )
    return connected_components(components.union(edges))


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per id, choosing the text that sorts last. If the ids are unique, no text is shuffled."""
    duplicate_ids = materialize_to_parquet(
        docs.groupBy("doc_id")
        .agg(F.count("doc_id").alias("rows"))
        .where("rows > 1")
        .drop("rows")
    )
    if duplicate_ids.isEmpty():
        return docs
    max_text_row = F.max_by(F.struct("*"), F.coalesce("text", F.lit("")))
    deduplicated = (
        build_key_filter(duplicate_ids)(docs)
        .groupBy("doc_id")
        .agg(max_text_row.alias("row"))
        .select("row.*")
    )
    return build_key_filter(duplicate_ids, keep=False)(docs).union(deduplicated)


def _cluster_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").where(
        F.col("doc_id").isNotNull()
    )
    signatures = materialize_to_parquet(_compute_signatures(texts, similarity))
    non_empty = signatures.where(F.col("n_shingles") > 0)
    sets = materialize_to_parquet(
        non_empty.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets")
        )
    )
    clusters = _with_component(
        sets, _cluster_shingle_sets(sets, texts, similarity)
    ).select("digest", "component_id")
    return (
        salted_join(signatures, clusters, ["digest"], salt_by=["doc_id"])
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def near_duplicate_clusters(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with ``n_shingles``, ``component_id`` (its cluster's lowest id) and ``kept``.

    Documents are compared by their distinct word shingles, after ASCII lowercasing and splitting on ASCII whitespace.
    A text shorter than a shingle counts as one shingle. A null or blank text has an empty set and matches nothing.
    Rows with the same id count as one document, using the text that sorts last. Rows with a null id are excluded.
    """
    return _cluster_documents(_deduplicate_by_id(docs), similarity)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the lowest id in each cluster, preserving all columns.

    Rows with the same id are deduplicated to the one whose text sorts last. All rows with a null id are kept.
    """
    docs = _deduplicate_by_id(docs)
    return build_key_filter(
        _cluster_documents(docs, similarity).where(~F.col("kept")).select("doc_id"),
        keep=False,
    )(docs)
