"""Exact deduplication using content-defined chunking.

Each text is stripped of whitespace and split at boundaries chosen by a rolling hash. The small chunks are deduplicated
map-side, shuffled once, and compared byte by byte with all chunks that share their fingerprint. Each document is then
represented by its recipe, the ordered list of its chunk IDs. Equal recipes guarantee equal texts, and full texts are
never shuffled.
"""

import hashlib
from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marque.llm.batches import (
    to_python_list,
    to_binary_array,
    is_space,
    get_byte_buffer,
    with_text_results,
)
from marque.plans.joins import build_key_filter, salted_join, with_group_aggregates
from marque.plans.staging import materialize_to_parquet

_WINDOW = 16

# Gear hash lookup table, with one pseudorandom value per byte.
_GEAR = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk sizes in bytes. A chunk ends about ``spacing`` bytes past ``shortest`` and never exceeds ``longest``.

    Fingerprints only group chunks for comparison. Using fewer bits is slower but never changes the result.
    """

    shortest: int = 512
    spacing: int = 1024
    longest: int = 8192
    fingerprint_bits: int = 64

    def __post_init__(self) -> None:
        if not (
            _WINDOW <= self.shortest <= self.longest
            and 1 < self.spacing
            and 1 <= self.fingerprint_bits <= 64
        ):
            raise ValueError(
                f"Chunks need at least {_WINDOW} bytes, a spacing above 1, and 1 to 64 fingerprint bits."
            )

    def cut(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Split each text into chunks. The minimum size covers the hash window, so adjacent texts have no effect."""
        hashes = _GEAR.take(data)
        for width in (1 << exponent for exponent in range(_WINDOW.bit_length() - 1)):
            hashes[width:] += hashes[:-width] << width
        cut_points = [
            *(np.flatnonzero(hashes < (1 << _WINDOW) // self.spacing) + 1).tolist(),
            len(data) + self.longest,
        ]
        boundaries, list_offsets = [0], [0]
        for end in offsets[1:].tolist():
            while boundaries[-1] < end:
                boundaries.append(
                    min(
                        cut_points[
                            bisect_left(cut_points, boundaries[-1] + self.shortest)
                        ],
                        boundaries[-1] + self.longest,
                        end,
                    )
                )
            list_offsets.append(len(boundaries) - 1)
        return pa.ListArray.from_arrays(
            list_offsets, to_binary_array(data, np.array(boundaries))
        )

    def fingerprint(self, chunk: Column) -> Column:
        """Hash a chunk's bytes to ``fingerprint_bits`` bits."""
        return F.shiftright(F.xxhash64(chunk), 64 - self.fingerprint_bits)


def _remove_white_space(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_byte_buffer(texts)
    space_mask = is_space(data)
    return data[~space_mask], offsets - np.searchsorted(
        np.flatnonzero(space_mask), offsets
    )


def _chunk_documents(docs: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Return ``(doc_id, n_chars, text_sha256, chunks)`` for each row."""

    def chunk_texts(texts: pa.Array) -> dict:
        data, offsets = _remove_white_space(texts)
        digests = [
            hashlib.sha256(text).hexdigest()
            for text in to_python_list(to_binary_array(data, offsets))
        ]
        return {
            "n_chars": pc.utf8_length(texts),
            "text_sha256": digests,
            "chunks": config.cut(data, offsets),
        }

    schema = "n_chars bigint, text_sha256 string, chunks array<binary>"
    return with_text_results(docs.select("doc_id", "text"), chunk_texts, schema).drop(
        "text"
    )


def _find_fingerprint_collisions(docs: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Return the fingerprints shared by multiple distinct chunks."""

    def chunk_texts(texts: pa.Array) -> dict:
        return {"chunks": config.cut(*_remove_white_space(texts))}

    chunks = (
        with_text_results(docs.select("text"), chunk_texts, "chunks array<binary>")
        .select(F.explode("chunks"))
        .distinct()
    )
    counts = chunks.groupBy(
        config.fingerprint(F.col("col")).alias("fingerprint")
    ).count()
    return counts.filter(F.col("count") > 1).drop("count")


def _resolve_chunk_variants(
    chunked: DataFrame, collisions: DataFrame, config: ChunkingConfig
) -> DataFrame:
    """For each text with fingerprint collisions, map the affected chunk positions to their variant numbers."""
    chunks = chunked.select(
        "text_sha256", F.posexplode("chunks").alias("position", "chunk")
    )
    occurrences = materialize_to_parquet(
        build_key_filter(collisions)(
            chunks.withColumn("fingerprint", config.fingerprint(chunks.chunk))
        ).distinct()
    )
    variant = (
        F.row_number().over(Window.partitionBy("fingerprint").orderBy("chunk")) - 1
    )
    variants = (
        occurrences.select("fingerprint", "chunk")
        .distinct()
        .select("chunk", variant.alias("variant"))
    )
    return (
        salted_join(
            occurrences, variants, ["chunk"], salt_by=["text_sha256", "position"]
        )
        .groupBy("text_sha256")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("position", "variant"))).alias(
                "variants"
            )
        )
    )


def build_chunk_recipes(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return ``(doc_id, n_chars, text_sha256, recipe)`` for each row. The hash excludes whitespace.

    A chunk ID consists of a fingerprint and a variant number, which distinguishes chunks whose fingerprints collide.
    """
    chunked = _chunk_documents(docs, config)
    hashed = materialize_to_parquet(
        chunked.withColumn(
            "chunks", F.transform("chunks", lambda chunk: config.fingerprint(chunk))
        )
    )
    collisions = materialize_to_parquet(_find_fingerprint_collisions(docs, config))
    if collisions.isEmpty():
        hashed = hashed.withColumn("variants", F.lit(None).cast("map<int, int>"))
    else:
        hashed = salted_join(
            hashed,
            materialize_to_parquet(
                _resolve_chunk_variants(chunked, collisions, config)
            ),
            ["text_sha256"],
            ["doc_id"],
        )

    def build_chunk_id(fingerprint: Column, position: Column) -> Column:
        variant = F.coalesce(F.try_element_at("variants", position), F.lit(0))
        return F.struct(fingerprint.alias("fingerprint"), variant.alias("variant"))

    return hashed.select(
        "doc_id",
        "n_chars",
        "text_sha256",
        F.transform("chunks", build_chunk_id).alias("recipe"),
    )


def exact_duplicate_groups(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Group exact duplicates and return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for each row.

    Comparison ignores ASCII whitespace and treats null as empty. Each group keeps the text with the most code points,
    breaking ties by lowest ID, nulls last. Repeated rows each count towards ``group_size`` and get the same ``kept``
    value.
    """
    sort_key = F.struct(
        (-F.col("n_chars")).alias("lead"),
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
    )
    aggregates = [
        F.min(sort_key)["doc_id"].alias("keep_id"),
        F.count("*").alias("group_size"),
    ]
    return with_group_aggregates(
        build_chunk_recipes(docs, config), ["recipe"], aggregates, salt_by=["doc_id"]
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
