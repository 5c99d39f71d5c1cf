"""Tests that operators preserve rows and passthrough columns despite name collisions, nulls and duplicate ids."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marque.llm.exact_dedup import exact_duplicate_groups
from marque.llm.licenses import scan_licenses
from marque.llm.line_dedup import dedup_lines
from marque.llm.monotone_trees import fit_forest
from marque.llm.near_dedup import drop_near_duplicates
from marque.llm.packing import pack
from marque.llm.piece_model import PieceModel
from marque.llm.pieces import decode_ids, encode_texts
from marque.llm.quality import score_quality
from marque.llm.queries import PIECE_MODEL, URL_RULES
from marque.llm.secret_scan import find_secrets, mask_secrets
from marque.llm.sharding import assign_shards
from marque.llm.stages import TOKENIZER
from marque.llm.tokens import tokenize_into_pieces, get_tokenizer_path
from marque.llm.urls import classify_urls
from tests.llm.corpus import generate_text, create_documents_df
from tests.support import assert_same_rows

ROWS = [
    (1, generate_text(1)),
    (1, generate_text(1)),
    (1, generate_text(2)),
    (2, None),
    (None, generate_text(1)),
    (None, None),
    (-3, ""),
    (4, generate_text(4)),
]

# Column names that operators use internally, plus names that need quoting.
INTERNAL_COLUMN_NAMES = [
    "result",
    "_RESULT",
    "attached",
    "row",
    "numbers",
    "lines",
    "edition",
    "was_null",
    "item",
    "size",
    "hash",
    "rank",
    "col",
    "pos",
    "count",
    "rows",
    "_salt",
    "_right_doc_id",
    "batch",
    "high",
    "group",
    "others",
    "a.b",
    "with space",
]
RESULT_COLUMN_NAMES = [
    "kept",
    "score",
    "labels",
    "n_words",
    "shard",
    "slot",
    "ids",
    "secrets",
    "n_lines",
    "host",
    "rule",
]
PIECE_COLUMN_NAMES = ["piece", "start", "length", "token_ids", "sequence_id", "offset"]


def round_trip(docs):
    model = PieceModel.load(get_tokenizer_path(PIECE_MODEL))
    return decode_ids(encode_texts(docs, model), model)


OPERATORS = {
    "packing": lambda docs: pack(
        tokenize_into_pieces(docs, get_tokenizer_path(TOKENIZER))
    ),
    "urls": lambda docs: classify_urls(
        docs.withColumn("url", F.col("text")), URL_RULES
    ),
    "sharding": lambda docs: assign_shards(docs, 3),
    "licenses": scan_licenses,
    "quality": lambda docs: score_quality(
        docs, fit_forest(np.empty((0, 1)), np.empty(0), [0])
    ),
    "sentencepiece": round_trip,
    "finding secrets": find_secrets,
    "masking secrets": mask_secrets,
    "line dedup": lambda docs: dedup_lines(docs, batches=1),
}


def crowded(docs):
    return docs.withColumns(
        {
            name: F.lit(name)
            for name in INTERNAL_COLUMN_NAMES + RESULT_COLUMN_NAMES + PIECE_COLUMN_NAMES
        }
    )


def assert_passthrough_columns_preserved(df):
    assert len(set(df.columns)) == len(df.columns)
    assert all(
        row[name] == name for row in df.collect() for name in INTERNAL_COLUMN_NAMES
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_do_not_affect_results(spark, name):
    docs = create_documents_df(spark, ROWS)
    baseline_df = OPERATORS[name](docs)
    wide_df = OPERATORS[name](crowded(docs))
    assert_same_rows(baseline_df.select("doc_id"), [(doc_id,) for doc_id, _ in ROWS])
    assert_same_rows(wide_df.select(*baseline_df.columns), baseline_df)
    assert_passthrough_columns_preserved(wide_df)


def test_near_dedup_keeps_one_row_per_id_and_all_null_id_rows(spark):
    deduped_df = drop_near_duplicates(crowded(create_documents_df(spark, ROWS)))
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(1, max(generate_text(1), generate_text(2))), *ROWS[3:]],
    )
    assert_passthrough_columns_preserved(deduped_df)


def test_exact_dedup_counts_duplicate_rows_and_prefers_non_null_ids(spark):
    groups_df = exact_duplicate_groups(crowded(create_documents_df(spark, ROWS))).drop(
        "text_sha256"
    )
    first_text_group = [(1, 1, 3, True), (1, 1, 3, True), (None, 1, 3, False)]
    empty_text_group = [(-3, -3, 3, True), (2, -3, 3, False), (None, -3, 3, False)]
    assert_same_rows(
        groups_df,
        [*first_text_group, *empty_text_group, (1, 1, 1, True), (4, 4, 1, True)],
    )
