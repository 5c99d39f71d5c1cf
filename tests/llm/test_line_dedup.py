"""Tests that line deduplication matches a single pass in id order, regardless of batching, replays or restarts."""

import pytest

from marque.llm.line_dedup import LineIndex, dedup_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    lower,
    generate_random_strings,
    create_documents_df,
)
from tests.support import assert_same_rows, get_physical_plan

LINES = [f"{pad}line number {n}\n" for n in range(300) for pad in ("", " \t")]
TEXTS = [
    *generate_random_strings(
        0, [*LINES, *["A HOT line of text\n", "short\n"] * 200], 280, 9
    ),
    *EDGE_CASE_TEXTS,
]


def reference_line_dedup(texts):
    first_doc_ids, results = {}, []
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        keys = [lower(line).strip(" \t\n\v\f\r") for line in lines]
        retained = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
        ]
        results.append(
            (text and "\n".join(retained), len(lines), len(lines) - len(retained))
        )
    return results


@pytest.mark.parametrize("batches", [1, 5])
def test_line_dedup_matches_reference_for_any_batch_count(
    spark, large_scale_plans, batches
):
    many_lines = "\n".join(f"one of very many lines: {n}" for n in range(100_000))
    texts = [*TEXTS, many_lines, f"the only line that stays\n{many_lines}"]
    deduped_df = dedup_lines(documents(spark, texts), batches=batches)
    assert collect_by_doc_id(
        deduped_df, "text", "n_lines", "n_dropped"
    ) == reference_line_dedup(texts)
    assert "Python" not in get_physical_plan(deduped_df)


def test_index_compacts_by_level_and_replays_batches_idempotently(spark, tmp_path):
    docs = documents(spark, TEXTS)
    expected = reference_line_dedup(TEXTS)

    def open_index():
        return LineIndex(spark, str(tmp_path / "it's an index"))

    def check_batch(batch):
        deduped_df = open_index().dedup_batch(
            docs.filter(f"doc_id DIV 50 = {batch}"), 10 * batch + 10
        )
        assert (
            collect_by_doc_id(deduped_df, "text", "n_lines", "n_dropped")
            == expected[50 * batch : 50 * batch + 50]
        )

    for batch in range(6):
        check_batch(batch)
    runs = open_index().runs()
    assert [run[:3] for run in runs] == [(10, 40, 2), (50, 50, 0), (60, 60, 0)]
    check_batch(5)
    check_batch(1)
    assert open_index().runs() == runs
    with pytest.raises(ValueError, match="higher number"):
        open_index().dedup_batch(docs, 55)
    assert not spark.catalog.listTables()


def test_index_runs_are_sorted_and_joined_without_shuffle(spark, tmp_path, monkeypatch):
    index = LineIndex(spark, str(tmp_path))
    plans = []
    original_write = LineIndex._write
    monkeypatch.setattr(
        LineIndex,
        "_write",
        lambda *args: plans.append(get_physical_plan(args[1])) or original_write(*args),
    )
    for batch in range(2):
        index.dedup_batch(documents(spark, TEXTS), batch)
    assert (
        "SortMergeJoin" in plans[1]
        and "LeftAnti" in plans[1]
        and "Bucketed: true" in plans[1]
    )
    assert plans[1].count("Exchange") == 1
    for part_file in tmp_path.glob("batches-0-*/*.parquet"):
        hashes = spark.read.parquet(str(part_file)).collect()
        assert hashes == sorted(hashes)


def test_duplicate_ids_count_as_one_document_and_null_ids_pass_through(spark):
    first = "the first line"
    second = "the second line"
    rows = [
        (None, second),
        (1, first),
        (1, first),
        (2, f"{first}\n{second}"),
        (2, f"{second}\n{first}"),
        (None, first),
    ]
    expected = [
        (None, second),
        (1, first),
        (1, first),
        (2, second),
        (2, second),
        (None, first),
    ]
    assert_same_rows(
        dedup_lines(create_documents_df(spark, rows), batches=2).select(
            "doc_id", "text"
        ),
        expected,
    )
