"""Tests that each corpus pipeline stage consumes the previous stage's output. Texts and credentials are synthetic."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from marque.llm.stages import TOKENIZER, run_stages
from marque.llm.tokens import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    create_documents_df,
    write_corpus,
)
from tests.support import assert_same_rows, grouped

FOOTER = "a footer that several pages have"
HIGH_QUALITY_TEXTS = [generate_text(seed, 60 + 7 * seed) for seed in range(30)]
LOW_QUALITY_TEXTS = [
    text.replace(" ", "### ")
    for text in (generate_text(seed, 100) for seed in range(100, 120))
]
INJECTED_TEXTS = [
    f"{generate_text(200)}\n{FOOTER}",
    f"{generate_text(201)}\n{FOOTER}",
    replace_random_words(HIGH_QUALITY_TEXTS[29], 0, 2),
    f"{generate_text(202)} password=madeupvalue",
    generate_text(203, 3000),
]


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(0, 50, 2)]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        [*HIGH_QUALITY_TEXTS, *LOW_QUALITY_TEXTS, *INJECTED_TEXTS, *EDGE_CASE_TEXTS],
        labels,
    )


def test_packed_sequences_reflect_all_stages(spark, corpus, tmp_path):
    pieces = corpus_pipeline.run(spark, corpus, str(tmp_path)).collect()
    documents = spark.read.parquet(f"{corpus}/documents.parquet")
    stage_outputs = [
        spark.read.parquet(str(folder))
        for folder in sorted(tmp_path.glob("*/attempt-1"))[:-1]
    ]
    assert [df.schema for df in stage_outputs] == [documents.schema] * 4
    assert [df.count() for df in stage_outputs] == [35, 35, 34, 34]

    cleaned_texts = {
        50: INJECTED_TEXTS[0],
        51: generate_text(201),
        53: f"{generate_text(202)} password=[SECRET]",
        54: INJECTED_TEXTS[4],
    }
    expected_texts = dict(enumerate(HIGH_QUALITY_TEXTS)) | cleaned_texts
    assert_same_rows(
        stage_outputs[-1].drop("lang"),
        [(doc_id, text, len(text)) for doc_id, text in expected_texts.items()],
    )

    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(TOKENIZER)))
    chunks_by_doc_id = grouped((row.doc_id, row.token_ids) for row in sorted(pieces))
    assert {
        doc_id: np.frombuffer(b"".join(chunks), "<u4").tolist()
        for doc_id, chunks in chunks_by_doc_id.items()
    } == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in expected_texts.items()
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES[:-1]).values())
def test_stages_preserve_input_columns_on_name_collision(spark, corpus, stage):
    rows = [(1, HIGH_QUALITY_TEXTS[3]), (None, HIGH_QUALITY_TEXTS[4])]
    extra_columns = [
        "kept",
        "n_words",
        "n_dropped",
        "n_secrets",
        "component_id",
        "others",
        "a.b",
    ]
    docs = create_documents_df(spark, rows).select(
        *(F.lit(name).alias(name) for name in extra_columns), "doc_id", "text"
    )
    result = stage(spark, docs, corpus)
    assert result.columns == docs.columns
    assert_same_rows(result, docs)


def test_rerun_resumes_after_last_completed_stage(spark, corpus, tmp_path):
    calls = []

    def first_stage(_, docs, __):
        calls.append("first")
        return docs.filter("doc_id < 5")

    def second_stage(_, docs, __):
        calls.append("second")
        return docs.filter(
            F.raise_error("made to fail for the test").isNull()
            if len(calls) == 2
            else "doc_id > 1"
        )

    with pytest.raises(Exception, match="made to fail"):
        run_stages(
            spark, corpus, [("a", first_stage), ("b", second_stage)], str(tmp_path)
        )
    assert (
        run_stages(
            spark, corpus, [("a", first_stage), ("b", second_stage)], str(tmp_path)
        ).count()
        == 3
    )
    assert calls == ["first", "second", "second"]
    assert len(list(Path(tmp_path).glob("1-a/*"))) == 1


def test_rerun_raises_if_input_or_upstream_stage_changed(spark, tmp_path):
    def make_noop_stages(*names):
        return [(name, lambda _, docs, __: docs) for name in names]

    input_dir = write_corpus(tmp_path, HIGH_QUALITY_TEXTS[:3])
    output_dir = str(tmp_path / "output")
    assert (
        run_stages(spark, input_dir, make_noop_stages("a", "b"), output_dir).count()
        == 3
    )
    assert (
        run_stages(
            spark, input_dir, make_noop_stages("a", "b", "c"), output_dir
        ).count()
        == 3
    )
    with pytest.raises(ValueError, match="other stages"):
        run_stages(spark, input_dir, make_noop_stages("z", "b"), output_dir)
    write_corpus(tmp_path, HIGH_QUALITY_TEXTS[:4])
    with pytest.raises(ValueError, match="other input files"):
        run_stages(spark, input_dir, make_noop_stages("a", "b"), output_dir)
