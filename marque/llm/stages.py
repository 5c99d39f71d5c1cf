"""Pipeline stages: functions of ``(spark, docs, sf_dir)`` that filter or transform documents with the operators.

``sf_dir`` is the directory of corpus tables. Every stage except packing preserves its input columns.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marque.llm.line_dedup import dedup_lines
from marque.llm.near_dedup import drop_near_duplicates
from marque.llm.packing import pack
from marque.llm.quality import fit_quality_model, score_quality
from marque.llm.secret_scan import mask_secrets
from marque.llm.tables import describe_files, read_table
from marque.llm.tokens import tokenize_into_pieces, get_tokenizer_path
from marque.plans.staging import new_staging_path
from marque.sources.folders import exists, glob, read_text_file, write_text_file_atomic

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048


def _quote_identifiers(names: Sequence[str]) -> list[str]:
    return ["`" + name.replace("`", "``") + "`" for name in names]


def _wrap_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``doc_id`` and ``text`` in a struct to avoid name collisions with operator output."""
    return docs.select(
        "doc_id",
        "text",
        F.struct(*_quote_identifiers(docs.drop("doc_id", "text").columns)).alias(
            "others"
        ),
    )


def _restore_passthrough_columns(
    result: DataFrame, docs: DataFrame, edited: Column | None = None
) -> DataFrame:
    """Restore the columns of ``docs``. If ``n_chars`` is present, recompute it for rows where ``edited`` is true."""
    if edited is not None and (dtype := dict(docs.dtypes).get("n_chars")):
        n_chars = F.when(edited, F.length("text").cast(dtype)).otherwise(
            F.col("others.n_chars")
        )
        result = result.withColumn(
            "others", F.col("others").withField("n_chars", n_chars)
        )
    return result.select("doc_id", "text", "others.*").select(
        *_quote_identifiers(docs.columns)
    )


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, including null texts. The model is trained on the labels in ``sf_dir``."""
    model = fit_quality_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return _restore_passthrough_columns(
        score_quality(_wrap_passthrough_columns(docs), model).filter("kept"), docs
    )


def remove_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that also occur in a document with a lower id, and update ``n_chars``. No rows are dropped."""
    return _restore_passthrough_columns(
        dedup_lines(_wrap_passthrough_columns(docs)),
        docs,
        edited=F.col("n_dropped") > 0,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingles, linked by Jaccard similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and update ``n_chars``. No rows are dropped."""
    return _restore_passthrough_columns(
        mask_secrets(_wrap_passthrough_columns(docs)),
        docs,
        edited=F.col("n_secrets") > 0,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its ``token_ids``, checksum and sequence offset."""
    pieces = tokenize_into_pieces(
        docs.select("doc_id", "text"), get_tokenizer_path(TOKENIZER), SEQUENCE_TOKENS
    )
    packed = pack(pieces, SEQUENCE_TOKENS).withColumn("ids_crc32", F.crc32("token_ids"))
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


def _check_or_record_lineage(
    spark: SparkSession, stage_dir: str, lineage: dict
) -> None:
    """Record a stage's lineage, or raise if it differs from the lineage already recorded for ``stage_dir``."""
    lineage_path = f"{stage_dir}.json"
    if not exists(spark, lineage_path):
        write_text_file_atomic(spark, lineage_path, json.dumps(lineage))
    elif json.loads(read_text_file(spark, lineage_path)) != lineage:
        raise ValueError(
            f"{stage_dir} was made from other input files or by other stages. Choose a new output folder."
        )


def run_stages(
    spark: SparkSession,
    sf_dir: str,
    stages: Sequence[tuple[str, Stage]],
    output_dir: str | None = None,
) -> DataFrame:
    """Run stages on the ``documents`` table. Each stage writes Parquet to ``output_dir`` for the next one to read.

    Rerunning with the same ``output_dir`` resumes after the last completed stage, and raises an error if the files of
    ``documents`` or ``labels``, or the names of earlier stages, have changed. Without ``output_dir``, results are kept
    in the shared staging directory until the process exits.
    """
    output_dir = output_dir or new_staging_path(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    inputs = {
        table: describe_files(spark, sf_dir, table) for table in ("documents", "labels")
    }
    for index, (name, stage) in enumerate(stages, 1):
        stage_dir = f"{output_dir}/{index}-{name}"
        _check_or_record_lineage(
            spark,
            stage_dir,
            {**inputs, "stages": [stage_name for stage_name, _ in stages[:index]]},
        )
        if not glob(spark, f"{stage_dir}/*/_SUCCESS"):
            stage(spark, docs, sf_dir).write.parquet(
                f"{stage_dir}/attempt-{len(glob(spark, f'{stage_dir}/*')) + 1}"
            )
        docs = spark.read.parquet(
            glob(spark, f"{stage_dir}/*/_SUCCESS")[0].getPath().getParent().toString()
        )
    return docs
