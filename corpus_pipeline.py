"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py TABLES OUTPUT

TABLES contains ``documents.parquet`` and ``labels.parquet``. Each stage writes its result under OUTPUT. A rerun
resumes after the last completed stage, provided that the input files have not changed.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from marque.llm import stages
from marque.session import build_session

STAGES = [
    ("quality_rules", stages.filter_by_quality),
    ("line_dedup", stages.remove_duplicate_lines),
    ("near_dedup", stages.remove_near_duplicates),
    ("secret_scan", stages.redact_secrets),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages and return the packed chunks of the filtered, cleaned documents."""
    return stages.run_stages(spark, sf_dir, STAGES, output_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate, tokenize and pack a corpus."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for the result of each stage")
    args = parser.parse_args()
    with build_session() as spark:
        print(f"{run(spark, args.tables, args.output).count()} pieces are packed.")


if __name__ == "__main__":
    main()
