"""Tests for CSV ingestion. All input lines are synthetic, and many are intentionally malformed."""

import gzip
import random
from itertools import product
from pathlib import PurePosixPath

import pytest
from pyspark.sql import functions as F

from marque.functions.delimited import split_fields, unquote
from marque.jobs.preparation import extract_data, read_source
from marque.operators.imputation import fill_in_order
from marque.schemas import RECORD_SCHEMA, RECORD_COLUMNS
from marque.session import spark_settings
from marque.sources.csv_files import read_lines, write_csv
from marque.sources.tables import create_local_dataframe
from tests.support import assert_same_rows, table


def parse_expected_fields(line):
    """Parse a CSV line into fields one character at a time, returning None if its quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if character == "," and state != "quoted":
            fields.append("")
            state = "start"
        elif character != '"':
            if state == "closed":
                return None
            fields[-1] += character
            state = "plain" if state == "start" else state
        elif state == "plain":
            return None
        else:
            fields[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
    return None if state == "quoted" else fields


def test_split_fields_matches_reference_parser_for_all_short_lines(spark):
    lines = [
        "".join(characters)
        for length in range(8)
        for characters in product('a,"', repeat=length)
    ]
    fields_col = F.transform(split_fields(F.col("line")), unquote)
    parsed_df = create_local_dataframe(spark, zip(lines), "line string").select(
        "line", fields_col
    )
    assert_same_rows(parsed_df, [(line, parse_expected_fields(line)) for line in lines])


def test_lines_are_parsed_using_per_file_headers(spark, workspace):
    lines = [
        ("a", 1, "year,vin,note,model,make,body"),
        ("a", 2, '2014.0,V1,ignored,"An,vo",NA,007'),
        ("a", 3, "MY16, V2"),
        ("a", 4, "1,2,3,4,5,6,7"),
        ("b", 7, "vin,make,model,year,body"),
        ("b", 8, ""),
        ("b", 9, 'V3,"open'),
    ]
    extract_data(workspace, table(spark, "feed_lines", lines))
    loaded_df = workspace.raw_records().select(*RECORD_COLUMNS)
    assert_same_rows(
        loaded_df, [("V1", None, "An,vo", 2014, "007"), (" V2", None, None, None, None)]
    )
    assert_same_rows(workspace.rejected_lines(), [lines[3], lines[6]])

    extract_data(workspace, table(spark, "feed_lines", lines[:2]))
    assert workspace.raw_records().count() == 1
    assert workspace.rejected_lines().isEmpty()


def test_record_ids_follow_file_and_line_order(spark, workspace, tmp_path):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "b.csv").write_text("vin,model\nV,\nV,C\nV,")
    (tmp_path / "files" / "a.csv").write_text("vin,model\nV,A\nV,\n\nV,B")
    extract_data(workspace, read_lines(spark, str(tmp_path / "files")))
    imputed_models = dict(
        fill_in_order(workspace.raw_records()).select("record_id", "model").collect()
    )
    assert [model for _, model in sorted(imputed_models.items())] == list("AABBCC")


def parse_expected_records(lines):
    """Return ``(first_line, last_line, text)`` for each record. A record continues while a quoted field is open."""
    records, first_line = [], 1
    for last_line in range(1, len(lines) + 1):
        text = "\n".join(lines[first_line - 1 : last_line])
        if parse_expected_fields(text + '"') is None:
            records.append((first_line, last_line, text))
            first_line = last_line + 1
    return (
        records + [(first_line, len(lines), lines[first_line - 1])]
        if first_line <= len(lines)
        else records
    )


def test_multiline_records_match_reference_parser_across_chunk_boundaries(
    spark, workspace, tmp_path, monkeypatch
):
    monkeypatch.setattr("marque.operators.multiline.LINES_PER_STRETCH", 3)
    rng, expected = random.Random(0), []
    for file_name in (f"{number}.csv" for number in range(30)):
        lines = ["".join(rng.choices('a,"', k=rng.randrange(4))) for _ in range(60)]
        (tmp_path / file_name).write_text("\n".join(lines) + "\n")
        expected += [(file_name, *record) for record in parse_expected_records(lines)]
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        records_df = read_source(workspace, str(tmp_path), multiline=True)
    actual_df = records_df.select(
        F.substring_index("file_name", "/", -1), "line_no", "last_line", "line"
    )
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("record_end", ["\n", "\r\n"])
def test_quoted_fields_preserve_line_breaks(workspace, tmp_path, record_end):
    records = [
        '"a\nnote",vin,model',
        ',V1,"two\n\nlines"',
        "",
        '"x\ny",V2,"a\r\n""b""\rc"',
        ',"V\n3",,',
        ",V4,NA",
    ]
    (tmp_path / "a.csv").write_bytes((record_end.join(records) + record_end).encode())
    extract_data(
        workspace, read_source(workspace, str(tmp_path / "a.csv"), multiline=True)
    )
    assert_same_rows(
        workspace.raw.read().select("line_no", "last_line", "status", "vin", "model"),
        [
            (1, 2, "header", None, None),
            (3, 5, "loaded", "V1", "two\n\nlines"),
            (6, 6, "empty", None, None),
            (7, 9, "loaded", "V2", 'a\r\n"b"\rc'),
            (10, 11, "rejected", None, None),
            (12, 12, "loaded", "V4", None),
        ],
    )


def test_reading_raw_zone_before_load_raises(workspace):
    with pytest.raises(LookupError):
        workspace.raw_records()


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [f"line {n}" * (n % 4) for n in range(1, 400)]
    (tmp_path / "large.csv").write_text("\n".join(lines) + "\n")
    (tmp_path / "windows.csv").write_bytes("\r\n".join(lines[:3]).encode("utf-8-sig"))
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress("\n".join(lines[:2]).encode())
    )
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        rows = read_lines(spark, str(tmp_path)).collect()
    line_counts = {"large.csv": len(lines), "windows.csv": 3, "packed.csv.gz": 2}
    assert_same_rows(
        [
            (PurePosixPath(file_name).name, line_no, line)
            for file_name, line_no, line in rows
        ],
        [
            (name, *numbered_line)
            for name, count in line_counts.items()
            for numbered_line in enumerate(lines[:count], 1)
        ],
    )


def test_csv_round_trip_preserves_records(spark, workspace, tmp_path):
    records = [
        (" V1 ", 'say "hi"', "a,b", 14, "back\\slash"),
        ("V🚗", None, "335", None, None),
    ]
    write_csv(
        create_local_dataframe(spark, records, RECORD_SCHEMA), str(tmp_path / "files")
    )
    extract_data(workspace, read_lines(spark, str(tmp_path / "files")))
    assert_same_rows(workspace.raw_records().select(*RECORD_COLUMNS), records)
