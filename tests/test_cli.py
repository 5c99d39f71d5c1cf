"""End-to-end CLI tests, from a synthetic source file to predictions and exports."""

import csv

import pytest

from marque import cli
from tests.awkward import CUTOFF, write_part_file
from tests.support import assert_same_rows, make_learnable_pairs

# Map the synthetic model names to aliases recognized by the built-in label mappings.
MODEL_ALIASES = {"Anvo": "S5", "Belto": "X5", "Cirra": "A6"}
FAST_TRAINING_ARGS = ("--depth", 2, "--iterations", 1)


@pytest.fixture
def marque(spark, workspace, capsys):
    def run(command, *args):
        workspace_args = [] if command == "query" else ["--workspace", workspace.root]
        cli.run(
            spark,
            cli.build_parser().parse_args([command, *map(str, args), *workspace_args]),
        )
        return capsys.readouterr().out.strip()

    return run


@pytest.fixture
def source(tmp_path):
    lines = [
        f"{vin},Audi,{MODEL_ALIASES[model]},2014.0,"
        for _, vin, model in make_learnable_pairs(90)
    ]
    (tmp_path / "source").mkdir()
    (tmp_path / "source" / "a.csv").write_text(
        "\n".join(["vin,make,model,year,body", *lines, "V1,,A4", "V1,,A5"])
    )
    return tmp_path / "source"


def read_csv_files(directory):
    return [
        row
        for path in directory.glob("*.csv")
        for row in csv.DictReader(path.read_text().splitlines())
    ]


def test_individual_commands_run_end_to_end(marque, workspace, source, tmp_path):
    marque("extract-data", "--source", source)
    marque("validate-data")
    marque("preprocess-labels")
    run_id = marque(
        "optimize-train-model",
        *FAST_TRAINING_ARGS,
        "--experiment-name",
        "by hand",
        "--keep-vins-together",
    )
    assert workspace.runs.run(run_id).folds.group == "vin"
    assert "by hand" in marque("list-runs")
    assert (
        marque("predict-vehicle-model", "--vin", "QVEYYY7T1", "--run-id", run_id)
        == "X Series"
    )

    write_part_file(
        tmp_path,
        "predict_requests",
        [(1, CUTOFF, '{"vins": [{"vin": "QVEYYY9H"}, {"vin": "QVEYYY6P"}]}')],
        0,
    )
    marque("answer-requests", "--requests", tmp_path / "predict_requests.parquet")
    marque(
        "stream", "score-requests", "--source", tmp_path / "predict_requests.parquet"
    )
    assert workspace.scored_items.read().count() == 2
    marque("export", "responses", "--output", tmp_path / "responses")
    assert [row["predictions"] for row in read_csv_files(tmp_path / "responses")] == [
        '["A6","A5"]'
    ]
    marque("export", "bad", "--output", tmp_path / "bad")
    assert sorted(row["model"] for row in read_csv_files(tmp_path / "bad")) == [
        "A4",
        "A5",
    ]


def test_commands_accept_multiple_labels(marque, workspace, source):
    marque("extract-data", "--source", source, "--multiline")
    marque("validate-data")
    marque("preprocess-labels", "--labels", "make", "year")
    assert workspace.training("make").exists() and workspace.training("year").exists()
    output_lines = marque(
        "prepare-and-train", "--labels", "model", "year", "body", *FAST_TRAINING_ARGS
    ).splitlines()
    assert_same_rows(
        workspace.runs.runs().select("label_name", "run_id"),
        map(str.split, output_lines),
    )
    assert (
        marque("predict-vehicle-model", "--vin", "QVEYYY7T1", "--label", "year")
        == "2014"
    )
    assert len(output_lines) == 2


def test_run_all_stops_at_stage_and_completes_on_rerun(marque, workspace, source):
    marque("run-all", "--source", source, "--stop", "validate")
    assert not workspace.training("model").exists()
    marque("run-all", "--source", source, *FAST_TRAINING_ARGS, "--no-shuffle")
    assert {
        row.prediction for row in workspace.predictions("model").read().collect()
    } == {"A5", "A6", "X Series"}


def test_publishes_training_table_from_batch_or_streamed_records(
    marque, workspace, tmp_path
):
    records_path = tmp_path / "vin_records.parquet"
    write_part_file(
        tmp_path, "vin_records", [(1, "V1", "BMW", "335"), (2, "V2", "BMW", None)], 0
    )
    marque("merge-delivery", "--delivery", records_path)
    write_part_file(
        tmp_path, "vin_records", [(3, "V1", "BMW", "X1"), (4, "V3", "BMW", "i3")], 1
    )
    marque("stream", "training-table", "--source", records_path)

    marque("publish-training")
    assert workspace.training("model").read().collect() == [("V1", "3 Series", 1)]
    marque("publish-training", "--streamed")
    assert workspace.training("model").read().collect() == [("V3", "i", 1)]


@pytest.mark.parametrize(
    ("job", "table", "rows"),
    [
        ("distinct-records", "seen_records", 2),
        ("conflict-watch", "flagged_vins", 1),
        ("daily-counts", "daily_counts", 1),
    ],
)
def test_streaming_jobs_write_expected_row_counts(
    marque, workspace, tmp_path, job, table, rows
):
    records = [
        (n, "V1", "Audi", model, None, None, CUTOFF)
        for n, model in enumerate(["A4", "A4", "A5"])
    ]
    write_part_file(tmp_path, "vin_records", records, 0)
    marque("stream", job, "--source", tmp_path / "vin_records.parquet")
    assert getattr(workspace, table).read().count() == rows


def test_streaming_extract_loads_raw_zone(marque, workspace, source):
    marque("stream", "extract", "--source", source, "--files-per-batch", 1)
    assert workspace.raw_records().count() == 92


def test_query_prints_results_or_writes_parquet(spark, marque, folders, tmp_path):
    assert "has_conflicts" in marque(
        "query", "validation_summary", "--tables", folders["sf0.001"]
    )
    marque(
        "query",
        "training_set_funnel",
        "--tables",
        folders["sf0.001"],
        "--output",
        tmp_path / "funnel",
    )
    assert spark.read.parquet(str(tmp_path / "funnel")).count() == 5
