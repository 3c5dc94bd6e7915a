"""End-to-end tests for the CLI jobs, with CSV files passed between stages."""

import csv
import json

import pytest

from riskframe import cli
from riskframe.queries import profiling
from riskframe.queries.inputs import location, table
from riskframe.sources.tables import write_csv
from tests.comparing import assert_matches_sql, assert_rows_equal

AMOUNT_CHARTS = ["amount_histogram", "amount_density", "amount_box_stats"]


def run(*args) -> int:
    return cli.main([str(arg) for arg in args])


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        run(job, "--help")
    assert "_path" in capsys.readouterr().out


def test_missing_input_and_missing_columns_report_errors(
    spark, awkward_data, tmp_path, capsys
):
    assert run("activity", tmp_path / "absent.csv", tmp_path / "out") == 1
    assert "No input at" in capsys.readouterr().err
    assert run("activity", location(awkward_data, "orders"), tmp_path / "out") == 1
    assert "lacks required columns: customerid, fraudresult" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        ("profile", ["category_counts", "correlation_matrix", *AMOUNT_CHARTS]),
        ("activity", ["dataset_overview", "hourly_volume"]),
    ],
)
def test_report_overwrites_previous_output(spark, awkward_data, tmp_path, job, tables):
    for source in ("new_transactions", "raw_transactions"):
        assert run(job, location(awkward_data, source), tmp_path) == 0
    for name in tables:
        expected_sql = getattr(profiling, f"{name.upper()}_SQL")
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/{name}"), expected_sql, awkward_data
        )


def test_pipeline_runs_end_to_end_with_intermediate_csv(spark, awkward_data, tmp_path):
    write_csv(
        table(spark, awkward_data, "raw_transactions").drop("row_no"),
        f"{tmp_path}/data.csv",
    )
    features_dir = tmp_path / "features"
    labels_dir = tmp_path / "labels"
    models_dir = tmp_path / "models"
    assert (
        run(
            "features",
            tmp_path / "data.csv",
            features_dir,
            "--mapping-path",
            tmp_path / "mapping.txt",
        )
        == 0
    )
    with next((features_dir / "matrix.csv").glob("part-*")).open(
        newline=""
    ) as part_file:
        *header, _ = next(csv.reader(part_file))
    assert json.loads((features_dir / "shape.json").read_text()) == {
        "rows": 300,
        "columns": len(header),
    }
    mapping = (tmp_path / "mapping.txt").read_text().splitlines()
    assert mapping == [
        f"{index}: {name}".replace("\r\n", r"\r\n") for index, name in enumerate(header)
    ]

    assert run("label-matrix", features_dir / "matrix.csv", labels_dir) == 0
    assert run("train", labels_dir / "labelled.csv", models_dir, "--folds", 2) == 0
    assert (
        run("evaluate", labels_dir / "labelled", models_dir, tmp_path / "evaluation")
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/evaluation/metrics").first().roc_auc > 0.9

    for input_name in ("matrix", "matrix.csv"):
        assert (
            run(
                "score-matrix",
                features_dir / input_name,
                models_dir,
                tmp_path / f"from_{input_name}",
            )
            == 0
        )
    assert_rows_equal(
        *(
            spark.read.parquet(f"{tmp_path}/from_{input_name}/scores")
            for input_name in ("matrix", "matrix.csv")
        )
    )


def test_query_runs_by_name(spark, awkward_data, tmp_path, capsys):
    assert run("query", "hourly_volume", awkward_data, tmp_path) == 0
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/hourly_volume"),
        profiling.HOURLY_VOLUME_SQL,
        awkward_data,
    )
    assert run("query", "daily_volume", awkward_data, tmp_path) == 1
    assert "no query called daily_volume" in capsys.readouterr().err


def test_streaming_job_processes_available_data_and_stops(
    spark, awkward_data, tmp_path
):
    sources = (
        location(awkward_data, name) for name in ("score_requests", "model_versions")
    )
    assert run("stream-scores", *sources, tmp_path) == 0
    assert (
        spark.read.parquet(f"{tmp_path}/answers").count()
        == table(spark, awkward_data, "score_requests").count()
    )
