"""Streaming jobs and incremental merges match batch results regardless of arrival order, batching and restarts."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from riskframe import execution
from riskframe.models.serving import NoProductionModelError
from riskframe.operators import upkeep
from riskframe.plans import incremental
from riskframe.queries import features, streams
from riskframe.queries.inputs import location, table
from riskframe.sources import exports
from riskframe.sources.revisions import RevisionTable
from riskframe.sources.small import create_small_df
from riskframe.streaming import files, requests, runner, transactions
from tests import awkward
from tests.comparing import assert_matches_sql, assert_rows_equal

PARTS = 4


@pytest.fixture
def inbox(tmp_path) -> str:
    (tmp_path / "inbox").mkdir()
    return f"{tmp_path}/inbox"


@pytest.fixture
def output(tmp_path) -> str:
    return f"{tmp_path}/output"


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, monkeypatch) -> None:
    if request.param == "shuffle":
        monkeypatch.setattr(execution, "MAX_BROADCAST_BYTES", 0)


@pytest.fixture
def run_roughly(spark, awkward_data, inbox, tiny_slices, monkeypatch):
    """Yield a runner that streams a table in micro-batches, with restarts and crashes before and after a commit."""
    original_commit = RevisionTable.commit

    def crash_before_commit(*args):
        raise InterruptedError

    def crash_after_commit(*args):
        original_commit(*args)
        raise InterruptedError

    def run_stream(
        table_name, start_query, crashes=(crash_before_commit, crash_after_commit)
    ):
        arrow_table = pq.read_table(location(awkward_data, table_name))
        for part in range(PARTS):
            pq.write_table(
                arrow_table.take(list(range(part, len(arrow_table), PARTS))),
                f"{inbox}/{part}.parquet",
            )
            if part == 0:
                start_query().awaitTermination()
        for failing_commit in crashes:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="InterruptedError"
            ):
                patch.setattr(RevisionTable, "commit", failing_commit)
                start_query().awaitTermination()
        start_query().awaitTermination()

    spark.conf.set(runner.FILES_PER_BATCH_SETTING, "1")
    yield run_stream
    spark.conf.unset(runner.FILES_PER_BATCH_SETTING)


def test_export_stream_matches_batch(spark, awkward_data, inbox, output, run_roughly):
    run_roughly(
        "export_files", lambda: files.stream_exports(spark, inbox, output, packed=True)
    )
    exports_df = table(spark, awkward_data, "export_files")
    assert_rows_equal(
        files.read_loaded(spark, output), exports.parse_transactions(exports_df)
    )
    parsed_df = exports.parse(exports.packed_lines(exports_df))
    assert_rows_equal(
        files.read_quarantined(spark, output), exports.select_quarantined(parsed_df)
    )


def test_running_stream_ingests_new_csv_files(
    spark, awkward_data, inbox, output, tmp_path
):
    query = files.stream_exports(spark, inbox, output, interval="1 second")
    try:
        for copy_no in range(2):
            for file_no, content in enumerate(awkward.FILE_CONTENTS):
                (tmp_path / "upload").write_bytes(content.encode())
                (tmp_path / "upload").rename(Path(inbox, f"{copy_no}-{file_no}.csv"))
            query.processAllAvailable()
    finally:
        query.stop()
    expected_df = exports.parse_transactions(table(spark, awkward_data, "export_files"))
    assert_rows_equal(
        files.read_loaded(spark, output).drop("file_id"), expected_df.drop("file_id")
    )


def test_hourly_volume_stream_matches_sql(
    spark, awkward_data, inbox, output, run_roughly
):
    run_roughly(
        "new_transactions", lambda: transactions.stream_volume(spark, inbox, output)
    )
    assert_matches_sql(
        transactions.read_volume(spark, output),
        streams.STREAM_HOURLY_VOLUME_SQL,
        awkward_data,
    )


def test_behavior_stream_matches_sql(
    spark, awkward_data, inbox, output, run_roughly, either_join
):
    run_roughly(
        "new_transactions", lambda: transactions.stream_behavior(spark, inbox, output)
    )
    assert_matches_sql(
        transactions.read_behavior(spark, output),
        streams.STREAM_BEHAVIOR_FEATURES_SQL,
        awkward_data,
    )


def test_customer_risk_stream_matches_sql(
    spark, awkward_data, inbox, output, run_roughly, either_join
):
    history_path = location(awkward_data, "raw_transactions")
    versions_path = location(awkward_data, "model_versions")
    run_roughly(
        "new_transactions",
        lambda: transactions.stream_customer_risk(
            spark, inbox, history_path, versions_path, output
        ),
    )
    assert_matches_sql(
        transactions.read_customer_risk(spark, output),
        streams.STREAM_CUSTOMER_RISK_SQL,
        awkward_data,
    )


def test_scoring_stream_matches_sql(spark, awkward_data, inbox, output, run_roughly):
    versions_path = location(awkward_data, "model_versions")
    run_roughly(
        "score_requests",
        lambda: requests.stream_scores(spark, inbox, versions_path, output),
        crashes=(),
    )
    responses_df = requests.read_responses(spark, output)
    assert_matches_sql(
        responses_df.drop("received_at", "reason", "body"),
        streams.SCORE_REQUEST_STREAM_SQL,
        awkward_data,
    )
    assert_rows_equal(
        responses_df.filter("body = '{}'").select("status", "reason").distinct(),
        [("rejected", "missing_field")],
    )


def test_monitor_stream_matches_sql(
    spark, awkward_data, inbox, output, run_roughly, either_join
):
    versions_path = location(awkward_data, "model_versions")
    run_roughly(
        "score_requests",
        lambda: requests.stream_monitor(spark, inbox, versions_path, output),
    )
    assert_matches_sql(
        requests.read_monitor(spark, output),
        streams.STREAM_REQUEST_MONITOR_SQL,
        awkward_data,
    )


def test_scoring_does_not_start_without_a_production_model(
    spark, awkward_data, inbox, output, tmp_path
):
    versions_path = f"{tmp_path}/versions"
    table(spark, awkward_data, "model_versions").filter(
        "stage != 'Production'"
    ).write.parquet(versions_path)
    for start_query in (requests.stream_scores, requests.stream_monitor):
        with pytest.raises(NoProductionModelError):
            start_query(spark, inbox, versions_path, output)


@pytest.mark.parametrize(
    ("merge", "query"),
    [
        (incremental.merge_rfm, features.rfm_incremental_upsert),
        (incremental.merge_behavior, features.behavior_incremental_merge),
    ],
)
def test_merge_is_idempotent_across_source_paths(
    spark, awkward_data, output, tmp_path, merge, query
):
    table(spark, awkward_data, "new_transactions").repartition(3).write.parquet(
        f"{tmp_path}/copy"
    )
    for source in (
        location(awkward_data, "raw_transactions"),
        location(awkward_data, "new_transactions"),
    ):
        merge(spark, source, output)
    merged_df = merge(spark, f"{tmp_path}/copy", output)
    assert_rows_equal(
        merged_df.drop("delivery_no"), query(spark, awkward_data).drop("origin")
    )


@pytest.mark.parametrize(("sliced", "expected"), [(False, 2), (True, 3)])
def test_merge_scans_input_twice_plus_once_for_hot_keys(
    spark, awkward_data, request, scans, sliced, expected
):
    if sliced:
        request.getfixturevalue("tiny_slices")
    merged_df = features.behavior_incremental_merge(spark, awkward_data)
    assert (
        len(scans[location(awkward_data, "raw_transactions")])
        == max(map(len, scans.values()))
        == expected
    )
    assert_matches_sql(merged_df, features.BEHAVIOR_INCREMENTAL_MERGE_SQL, awkward_data)


def test_merge_handles_nulls_duplicates_and_empty_batch(
    spark, output, tmp_path, tiny_slices
):
    schema = "row_no bigint, customerid string, transactionstarttime string, value double, productcategory string"
    duplicate_row = (1, "a", "2018-01-05", 1.0, "tv")
    null_customer_row = (2, None, "2018-01-01", 5.0, "tv")
    history = [
        duplicate_row,
        duplicate_row,
        null_customer_row,
        (3, "a", None, 2.0, None),
        (4, "", "junk", None, None),
    ]
    for batch_no, rows in enumerate(
        [history, [], [(1, "a", "2018-01-02", 3.0, "tv"), null_customer_row]]
    ):
        source = awkward.write_table(tmp_path / f"{batch_no}.parquet", schema, rows)
        merged_df = incremental.merge_behavior(spark, source, output)
    assert_rows_equal(
        merged_df,
        [
            (2, 1, "a", None, 1.0, 1),
            (0, 1, "a", 3, -1.0, 1),
            (0, 3, "a", None, 0.0, 2),
            (0, 4, "", None, None, 1),
            *((delivery_no, 2, None, None, None, None) for delivery_no in (0, 2)),
        ],
    )


def test_small_batch_prunes_files_by_bucket_and_month(spark, output):
    def make_batch_df(rows):
        schema = "row_no long, customerid string, transactionstarttime timestamp_ntz, productcategory string"
        return create_small_df(spark, [(*row, "tv") for row in rows], schema)

    state_table = RevisionTable(
        spark,
        output,
        ["row_no"],
        bucket_by="customerid",
        partition_by=[upkeep.NEEDED_UNTIL],
    )
    history = [
        (10 * i + month, f"c{i}", datetime(2018, month, 1))
        for i in range(40)
        for month in range(1, 7)
    ]
    state_table.commit(
        "history", upkeep.compute_sequence_upserts(state_table, make_batch_df(history))
    )

    # Corrupt every file except the one with the customer's latest row, so any unpruned read fails.
    part_files = list(Path(output).rglob("*.parquet"))
    for part_file in part_files:
        if 76 not in pq.ParquetFile(part_file).read()["row_no"].to_pylist():
            part_file.write_bytes(b"unreadable")
    upserts_df = upkeep.compute_sequence_upserts(
        state_table, make_batch_df([(999, "c7", datetime(2018, 7, 3))])
    )
    assert len(part_files) > 30
    assert_rows_equal(
        upserts_df.select("row_no", "days_since_last", "category_change_count"),
        [(76, 31, 1), (999, 32, 1)],
    )


def test_with_state_partitions_inherits_config_without_modifying_parent_session(spark):
    job_session = runner.with_state_partitions(spark, 3)
    assert [
        session.conf.get("spark.sql.shuffle.partitions")
        for session in (job_session, spark)
    ] == ["3", "8"]
    assert job_session.conf.get("spark.sql.session.timeZone") == spark.conf.get(
        "spark.sql.session.timeZone"
    )


def test_with_state_partitions_tolerates_spark_context_config(spark):
    session = spark.newSession()
    session._jsparkSession.sessionState().conf().setConfString(
        "spark.cleaner.periodicGC.interval", "7min"
    )
    session.conf.set(runner.FILES_PER_BATCH_SETTING, "5")
    assert (
        runner.with_state_partitions(session, 3).conf.get(
            runner.FILES_PER_BATCH_SETTING
        )
        == "5"
    )
