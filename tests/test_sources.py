"""Tests for table I/O, export file ingestion, shared storage and idempotent writes."""

import math
import random
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import count

from riskframe.plans.ingest import load_exports
from riskframe.sources import exports, storage, tables
from riskframe.sources.plain_csv import MalformedCsvError
from riskframe.sources.revisions import REVISION, RevisionTable
from riskframe.sources.small import TooLargeError, collect_at_most, create_small_df
from tests import awkward
from tests.comparing import assert_rows_equal


def test_csv_round_trip_preserves_text_and_double_precision(spark, tmp_path):
    rng = random.Random(0)
    # Synthetic text, intentionally garbled.
    alphabet = [
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "\\",
        "#",
        "'",
        "a",
        "é",
        "😀",
        "\ufeff",
        "\x00",
        "\u2028",
    ]
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(3000)
    ] + ["x" * 3_000_000]
    doubles = [
        math.inf,
        -math.inf,
        5e-324,
        *(rng.gauss(0, 1) * 10 ** rng.randint(-300, 300) for _ in texts),
    ]
    rows = list(zip(texts, doubles, reversed(texts)))
    df = create_small_df(spark, rows, "first string, number double, last string")
    for _ in range(2):
        tables.write_csv(df, f"{tmp_path}/out")
    assert Counter(
        map(tuple, tables.read_csv(spark, f"{tmp_path}/out", df.schema).collect())
    ) == Counter(rows)


def test_plain_csv_read_normalises_names_casts_types_and_numbers_rows(spark, tmp_path):
    source = tmp_path / "data.csv"
    source.write_text(
        "\ufeffCustomerId, Batch No ,TransactionStartTime,Value,Fee,Note\n"
        '007,1,2018-11-15T02:18:49+03:00,NA,2,"two\nlines"\n'
        "008,2,junk,5,,None\n"
    )
    df = tables.read_transactions(spark, str(source))
    assert df.columns == [
        "row_no",
        "customerid",
        "batch_no",
        "transactionstarttime",
        "value",
        "fee",
        "note",
    ]
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "string",
        "bigint",
        "string",
        "double",
        "double",
        "string",
    ]
    assert_rows_equal(
        df,
        [
            (0, "007", 1, "2018-11-15T02:18:49+03:00", None, 2.0, "two\nlines"),
            (1, "008", 2, "junk", 5.0, None, None),
        ],
    )


@pytest.mark.parametrize(("ending", "quoted"), [("\n", "\r\n"), ("\r\n", "\n")])
def test_quoted_newline_in_header_is_not_a_record_delimiter(
    spark, tmp_path, ending, quoted
):
    source = tmp_path / "matrix.csv"
    source.write_bytes(
        f'"two{quoted}lines",row_no{ending}1,7{ending}0,8{ending}'.encode()
    )
    matrix_df = tables.read_matrix(spark, str(source))
    assert matrix_df.columns == [f"two{quoted}lines", "row_no"]
    assert_rows_equal(matrix_df, [(1, 7), (0, 8)])


def test_integer_columns_accept_decimal_notation(spark, tmp_path):
    source = tmp_path / "matrix.csv"
    source.write_text("row_no,is_high_risk\n1,1.0\n2,\n3,0.5\n")
    assert_rows_equal(
        tables.read_matrix(spark, str(source)), [(1, 1), (2, None), (3, None)]
    )


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("Value,Amount\n1,2\n")
    (tmp_path / "other.csv").write_text("Amount,Value\n2,1\n")
    with pytest.raises(MalformedCsvError, match="different headers"):
        tables.read_transactions(spark, str(tmp_path))


def test_rejects_colliding_column_names(spark, tmp_path):
    source = tmp_path / "data.csv"
    source.write_text("Value,value \n1,2\n")
    with pytest.raises(ValueError, match="collide"):
        tables.read_transactions(spark, str(source))


def test_write_does_not_overwrite_non_table_paths(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            tables.write_parquet(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_rejects_overlapping_input_and_output_paths(spark, tmp_path):
    storage.require_disjoint_paths(spark, f"{tmp_path}/data", f"{tmp_path}/data2")
    with pytest.raises(ValueError, match="overlaps"):
        storage.require_disjoint_paths(
            spark, f"{tmp_path}/data", f"file:{tmp_path}/data/out"
        )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(TooLargeError):
        collect_at_most(spark.range(4), 3, "rows")


def test_csv_directory_load_matches_packed_load(spark, awkward_data, tmp_path):
    (tmp_path / "in" / "desk").mkdir(parents=True)
    for file_no, content in enumerate(awkward.FILE_CONTENTS * 2):
        (tmp_path / "in" / "desk" / f"{file_no}.csv").write_bytes(content.encode())
    csv_df = load_exports(spark, f"{tmp_path}/in", f"{tmp_path}/loose")
    packed_df = load_exports(
        spark, f"{awkward_data}/export_files.parquet", f"{tmp_path}/packed", packed=True
    )
    assert_rows_equal(
        csv_df.drop("file_id", "row_no"), packed_df.drop("file_id", "row_no")
    )
    assert packed_df.select("row_no").distinct().count() == packed_df.count() > 0


def test_large_file_handling_preserves_rows_and_row_numbers(
    spark, awkward_data, tmp_path, monkeypatch
):
    source = f"{awkward_data}/export_files.parquet"
    small_files_df = load_exports(spark, source, f"{tmp_path}/small", packed=True)
    monkeypatch.setattr(exports, "LARGE_FILE_BYTES", 100)
    assert_rows_equal(
        load_exports(spark, source, f"{tmp_path}/large", packed=True), small_files_df
    )
    assert (
        small_files_df.orderBy("row_no").collect()
        == small_files_df.orderBy("file_id", "line_no").collect()
    )


def test_quarantine_records_reasons_and_failed_strict_load_preserves_output(
    spark, awkward_data, tmp_path
):
    source = f"{awkward_data}/export_files.parquet"
    loaded_count = load_exports(spark, source, str(tmp_path), packed=True).count()
    with pytest.raises(PySparkException, match="Not a valid time: junk"):
        load_exports(spark, source, str(tmp_path), packed=True, strict_times=True)

    assert spark.read.parquet(f"{tmp_path}/transactions").count() == loaded_count
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine").filter("file_id < 8")
    assert_rows_equal(
        quarantine_df.select("file_id", "line_no", "reason"),
        [
            (2, 3, "too_many_fields"),
            *((2, line_no, "broken_quoting") for line_no in (4, 5, 6)),
            (5, None, "colliding_columns"),
            (6, None, "absent_columns"),
            (7, None, "no_header"),
        ],
    )


def test_commits_are_idempotent_and_preserved_by_compaction(spark, tmp_path):
    upsert_table = RevisionTable(spark, f"{tmp_path}/upserts", ["key"], fan_in=2)
    append_table = RevisionTable(spark, f"{tmp_path}/appends", fan_in=2)
    committed_rows = []
    for batch_no in range(6):
        changes = [(key, batch_no) for key in {batch_no, batch_no // 2, 0}]
        committed_rows += changes
        for table in (upsert_table, append_table):
            table.commit(
                f"delivery {batch_no}",
                create_small_df(spark, changes, "key int, value int"),
            )
            table.commit(
                f"delivery {batch_no // 2}",
                create_small_df(spark, [(0, -1)], "key int, value int"),
            )
        assert_rows_equal(
            upsert_table.read().drop(REVISION), dict(committed_rows).items()
        )
        assert_rows_equal(append_table.read().drop(REVISION), committed_rows)
    assert upsert_table.revision_count() == 6 and upsert_table.versions().count() < len(
        committed_rows
    )


def test_interrupted_commit_is_not_visible_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    table = RevisionTable(spark, str(tmp_path))
    table.commit("first", spark.range(2))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(storage, "write_text", lambda *args, **kwargs: 1 / 0)
        table.commit("second", spark.range(3))
    assert table.read().count() == 2
    table.commit("second", spark.range(3))
    assert_rows_equal(table.read().groupBy(REVISION).agg(count("*")), [(0, 2), (1, 3)])
