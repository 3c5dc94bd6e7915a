"""Plain CSV loads preserve all records and their order across input splits, or fail without writing output."""

import csv
import io
import random

import pytest

from riskframe.columns import MissingColumnsError
from riskframe.execution import METHOD_LIMIT_SETTING
from riskframe.operators.sampling import split_rows
from riskframe.plans.ingest import load_csv, load_exports
from riskframe.sources import tables
from riskframe.sources.plain_csv import MalformedCsvError
from riskframe.sources.tables import read_matrix
from tests.comparing import assert_rows_equal

HEADER = "TransactionId,CustomerId,TransactionStartTime,Value,FraudResult\n"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def small_splits(spark, tiny_slices):
    spark.conf.set(MAX_PARTITION_BYTES_KEY, "700")
    yield
    spark.conf.unset(MAX_PARTITION_BYTES_KEY)


def test_multiline_records_across_splits_are_numbered_in_file_order(
    spark, tmp_path, small_splits
):
    rng = random.Random(0)
    # Synthetic text, intentionally garbled.
    notes = [
        "x"
        + "".join(rng.choices(['"', ",", "\n", "\r\n", "é", "y"], k=rng.randrange(9)))
        for _ in range(600)
    ]
    notes[100] = "long\n" * 500
    rows = [(note, row_no % 2) for row_no, note in enumerate(notes)]
    for name, file_rows, line_ending in (
        ("b", rows[400:], "\n"),
        ("a", rows[:400], "\r\n"),
        ("ab", [], "\n"),
    ):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_ending).writerows(
            [("note", "is_high_risk"), *file_rows[:9], (), *file_rows[9:]]
        )
        (tmp_path / f"{name}.csv").write_bytes(buffer.getvalue().encode())

    small_splits_df = read_matrix(spark, str(tmp_path))
    assert_rows_equal(
        small_splits_df, [(row_no, *row) for row_no, row in enumerate(rows)]
    )
    spark.conf.unset(MAX_PARTITION_BYTES_KEY)
    assert_rows_equal(
        split_rows(read_matrix(spark, str(tmp_path))).test,
        split_rows(small_splits_df).test,
    )


def test_load_scans_files_once_and_fully_scans_staged_lines_twice(
    spark, tmp_path, scans
):
    source = tmp_path / "in.csv"
    source.write_text(HEADER + 't,"two\nlines",2018-11-15,1,0\nt,c,2018-11-15,2,0\n')
    load_csv(spark, str(source), f"{tmp_path}/out")
    file_scans, line_scans, *_ = scans.values()
    assert len(file_scans) == 1
    assert [
        "EqualTo(ends_split,true)" in pushed_filters for pushed_filters in line_scans
    ] == [True, False, False]


@pytest.mark.parametrize("split_bytes", ["7", "700"])
def test_handles_blank_duplicate_and_short_records_at_split_boundaries(
    spark, tmp_path, small_splits, split_bytes
):
    spark.conf.set(MAX_PARTITION_BYTES_KEY, split_bytes)
    header = '"a long\n\nname",note'
    (tmp_path / "a.csv").write_bytes(
        ("\n" * 20 + f'{header}\r\nx,y\nx,y\n,\n\r\nNA\n"\n\n",""""\n\n').encode()
    )
    (tmp_path / "b.csv").write_text("")
    (tmp_path / "c.csv").write_text("\n\n")
    (tmp_path / "d.csv").write_text(header)
    (tmp_path / "e.csv").write_text(f'{header}\nx,"y\nz"')
    df = read_matrix(spark, str(tmp_path))
    expected_records = [
        ("x", "y"),
        ("x", "y"),
        (None, None),
        (None, None),
        ("\n\n", '"'),
        ("x", "y\nz"),
    ]
    assert df.columns == ["row_no", "a long\n\nname", "note"]
    assert_rows_equal(
        df, [(row_no, *record) for row_no, record in enumerate(expected_records)]
    )


def test_parquet_rows_and_csv_exports_are_numbered_in_file_order(
    spark, tmp_path, small_splits
):
    spark.range(900, numPartitions=2).write.option("parquet.block.size", 500).parquet(
        f"{tmp_path}/table"
    )
    assert_rows_equal(
        read_matrix(spark, f"{tmp_path}/table"), zip(range(900), range(900))
    )

    (tmp_path / "in").mkdir()
    for name, values in (("b", range(150, 200)), ("a", range(150))):
        (tmp_path / "in" / f"{name}.csv").write_text(
            HEADER + "".join(f"t,c,2018-11-15,{v},0\n" for v in values)
        )
    loaded_df = load_exports(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert_rows_equal(
        loaded_df.selectExpr("row_no", "int(value)"), zip(range(200), range(200))
    )


@pytest.mark.parametrize(
    ("faulty_lines", "complaint"),
    [
        (['t,"cut off'], "never closed"),
        (['t,"cut off', "t,c,2018-11-15,1,0", 't,"again'], "Broken quoting"),
        (['t,"c"c,2018-11-15,1,0'], "Broken quoting"),
        (["t,c,2018-11-15,1,250,0"], "More fields than the header .*1,250"),
    ],
)
def test_malformed_record_fails_load_without_writing_output(
    spark, tmp_path, faulty_lines, complaint
):
    valid_lines = ["t,c,2018-11-15,1,0"] * 100
    (tmp_path / "in.csv").write_text(
        HEADER + "\n".join([*valid_lines, *faulty_lines, *valid_lines])
    )
    with pytest.raises(MalformedCsvError, match=complaint):
        load_csv(spark, f"{tmp_path}/in.csv", f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_parsing_limits_codegen_method_size_for_jit_compilation(
    spark, tmp_path, monkeypatch
):
    original_stage, recorded_limits = tables.stage, []

    def stage_spy(parsed_df):
        recorded_limits.append(spark.conf.get(METHOD_LIMIT_SETTING))
        return original_stage(parsed_df)

    monkeypatch.setattr(tables, "stage", stage_spy)
    (tmp_path / "in.csv").write_text(HEADER + "t,,,5.\n" * 2)
    loaded_df = load_csv(spark, f"{tmp_path}/in.csv", f"{tmp_path}/out")
    assert_rows_equal(
        loaded_df, [(row_no, "t", None, None, 5.0, None) for row_no in range(2)]
    )
    assert (
        recorded_limits == ["8000"]
        and spark.conf.get(METHOD_LIMIT_SETTING, None) is None
    )


def test_load_requires_transaction_columns(spark, tmp_path):
    (tmp_path / "in.csv").write_text("TransactionId,Value\nt,1\n")
    with pytest.raises(MissingColumnsError, match="customerid"):
        load_csv(spark, f"{tmp_path}/in.csv", f"{tmp_path}/out")
