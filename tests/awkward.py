"""Small test tables covering edge cases. All data, including malformed text, is synthetic."""

import json
import math
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskframe.operators.requests import REQUEST_SCHEMA
from riskframe.sources.exports import FILE_SCHEMA
from riskframe.streaming.runner import RAW_TRANSACTION_SCHEMA

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

FEATURES = (
    "num__amount",
    "num__recency",
    "num__frequency",
    "num__monetary",
    "behavioral__value_zscore",
)
_MATRIX_SCHEMA = "row_no bigint, " + ", ".join(f"{name} double" for name in FEATURES)

_NON_FINITE = (None, math.nan, math.inf, -math.inf)
_EDGE_CASE_TIMES = (
    None,
    "",
    "  ",
    "pending",
    "2018-02-30",
    "2018-05-04T24:00:00",
    "2018-05-04T10:00",
    "2018-05-04Z",
    "2018-05-04\n",
    "0000-01-01",
    "2018-03-11T02:30:00",
    "2018-11-04 01:30:00.5-05:00",
    " 2018-11-16T02:00:00Z ",
    "2018-06-01",
)
_CATEGORIES = (
    "a",
    "a",
    "a",
    "b",
    "A",
    "a ",
    "",
    "NA",
    "nan",
    "x.y`z",
    '12" tv, flat',
    "two\r\nlines",
    "é",
    "😀",
    None,
)

_HEADER = "TransactionId,CustomerId,TransactionStartTime,Value,FraudResult"
FILE_CONTENTS = (
    f"{_HEADER}\nT1,C1,2018-03-11T02:30:00Z,10,0\nT1,C1,2018-03-11T02:30:00Z,10,0\n\nT2,C2,junk,1e3,1",
    f'\ufeff{_HEADER}\r\nT3,"C,3",2018-05-01,"1,250",+1\r\nT4,"say ""hi""",NA, 7 ,2147483648\r\n\r\n',
    f'{_HEADER}\nT5,C1\nT6,C1,2018-05-02,5,0,extra\nT7,C"1,2018-05-02,5,0\nT8,"cut off\n"T9"x,C1\n ,"",,1e999,1.0\n,',
    ' VALUE ,"Agent Note",\tFraudResult ,customerid,transactionid,transactionstarttime,Amount,\n'
    f'99999999999999999999,"{"long, " * 20_000}",0,null,T10,2018-12-01 00:00:00,.5,\n3,None,0,C1,T11,2018-01-01,5.,x\r',
    f"{_HEADER},Unused",
    f"{_HEADER},value \nT12,C1,2018-05-02,5,0,5",
    "Transaction Id,CustomerId\nT13,C1",
    'Transaction"Id,CustomerId\nT14,C1',
    f"\n{_HEADER}\n",
    '""',
    "\ufeff",
    "",
)

_VALID_JSON_FIELDS = '"recency": 30, "frequency": 5, "monetary": 1000'
_EDGE_CASE_BODIES = (
    None,
    "",
    "null",
    "{}",
    f"[{{{_VALID_JSON_FIELDS}}}]",
    f"{{{_VALID_JSON_FIELDS}}} trailing",
    f"{{{_VALID_JSON_FIELDS}}}, {{{_VALID_JSON_FIELDS}}}",
    f"{{{_VALID_JSON_FIELDS}",
    f' \n{{{_VALID_JSON_FIELDS}, "note": {{"recency": "x"}}}}\t',
    f'{{{_VALID_JSON_FIELDS}, "recency": null}}',
    f'{{"recency": "x", {_VALID_JSON_FIELDS}}}',
    f"{{{_VALID_JSON_FIELDS}}}".replace('"', "'"),
    '{"Recency": 30, "frequency": 5, "monetary": 1000}',
    '{"recency": " 30 ", "frequency": "+5", "monetary": "1E3"}',
    '{"recency": true, "frequency": 5, "monetary": 1000}',
    '{"recency": "30d", "frequency": [5], "monetary": null}',
    '{"recency": 1e308, "frequency": -1e308, "monetary": 0}',
    '{"recency": "1e999", "frequency": 5, "monetary": 1000}',
)


def write_table(path: Path, schema: str, rows: Iterable[Sequence]) -> str:
    """Write `rows` as one Parquet file."""
    fields = [column.split() for column in schema.split(", ")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        path,
    )
    return str(path)


def _maybe_non_finite(rng: random.Random, value: float) -> float | None:
    return rng.choice(_NON_FINITE) if rng.random() < 0.1 else value


def generate_transactions(count: int, seed: int) -> list[tuple]:
    """Generate skewed raw transactions: about 40% belong to one customer, and many have tied or missing timestamps."""
    rng, rows = random.Random(seed), []
    for row_no in rng.sample(range(-count, 3 * count), count):
        customer = rng.choices(
            [
                "hot",
                None,
                "",
                "HOT",
                "steady",
                "timeless",
                "valueless",
                f"c{seed * rng.randrange(12)}",
            ],
            [40, 10, 2, 2, 3, 2, 2, 39],
        )[0]
        valid_time = datetime(2018, 3, 1) + timedelta(
            hours=rng.randrange(6000 + 300 * seed)
        )
        time = rng.choices(
            [
                valid_time.isoformat(),
                "2018-07-01T12:00:00",
                rng.choice(_EDGE_CASE_TIMES),
            ],
            [5, 2, 3],
        )[0]
        value = _maybe_non_finite(rng, float(int(rng.lognormvariate(5, 1.5))))
        rows.append(
            (
                row_no,
                rng.choice([None, "N/A", *(f"T{n}" for n in range(8))]),
                customer,
                None if customer == "timeless" else time,
                {"steady": 0.1, "valueless": math.nan}.get(customer, value),
                _maybe_non_finite(rng, rng.gauss(0, 10) ** 3),
                rng.choice((*_CATEGORIES, f"only in {seed}")),
                rng.choice(["app", "web", f"#channel {seed}"]),
                rng.choice([0, 0, 0, 1, None]),
                rng.choice(["QLM", " QLM ", "back\\slash", None]),
                rng.choice([901, 901, None]),
                rng.choice([1, 2, -3, None]),
            )
        )
    return rows


def generate_requests(count: int, seed: int) -> list[tuple]:
    """Generate valid and invalid requests around a daylight-saving gap, including duplicates."""
    rng = random.Random(seed)
    fields = ("recency", "frequency", "monetary")
    bodies = [
        *_EDGE_CASE_BODIES,
        *(
            json.dumps({name: rng.randrange(200) for name in fields})
            for _ in range(count)
        ),
    ]
    start = datetime(2018, 3, 10, 22)
    rows = [
        (request_id, start + timedelta(minutes=rng.randrange(400)), body)
        for request_id, body in enumerate(bodies)
    ]
    rows += rng.choices(rows, k=count // 2) + rows[-1:] * (count // 2)
    return rng.sample(rows, len(rows))


def _generate_matrix_rows(count: int, seed: int) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for row_no in rng.sample(range(10 * count), count):
        customer = rng.choice(
            ["hot", "hot", None, *(f"c{rng.randrange(20)}" for _ in range(3))]
        )
        label = rng.choice([0, 0, 0, 1, 1, None, 2])
        values = [
            _maybe_non_finite(rng, rng.randrange(-8, 8) / 4 + (label == 1))
            for _ in FEATURES
        ]
        rows.append((row_no, *values, customer, label))
    return rows


def _generate_scores(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    tied = [
        (
            rng.choice([0, 1, None, 2]),
            _maybe_non_finite(rng, rng.choice([0.0, 0.25, 0.5, 1.0])),
        )
        for _ in range(40)
    ]
    near_tied = [
        (label, 0.5 + 1e-12 * rng.gauss(label, 1))
        for label in rng.choices([0, 1], k=150)
    ]
    by_run = {
        1: tied,
        2: near_tied,
        3: tied * 3,
        4: [(1, 0.9), (1, 0.2)],
        5: [(None, 0.5)],
        99: [(0, 0.9), (1, 0.1)],
    }
    return [
        (run_id, "T", label, score)
        for run_id, scores in by_run.items()
        for label, score in scores
    ]


def write_tables(data_dir: Path, row_limit: int | None = None) -> str:
    """Write all test tables to `data_dir`. `row_limit` does not apply to training runs or saved models."""
    orders = [
        (1, datetime(2018, 3, 10, 2, 45), 5.0),
        (1, None, math.nan),
        (2, None, None),
        (3, datetime(2018, 3, 10, 2, 15), -1.0),
        (None, datetime(2018, 3, 11, 2, 30), 1.0),
    ]
    data_tables = {
        "raw_transactions": (
            RAW_TRANSACTION_SCHEMA,
            generate_transactions(300, seed=1),
        ),
        "new_transactions": (
            RAW_TRANSACTION_SCHEMA,
            generate_transactions(120, seed=2),
        ),
        "export_files": (
            FILE_SCHEMA,
            [(n, "export.csv", text) for n, text in enumerate(FILE_CONTENTS * 2)],
        ),
        "model_features": (
            f"{_MATRIX_SCHEMA}, id__customerid string",
            _generate_matrix_rows(100, seed=3),
        ),
        "labelled_features": (
            f"{_MATRIX_SCHEMA}, customerid string, is_high_risk int",
            _generate_matrix_rows(200, seed=4),
        ),
        "holdout_scores": (
            "run_id bigint, transactionid string, is_high_risk int, score double",
            _generate_scores(seed=5),
        ),
        "score_requests": (REQUEST_SCHEMA, generate_requests(60, seed=6)),
        "orders": (
            "o_custkey bigint, o_orderdate timestamp_ntz, o_totalprice double",
            orders,
        ),
    }
    for name, (schema, rows) in data_tables.items():
        write_table(data_dir / f"{name}.parquet", schema, rows[:row_limit])

    rfm_metrics = ("recency", "frequency", "monetary")
    write_table(
        data_dir / "training_runs.parquet",
        "run_id bigint, model string, params string",
        [
            (run_id, "Random Forest", "{}" if run_id % 2 else None)
            for run_id in (6, 5, 4, 3, 2, 1)
        ],
    )
    write_table(
        data_dir / "model_versions.parquet",
        "model_version bigint, stage string, intercept double, "
        + ", ".join(f"weight_{m} double" for m in rfm_metrics),
        [
            (3, "Staging", 0, 0, 0, 0),
            (2, "Production", -1, 0.03, -0.02, -1e-4),
            (1, "Production", 1, 0.01, -0.03, 0),
        ],
    )
    write_table(
        data_dir / "forest_nodes.parquet",
        "tree_id bigint, node_no bigint, feature string, threshold double, missing_left boolean, risk_share double",
        [
            (7, 3, "num__amount", 0.0, False, 0.5),
            (7, 1, "num__recency", 0.25, True, 0.5),
            (7, 2, None, None, False, 0.125),
            (7, 6, None, None, False, 0.5),
            (7, 7, None, None, False, 1.0),
            (-2, 1, None, None, False, 0.5),
        ],
    )
    write_table(
        data_dir / "saved_segments.parquet",
        "cluster_id bigint, "
        + ", ".join(
            f"{prefix}_{m} double"
            for prefix in ("centre", "scale")
            for m in rfm_metrics
        ),
        [
            (9, 60, 5, 300, 30, 10, 500),
            (4, 60, 5, 300, 30, 10, 500),
            (2, 5, 8, 400, 20, 10, 400),
            (0, 0, 90, 0, 9, 9, 99),
        ],
    )
    return str(data_dir)
