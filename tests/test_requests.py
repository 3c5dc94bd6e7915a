"""Compare request decoding with Python's JSON parser. All bodies, including malformed ones, are synthetic."""

import json
import math
import random
import re

from riskframe.columns import RFM
from riskframe.operators.requests import decode
from riskframe.sources.small import create_small_df
from tests.comparing import assert_rows_equal

VALID_FIELDS = '"recency": 30, "frequency": 5, "monetary": 1000'
REQUEST_BODIES = [
    f"{{{VALID_FIELDS}}}",
    '{"recency":"30","frequency":-0.5e+1,"monetary":" 1E3 ","note":"caf\\u00e9 \\"x\\"\\n"}',
    '{"before": {"recency": [1, null, true]}, "recency": 1, "frequency": 2, "recency": 3, "monet\\u0061ry": 0}',
]
INJECTION_BODIES = [
    f"{{{VALID_FIELDS}}}]}} anything",
    f'{{{VALID_FIELDS}}},{{"_seal": "x"}}]}}',
    f'{{{VALID_FIELDS}}}],"items":[{{{VALID_FIELDS}}}',
    f'{{{VALID_FIELDS}}},{{}}],"other":[1',
    f'{{{VALID_FIELDS}, "_seal": 1, "broken": "x", "items": []}}',
    f"{{{VALID_FIELDS},}}",
    f"\ufeff{{{VALID_FIELDS}}}",
    f"{{{VALID_FIELDS}}} // comment",
    f'{{{VALID_FIELDS}, "x": NaN}}',
    f'{{{VALID_FIELDS}, "x": "tab\there"}}',
    f'{{{VALID_FIELDS}, "x": "{"long " * 50_000}"}}',
    '{"recency": 1e999, "frequency": 5, "monetary": 1000}',
    '{"recency": 1e-999, "frequency": 123456789012345678901234567890, "monetary": 0.1234567890123456789}',
    '{"recency": 030, "frequency": 5, "monetary": 1000}',
    '{"recency": {}, "frequency": 5, "monetary": 1000}',
]


def mutate_body(body: str, rng: random.Random) -> str:
    for _ in range(rng.randint(1, 3)):
        position = rng.randrange(len(body))
        body = (
            body[:position]
            + rng.choice(["", *"{}[]\",:\\'0e.-+ \n\x00nu"])
            + body[position + rng.randint(0, 2) :]
        )
    return body


def decode_in_python(body: str) -> tuple:
    def reject_constant(constant):
        raise ValueError(constant)

    def parse_finite_number(value):
        if isinstance(value, str) and re.fullmatch(
            r" *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *", value
        ):
            value = float(value)
        return value if isinstance(value, float) and math.isfinite(value) else None

    try:
        request = json.loads(body, parse_constant=reject_constant, parse_int=float)
    except ValueError:
        request = None
    if not isinstance(request, dict):
        return "malformed", None, None, None
    if any(request.get(name) is None for name in RFM):
        return "missing_field", None, None, None
    values = [parse_finite_number(request[name]) for name in RFM]
    return ("not_a_number", None, None, None) if None in values else ("ok", *values)


def test_decode_matches_strict_json_parser(spark):
    rng = random.Random(0)
    bodies = [
        *REQUEST_BODIES,
        *INJECTION_BODIES,
        *(mutate_body(rng.choice(REQUEST_BODIES), rng) for _ in range(20_000)),
    ]
    decoded_df = decode(
        create_small_df(spark, [(body,) for body in bodies], "body string").repartition(
            8
        )
    )
    assert_rows_equal(decoded_df, [(body, *decode_in_python(body)) for body in bodies])
