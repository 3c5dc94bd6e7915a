"""Synthetic labelled sentences for bootstrapping a PII detector until annotated data is available.

Each value is generated from a format pattern and inserted into a sentence template. Non-PII values with
similar formats, such as dates, checksums and order numbers, serve as hard negatives.
"""

import random
import string
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskframe.sources.small import create_small_df

EXAMPLES_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# Character set to sample for each placeholder. "~" expands to a random word; other characters are literals.
_PLACEHOLDERS = {
    "#": string.digits,
    "%": "23456789",
    "^": string.ascii_uppercase,
    "&": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
    "$": string.ascii_uppercase + "234567",
}
_GENERIC_TEMPLATES = (
    "~ ~ <> ~ ~",
    "~ ~, <>. ~",
    "<> ~ ~",
    "~ ~ ~ <>",
    "~: <> ~",
    "~.\n<>\n~",
)


class _ExampleFamily(NamedTuple):
    """Value formats (`shapes`) and sentence templates (`carriers`) for one PII `kind`, or None for negatives.

    `telling` means the label does not depend on context, so generic templates can also be used.
    """

    kind: str | None
    shapes: tuple[str, ...]
    carriers: tuple[str, ...]
    telling: bool = True


_PHONE_TEMPLATES = (
    "call <>",
    "Phone: <>",
    "tel. <> ~",
    "my mobile is <>",
    "fax <>",
    "call me at <> ~",
)
_SECRET_TEMPLATES = (
    "password=<>",
    'token = "<>"',
    "api_key: <>",
    "SECRET='<>'",
    "pwd: <> ~",
    '"password": "<>"',
)
_NUMBER_TEMPLATES = (
    "order <>",
    "Invoice: <>",
    "ticket <> ~",
    "part no. <>",
    "model <>",
    "~ <> bytes",
    "~ <> EUR",
)
_DATE_FORMATS = (
    "19##-0%-1#",
    "1#.0%.19##",
    "0%/2#/200#",
    "%/1#/19##",
    "1# ^~ 19##",
    "% ^~ 200#",
    "^~ 2#, 19##",
)
_NAME_FORMATS = ("^~", "^~ ^~", "^~ ^~-^~", "^~ ^~ ^~")

_EXAMPLE_FAMILIES = (
    _ExampleFamily(
        "email",
        ("~ [at] ~ [dot] com", "~.~(at)~.org", "~ at ~ dot net", "~## @ ~.com"),
        ("write to <>",),
    ),
    _ExampleFamily(
        "ip",
        (
            "2001:db8:&&&&:&&&:&&&&:&&:&&&&:&&&&",
            "2001:db8::&&&&:&&&",
            "fe80::&&&&:&&&&",
        ),
        ("from <>",),
    ),
    _ExampleFamily(
        "card",
        ("4### #### #### ####", "5###.####.####.####", "4###############"),
        ("card <> 12/29",),
    ),
    _ExampleFamily(
        "phone",
        (
            "(%##) %##-####",
            "%##-%##-####",
            "%##.%##.####",
            "0% ## ## ## ##",
            "0%# #### ####",
        ),
        _PHONE_TEMPLATES,
    ),
    _ExampleFamily(
        "phone",
        ("%#########", "%##-####", "%## ### ####", "0%##/#######"),
        _PHONE_TEMPLATES,
        telling=False,
    ),
    _ExampleFamily(
        "id_number",
        ("1##-%#-%###", "4##-%#-%###"),
        ("SSN <>", "social security number: <>"),
    ),
    _ExampleFamily(
        "id_number",
        ("#########", "^########", "### ## ####"),
        ("ssn: <>", "passport no. <>"),
        telling=False,
    ),
    _ExampleFamily(
        "iban",
        ("DE00" + "#" * 18, "GB00 ^^^^ #### #### #### ##", "NL00^^^^##########"),
        ("IBAN <>",),
    ),
    _ExampleFamily(
        "secret",
        ("AKIA" + "$" * 16, "AKIA" + "^" * 16, "ghp_#" + "*" * 35, "sk-#" + "*" * 31),
        _SECRET_TEMPLATES,
    ),
    _ExampleFamily(
        "secret",
        ("&" * 40, "&" * 32, "&" * 18, "#" + "*" * 23, "~##!", "***#*****"),
        _SECRET_TEMPLATES,
        telling=False,
    ),
    _ExampleFamily(
        "address",
        ("%# ^~ Street", "%### ^~ ^~ Ave", "%b ^~ Road", "%## ^~ Lane"),
        ("lives at <>, ~",),
    ),
    _ExampleFamily(
        "birth_date",
        _DATE_FORMATS,
        ("born on <> ~", "DOB: <>", "date of birth <>", "(born <>)"),
        telling=False,
    ),
    _ExampleFamily(
        "name",
        _NAME_FORMATS,
        ("Dr. <> ~", "Ms <>, ~", "Dear <>,", "my name is <> ~", "Name: <>"),
        telling=False,
    ),
    _ExampleFamily(None, _DATE_FORMATS, ("on <> ~", "updated <>")),
    _ExampleFamily(
        None, ("%# ^~ ^~", "19## ^~ ^~ ^~", "% ^~ ^~", "%## ^~ ^~"), ("the <> ~",)
    ),
    _ExampleFamily(
        None, ("Sir", "Customer", "Readers", "^~ Team"), ("Dear <>,",), telling=False
    ),
    _ExampleFamily(
        None,
        _NAME_FORMATS,
        ("file name: <>", "Product Name: <>", "the project name is <> ~"),
        telling=False,
    ),
    _ExampleFamily(
        None,
        (
            "20##-0%-1#",
            "0%.1#.19##",
            "1#/0%/20##",
            "19##-20##",
            "1#:3#:0#",
            "20##-0%-1# 1#",
        ),
        ("on <>",),
    ),
    _ExampleFamily(
        None,
        ("#.##.####.###", "978-#-###-#####-#", "10.####/######"),
        ("version <>", "ISBN <>", "doi:<>"),
    ),
    _ExampleFamily(
        None,
        (
            "% ### ###",
            "%######",
            "%########",
            "%#########",
            "%#####.##",
            "## # ### ## #",
        ),
        _NUMBER_TEMPLATES,
    ),
    _ExampleFamily(
        None,
        ("^^######", "19## 19## 20## 20##", "#" * 16, "^^##^^^^####", "3##.%##.##.###"),
        _NUMBER_TEMPLATES,
    ),
    _ExampleFamily(
        None,
        ("%##-%##-####", "%##-####", "^########"),
        _NUMBER_TEMPLATES,
        telling=False,
    ),
    _ExampleFamily(
        None,
        ("&" * 40, "&" * 32, "&&&&&&&&-&&&&-&&&&-&&&&-&&&&&&&&&&&&"),
        ("commit <>", "md5=<>", "id: <>"),
    ),
    _ExampleFamily(
        None,
        ("^" * 17, "^" * 20, "~_~_~_#", "~/~/20##/~", "~-~-~-##", "~~", "~~."),
        ("name=<>", 'type = "<>"'),
    ),
    _ExampleFamily(
        None,
        ("https://~.com/~/#####", "~ at ~.~", "~ at ~ dot ~~", "~@~.com"),
        ("see (~) <>", "url=<>"),
    ),
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6_000, seed: int = 42
) -> DataFrame:
    """Generate `count` sentences, each labelled with its PII span, if any."""
    rng = random.Random(seed)
    return create_small_df(
        spark,
        [_generate_example(rng.choice(_EXAMPLE_FAMILIES), rng) for _ in range(count)],
        EXAMPLES_SCHEMA,
    )


def _generate_example(
    family: _ExampleFamily, rng: random.Random
) -> tuple[str, list[tuple]]:
    templates = (
        _GENERIC_TEMPLATES if family.telling and rng.random() < 0.6 else family.carriers
    )
    prefix, suffix = _fill_placeholders(
        "~ " * rng.randrange(3) + rng.choice(templates), rng
    ).split("<>")
    value = _with_checksum(
        family.kind, _fill_placeholders(rng.choice(family.shapes), rng)
    )
    return prefix + value + suffix, (
        [(family.kind, len(prefix), len(prefix + value))] if family.kind else []
    )


def _fill_placeholders(pattern: str, rng: random.Random) -> str:
    def expand_placeholder(character: str) -> str:
        if character == "~":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        return rng.choice(_PLACEHOLDERS.get(character, character))

    return "".join(map(expand_placeholder, pattern))


def _with_checksum(kind: str | None, value: str) -> str:
    if kind == "iban":
        number = int(
            "".join(
                str(int(character, 36))
                for character in value[4:] + value[:4]
                if character != " "
            )
        )
        return f"{value[:2]}{98 - number % 97:02}{value[4:]}"
    if kind == "card":
        digits = [
            int(character) for character in reversed(value[:-1]) if character.isdigit()
        ]
        total = sum(
            sum(divmod(digit * (2 - pos % 2), 10)) for pos, digit in enumerate(digits)
        )
        return f"{value[:-1]}{-total % 10}"
    return value
