"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskframe.sources.small import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï 😀 cödé\u00a0x\u2028y",
    "\x00",
    "\ufeffa b",
    "a b c",
    "A\tB\nC",
]

# Column names that could collide with the operators' intermediate or output columns.
CLASHING_NAMES = (
    "row key detail shard own_0 joined_0 more_0 digest found size count start end value day pattern kept "
    "component_id n_shingles shingles segments score_of_mine a.b".split()
)


def generate_text(rng: random.Random, length: int, vocabulary: int = 2_000) -> str:
    """Generate `length` random words, each two to four letters long with the default vocabulary size."""
    return " ".join(make_word(rng.randrange(vocabulary)) for _ in range(length))


def make_word(word_id: int) -> str:
    return "".join(chr(ord("a") + int(digit)) for digit in f"{word_id:02}")


def make_near_duplicate(rng: random.Random, text: str, num_edits: int) -> str:
    """Create a near-duplicate of `text` by replacing random words."""
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = make_word(rng.randrange(10**6))
    return " ".join(words)


def create_documents_df(
    spark: SparkSession, texts: Iterable[str | None], sources: int = 1
) -> DataFrame:
    """Create a multi-partition documents DataFrame, using each text's index as its `doc_id`."""
    rows = [
        (doc_id, text, "en", f"src{doc_id % sources}", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return create_small_df(spark, rows, DOCUMENT_SCHEMA).repartition(3)


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.select(
        "*",
        *(lit(f"my {name}").alias(name) for name in (*CLASHING_NAMES, *extra_names)),
    )


def create_dirty_documents_df(spark: SparkSession, text: str) -> DataFrame:
    """Create documents with a duplicate row, two null IDs, nulls in every column, and colliding extra columns."""
    rows = [
        (7, text, "en", "a", 1),
        (7, text, "en", "a", 1),
        (None, text, None, None, None),
        (None,) * 5,
    ]
    return with_clashing_columns(create_small_df(spark, rows, DOCUMENT_SCHEMA))


def capture_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
