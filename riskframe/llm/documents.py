"""Helpers that deduplicate, normalize and sample document tables for downstream operators."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    max_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from riskframe.columns import require_columns
from riskframe.execution import ensure_min_partitions
from riskframe.llm.expressions import null_to_empty
from riskframe.sources.storage import stage


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id`, keeping one row with the lexicographically greatest text.

    Rows with a null id are all kept. Ids are checked for duplicates first, because deduplicating shuffles all text.
    """
    require_columns(docs, ["doc_id", "text"], "The document table")
    has_id = col("doc_id").isNotNull()
    if docs.filter(has_id).groupBy("doc_id").count().filter("count > 1").isEmpty():
        return ensure_min_partitions(docs, "doc_id")
    row = struct("*")
    max_row = max_by(row, struct("text", xxhash64(to_json(row)))).alias("row")
    return (
        docs.filter(has_id)
        .groupBy("doc_id")
        .agg(max_row)
        .select("row.*")
        .union(docs.filter(~has_id))
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string.

    Rows with a null id cannot be referenced, so they are dropped.
    """
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        null_to_empty(col("text")).alias("text"),
    )
    return texts.filter(col("doc_id").isNotNull())


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_labels: int = 200_000, seed: int = 42
) -> DataFrame:
    """Build a training set by joining `docs` to a seeded, uniform sample of at most `max_labels` labels.

    The limit makes the labels safe to broadcast, so the corpus is scanned once and never shuffled, and
    training passes read only the staged sample. Labels with a null id or no matching document are dropped.
    """
    require_columns(labels, ["doc_id"], "The label table")
    valid_labels = labels.dropna(subset="doc_id")
    sample_key = pmod(xxhash64(lit(seed), "doc_id"), 2**62)
    # Only the smallest keys can be sampled, so pre-filter on the key to bound the input of the top-k task.
    fraction = min(1.0, (2 * max_labels + 100) / max(valid_labels.count(), 1))
    sample = (
        valid_labels.filter(sample_key < int(fraction * 2**62))
        .orderBy(sample_key, *labels.columns)
        .limit(max_labels)
    )
    return stage(docs.join(broadcast(sample), "doc_id"))
