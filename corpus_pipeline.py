"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing `documents.parquet`
and `benchmark.parquet`. Its output is written as Parquet to shared storage and read back by the next
stage, so completed stages survive executor loss. Every stage passes extra columns through, regardless
of their names, and returns an empty table for empty input.

Usage: `spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from riskframe.execution import ensure_min_partitions
from riskframe.llm.decontamination import drop_contaminated
from riskframe.llm.jaccard import drop_near_duplicates
from riskframe.llm.mixing import assign_cyclic_weights, mix_documents
from riskframe.llm.pii import Detector, redact
from riskframe.llm.pii_examples import generate_synthetic_examples
from riskframe.llm.quality import filter_by_policy
from riskframe.llm.queries import BUDGET_SHARE, SOURCE_WEIGHTS, table
from riskframe.sources.storage import require_disjoint_paths, stage
from riskframe.sources.tables import write_parquet


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including those with null or blank text."""
    return filter_by_policy(ensure_min_partitions(docs, "doc_id"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% Jaccard similarity on five-word shingles).

    Rows that share an id are reduced to one. Rows with a null id or no words are kept without comparison.
    """
    return drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with benchmark passages. Other rows are unchanged."""
    return drop_contaminated(
        ensure_min_partitions(docs, "doc_id"), table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholders. All rows are kept, and null text stays null."""
    return _with_char_count(
        redact(
            ensure_min_partitions(docs, "doc_id"),
            Detector.fit(generate_synthetic_examples(spark)),
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the standard mix: one row per `epoch` that uses all or part of a document, or none if it has no words."""
    weights = assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return _with_char_count(
        mix_documents(
            ensure_min_partitions(docs, "doc_id"), weights, budget_share=BUDGET_SHARE
        )
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to the documents in `sf_dir` and return the training mix."""
    docs = table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


def main() -> None:
    """Build the training mix from a data directory and write it as a Parquet table."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("data_path")
    parser.add_argument("output_path")
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    require_disjoint_paths(spark, args.data_path, args.output_path)
    write_parquet(run(spark, args.data_path), args.output_path)


if __name__ == "__main__":
    main()
