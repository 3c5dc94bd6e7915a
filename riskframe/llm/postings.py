"""Find duplicate keys in a corpus and the first occurrence of each.

A posting records an occurrence of a 64-bit `key` in `doc_id`, with a caller-defined 64-bit `detail`. Keys
are heavily skewed: nearly all are unique, while a few appear in a large share of documents. Postings are
therefore shuffled once, without their text, and hot keys are salted to spread them across tasks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, when

from riskframe.llm.batches import run_start_mask, run_end_mask
from riskframe.llm.joins import skew_safe_join
from riskframe.sources.storage import stage

POSTINGS_SCHEMA = "key long, doc_id long, detail long, copies int"


def build_posting_batch(
    keys: np.ndarray, doc_ids: np.ndarray, details: np.ndarray
) -> pa.RecordBatch:
    """Build a batch of postings for `find_shared_postings`, with counts pre-aggregated by key.

    The first posting of each key holds the key's count for this batch in `copies`; its duplicates hold 0.
    """
    sort_idx = np.argsort(keys)
    is_run_start = run_start_mask(keys[sort_idx])
    duplicate_idx = sort_idx[~(is_run_start & run_end_mask(is_run_start))]
    duplicate_idx = duplicate_idx[
        np.lexsort(
            (details[duplicate_idx], doc_ids[duplicate_idx], keys[duplicate_idx])
        )
    ]
    group_starts = np.flatnonzero(run_start_mask(keys[duplicate_idx]))
    copies = np.ones(len(keys), np.int32)
    copies[duplicate_idx] = 0
    copies[duplicate_idx[group_starts]] = np.diff(
        group_starts, append=len(duplicate_idx)
    )
    return pa.record_batch(
        {
            "key": keys.view(np.int64),
            "doc_id": doc_ids,
            "detail": details,
            "copies": copies,
        }
    )


def find_shared_postings(postings: DataFrame) -> DataFrame:
    """Return postings with non-unique keys: `key`, `doc_id`, `detail`, `occurrences`, `first_id`, `first_detail`.

    A key's first posting has the smallest (`doc_id`, `detail`). Within-batch duplicates (`copies` = 0) are
    salted, then get their key's aggregates from a join whose skewed partitions Spark can split.
    """
    is_batch_duplicate = col("copies") == 0
    salted_window = (
        Window.partitionBy(
            "key", when(is_batch_duplicate, F.hash("doc_id", "detail")).otherwise(0)
        )
        .orderBy("doc_id", "detail")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    stats_cols = {
        "occurrences": F.sum("copies").over(salted_window),
        "first_id": first("doc_id").over(salted_window),
        "first_detail": first("detail").over(salted_window),
    }
    shared_df = stage(postings.withColumns(stats_cols).filter(col("occurrences") != 1))
    stats_df = shared_df.filter(col("copies") > 1).select("key", *stats_cols).distinct()
    duplicates_df = skew_safe_join(
        shared_df.filter(is_batch_duplicate).select("key", "doc_id", "detail"),
        stats_df,
        "key",
    )
    return (
        shared_df.filter(~is_batch_duplicate).drop("copies").unionByName(duplicates_df)
    )
