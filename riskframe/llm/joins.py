"""Join helpers for tables that both scale with the corpus and may have heavily skewed join keys."""

from pyspark.sql import DataFrame


def skew_safe_join(
    df: DataFrame, agg_df: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a per-key aggregate so that adaptive query execution (AQE) can split skewed partitions.

    AQE cannot split them when one side is an aggregate still partitioned by the join key, so `agg_df`,
    the smaller side, is rebalanced first.
    """
    return df.join(agg_df.hint("rebalance"), keys, how)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a DataFrame that scales with the corpus.

    This prevents it from being broadcast, so the query plan is the same at every data size.
    """
    return df.hint("merge")
