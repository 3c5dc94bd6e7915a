"""Jobs that fit and apply an end-to-end Spark ML pipeline, from raw transactions to risk scores."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskframe.columns import require_columns
from riskframe.execution import compiled_code_only, trigger_shuffle_cleanup
from riskframe.operators.features import MATRIX_INPUTS
from riskframe.operators.transactions import clean
from riskframe.operators.upkeep import BEHAVIOR_KEYS, DELIVERY_NO
from riskframe.sources import storage
from riskframe.sources.tables import read_transactions, write_parquet
from riskframe.stages import risk_pipeline


def fit_stages(spark: SparkSession, input_path: str, model_path: str) -> None:
    """Fit the feature, proxy label and forest stages on raw transactions and save the pipeline to a new directory."""
    storage.require_disjoint_paths(spark, input_path, model_path)
    if storage.exists(spark, model_path):
        raise FileExistsError(f"{model_path} exists already")
    with compiled_code_only(spark):
        risk_pipeline(BEHAVIOR_KEYS).fit(_read_delivery(spark, input_path, 0)).save(
            model_path
        )
    trigger_shuffle_cleanup(spark)


def score_with_stages(
    spark: SparkSession,
    history_path: str,
    model_path: str,
    output_path: str,
    delivery_path: str | None = None,
) -> DataFrame:
    """Score the raw transaction history, unioned with an optional new batch, using a pipeline saved by `fit-stages`.

    No stage is refitted. Writes and returns `scores`: the feature matrix with label and risk score, keyed by
    `delivery_no` (0 for the history, which sorts first on timestamp ties) and `row_no`.
    """
    storage.require_input(spark, model_path)
    storage.require_disjoint_paths(spark, history_path, output_path)
    transactions_df = _read_delivery(spark, history_path, 0)
    if delivery_path:
        storage.require_disjoint_paths(spark, delivery_path, output_path)
        transactions_df = transactions_df.unionByName(
            _read_delivery(spark, delivery_path, 1)
        )
    with compiled_code_only(spark):
        return write_parquet(
            PipelineModel.load(model_path).transform(transactions_df),
            f"{output_path}/scores",
        )


def _read_delivery(spark: SparkSession, path: str, delivery_no: int) -> DataFrame:
    raw_df = read_transactions(spark, path)
    require_columns(raw_df, MATRIX_INPUTS)
    return clean(raw_df.select(lit(delivery_no).alias(DELIVERY_NO), *MATRIX_INPUTS))
