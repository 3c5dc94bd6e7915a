"""Logistic models that serve scoring requests, stored as rows in a model versions table."""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    from_json,
    inline,
    lit,
)

from riskframe.columns import PROBABILITY, RFM, RISK_CLASS, require_columns
from riskframe.functions.risk import log_odds, risk_class, sigmoid
from riskframe.models.linear import LinearModel
from riskframe.sources import storage
from riskframe.sources.small import collect_at_most, create_small_df

VERSION = "model_version"
PRODUCTION = "Production"
MAX_VERSIONS = 1_000

_WEIGHT_COLUMNS = [f"weight_{measure}" for measure in RFM]
_COEFFICIENT_COLUMNS = ["intercept", *_WEIGHT_COLUMNS]
_SCHEMA = ", ".join(
    [
        f"{VERSION} bigint",
        "stage string",
        *(f"{name} double" for name in _COEFFICIENT_COLUMNS),
    ]
)


class NoProductionModelError(LookupError):
    """Raised when the model versions table has no production model."""


@dataclass(frozen=True)
class ProductionModel:
    """The latest model version in the production stage."""

    version: int
    model: LinearModel

    @classmethod
    def load(cls, versions_df: DataFrame) -> "ProductionModel":
        """Load the latest production version, or raise `NoProductionModelError` if there is none."""
        require_columns(
            versions_df,
            [VERSION, "stage", *_COEFFICIENT_COLUMNS],
            "The table of model versions",
        )
        row = (
            versions_df.filter(col("stage") == PRODUCTION)
            .orderBy(desc(VERSION))
            .first()
        )
        if row is None:
            raise NoProductionModelError(f"No model version has the stage {PRODUCTION}")
        return cls(
            row[VERSION],
            LinearModel(
                RFM, [row[weight_col] for weight_col in _WEIGHT_COLUMNS], row.intercept
            ),
        )

    @classmethod
    def from_dict(cls, state: dict) -> "ProductionModel":
        """Deserialise a model from the output of `dataclasses.asdict`."""
        return cls(state["version"], LinearModel(**state["model"]))

    def score(self, df: DataFrame) -> DataFrame:
        """Add `risk_probability` and `risk_class`, both null if any RFM measure is null. Also supports streaming."""
        probability = self.model.probability([col(measure) for measure in RFM])
        return df.withColumn(PROBABILITY, probability).withColumn(
            RISK_CLASS, risk_class(col(PROBABILITY))
        )


def publish(spark: SparkSession, path: str, stage: str, model: LinearModel) -> int:
    """Append a model of the raw RFM measures to the versions table at `path` and return its version number."""
    if not isinstance(model, LinearModel) or tuple(model.features) != RFM:
        raise ValueError(
            f"Requests are answered by logistic models of exactly {', '.join(RFM)}"
        )
    latest_version = (
        spark.read.parquet(path).agg(F.max(VERSION)).first()[0]
        if storage.exists(spark, path)
        else None
    )
    version = (latest_version or 0) + 1
    create_small_df(
        spark, [(version, stage, model.intercept, *model.weights)], _SCHEMA
    ).write.mode("append").parquet(path)
    return version


def compare_versions(requests_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Replay valid, decoded requests through every model version and count predictions that differ from production.

    The coefficients are literals in the query plan, so a single scan scores and aggregates all versions.
    """
    version_rows = collect_at_most(
        versions_df.select(VERSION, "stage", *_COEFFICIENT_COLUMNS),
        MAX_VERSIONS,
        "model versions",
    )
    has_production = any(row.stage == PRODUCTION for row in version_rows)
    if has_production:
        requests_df = ProductionModel.load(versions_df).score(requests_df)
    else:
        requests_df = requests_df.withColumn(RISK_CLASS, lit(None).cast("int"))

    candidates = from_json(
        lit(json.dumps([row.asDict() for row in version_rows])),
        f"array<struct<{_SCHEMA}>>",
    )
    terms = [
        (col(measure), col(weight_col))
        for measure, weight_col in zip(RFM, _WEIGHT_COLUMNS)
    ]
    candidate_class = risk_class(col(PROBABILITY))
    production_class = col(RISK_CLASS)
    metrics_df = (
        requests_df.select(*RFM, RISK_CLASS, inline(candidates))
        .withColumn(PROBABILITY, sigmoid(log_odds(col("intercept"), terms)))
        .groupBy(VERSION)
        .agg(
            count("*").alias("request_count"),
            avg(PROBABILITY).alias("mean_probability"),
            count_if(candidate_class == 1).alias("high_risk_count"),
            F.sum((candidate_class > production_class).cast("int")).alias("newly_high"),
            F.sum((candidate_class < production_class).cast("int")).alias("newly_low"),
        )
    )
    count_cols = [
        "request_count",
        "high_risk_count",
        *(["newly_high", "newly_low"] if has_production else []),
    ]
    return (
        versions_df.select(VERSION, "stage")
        .join(broadcast(metrics_df), VERSION, "left")
        .fillna(0, count_cols)
    )
