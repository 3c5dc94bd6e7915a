"""`pyspark.ml` stages for transaction risk scoring, to save as one `Pipeline` or combine with MLlib stages.

`risk_pipeline` builds the end-to-end pipeline. `Enricher` and `MatrixBuilder` each combine several of its
steps in a single shuffle. Stages up to the feature matrix accept raw or cleaned transactions.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.ml import Estimator, Model, Pipeline, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from riskframe.columns import (
    CATEGORY,
    CLUSTER,
    CUSTOMER,
    MATRIX_CUSTOMER,
    PROBABILITY,
    RFM,
    RISK_CLASS,
    ROW_NO,
    TIME,
    VALUE,
    require_columns,
)
from riskframe.execution import trigger_shuffle_cleanup
from riskframe.functions.risk import risk_class
from riskframe.functions.times import cyclical_features
from riskframe.models import learners
from riskframe.models.inputs import (
    feature_columns,
    feature_values,
    fill_missing_with_zero,
)
from riskframe.models.trees import TreeEnsemble
from riskframe.operators import rfm
from riskframe.operators.behavior import with_behavior_features
from riskframe.operators.encoding import fit_levels, fit_scaler_stats
from riskframe.operators.features import (
    ENCODED,
    SCALED,
    UNSCALED_FEATURES,
    Enrichment,
    MatrixEncoder,
)
from riskframe.operators.sampling import split_rows
from riskframe.operators.segments import Segmentation, join_customer_columns
from riskframe.operators.skew import join_skewed
from riskframe.operators.transactions import clean
from riskframe.sources import storage

FITTED_CLUSTER = "fitted_cluster"


def _materialize(df: DataFrame) -> DataFrame:
    """Stage `df` in shared storage and trigger cleanup of its shuffle files."""
    staged_df = storage.stage(df)
    trigger_shuffle_cleanup(df.sparkSession)
    return staged_df


class _BaseStage(Params, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages that take params as keyword arguments and persist them across save and load."""

    def __init__(self, **params):
        super().__init__()
        self._set(**params)


class _HasSnapshot(Params):
    snapshot = Param(
        Params._dummy(),
        "snapshot",
        "ISO time that recency runs to",
        TypeConverters.toString,
    )

    def _snapshot_or_latest(self) -> datetime | None:
        return (
            datetime.fromisoformat(self.getOrDefault(self.snapshot))
            if self.isSet(self.snapshot)
            else None
        )


class _HasState(Params):
    state = Param(
        Params._dummy(),
        "state",
        "what the estimator learned, as JSON",
        TypeConverters.toString,
    )


class _HasKeys(Params):
    keys = Param(
        Params._dummy(),
        "keys",
        "columns that name a row and break ties in time",
        TypeConverters.toListString,
    )

    def _keys(self) -> list[str]:
        return self.getOrDefault(self.keys) if self.isSet(self.keys) else [ROW_NO]


class _TableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.table.write.parquet(f"{path}/table")


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> "_TableModel":
        return (
            super()
            .load(path)
            .with_table(self.sparkSession.read.parquet(f"{path}/table"))
        )


class _TableModel(_BaseStage, Model, _HasState):
    """A model with a table that is too large for its JSON state. The table is saved in the model directory."""

    table: DataFrame

    def with_table(self, table: DataFrame) -> "_TableModel":
        self.table = table
        return self

    def write(self) -> _TableWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> _TableReader:
        return _TableReader(cls)


class RfmEstimator(_BaseStage, Estimator, _HasSnapshot):
    """Sets the snapshot time, defaulting to the latest transaction; the fitted model adds per-customer RFM."""

    def _fit(self, dataset: DataFrame) -> "CustomerMeasuresModel":
        require_columns(dataset, rfm.INPUT_COLUMNS)
        snapshot = (
            self._snapshot_or_latest() or clean(dataset).agg(F.max(TIME)).first()[0]
        )
        return CustomerMeasuresModel(
            **({"snapshot": snapshot.isoformat()} if snapshot else {})
        )


class CustomerMeasuresModel(_BaseStage, Model, _HasSnapshot):
    """A fitted `RfmEstimator`. The output is materialized because downstream stages read it several times."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, [ROW_NO, *rfm.INPUT_COLUMNS])
        customers = rfm.compute_customer_rfm(
            clean(dataset), self._snapshot_or_latest(), rfm.FrequencyMode.IDS
        )
        return _materialize(join_customer_columns(clean(dataset), customers))


class BehaviorFeatures(_BaseStage, Transformer, _HasKeys):
    """Adds the time since the previous transaction, the value z-score and the category run count."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, [*self._keys(), CUSTOMER, TIME, VALUE, CATEGORY])
        return with_behavior_features(clean(dataset), position=self._keys())


class TimeFeatures(_BaseStage, Transformer):
    """Adds the hour and the weekday as cyclical features."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, [TIME])
        return clean(dataset).withColumns(cyclical_features(col(TIME)))


class FeatureEncoder(_BaseStage, Estimator, _HasKeys):
    """Fits scaler statistics and category levels on upstream features; the fitted model builds the feature matrix."""

    def _fit(self, dataset: DataFrame) -> "FeatureEncoderModel":
        require_columns(dataset, UNSCALED_FEATURES)
        features_df = storage.stage(dataset.select(*SCALED, *ENCODED))
        encoder = MatrixEncoder(
            None,
            fit_scaler_stats(features_df, SCALED),
            fit_levels(features_df, ENCODED),
        )
        return FeatureEncoderModel(state=encoder.to_json(), keys=self._keys())


class FeatureEncoderModel(_BaseStage, Model, _HasState, _HasKeys):
    """A fitted `FeatureEncoder`. The output is materialized because downstream stages read it several times."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return _materialize(
            MatrixEncoder.from_json(self.getOrDefault(self.state)).encode(
                dataset, self._keys()
            )
        )


class ProxyLabeller(_BaseStage, Estimator):
    """Clusters the customers in a feature matrix; the fitted model adds `fitted_cluster` and `is_high_risk`."""

    def _fit(self, dataset: DataFrame) -> "ProxyLabellerModel":
        customers = storage.checkpoint(rfm.extract_rfm_from_matrix(dataset))
        segmentation = Segmentation.fit(customers)
        cluster = segmentation.cluster().cast("int").alias(FITTED_CLUSTER)
        assignments = customers.select(col(CUSTOMER).alias(MATRIX_CUSTOMER), cluster)
        return ProxyLabellerModel(
            state=storage.to_json(asdict(segmentation))
        ).with_table(assignments)


class ProxyLabellerModel(_TableModel):
    """A fitted `ProxyLabeller`. Cluster assignments are fixed at fit time; labels use the current RFM values."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, [ROW_NO, MATRIX_CUSTOMER, *rfm.MATRIX_RFM.values()])
        segmentation = Segmentation.from_dict(json.loads(self.getOrDefault(self.state)))
        joined = join_skewed(dataset, self.table, [MATRIX_CUSTOMER], ROW_NO).select(
            *dataset.columns, FITTED_CLUSTER
        )
        rfm_df = joined.withColumns(
            {metric: col(name) for metric, name in rfm.MATRIX_RFM.items()}
        )
        return segmentation.assign(rfm_df).drop(*RFM, CLUSTER)


class RiskClassifier(_BaseStage, Estimator, _HasKeys):
    """Fits a random forest on labelled feature matrix rows; the fitted model adds the risk probability and class."""

    def _fit(self, dataset: DataFrame) -> "RiskClassifierModel":
        features = feature_columns(dataset, exclude=[*self._keys(), FITTED_CLUSTER])
        forest = learners.fit(
            learners.Forest(), split_rows(dataset, test_share=0), features
        )
        return RiskClassifierModel(state=json.dumps(features)).with_table(forest.nodes)


class RiskClassifierModel(_TableModel):
    """A fitted `RiskClassifier`."""

    @property
    def features(self) -> list[str]:
        """The forest's input feature names, in order."""
        return json.loads(self.getOrDefault(self.state))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored = TreeEnsemble(self.features, self.table).score(dataset)
        return scored.withColumn(RISK_CLASS, risk_class(col(PROBABILITY)))


def risk_pipeline(keys: Sequence[str] = (ROW_NO,)) -> Pipeline:
    """Build the pipeline that scores each raw transaction. `keys` identify a row and break timestamp ties."""
    key_params = {"keys": list(keys)}
    feature_stages = [
        RfmEstimator(),
        BehaviorFeatures(**key_params),
        TimeFeatures(),
        FeatureEncoder(**key_params),
    ]
    return Pipeline(
        stages=[*feature_stages, ProxyLabeller(), RiskClassifier(**key_params)]
    )


class Enricher(_BaseStage, Estimator, _HasSnapshot):
    """Fits customer segments; the fitted model adds RFM, segment, risk flag, and behavioural and time features."""

    k = Param(Params._dummy(), "k", "number of segments", TypeConverters.toInt)

    def __init__(self, **params):
        super().__init__(**params)
        self._setDefault(k=3)

    def _fit(self, dataset: DataFrame) -> "EnricherModel":
        enrichment = Enrichment.fit(
            clean(dataset), self._snapshot_or_latest(), self.getOrDefault(self.k)
        )
        return EnricherModel(state=enrichment.to_json())


class EnricherModel(_BaseStage, Model, _HasState):
    """A fitted `Enricher`."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return Enrichment.from_json(self.getOrDefault(self.state)).transform(
            clean(dataset)
        )


class MatrixBuilder(_BaseStage, Estimator, _HasSnapshot):
    """Fits scaler statistics and category levels; the fitted model converts transactions to the feature matrix."""

    def _fit(self, dataset: DataFrame) -> "MatrixModel":
        return MatrixModel(
            state=MatrixEncoder.fit(
                clean(dataset), self._snapshot_or_latest()
            ).to_json()
        )


class MatrixModel(_BaseStage, Model, _HasState):
    """A fitted `MatrixBuilder`."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return MatrixEncoder.from_json(self.getOrDefault(self.state)).transform(
            clean(dataset)
        )


class FeatureVectorAssembler(_BaseStage, Transformer):
    """Assembles the feature columns into a `features` vector for MLlib estimators, filling missing values with 0."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        values = fill_missing_with_zero(
            feature_values(dataset, feature_columns(dataset))
        )
        return dataset.withColumn("features", array_to_vector(array(*values)))
