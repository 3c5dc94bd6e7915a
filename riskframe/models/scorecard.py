"""A weight-of-evidence (WoE) scorecard: an interpretable model that a credit officer can apply by hand."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    lit,
    sort_array,
    struct,
    transform,
    zip_with,
)

from riskframe.columns import LABEL, PROBABILITY
from riskframe.execution import cached
from riskframe.models.inputs import feature_columns, feature_values
from riskframe.models.learners import Logistic, TrainingSet
from riskframe.models.linear import LinearModel
from riskframe.operators import binning
from riskframe.operators.binning import BIN_NO, BINS, MISSING_BIN
from riskframe.operators.quantiles import NAME
from riskframe.operators.sampling import count_by_class, filter_labelled_rows
from riskframe.sources import storage
from riskframe.sources.small import collect_at_most, create_small_df

CREDIT_SCORE, REASONS = "credit_score", "reasons"

_BIN_TABLE_SCHEMA = (
    "feature_name string, bin_no int, upper_cut double, good_count bigint, bad_count bigint, "
    "woe double, information_value double, coefficient double, intercept double"
)


class Bin(NamedTuple):
    """A feature bin with inclusive upper edge `upper_cut`. A positive weight of evidence (`woe`) means low risk."""

    bin_no: int
    upper_cut: float | None
    good_count: int
    bad_count: int
    woe: float
    information_value: float


class PointScale(NamedTuple):
    """Score scaling: `points` maps to good-to-bad odds of `odds` to 1, which double every `points_to_double` points."""

    points: float = 600
    odds: float = 50
    points_to_double: float = 20


@dataclass(frozen=True)
class Scorecard:
    """The non-empty `bins` of each feature, and a logistic model that predicts high risk from their WoE values."""

    bins: Mapping[str, Sequence[Bin]]
    model: LinearModel

    @classmethod
    def fit(cls, feature_df: DataFrame) -> "Scorecard":
        """Bin features into deciles and fit a class-balanced regression. Single-class data gives an empty scorecard."""
        labelled_df = filter_labelled_rows(feature_df)
        class_counts = count_by_class(labelled_df)
        features = feature_columns(labelled_df)
        if not all(class_counts.values()):
            return cls({}, LinearModel([], [], 0.0))

        measures = dict(zip(features, feature_values(labelled_df, features)))
        bin_edges = binning.compute_decile_edges(labelled_df, measures)
        bin_counts_df = binning.compute_bin_counts(
            labelled_df,
            measures,
            bin_edges,
            {"good": col(LABEL) == 0, "bad": col(LABEL) == 1},
        )
        bins = {name: [] for name in features}
        for row in sorted(
            collect_at_most(bin_counts_df, len(features) * (BINS + 1), "bins")
        ):
            upper_cut = dict(enumerate(bin_edges[row[NAME]])).get(row[BIN_NO])
            bin_stats = row.good_count, row.bad_count, row.log_ratio, row.divergence
            bins[row[NAME]].append(Bin(row[BIN_NO], upper_cut, *bin_stats))

        with cached(
            _with_woe(labelled_df, bins, "values").select("values", LABEL)
        ) as woe_df:
            return cls(
                bins,
                Logistic().fit(TrainingSet(woe_df, features, class_counts, seed=0)),
            )

    def score(self, df: DataFrame) -> DataFrame:
        """Add `risk_probability`. Values in bins not seen during training get a neutral WoE of 0."""
        woe_df = _with_woe(df, self.bins, PROBABILITY)
        return woe_df.withColumn(
            PROBABILITY, self.model.array_probability(col(PROBABILITY))
        )

    def award_points(
        self, df: DataFrame, scale: PointScale = PointScale(), reason_count: int = 3
    ) -> DataFrame:
        """Add the integer `credit_score` (higher is safer) and its reason codes, `reasons`.

        Reasons are the features that lose the most points relative to their best bin, with ties in feature order.
        Odds reflect the training data before class balancing. An empty scorecard gives a null score.
        """
        factor = scale.points_to_double / math.log(2)
        features = list(self.model.features)
        slopes = [-factor * weight for weight in self.model.weights]
        max_points = [
            max(slope * bin_.woe for bin_ in self.bins[name])
            for name, slope in zip(features, slopes)
        ]
        base_points = None
        if features:
            feature_bins = self.bins[features[0]]
            odds = sum(bin_.good_count for bin_ in feature_bins) / sum(
                bin_.bad_count for bin_ in feature_bins
            )
            base_points = scale.points + factor * (
                math.log(odds / scale.odds) - self.model.intercept
            )

        def compute_shortfall(points: Column, index: Column) -> Column:
            return struct(
                (points - lit(max_points).cast("array<double>")[index]).alias("gap"),
                index.alias("place"),
            )

        feature_points = zip_with(
            CREDIT_SCORE,
            lit(slopes).cast("array<double>"),
            lambda woe, slope: slope * woe,
        )
        shortfalls = sort_array(
            F.filter(transform(CREDIT_SCORE, compute_shortfall), lambda x: x["gap"] < 0)
        )
        feature_names = lit(features).cast("array<string>")
        total_points = aggregate(
            CREDIT_SCORE,
            lit(base_points).cast("double"),
            lambda acc, points: acc + points,
        )
        return (
            _with_woe(df, self.bins, CREDIT_SCORE)
            .withColumn(CREDIT_SCORE, feature_points)
            .withColumn(
                REASONS,
                transform(
                    F.slice(shortfalls, 1, reason_count),
                    lambda x: feature_names[x["place"]],
                ),
            )
            .withColumn(CREDIT_SCORE, F.round(total_points).cast("int"))
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature and bin, including the regression coefficient and intercept."""
        terms = zip(self.model.features, self.model.weights)
        rows = [
            (name, *bin_, weight, self.model.intercept)
            for name, weight in terms
            for bin_ in self.bins[name]
        ]
        return create_small_df(spark, rows, _BIN_TABLE_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the bin edges, WoE values and coefficients to a single JSON file."""
        storage.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scorecard":
        """Load a scorecard from a JSON file written by `save`."""
        state = storage.read_json(spark, path)
        bins = {
            name: [Bin(*fields) for fields in saved_bins]
            for name, saved_bins in state["bins"].items()
        }
        return cls(bins, LinearModel(**state["model"]))


def _with_woe(
    df: DataFrame, bins: Mapping[str, Sequence[Bin]], output_col: str
) -> DataFrame:
    """Add the array column `output_col` with the WoE-encoded value of each feature."""
    woe_exprs = []
    for index, feature_bins in enumerate(bins.values()):
        woe_by_bin = {bin_.bin_no: bin_.woe for bin_ in feature_bins}
        woe_lookup = lit(
            [woe_by_bin.get(bin_no, 0.0) for bin_no in range(MISSING_BIN, BINS)]
        )
        bin_edges = [
            bin_.upper_cut for bin_ in feature_bins if bin_.upper_cut is not None
        ]
        woe_exprs.append(
            woe_lookup[binning.bin_no(col(output_col)[index], bin_edges) - MISSING_BIN]
        )
    values = array(*feature_values(df, list(bins)))
    return df.withColumn(output_col, values).withColumn(
        output_col, array(*woe_exprs).cast("array<double>")
    )
