"""Exact binary classification metrics, for any number of models at once.

Every function takes rows with `is_high_risk` and a `score` column and evaluates each `by` group
independently. Rows whose label is not 0 or 1, or whose score is not finite, are excluded.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    desc,
    get,
    greatest,
    inline,
    least,
    lit,
    nullif,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from riskframe.columns import LABEL, PROBABILITY
from riskframe.execution import (
    broadcast_if_small,
    limit_sketch_partitions,
    filter_without_pushdown,
)
from riskframe.functions.numbers import finite_or_null, ratio_or_zero, snap_to_zero
from riskframe.functions.risk import predicted_class
from riskframe.operators.quantiles import quantile_probabilities
from riskframe.operators.sampling import filter_labelled_rows
from riskframe.operators.score_runs import slice_counts
from riskframe.operators.skew import bisect, with_running_totals
from riskframe.sources.storage import checkpoint

# The cells of the confusion matrix by (true class, predicted class).
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}
RATES = ("accuracy", "precision_score", "recall_score", "f1_score")
METRICS = (*CONFUSION_CELLS, *RATES, "roc_auc")

_SCORE = "threshold"
_WIDE_DECIMAL_TYPE = "decimal(38,0)"
_AUC_BINS = 512
_AUC_SKETCH_ACCURACY = 10_000


def _to_class_indicators(
    scored_df: DataFrame, score: str, by: Sequence[str]
) -> DataFrame:
    """Drop invalid rows and encode the label as 0/1 indicator columns `positives` and `negatives`."""
    label = col(LABEL).cast("bigint")
    columns = (
        finite_or_null(col(score)).alias(_SCORE),
        label.alias("positives"),
        (1 - label).alias("negatives"),
    )
    return filter_without_pushdown(
        filter_labelled_rows(scored_df).select(*by, *columns), col(_SCORE).isNotNull()
    )


def _sum_or_zero(counts: Column) -> Column:
    return coalesce(F.sum(counts), lit(0))


def _class_count_aggs() -> list[Column]:
    return [_sum_or_zero(col(name)).alias(name) for name in ("positives", "negatives")]


def _confusion_count_aggs() -> list[Column]:
    prediction = predicted_class(col(_SCORE))
    return [
        _sum_or_zero(
            when(prediction == predicted, col("positives" if actual else "negatives"))
        ).alias(name)
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def _rate_exprs() -> dict[str, Column]:
    tp, fp, tn, fn = map(col, CONFUSION_CELLS)
    fractions = [
        (tp + tn, tp + fp + tn + fn),
        (tp, tp + fp),
        (tp, tp + fn),
        (2 * tp, 2 * tp + fp + fn),
    ]
    return {name: ratio_or_zero(*fraction) for name, fraction in zip(RATES, fractions)}


def _roc_auc_agg(sliced: bool = False) -> Column:
    """Build the ROC AUC aggregate over class counts ranked by descending score.

    AUC is the fraction of concordant positive-negative pairs, with ties counting as half. Pairs within
    a row are ties, unless the counts are `sliced` and so carry their own concordant pair count.
    Pair counts overflow 64 bits at a few billion rows, so they are decimals. Long division makes the
    result depend only on the fraction's value, so that models with equal AUC tie exactly.
    """
    scale = 10**12
    negatives = col("negatives").cast(_WIDE_DECIMAL_TYPE)
    positives = col("positives")
    tp = col("positives_so_far")
    if sliced:
        concordant_pairs_x2 = F.sum(
            negatives * (2 * (tp - positives)) + col("won_twice")
        )
    else:
        concordant_pairs_x2 = F.sum(negatives * (2 * tp - positives))
    total_pairs_x2 = nullif(
        2 * F.sum("positives").cast(_WIDE_DECIMAL_TYPE) * F.sum("negatives"), lit(0)
    )
    high_digits = call_function("div", concordant_pairs_x2 * scale, total_pairs_x2)
    low_digits = call_function(
        "div", concordant_pairs_x2 * scale % total_pairs_x2 * scale, total_pairs_x2
    )
    return (high_digits + low_digits / scale) / scale


def classification_metrics(
    scored_df: DataFrame, score: str = PROBABILITY, by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts, accuracy, and positive-class precision, recall and F1. Undefined rates are 0."""
    return (
        _to_class_indicators(scored_df, score, by)
        .groupBy(*by)
        .agg(*_confusion_count_aggs())
        .withColumns(_rate_exprs())
    )


def confusion_matrix(metrics_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot the confusion counts into four rows per group, each with its share of the true class."""
    class_size = {1: col("tp") + col("fn"), 0: col("tn") + col("fp")}
    cells = (
        struct(
            lit(actual).alias(LABEL),
            lit(predicted).alias("predicted_class"),
            col(name).alias("row_count"),
            ratio_or_zero(col(name), class_size[actual]).alias("share"),
        )
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    )
    return metrics_df.select(*by, inline(array(*cells)))


@dataclass(frozen=True)
class Ranking:
    """Class counts per distinct score, with running totals in descending score order.

    The input is scanned once. No group's scores are ever sorted in a single task.
    """

    counts: DataFrame
    by: Sequence[str]

    @classmethod
    def of(
        cls,
        scored_df: DataFrame,
        score: str = PROBABILITY,
        by: Sequence[str] = (),
        sliced: bool = False,
    ) -> "Ranking":
        """Build a ranking from all rows with a valid label and score.

        A `sliced` ranking keeps one row of counts per slice of sorted scores. It gives the same `roc_auc`
        several times faster, but does not support threshold-based metrics or nested `by` columns.
        """
        valid_df = _to_class_indicators(scored_df, score, by)
        if not sliced:
            return cls._of_usable(valid_df, by)
        cumulative_positives = F.sum("positives").over(
            Window.partitionBy(*by).orderBy(desc("slice"))
        )
        return cls(
            slice_counts(valid_df, by, _SCORE).withColumn(
                "positives_so_far", cumulative_positives
            ),
            by,
        )

    @classmethod
    def _of_usable(cls, valid_df: DataFrame, by: Sequence[str]) -> "Ranking":
        counts_df = checkpoint(
            valid_df.groupBy(*by, _SCORE).agg(*_class_count_aggs())
        ).withColumn("points", lit(1))
        return cls(
            with_running_totals(
                counts_df, by, [-col(_SCORE)], ["positives", "negatives", "points"]
            ),
            by,
        )

    def roc_auc(self) -> DataFrame:
        """Compute the class counts and ROC AUC. The AUC is null if either class is absent."""
        auc = _roc_auc_agg(sliced="won_twice" in self.counts.columns)
        return self.counts.groupBy(*self.by).agg(
            *_class_count_aggs(), auc.alias("roc_auc")
        )

    def metrics(self) -> DataFrame:
        """Compute every metric in `METRICS`."""
        aggregated_df = self.counts.groupBy(*self.by).agg(
            *_confusion_count_aggs(), _roc_auc_agg().alias("roc_auc")
        )
        return aggregated_df.withColumns(_rate_exprs()).select(*self.by, *METRICS)

    def separation(self) -> DataFrame:
        """Compute class separation metrics: `gini`, `average_precision` and the Kolmogorov-Smirnov statistic.

        `ks_statistic` is the maximum absolute difference between the true and false positive rates, and
        `ks_threshold` is the highest score that attains it. A metric is null if a class it requires is absent.
        """
        tp = col("positives_so_far")
        fp = col("negatives_so_far")
        gap = F.abs(
            tp.cast(_WIDE_DECIMAL_TYPE) * col("negatives_in_all")
            - fp.cast(_WIDE_DECIMAL_TYPE) * col("positives_in_all")
        )
        max_gap = F.max(struct(gap.alias("gap"), _SCORE))
        total_pairs = F.sum("positives").cast("double") * F.sum("negatives")
        return self.counts.groupBy(*self.by).agg(
            snap_to_zero(2 * _roc_auc_agg() - 1).alias("gini"),
            try_divide(
                F.sum(col("positives") * (tp / (tp + fp))), F.sum("positives")
            ).alias("average_precision"),
            try_divide(max_gap["gap"].cast("double"), total_pairs).alias(
                "ks_statistic"
            ),
            when(total_pairs > 0, max_gap[_SCORE]).alias("ks_threshold"),
        )

    def cheapest_cutoff(self, miss_cost: int = 5, refusal_cost: int = 1) -> DataFrame:
        """Find the decline `threshold` that minimises the misclassification cost.

        Ties go to the highest threshold. The threshold is null if none costs less than approving every row.
        A false negative (approving class 1) costs `miss_cost` and a false positive (declining class 0) costs
        `refusal_cost`. The result has both error counts, their `total_cost` and the `cost_of_approving_all`.
        """
        tp = col("positives_so_far")
        fp = col("negatives_so_far")
        saving = miss_cost * tp - refusal_cost * fp
        best = F.max(
            when(
                saving > 0,
                struct(saving.alias("saving"), _SCORE, tp.alias("tp"), fp.alias("fp")),
            )
        )
        best_tp, best_fp = (coalesce(best[name], lit(0)) for name in ("tp", "fp"))
        positives = _sum_or_zero(col("positives"))
        negatives = _sum_or_zero(col("negatives"))
        best_fn = positives - best_tp
        return self.counts.groupBy(*self.by).agg(
            best[_SCORE].alias(_SCORE),
            try_divide(best_fn + negatives - best_fp, positives + negatives).alias(
                "approval_rate"
            ),
            best_fn.alias("missed_count"),
            best_fp.alias("refused_count"),
            (miss_cost * best_fn + refusal_cost * best_fp).alias("total_cost"),
            (miss_cost * positives).alias("cost_of_approving_all"),
        )

    def bands(self, num_bands: int = 10) -> DataFrame:
        """Compare predicted and observed risk in `num_bands` score bands of similar size, highest risk first.

        Tied scores share a band, so some bands may be absent. `captured_share` is the cumulative
        fraction of positives in this band and all higher-risk bands.
        """
        size, cumulative, total = (
            col(f"positives{suffix}") + col(f"negatives{suffix}")
            for suffix in ("", "_so_far", "_in_all")
        )
        band_no = (
            1 + call_function("div", num_bands * (cumulative - size), total)
        ).cast("int")
        min_score = F.min(_SCORE)
        max_score = F.max(_SCORE)
        return self.counts.groupBy(*self.by, band_no.alias("band_no")).agg(
            F.sum(size).alias("row_count"),
            F.sum("positives").alias("high_risk_count"),
            min_score.alias("min_score"),
            least(
                greatest(F.sum(size * col(_SCORE)) / F.sum(size), min_score), max_score
            ).alias("mean_score"),
            max_score.alias("max_score"),
            (F.sum("positives") / F.sum(size)).alias("observed_rate"),
            try_divide(F.max("positives_so_far"), F.max("positives_in_all")).alias(
                "captured_share"
            ),
        )

    def roc_curve(self) -> DataFrame:
        """Return the ROC curve: the origin plus one point per distinct score. Collinear points are kept."""
        threshold_point = struct(
            col("points_so_far").alias("point_no"),
            _SCORE,
            col("positives_so_far").alias("tp"),
            col("negatives_so_far").alias("fp"),
        )
        zero = lit(0).cast("bigint")
        origin = struct(
            zero.alias("point_no"),
            lit(None).cast("double").alias(_SCORE),
            zero.alias("tp"),
            zero.alias("fp"),
        )
        points = when(
            col("points_so_far") == 1, array(origin, threshold_point)
        ).otherwise(array(threshold_point))
        return (
            self.counts.select(
                *self.by, inline(points), "positives_in_all", "negatives_in_all"
            )
            .withColumns(
                {
                    "tpr": try_divide("tp", "positives_in_all"),
                    "fpr": try_divide("fp", "negatives_in_all"),
                }
            )
            .drop("positives_in_all", "negatives_in_all")
        )


def approximate_roc_auc(
    scored_df: DataFrame, score: str = PROBABILITY, by: Sequence[str] = ()
) -> DataFrame:
    """Approximate `Ranking.roc_auc` to within 0.0011, shuffling only about 1,000 counts per group and task.

    Scores are binned at 512 quantiles of the positive class. Each bin edge gets its own bin, so heavily
    tied scores are counted exactly. Only pairs within one of the other bins are approximated, as ties.
    Such a bin holds at most 1/512 of the positives plus the sketch error; the error bound is half of that.
    """
    valid_df = _to_class_indicators(scored_df, score, by).withColumn(
        "group", struct(lit(0), *by)
    )
    quantiles = percentile_approx(
        _SCORE, quantile_probabilities(_AUC_BINS), _AUC_SKETCH_ACCURACY
    )
    positives_df = limit_sketch_partitions(valid_df.filter(col("positives") == 1))
    edges_df = checkpoint(positives_df.groupBy("group").agg(quantiles.alias("edges")))

    def is_at_or_above_edge(step: int, index: Column) -> Column:
        return get("edges", (2 * index + 1) * step - 1) <= col(_SCORE)

    joined_df = valid_df.join(broadcast_if_small(edges_df), "group", "left").withColumn(
        "passed", lit(0)
    )
    is_on_edge = get("edges", col("passed") - 1).eqNullSafe(col(_SCORE))
    binned_df = bisect(joined_df, "passed", _AUC_BINS - 1, is_at_or_above_edge)
    return Ranking._of_usable(
        binned_df.withColumn(_SCORE, 2 * col("passed") - is_on_edge.cast("int")), by
    ).roc_auc()


def build_leaderboard(runs_df: DataFrame, key: str) -> DataFrame:
    """Add `place` and `is_champion`, ranking by descending `roc_auc` (nulls last), then ascending `key`."""
    auc = col("roc_auc")
    candidates_df = checkpoint(runs_df).withColumn("entrants", lit(1))
    ranked_df = with_running_totals(
        candidates_df, [], [auc.isNull(), -auc, col(key)], ["entrants"]
    )
    rank = col("entrants_so_far").cast("int")
    is_champion = coalesce((rank == 1) & (auc > 0), lit(False))
    return ranked_df.select(
        *runs_df.columns, rank.alias("place"), is_champion.alias("is_champion")
    )
