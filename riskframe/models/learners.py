"""Learners for the three model families. Each instance is one hyperparameter configuration."""

import math
from collections.abc import Hashable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import batched
from typing import ClassVar, Literal

from pyspark import StorageLevel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, get, lit, rint

from riskframe.columns import LABEL, ROW_NO
from riskframe.execution import cached, repartition_deterministically, run_concurrently
from riskframe.models import boosting, forests, histograms, newton
from riskframe.models.inputs import feature_values, fill_missing_with_zero
from riskframe.models.linear import LinearModel
from riskframe.models.trees import SCORES, PruningParams, TreeEnsemble
from riskframe.operators.sampling import (
    CLASSES,
    FOLD,
    ClassCounts,
    DatasetSplit,
    balanced_weight,
)
from riskframe.sources.storage import checkpoint

type Model = LinearModel | TreeEnsemble

_KEY, _VALUES = "key", "values"
# MLlib's maximum tree depth, used when no limit is set.
_MAX_DEPTH = 30
_BATCHES_AT_ONCE = 2
_MAX_LBFGS_ITERATIONS = 1_000


@dataclass(frozen=True)
class TrainingSet:
    """Training rows with a unique key, a zero-filled feature array, the label and the fold."""

    rows: DataFrame
    features: Sequence[str]
    counts: ClassCounts
    seed: int

    @property
    def row_count(self) -> int:
        return sum(self.counts.values())

    @property
    def has_both_classes(self) -> bool:
        return all(self.counts.values())

    @property
    def base_rate(self) -> float:
        """The Laplace-smoothed rate of class 1, used as the fallback prediction when a class is absent."""
        return (self.counts[1] + 1) / (self.row_count + 2)

    def weighted(self, balanced: bool) -> DataFrame:
        """Select the feature `values`, the `label` and a `weight` that is 1 unless `balanced` is set."""
        weight = balanced_weight(self.counts) if balanced else lit(1.0)
        return self.rows.select(
            _VALUES, col(LABEL).cast("double").alias("label"), weight.alias("weight")
        )

    def class_weights(self, balanced: bool) -> list[float]:
        """Return the row weight for each class, rounded to a multiple of 2**-16 so that sums are exact."""
        weights = (
            self.row_count / (len(CLASSES) * self.counts[label]) if balanced else 1
            for label in CLASSES
        )
        return [round(weight * 2**16) / 2**16 for weight in weights]

    def binned(self, balanced: bool) -> AbstractContextManager[histograms.BinnedRows]:
        """Bin the rows to one byte per feature and cache them for tree training."""
        label = col(LABEL).cast("int")
        weight = get(lit(self.class_weights(balanced)), label)
        weighted_df = self.rows.select(
            _KEY, _VALUES, label.alias("label"), weight.alias("weight")
        )
        return histograms.binned(weighted_df, self.features, self.row_count, self.seed)

    def for_mllib(self, balanced: bool, work_per_row: int = 1) -> DataFrame:
        """Return weighted rows with a `features` vector, partitioned deterministically for a reproducible fit.

        MLlib runs hundreds of jobs and serializes the full lineage for each, so the result is checkpointed.
        The column metadata lets MLlib skip the scans that infer the number of features and classes.
        """
        repartitioned = replace(
            self,
            rows=repartition_deterministically(
                self.rows, _KEY, self.row_count, work_per_row
            ),
        )
        features_metadata = {"ml_attr": {"num_attrs": len(self.features)}}
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(CLASSES)}}
        features = array_to_vector(col(_VALUES)).alias(
            "features", metadata=features_metadata
        )
        label = col("label").alias("label", metadata=label_metadata)
        # Multiples of 2**-16 sum exactly, so task completion order cannot change which split is chosen.
        weight = (rint(col("weight") * 2**16) / 2**16).alias("weight")
        return checkpoint(
            repartitioned.weighted(balanced).select(features, label, weight)
        )


@contextmanager
def training_set(
    split: DatasetSplit, features: Sequence[str], seed: int = 42, key: str = ROW_NO
) -> Iterator[TrainingSet]:
    """Yield the training set of `split`, cached until the context exits."""
    values = array(*fill_missing_with_zero(feature_values(split.rows, features)))
    train_df = split.train.select(
        col(key).alias(_KEY), values.alias(_VALUES), LABEL, FOLD
    )
    # Spark compresses cached arrays only in serialized blocks.
    with cached(train_df, StorageLevel.MEMORY_AND_DISK) as cached_df:
        yield TrainingSet(cached_df, features, split.train_counts(), seed)


@dataclass(frozen=True)
class Logistic:
    """L2-regularized logistic regression that minimizes `c` times the total log loss plus half the squared weights.

    Both solvers converge to the same minimum or raise. `newton` needs few passes, each quadratic in
    the number of features; `lbfgs` is cheaper with a few hundred features or more.
    """

    family: ClassVar[str] = "Logistic Regression"
    c: float = 1.0
    balanced: bool = True
    solver: Literal["newton", "lbfgs"] = "newton"

    @property
    def parameters(self) -> dict:
        """The tuned hyperparameters, keyed by the names used in result tables."""
        return {"C": self.c}

    def fit(self, data: TrainingSet) -> LinearModel:
        return self._fit_each([self.c], data)[0]

    def fit_group(self) -> Hashable:
        """Return a grouping key. Configurations with the same key can be scored from a single fit."""
        return self.family, self.balanced, self.solver

    def score_group(
        self, configs: Sequence["Logistic"], data: TrainingSet, validation_df: DataFrame
    ) -> DataFrame:
        """Fit once on `data` and add a `SCORES` array to `validation_df`, with one score per configuration."""
        models = self._fit_each([config.c for config in configs], data)
        return validation_df.withColumn(
            SCORES, array(*(model.array_probability(col(_VALUES)) for model in models))
        )

    def _fit_each(
        self, c_values: Sequence[float], data: TrainingSet
    ) -> list[LinearModel]:
        width = len(data.features)
        if not data.has_both_classes:
            coefficients = [
                [0.0] * width + [math.log(data.base_rate / (1 - data.base_rate))]
            ] * len(c_values)
        elif self.solver == "newton":
            coefficients = newton.fit_logistic(
                data.weighted(self.balanced), width, [1 / c for c in c_values]
            ).tolist()
        else:
            coefficients = [self._fit_lbfgs(c, data) for c in c_values]
        return [
            LinearModel(data.features, weights, intercept)
            for *weights, intercept in coefficients
        ]

    def _fit_lbfgs(self, c: float, data: TrainingSet) -> list[float]:
        # MLlib averages the loss over the row weights, which sum to the row count.
        reg_param = 1 / (c * data.row_count)
        estimator = LogisticRegression(
            regParam=reg_param, standardization=False, weightCol="weight"
        )
        model = estimator.setMaxIter(_MAX_LBFGS_ITERATIONS).fit(
            data.for_mllib(self.balanced)
        )
        if model.summary.totalIterations >= _MAX_LBFGS_ITERATIONS:
            raise RuntimeError(
                f"The logistic regression did not converge in {_MAX_LBFGS_ITERATIONS} iterations"
            )
        return [*model.coefficients.toArray().tolist(), model.intercept]


@dataclass(frozen=True)
class Forest:
    """A random forest that splits nodes with at least `min_split` sampled rows.

    `max_depth=None` uses MLlib's limit of 30. If `grown_to` is set, trees are grown to that depth and then
    pruned to `max_depth`. Configurations with the same `grown_to` share fits during hyperparameter search,
    and refitting the best one yields exactly the same pruned trees.

    Trees are trained `batch_size` at a time and written directly to a node table. Reduce it for deep trees on
    large datasets. Both solvers split by Gini impurity over 32 bins, but their random sampling differs. `mllib`
    needs several times the time and space, and its sampling depends on the batch size as well as the seed.
    """

    family: ClassVar[str] = "Random Forest"
    tree_count: int = 100
    max_depth: int | None = 10
    min_split: int = 2
    balanced: bool = False
    grown_to: int = 0
    batch_size: int = 50
    solver: Literal["histograms", "mllib"] = "histograms"

    @property
    def parameters(self) -> dict:
        return {
            "n_estimators": self.tree_count,
            "max_depth": self.cut.depth,
            "min_samples_split": self.min_split,
        }

    @property
    def cut(self) -> PruningParams:
        return PruningParams(
            self.tree_count, self.max_depth or _MAX_DEPTH, self.min_split
        )

    @property
    def _grown_depth(self) -> int:
        return max(self.cut.depth, self.grown_to)

    def batches(self, data: TrainingSet) -> dict[int, RandomForestClassifier]:
        """Return an MLlib estimator for each batch of trees, keyed by its first tree id. `data` supplies only the seed."""
        return {
            first_tree_id: RandomForestClassifier(
                numTrees=min(self.batch_size, self.tree_count - first_tree_id),
                maxDepth=self._grown_depth,
                featureSubsetStrategy="sqrt",
                weightCol="weight",
                cacheNodeIds=True,
                # MLlib adds the partition index to the seed, so batch seeds must be far apart.
                seed=data.seed + (first_tree_id << 32),
            )
            for first_tree_id in range(0, self.tree_count, self.batch_size)
        }

    def fit(self, data: TrainingSet) -> TreeEnsemble:
        if self.solver == "histograms":
            return (
                replace(self, grown_to=0)
                ._grow(data)
                .without_splits_under(self.min_split)
            )
        ensemble = self._grow(data).without_splits_under(self.min_split)
        return (
            ensemble.cut_to_depth(self.cut.depth)
            if self.cut.depth < self._grown_depth
            else ensemble
        )

    def _grow(self, data: TrainingSet) -> TreeEnsemble:
        spark = data.rows.sparkSession
        if not data.has_both_classes:
            return TreeEnsemble.constant(spark, data.features, data.base_rate)
        if self._grown_depth > _MAX_DEPTH:
            raise ValueError(
                f"A tree has at most {_MAX_DEPTH} levels, not {self._grown_depth}"
            )
        node_tables = (
            self._grow_by_mllib(data)
            if self.solver == "mllib"
            else self._grow_by_histograms(data)
        )
        return TreeEnsemble(
            data.features, reduce(lambda acc, df: acc.union(df), node_tables)
        )

    def _grow_by_histograms(self, data: TrainingSet) -> list[DataFrame]:
        weights = data.class_weights(self.balanced)
        batches = batched(range(self.tree_count), self.batch_size)
        with data.binned(self.balanced) as binned_rows:
            return [
                forests.grow_trees(
                    binned_rows, tree_ids, self._grown_depth, weights, data.seed
                )
                for tree_ids in batches
            ]

    def _grow_by_mllib(self, data: TrainingSet) -> list[DataFrame]:
        spark = data.rows.sparkSession
        train_df = data.for_mllib(self.balanced, work_per_row=3)

        def fit_batch(
            first_tree_id: int, estimator: RandomForestClassifier
        ) -> DataFrame:
            nodes_df = TreeEnsemble.from_mllib(
                spark, estimator.fit(train_df), data.features
            ).nodes
            return nodes_df.withColumn("tree_id", col("tree_id") + first_tree_id)

        return run_concurrently(
            spark,
            [partial(fit_batch, *batch) for batch in self.batches(data).items()],
            _BATCHES_AT_ONCE,
        )

    def fit_group(self) -> Hashable:
        """Return a grouping key. A forest of full batches is a prefix of any larger one, so they can share a fit."""
        unaligned_tree_count = (
            self.tree_count if self.tree_count % self.batch_size else None
        )
        return (
            self.family,
            self.balanced,
            self._grown_depth,
            self.batch_size,
            unaligned_tree_count,
        )

    def score_group(
        self, configs: Sequence["Forest"], data: TrainingSet, validation_df: DataFrame
    ) -> DataFrame:
        largest = max(configs, key=lambda config: config.tree_count)
        return largest._grow(data).score_cuts(
            validation_df, col(_VALUES), [config.cut for config in configs]
        )


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees trained with log loss on unweighted rows.

    Both solvers run the same algorithm, but with 10,000 rows or more they fit bin edges on different samples.
    `histograms` shares passes over the data across all configurations in a search; `mllib` fits them separately.
    """

    family: ClassVar[str] = "Gradient Boosting"
    stages: int = 100
    learning_rate: float = 0.1
    max_depth: int = 3
    solver: Literal["histograms", "mllib"] = "mllib"

    @property
    def parameters(self) -> dict:
        return {
            "n_estimators": self.stages,
            "learning_rate": self.learning_rate,
            "max_depth": self.max_depth,
        }

    def fit(self, data: TrainingSet) -> TreeEnsemble:
        return self._fit_each([self], data)[0]

    def fit_group(self) -> Hashable:
        return self.family, self._path if self.solver == "mllib" else self.solver

    def score_group(
        self, configs: Sequence["Boosting"], data: TrainingSet, validation_df: DataFrame
    ) -> DataFrame:
        longest_by_path = {
            config._path: config
            for config in sorted(configs, key=lambda config: config.stages)
        }
        scored_df, scores = validation_df, {}
        for path_index, (path, model) in enumerate(
            zip(longest_by_path, self._fit_each(list(longest_by_path.values()), data))
        ):
            path_configs, column_name = [
                config for config in configs if config._path == path
            ], f"{SCORES}_{path_index}"
            pruning_params = [PruningParams(config.stages) for config in path_configs]
            scored_df = model.score_cuts(
                scored_df, col(_VALUES), pruning_params
            ).withColumnRenamed(SCORES, column_name)
            scores |= {
                config: col(column_name)[index]
                for index, config in enumerate(path_configs)
            }
        return scored_df.select(
            *validation_df.columns,
            array(*(scores[config] for config in configs)).alias(SCORES),
        )

    @property
    def _path(self) -> tuple[float, int]:
        """The boosting path key. Configurations that share it produce identical trees for their common stages."""
        return self.learning_rate, self.max_depth

    def _fit_each(
        self, configs: Sequence["Boosting"], data: TrainingSet
    ) -> list[TreeEnsemble]:
        if not data.has_both_classes:
            return [
                TreeEnsemble.constant(
                    data.rows.sparkSession, data.features, data.base_rate
                )
            ] * len(configs)
        if self.solver == "mllib":
            return [config._fit_mllib(data) for config in configs]
        with data.binned(balanced=False) as binned_rows:
            node_tables = boosting.fit_boosted_trees(
                binned_rows, [(config.stages, *config._path) for config in configs]
            )
        return [
            TreeEnsemble(data.features, nodes_df, boosted=True)
            for nodes_df in node_tables
        ]

    def _fit_mllib(self, data: TrainingSet) -> TreeEnsemble:
        estimator = GBTClassifier(
            maxIter=self.stages,
            stepSize=self.learning_rate,
            maxDepth=self.max_depth,
            seed=data.seed,
        )
        model = estimator.fit(data.for_mllib(balanced=False))
        return TreeEnsemble.from_mllib(data.rows.sparkSession, model, data.features)


type Learner = Logistic | Forest | Boosting


def fit(
    learner: Learner,
    split: DatasetSplit,
    features: Sequence[str],
    seed: int = 42,
    key: str = ROW_NO,
) -> Model:
    """Fit `learner` on the training set of `split`."""
    with training_set(split, features, seed, key) as data:
        return learner.fit(data)
