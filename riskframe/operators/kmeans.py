"""K-means over a few numeric columns, with reproducible results and no empty clusters.

MLlib does the fitting, but it cannot take initial centres or reseed an empty cluster, and it stops
prematurely when an outlier dominates all other distances. Those cases run Lloyd's algorithm as DataFrame
aggregations, collecting only per-cluster statistics to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, var_pop, xxhash64

from riskframe.execution import repartition_deterministically

MAX_ITERATIONS = 300
# The fit has converged when at most this fraction of the points is closer to another cluster's mean.
_CONVERGENCE_TOLERANCE = 0.001

type Point = Sequence[float]


class Cluster(NamedTuple):
    """Statistics of the points assigned to `centre`: count, mean and sum of squared distances to the mean."""

    centre: Point
    size: int
    mean: Point
    squared_error: float


def squared_distance_sql(columns: Sequence[str], centre: Point, scale: Point) -> str:
    """Build SQL for a row's squared Euclidean distance to `centre`, dividing each dimension by its `scale`."""
    return " + ".join(
        f"pow((`{name}` - {coord!r}D) / {divisor!r}D, 2)"
        for name, coord, divisor in zip(columns, centre, scale)
    )


def nearest_index(distances: Sequence[str]) -> Column:
    """Return the 0-based index of the smallest distance (argmin). Ties go to the lowest index."""
    candidates = (
        f"named_struct('distance', {distance}, 'place', {index})"
        for index, distance in enumerate(distances)
    )
    return expr(f"array_min(array({', '.join(candidates)})).place")


@dataclass(frozen=True)
class FeatureSpace:
    """Cached `points` with no missing values, and the `scale` by which each of their `columns` is divided."""

    points: DataFrame
    columns: Sequence[str]
    scale: Point

    def fit(self, k: int, seed: int) -> list[Cluster]:
        """Fit `k` non-empty clusters, or one per distinct point if there are fewer than `k`."""
        if self.points.isEmpty():
            return []
        centres = self._mllib_centres(k, seed) if k > 1 else [[0.0] * len(self.columns)]
        clusters = _non_empty_clusters(self._step(centres)[0])
        if self._unsettled_share(clusters) > _CONVERGENCE_TOLERANCE:
            clusters = _non_empty_clusters(
                self.refine([cluster.mean for cluster in clusters])
            )
        while len(clusters) < k and (new_centre := self._furthest_point(clusters)):
            reseeded_clusters = _non_empty_clusters(
                self.refine([*(cluster.mean for cluster in clusters), new_centre])
            )
            if _total_squared_error(reseeded_clusters) >= _total_squared_error(
                clusters
            ):
                break
            clusters = reseeded_clusters
        return clusters

    def refine(self, centres: Sequence[Point]) -> list[Cluster]:
        """Run Lloyd's algorithm from `centres` until assignments stop changing. Empty clusters keep their centres."""
        clusters, checksums = self._step(centres)
        for _ in range(MAX_ITERATIONS - 1):
            previous_checksums = checksums
            clusters, checksums = self._step([cluster.mean for cluster in clusters])
            if checksums == previous_checksums:
                break
        return clusters

    def _mllib_centres(self, k: int, seed: int) -> list[Point]:
        scaled = array(
            *(col(name) / divisor for name, divisor in zip(self.columns, self.scale))
        )
        features_df = self.points.select(array_to_vector(scaled).alias("features"))
        # The default block solver fails when there are fewer distinct points than clusters.
        model = KMeans(k=k, seed=seed, maxIter=MAX_ITERATIONS, solver="row").fit(
            features_df
        )
        return [(centre * self.scale).tolist() for centre in model.clusterCenters()]

    def _unsettled_share(self, clusters: Sequence[Cluster]) -> float:
        current_assignment = nearest_index(
            self._distances([cluster.centre for cluster in clusters])
        )
        next_assignment = nearest_index(
            self._distances([cluster.mean for cluster in clusters])
        )
        return self.points.agg(
            avg((current_assignment != next_assignment).cast("int"))
        ).first()[0]

    def _distances(self, centres: Sequence[Point]) -> list[str]:
        return [
            squared_distance_sql(self.columns, centre, self.scale) for centre in centres
        ]

    def _step(self, centres: Sequence[Point]) -> tuple[list[Cluster], dict[int, tuple]]:
        """Assign each point to its nearest centre and return the clusters and their membership checksums.

        The checksums are exact, unlike the means, whose floating-point rounding depends on summation order.
        """
        variance = sum(
            var_pop(name) / divisor / divisor
            for name, divisor in zip(self.columns, self.scale)
        )
        stats_df = self.points.groupBy(
            nearest_index(self._distances(centres)).alias("place")
        ).agg(
            count("*").alias("size"),
            array(*map(avg, self.columns)).alias("mean"),
            variance.alias("variance"),
            F.sum(xxhash64(*self.columns).cast("decimal(20,0)")).alias("checksum"),
        )
        rows = stats_df.collect()
        clusters = [Cluster(centre, 0, centre, 0.0) for centre in centres]
        for row in rows:
            clusters[row.place] = Cluster(
                centres[row.place], row.size, row.mean, row.size * row.variance
            )
        return clusters, {row.place: (row.size, row.checksum) for row in rows}

    def _furthest_point(self, clusters: Sequence[Cluster]) -> Point | None:
        """Return the point furthest from its nearest cluster mean, or None if every point equals a mean."""
        distances_sql = ", ".join(
            self._distances([cluster.mean for cluster in clusters])
        )
        distance_and_point = array(
            expr(f"array_min(array({distances_sql}))"), *self.columns
        )
        distance, *point = self.points.agg(F.max(distance_and_point)).first()[0]
        return point if distance > 0 else None


def _non_empty_clusters(clusters: Sequence[Cluster]) -> list[Cluster]:
    return [cluster for cluster in clusters if cluster.size]


def _total_squared_error(clusters: Sequence[Cluster]) -> float:
    return sum(cluster.squared_error for cluster in clusters)


def select_complete_points(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Select `columns` as doubles from the rows where none is missing, ready to cache for a `FeatureSpace`."""
    complete_df = df.dropna(subset=list(columns))
    repartitioned_df = repartition_deterministically(
        complete_df, key, complete_df.count(), work_per_row=2
    )
    return repartitioned_df.select(*(col(name).cast("double") for name in columns))
