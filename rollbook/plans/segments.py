"""Cluster students by the level and spread of their marks."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import comma_join
from rollbook.operators.frames import extend, aggregate_by
from rollbook.scratch import materialize
from rollbook.tables import IS_VALID_SCORE

_CENTROID_COLUMNS = {
    "mean_score": "centre_mean",
    "min_score": "centre_min",
    "max_score": "centre_max",
}
_SEED = 7

# K-means has converged once the centroids move by no more than floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-9
_MAX_ITERATIONS = 10_000


def _centres(points: DataFrame, num_segments: int) -> list[tuple[float, ...]]:
    """Fit k-means centroids, merging duplicates into weighted points to keep iterations cheap."""
    weighted = aggregate_by(points, list(_CENTROID_COLUMNS), weight="double(count(*))")
    weighted = materialize(weighted.orderBy(*_CENTROID_COLUMNS))
    sample_points = [
        tuple(map(float, point))
        for point in weighted.drop("weight").take(num_segments + 1)
    ]
    if len(sample_points) <= num_segments:
        return sample_points or [(0.0, 0.0, 0.0)]
    kmeans = KMeans(
        k=num_segments,
        weightCol="weight",
        seed=_SEED,
        tol=_ROUNDING_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
    )
    model = kmeans.fit(
        weighted.withColumn("features", array_to_vector(F.array(*_CENTROID_COLUMNS)))
    )
    if model.summary.numIter == _MAX_ITERATIONS:
        raise ArithmeticError(f"the centres still move after {_MAX_ITERATIONS} steps")
    centroids = [tuple(map(float, centroid)) for centroid in model.clusterCenters()]
    # Random initialisation can yield too few centroids on tiny inputs, so pad with data points.
    return list(dict.fromkeys(centroids + sample_points))[:num_segments]


def assign_performance_segments(
    students: DataFrame, marks: DataFrame, num_segments: int = 5
) -> DataFrame:
    """Assign each student with at least two valid marks to the segment with the nearest centroid.

    The features are the mean, minimum and maximum score. Segments are numbered by ascending mean.
    """
    points = aggregate_by(
        marks.filter(IS_VALID_SCORE),
        ["student_id"],
        marks="count(*)",
        mean_score="avg(score)",
        min_score="min(score)",
        max_score="max(score)",
    )
    points = (
        points.filter("marks >= 2")
        .drop("marks")
        .join(students, "student_id", "left_semi")
    )
    points = materialize(points)

    def candidate_expr(segment: int, centroid: tuple[float, ...]) -> str:
        coordinates = dict(zip(_CENTROID_COLUMNS, centroid, strict=True))
        squared_distance = " + ".join(
            f"pow({feature} - {value!r}D, 2)" for feature, value in coordinates.items()
        )
        fields = comma_join(
            f"{value!r}D AS {_CENTROID_COLUMNS[feature]}"
            for feature, value in coordinates.items()
        )
        return f"struct({squared_distance} AS distance, {segment} AS segment, {fields})"

    candidates = (
        candidate_expr(*entry)
        for entry in enumerate(sorted(_centres(points, num_segments)), 1)
    )
    assigned = extend(points, nearest=f"array_min(array({comma_join(candidates)}))")
    return assigned.selectExpr(*points.columns, "nearest.*").drop("distance")
