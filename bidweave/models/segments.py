"""Audience segmentation using k-means on user tag vectors."""

from functools import partial

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrays_zip,
    col,
    explode,
    greatest,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    size,
    sqrt,
    when,
    zeroifnull,
)

from bidweave.execution import run_concurrently
from bidweave.models.tag_vectors import compute_mean_vectors
from bidweave.operators.skew import broadcast_or_salt
from bidweave.sources.literals import empty_dataframe
from bidweave.sources.workspace import materialize

NUM_SEGMENTS = 8
# A single initialization often converges to a local optimum that merges two audiences and splits another.
NUM_STARTS = 4
# Each tag key is a dimension of the broadcast centroids. Exceeding this raises; keys are never merged or dropped.
MAX_KEYS = 1_000_000
MEANS_SCHEMA = "segment int, tag_key string, weight double"
SEGMENT_SCHEMA = "pyid string, tag_count bigint, segment int, distance double"


def segment_users(
    users: DataFrame,
    means_folder: str,
    num_segments: int = NUM_SEGMENTS,
    num_starts: int = NUM_STARTS,
    max_keys: int = MAX_KEYS,
) -> DataFrame:
    """Cluster users with ``tags`` into segments and write the segment means to a new folder.

    ``distance`` is the squared distance from a user's vector to the mean of their segment.
    """
    spark = users.sparkSession
    users = materialize(users.filter(size("tags") > 0).select("pyid", "tags"), "users")
    points = materialize(users.groupBy("tags").count(), "points")
    if points.select(explode("tags")).distinct().count() > max_keys:
        raise ValueError(f"the users have more than {max_keys} different tag keys")

    # Spark's k-means requires k to be at least 2 and at most the number of distinct points.
    num_clusters = min(num_segments, points.count())
    if num_clusters == 0:
        empty_dataframe(spark, MEANS_SCHEMA).write.parquet(means_folder)
        return empty_dataframe(spark, SEGMENT_SCHEMA)
    if num_clusters == 1:
        assignments = users.withColumn("segment", lit(0))
    else:
        vectorizer = CountVectorizer(
            inputCol="tags", outputCol="held", vocabSize=max_keys
        )
        vectorize = (
            Pipeline(
                stages=[vectorizer, Normalizer(inputCol="held", outputCol="features")]
            )
            .fit(points)
            .transform
        )
        model = _fit_best_kmeans(vectorize(points), num_clusters, num_starts)
        assignments = model.transform(vectorize(users)).select(
            "pyid", "tags", "segment"
        )
    compute_mean_vectors(assignments, "segment").write.parquet(means_folder)

    user_distances = _with_distances(assignments, read_means(spark, means_folder))
    return user_distances.select(
        "pyid",
        "tag_count",
        "segment",
        col("distances")[col("segment")].alias("distance"),
    )


def read_means(spark: SparkSession, means_folder: str) -> DataFrame:
    """Read the saved segment means."""
    return spark.read.schema(MEANS_SCHEMA).parquet(means_folder)


def assign_segments(users: DataFrame, means: DataFrame) -> DataFrame:
    """Assign each existing or new user with ``tags`` to the segment with the nearest mean."""
    user_distances = _with_distances(users.select("pyid", "tags"), means)
    candidates = arrays_zip(
        map_values("distances").alias("distance"),
        map_keys("distances").alias("segment"),
    )
    return user_distances.withColumn("nearest", array_min(candidates)).select(
        "pyid", "tag_count", "nearest.segment", "nearest.distance"
    )


def _fit_best_kmeans(
    points: DataFrame, num_clusters: int, num_starts: int
) -> KMeansModel:
    estimators = (
        KMeans(k=num_clusters, weightCol="count", predictionCol="segment", seed=seed)
        for seed in range(num_starts)
    )
    models = run_concurrently(
        points.sparkSession,
        *(partial(estimator.fit, points) for estimator in estimators),
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def _with_distances(users: DataFrame, means: DataFrame) -> DataFrame:
    """Add ``distances``, a map from segment to squared distance: 1 - 2 (user . mean) + |mean|^2."""
    sq_norms = dict(means.groupBy("segment").agg(F.sum(col("weight") ** 2)).collect())
    if not sq_norms:
        raise ValueError("there are no segment means")
    weights_by_key = means.groupBy("tag_key").agg(
        *(
            F.sum(when(col("segment") == segment, col("weight"))).alias(f"in_{segment}")
            for segment in sq_norms
        )
    )
    user_tags = users.withColumns(
        {"tag_count": size("tags").cast("bigint"), "tag_key": explode("tags")}
    ).drop("tags")

    def squared_distance(segment: int):
        dot_product = zeroifnull(F.sum(f"in_{segment}")) / sqrt("tag_count")
        return greatest(1 - 2 * dot_product + sq_norms[segment], lit(0.0))

    return (
        broadcast_or_salt(user_tags, weights_by_key, ["tag_key"], "left")
        .groupBy(*user_tags.drop("tag_key").columns)
        .agg(
            map_from_arrays(
                lit(list(sq_norms)), array(*map(squared_distance, sq_norms))
            ).alias("distances")
        )
    )
