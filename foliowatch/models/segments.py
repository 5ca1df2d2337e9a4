"""Behavioural segmentation of editors."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit, log, log1p, size

from foliowatch.scratch import materialize

NUM_SEGMENTS = 5
MAX_ITERATIONS = 60
# Training stops once no centroid moves farther than this many standard deviations.
TOLERANCE = 0.01
SEED = 7


def segment_editors(profiles: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Cluster editors with k-means on standardized page count, mean gap, domain count and active hours."""
    active_hours = size("activity_hours").alias("active_hours")
    metrics = materialize(
        profiles.select(
            "user_name",
            "total_pages",
            "avg_gap_seconds",
            "unique_domains",
            active_hours,
        ),
        "measures",
    )
    # Spark's k-means fails with fewer than two distinct points.
    if metrics.drop("user_name").distinct().limit(2).count() < 2:
        return metrics.withColumn("segment", lit(0))
    features = array(
        log("total_pages"),
        log1p("avg_gap_seconds"),
        log1p("unique_domains"),
        "active_hours",
    )
    training = metrics.withColumn("point", array_to_vector(features))
    stages = [
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        KMeans(
            k=num_segments,
            predictionCol="segment",
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
            seed=SEED,
        ),
    ]
    return (
        Pipeline(stages=stages)
        .fit(training)
        .transform(training)
        .select(*metrics.columns, "segment")
    )
