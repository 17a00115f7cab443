"""Behavioural segmentation of visitors using k-means on activity and recency."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailtally.functions.clock import Instant, days_inactive, instant
from trailtally.operators.scoring import visitor_activity
from trailtally.workspace import checkpoint_eagerly

MEASURES = ("events", "active_days", "days_inactive")


def visitor_segments(
    events: DataFrame,
    as_of: Instant | None = None,
    days: int = 365,
    segments: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Return each visitor's measures and ``segment``, numbered from least to most active.

    Measures are log-transformed and standardised before clustering. There are few distinct combinations
    of measures, so k-means is fitted on those combinations, weighted by visitor count.
    """
    as_of_ts = instant(as_of)
    activity = visitor_activity(events, as_of_ts, days).withColumn(
        "days_inactive", days_inactive(as_of_ts, "last_event_ts")
    )
    visitors = checkpoint_eagerly(activity.select("ecid", *MEASURES))
    combinations = checkpoint_eagerly(
        visitors.groupBy(*MEASURES).agg(F.count("*").alias("visitors"))
    )
    if combinations.count() < 2:
        return visitors.withColumn("segment", F.lit(0))

    log_stats = visitors.select(
        *[F.struct(F.avg(log), F.stddev_pop(log)) for log in map(F.log1p, MEASURES)]
    ).first()
    scaled_features = {
        f"scaled_{name}": (F.log1p(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(MEASURES, log_stats, strict=True)
    }
    assembler = VectorAssembler(inputCols=list(scaled_features), outputCol="features")
    kmeans = KMeans(k=segments, weightCol="visitors", seed=seed, maxIter=100, tol=0.01)
    model = kmeans.fit(assembler.transform(combinations.withColumns(scaled_features)))

    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    segment_by_cluster = F.lit(
        [sorted(centroids).index(centroid) for centroid in centroids]
    )
    predictions = model.transform(
        assembler.transform(visitors.withColumns(scaled_features))
    )
    return predictions.select(
        *visitors.columns, segment_by_cluster[F.col("prediction")].alias("segment")
    )
