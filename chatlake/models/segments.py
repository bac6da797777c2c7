"""Segment couriers by chat style for targeted coaching."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.analytics.couriers import aggregate_threads
from chatlake.functions.times import MINUTE
from chatlake.operators.enhance import read_valid_messages
from chatlake.plain_sql import VALID_CTE
from chatlake.storage.workspace import materialize

QUICK_THREAD_SECONDS = 5 * MINUTE
STYLE_FEATURES = ["opened_share", "own_share", "quick_share"]


def chat_styles(messages: DataFrame) -> DataFrame:
    """Compute each courier's share of threads opened, messages sent and threads that end quickly."""
    return (
        aggregate_threads(messages)
        .groupBy("courier_id")
        .agg(
            (
                F.count_if(F.col("first_own_at") == F.col("started_at")) / F.count("*")
            ).alias("opened_share"),
            (F.sum("own_messages") / F.sum("messages")).alias("own_share"),
            F.avg(
                (F.col("ended_at") - F.col("started_at") <= QUICK_THREAD_SECONDS).cast(
                    "int"
                )
            ).alias("quick_share"),
        )
    )


def cluster_styles(
    styles: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Add a k-means ``segment`` column, with segments numbered by ascending centroid ``opened_share``."""
    styles = materialize(styles, "styles")
    if len(styles.select(*STYLE_FEATURES).distinct().take(2)) < 2:
        return styles.withColumn("segment", F.lit(0))
    features = VectorAssembler(
        inputCols=STYLE_FEATURES, outputCol="features"
    ).transform(styles)
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=1e-4).fit(features)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(features).select(
        *styles.columns, F.get(segment_ids, F.col("prediction")).alias("segment")
    )


def courier_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster couriers into four segments by chat style, so that coaching can be tailored to each segment.

    The features are each courier's share of threads opened, messages sent and threads that end within five minutes.
    """
    return cluster_styles(chat_styles(read_valid_messages(spark, data_dir)))


CHAT_STYLES_SQL = f"""
WITH {VALID_CTE}
SELECT courier_id, avg(opened::INT) AS opened_share, sum(own) / sum(size) AS own_share,
       avg(quick::INT) AS quick_share
FROM (
    SELECT courier_id, first(by_courier ORDER BY sent, by_courier DESC) AS opened, count(*) AS size,
           count(*) FILTER (by_courier) AS own, max(sent) - min(sent) <= {QUICK_THREAD_SECONDS} AS quick
    FROM valid WHERE courier_id IS NOT NULL GROUP BY courier_id, order_id
)
GROUP BY courier_id
"""
