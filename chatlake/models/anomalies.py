"""Detect anomalous conversations and rank them for review.

The model is a histogram-based outlier score (Goldstein and Dengel, 2012). Each conversation feature is
bucketed into at most a few dozen bins, and fitting only counts rows per bin, so the model has a fixed size. A
feature is scored by how much rarer its bin is than the most frequent one, which also makes the score explainable.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.functions.messages import SENT, STAGES, is_from_courier, stage_number
from chatlake.operators.enhance import read_valid_messages
from chatlake.operators.orders import with_city
from chatlake.scaling.ranks import with_rank
from chatlake.sources.tables import read_orders
from chatlake.storage.workspace import materialize

Histograms = dict[str, dict[int, int]]


def conversation_features(messages: DataFrame) -> DataFrame:
    """Return one row per conversation with its message counts, duration, sender count and stage progression flags."""
    stage = stage_number()
    stage_numbers = range(1, len(STAGES) + 1)
    first_sent = {
        number: F.min(F.when(stage == number, F.col(SENT))) for number in stage_numbers
    }
    last_sent = {
        number: F.max(F.when(stage == number, F.col(SENT))) for number in stage_numbers
    }
    out_of_order = [
        last_sent[i] > first_sent[j]
        for i in stage_numbers
        for j in stage_numbers
        if i < j
    ]
    return messages.groupBy("order_id").agg(
        F.count("*").alias("messages"),
        F.count_if(is_from_courier()).alias("courier_messages"),
        (F.max(SENT) - F.min(SENT)).alias("duration_seconds"),
        F.count_distinct("from_id").alias("senders"),
        F.bool_or(stage.eqNullSafe(0)).alias("has_unknown_stage"),
        F.greatest(F.lit(False), *out_of_order).alias("stage_goes_back"),
    )


def fit_histograms(features: DataFrame) -> Histograms:
    """Count the conversations in each bin of each feature."""
    bins = _feature_bins()
    counts = features.select(*[bin_col.alias(name) for name, bin_col in bins.items()])
    counts = (
        counts.unpivot([], list(bins), "trait", "bin").groupBy("trait", "bin").count()
    )
    histograms: Histograms = {feature: {} for feature in bins}
    for feature, bin_id, count in counts.collect():
        histograms[feature][bin_id] = count
    return histograms


def score_anomalies(features: DataFrame, histograms: Histograms) -> DataFrame:
    """Add ``anomaly_score`` (0 if every feature is in its modal bin) and ``main_reason``, its top contributor."""
    feature_scores = []
    for feature, bin_col in _feature_bins().items():
        counts = histograms[feature] or {0: 0}
        max_count = max(counts.values())
        bin_scores = [
            math.log((max_count + 1) / (count + 1)) for count in counts.values()
        ]
        known_bin_score = F.map_from_arrays(F.lit(list(counts)), F.lit(bin_scores))[
            bin_col
        ]
        score = F.coalesce(known_bin_score, F.lit(math.log(max_count + 1)))
        feature_scores.append(
            F.struct(score.alias("surprise"), F.lit(feature).alias("trait"))
        )
    top_feature = F.array_max("_traits")
    return (
        features.withColumn("_traits", F.array(*feature_scores))
        .withColumn(
            "anomaly_score",
            sum(
                F.col("_traits")[index]["surprise"]
                for index in range(len(feature_scores))
            ),
        )
        .withColumn(
            "main_reason", F.when(top_feature["surprise"] > 0, top_feature["trait"])
        )
        .drop("_traits")
    )


def unusual_conversations(
    spark: SparkSession, data_dir: str, unusual_share: float = 0.01
) -> DataFrame:
    """Rank conversations by descending anomaly score, flag the top ``unusual_share`` and report the main reason.

    ``main_reason`` is ``length``, ``pace``, ``senders``, ``one_sidedness`` or ``stages``. Tied scores share a rank.
    """
    features = with_city(
        conversation_features(read_valid_messages(spark, data_dir)),
        read_orders(spark, data_dir),
    )
    features = materialize(features, "shapes")
    histograms = fit_histograms(features)
    ranked = with_rank(
        score_anomalies(features, histograms), "anomaly_rank", -F.col("anomaly_score")
    )
    rank_cutoff = math.ceil(unusual_share * sum(histograms["length"].values()))
    return ranked.withColumn(
        "is_unusual",
        (F.col("anomaly_rank") <= rank_cutoff) & (F.col("anomaly_score") > 0),
    )


def _feature_bins() -> dict[str, Column]:
    """Return each feature's bin expression. Numeric bins are log2; single-message chats get a separate pace bin."""
    message_count = F.col("messages")
    courier_message_count = F.col("courier_messages")

    def log2_bin(value: Column) -> Column:
        return F.floor(F.log2(value + 1)).cast("int")

    return {
        "length": log2_bin(message_count),
        "pace": F.coalesce(
            log2_bin(F.try_divide("duration_seconds", message_count - 1)), F.lit(-1)
        ),
        "senders": F.ceil(F.log2("senders")).cast("int"),
        "one_sidedness": log2_bin(F.abs(message_count - 2 * courier_message_count)),
        "stages": F.col("has_unknown_stage").cast("int")
        + 2 * F.col("stage_goes_back").cast("int"),
    }
