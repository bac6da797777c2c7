"""Predict at the start of a conversation whether and how soon it will get a reply.

Both models have two parts. A regularised regression covers the low-cardinality context features: opening side,
stage and hour. It is fitted on one weighted row per context, so its cost does not grow with the data. Each
city, city daypart and courier then gets a correction estimated from its residuals and shrunk towards zero.
Corrections are stored as tables and applied with joins, so they scale to any number of cities and couriers.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, SQLTransformer
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.functions.messages import SENT, sender_side, stage_number
from chatlake.functions.times import hour_of_day, utc_midnight_seconds
from chatlake.operators.enhance import read_valid_messages
from chatlake.operators.features import DELAY_COLUMN, STARTED_AT_COLUMN, first_replies
from chatlake.operators.orders import with_city
from chatlake.scaling.skew import broadcast_if_small
from chatlake.sources.tables import read_orders
from chatlake.storage.workspace import materialize

TRAINING_CUTOFF = date(2024, 4, 1)

_CONTEXT_FEATURES = ["side", "stage", "hour"]

# Prior strength: the Fisher information at which an effect is shrunk to half its unregularised estimate.
_CONTEXT_PRIOR = 10.0


class _Correction(NamedTuple):
    """The grouping expressions and prior strength of a per-group correction."""

    parts: tuple[str, ...]
    prior: float


# Corrections are fitted in this order. The per-city daypart is a proxy for local time.
_CORRECTIONS = {
    "cities": _Correction(("city_code",), 10.0),
    "dayparts": _Correction(("city_code", "hour div 3"), 10.0),
    "couriers": _Correction(("courier_id", "side"), 3.0),
}


class _Family(NamedTuple):
    """A GLM family: estimator, link, inverse link and variance function. ``effect`` is the linear predictor."""

    regression: Callable[[], Estimator]
    effect_of: Callable[[float], float]
    expected: Callable[[Column], Column]
    evidence: Callable[[Column], Column]


_BINOMIAL = _Family(
    regression=lambda: GeneralizedLinearRegression(
        family="binomial", linkPredictionCol="effect", tol=1e-3
    ),
    effect_of=lambda probability: math.log(
        (probability + 1e-6) / (1 - probability + 1e-6)
    ),
    expected=lambda effect: 1 / (1 + F.exp(-effect)),
    evidence=lambda probability: probability * (1 - probability),
)
_GAUSSIAN = _Family(
    regression=lambda: LinearRegression(
        solver="normal", standardization=False, predictionCol="effect"
    ),
    effect_of=lambda mean: mean,
    expected=lambda effect: effect,
    evidence=lambda _: F.lit(1.0),
)


@dataclass(frozen=True)
class OpeningModel:
    """A fitted context regression and its per-group correction tables."""

    context: PipelineModel
    corrections: dict[str, DataFrame]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OpeningModel":
        """Load a saved model."""
        corrections = {
            name: spark.read.parquet(f"{path}/{name}") for name in _CORRECTIONS
        }
        return cls(PipelineModel.load(f"{path}/context"), corrections)

    def save(self, path: str) -> None:
        """Save the model to a new folder, so that other jobs can score without retraining."""
        self.context.save(f"{path}/context")
        for name, table in self.corrections.items():
            table.write.parquet(f"{path}/{name}")

    def score(self, openings: DataFrame) -> DataFrame:
        """Add ``effect``, including all corrections. Unseen cities, stages and couriers contribute zero."""
        scored = self.context.transform(_with_terms(openings)).select(
            *openings.columns, "effect"
        )
        for name, table in self.corrections.items():
            joined = scored.withColumn("term", _correction_key(name)).join(
                table, "term", "left"
            )
            effect = F.col("effect") + F.coalesce("correction", F.lit(0.0))
            scored = joined.select(*openings.columns, effect.alias("effect"))
        return scored


def opening_features(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per conversation with the features known in its first second and the observed reply delay."""
    message_struct = F.struct(
        SENT, sender_side().alias("side"), stage_number().alias("stage"), "courier_id"
    )
    openings = messages.groupBy("order_id").agg(F.min(message_struct).alias("first"))
    return with_city(openings.join(first_replies(messages), "order_id"), orders).select(
        "order_id",
        "first.side",
        "first.stage",
        "first.courier_id",
        "city_code",
        hour_of_day(STARTED_AT_COLUMN).alias("hour"),
        STARTED_AT_COLUMN,
        DELAY_COLUMN,
    )


def split_by_date(
    openings: DataFrame, cutoff_date: date
) -> tuple[DataFrame, DataFrame]:
    """Split conversations into train and test sets at midnight UTC on ``cutoff_date``.

    Training delays are set to null for replies sent at or after the cutoff, to avoid label leakage.
    """
    cutoff = utc_midnight_seconds(cutoff_date)
    known_delay = F.when(
        F.col(STARTED_AT_COLUMN) + F.col(DELAY_COLUMN) < cutoff, F.col(DELAY_COLUMN)
    )
    train = openings.filter(F.col(STARTED_AT_COLUMN) < cutoff).withColumn(
        DELAY_COLUMN, known_delay
    )
    return train, openings.filter(F.col(STARTED_AT_COLUMN) >= cutoff)


def fit_unanswered(train: DataFrame) -> OpeningModel:
    """Fit a model of the log-odds that a conversation gets no reply."""
    return _fit(
        train.withColumn("label", F.col(DELAY_COLUMN).isNull().cast("double")),
        _BINOMIAL,
    )


def fit_delay(train: DataFrame) -> OpeningModel:
    """Fit a model of the log1p-transformed first reply delay, using only answered conversations."""
    return _fit(
        train.filter(F.col(DELAY_COLUMN).isNotNull()).withColumn(
            "label", F.log1p(DELAY_COLUMN)
        ),
        _GAUSSIAN,
    )


def predict_unanswered(
    spark: SparkSession, data_dir: str, trained_until: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on conversations before ``trained_until`` and predict the probability that each later one gets no reply.

    Features come only from the order and the conversation's first second. ``unanswered`` is the observed outcome.
    """
    train, test = split_by_date(_read_openings(spark, data_dir), trained_until)
    scored = fit_unanswered(train).score(test)
    probability = _BINOMIAL.expected(F.col("effect")).alias("probability")
    return scored.select(
        "order_id", F.col(DELAY_COLUMN).isNull().alias("unanswered"), probability
    )


def predict_response_delay(
    spark: SparkSession, data_dir: str, trained_until: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on conversations before ``trained_until`` and predict the first reply delay of each later one.

    Features come only from the order and the conversation's first second. ``delay_seconds`` is the observed delay.
    """
    train, test = split_by_date(_read_openings(spark, data_dir), trained_until)
    scored = fit_delay(train).score(test)
    predicted_delay = F.expm1(F.greatest("effect", F.lit(0.0))).alias(
        "predicted_delay_seconds"
    )
    return scored.select(
        "order_id", F.col(DELAY_COLUMN).alias("delay_seconds"), predicted_delay
    )


def _read_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    openings = opening_features(
        read_valid_messages(spark, data_dir), read_orders(spark, data_dir)
    )
    return materialize(openings, "openings")


def _with_terms(df: DataFrame) -> DataFrame:
    """Add the regression ``terms`` as string tokens for ``CountVectorizer``."""
    terms = [["side"], ["stage"], ["side", "stage"], ["hour"]]
    tokens = [
        F.concat_ws(":", F.lit(index), *columns) for index, columns in enumerate(terms)
    ]
    return df.withColumn("terms", F.array(*tokens))


def _correction_key(name: str) -> Column:
    """Build the join key for a correction table. It is a struct, so null values match each other."""
    return F.struct(
        *[
            F.expr(part).alias(f"part_{index}")
            for index, part in enumerate(_CORRECTIONS[name].parts)
        ]
    )


def _fit(labelled: DataFrame, family: _Family) -> OpeningModel:
    """Fit the context regression, then fit each correction table with one damped Newton step."""
    model = OpeningModel(_fit_context(labelled, family), {})
    prediction = family.expected(F.col("effect"))
    for name, correction in _CORRECTIONS.items():
        step = F.sum(F.col("label") - prediction) / (
            F.sum(family.evidence(prediction)) + correction.prior
        )
        table = (
            model.score(labelled)
            .groupBy(_correction_key(name).alias("term"))
            .agg(step.alias("correction"))
        )
        model = OpeningModel(
            model.context,
            model.corrections | {name: broadcast_if_small(materialize(table, name))},
        )
    return model


def _fit_context(labelled: DataFrame, family: _Family) -> PipelineModel:
    contexts = labelled.groupBy(*_CONTEXT_FEATURES).agg(
        F.avg("label").alias("label"), F.count("*").alias("weight")
    )
    contexts = materialize(_with_terms(contexts), "contexts")
    mean = F.sum(F.col("label") * F.col("weight")) / F.sum("weight")
    label_stats = contexts.agg(
        F.coalesce(mean, F.lit(0.0)).alias("mean"),
        (F.sum("weight") * family.evidence(mean)).alias("evidence"),
        (F.min("label") < F.max("label")).alias("varies"),
    ).first()
    if not label_stats.varies:
        intercept_only_sql = f"SELECT *, double({family.effect_of(label_stats.mean)}) AS effect FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=intercept_only_sql)])
    vectorizer = CountVectorizer(inputCol="terms", outputCol="features")
    regression = (
        family.regression()
        .setWeightCol("weight")
        .setRegParam(_CONTEXT_PRIOR / label_stats.evidence)
    )
    return Pipeline(stages=[vectorizer, regression]).fit(contexts)
