"""Predict, at the start of a purchase, whether its payment will be approved within a week."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.days import DayRange
from tillbook.functions.dates import interval
from tillbook.functions.money import zero_if_null
from tillbook.operators.joins import join_aggregate
from tillbook.sources.feeds import ITEM, PURCHASE, Events, is_approved, timed
from tillbook.sources.workspace import materialize

APPROVAL_WINDOW = timedelta(days=7)
FOLDS = 5
# Training raises an error if it reaches this limit without converging.
MAX_ITERATIONS = 1000
# Target encodings are smoothed with this many pseudo-purchases at the overall approval rate.
PRIOR_PURCHASES = 15
TARGET_ENCODING_COLUMNS = ("producer_id", "product_id")


def build_labelled_initial_states(events: Events) -> DataFrame:
    """Return each purchase's state at its first event, and whether it was `approved` in time.

    Purchases that are approved from the start are excluded, as there is nothing to predict.
    """
    event_time = F.col("transaction_datetime")
    state_struct = F.struct(
        event_time.alias("started_at"),
        F.isnull("producer_id").alias("lacks_producer"),
        "producer_id",
        "product_id",
        "purchase_status",
    )
    approved_in_window = F.col("approved_at") <= F.col("opening.started_at") + interval(
        APPROVAL_WINDOW
    )
    initial_states = materialize(
        timed(events[PURCHASE])
        .groupBy("purchase_id")
        .agg(
            F.min(state_struct).alias("opening"),
            F.min(F.when(is_approved(), event_time)).alias("approved_at"),
        )
        .filter("NOT approved_at <=> opening.started_at")
        .select(
            "purchase_id",
            "opening.*",
            approved_in_window.eqNullSafe(True).alias("approved"),
        )
    )
    start_times = initial_states.select("purchase_id", "started_at")
    prices = (
        join_aggregate(timed(events[ITEM]), start_times, ["purchase_id"])
        .filter(event_time <= F.col("started_at"))
        .groupBy("purchase_id")
        .agg(
            F.max(F.struct(event_time, "purchase_value"))["purchase_value"].alias(
                "unit_price"
            )
        )
    )
    return initial_states.join(prices, "purchase_id", "left")


def predict_approval(
    initial_states: DataFrame, train_before: date, scoring_days: DayRange
) -> DataFrame:
    """Fit a logistic regression on purchases before `train_before` and score `scoring_days`.

    `initial_states` is the output of `build_labelled_initial_states`. To avoid label leakage, leave
    at least the approval window between the training and scoring periods.
    """
    is_training = F.col("started_at").cast("date") < train_before
    dataset = materialize(
        initial_states.filter(is_training | scoring_days.covers("started_at"))
        .withColumn("label", F.when(is_training, F.col("approved").cast("double")))
        .withColumn(
            "fold", F.when(is_training, F.pmod(F.xxhash64("purchase_id"), F.lit(FOLDS)))
        )
    )
    (base_rate,) = dataset.agg(F.avg("label")).first()
    if base_rate in (None, 0, 1):
        fallback_probability = F.lit(0.5 if base_rate is None else base_rate).alias(
            "probability"
        )
        return dataset.filter(~is_training).select(
            "purchase_id", "approved", fallback_probability
        )

    encodings = {
        key: _target_encode(dataset, key, base_rate) for key in TARGET_ENCODING_COLUMNS
    }
    for key, encoding in encodings.items():
        dataset = join_aggregate(dataset, encoding, [key, "fold"])
    price = F.when(F.col("unit_price") > 0, F.col("unit_price").cast("double"))
    features = {
        "log_price": zero_if_null(F.log1p(price)),
        "has_price": price.isNotNull().cast("double"),
        "time_of_day": F.floor(F.hour("started_at") / 3).cast("string"),
    }
    input_columns = [
        *features,
        "purchase_status",
        *(f"{key}_record" for key in TARGET_ENCODING_COLUMNS),
    ]
    dataset = dataset.withColumns(features)
    dataset = materialize(
        dataset.select("purchase_id", "approved", "label", *input_columns)
    )
    stages = [
        FeatureHasher(inputCols=input_columns, outputCol="features", numFeatures=1024),
        LogisticRegression(
            regParam=1e-3, maxIter=MAX_ITERATIONS, tol=1e-4, probabilityCol="odds"
        ),
    ]
    model = Pipeline(stages=stages).fit(dataset.filter("label IS NOT NULL"))
    if model.stages[-1].summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(
            f"the approval model did not converge in {MAX_ITERATIONS} iterations"
        )
    return model.transform(dataset.filter("label IS NULL")).select(
        "purchase_id", "approved", vector_to_array("odds")[1].alias("probability")
    )


def _target_encode(dataset: DataFrame, key: str, base_rate: float) -> DataFrame:
    """Compute the smoothed log-odds of approval per `key` and fold from the training purchases.

    Training rows are encoded out-of-fold, so a row's own label does not leak into its feature.
    """
    fold_counts = dataset.groupBy(key, "fold").agg(
        F.count("label").alias("seen"), zero_if_null(F.sum("label")).alias("won")
    )
    purchase_count, approved_count = (
        F.sum(name).over(Window.partitionBy(key)) - F.col(name)
        for name in ("seen", "won")
    )
    smoothed_rate = (approved_count + PRIOR_PURCHASES * base_rate) / (
        purchase_count + PRIOR_PURCHASES
    )
    return fold_counts.select(
        key, "fold", F.log(smoothed_rate / (1 - smoothed_rate)).alias(f"{key}_record")
    )
