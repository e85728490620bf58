"""Impute a purchase's subsidiary from its producer, so that its GMV can be booked early."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import zero_if_null
from tillbook.operators.joins import join_aggregate
from tillbook.operators.state import StateView
from tillbook.sources.feeds import Events
from tillbook.sources.workspace import materialize

# Producer label counts are smoothed with this many pseudo-purchases from the overall distribution.
PRIOR_PURCHASES = 2.0


def impute_subsidiaries(events: Events, train_before: date) -> DataFrame:
    """Predict the subsidiary of every purchase that is not used for training.

    Training uses purchases with a subsidiary that were ordered before `train_before`. The
    prediction is the most probable label under a Dirichlet-multinomial model per producer.
    `confidence` is its posterior probability, which stays near the label's overall share for
    producers with little training data.
    """
    is_training = F.isnotnull("label") & (
        F.col("order_date").cast("date") < train_before
    )
    purchases = materialize(
        StateView("producer_id", "order_date", "subsidiary")
        .latest(events)
        .withColumn("label", F.nullif("subsidiary", F.lit("")))
        .select(
            "purchase_id",
            "producer_id",
            "label",
            is_training.eqNullSafe(True).alias("trains"),
        )
    )
    producer_label_counts = materialize(
        purchases.filter("trains").groupBy("producer_id", "label").count()
    )
    label_counts = producer_label_counts.groupBy("label").agg(
        F.sum("count").alias("overall")
    )
    mode_label, mode_count, training_count = label_counts.agg(
        F.min_by("label", F.struct(-F.col("overall"), "label")),
        F.max("overall"),
        F.sum("overall"),
    ).first()
    prior_per_purchase = PRIOR_PURCHASES / (training_count or 1)

    posterior_weight = F.col("count") + F.col("overall") * prior_per_purchase
    top_labels = (
        join_aggregate(
            producer_label_counts.filter("producer_id IS NOT NULL"),
            label_counts,
            ["label"],
        )
        .groupBy("producer_id")
        .agg(
            F.min_by("label", F.struct(-posterior_weight, "label")).alias("favourite"),
            F.max(posterior_weight).alias("weight"),
            F.sum("count").alias("seen"),
        )
    )
    default_weight = F.lit((mode_count or 0) * prior_per_purchase)
    predicted_label = F.when(
        F.col("weight") >= default_weight, F.col("favourite")
    ).otherwise(mode_label)
    confidence = F.greatest("weight", default_weight) / (
        zero_if_null("seen") + PRIOR_PURCHASES
    )
    return join_aggregate(
        purchases.filter("NOT trains"), top_labels, ["producer_id"], "left"
    ).select(
        "purchase_id",
        F.col("label").alias("known_subsidiary"),
        predicted_label.alias("predicted_subsidiary"),
        F.least(confidence, F.lit(1.0)).alias("confidence"),
    )
