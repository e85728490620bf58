"""Purchase approval probabilities, modelled as an absorbing Markov chain per producer."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.analytics.statuses import stays, filter_valid_status_events
from tillbook.functions.money import gmv, total
from tillbook.models.walks import absorption_probabilities
from tillbook.operators.joins import join_aggregate
from tillbook.operators.state import StateView
from tillbook.sources.feeds import APPROVED, OPEN_STATUSES, PURCHASE, Events

_PRODUCER_GROUPS_PER_TASK = 4


def approval_odds(purchase_events: DataFrame) -> DataFrame:
    """Return the visit count (`stays`) and probability of ending approved per producer and status.

    Transition and absorption probabilities are estimated from each producer's own status history.
    A purchase is assigned to the minimum producer ID on its events. Spark aggregates transitions
    to one row per producer and status pair, regardless of purchase volume. Each task solves a
    batch of producers' chains, using memory proportional to those aggregated rows.
    """
    producers = (
        filter_valid_status_events(purchase_events)
        .filter("producer_id IS NOT NULL")
        .groupBy("purchase_id")
        .agg(F.min("producer_id").alias("producer_id"))
    )
    num_partitions = int(
        purchase_events.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def solve_chains(transitions: pa.Table) -> pa.Table:
        counts = transitions["count"].to_numpy()
        producer_idx = np.unique(
            transitions["producer_id"].to_numpy(), return_inverse=True
        )[1]
        labels = pa.chunked_array(
            [*transitions["status"].chunks, *transitions["from_status"].chunks]
        )
        codes = (
            labels.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy()
        )
        to_codes, from_codes = codes.reshape(2, -1)
        state_keys, first_idx, state_idx = np.unique(
            producer_idx << 32 | to_codes, True, True
        )
        has_previous = from_codes >= 0
        source = np.searchsorted(
            state_keys, (producer_idx << 32 | from_codes)[has_previous]
        )
        visits = np.bincount(state_idx, counts)
        statuses = transitions["status"].take(first_idx)
        is_approved = statuses.to_numpy() == APPROVED
        probs = absorption_probabilities(
            producer_idx[first_idx],
            visits,
            is_approved,
            source,
            state_idx[has_previous],
            counts[has_previous],
        )
        return pa.table(
            {
                "producer_id": transitions["producer_id"].take(first_idx),
                "purchase_status": statuses,
                "stays": visits.astype(np.int64),
                "approval_odds": probs,
            }
        )

    producer_field = f"producer_id {dict(purchase_events.dtypes)['producer_id']}"
    schema = (
        f"{producer_field}, purchase_status string, stays long, approval_odds double"
    )
    return (
        join_aggregate(stays(purchase_events), producers, ["purchase_id"])
        .groupBy("producer_id", "from_status", "status")
        .count()
        .groupBy(
            F.pmod(
                F.xxhash64("producer_id"),
                F.lit(num_partitions * _PRODUCER_GROUPS_PER_TASK),
            )
        )
        .applyInArrow(solve_chains, schema)
    )


def value_open_gmv(events: Events) -> DataFrame:
    """Return open GMV and expected approved GMV per producer and open status.

    `expected_gmv` is null when the producer has no recorded visits to that status.
    """
    view = StateView("producer_id", "purchase_status", "item_quantity", "unit_price")
    group_cols = ["producer_id", "purchase_status"]
    return (
        view.latest(events)
        .filter(F.col("purchase_status").isin(*OPEN_STATUSES))
        .groupBy(group_cols)
        .agg(F.count("*").alias("purchases"), total(gmv()).alias("open_gmv"))
        .join(approval_odds(events[PURCHASE]).drop("stays"), group_cols, "left")
        .withColumn("expected_gmv", F.col("open_gmv") * F.col("approval_odds"))
    )
