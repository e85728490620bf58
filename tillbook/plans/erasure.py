"""Erasure of buyer IDs from the stored tables, preserving their purchases and all GMV."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small
from tillbook.plans.history import HistoryTable
from tillbook.plans.load import LoadJob
from tillbook.session import run_concurrently
from tillbook.sources.files import small_splits, without_partition_coalescing
from tillbook.sources.tables import Table
from tillbook.sources.workspace import ScratchDir

log = logging.getLogger(__name__)


def erase_buyers(job: LoadJob, requests: DataFrame) -> None:
    """Set `buyer_id` to null in the job's history and snapshots for every buyer in `requests`.

    Only partitions containing these buyers are rewritten, and updated versions are rehashed. No
    rows are merged or dropped. The operation is idempotent, and rerunning it completes an
    interrupted erasure. The source feeds are not modified, but the job records the erased IDs and
    suppresses them in all later loads, including backfills.
    """
    job.erased.add(requests)
    with ScratchDir(job.spark) as scratch, without_partition_coalescing(
        job.spark
    ), small_splits(job.spark):
        buyers = scratch.keep(
            requests.selectExpr("string(buyer_id) AS erased").dropna().distinct()
        )
        tables = (job.history, job.snapshots)
        count = buyers.count()
        run_concurrently(
            job.spark, (partial(_erase, table, buyers, count) for table in tables)
        )


def _erase(table: Table, buyers: DataFrame, count: int) -> None:
    table.recover()
    for orphaned_dir in table.abandoned():
        log.warning(
            "%s was left by a stopped run and may hold erased buyers; remove it",
            orphaned_dir,
        )
    # A broadcast join keeps each partition's rows together, so the write needs no repartition.
    buyers = broadcast_if_small(buyers, count)
    needs_shuffle = count > MAX_BROADCAST_ROWS
    join_condition = F.expr("string(buyer_id) = erased")
    affected_partitions = table.partitions_of(
        table.read().join(buyers, join_condition, "left_semi")
    )
    if not affected_partitions:
        return
    cols_to_null = [name for name in ("buyer_id", "hash_diff") if name in table.schema]
    redacted = (
        table.read(affected_partitions)
        .join(buyers, join_condition, "left")
        .withColumns(
            {name: F.when(F.isnull("erased"), F.col(name)) for name in cols_to_null}
        )
    )
    if isinstance(table, HistoryTable):
        table.revise(redacted, affected_partitions, needs_shuffle)
    else:
        table.rewrite(
            table.gathered(redacted) if needs_shuffle else redacted, affected_partitions
        )
