"""Partition the candidate pairs of a set similarity join into comparison tasks.

Each set has a few blocking keys (`leaders`), and similar sets share at least one. Sets with the
same key form a bucket, and each pair is assigned to its smallest shared key. Buckets are split into
slices of bounded size. A pair of slices is a tile, which is processed in one call.

Sets in the same cluster (`circle`) need no comparison within a bucket: they share a smaller key or
are already known to be connected. The `settled` slices hold the bucket's largest cluster and are
compared only with the remaining, `open` slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import join_aggregate
from tillbook.sources.workspace import ScratchDir

# A set uses one slot of a slice's capacity per this many shingles.
_SHINGLES_PER_SLOT = 1024
_BRANCHES = 16


class CandidateBuckets:
    """Candidate buckets built from `memberships`, which has one row per set and blocking key.

    Input rows have the set's `node`, `n_shingles`, `leaders` and one `leader`. A tile assignment
    maps a `node` in a `slice` to the tile identified by `leader`, `row_slice` and `column_slice`.
    """

    def __init__(
        self, memberships: DataFrame, sets_per_slice: int, scratch: ScratchDir
    ) -> None:
        self._visits = memberships
        self._slice_sets = sets_per_slice
        self._scratch = scratch
        self._meetings = scratch.keep(_plan_bucket_slices(memberships, sets_per_slice))

    @classmethod
    def of(
        cls, sets: DataFrame, sets_per_slice: int, scratch: ScratchDir
    ) -> CandidateBuckets:
        """Build a bucket for each blocking key in the `leaders` column of `sets`."""
        min_key = F.array_min("leaders")
        min_key_cluster = _cluster_key(
            "leader", F.when(min_key < F.col("leader"), min_key)
        )
        memberships = sets.withColumn("leader", F.explode("leaders"))
        return cls(
            memberships.withColumn("circles", F.array(min_key_cluster)),
            sets_per_slice,
            scratch,
        )

    def is_empty(self) -> bool:
        """Return True if no candidate pairs remain."""
        return self._meetings.isEmpty()

    def all_seats(self) -> DataFrame:
        """Return tile assignments covering each pair once. Tiles are quadratic in bucket size."""
        return self._seats("sequence(0, open + if(slice < open, settled, 0) - 1)")

    def tree_seats(self) -> DataFrame:
        """Return tile assignments that pair each slice with itself and its neighbours in a tree.

        This yields about three assignments per set. It fully covers buckets of up to two slices,
        and is enough to connect a large group of near-duplicates.
        """
        children = f"sequence(slice * {_BRANCHES}, (slice + 1) * {_BRANCHES} - 1)"
        return self._seats(
            f"array_union(array(slice, slice DIV {_BRANCHES}), {children})"
        )

    def left_by_trees(self, components: DataFrame) -> CandidateBuckets:
        """Return the buckets not covered by `tree_seats`, given each linked node's `component`."""
        large_buckets = self._meetings.filter("open + settled > 2")
        component_cluster = _cluster_key("component", F.col("component"))
        memberships = (
            join_aggregate(self._visits, large_buckets, ["leader"], "left_semi")
            .join(components, "node", "left")
            .withColumn("circles", F.array_append("circles", component_cluster))
            .drop("component")
        )
        return CandidateBuckets(
            self._scratch.keep(memberships), self._slice_sets, self._scratch
        )

    def _seats(self, other_slices_expr: str) -> DataFrame:
        return (
            join_aggregate(self._visits, self._meetings, ["leader"])
            .selectExpr(
                "*",
                "array_contains(circles, circle) AS inside",
                "xxhash64(node) AS lot",
            )
            .selectExpr(
                "*", "if(inside, open + pmod(lot, settled), pmod(lot, open)) AS slice"
            )
            .selectExpr("*", f"explode({other_slices_expr}) AS other")
            .filter("least(slice, other) < open AND other < open + settled")
            .selectExpr(
                "node",
                "leader",
                "leaders",
                "slice",
                "least(slice, other) AS row_slice",
                "greatest(slice, other) AS column_slice",
            )
        )


def _cluster_key(kind: str, name: Column) -> Column:
    """Build a cluster key struct. A null `name` means no cluster."""
    return F.struct(F.lit(kind).alias("kind"), name.alias("name"))


def _plan_bucket_slices(memberships: DataFrame, sets_per_slice: int) -> DataFrame:
    """Return the largest cluster and the slice counts of each bucket with pairs to compare."""
    slots = F.least(
        F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT), F.lit(sets_per_slice)
    )
    return (
        memberships.select(
            "leader", slots.alias("places"), F.explode("circles").alias("circle")
        )
        .groupBy("leader", "circle")
        .agg(F.sum("places").alias("places"))
        .groupBy("leader")
        .agg(
            F.expr("sum(places) FILTER (WHERE circle.kind = 'leader') AS total"),
            F.expr(
                "max(struct(places, circle)) FILTER (WHERE circle.name IS NOT NULL) AS largest"
            ),
        )
        .selectExpr(
            "leader", "total", "largest.circle", "coalesce(largest.places, 0) AS inside"
        )
        .selectExpr(
            "leader",
            "circle",
            f"ceil(inside / {sets_per_slice}) AS settled",
            f"ceil((total - inside) / {sets_per_slice}) AS open",
        )
        .filter("open > 0")
    )
