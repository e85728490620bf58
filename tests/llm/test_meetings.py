"""Test tile assignment counts and candidate pair coverage for dense buckets."""

from __future__ import annotations

from collections import defaultdict

from tests.support import collect_tuples
from tillbook.llm.meetings import CandidateBuckets
from tillbook.sources.workspace import ScratchDir

SETS, SLICE = 2000, 20


def build_dense_buckets(spark, scratch):
    sets_df = spark.range(SETS).selectExpr(
        "id AS node", "9L AS n_shingles", "array(0L) AS leaders"
    )
    return CandidateBuckets.of(sets_df, SLICE, scratch)


def build_single_component(spark, n_nodes):
    return spark.range(n_nodes).selectExpr("id AS node", "0L AS component")


def test_connected_bucket_needs_few_tile_assignments_per_set(spark):
    with ScratchDir(spark) as scratch:
        buckets = build_dense_buckets(spark, scratch)
        assert buckets.all_seats().count() == SETS * SETS // SLICE
        assert buckets.tree_seats().count() < 4 * SETS
        assert buckets.left_by_trees(build_single_component(spark, SETS)).is_empty()


def test_isolated_node_is_paired_with_every_node_in_bucket(spark):
    isolated_node, tiles = SETS - 1, defaultdict(set)
    with ScratchDir(spark) as scratch:
        assignments_df = (
            build_dense_buckets(spark, scratch)
            .left_by_trees(build_single_component(spark, isolated_node))
            .all_seats()
        )
        for node, *tile in collect_tuples(
            assignments_df, "node", "row_slice", "column_slice"
        ):
            tiles[tuple(tile)].add(node)
    assert all(
        isolated_node in nodes and len(nodes) < 3 * SLICE for nodes in tiles.values()
    )
    assert set().union(*tiles.values()) == set(range(SETS))
