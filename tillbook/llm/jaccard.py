"""An exact n-gram Jaccard self-join using prefix filters under multiple global token orderings.

Under any global ordering of shingles, the prefixes of two similar sets share at least one shingle.
A pair is verified only if it passes this filter under every ordering (Rong et al., "Efficient and
Scalable Processing of String Similarity Join", 2013).

The first ordering sorts shingles by ascending document frequency and determines the candidate
buckets. Each prefix shingle is assigned a leader, the smallest document ID that indexes it, and a
set is shuffled once to each of its leaders' buckets. The other orderings are pseudo-random and
filter pairs within a bucket. Identical sets are deduplicated up front, large buckets are split
into tiles of bounded size, and each tile returns one row per linked set. Every link is therefore
found and counted without materializing pairs as rows.

Counting the links among n mutually similar sets takes O(n^2) comparisons. When only the clusters
are needed, a linear first pass connects such a dense cluster, and a second pass compares the sets
left outside it with all the others. The resulting clusters are the same.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    NON_WHITESPACE_MASK,
    RollingHash,
    TokenizedTexts,
    counts_to_offsets,
    build_list_array,
    mix64,
    concat_ranges,
)
from tillbook.llm.meetings import CandidateBuckets
from tillbook.llm.shards import SHARD_BYTES, LookupRequest, Shards
from tillbook.operators.components import connected_components
from tillbook.operators.joins import join_aggregate
from tillbook.sources.workspace import ScratchDir, materialize

TILE_SETS = 256
_MATRIX_CELLS = 1 << 22
_SETS_SCHEMA = (
    "doc_id long, n_shingles long, set_key struct<a: long, b: long>, "
    "prefix array<long>, n_indexed long, shingles array<long>"
)


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    n_orderings: int = 3,
    tile_sets: int = TILE_SETS,
    shard_bytes: int = SHARD_BYTES,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents, linking those whose shingle sets have Jaccard similarity >= `threshold`.

    Words are split on ASCII whitespace with ASCII letters lowercased, and shingles are compared by
    64-bit hash. Text shorter than `shingle_words` forms one shingle. Null or blank text has no
    shingles and no links. `n_orderings`, `tile_sets` and `shard_bytes` affect only performance.

    Returns one row per document: `doc_id`, `n_shingles`, `component_id` (the smallest ID in its
    connected component) and, with `count_links`, `n_links` (the number of other similar documents).

    Rows with a null ID are dropped. Rows that share an ID are deduplicated, keeping the maximum
    `text`. Other columns are ignored. Empty input produces empty output.
    """
    if not 0 < threshold <= 1 or min(shingle_words, n_orderings, tile_sets) < 1:
        raise ValueError("threshold must be in (0, 1], and the counts at least 1")
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    with ScratchDir(documents.sparkSession) as scratch:
        sets = scratch.keep(
            _build_prefixed_sets(
                Shards(documents, shard_bytes), shingle_words, min_jaccard
            )
        )
        members = sets.select("doc_id", "n_shingles", "set_key")
        representatives = scratch.keep(
            members.filter("n_shingles > 0")
            .groupBy("set_key")
            .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
        )
        distinct_sets = (
            sets.filter(F.size("prefix") > 0)
            .withColumnRenamed("doc_id", "node")
            .drop("set_key")
            .join(representatives.drop("set_key"), "node")
        )

        def find_links(tile_assignments: DataFrame) -> DataFrame:
            return scratch.keep(
                _link_tiles(distinct_sets, tile_assignments, min_jaccard, n_orderings)
            )

        buckets = CandidateBuckets.of(
            scratch.keep(_assign_leaders(distinct_sets)), tile_sets, scratch
        )
        columns = [
            "doc_id",
            "n_shingles",
            "coalesce(component, node, doc_id) AS component_id",
        ]
        if count_links:
            edges = find_links(buckets.all_seats())
            link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
            components = connected_components(edges, "node", "root").join(
                link_counts, "node"
            )
            columns.append("coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links")
        else:
            components = _find_connected_components(buckets, find_links)
        components = representatives.join(components, "node", "left")
        return materialize(
            members.join(components, "set_key", "left").selectExpr(*columns)
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one full row per `cluster_near_duplicates` cluster, choosing the smallest ID."""
    clusters = cluster_near_duplicates(
        documents, shingle_words, threshold, count_links=False
    )
    representatives = clusters.filter("doc_id = component_id")
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("row.text"))
    )
    return (
        documents.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
        .join(representatives, "doc_id", "left_semi")
        .withColumn("repeat", row_number)
        .filter("repeat = 1")
        .select("row.*")
    )


def _prefix_lengths(sizes: np.ndarray, min_overlap: Fraction) -> np.ndarray:
    """Return the prefix filter length for each set: size - ceil(size * min_overlap) + 1."""
    return sizes + (-sizes * min_overlap.numerator // min_overlap.denominator) + 1


def _build_shingle_sets(
    shard: pa.Table, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's distinct shingle hashes and its distinct (document, shingle) index pairs."""
    words = TokenizedTexts(shard["text"], NON_WHITESPACE_MASK, lower=True)
    doc_indices, starts, lengths = words.windows(shingle_words)
    window_hashes = RollingHash(words.hashes()).of(starts, lengths)
    hashes, shingle_ids = np.unique(window_hashes, return_inverse=True)
    pairs = np.sort(doc_indices << 32 | shingle_ids)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return hashes, pairs >> 32, pairs & 0xFFFFFFFF


def _build_prefixed_sets(
    shards: Shards, shingle_words: int, min_jaccard: Fraction
) -> DataFrame:
    """Build each document's shingle set and its rarest-first prefix.

    Prefixes exclude shingles unique to one document. Indexing the first `n_indexed` prefix
    shingles is enough to find similar sets of equal or greater size. A set with an empty prefix
    cannot match another, so its `shingles` are not stored.
    """

    def count_shingles(shard: pa.Table) -> LookupRequest:
        hashes, _, shingle_ids = _build_shingle_sets(shard, shingle_words)
        return LookupRequest(
            hashes, hashes.astype(np.uint32), np.bincount(shingle_ids).astype(np.uint32)
        )

    def compute_log_freqs(shingle_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return log-scaled document frequencies, where a frequency of 1 maps to 0."""
        return np.ceil(4 * np.log2(np.bincount(shingle_ids, counts)))[shingle_ids]

    def build_set_table(shard: pa.Table, log_freqs: np.ndarray) -> pa.Table:
        hashes, doc_indices, shingle_ids = _build_shingle_sets(shard, shingle_words)
        shingle_ids = np.sort(
            doc_indices << 40
            | log_freqs[shingle_ids].astype(np.int64) << 32
            | shingle_ids
        )
        shingle_ids &= 0xFFFFFFFF
        sizes = np.bincount(doc_indices, minlength=len(shard))
        tokens = hashes[shingle_ids]
        positions = concat_ranges(0, sizes)

        def extract_prefixes(min_overlap: Fraction) -> tuple[np.ndarray, np.ndarray]:
            in_prefix = (log_freqs[shingle_ids] > 0) & (
                positions < _prefix_lengths(sizes, min_overlap)[doc_indices]
            )
            return tokens[in_prefix].view(np.int64), np.bincount(
                doc_indices[in_prefix], minlength=len(shard)
            )

        def sum_per_set(values: np.ndarray) -> np.ndarray:
            return np.diff(
                counts_to_offsets(values.view(np.int64))[counts_to_offsets(sizes)]
            )

        probe_tokens, probe_lengths = extract_prefixes(min_jaccard)
        has_prefix = probe_lengths > 0
        return pa.table(
            {
                "doc_id": shard["doc_id"],
                "n_shingles": sizes,
                "set_key": pa.StructArray.from_arrays(
                    [sum_per_set(tokens), sum_per_set(mix64(tokens))], "ab"
                ),
                "prefix": build_list_array(probe_tokens, probe_lengths),
                "n_indexed": extract_prefixes(2 * min_jaccard / (1 + min_jaccard))[1],
                "shingles": build_list_array(
                    tokens[has_prefix[doc_indices]].view(np.int64), sizes * has_prefix
                ),
            }
        )

    return shards.visit(
        build_set_table, _SETS_SCHEMA, shards.ask(count_shingles, compute_log_freqs)
    )


def _assign_leaders(sets: DataFrame) -> DataFrame:
    """Collect the leaders of each set's shared prefix shingles. Similar sets share a leader."""
    postings = sets.select(
        "node",
        "n_shingles",
        "n_indexed",
        F.posexplode("prefix").alias("position", "shingle"),
    )
    indexed_node = F.when(F.col("position") < F.col("n_indexed"), F.col("node"))
    shingle_leaders = (
        postings.groupBy("shingle")
        .agg(F.min(indexed_node).alias("leader"), F.count("*").alias("n"))
        .filter("n > 1 AND leader IS NOT NULL")
    )
    return (
        join_aggregate(
            postings.select("node", "n_shingles", "shingle"),
            shingle_leaders,
            ["shingle"],
        )
        .groupBy("node", "n_shingles")
        .agg(F.collect_set("leader").alias("leaders"))
    )


def _find_connected_components(
    buckets: CandidateBuckets, find_links: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each linked `node`'s `component`, skipping pairs within already connected clusters."""
    components = connected_components(find_links(buckets.tree_seats()), "node", "root")
    remaining_buckets = buckets.left_by_trees(components)
    if remaining_buckets.is_empty():
        return components
    extra_edges = find_links(remaining_buckets.all_seats()).selectExpr(
        "node", "root AS component"
    )
    return connected_components(
        components.unionByName(extra_edges), "node", "component"
    )


def _link_tiles(
    sets: DataFrame,
    tile_assignments: DataFrame,
    min_jaccard: Fraction,
    n_orderings: int,
) -> DataFrame:
    def find_tile_links(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, min_jaccard, n_orderings)

    return (
        sets.select("node", "copies", "prefix", "shingles")
        .join(tile_assignments, "node")
        .groupBy("leader", "row_slice", "column_slice")
        .applyInArrow(find_tile_links, "node long, root long, links long")
    )


def _link_tile(tile: pa.Table, min_jaccard: Fraction, n_orderings: int) -> pa.Table:
    """Return each linked set's smallest reachable node and linked document count within a tile."""
    tile = tile.sort_by("node")
    sets = _lists(tile["shingles"])
    pair_mask = _find_candidate_pairs(tile, sets, min_jaccard, n_orderings)

    active = np.flatnonzero(pair_mask.any(axis=1))
    overlap = _compute_intersection_sizes([sets[index] for index in active])
    sizes = np.array([len(sets[index]) for index in active], np.int64)
    union = sizes[:, None] + sizes - overlap
    links = pair_mask[np.ix_(active, active)] & (
        overlap * min_jaccard.denominator >= union * min_jaccard.numerator
    )

    nodes, copies = (tile[name].to_numpy()[active] for name in ("node", "copies"))
    result = pa.table(
        {
            "node": nodes,
            "root": nodes[_propagate_min_labels(links)],
            "links": links @ copies,
        }
    )
    return result.filter(links.any(axis=1))


def _find_candidate_pairs(
    tile: pa.Table, sets: list[np.ndarray], min_jaccard: Fraction, n_orderings: int
) -> np.ndarray:
    """Return a mask of the pairs assigned to this tile that pass the length and prefix filters."""
    leader = tile["leader"][0].as_py()
    slices = tile["slice"].to_numpy()
    on_diagonal = tile["row_slice"][0] == tile["column_slice"][0]
    pair_mask = (
        ~np.eye(len(sets), dtype=bool) if on_diagonal else slices[:, None] != slices
    )
    pair_mask &= (
        _compute_intersection_sizes(
            [leaders[leaders < leader] for leaders in _lists(tile["leaders"])]
        )
        == 0
    )

    sizes = np.array([len(shingles) for shingles in sets])
    large_enough = (
        sizes[:, None] * min_jaccard.denominator >= sizes * min_jaccard.numerator
    )
    pair_mask &= large_enough & large_enough.T
    pair_mask &= _compute_intersection_sizes(_lists(tile["prefix"])) > 0
    for seed in range(1, n_orderings):
        ranked = (
            np.sort(mix64(shingles.view(np.uint64) + np.uint64(seed)))
            for shingles in sets
        )
        pair_mask &= (
            _compute_intersection_sizes(
                [r[:n] for r, n in zip(ranked, _prefix_lengths(sizes, min_jaccard))]
            )
            > 0
        )
    return pair_mask


def _lists(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [values.values.to_numpy() for values in column]


def _compute_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying binary incidence matrices.

    Only the off-diagonal entries are meaningful.
    """
    intersection_sizes = np.zeros((len(sets), len(sets)), np.int64)
    if not any(map(len, sets)):
        return intersection_sizes
    values = np.concatenate(sets)
    sort_order = np.argsort(values)
    equals_prev = np.concatenate([[False], np.diff(values[sort_order]) == 0, [False]])
    is_shared = equals_prev[:-1] | equals_prev[1:]
    rows = np.repeat(np.arange(len(sets)), [len(items) for items in sets])[
        sort_order[is_shared]
    ]
    columns = np.cumsum(~equals_prev[:-1][is_shared]) - 1
    n_columns = columns.max(initial=-1) + 1
    chunk_size = max(1, _MATRIX_CELLS // len(sets))
    for start in range(0, n_columns, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        matrix = np.zeros((len(sets), min(chunk_size, n_columns - start)), np.float32)
        matrix[rows[chunk], columns[chunk] - start] = 1
        intersection_sizes += (matrix @ matrix.T).astype(np.int64)
    return intersection_sizes


def _propagate_min_labels(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(
            axis=1, initial=len(adjacency)
        )
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]
