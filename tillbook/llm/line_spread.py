"""Remove boilerplate lines common to many sites: cookie notices, share buttons, legal footers.

A line repeated within one site may be real content, but a line found on many sites is boilerplate.
Distinct sites per line are counted with a HyperLogLog sketch, which has a fixed size regardless of
the line's frequency and can be merged across tasks and crawls. Only lines whose estimate is within
the error margin of the threshold are recounted exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.columns import (
    bind,
    extract_host,
    index_range,
    row_key,
    trim_whitespace,
)
from tillbook.operators.joins import join_aggregate, split_by_possible_match
from tillbook.sources.workspace import ScratchDir, materialize

MIN_SITES = 10
SKETCH_BITS = 12
# Estimates within this many standard errors of the threshold trigger an exact recount.
_SKETCH_ERROR_MARGIN = 6


def remove_boilerplate(
    documents: DataFrame,
    min_sites: int = MIN_SITES,
    site_col: str = "source",
    keep_first: bool = False,
) -> DataFrame:
    """Remove every occurrence of lines that appear on at least `min_sites` distinct sites.

    Lines are split on line feeds and compared after trimming whitespace. Blank lines are kept.
    `site_col` holds a site name or URL; rows without one do not contribute to site counts but are
    still cleaned. With `keep_first`, each line's first occurrence in the smallest `doc_id` is kept,
    so one copy of a syndicated article is retained.

    Returns one row per input row: `doc_id`, the cleaned `text`, `n_removed_lines`, and `original`,
    a struct of all input columns. Null text stays null, and text containing only boilerplate
    becomes empty. Duplicate rows and null IDs are preserved. Empty input produces empty output.
    """
    with ScratchDir(documents.sparkSession) as scratch:
        lines = scratch.keep(hash_lines(documents, site_col))
        boilerplate = scratch.keep(
            find_boilerplate_lines(lines, build_site_sketches(lines), min_sites)
        )
        lines_to_remove = join_aggregate(lines, boilerplate, ["line_hash"], "left_semi")
        if keep_first:
            location = F.struct("row_key", "position")
            first_occurrences = scratch.keep(
                lines_to_remove.groupBy("line_hash").agg(F.min(location).alias("first"))
            )
            lines_to_remove = lines.join(first_occurrences, "line_hash").filter(
                location != F.col("first")
            )
        removals = materialize(
            lines_to_remove.groupBy("row_key").agg(
                F.collect_set("position").alias("gone")
            )
        )

    def rebuild_text(lines: Column) -> Column:
        retained_positions = F.array_except(index_range(F.size(lines)), F.col("gone"))
        return F.array_join(
            F.transform(retained_positions, lambda position: lines[position]), "\n"
        )

    text = F.col("original.text")
    keyed = documents.select(row_key("text"), F.struct("*").alias("original"))
    # Removals scale with the corpus, so never broadcast them. Join only the rows that may match.
    candidates, unchanged = split_by_possible_match(keyed, removals, "row_key")
    joined = candidates.join(removals.hint("merge"), "row_key", "left")
    return joined.unionByName(unchanged, allowMissingColumns=True).select(
        "original.doc_id",
        F.when(F.isnull("gone"), text)
        .otherwise(bind(F.split(text, "\n"), rebuild_text))
        .alias("text"),
        F.coalesce(F.array_size("gone"), F.lit(0))
        .cast("long")
        .alias("n_removed_lines"),
        "original",
    )


def drop_boilerplate(
    documents: DataFrame, min_sites: int = MIN_SITES, site_col: str = "source"
) -> DataFrame:
    """Apply `remove_boilerplate` with `keep_first` and drop documents that become blank.

    Input columns are preserved. If an `n_chars` column exists, it is recomputed for changed texts.
    """
    is_unchanged = F.col("n_removed_lines") == 0
    row = F.col("original").withField("text", F.col("text"))
    if "n_chars" in documents.columns:
        length = F.when(is_unchanged, F.col("original.n_chars")).otherwise(
            F.length("text")
        )
        row = row.withField("n_chars", length)
    cleaned = remove_boilerplate(documents, min_sites, site_col, keep_first=True)
    retained = cleaned.filter(is_unchanged | (trim_whitespace(F.col("text")) != ""))
    return retained.select(row.alias("row")).select("row.*")


def hash_lines(documents: DataFrame, site_col: str = "source") -> DataFrame:
    """Return `row_key`, `site`, `position` and a 128-bit `line_hash` for each non-blank line."""
    lines = documents.select(
        row_key("text"),
        extract_host(F.col(site_col)).alias("site"),
        F.split("text", "\n").alias("lines"),
    ).select("row_key", "site", F.posexplode("lines").alias("position", "line"))
    line = trim_whitespace(F.col("line"))
    return (
        lines.filter(line != "")
        .withColumn("line_hash", F.unhex(F.md5(line)))
        .drop("line")
    )


def build_site_sketches(lines: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Build a HyperLogLog `sketch` of sites per `line_hash`, with 2 ** `bits` registers."""
    return lines.groupBy("line_hash").agg(
        F.hll_sketch_agg("site", bits).alias("sketch")
    )


def find_boilerplate_lines(
    lines: DataFrame,
    sketches: DataFrame,
    min_sites: int = MIN_SITES,
    bits: int = SKETCH_BITS,
) -> DataFrame:
    """Find the lines that appear on at least `min_sites` distinct sites.

    Returns `line_hash`, `n_sites` and `exact` (whether `n_sites` is an exact count). `sketches`
    must summarize `lines` and may contain multiple sketches per line, such as one per crawl.
    """
    if min_sites < 2:
        raise ValueError("min_sites must be at least 2")
    margin = math.ceil(min_sites * _SKETCH_ERROR_MARGIN * 1.04 / math.sqrt(2**bits))
    estimates = materialize(
        sketches.groupBy("line_hash")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_sites"))
        .filter(F.col("n_sites") >= min_sites - margin)
        .withColumn("exact", F.col("n_sites") <= min_sites + margin)
    )
    exact_counts = (
        join_aggregate(lines, estimates.filter("exact"), ["line_hash"], "left_semi")
        .groupBy("line_hash")
        .agg(F.count_distinct("site").alias("n_sites"), F.lit(True).alias("exact"))
        .filter(F.col("n_sites") >= min_sites)
    )
    return estimates.filter("NOT exact").unionByName(exact_counts)
