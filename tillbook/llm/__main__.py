"""Run a corpus query over a data folder, and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillbook.llm import queries
from tillbook.session import build_session
from tillbook.sources import files
from tillbook.sources.workspace import clean_up

QUERIES = {
    query.__name__: query
    for query in (
        queries.page_texts,
        queries.quality_verdicts,
        queries.toxicity_scores,
        queries.license_labels,
        queries.boilerplate_free_texts,
        queries.repeated_passages,
        queries.near_duplicate_groups,
        queries.benchmark_contamination,
        queries.mix_usage,
    )
}


def save(spark: SparkSession, query_name: str, data_dir: str, output_dir: str) -> None:
    """Write a query's result to a new directory, failing fast if the path already exists."""
    if files.exists(spark, output_dir):
        raise SystemExit(f"{output_dir} exists already; name a new folder.")
    QUERIES[query_name](spark, data_dir).write.parquet(output_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query given on the command line and clean up its intermediate tables."""
    parser = ArgumentParser(prog="python -m tillbook.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and the other tables"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    spark = build_session(f"tillbook {args.query}")
    try:
        save(spark, args.query, args.data_dir, args.output)
    finally:
        clean_up(spark)


if __name__ == "__main__":
    main()
