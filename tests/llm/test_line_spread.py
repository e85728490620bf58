"""Test boilerplate removal on synthetic lines with known distinct site counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents
from tests.support import bag, settings, collect_tuples
from tillbook.llm.line_spread import (
    drop_boilerplate,
    hash_lines,
    remove_boilerplate,
    build_site_sketches,
    find_boilerplate_lines,
)

LONG_TEXT = "\n".join(map(str, range(30_000)))
ROWS = [
    (1, "notice\nown\n\nshared by two\nnotice", "a"),
    (1, "notice\nown\n\nshared by two\nnotice", "a"),
    (2, " notice\r\n\nshared by two\nNotice", "b"),
    (2, "own\nown\nown", "a"),
    (3, "notice\n", "c"),
    (None, "shared by two\nnotice", None),
    (4, None, "d"),
    (5, "", "d"),
    (6, f"{LONG_TEXT}\nnotice", "a"),
]


def test_removes_only_lines_meeting_min_sites(spark):
    clean_df = remove_boilerplate(documents(spark, ROWS), min_sites=3)
    assert bag(clean_df, "doc_id", "text", "n_removed_lines") == {
        (1, "own\n\nshared by two", 2): 2,
        (2, "\nshared by two\nNotice", 1): 1,
        (2, "own\nown\nown", 0): 1,
        (3, "", 1): 1,
        (None, "shared by two", 1): 1,
        (4, None, 0): 1,
        (5, "", 0): 1,
        (6, LONG_TEXT, 1): 1,
    }


def test_drops_boilerplate_only_documents_and_updates_n_chars(spark):
    corpus = documents(spark, ROWS).withColumn("n_chars", F.length("text").cast("long"))
    clean_df = drop_boilerplate(corpus, min_sites=3)
    assert clean_df.dtypes == corpus.dtypes
    rows = collect_tuples(clean_df, "doc_id", "text", "n_chars", "n_removed_lines")
    assert len(rows) == len(ROWS) - 1
    for doc_id, text, n_chars, extra in rows:
        assert (
            doc_id != 3
            and extra == "extra"
            and n_chars == (None if text is None else len(text))
        )


def test_merged_low_precision_sketches_classify_lines_exactly(spark):
    # Line n appears on n sites.
    rows = [
        (site, "\n".join(map(str, range(site, 501))), f"s{site}")
        for site in range(1, 501)
    ]
    lines_df = hash_lines(documents(spark, rows))
    crawls = (
        lines_df.filter(predicate)
        for predicate in ("row_key.doc_id < 150", "row_key.doc_id > 100")
    )
    sketches_a, sketches_b = (build_site_sketches(crawl, bits=8) for crawl in crawls)
    actual = collect_tuples(
        find_boilerplate_lines(lines_df, sketches_a.union(sketches_b), 200, bits=8),
        "n_sites",
        "exact",
    )
    exact_counts = sorted(n_sites for n_sites, is_exact in actual if is_exact)
    assert len(actual) == 301
    assert exact_counts[:20] == list(range(200, 220)) and len(exact_counts) < 150


@pytest.mark.parametrize("keep_first", [False, True])
def test_documents_without_boilerplate_are_not_shuffled(spark, keep_first):
    corpus = spark.range(400, numPartitions=4).selectExpr(
        "id AS doc_id",
        r"if(id % 100 = 0, 'notice\n', '') || id AS text",
        "'s' || id AS source",
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        clean_df = remove_boilerplate(corpus, min_sites=3, keep_first=keep_first)
        partitions_df = clean_df.selectExpr(
            "n_removed_lines", "doc_id DIV 100", "spark_partition_id()"
        )
        rows = collect_tuples(partitions_df)
    assert (
        len(rows) == 400 and sum(n_removed for n_removed, *_ in rows) == 4 - keep_first
    )
    partition_pairs = {
        (input_id, output_id)
        for n_removed, input_id, output_id in rows
        if not n_removed
    }
    assert (
        len(partition_pairs)
        == len({output_id for _, output_id in partition_pairs})
        == 4
    )
