"""The corpus queries and the pipeline, on sample data with nulls and on empty tables."""

from __future__ import annotations

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import documents, apply_random_edits, prose
from tests.support import assert_same_rows, bag, collect_tuples
from tillbook.llm import expected_sql, queries
from tillbook.llm.__main__ import save
from tillbook.sources.workspace import materialize

TABLES = ("documents", "benchmark", "labels", "pages")
EXACT_QUERIES = [
    queries.boilerplate_free_texts,
    queries.benchmark_contamination,
    queries.repeated_passages,
    queries.near_duplicate_groups,
]
OTHER_QUERIES = [
    queries.toxicity_scores,
    queries.page_texts,
    queries.license_labels,
    corpus_pipeline.run,
]


def copy_sample_data(sample_data, folder, change):
    for name in TABLES:
        table = pq.read_table(sample_data / "sf0.001" / f"{name}.parquet")
        pq.write_table(change(name, table), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("query", EXACT_QUERIES)
def test_query_returns_what_its_sql_states(spark, sample_data, tmp_path, query):
    def with_nulls(name, table):
        return pa.concat_tables(
            [table, pa.Table.from_pylist([{"doc_id": -1}], table.schema)]
        )

    data_dir = copy_sample_data(sample_data, tmp_path, with_nulls)
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(
            getattr(expected_sql, query.__name__.upper())
        ).to_arrow_table()
    assert_same_rows(query(spark, data_dir), expected)


@pytest.mark.parametrize("query", [queries.repeated_passages, *OTHER_QUERIES])
def test_no_rows_give_no_rows(spark, sample_data, tmp_path, query):
    assert query(
        spark, copy_sample_data(sample_data, tmp_path, lambda _, table: table[:0])
    ).isEmpty()


def test_a_result_is_saved_to_a_new_folder_only(spark, sample_data, tmp_path):
    data_dir = sample_data / "sf0.001"
    output = tmp_path / "verdicts"
    save(spark, "quality_verdicts", str(data_dir), str(output))
    with pytest.raises(SystemExit, match="exists already"):
        save(spark, "page_texts", str(data_dir), str(output))
    assert len(pq.read_table(output)) == len(
        pq.read_table(data_dir / "documents.parquet")
    )


def test_held_out_labels_do_not_reach_the_scores(spark, sample_data, tmp_path):
    scores = collect_tuples(
        queries.toxicity_scores(spark, str(sample_data / "sf0.001"))
    )
    held_out = {doc_id for doc_id, is_held_out, _, _ in scores if is_held_out}

    def flipped(name, table):
        rows = table.to_pylist()
        rows = [
            row | {"toxic": 1} if row.get("doc_id") in held_out else row for row in rows
        ]
        return pa.Table.from_pylist(rows, table.schema)

    again = queries.toxicity_scores(
        spark, copy_sample_data(sample_data, tmp_path, flipped)
    )
    assert held_out and sorted(collect_tuples(again)) == sorted(scores)


def test_each_stage_removes_what_was_planted_for_it(spark, tmp_path):
    rng = random.Random(1)
    clean = [prose(rng, 200) for _ in range(12)]
    question = prose(rng, 30)
    rows = [(n, f"{text}\nAccept cookies", f"site{n}") for n, text in enumerate(clean)]
    rows += [(20, "too short", "site0"), (21, "again " * 50, "site0"), (22, None, None)]
    rows += [(30 + n, " ".join(map(str, range(26))), f"site{n}") for n in range(10)]
    rows += [
        (40, clean[0], "site1"),
        (41, apply_random_edits(rng, clean[1], 2), None),
        rows[2],
    ]
    rows += [
        (50, f"{prose(rng, 100)} {question}", "site0"),
        (60, prose(rng, 50_000), None),
    ]
    pq.write_table(
        pa.table({"item_id": [1], "text": [question]}), tmp_path / "benchmark.parquet"
    )
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))

    *filters, (_, mix) = corpus_pipeline.STAGES
    for (_, stage), planted in zip(
        filters, ([20, 21, 22], range(31, 40), [2, 40, 41], [50])
    ):
        kept = materialize(stage(spark, docs, str(tmp_path)))
        assert kept.dtypes == docs.dtypes
        assert bag(docs, "doc_id") - bag(kept, "doc_id") == {
            (doc_id,): 1 for doc_id in planted
        }
        docs = kept

    assert sorted(collect_tuples(docs, "doc_id", "text"))[:12] == list(
        enumerate([rows[0][1], *clean[1:]])
    )
    mixed = collect_tuples(mix(spark, docs, str(tmp_path)), "text")
    assert sum(len(text.split()) for (text,) in mixed) == 1.5 * (
        12 * 200 + 2 + 26 + 50_000
    )
