"""Build a training mix from raw documents: filter, clean, deduplicate, decontaminate and mix.

Each stage takes a Spark session, the documents (doc_id, text, lang, source, n_chars) output by the
previous stage, and the data directory. All stages except the last preserve their input columns,
including any extra ones. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.host_rules import drop_low_quality
from tillbook.llm.jaccard import drop_near_duplicates
from tillbook.llm.line_spread import drop_boilerplate
from tillbook.llm.queries import plan_training_mix
from tillbook.sources.exports import read_table
from tillbook.sources.workspace import ScratchDir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and all documents from mostly low-quality hosts."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one copy of each line found in ten or more sources, and drop documents this empties."""
    return drop_boilerplate(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest ID, per near-duplicate cluster.

    Near-duplicates have a Jaccard similarity of at least 0.8 over five-word shingles. Texts with
    no words are kept without being clustered. Rows with a null ID are dropped.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of words overlap the benchmark. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix as text chunks packed into fixed-size blocks.

    Read the chunks in `slot` and `offset` order. Duplicate rows count as one document, a null
    source is treated as its own source, and texts with no words produce no output.
    """
    return plan_training_mix(docs).texts(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`.

    Each stage's output is written to the shared checkpoint directory and read back, so losing an
    executor only recomputes part of one stage. Each checkpoint is deleted once the next is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = ScratchDir(spark)
    for _, stage in STAGES:
        with previous_dir:
            current_dir = ScratchDir(spark)
            docs = current_dir.keep(stage(spark, docs, sf_dir))
        previous_dir = current_dir
    return docs
