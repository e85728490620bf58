"""Queries that run the corpus operators on a data directory with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.columns import NON_WHITESPACE_WORD_PATTERN, matches
from tillbook.llm.decontamination import find_contamination
from tillbook.llm.host_rules import evaluate_quality
from tillbook.llm.jaccard import cluster_near_duplicates
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.line_spread import remove_boilerplate
from tillbook.llm.mixing import MixPlan, plan_mix
from tillbook.llm.repeats import remove_repeats
from tillbook.llm.site_templates import extract_main_text
from tillbook.llm.toxicity import fit_toxicity, score_toxicity, estimate_toxic_prior
from tillbook.sources.exports import read_table


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% (`held_out`) for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    training = documents.filter(~held_out)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = fit_toxicity(
        training, labels.filter("toxic = 1"), estimate_toxic_prior(training, labels)
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing the site template."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, host failure rate and `kept` flag."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host",
        "failure_rate",
    )


def boilerplate_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from every document."""
    cleaned = remove_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_removed_lines")


def plan_training_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the corpus, with round-robin weights 3, 1, 2 and at most two epochs."""
    return plan_mix(documents, weights=(3, 1, 2), total_share=1.5, max_repeats=2)


def mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix samples from each document."""
    return plan_training_mix(read_table(spark, data_dir, "documents")).usage()


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document as comma-separated labels."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    label_cols = {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
    count_cols = {"n_matches": F.size("matches").cast("long")}
    return scanned.withColumns(label_cols | count_cols).drop("matches")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    documents, benchmark = (
        read_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _digest(F.col("item_ids"), ",").alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 20+ words and return each document's counts and remaining-word digest."""
    kept_digest = _digest(matches(F.col("text"), NON_WHITESPACE_WORD_PATTERN), " ")
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", kept_digest.alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 3-word shingles and a Jaccard threshold of 0.9."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def _digest(parts: Column, separator: str) -> Column:
    return F.sha2(F.concat_ws(separator, parts), 256)
