"""Corpus pipeline that turns raw documents into a sequence packing plan for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes
the full output of the previous stage. All stages except the last preserve the input columns, including any
extra ones, and keep ``n_chars`` in sync with the text. Rows with null or empty text pass through every stage
and become a single-token chunk. An empty input produces an empty plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pixflock.llm.corpus import read_documents
from pixflock.llm.fuzzy_lines import drop_duplicate_lines
from pixflock.llm.jaccard import drop_near_duplicates
from pixflock.llm.pii import fit_span_model, redact_personal_data
from pixflock.llm.queries import build_packing_plan, read_training_labels
from pixflock.llm.toxicity import drop_toxic, fit_toxicity
from pixflock.storage import write_scratch_table
from pixflock.workers import small_batches


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled ones. No-op if there are no labels.

    Rows are scored independently, so duplicates get the same result. A row scoring exactly 0.7 is dropped. Long
    texts are scored without truncation and are never rejected for length alone.
    """
    with small_batches(spark):
        return drop_toxic(docs, fit_toxicity(docs, read_training_labels(spark, sf_dir)))


def remove_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines and drop documents that have no words left.

    Keeps the first occurrence in the document with the smallest id (nulls last). Duplicate rows are treated as one
    document and retain the same lines. Long texts and lines are compared without truncation.
    """
    with small_batches(spark):
        return drop_duplicate_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping the row with the smallest id in each group.

    Null ids sort last, and ties are broken by text hash. All shingles are used, regardless of text length.
    """
    with small_batches(spark):
        return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each PII span with its entity type. No rows are dropped, and duplicates are redacted identically.

    Long texts are scanned in full. Overlapping spans are merged and take the type of the earliest span, with ties
    going to the longest.
    """
    return redact_personal_data(docs, fit_span_model(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks and assign each chunk a position in a 2,048-token sequence.

    Long texts produce as many chunks as needed, and duplicate rows produce duplicate chunks. Chunks of equal length
    are packed in hash order.
    """
    with small_batches(spark):
        return build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_duplicate_lines),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_scratch_table(stage(spark, docs, sf_dir), name)
    return docs
