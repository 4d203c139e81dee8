"""Queries that run each text operator with production settings on a full table in a data directory.

Every query takes ``(spark, data_dir)``. Large outputs are reduced to digests so that runs can be compared.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    conv,
    crc32,
    length,
    lpad,
    regexp_replace,
    sha2,
    size,
    substring,
    transform,
    translate,
    trim,
    when,
)

from pixflock.llm.alignment import align_tokens, read_piece_model, score_links
from pixflock.llm.bpe import encode_texts
from pixflock.llm.corpus import read_corpus_table, read_documents
from pixflock.llm.exact_dedup import find_exact_duplicates
from pixflock.llm.fuzzy_lines import find_duplicate_lines
from pixflock.llm.jaccard import jaccard_components
from pixflock.llm.online_packing import pack_online
from pixflock.llm.packing import split_into_pieces, pack_pieces
from pixflock.llm.phrases import find_collocations
from pixflock.llm.pii import find_personal_data, fit_span_model
from pixflock.llm.pii_rules import RULE_BASED_KINDS
from pixflock.llm.repetition import repetition_report
from pixflock.llm.substrings import remove_duplicate_spans
from pixflock.llm.tokens import read_tokenizer
from pixflock.llm.toxicity import fit_toxicity, score_toxicity
from pixflock.llm.warc import read_warc, resolve_revisits, write_warc
from pixflock.storage import scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, and whether it passes the quality filters."""
    report = repetition_report(read_documents(spark, data_dir))
    base_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return report.select(
        *base_cols, "n_covered_words", "covered_fraction", "longest_repeat"
    )


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line in the corpus, returning each document's text and removal count."""
    return find_duplicate_lines(read_documents(spark, data_dir)).drop("removed")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic sentence spans. Training excludes the ``held_out`` labels."""
    docs = read_documents(spark, data_dir)
    scored = score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, data_dir))
    )
    toxic_spans = array_join(
        transform("offending", lambda span: concat_ws(":", span["start"], span["end"])),
        ",",
    )
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        "predicted",
        toxic_spans.alias("offending"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a connected component, using Jaccard similarity >= 0.75 on five-word shingles."""
    return jaccard_components(read_documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule-based PII counts by kind, a digest of those spans, and all detected spans."""

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    def count_rule_spans(kind: str) -> Column:
        return (
            size(F.filter("sure_spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    docs = read_documents(spark, data_dir)
    return find_personal_data(docs, fit_span_model(docs)).select(
        "doc_id",
        *(count_rule_spans(kind.name) for kind in RULE_BASED_KINDS),
        sha2(serialize_spans(col("sure_spans")), 256).alias("base_sha256"),
        serialize_spans(concat("sure_spans", "learned_spans")).alias("spans"),
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word windows, returning each document's word counts and a digest of the remaining text."""
    normalized_text = trim(regexp_replace("text", r"[\t-\r]\s*+| \s++", " "))
    cleaned = remove_duplicate_spans(read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC and read them back, returning each page's record type, payload size and SHA-1."""
    warc_dir = scratch_folder(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), warc_dir)
    summary_cols = {
        "payload_bytes": length("payload").cast("bigint"),
        "sha1": F.sha1("payload"),
    }
    records = (
        read_warc(spark, warc_dir)
        .withColumns(summary_cols)
        .drop("payload", "url", "file")
    )
    records = resolve_revisits(records, list(summary_cols))
    digest = _hex_to_base32(col("sha1")).alias("payload_digest")
    return records.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to", "problem"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its token ids and decoded text."""
    encoded = encode_texts(
        read_documents(spark, data_dir),
        read_tokenizer(BYTE_TOKENIZER),
        with_decoded=True,
    )
    digests = (sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return encoded.select("doc_id", "n_tokens", *digests, "reused_bytes")


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return the position of each piece."""
    return build_packing_plan(read_documents(spark, data_dir))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations of two to four words for each language."""
    return find_collocations(read_documents(spark, data_dir))


def online_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into padding-free sequences of up to 1,024 tokens and return the position of each piece."""
    pieces = pack_online(
        read_documents(spark, data_dir), read_tokenizer(BYTE_TOKENIZER)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the alignment links by frequency."""
    tokenizers = read_tokenizer(BYTE_TOKENIZER), read_piece_model(PIECE_MODEL)
    aligned = align_tokens(read_documents(spark, data_dir), *tokenizers)
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    scored = score_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    metric_cols = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return scored.select("doc_id", *metric_cols, "groups_sha256", "n_overlaps")


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Split ``docs`` into pieces and pack them, replacing each piece's token ids with a checksum."""
    pieces = split_into_pieces(docs, read_tokenizer(WORD_TOKENIZER))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training split (about two thirds) of the labels. The rest are held out for evaluation."""
    return read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())


def sql(name: str) -> str:
    """Load the equivalent DuckDB SQL for query ``name``, used to cross-check its results."""
    return (
        resources.files(__package__)
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to Base32. Each group of ten hex digits maps to eight characters."""
    parts = (
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return translate(
        concat(*parts),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )
