"""Toxicity classification with multiple-instance learning: labels are per document, but the model scores sentences.

A sentence is toxic with probability ``sigmoid(bias + weights of its terms)``, and a document is toxic if
any sentence is (noisy-or; Maron and Lozano-Perez 1998). Terms are lowercased words and their byte prefixes,
which act as stems to generalize across word forms. Weights are non-negative, so padding a sentence with
harmless words cannot lower its score. All low-evidence sentences share one leak term per document, so
length alone cannot make a text toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    log,
    struct,
    when,
    xxhash64,
)

from pixflock.bounded import broadcast_model, collect_bounded
from pixflock.llm import arrays
from pixflock.llm.corpus import null_to_empty, texts
from pixflock.llm.noisy_or import LOWEST_BIAS, fit_noisy_or
from pixflock.session import ship_package
from pixflock.storage import write_scratch_table
from pixflock.tasks import Batches, map_batches

THRESHOLD = 0.7
STEM_BYTES = 4
# Among sentences with a toxicity probability below this, only the highest-scoring one per document counts.
LEAST_EVIDENCE = 0.1
# Minimum toxic-to-clean document frequency ratio and minimum G-test statistic for a candidate term.
MIN_LIFT, MIN_EVIDENCE = 3.0, 6.63
_SCORE_SCHEMA = "struct<score: double, offending: array<struct<start: bigint, end: bigint, score: double>>>"
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


class ToxicityModel(NamedTuple):
    """Term hashes in descending order of significance, with their weights and the bias."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_per_class: int = 10_000,
    max_terms: int = 20_000,
) -> ToxicityModel:
    """Fit a sentence-level model from document-level ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Samples at most ``sample_per_class`` labelled ids per class by hash and reweights them to the true class
    proportions. Spark selects up to ``max_terms`` discriminative terms and reduces each document to the
    sentences that contain one; only those counts are collected for fitting.

    Null labels and labels without an id or a matching document are ignored. An id with both labels counts as
    toxic, and an id with several texts uses the one with the most sentences. Empty texts are skipped.
    If either class has no examples, returns an empty model that flags nothing as toxic.
    """
    doc_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = write_scratch_table(
        doc_labels.agg(F.max(col("toxic").cast("boolean")).alias("toxic")), "labels"
    )
    clean, toxic = (
        doc_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(sample_per_class)
        for label in (False, True)
    )
    sample = texts(docs).join(broadcast(clean.union(toxic)), "doc_id")
    sample = write_scratch_table(sample.filter(col("text") != ""), "labelled")
    counts = doc_labels.select("toxic", lit(0).alias("drawn")).union(
        sample.select("toxic", lit(1))
    )
    counts = counts.groupBy("toxic").agg(
        F.sum("drawn").alias("drawn"), F.sum(1 - col("drawn")).alias("labelled")
    )
    class_counts = {
        row.toxic: row
        for row in collect_bounded(counts.filter("drawn > 0"), 2, "classes")
    }
    if len(class_counts) < 2:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), LOWEST_BIAS)

    terms = _select_top_terms(
        sample, class_counts[True].drawn, class_counts[False].drawn, max_terms
    )
    terms_broadcast = broadcast_model(docs.sparkSession, terms)
    schema = "doc_id bigint, toxic boolean, n_sentences bigint, hits array<struct<sentence: bigint, term: bigint>>"
    bags = map_batches(
        sample, lambda batches: _build_term_bags(batches, terms_broadcast.value), schema
    )
    bags = (
        bags.groupBy("doc_id")
        .agg(F.max(struct(*bags.columns)).alias("bag"))
        .select("bag.*")
    )
    class_weights = np.array(
        [
            max(1.0, class_counts[label].labelled / sample_per_class)
            for label in (False, True)
        ]
    )
    weights, bias = fit_noisy_or(
        bags.toArrow().sort_by("doc_id"), class_weights, len(terms)
    )
    return ToxicityModel(terms[weights > 0], weights[weights > 0], bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted`` (1 if ``score >= threshold``) and ``offending`` for each row.

    ``offending`` lists the sentences scoring at least 0.5 and always includes the highest-scoring sentence of a
    document predicted toxic. Each has ``start``, ``end`` (code points, end exclusive) and ``score``. Rows are
    scored independently and without truncation, so rows with null or duplicate ids are preserved. Null or empty
    text scores 0. Other columns are ignored, and empty input yields no rows.
    """
    scored = texts(docs).select(
        "doc_id", _build_score_column(docs, model, threshold).alias("rating")
    )
    predicted = (col("rating.score") >= threshold).cast("int")
    return scored.select(
        "doc_id", "rating.score", predicted.alias("predicted"), "rating.offending"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(_build_score_column(docs, model, threshold)["score"] < threshold)


class _Sentences:
    """A batch of texts split into sentences at newlines and at ``.``, ``!`` or ``?`` followed by whitespace."""

    def __init__(self, column: pa.Array):
        # Arrow lowercases one code point at a time, so code point offsets remain valid in the original text.
        self.text = text = arrays.TextBuffer.of(pc.utf8_lower(column))
        data = text.data
        words = text.runs(_IS_WORD_BYTE[text.data])
        is_terminator = (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
        breaks = np.flatnonzero(
            is_terminator & np.roll(text.spaces(), -1) | (data == ord("\n"))
        )
        sentence_bounds = arrays.distinct(
            np.append(words.starts.searchsorted(breaks), words.bounds)
        )
        self.bounds = sentence_bounds.searchsorted(words.bounds)
        self.document = arrays.bounds_to_group_ids(self.bounds)
        self.starts = words.starts[sentence_bounds[:-1]]
        self.ends = words.ends[sentence_bounds[1:] - 1]

        long_words = np.flatnonzero(words.ends - words.starts > STEM_BYTES)
        stems = arrays.keep_first_bytes(
            arrays.sliding_uint64(data)[words.starts[long_words]], STEM_BYTES
        )
        sentence_index = arrays.bounds_to_group_ids(sentence_bounds)
        self.terms = np.append(words.hashes(), stems).view(np.int64)
        self.term_sentence = np.append(sentence_index, sentence_index[long_words])
        self._stemmed = long_words

    def hits(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct pairs of sentence index and index into ``terms``.

        Each word counts once, as either the full word or its stem, whichever comes first in ``terms``.
        """
        index = (
            pc.index_in(pa.array(self.terms), pa.array(terms))
            .fill_null(len(terms))
            .to_numpy()
            .copy()
        )
        index, stem_index = np.split(index, [len(index) - len(self._stemmed)])
        index[self._stemmed] = np.minimum(index[self._stemmed], stem_index)
        matched = np.flatnonzero(index < len(terms))
        return np.divmod(
            arrays.distinct(self.term_sentence[matched] << 32 | index[matched]), 1 << 32
        )

    def spans(self, indices: np.ndarray) -> np.ndarray:
        """Return the start and end offsets of the given sentences, in code points from the start of their text."""
        offsets = np.stack(
            [
                self.text.bounds[self.document[indices]],
                self.starts[indices],
                self.ends[indices],
            ]
        )
        offsets -= np.flatnonzero(self.text.data >> 6 == 2).searchsorted(offsets)
        return offsets[1:] - offsets[0]


def _select_top_terms(
    sample: DataFrame, n_toxic: int, n_clean: int, max_terms: int
) -> np.ndarray:
    """Select the terms most strongly associated with the toxic label, ranked by G-test statistic."""
    counts = map_batches(
        sample, _count_terms, "term bigint, toxic bigint, clean bigint"
    )
    counts = counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = col("toxic"), col("clean")
    pooled_rate = (toxic + clean) / (n_toxic + n_clean)
    cells = [(toxic, n_toxic * pooled_rate), (clean, n_clean * pooled_rate)]
    cells += [
        (n_toxic - toxic, n_toxic * (1 - pooled_rate)),
        (n_clean - clean, n_clean * (1 - pooled_rate)),
    ]
    g_stat = 2 * sum(
        when(observed > 0, observed * log(observed / expected)).otherwise(0)
        for observed, expected in cells
    )
    candidates = counts.filter(
        (toxic / n_toxic >= MIN_LIFT * clean / n_clean) & (g_stat >= MIN_EVIDENCE)
    )
    top_terms = candidates.orderBy(g_stat.desc(), "term").limit(max_terms)
    return np.array(
        [row.term for row in collect_bounded(top_terms, max_terms, "terms")], np.int64
    )


def _count_terms(batches: Batches):
    """Count the toxic and clean documents that contain each term, per batch."""
    for batch in arrays.slice_batches_by_bytes(batches):
        sentences = _Sentences(batch["text"])
        terms, term_index = np.unique(sentences.terms, return_inverse=True)
        pairs = arrays.distinct(
            sentences.document[sentences.term_sentence] << 32 | term_index
        )
        doc_index, term_index = np.divmod(pairs, 1 << 32)
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[doc_index]
        yield {
            "term": terms,
            "toxic": np.bincount(term_index[is_toxic], minlength=len(terms)),
            "clean": np.bincount(term_index[~is_toxic], minlength=len(terms)),
        }


def _build_term_bags(batches: Batches, terms: np.ndarray):
    """Yield each document's sentence count and the terms matched in each sentence."""
    for batch in arrays.slice_batches_by_bytes(batches):
        sentences = _Sentences(batch["text"])
        sentence_index, term_index = sentences.hits(terms)
        position = sentence_index - sentences.bounds[sentences.document[sentence_index]]
        yield {
            "doc_id": batch["doc_id"],
            "toxic": batch["toxic"],
            "n_sentences": np.diff(sentences.bounds),
            "hits": arrays.build_struct_lists(
                sentence_index.searchsorted(sentences.bounds),
                sentence=position,
                term=term_index,
            ),
        }


def _build_score_column(
    docs: DataFrame, model: ToxicityModel, threshold: float
) -> Column:
    ship_package(docs.sparkSession)
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def score_texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in arrays.slice_batches_by_bytes(
            pa.record_batch({"text": column}) for column in columns
        ):
            yield _score_sentences(
                _Sentences(batch["text"]), model_broadcast.value, threshold
            )

    # Mark the UDF nondeterministic so Spark does not copy it into filters, which would score each text twice.
    return arrow_udf(score_texts, _SCORE_SCHEMA).asNondeterministic()(
        null_to_empty("text")
    )


def _score_sentences(
    sentences: _Sentences, model: ToxicityModel, threshold: float
) -> pa.Array:
    doc_index = sentences.document
    n_docs = len(sentences.bounds) - 1
    sentence_index, term_index = sentences.hits(model.terms)
    logits = model.bias + np.bincount(
        sentence_index, model.weights[term_index], len(doc_index)
    )
    hazards = np.logaddexp(0, logits)
    leak = np.zeros(n_docs)
    has_evidence = (logits > model.bias) & (arrays.sigmoid(logits) >= LEAST_EVIDENCE)
    np.maximum.at(
        leak, doc_index, np.where(has_evidence, np.logaddexp(0, model.bias), hazards)
    )
    doc_scores = -np.expm1(
        -leak - np.bincount(doc_index, hazards * has_evidence, n_docs)
    )
    max_logits = np.full(n_docs, -np.inf)
    np.maximum.at(max_logits, doc_index, logits)
    flagged = np.flatnonzero(
        (logits >= 0)
        | (logits == max_logits[doc_index]) & (doc_scores[doc_index] >= threshold)
    )
    start, end = sentences.spans(flagged)
    bounds = flagged.searchsorted(sentences.bounds)
    offending = arrays.build_struct_lists(
        bounds, start=start, end=end, score=arrays.sigmoid(logits[flagged])
    )
    return pa.StructArray.from_arrays(
        [pa.array(doc_scores, pa.float64()), offending], ["score", "offending"]
    )
