"""Quality filters for intra-document repetition, based on a word-level suffix array.

Suffixes that share a prefix are adjacent in the suffix array, so every repeated word sequence corresponds to
an interval of the longest-common-prefix (LCP) array (Abouelhoda, Kurtz and Ohlebusch 2004). The deepest
interval containing a suffix gives the longest repeat starting there. Runs in a single pass with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from pixflock.llm import arrays
from pixflock.llm.corpus import texts
from pixflock.tasks import Columns, map_batches

SYMBOLS = b"#*$%&|<>"
_METRICS_SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "n_covered_words bigint, longest_repeat bigint, repeat_spans array<struct<start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Quality thresholds that a document must satisfy. All lengths are in words."""

    min_words: int = 50
    window: int = 3
    max_window_percent: int = 50
    min_repeat: int = 8
    max_covered_fraction: float = 0.3
    max_repeat: int = 200


def repetition_report(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Compute repetition metrics for each document and flag those that pass ``rules`` as ``kept``.

    The base metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``
    (words in repeated n-grams of length ``window``). ``base_failed`` flags documents that are too short or have
    too many such words. Maximal repeats of at least ``min_repeat`` words determine ``repeat_spans`` (their
    union; word offsets, end exclusive), ``n_covered_words`` and ``covered_fraction``. ``longest_repeat``
    considers repeats of any length. Occurrences may overlap, and the first occurrence is included.

    Each input row is processed independently and yields one output row, regardless of its id. Null or empty
    text has zero counts and fails the minimum length check; long text is not truncated. Other columns are
    ignored, and empty input returns an empty report.
    """

    def compute_batch_metrics(batches):
        return (
            _compute_metrics(batch, rules)
            for batch in arrays.slice_batches_by_bytes(batches)
        )

    n_words = col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > rules.max_window_percent * n_words
    covered_fraction = col("n_covered_words") / greatest(n_words, lit(1))
    within_limits = (covered_fraction <= rules.max_covered_fraction) & (
        col("longest_repeat") <= rules.max_repeat
    )
    return (
        map_batches(texts(docs), compute_batch_metrics, _METRICS_SCHEMA)
        .withColumns(
            {
                "covered_fraction": covered_fraction,
                "base_failed": (n_words < rules.min_words) | too_repetitive,
            }
        )
        .withColumn("kept", ~col("base_failed") & within_limits)
    )


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's LCP with its predecessor. The last symbol must be unique.

    Uses prefix doubling, re-sorting only the suffixes that are still tied (Larsson and Sadakane 2007).
    """
    suffix_array = symbols.argsort()
    indices = np.arange(len(symbols))
    keys = symbols[suffix_array]
    rank = np.empty(len(symbols), np.int32)
    levels = []
    while indices.size:
        is_group_start = arrays.changes(keys)
        rank[suffix_array[indices]] = np.maximum.accumulate(
            np.where(is_group_start, indices, 0)
        )
        levels.append(rank.copy())
        indices = indices[~(is_group_start & np.roll(is_group_start, -1))]
        tied_suffixes = suffix_array[indices]
        keys = (
            rank[tied_suffixes].astype(np.int64) << 32
            | rank[tied_suffixes + (1 << len(levels) - 1)]
        )
        sort_order = keys.argsort()
        suffix_array[indices], keys = tied_suffixes[sort_order], keys[sort_order]
    return suffix_array, _build_lcp_array(suffix_array, levels)


def _build_lcp_array(suffix_array: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Build the LCP array from the ranks of all prefixes of length 1, 2, 4, and so on."""
    indices = np.arange(1, len(suffix_array))
    ties_by_level = []
    for rank in levels:
        indices = indices[
            rank[suffix_array[indices]] == rank[suffix_array[indices - 1]]
        ]
        ties_by_level.append(indices)
    lcp = np.zeros(len(suffix_array), np.int64)
    for level in reversed(range(len(levels))):
        rank = levels[level]
        indices = ties_by_level[level]
        matched_len = lcp[indices]
        lcp[
            indices[
                rank[suffix_array[indices] + matched_len]
                == rank[suffix_array[indices - 1] + matched_len]
            ]
        ] += (1 << level)
    return lcp


def _find_maximal_repeats(words: arrays.ByteSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each repeat occurrence not contained in a longer one in the same document."""
    doc_indices = arrays.bounds_to_group_ids(words.bounds)
    n_docs = len(words.bounds) - 1
    symbols = doc_indices << 32 | words.column().dictionary_encode().indices.to_numpy()
    suffix_array, lcp = build_suffix_array(
        np.insert(symbols, words.bounds[1:], -1 - np.arange(n_docs))
    )
    repeat_lengths = np.empty_like(lcp)
    repeat_lengths[suffix_array] = np.maximum(lcp, np.roll(lcp, -1))
    repeat_lengths = repeat_lengths[np.arange(len(doc_indices)) + doc_indices]
    # A repeat extends to the left if and only if the repeat starting one word earlier is one word longer.
    starts = np.flatnonzero(
        (repeat_lengths > 0) & (repeat_lengths >= np.roll(repeat_lengths, 1))
    )
    return starts, repeat_lengths[starts]


def _compute_metrics(batch: pa.RecordBatch, rules: RepetitionRules) -> Columns:
    text = arrays.TextBuffer.of(batch["text"])
    words = text.words()
    starts, lengths = _find_maximal_repeats(words)

    def compute_coverage(min_length: int):
        length_mask = lengths >= min_length
        span_starts, span_ends = arrays.merge_overlapping_spans(
            starts[length_mask], starts[length_mask] + lengths[length_mask]
        )
        bounds = span_starts.searchsorted(words.bounds)
        doc_offsets = words.bounds[arrays.bounds_to_group_ids(bounds)]
        return arrays.sums(span_ends - span_starts, bounds), arrays.build_struct_lists(
            bounds, start=span_starts - doc_offsets, end=span_ends - doc_offsets
        )

    def count_per_doc(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.flatnonzero(byte_mask).searchsorted(text.bounds))

    longest_repeat = np.zeros(len(batch), np.int64)
    np.maximum.at(
        longest_repeat,
        arrays.bounds_to_group_ids(starts.searchsorted(words.bounds)),
        lengths,
    )
    n_covered, spans = compute_coverage(rules.min_repeat)
    return {
        "doc_id": batch["doc_id"],
        "n_words": np.diff(words.bounds),
        "word_chars": arrays.sums(words.ends - words.starts, words.bounds)
        - count_per_doc(text.data >> 6 == 2),
        "n_symbols": count_per_doc(
            np.logical_or.reduce([text.data == symbol for symbol in SYMBOLS])
        ),
        "n_dup_lines": [
            _count_duplicate_lines(doc_text) for doc_text in text.column().to_pylist()
        ],
        "n_repeat_words": compute_coverage(rules.window)[0],
        "n_covered_words": n_covered,
        "longest_repeat": longest_repeat,
        "repeat_spans": spans,
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
