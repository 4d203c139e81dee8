"""Exact substring deduplication: remove long word sequences that repeat in a corpus, using suffix automata.

The corpus is matched against itself. Matching every document against every shard would be quadratic, so:

1. A distributed hash count assigns each possibly duplicated window a home shard: the first that appears to contain it.
2. The passages located in their own home shard form that shard's reference text, indexed by a suffix automaton.
3. Automata are broadcast or, above a size threshold, replicated only to the tasks that need them. All other
   passages are matched against their home shard's automaton, and the maximal matches are the spans to remove.

Hashes are used only for routing; matching compares words. The rare window misrouted by a hash collision is
compared directly.
"""

from __future__ import annotations

import pickle
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from pixflock.llm import arrays
from pixflock.llm.automaton import SuffixAutomaton, build_automaton
from pixflock.llm.census import DistributedCounter, LookupFn
from pixflock.llm.corpus import KEY_TYPE, select_keyed_texts, join_findings
from pixflock.operators.skew import BROADCAST_BYTES, join_lookup
from pixflock.storage import write_scratch_with_size, write_scratch_table
from pixflock.tasks import (
    Batches,
    rows_to_batches,
    map_batches,
    map_groups,
    iter_rows,
    slice_by_rows,
)

WINDOW_WORDS = 35
SHARD_BYTES, SPARE_BITS = 2 << 20, 11
_SPAN_SCHEMA = f"key {KEY_TYPE}, start bigint, end bigint"
_RESULT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, spans array<struct<start bigint, end bigint>>, text string"


def remove_duplicate_spans(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs elsewhere, in any document.

    Words are delimited by ASCII whitespace. All occurrences are removed, including the first. Returns one row
    per input row: ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` (word offsets, end exclusive)
    and the remaining ``text``, with whitespace outside the spans preserved.

    Null or empty text yields an empty string, and text shorter than the window is unchanged. Duplicate rows
    count as duplicates of each other. Ids do not affect matching, so they may be null or non-unique. Long
    texts are searched in full, other columns are ignored, and empty input yields no rows.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    keyed_docs = select_keyed_texts(docs)
    total_bytes = keyed_docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    # Two copies of a row suffice to mark all its windows as duplicates; the spans apply to every row with that key.
    counter = DistributedCounter(
        keyed_docs, "key", total_bytes, shard_bytes, SPARE_BITS, copies=2
    )
    passages = counter.run(
        lambda shard: _windows(shard, window)[2],
        lambda counts, first_shards: np.where(counts > 1, first_shards + 1, 0),
        partial(_extract_candidate_passages, window=window),
        f"home int, at_home boolean, key {KEY_TYPE}, start bigint, bytes bigint, passage binary",
    )
    passages = write_scratch_table(passages, "passages")
    spans = _find_duplicate_spans(
        passages, window, shard_bytes, broadcast_bytes, counter.shard_tasks
    )
    return map_batches(
        join_findings(keyed_docs, _merge_overlapping_spans(spans)),
        _remove_spans,
        _RESULT_SCHEMA,
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping spans and collect them into a sorted array per key."""
    key_window = Window.partitionBy("key").orderBy("start")
    prev_max_end = F.max("end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy("key", "start")
        .agg(F.max("end").alias("end"))
        .withColumn("opens", col("start") >= coalesce(prev_max_end, lit(0)))
        .withColumn("span", count_if("opens").over(key_window))
        .groupBy("key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _find_duplicate_spans(
    passages: DataFrame,
    window: int,
    block_bytes: int,
    broadcast_bytes: int,
    n_tasks: int,
) -> DataFrame:
    """Return possibly overlapping spans that cover exactly the duplicated windows in the passages."""
    # To limit skew, split the probe passages routed to each home shard into blocks of roughly block_bytes.
    block_counts = (
        passages.filter("NOT at_home")
        .groupBy("home")
        .agg(ceil(F.sum("bytes") / block_bytes).alias("blocks"))
    )
    passages = join_lookup(
        passages, block_counts, ["home"], spread_by=["key"], how="left"
    )
    schema = f"home int, blocks bigint, automaton binary, origins binary, repeats array<struct<{_SPAN_SCHEMA}>>"
    references = passages.filter("at_home").repartitionById(n_tasks, "home")
    automata = map_groups(
        references, ["home"], partial(_build_automaton, window=window), schema
    )
    automata, automata_bytes = write_scratch_with_size(automata, "automata")

    probes = (
        passages.filter("NOT at_home")
        .groupBy("home", pmod(xxhash64("key", "start"), "blocks").alias("block"))
        .agg(collect_list(struct("key", "start", "passage")).alias("visitors"))
    )
    probed_automata = automata.filter("blocks > 0").drop("repeats")
    if automata_bytes <= broadcast_bytes:
        joined = probes.join(broadcast(probed_automata), "home")
    else:
        replicated = probed_automata.withColumn(
            "block", explode(sequence(lit(0), col("blocks") - 1))
        )
        joined = probes.join(replicated.hint("merge"), ["home", "block"])

    def match_batches(batches: Batches):
        spans = (
            span
            for block in iter_rows(slice_by_rows(batches, 1))
            for span in _match_block(block, window)
        )
        return rows_to_batches(spans, ("key", "start", "end", "stray"))

    results = write_scratch_table(
        map_batches(joined, match_batches, f"{_SPAN_SCHEMA}, stray binary"), "matches"
    )
    unmatched = results.filter("stray IS NOT NULL")
    unmatched = join_lookup(
        unmatched,
        unmatched.groupBy("stray").count().filter("count > 1"),
        ["stray"],
        spread_by=["key"],
    )
    matched = results.filter("stray IS NULL").drop("stray")
    return matched.union(unmatched.select(matched.columns)).union(
        automata.select(inline("repeats"))
    )


def _windows(
    shard: pa.Table, window: int
) -> tuple[arrays.ByteSpans, np.ndarray, np.ndarray]:
    """Return a shard's words, plus the starting word index and hash of each sliding window."""
    words = arrays.TextBuffer.of(shard["text"]).words()
    starts = arrays.ranges(
        words.bounds[:-1], (np.diff(words.bounds) - window + 1).clip(0)
    )
    return words, starts, arrays.window_hashes(words.hashes(), starts, starts + window)


def _extract_candidate_passages(shard: pa.Table, look_up: LookupFn, window: int):
    """Yield runs of consecutive, possibly duplicated windows that share a home shard."""
    words, starts, hashes = _windows(shard, window)
    homes = look_up(hashes) - 1
    starts = starts[homes >= 0]
    homes = homes[homes >= 0]
    doc_index = words.bounds.searchsorted(starts, "right") - 1
    is_start = (
        arrays.changes(starts - np.arange(len(starts)))
        | arrays.changes(homes)
        | arrays.changes(doc_index)
    )
    byte_starts = words.starts[starts[is_start]]
    byte_ends = words.ends[starts[np.roll(is_start, -1)] + window - 1]
    yield {
        "home": homes[is_start],
        "at_home": homes[is_start] == shard["shard"][0].as_py(),
        "key": shard["key"].take(doc_index[is_start]).combine_chunks(),
        "start": starts[is_start] - words.bounds[doc_index[is_start]],
        "bytes": byte_ends - byte_starts,
        "passage": [
            words.data[start:end].tobytes()
            for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
        ],
    }


class _ReferenceOffsets:
    """Maps a reference text back to its documents, using each passage's offset and source occurrences."""

    def __init__(self):
        self.offsets, self.places = [], []

    def spans(
        self, reference_spans: Iterable[tuple[int, int]]
    ) -> Iterator[tuple[dict, int, int]]:
        """Merge ``(end, length)`` spans of the reference text and yield the corresponding document spans."""
        sorted_spans = np.array(
            sorted((end - length, end) for end, length in reference_spans), np.int64
        ).reshape(-1, 2)
        for start, end in zip(
            *(
                bound.tolist()
                for bound in arrays.merge_overlapping_spans(*sorted_spans.T)
            )
        ):
            passage = bisect_right(self.offsets, start) - 1
            for key, doc_offset in self.places[passage]:
                yield key, doc_offset + start - self.offsets[
                    passage
                ], doc_offset + end - self.offsets[passage]


def _group_passage_occurrences(
    rows: Iterable[dict],
) -> dict[bytes, list[tuple[dict, int]]]:
    """Map each distinct passage to the document keys and word offsets where it occurs."""
    occurrences = defaultdict(list)
    for row in rows:
        occurrences[row["passage"]].append((row["key"], row["start"]))
    return occurrences


def _build_automaton(key: tuple, batches: Batches, window: int):
    """Build a home shard's automaton and find the duplicate spans (``repeats``) within its reference text."""
    rows = list(iter_rows(batches))
    words = []
    offset_map = _ReferenceOffsets()
    reference_spans = []
    for passage, occurrences in sorted(_group_passage_occurrences(rows).items()):
        offset_map.offsets.append(len(words))
        offset_map.places.append(occurrences)
        words += passage.split()
        if len(occurrences) > 1:
            reference_spans.append((len(words), len(words) - offset_map.offsets[-1]))
        # Words never contain a newline, so no match can cross this separator.
        words.append(b"\n%d" % len(offset_map.offsets))
    automaton, matches = build_automaton(words, window)
    reference_spans += [
        (end, match.length)
        for match in matches
        for end in (match.end, match.source_end)
    ]
    yield {
        "home": key[0],
        "blocks": rows[0]["blocks"],
        "automaton": automaton,
        "origins": pickle.dumps(offset_map),
        "repeats": [list(offset_map.spans(reference_spans))],
    }


def _match_block(block: dict, window: int) -> Iterator[tuple]:
    """Yield matched spans in a block's probe passages and reference text, plus unmatched windows with their text."""
    automaton = SuffixAutomaton(block["automaton"])
    reference_spans = set()
    for passage, occurrences in _group_passage_occurrences(block["visitors"]).items():
        words, spans, unmatched_starts, next_start = passage.split(), [], [], 0
        for match in automaton.maximal_matches(words, window):
            reference_spans.add((match.source_end, match.length))
            start = match.end - match.length
            unmatched_starts += range(next_start, start)
            # Periodic text has a maximal match at every period, so merge overlapping matches into one span.
            spans.append(
                (
                    spans.pop()[0] if spans and start < spans[-1][1] else start,
                    match.end,
                    None,
                )
            )
            next_start = match.end - window + 1
        unmatched_starts += range(next_start, len(words) - window + 1)
        spans += [
            (start, start + window, b" ".join(words[start : start + window]))
            for start in unmatched_starts
        ]
        yield from (
            (key, offset + start, offset + end, text)
            for key, offset in occurrences
            for start, end, text in spans
        )
    yield from (
        (*span, None) for span in pickle.loads(block["origins"]).spans(reference_spans)
    )


def _remove_spans(batches: Batches):
    for batch in arrays.slice_batches_by_bytes(batches):
        text = arrays.TextBuffer.of(batch["text"])
        words, spans = text.words(), batch["spans"]
        bounds = arrays.counts_to_bounds(
            pc.list_value_length(spans).fill_null(0).to_numpy()
        )
        word_offsets = words.bounds[arrays.bounds_to_group_ids(bounds)]
        starts, ends = (
            bound.to_numpy() + word_offsets for bound in spans.flatten().flatten()
        )
        byte_starts = words.starts[starts]
        sizes = words.ends[ends - 1] - words.starts[starts]
        remaining = np.delete(text.data, arrays.ranges(byte_starts, sizes))
        yield {
            "doc_id": batch["key"].field("doc_id"),
            "n_words": np.diff(words.bounds),
            "n_removed": arrays.sums(ends - starts, bounds),
            "spans": arrays.build_struct_lists(
                bounds, start=starts - word_offsets, end=ends - word_offsets
            ),
            "text": arrays.TextBuffer(
                remaining, text.bounds - arrays.counts_to_bounds(sizes)[bounds]
            )
            .column()
            .cast(pa.string()),
        }
