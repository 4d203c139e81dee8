"""Find frequent phrases using Rabin-Karp fingerprints, and rank the collocations among them.

1. Texts are stored in numbered blocks. Prefix sums of a polynomial hash over a block's words give the
   fingerprint of any n-gram, regardless of length (Karp and Rabin 1987).
2. A shuffle aggregates counts by fingerprint. Each count carries the id of its source block, which costs
   about two bytes; this shuffle moves no text.
3. Only frequent fingerprints are routed back to their source blocks. Their occurrences are read from the text
   and recounted by their actual words, which resolves hash collisions and makes all counts exact.

Collisions can only increase a fingerprint's count, so short fingerprints cause no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from pixflock.llm import arrays
from pixflock.llm.corpus import null_to_empty
from pixflock.llm.parcels import PARCEL_SCHEMA, ShuffleRouter
from pixflock.operators.skew import SALT_BUCKETS, join_lookup, top_per_group
from pixflock.storage import write_scratch_table
from pixflock.tasks import (
    Batches,
    Columns,
    columns_of,
    map_batches,
    map_groups,
    iter_rows,
    slice_by_rows,
    task_count,
)

MIN_COUNT = 30
MAX_WORDS = 4
SUBSUMED_PERCENT = 80
TOP = 2000
SCORE_SCALE = 1_000_000
UNKNOWN_LANGUAGE = "und"
# Bytes of text per block, fingerprint bucket, block group (sharing one candidate set) and verification task.
BLOCK_BYTES = 2 << 20
BUCKET_BYTES = 3 << 20
HOME_BYTES = 8 << 20
VERIFIED_BYTES = 256 << 20
FINGERPRINT_BITS = 20
# A verification task pre-aggregates counts for about this many phrases before flushing them.
MAX_BUFFERED_PHRASES = 1 << 20

# Records are (fingerprint, count, block). These sentinels mark known-frequent records and count-only records.
_SETTLED, _NO_BLOCK = 0, -1
_IS_PHRASE_DELIMITER = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_IS_WORD_BYTE = ~_IS_PHRASE_DELIMITER & ~np.isin(np.arange(256), list(b" \t"))


def find_frequent_phrases(
    docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS
) -> DataFrame:
    """Return ``lang, phrase, words, count`` for phrases of up to ``max_words`` occurring at least ``min_count`` times.

    A-Z are lower-cased. Phrases never cross ``.,;:!?`` or a line break, may overlap, and have their words joined
    by a single space. Each language with at least one word also gets an empty phrase holding its total word count.

    A null ``lang`` becomes ``und``. Null and empty texts contribute nothing, long texts are counted in full, and
    rows are not deduplicated. Ids and other columns are ignored, and empty input returns no rows.
    """
    if min_count < 1 or max_words < 1:
        raise ValueError("A phrase needs a word and an occurrence")
    language = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    texts_df = docs.select(language.alias("lang"), null_to_empty("text").alias("text"))
    blocks_df = map_batches(
        texts_df,
        partial(_blocks, block_bytes=BLOCK_BYTES),
        "bytes bigint, content binary",
    )
    blocks_df = write_scratch_table(
        blocks_df.withColumn("block", monotonically_increasing_id()), "blocks"
    )
    total_bytes = blocks_df.agg(F.sum("bytes")).first()[0] or 1

    n_buckets = math.ceil(total_bytes / BUCKET_BYTES)
    bits = FINGERPRINT_BITS
    n_tasks = task_count(
        docs.sparkSession, total_bytes, least=BLOCK_BYTES, most=VERIFIED_BYTES
    )
    # An odd modulus distributes block ids evenly, even though their upper bits encode the partition id.
    n_block_groups = max(4 * n_tasks, total_bytes // HOME_BYTES) - 1 | 1
    count_router = ShuffleRouter.to(
        n_buckets, 3, partial(_assign_buckets, buckets=n_buckets, bits=bits)
    )
    candidate_router = ShuffleRouter.to(n_block_groups, 2, itemgetter(1))

    def count_fingerprints(batches: Batches):
        for row in iter_rows(slice_by_rows(batches, 8)):
            block_id = row["block"]
            ngrams = _NGrams(row["content"], max_words, n_buckets << bits)
            fingerprints, counts = np.unique(ngrams.fingerprints, return_counts=True)
            yield count_router.send(
                np.stack([fingerprints, counts, np.full_like(fingerprints, block_id)]),
                block_id + (block_id >> 33),
            )

    def select_candidates(key: tuple, batches: Batches):
        records = count_router.receive(pa.Table.from_batches(batches))
        fingerprints, block_ids = records[
            ::2, _is_frequent(records, min_count) & (records[2] != _NO_BLOCK)
        ]
        candidates = (
            pa.table({"print": fingerprints, "home": block_ids % n_block_groups})
            .group_by(["print", "home"], False)
            .aggregate([])
        )
        yield candidate_router.send(
            np.array(candidates.sort_by("print").columns, np.int64).reshape(2, -1),
            key[0],
        )

    def verify_candidates(batches: Batches) -> Iterator[pa.Table]:
        candidates = {}
        for (block_group, is_block), rows in groupby(
            iter_rows(slice_by_rows(batches, 8)), itemgetter("bucket", "is_block")
        ):
            if is_block:
                for row in rows:
                    yield from _NGrams(
                        row["content"], max_words, n_buckets << bits
                    ).spell_out(candidates.get(block_group, []))
            else:
                candidates = {
                    block_group: candidate_router.receive(
                        pa.table({"parcel": [row["parcel"] for row in rows]})
                    )[0]
                }

    counts_df = count_router.deliver(
        map_batches(blocks_df, count_fingerprints, PARCEL_SCHEMA),
        partial(_collapse_hot_fingerprints, min_count=min_count),
    )
    candidates_df = candidate_router.deliver(
        map_groups(
            count_router.dealt(counts_df), ["bucket"], select_candidates, PARCEL_SCHEMA
        )
    )
    blocks_df = blocks_df.select(
        (col("block") % n_block_groups).cast("int").alias("bucket"), "content"
    )
    cogrouped_df = candidates_df.unionByName(
        blocks_df, allowMissingColumns=True
    ).withColumn("is_block", isnotnull("content"))
    cogrouped_df = cogrouped_df.repartitionById(n_tasks, "bucket").sortWithinPartitions(
        "bucket", "is_block"
    )
    schema = "lang string, phrase string, words int, count bigint"
    verified_df = map_batches(
        cogrouped_df,
        lambda batches: _combine_counts(verify_candidates(batches)),
        schema,
    )
    totals_df = verified_df.groupBy("lang", "phrase", "words").agg(
        F.sum("count").alias("count")
    )
    return totals_df.filter(
        col("count") >= when(col("words") == 0, 1).otherwise(min_count)
    )


def find_collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    subsumed_percent: int = SUBSUMED_PERCENT,
    top_n: int = TOP,
) -> DataFrame:
    """Return the ``top_n`` phrases per language by association score; see :func:`rank_collocations`.

    Texts, nulls, duplicate rows, other columns and empty input are handled as in :func:`find_frequent_phrases`.
    """
    phrases = write_scratch_table(
        find_frequent_phrases(docs, min_count, max_words), "phrases"
    )
    return rank_collocations(phrases, subsumed_percent, top_n)


def rank_collocations(
    phrases: DataFrame, subsumed_percent: int = SUBSUMED_PERCENT, top_n: int = TOP
) -> DataFrame:
    """Rank the output of :func:`find_frequent_phrases`, returning ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` is the phrase count and ``n`` is the language's total word count. ``score`` is the minimum Dice coefficient
    ``2a / (l + r)`` over all split points, in integer millionths, where ``l`` and ``r`` are the counts of the two
    parts; tied splits resolve to the first. A phrase is excluded if a single longer phrase accounts for at least
    ``subsumed_percent`` of its occurrences. Score ties are broken by descending count, then by phrase byte order.
    """
    words = split("phrase", " ")
    n_words = col("words")

    def slice_phrase(start: Column | int, length: Column) -> Column:
        return array_join(F.slice(words, start, length), " ")

    # Extending a phrase never increases its count, so only phrases that are one word longer need checking.
    subphrases = explode(
        array(slice_phrase(1, n_words - 1), slice_phrase(2, n_words - 1))
    ).alias("phrase")
    extensions_df = phrases.filter(n_words > 2).select(
        "lang", subphrases, (n_words - 1).alias("words"), col("count").alias("longer")
    )
    candidates_df = (
        phrases.filter(n_words > 1)
        .unionByName(extensions_df, allowMissingColumns=True)
        .groupBy("lang", "phrase", "words")
        .agg(F.max("count").alias("a"), F.max("longer").alias("longer"))
        .filter(
            col("longer").isNull()
            | (100 * _widen_count("longer") < subsumed_percent * _widen_count("a"))
        )
    )

    split_at = col("cut")
    sides = posexplode(
        array(slice_phrase(1, split_at), slice_phrase(split_at + 1, n_words))
    ).alias("side", "part")
    parts_df = candidates_df.withColumn("cut", explode(sequence(lit(1), n_words - 1)))
    parts_df = parts_df.select("lang", "phrase", "a", "cut", sides)
    counts_df = phrases.filter(n_words > 0).select(
        "lang", col("phrase").alias("part"), "count"
    )
    left_count, right_count = (
        F.max(when(col("side") == side, col("count"))) for side in (0, 1)
    )
    scored_df = (
        join_lookup(parts_df, counts_df, ["lang", "part"], spread_by=["phrase"])
        .withColumn("heat", pmod(xxhash64("phrase"), lit(SALT_BUCKETS)))
        .repartition("lang", "heat")
        .groupBy("lang", "heat", "phrase", "a", "cut")
        .agg(left_count.alias("l"), right_count.alias("r"))
        .withColumn(
            "score",
            call_function(
                "div",
                2 * SCORE_SCALE * _widen_count("a"),
                _widen_count("l") + _widen_count("r"),
            ),
        )
        .groupBy("lang", "heat", "phrase", "a")
        .agg(F.min(struct("score", "cut", "l", "r")).alias("weakest"))
        .select("lang", "heat", "phrase", "a", "weakest.*")
    )
    # To limit skew, only the top phrases of each salt bucket ("heat") reach the per-language ranking task.
    order = [desc("score"), desc("a"), "phrase"]
    ranked_df = top_per_group(
        top_per_group(scored_df, ["lang", "heat"], order, top_n), ["lang"], order, top_n
    )
    totals_df = phrases.filter(n_words == 0).select("lang", col("count").alias("n"))
    return ranked_df.join(totals_df, "lang").select(
        "lang", col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score"
    )


def _widen_count(count: str) -> Column:
    """Cast a count column to decimal so that multiplication cannot overflow."""
    return col(count).cast("decimal(20, 0)")


class _NGrams:
    """All n-grams in a stored block, indexed by start position, with fingerprints below ``modulus``."""

    def __init__(self, content: bytes, max_words: int, modulus: int):
        rows = pa.ipc.open_stream(content).read_all()
        text = arrays.TextBuffer.of(rows["text"])
        languages = rows["lang"].combine_chunks().dictionary_encode()
        self.words = words = text.runs(_IS_WORD_BYTE[text.data])
        self.languages = languages.dictionary
        self.language = languages.indices.to_numpy().repeat(np.diff(words.bounds))

        is_segment_start = np.zeros(len(words.starts) + 1, bool)
        is_segment_start[
            words.starts.searchsorted(np.flatnonzero(_IS_PHRASE_DELIMITER[text.data]))
        ] = is_segment_start[words.bounds] = True
        segment_ids = is_segment_start[:-1].cumsum()
        self.starts = [
            np.flatnonzero(
                segment_ids[offset:] == segment_ids[: len(segment_ids[offset:])]
            )
            for offset in range(max_words)
        ]

        salts = np.array(
            [
                xxhash.xxh3_64_intdigest(name.encode())
                for name in self.languages.to_pylist()
            ],
            np.uint64,
        )
        ends = np.concatenate(
            [starts + size for size, starts in enumerate(self.starts, 1)]
        )
        hashes = arrays.window_hashes(
            words.hashes() ^ salts[self.language], np.concatenate(self.starts), ends
        )
        self.fingerprints = (hashes % np.uint64(modulus)).view(np.int64)

    def spell_out(self, candidates: Sequence[int]) -> Iterator[pa.Table]:
        """Yield word totals per language, then exact counts of the n-grams whose fingerprint is in ``candidates``."""
        totals = np.bincount(self.language, minlength=len(self.languages))
        yield _build_counts_table(self.languages, pa.repeat("", len(totals)), 0, totals)

        encoded_words = self.words.column().dictionary_encode()
        word_ids = encoded_words.indices.to_numpy()
        vocabulary = encoded_words.dictionary.cast(pa.string())
        matches = pc.is_in(
            self.fingerprints, pa.array(candidates, pa.int64())
        ).to_numpy(zero_copy_only=False)
        matches = np.split(matches, np.cumsum(list(map(len, self.starts))))
        for size, (starts, is_match) in enumerate(zip(self.starts, matches), 1):
            starts = starts[is_match]
            columns = {str(offset): word_ids[starts + offset] for offset in range(size)}
            groups = pa.table({**columns, "lang": self.language[starts]}).group_by(
                [*columns, "lang"], False
            )
            groups = groups.aggregate([([], "count_all")])
            phrases = pc.binary_join_element_wise(
                *(vocabulary.take(groups[name]) for name in columns), " "
            )
            yield _build_counts_table(
                self.languages.take(groups["lang"]), phrases, size, groups["count_all"]
            )


def _build_counts_table(
    languages: pa.Array, phrases: pa.Array, size: int, counts: pa.Array | np.ndarray
) -> pa.Table:
    sizes = np.full(len(phrases), size, np.int32)
    return pa.table(
        {"lang": languages, "phrase": phrases, "words": sizes, "count": counts}
    )


def _combine_counts(counts: Iterator[pa.Table]) -> Iterator[Columns]:
    """Pre-aggregate phrase counts across a task's blocks in bounded memory, to reduce shuffle size."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by(
            ["lang", "phrase", "words"], use_threads=False
        )
        return groups.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )

    buffer = []
    for table in counts:
        buffer.append(table)
        if sum(map(len, buffer[1:])) >= MAX_BUFFERED_PHRASES:
            buffer = [merge_counts(buffer)]
            if len(buffer[0]) >= MAX_BUFFERED_PHRASES:
                yield from map(columns_of, buffer.pop().to_batches(1 << 16))
    if buffer:
        yield from map(columns_of, merge_counts(buffer).to_batches(1 << 16))


def _blocks(batches: Batches, block_bytes: int):
    """Serialise rows into compressed blocks, each holding about ``block_bytes`` of lower-cased text."""
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in arrays.slice_batches_by_bytes(
        (_split_long_texts(batch, block_bytes) for batch in batches), size=block_bytes
    ):
        block = batch.set_column(1, "text", pc.ascii_lower(batch["text"]))
        content = pa.BufferOutputStream()
        with pa.ipc.new_stream(content, block.schema, options=options) as stream:
            stream.write(block)
        yield {
            "bytes": block["text"].nbytes,
            "content": content.getvalue().to_pybytes(),
        }


def _split_long_texts(batch: pa.RecordBatch, size: int) -> pa.RecordBatch:
    """If any text exceeds ``size``, split at phrase delimiters about every ``size`` bytes. Counts are unaffected."""
    text = arrays.TextBuffer.of(batch["text"])
    if np.diff(text.bounds).max(initial=0) <= size:
        return batch
    delimiter_offsets = np.flatnonzero(_IS_PHRASE_DELIMITER[text.data])
    bounds = arrays.distinct(
        np.append(
            text.bounds, delimiter_offsets[arrays.changes(delimiter_offsets // size)]
        )
    )
    languages = batch["lang"].take(text.bounds.searchsorted(bounds[:-1], "right") - 1)
    return pa.record_batch(
        {
            "lang": languages,
            "text": arrays.TextBuffer(text.data, bounds).column().view(pa.string()),
        }
    )


def _assign_buckets(records: np.ndarray, buckets: int, bits: int) -> np.ndarray:
    """Assign buckets by fingerprint. Known-frequent records need no aggregation, so they are salted by block id."""
    fingerprints, counts, block_ids = records
    bucket_ids = fingerprints >> bits
    known_frequent = np.flatnonzero(counts == _SETTLED)
    bucket_ids[known_frequent] = arrays.mix64(
        (fingerprints[known_frequent] ^ block_ids[known_frequent]).view(np.uint64)
    ) % np.uint64(buckets)
    return bucket_ids


def _is_frequent(records: np.ndarray, min_count: int) -> np.ndarray:
    fingerprints, counts, _ = records
    bounds = np.append(np.flatnonzero(arrays.changes(fingerprints)), len(fingerprints))
    return (arrays.sums(counts, bounds) >= min_count).repeat(np.diff(bounds)) | (
        counts == _SETTLED
    )


def _collapse_hot_fingerprints(records: np.ndarray, min_count: int) -> np.ndarray:
    """Collapse each already-frequent fingerprint's counts into one record, so hot keys do not skew any bucket."""
    is_frequent = _is_frequent(records, min_count)
    fingerprints = arrays.distinct(records[0, is_frequent & (records[1] != _SETTLED)])
    records[1, is_frequent] = _SETTLED
    records = records[:, records[2] != _NO_BLOCK]
    count_records = [
        fingerprints,
        np.full_like(fingerprints, min_count),
        np.full_like(fingerprints, _NO_BLOCK),
    ]
    return np.insert(
        records, records[0].searchsorted(fingerprints), count_records, axis=1
    )
