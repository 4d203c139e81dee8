"""Align the tokens of two tokenizers so that labels, logits or embeddings can be transferred between them.

Tokenizer A is a byte-level BPE and B is a SentencePiece model. Each produces a token-byte incidence matrix.
Multiplying A's by the transpose of B's gives the number of bytes each token pair shares: the overlap links.
Connected overlaps form groups, which end at token boundaries common to both tokenizers. The product of the
token-group incidence matrices then links all tokens in a group. It is indexed by token id rather than by
occurrence, so the cost stays linear even when one group spans a long run of repeated characters.
"""

from __future__ import annotations

import json
import math
import os
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    monotonically_increasing_id,
    sequence,
    struct,
)
from sentencepiece import SentencePieceProcessor

from pixflock.bounded import broadcast_model, collect_bounded
from pixflock.llm import arrays
from pixflock.llm.corpus import texts
from pixflock.llm.csr import CsrMatrix
from pixflock.llm.tokens import encoder_for
from pixflock.storage import write_scratch_table
from pixflock.tasks import (
    Batches,
    Columns,
    columns_of,
    map_batches,
    map_cogroups,
    map_groups,
)
from pixflock.workers import kept_between_tasks

SLICE_BYTES = 256 << 10
# Target number of id pairs per count table shard, and of document id pairs scored against a shard in one task.
SLAB_PAIRS, CELL_PAIRS = 2 << 20, 8 << 20

_PAIR_COLUMNS = ("a_gaps", "b_ids", "links")
_COUNTS_SCHEMA = (
    "n_a bigint, n_b bigint, n_groups bigint, n_overlaps bigint, n_links bigint"
)
_ALIGNED_SCHEMA = f"doc_id bigint, {_COUNTS_SCHEMA}, groups string, a_gaps binary, b_ids binary, links binary"
_OVERLAPS_SCHEMA = "overlaps array<struct<a: bigint, b: bigint, bytes: bigint>>"
_SCORES_SCHEMA = "n_best bigint, count_sum bigint"
# Delimiters after an id in the ``groups`` string: within a side, between sides, between groups, and at the end.
_SEPARATORS = (",", "|", ";", "")


def read_piece_model(name: str, directory: str | None = None) -> bytes:
    """Read the SentencePiece model ``name`` from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes()


def align_tokens(
    docs_df: DataFrame,
    byte_tokenizer: str,
    piece_model: bytes,
    with_overlaps: bool = False,
) -> DataFrame:
    """Tokenize each document with both tokenizers and align the tokens.

    Returns ``doc_id``, the counts ``n_a``, ``n_b``, ``n_groups``, ``n_overlaps`` and ``n_links``, and ``groups``.
    A's input is prefixed with a space to match the one B adds; special tokens are treated as plain text.
    ``groups`` lists the ids as ``a1,a2|b1;a3|b2,b3``. Three packed columns hold the linked id pairs for
    :func:`count_token_pairs` and :func:`score_links`. ``with_overlaps`` adds an ``overlaps`` column with the
    positions ``a`` and ``b`` of each overlapping token pair and the number of ``bytes`` they share.

    Text that is null, empty or does not round-trip exactly through both tokenizers gets zero counts and empty
    ``groups``. Each row is aligned independently and in full, without a shuffle, so rows with null or duplicate
    ids are preserved. Other columns are ignored, and empty input produces no rows.
    """
    definition = json.dumps({**json.loads(byte_tokenizer), "added_tokens": []})
    models_broadcast = broadcast_model(docs_df.sparkSession, (definition, piece_model))

    def align_batches(batches: Batches):
        for batch in arrays.slice_batches_by_bytes(batches, size=SLICE_BYTES):
            yield {
                "doc_id": batch["doc_id"],
                **_get_aligner(*models_broadcast.value).align(
                    batch["text"], with_overlaps
                ),
            }

    return map_batches(
        texts(docs_df),
        align_batches,
        f"{_ALIGNED_SCHEMA}, {_OVERLAPS_SCHEMA}" if with_overlaps else _ALIGNED_SCHEMA,
    )


def count_token_pairs(aligned_df: DataFrame) -> DataFrame:
    """Count the ``documents`` (rows from :func:`align_tokens`) that link each ``a_id`` and ``b_id`` pair."""

    def count_pairs(batches: Batches):
        for batch in arrays.slice_batches_by_bytes(batches, "links"):
            pair_codes, doc_counts = np.unique(
                _TokenPairs.unpack(batch).codes, return_counts=True
            )
            yield {
                "a_id": pair_codes >> 32,
                "b_id": pair_codes & 0xFFFFFFFF,
                "documents": doc_counts,
            }

    counts_df = map_batches(
        aligned_df.select(*_PAIR_COLUMNS),
        count_pairs,
        "a_id int, b_id int, documents bigint",
    )
    return counts_df.groupBy("a_id", "b_id").agg(F.sum("documents").alias("documents"))


def score_links(aligned_df: DataFrame) -> DataFrame:
    """Replace the packed pairs from :func:`align_tokens` with scores based on corpus-wide pair frequencies.

    ``count_sum`` sums the :func:`count_token_pairs` counts over a row's links. ``n_best`` counts the links whose
    pair is the most frequent for its A id, including ties. Both are 0 for rows without links, and duplicate rows
    count as separate documents. Existing columns with these two names are replaced; other columns pass through.

    The counts are sharded by A id. A single shard is broadcast. Multiple shards are joined to each row's matching
    pairs on a salted key, with each shard replicated enough to keep tasks small, so hot pairs do not cause skew.
    """
    passthrough = struct(
        *aligned_df.drop(*_PAIR_COLUMNS, "n_best", "count_sum").columns
    ).alias("row")
    aligned_df = aligned_df.select(
        passthrough, monotonically_increasing_id().alias("number"), *_PAIR_COLUMNS
    )
    aligned_df = write_scratch_table(aligned_df, "aligned")
    counts_df = write_scratch_table(count_token_pairs(aligned_df), "pairs")
    n_distinct_pairs, n_total_pairs = counts_df.agg(
        count("*"), F.sum("documents")
    ).first()
    n_shards = max(1, math.ceil(n_distinct_pairs / SLAB_PAIRS))
    counts_df = counts_df.withColumn("slab", col("a_id") % n_shards)
    shards_df = map_groups(counts_df, ["slab"], _pack_shard, "slab int, table binary")
    if n_shards > 1:
        scores_df = _score_by_shard(
            aligned_df.drop("row"),
            shards_df,
            n_shards,
            math.ceil(n_total_pairs / n_shards / CELL_PAIRS),
        )
        scored_df = (
            aligned_df.select("row", "number")
            .join(scores_df, "number", "left")
            .fillna(0)
        )
        return scored_df.select("row.*", "n_best", "count_sum")

    packed_shards = [row.table for row in collect_bounded(shards_df, 1, "slabs")]
    shard_broadcast = broadcast_model(
        aligned_df.sparkSession,
        packed_shards[0] if packed_shards else arrays.pack(np.empty(0)),
    )

    def score_batches(batches: Batches):
        shard = _PairCountShard.unpack(shard_broadcast.value)
        for batch in arrays.slice_batches_by_bytes(batches, "links"):
            yield {"row": batch["row"], **shard.scores(_TokenPairs.unpack(batch))}

    scored_df = map_batches(
        aligned_df.drop("number"),
        score_batches,
        f"{aligned_df.select('row').schema.toDDL()}, {_SCORES_SCHEMA}",
    )
    return scored_df.select("row.*", "n_best", "count_sum")


def _score_by_shard(
    aligned_df: DataFrame, shards_df: DataFrame, n_shards: int, copies: int
) -> DataFrame:
    """Compute the scores for each row ``number`` that has links, cogrouping on a salted shard key."""

    def split_by_shard(batches: Batches):
        for batch in arrays.slice_batches_by_bytes(batches, "links"):
            pairs = _TokenPairs.unpack(batch)
            row_shard_keys = (
                arrays.bounds_to_group_ids(pairs.bounds) * n_shards
                + (pairs.codes >> 32) % n_shards
            )
            order, (unique_keys, sizes) = row_shard_keys.argsort(
                kind="stable"
            ), np.unique(row_shard_keys, return_counts=True)
            row_ids = batch["number"].to_numpy()[unique_keys // n_shards]
            salt = (arrays.mix64(row_ids.view(np.uint64)) % np.uint64(copies)).view(
                np.int64
            )
            packed = _TokenPairs(
                pairs.codes[order], pairs.links[order], arrays.counts_to_bounds(sizes)
            ).pack()
            yield {
                "cell": unique_keys % n_shards * copies + salt,
                "number": row_ids,
                **packed,
            }

    def score_cogroup(pairs_table: pa.Table, shard_table: pa.Table):
        shard = _PairCountShard.unpack(shard_table["table"][0].as_py())
        for batch in arrays.slice_batches_by_bytes(pairs_table.to_batches(), "links"):
            yield {"number": batch["number"], **shard.scores(_TokenPairs.unpack(batch))}

    pairs_df = map_batches(
        aligned_df, split_by_shard, f"cell int, {aligned_df.schema.toDDL()}"
    )
    salted_key = explode(
        sequence(col("slab") * copies, (col("slab") + 1) * copies - 1)
    ).alias("cell")
    schema = f"number bigint, {_SCORES_SCHEMA}"
    scores_df = map_cogroups(
        pairs_df,
        shards_df.select(salted_key, "table"),
        "cell",
        score_cogroup,
        schema,
        n_shards * copies,
    )
    return scores_df.groupBy("number").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")
    )


class _TokenPairs(NamedTuple):
    """Each row's linked id pairs as ascending ``codes`` (A id in the high 32 bits), with link counts in ``links``."""

    codes: np.ndarray
    links: np.ndarray
    bounds: np.ndarray

    @classmethod
    def unpack(cls, batch: pa.RecordBatch) -> _TokenPairs:
        (deltas, bounds), (b_ids, _), (links, _) = (
            arrays.decode_varints(batch[name]) for name in _PAIR_COLUMNS
        )
        prefix_sums = arrays.counts_to_bounds(deltas)
        return cls(
            prefix_sums[1:] - prefix_sums[bounds[:-1]].repeat(np.diff(bounds)) << 32
            | b_ids,
            links,
            bounds,
        )

    def pack(self) -> Columns:
        a_ids = self.codes >> 32
        is_row_start = arrays.changes(arrays.bounds_to_group_ids(self.bounds))
        column_values = (
            np.where(is_row_start, a_ids, np.diff(a_ids, prepend=0)),
            self.codes & 0xFFFFFFFF,
            self.links,
        )
        return {
            name: arrays.encode_varints(values, self.bounds)
            for name, values in zip(_PAIR_COLUMNS, column_values)
        }


class _PairCountShard(NamedTuple):
    """Counts of all pairs for a subset of A ids. ``best`` flags the most frequent pairs for each A id."""

    codes: np.ndarray
    counts: np.ndarray
    best: np.ndarray

    @classmethod
    def unpack(cls, packed: bytes) -> _PairCountShard:
        codes, counts = arrays.unpack(packed).reshape(2, -1)
        is_new_a_id = arrays.changes(codes >> 32)
        return cls(
            codes,
            counts,
            counts
            == np.maximum.reduceat(counts, np.flatnonzero(is_new_a_id))[
                is_new_a_id.cumsum() - 1
            ],
        )

    def scores(self, pairs: _TokenPairs) -> Columns:
        indices = self.codes.searchsorted(pairs.codes)
        weights = {"n_best": self.best[indices], "count_sum": self.counts[indices]}
        return {
            name: arrays.sums(weight * pairs.links, pairs.bounds)
            for name, weight in weights.items()
        }


def _pack_shard(key: tuple, batches: Batches):
    columns = columns_of(
        pa.Table.from_batches(batches).sort_by(
            [("a_id", "ascending"), ("b_id", "ascending")]
        )
    )
    codes = (
        columns["a_id"].to_numpy().astype(np.int64) << 32 | columns["b_id"].to_numpy()
    )
    yield {"slab": key[0], "table": arrays.pack(np.append(codes, columns["documents"]))}


class _TokenBatch(NamedTuple):
    """Concatenated token ``ids`` for a batch, with byte lengths in ``widths`` and document offsets in ``bounds``."""

    ids: np.ndarray
    widths: np.ndarray
    bounds: np.ndarray

    def only(self, doc_mask: np.ndarray) -> _TokenBatch:
        """Keep the tokens of documents selected by ``doc_mask``, leaving the other documents empty."""
        counts = np.diff(self.bounds)
        token_mask = doc_mask.repeat(counts)
        return _TokenBatch(
            self.ids[token_mask].astype(np.int64),
            self.widths[token_mask],
            arrays.counts_to_bounds(counts * doc_mask),
        )


class _Aligner:
    """Per-worker token aligner that holds both tokenizers."""

    def __init__(self, definition: str, piece_model: bytes):
        self.a = encoder_for(definition)
        self.b = SentencePieceProcessor(model_proto=piece_model)
        pieces = enumerate(self.b.id_to_piece(list(range(len(self.b)))))
        piece_bytes = (
            (
                bytes.fromhex(p[3:5])
                if self.b.is_byte(token_id)
                else p.replace("▁", " ").encode()
            )
            for token_id, p in pieces
        )
        self.b_spellings = pa.array(piece_bytes, pa.large_binary())
        ids = range(max(len(self.a.spellings), len(self.b)))
        self.marked_ids = pa.array(
            f"{token_id}{separator}" for token_id in ids for separator in _SEPARATORS
        )

    def align(self, text_column: pa.Array, with_overlaps: bool) -> Columns:
        a, b = self._encode(text_column)
        a_bytes, b_bytes = (
            CsrMatrix.of_ranges(arrays.counts_to_bounds(tokens.widths))
            for tokens in (a, b)
        )
        overlaps = a_bytes @ b_bytes.transposed()

        # An A token starts a new group unless its first B token also overlaps the previous A token.
        a_group_starts = np.flatnonzero(
            arrays.changes(overlaps.columns)[overlaps.bounds[:-1]]
        )
        a_groups = np.append(a_group_starts, len(a.ids))
        b_groups = np.append(
            overlaps.columns[overlaps.bounds[a_group_starts]], len(b.ids)
        )
        pairs = self._shared_group_links(a, b, a_groups, b_groups)
        overlap_bounds = overlaps.bounds[a.bounds]
        columns = {
            "n_a": np.diff(a.bounds),
            "n_b": np.diff(b.bounds),
            "n_groups": np.diff(a_groups.searchsorted(a.bounds)),
            "n_overlaps": np.diff(overlap_bounds),
            "n_links": arrays.sums(pairs.links, pairs.bounds),
            "groups": self._listed(a, b, a_groups, b_groups),
            **pairs.pack(),
        }
        if with_overlaps:
            doc_idx = arrays.bounds_to_group_ids(overlap_bounds)
            positions = {
                "a": overlaps.rows - a.bounds[doc_idx],
                "b": overlaps.columns - b.bounds[doc_idx],
            }
            columns["overlaps"] = arrays.build_struct_lists(
                overlap_bounds, **positions, bytes=overlaps.values
            )
        return columns

    def _encode(self, text_column: pa.Array) -> tuple[_TokenBatch, _TokenBatch]:
        prefixed_text = pc.binary_join_element_wise(
            b"", text_column.cast(pa.binary()), b" "
        )
        piece_ids = pa.array(
            self.b.encode(text_column.to_pylist(), num_threads=1),
            pa.large_list(pa.int32()),
        )
        token_batches = []
        is_lossless = np.ones(len(text_column), bool)
        for vocab_bytes, (ids, bounds) in (
            (self.a.spellings, self.a.encode(arrays.TextBuffer.of(prefixed_text))),
            (
                self.b_spellings,
                (piece_ids.values.to_numpy(), piece_ids.offsets.to_numpy()),
            ),
        ):
            data, offsets = arrays.TextBuffer.of(vocab_bytes.take(ids))
            is_lossless &= pc.equal(
                arrays.TextBuffer(data, offsets[bounds]).column(), prefixed_text
            ).to_numpy(zero_copy_only=False)
            token_batches.append(_TokenBatch(ids, np.diff(offsets), bounds))
        return token_batches[0].only(is_lossless), token_batches[1].only(is_lossless)

    def _shared_group_links(
        self, a: _TokenBatch, b: _TokenBatch, a_groups: np.ndarray, b_groups: np.ndarray
    ) -> _TokenPairs:
        """Count links per document and id pair by multiplying the (document, A id) x group and group x B id matrices."""
        n_groups = len(a_groups) - 1
        keys = arrays.bounds_to_group_ids(a.bounds) << 32 | a.ids
        order = keys.argsort(kind="stable")
        is_new_key = arrays.changes(keys[order])
        keys = keys[order[is_new_key]]
        ones = np.ones_like(order)
        a_incidence = CsrMatrix.of_entries(
            is_new_key.cumsum() - 1,
            arrays.bounds_to_group_ids(a_groups)[order],
            ones,
            len(keys),
            n_groups,
        )
        links = a_incidence @ CsrMatrix.of_entries(
            arrays.bounds_to_group_ids(b_groups),
            b.ids,
            np.ones_like(b.ids),
            n_groups,
            len(self.b),
        )
        bounds = links.bounds[keys.searchsorted(np.arange(len(a.bounds)) << 32)]
        return _TokenPairs(keys[links.rows] << 32 | links.columns, links.values, bounds)

    def _listed(
        self, a: _TokenBatch, b: _TokenBatch, a_groups: np.ndarray, b_groups: np.ndarray
    ) -> pa.Array:
        a_lookup_idx = len(_SEPARATORS) * a.ids
        b_lookup_idx = len(_SEPARATORS) * b.ids
        a_lookup_idx[a_groups[1:] - 1] += _SEPARATORS.index("|")
        b_lookup_idx[b_groups[1:] - 1] += _SEPARATORS.index(";")
        b_lookup_idx[arrays.distinct(b.bounds)[1:] - 1] += _SEPARATORS.index(
            ""
        ) - _SEPARATORS.index(";")
        lookup_idx = np.empty(len(a.ids) + len(b.ids), np.int64)
        lookup_idx[np.arange(len(a.ids)) + b_groups[:-1].repeat(np.diff(a_groups))] = (
            a_lookup_idx
        )
        lookup_idx[np.arange(len(b.ids)) + a_groups[1:].repeat(np.diff(b_groups))] = (
            b_lookup_idx
        )
        data, offsets = arrays.TextBuffer.of(self.marked_ids.take(lookup_idx))
        return (
            arrays.TextBuffer(data, offsets[a.bounds + b.bounds])
            .column()
            .view(pa.string())
        )


@kept_between_tasks
def _get_aligner(definition: str, piece_model: bytes) -> _Aligner:
    return _Aligner(definition, piece_model)
