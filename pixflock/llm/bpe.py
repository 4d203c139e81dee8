"""Byte-level BPE that encodes text shared between documents only once.

1. Split each text using content-defined chunking with a rolling hash. Boundaries depend only on the bytes
   just before them, so a shared passage produces the same chunks regardless of its position.
2. Encode each duplicated chunk once and join its token ids back to the documents that contain it.
3. Encode each document's remaining chunks. A boundary may split a word, so re-encode an expanding window
   around every boundary until the tokens stop changing.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from pixflock.bounded import broadcast_model
from pixflock.llm import arrays
from pixflock.llm.corpus import KEY_TYPE, select_keyed_texts, join_findings
from pixflock.llm.tokens import Encoder, encoder_for, pack_token_ids, find_split_offsets
from pixflock.operators.skew import join_sparse
from pixflock.storage import write_scratch_table
from pixflock.tasks import Batches, map_batches

CHUNK_BYTES = 512
USES_PER_COPY = 256
_NO_TOKEN = -1


def encode_texts(
    docs: DataFrame,
    tokenizer: str,
    chunk_bytes: int = CHUNK_BYTES,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens``, ``ids`` (little-endian 32-bit) and ``reused_bytes``.

    ``tokenizer`` is a byte-level BPE definition from :func:`pixflock.llm.tokens.read_tokenizer`. The ids match
    the tokenizer library's output for the whole text, without added special tokens, regardless of the mean chunk
    size ``chunk_bytes``. ``with_decoded`` adds ``decoded``, equivalent to a second pass with :func:`decode_ids`.
    Null or empty texts have no tokens. Rows with a null or duplicate ``doc_id`` are preserved, as are duplicate
    rows. Long texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    _require_byte_level(tokenizer)
    tokenizer_bc = broadcast_model(docs.sparkSession, tokenizer)
    keyed_df = select_keyed_texts(docs)

    def emit_chunk_digests(batches: Batches):
        for batch in arrays.slice_batches_by_bytes(batches):
            chunks, text_indices = _split_into_chunks(
                arrays.TextBuffer.of(batch["text"]), chunk_bytes
            )
            yield {
                "key": batch["key"].take(text_indices),
                "digest": _hash_chunks(chunks),
            }

    def encode_shared_chunks(batches: Batches):
        for batch in arrays.slice_batches_by_bytes(batches):
            chunks, _ = _split_into_chunks(
                arrays.TextBuffer.of(batch["text"]), chunk_bytes
            )
            digest, copies = batch["duties"].flatten().flatten()
            assigned = arrays.TextBuffer.of(
                chunks.column().take(pc.index_in(digest, _hash_chunks(chunks)))
            )
            yield {
                "digest": digest,
                "copies": copies,
                "ids": pack_token_ids(
                    *encoder_for(tokenizer_bc.value).encode(assigned)
                ),
            }

    def encode_documents(batches: Batches):
        for batch in arrays.slice_batches_by_bytes(batches):
            encoder = encoder_for(tokenizer_bc.value)
            ids, bounds, reused_bytes = _assemble_token_ids(encoder, batch, chunk_bytes)
            yield {
                "doc_id": batch["key"].field("doc_id"),
                "n_tokens": np.diff(bounds),
                "ids": pack_token_ids(ids, bounds),
                "reused_bytes": reused_bytes,
                "decoded": _decode(encoder, ids, bounds) if with_decoded else None,
            }

    uses_df = _find_shared_chunk_uses(
        write_scratch_table(
            map_batches(keyed_df, emit_chunk_digests, f"key {KEY_TYPE}, digest binary"),
            "chunks",
        )
    )
    assignment = when(col("first"), struct("digest", "copies"))
    tagged_df = join_findings(
        keyed_df, uses_df.groupBy("key").agg(collect_set(assignment).alias("duties"))
    )
    encoded_df = map_batches(
        tagged_df.filter(size("duties") > 0),
        encode_shared_chunks,
        "digest binary, copies bigint, ids binary",
    )
    # Duplicate rows each encode their assigned chunks, so deduplicate the replicas before joining.
    encoded_df = encoded_df.withColumn(
        "copy", explode(sequence(lit(0), col("copies") - 1))
    )
    shared_tokens_df = uses_df.join(
        encoded_df.dropDuplicates(["digest", "copy"]).hint("merge"), ["digest", "copy"]
    )
    shared_tokens_df = shared_tokens_df.groupBy("key").agg(
        collect_list(struct("digest", "ids")).alias("shared")
    )

    with_shared_df = tagged_df.filter(col("duties").isNotNull()).join(
        shared_tokens_df.hint("merge"), "key"
    )
    combined_df = with_shared_df.unionByName(
        tagged_df.filter(col("duties").isNull()), allowMissingColumns=True
    ).drop("duties")
    schema = (
        "doc_id bigint, n_tokens bigint, ids binary, reused_bytes bigint"
        + ", decoded string" * with_decoded
    )
    return map_batches(combined_df, encode_documents, schema)


def decode_ids(encoded_df: DataFrame, tokenizer: str) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, and return ``doc_id`` and ``text``.

    Null ids decode to an empty string. As in the library, unknown ids are skipped and invalid UTF-8 becomes U+FFFD.
    """
    _require_byte_level(tokenizer)
    tokenizer_bc = broadcast_model(encoded_df.sparkSession, tokenizer)

    def decode(batches: Batches):
        for batch in arrays.slice_batches_by_bytes(batches, "ids"):
            data, bounds = arrays.TextBuffer.of(batch["ids"])
            texts = _decode(
                encoder_for(tokenizer_bc.value), data.view("<u4"), bounds // 4
            )
            yield {"doc_id": batch["doc_id"], "text": texts}

    ids_df = encoded_df.select(
        col("doc_id").cast("bigint"), coalesce("ids", lit(b"")).alias("ids")
    )
    return map_batches(ids_df, decode, "doc_id bigint, text string")


def _require_byte_level(tokenizer: str) -> None:
    loaded = Encoder(tokenizer).tokenizer
    if (
        loaded.normalizer is not None
        or type(loaded.pre_tokenizer).__name__ != "ByteLevel"
    ):
        raise ValueError(
            "Only a byte-level tokenizer without a normaliser spells out its input exactly"
        )


def _find_shared_chunk_uses(chunks_df: DataFrame) -> DataFrame:
    """Return ``key`` and ``digest`` for each use of a shared chunk, with ``first`` flagging the chunk's lowest key.

    To avoid join skew, frequent chunks are replicated ``copies`` times and each use is assigned a salt, ``copy``.
    """
    shared_df = (
        chunks_df.groupBy("digest")
        .agg(F.min("key").alias("first_key"), count("*").alias("uses"))
        .filter("uses > 1")
    )
    copies = ceil(col("uses") / USES_PER_COPY)
    new_columns = {
        "first": col("key") == col("first_key"),
        "copies": copies,
        "copy": pmod(xxhash64("key"), copies),
    }
    uses_df = join_sparse(
        chunks_df, shared_df, ["digest"], spread_by=["key"]
    ).withColumns(new_columns)
    return write_scratch_table(uses_df.drop("first_key", "uses"), "uses")


def _split_into_chunks(
    text: arrays.TextBuffer, chunk_bytes: int
) -> tuple[arrays.TextBuffer, np.ndarray]:
    """Return content-defined chunks and the index of each chunk's source text.

    Texts are split at code point boundaries where a 16-byte rolling hash falls below a threshold.
    """
    rolling_hash = (text.data + np.uint32(1)) * np.uint32(0x9E3779B1)
    for lag, factor in (
        (1, 0x85EBCA6B),
        (2, 0xC2B2AE35),
        (4, 0x27D4EB2F),
        (8, 0x165667B1),
    ):
        rolling_hash[lag:] += rolling_hash[:-lag] * np.uint32(factor)
    candidates = np.flatnonzero(rolling_hash <= (2**32 - 1) // chunk_bytes)
    candidates = candidates[text.data[candidates] >> 6 != 2]
    candidates = candidates[
        candidates - text.bounds[text.bounds.searchsorted(candidates, "right") - 1]
        >= 16
    ]
    # Skip candidates too close to the previous one; otherwise a run of one character could be split at every byte.
    candidates = arrays.distinct(np.append(candidates, text.bounds))
    bounds = arrays.distinct(
        np.append(candidates[1:][np.diff(candidates) > chunk_bytes // 8], text.bounds)
    )
    return arrays.TextBuffer(text.data, bounds), arrays.bounds_to_group_ids(
        bounds.searchsorted(text.bounds)
    )


def _hash_chunks(chunks: arrays.TextBuffer) -> pa.Array:
    return pa.array(
        map(xxhash.xxh3_128_digest, chunks.column().to_pylist()), pa.binary()
    )


def _assemble_token_ids(
    encoder: Encoder, batch: pa.RecordBatch, chunk_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a batch's token ids, their bounds, and the bytes per text covered by pre-encoded chunks."""
    text = arrays.TextBuffer.of(batch["text"])
    shared = batch["shared"].flatten()
    chunks, text_indices = _split_into_chunks(text, chunk_bytes)
    starts = chunks.bounds[:-1]
    ends = chunks.bounds[1:]
    shared_indices = pc.index_in(_hash_chunks(chunks), shared.field("digest"))
    is_shared = shared_indices.is_valid().to_numpy(zero_copy_only=False)

    # Store each token at its starting byte offset so that any span can be replaced in place.
    token_at = np.full(len(text.data), _NO_TOKEN, np.int32)
    data, bounds = arrays.TextBuffer.of(
        shared.field("ids").take(shared_indices.drop_null())
    )
    _place_tokens(token_at, encoder, starts[is_shared], data.view("<u4"), bounds // 4)
    _place_tokens(
        token_at,
        encoder,
        starts[~is_shared],
        *_encode_spans(encoder, text, starts[~is_shared], ends[~is_shared]),
    )
    _repair_chunk_boundaries(token_at, encoder, text, starts)

    token_offsets = np.flatnonzero(token_at != _NO_TOKEN)
    reused_bytes = np.bincount(
        text_indices, is_shared * (ends - starts), len(batch)
    ).astype(np.int64)
    return (
        token_at[token_offsets],
        token_offsets.searchsorted(text.bounds),
        reused_bytes,
    )


def _repair_chunk_boundaries(
    token_at: np.ndarray,
    encoder: Encoder,
    text: arrays.TextBuffer,
    boundaries: np.ndarray,
) -> None:
    """Re-encode the words around each chunk boundary, widening the window until the tokens stop changing."""
    splits = find_split_offsets(text)
    low = splits.searchsorted(boundaries, "right") - 1
    high = splits.searchsorted(boundaries)
    low, high = low[low < high], high[low < high]
    for margin in itertools.count():
        if not low.size:
            return
        low, high = arrays.merge_overlapping_spans(
            (low - margin).clip(0), (high + margin).clip(max=len(splits) - 1)
        )
        sizes = splits[high] - splits[low]
        words = arrays.ranges(low, high - low)
        window = arrays.ranges(splits[low], sizes)
        previous_tokens = token_at[window]
        token_at[window] = _NO_TOKEN
        # Encode each word separately, because a window may extend into the next text.
        _place_tokens(
            token_at,
            encoder,
            splits[words],
            *_encode_spans(encoder, text, splits[words], splits[words + 1]),
        )
        changed = (
            arrays.sums(
                token_at[window] != previous_tokens, arrays.counts_to_bounds(sizes)
            )
            > 0
        )
        low, high = low[changed], high[changed]


def _encode_spans(
    encoder: Encoder, text: arrays.TextBuffer, starts: np.ndarray, ends: np.ndarray
):
    return encoder.encode(
        arrays.TextBuffer.of(
            arrays.ByteSpans(text.data, starts, ends, text.bounds).column()
        )
    )


def _place_tokens(
    token_at: np.ndarray,
    encoder: Encoder,
    starts: np.ndarray,
    ids: np.ndarray,
    bounds: np.ndarray,
) -> None:
    """Write token ids into ``token_at`` by byte offset, with group ``i`` beginning at ``starts[i]``."""
    offsets = arrays.counts_to_bounds(encoder.widths[ids])
    token_at[offsets[:-1] + (starts - offsets[bounds[:-1]]).repeat(np.diff(bounds))] = (
        ids
    )


def _decode(encoder: Encoder, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
    unknown = np.flatnonzero(ids >= len(encoder.spellings))
    token_bytes = arrays.TextBuffer.of(encoder.spellings.take(np.delete(ids, unknown)))
    texts = arrays.TextBuffer(
        token_bytes.data, token_bytes.bounds[bounds - unknown.searchsorted(bounds)]
    )
    return [text.decode("utf-8", "replace") for text in texts.column().to_pylist()]
