"""Vectorized NumPy operations on Arrow text buffers, so tasks avoid per-word Python loops."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

SLICE_BYTES = 1 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TextBuffer(NamedTuple):
    """Concatenated UTF-8 texts. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBuffer:
        """Create a view of a string or binary column, which must not contain nulls."""
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def spaces(self) -> np.ndarray:
        """Return a boolean mask of the ASCII whitespace bytes."""
        return (self.data == 32) | (self.data - np.uint8(9) <= 4)

    def words(self) -> ByteSpans:
        """Return the spans of words delimited by ASCII whitespace."""
        return self.runs(~self.spaces())

    def runs(self, inside: np.ndarray) -> ByteSpans:
        """Return the maximal runs of bytes selected by the ``inside`` mask, split at text boundaries."""
        continues_run = np.zeros(len(inside) + 1, bool)
        continues_run[1:-1] = inside[1:] & inside[:-1]
        continues_run[self.bounds] = False
        starts = np.flatnonzero(inside & ~continues_run[:-1])
        ends = np.flatnonzero(inside & ~continues_run[1:]) + 1
        return ByteSpans(self.data, starts, ends, starts.searchsorted(self.bounds))

    def column(self) -> pa.Array:
        """Return the texts as a zero-copy binary column."""
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(np.ascontiguousarray(self.data)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.bounds) - 1, buffers)


class ByteSpans(NamedTuple):
    """Byte spans ``data[starts[j]:ends[j]]``, such as words. The first span of text ``i`` has index ``bounds[i]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def column(self) -> pa.Array:
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return (
            TextBuffer(self.data, offsets)
            .column()
            .take(np.arange(0, len(offsets) - 1, 2))
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span's full contents."""
        blocks = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = (
            mix64(keep_first_bytes(blocks[self.starts], lengths))
            + lengths.astype(np.uint64) * _HASH_MULTIPLIER
        )
        long_spans = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_spans] - 1) // 8
        span_ids = long_spans.repeat(extra_blocks)
        offset = 8 * ranges(np.ones_like(extra_blocks), extra_blocks)
        block_hashes = mix64(
            keep_first_bytes(
                blocks[self.starts[span_ids] + offset], lengths[span_ids] - offset
            )
        )
        hashes[long_spans] += sums(
            mix64(block_hashes + offset.astype(np.uint64)),
            counts_to_bounds(extra_blocks),
        )
        return mix64(hashes)


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``size`` bytes of text (default ``SLICE_BYTES``). A single text is never split."""
    size = size or SLICE_BYTES
    for batch in filter(len, batches):
        starts = counts_to_bounds(pc.binary_length(batch[column]).to_numpy())[:-1]
        slice_bounds = np.append(np.flatnonzero(changes(starts // size)), len(batch))
        for start, end in zip(slice_bounds, slice_bounds[1:]):
            yield batch.slice(start, end - start)


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.arange(len(bounds) - 1).repeat(np.diff(bounds))


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum integers or booleans by group. Empty groups sum to 0."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[bounds])


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    bounds = counts_to_bounds(counts)
    return np.arange(bounds[-1]) + (starts - bounds[:-1]).repeat(counts)


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that differ from their predecessor. The first is always True."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct values. For large integer arrays, sorting is much faster than NumPy's hash table."""
    values = np.sort(values)
    return values[changes(values)]


def merge_overlapping_spans(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans, which must be sorted by start. Adjacent spans are not merged."""
    max_ends = np.maximum.accumulate(ends)
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = starts[1:] >= max_ends[:-1]
    return starts[is_group_start], max_ends[np.roll(is_group_start, -1)]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def build_struct_lists(bounds: np.ndarray, **fields: np.ndarray) -> pa.Array:
    """Build a column with one list of structs per group."""
    return pa.ListArray.from_arrays(
        bounds.astype(np.int32),
        pa.StructArray.from_arrays(fields.values(), list(fields)),
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


def keep_first_bytes(blocks: np.ndarray, counts: np.ndarray | int) -> np.ndarray:
    """Keep only the first ``counts`` bytes of values from :func:`sliding_uint64`."""
    return blocks & _LOW_BYTE_MASKS[np.minimum(counts, 8)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    values = values + _HASH_MULTIPLIER
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def window_hashes(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of each variable-length window ``hashes[start:end]`` using prefix sums."""
    powers = np.cumprod(np.full(len(hashes), _HASH_MULTIPLIER))
    inverses = np.cumprod(
        np.full(len(hashes), pow(int(_HASH_MULTIPLIER), -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverses[starts])


def encode_varints(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode groups of non-negative integers as a binary column of varints (seven bits per byte)."""
    widths = np.ones(len(values), np.int8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >> bits > 0
    offsets = counts_to_bounds(widths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while positions.size:
        has_more = values > 127
        data[positions] = values.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return TextBuffer(data, offsets[bounds]).column()


def decode_varints(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`encode_varints` into values and group bounds."""
    data, bounds = TextBuffer.of(column)
    last_offsets = np.flatnonzero(data < 128)
    values = data[last_offsets].astype(np.int64)
    widths = np.diff(last_offsets, prepend=-1)
    for step in range(1, widths.max(initial=0)):
        pending = np.flatnonzero(widths > step)
        values[pending] = (
            values[pending] << 7 | data[last_offsets[pending] - step] & 127
        )
    return values, last_offsets.searchsorted(bounds)


def pack(values: np.ndarray) -> bytes:
    """Compress integers, splitting them into byte planes first so that small values compress well."""
    planes = np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return planes.T.copy().view("<i8").ravel()
