"""Pack documents into training windows during encoding, using the sum-of-squares algorithm (Csirik et al. 2006).

A histogram counts the open windows at each fill level. Each document is assigned to the level that minimises the
sum of squared counts. This keeps a few windows open at many levels, so later documents can fit exactly.
The algorithm needs no global state: each task packs its own partition, without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id, xxhash64

from pixflock.bounded import broadcast_model
from pixflock.llm import arrays
from pixflock.llm.corpus import texts
from pixflock.llm.tokens import encoder_for
from pixflock.tasks import Batches, rows_to_batches, map_batches

CAPACITY, OPEN_WINDOWS = 1024, 8192
_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_ID_BYTES = 4


class Piece(NamedTuple):
    """A slice of a document's token ``ids`` beginning at ``start``, stored as little-endian 32-bit integers."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES

    def part(self, start: int, end: int) -> Piece:
        return Piece(
            self.doc_id,
            self.doc_tokens,
            self.start + start,
            self.ids[start * _ID_BYTES : end * _ID_BYTES],
        )


Window = list[Piece]


def pack_online(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = CAPACITY,
    end_id: int = 0,
    fill_gaps: bool = True,
    open_windows: int = OPEN_WINDOWS,
) -> DataFrame:
    """Encode each text, append ``end_id``, and pack the token ids into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``sequence_id``, a contiguous ``offset`` and ``ids``. See :func:`pack_stream` for how documents are split.

    A null or empty text yields only ``end_id``, and a long text spans as many sequences as needed. Every row is
    packed, so null ids stay null and duplicate rows produce duplicate pieces. Other columns are ignored, and
    empty input returns no rows. Each partition is sorted by row hash, so task retries are deterministic.
    """
    if capacity < 1 or open_windows < 1:
        raise ValueError("Packing needs an open window with room for a token")
    broadcast_tokenizer = broadcast_model(docs.sparkSession, tokenizer)

    def encode_documents(batches: Batches) -> Iterator[Piece]:
        for batch in arrays.slice_batches_by_bytes(batches):
            ids, bounds = encoder_for(broadcast_tokenizer.value).encode(
                arrays.TextBuffer.of(batch["text"])
            )
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            bounds = (bounds + np.arange(len(bounds))).tolist()
            for doc_id, start, end in zip(
                batch["doc_id"].to_pylist(), bounds, bounds[1:]
            ):
                yield Piece(doc_id, end - start, 0, ids[start:end].tobytes())

    def pack_partition(batches: Batches) -> Iterator[tuple]:
        batches = filter(len, batches)
        if (first_batch := next(batches, None)) is None:
            return
        windows = pack_stream(
            encode_documents(chain([first_batch], batches)),
            capacity,
            fill_gaps,
            open_windows,
        )
        for sequence_id, window in enumerate(
            windows, first_batch["task"][0].as_py() << 32
        ):
            offset = 0
            for piece in window:
                yield piece.doc_id, piece.start, piece.length, piece.doc_tokens, sequence_id, offset, piece.ids
                offset += piece.length

    sorted_df = (
        texts(docs)
        .withColumn("arrival", xxhash64("doc_id", "text"))
        .sortWithinPartitions("arrival")
    )
    sorted_df = sorted_df.select("doc_id", "text", spark_partition_id().alias("task"))
    schema = "".join(f"{name} bigint, " for name in _NUMERIC_COLUMNS) + "ids binary"
    return map_batches(
        sorted_df,
        lambda batches: rows_to_batches(
            pack_partition(batches), (*_NUMERIC_COLUMNS, "ids")
        ),
        schema,
    )


def pack_stream(
    documents: Iterable[Piece],
    capacity: int,
    fill_gaps: bool = True,
    open_windows: int = OPEN_WINDOWS,
) -> Iterator[Window]:
    """Yield each window as soon as it closes. Initial placement only splits documents longer than ``capacity``.

    The fullest windows are closed when ``open_windows`` is exceeded and at the end of the input. With ``fill_gaps``,
    they are filled with tokens from the emptiest windows, which may split documents, and the final window is split
    into power-of-two lengths, so no padding is needed.
    """
    histogram = FillHistogram(capacity)
    for document in documents:
        for start in range(0, document.length, capacity):
            if full_window := histogram.place(document.part(start, start + capacity)):
                yield full_window
        if histogram.open > open_windows:
            yield from histogram.close_fullest(fill_gaps)
    while histogram.open:
        yield from histogram.close_fullest(fill_gaps)


class FillHistogram:
    """Open windows by fill level. ``counts[h]`` is the number with ``h`` tokens, excluding empty and full windows."""

    def __init__(self, capacity: int):
        self.capacity, self.open = capacity, 0
        self.counts = np.zeros(capacity + 1, np.int64)
        self._windows: dict[int, list[Window]] = defaultdict(list)

    def best_level(self, length: int) -> int:
        """Return the fill level at which adding ``length`` tokens minimises the sum of squared counts.

        Level 0 opens a new window. Ties go to the higher level.
        """
        source_counts = self.counts[: self.capacity - length + 1]
        target_counts = self.counts[length:]
        # Removing a window reduces a level's squared count by 2n - 1; adding one increases it by 2n + 1.
        cost_delta = np.where(
            source_counts > 0,
            2 * (target_counts - source_counts + 1),
            np.iinfo(np.int64).max,
        )
        cost_delta[0] = 2 * target_counts[0] + 1
        cost_delta[-1] -= 1
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def place(self, piece: Piece) -> Window | None:
        """Add a piece to a window at the best fill level, and return the window if it is now full."""
        level = self.best_level(piece.length)
        window = self._take(level) if level else []
        window.append(piece)
        if level + piece.length == self.capacity:
            return window
        self._keep(window, level + piece.length)
        return None

    def close_fullest(self, fill_gaps: bool) -> Iterator[Window]:
        fill = max(self._windows)
        window = self._take(fill)
        while fill_gaps and fill < self.capacity and self.open:
            level = min(self._windows)
            source_window = self._take(level)
            n_moved = min(level, self.capacity - fill)
            window = window + _pop_tokens(source_window, n_moved)
            fill = fill + n_moved
            if source_window:
                self._keep(source_window, level - n_moved)
        while fill_gaps and fill < self.capacity and fill.bit_count() > 1:
            yield _pop_tokens(window, fill & -fill)
            fill &= fill - 1
        yield window

    def _take(self, level: int) -> Window:
        self.counts[level] -= 1
        self.open -= 1
        return (
            self._windows[level] if self.counts[level] else self._windows.pop(level)
        ).pop()

    def _keep(self, window: Window, level: int) -> None:
        self.counts[level] += 1
        self.open += 1
        self._windows[level].append(window)


def _pop_tokens(window: Window, n_tokens: int) -> Window:
    """Remove and return the last ``n_tokens`` tokens of a window, splitting at most one piece."""
    popped = []
    while n_tokens:
        piece = window.pop()
        if (split_at := piece.length - n_tokens) > 0:
            window.append(piece.part(0, split_at))
            piece = piece.part(split_at, piece.length)
        popped.append(piece)
        n_tokens -= piece.length
    return popped[::-1]
