"""Message passing between tiles. The arrays sent from one tile to another are packed into a single Spark row."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first

from pixflock.functions.compression import dumps_compressed
from pixflock.tasks import (
    Batches,
    Columns,
    rows_to_batches,
    map_batches,
    iter_rows,
    slice_by_rows,
)

MESSAGE_SCHEMA = "tile int, sender int, body binary"
_BATCH_ROWS = 64

# (tile id, payload) pairs. The id is the recipient of an outgoing message or the sender of an incoming one.
Messages = Iterable[tuple[int, Any]]


def serialize_messages(sender: int, messages: Messages) -> Iterator[Columns]:
    """Serialize outgoing messages into batches of rows matching ``MESSAGE_SCHEMA``."""
    rows = ((int(tile), sender, dumps_compressed(body)) for tile, body in messages)
    return rows_to_batches(rows, ("tile", "sender", "body"), _BATCH_ROWS)


def deserialize_messages(messages: Iterable[dict]) -> Messages:
    return ((message["sender"], pickle.loads(message["body"])) for message in messages)


def deliver(
    tiles: DataFrame,
    messages: DataFrame,
    handler: Callable[[dict, Messages], Iterable[Columns]],
    schema: str,
    num_partitions: int,
) -> DataFrame:
    """Call ``handler(row, incoming)`` for each row of ``tiles``, with its incoming messages ordered by sender.

    Each tile is transferred to Python once and its messages are streamed, regardless of how many there are.
    """

    def process_partition(batches: Batches):
        for _, rows in groupby(
            iter_rows(slice_by_rows(batches, _BATCH_ROWS)), itemgetter("tile")
        ):
            first_row = next(rows)
            if first_row["sender"] is None:
                yield from handler(first_row, deserialize_messages(rows))

    combined_df = tiles.unionByName(messages, allowMissingColumns=True).repartitionById(
        num_partitions, "tile"
    )
    return map_batches(
        combined_df.sortWithinPartitions("tile", asc_nulls_first("sender")),
        process_partition,
        schema,
    )


def relay(
    tiles: DataFrame,
    messages: DataFrame,
    reply_fn: Callable[[dict, Messages], Messages],
    num_partitions: int,
) -> DataFrame:
    """Like :func:`deliver`, but each tile emits the new messages returned by ``reply_fn``."""
    return deliver(
        tiles,
        messages,
        lambda row, incoming: serialize_messages(row["tile"], reply_fn(row, incoming)),
        MESSAGE_SCHEMA,
        num_partitions,
    )


def exchange(
    messages: DataFrame,
    handler: Callable[[int, Messages], Iterable[Columns]],
    schema: str,
    num_partitions: int,
) -> DataFrame:
    """Call ``handler(tile, incoming)`` for each tile that has messages, streaming them in sender order."""

    def process_partition(batches: Batches):
        for tile, rows in groupby(
            iter_rows(slice_by_rows(batches, _BATCH_ROWS)), itemgetter("tile")
        ):
            yield from handler(tile, deserialize_messages(rows))

    return map_batches(
        messages.repartitionById(num_partitions, "tile").sortWithinPartitions(
            "tile", "sender"
        ),
        process_partition,
        schema,
    )


def address(tile: int, row_indices: np.ndarray) -> np.ndarray:
    """Pack a tile id and each row index into a 64-bit address. Addresses sort by tile."""
    return np.int64(tile) << 32 | row_indices


def split_addresses(addresses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return addresses >> 32, addresses & 0xFFFFFFFF


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct value with the indices where it occurs, in ascending order."""
    order = values.argsort(kind="stable")
    distinct, offsets = np.unique(values[order], return_index=True)
    return zip(distinct.tolist(), np.split(order, offsets[1:]))
