"""Build connected components from candidate groups whose sizes may be heavily skewed.

Each group is split into size-bounded tiles. Members are first compared within their tile and against a few pivots
replicated to every tile of the group. Members connected to the same pivot are *settled* and need no further
comparison with each other, so a huge group of near duplicates takes linear time. Only the remaining members are then
compared with the rest of their group, tile by tile, which makes the components exact. Members known not to match each
other, such as pages that share only a template, are *passive* and only need comparing with non-passive members.
Pairs are processed within a task and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    desc,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from pixflock.operators.components import component_roots, label_components
from pixflock.operators.skew import join_lookup, prepare_join_side
from pixflock.storage import write_scratch_table
from pixflock.tasks import (
    Batches,
    rows_to_batches,
    map_batches,
    iter_rows,
    slice_by_rows,
)

TILE_MEMBERS, TILE_BYTES, PIVOTS = 256, 4 << 20, 8
_JOB_KEYS = ("group", "left", "right")
# Bit flags for a member's kind. Two members that share a flag do not need to be compared.
_SETTLED, _PASSIVE, _KINDS = 1, 2, 4

# Takes a job's rows and a boolean matrix of the pairs to compare. Returns the matching pairs as a 2 x n array.
CompareFn = Callable[[list[dict], np.ndarray], np.ndarray]


def link_groups(
    members: DataFrame,
    payloads: DataFrame,
    compare: CompareFn,
    tile_members: int = TILE_MEMBERS,
    all_pairs: bool = False,
) -> DataFrame:
    """Compare the ``members`` (``group, node, bytes``) of each group using their ``payloads`` (one row per ``node``).

    Returns edges from a ``node`` to a ``root`` in the same component. With ``all_pairs``, pivot pruning is
    disabled and a node's ``links`` sum to the total ``copies`` (a payload column) of all the nodes it matches.
    An optional ``passive`` column flags members that do not need to be compared with each other.
    """
    members = (
        members
        if "passive" in members.columns
        else members.withColumn("passive", lit(False))
    )
    tile_fraction = greatest(
        lit(1 / tile_members), least(col("bytes") / TILE_BYTES, lit(1.0))
    )
    members = write_scratch_table(members.withColumn("share", tile_fraction), "members")
    large_groups = members.groupBy("group").agg(
        ceil(F.sum("share")).alias("tiles"), F.count("*").alias("count")
    )
    large_groups = write_scratch_table(large_groups.filter("tiles > 1"), "groups")
    joined = join_lookup(
        members, large_groups, ["group"], spread_by=["node"], how="left"
    ).fillna({"tiles": 1})

    links = _run(
        _build_intra_tile_jobs(joined.filter("tiles = 1") if all_pairs else joined),
        payloads,
        compare,
    )
    if large_groups.isEmpty():
        return links
    large_group_members = joined.filter("tiles > 1").drop("tiles", "count")
    large_group_members = large_group_members.join(
        _find_dominant_component_members(links, large_groups), ["group", "node"], "left"
    ).fillna({"settled": False})
    return links.union(
        _run(
            _build_cross_tile_jobs(write_scratch_table(large_group_members, "crowd")),
            payloads,
            compare,
        )
    )


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return each linked ``node`` with the id of its connected ``component``."""
    edges = (
        links.filter("node != root")
        .select(lit("").alias("space"), "node", "root")
        .toDF("space", "src", "dst")
    )
    return component_roots(edges).select(
        col("id").alias("node"), col("parent").alias("component")
    )


def _build_intra_tile_jobs(members: DataFrame) -> DataFrame:
    """Build one comparison job per tile. In multi-tile groups, replicate about ``PIVOTS`` members to every tile."""
    is_pivot = (col("tiles") > 1) & (pmod(xxhash64("node", "group"), "count") < PIVOTS)
    tiles = when(is_pivot, sequence(lit(0), col("tiles") - 1)).otherwise(
        array(_assign_tile(col("tiles")))
    )
    jobs = members.withColumn("pivot", is_pivot).withColumn("tile", explode(tiles))
    return jobs.withColumns({"left": col("tile"), "right": col("tile")}).drop(
        "tiles", "count"
    )


def _find_dominant_component_members(
    links: DataFrame, large_groups: DataFrame
) -> DataFrame:
    """Return the members of large groups that are connected to their group's most common root."""
    links = join_lookup(
        links, large_groups.select("group"), ["group"], spread_by=["node"]
    )
    root_counts = links.groupBy("group", "root").count()
    dominant_roots = root_counts.groupBy("group").agg(
        F.max(struct("count", "root"))["root"].alias("root")
    )
    dominant_members = join_lookup(
        links, dominant_roots, ["group", "root"], spread_by=["node"]
    )
    return dominant_members.select(
        "group", "node", lit(True).alias("settled")
    ).distinct()


def _build_cross_tile_jobs(members: DataFrame) -> DataFrame:
    """Build one job per pair of tiles in a group that must be compared. Each tile holds members of a single kind."""
    kind = col("kind")
    all_kinds = lit(list(range(_KINDS)))
    members = members.withColumn(
        "kind",
        _SETTLED * col("settled").cast("int") + _PASSIVE * col("passive").cast("int"),
    )
    kind_weights = (
        F.sum(when(kind == k, col("share")).otherwise(0)) for k in range(_KINDS)
    )
    tile_counts = members.groupBy("group").agg(
        array(*map(ceil, kind_weights)).alias("tiles")
    )

    def get_tile_ids(kind_id: Column) -> Column:
        return sequence(
            kind_id.cast("bigint"),
            kind_id + _KINDS * (col("tiles")[kind_id] - 1),
            lit(_KINDS).cast("bigint"),
        )

    kinds_to_compare = F.filter(
        all_kinds, lambda k: (k.bitwiseAND(kind) == 0) & (col("tiles")[k] > 0)
    )
    return (
        join_lookup(members, tile_counts, ["group"], spread_by=["node"])
        .withColumn("tile", kind + _KINDS * _assign_tile(col("tiles")[kind]))
        .withColumn(
            "other", explode(flatten(transform(kinds_to_compare, get_tile_ids)))
        )
        .withColumns(
            {
                "left": least("tile", "other"),
                "right": greatest("tile", "other"),
                "pivot": lit(False),
            }
        )
        .drop("tiles", "kind", "other", "settled")
    )


def _assign_tile(count: Column) -> Column:
    return pmod(xxhash64("node"), count)


def _run(jobs: DataFrame, payloads: DataFrame, compare: CompareFn) -> DataFrame:
    def process_jobs(batches: Batches):
        for (group, left, right), job in groupby(
            iter_rows(slice_by_rows(batches, 256)), itemgetter(*_JOB_KEYS)
        ):
            rows = list(job)
            tiles = np.array([row["tile"] for row in rows])
            pairs = compare(rows, (tiles[:, None] != tiles) | (left == right))
            copies = np.array([row.get("copies", 1) for row in rows])
            link_counts = np.bincount(
                pairs.ravel(), copies[pairs[::-1].ravel()], len(rows)
            )
            for row, root, count in zip(
                rows, label_components(len(rows), pairs), link_counts
            ):
                if count:
                    yield group, row["node"], rows[root]["node"], int(count)

    job_rows = payloads.join(
        prepare_join_side(jobs.drop("bytes", "share", "passive")), "node"
    )
    # Sort pivots first so they become the roots of their components.
    sorted_rows = job_rows.repartition(*_JOB_KEYS).sortWithinPartitions(
        *_JOB_KEYS, desc("pivot"), "node"
    )
    columns = ("group", "node", "root", "links")
    links = map_batches(
        sorted_rows,
        lambda batches: rows_to_batches(process_jobs(batches), columns),
        " bigint, ".join(columns) + " bigint",
    )
    return write_scratch_table(links, "links")
