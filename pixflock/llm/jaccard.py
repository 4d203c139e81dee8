"""Exact Jaccard similarity self-join on word shingles, leveraging set relations (Wang et al. 2017).

1. Identical texts are deduplicated before the join. Shingles are ordered by ascending corpus frequency.
2. Two similar sets must share a shingle early in that order (the prefix filter), so sets whose prefix shingles
   occur nowhere else are pruned. The rest are assigned to one candidate group per prefix shingle. A group id is
   the smallest id of a set with that shingle, so near duplicates land in a few groups rather than one per shingle.
   Size and position filters already apply at this stage, so pages that share only a template are never paired.
3. Within a group, posting lists are split into blocks of equal-size sets, sorted by position; a probe skips the
   rest of a block at the first entry that fails the position filter. Overlaps are then computed incrementally
   from those of a highly similar set, using only the shingles in which the two differ.

Shingles are compared by 64-bit hashes. The collision probability for two sets of 20,000 shingles is 2e-11.
"""

from __future__ import annotations

from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    octet_length,
    posexplode,
    sha2,
    struct,
    substring,
    unhex,
    when,
)

from pixflock.llm import arrays
from pixflock.llm.census import DistributedCounter, LookupFn
from pixflock.llm.corpus import select_keyed_texts, wrap_rows, join_findings
from pixflock.llm.linking import TILE_MEMBERS, link_groups, find_connected_components
from pixflock.operators.skew import join_lookup
from pixflock.storage import write_scratch_table

SHINGLE_WORDS, PERCENT = 5, 75
SHARD_BYTES = 4 << 20
_SETS_SCHEMA = (
    "digest binary, node bigint, n_shingles bigint, shared binary, prefix array<bigint>"
)


def jaccard_components(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    percent: int = PERCENT,
    count_links: bool = False,
    tile_members: int = TILE_MEMBERS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component).

    Shingles are the distinct n-grams of ``words`` words, with A-Z lowercased; a shorter text is a single
    shingle. Two documents are linked if the Jaccard similarity of their shingle sets is at least ``percent``.
    ``count_links`` adds ``n_links``, at the extra cost of comparing every pair of near duplicates.

    A null, empty or blank text has no shingles and no links. Identical rows are linked like any other duplicates.
    A null id is used as the component id only if the component has no other. Long texts are not truncated, other
    columns are ignored, and empty input returns no rows.
    """
    components = _compute_components(docs, words, percent, count_links, tile_members)
    columns = ["key.doc_id", "n_shingles", col("leader.doc_id").alias("component_id")]
    return components.select(*columns, *["n_links"] * count_links)


def drop_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """Keep the row with the smallest id per component, preserving all columns. Rows without words are always kept."""
    components = _compute_components(docs, words, percent, False, TILE_MEMBERS).filter(
        "n_shingles > 0"
    )
    findings = components.groupBy(
        "key", (col("key") == col("leader")).alias("leads")
    ).count()
    findings = write_scratch_table(
        findings.filter("count > 1 OR NOT leads").drop("count"), "duplicates"
    )
    joined = join_findings(wrap_rows(docs), findings)
    deduplicated = joined.filter("leads IS NULL")
    if not findings.filter("leads").isEmpty():
        deduplicated = deduplicated.union(
            joined.filter("leads").dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def _compute_components(
    docs: DataFrame, words: int, percent: int, count_links: bool, tile_members: int
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles``, ``n_links`` (if counted) and ``leader`` (its component's min key)."""
    if words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "A shingle needs a word, and the similarity must be above 0 and at most 100 percent"
        )
    keyed = select_keyed_texts(docs).withColumn(
        "digest", unhex(substring(sha2("text", 256), 1, 32))
    )
    rows = write_scratch_table(
        keyed.select("key", "digest", octet_length("text").alias("bytes")), "rows"
    )
    digest_counts = rows.groupBy("digest", "bytes").agg(
        F.min("key").alias("first"), count("*").alias("copies")
    )
    digest_counts = write_scratch_table(digest_counts, "copies")

    total_bytes = digest_counts.agg(F.sum("bytes")).first()[0] or 0
    counter = DistributedCounter(
        keyed.select("digest", "text"),
        "digest",
        total_bytes,
        SHARD_BYTES,
        spare_bits=6,
        copies=1,
    )
    sets = counter.run(
        lambda shard: _shingle_sets(shard["text"], words)[0],
        lambda counts, _: counts - 1,
        partial(_build_ordered_sets, words=words, percent=percent),
        _SETS_SCHEMA,
    )
    sets = write_scratch_table(sets, "sets")

    candidates = sets.filter("shared IS NOT NULL")
    payloads = candidates.join(digest_counts, "digest") if count_links else candidates
    payloads = payloads.select(
        "node", "n_shingles", "shared", *["copies"] * count_links
    )
    compare = partial(_compare, percent=percent)
    links = link_groups(
        _assign_candidate_groups(candidates, percent, tile_members),
        payloads,
        compare,
        tile_members,
        count_links,
    )
    return _join_components_to_rows(
        rows,
        sets.select("digest", "node", "n_shingles").join(digest_counts, "digest"),
        links,
        count_links,
    )


def _assign_candidate_groups(
    candidates: DataFrame, percent: int, hot_key_threshold: int
) -> DataFrame:
    """Assign each set to its candidate groups, listing the prefix positions that map to each group in ``owned``.

    If a shingle is the first one two sets share, the number of shingles from there on bounds the other set's size.
    In a matching pair, the smaller set's bound is at least its own size. Sets whose bound is lower are ``passive``
    and are kept only if a size-compatible active set exists.
    """
    size = col("n_shingles")
    n_shared = (octet_length("shared") / 8).cast("bigint").alias("rest")
    entries = candidates.select(
        "node", size, n_shared, posexplode("prefix").alias("place", "shingle")
    )
    max_match_size = expr(f"(rest - place) * {100 + percent} DIV {percent}") - size
    is_active = max_match_size >= size
    aggs = {
        "group": F.min("node"),
        "holders": count("*"),
        "smallest": F.min(when(is_active, size)),
        "farthest": F.max(when(is_active, max_match_size)),
    }
    # Compute stats for hot shingles with groupBy rather than the window, to avoid skewed window partitions.
    shingle_stats = entries.groupBy("shingle").agg(
        struct(*(agg.alias(name) for name, agg in aggs.items())).alias("hot")
    )
    entries = join_lookup(
        entries,
        shingle_stats.filter(col("hot.holders") > hot_key_threshold),
        ["shingle"],
        ["node"],
        how="left",
    )
    window = Window.partitionBy("shingle", when(col("hot").isNotNull(), col("node")))
    return (
        entries.withColumns(
            {
                name: coalesce(col("hot")[name], agg.over(window))
                for name, agg in aggs.items()
            }
        )
        .filter(
            (col("holders") > 1)
            & (col("smallest") <= max_match_size)
            & (size <= col("farthest"))
        )
        .groupBy("group", "node", (8 * size).alias("bytes"))
        .agg(
            collect_list("place").alias("owned"), bool_and(~is_active).alias("passive")
        )
    )


def _join_components_to_rows(
    rows: DataFrame, texts: DataFrame, links: DataFrame, count_links: bool
) -> DataFrame:
    """Label the connected components of the distinct ``texts`` and join the results back to ``rows``."""
    texts = texts.join(find_connected_components(links), "node", "left")
    if count_links:
        link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
        texts = texts.join(link_counts, "node", "left").fillna({"links": 0})
    n_links = (
        col("links") + col("copies") - 1 if count_links else lit(None).cast("bigint")
    )
    texts = write_scratch_table(texts.withColumn("n_links", n_links), "texts")

    linked = texts.filter("component IS NOT NULL")
    unlinked = texts.filter("component IS NULL")
    leaders = linked.groupBy("component").agg(F.min("first").alias("leader"))
    linked = join_lookup(linked, leaders, ["component"], spread_by=["node"])
    texts = linked.unionByName(unlinked.withColumn("leader", col("first")))

    result_cols = ["n_shingles", "n_links", "leader"]
    exact_dups = join_lookup(
        rows,
        texts.filter("copies > 1").select("digest", *result_cols),
        ["digest"],
        spread_by=["key"],
    )
    result = exact_dups.select("key", *result_cols).union(
        texts.filter("copies = 1").select("first", *result_cols)
    )
    is_empty = col("n_shingles") == 0
    return result.withColumns(
        {
            "leader": when(is_empty, col("key")).otherwise(col("leader")),
            "n_links": when(is_empty, 0).otherwise(col("n_links")),
        }
    )


def _shingle_sets(texts: pa.ChunkedArray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, along with the per-text bounds."""
    tokens = arrays.TextBuffer.of(pc.ascii_lower(texts)).words()
    n_words = np.diff(tokens.bounds)
    widths = np.minimum(n_words, words)
    counts = np.where(n_words > 0, n_words - widths + 1, 0)
    starts = arrays.ranges(tokens.bounds[:-1], counts)
    hashes = arrays.window_hashes(
        tokens.hashes(), starts, starts + widths.repeat(counts)
    )
    sets = [
        arrays.distinct(text_hashes)
        for text_hashes in np.split(hashes, np.cumsum(counts)[:-1])
    ]
    return np.concatenate(sets), arrays.counts_to_bounds(
        [len(shingle_set) for shingle_set in sets]
    )


def _build_ordered_sets(shard: pa.Table, look_up: LookupFn, words: int, percent: int):
    """Yield each text's set size and, for candidate sets, the prefix and ``shared`` shingles, rarest first.

    Shingles unique to a text precede the shared ones in the global order. They never match, so only their count matters.
    """
    texts = shard.sort_by("digest")
    hashes, bounds = _shingle_sets(texts["text"], words)
    n_other_texts = look_up(hashes)
    set_ids = arrays.bounds_to_group_ids(bounds)
    sizes = np.diff(bounds)
    n_shared = arrays.sums(n_other_texts > 0, bounds)
    n_prefix = np.where(sizes > 0, _prefix_length(n_shared, sizes, percent), 0).clip(0)

    selected = np.flatnonzero((n_other_texts > 0) & (n_prefix > 0)[set_ids])
    shared = hashes[selected[np.lexsort((n_other_texts[selected], set_ids[selected]))]]
    shared_bounds = arrays.counts_to_bounds(np.where(n_prefix > 0, n_shared, 0))
    prefixes = shared[arrays.ranges(shared_bounds[:-1], n_prefix)].view(np.int64)
    yield {
        "digest": texts["digest"].combine_chunks(),
        "node": texts["shard"][0].as_py() << 32 | np.arange(len(texts)),
        "n_shingles": sizes,
        "shared": pc.if_else(
            n_prefix > 0,
            arrays.TextBuffer(shared.view(np.uint8), 8 * shared_bounds).column(),
            None,
        ),
        "prefix": pa.ListArray.from_arrays(
            arrays.counts_to_bounds(n_prefix).astype(np.int32), prefixes
        ),
    }


def _prefix_length(n_shared, size, percent: int):
    """Return the probe prefix length: how many shared shingles could be the first in common with a matching set."""
    return n_shared - _ceil_div(percent * size, 100) + 1


def _ceil_div(dividend, divisor: int):
    return -(-dividend // divisor)


def _compare(rows: list[dict], wanted: np.ndarray, percent: int) -> np.ndarray:
    """Return a job's matching pairs. To avoid duplicates, only the group of a pair's first common shingle emits it."""
    order = np.argsort([row["n_shingles"] for row in rows], kind="stable")
    sets = [np.frombuffer(rows[i]["shared"], np.uint64) for i in order]
    index = SetIndex(sets, [rows[i]["n_shingles"] for i in order], percent)
    pairs = [np.empty((2, 0), np.int64)]
    for probe in range(1, len(rows)):
        candidate_ids, first_positions, hit_counts = index.candidates(probe)
        is_owned = np.zeros(len(index.sets[probe]), bool)
        is_owned[rows[order[probe]]["owned"]] = True
        to_verify = candidate_ids[
            is_owned[first_positions] & wanted[order[probe], order[candidate_ids]]
        ]
        if to_verify.size:
            matches = order[
                index.answers(
                    probe, to_verify, similar=candidate_ids[hit_counts.argmax()]
                )
            ]
            pairs.append(np.stack([np.full_like(matches, order[probe]), matches]))
    return np.hstack(pairs)


class SetIndex:
    """Blocked inverted index over shingle sets.

    Sets must be sorted by ascending ``sizes``. Each is given by its ``shared`` shingles, its suffix in the global order.
    """

    def __init__(self, shared: list[np.ndarray], sizes: list[int], percent: int):
        self.sizes = np.array(sizes)
        self.percent = percent
        self.lengths = np.array([len(shingle_set) for shingle_set in shared])
        self.bounds = arrays.counts_to_bounds(self.lengths)
        vocabulary, self.shingles = np.unique(
            np.concatenate(shared), return_inverse=True
        )
        self.sets = np.split(self.shingles, self.bounds[1:-1])
        self.overlaps = np.full((len(sizes), len(sizes)), -1, np.int32)
        self.derived = 0
        self._marked = np.zeros(len(vocabulary), bool)

        # A set is only probed by sets at least as large, so the index prefix can be shorter than the probe prefix.
        n_indexed = (self.lengths - self._required(self.sizes, self.sizes) + 1).clip(0)
        entries = arrays.ranges(self.bounds[:-1], n_indexed)
        set_ids = np.arange(len(sizes)).repeat(n_indexed)
        positions = self.sizes[set_ids] - (self.bounds[set_ids + 1] - entries)
        block_keys = self.shingles[entries] << 32 | self.sizes[set_ids]
        order = np.lexsort((positions, block_keys))
        is_block_start = arrays.changes(block_keys[order])
        self._blocks = block_keys[order][is_block_start]
        self._block_starts = np.flatnonzero(is_block_start)
        self._entries = np.cumsum(is_block_start) - 1 << 32 | positions[order]
        self._entry_sets = set_ids[order]

    def candidates(self, probe: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return earlier sets that pass the size and position filters, their first hit positions and hit counts."""
        size = self.sizes[probe]
        length = self.lengths[probe]
        positions = np.arange(max(0, _prefix_length(length, size, self.percent)))
        shingle_keys = self.sets[probe][positions] << 32
        max_sizes = (
            (length - positions) * (100 + self.percent) // self.percent - size
        ).clip(0, size)
        first_blocks = self._blocks.searchsorted(
            shingle_keys | _ceil_div(self.percent * size, 100)
        )
        n_blocks = (
            self._blocks.searchsorted(shingle_keys | max_sizes, "right") - first_blocks
        ).clip(0)
        blocks = arrays.ranges(first_blocks, n_blocks)

        # All sets in a block require the same overlap, so entries past the cutoff position are skipped together.
        set_sizes = self._blocks[blocks] & 0xFFFFFFFF
        starts = self._block_starts[blocks]
        last_position = set_sizes - self._required(size, set_sizes)
        n_entries = (
            self._entries.searchsorted(blocks << 32 | last_position, "right") - starts
        )
        hit_ids = self._entry_sets[arrays.ranges(starts, n_entries)]

        first_positions = np.full(len(self.sizes), length)
        np.minimum.at(
            first_positions, hit_ids, positions.repeat(n_blocks).repeat(n_entries)
        )
        candidate_ids = np.flatnonzero(first_positions[:probe] < length)
        return (
            candidate_ids,
            first_positions[candidate_ids],
            np.bincount(hit_ids, minlength=probe)[candidate_ids],
        )

    def answers(
        self, probe: int, candidate_ids: np.ndarray, similar: int
    ) -> np.ndarray:
        """Return the ``candidate_ids`` that match ``probe``, reusing the cached overlaps of ``similar`` if cheaper."""
        overlaps = self.overlaps[similar, candidate_ids].astype(np.int64)
        is_cached = overlaps >= 0
        delta = (
            self._change(
                similar, probe, budget=self.lengths[candidate_ids[is_cached]].sum()
            )
            if is_cached.any()
            else None
        )
        if delta is None:
            is_cached[:] = False
        else:
            overlaps += delta[candidate_ids]
            self.derived += is_cached.sum()
        uncached = candidate_ids[~is_cached]
        shingles = self.shingles[
            arrays.ranges(self.bounds[uncached], self.lengths[uncached])
        ]
        overlaps[~is_cached] = arrays.sums(
            self._within(probe, shingles),
            arrays.counts_to_bounds(self.lengths[uncached]),
        )
        self.overlaps[probe, candidate_ids] = self.overlaps[candidate_ids, probe] = (
            overlaps
        )
        return candidate_ids[
            overlaps >= self._required(self.sizes[probe], self.sizes[candidate_ids])
        ]

    def _change(self, old: int, new: int, budget: int) -> np.ndarray | None:
        """Return each set's overlap delta from ``old`` to ``new``, or None if that takes over ``budget`` steps."""
        added, removed = (
            self.sets[a][~self._within(b, self.sets[a])]
            for a, b in ((new, old), (old, new))
        )
        postings, starts, counts = self._postings
        if counts[added].sum() + counts[removed].sum() > budget:
            return None
        added_hits, removed_hits = (
            postings[arrays.ranges(starts[diff], counts[diff])]
            for diff in (added, removed)
        )
        return np.bincount(added_hits, minlength=len(self.sizes)) - np.bincount(
            removed_hits, minlength=len(self.sizes)
        )

    @cached_property
    def _postings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The concatenated posting lists (set ids per shingle), with each list's start offset and length."""
        counts = np.bincount(self.shingles)
        return (
            arrays.bounds_to_group_ids(self.bounds)[self.shingles.argsort()],
            arrays.counts_to_bounds(counts),
            counts,
        )

    def _within(self, set_id: int, shingles: np.ndarray) -> np.ndarray:
        self._marked[self.sets[set_id]] = True
        is_member = self._marked[shingles]
        self._marked[self.sets[set_id]] = False
        return is_member

    def _required(self, size, other_size):
        """Return the minimum overlap required for sets of these sizes to match."""
        return _ceil_div(self.percent * (size + other_size), 100 + self.percent)
