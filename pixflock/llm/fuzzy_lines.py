"""Corpus-wide removal of exact and near-duplicate lines.

1. Exact duplicates are combined map-side by a 128-bit hash of the normalized line.
2. Each distinct line gets several SimHashes (:mod:`pixflock.llm.line_views`), which are joined on their
   pigeonhole blocks (:mod:`pixflock.llm.simhash`). This step shuffles only fixed-size fingerprints.
3. The few candidate lines with similar fingerprints are joined again with their text, and edit distance is verified
   within the join tasks. Only verified links are emitted, and one occurrence is kept per connected component.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from pixflock.llm import arrays
from pixflock.llm.corpus import (
    KEY_TYPE,
    select_keyed_texts,
    wrap_rows,
    join_findings,
    unwrap_rows_with_text,
)
from pixflock.llm.edits import are_similar
from pixflock.llm.expressions import let
from pixflock.llm.line_views import VIEWS_TYPE, build_line_views
from pixflock.llm.linking import find_connected_components
from pixflock.llm.simhash import (
    SimilarityCriteria,
    find_similar_groups,
    find_confirmed_groups,
)
from pixflock.operators.skew import join_lookup, join_sparse
from pixflock.storage import write_scratch_with_size, write_scratch_table
from pixflock.tasks import Batches, map_batches

MAX_CACHED_LINES = 250_000
_IGNORED_BYTES = bytes(
    byte for byte in range(128) if not chr(byte).isalnum() and byte != ord("\n")
)


@dataclass(frozen=True)
class LineMatchSettings:
    """Settings for fuzzy line matching. Two lines match if their edit similarity is at least ``percent``.

    Similarity is computed on normalized lines: lowercased, with ASCII whitespace and punctuation removed. It is
    defined as 1 - (Levenshtein distance / length of the longer line). Lines shorter than ``min_bytes`` bytes
    after normalization, such as blank lines and horizontal rules, are never removed.

    Lines are compared if two of their 256-bit SimHashes are within Hamming distance ``radius`` and share one of
    their ``pools`` blocking keys. The defaults are tuned for 80 percent similarity, with over 90% recall for pairs
    right at the threshold. ``exact`` instead compares all lines of similar length, for full recall in quadratic time.
    """

    percent: int = 80
    min_bytes: int = 1
    radius: int = 68
    pools: int = 3
    exact: bool = False

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.pools < 1:
            raise ValueError(
                "The similarity must be above 0 and at most 100 percent, and a line needs a pool"
            )


def find_duplicate_lines(
    docs: DataFrame, match: LineMatchSettings = LineMatchSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``n_lines``, ``n_removed`` and ``removed`` line numbers.

    Lines are split on ``\\n`` and numbered from 0. For each connected component of matching lines, only the first
    occurrence in the document with the smallest id (nulls last) is kept. A null or empty text counts as one blank line
    and returns an empty text. Rows with the same id and text count as one document and get the same result.
    Long texts and lines are not truncated, other columns are ignored, and empty input returns no rows.
    """
    joined = join_findings(select_keyed_texts(docs), _find_lines_to_remove(docs, match))
    removed = coalesce("removed", array().cast("array<int>"))
    return joined.select(
        "key.doc_id",
        _without_removed_lines().alias("text"),
        (octet_length("text") - octet_length(replace("text", lit("\n"))) + 1)
        .cast("bigint")
        .alias("n_lines"),
        size(removed).cast("bigint").alias("n_removed"),
        removed.alias("removed"),
    )


def drop_duplicate_lines(
    docs: DataFrame, match: LineMatchSettings = LineMatchSettings()
) -> DataFrame:
    """Remove duplicate lines, preserving all columns. Documents left blank by the removal are dropped."""
    joined = join_findings(wrap_rows(docs), _find_lines_to_remove(docs, match))
    # Filter via explode so Spark does not evaluate the new text once for the filter and again for the projection.
    remaining = F.filter(
        array(_without_removed_lines()),
        lambda text: col("removed").isNull() | text.rlike(r"\S"),
    )
    return unwrap_rows_with_text(
        joined.select("row", explode(remaining).alias("left")), col("left")
    )


def _without_removed_lines() -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), size(lines) - 1), "removed")
        return array_join(transform(line_numbers, lambda i: lines[i]), "\n")

    return when(col("removed").isNull(), col("text")).otherwise(
        let(split("text", "\n"), join_remaining_lines)
    )


def _find_lines_to_remove(docs: DataFrame, match: LineMatchSettings) -> DataFrame:
    """Return the ``key`` and ``removed`` line numbers of each document that has lines to remove."""
    schema = f"key {KEY_TYPE}, number int, digest binary, views {VIEWS_TYPE}"
    lines = map_batches(
        select_keyed_texts(docs), partial(_extract_lines, match=match), schema
    )
    # Hashes are incompressible, so store them uncompressed.
    lines, _ = write_scratch_with_size(
        lines.withColumn("node", monotonically_increasing_id()), "lines"
    )
    position = struct("key", "number")
    digest_counts = lines.groupBy("digest").agg(
        F.min("node").alias("original"), count("*").alias("copies")
    )
    duplicate_digests = digest_counts.filter("copies > 1").drop("copies")
    joined = join_sparse(
        lines, duplicate_digests, ["digest"], spread_by=["node"], how="left"
    )
    copies = write_scratch_table(
        joined.filter("original IS NOT NULL").select(
            "key", "number", "node", "original"
        ),
        "copies",
    )
    links = _link_similar_lines(
        docs, joined.filter("original IS NULL OR node = original"), match
    )

    components = write_scratch_table(find_connected_components(links), "components")
    near_dups = join_sparse(
        joined.filter("original IS NULL").select("key", "number", "node"),
        components,
        ["node"],
    )
    exact_dups = join_lookup(
        copies,
        components.toDF("original", "component"),
        ["original"],
        ["node"],
        how="left",
    )
    # A component id is one of its own node ids, so falling back to the original's node id cannot collide.
    exact_dups = exact_dups.withColumn(
        "component", coalesce("component", "original")
    ).drop("original")
    members = write_scratch_table(near_dups.unionByName(exact_dups), "members")
    first_occurrences = members.groupBy("component").agg(
        F.min(position).alias("keeper")
    )
    to_remove = join_lookup(
        members, first_occurrences, ["component"], spread_by=["node"]
    ).filter(position != col("keeper"))
    return to_remove.groupBy("key").agg(
        array_sort(collect_set("number")).alias("removed")
    )


def _link_similar_lines(
    docs: DataFrame, distinct_lines: DataFrame, match: LineMatchSettings
) -> DataFrame:
    """Return ``node, root`` edges that connect the near duplicates in ``distinct_lines``."""
    simhash_criteria = SimilarityCriteria(match.radius, match.percent)
    edit_criteria = simhash_criteria._replace(
        confirm=partial(are_similar, percent=match.percent)
    )
    if match.exact:
        bucket_range = (
            floor(log2(length))
            for length in ("length", col("length") * 100.0 / match.percent)
        )
        normalized = _fetch_normalized_lines(docs, distinct_lines).withColumn(
            "length", F.length("form")
        )
        groups = find_confirmed_groups(
            normalized.withColumn("pool", explode(sequence(*bucket_range))),
            edit_criteria,
        )
    else:
        # Content-derived ids keep the grouping deterministic regardless of partitioning.
        hashed = distinct_lines.withColumn("name", xxhash64("digest"))
        entries = hashed.select(col("name").alias("node"), inline("views"))
        candidates = find_similar_groups(
            entries.withColumn("pool", explode("pools")).drop("pools"), simhash_criteria
        ).distinct()
        candidates = write_scratch_table(
            candidates.withColumnsRenamed({"group": "pool", "node": "name"}), "suspects"
        )
        positions = hashed.select("name", "key", "number", "node")
        to_fetch = write_scratch_table(
            join_sparse(positions, candidates.select("name").distinct(), ["name"]),
            "wanted",
        )
        entries = candidates.join(to_fetch.select("name", "node"), "name").join(
            _fetch_normalized_lines(docs, to_fetch), "node"
        )
        groups = find_similar_groups(entries.drop("name"), edit_criteria)
    return groups.select("node", col("group").alias("root"))


def _fetch_normalized_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the normalized text (``form``) for each ``node`` in ``lines``."""

    def extract_requested(batches: Batches):
        for batch in arrays.slice_batches_by_bytes(batches):
            normalized = _normalize_lines(batch["text"])
            requested = batch["wanted"].flatten()
            doc_offsets = normalized.offsets.take(
                pc.list_parent_indices(batch["wanted"])
            )
            selected = normalized.values.take(
                pc.add(doc_offsets, requested.field("number"))
            )
            yield {"node": requested.field("node"), "form": selected.cast(pa.string())}

    requested = lines.groupBy("key").agg(
        collect_list(struct("number", "node")).alias("wanted")
    )
    normalized = map_batches(
        join_sparse(select_keyed_texts(docs), requested, ["key"]).drop("key"),
        extract_requested,
        "node bigint, form string",
    )
    return write_scratch_table(normalized.distinct(), "forms")


def _normalize_lines(texts: pa.Array) -> pa.ListArray:
    lowered = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    return pc.split_pattern(
        pa.array(
            [text.translate(None, _IGNORED_BYTES) for text in lowered], pa.binary()
        ),
        "\n",
    )


def _extract_lines(batches: Batches, match: LineMatchSettings):
    """Yield the document key, line number, digest and SimHash views of each line that meets the minimum length.

    Only the first occurrence of a line is ever compared, so views are skipped for lines this task has recently seen.
    """
    seen = set()
    for batch in arrays.slice_batches_by_bytes(batches):
        normalized = _normalize_lines(batch["text"])
        bounds = normalized.offsets.to_numpy()
        lengths = pc.binary_length(normalized.values).to_numpy()
        selected = np.flatnonzero(lengths >= max(1, match.min_bytes))
        doc_indices = arrays.bounds_to_group_ids(bounds)[selected]
        lines = normalized.values.take(selected).to_numpy(zero_copy_only=False)
        digests = list(map(xxhash.xxh3_128_digest, lines))
        unseen_lines = []
        if len(seen) > MAX_CACHED_LINES:
            seen.clear()
        for digest, line in zip(digests, lines):
            unseen_lines.append("" if digest in seen else line.decode())
            seen.add(digest)
        yield {
            "key": batch["key"].take(doc_indices),
            "number": selected - bounds[doc_indices],
            "digest": digests,
            "views": (
                None
                if match.exact
                else build_line_views(unseen_lines, match.percent, match.pools)
            ),
        }
