"""Column names and filters for clustering runs and their scores, shared by all tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, lower

RUN_KEYS = ("feature", "model")
SCORES = ("ami", "ari", "silhouette", "homogeneity", "completeness", "v_measure")

Run = tuple[str, str]


def is_run(feature: str, model: str) -> Column:
    """Return a predicate matching the given run. Stored names are lowercase; arguments are case-insensitive."""
    return (col("feature") == feature.lower()) & (col("model") == model.lower())


def is_any_run(runs: Sequence[Run]) -> Column:
    """Return a case-insensitive predicate matching any of ``runs``."""
    return lower(concat_ws("/", *RUN_KEYS)).isin(
        ["/".join(run).lower() for run in runs]
    )
