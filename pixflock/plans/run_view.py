"""Load the results of one finished run as DataFrames for a notebook or front end."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pixflock.names import is_run
from pixflock.operators import browse
from pixflock.operators.archive import metric_profile
from pixflock.sources.result_store import ResultStore


class RunView(NamedTuple):
    """A run's scores, sweep and clusters, plus the label distribution and one gallery page of the selected cluster."""

    scores: DataFrame
    sweep: DataFrame
    clusters: DataFrame
    labels: DataFrame
    page: DataFrame


def view_run(
    store: ResultStore,
    feature: str,
    model: str,
    cluster: int | None = None,
    page: int = 0,
    page_size: int = browse.DEFAULT_PAGE_SIZE,
    files: DataFrame | None = None,
    index_folder: str | None = None,
) -> RunView:
    """Return a view of a run and one of its clusters, by default the one with the lowest id.

    ``feature`` and ``model`` are case-insensitive, and only that run's files are read. The first call writes a page
    index next to the run, or in ``index_folder``; after that, each page reads only its own id range. If the
    dataset's ``files`` are given, the page also includes a ``found`` flag and the content of each image.
    """
    if (feature.lower(), model.lower()) not in store.finished_runs():
        raise FileNotFoundError(
            f"There is no finished run {feature}/{model} in {store.folder}"
        )
    run_filter = is_run(feature, model)
    index = store.pages(feature, model, index_folder)
    if cluster is None:
        cluster = index.clusters().agg(F.min("cluster")).first()[0]
    assignments = index.members
    page_rows = index.page([feature.lower(), model.lower()], cluster, page, page_size)
    members = assignments.filter(col("cluster") == lit(cluster))
    if files is not None:
        page_rows = browse.attach_images(
            page_rows, files, ["image_id"], with_content=True
        )
    return RunView(
        scores=metric_profile(store.metrics().filter(run_filter)),
        sweep=store.sweeps().filter(run_filter).orderBy("k"),
        clusters=browse.list_clusters(assignments).orderBy("position"),
        labels=browse.label_distribution(members).orderBy("rank"),
        page=page_rows.orderBy("slot"),
    )
