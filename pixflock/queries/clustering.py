"""Queries that cluster the vectors, or apply a stored model to them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, get, lit, posexplode, when

from pixflock.bounded import collect_bounded, create_small_dataframe
from pixflock.operators import centers, mixture, neighbours, seeding, spectral, ward
from pixflock.operators.browse import label_distribution
from pixflock.operators.centers import MAX_CENTERS, Centers
from pixflock.operators.components import connected_components
from pixflock.operators.labels import class_count
from pixflock.operators.points import VectorBlocks, as_points, shapes_and_classes
from pixflock.operators.preparation import l2_normalize
from pixflock.operators.skew import join_lookup
from pixflock.plans.models import GRAPH_RECALL, cluster_blocks
from pixflock.plans.sweep import SWEEP_COUNTS
from pixflock.plans.table_runs import fit_and_predict
from pixflock.queries import inputs
from pixflock.sources.models import save_centers
from pixflock.sources.tables import VECTOR_DIMENSIONS, read_table
from pixflock.storage import scratch_folder
from pixflock.workers import small_batches

NUM_STARTS = 20
NEIGHBOUR_RECALL = 0.95


def seed_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample k centres uniformly for each of 20 k-means initialisations, where k is the number of classes."""
    return _sample_initial_centers(spark, data_dir, seeding.seed_random).drop("d2")


def seed_kmeanspp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-means++ seed rows and their sampling weights for each of 20 initialisations."""
    return _sample_initial_centers(spark, data_dir, seeding.seed_kmeanspp).drop(
        "center"
    )


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's nearest stored centre and the squared distance to it."""
    vectors = inputs.points(spark, data_dir).select(
        col("id").alias("image_id"), "vector"
    )
    return centers.assign_clusters(vectors, inputs.stored_centers(spark, data_dir))


def update_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored centres after one k-means iteration, with the row used to reseed each empty cluster."""
    updated = centers.update_centroids(
        inputs.points(spark, data_dir), inputs.stored_centers(spark, data_dir)
    )
    return updated.select(
        "center_id", "n", "center", "shift", col("restart_id").alias("restart_image_id")
    )


def cluster_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-cluster and total inertia of the stored centres."""
    stored_centers = inputs.stored_centers(spark, data_dir)
    return centers.cluster_inertia(inputs.points(spark, data_dir), stored_centers).drop(
        "center"
    )


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the vectors using the best of 20 k-means initialisations, where k is the number of classes."""
    assignments = fit_and_predict(
        inputs.points(spark, data_dir, "label"),
        lit(True),
        scratch_folder(spark, "kmeans"),
    )
    return assignments.select(col("id").alias("image_id"), "cluster", "d2")


def kmeans_fit_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means on the training split, save the model, and predict every vector's cluster."""
    points = inputs.points(spark, data_dir, "label", "split").withColumn(
        "is_train", col("split").eqNullSafe("train")
    )
    assignments = fit_and_predict(
        points, col("is_train"), scratch_folder(spark, "kmeans")
    )
    return assignments.select(col("id").alias("image_id"), "is_train", "cluster", "d2")


def kmeans_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit k-means on the current vectors, warm-starting from the stored centres and preserving their ids."""
    points = inputs.points(spark, data_dir)
    refitted = centers.refit(points, inputs.stored_centers(spark, data_dir))
    save_centers(spark, refitted, scratch_folder(spark, "kmeans"))
    return centers.cluster_inertia(points, refitted).select(
        "center_id", "center", "n", "inertia"
    )


def embedding_cluster_makeup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means on the embeddings, seeded from the lowest ids, and return each cluster's label distribution."""
    embeddings = read_table(spark, data_dir, "embeddings")
    points = l2_normalize(
        as_points(embeddings, "vec_id", VECTOR_DIMENSIONS["embeddings"], "embedding")
    )
    seed_rows = collect_bounded(
        points.orderBy("id").limit(class_count(points)), MAX_CENTERS, "centres"
    )
    fitted = centers.refit(points, Centers.numbered([row.vector for row in seed_rows]))
    members = centers.assign_clusters(points.select("label", "vector"), fitted)
    return label_distribution(
        members.withColumn("cluster", col("center_id").cast("int")), run=[]
    ).drop("rank")


def gmm_diag_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a diagonal-covariance Gaussian mixture with as many components as classes, and return the components."""
    return _fit_mixture_components(spark, data_dir, full=False).withColumnRenamed(
        "covariance", "variances"
    )


def gmm_full_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a full-covariance Gaussian mixture, which models correlated dimensions, and return the components."""
    return _fit_mixture_components(spark, data_dir, full=True)


def gmm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vector to its most probable component of the diagonal mixture from ``gmm_diag_fit``."""
    return _cluster_with_class_count(spark, data_dir, "gmm_diag")


def mixture_posteriors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's most probable component, posterior probability and log density under the stored mixture."""
    model, component_ids = mixture.load_mixture(
        read_table(spark, data_dir, "stored_centers")
    )
    scored = mixture.posteriors(
        inputs.points(spark, data_dir).drop("space"), model, component_ids
    )
    return scored.withColumnsRenamed({"id": "image_id", "component": "center_id"})


def knn_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exact symmetric k-NN graph used for spectral clustering."""
    return neighbours.knn_graph(inputs.points(spark, data_dir)).drop("space")


def approx_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours per vector, with a target recall of 95%."""
    edges = neighbours.nearest_neighbours(
        inputs.points(spark, data_dir), 20, NEIGHBOUR_RECALL
    )
    return edges.select(
        col("src").alias("image_id"),
        "rank",
        col("dst").alias("neighbour_id"),
        "distance",
    )


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's connected component in the k-NN graph and in the mutual k-NN graph."""
    points = inputs.points(spark, data_dir)
    graph_types = explode(lit(["any", "mutual"]))
    edges = neighbours.undirected_edges(neighbours.directed_edges(points)).withColumn(
        "space", graph_types
    )
    with small_batches(spark):
        components = connected_components(
            points.withColumn("space", graph_types),
            edges.filter("space = 'any' OR weight = 1"),
        )
    columns = {
        "component": ("any", "component"),
        "component_size": ("any", "component_size"),
        "mutual_component": ("mutual", "component"),
        "mutual_size": ("mutual", "component_size"),
    }
    return components.groupBy(col("id").alias("image_id")).agg(
        *(
            F.max(when(col("space") == graph, col(value))).alias(name)
            for name, (graph, value) in columns.items()
        )
    )


def spectral_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each vector using the smallest-eigenvalue eigenvectors of the k-NN graph's normalised Laplacian."""
    points = inputs.points(spark, data_dir, "label")
    shapes, k = shapes_and_classes(points)
    embedding = spectral.spectral_embedding(
        neighbours.directed_edges(points, shapes=shapes), k
    )
    return embedding.select(
        "id", "eigenvalues", posexplode("vector").alias("component", "coordinate")
    ).select(
        col("id").alias("image_id"),
        "component",
        get("eigenvalues", "component").alias("eigenvalue"),
        "coordinate",
    )


def spectral_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run spectral clustering on the k-NN graph, which can find clusters of arbitrary shape."""
    points = inputs.points(spark, data_dir, "label")
    shapes, k = shapes_and_classes(points)
    clusters = spectral.spectral_clusters(
        points, [k], recall=GRAPH_RECALL, shapes=shapes
    )
    return clusters.select(col("id").alias("image_id"), "cluster")


def approx_spectral_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate spectral clustering with an anchor graph, in linear time and without a neighbour search."""
    return _cluster_with_class_count(spark, data_dir, "spectral_anchors")


def ward_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every merge of the exact Ward hierarchy; clusters are identified by their minimum image id."""
    merges = ward.ward_tree(inputs.points(spark, data_dir)).filter(
        col("left_id").isNotNull()
    )
    return merges.select(col("id").alias("right_id"), "left_id", "size", "cost")


def ward_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut the exact Ward hierarchy into as many clusters as classes, and return each vector's cluster."""
    points = inputs.points(spark, data_dir, "label")
    cut = ward.cut_tree(ward.ward_tree(points), [class_count(points)])
    assignments = cut.select("id", col("cluster_name").alias("cluster"))
    sizes = assignments.groupBy("cluster").agg(count("*").alias("cluster_size"))
    with_sizes = join_lookup(assignments, sizes, ["cluster"], spread_by=["id"])
    return points.join(with_sizes, "id").select(
        col("id").alias("image_id"), "label", "cluster", "cluster_size"
    )


def approx_ward_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nested clusterings at five values of k from the linear-time approximation of the Ward hierarchy."""
    cuts = ward.cut_tree(
        ward.ward_tree(inputs.points(spark, data_dir), exact=False), SWEEP_COUNTS
    )
    return cuts.select("k", col("id").alias("image_id"), "cluster")


def _cluster_with_class_count(
    spark: SparkSession, data_dir: str, model: str
) -> DataFrame:
    points = inputs.points(spark, data_dir, "label")
    shapes, k = shapes_and_classes(points)
    with VectorBlocks(points, shapes) as blocks:
        return cluster_blocks(blocks, model, [k]).select(
            col("id").alias("image_id"), "cluster"
        )


def _sample_initial_centers(
    spark: SparkSession, data_dir: str, seed_fn: Callable
) -> DataFrame:
    points = inputs.points(spark, data_dir, "label")
    shapes, k = shapes_and_classes(points)
    with VectorBlocks(points, shapes) as blocks:
        seeds_by_start = seed_fn(blocks, seeding.all_starts(blocks, [k], NUM_STARTS))
    rows = [
        (start.number, slot, *seed)
        for start, seeds in seeds_by_start.items()
        for slot, seed in enumerate(zip(seeds.ids, seeds.vectors, seeds.weights))
    ]
    return create_small_dataframe(
        spark,
        rows,
        "start int, slot int, image_id bigint, center array<double>, d2 double",
    )


def _fit_mixture_components(
    spark: SparkSession, data_dir: str, full: bool
) -> DataFrame:
    points = inputs.points(spark, data_dir, "label")
    shapes, k = shapes_and_classes(points)
    with VectorBlocks(points, shapes) as blocks:
        models = mixture.fit_mixtures(blocks, [k], full)
    components = mixture.mixture_table(points, next(iter(models.values()), None))
    return components.select(
        "component", "weight", "mean", "covariance", "n", "log_likelihood"
    )
