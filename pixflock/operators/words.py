"""Bag of visual words: fit a vocabulary on all keypoints and compute a word histogram for each image.

A keypoint table has the image key, the keypoint index ``kp`` and its ``descriptor``. Keypoints remain
separate rows until they are aggregated by word, so an image with many keypoints does not cause skew.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    lit,
    map_from_entries,
    struct,
    transform,
    try_element_at,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from pixflock.bounded import broadcast_model
from pixflock.functions.descriptors import HISTOGRAM_EPSILON
from pixflock.functions.distances import nearest_center
from pixflock.functions.sift import DESCRIPTOR_WIDTH
from pixflock.functions.vectors import is_valid_vector
from pixflock.operators.centers import Centers, assign_clusters
from pixflock.operators.kmeans import StoppingCriteria, fit_kmeans
from pixflock.operators.points import DEFAULT_SEED, DEFAULT_SPACE, Shape, VectorBlocks
from pixflock.operators.seeding import seed_greedy
from pixflock.tasks import columns_of, slice_by_bytes, map_batches

VOCABULARY_SIZE = 200
COLOR_WEIGHT = 2.0
# The vocabulary only quantises descriptors, so stop once an iteration reduces the error by less than 0.5%.
VOCABULARY_STOP = StoppingCriteria(min_gain=0.005)


def filter_valid_keypoints(
    keypoints: DataFrame, key: str, width: int = DESCRIPTOR_WIDTH
) -> DataFrame:
    """Return the deduplicated keypoints whose descriptor has exactly ``width`` finite values."""
    return (
        keypoints.filter(is_valid_vector("descriptor", width))
        .select(key, "kp", "descriptor")
        .dropDuplicates([key, "kp"])
    )


def byte_keypoints(packed: DataFrame, key: str) -> DataFrame:
    """Explode a packed ``keypoints`` column into a keypoint table with a binary ``descriptor``, one byte per value."""

    def unpack(batches):
        for batch in slice_by_bytes(batches):
            blobs = batch["keypoints"].to_pylist()
            image_indices = np.arange(len(batch)).repeat(
                [len(blob) // DESCRIPTOR_WIDTH for blob in blobs]
            )
            buffers = [None, pa.py_buffer(b"".join(blobs))]
            yield {
                key: batch[key].take(image_indices),
                "kp": np.arange(len(image_indices))
                - image_indices.searchsorted(image_indices),
                "descriptor": pa.Array.from_buffers(
                    pa.binary(DESCRIPTOR_WIDTH), len(image_indices), buffers
                ).cast(pa.binary()),
            }

    schema = f"{packed.select(key).schema.toDDL()}, kp bigint, descriptor binary"
    return map_batches(packed.select(key, "keypoints"), unpack, schema)


def visual_vocabulary(
    keypoints: DataFrame,
    key: str,
    size: int = VOCABULARY_SIZE,
    n_init: int = 5,
    seed: int = DEFAULT_SEED,
    stop: StoppingCriteria = VOCABULARY_STOP,
) -> Centers:
    """Fit ``size`` visual words with k-means, or fewer if there are not enough distinct descriptors.

    Accepts the output of :func:`filter_valid_keypoints` or :func:`byte_keypoints`.
    Pass ``stop=StoppingCriteria()`` to run to full convergence.
    """
    points = keypoints.select(
        lit(DEFAULT_SPACE).alias("space"),
        xxhash64(key, "kp").alias("id"),
        col("descriptor").alias("vector"),
    )
    shapes = None
    if points.schema["vector"].dataType == BinaryType():
        shapes = (
            {DEFAULT_SPACE: Shape(n_rows, DESCRIPTOR_WIDTH)}
            if (n_rows := points.count())
            else {}
        )
    with VectorBlocks(points, shapes) as blocks:
        model = fit_kmeans(blocks, [size], n_init, seed_greedy, stop, seed).get(
            (DEFAULT_SPACE, size)
        )
    return Centers.numbered(
        np.unique(model.centers, axis=0) if model else np.zeros((0, DESCRIPTOR_WIDTH))
    )


def bag_of_words(
    images: DataFrame, keypoints: DataFrame, words: Centers, key: str
) -> DataFrame:
    """Add ``n_keypoints`` and ``words``, the fraction of keypoints nearest to each word, to every row of ``images``.

    Invalid and duplicate keypoints are ignored.
    """
    width = words.matrix.shape[1] if len(words.ids) else -1
    valid_keypoints = keypoints.filter(is_valid_vector("descriptor", width)).select(
        key, "kp", "descriptor"
    )
    # Deduplicate only after mapping descriptors to words, to keep the shuffled rows small.
    word_counts = (
        assign_clusters(valid_keypoints, Centers.numbered(words.matrix), "descriptor")
        .groupBy(key, col("center_id").cast("int").alias("word"))
        .agg(count_distinct("kp").alias("n"))
        .groupBy(key)
        .agg(
            F.sum("n").alias("n_keypoints"),
            map_from_entries(collect_list(struct("word", "n"))).alias("words"),
        )
    )
    n_keypoints = coalesce("n_keypoints", lit(0))
    frequencies = transform(
        array_repeat(lit(0), len(words.ids)),
        lambda zero, word: coalesce(try_element_at("words", word), zero)
        / (n_keypoints + HISTOGRAM_EPSILON),
    )
    return images.join(word_counts, key, "left").withColumns(
        {"n_keypoints": n_keypoints, "words": frequencies}
    )


def bag_of_packed_words(images: DataFrame, words: Centers, size: int) -> DataFrame:
    """Replace the packed ``keypoints`` column with a ``words`` histogram, without a shuffle.

    Histograms are zero-padded if the vocabulary has fewer than ``size`` words.
    """
    broadcast_vocabulary = broadcast_model(images.sparkSession, words.matrix)

    def compute_histogram(packed: bytes) -> np.ndarray:
        if not len(broadcast_vocabulary.value):
            return np.zeros(size)
        descriptors = (
            np.frombuffer(packed, np.uint8)
            .reshape(-1, DESCRIPTOR_WIDTH)
            .astype(np.float64)
        )
        nearest, _ = nearest_center(descriptors, broadcast_vocabulary.value)
        return np.bincount(nearest, minlength=size) / (len(nearest) + HISTOGRAM_EPSILON)

    def add_histograms(batches):
        for batch in slice_by_bytes(batches):
            yield columns_of(batch) | {
                "words": [
                    compute_histogram(packed)
                    for packed in batch["keypoints"].to_pylist()
                ]
            }

    return map_batches(
        images,
        add_histograms,
        f"{images.drop('keypoints').schema.toDDL()}, words array<double>",
    )


def sift_color_descriptor(
    colors: DataFrame, keypoints: DataFrame, words: Centers, key: str
) -> DataFrame:
    """Prepend each image's bag of words to its colour histogram ``vector``, which is scaled by ``COLOR_WEIGHT``."""
    return with_colors(bag_of_words(colors, keypoints, words, key).drop("n_keypoints"))


def with_colors(histograms: DataFrame) -> DataFrame:
    """Concatenate ``words`` and the weighted colour histogram ``vector`` into a single ``vector``."""
    weighted_colors = transform("vector", lambda frequency: frequency * COLOR_WEIGHT)
    return histograms.withColumn("vector", concat("words", weighted_colors)).drop(
        "words"
    )
