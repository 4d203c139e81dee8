"""Column expressions over array columns."""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    count,
    lit,
    size,
    sqrt,
    zip_with,
)


def is_valid_vector(vector: Column | str, width: int) -> Column:
    """Check whether the array contains exactly ``width`` values, all finite. Never returns null.

    ``array_contains`` returns null when it finds no match in an array containing a null, so one call rules out
    both NaN and null. Unlike ``forall``, these expressions all support whole-stage codegen.
    """
    all_finite = (
        ~array_contains(vector, lit(math.nan).cast("float"))
        & (array_max(vector) < math.inf)
        & (array_min(vector) > -math.inf)
    )
    return coalesce((size(vector) == width) & all_finite, lit(False))


def norm(vector: Column | str) -> Column:
    """Compute the Euclidean (L2) norm in double precision."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x))


def squared_distance(left: Column | str, right: Column | str) -> Column:
    """Compute the squared Euclidean distance in double precision."""
    differences = zip_with(left, right, lambda a, b: a.cast("double") - b)
    return aggregate(differences, lit(0.0), lambda acc, x: acc + x * x)


def mean_vector(vector: str) -> Column:
    """Aggregate equal-length arrays into their element-wise mean, using map-side partial aggregation."""
    return vector_to_array(Summarizer.mean(array_to_vector(col(vector))))


def vector_moments(vector: str) -> Column:
    """Aggregate arrays into a struct of ``count`` and the element-wise ``mean`` and sample ``variance``."""
    return Summarizer.metrics("count", "mean", "variance").summary(
        array_to_vector(col(vector))
    )


def summed_squared_deviation(vector: str) -> Column:
    """Aggregate equal-length arrays into the sum of squared distances from their mean."""
    variances = vector_to_array(Summarizer.variance(array_to_vector(col(vector))))
    return aggregate(variances, lit(0.0), lambda acc, x: acc + x) * (count("*") - 1)
