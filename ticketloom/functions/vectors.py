"""Column expressions for embeddings, which are stored as floats and computed in double precision."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    array_size,
    concat_ws,
    greatest,
    isnull,
    lit,
    negative,
    sqrt,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

# Default embedding dimension, unless overridden by the session or the caller.
DIMENSION = 64

# Round similarities to this many decimals so that floating-point noise does not break ties.
SIMILARITY_DECIMALS = 12


def squared_norm(vector: Column | str) -> Column:
    """Return the squared L2 norm of the vector."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def is_finite(vector: Column | str) -> Column:
    """Check that no element is null, NaN or infinite. Null and empty vectors also pass."""
    # array_contains returns null when there is no match and the array contains a null.
    has_no_null_or_nan = array_contains(vector, float("nan")).eqNullSafe(False)
    return isnull(vector) | (
        has_no_null_or_nan & ~_max_abs(vector).eqNullSafe(float("inf"))
    )


def is_zero(vector: Column | str) -> Column:
    """Check whether a finite vector is non-empty and contains only zeros."""
    return _max_abs(vector).eqNullSafe(0.0)


def is_valid_vector(vector: Column | str, dimension: int) -> Column:
    """Check that the vector has ``dimension`` finite elements that are not all zero."""
    return (
        array_size(vector).eqNullSafe(dimension) & is_finite(vector) & ~is_zero(vector)
    )


def unit_vector(vector: Column | str) -> Column:
    """Normalize a valid vector to unit length."""
    norm_array = array(sqrt(squared_norm(vector)))
    return transform(norm_array, lambda norm: transform(vector, lambda x: x / norm))[0]


def cosine_similarity(a: Column | str, b: Column | str) -> Column:
    """Return the row-wise cosine of two valid vectors. For many pairs, see ``similarity``."""
    products = zip_with(a, b, lambda x, y: x.cast("double") * y)
    dot = aggregate(products, lit(0.0), lambda acc, x: acc + x)
    return F.round(
        try_divide(dot, sqrt(squared_norm(a) * squared_norm(b))), SIMILARITY_DECIMALS
    )


def fingerprint(*columns: Column | str) -> Column:
    """Return a 128-bit hash string, used to find duplicates without shuffling on whole vectors."""
    hashes = (F.hex(xxhash64(lit(seed), *columns)) for seed in (1, 2))
    return concat_ws("-", *hashes)


def _max_abs(vector: Column | str) -> Column:
    return greatest(array_max(vector), negative(array_min(vector)))
