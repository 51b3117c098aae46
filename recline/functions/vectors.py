"""Expressions over factor vectors stored as ``array<float>``."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def has_nan(features: Column) -> Column:
    """True when any element of the vector is NaN (such vectors count as absent).

    Spark compares NaN equal to NaN, so a membership test finds it without a
    lambda, which keeps the expression in generated code.
    """
    return F.array_contains(features, F.lit(float("nan")).cast("float"))


def usable(features: Column) -> Column:
    """True for a present vector without NaN elements."""
    return features.isNotNull() & ~has_nan(features)


def set_places(flags: np.ndarray) -> np.ndarray:
    """``np.flatnonzero`` for flags of which very few are set."""
    packed = np.packbits(flags)
    some = np.flatnonzero(packed)
    byte, bit = np.nonzero(np.unpackbits(packed[some]).reshape(-1, 8))
    return some[byte] * 8 + bit


def single_error(size: int, reach: np.ndarray) -> np.ndarray:
    """How far a dot product in single precision may be off; ``reach`` is the product of the vectors' lengths."""
    return (size + 4) * 2.0 ** -24 * reach + 1e-37
