"""Approximate distinct counts using compact, mergeable HyperLogLog sketches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers give a standard error of 0.8%. Low-cardinality sketches stay small and exact.
_REGISTER_BITS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values of any type, including empty strings, into a sketch."""
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _REGISTER_BITS
    )


def distinct_estimate(value: Column) -> Column:
    """Estimate the number of distinct values in a group."""
    return F.hll_sketch_estimate(distinct_sketch(value))


def merged_estimate(sketch: Column) -> Column:
    """Merge a group's sketches and estimate the distinct count of their union."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch, allowDifferentLgConfigK=True))
