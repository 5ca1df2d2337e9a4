"""Mergeable, bounded-size HyperLogLog sketches for approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, hll_sketch_agg, lit

# 2**12 registers: at most about 4 KB per sketch, with a standard error of 1.6%.
REGISTER_BITS = 12


def distinct_sketch(column: Column | str) -> Column:
    """Aggregate the non-null values of a string column into a HyperLogLog sketch."""
    # Spark's sketch skips empty strings, so prefix every value to make sure they are counted.
    return hll_sketch_agg(concat(lit("="), column), REGISTER_BITS)
