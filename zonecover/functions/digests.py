"""Hash digests for values and sets that would be expensive to shuffle or collect.

Digests are 128 bits, so the probability of any collision among 10^12 of them is below 10^-14.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

_SEEDS = (1, 2)


def value_digest(*cols: Column) -> Column:
    """Hash the given columns into one digest per row."""
    return F.concat_ws(":", *(F.hex(F.xxhash64(F.lit(seed), *cols)) for seed in _SEEDS))


def set_digest(col_name: str, window: WindowSpec | None = None) -> Column:
    """Aggregate a group's values, which must be distinct, into an order-independent digest."""
    hashes = (F.bit_xor(F.xxhash64(F.lit(seed), col_name)) for seed in _SEEDS)
    return F.concat_ws(":", *(F.hex(h.over(window) if window else h) for h in hashes))
