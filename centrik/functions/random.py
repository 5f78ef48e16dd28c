"""Keyed random draws.

`F.rand(seed)` depends on how rows fall into partitions, so a re-run on a
different cluster layout would draw different values. Every draw here is a
pure function of (seed, purpose, keys): a 64-bit xxhash of those values,
turned into a double in (0, 1). Each use passes its own `purpose` string so
that draws for different jobs are independent.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def _key(seed, purpose: str, keys) -> list[Column]:
    seed_col = seed if isinstance(seed, Column) else F.lit(int(seed)).cast("long")
    cols = [seed_col, F.lit(purpose)]
    for k in keys:
        cols.append(k if isinstance(k, Column) else F.lit(k))
    return cols


def uniform(seed, purpose: str, *keys) -> Column:
    """A double strictly inside (0, 1), uniform on a 2^-53 grid."""
    h = F.xxhash64(*_key(seed, purpose, keys))
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def normal(seed, purpose: str, *keys) -> Column:
    """A standard normal draw by the Box-Muller transform of two keyed uniforms."""
    u1 = uniform(seed, purpose + "/r", *keys)
    u2 = uniform(seed, purpose + "/a", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
