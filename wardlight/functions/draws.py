"""Deterministic pseudorandom values derived from a seed and a key."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEX_DIGITS = 13


def deterministic_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniform value in [0, 1) derived from the MD5 digest of `seed:key:...`.

    The result is independent of row order, partitioning and task retries. An ID produces the same
    value whether stored as a string or a number, and any SQL engine can reproduce it.
    """
    digest = F.md5(F.concat_ws(":", F.lit(seed), *keys))
    return (
        F.conv(F.substring(digest, 1, _HEX_DIGITS), 16, 10).cast("long")
        / 16.0**_HEX_DIGITS
    )
