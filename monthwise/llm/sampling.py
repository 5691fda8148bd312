"""Bounded samples that do not depend on the order of rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def drawn(key: str, most: int, total: int, seed: int) -> Column:
    """Whether a row is among about ``most`` of ``total``, by a hash of its key.

    Each row decides for itself, so drawing needs no sorting and nothing but
    the sample ever travels. All rows are drawn if there are no more.
    """
    steps = 1 << 40
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(steps)) < F.lit(steps * most // max(most, total))
