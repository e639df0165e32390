"""Equi-joins of a large fact side with a dimension, safe against hot keys.

One business may hold a tenth of all reviews, one listing several percent of
lodging reviews.  A shuffle join sends every row of a key to one task, so a
hot key makes one straggler.  ``skewed_join``:

1. broadcasts the dimension when Catalyst's size estimate is within the
   limit: no shuffle of the fact side at all;
2. otherwise samples the fact side's key column, takes the few keys that hold
   at least ``hot_share`` of the sample (at most ``max_hot``, so the list is
   bounded), joins the rows of those keys against a broadcast of just their
   dimension rows, and shuffle-joins the rest, where no key is hot any more.

Adaptive execution's skew-join split still applies to the shuffled part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapmap.session import BROADCAST_LIMIT_BYTES, estimated_bytes


def hot_keys(df: DataFrame, key: str, fraction: float = 0.01, hot_share: float = 0.01,
             max_hot: int = 64, seed: int = 17) -> list:
    """Keys holding at least ``hot_share`` of a ``fraction`` sample of ``df`` (most frequent first)."""
    counts = df.select(key).where(F.col(key).isNotNull()).sample(False, fraction, seed).groupBy(key).count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    if total == 0:
        return []
    threshold = max(2, hot_share * total)
    hot = counts.where(F.col("count") >= threshold).orderBy(F.desc("count")).limit(max_hot)
    return [r[key] for r in hot.collect()]


def skewed_join(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                limit: int = BROADCAST_LIMIT_BYTES, hot_limit: int = BROADCAST_LIMIT_BYTES,
                **sampling) -> DataFrame:
    """``big.join(small, key, how)`` for ``how`` in inner / left / left_semi / left_anti, hot keys split off.

    ``limit`` bounds the whole dimension for a broadcast; ``hot_limit`` bounds
    the dimension rows of the hot keys (a handful of rows for a dimension
    unique on ``key``).
    """
    if estimated_bytes(small) <= limit:
        return big.join(F.broadcast(small), key, how)
    hot = hot_keys(big, key, **sampling)
    if not hot:
        return big.join(small, key, how)
    is_hot = F.col(key).isin(*hot)
    hot_dim = small.where(is_hot)
    if estimated_bytes(hot_dim) > hot_limit:
        return big.join(small, key, how)
    hot_part = big.where(is_hot).join(F.broadcast(hot_dim), key, how)
    cold_part = big.where(~is_hot | F.col(key).isNull()).join(small.where(~is_hot), key, how)
    return hot_part.unionByName(cold_part)
