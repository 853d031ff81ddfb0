"""Splitting hot join keys.

One athlete (or result, or topic partition) may hold a third of all rows.
A shuffle join sends all rows of a key to one task; for keys holding a
large share, the rows are spread over ``salts`` tasks instead:

* ``hot_keys`` finds keys whose row share is at least ``min_share``. There
  can be at most ``1 / min_share`` of them, so the result has a proven size
  bound and is safe to broadcast; it is stored once with ``checkpoint()``.
* ``salt_rows`` gives each row of a hot key a salt in ``[0, salts)`` from a
  hash of columns that identify the row (deterministic, so a replayed
  micro-batch is salted the same way); other rows get salt 0.
* ``replicate_hot`` copies the other side's rows of hot keys once per salt.

Joining on (key, salt) then gives exactly the pairs of the plain join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestats.session import checkpoint_root

SALT = "_salt"
DEFAULT_SHARE = 0.001
DEFAULT_SALTS = 32


def hot_keys(df: DataFrame, key: str, min_share: float = DEFAULT_SHARE) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows (non-null keys);
    at most ``1 / min_share`` rows, computed with partial aggregation.

    The list is computed once and stored with ``checkpoint()`` in the
    shared checkpoint folder, so a plan that uses it on both join sides,
    and every micro-batch of a stream that salts with it, reads the stored
    keys instead of aggregating ``df`` again.
    """
    checkpoint_root(df.sparkSession)
    keyed = df.filter(F.col(key).isNotNull())
    total = keyed.count()
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.filter(F.col("_rows") >= F.lit(max(total * min_share, 1.0))).select(key).checkpoint()


def salt_rows(df: DataFrame, key: str, hot: DataFrame, salts: int,
              by: list[str]) -> DataFrame:
    """Add ``_salt``: a hash of ``by`` modulo ``salts`` for hot keys, else 0. Null
    keys match nothing, so they are spread too, for outer joins."""
    flagged = df.join(F.broadcast(hot.withColumn("_hot", F.lit(True))), key, "left")
    salt = F.when(F.col("_hot") | F.col(key).isNull(), F.pmod(F.xxhash64(*by), F.lit(salts))).otherwise(F.lit(0))
    return flagged.withColumn(SALT, salt.cast("int")).drop("_hot")


def replicate_hot(df: DataFrame, key: str, hot: DataFrame, salts: int) -> DataFrame:
    """Add ``_salt``: every salt for rows of hot keys, 0 for the others."""
    flagged = df.join(F.broadcast(hot.withColumn("_hot", F.lit(True))), key, "left")
    all_salts = F.sequence(F.lit(0), F.lit(salts - 1))
    return (flagged.withColumn(SALT, F.explode(F.when(F.col("_hot"), all_salts)
                                              .otherwise(F.array(F.lit(0)))))
            .drop("_hot"))
