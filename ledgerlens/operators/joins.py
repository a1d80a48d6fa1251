"""Joining a large fact table to a dimension that is unique on its key.

The dimension is broadcast only after its row count has been checked against
a bound.  Beyond the bound the join shuffles, and because one key (a best
selling product, say) may hold a large share of the fact rows, the fact side
is salted: each fact row gets a salt from a hash of its own columns, and the
dimension is repeated once per salt value.  A hot key is then spread over
``salt_buckets`` tasks instead of one.  The salt is a hash, not a random
number, so a recomputed task after an executor loss routes every row exactly
as before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension that is shipped to every executor.
MAX_BROADCAST_ROWS = 1_000_000
SALT_BUCKETS = 32


def join_dimension(fact: DataFrame, dim: DataFrame, keys: Sequence[str], how: str = "left",
                   max_broadcast_rows: int = MAX_BROADCAST_ROWS,
                   salt_buckets: int = SALT_BUCKETS,
                   salt_columns: Sequence[str] | None = None) -> DataFrame:
    """Join ``fact`` to ``dim`` (unique on ``keys``) without skew.

    ``how`` is ``left`` or ``inner``; the fact row count is unchanged by a
    left join.  The dimension is read twice, to count and to join it, so pass
    a written table when it is costly to compute.  ``salt_columns`` choose the fact columns hashed for the salt
    (all columns by default).
    """
    keys = list(keys)
    if dim.count() <= max_broadcast_rows:
        return fact.join(F.broadcast(dim), keys, how)
    salt_cols = list(salt_columns or fact.columns)
    salted_fact = fact.withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salt_buckets)).cast("int"))
    repeated_dim = dim.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_fact.join(repeated_dim, keys + ["_salt"], how).drop("_salt")
