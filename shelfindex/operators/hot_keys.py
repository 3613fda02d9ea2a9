"""Salted joins of a master or model table to data that may be arbitrarily skewed by store, product or word.

Adaptive query execution splits a skewed partition only after the shuffle write, and by default not at all if that
would add an exchange. Here hot keys are detected first and salted, so no skewed partition is ever written.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shelfindex.operators.lookups import has_small_sources
from shelfindex.storage.scratch import materialize, scratch_scope

# Salt buckets (slots) hash to arbitrary partitions. Making them this much smaller than a partition balances the load.
_SLOTS_PER_PARTITION = 4
_HASH, _SLOT = "_key_hash", "_key_slot"


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    salt_cols: Sequence[str],
    how: str,
) -> DataFrame:
    """Run a skew-resistant ``df.join(lookup, key, how)``, for an inner join or any kind of left join.

    ``lookup`` must be a stored table, or derived from stored tables that bound its size. If these are small it is
    broadcast. Otherwise an extra pass over the key columns of ``df`` detects the hot keys, including null.
    Hot keys are salted with a hash of ``salt_cols``, and only their rows in ``lookup`` are replicated.
    ``salt_cols`` must vary within a key and be deterministic across task retries, which rules out sums of doubles.
    """
    if has_small_sources(lookup):
        return df.join(broadcast(lookup), list(key), how)
    # Cast first, because equal values of different types hash differently.
    key_hash = xxhash64(*(col(name).try_cast(df.schema[name].dataType) for name in key))
    df, lookup = df.withColumn(_HASH, key_hash), lookup.withColumn(_HASH, key_hash)
    n_salts = _slot_count(df)
    salted = df.withColumn(_SLOT, pmod(xxhash64(*salt_cols), n_salts).cast("int"))
    replicated = lookup.withColumn(_SLOT, explode(sequence(lit(0), n_salts - 1)))
    return (
        salted.drop(_HASH).join(replicated.drop(_HASH), [*key, _SLOT], how).drop(_SLOT)
    )


def _slot_count(df: DataFrame) -> Column:
    """Return the number of salt buckets for each row's key, always a power of two.

    Fewer than ``n_buckets`` keys can exceed the bucket size, which bounds what is collected to the driver.
    """
    spark, by_n_salts = df.sparkSession, {}
    n_buckets = _SLOTS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    with scratch_scope(spark):
        counts = materialize(df.groupBy(_HASH).count())
        bucket_size = math.ceil(
            (counts.agg(F.sum("count")).first()[0] or 0) / n_buckets
        )
        for key_hash, count in counts.filter(col("count") > bucket_size).collect():
            by_n_salts.setdefault(
                2 ** math.ceil(math.log2(count / bucket_size)), []
            ).append(str(key_hash))
    cases = (
        when(expr(f"{_HASH} IN ({', '.join(hashes)})"), n_salts)
        for n_salts, hashes in by_n_salts.items()
    )
    return coalesce(*cases, lit(1))
