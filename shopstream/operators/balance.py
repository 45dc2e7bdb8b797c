"""A small weighted training set that keeps every buyer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows are dealt over this many buckets by their hash; only one bucket is ever sorted.
BUCKET_BITS = 16


def lowest_hashes(rows: DataFrame, hashed: Column, n: int) -> DataFrame:
    """The ``n`` rows with the smallest hashes, or all if there are fewer.

    Rows per bucket of hashes are counted; buckets below the one in which the
    ``n``-th row lies are taken whole, and only that one is sorted.
    """
    dealt = rows.withColumn("_hash", hashed).withColumn("_bucket", F.shiftrightunsigned("_hash", 64 - BUCKET_BITS))
    below, last = 0, None
    for bucket, size in sorted(map(tuple, dealt.groupBy("_bucket").count().collect())):  # 2**BUCKET_BITS rows at most
        if below + size > n:
            last = bucket
            break
        below += size
    if last is None:
        return dealt.drop("_hash", "_bucket")
    names = [name for name in rows.columns]
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy("_hash", *names))
    rest = dealt.where(F.col("_bucket") == last).withColumn("_rank", rank).where(F.col("_rank") <= n - below)
    return dealt.where(F.col("_bucket") < last).select(*names).unionByName(rest.select(*names))


def balanced_sample(features: DataFrame, keys: Sequence[str], seed: int = 0, label: str = "label") -> DataFrame:
    """All rows with label 1 and as many with label 0, with a ``weight`` each.

    Rows with label 0 are drawn by a hash of their ``keys``, which must tell rows apart,
    so every row has the same chance and the same table gives the same draw in any row
    order. Their weight makes up for those not drawn: weighted sums estimate those of the
    whole table without bias. ``features`` is read several times, so pass a stored table.
    """
    sizes = dict(map(tuple, features.groupBy(label).count().collect()))
    buyers, others = sizes.get(1, 0), sizes.get(0, 0)
    drawn = lowest_hashes(features.where(F.col(label) == 0),
                          F.xxhash64(F.lit(seed), *[F.coalesce(F.col(key).cast("string"), F.lit("\0")) for key in keys]), buyers)
    weight = others / min(buyers, others) if buyers and others else 1.0
    return features.where(F.col(label) == 1).withColumn("weight", F.lit(1.0)) \
        .unionByName(drawn.withColumn("weight", F.lit(weight)))
