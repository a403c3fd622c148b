"""Shuffling a corpus into training shards by a two-pass external shuffle.

Pass one scatters rows into buckets by a seeded hash; the number of buckets
follows from the corpus size, so that each fits a task's memory. Pass two
shuffles each bucket (Fisher-Yates, seeded) and writes it. The buckets laid
end to end are one random order of the corpus, which is cut into shards whose
row counts differ by at most one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxframe.operators._shipping import ship_by_value
from voxframe.session import checkpoint_dir, run_folder

BUCKET_BYTES = 16 * 1024 * 1024
SEED = 20_240_601
#: Names of the 128-bit hash of a whole row.
ROW_KEYS = ("_key_1", "_key_2")
#: Repeats that one task writes out together.
_RUN = 1000


def _shuffle_bucket(seed: int):
    def shuffled(bucket: pa.Table) -> pa.Table:
        """Fisher-Yates over the rows, put in a fixed order first so that retries agree."""
        rows = bucket.sort_by([(name, "ascending") for name in (*ROW_KEYS, "_copy")])
        number = rows["_bucket"][0].as_py()
        order = np.random.Generator(np.random.PCG64([seed, number])).permutation(len(rows))
        places = np.arange(len(rows), dtype=np.int64) + rows["_offset"][0].as_py()
        return pa.table({"row": rows["row"].take(pa.array(order)), "place": pa.array(places)})

    return shuffled


def _number_repeats(rows: DataFrame, bucket_bytes: int) -> DataFrame:
    """Adds ``_copy``, which tells apart the repeats of rows that would otherwise fill a bucket.

    Such rows are counted and written out anew, so it matters not which of
    the equal rows is which. There are fewer such rows than buckets, so their
    keys may be broadcast, like the buckets' offsets.
    """
    hot = (rows.groupBy(*ROW_KEYS).agg(F.count(F.lit(1)).alias("_n"), F.max("_bytes").alias("_bytes"))
           .where((F.col("_n") > 1) & (F.col("_n") * F.col("_bytes") > bucket_bytes))
           .select(*ROW_KEYS).checkpoint())
    single = rows.join(F.broadcast(hot), list(ROW_KEYS), "left_anti")
    counted = (rows.join(F.broadcast(hot), list(ROW_KEYS), "left_semi").groupBy(*ROW_KEYS)
               .agg(F.first("row").alias("row"), F.count(F.lit(1)).alias("_n")))
    runs = counted.withColumn("_from", F.explode(F.sequence(F.lit(0), F.col("_n") - 1, F.lit(_RUN).cast("long"))))
    numbers = F.sequence("_from", F.least(F.col("_from") + _RUN, F.col("_n")) - 1)
    repeated = runs.repartition(*ROW_KEYS, "_from").withColumn("_copy", F.explode(numbers))
    columns = ["row", *ROW_KEYS, "_copy"]
    return single.withColumn("_copy", F.lit(0).cast("long")).select(columns).unionAll(repeated.select(columns))


def write_shards(df: DataFrame, n_shards: int, text_col: str = "text", seed: int = SEED,
                 bucket_bytes: int = BUCKET_BYTES, folder: str | None = None) -> DataFrame:
    """Write ``df`` as shuffled shards and read them back.

    The result has ``row`` (the input row, whatever its columns are called),
    ``shard`` (0 to ``n_shards - 1``) and ``slot`` (its place in the shard,
    gapless from 0). The files lie in one folder per shard under ``folder``,
    by default a new one in the shared work folder. Rows are dealt by a hash of
    all their columns but maps. Null ids and texts and copies are rows like any
    others, and a row that is repeated very often is dealt over all buckets.
    An empty table gives an empty result with the same columns.
    """
    ship_by_value()
    spark = df.sparkSession
    checkpoint_dir(spark)
    hashed = [df[f"`{f.name}`"] for f in df.schema if "map<" not in f.dataType.simpleString()]
    keys = {name: F.xxhash64(F.lit(seed + k), *hashed) for k, name in enumerate(ROW_KEYS)}
    row_bytes = F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)) + 64
    total = df.agg(F.sum(row_bytes.cast("long"))).first()[0] or 0
    n_buckets = max(1, -(-total // bucket_bytes))
    rows = df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row"),
                     *[key.alias(name) for name, key in keys.items()], row_bytes.cast("long").alias("_bytes"))
    scattered = _number_repeats(rows, bucket_bytes).withColumn(
        "_bucket", F.pmod(F.xxhash64(ROW_KEYS[0], "_copy"), F.lit(n_buckets)))
    # One number per bucket comes to the driver: a few bytes for each bucket_bytes of corpus.
    counts = scattered.groupBy("_bucket").count().toPandas().sort_values("_bucket")
    n_rows = int(counts["count"].sum())
    starts = counts["count"].cumsum() - counts["count"]
    offsets = spark.createDataFrame(pd.DataFrame({"_bucket": counts["_bucket"].astype("int64"),
                                                  "_offset": starts.astype("int64")}),
                                    "_bucket long, _offset long")
    schema = T.StructType([scattered.schema["row"], T.StructField("place", T.LongType())])
    placed = (scattered.join(F.broadcast(offsets), "_bucket").groupBy("_bucket")
              .applyInArrow(_shuffle_bucket(seed), schema))
    # Whole-number arithmetic: places run to billions, where doubles would round.
    shard = F.expr(f"cast(place * {n_shards} div {max(1, n_rows)} as int)")
    first = F.expr(f"(shard * {n_rows}L + {n_shards - 1}) div {n_shards}")
    target = folder or run_folder(spark, "shards")
    (placed.withColumn("shard", shard).withColumn("slot", F.col("place") - first).drop("place")
     .write.partitionBy("shard").parquet(target))
    saved = T.StructType([schema["row"], T.StructField("slot", T.LongType()), T.StructField("shard", T.IntegerType())])
    return spark.read.schema(saved).parquet(target).select("row", "shard", "slot")
