"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocam.session import scratch_path


def stored(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write `df` as Parquet to a new folder of the shared checkpoint root and
    read it back. Later steps then start from files that every executor sees,
    so a lost executor costs only the tasks it was running."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


# Bits of the id filter: 1 MB at most, whatever the number of ids.
FILTER_BITS = 1 << 23


def possibly_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The `rows` whose `id` may be one of `ids` (column `id`), by a bitmap of
    fixed size that every task holds. A few others can pass, so a join follows;
    what it saves is shuffling the rows that have no partner."""
    place = F.col("id").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    bitmap = ids.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    position = F.bitmap_bit_position(place)
    octet = F.conv(F.hex(F.substring("bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    met = F.getbit(octet, (position % 8).cast("int"))
    kept = rows.withColumn("bucket", F.bitmap_bucket_number(place)).join(F.broadcast(bitmap), "bucket").where(met == 1)
    return kept.select(rows.columns)
