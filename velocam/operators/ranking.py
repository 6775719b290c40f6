"""Prefix computations along an order without a one-task window.

A window over a whole file or topic puts all its rows into one task. Here the
order is cut into chunks: a tiny table of per-chunk totals gets the prefix by
a window over chunks, and rows only need a window inside their own chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def chunked_rank(df: DataFrame, group: str, order: str, chunk_size: int, name: str) -> DataFrame:
    """Add `name` = 1-based rank of each row by `order` (a distinct integer
    per row of a group) within `group`."""
    chunk = F.floor(F.col(order) / F.lit(chunk_size))
    with_chunk = df.withColumn("_chunk", chunk)
    totals = with_chunk.groupBy(group, "_chunk").agg(F.count("*").alias("_n"))
    w_chunks = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_before", F.coalesce(F.sum("_n").over(w_chunks), F.lit(0))).drop("_n")
    w_rows = Window.partitionBy(group, "_chunk").orderBy(order)
    return (
        with_chunk.join(offsets, [group, "_chunk"])
        .withColumn(name, (F.col("_before") + F.row_number().over(w_rows)).cast("int"))
        .drop("_chunk", "_before")
    )


def rank_by_chunk(df: DataFrame, chunk: Column, order: list[str], name: str) -> DataFrame:
    """Add `name` = 1-based rank of each row by `order` over the whole table.
    `chunk` must grow with `order`; only its totals are ranked in one task."""
    with_chunk = df.withColumn("_chunk", F.coalesce(chunk, F.lit(-1)))
    totals = with_chunk.groupBy("_chunk").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(F.lit(0)).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_chunk", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    rank = F.row_number().over(Window.partitionBy("_chunk").orderBy(*order))
    return with_chunk.join(offsets, "_chunk").withColumn(name, F.col("_before") + rank).drop("_chunk", "_before")


def chunked_running_max_before(
    df: DataFrame, group: str, chunk_col: str, order: list[str], value: str, name: str
) -> DataFrame:
    """Add `name` = max of `value` over earlier rows of the group (by `order`),
    null for the first row. `chunk_col` must grow with `order`."""
    totals = df.groupBy(group, chunk_col).agg(F.max(value).alias("_cmax"))
    w_chunks = Window.partitionBy(group).orderBy(chunk_col).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.withColumn("_carry", F.max("_cmax").over(w_chunks)).drop("_cmax")
    w_rows = Window.partitionBy(group, chunk_col).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.join(carry, [group, chunk_col])
        .withColumn(name, F.greatest(F.col("_carry"), F.max(value).over(w_rows)))
        .drop("_carry")
    )
