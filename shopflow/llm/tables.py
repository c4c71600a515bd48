"""Working tables on shared storage, and totals that run over a whole table in many tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from shopflow.session import fresh_work_dir

# What counts as white space between words: space, tab, line feed, vertical tab, form feed, return.
WORD = r"[^\x20\x09-\x0D]+"

# How many bytes of rows go to a Python worker at once, and the session's setting for it.
BATCH_BYTES = 3_900_000
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the session's shared work folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs its own tasks only and nothing upstream runs twice.
    """
    path = fresh_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: T.StructType | str) -> DataFrame:
    """``df.mapInArrow`` with batches of a few megabytes, however long the rows are.

    By default a batch can hold 64 MB, several times over: in the executor's buffers,
    which it hardly gives back, and in the Python worker, which stays for later tasks.
    Spark reads the limit when the job runs, so it is set for the session; a limit that
    the session already has stands.
    """
    if df.sparkSession.conf.get(BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_SETTING, str(BATCH_BYTES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in function(batches):
            yield batch
            del batch
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def slices(spark: SparkSession) -> int:
    """Into how many parts a whole table is cut when its rows are put in order."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def unit_interval(hashed: Column) -> Column:
    """A 64-bit hash as a double in [0, 1)."""
    return F.shiftrightunsigned(hashed, 11) / F.lit(float(1 << 53))


def group_key(name: str) -> Column:
    """The column as text that is never null, so that null forms a group of its own in joins."""
    return F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit("null"))


def with_running_total(df: DataFrame, value: str, position: str, ties: Sequence[str] = (), group: Sequence[str] = ()) -> DataFrame:
    """Add ``before``, the sum of ``value`` over the group's earlier rows, and ``total``, the group's sum.

    Rows are ordered by ``position``, a double in [0, 1), then by ``ties``.  Each
    group is cut into slices by position: the slices are summed first, and every
    task then orders the rows of single slices only, however large the group is.
    Without ``group`` the whole table is one group.
    """
    n = slices(df.sparkSession)
    sliced = df.withColumn("slice", F.least(F.floor(F.col(position) * n), F.lit(n - 1)).cast("int"))
    keys = [*group, "slice"]
    earlier = Window.partitionBy(*group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sliced.groupBy(*keys)
        .agg(F.sum(value).alias("slice_sum"))
        .select(
            *keys,
            F.coalesce(F.sum("slice_sum").over(earlier), F.lit(0)).alias("slice_start"),
            F.sum("slice_sum").over(Window.partitionBy(*group)).alias("total"),
        )
    )
    inside = Window.partitionBy(*keys).orderBy(position, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (
        sliced.join(starts, keys)
        .withColumn("before", F.col("slice_start") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("slice", "slice_start")
    )


def like_schema(df: DataFrame, **more: T.DataType) -> T.StructType:
    """The schema of ``df`` with further nullable fields at its end."""
    return T.StructType([*df.schema.fields, *(T.StructField(k, v) for k, v in more.items())])
