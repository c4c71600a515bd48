"""Repairing an append-only count folder in which retried batches were written twice.

Two writes are copies if stream, batch id and the set of their rows agree.  A write's
rows are boiled down to a fingerprint that does not depend on their order: their
number and two sums of hashes.  So writes are compared by one short row each, however
many keys they hold.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.session import fresh_work_dir
from shopflow.sources.tables import read_count_files

WRITE = ["file_path", "stream", "batch_id"]
ROW = ["country", "product_category", "total"]


def find_copies(counts: DataFrame) -> DataFrame:
    """Every write of the folder (``file_path``, ``stream``, ``batch_id``) with the file that ``stays`` for it.

    Of copies, the write with the earliest ``written_at`` stays, then the one with the smallest path.
    """
    # Hashes skip nulls, so each value is hashed with whether it is there.
    values = [c for name in ROW for c in (F.col(name).isNull(), F.col(name))]
    hashes = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)")).alias(f"hash_{seed}") for seed in (1, 2)]
    written = counts.groupBy(*WRITE, *ROW).agg(F.min("written_at").alias("written_at"))
    writes = written.groupBy(*WRITE).agg(F.count("*").alias("rows"), *hashes, F.min("written_at").alias("written_at"))
    same = ["stream", "batch_id", "rows", "hash_1", "hash_2"]
    first = writes.groupBy(*same).agg(F.min(F.struct("written_at", "file_path"))["file_path"].alias("stays"))
    return writes.join(first, same).select(*WRITE, "stays")


def repair_counts(counts: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the repaired counts and the list of dropped writes below ``folder``, and return both.

    The input stays as it is.  Repairing the result again drops nothing.
    """
    spark, writes = counts.sparkSession, find_copies(counts)
    kept, dropped = os.path.join(folder, "counts"), os.path.join(folder, "dropped")
    writes.where(F.col("file_path") != F.col("stays")).write.parquet(dropped)
    gone = spark.read.parquet(dropped)
    counts.join(gone.select(*WRITE), WRITE, "left_anti").select(*counts.columns).write.parquet(kept)
    return spark.read.schema(counts.schema).parquet(kept), gone


def repair_count_folder(spark: SparkSession, root: str) -> DataFrame:
    """The stored count folder with one write for each batch."""
    return repair_counts(read_count_files(spark, root), fresh_work_dir(spark, "repaired-counts"))[0]


# -- reference SQL (DuckDB) ----------------------------------------------------------------------

REPAIR_COUNT_FOLDER_SQL = """WITH w AS (
  SELECT file_path, stream, batch_id, list_sort(list(DISTINCT {'c': country, 'p': product_category, 't': total})) AS held, min(written_at) AS first_at
  FROM count_files GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY stream, batch_id, held ORDER BY first_at, file_path) AS place FROM w)
SELECT c.* FROM count_files c JOIN k USING (file_path, stream, batch_id) WHERE place = 1"""
