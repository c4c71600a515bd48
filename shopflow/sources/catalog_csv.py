"""Reading the product catalog from its CSV export.

The export is comma-separated with a header; names may hold commas and doubled
double quotes.  Rows keep their file order as ``row_no`` (line order across the
files, from 1), so the first row of a repeated SKU can be found without relying
on DataFrame order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.schemas import CATALOG_CSV_SCHEMA, CATALOG_SCHEMA


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Catalog rows with declared types and a ``row_no`` in file order.

    Rows are numbered without a global sort: each input split is counted, the
    (few) split counts get running offsets, and a row's number is its split's
    offset plus its position inside the split.
    """
    raw = (
        spark.read.schema(CATALOG_CSV_SCHEMA)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    positioned = raw.select(
        "*",
        F.col("_metadata.file_path").alias("__file"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__id"),
    )
    splits = positioned.groupBy("__file", "__block").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__id").alias("__first")
    )
    offsets = splits.withColumn("__offset", F.sum("__n").over(Window.orderBy("__file", "__block")) - F.col("__n"))
    numbered = positioned.join(F.broadcast(offsets.drop("__n")), ["__file", "__block"])
    row_no = F.col("__offset") + F.col("__id") - F.col("__first") + 1
    return numbered.withColumn("row_no", row_no).select(*[F.col(f.name).cast(f.dataType) for f in CATALOG_SCHEMA.fields])
