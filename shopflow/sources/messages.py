"""Message transport: reading topics as streams and publishing records.

With a broker, topics are read and written through Spark's Kafka source and
sink (the ``spark-sql-kafka-0-10`` package must be on the classpath).  Without
one, stored message files stand in for the topics: they are read as a file
stream, and published records are written as files split by topic.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.schemas import WIRE_FILE_SCHEMA, WIRE_SCHEMA
from shopflow.session import ensure_utc
from shopflow.sources.tables import conform


@dataclass(frozen=True)
class KafkaTopics:
    """A Kafka cluster and the topics to read from it, from the earliest offset."""

    servers: str
    topics: tuple[str, ...]
    max_offsets_per_trigger: int | None = None
    min_partitions: int | None = None
    options: dict = field(default_factory=dict)


@dataclass(frozen=True)
class MessageFiles:
    """A folder of stored message files standing in for the topics."""

    path: str
    topics: tuple[str, ...]
    glob: str | None = None
    max_files_per_trigger: int | None = None
    file_schema: object = WIRE_FILE_SCHEMA


def kafka_reader_options(source: KafkaTopics) -> dict[str, str]:
    """Options of the Kafka stream source: subscribe from the earliest record."""
    opts = {
        "kafka.bootstrap.servers": source.servers,
        "subscribe": ",".join(source.topics),
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
    }
    if source.max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(source.max_offsets_per_trigger)
    if source.min_partitions:
        opts["minPartitions"] = str(source.min_partitions)
    opts.update(source.options)
    return opts


def read_message_stream(spark: SparkSession, source: KafkaTopics | MessageFiles) -> DataFrame:
    """Stream of delivered messages with the library's record columns.

    Kafka's own columns are renamed (partition, offset, timestamp, key, value);
    stored files are read with their declared schema, oldest files first.
    """
    ensure_utc(spark)
    if isinstance(source, KafkaTopics):
        raw = spark.readStream.format("kafka").options(**kafka_reader_options(source)).load()
        renamed = raw.select(
            F.col("topic"),
            F.col("partition").alias("kafka_partition"),
            F.col("offset").alias("kafka_offset"),
            F.col("timestamp").alias("broker_ts"),
            F.col("key").alias("record_key"),
            F.col("value").alias("payload"),
        )
        return conform(renamed, WIRE_SCHEMA)
    reader = spark.readStream.schema(source.file_schema).option("latestFirst", "false")
    if source.glob:
        reader = reader.option("pathGlobFilter", source.glob)
    if source.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(source.max_files_per_trigger))
    records = conform(reader.parquet(source.path), WIRE_SCHEMA)
    return records.where(F.col("topic").isin(*source.topics))


@dataclass(frozen=True)
class KafkaSink:
    servers: str
    options: dict = field(default_factory=dict)


@dataclass(frozen=True)
class TopicFiles:
    """Published records as Parquet files, one sub-folder per topic."""

    path: str


def publish(records: DataFrame, sink: KafkaSink | TopicFiles) -> None:
    """Write ``(topic, key, value)`` records.  Any failed write fails the Spark job."""
    if isinstance(sink, KafkaSink):
        (
            records.select("topic", "key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", sink.servers)
            .options(**sink.options)
            .save()
        )
        return
    records.write.mode("overwrite").partitionBy("topic").parquet(sink.path)


def read_published(spark: SparkSession, sink: TopicFiles, columns: list[str]) -> DataFrame:
    """Records written by :func:`publish` to files, with ``topic`` restored from the folder names."""
    df = spark.read.option("basePath", sink.path).parquet(sink.path)
    return df.withColumn("topic", F.col("topic").cast("string")).select(*columns)
