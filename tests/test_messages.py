"""Message transport options and the file-based publish sink."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shopflow.sources.messages import KafkaTopics, TopicFiles, kafka_reader_options, publish, read_published


def test_kafka_options_read_from_the_earliest_record():
    # A made-up broker address, used only to build options.
    opts = kafka_reader_options(KafkaTopics("broker-1:9092", ("shop-view", "shop-purchase"), max_offsets_per_trigger=1000,
                                            min_partitions=64, options={"kafka.security.protocol": "SSL"}))
    assert opts == {
        "kafka.bootstrap.servers": "broker-1:9092",
        "subscribe": "shop-view,shop-purchase",
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
        "maxOffsetsPerTrigger": "1000",
        "minPartitions": "64",
        "kafka.security.protocol": "SSL",
    }


def test_publish_to_files_splits_by_topic(spark, work):
    records = spark.createDataFrame(
        [("shop-view", None, b'{"event": "view"}'), ("shop-VIEW", None, b'{"event": "VIEW"}'), ("shop-purchase", None, b"{}")],
        "topic string, key binary, value binary",
    )
    sink = TopicFiles(os.path.join(work, "topics"))
    publish(records, sink)
    folders = sorted(f for f in os.listdir(sink.path) if f.startswith("topic="))
    assert folders == ["topic=shop-VIEW", "topic=shop-purchase", "topic=shop-view"]
    back = read_published(spark, sink, ["topic", "key", "value"])
    assert sorted((r["topic"], bytes(r["value"])) for r in back.collect()) == sorted(
        (r["topic"], bytes(r["value"])) for r in records.collect()
    )
    assert back.where(F.col("key").isNotNull()).count() == 0


def test_each_count_job_subscribes_to_its_own_topic():
    from shopflow.streaming.counts import only_topic

    source = KafkaTopics("broker-1:9092", ("shop-view", "shop-purchase"), max_offsets_per_trigger=10)
    views = only_topic(source, "shop-view")
    assert kafka_reader_options(views)["subscribe"] == "shop-view"
    assert views.max_offsets_per_trigger == 10
