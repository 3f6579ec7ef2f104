"""Message frames: read from a topic broker or from files of frames, batch or
stream, and written back to either.

A frame has the columns a topic source delivers: ``key``, ``value`` (bytes),
``topic``, ``partition``, ``offset``, ``timestamp`` (broker time) and
``timestampType``. Offline, frames are Parquet files with those columns; on a
cluster with a broker, the same jobs read the topic through Spark's Kafka source
(its connector jar must be on the classpath).
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetry_lake.feeds import FRAME_SCHEMA


@dataclass(frozen=True)
class MessageSource:
    """Where frames come from: ``brokers`` (a Kafka bootstrap list) or ``path`` (a
    folder or glob of Parquet frame files).

    A stream takes at most ``max_messages_per_trigger`` messages from a broker, or
    ``max_files_per_trigger`` files, in one micro-batch, so a backlog is worked off in steps.
    ``options`` go to the reader last."""

    path: str | None = None
    brokers: str | None = None
    options: dict[str, str] = field(default_factory=dict)
    max_files_per_trigger: int | None = None
    max_messages_per_trigger: int | None = None

    def _kafka(self, reader, **options: str) -> DataFrame:
        reader = reader.format("kafka").option("kafka.bootstrap.servers", self.brokers)
        for k, v in {**options, **self.options}.items():
            reader = reader.option(k, v)
        return reader.load()

    def stream(self, spark: SparkSession, topics: Iterable[str]) -> DataFrame:
        """A stream of frames of the given topics, from the earliest offset on first
        start; later starts resume from the query's checkpoint."""
        topics = list(topics)
        if self.brokers:
            limit = {"maxOffsetsPerTrigger": str(self.max_messages_per_trigger)} if self.max_messages_per_trigger else {}
            return self._kafka(spark.readStream, subscribe=",".join(topics), startingOffsets="earliest", **limit)
        reader = spark.readStream.schema(FRAME_SCHEMA)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        for k, v in self.options.items():
            reader = reader.option(k, v)
        return reader.parquet(self.path).where(_topic_filter(topics))

    def read(self, spark: SparkSession, topics: Iterable[str]) -> DataFrame:
        """A bounded read of the given topics from their start."""
        topics = list(topics)
        if self.brokers:
            return self._kafka(spark.read, subscribe=",".join(topics), startingOffsets="earliest", endingOffsets="latest")
        return spark.read.schema(FRAME_SCHEMA).parquet(self.path).where(_topic_filter(topics))

    def read_range(self, spark: SparkSession, topic: str, partition: int, first: int, end: int) -> DataFrame:
        """A bounded read of one topic partition from offset ``first`` up to, without, ``end``."""
        if self.brokers:
            at = [json.dumps({topic: {str(partition): offset}}) for offset in (first, end)]
            return self._kafka(spark.read, assign=json.dumps({topic: [partition]}), startingOffsets=at[0], endingOffsets=at[1])
        return self.read(spark, [topic]).where((F.col("partition") == partition) & (F.col("offset") >= first) & (F.col("offset") < end))


def _topic_filter(topics: list[str]):
    return F.col("topic").isin(*topics)


def as_frames(messages: DataFrame) -> DataFrame:
    """Messages padded to the message-frame columns, in frame order. Columns a broker
    assigns (partition, offset, broker time) are NULL until one does."""
    cols = []
    for f in FRAME_SCHEMA.fields:
        cols.append(F.col(f.name).cast(f.dataType) if f.name in messages.columns
                    else F.lit(None).cast(f.dataType).alias(f.name))
    return messages.select(*cols)


def write_messages(messages: DataFrame, path: str | None = None, brokers: str | None = None) -> None:
    """Publish (topic, key, value) messages: to the broker when one is given, else as
    Parquet files with the message-frame columns at ``path``."""
    if brokers:
        messages.select("topic", "key", "value").write.format("kafka") \
                .option("kafka.bootstrap.servers", brokers).save()
        return
    if not path:
        raise ValueError("give a broker list or a path for the messages")
    as_frames(messages).write.mode("errorifexists").parquet(path)


def stream_messages(messages: DataFrame, checkpoint: str, path: str | None = None, brokers: str | None = None,
                    trigger: dict | None = None):
    """Publish a stream of (topic, key, value) messages continuously: to the broker
    when one is given, else appended as Parquet frame files at ``path``. Returns the
    started StreamingQuery; its checkpoint makes a restart resume without repeats
    (the file sink) or with at-least-once delivery (a broker)."""
    if brokers:
        writer = (messages.select("topic", "key", "value").writeStream.option("checkpointLocation", checkpoint)
                          .format("kafka").option("kafka.bootstrap.servers", brokers))
    elif path:
        writer = (as_frames(messages).writeStream.option("checkpointLocation", checkpoint)
                                     .format("parquet").option("path", path).outputMode("append"))
    else:
        raise ValueError("give a broker list or a path for the messages")
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
