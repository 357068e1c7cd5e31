"""Message topics backed by Kafka or by a folder of Parquet files with the same schema.

Both publish rows of ``msg_key`` and ``msg_value`` and stream the columns of ``MESSAGE_SCHEMA``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltline.sources.datasets import MESSAGE_SCHEMA, read_parquet_stream
from siltline.sources.filesystem import Location


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. The producer's unique, increasing ``sequence_no`` is used as the offset."""

    spark: SparkSession
    name: str
    path: str
    partitions: int = 16

    def publish(self, messages: DataFrame) -> None:
        """Append messages whose offsets are not already in the topic, so that retries are idempotent."""
        records = messages.select(
            F.col("sequence_no").cast("bigint").alias("msg_offset"),
            F.pmod(F.xxhash64("msg_key"), F.lit(self.partitions)).alias(
                "msg_partition"
            ),
            F.lit(self.name).alias("topic"),
            "msg_key",
            "msg_value",
            F.current_timestamp().alias("enqueued_at"),
        )
        if Location(self.spark, self.path).names():
            records = records.join(self.read(), "msg_offset", "left_anti")
        records.write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def stream(self) -> DataFrame:
        Location(self.spark, self.path).make_folder()
        return read_parquet_stream(self.spark, MESSAGE_SCHEMA, self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka-compatible broker. Requires Spark's Kafka connector, which receives ``options``."""

    spark: SparkSession
    name: str
    options: Mapping[str, str] = field(repr=False)

    def publish(self, messages: DataFrame) -> None:
        records = messages.selectExpr("msg_key AS key", "msg_value AS value")
        records.write.format("kafka").options(**self.options).option(
            "topic", self.name
        ).save()

    def stream(self) -> DataFrame:
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self.options,
        }
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )


Topic = FolderTopic | KafkaTopic


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the message table schema."""
    return records.selectExpr(
        "offset AS msg_offset",
        "CAST(partition AS bigint) AS msg_partition",
        "topic",
        "key AS msg_key",
        "value AS msg_value",
        "timestamp AS enqueued_at",
    )
