"""Topics of keyless messages, backed by a Kafka cluster or a directory of Parquet files.

Both backends read as ``schemas.MESSAGE_SCHEMA`` and publish rows of ``topic``, ``payload`` and
``origin``, so every job runs on either. Messages are written directly from the executors.
"""

from __future__ import annotations

import struct
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from hashlib import sha256
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright import schemas
from tripwright.functions import clock
from tripwright.operators.hints import ROW_BITS
from tripwright.sources.folders import Folder, create_file_stream_reader, to_stream_path

KAFKA_SCHEME = "kafka://"
ORIGIN_HEADER = "origin"

# Without a limit, the first micro-batch would read the entire backlog.
_MESSAGES_PER_CORE_PER_BATCH = 1_000_000


class Topics(Protocol):
    """A message source and sink."""

    spark: SparkSession

    def read(
        self, topics: Sequence[str] | None = None, streaming: bool = False
    ) -> DataFrame:
        """Read the given topics (all by default) from the earliest offset."""

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        """Publish a batch. ``batch_name`` must be stable across retries of the same batch."""


@dataclass(frozen=True)
class FileTopics:
    """File-backed topics. Publishing a batch is atomic and idempotent.

    Each task in a batch writes its own topic partition and uses row numbers as offsets. The base
    partition and offset come from a hash of the batch name, so publishing is a single write with no
    shuffle, and any number of jobs can publish concurrently.
    """

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def create(self) -> FileTopics:
        """Create the directory so that a reader can start before the first publisher."""
        Folder(self.spark, self.path).create()
        return self

    def read(
        self, topics: Sequence[str] | None = None, streaming: bool = False
    ) -> DataFrame:
        if streaming:
            reader = create_file_stream_reader(self.spark, self.files_per_batch)
            path = to_stream_path(self.spark, self.path)
        else:
            reader, path = self.spark.read, self.path
        messages = (
            reader.schema(schemas.MESSAGE_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(path)
        )
        return (
            messages
            if topics is None
            else messages.filter(F.col("topic").isin(*topics))
        )

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        base_partition, offset_high_bits = struct.unpack_from(
            ">II", sha256(batch_name.encode()).digest()
        )
        row_index = F.monotonically_increasing_id().bitwiseAND(2**ROW_BITS - 1)
        output_df = messages.select(
            "topic",
            (F.spark_partition_id() + base_partition % 2**30).alias("msg_partition"),
            (row_index + (offset_high_bits % 2**30 << ROW_BITS)).alias("msg_offset"),
            clock.to_utc_ntz(F.current_timestamp()).alias("message_ts"),
            "payload",
            "origin",
            F.col("topic").alias("to"),
        )
        Folder(self.spark, self.path).add_once(
            batch_name, output_df.write.partitionBy("to").parquet
        )


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka-backed topics. Requires Spark's Kafka connector on the classpath.

    The cluster may host unrelated topics, so reading all topics subscribes only to ``topics``.
    Publishing is at-least-once. Consumers can use the ``origin`` header to detect duplicates.
    """

    spark: SparkSession
    servers: str
    topics: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)

    def _settings(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "includeHeaders": "true",
            **self.options,
        }

    def read_settings(
        self, topics: Sequence[str] | None, streaming: bool
    ) -> dict[str, str]:
        """Return the connector's read options. ``options`` override the defaults."""
        subscription = ",".join(topics or self.topics)
        if not subscription:
            raise ValueError(
                f"name the topics to read, as in {KAFKA_SCHEME}{self.servers}/a,b"
            )
        defaults = {"startingOffsets": "earliest", "subscribe": subscription}
        if streaming:
            parallelism = self.spark.sparkContext.defaultParallelism
            defaults["maxOffsetsPerTrigger"] = str(
                _MESSAGES_PER_CORE_PER_BATCH * parallelism
            )
        return defaults | self._settings()

    def read(
        self, topics: Sequence[str] | None = None, streaming: bool = False
    ) -> DataFrame:
        reader = self.spark.readStream if streaming else self.spark.read
        records = (
            reader.format("kafka")
            .options(**self.read_settings(topics, streaming))
            .load()
        )
        return from_kafka_records(records)

    def publish(self, messages: DataFrame, batch_name: str) -> None:
        to_kafka_records(messages).write.format("kafka").options(
            **self._settings()
        ).save()


def stage_replay_batches(
    captured_df: DataFrame, path: str, num_batches: int
) -> FileTopics:
    """Stage captured messages in a new directory for in-order replay in ``num_batches`` batches."""
    spark = captured_df.sparkSession
    files_per_batch = (
        captured_df.count() // (num_batches * _MESSAGES_PER_CORE_PER_BATCH) + 1
    )
    captured_df.repartitionByRange(
        num_batches * files_per_batch, "message_ts"
    ).write.parquet(path)
    Folder(spark, path).date_in_order("part-")
    return FileTopics(spark, path, files_per_batch)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the message schema."""
    origin_headers = F.filter("headers", lambda header: header["key"] == ORIGIN_HEADER)
    return records.select(
        "topic",
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        clock.to_utc_ntz("timestamp").alias("message_ts"),
        F.col("value").cast("string").alias("payload"),
        F.get(origin_headers, 0)["value"].cast("string").alias("origin"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to keyless rows for Spark's Kafka sink."""
    header = F.struct(
        F.lit(ORIGIN_HEADER).alias("key"), F.col("origin").cast("binary").alias("value")
    )
    return messages.select(
        "topic", F.col("payload").alias("value"), F.array(header).alias("headers")
    )


def open_topics(spark: SparkSession, address: str) -> Topics:
    """Open the topics at a directory path or at ``kafka://host:port[,host:port][/topic,topic]``."""
    if address.startswith(KAFKA_SCHEME):
        servers, _, topic_names = address.removeprefix(KAFKA_SCHEME).partition("/")
        return KafkaTopics(spark, servers, tuple(filter(None, topic_names.split(","))))
    return FileTopics(spark, address)


def read_topics(
    spark: SparkSession,
    address: str,
    topics: Sequence[str] | None = None,
    streaming: bool = False,
) -> DataFrame:
    """Read the given topics (all by default) at ``address`` as a batch or streaming DataFrame."""
    return open_topics(spark, address).read(topics, streaming)
