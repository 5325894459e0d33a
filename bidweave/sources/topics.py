"""Message topics backed by Kafka, or by a file sink when no brokers are configured."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import DataStreamWriter

from bidweave.sources.files import read_folder
from bidweave.sources.partitions import overwrite_folder

# The topic that consumers of enriched conversions subscribe to.
DEFAULT_TOPIC = "vcvr"
SETTING_PREFIX = "spark.bidweave.publish"

MESSAGE_COLUMNS = ("key", "value", "topic")
DELIVERY_SCHEMA = "pday string, phour string, key string, value string, topic string, request_id bigint, send string"


@dataclass(frozen=True)
class Topic:
    """A sink that publishes each line as a message with a null key, with at-least-once delivery.

    If ``brokers`` is set, messages go through Spark's Kafka connector and count as sent once the
    partition leader acknowledges them; ``max_producers`` limits the number of concurrent producer tasks.
    Otherwise, messages are written to ``folder``.
    """

    name: str = DEFAULT_TOPIC
    brokers: str | None = None
    folder: str | None = None
    max_producers: int | None = None

    def __post_init__(self):
        if not (self.brokers or self.folder):
            raise ValueError(
                f"a topic needs brokers or a folder ({SETTING_PREFIX}.brokers, {SETTING_PREFIX}.folder)"
            )

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Topic":
        """Create a topic from the session's ``spark.bidweave.publish.*`` settings."""

        def get_setting(key: str) -> str | None:
            return spark.conf.get(f"{SETTING_PREFIX}.{key}", None)

        max_producers = get_setting("maxProducers")
        name = get_setting("topic") or DEFAULT_TOPIC
        return cls(
            name,
            get_setting("brokers"),
            get_setting("folder"),
            int(max_producers) if max_producers else None,
        )

    def send(self, lines_df: DataFrame) -> None:
        """Publish every line. Like Kafka, the file sink retains previously sent messages."""
        if self.brokers:
            self._messages(lines_df).write.save(
                format="kafka", mode="append", **self._kafka_options
            )
        else:
            self._deliver(self._messages(lines_df), uuid.uuid4().hex)

    def writer(self, lines_df: DataFrame, producer_id: str) -> DataStreamWriter:
        """Return a writer that publishes a stream of lines; ``producer_id`` identifies the stream in the file sink."""
        writer = self._messages(lines_df).writeStream
        if self.brokers:
            return writer.format("kafka").options(**self._kafka_options)
        return writer.foreachBatch(
            lambda batch, batch_id: self._deliver(batch, f"{producer_id}-{batch_id}")
        )

    def delivered(self, spark: SparkSession) -> DataFrame:
        """Read the messages in the file sink, with each line's source hour."""
        return self._deliveries(spark).drop("request_id", "send")

    def delivered_per_request(self, spark: SparkSession) -> DataFrame:
        """Count the ``messages`` in the file sink for each ``request_id``."""
        return (
            self._deliveries(spark)
            .groupBy("request_id")
            .agg(count("*").alias("messages"))
        )

    def _deliveries(self, spark: SparkSession) -> DataFrame:
        if self.brokers:
            raise ValueError(
                "messages that went to brokers are read with a Kafka consumer"
            )
        return read_folder(spark, self.folder, DELIVERY_SCHEMA)

    @property
    def _kafka_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.brokers, "kafka.acks": "1"}

    def _messages(self, lines_df: DataFrame) -> DataFrame:
        messages_df = lines_df.withColumns(
            {
                "key": lit(None).cast("string"),
                "value": col("line"),
                "topic": lit(self.name),
            }
        )
        if not self.brokers:
            return messages_df.select(
                "pday",
                "phour",
                *MESSAGE_COLUMNS,
                *{"request_id"}.intersection(lines_df.columns),
            )
        messages_df = messages_df.select(*MESSAGE_COLUMNS)
        return (
            messages_df.coalesce(self.max_producers)
            if self.max_producers
            else messages_df
        )

    def _deliver(self, messages_df: DataFrame, send_id: str) -> None:
        overwrite_folder(messages_df).parquet(f"{self.folder}/send={send_id}")
