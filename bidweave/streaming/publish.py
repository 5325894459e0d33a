"""Publishing each file of a monitored folder as it lands."""

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from bidweave.sources.topics import Topic


def publish_writer(lines: DataFrame, topic: Topic, checkpoint: str) -> DataStreamWriter:
    """Return a writer that publishes lines from ``HourFolders.stream``. The checkpoint tracks which files were sent."""
    producer_id = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]
    return topic.writer(lines, producer_id).option("checkpointLocation", checkpoint)
