"""Prefilter rows by join key, dropping those that cannot match before the join shuffles them.

The keys to match are held in a Bloom filter backed by a table, so it can grow to any size. All bits of a
key fall in one 64-bit word, so building the filter takes one aggregation and probing it takes one
equi-join. The filter is never collected on a single machine unless it is small.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_or,
    broadcast,
    col,
    count,
    expr,
    get,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from bidweave.operators.skew import MAX_BROADCAST_BYTES, ROW_OVERHEAD_BYTES, lookup_join
from bidweave.sources.files import Files

# At most 3.2 stored bytes per key, with a false positive rate of about 1 in 120.
KEYS_PER_WORD = 5
BITS_PER_KEY = 5
# Words packed into each broadcast row, which brings the broadcast size to 2.2 bytes per key.
WORDS_PER_ROW = 16


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter of ``size`` 64-bit words, of which only the non-zero ones are stored."""

    words: DataFrame
    size: int

    @classmethod
    def build(cls, rows: DataFrame, key: str) -> "KeyFilter":
        """Build a filter from the ``key`` column, sized by its approximate distinct count."""
        num_keys = rows.select(
            least(approx_count_distinct(key, 0.04), count(key))
        ).first()[0]
        size = num_keys // KEYS_PER_WORD + 1
        return cls(
            _with_word_and_mask(rows, key, size)
            .groupBy("word")
            .agg(bit_or("mask").alias("bits")),
            size,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KeyFilter":
        """Load a filter written by :meth:`save`."""
        words = spark.read.schema("word bigint, bits bigint").parquet(folder)
        return cls(words, Files(spark, folder).read_note("_filter.json")["size"])

    def save(self, folder: str) -> None:
        """Write the filter to a new folder."""
        self.words.sortWithinPartitions("word").write.parquet(folder)
        Files(self.words.sparkSession, folder).write_note(
            "_filter.json", {"size": self.size}
        )

    @property
    def broadcast_bytes(self) -> int:
        """Upper bound on the filter's broadcast size, in bytes."""
        return (self.size // WORDS_PER_ROW + 1) * (
            8 * WORDS_PER_ROW + ROW_OVERHEAD_BYTES
        )

    def keep(
        self, rows: DataFrame, key: str, max_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Return all rows whose key is in the filter, plus a few false positives."""
        hashed = _with_word_and_mask(rows, key, self.size)
        if self.broadcast_bytes <= max_bytes:
            row = expr(f"word DIV {WORDS_PER_ROW}")
            offset = (col("word") % WORDS_PER_ROW).cast("int")
            word_array = array(
                *(
                    F.max(when(offset == index, col("bits")))
                    for index in range(WORDS_PER_ROW)
                )
            )
            packed = self.words.groupBy(row.alias("row")).agg(word_array.alias("words"))
            probed = hashed.join(broadcast(packed), row == col("row")).withColumn(
                "bits", get("words", offset)
            )
        else:
            probed = lookup_join(hashed, self.words, ["word"])
        return probed.filter(col("bits").bitwiseAND(col("mask")) == col("mask")).select(
            *rows.columns
        )


def thin_by_key(
    rows: DataFrame,
    wanted: DataFrame,
    key: str,
    wanted_count: int,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop most rows whose ``key`` is not in ``wanted`` with a map-side filter. Rows with a null key are kept.

    Broadcasts at most ``max_bytes``: the key hashes of the ``wanted_count`` rows if they fit, otherwise a
    :class:`KeyFilter`. If neither fits, the rows are returned unfiltered for the exact join downstream.
    """
    wanted = wanted.select(key).union(
        rows.sparkSession.range(1, numPartitions=1).select(lit(None))
    )
    if wanted_count * ROW_OVERHEAD_BYTES <= max_bytes:
        hashes = wanted.select(xxhash64(key).alias("_hash"))
        return rows.join(broadcast(hashes), xxhash64(key) == col("_hash"), "left_semi")
    bloom_filter = KeyFilter.build(wanted, key)
    return (
        bloom_filter.keep(rows, key, max_bytes)
        if bloom_filter.broadcast_bytes <= max_bytes
        else rows
    )


def _with_word_and_mask(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Add each key's ``word`` index and bit ``mask``, derived from two independent hashes."""
    hashed = rows.withColumns(
        {"word": pmod(xxhash64(key), size), "mask": xxhash64(lit("mask"), key)}
    )
    bits = [
        expr(f"shiftleft(1L, CAST(shiftright(mask, {6 * index}) & 63 AS int))")
        for index in range(BITS_PER_KEY)
    ]
    return hashed.withColumn("mask", reduce(Column.bitwiseOR, bits))
