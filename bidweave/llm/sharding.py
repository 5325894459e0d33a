"""Assign documents to shards with Maglev consistent hashing.

Each shard has its own preference order over the slots of a prime-sized lookup table, and shards claim their next
free slot in round-robin order (Eisenbud et al., "Maglev", 2016). Slot counts therefore differ by at most
one, and adding or removing a shard moves few documents between the other shards.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, cycle, islice

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from bidweave.session import tuned
from bidweave.sources.literals import literal_rows

# At least 100 slots per shard keeps the imbalance within 1%; this prime allows that for up to 655 shards.
DEFAULT_SLOTS = 65_537
# Limits the broadcast lookup table to a few dozen megabytes.
MAX_SLOTS = 1 << 21


@dataclass(frozen=True)
class ShardTable:
    """Lookup table that maps each slot to a shard ID."""

    owners: tuple[int, ...]
    seed: int

    @classmethod
    def fill(
        cls, shards: Iterable[int], slots: int = DEFAULT_SLOTS, seed: int = 0
    ) -> "ShardTable":
        """Build the table for a set of shard IDs. Keep ``slots`` and ``seed`` fixed when adding or removing shards."""
        shards = sorted(set(shards))
        if not (
            2 <= slots <= MAX_SLOTS
            and all(slots % factor for factor in range(2, math.isqrt(slots) + 1))
        ):
            raise ValueError(
                f"the number of slots must be a prime up to {MAX_SLOTS}, not {slots}"
            )
        if not 0 < len(shards) <= slots:
            raise ValueError(f"{slots} slots cannot be shared by {len(shards)} shards")

        owners = [None] * slots
        round_robin = cycle(
            [(shard, _iter_preferred_slots(shard, slots, seed)) for shard in shards]
        )
        for shard, preferences in islice(round_robin, slots):
            owners[next(slot for slot in preferences if owners[slot] is None)] = shard
        return cls(tuple(owners), seed)


def assign_shards(docs: DataFrame, table: ShardTable, key: str = "doc_id") -> DataFrame:
    """Add ``slot`` and ``shard`` columns by hashing the key and broadcasting the lookup table, without a shuffle.

    Every row is returned. Rows with equal keys share a shard, as do all rows with a null key. The text
    is not inspected, and existing ``slot`` or ``shard`` columns are replaced.
    """
    lookup = literal_rows(
        docs.sparkSession, list(enumerate(table.owners)), "slot int, shard int"
    )
    slot = pmod(xxhash64(lit(table.seed), key), len(table.owners)).cast("int")
    slotted_docs = docs.withColumn("slot", slot).drop("shard")
    return slotted_docs.join(
        broadcast(lookup), slotted_docs["slot"] == lookup["slot"]
    ).drop(lookup["slot"])


def write_shards(
    docs: DataFrame, table: ShardTable, path: str, key: str = "doc_id"
) -> DataFrame:
    """Write the output of :func:`assign_shards` to ``shard=N`` partitions in a new directory and read it back.

    Large shards are written by multiple tasks. Empty input produces a directory with no partitions. Parquet
    does not support duplicate column names, so Spark rejects such input before writing any rows.
    """
    sharded_docs = assign_shards(docs, table, key)
    with tuned(docs.sparkSession):
        sharded_docs.hint("rebalance", "shard").write.partitionBy("shard").parquet(
            path, compression="zstd"
        )
    return docs.sparkSession.read.schema(sharded_docs.schema).parquet(path)


def _iter_preferred_slots(shard: int, slots: int, seed: int) -> Iterator[int]:
    """Yield slots in the shard's preference order. The slot count is prime, so any step size visits every slot."""
    step, offset = divmod(xxhash.xxh3_128_intdigest(str(shard).encode(), seed), slots)
    return (position % slots for position in count(offset, step % (slots - 1) + 1))
