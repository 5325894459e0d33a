"""Block-partitioned cross joins, such as users against a catalogue, that broadcast neither side."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, zeroifnull

TILE = "tile"


class BlockedTable(NamedTuple):
    """A table split into ``number`` blocks by the hash of ``key``."""

    rows: DataFrame
    key: str
    number: int


def split_into_blocks(
    df: DataFrame, key: str, row_size: Column, block_size: int
) -> BlockedTable:
    """Sum ``row_size`` over ``df`` and choose a block count that keeps each block within about ``block_size``."""
    return BlockedTable(
        df, key, df.select(zeroifnull(F.sum(row_size))).first()[0] // block_size + 1
    )


def partition_by_tile(
    left: BlockedTable, right: BlockedTable
) -> tuple[DataFrame, DataFrame]:
    """Replicate and repartition both tables by ``tile``, with one partition per pair of left and right blocks."""

    def replicate_to_tiles(
        table: BlockedTable, stride: int, other: BlockedTable, other_stride: int
    ) -> DataFrame:
        first_tile = pmod(F.hash(table.key), table.number) * stride
        tile_ids = sequence(
            first_tile,
            first_tile + (other.number - 1) * other_stride,
            lit(other_stride),
        )
        return table.rows.withColumn(TILE, explode(tile_ids)).repartitionById(
            left.number * right.number, col(TILE)
        )

    return replicate_to_tiles(left, right.number, right, 1), replicate_to_tiles(
        right, 1, left, right.number
    )
