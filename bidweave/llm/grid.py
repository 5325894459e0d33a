"""Shuffle bigram model data between grid cells and vocabulary bands.

Each cell or band is a row with an id and a list of ``packed`` arrays. A cell's first two are its contexts and words.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, floor, lit, sequence, stack

from bidweave.llm.bigrams import unpack
from bidweave.llm.chunks import Batches, group_batches
from bidweave.llm.restaurants import Band

# The role of a row in its destination cell or band. Rows are sorted in this order within each group.
OWN, ROW, COLUMN, QUESTION = range(4)
# Above this many groups, each task processes several, which bounds the shuffle metadata overhead.
MAX_TASKS = 50_000


def apply_per_group(
    rows: DataFrame,
    key: str,
    n_tasks: int,
    run: Callable[[int, Batches], Batches],
    schema: str,
) -> DataFrame:
    """Stream each group's rows through ``run`` in ``role`` order, without loading the whole group into memory."""

    def process_partition(batches: Batches) -> Batches:
        for key_value, group in group_batches(batches, key):
            # Workers are reused, and Arrow would otherwise retain memory that earlier tasks allocated for texts.
            pa.default_memory_pool().release_unused()
            yield from run(key_value, group)

    return (
        rows.repartition(min(n_tasks, MAX_TASKS), key)
        .sortWithinPartitions(key, "role")
        .mapInArrow(process_partition, schema)
    )


def iter_packed_by_role(batches: Batches) -> Iterator[tuple[int, list[bytes]]]:
    """Yield the ``role`` and ``packed`` arrays of each row."""
    for batch in batches:
        yield from zip(batch["role"].to_pylist(), batch["packed"].to_pylist())


def with_bands(cells: DataFrame, bands: DataFrame, n_bands: int) -> DataFrame:
    """Union the cells with a full copy of each band for every cell in that band's grid row and column."""
    band, other_band = col("band"), col("other")
    replicated = bands.select(
        "band", "packed", explode(sequence(lit(0), lit(n_bands - 1))).alias("other")
    )
    destinations = stack(
        lit(2),
        band * n_bands + other_band,
        lit(ROW),
        other_band * n_bands + band,
        lit(COLUMN),
    )
    return _with_own_role(cells, "cell").union(
        replicated.select(destinations, "packed")
    )


def with_band_subsets(
    cells: DataFrame, bands: DataFrame, n_bands: int, asking: DataFrame
) -> DataFrame:
    """Like :func:`with_bands`, but send each cell only the contexts and words listed for its id in ``asking``.

    This costs an extra shuffle, but sends at most two words per bigram regardless of vocabulary size.
    """
    requests = asking.select(_route_to_bands(n_bands, _contexts(), _words()), "cell")
    rows = _with_own_role(bands, "band").withColumn("cell", lit(None)).union(requests)
    subsets = apply_per_group(
        rows,
        "band",
        2 * n_bands,
        _extract_band_subsets,
        "cell bigint, role bigint, packed array<binary>",
    )
    return _with_own_role(cells, "cell").union(subsets)


def with_totals(bands: DataFrame, cells: DataFrame, n_bands: int) -> DataFrame:
    """Union the bands with each cell's per-context and per-word totals, keyed by the band they belong to."""
    totals = _route_to_bands(
        n_bands, concat(_contexts(), "per_context"), concat(_words(), "per_word")
    )
    return _with_own_role(bands, "band").union(cells.select(totals))


def _with_own_role(df: DataFrame, key: str) -> DataFrame:
    return df.select(key, lit(OWN).alias("role"), "packed")


def _contexts() -> Column:
    return F.slice("packed", 1, 1)


def _words() -> Column:
    return F.slice("packed", 2, 1)


def _route_to_bands(
    n_bands: int, row_payload: Column, column_payload: Column
) -> Column:
    """Generate two (band, role, payload) rows per cell: one for its row band and one for its column band."""
    cell = col("cell")
    return stack(
        lit(2),
        floor(cell / n_bands),
        lit(ROW),
        row_payload,
        cell % n_bands,
        lit(COLUMN),
        column_payload,
    )


def _extract_band_subsets(_: int, batches: Batches) -> Batches:
    """Yield the band subset requested by each cell. A band with no training words has no row and yields nothing."""
    band = None
    for batch in batches:
        for cell, (role, packed) in zip(
            batch["cell"].to_pylist(), iter_packed_by_role([batch])
        ):
            if role == OWN:
                band = Band(packed)
            elif band:
                subset = band.excerpt(unpack(packed[0]))
                yield pa.record_batch(
                    {"cell": [cell], "role": [role], "packed": [subset.packed]}
                )
