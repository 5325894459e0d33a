"""Small DataFrames embedded in the query plan, so the optimizer knows their size."""

import json
from base64 import b64encode
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def literal_rows(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples via Arrow, avoiding the Python worker a plain list would need."""
    if not rows:
        return empty_dataframe(spark, schema)
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table([list(column) for column in zip(*rows)], struct_type.names),
        struct_type,
    )


def inline_rows(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Like :func:`literal_rows`, using only SQL functions. Supports strings, numbers, dates, bytes and lists of these."""

    def serialize_value(value: object) -> str:
        return (
            b64encode(value).decode()
            if isinstance(value, bytes | bytearray)
            else str(value)
        )

    struct_type = StructType.fromDDL(schema)
    rows_json = lit(
        json.dumps(
            [dict(zip(struct_type.names, row)) for row in rows], default=serialize_value
        )
    )
    parsed = from_json(rows_json, ArrayType(struct_type), {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(inline(parsed))


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.createDataFrame([], schema).limit(0)
