"""Spark SQL implementation of the rollup, reading from and writing to catalog tables."""

import uuid

from pyspark.sql import SparkSession

from bidweave.functions.tags import register_tag_functions
from bidweave.operators.rollup import (
    GROUP_KEYS,
    MEASURES,
    ROLLUP_SCHEMA,
    preaggregate_skewed_groups,
)
from bidweave.session import tuned

INSERT_ROLLUP = """
INSERT OVERWRITE TABLE IDENTIFIER(:target) BY NAME
SELECT /*+ REBALANCE(pday) */
       pyid, pday, phour, partner_id, client_id,
       campaign_division_id, sub_campaign_division_id, exe_campaign_division_id, sub_platform,
       sum(total_cost) AS total_cost, sum(unbid) AS unbid, sum(bid) AS bid,
       sum(imp) AS imp, sum(click) AS click, sum(reach) AS reach,
       tag_union(collect_set(tag_keys(pytags))) AS pytags
FROM IDENTIFIER(:source)
GROUP BY ALL
"""


def create_rollup_table(
    spark: SparkSession, target: str, location: str | None = None
) -> None:
    """Create the day-partitioned ORC table if it does not exist.

    Dynamic partition overwrite is set as a table option, so only the days present in the new data are replaced.
    """
    path_option = ", path :location" if location else ""
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS IDENTIFIER(:target) ({ROLLUP_SCHEMA}) USING orc
            OPTIONS (partitionOverwriteMode 'dynamic'{path_option}) PARTITIONED BY (pday)""",
        args={"target": target, "location": location},
    )


def overwrite_rollup_partitions(
    spark: SparkSession, source: str, target: str, location: str | None = None
) -> None:
    """Roll up the table or view ``source`` and overwrite the corresponding daily partitions of ``target``."""
    register_tag_functions(spark)
    create_rollup_table(spark, target, location)
    view_name = f"bounded_effects_{uuid.uuid4().hex}"
    preaggregate_skewed_groups(
        spark.table(source), GROUP_KEYS, MEASURES
    ).createTempView(view_name)
    try:
        with tuned(spark):
            spark.sql(INSERT_ROLLUP, args={"source": view_name, "target": target})
    finally:
        spark.catalog.dropTempView(view_name)
