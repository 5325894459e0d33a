"""Tag sets as unit vectors: ``1 / sqrt(n)`` at each of a user's n keys, and 0 elsewhere."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, size, sqrt


def key_weight() -> Column:
    """Return the L2-normalized weight of each key in a user's ``tags``."""
    return 1 / sqrt(size("tags"))


def compute_mean_vectors(users: DataFrame, group_col: str) -> DataFrame:
    """Compute the mean vector of each group of users with ``tags``, as one ``weight`` per observed ``tag_key``."""
    weighted = users.select(group_col, key_weight().alias("weight"), "tags")
    sums = (
        weighted.withColumn("tag_key", explode("tags"))
        .groupBy(group_col, "tag_key")
        .agg(F.sum("weight").alias("sum"))
    )
    sizes = users.groupBy(group_col).agg(count("*").alias("members"))
    return sums.join(sizes, group_col).select(
        group_col, "tag_key", (col("sum") / col("members")).alias("weight")
    )
