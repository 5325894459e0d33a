"""Key salting to distribute the rows of a skewed key across tasks."""

from pyspark.sql import Column
from pyspark.sql.functions import pmod, spark_partition_id, xxhash64


def compute_salt(num_buckets: Column | int, *columns: Column | str) -> Column:
    """Compute a salt in ``[0, num_buckets)`` by hashing ``columns`` and the input partition ID.

    Including the partition ID spreads even identical rows across buckets. The salt is deterministic and
    independent of row order, so a task retried after executor loss assigns every row to the same bucket as before.
    """
    return pmod(xxhash64(spark_partition_id(), *columns), num_buckets).cast("int")
