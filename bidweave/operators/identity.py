"""Identity resolution: cluster user ids that share devices, with one cluster per person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif

from bidweave.operators.components import connected_components
from bidweave.operators.skew import lookup_join
from bidweave.sources.workspace import materialize


def build_device_clusters(bids: DataFrame) -> DataFrame:
    """Return each user with their cluster's id (its smallest pyid), user count and device count."""
    id_pairs = bids.filter(col("pyid") != "").select(
        "pyid", nullif("device_id", lit("")).alias("device_id")
    )
    user_devices = materialize(id_pairs.distinct(), "device-uses")
    users_with_device = user_devices.dropna()

    # Represent each device by its smallest pyid, so a device with n users adds only n - 1 edges between users.
    owners = users_with_device.groupBy("device_id").agg(
        F.min("pyid").alias("owner"), count("*").alias("users")
    )
    shared_devices = owners.filter(col("users") > 1).drop("users")
    edges = lookup_join(users_with_device, shared_devices, ["device_id"]).select(
        "pyid", "owner"
    )
    components = connected_components(edges).withColumnRenamed("node", "pyid")

    device_counts = user_devices.select("pyid", lit(0).alias("devices")).union(
        owners.select("owner", lit(1))
    )
    members = materialize(
        device_counts.groupBy("pyid")
        .agg(F.sum("devices").alias("devices"))
        .join(components, "pyid", "left")
        .withColumn("component", coalesce("component", "pyid")),
        "cluster-members",
    )
    clusters = members.groupBy("component").agg(
        F.min("pyid").alias("cluster_id"),
        count("*").alias("cluster_users"),
        F.sum("devices").alias("cluster_devices"),
    )
    return lookup_join(
        members.select("pyid", "component"), clusters, ["component"]
    ).drop("component")
