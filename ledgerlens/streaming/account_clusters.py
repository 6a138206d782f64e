"""Clusters of linked accounts, kept current as ledger rows arrive.

Two histories are kept, and a batch adds to them only what it changes:

* ``members``: a user and the least user id of their cluster. A cluster only ever
  grows, so its least id only falls, and a user's newest entry is the smallest.
* ``keys``: a wallet or e-mail address and one user who has it.

A batch looks up the clusters of its own users and keys, joins those that share
a key, and writes a new entry for every member of a cluster that got a new name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.graph import linked_accounts, user_keys
from ledgerlens.session import stored
from ledgerlens.streaming.ledger_streams import run_to_end
from ledgerlens.streaming.tables import BatchHistory, read_if_present

MEMBERS, KEYS = "userId string, component string", "key string, userId string"


def _before(spark: SparkSession, history: BatchHistory, batch_id: int, schema: str) -> DataFrame:
    """What earlier batches wrote; a batch that runs again does not see its first attempt."""
    rows = read_if_present(spark, history.root)
    return spark.createDataFrame([], schema) if rows is None else rows.where(F.col("batch") < batch_id).drop("batch")


def merge_batch(rows: DataFrame, batch_id: int, state_dir: str) -> None:
    """Add the users, wallets and e-mail addresses of a batch of ledger rows to the clusters."""
    spark = rows.sparkSession
    members, keys = BatchHistory(spark, f"{state_dir}/members"), BatchHistory(spark, f"{state_dir}/keys")
    clusters, holders = _before(spark, members, batch_id, MEMBERS), _before(spark, keys, batch_id, KEYS)
    users = stored(rows.where("userId IS NOT NULL").select("userId").distinct(), "batch-users")
    own = stored(user_keys(rows), "batch-keys")
    known = stored(holders.join(own.select("key").distinct(), "key", "left_semi"), "known-keys")
    holding = own.unionByName(known)

    touched = holding.select("userId").union(users).distinct()
    names = stored(touched.join(clusters.join(touched, "userId", "left_semi").groupBy("userId").agg(F.min("component").alias("before")), "userId", "left"),
                   "touched-users")
    # Clusters take the place of users here: those that hold the same key belong together.
    cluster = F.coalesce("before", "userId")
    links = (names.withColumn("cluster", cluster).join(holding, "userId", "left")
             .select(F.col("cluster").alias("userId"), F.col("key").alias("walletId"), F.lit(None).cast("string").alias("email")))
    merged = stored(linked_accounts(stored(links.distinct(), "cluster-keys")).select(F.col("userId").alias("cluster"), F.col("component").alias("name")), "merged-clusters")
    renamed = merged.where("name != cluster")
    moved = clusters.withColumnRenamed("component", "cluster").join(renamed, "cluster").select("userId", F.col("name").alias("component")).distinct()
    new = (names.where("before IS NULL").select("userId", F.col("userId").alias("cluster")).join(merged, "cluster")
           .select("userId", F.col("name").alias("component")))
    members.write(moved.unionByName(new), batch_id)
    keys.write(own.join(known, "key", "left_anti").groupBy("key").agg(F.min("userId").alias("userId")), batch_id)


def current_clusters(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every user seen so far with ``component``, the least user id of their cluster, and its ``size``."""
    rows = read_if_present(spark, f"{state_dir}/members")
    named = (spark.createDataFrame([], MEMBERS) if rows is None else rows).groupBy("userId").agg(F.min("component").alias("component"))
    sizes = named.groupBy("component").agg(F.count("*").alias("size"))
    return named.join(sizes, "component").select("userId", "component", "size")


def run_linked_accounts(stream: DataFrame, state_dir: str, checkpoint: str) -> DataFrame:
    """Process the rows that have arrived and return the clusters; a later run goes on from the checkpoint."""
    query = (stream.select("userId", "walletId", "email").writeStream
             .foreachBatch(lambda rows, batch_id: merge_batch(rows, batch_id, state_dir))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(query)
    return current_clusters(stream.sparkSession, state_dir)
