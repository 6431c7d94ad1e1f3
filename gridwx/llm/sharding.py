"""Balanced shards on a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points of a ring and takes the rows that hash to the stretch before
each point. Shards have room for equally many rows; rows beyond a full shard continue
clockwise to the next shard with room. Few rows move when a shard is added: those of the
stretches it takes over, and those that overflow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

POSITIONS = 65536


def hash_ring(spark: SparkSession, shards: int, virtual_nodes: int) -> DataFrame:
    """The point (node) and shard that own each of the ring's ``POSITIONS`` positions."""
    points = spark.range(shards * virtual_nodes).select(
        F.pmod(F.xxhash64(F.lit("node"), F.floor(F.col("id") / shards), F.col("id") % shards), F.lit(POSITIONS)).alias("position"),
        (F.col("id") % shards).cast("int").alias("shard"))
    points = points.groupBy("position").agg(F.min("shard").alias("shard"))
    own = F.when(F.col("shard").isNotNull(), F.struct(F.col("position").alias("node"), "shard"))
    ring = spark.range(POSITIONS).withColumnRenamed("id", "position").join(points, "position", "left").withColumn("own", own)
    everything = Window.partitionBy(F.lit(1))
    ahead = everything.orderBy(F.col("position").desc())
    owner = F.coalesce(F.last("own", ignorenulls=True).over(ahead), F.min("own").over(everything))
    return ring.select("position", owner.alias("own")).select("position", "own.node", "own.shard")


def bounded_loads(nodes: DataFrame, shards: int) -> DataFrame:
    """Where the rows of each node go, from rows (node, shard, load).

    Returns node, shard, ``stay`` (rows that the own shard keeps), ``slot`` (the first one's
    place in the shard), ``queued`` (rows that overflow before this node's) and ``rooms``: the stretches
    (from, to, shard, slot) of the queue that this node's overflow falls in.

    A shard with room takes overflow at its first node. The walk starts behind the node
    where overflow falls furthest short of room; from there, overflow always waits when
    room comes up, so the n-th row to overflow gets the n-th free place. All windows
    here run over the nodes of the ring, whose number does not depend on the data.
    """
    everything, own = Window.partitionBy(F.lit(1)), Window.partitionBy("shard")
    total = F.sum("load").over(everything)
    n = nodes.withColumn("room", F.floor(total / shards) + (F.col("shard") < total % shards).cast("long"))
    n = n.withColumn("slot", F.least(F.sum("load").over(own.orderBy("node")) - F.col("load"), F.col("room")))
    n = n.withColumn("stay", F.least(F.col("load"), F.col("room") - F.col("slot")))
    n = n.withColumn("left", F.col("load") - F.col("stay"))
    first = F.col("node") == F.min("node").over(own)
    n = n.withColumn("free", F.when(first, F.col("room") - F.sum("stay").over(own)).otherwise(0))
    n = n.withColumn("balance", F.sum(F.col("left") - F.col("free")).over(everything.orderBy("node")))
    n = n.withColumn("low", F.min(F.struct("balance", "node")).over(everything)["node"])
    walk = everything.orderBy(F.col("node") <= F.col("low"), "node")
    n = n.withColumn("queued", F.sum("left").over(walk) - F.col("left"))
    n = n.withColumn("opened", F.sum("free").over(walk) - F.col("free"))
    room = F.struct(F.col("opened").alias("from"), (F.col("opened") + F.col("free")).alias("to"),
                    "shard", (F.col("room") - F.col("free")).alias("slot"))
    n = n.withColumn("rooms", F.collect_list(F.when(F.col("free") > 0, room)).over(everything))
    mine = F.filter("rooms", lambda r: (r["from"] < F.col("queued") + F.col("left")) & (r["to"] > F.col("queued")))
    return n.select("node", "shard", "stay", "slot", "queued", F.when(F.col("left") > 0, mine).alias("rooms"))


def assign_shards(df: DataFrame, key: str = "doc_id", text: str = "text", shards: int = 40,
                  virtual_nodes: int = 128) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard) to every row.

    Numbers of rows per shard differ by one at most. A row's place on the ring depends on
    key and text, so NULL or repeated keys spread out and copies of a text do too. Rows that are equal in both are told
    apart arbitrarily. Columns named ``shard`` or ``slot`` are replaced.
    """
    keep = [c for c in df.columns if c not in ("shard", "slot")]
    digest = F.xxhash64(F.col(key), F.col(text))
    ring = hash_ring(df.sparkSession, shards, virtual_nodes)
    rows = df.select(*keep, digest.alias("_digest"), F.pmod(digest, F.lit(POSITIONS)).alias("position"))
    loads = rows.groupBy("position").agg(F.count(F.lit(1)).alias("load"))
    nodes = ring.join(loads, "position", "left").groupBy("node", "shard").agg(F.coalesce(F.sum("load"), F.lit(0)).alias("load"))
    plan = bounded_loads(nodes, shards).withColumnRenamed("shard", "home").withColumnRenamed("slot", "first")
    # The ring has POSITIONS rows whatever the data, so its broadcast is bounded.
    owners = ring.select("position", "node").join(plan, "node")
    placed = rows.join(F.broadcast(owners), "position")
    nth = F.row_number().over(Window.partitionBy("node").orderBy("_digest", F.col(key))) - 1
    placed = placed.withColumn("_nth", nth.cast("long"))
    at = F.col("queued") + F.col("_nth") - F.col("stay")
    move = F.get(F.filter("rooms", lambda m: (m["from"] <= at) & (at < m["to"])), F.lit(0))
    stays = F.col("_nth") < F.col("stay")
    placed = placed.withColumn("_move", F.when(~stays, move))
    return placed.select(
        *keep, F.when(stays, F.col("home")).otherwise(F.col("_move.shard")).alias("shard"),
        F.when(stays, F.col("first") + F.col("_nth")).otherwise(F.col("_move.slot") + at - F.col("_move.from")).alias("slot"))
