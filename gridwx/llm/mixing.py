"""Mix sources to target weights by Sainte-Laguë apportionment of equal blocks of words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridwx.llm.text import word_count

BUCKETS = 1024
FEW = 128
FINER = 16


def source_targets(sizes: DataFrame, epochs: int = 3) -> DataFrame:
    """Target words per source, from rows (source, source_size).

    Sources in code-point order, NULL last, weigh 1, 2, 3, 1, 2, 3, ... and share the
    words of all. No target exceeds ``epochs`` times its source's size; what is cut off goes
    to the others by weight. In order of size per weight, the sources that reach their
    ceiling come first, so one pass of running sums finds the common level of the rest.
    """
    weight = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1
    ceiling = F.col("source_size") * F.lit(epochs)
    s = sizes.withColumn("weight", weight).withColumn("ceiling", ceiling)
    upto = Window.orderBy(F.col("ceiling") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("ceiling").over(upto.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    everything = Window.partitionBy(F.lit(1))
    rest = F.sum("weight").over(everything) - F.sum("weight").over(upto) + F.col("weight")
    s = s.withColumn("level", (F.sum("source_size").over(everything) - before) / rest)
    full = F.col("ceiling") / F.col("weight") <= F.col("level")
    level = F.max(F.when(~full, F.col("level"))).over(everything)
    target = F.when(full, F.col("ceiling").cast("double")).otherwise(F.col("weight") * level)
    return s.withColumn("target", target).drop("weight", "ceiling", "level")


def source_words(targets: DataFrame, blocks: int) -> DataFrame:
    """Words per source (column ``words``), and those of the sources before it (``first``).

    One block for every shard is 1 / ``blocks`` of the mix. Sources whose target is fewer than ``FEW``
    blocks share smaller ones among themselves, ``FINER`` times smaller at every level, down to a
    word, so that small sources come as near their targets as large ones.

    Sainte-Laguë within a level: seat i of a source has the quotient target / (2 i + 1), and the
    highest quotients win, whatever their source. Rounding shifts the sum of n sources by n / 2 seats
    at most, which bounds each source's seats from both sides; only those in between are compared.
    """
    everything, peers = Window.partitionBy(F.lit(1)), Window.partitionBy("level")
    some = (targets.where("target > 0").select("source_key", "target")
            .withColumn("block", F.sum("target").over(everything) / blocks))
    finest = F.ceil(F.log(float(FINER), F.col("block")))
    level = F.greatest(F.lit(0), F.least(finest, F.ceil(F.log(float(FINER), F.col("block") * FEW / F.col("target")))))
    some = (some.withColumn("level", level).withColumn("block", F.col("block") / F.pow(F.lit(float(FINER)), "level"))
            .withColumn("share", F.col("target") / F.sum("target").over(peers))
            .withColumn("seats", F.round(F.sum("target").over(peers) / F.col("block")).cast("long"))
            .withColumn("slack", F.count(F.lit(1)).over(peers) / 2))
    sure = F.greatest(F.lit(0), F.floor(F.col("share") * (F.col("seats") - F.col("slack"))) - 1)
    most = F.ceil(F.col("share") * (F.col("seats") + F.col("slack"))) + 1
    some = some.withColumn("sure", sure).withColumn("open", F.col("seats") - F.sum("sure").over(peers))
    seats = some.select("*", F.explode(F.sequence("sure", most)).alias("seat"))
    rank = F.row_number().over(peers.orderBy((F.col("target") / (2 * F.col("seat") + 1)).desc(), "source_key"))
    won = seats.withColumn("won", (rank <= F.col("open")).cast("long")).groupBy("source_key", "level", "block", "sure").agg(
        F.sum("won").alias("won"))
    # Rounding the running sum, not each source, keeps the sum of many sources of a few words.
    order = Window.orderBy("level", "source_key")
    upto = F.round(F.sum((F.col("sure") + F.col("won")) * F.col("block")).over(order)).cast("long")
    ends = won.select("source_key", upto.alias("upto"), "level")
    first = F.lag("upto", 1, 0).over(order)
    ends = ends.select("source_key", first.alias("first"), (F.col("upto") - first).alias("words"))
    return targets.join(ends, "source_key", "left").fillna(0, ["first", "words"])


def mix_sources(df: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                shards: int = 16, blocks: int = 8192, epochs: int = 3, seed: int = 7) -> DataFrame:
    """Add size, source_size, target, taken, copies and mix_shard to every row.

    The mix has as many words as the table, in ``shards`` equal shards of ``blocks`` equal
    blocks. A source's texts, in an order drawn from ``seed``, form one stream that may
    repeat up to ``epochs`` times, and the mix takes its first words, as many as the source's blocks hold;
    small sources have smaller blocks. The stretches taken follow each other, large sources first, and
    are dealt to the shards in turn, a block each. ``taken`` counts the words of a text inside its source's stretch, ``copies``
    the passes in which the middle of the text is inside, ``mix_shard`` where the first
    copy goes (NULL: none). Texts without words have size 0 and take 0.

    The order depends on key and text alone, so reruns agree; equal rows are told apart
    arbitrarily. NULL sources form one source. Columns of ``df`` with added names are replaced.
    """
    added = ("size", "source_size", "target", "taken", "copies", "mix_shard")
    keep = [c for c in df.columns if c not in added]
    drawn = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    source_key = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("-"))
    rows = df.select(*keep, word_count(F.col(text)).alias("size"), source_key.alias("_source"), drawn.alias("_drawn"),
                     F.pmod(drawn, F.lit(BUCKETS)).alias("_bucket"))
    buckets = rows.groupBy("_source", "_bucket").agg(
        F.sum("size").alias("bucket_size"), F.first(F.col(source).cast("string")).alias("source"))
    by_source = Window.partitionBy("_source")
    sizes = buckets.groupBy(F.col("_source").alias("source_key"), "source").agg(F.sum("bucket_size").alias("source_size"))
    plan = source_words(source_targets(sizes, epochs), blocks)
    block = F.sum("source_size").over(Window.partitionBy(F.lit(1))) / F.lit(float(shards * blocks))
    end = F.least(F.col("words"), F.col("source_size") * epochs)
    plan = plan.select(F.col("source_key").alias("_source"), "source_size", "target", block.alias("_block"),
                       F.col("first").alias("_first"), end.alias("_end"))
    start = F.sum("bucket_size").over(by_source.orderBy("_bucket")) - F.col("bucket_size")
    offsets = buckets.select("_source", "_bucket", start.alias("_start")).join(plan, "_source")
    within = Window.partitionBy("_source", "_bucket").orderBy("_drawn").rowsBetween(Window.unboundedPreceding, 0)
    placed = (rows.join(offsets, ["_source", "_bucket"])
              .withColumn("_start", F.col("_start") + F.sum("size").over(within) - F.col("size")))
    taken, copies = F.lit(0).cast("long"), F.lit(0)
    for epoch in range(epochs):
        at = F.col("_start") + epoch * F.col("source_size")
        taken = taken + F.greatest(F.lit(0), F.least(F.col("size"), F.col("_end") - at))
        copies = copies + (at + F.col("size") / 2 < F.col("_end")).cast("int")
    shard = F.when(F.col("copies") > 0, F.floor((F.col("_first") + F.col("_start")) / F.col("_block")) % shards)
    return (placed.withColumn("taken", taken).withColumn("copies", copies)
            .select(*keep, "size", "source_size", "target", "taken", "copies", shard.cast("int").alias("mix_shard")))
