"""Near-duplicate groups by SimHash fingerprints that differ in few bits.

Links between fingerprints are found by the generalised pigeonhole principle: the 64 bits
are cut into parts, correlated bits together, and every part gets a distance threshold
such that two fingerprints within the distance agree within the threshold on some part. The
thresholds may differ; dynamic programming picks those with the fewest expected probes and
candidates. Candidates are then compared in full.
"""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridwx.llm.components import connected_components
from gridwx.llm.tables import staged, staged_rows

SEED = 42
CROWDED = 64  # members of a part value beyond which comparing pairs costs more than one-bit neighbours


def simhash(text: str | None, shingle: int = 3) -> int:
    """64-bit fingerprint: bit i is set if it is set in over half of the shingles' hashes.

    Shingles are runs of ``shingle`` words of the text with A-Z lower-cased; a shorter text is
    one shingle, and a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    runs = map(b" ".join, zip(*(islice(words, k, None) for k in range(shingle)))) if n > 1 or len(words) == shingle \
        else iter([b" ".join(words)])
    hashes = map(xxhash.xxh64_intdigest, runs, repeat(SEED))
    ones = np.zeros(64, np.int64)
    while len(part := np.fromiter(islice(hashes, 65536), np.uint64)):
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """``simhash`` as a column; the 64 bits are read as a signed bigint."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64))

    return of(text)


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                    distance: int = 2, keep_text: bool = True) -> DataFrame:
    """Add ``fingerprint`` (16 hex digits), ``component_id`` and ``first_of_component``.

    Texts link when their fingerprints differ in at most ``distance`` bits; a component is
    what links join together, named by its smallest key. One row per component is its
    first: the smallest key, and one of them if rows repeat it. NULL keys come last and
    name a component only where it has no other. NULL texts count as empty; all texts
    without words share a component. Columns with added names are replaced.
    """
    keep = [c for c in df.columns if c not in ("fingerprint", "component_id", "first_of_component") and (keep_text or c != text)]
    rows, row = staged_rows(df.select(*[c for c in df.columns if c in keep], fingerprint(F.col(text), shingle).alias("_bits")), "fingerprints")
    first = F.min(F.struct(F.col(key).isNull().alias("last"), F.col(key).alias("key"), F.col(row).alias("row"))).alias("first")
    distinct = staged(rows.groupBy("_bits").agg(first), "distinct-fingerprints")
    roots = connected_components(close_pairs(distinct.select(F.col("_bits").alias("bits")), distance))
    rooted = distinct.join(roots.withColumnRenamed("node", "_bits"), "_bits", "left").withColumn("root", F.coalesce("root", "_bits"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("of_all"))
    groups = staged(rooted.join(firsts, "root").select("_bits", "of_all"), "fingerprint-groups")
    return rows.join(groups, "_bits").select(
        *keep, F.lower(F.lpad(F.hex("_bits"), 16, "0")).alias("fingerprint"), F.col("of_all.key").alias("component_id"),
        (F.col(row) == F.col("of_all.row")).alias("first_of_component"))


def close_pairs(bits: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``distance`` bits, from distinct ``bits``.

    Where a part value has at most ``CROWDED`` members they are compared in pairs. The
    members of larger ones are linked through the values one bit away from them (for a
    distance of 2, two fingerprints are close exactly if they share such a value or are one), so a
    large group of near copies makes links in proportion to its size. Other distances
    compare all candidates in pairs.
    """
    parts = _choose_parts(bits, distance)
    index = _keyed(bits, [(mask, [0]) for mask, _ in parts])
    probes = _keyed(bits, parts)
    sizes = index.groupBy("part", "value").agg(F.count(F.lit(1)).alias("n"))
    one_each = all(len(flips) == 1 for _, flips in parts)
    limit = CROWDED if distance == 2 else 2 ** 62
    few = sizes.where((F.col("n") <= limit) & (F.col("n") > (1 if one_each else 0))).drop("n")
    pairs = (probes.withColumnRenamed("bits", "a").join(few, ["part", "value"])
             .join(index.withColumnRenamed("bits", "b"), ["part", "value"])
             .where("a <> b").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance).select("a", "b"))
    if distance != 2:
        return pairs
    crowded = index.join(sizes.where(F.col("n") > CROWDED).drop("n"), ["part", "value"]).select("bits").distinct()
    near = crowded.select("bits", F.explode(F.transform(
        _masks([0, *[1 << b for b in range(64)]]), lambda m: F.col("bits").bitwiseXOR(m))).alias("near"))
    # At most 65 fingerprints lie within one bit of a value, so these groups stay small.
    stars = near.groupBy("near").agg(F.min("bits").alias("a"), F.collect_list("bits").alias("all")).where(F.size("all") > 1)
    return pairs.union(stars.select("a", F.explode("all").alias("b")).where("a <> b"))


def _keyed(bits: DataFrame, parts: list[tuple[int, list[int]]]) -> DataFrame:
    """One row per fingerprint, part and bit flip, with the part's value after the flip."""
    def values(i: int, mask: int, flips: list[int]) -> Column:
        value = F.col("bits").bitwiseAND(F.lit(mask))
        return F.transform(_masks(flips), lambda m: F.struct(F.lit(i).alias("part"), value.bitwiseXOR(m).alias("value")))

    keys = F.concat(*[values(i, mask, flips) for i, (mask, flips) in enumerate(parts)])
    return bits.select("bits", F.explode(keys).alias("k")).select("bits", "k.*")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _masks(flips: list[int]) -> Column:
    return F.array(*[F.lit(_signed(f)).cast("long") for f in flips])


def _choose_parts(bits: DataFrame, distance: int) -> list[tuple[int, list[int]]]:
    """The mask of each used part, with the bit flips within its threshold."""
    together = _bits_set_together(bits)
    options = {m: _correlated_parts(together, m) for m in range(2, distance + 2)} if distance else {1: [list(range(64))]}
    masks = {(m, i): sum(1 << b for b in part) for m, parts in options.items() for i, part in enumerate(parts)}
    # Sum of squared group sizes: pairs that agree on a part, counted over all fingerprints.
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("m"), F.lit(i).alias("i"), F.col("bits").bitwiseAND(F.lit(_signed(mask))).alias("v"))
                                 for (m, i), mask in masks.items()]))
    groups = bits.select(values.alias("k")).groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    agreeing = {(r.m, r.i): (r.n, r.pairs) for r in groups.groupBy("k.m", "k.i").agg(
        F.sum("n").alias("n"), F.sum(F.col("n").cast("double") * F.col("n")).alias("pairs")).collect()}
    best = (float("inf"), [])
    for m, parts in options.items():
        costs = []
        for i, part in enumerate(parts):
            n, pairs = agreeing.get((m, i), (0, 0.0))
            costs.append([0.0] + [(n + pairs) * len(_flips(part, t)) for t in range(distance + 1)])
        total, thresholds = allocate_thresholds(costs, distance)
        if total < best[0]:
            best = (total, [(_signed(masks[m, i]), _flips(part, t)) for i, (part, t) in enumerate(zip(parts, thresholds)) if t >= 0])
    return best[1]


def allocate_thresholds(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """Thresholds (-1: part unused) that sum to distance - parts + 1 at the least total cost.

    ``costs[i][t + 1]`` is the cost of threshold t for part i.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (total, chosen) in best.items():
            for units, cost in enumerate(part):
                if used + units <= distance + 1:
                    option = (total + cost, [*chosen, units - 1])
                    step[used + units] = min(step.get(used + units, option), option)
        best = step
    return best[distance + 1]


def _flips(part: list[int], threshold: int) -> list[int]:
    return [sum(1 << b for b in some) for t in range(threshold + 1) for some in combinations(part, t)]


def _bits_set_together(bits: DataFrame) -> np.ndarray:
    """Correlation of the 64 bits over all fingerprints."""

    def count(batches):
        total = np.zeros((65, 65))
        for b in batches:
            x = np.unpackbits(b["bits"].to_numpy(np.int64).view(np.uint8), bitorder="little").reshape(-1, 64)
            x = np.hstack([x, np.ones((len(x), 1), np.uint8)]).astype(np.float32)
            total += x.T @ x
        i, j = np.indices(total.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "n": total.ravel()})

    total = np.zeros((65, 65))
    for r in bits.mapInPandas(count, "i int, j int, n double").groupBy("i", "j").agg(F.sum("n").alias("n")).collect():
        total[r.i, r.j] = r.n
    n = max(total[64, 64], 1.0)
    mean = total[64, :64] / n
    cov = total[:64, :64] / n - np.outer(mean, mean)
    spread = np.sqrt(np.maximum(np.diag(cov), 1e-12))
    return cov / np.outer(spread, spread)


def _correlated_parts(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Equal parts; each starts from the free bit with the strongest ties and adds those closest to it."""
    free, out = list(range(64)), []
    strength = np.abs(correlation)
    for left in range(parts, 0, -1):
        size = len(free) // left
        seed = max(free, key=lambda b: strength[b, free].sum())
        part = sorted(free, key=lambda b: (b != seed, -strength[seed, b]))[:size]
        free = [b for b in free if b not in part]
        out.append(sorted(part))
    return out
