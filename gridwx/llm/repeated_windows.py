"""Remove stretches of text that an earlier document already holds, byte for byte.

Suffixes are ordered only as deep as the threshold, most significant digit first; equal
groups are then the repeated windows. The first digit is a short run of bytes: every
window is filed under the run inside it with the smallest hash, so equal windows share
it, and only runs seen in several documents are looked at further. The second digit is all text that
the run's windows cover, which settles copies at once. What remains is told apart
by whole windows.

Documents are sorted by key and packed into chunks. A chunk compares its own documents in
memory and sends one entry per distinct digit, however often its documents repeat it; so the
entries that meet for a popular passage number as many as the chunks.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwx.llm.tables import staged

RUN = 20
BLOCK = 1 << 14


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", window: int = 50,
                   chunk_bytes: int = 1 << 20) -> DataFrame:
    """``key``, ``n_bytes``, ``kept`` (the remaining bytes) and ``removed`` (start, end) per row.

    A byte goes if a string of ``window`` bytes covers it that also starts in a row with a
    smaller key. All is judged on the input. NULL texts are empty. Rows with a NULL key are
    neither smaller nor larger than others and stay whole; rows that share a key do not affect each other.
    """
    digits = max(8, 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # The packing writes bytes as text columns hold them; cuts may fall inside a character.
    rows = df.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    packed = rows.where("key is not null").repartitionByRange("key").sortWithinPartitions("key").mapInArrow(
        lambda batches: _pack(batches, chunk_bytes), "chunk bigint, keys binary, ends binary, text binary")
    chunks = staged(packed, "chunks")

    entries = chunks.mapInArrow(lambda b: _run_entries(b, window, digits), ENTRY)
    marks = staged(_gathered(entries), "repeated-runs")
    marked = chunks.join(marks, "chunk", "left")
    entries = marked.mapInArrow(lambda b: _window_entries(b, window, digits), ENTRY)
    windows = staged(_gathered(entries).select("chunk", F.col("known").alias("windows")), "repeated-windows")
    out = marked.join(windows, "chunk", "left").mapInArrow(
        lambda b: _cut(b, window), "key bigint, n_bytes bigint, kept binary, removed array<struct<start:bigint,end:bigint>>")
    whole = rows.where("key is null").select(
        "key", F.length("text").cast("long").alias("n_bytes"), F.col("text").alias("kept"),
        F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)").alias("removed"))
    return out.union(whole).withColumnRenamed("key", key)


ENTRY = "digit int, chunk bigint, entries binary"


def _gathered(entries: DataFrame) -> DataFrame:
    """What each chunk has to know about its entries, one row per chunk."""
    found = entries.groupBy("digit").applyInArrow(_compare, "chunk bigint, known binary, shared binary")
    return found.groupBy("chunk").agg(F.collect_list("known").alias("known"), F.collect_list("shared").alias("shared"))


def _pack(batches, chunk_bytes):
    keys, texts, size = [], [], 0

    def chunk():
        return pa.RecordBatch.from_pydict({
            "chunk": pa.array([keys[0]], pa.int64()), "keys": [np.array(keys, np.int64).tobytes()],
            "ends": [np.cumsum([len(t) for t in texts], dtype=np.int64).tobytes()], "text": [b"".join(texts)]})

    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if size >= chunk_bytes and key != keys[-1]:
                yield chunk()
                keys, texts, size = [], [], 0
            keys.append(key)
            texts.append(text)
            size += len(text)
    if keys:
        yield chunk()


def _run_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from every position, in blocks that fit the cache."""
    out = np.empty(len(data) - length + 1, np.uint64)
    for at in range(0, len(out), BLOCK):
        out[at:at + BLOCK] = _block_hashes(data[at:at + BLOCK + length - 1], length)
    return out


def _block_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Run hashes built by doubling."""
    n = len(data) - length + 1
    out, done, width, base = np.zeros(n, np.uint64), 0, 1, 0x9E3779B97F4A7C15
    power = data.astype(np.uint64) + np.uint64(1)
    while length:
        if length & 1:
            out = out * np.uint64(base) + power[done:done + n]
            done += width
        length >>= 1
        if length:
            power = power[:-width] * np.uint64(base) + power[width:]
            base, width = base * base % (1 << 64), 2 * width
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(32))


def _smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` values from every position."""
    n, span = len(values) - width + 1, 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:n], values[width - span:width - span + n]) if span < width else values[:n]


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n, base, np.uint64)])


def _stretch_hashes(hashes: np.ndarray, start: np.ndarray, stop: np.ndarray, base: int) -> np.ndarray:
    """A hash of the run hashes from start to stop, from running sums weighted by powers of ``base``."""
    size = 1 << len(hashes).bit_length()
    sums = np.r_[np.uint64(0), np.cumsum(hashes * _powers(base, size)[:len(hashes)])]
    back = _powers(pow(base, -1, 1 << 64), size)[start]
    return (sums[stop] - sums[start]) * back + (stop - start).astype(np.uint64)


BASES = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)


def _runs(text: bytes, ends: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Stretches of window starts filed under one run: first, last, run hash, hash of all text
    covered, row; and the run hashes of all positions."""
    run = min(RUN, window)
    if len(text) < window:
        none, no_hash = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        return none, none, no_hash, no_hash, none, no_hash
    hashes = _run_hashes(np.frombuffer(text, np.uint8), run)
    low = np.uint64((1 << len(text).bit_length()) - 1)
    # The position in the low bits tells where the smallest is, the first if several are.
    at = _smallest_ahead((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), window - run + 1) & low
    inside = np.ones(len(at), bool)
    for end in ends[:-1].tolist():
        inside[max(0, end - window + 1):end] = False
    start = np.flatnonzero(inside)
    of = at[start].astype(np.int64)
    new = np.flatnonzero(np.r_[True, (of[1:] != of[:-1]) | (start[1:] != start[:-1] + 1)][:len(start)])
    first, last = start[new], start[np.r_[new[1:] - 1, len(start) - 1][:len(new)]]
    covered = _stretch_hashes(hashes, first, last + window - run + 1, BASES[0])
    return first, last, hashes[of[new]], covered, np.searchsorted(ends, first, side="right"), hashes


def _entries(chunk: int, high: np.ndarray, low: np.ndarray, digits: int):
    """Rows of one chunk's (high, low) pairs, dealt by ``high``."""
    digit = (high % np.uint64(digits)).astype(np.int32)
    order = np.argsort(digit, kind="stable")
    cuts = np.flatnonzero(np.r_[True, np.diff(digit[order]) != 0]) if len(order) else []
    blobs = [np.concatenate([high[part], low[part]]).tobytes() for part in np.split(order, cuts[1:])] if len(order) else []
    return pa.RecordBatch.from_pydict({
        "digit": pa.array([int(digit[order[c]]) for c in cuts], pa.int32()),
        "chunk": pa.array([chunk] * len(blobs), pa.int64()), "entries": pa.array(blobs, pa.binary())})


def _varying(runs: np.ndarray, covered: np.ndarray) -> np.ndarray:
    """Runs that occur with different text covered."""
    order = np.argsort(runs)
    runs, covered = runs[order], covered[order]
    return np.unique(runs[1:][(runs[1:] == runs[:-1]) & (covered[1:] != covered[:-1])])


def _chunks(batches):
    for batch in batches:
        for row in batch.to_pylist():
            yield row, np.frombuffer(row["ends"], np.int64)


def _run_entries(batches, window, digits):
    for row, ends in _chunks(batches):
        _, _, runs, covered, _, _ = _runs(row["text"], ends, window)
        values, one = np.unique(runs, return_index=True)
        low = np.where(np.isin(values, _varying(runs, covered)), np.uint64(0), covered[one] | np.uint64(1))
        yield _entries(row["chunk"], values, low, digits)


def _compare(table: pa.Table) -> pa.Table:
    """Of one digit's entries, the highs that a smaller chunk has with the same low (known), and those
    that chunks share with different lows. A low of 0 stands for several."""
    chunks = table.column("chunk").to_pylist()
    blobs = [np.frombuffer(b, np.uint64) for b in table.column("entries").to_pylist()]
    sizes = [len(b) // 2 for b in blobs]
    high = np.concatenate([b[:n] for b, n in zip(blobs, sizes)])
    low = np.concatenate([b[n:] for b, n in zip(blobs, sizes)])
    rank = np.argsort(np.argsort(np.array(chunks, np.int64), kind="stable"), kind="stable")
    of = np.repeat(np.arange(len(chunks)), sizes)
    order = np.lexsort((rank[of], low, high))
    high, low, of = high[order], low[order], of[order]
    new_high = np.r_[True, high[1:] != high[:-1]]
    new_low = new_high | np.r_[True, low[1:] != low[:-1]]
    group = np.cumsum(new_high) - 1
    entries, lows = np.bincount(group), np.bincount(group, new_low)
    several = np.bincount(group, low == 0) > 0
    known = ~new_low & (low != 0)
    shared = ~known & ((entries > 1) & ((lows > 1) | several))[group]
    out: dict[str, list] = {"chunk": [], "known": [], "shared": []}
    hits = np.flatnonzero(known | shared)
    hits = hits[np.argsort(of[hits], kind="stable")]
    for part in np.split(hits, np.flatnonzero(np.diff(of[hits])) + 1) if len(hits) else []:
        out["chunk"].append(chunks[of[part[0]]])
        out["known"].append(high[part[known[part]]].tobytes())
        out["shared"].append(high[part[shared[part]]].tobytes())
    return pa.table({"chunk": pa.array(out["chunk"], pa.int64()), "known": pa.array(out["known"], pa.binary()),
                     "shared": pa.array(out["shared"], pa.binary())})


def _values(blobs: list[bytes] | None) -> np.ndarray:
    return np.frombuffer(b"".join(blobs or []), np.uint64)


def _starts(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All positions of the stretches first to last."""
    n = last - first + 1
    return np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum()) if len(n) else first


def _digests(hashes: np.ndarray, starts: np.ndarray, window: int, base: int) -> np.ndarray:
    return _stretch_hashes(hashes, starts, starts + window - min(RUN, window) + 1, base)


def _window_entries(batches, window, digits):
    for row, ends in _chunks(batches):
        shared = _values(row["shared"])
        if not len(shared):
            continue
        first, last, runs, covered, _, hashes = _runs(row["text"], ends, window)
        look = np.flatnonzero(np.isin(runs, shared))
        look = look[np.unique(covered[look], return_index=True)[1]]
        starts = _starts(first[look], last[look])
        high, one = np.unique(_digests(hashes, starts, window, BASES[0]), return_index=True)
        yield _entries(row["chunk"], high, _digests(hashes, starts[one], window, BASES[1]) | np.uint64(1), digits)


def _after_smaller(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """True where an equal value occurs with a smaller key; keys ascend."""
    if not len(values):
        return np.zeros(0, bool)
    _, first, which = np.unique(values, return_index=True, return_inverse=True)
    return keys[first][which] < keys


def _cut(batches, window):
    for row, ends in _chunks(batches):
        text, keys = row["text"], np.frombuffer(row["keys"], np.int64)
        first, last, runs, covered, of, hashes = _runs(text, ends, window)
        gone = np.isin(runs, _values(row["known"])) | _after_smaller(covered, keys[of])
        look = np.flatnonzero(~gone & (np.isin(runs, _varying(runs, covered)) | np.isin(runs, _values(row["shared"]))))
        starts = _starts(first[look], last[look])
        digests = _digests(hashes, starts, window, BASES[0])
        owner = np.repeat(of[look], last[look] - first[look] + 1)
        hit = starts[_after_smaller(digests, keys[owner]) | np.isin(digests, _values(row["windows"]))]
        change = np.zeros(len(text) + 1, np.int32)
        np.add.at(change, np.r_[first[gone], hit], 1)
        np.add.at(change, np.r_[last[gone], hit] + window, -1)
        removed = np.cumsum(change)[:-1] > 0
        yield _kept_rows(text, keys, ends, removed)


def _kept_rows(text, keys, ends, removed):
    out: dict[str, list] = {"key": keys.tolist(), "n_bytes": [], "kept": [], "removed": []}
    begin = 0
    for end in ends.tolist():
        edges = np.flatnonzero(np.diff(np.r_[False, removed[begin:end], False])).tolist()
        spans = list(zip(edges[::2], edges[1::2]))
        keep = zip([0, *edges[1::2]], [*edges[::2], end - begin])
        out["n_bytes"].append(end - begin)
        out["kept"].append(b"".join(text[begin + a:begin + b] for a, b in keep))
        out["removed"].append([{"start": a, "end": b} for a, b in spans])
        begin = end
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.RecordBatch.from_pydict({
        "key": pa.array(out["key"], pa.int64()), "n_bytes": pa.array(out["n_bytes"], pa.int64()),
        "kept": pa.array(out["kept"], pa.binary()), "removed": pa.array(out["removed"], span)})
