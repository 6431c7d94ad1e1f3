"""Document fingerprints that stay comparable between texts of very different length.

A sketch keeps every distinct shingle hash below a fixed fraction of the hash range, so it grows
with its text, and the sketch of a short text can be looked up in that of a long one.
Texts with few hashes below the threshold keep their ``least`` smallest ones instead, so
short texts are compared exactly. Two sketches merge into the sketch of both texts
together, in any order.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

FRACTION = 1 / 16
LEAST = 64
HASH = np.dtype(">u8")
EVERYTHING = np.uint64(2 ** 64 - 1)
PIECE = 1 << 16  # words hashed at a time
BASE = 0x9E3779B97F4A7C15
VALUES = np.random.Generator(np.random.PCG64(42)).integers(0, 2 ** 64, 256, np.uint64)


def threshold(fraction: float) -> np.uint64:
    return np.uint64(min(int(fraction * 2 ** 64), 2 ** 64 - 1))


@lru_cache(4)
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """2^bits powers of ``BASE`` and of its inverse, modulo 2^64."""
    out = np.ones((2, 1 << bits), np.uint64)
    out[:, 1:] = [[BASE], [pow(BASE, -1, 2 ** 64)]]
    return tuple(np.cumprod(out, axis=1))


def distinct(hashes: np.ndarray) -> np.ndarray:
    """Sorted hashes without repeats (faster than ``np.unique`` on short arrays)."""
    hashes = np.sort(hashes)
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def run_hashes(words: list[bytes], length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` words.

    One running sum over the bytes, each weighted by a power of ``BASE``, gives the polynomial hash of any
    run as a difference of two sums; the last steps spread its bits evenly.
    """
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    ends = np.flatnonzero(data == 32)
    starts = np.append(0, ends[:-1] + 1)[:len(words) - length + 1]
    power, inverse = powers(len(data).bit_length())
    sums = np.append(np.uint64(0), np.cumsum(VALUES[data] * power[:len(data)]))
    h = (sums[ends[length - 1:]] - sums[starts]) * inverse[starts]
    for shift, factor in ((32, 0xD6E8FEB86659FD93), (29, 0xBF58476D1CE4E5B9)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(32))


def trimmed(hashes: np.ndarray, fraction: float, least: int) -> np.ndarray:
    """What a sketch keeps of sorted, distinct hashes."""
    return hashes[:max(least, np.searchsorted(hashes, threshold(fraction), "right"))]


def sketch(text: str | None, shingle: int = 5, fraction: float = FRACTION, least: int = LEAST) -> bytes:
    """The sketch of one text: sorted 64-bit hashes, eight bytes each.

    Shingles are runs of ``shingle`` words with A-Z lower-cased; a shorter text is one
    shingle. NULL texts and texts without words have an empty sketch.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return b""
    length = min(shingle, len(words))
    pieces = [run_hashes(words[k:k + PIECE + length - 1], length) for k in range(0, len(words) - length + 1, PIECE)]
    return trimmed(distinct(np.concatenate(pieces)), fraction, least).astype(HASH).tobytes()


def merged(a: bytes, b: bytes, fraction: float = FRACTION, least: int = LEAST) -> bytes:
    """The sketch of two texts together, from their sketches."""
    return trimmed(np.union1d(np.frombuffer(a, HASH), np.frombuffer(b, HASH)), fraction, least).astype(HASH).tobytes()


def known_up_to(hashes: np.ndarray, fraction: float, least: int) -> np.uint64:
    """The largest hash value up to which a sketch holds all hashes of its text."""
    return EVERYTHING if len(hashes) < least else max(threshold(fraction), hashes[-1])


def shared(a: bytes, b: bytes, fraction: float = FRACTION, least: int = LEAST) -> tuple[int, int, int]:
    """Hashes of a, of b and of both, over the range in which both sketches are complete."""
    x, y = (np.frombuffer(s, HASH).astype(np.uint64) for s in (a, b))
    top = min(known_up_to(x, fraction, least), known_up_to(y, fraction, least))
    x, y = (s[:np.searchsorted(s, top, "right")] for s in (x, y))
    return len(x), len(y), len(np.intersect1d(x, y, assume_unique=True))


def likeness(a: bytes, b: bytes, fraction: float = FRACTION, least: int = LEAST) -> float:
    """Estimated share of the shingles of either text that both have; 1 for two empty texts."""
    if a == b:
        return 1.0
    n, m, both = shared(a, b, fraction, least)
    return both / (n + m - both) if n + m else 0.0


def containment(a: bytes, b: bytes, fraction: float = FRACTION, least: int = LEAST) -> float:
    """Estimated share of the shingles of a's text that b's text has; 1 if a is empty."""
    if not a:
        return 1.0
    n, _, both = shared(a, b, fraction, least)
    return both / n if n else 0.0


def sketch_of(text: Column, shingle: int = 5, fraction: float = FRACTION, least: int = LEAST) -> Column:
    """``sketch`` as a binary column."""

    @F.pandas_udf("binary")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([sketch(t, shingle, fraction, least) for t in texts], dtype=object)

    return of(text)


def _pairwise(of, kind: str, a: Column, b: Column, fraction: float, least: int) -> Column:
    """``of`` as a column; a NULL sketch counts as empty."""

    @F.pandas_udf(kind)
    def pairs(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([of(p or b"", q or b"", fraction, least) for p, q in zip(x, y)], dtype=float if kind == "double" else object)

    return pairs(a, b)


def merged_of(a: Column, b: Column, fraction: float = FRACTION, least: int = LEAST) -> Column:
    """``merged`` as a column."""
    return _pairwise(merged, "binary", a, b, fraction, least)


def likeness_of(a: Column, b: Column, fraction: float = FRACTION, least: int = LEAST) -> Column:
    """``likeness`` as a column."""
    return _pairwise(likeness, "double", a, b, fraction, least)


def containment_of(a: Column, b: Column, fraction: float = FRACTION, least: int = LEAST) -> Column:
    """``containment`` as a column."""
    return _pairwise(containment, "double", a, b, fraction, least)
