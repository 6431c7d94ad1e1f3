"""Language identification: averaged hashed subword embeddings with a linear softmax.

A text is the mean embedding of its byte 3- and 4-grams, which are hashed into a fixed
number of rows; a linear layer turns it into language scores. Both are trained by
stochastic gradient descent on a bounded sample. As the model is linear after the mean,
prediction sums one small vector per n-gram, over whole texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS = 1 << 15
GRAMS = (3, 4)
# Letters in lower case; digits, punctuation and blanks all count as one blank.
FOLD = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256)], np.uint32)
PIECE = 1 << 16
LEAST = 20


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed n-gram occurs in the text."""
    data = np.frombuffer((" " + text + " ").encode(), np.uint8)
    counts = np.zeros(ROWS, np.int64)
    for at in range(0, len(data), PIECE):
        b = FOLD[data[at:at + PIECE + max(GRAMS) - 1]]
        for n in GRAMS:
            if len(b) >= n:
                code = b[:len(b) - n + 1].copy()
                for k in range(1, n):
                    code = (code << np.uint32(8)) | b[k:len(b) - n + 1 + k]
                rows = ((code * np.uint32(2654435761) + np.uint32(n)) * np.uint32(2246822519)) >> np.uint32(17)
                counts += np.bincount(rows[:PIECE], minlength=ROWS)
    return counts


@dataclass
class LanguageModel:
    """Languages, the score each n-gram adds per language, and the calibration."""

    languages: list[str]
    scores: np.ndarray
    sharpness: float = 1.0
    reject_below: float = 0.0

    def logits(self, text: str) -> np.ndarray:
        counts = gram_counts(text)
        return counts @ self.scores / max(1, counts.sum())

    def predict(self, text: str) -> tuple[str, float]:
        z = self.sharpness * self.logits(text)
        p = np.exp(z - z.max())
        return self.languages[int(z.argmax())], float(p.max() / p.sum())


def train(texts: list[str], labels: list[str], size: int = 16, epochs: int = 5, rate: float = 20.0,
          max_error: float = 0.01, seed: int = 1) -> LanguageModel:
    """Fit embeddings and softmax on four fifths of the texts, and calibrate on the rest.

    Calibration sets the sharpness that makes the held-back labels likeliest, and the score below which
    predictions are rejected so that at most ``max_error`` of the accepted ones are wrong.
    """
    languages = sorted(set(labels))
    y = np.array([languages.index(x) for x in labels])
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(texts))
    back = order[:len(order) // 5]
    embed = rng.normal(0, 0.1, (ROWS, size))
    out = np.zeros((size, len(languages)))
    grams = []
    for t in texts:
        counts = gram_counts(t)
        rows = np.flatnonzero(counts)
        grams.append((rows, counts[rows] / counts.sum()))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(order[len(back):]):
            rows, share = grams[i]
            mean = share @ embed[rows]
            z = mean @ out
            p = np.exp(z - z.max())
            p /= p.sum()
            p[y[i]] -= 1
            down = out @ p
            out -= 0.1 * step * np.outer(mean, p)
            embed[rows] -= step * share[:, None] * down
    model = LanguageModel(languages, embed @ out)
    if len(back):
        z = np.array([share @ model.scores[rows] for rows, share in (grams[i] for i in back)])
        best = []
        for sharpness in (0.5, 1.0, 2.0, 4.0, 8.0):
            p = np.exp(sharpness * (z - z.max(axis=1, keepdims=True)))
            p /= p.sum(axis=1, keepdims=True)
            best.append((-np.log(p[np.arange(len(back)), y[back]] + 1e-12).mean(), sharpness, p))
        _, model.sharpness, p = min(best, key=lambda x: x[0])
        top, wrong = p.max(axis=1), p.argmax(axis=1) != y[back]
        down = np.argsort(-top)
        share_wrong = np.cumsum(wrong[down]) / np.arange(1, len(down) + 1)
        fine = np.flatnonzero(share_wrong <= max_error)
        model.reject_below = float(top[down[fine[-1]]]) if len(fine) and fine[-1] + 1 < len(down) else 0.0 if len(fine) else 1.0
    return model


def identify_languages(df: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", lang: str = "lang",
                       sample: int = 4000) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``accepted`` to every row.

    The model learns from about ``sample`` rows where ``learn`` holds and language and text are
    given: as many of each language, but ``LEAST`` rows of it where there are so many. Which rows depends on keys alone. Texts that are NULL or have no letters are
    ``und`` with score 0; so is every text if there is nothing to learn from. ``accepted`` is false for these and for
    predictions that calibration rejects. Columns with added names are replaced.
    """
    labelled = df.where(learn & F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang).count().collect()}
    rows = []
    if sizes:
        drawn = F.xxhash64(F.lit("language sample"), F.col(key), F.col(text)).alias("drawn")
        each = max(LEAST, sample / len(sizes))
        # Hashes are even over all of bigint, so the share below a bound is that of the rows.
        bounds = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, int((min(1, each / n) - 0.5) * (2 ** 64 - 2048)))])
        rows = labelled.select(text, lang, drawn).where(F.col("drawn") <= F.element_at(bounds, F.col(lang))).collect()
        rows.sort(key=lambda r: (r.drawn, r[1]))
    keep = [c for c in df.columns if c not in ("lang_pred", "score", "accepted")]
    if not rows:
        return df.select(*keep, F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    model = df.sparkSession.sparkContext.broadcast(train([r[0] for r in rows], [r[1] for r in rows]))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.value.predict(t or "") for t in texts], columns=["lang_pred", "score"])

    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    out = df.select(*keep, letters.alias("_letters"), predict(F.col(text)).alias("_p"))
    score = F.when(F.col("_letters"), F.col("_p.score")).otherwise(0.0)
    return out.select(*keep, F.when(F.col("_letters"), F.col("_p.lang_pred")).otherwise("und").alias("lang_pred"),
                      score.alias("score"), (F.col("_letters") & (score >= model.value.reject_below)).alias("accepted"))
