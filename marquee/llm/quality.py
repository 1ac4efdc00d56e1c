"""Text quality from compression with dictionaries of good and bad text.

Two zstandard dictionaries are built, one from texts labelled good and one
from texts labelled bad.  A text is cut into blocks, and every block is
compressed with each of them.  The dictionary that is closer to the text gives
the smaller size, so the difference of both sizes, divided by their sum, tells
which class the text resembles.  A logistic curve fitted on labelled texts that
neither dictionary has seen turns this into a probability.  It also takes the
compressed share of the raw size, because endless repetition compresses to
nothing with either dictionary and leaves no difference to read.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVEL = 3


def _blocks(text: str | None, block_bytes: int) -> list[bytes]:
    data = (text or "").encode("utf-8", "surrogatepass")
    return [data[i:i + block_bytes] for i in range(0, len(data), block_bytes)] or [b""]


class SizePair:
    """Compressed sizes of texts under the good and the bad dictionary."""

    def __init__(self, good: bytes, bad: bytes, block_bytes: int):
        self.block_bytes = block_bytes
        self.good, self.bad = (self._compressor(d) for d in (good, bad))

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        dictionary = zstandard.ZstdCompressionDict(content)
        dictionary.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False,
                                        write_checksum=False, write_dict_id=False)

    def features(self, text: str | None) -> tuple[float, float, float, float]:
        """Size difference over size sum, log of the compressed share and its square, and shortness."""
        good = bad = raw = 0
        for block in _blocks(text, self.block_bytes):
            good += len(self.good.compress(block))
            bad += len(self.bad.compress(block))
            raw += len(block)
        share = math.log((good + bad) / 2 / (raw + 8))
        return (bad - good) / (bad + good), share, share * share, 1 / math.sqrt(raw + 8)


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the logistic curve over their size features."""

    good: bytes
    bad: bytes
    block_bytes: int
    weights: tuple[float, ...]

    @property
    def tells_apart(self) -> bool:
        """Whether texts of both classes were there to learn from."""
        return any(self.weights[:-1])

    def scorer(self):
        if not self.tells_apart:
            share = 1 / (1 + math.exp(-self.weights[-1]))
            return lambda text: share
        sizes = SizePair(self.good, self.bad, self.block_bytes)

        def score(text: str | None) -> float:
            z = self.weights[-1] + sum(w * x for w, x in zip(self.weights, sizes.features(text)))
            return 1 / (1 + math.exp(-max(-40.0, min(40.0, z))))
        return score


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights (intercept last) by Newton steps; both classes weigh as they occur."""
    mean, spread = x.mean(0), x.std(0) + 1e-9
    z = np.column_stack([(x - mean) / spread, np.ones(len(x))])
    w = np.zeros(z.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve(z.T @ (z * (p * (1 - p))[:, None]) + ridge * len(z) * np.eye(len(w)),
                               z.T @ (y - p) - ridge * len(z) * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    slope = w[:-1] / spread
    return np.append(slope, w[-1] - slope @ mean)


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 3000, dictionary_bytes: int = 65536,
                block_bytes: int = 2048) -> QualityModel:
    """Build dictionaries and calibration from documents whose ``quality`` is labelled 1 (good) or 0 (bad).

    ``docs`` holds ``doc_id`` and ``text``, ``labels`` holds ``doc_id`` and
    ``quality``.  At most ``max_rows`` labels of each class are used, chosen by a
    hash of the id, so only that many texts reach the driver.  Other labels and
    null texts are ignored.  One half builds the
    dictionaries; the other half, unseen by them, fits the curve.  A class with a
    single text uses it for both.  Without any text of one class, every text gets
    the same score: the share of good texts among the labelled ones, which counts
    one more of each class, so it is 0.5 without labels.
    """
    chosen = [labels.where((F.col("quality") == label) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows) for label in (0, 1)]
    rows = (docs.select("doc_id", "text").where("text is not null")
            .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").collect())  # 2 * max_rows ids at most
    texts = {label: [r["text"] for r in sorted(rows, key=lambda r: zlib.crc32(str(r["doc_id"]).encode()))
                     if r["quality"] == label] for label in (0, 1)}
    if not (texts[0] and texts[1]):
        odds = (len(texts[1]) + 1) / (len(texts[0]) + 1)
        return QualityModel(b"", b"", block_bytes, (0.0, 0.0, 0.0, 0.0, math.log(odds)))

    def dictionary(samples: list[str]) -> bytes:
        blocks = [b for t in samples for b in _blocks(t, block_bytes)]
        size = min(dictionary_bytes, sum(map(len, blocks)) // 8)
        try:
            return zstandard.train_dictionary(max(size, 256), blocks).as_bytes()
        except zstandard.ZstdError:  # too little or too uniform text to select from: take the text itself
            return b"".join(blocks)[-dictionary_bytes:].rjust(8)

    good, bad = dictionary(texts[1][::2]), dictionary(texts[0][::2])
    sizes = SizePair(good, bad, block_bytes)
    rest = [(t, label) for label in (0, 1) for t in texts[label][1::2] or texts[label]]
    weights = _logistic(np.array([sizes.features(t) for t, _ in rest]), np.array([label for _, label in rest], float))
    return QualityModel(good, bad, block_bytes, tuple(map(float, weights)))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that a whole text is good, to every row of ``docs``.

    A null text scores as an empty one.  Only ``text`` is read; all other
    columns pass through, except a column named ``score``, which is replaced.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = model.scorer()
        for texts in batches:
            yield pd.Series([of(t) for t in texts], dtype="float64")

    return docs.withColumn("score", score("text"))


def held_out(doc_id) -> Column:
    """True for the quarter of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))
