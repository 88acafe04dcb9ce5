"""Text quality by a linear classifier over n-gram indicators.

Naive Bayes support vectors (Wang and Manning, 2012): each n-gram that a
text holds counts with the logarithm of how much likelier it is in good
than in bad texts; a linear model with hinge loss is fitted on those values
by dual coordinate descent.  The n-grams are runs of three bytes, and runs of
three signs that tell whether a word repeats the one before.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cellscope.llm.sampling import training_sample
from cellscope.llm.text import find_words, id_and_text, record_batch, text_blocks, type_of, word_hashes

ROWS_PER_CLASS = 3000  # labelled documents to learn from, at most
BYTE_CELLS = 1 << 16   # hash cells of the byte runs; the eight word patterns follow
N_FEATURES = BYTE_CELLS + 8


@dataclass
class QualityModel:
    ratios: np.ndarray   # logarithm of how much likelier each n-gram is in good texts
    weights: np.ndarray  # of the linear model, with the ratios multiplied in
    bias: float
    slope: float = 3.0   # from margins to log odds


def indicators(data: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Numbers of the n-grams that each text holds, sorted, each once."""
    wide = np.concatenate([data, [0, 0]]).astype(np.uint32)
    grams = (wide[:-2] | wide[1:-1] << 8 | wide[2:] << 16) * np.uint32(2654435761) >> 16
    low, starts, ends = find_words(data, bounds)
    words = word_hashes(low, starts, ends)
    first = np.searchsorted(starts, bounds)
    repeats = np.zeros(len(words), dtype=np.uint32)
    repeats[1:] = words[1:] == words[:-1]
    repeats[first[first < len(words)]] = 0
    patterns = BYTE_CELLS + (repeats[:-2] << 2 | repeats[1:-1] << 1 | repeats[2:])
    seen = np.zeros(N_FEATURES, dtype=bool)
    for a, b, i, j in zip(bounds[:-1], bounds[1:], first[:-1], first[1:]):
        seen[:] = False
        seen[grams[a:max(a, b - 2)]] = True
        seen[patterns[i:max(i, j - 2)]] = True
        yield np.flatnonzero(seen)


def length(ratios: np.ndarray) -> float:
    """Length of a text's vector, with one more element for the bias."""
    return float(np.sqrt(ratios @ ratios + 1))


def fit(texts: list[str], labels: list[int], cost: float = 1.0, rounds: int = 20, prior: float = 1.0) -> QualityModel:
    """Fit on texts labelled 0 or 1; without examples of both classes every text scores 0.5."""
    y = np.array(labels)
    model = QualityModel(np.zeros(N_FEATURES), np.zeros(N_FEATURES), 0.0)
    if len(set(labels)) < 2:
        return model
    rows = []
    counts = np.full((2, N_FEATURES), prior)
    for text, label in zip(texts, y):
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        row = next(indicators(data, np.array([0, len(data)]))).astype(np.int32)
        rows.append(row)
        counts[label, row] += 1
    size = np.bincount(y, minlength=2) + 2 * prior
    ratio = np.log(counts[1] / size[1]) - np.log(counts[0] / size[0])
    sign = np.where(y == 1, 1.0, -1.0)
    norms = [length(ratio[r]) for r in rows]
    # Dual coordinate descent (Hsieh et al., 2008) on unit-length rows; the last weight is the bias.
    alpha, w, bias = np.zeros(len(rows)), np.zeros(N_FEATURES), 0.0
    caps = cost * len(y) / (2 * np.bincount(y, minlength=2)[y])
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            row, n = rows[i], norms[i]
            slack = sign[i] * (w[row] @ ratio[row] + bias) / n - 1
            step = np.clip(alpha[i] - slack, 0, caps[i]) - alpha[i]
            if step:
                alpha[i] += step
                w[row] += step * sign[i] / n * ratio[row]
                bias += step * sign[i] / n
    return QualityModel(ratio, w * ratio, float(bias))


def train(docs: DataFrame, labels: DataFrame, label_col: str = "quality", rows_per_class: int = ROWS_PER_CLASS
          ) -> QualityModel:
    """Fit on at most ``rows_per_class`` labelled documents of either class."""
    return fit(*training_sample(docs, labels, label_col, rows_per_class))


def block_scores(model: QualityModel, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    margins = [(model.weights[row].sum() + model.bias) / length(model.ratios[row]) for row in indicators(data, bounds)]
    return 1 / (1 + np.exp(-model.slope * np.array(margins)))


def score(df: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``df``: its id and ``score`` from 0 to 1; null and empty texts get the score of no n-grams."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, data, bounds in text_blocks(batches):
            yield record_batch({id_col: ids, "score": block_scores(model, data, bounds)})

    return id_and_text(df, id_col, text_col).mapInArrow(run, f"`{id_col}` {type_of(df, id_col)}, score double")
