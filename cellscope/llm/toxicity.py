"""Toxicity of documents, learnt from document labels down to sentences.

Multiple-instance learning: a document is a bag of sentences, of which only
the bag is labelled.  Every sentence gets a probability from its words, and
the document's is their noisy-or, 1 - prod(1 - p).  Training moves the word
weights so that this fits the document labels; the sentences that carry
the probability are then the offending ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cellscope.llm.sampling import training_sample
from cellscope.llm.text import (find_words, id_and_text, leading_bytes, mix, record_batch, text_blocks, type_of,
                                word_hashes)

ROWS_PER_CLASS = 3000  # labelled documents to learn from, at most
FEATURE_BITS = 18
EVIDENCE = 3.0         # standard deviations by which a feature must be commoner in toxic documents
SENTENCE_BIAS = -9.0  # log odds of a sentence without evidence: even thousands of them stay clean
STEMS = (4, 5, 6)      # word beginnings, in bytes, so that inflected forms share a weight

_ENDS_SENTENCE = np.zeros(256, dtype=bool)
_ENDS_SENTENCE[[ord(c) for c in ".!?\n"]] = True


@dataclass
class ToxicityModel:
    weights: np.ndarray  # one a feature
    bias: float          # of a sentence


def sentences(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each sentence starts, and the number of its text.

    A sentence ends after . ! ? or a line break, and with its text.
    """
    ends = np.zeros(len(data) + 1, dtype=bool)
    ends[1:] = _ENDS_SENTENCE[data]
    ends[bounds] = True
    starts = np.flatnonzero(ends[:-1])
    return starts, np.searchsorted(bounds, starts, side="right") - 1


def word_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and its features: the whole word and its beginnings."""
    low, starts, ends = find_words(data, bounds)
    whole = word_hashes(low, starts, ends)
    new = np.concatenate([whole[:1] == whole[:1], whole[1:] != whole[:-1]])  # a word said again at once counts once
    starts, ends, keys = starts[new], ends[new], [whole[new]]
    keys += [mix(leading_bytes(low, starts, ends, n) + np.uint64(n << 56)) for n in STEMS]
    return starts, np.stack([k >> np.uint64(64 - FEATURE_BITS) for k in keys], axis=1).astype(np.int32)


def _log_clean(z: np.ndarray) -> np.ndarray:
    """log(1 - p) of sentences with log odds z."""
    return -np.logaddexp(0, z)


def sentence_scores(model: ToxicityModel, data: np.ndarray, bounds: np.ndarray
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, text number and log odds of every sentence of many texts."""
    starts, owner = sentences(data, bounds)
    at, features = word_features(data, bounds)
    sums = np.bincount(np.searchsorted(starts, at, side="right") - 1, model.weights[features].sum(axis=1), len(starts))
    return starts, owner, sums + model.bias


def document_scores(model: ToxicityModel, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    _, owner, z = sentence_scores(model, data, bounds)
    return 1 - np.exp(np.bincount(owner, _log_clean(z), len(bounds) - 1))


def offending_sentences(model: ToxicityModel, text: str, least: float = 0.5) -> list[tuple[int, int]]:
    """Byte spans of the sentences whose own probability is at least ``least``."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    starts, _, z = sentence_scores(model, data, np.array([0, len(data)]))
    ends = np.append(starts[1:], len(data))
    return [(int(a), int(b)) for a, b, x in zip(starts, ends, z) if x >= np.log(least / (1 - least))]


def _features_of(text: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of sentences, each word's sentence, and the words' features."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    bounds = np.array([0, len(data)])
    starts, _ = sentences(data, bounds)
    at, features = word_features(data, bounds)
    return len(starts), np.searchsorted(starts, at, side="right") - 1, features


def fit(texts: list[str], labels: list[int], rounds: int = 100, rate: float = 0.5, penalty: float = 1.0
        ) -> ToxicityModel:
    """Fit word weights to document labels by gradient steps on the noisy-or likelihood.

    Weights are not negative; a feature needs about ``penalty`` documents
    that nothing else explains to get one.  Without examples of both classes
    every document gets the score of its sentences' bias.
    """
    model = ToxicityModel(np.zeros(1 << FEATURE_BITS, dtype=np.float32), SENTENCE_BIAS)
    y = np.array(labels, dtype=np.float64)
    if len(set(labels)) < 2:
        return model
    # Only features that toxic documents hold more often than chance explains can speak for toxicity.
    held = np.zeros((2, 1 << FEATURE_BITS))
    for i, label in enumerate(labels):
        held[label, np.unique(_features_of(texts[i])[2])] += 1
    odds = y.sum() / (len(y) - y.sum())
    used = np.flatnonzero(held[1] - odds * held[0] > EVIDENCE * np.sqrt(held[1] + odds ** 2 * held[0]))
    number = np.full(1 << FEATURE_BITS, -1, dtype=np.int32)
    number[used] = np.arange(len(used))
    sentence, column, sizes = [], [], []
    for text in texts:
        n, of_word, features = _features_of(text)
        found = number[features]
        word, place = np.nonzero(found >= 0)
        sentence.append((of_word[word] + sum(sizes[-1:])).astype(np.int32))
        column.append(found[word, place])
        sizes.append(n + sum(sizes[-1:]))
    sentence, column = np.concatenate(sentence), np.concatenate(column)
    owner = np.repeat(np.arange(len(y)), np.diff([0, *sizes]))
    share = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())) / len(y)  # both classes weigh the same
    w, squares, bias = np.zeros(len(used)), np.full(len(used), 1e-8), model.bias
    for _ in range(rounds):
        z = np.bincount(sentence, w[column], len(owner)) + bias
        clean = np.exp(np.bincount(owner, _log_clean(z), len(y)))
        p = 1 - np.exp(_log_clean(z))
        pull = np.where(y == 1, clean / np.maximum(1 - clean, 1e-6), -1.0) * share
        g = np.bincount(column, (pull[owner] * p)[sentence], len(used)) - penalty * share.max()
        squares += g * g
        w = np.maximum(0, w + rate * g / np.sqrt(squares))
    model.weights[used] = w
    return model


def train(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", rows_per_class: int = ROWS_PER_CLASS
          ) -> ToxicityModel:
    """Fit on at most ``rows_per_class`` labelled documents of either class."""
    return fit(*training_sample(docs, labels, label_col, rows_per_class))


def score(df: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``df``: its id, ``score`` from 0 to 1, and how many sentences offend.

    Null and empty texts are one empty sentence, which scores near 0.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, data, bounds in text_blocks(batches):
            _, owner, z = sentence_scores(model, data, bounds)
            yield record_batch({
                id_col: ids, "score": 1 - np.exp(np.bincount(owner, _log_clean(z), len(ids))),
                "n_offending": np.bincount(owner, z >= 0, len(ids)).astype(np.int64)})

    return id_and_text(df, id_col, text_col).mapInArrow(
        run, f"`{id_col}` {type_of(df, id_col)}, score double, n_offending bigint")


def keep_clean(df: DataFrame, model: ToxicityModel, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``df`` that score below ``least``, in one pass and with all their columns."""
    at = df.columns.index(text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pc.fill_null(batch.column(at), "")
            numbered = pa.RecordBatch.from_arrays([pa.array(np.arange(len(batch))), text], names=["row", "text"])
            scores = [document_scores(model, data, bounds) for _, data, bounds in text_blocks([numbered])]
            if scores:
                yield batch.filter(pa.array(np.concatenate(scores) < least))

    return df.mapInArrow(run, df.schema)
