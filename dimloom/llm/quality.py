"""Quality grades by ordinal regression with cumulative links.

One weight for each hashed feature of the text gives a document its position on
a line; ordered thresholds on that line separate the grades.  Position and
thresholds give the expected grade and the probability of the best grades.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from dimloom.llm.words import Words, mix, text_slices, words_of

BITS = 17
#: Classes of bytes in the shape of a word: small and capital letters, digits, parts of other letters; signs stand for themselves.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[ord("a"):ord("z") + 1], _SHAPE[ord("A"):ord("Z") + 1] = ord("a"), ord("A")
_SHAPE[ord("0"):ord("9") + 1], _SHAPE[0x80:] = ord("0"), ord("a")


def _tails(values: np.ndarray, words: Words, n: int) -> np.ndarray:
    """A hash of the last ``n`` bytes of each word."""
    out = np.zeros(len(words.start), dtype=np.uint64)
    for back in range(1, n + 1):
        at = words.end - back
        out = out * np.uint64(257) + np.where(at >= words.start, values[np.maximum(at, 0)].astype(np.uint64) + np.uint64(1), np.uint64(0))
    return out


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of all texts after one another, and where each text begins among them.

    They are the words, their endings and shapes, words that repeat the one
    before, and the text's length.
    """
    words = words_of(texts)
    text = words.text_of_word
    again = np.zeros(len(text), dtype=bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
    kinds = [(text, words.hashes), (text, _tails(words.data, words, 3)), (text, _tails(_SHAPE[words.data], words, 4)), (text[again], np.zeros(again.sum(), np.uint64)),
             (np.arange(len(texts)), np.log2(words.counts + 1).astype(np.uint64))]
    keys = np.concatenate([(mix(values + np.uint64(kind << 60)) >> np.uint64(64 - BITS)) + (of.astype(np.uint64) << np.uint64(BITS))
                           for kind, (of, values) in enumerate(kinds)])
    keys = np.unique(keys)
    return (keys & np.uint64(2**BITS - 1)).astype(np.int64), np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(BITS))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class OrdinalModel:
    """Weights of the hashed features, and the ordered thresholds between the grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def positions(self, found: np.ndarray, begins: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(self.weights[found])])
        return (sums[begins[1:]] - sums[begins[:-1]]) / np.sqrt(np.maximum(1, np.diff(begins)))

    def above(self, positions: np.ndarray) -> np.ndarray:
        """The probability of a grade above each threshold."""
        return _sigmoid(positions[:, None] - self.thresholds)


def fit_ordinal(found: np.ndarray, begins: np.ndarray, grades: np.ndarray, steps: int = 150, rate: float = 0.05, decay: float = 1e-4) -> OrdinalModel:
    """Maximum likelihood with a small penalty on the weights, by Adam over all rows."""
    levels = int(grades.max()) if len(grades) else 1
    sizes = np.diff(begins)
    row, scale = np.repeat(np.arange(len(sizes)), sizes), 1 / np.sqrt(np.maximum(1, sizes))
    share = np.array([(grades > level).mean() if len(grades) else 0.5 for level in range(levels)]).clip(0.01, 0.99)
    first, gaps = -np.log(share[0] / (1 - share[0])), np.log(np.maximum(0.05, np.diff(-np.log(share / (1 - share)))))
    values = np.concatenate([np.zeros(2**BITS), [first], gaps])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, first, gaps = values[:2**BITS], values[2**BITS], np.exp(values[2**BITS + 1:])
        edges = np.concatenate([[-np.inf], first + np.concatenate([[0.0], np.cumsum(gaps)]), [np.inf]])
        place = np.bincount(row, weights[found], minlength=len(sizes)) * scale
        upper, lower = _sigmoid(edges[grades + 1] - place), _sigmoid(edges[grades] - place)
        upper[grades == levels], lower[grades == 0] = 1.0, 0.0
        chance = np.maximum(upper - lower, 1e-9)
        on_edges = np.bincount(grades, upper * (1 - upper) / chance, levels + 1)[:levels] - np.bincount(grades, lower * (1 - lower) / chance, levels + 1)[1:]
        on_place = upper + lower - 1
        slope = np.concatenate([np.bincount(found, (on_place * scale)[row], 2**BITS) / max(1, len(sizes)) - decay * weights,
                                [on_edges.sum() / max(1, len(sizes))], gaps * np.cumsum(on_edges[::-1])[::-1][1:] / max(1, len(sizes))])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values = values + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return OrdinalModel(values[:2**BITS].astype(np.float32), values[2**BITS] + np.concatenate([[0.0], np.cumsum(np.exp(values[2**BITS + 1:]))]))


def fit_quality(docs: DataFrame, ratings: DataFrame, max_documents: int = 6000) -> OrdinalModel:
    """Fit grades from 0 upwards in ``ratings`` (doc_id, grade) to the texts of ``docs``.

    At most ``max_documents`` rated documents, drawn by a hash of their id, are
    read.  Null ids and grades are left out; of several grades of one id the
    lowest holds.
    """
    chosen = (ratings.filter("doc_id is not null and grade is not null").groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found, begins = features(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("grade"), pa.ListArray.from_arrays(begins.astype(np.int32), found.astype(np.int32))], ["grade", "features"])

    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("grade", "text").mapInArrow(run, "grade int, features array<int>").toArrow()
    lists = rows.column("features").combine_chunks()
    if isinstance(lists, pa.ChunkedArray):
        lists = pa.concat_arrays(lists.chunks) if lists.num_chunks else pa.array([], pa.list_(pa.int32()))
    begins = np.concatenate([[0], np.cumsum(np.asarray(lists.value_lengths(), dtype=np.int64))]).astype(np.int64)
    return fit_ordinal(lists.flatten().to_numpy().astype(np.int64), begins, rows.column("grade").to_numpy().astype(np.int64))


def grade_quality(docs: DataFrame, model: OrdinalModel, least: int = 1, threshold: float = 0.5) -> DataFrame:
    """doc_id, expected_grade, tail_probability (of grade ``least`` or above) and ``kept`` (at least ``threshold``).

    Null and empty texts are graded by their length alone.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            above = model.above(model.positions(*features(batch.column("text"))))
            tail = above[:, least - 1]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(above.sum(axis=1)), pa.array(tail), pa.array(tail >= threshold)],
                                             ["doc_id", "expected_grade", "tail_probability", "kept"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, expected_grade double, tail_probability double, kept boolean")
