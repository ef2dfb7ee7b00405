"""Toxicity scores from a weighted lexicon matched by an Aho-Corasick automaton.

Texts are folded first (case, accents, look-alike letters, digits standing for
letters, punctuation), so disguised spellings meet the same entries.  Entries
are whole words or word beginnings; their weights are learned from labelled
documents.  Occurrences inside an exception phrase don't count.  The summed
weight is normalised by the text's length and turned into a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Insults that are entries whether or not labelled documents hold them.
INSULTS = ("idiot", "moron", "stupid", "scum", "loser", "trash", "worthless", "pathetic", "disgusting", "clown",
           "imbecile", "dumbass", "asshole", "bastard", "retard", "bitch", "slut", "whore")
#: Phrases in which an entry is harmless.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "trash collection", "clown fish", "circus clown", "sore loser")

#: Letters that look like Latin ones, and the Latin letters.
_LOOKALIKES = ("авеікмнорстухѕјԁɡαβεικνορτυχ", "abeikmhopctyxsjdgabeikvoptux")
#: Digits and signs used for letters.
_LEET = ("013457@$", "oieastas")
_WORD_PRIOR = 4.0
_PREFIX_LENGTHS = (4, 5, 6, 7, 8)


def _folding() -> dict[int, str]:
    import unicodedata

    table = {}
    for code in range(0x250):
        char = chr(code)
        plain = "".join(c for c in unicodedata.normalize("NFKD", char.lower()) if not unicodedata.combining(c))
        table[code] = plain if plain.isalnum() else " "
    for code in range(0xFF01, 0xFF5F):
        table[code] = table[code - 0xFEE0]
    for odd, latin in (_LOOKALIKES, _LEET):
        for a, b in zip(odd, latin, strict=True):
            table[ord(a)] = table[ord(a.upper())] = b
    return table | {0x200B: "", 0x200C: "", 0x200D: "", 0xAD: "", ord("ß"): "ss"}


_FOLD = _folding()


def fold(text: str | None) -> str:
    """The text in plain lower-case words, each between single blanks."""
    return f" {' '.join((text or '').translate(_FOLD).split())} "


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of " word " and " beginning" entries, exceptions, and the calibration of the final score."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 1.5
    offset: float = 0.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(entry := fold(phrase), (len(entry), None))
        if len(found):
            found.make_automaton()
        return found

    def probability(self, strength: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * strength + self.offset))))


def strength(folded: str, automaton: ahocorasick.Automaton) -> float:
    """The logarithm of the lexicon weight per word; a word counts by its heaviest entry."""
    hits: dict[int, float] = {}
    excepted: list[tuple[int, int]] = []
    if len(automaton):
        for end, (length, weight) in automaton.iter(folded):
            start = end - length + 1
            if weight is None:
                excepted.append((start, end))
            elif weight > hits.get(start, 0.0):
                hits[start] = weight
    total = sum(w for at, w in hits.items() if not any(a <= at < b for a, b in excepted)) if excepted else sum(hits.values())
    return math.log((total + 0.02) / (folded.count(" ") + 20))


def _entries(folded: str) -> set[str]:
    words = set(folded.split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in _PREFIX_LENGTHS if len(w) >= n}


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    toxic, clean = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            (toxic if label else clean).update(_entries(fold(text)))
    entries = list(toxic)
    yield pa.RecordBatch.from_pydict({"entry": pa.array(entries, pa.string()), "toxic": pa.array([toxic[e] for e in entries], pa.int64()),
                                      "clean": pa.array([clean[e] for e in entries], pa.int64())})


def _strengths(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            values = [strength(fold(t), automaton) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic").cast(pa.int32()), pa.array(values, pa.float64())], ["toxic", "strength"])
    return run


def _slope(points: list[tuple[float, int]], rounds: int = 25) -> float:
    """The slope of a logistic curve through (strength, label), by Newton steps with a weak prior."""
    x = np.column_stack([[p[0] for p in points], np.ones(len(points))])
    y = np.array([p[1] for p in points], dtype=float)
    prior = beta = np.array([1.5, 5.0])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        beta = beta + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(2), x.T @ (y - p) - 0.05 * (beta - prior))
    return float(max(beta[0], 0.1))


def _cut(points: list[tuple[float, int]]) -> float:
    """The strength from which on calling documents toxic has the best F1, in the middle of its gap; ``points`` are sorted."""
    toxic = sum(label for _, label in points)
    best, cut, missed = -1.0, points[0][0], 0
    for i, (value, label) in enumerate(points):
        right = toxic - missed
        f1 = 2 * right / (len(points) - i + toxic)
        if f1 > best:
            best, cut = f1, (value + points[max(0, i - 1)][0]) / 2
        missed += label
    return cut


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_documents: int = 8000, min_log_ratio: float = 2.0, threshold: float = 0.3) -> ToxicityModel:
    """Learn the lexicon's weights from ``labels`` (doc_id, toxic) of ``docs`` (doc_id, text).

    At most ``max_documents`` labelled documents, drawn by a hash of their id,
    are read; this bounds the lexicon too.  Rows with a null id or label are
    left out; of several labels of one id the largest holds.  The score reaches
    ``threshold`` where precision and recall on these documents are best.  Without labelled
    documents the model has the plain insults only.
    """
    chosen = (labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic")
    totals = {bool(r["toxic"]): r["n"] for r in chosen.groupBy((F.col("toxic") > 0).alias("toxic")).agg(F.count("*").alias("n")).collect()}
    toxic, clean = totals.get(True, 0), totals.get(False, 0)
    weights = {f" {word} ": _WORD_PRIOR for word in INSULTS}
    if not toxic or not clean:
        return ToxicityModel(weights)
    ratio = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    learned = (sample.mapInArrow(_count_entries, "entry string, toxic long, clean long")
               .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
               .filter(F.col("toxic") >= max(3, round(0.012 * toxic))).withColumn("weight", ratio).filter(F.col("weight") >= min_log_ratio))
    weights |= {r["entry"]: r["weight"] for r in learned.collect()}
    rows = sample.mapInArrow(_strengths(ToxicityModel(weights)), "toxic int, strength double").collect()
    points = sorted((r["strength"], int(r["toxic"] > 0)) for r in rows)
    slope = _slope(points)
    return ToxicityModel(weights, slope=slope, offset=math.log(threshold / (1 - threshold)) - slope * _cut(points))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (score >= threshold) of every row of ``docs``.

    Only the text matters; a null or empty text scores as one without entries.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            scores = [model.probability(strength(fold(t.as_py()), automaton)) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64()),
                                              pa.array([int(s >= threshold) for s in scores], pa.int32())], ["doc_id", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double, predicted int")
