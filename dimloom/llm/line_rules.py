"""Quality rules on documents, led by the frequency of lines across documents.

Lines that many documents of one host carry are boilerplate.  They are found by
a hash of their normalised words, removed, and a document of which too little
is left is rejected.  A document counts once for each of its lines, however
often it repeats them, and documents with the same words count as one, so copied
text doesn't look like boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from dimloom.llm.tables import saved
from dimloom.llm.words import Words, mix, range_hashes, text_slices, words_of

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
#: Normalisation of lines: letters A to Z in lower case, every digit as 0.
_NORMAL = np.arange(256, dtype=np.uint8)
_NORMAL[ord("A"):ord("Z") + 1] += 32
_NORMAL[ord("0"):ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class LineRules:
    """Limits: a line is boilerplate in more than ``host_share`` of a host's documents and more than ``min_documents``."""

    host_share: float = 0.01
    min_documents: int = 20
    min_words: int = 50
    max_repeated_percent: int = 50
    min_left_percent: int = 50


@dataclass(frozen=True)
class _Lines:
    """The lines that hold a word: text, byte range, word range, hash of the normalised words."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first_word: np.ndarray
    last_word: np.ndarray
    hashes: np.ndarray


def _lines(words: Words) -> _Lines:
    breaks = np.flatnonzero(words.data == 0x0A)
    start = np.union1d(breaks + 1, words.offsets[:-1])
    start = start[start < len(words.data)]
    end = np.append(start[1:], len(words.data))
    first, last = np.searchsorted(words.start, start), np.searchsorted(words.start, end)
    full = last > first
    start, end, first, last = start[full], end[full], first[full], last[full]
    end = end - (words.data[end - 1] == 0x0A)
    normal = replace(words, data=_NORMAL[words.data])
    return _Lines(words.text_of_word[first], start, end, first, last, range_hashes(normal.hashes, first, last))


def _lines_of_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's distinct lines and one null line, with a fingerprint of all its words."""
    for batch in text_slices(batches):
        words = words_of(batch.column("text"))
        lines = _lines(words)
        documents = range_hashes(words.hashes, words.bounds[:-1], words.bounds[1:]).view(np.int64)
        distinct = np.unique(mix(lines.hashes + mix(lines.text.astype(np.uint64))), return_index=True)[1]
        of = np.concatenate([np.arange(batch.num_rows), lines.text[distinct]])
        line = pa.concat_arrays([pa.nulls(batch.num_rows, pa.int64()), pa.array(lines.hashes[distinct].view(np.int64))])
        yield pa.RecordBatch.from_arrays([batch.column("source").take(pa.array(of)), line, pa.array(documents[of])], ["source", "line", "document"])


def frequent_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """source and ``frequent``, the hashes of its boilerplate lines.

    Each such line is in more than ``host_share`` of the host's documents, so a
    host has a bounded number of them however many documents there are.
    """
    lines = docs.select(F.col("source").cast("string"), "text").mapInArrow(_lines_of_documents, "source string, line long, document long")
    counted = saved(lines.distinct().groupBy("source", "line").agg(F.count("*").alias("documents"))
                    .filter(F.col("line").isNull() | (F.col("documents") > rules.min_documents)), "line-counts")
    hosts = counted.filter("line is null").select(F.col("source").alias("host"), F.col("documents").alias("host_documents"))
    return (counted.filter("line is not null").join(hosts, F.col("source").eqNullSafe(F.col("host"))).filter(F.col("documents") > rules.host_share * F.col("host_documents"))
            .groupBy("source").agg(F.collect_list("line").alias("frequent")))


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[offsets])


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    _, place, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[place] > 1


def _boilerplate(lines: _Lines, batch: pa.RecordBatch) -> np.ndarray:
    """Which lines are frequent on their text's host."""
    hosts = batch.column(_HOST).dictionary_encode(null_encoding="encode").indices.to_numpy()
    found = np.zeros(len(lines.text), dtype=bool)
    for host in np.unique(hosts):
        frequent = batch.column(_FREQUENT)[int(np.argmax(hosts == host))].values
        if frequent is not None and len(frequent):
            own = np.flatnonzero(hosts[lines.text] == host)
            found[own] = np.isin(lines.hashes[own].view(np.int64), frequent.to_numpy())
    return found


def _without(words: Words, lines: _Lines, gone: np.ndarray) -> list[str]:
    left = np.zeros(len(words.data) + 1, dtype=np.int64)
    np.add.at(left, lines.start[gone], 1)
    np.add.at(left, np.minimum(lines.end[gone] + 1, words.offsets[lines.text[gone] + 1]), -1)
    keep = np.cumsum(left)[:-1] == 0
    ends = np.concatenate([[0], np.cumsum(keep)])[words.offsets]
    data = words.data[keep].tobytes()
    return [data[a:b].decode() for a, b in zip(ends[:-1], ends[1:], strict=True)]


def _judge(words: Words, lines: _Lines, gone: np.ndarray, rules: LineRules) -> dict[str, np.ndarray]:
    """The measures of each text, by the names in ``_MEASURES``."""
    n = len(words.counts)
    inside = np.zeros(len(words.data) + 1, dtype=np.int8)
    inside[words.start] += 1
    inside[words.end] -= 1
    chars = _per_text((np.cumsum(inside, dtype=np.int8)[:-1] > 0) & (words.data & 0xC0 != 0x80), words.offsets)
    exact = mix(range_hashes(words.data.astype(np.uint64) + np.uint64(1), lines.start, lines.end) + lines.text.astype(np.uint64))
    distinct = np.unique(exact, return_index=True)[1]
    duplicates = np.bincount(lines.text, minlength=n) - np.bincount(lines.text[distinct], minlength=n)
    first, windows = words.windows(3)
    first = first[_repeated(mix(windows + words.text_of_word[first].astype(np.uint64)))]
    covered = np.zeros(len(words.start), dtype=bool)
    for step in range(3):
        covered[first + step] = True
    repeated = _per_text(covered, words.bounds)
    removed = np.bincount(lines.text[gone], (lines.last_word - lines.first_word)[gone], minlength=n).astype(np.int64)
    failed = (words.counts < rules.min_words) | (100 * repeated > rules.max_repeated_percent * words.counts)
    kept = ~failed & (100 * (words.counts - removed) >= rules.min_left_percent * words.counts)
    return dict(zip(_MEASURES, (words.counts, chars, _per_text(_SYMBOL[words.data], words.offsets), duplicates, repeated, removed, failed, kept), strict=True))


def _with_frequent(docs: DataFrame, rules: LineRules) -> DataFrame:
    """``docs`` with the frequent lines of each document's host; the table of hosts is small enough to be broadcast or is shuffled."""
    frequent = saved(frequent_lines(docs, rules), "frequent-lines").select(F.col("source").alias("name of host"), F.col("frequent").alias(_FREQUENT))
    rows = docs.withColumn(_HOST, F.col("source").cast("string"))
    return rows.join(frequent, F.col(_HOST).eqNullSafe(F.col("name of host")), "left").drop("name of host")


#: Names that no column of a document has.
_HOST, _FREQUENT = "host of document", "frequent lines of host"
_MEASURES = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
             "n_removed_words": "long", "base_failed": "boolean", "kept": "boolean"}


def judge_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """doc_id, measures and ``kept`` of every row of ``docs`` (doc_id, source, text).

    A document fails at once when it has few words or mostly repeats itself
    (``base_failed``).  Any other is kept unless the removal of boilerplate
    lines leaves less than ``min_left_percent`` of its words.  Null and empty
    texts have no words and fail; documents of a null source form one host.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = words_of(batch.column("text"))
            lines = _lines(words)
            found = _judge(words, lines, _boilerplate(lines, batch), rules)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, found.values())], ["doc_id", *found])

    schema = ", ".join(f"{name} {kind}" for name, kind in {"doc_id": docs.schema["doc_id"].dataType.simpleString(), **_MEASURES}.items())
    return _with_frequent(docs.select("doc_id", "source", "text"), rules).mapInArrow(run, schema)


def clean_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The documents that are kept, with all their columns and without boilerplate lines in ``text``."""
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = words_of(batch.column("text"))
            lines = _lines(words)
            gone = _boilerplate(lines, batch)
            texts = pa.array(_without(words, lines, gone), pa.string())
            columns = [texts if name == "text" else batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays(columns, names).filter(pa.array(_judge(words, lines, gone, rules)["kept"]))

    return _with_frequent(docs, rules).mapInArrow(run, docs.schema)
