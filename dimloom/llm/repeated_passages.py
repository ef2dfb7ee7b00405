"""Removal of passages that repeat within or across documents.

A window is a run of words; it repeats when the same words start anywhere else.
Equal windows hold the same smallest phrase hash, their anchor, so only windows
around recurring anchors are compared, by a hash of all their words.  Windows
that repeat inside one slice of documents are settled there, and one of each
goes on, so a passage in a large share of all documents burdens no task.

The confirmed passages of a slice of documents are compiled into an
Aho-Corasick automaton over words, and the slice's texts stream through it to
locate every occurrence.  Each automaton holds what its documents need alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from dimloom.llm.words import Words, text_slices, words_of
from dimloom.session import shuffle_partitions

_U = np.uint64
_HIGH = _U(32)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` values in a row."""
    done = 1
    while done * 2 <= width:
        values, done = np.minimum(values[:-done], values[done:]), done * 2
    return np.minimum(values[:len(values) - width + done], values[width - done:]) if width > done else values


def _windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First word, hash and anchor of each window, and the hashes of all phrases by their first word (0 where none begins)."""
    phrase = size // 2
    first, hashes = words.windows(size)
    phrases = np.zeros(len(words.start), _U)
    at, found = words.windows(phrase)
    phrases[at] = found
    width = size - phrase + 1
    anchors = _sliding_minimum(phrases, width)[first] if len(first) else np.zeros(0, _U)
    return first, hashes, anchors, phrases


def _buckets(bucket: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The order of items by bucket, the buckets that have any, and the list offsets of these."""
    order = np.argsort(bucket, kind="stable")
    ends = np.searchsorted(bucket[order], np.arange(count + 1)).astype(np.int32)
    full = np.flatnonzero(np.diff(ends))
    return order, full.astype(np.int32), pa.array(np.append(ends[full], ends[-1]).astype(np.int32))


def _distinct(rows: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((keys, rows))
    rows, keys = rows[order], keys[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (keys[1:] != keys[:-1])
    return rows[new], keys[new]


def _publish_anchors(size: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = words_of(batch.column("text"))
            _, _, anchors, phrases = _windows(words, size)
            at = np.flatnonzero(np.isin(phrases, np.unique(anchors)) & (phrases > 0))
            keys, rows = phrases[at], batch.column("row").to_numpy()[words.text_of_word[at]]
            short = (keys >> _HIGH).astype(np.uint32).view(np.int32)
            _, one, place, counts = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
            # What recurs in this slice is settled; one place without its text goes on, for its sisters elsewhere.
            again = counts[place] > 1
            settled_rows, settled_keys = _distinct(rows[again], short[again])
            owner = np.where(again, 0, rows)[one]
            order, full, lists = _buckets((keys[one] % _U(buckets)).astype(np.int32), buckets)
            nothing = pa.nulls(len(full), pa.list_(pa.int64())), pa.nulls(len(full), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([pa.array(full), pa.ListArray.from_arrays(lists, pa.array(short[one][order])), pa.ListArray.from_arrays(lists, pa.array(owner[order])),
                                              pa.ListArray.from_arrays(lists, pa.array(again[one][order])), *nothing], _ANCHOR_COLUMNS)
            order, full, lists = _buckets((settled_rows.view(_U) % _U(buckets)).astype(np.int32), buckets)
            nothing = pa.nulls(len(full), pa.list_(pa.int32())), pa.nulls(len(full), pa.list_(pa.int64())), pa.nulls(len(full), pa.list_(pa.bool_()))
            yield pa.RecordBatch.from_arrays([pa.array(full), *nothing, pa.ListArray.from_arrays(lists, pa.array(settled_rows[order])),
                                              pa.ListArray.from_arrays(lists, pa.array(settled_keys[order]))], _ANCHOR_COLUMNS)
    return run


_ANCHOR_COLUMNS = ["bucket", "keys", "rows", "settled", "settled_rows", "settled_keys"]


def _flat(table: pa.Table, column: str) -> np.ndarray:
    return table.column(column).combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _recurring_anchors(table: pa.Table) -> pa.Table:
    keys, rows = _flat(table, "keys"), _flat(table, "rows")
    _, place, counts = np.unique(keys, return_inverse=True, return_counts=True)
    again = (counts[place] > 1) & ~_flat(table, "settled").astype(bool)
    rows, keys = np.concatenate([rows[again], _flat(table, "settled_rows")]), np.concatenate([keys[again], _flat(table, "settled_keys")])
    order = np.argsort(rows, kind="stable")
    rows, keys = rows[order], keys[order]
    starts = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]])) if len(rows) else np.zeros(0, np.int64)
    return pa.table({"row": rows[starts], "anchors": pa.ListArray.from_arrays(pa.array(np.append(starts, len(rows)).astype(np.int32)), pa.array(keys))})


def _runs(rows: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Consecutive starts of a row as row, first, last."""
    order = np.lexsort((starts, rows))
    rows, starts = rows[order], starts[order]
    new = np.ones(len(rows) + 1, dtype=bool)
    new[1:-1] = (rows[1:] != rows[:-1]) | (starts[1:] > starts[:-1] + 1)
    return rows[new[:-1]], starts[new[:-1]], starts[new[1:]]


def _publish_windows(size: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = words_of(batch.column("text"))
            first, hashes, anchors, _ = _windows(words, size)
            text = words.text_of_word[first]
            bounds = np.searchsorted(text, np.arange(batch.num_rows + 1))
            short = (anchors >> _HIGH).astype(np.uint32).view(np.int32)
            listed = [np.isin(short[a:b], known.values.to_numpy()) for a, b, known in zip(bounds[:-1], bounds[1:], batch.column("anchors"), strict=True)]
            chosen = np.flatnonzero(np.concatenate([np.zeros(0, bool), *listed]))
            hashes, text = hashes[chosen], text[chosen]
            rows, starts = batch.column("row").to_numpy()[text], first[chosen] - words.bounds[text]
            _, one, place, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
            again = counts[place] > 1
            run_rows, run_first, run_last = _runs(rows[again], starts[again])
            # Of windows that are settled one goes on without a place, for their sisters elsewhere.
            starts = np.where(again, -1, starts)[one]
            rows, hashes = np.where(starts < 0, 0, rows[one]), hashes[one]
            order, full, lists = _buckets((hashes % _U(buckets)).astype(np.int32), buckets)
            nothing = pa.nulls(len(full), pa.list_(pa.int64()))
            windows = [pa.ListArray.from_arrays(lists, pa.array(x[order])) for x in (hashes.view(np.int64), rows, starts)]
            yield pa.RecordBatch.from_arrays([pa.array(full), *windows, nothing, nothing, nothing], _WINDOW_COLUMNS)
            order, full, lists = _buckets((run_rows.view(_U) % _U(buckets)).astype(np.int32), buckets)
            nothing = pa.nulls(len(full), pa.list_(pa.int64()))
            settled = [pa.ListArray.from_arrays(lists, pa.array(x[order])) for x in (run_rows, run_first, run_last)]
            yield pa.RecordBatch.from_arrays([pa.array(full), nothing, nothing, nothing, *settled], _WINDOW_COLUMNS)
    return run


_WINDOW_COLUMNS = ["bucket", "hashes", "rows", "starts", "run_rows", "run_first", "run_last"]


def _repeated_windows(table: pa.Table) -> pa.Table:
    hashes, rows, starts = (_flat(table, c) for c in ("hashes", "rows", "starts"))
    _, place, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    again = (counts[place] > 1) & (starts >= 0)
    found = _runs(rows[again], starts[again])
    settled = [_flat(table, c) for c in ("run_rows", "run_first", "run_last")]
    return pa.table({name: np.concatenate([a, b]).astype(np.int64) for name, a, b in zip(("row", "first", "last"), found, settled, strict=True)})


def _merged(runs: list[dict]) -> list[list[int]]:
    """Runs of window starts, those that follow on each other made one."""
    merged: list[list[int]] = []
    for run in sorted(runs, key=lambda r: r["first"]):
        if merged and run["first"] <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], run["last"])
        else:
            merged.append([run["first"], run["last"]])
    return merged


def _covered(words: Words, runs: list[list[dict] | None], size: int) -> np.ndarray:
    """Which words lie in an occurrence of a confirmed passage of these texts."""
    covered = np.zeros(len(words.start), dtype=bool)
    if not any(runs):
        return covered
    # Each distinct word becomes a few letters, each from its own 32, so that the automaton's nodes have few branches.
    number = np.unique(words.hashes, return_inverse=True)[1]
    each = 1 + int(number.max()).bit_length() // 5
    letters = np.stack([(number >> 5 * k) % 32 + 32 * k for k in range(each)], axis=1).astype(np.uint8).tobytes().decode("latin-1")
    automaton = ahocorasick.Automaton()
    bounds = words.bounds.tolist()
    for begin, own in zip(bounds[:-1], runs, strict=True):
        for first, last in _merged(own or ()):
            for start in {*range(first, last, size), last}:
                automaton.add_word(letters[each * (begin + start):each * (begin + start + size)], True)
    automaton.make_automaton()
    for begin, end, own in zip(bounds[:-1], bounds[1:], runs, strict=True):
        if own:
            edge = begin
            for last, _ in automaton.iter(letters[each * begin:each * end]):
                last = begin + (last + 1) // each
                covered[max(edge, last - size):last] = True
                edge = last
    return covered


def _removed(size: int, texts_too: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = words_of(batch.column("text"))
            gone = _covered(words, batch.column("runs").to_pylist(), size)
            kept, sums = [], np.concatenate([[0], np.cumsum(gone)])[words.bounds]
            for i, text in enumerate(batch.column("text")):
                parts = (text.as_py() or "").encode().split()
                if sums[i + 1] > sums[i]:
                    parts = [parts[k] for k in np.flatnonzero(~gone[words.bounds[i]:words.bounds[i + 1]]).tolist()]
                kept.append(b" ".join(parts))
            last = pa.array([k.decode() for k in kept], pa.string()) if texts_too else pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words.counts), pa.array(np.diff(sums)), last],
                                             ["doc_id", "n_words", "n_removed", "kept_text" if texts_too else "kept_sha256"])
    return run


def _row() -> Column:
    """Rows that share this number are equal in all that matters here."""
    return F.xxhash64("doc_id", "text")


def remove_repeated(docs: DataFrame, size: int = 35, texts: bool = False) -> DataFrame:
    """doc_id, n_words, n_removed and ``kept_sha256`` (or with ``texts`` the ``kept_text``) of every row of ``docs``.

    A word is removed when a window of ``size`` words covers it whose words also
    start anywhere else, in the same document too.  Repeated rows repeat each
    other.  The words left are joined by one blank; null texts have none.
    """
    buckets = 2 * shuffle_partitions(docs.sparkSession)
    # Both joins below need the same columns by the same key, so the texts move once for the two.
    rows = docs.select("doc_id", "text", _row().alias("row"))
    anchors = (rows.select("row", "text").mapInArrow(_publish_anchors(size, buckets), "bucket int, keys array<int>, rows array<long>, settled array<boolean>, settled_rows array<long>, settled_keys array<int>")
               .groupBy("bucket").applyInArrow(_recurring_anchors, "row long, anchors array<int>")
               .groupBy("row").agg(F.flatten(F.collect_list("anchors")).alias("anchors")))
    windows = (rows.join(anchors, "row")
               .mapInArrow(_publish_windows(size, buckets), "bucket int, " + ", ".join(f"{c} array<long>" for c in _WINDOW_COLUMNS[1:]))
               .groupBy("bucket").applyInArrow(_repeated_windows, "row long, first long, last long")
               .groupBy("row").agg(F.collect_set(F.struct("first", "last")).alias("runs")))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (rows.join(windows, "row", "left").select("doc_id", "text", "runs")
            .mapInArrow(_removed(size, texts), f"doc_id {kind}, n_words long, n_removed long, {'kept_text' if texts else 'kept_sha256'} string"))
