"""SentencePiece encoding and decoding, shared between words with a common beginning.

A text is a sequence of marked words: blanks become the mark and each word
begins with one.  No piece spans two marked words, so every distinct word is
encoded once.  Sorted words are a trie in depth-first order: each character of
the trie gets one forward state, the best last piece of the word up to it, and
all words below reuse it.  Going back from a word's end along the last pieces
gives its encoding.

For unigram models the forward state is the Viterbi score: the greatest sum of
piece scores that reaches the character.  Merge-based models define no such sum.
There the best encoding of a prefix is unique: it is that of a shorter prefix
plus one piece that the merges would leave beside the last one.  These states
are found for all words at once, one character of the trie after another; only
very long words go by themselves.

Results equal those of the sentencepiece library, for models that leave texts as
they are (identity normalisation, blanks kept) and write unknown characters as
bytes.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from dimloom.llm.words import mix, text_slices

MARK = "▁"
_UNITS = re.compile(" +[^ ]*")
#: Remembered words and pairs of pieces. Beyond this, pairs are forgotten, and words unless they come again before as many others do.
_WORDS, _PAIRS = 100_000, 400_000
#: How much less than the worst piece an unknown character scores.
_UNKNOWN_PENALTY = 10.0
_SLICE_BYTES = 1_000_000
#: Words with more characters than this are encoded one by one.
_LONG = 48
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Bits of a hash that find its place in the table of possible pieces, and in that of pairs.
_PIECE_BITS, _PAIR_BITS = 20, 21


def _is_unigram(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Only models that score whole encodings can list the best few of them."""
    try:
        model.nbest_encode("a", nbest_size=1)
    except RuntimeError:
        return False
    return True


class PrefixCodec:
    """Encodes and decodes with the unigram or merge-based model in ``model_file``."""

    def __init__(self, model_file: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = self.model.get_piece_size()
        names = [self.model.id_to_piece(i) for i in range(size)]
        self.byte_ids = {int(names[i][3:5], 16): i for i in range(size) if self.model.is_byte(i)}
        special = [self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i) for i in range(size)]
        self.names = names
        self.scores = {names[i]: self.model.get_score(i) for i in range(size) if not special[i]}
        if len(self.byte_ids) < 256:
            raise ValueError(f"{model_file} has no pieces for bytes, so unknown characters would be lost")
        self.unigram = _is_unigram(self.model)
        self.ids = {name: i for i, name in enumerate(names) if not special[i] and (self.unigram or self._merged(name) == [name])}
        self.longest = max(map(len, self.ids))
        self.unknown_score = min(self.scores.values()) - _UNKNOWN_PENALTY
        self.long_endings: dict[str, set[int]] = {}
        for name in self.ids:
            if len(name) > 3:
                self.long_endings.setdefault(name[-4:], set()).add(len(name))
        self.lengths: dict[str, list[int]] = {}
        self.raw = [b"" if special[i] else name.replace(MARK, " ").encode() for i, name in enumerate(names)]
        for byte, i in self.byte_ids.items():
            self.raw[i] = bytes([byte])
        self.joined: dict[int, bool] = {}
        if not self.unigram:
            self._index_pieces()
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _index_pieces(self) -> None:
        """Arrays that find the pieces and the known pairs of many words at once."""
        hashes = {}
        for name, i in self.ids.items():
            value = 0
            for char in mix(np.array([name]).view(np.uint32).astype(np.uint64) + _BASE).tolist():
                value = (value * int(_BASE) + char) % 2**64
            hashes[value] = i
        self.piece_hashes = np.array([*sorted(hashes), 2**64 - 1], np.uint64)
        self.piece_ids = np.array([*[hashes[value] for value in sorted(hashes)], -1], np.int64)
        self.possible = np.zeros(1 << _PIECE_BITS, bool)
        self.possible[self.piece_hashes >> np.uint64(64 - _PIECE_BITS)] = True
        self.piece_lengths = sorted({len(name) for name in self.ids}, reverse=True)
        self.pairs = np.full(1 << _PAIR_BITS, -1, np.int64)
        self.pairs_apart = np.zeros(1 << _PAIR_BITS, bool)

    def _merged(self, text: str) -> list[str]:
        """What the merges make of ``text``: the best-scored pair first, the leftmost of equals."""
        parts = list(text)
        rank = self.scores.get
        pairs = [rank(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
        while pairs and (best := max(pairs)) != -np.inf:
            at = pairs.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del pairs[at]
            if at:
                pairs[at - 1] = rank(parts[at - 1] + parts[at], -np.inf)
            if at < len(pairs):
                pairs[at] = rank(parts[at] + parts[at + 1], -np.inf)
        return parts

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether the merges leave the two pieces as they are beside each other."""
        pair = left * len(self.names) + right
        found = self.joined.get(pair)
        if found is None:
            if len(self.joined) >= _PAIRS:
                self.joined.clear()
            a, b = self.names[left], self.names[right]
            found = self.joined[pair] = self._merged(a + b) == [a, b]
        return found

    def _all_stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``_stay_apart`` for many pairs; a pair is remembered until another one takes its place."""
        pairs = left * len(self.names) + right
        place = (pairs.astype(np.uint64) * _BASE) >> np.uint64(64 - _PAIR_BITS)
        apart, new = self.pairs_apart[place], self.pairs[place] != pairs
        if new.any():
            unseen, which = np.unique(pairs[new], return_inverse=True)
            names = [(self.names[a], self.names[b]) for a, b in zip(*(part.tolist() for part in np.divmod(unseen, len(self.names))))]
            found = np.array([self._merged(a + b) == [a, b] for a, b in names])
            apart[new] = found[which]
            place = (unseen.astype(np.uint64) * _BASE) >> np.uint64(64 - _PAIR_BITS)
            # Of pairs that share a place one is kept, with its own answer.
            place, kept = np.unique(place, return_index=True)
            self.pairs[place], self.pairs_apart[place] = unseen[kept], found[kept]
        return apart

    def _lengths(self, ending: str) -> list[int]:
        """Lengths of the pieces that a text with this ending, of four characters or a whole one, may end in; the longest first."""
        if len(self.lengths) >= _WORDS:
            self.lengths.clear()
        short = [n for n in (3, 2, 1) if len(ending) >= n and ending[-n:] in self.ids]
        found = self.lengths[ending] = sorted(self.long_endings.get(ending, ()), reverse=True) + short
        return found

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """The piece ids of each marked word, as 32-bit integers."""
        words = sorted(words)
        if self.unigram:
            return self._encode_each(words)
        short = [word for word in words if len(word) <= _LONG]
        return self._encode_together(short) | self._encode_each([word for word in words if len(word) > _LONG])

    def _encode_together(self, words: list[str]) -> dict[str, bytes]:
        """``encode_words`` of a merge-based model for sorted words, by the characters of their trie."""
        if not words:
            return {}
        count, sizes = len(words), np.array([len(word) for word in words])
        chars = np.ascontiguousarray(np.array(words).view(np.uint32).reshape(count, -1).T)
        shared = np.zeros(count, np.int64)
        shared[1:] = np.minimum(np.logical_and.accumulate(chars[:, 1:] == chars[:, :-1]).sum(axis=0), sizes[:-1])
        # For the first n characters of each word: their hash, where the last piece begins, its id (-1 for bytes), and the last wall.
        hashes, begins, pieces, walls = [np.zeros(count, np.uint64)], [np.zeros(count, np.int64)], [np.full(count, -1)], [np.zeros(count, np.int64)]
        for end in range(1, len(chars) + 1):
            hashes.append(hashes[-1] * _BASE + mix(chars[end - 1].astype(np.uint64) + _BASE))
            # The first word with these characters finds their state, the others take it.
            first = (sizes >= end) & (shared < end)
            rows = np.flatnonzero(first)
            begin, piece, wall = np.full(len(rows), end - 1), np.full(len(rows), -1), np.full(len(rows), end)
            left = np.arange(len(rows))
            for length in self.piece_lengths:
                start = end - length
                if start < 0 or not len(left):
                    continue
                at = rows[left]
                part = hashes[end][at] - hashes[start][at] * _BASE ** np.uint64(length)
                maybe = np.flatnonzero(self.possible[part >> np.uint64(64 - _PIECE_BITS)] & (walls[end - 1][at] <= start))
                place = np.searchsorted(self.piece_hashes, part[maybe])
                is_piece = self.piece_hashes[place] == part[maybe]
                maybe, ids = maybe[is_piece], self.piece_ids[place[is_piece]]
                fits = walls[end - 1][at[maybe]] == start
                beside = np.flatnonzero(~fits)
                fits[beside] = self._all_stay_apart(pieces[start][at[maybe[beside]]], ids[beside])
                chosen = left[maybe[fits]]
                begin[chosen], piece[chosen], wall[chosen] = start, ids[fits], walls[end - 1][rows[chosen]]
                left = np.delete(left, maybe[fits])
            taken = np.cumsum(first) - 1
            begins.append(begin[taken])
            pieces.append(piece[taken])
            walls.append(wall[taken])
        return self._paths(words, sizes, np.array(begins), np.array(pieces))

    def _paths(self, words: list[str], sizes: np.ndarray, begins: np.ndarray, pieces: np.ndarray) -> dict[str, bytes]:
        """The ids along the last pieces of each word, from its end to its start."""
        rows, ends, steps = np.arange(len(words)), sizes, []
        lengths, with_bytes = np.zeros(len(words), np.int64), np.zeros(len(words), bool)
        while len(rows):
            last = pieces[ends, rows]
            steps.append((rows, last))
            lengths[rows] += 1
            with_bytes[rows[last < 0]] = True
            ends = begins[ends, rows]
            rows, ends = rows[ends > 0], ends[ends > 0]
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        ids = np.zeros(bounds[-1], np.int32)
        for step, (rows, last) in enumerate(steps, 1):
            ids[bounds[rows + 1] - step] = last
        packed, cuts = ids.tobytes(), (bounds * 4).tolist()
        found = {word: packed[a:b] for word, a, b in zip(words, cuts, cuts[1:])}
        for row in np.flatnonzero(with_bytes).tolist():
            found[words[row]] = self._path(words[row], begins[:, row].tolist(), [None if i < 0 else i for i in pieces[:, row].tolist()])
        return found

    def _encode_each(self, words: list[str]) -> dict[str, bytes]:
        """``encode_words`` for sorted words, one after another."""
        advance = self._advance_scored if self.unigram else self._advance_merged
        # For the first n characters of the word: where the last piece begins, its id (None for bytes), and what the model needs besides.
        begins, pieces, states, before = [0], [None], [0], ""
        found = {}
        for word in words:
            shared = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                shared += 1
            del begins[shared + 1:], pieces[shared + 1:], states[shared + 1:]
            advance(word, begins, pieces, states)
            found[word], before = self._path(word, begins, pieces), word
        return found

    def _path(self, word: str, begins: list[int], pieces: list[int | None]) -> bytes:
        """The ids along the last pieces, from the end of ``word`` to its start."""
        path, end = [], len(word)
        while end:
            if pieces[end] is None:
                path.extend(self.byte_ids[b] for b in reversed(word[end - 1].encode()))
            else:
                path.append(pieces[end])
            end = begins[end]
        path.reverse()
        return array("i", path).tobytes()

    def _advance_scored(self, word: str, begins: list[int], pieces: list[int | None], totals: list[float]) -> None:
        """Viterbi's forward step for each new character; of equal scores the longest last piece counts."""
        ids, scores = self.ids, self.scores
        for end in range(len(begins), len(word) + 1):
            best, begin, last = -np.inf, end - 1, None
            for start in range(max(0, end - self.longest), end):
                name = word[start:end]
                if name in ids and totals[start] + scores[name] > best:
                    best, begin, last = totals[start] + scores[name], start, ids[name]
            if word[end - 1] not in ids and totals[end - 1] + self.unknown_score > best:
                best, begin, last = totals[end - 1] + self.unknown_score, end - 1, None
            begins.append(begin)
            pieces.append(last)
            totals.append(best)

    def _advance_merged(self, word: str, begins: list[int], pieces: list[int | None], walls: list[int]) -> None:
        """The only last piece that the merges allow for each new character; no piece spans a wall."""
        ids, lengths, joined, size = self.ids, self.lengths, self.joined, len(self.names)
        wall = walls[-1]
        for end in range(len(begins), len(word) + 1):
            ending = word[end - 4 if end - 4 > wall else wall:end]
            for length in lengths.get(ending) or self._lengths(ending):
                start = end - length
                if start < wall or (piece := ids.get(word[start:end])) is None:
                    continue
                if start == wall or ((apart := joined.get(pieces[start] * size + piece)) is None and self._stay_apart(pieces[start], piece)) or apart:
                    begins.append(start)
                    pieces.append(piece)
                    break
            else:
                begins.append(end - 1)
                pieces.append(None)
                wall = end
            walls.append(wall)

    @staticmethod
    def _marked(unit: str) -> str:
        """``unit`` with marks for the blanks it begins with."""
        word = unit.lstrip(" ")
        return MARK * (len(unit) - len(word)) + word

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts after one another, and where each text begins among them."""
        split = [_UNITS.findall(" " + text) if "  " in text or text[:1] == " " or text[-1:] == " " else [" " + w for w in text.split(" ")] if text else []
                 for text in texts]
        if len(self.known) >= _WORDS:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        new = set(chain.from_iterable(split)).difference(known)
        again = new & older.keys()
        known.update(zip(again, map(older.__getitem__, again)))
        new -= again
        # For merges, runs of blanks are pieces of equal rank, which have no unique best prefix.
        runs = set() if self.unigram else {unit for unit in new if unit.startswith("  ")}
        for unit in runs:
            known[unit] = array("i", self.model.encode(unit[1:])).tobytes()
        marked = {self._marked(unit): unit for unit in new - runs}
        known.update((marked[word], ids) for word, ids in self.encode_words(marked).items())
        parts = [b"".join(map(known.__getitem__, units)) for units in split]
        return np.frombuffer(b"".join(parts), np.int32), np.cumsum([0, *map(len, parts)]) // 4

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.raw.__getitem__, ids)).decode(errors="replace")[1:]


@lru_cache(maxsize=1)
def _codec(model_file: str) -> PrefixCodec:
    return PrefixCodec(model_file)


def encode_documents(docs: DataFrame, model_file: str, check: bool = False) -> DataFrame:
    """doc_id, ``ids`` (the pieces of the whole text) and ``n_ids`` of every row of ``docs``.

    A null text has null ids, an empty one none; repeated rows and null doc_ids
    are encoded like others, and further columns are left out.  With ``check``
    every encoding is decoded again, and ``restored`` tells whether that gives
    the text back.  ``model_file`` must be readable on every executor.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model_file)
        for batch in text_slices(batches, max_bytes=_SLICE_BYTES):
            column = batch.column("text")
            texts = column.to_pylist()
            ids, begins = codec.encode([text or "" for text in texts])
            lists = pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(ids), mask=column.is_null())
            columns = {"doc_id": batch.column("doc_id"), "ids": lists, "n_ids": pa.array(np.diff(begins))}
            if check:
                restored = [None if text is None else codec.decode(ids[a:b].tolist()) == text for text, a, b in zip(texts, begins, begins[1:])]
                columns["restored"] = pa.array(restored, pa.bool_())
            yield pa.RecordBatch.from_pydict(columns)

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>, n_ids long" + (", restored boolean" if check else "")
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """doc_id and text of encoded documents; a null list gives a null text.

    The text is the original one, but for the mark itself (U+2581), which comes back as a blank.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model_file)
        for batch in batches:
            texts = [None if ids is None else codec.decode(ids) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string")
