"""Repeated phrases, found with a compressed full-text index per shard.

The index is an FM-index: the Burrows-Wheeler transform of all word sequences
of a shard, stored in a wavelet matrix of packed bits. Backward search slides
a passage of WINDOW words over every document's text from its end to its
start. After each step the last word is given up by going to the enclosing
range of suffixes that share one word less, so a step costs the same for any
length of text. The range tells whether an earlier document has the passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from chatmood.llm.passages import WINDOW, Items, covered_runs, kept_places, with_repeated_runs

GRAM = 12


class WaveletMatrix:
    """Counts of a symbol in any prefix of a sequence, from one packed bit plane per binary digit."""

    def __init__(self, symbols: np.ndarray, digits: int):
        self.planes = []
        for digit in range(digits - 1, -1, -1):
            bits = (symbols >> digit & 1).astype(np.uint8)
            packed = np.packbits(np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little").view(np.uint64)
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)))
            self.planes.append((digit, packed, before, len(bits) - int(bits.sum())))
            symbols = np.concatenate((symbols[bits == 0], symbols[bits == 1]))

    def counts(self, symbol: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of each symbol before ``start`` and before ``end``."""
        at, base = np.concatenate((start, end)), np.zeros(len(symbol), np.int64)
        for digit, packed, before, zeros in self.planes:
            one = (symbol >> digit & 1).astype(bool)
            where = np.concatenate((at, base))
            mask = (np.uint64(1) << (where & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[where >> 6] + np.bitwise_count(packed[where >> 6] & mask)
            where = np.where(np.tile(one, 3), zeros + ones, where - ones)
            at, base = where[:len(at)], where[len(at):]
        return at[:len(symbol)] - base, at[len(symbol):] - base


class PhraseIndex:
    """FM-index over word sequences for passages of WINDOW words."""

    def __init__(self, segments: list[np.ndarray], docs: np.ndarray):
        self.lengths = np.array([len(s) for s in segments])
        _, words = np.unique(np.concatenate(segments), return_inverse=True)
        # Sequences are kept apart by the symbol 0; positions past the end read as 0, too.
        self.starts = np.concatenate(([0], np.cumsum(self.lengths + 1)[:-1])) + 1
        self.text = np.zeros(int((self.lengths + 1).sum()) + 1, np.int64)
        owner = np.full(len(self.text), np.iinfo(np.int64).max)
        spots = np.arange(len(words)) + np.repeat(np.arange(len(segments)), self.lengths) + 1
        self.text[spots], owner[spots] = words + 1, np.repeat(docs, self.lengths)

        rank, depth = self.text, 1
        while 2 * depth < WINDOW:
            rank, depth = np.unique(rank * (int(rank.max()) + 1) + after(rank, depth), return_inverse=True)[1], 2 * depth
        parent = rank * (int(rank.max()) + 1) + after(rank, WINDOW - 1 - depth)
        last = after(self.text, WINDOW - 1)
        order = np.lexsort((last, parent))
        parent, last = parent[order], last[order]
        new_parent = np.concatenate(([True], parent[1:] != parent[:-1]))
        cuts = np.flatnonzero(new_parent)
        group = np.cumsum(new_parent) - 1
        self.parent_start, self.parent_end = cuts[group], np.concatenate((cuts[1:], [len(order)]))[group]
        same = np.flatnonzero(new_parent | np.concatenate(([True], last[1:] != last[:-1])))
        sizes = np.diff(np.concatenate((same, [len(order)])))
        self.first_doc = np.repeat(np.minimum.reduceat(owner[order], same), sizes)
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(self.text))))
        self.transform = WaveletMatrix(self.text[order - 1], max(1, int(self.text.max()).bit_length()))

    def extend(self, word: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search step: ranges of the suffixes that begin with ``word`` and then the old match."""
        a, b = self.transform.counts(word, start, end)
        return self.smaller[word] + a, self.smaller[word] + b

    def passages(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(segment, start, first document) of every passage, all segments side by side."""
        lane = np.arange(len(self.lengths))
        start, end = np.zeros(len(lane), np.int64), np.full(len(lane), len(self.text))
        for step in range(1, int(self.lengths.max()) + 1):
            going = self.lengths[lane] >= step
            lane, start, end = lane[going], start[going], end[going]
            if step > WINDOW:
                start, end = self.parent_start[start], self.parent_end[start]
            at = self.lengths[lane] - step
            start, end = self.extend(self.text[self.starts[lane] + at], start, end)
            if step >= WINDOW:
                yield lane, at, self.first_doc[start]


def after(values: np.ndarray, by: int) -> np.ndarray:
    """Values ``by`` places further on, 0 past the end."""
    return np.concatenate((values[by:], np.zeros(min(by, len(values)), values.dtype)))


def earlier_passages(segments: list[np.ndarray], docs: np.ndarray) -> list[np.ndarray]:
    """Per segment, the runs covered by passages that a document with a smaller id has."""
    index, lanes, places = PhraseIndex(segments, docs), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for lane, at, first in index.passages():
        hit = first < docs[lane]
        lanes.append(lane[hit])
        places.append(at[hit])
    return covered_runs(index.lengths, np.concatenate(lanes), np.concatenate(places), WINDOW)


def word_hashes(text: str) -> np.ndarray:
    digest = xxhash.xxh64_intdigest
    return np.array([digest(w) for w in text.encode("utf-8", "replace").split()], np.uint64)


def remove_repeated_phrases(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for every document; ``kept`` has its remaining words, joined by one space.

    Words are what ASCII white space separates. A null text gives an empty one.
    """
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for value, runs in zip(batch["text"].to_pylist(), batch["runs"].to_pylist()):
                words = (value or "").encode("utf-8", "replace").split()
                stay = kept_places(len(words), runs)
                counts.append(len(words))
                removed.append(len(words) - int(stay.sum()))
                kept.append(b" ".join([w for w, s in zip(words, stay.tolist()) if s] if removed[-1] else words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"])

    items = Items(word_hashes, lambda values: values, GRAM)
    return (with_repeated_runs(docs, items, earlier_passages, np.dtype(np.uint64), doc_id, text)
            .mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept string"))
