"""Repeated byte strings, found as maximal repeats in an enhanced suffix array per shard.

The suffixes of a shard that are long enough to hold a string of WINDOW bytes
are sorted, and the lengths of the prefixes that neighbours share are kept
beside them. One scan with a stack visits the tree of common-prefix
intervals. An interval whose suffixes are preceded by different bytes cannot
be extended to the left: its common prefix is a maximal repeat, and the whole
interval lists its occurrences, not just neighbouring ones. Every string that
two documents share lies inside such a repeat of both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chatmood.llm.passages import WINDOW, Items, covered_runs, kept_places, with_repeated_runs

GRAM = 20
# Suffixes are compared over this many bytes; a longer repeat appears as overlapping shorter ones.
DEPTH = 72
# Stands between segments; never part of UTF-8.
END = 0xFF
MIXED, NONE = -2, -1

# Random odd-looking values per byte spread the hashes of short strings.
BYTE_HASHES = np.random.default_rng(11).integers(1, 2 ** 63, 256, dtype=np.uint64)


class SuffixArray:
    """Sorted suffixes of all segments with at least WINDOW bytes left, and shared prefix lengths."""

    def __init__(self, segments: list[np.ndarray]):
        self.lengths = lengths = np.array([len(s) for s in segments])
        begin = np.concatenate(([0], np.cumsum(lengths + 1)[:-1]))
        data = np.full(int((lengths + 1).sum()) + DEPTH + 8, END, np.uint8)
        data[np.arange(lengths.sum()) + np.repeat(np.arange(len(segments)), lengths)] = np.concatenate(segments)
        counts = lengths - WINDOW + 1
        self.segment = np.repeat(np.arange(len(segments)), counts)
        self.place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        at = begin[self.segment] + self.place

        # Eight bytes as one number, at every position.
        eight, size = data.astype(np.uint64), 1
        while size < 8:
            eight, size = (eight[:-size] << np.uint64(8 * size)) | eight[size:], 2 * size
        columns = [eight[at + k] for k in range(0, DEPTH, 8)]
        order = np.lexsort(columns[::-1])
        self.segment, self.place, at = self.segment[order], self.place[order], at[order]

        # shared[i] is the common prefix of suffixes i and i + 1.
        shared, alike = np.zeros(max(0, len(at) - 1), np.int64), np.ones(max(0, len(at) - 1), bool)
        for column in columns:
            column = column[order]
            differ = column[1:] ^ column[:-1]
            same = np.full(len(differ), 8)
            for k in range(8):
                same -= (differ >> np.uint64(8 * k)) > 0
            shared += np.where(alike, same, 0)
            alike &= differ == 0
        left = lengths[self.segment] - self.place
        self.shared = np.minimum(shared, np.minimum(left[1:], left[:-1]))
        # What precedes a segment is unknown, so its first suffix never proves a longer repeat.
        self.before = np.where(self.place > 0, data[at - 1].astype(np.int64), MIXED)


def maximal_repeats(array: SuffixArray, docs: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(length, start, end, first document) of every maximal repeat; start and end bound its suffixes.

    Inner repeats come before the ones that enclose them. Repeats as long as
    DEPTH may go on, so they count whatever precedes them.
    """
    linked = array.shared >= WINDOW
    edges = np.flatnonzero(np.diff(np.concatenate(([0], linked.astype(np.int8), [0]))))
    owner, before, shared = docs[array.segment].tolist(), array.before.tolist(), array.shared.tolist()
    for first, last in zip(edges[::2].tolist(), edges[1::2].tolist()):
        # Open intervals: common prefix, first suffix, smallest document, preceding byte or MIXED.
        stack: list[list[int]] = []
        for i in range(first, last + 1):
            length = shared[i] if i < last else 0
            start, doc, byte = i, owner[i], before[i]
            while stack and stack[-1][0] > length:
                size, start, least, seen = stack.pop()
                doc, byte = min(doc, least), byte if byte == seen else MIXED
                if byte == MIXED or size >= DEPTH:
                    yield size, start, i + 1, doc
            if i == last:
                break
            if stack and stack[-1][0] == length:
                stack[-1][2] = min(stack[-1][2], doc)
                stack[-1][3] = stack[-1][3] if stack[-1][3] == byte else MIXED
            else:
                stack.append([length, start, doc, byte])


def earlier_strings(segments: list[np.ndarray], docs: np.ndarray) -> list[np.ndarray]:
    """Per segment, the runs covered by strings of WINDOW bytes that a document with a smaller id has."""
    array = SuffixArray(segments)
    owner, covered = docs[array.segment], np.zeros(len(array.segment), np.int64)
    for length, start, end, first in maximal_repeats(array, docs):
        part = covered[start:end]
        np.maximum(part, np.where(owner[start:end] > first, length, 0), out=part)
    hit = np.flatnonzero(covered)
    return covered_runs(array.lengths, array.segment[hit], array.place[hit], covered[hit])


def remove_repeated_bytes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every document; ``kept`` has its remaining bytes.

    Removal may split a character, so ``kept`` is binary. A null text gives an empty one.
    """
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value, runs in zip(batch["text"].to_pylist(), batch["runs"].to_pylist()):
                data = utf8_bytes(value or "")
                stay = kept_places(len(data), runs)
                spans = np.count_nonzero(np.diff(np.concatenate(([True], stay)).astype(np.int8)) < 0)
                rows.append((len(data), len(data) - int(stay.sum()), spans, data[stay].tobytes()))
            columns = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *[pa.array(c, t) for c, t in zip(columns, (*[pa.int64()] * 3, pa.binary()))]],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    items = Items(utf8_bytes, lambda data: BYTE_HASHES[data], GRAM)
    return (with_repeated_runs(docs, items, earlier_strings, np.dtype(np.uint8), doc_id, text)
            .mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def utf8_bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
