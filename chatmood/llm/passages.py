"""Removal of passages that an earlier document already has.

A passage is a run of ``WINDOW`` items (words or bytes). Every item covered by
a passage that also starts in a document with a smaller id is removed;
passages are judged on the input, and all of them are judged.

The search is sharded by content. Each passage has one anchor, the smallest
hash of its ``gram``-item runs, so equal passages always share their anchor.

1. Documents whose whole text an earlier document has are settled by a digest.
2. Anchors of all others are hashed into buckets, and anchors that occur in
   one document only are dropped. They are most of them.
3. The stretches of text around the remaining anchors go to the shard of
   their anchor. A shard is indexed as a whole, and the index reports which
   passages an earlier document has.
4. The reported runs return to their documents, which lose the items in them.

Copies are settled before they travel: within a batch of documents an anchor
is announced once, and a stretch that repeats one of an earlier document of
the same task is reported at once. A group of copies therefore reaches a
shard as a few rows per task, whatever its size.

Null and empty texts and documents shorter than a passage stay as they are,
and so do documents without an id, which have no place in the order. Where
different texts share an id, each counts as a document of its own, in the order
of their digests.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatmood.session import checkpoint_root

WINDOW = 50
# Items that are indexed together, unless one anchor has more.
SHARD_ITEMS = 1 << 19
BUCKETS_PER_PARTITION = 4
ODD = np.uint64(0x9E3779B97F4A7C15)
SEVERAL = -1
SETTLED = -1
# Stands for the anchors of a document whose whole text an earlier document has.
WHOLE = b""
# Stretches a task remembers to settle copies before they travel.
REMEMBERED_STRETCHES = 200_000

Segments = list[np.ndarray]
# Finds, for segments and their documents, the runs covered by passages that an earlier document has:
# per segment an array of start, end, start, end and so on.
Index = Callable[[Segments, np.ndarray], list[np.ndarray]]


@dataclass(frozen=True)
class Items:
    """How a text becomes items: their values, a hash for each, and the gram that makes an anchor."""
    values: Callable[[str], np.ndarray]
    hashes: Callable[[np.ndarray], np.ndarray]
    gram: int


def mixed(h: np.ndarray) -> np.ndarray:
    return h ^ (h >> np.uint64(31))


def gram_hashes(h: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` items, from runs of powers of two."""
    out, done, power = None, 0, 1
    while True:
        if size & power:
            out = h if out is None else mixed(out[:max(0, len(h) - done)] * ODD + h[done:][:len(out)])
            done += power
        if done == size:
            return out[:len(out)]
        h = mixed(h[:-power] * ODD + h[power:]) if len(h) > power else h[:0]
        power *= 2


def sliding_minimum(h: np.ndarray, size: int) -> np.ndarray:
    count, power = len(h) - size + 1, 1
    while 2 * power <= size:
        h, power = np.minimum(h[:-power], h[power:]), 2 * power
    return np.minimum(h[:count], h[size - power:][:count])


def anchors(hashes: np.ndarray, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of consecutive passages with one anchor: the anchors and where each run starts, plus the end."""
    if len(hashes) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(1, np.int64)
    least = sliding_minimum(gram_hashes(hashes, gram), WINDOW - gram + 1)
    starts = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    # 48 well-mixed bits: a rare clash only brings a passage to the index in vain.
    short = (mixed(least[starts]) * ODD) >> np.uint64(16)
    return short.astype(np.int64), np.concatenate((starts, [len(least)]))


def covered_runs(lengths: np.ndarray, segment: np.ndarray, start: np.ndarray, size: np.ndarray | int) -> list[np.ndarray]:
    """Union of the given pieces of segments, as one array of edges per segment."""
    begin = np.concatenate(([0], np.cumsum(lengths + 1)))
    change = (np.bincount(begin[segment] + start, minlength=begin[-1] + 1)
              - np.bincount(begin[segment] + start + size, minlength=begin[-1] + 1))
    edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False))
    owner = np.searchsorted(begin, edges, side="right") - 1
    return np.split(edges - begin[owner], np.searchsorted(owner, np.arange(1, len(lengths))))


def text_rows(batch: pa.RecordBatch) -> Iterator[tuple[int, int, str]]:
    """(row, doc_id, text) of the rows that have an id and text."""
    for row, (doc, text) in enumerate(zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())):
        if doc is not None and text:
            yield row, doc, text


def announced_anchors(items: Items, buckets: int):
    """Map: per batch and bucket, each anchor once, with its document or SEVERAL. Copies announce nothing."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copied = batch["copy"].to_pylist()
            found = [(doc, np.unique(anchors(items.hashes(items.values(text)), items.gram)[0]))
                     for row, doc, text in text_rows(batch) if not copied[row]]
            found.append((0, np.zeros(0, np.int64)))
            anchor = np.concatenate([a for _, a in found])
            doc = np.repeat(np.array([d for d, _ in found], np.int64), [len(a) for _, a in found])
            order = np.argsort(anchor, kind="stable")
            anchor, doc = anchor[order], doc[order]
            first = np.concatenate(([True], anchor[1:] != anchor[:-1])) if len(anchor) else np.zeros(0, bool)
            starts = np.flatnonzero(first)
            alone = np.diff(np.concatenate((starts, [len(anchor)]))) == 1
            # Anchors shared inside the batch are known to be shared: their documents need no answer.
            settled = ~np.repeat(alone, np.diff(np.concatenate((starts, [len(anchor)]))))
            rows = [(d % buckets, True, d, a) for d, a in by_document(doc[settled], anchor[settled])]
            rows += [(doc % buckets, True, doc, WHOLE) for row, doc, _ in text_rows(batch) if copied[row]]
            one, owner = anchor[starts], np.where(alone, doc[starts], SEVERAL)
            bucket = one % buckets
            order = np.lexsort((owner, bucket))
            one, owner, bucket = one[order], owner[order], bucket[order]
            cuts = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1]))) if len(one) else []
            for a, b in zip(cuts, [*cuts[1:], len(one)]):
                rows.append((int(bucket[a]), False, None, pack(one[a:b]) + owner[a:b].tobytes()))
            columns = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.bool_(), pa.int64(), pa.binary()))],
                ["bucket", "settled", "doc_id", "anchors"])
    return run


def pack(anchor: np.ndarray) -> bytes:
    """48-bit anchors in six bytes each."""
    return np.ascontiguousarray(anchor.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def unpack(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view("<i8").ravel()


def by_document(doc: np.ndarray, anchor: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Packed anchors of each document."""
    order = np.argsort(doc, kind="stable")
    doc, anchor = doc[order], anchor[order]
    cuts = np.flatnonzero(np.concatenate(([True], doc[1:] != doc[:-1]))).tolist() if len(doc) else []
    for a, b in zip(cuts, [*cuts[1:], len(doc)]):
        yield int(doc[a]), pack(anchor[a:b])


def shared_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce: of each document, the anchors that other documents have too. Rows come sorted by bucket."""
    def answer(parts: list[bytes]) -> pa.RecordBatch:
        # A part holds six bytes of anchor and eight of owner for each entry.
        sizes = [len(p) // 14 for p in parts]
        anchor = np.concatenate([unpack(p[:6 * n]) for p, n in zip(parts, sizes)])
        owner = np.concatenate([np.frombuffer(p, np.int64, n, 6 * n) for p, n in zip(parts, sizes)])
        order = np.argsort(anchor, kind="stable")
        anchor, owner = anchor[order], owner[order]
        again = anchor[1:] == anchor[:-1]
        shared = np.concatenate((again, [False])) | np.concatenate(([False], again))
        return batch_of(by_document(owner[shared & (owner != SEVERAL)], anchor[shared & (owner != SEVERAL)]))

    def batch_of(rows) -> pa.RecordBatch:
        docs, packed = zip(*rows) if (rows := list(rows)) else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(packed, pa.binary())],
                                          ["doc_id", "anchors"])

    current, parts = None, []
    for batch in batches:
        settled = batch.filter(batch["settled"])
        yield settled.select(["doc_id", "anchors"])
        rest = batch.filter(pa.compute.invert(batch["settled"]))
        for bucket, data in zip(rest["bucket"].to_pylist(), rest["anchors"].to_pylist()):
            if bucket != current and parts:
                yield answer(parts)
                parts = []
            current = bucket
            parts.append(data)
    if parts:
        yield answer(parts)


def shared_stretches(items: Items):
    """Map: the stretches of text around shared anchors, each with its start in the document.

    Documents come in order of their ids. A stretch that an earlier document
    of the task already sent is removed for certain; all such runs of a
    document make one row, marked by start SETTLED.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, int] = {}
        for batch in batches:
            rows, shared = [], batch["shared"].to_pylist()
            if len(seen) > REMEMBERED_STRETCHES:
                seen = {}
            for row, doc, text in text_rows(batch):
                if not shared[row]:
                    continue
                values, settled = items.values(text), []
                if WHOLE in shared[row]:
                    if len(values) >= WINDOW:
                        rows.append((doc, doc, SETTLED, np.array([0, len(values)], np.int32).tobytes()))
                    continue
                anchor, starts = anchors(items.hashes(values), items.gram)
                hit = np.flatnonzero(np.isin(anchor, unpack(b"".join(shared[row]))))
                for key, a, b in zip(anchor[hit].tolist(), starts[hit].tolist(), starts[hit + 1].tolist()):
                    b += WINDOW - 1
                    data = values[a:b].tobytes()
                    if seen.setdefault(data, doc) >= doc:
                        rows.append((key, doc, a, data))
                    elif settled and settled[-1] >= a:
                        settled[-1] = b
                    else:
                        settled += [a, b]
                if settled:
                    rows.append((doc, doc, SETTLED, np.array(settled, np.int32).tobytes()))
            columns = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.binary()))],
                ["anchor", "doc_id", "start", "items"])
    return run


def repeated_runs(index: Index, kind: np.dtype):
    """Reduce: covered runs (start, end) of every document. Rows come sorted by anchor."""
    def answer(rows: list[tuple]) -> pa.RecordBatch:
        place: dict[bytes, int] = {}
        runs: dict[int, list[bytes]] = {}
        segments, owners, asked = [], [], []
        for doc, start, data in sorted(rows):
            if start == SETTLED:
                runs.setdefault(doc, []).append(data)
                continue
            at = place.setdefault(data, len(segments))
            if at == len(segments):
                segments.append(np.frombuffer(data, kind))
                owners.append(doc)
            asked.append((doc, start, at))
        found = index(segments, np.array(owners, np.int64)) if segments else []
        for doc, start, at in asked:
            if owners[at] < doc:
                edges = np.array([start, start + len(segments[at])], np.int32)
            elif len(found[at]):
                edges = (found[at] + start).astype(np.int32)
            else:
                continue
            runs.setdefault(doc, []).append(edges.tobytes())
        return pa.RecordBatch.from_arrays(
            [pa.array(list(runs), pa.int64()), pa.array([b"".join(r) for r in runs.values()], pa.binary())],
            ["doc_id", "runs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, last = [], 0, None
        for batch in batches:
            anchor, *columns = (c.to_pylist() for c in batch.columns)
            for key, row in zip(anchor, zip(*columns)):
                if size >= SHARD_ITEMS and key != last:
                    yield answer(rows)
                    rows, size = [], 0
                rows.append(row)
                size, last = size + len(row[2]) // kind.itemsize, key
        if rows:
            yield answer(rows)
    return run


def kept_places(length: int, runs: list[bytes] | None) -> np.ndarray:
    """Which items of a document stay."""
    change = np.zeros(length + 1, np.int64)
    if runs:
        edges = np.frombuffer(b"".join(runs), np.int32).reshape(-1, 2)
        np.add.at(change, edges[:, 0], 1)
        np.add.at(change, edges[:, 1], -1)
    return np.cumsum(change[:-1]) == 0


def told_apart(rows: DataFrame) -> DataFrame:
    """Rows (id, text) with a ``doc_id`` in the order of the ids that no two different texts share.

    Ids are numbered anew only if some of them are shared; equal rows stay equal.
    """
    digest = F.coalesce(F.md5("text"), F.lit(""))
    texts = rows.where("id IS NOT NULL").select("id", digest.alias("digest")).distinct()
    if texts.groupBy("id").count().where("count > 1").isEmpty():
        return rows.withColumn("doc_id", F.col("id"))
    checkpoint_root(rows.sparkSession)
    numbers = (texts.repartitionByRange("id", "digest").sortWithinPartitions("id", "digest")
               .withColumn("doc_id", F.monotonically_increasing_id()).checkpoint())
    return rows.withColumn("digest", digest).join(numbers, ["id", "digest"], "left").drop("digest")


def with_repeated_runs(docs: DataFrame, items: Items, index: Index, kind: np.dtype, doc_id: str,
                       text: str) -> DataFrame:
    """(doc_id, text, runs) of every document; ``runs`` lists what ``kept_places`` removes, or is null."""
    spark = docs.sparkSession
    buckets = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = told_apart(docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")))
    # Documents are compared as wholes first. All joins read the texts by the same exchange, written once.
    digests = rows.where("length(text) > 0").select("doc_id", F.md5("text").alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = digests.join(firsts, "digest").where("doc_id > first").select("doc_id", F.lit(True).alias("copy"))
    announced = rows.join(copies, "doc_id", "left").mapInArrow(announced_anchors(items, buckets),
                                "bucket int, settled boolean, doc_id long, anchors binary")
    shared = (announced.repartition("bucket").sortWithinPartitions("bucket")
              .mapInArrow(shared_anchors, "doc_id long, anchors binary")
              .groupBy("doc_id").agg(F.collect_list("anchors").alias("shared")))
    stretches = rows.join(shared, "doc_id", "left").mapInArrow(
        shared_stretches(items), "anchor long, doc_id long, start int, items binary")
    runs = (stretches.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(repeated_runs(index, kind), "doc_id long, runs binary")
            .groupBy("doc_id").agg(F.collect_list("runs").alias("runs")))
    return rows.join(runs, "doc_id", "left").select(F.col("id").alias("doc_id"), "text", "runs")
