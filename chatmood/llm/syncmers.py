"""Document fingerprints from closed syncmers, in DataFrame functions only.

A k-mer is a run of ``K`` words. It is an anchor when the smallest of its
inner ``S``-word substrings, by hash, stands at either end. Whether a k-mer is
an anchor depends on its own words alone, so an edit elsewhere never moves
it. A fingerprint keeps every anchor of the text with the place of its first
word, so a passage that two texts share gives both the same anchors, at the
same distances from each other.

A text with fewer words than a k-mer is one anchor; a null text or one
without words has an empty fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

K = 6
S = 2
SPACE = r"[\x20\x09-\x0D]+"
# Documents are put in id order by ranges of about this many rows, at most MAX_RANGES of them.
ROWS_PER_RANGE = 1000
MAX_RANGES = 4096


def shifted(values: Column, by: int) -> Column:
    return F.slice(values, by + 1, F.greatest(F.size(values) - by, F.lit(0)))


def with_anchors(docs: DataFrame, text: str, out: str) -> DataFrame:
    """Add the array of a text's anchors (hash, place) in text order.

    Each step is a column of its own, so no array is computed once per element.
    """
    inner = K - S + 1
    hashed = docs.withColumn("_w", F.transform(
        F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), ""), lambda w: F.xxhash64(w)))
    pairs = hashed.withColumn("_s", F.zip_with(
        F.slice("_w", 1, F.greatest(F.size("_w") - 1, F.lit(0))), shifted(F.col("_w"), 1),
        lambda a, b: F.xxhash64(a, b)))
    grams = F.arrays_zip(*[F.slice("_s", i + 1, F.greatest(F.size("_s") - inner + 1, F.lit(0))).alias(f"s{i}")
                           for i in range(inner)],
                         F.sequence(F.lit(0), F.greatest(F.size("_w") - K, F.lit(0))).alias("place"))
    fields = [f"s{i}" for i in range(inner)]
    chosen = F.transform(
        F.filter(grams, lambda g: F.least(g["s0"], g[fields[-1]]) <= F.least(*[g[f] for f in fields])),
        lambda g: F.struct(F.xxhash64(*[g[f] for f in fields[::2]], g[fields[-1]]).alias("hash"),
                           g["place"].alias("place")))
    whole = F.filter(F.array(F.struct(F.xxhash64("_w").alias("hash"), F.lit(0).alias("place"))),
                     lambda _: F.size("_w") > 0)
    return pairs.withColumn(out, F.when(F.size("_w") >= K, chosen).otherwise(whole)).drop("_w", "_s")


def with_likeness(docs: DataFrame, a: str, b: str, out: str) -> DataFrame:
    """Add how much of two texts is alike, 0 to 1, from where their anchors stand.

    An anchor of both texts counts when the one before or after it that both have
    lies at the same distance in either text, so words that meet by chance
    don't count, while a passage does wherever it stands. The number is
    relative to the mean number of different anchors. Texts without anchors are alike.
    """
    def firsts(anchors: str, name: str) -> dict[str, Column]:
        before = F.concat(F.array(F.lit(None)), F.slice(anchors, 1, F.greatest(F.size(anchors) - 1, F.lit(0))))
        new = F.zip_with(anchors, before, lambda x, y: F.when(y.isNull() | (x["hash"] != y["hash"]), x))
        return {name: F.filter(new, lambda x: x.isNotNull())}
    places = (docs.withColumns({"_a": F.array_sort(a), "_b": F.array_sort(b)})
              .withColumns({**firsts("_a", "_fa"), **firsts("_b", "_fb")}))

    def sided(anchors: str, side: int) -> Column:
        return F.transform(anchors, lambda x: F.struct(x["hash"], F.lit(side).alias("side"), x["place"]))
    shared = F.zip_with("_m", shifted(F.col("_m"), 1), lambda x, y: F.when(
        x["hash"] == y["hash"], F.struct(x["place"].alias("place"), (y["place"] - x["place"]).alias("shift"))))
    in_line = F.filter("_p", lambda p, i: (F.size("_p") == 1) | (F.get("_p", i - 1)["shift"] == p["shift"])
                       | (F.get("_p", i + 1)["shift"] == p["shift"]))
    total = F.size("_fa") + F.size("_fb")
    return (places.withColumn("_m", F.array_sort(F.concat(sided("_fa", 0), sided("_fb", 1))))
            .withColumn("_p", F.array_sort(F.filter(shared, lambda p: p.isNotNull())))
            .withColumn(out, F.when(total == 0, 1.0).otherwise(2.0 * F.size(in_line) / total))
            .drop("_a", "_b", "_fa", "_fb", "_m", "_p"))


def printed(anchors: str) -> Column:
    """A fingerprint as text: per anchor 48 bits of its hash in base 64 and the words since the anchor before it."""
    return F.array_join(F.transform(anchors, lambda a, i: F.concat(
        F.base64(F.unhex(F.substring(F.lpad(F.hex(a["hash"]), 16, "0"), 5, 12))),
        F.lower(F.hex(a["place"] - F.coalesce(F.get(anchors, i - 1)["place"], F.lit(0)))))), ".")


def id_ranges(docs: DataFrame, doc_id: str) -> list[int]:
    """First ids of ranges that hold about ROWS_PER_RANGE documents each, at most MAX_RANGES of them."""
    count = docs.count()
    ranges = max(1, min(MAX_RANGES, count // ROWS_PER_RANGE))
    shares = F.array(*[F.lit(i / ranges) for i in range(ranges)])
    found = docs.select(F.percentile_approx(doc_id, shares, 10 * ranges)).first()[0] or []
    return sorted({int(b) for b in found})


def range_of(value: Column, bounds: list[int]) -> Column:
    """Number of bounds at or below a value: a search over blocks of bounds, then inside one block."""
    size = max(1, int(len(bounds) ** 0.5))
    blocks = [bounds[i:i + size] for i in range(0, len(bounds), size)]
    heads = F.array(*[F.lit(b[0]).cast("bigint") for b in blocks])
    inner = F.array(*[F.array(*[F.lit(x).cast("bigint") for x in b]) for b in blocks])
    block = F.greatest(F.size(F.filter(heads, lambda h: h <= value)), F.lit(1))
    return (block - 1) * size + F.size(F.filter(F.get(inner, block - 1), lambda b: b <= value))


def in_id_order(docs: DataFrame, doc_id: str) -> tuple[DataFrame, Window]:
    """Place documents so that a window reaches every document's successor.

    Each range of ids is one window partition. The first document of a range
    is repeated at the end of the range before it (of the last range for the
    very first document), marked by ``_guest``, so no document lacks its
    successor and no partition holds more than one range.
    """
    bounds = id_ranges(docs.select(doc_id), doc_id) or [0]
    ranged = docs.select(doc_id, range_of(F.col(doc_id), bounds).alias("_range"))
    firsts = sorted(r[0] for r in ranged.groupBy("_range").agg(F.min(doc_id)).select(f"min({doc_id})").collect()
                    if r[0] is not None) if bounds else []
    firsts = firsts or [0]
    own = range_of(F.col(doc_id), firsts) - 1
    places = F.concat(F.array(F.struct(own.alias("_range"), F.lit(False).alias("_guest"))), F.when(
        F.col(doc_id).isin(firsts), F.array(F.struct(
            F.pmod(own - 1, F.lit(len(firsts))).alias("_range"), F.lit(True).alias("_guest"))))
        .otherwise(F.array().cast("array<struct<_range:int,_guest:boolean>>")))
    placed = docs.withColumn("_place", F.explode(places)).select("*", "_place._range", "_place._guest").drop("_place")
    return placed, Window.partitionBy("_range").orderBy("_guest", doc_id)


def edited_fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited copy, with their likeness.

    The copy has its second half replaced by the start of the next document,
    by id. Returns doc_id, n_chars, edited_text, anchors, edited_anchors,
    near_edited and near_next (likeness to the next document). Documents
    without an id are left out, as they have no place in the order; an empty
    table gives an empty result.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text")).where("doc_id IS NOT NULL")
    placed, order = in_id_order(rows, "doc_id")
    half = F.floor(F.length("text") / 2).cast("int")
    edited = (with_anchors(placed.withColumn("next_text", F.lead("text").over(order)), "text", "anchors")
              .withColumn("next_anchors", F.lead("anchors").over(order)).where("NOT _guest")
              .withColumn("edited_text", F.concat(F.substring("text", F.lit(1), F.length("text") - half),
                                                  F.substring("next_text", F.lit(1), half))))
    rows = with_anchors(edited, "edited_text", "edited_anchors")
    rows = with_likeness(with_likeness(rows, "anchors", "edited_anchors", "near_edited"), "anchors", "next_anchors", "near_next")
    return rows.select("doc_id", F.length("text").cast("long").alias("n_chars"), "edited_text", "anchors", "edited_anchors",
                       "near_edited", "near_next")
