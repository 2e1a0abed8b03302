"""Stretches of a stream that stand out: bursts of fast chat and stretches of even mood.

Both are least-cost segmentations, solved exactly by dynamic programming.

A busy video may have any number of chat records, so its gaps are cut into
blocks. A block is summarised by the cost of its best path between the two
states at its ends, the summaries of a video are chained, and each block is then
solved between the states that the chain gives it.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType
from pyspark.sql.window import Window

from chatmood.operators.ordered import ordered_lag
from chatmood.operators.reports import hour_of

# Totals closer than this are equal.
TIE = 1e-6
CALM, BUSY = 0, 1
GAPS_PER_BLOCK = 1 << 16
# Gaps are half as long in a burst.
BURST_GAIN = math.log(2)
NEVER = (math.inf, 0)

Total = tuple[float, int]


def better(a: Total, b: Total) -> bool:
    """Whether total ``a`` (cost, busy gaps) is at least as good as ``b``."""
    return a[0] < b[0] - TIE or (a[0] <= b[0] + TIE and a[1] <= b[1])


def best_path(costs: list[float], gaps: list[int], enter: float, entry: int) -> tuple[list[Total], list[tuple[int, int]]]:
    """Least totals of ending calm or busy, and for each step the state before it for either state after it.

    A step is calm at no cost or busy at its cost; turning busy costs ``enter`` more.
    """
    calm, busy = [(0.0, 0) if s == entry else NEVER for s in (CALM, BUSY)]
    came = []
    for cost, n in zip(costs, gaps):
        opened, kept = (calm[0] + cost + enter, calm[1] + n), (busy[0] + cost, busy[1] + n)
        stays, opens = better(calm, busy), better(opened, kept)
        came.append((CALM if stays else BUSY, CALM if opens else BUSY))
        calm, busy = calm if stays else busy, opened if opens else kept
    return [calm, busy], came


def gap_costs(gap: np.ndarray, n: np.ndarray, mean: float) -> tuple[list[float], list[int]]:
    """Steps of a block: the gap before each instant, and the gaps of zero between records at that instant.

    The first instant of a video has no gap before it, which is given as -1.
    """
    steps = np.column_stack((gap >= 0, n > 1))
    costs = np.column_stack((gap / mean - BURST_GAIN, -BURST_GAIN * (n - 1)))
    return costs[steps].tolist(), np.column_stack((np.ones_like(n), n - 1))[steps].tolist()


@F.pandas_udf(ArrayType(DoubleType()))
def block_totals(gap: pd.Series, n: pd.Series, mean: pd.Series, enter: pd.Series) -> pd.Series:
    """Cost and busy gaps of each block for every state before (outer) and after it (inner)."""
    return pd.Series([[float(x) for entry in (CALM, BUSY) for total in best_path(*gap_costs(g, k, m), e, entry)[0] for x in total]
                      for g, k, m, e in zip(gap, n, mean, enter)], dtype=object)


@F.pandas_udf(ArrayType(IntegerType()))
def block_states(blocks: pd.Series) -> pd.Series:
    """State before each block of a video, and after the last."""
    def states(totals: np.ndarray) -> list[int]:
        reach, came = [(0.0, 0), NEVER], []
        for t in totals:
            found, back = [], []
            for after in (CALM, BUSY):
                ways = [(reach[s][0] + t[4 * s + 2 * after], reach[s][1] + t[4 * s + 2 * after + 1]) for s in (CALM, BUSY)]
                back.append(CALM if better(*ways) else BUSY)
                found.append(ways[back[-1]])
            reach = found
            came.append(back)
        path = [CALM if better(*reach) else BUSY]
        for back in reversed(came):
            path.append(back[path[-1]])
        return path[::-1]
    return blocks.map(states)


@F.pandas_udf(ArrayType(StructType().add("from", "long").add("to", "long").add("goes_on", "boolean")))
def block_bursts(at: pd.Series, gap: pd.Series, n: pd.Series, mean: pd.Series, enter: pd.Series, entry: pd.Series,
                 leave: pd.Series) -> pd.Series:
    """Runs of busy gaps in each block; ``goes_on`` marks one that began in the block before."""
    def runs(at: np.ndarray, gap: np.ndarray, n: np.ndarray, mean: float, enter: float, entry: int, leave: int) -> list[dict]:
        _, came = best_path(*gap_costs(gap, n, mean), enter, entry)
        states = [leave]
        for back in reversed(came):
            states.append(back[states[-1]])
        states, found, step, before = states[::-1], [], 0, entry
        for end, x, records in zip(at.tolist(), gap.tolist(), n.tolist()):
            for begin in [*([end - x] if x >= 0 else []), *([end] if records > 1 else [])]:
                step += 1
                if states[step] == BUSY:
                    if before == CALM or not found:
                        found.append({"from": begin, "to": end, "goes_on": before == BUSY})
                    found[-1]["to"] = end
                before = states[step]
        return found
    return pd.Series([runs(*r) for r in zip(at, gap, n, mean, enter, entry, leave)], dtype=object)


def chat_bursts(records: DataFrame, gaps_per_block: int = GAPS_PER_BLOCK) -> DataFrame:
    """(video_id, burst_start, burst_end): the runs of gaps in which a video's chat is about twice as fast as usual.

    With ``m`` the video's mean gap and ``n`` their number, a gap of ``x`` costs
    ``x/m`` when calm and ``2x/m - ln 2`` when busy, and a burst costs ``ln n``
    to begin. The least total cost decides, then the fewest busy gaps.
    """
    instants = records.groupBy("video_id", "event_time").agg(F.count("*").alias("n"))
    us = F.unix_micros("event_time")
    pace = (instants.groupBy("video_id").agg((F.sum("n") - 1).alias("gaps"), (F.max(us) - F.min(us)).alias("span"))
            .where("gaps > 0 AND span > 0")
            .select("video_id", (F.col("span") / F.col("gaps")).alias("mean"), F.log("gaps").alias("enter")))
    ordered = ordered_lag(instants, ["video_id"], "event_time", hour_of("event_time"))
    row = F.struct(us.alias("at"), F.coalesce(us - F.unix_micros("_prev"), F.lit(-1)).alias("gap"), "n")
    blocks = (ordered.groupBy("video_id", F.floor((F.col("_pos") - 1) / gaps_per_block).alias("block"))
              .agg(F.array_sort(F.collect_list(row)).alias("rows")).join(pace, "video_id"))
    totals = F.struct("block", block_totals("rows.gap", "rows.n", "mean", "enter").alias("totals"))
    chained = (blocks.select("video_id", totals.alias("b")).groupBy("video_id").agg(F.array_sort(F.collect_list("b")).alias("b"))
               .select("video_id", block_states("b.totals").alias("states"))
               .select("video_id", F.posexplode(F.slice("states", 1, F.size("states") - 1)).alias("block", "entry"),
                       F.get("states", F.col("block") + 1).alias("leave")))
    runs = (blocks.join(chained.withColumn("block", F.col("block").cast("long")), ["video_id", "block"])
            .select("video_id", F.explode(block_bursts("rows.at", "rows.gap", "rows.n", "mean", "enter", "entry", "leave")).alias("r")))
    begun = F.sum(F.when(F.col("r.goes_on"), 0).otherwise(1)).over(Window.partitionBy("video_id").orderBy("r.from", "r.to"))
    return (runs.withColumn("burst", begun).groupBy("video_id", "burst")
            .agg(F.timestamp_micros(F.min("r.from")).alias("burst_start"), F.timestamp_micros(F.max("r.to")).alias("burst_end"))
            .drop("burst"))


def even_stretches(rows: np.ndarray, signed: np.ndarray) -> list[int]:
    """First minutes of the stretches of even mood in a series of minutes.

    ``rows`` and ``signed`` are each minute's messages and their summed scores.
    A stretch costs the squared distance of its messages' minutes from its mean,
    and each cut the logarithm of all messages. Starts that can't win any more
    are dropped on the way (Killick et al., Optimal Detection of Changepoints
    With a Linear Computational Cost, 2012).
    """
    n = len(rows)
    weight, total, square = [np.concatenate(([0.0], np.cumsum(x))) for x in (rows, signed, signed ** 2 / rows)]
    cut_cost = math.log(weight[-1])
    best, cuts, start = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)

    def cuts_up_to(at: int) -> list[int]:
        found = []
        while at:
            found.append(at)
            at = int(start[at])
        return found[::-1]

    starts = np.array([0])
    for end in range(1, n + 1):
        costs = (best[starts] + np.where(starts > 0, cut_cost, 0.0) + square[end] - square[starts]
                 - (total[end] - total[starts]) ** 2 / (weight[end] - weight[starts]))
        near = np.flatnonzero(costs < costs.min() + TIE)
        if len(near) > 1:
            near = sorted(near, key=lambda k: (cuts[starts[k]] + (starts[k] > 0), cuts_up_to(int(starts[k]))))
        chosen = near[0]
        best[end], start[end] = costs[chosen], starts[chosen]
        cuts[end] = cuts[starts[chosen]] + (starts[chosen] > 0)
        starts = np.append(starts[costs <= best[end] + cut_cost + 2 * TIE], end)
    return [0, *cuts_up_to(int(start[n]))]


def mood_stretches(minutes: DataFrame) -> DataFrame:
    """Cut each video's minutes (video_id, minute, rows, positive, negative) into stretches of even mood.

    One task holds the minutes of one video: half a million for a year of chat.
    """
    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("minute", ignore_index=True)
        signed = (series["positive"] - series["negative"]).to_numpy(float)
        first = np.array(even_stretches(series["rows"].to_numpy(float), signed))
        last = np.append(first[1:], len(series)) - 1
        rows, mood = np.add.reduceat(series["rows"].to_numpy(), first), np.add.reduceat(signed, first)
        mean = mood / rows
        return pd.DataFrame({
            "video_id": series["video_id"][0], "segment_no": np.arange(1, len(first) + 1), "from_minute": series["minute"][first].array,
            "to_minute": series["minute"][last].array, "rows": rows, "mean_score": mean,
            "change": [None, *np.diff(mean)]})
    return minutes.groupBy("video_id").applyInPandas(
        cut, "video_id string, segment_no int, from_minute timestamp, to_minute timestamp, rows long, mean_score double, "
             "change double")
