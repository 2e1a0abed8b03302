"""Chat formatting with minimum-cost repair of role sequences.

A conversation is legal when an optional system turn is followed by user and
assistant turns in alternation, beginning with the user. Labels in real logs
break this: roles are missing or unknown, one speaker sends several turns in
a row, a reply is lost. Every input turn may keep its role, be relabelled,
or be merged into the turn before it, and empty turns may be inserted; a
dynamic program over the last role written finds the cheapest legal sequence.

Costs add up along a path, so a stretch of turns is summarised by a small
table of the least cost from any role before it to any role after it. A long
conversation is cut into blocks of consecutive turns: blocks are summarised
apart, their tables are chained, and each block is then repaired knowing the
roles at its two ends. No task holds a whole conversation, however long.

Only role labels go through Python. It returns what to write before each turn,
and the texts, which never leave the JVM, are joined to that.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

# States of the automaton: the role of the last turn written.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ("", "system", "user", "assistant")
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE_COST = 1.0
UNKNOWN_COST = 0.5
INSERT_COST = 3.0
# Dearer than any insertion: what one speaker said is not put in another's mouth to save a turn.
RELABEL_COST = 7.0
TURNS_PER_BLOCK = 1024
HEADER, FOOTER = "<|im_start|>", "<|im_end|>\n"
# Markers inside a text lose their form, so that no text can open or close a turn.
MARKER, HARMLESS = r"<\|(im_start|im_end)\|>", "< |$1| >"
ENDS = ArrayType(StructType().add("entry", "integer").add("leave", "integer"))
REPAIRS = ArrayType(StructType().add("role", "string").add("action", "string").add("opening", "string"))


def steps_from(before: int) -> dict[int, tuple[float, tuple[int, ...], bool]]:
    """For each role the next turn can take: cost, roles inserted before it, and whether it merges."""
    found = {before: (MERGE_COST, (), True)} if before != START else {}
    for role in NEXT[before]:
        found[role] = (0.0, (), False)
        for later in NEXT[role]:
            found.setdefault(later, (INSERT_COST, (role,), False))
    return found


STEPS = {before: steps_from(before) for before in range(4)}


def known_role(label: str | None) -> str:
    """The role that a label names, or an empty string."""
    name = (label or "").strip().lower()
    return name if name in ROLES[1:] else ""


@lru_cache(maxsize=None)
def turn_costs(said: str) -> np.ndarray:
    """Least cost of writing one turn labelled ``said``, from the role before it (row) to its own role (column)."""
    costs = np.full((4, 4), np.inf)
    for before, steps in STEPS.items():
        for role, (cost, _, _) in steps.items():
            costs[before, role] = cost + (UNKNOWN_COST if not said else 0.0 if said == ROLES[role] else RELABEL_COST)
    return costs


def chained(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Least cost through two stretches of turns, one after the other."""
    return (first[:, :, None] + second[None, :, :]).min(1)


def stretch_costs(labels: list[str | None]) -> np.ndarray:
    total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for label in labels:
        total = chained(total, turn_costs(known_role(label)))
    return total


def cheapest_roles(costs: list[np.ndarray], entry: int, leave: int | None = None) -> list[int]:
    """Roles after each stretch on the cheapest path from ``entry`` (to ``leave``, if given); ties take the first role."""
    reach, back = np.where(np.arange(4) == entry, 0.0, np.inf), []
    for step in costs:
        options = reach[:, None] + step
        back.append(options.argmin(0))
        reach = options.min(0)
    path = [int(reach.argmin()) if leave is None else leave]
    for came in reversed(back[1:]):
        path.append(int(came[path[-1]]))
    return path[::-1] if costs else []


def repaired_turns(labels: list[str | None], entry: int, leave: int) -> list[dict]:
    """Role, action and opening text of each turn of a block between two known roles.

    A turn is closed where the next one opens.
    """
    before, turns, said = entry, [], [known_role(v) for v in labels]
    for name, role in zip(said, cheapest_roles([turn_costs(v) for v in said], entry, leave)):
        _, inserted, merged = STEPS[before][role]
        parts = ["\n"] if merged else [FOOTER] if before != START else []
        parts += [f"{HEADER}{ROLES[r]}\n{FOOTER}" for r in inserted]
        parts += [] if merged else [f"{HEADER}{ROLES[role]}\n"]
        action = "merge" if merged else "insert" if inserted else "keep" if name == ROLES[role] else "relabel"
        turns.append({"role": ROLES[role], "action": action, "opening": "".join(parts)})
        before = role
    return turns


@F.pandas_udf(ArrayType(DoubleType()))
def block_costs(labels: pd.Series) -> pd.Series:
    return labels.map(lambda block: stretch_costs(block).ravel())


@F.pandas_udf(ENDS)
def block_ends(costs: pd.Series) -> pd.Series:
    """Roles before and after every block of a conversation, from the blocks' costs."""
    def ends(blocks: np.ndarray) -> list[dict]:
        leave = cheapest_roles([np.reshape(c, (4, 4)) for c in blocks], START)
        return [{"entry": a, "leave": b} for a, b in zip([START, *leave], leave)]
    return costs.map(ends)


@F.pandas_udf(REPAIRS)
def block_repairs(labels: pd.Series, entry: pd.Series, leave: pd.Series) -> pd.Series:
    return pd.Series([repaired_turns(list(v), a, b) for v, a, b in zip(labels, entry, leave)], dtype=object)


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", turns_per_block: int = TURNS_PER_BLOCK) -> DataFrame:
    """(conv_id, position, turn, role, action, rendered) for every input turn.

    The rendered pieces of a conversation, joined in order of ``position``,
    are its training text. Turns are ordered by number, numberless ones last,
    ties by role and text; repeated rows are turns of their own and merge.
    Rows without a conversation id form one conversation. A null text is an
    empty turn. Turn markers in a text are written in a harmless form. An empty
    table gives an empty result.
    """
    # Turn numbers cut a conversation into ranges first, so no task sorts all of it.
    stretch = F.coalesce(F.floor(F.col(turn).cast("long") / turns_per_block), F.lit(2 ** 62))
    rows = turns.select(F.col(conversation).alias("conv_id"), F.col(turn).cast("long").alias("turn"),
                        F.col(role).alias("label"), F.col(text).alias("text"), stretch.alias("stretch"))
    within = Window.partitionBy("conv_id", "stretch")
    # Turns that tie on number and label are alike here, so their texts need not be read.
    labels = rows.select("conv_id", "stretch", "label",
                         F.row_number().over(within.orderBy("turn", "label")).alias("within"))
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("conv_id", "stretch").agg(F.count("*").alias("n"))
               .select(F.col("conv_id").alias("of"), F.col("stretch").alias("at"),
                       F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")))
    position = F.col("offset") + F.col("within") - 1
    blocks = (labels.join(offsets, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("stretch") == F.col("at")))
              .groupBy("conv_id", F.floor(position / turns_per_block).alias("block"))
              .agg(F.array_sort(F.collect_list(F.struct(position.alias("position"), "stretch", "within", "label")))
                   .alias("turns")))
    chained_blocks = (
        blocks.select("conv_id", F.struct("block", block_costs("turns.label").alias("costs")).alias("costs"))
        .groupBy("conv_id").agg(F.array_sort(F.collect_list("costs")).alias("blocks"))
        .select("conv_id", F.element_at("blocks.block", -1).alias("final"),
                F.explode(F.arrays_zip(F.col("blocks.block").alias("block"),
                                       block_ends("blocks.costs").alias("ends"))).alias("b"))
        .select(F.col("conv_id").alias("in_conv"), F.col("b.block").alias("in_block"), "final",
                "b.ends.entry", "b.ends.leave"))
    repaired = (
        blocks.join(chained_blocks, F.col("conv_id").eqNullSafe(F.col("in_conv")) & (F.col("block") == F.col("in_block")))
        .withColumn("repairs", block_repairs("turns.label", "entry", "leave"))
        .select("conv_id", (F.col("block") == F.col("final")).alias("closes"), F.element_at("turns.position", -1).alias("end"),
                F.explode(F.arrays_zip("turns", "repairs")).alias("t"))
        .select(F.col("conv_id").alias("of"), F.col("t.turns.stretch").alias("at"), F.col("t.turns.within").alias("nth"),
                "t.turns.position", "t.repairs.role", "t.repairs.action", "t.repairs.opening",
                (F.col("closes") & (F.col("t.turns.position") == F.col("end"))).alias("last")))
    texts = rows.select("conv_id", "stretch", "turn", "text",
                        F.row_number().over(within.orderBy("turn", "label", "text")).alias("within"))
    harmless = F.regexp_replace(F.coalesce("text", F.lit("")), MARKER, HARMLESS)
    rendered = F.concat("opening", harmless, F.when(F.col("last"), FOOTER).otherwise(""))
    return (texts.join(repaired, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("stretch") == F.col("at"))
                       & (F.col("within") == F.col("nth")))
            .select("conv_id", "position", "turn", "role", "action", rendered.alias("rendered")))
