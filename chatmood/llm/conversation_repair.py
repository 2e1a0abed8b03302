"""Repair of damaged conversations, with an audit of every edit.

A turn has at most one fault: ``blank`` (no visible character), ``duplicate``
(role and text seen earlier in the conversation) or ``truncated`` (its last
visible character ends no sentence). A sound conversation is an optional
system turn and then pairs of a user and an assistant turn. Edits lead there:

=========  ====  ==================================================
``K``         0  keep the turn
``R``         2  give it the role user or assistant
``D``         3  delete it; blank and duplicate turns must go
``I``         2  insert an empty user or assistant turn
=========  ====  ==================================================

A truncated turn that stays costs 1 more. The cheapest edits are chosen, and
among equally cheap ones those whose letters come first in the alphabet.

Texts stay in the JVM; the search sees one small code per turn. A long
conversation is cut into blocks. Each block is summarised by the cost and the
alphabetical rank of its best edits between any two states, the summaries are
chained, and each block is then solved knowing the states at its ends.

Turns are taken by number, those without one first, ties by role and then by
a digest of the text. Rows without a conversation id form one conversation. A
null text is blank. An empty table gives an empty result.
"""

from __future__ import annotations

from functools import cmp_to_key, lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from chatmood.llm import audit
from chatmood.llm.turns import conversation_key, numbered

# States: the initial of the last turn written, and the end of the conversation.
START, SYSTEM, USER, ASSISTANT, END = range(5)
INITIALS = ("", "s", "u", "a")
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
INSERTED = {USER: "user", ASSISTANT: "assistant"}
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
FAULTS = ("", "blank", "duplicate", "truncated")
TURNS_PER_BLOCK = 1024
# Conversations of up to so many turns often share their codes, so their repairs are remembered.
SHORT = 12
VISIBLE = r"[^\x20\x09-\x0D]"
UNFINISHED = r"[^\x20\x09-\x0D.!?][\x20\x09-\x0D]*$"
# Summaries pack the cost and the rank (below 16) of a block's best edits.
RANKS = 16
EDITS = ArrayType(StructType().add("edit", "string").add("role", "string").add("inserted", ArrayType(StringType()))
                  .add("appended", ArrayType(StringType())).add("illegal", "boolean"))


def inserts(before: int) -> list[tuple[int, str]]:
    """States reachable by inserted turns alone, with the letters of the edits."""
    found, letters = [(before, "")], ""
    while len(letters) < 2:
        before, letters = next(s for s in NEXT[before] if s in INSERTED), letters + "I"
        found.append((before, letters))
    return found


@lru_cache(maxsize=None)
def turn_step(code: int) -> audit.Step:
    """How a turn of this code can be edited, from each state."""
    initial, fault = code % 4, FAULTS[code // 4]
    step: audit.Step = {}
    for entry in NEXT:
        ways = []
        for before, letters in inserts(entry):
            cost = INSERT_COST * len(letters)
            ways.append((before, cost + DELETE_COST, letters + "D"))
            if fault not in ("blank", "duplicate"):
                cost += TRUNCATED_COST if fault else 0
                ways += [(s, cost, letters + "K") for s in NEXT[before] if s == initial]
                ways += [(s, cost + REROLE_COST, letters + "R") for s in NEXT[before] if s in INSERTED]
        step[entry] = {s: min((cost, text) for to, cost, text in ways if to == s) for s, _, _ in ways}
    return step


ENDING: audit.Step = {entry: {END: min((INSERT_COST * len(letters), letters) for state, letters in inserts(entry)
                                       if state in (START, ASSISTANT))} for entry in NEXT}


def block_summary(codes: list[int]) -> list[int]:
    """For each pair of states before and after a block: cost and rank of its best edits, or -1."""
    steps = [turn_step(c) for c in codes]
    ends = [(entry, leave, cost, edit) for entry in NEXT for leave, (cost, edit) in audit.cheapest(steps, entry).items()]
    ends.sort(key=lambda e: cmp_to_key(audit.compare)(e[3]))
    summary, rank = [-1] * 16, -1
    for k, (entry, leave, cost, edit) in enumerate(ends):
        rank += k == 0 or audit.compare(ends[k - 1][3], edit) != 0
        summary[4 * entry + leave] = cost * RANKS + rank
    return summary


def block_states(summaries: list[list[int]]) -> list[int]:
    """States before each block of a whole conversation on its best path, and after the last."""
    steps = [{entry: {leave: divmod(s[4 * entry + leave], RANKS) for leave in range(4) if s[4 * entry + leave] >= 0}
              for entry in range(4)} for s in summaries]
    _, last = audit.cheapest([*steps, ENDING], START)[END]
    return [START, *[edit.state for edit in last.path()]]


def block_edits(codes: list[int], entry: int, leave: int) -> list[tuple[str, int, int]]:
    """Edit letters, state before and state after for each turn of a block; a last one for turns added at the end."""
    steps = [*[turn_step(c) for c in codes], *([ENDING] if leave == END else [])]
    _, last = audit.cheapest(steps, entry)[leave]
    path = last.path()
    return [(e.label, e.back[0].state, e.state) for e in path]


remembered_edits = lru_cache(maxsize=1 << 16)(lambda codes, entry, leave: block_edits(list(codes), entry, leave))


def inserted_roles(before: int, letters: str) -> list[str]:
    return [INSERTED[state] for state, so_far in inserts(before)[1:] if len(so_far) <= letters.count("I")]


def edited_turns(codes: list[int], previous: int | None, entry: int, leave: int) -> list[dict]:
    """The edit of every turn of a block. ``previous`` is the code of the turn before the block."""
    solve = remembered_edits if len(codes) <= SHORT else block_edits
    edits, rows = solve(tuple(codes), entry, leave), []
    before_it = [previous, *codes]
    for code, before, (letters, state, after) in zip(codes, before_it, edits):
        pair = None if before is None else (before % 4, code % 4)
        rows.append({"edit": letters, "role": INSERTED[after] if letters[-1] == "R" else None,
                     "inserted": inserted_roles(state, letters), "appended": [],
                     "illegal": pair is not None and pair[1] not in [s for s in NEXT[pair[0]] if pair[0]]})
    if leave == END:
        letters, state, _ = edits[-1]
        rows[-1]["appended"] = inserted_roles(state, letters)
    return rows


@F.pandas_udf(ArrayType(LongType()))
def summaries_of(codes: pd.Series) -> pd.Series:
    return codes.map(lambda block: block_summary(block.tolist()))


@F.pandas_udf(ArrayType(LongType()))
def states_of(summaries: pd.Series) -> pd.Series:
    return summaries.map(block_states)


@F.pandas_udf(EDITS)
def edits_of(codes: pd.Series, previous: pd.Series, entry: pd.Series, leave: pd.Series) -> pd.Series:
    return pd.Series([edited_turns(c.tolist(), None if pd.isna(p) else int(p), a, b)
                      for c, p, a, b in zip(codes, previous, entry, leave)], dtype=object)


def text_digest(role: Column, text: Column) -> Column:
    """Equal for turns of equal role and text."""
    return F.md5(F.concat(F.coalesce(F.length(role), F.lit(-1)).cast("string"), F.lit(":"),
                          F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))))


def with_faults(turns: DataFrame) -> DataFrame:
    """Every turn of ``turns`` (conv, turn, role, text) without its text: position, digest and fault."""
    text = F.coalesce("text", F.lit(""))
    light = turns.select(
        "conv", "turn", "role", text_digest(F.col("role"), F.col("text")).alias("digest"),
        F.when(~text.rlike(VISIBLE), "blank").when(text.rlike(UNFINISHED), "truncated").otherwise("").alias("found"))
    placed = numbered(light, ["turn", "role", "digest"])
    first = placed.groupBy("conv", "digest").agg(F.min("position").alias("first"))
    repeats = (F.col("position") > F.col("first")) & (F.col("found") != "blank")
    return (placed.join(first, ["conv", "digest"])
            .withColumn("fault", F.when(repeats, "duplicate").otherwise(F.col("found"))).drop("found", "first"))


def conversation_edits(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                       text: str = "text", turns_per_block: int = TURNS_PER_BLOCK) -> DataFrame:
    """One row for every input turn, without its text.

    (conv, position, turn, role, digest, fault, edit, new_role, inserted,
    appended, illegal): ``edit`` is the letter of the turn's edit, after one
    ``I`` for each role in ``inserted`` before it; ``appended`` are roles
    added after the last turn; ``illegal`` marks a turn whose role may not
    follow the one before it; ``new_role`` is set for a turn that gets one.
    """
    rows = with_faults(turns.select(conversation_key(conversation).alias("conv"), F.col(turn).alias("turn"),
                                    F.col(role).alias("role"), F.col(text).alias("text")))
    initial = sum(F.when(F.substring("role", 1, 1) == INITIALS[s], s).otherwise(0) for s in (SYSTEM, USER, ASSISTANT))
    fault = sum(F.when(F.col("fault") == name, k).otherwise(0) for k, name in enumerate(FAULTS))
    block = F.floor((F.col("position") - 1) / turns_per_block)
    # The last turn of a block is also told to the next one, as the turn before it.
    rows = rows.withColumn("code", F.coalesce(initial, F.lit(0)) + 4 * fault)
    told = rows.select("*", F.explode(F.when(F.col("position") % turns_per_block == 0, F.array(block, block + 1))
                                      .otherwise(F.array(block))).alias("block"))
    turn_row = F.struct("position", "turn", "role", "digest", "fault", "code")
    own = F.col("block") == block
    blocks = (told.groupBy("conv", "block")
              .agg(F.array_sort(F.collect_list(F.when(own, turn_row))).alias("turns"),
                   F.max(F.when(~own, F.col("code"))).alias("previous"))
              .where(F.size("turns") > 0))
    long = rows.groupBy("conv").agg(F.max("position").alias("n")).where(F.col("n") > turns_per_block)
    chained = (blocks.join(long, "conv")
               .select("conv", F.struct("block", summaries_of("turns.code").alias("summary")).alias("b"))
               .groupBy("conv").agg(F.array_sort(F.collect_list("b")).alias("b"))
               .select("conv", states_of("b.summary").alias("states"))
               .select("conv", F.posexplode(F.slice("states", 1, F.size("states") - 2)).alias("block", "entry"), "states")
               .select("conv", F.col("block").cast("long").alias("block"), "entry",
                       F.get("states", F.col("block") + 1).alias("leave"),
                       (F.col("block") == F.size("states") - 3).alias("last")))
    edits = edits_of("turns.code", "previous", F.coalesce("entry", F.lit(START)),
                     F.when(F.coalesce("last", F.lit(True)), END).otherwise(F.col("leave")))
    return (blocks.join(chained, ["conv", "block"], "left")
            .select("conv", F.explode(F.arrays_zip("turns", edits.alias("edits"))).alias("t"))
            .select("conv", "t.turns.position", "t.turns.turn", "t.turns.role", "t.turns.digest", "t.turns.fault",
                    "t.edits.edit", F.col("t.edits.role").alias("new_role"), "t.edits.inserted", "t.edits.appended",
                    "t.edits.illegal"))


def repaired_turns(turns: DataFrame, edits: DataFrame, conversation: str = "conv_id", role: str = "role",
                   text: str = "text") -> DataFrame:
    """(conv, position, part, role, text): the turns of every repaired conversation, in order of position and part."""
    # Equal texts of a conversation become one before they travel; only one of them can stay.
    texts = (turns.groupBy(conversation_key(conversation).alias("conv"),
                           text_digest(F.col(role), F.col(text)).alias("digest")).agg(F.min(text).alias("text")))
    kept = ~F.col("edit").endswith("D")

    def empty(roles: str) -> Column:
        return F.transform(roles, lambda r: F.struct(r.alias("role"), F.lit(False).alias("own")))
    own = F.when(kept, F.array(F.struct(F.coalesce("new_role", "role").alias("role"), F.lit(True).alias("own"))))
    written = F.concat(empty("inserted"), F.coalesce(own, F.array()), empty("appended"))
    return (edits.where(kept | (F.size("inserted") + F.size("appended") > 0)).join(texts, ["conv", "digest"])
            .select("conv", "position", "text", F.posexplode(written).alias("part", "w"))
            .select("conv", "position", "part", "w.role", F.when(F.col("w.own"), F.col("text")).otherwise("").alias("text")))
