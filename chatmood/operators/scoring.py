"""Lexicon scoring as Spark jobs: clean, explode, broadcast-join, aggregate.

Each text is cleaned twice, tokenized and exploded into one row per token,
with the context the rules need (the three tokens before it, its position
relative to the first ``but``) read from the token array, so no window is
needed. The rows are joined with the lexicon on the token (a broadcast hash
join: the lexicon's row count is checked first, with a shuffle join beyond
the limit); only words that the lexicon knows are weighed and summed back per
text. The aggregate groups by keys the input is already hash-partitioned
by, so scoring adds no shuffle after the dedup that precedes it, and the
per-partition partial aggregate collapses a text's events before anything
moves.

All arithmetic is in decimals, so sums do not depend on evaluation order
and the polarity label is decided on the exact mean.

Valence rules (after Hutto and Gilbert's rule-based valence model, ICWSM
2014): a lexicon word starts at its valence; each booster one, two or three
tokens before it adds its weight times 1, 0.95 or 0.9 in the direction of
the word's sign; a negator among those three tokens multiplies by -0.74;
with a ``but``, words before the first one count half and words after it
one and a half; the score of the sum s is s / sqrt(s^2 + 15), rounded to
four decimals.

Polarity rules (after De Smedt and Daelemans' mean word polarity, JMLR
2012): each lexicon word among the non-empty content tokens takes its
polarity; an intensifier directly before it multiplies it (clamped to
[-1, 1]); a negator before the word, or before its intensifier, multiplies
it by -0.5; the score is the mean.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatmood.functions import labels as L
from chatmood.functions import text as TX

# Words that flip the sign of the lexicon word they precede.
NEGATORS = ("not", "no", "never", "dont", "cant", "isnt")
# Valence boosters and their weights.
BOOSTERS = {"very": "0.293", "really": "0.293", "slightly": "-0.293"}
# Weight of a booster one, two or three tokens before the word.
BOOSTER_DISTANCE_SCALE = ("1", "0.95", "0.9")
# Multiplier of a negated valence word.
VALENCE_NEGATION = "-0.74"
# Weights of words before and after the first "but".
BUT_BEFORE, BUT_AFTER = "0.5", "1.5"
# Normalization constant of the valence sum.
VALENCE_ALPHA = 15.0
# Polarity intensifiers and their multipliers.
INTENSIFIERS = {"very": "1.3", "really": "1.3", "slightly": "0.5"}
# Multiplier of a negated polarity word.
POLARITY_NEGATION = "-0.5"

# Largest lexicon that is broadcast to every task; beyond it the join shuffles.
BROADCAST_LEXICON_ROWS = 2_000_000

DEC = "decimal(18,8)"


@dataclass(frozen=True)
class ScoringRules:
    """The word lists and constants of both scorers, as parameters."""
    negators: tuple = NEGATORS
    boosters: dict = field(default_factory=lambda: dict(BOOSTERS))
    intensifiers: dict = field(default_factory=lambda: dict(INTENSIFIERS))
    stop_words: tuple | None = None
    valence_threshold: float = L.VALENCE_THRESHOLD


DEFAULT_RULES = ScoringRules()


def _dec(v: str) -> Column:
    return F.lit(v).cast(DEC)


def _case(token: Column, weights: dict) -> Column:
    expr = None
    for word, w in weights.items():
        expr = (F.when(token == word, _dec(w)) if expr is None
                else expr.when(token == word, _dec(w)))
    return expr.otherwise(_dec("0")) if expr is not None else _dec("0")


def with_clean_text(df: DataFrame, message: str = "message",
                    rules: ScoringRules = DEFAULT_RULES) -> DataFrame:
    """Add the cleaned texts and tokens the scorers read."""
    return (df
            .withColumn("valence_text", TX.clean_for_valence(message))
            .withColumn("polarity_text", TX.clean_for_polarity(message))
            .withColumn("tokens", TX.tokenize("polarity_text"))
            .withColumn("content_tokens", TX.remove_stop_words("tokens", rules.stop_words))
            .withColumn("content_text", TX.join_tokens("content_tokens")))


def _valence_value(before: list[Column], but_weight: Column, rules: ScoringRules) -> Column:
    """What a valence word adds, given the three tokens before it."""
    boost = None
    for scale, p in zip(BOOSTER_DISTANCE_SCALE, before):
        term = F.coalesce(_case(p, rules.boosters) * _dec(scale), _dec("0"))
        boost = term if boost is None else boost + term
    boost = boost.cast(DEC)
    negated = F.lit(False)
    for p in before:
        negated = negated | F.coalesce(p.isin(list(rules.negators)), F.lit(False))
    value = F.col("_valence") + F.when(F.col("_valence") >= 0, boost).otherwise(-boost)
    # Narrow types: a product of wide decimals would lose digits.
    return (value.cast("decimal(9,5)")
            * F.when(negated, _dec(VALENCE_NEGATION)).otherwise(_dec("1")).cast("decimal(3,2)")
            * but_weight.cast("decimal(2,1)"))


def _polarity_value(before: list[Column], rules: ScoringRules) -> Column:
    """What an opinion word counts, given the words before it."""
    intensified = F.coalesce(before[0].isin(list(rules.intensifiers)), F.lit(False))
    factor = F.when(intensified, _case(before[0], rules.intensifiers)).otherwise(_dec("1")).cast(DEC)
    negated = F.coalesce(F.when(intensified, before[1]).otherwise(before[0]).isin(list(rules.negators)), F.lit(False))
    value = F.least(F.greatest(F.col("_polarity") * factor, _dec("-1")), _dec("1"))
    return value * F.when(negated, _dec(POLARITY_NEGATION)).otherwise(_dec("1"))


def scoring_lexicon(lexicon: DataFrame) -> DataFrame:
    """The lexicon as a join side, broadcast when its size is proven small."""
    lex = lexicon.select(F.col("word").alias("_w"),
                         F.col("valence").cast(DEC).alias("_valence"),
                         F.col("polarity").cast(DEC).alias("_polarity"))
    if lexicon.isStreaming:
        return lex
    rows = lexicon.count()
    return F.broadcast(lex) if rows <= BROADCAST_LEXICON_ROWS else lex


def score_texts(df: DataFrame, lexicon: DataFrame, keys: list[str],
                rules: ScoringRules = DEFAULT_RULES, message: str = "message",
                lex: DataFrame | None = None, scorers: tuple = ("valence", "polarity")) -> DataFrame:
    """Add cleaned text, tokens, both scores and both labels to each row.

    A scorer left out of ``scorers`` does not run, and its columns are missing.

    ``keys`` must identify rows uniquely; the aggregation back to one row
    per text groups by every input column, which keeps the input's hash
    partitioning on ``keys`` and so adds no shuffle when the input was
    just deduplicated on them. Cleaned texts don't travel with the tokens; they
    are made again afterwards. Beyond the broadcast limit the lexicon join
    shuffles tokens; AQE's skew-join split then spreads hot tokens.
    """
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns not in the input: {missing}")
    carried = df.columns
    tokens = {"valence": TX.valence_tokens("valence_text"), "polarity": F.filter("content_tokens", lambda t: t != "")}
    valence = tokens["valence"] if "valence" in scorers else F.array().cast("array<string>")
    words = (with_clean_text(df, message, rules)
             .select(*carried, F.concat(*[tokens[s] for s in scorers]).alias("_t"), valence.alias("_vt"))
             .select(*carried, "_t", F.size("_vt").alias("_nv"), F.array_position("_vt", F.lit("but")).alias("_but"))
             .select("*", F.posexplode_outer("_t").alias("_at", "_tok")))
    at, is_valence = F.col("_at"), F.col("_at") < F.col("_nv")
    place = F.when(is_valence, at).otherwise(at - F.col("_nv"))
    but_weight = (F.when((F.col("_but") == 0) | (at + 1 == F.col("_but")), _dec("1"))
                  .when(at + 1 < F.col("_but"), _dec(BUT_BEFORE)).otherwise(_dec(BUT_AFTER)))
    context = words.select(*carried, "_at", "_tok", is_valence.alias("_is_v"), but_weight.alias("_weight"),
                           *[F.when(place >= d, F.get("_t", at - d)).alias(f"_p{d}") for d in (1, 2, 3)])
    lex = lex if lex is not None else scoring_lexicon(lexicon)
    # Of the words that no scorer knows only a text's first goes on, to keep the text.
    joined = (context.join(lex, F.col("_tok") == F.col("_w"), "left")
              .where(F.col("_w").isNotNull() | (F.coalesce("_at", F.lit(0)) == 0)))
    before = [F.col(f"_p{d}") for d in (1, 2, 3)]
    valence_value = _valence_value(before, F.col("_weight"), rules)
    polarity_value = _polarity_value(before, rules)
    is_v = F.col("_is_v") & F.col("_valence").isNotNull()
    is_p = ~F.col("_is_v") & F.col("_polarity").isNotNull()
    agg = joined.groupBy(*carried).agg(
        F.sum(F.when(is_v, valence_value.cast(DEC))).alias("_vsum"),
        F.sum(F.when(is_p, polarity_value.cast(DEC))).alias("_psum"),
        F.count(F.when(is_p, F.lit(1))).alias("_pn"),
        F.count(F.when(is_v, F.lit(1))).alias("_vn"),
    )
    s = F.coalesce(F.col("_vsum"), _dec("0")).cast("double")
    vscore = F.round(s / F.sqrt(s * s + F.lit(VALENCE_ALPHA)), 4)
    pmean = F.when(F.col("_pn") > 0, F.col("_psum") / F.col("_pn"))
    return (with_clean_text(agg, message, rules)
            .withColumn("valence_score", vscore)
            .withColumn("valence_sentiment", L.valence_label("valence_score", rules.valence_threshold))
            .withColumn("polarity_score", F.coalesce(pmean.cast("double"), F.lit(0.0)))
            .withColumn("polarity_sentiment", L.sign_label(F.coalesce(F.col("_psum"), _dec("0"))))
            .withColumn("valence_matched", F.col("_vn") > 0)
            .withColumn("polarity_matched", F.col("_pn") > 0)
            .drop("_vsum", "_psum", "_pn", "_vn",
                  *[f"{s}_{c}" for s in tokens if s not in scorers for c in ("score", "sentiment", "matched")]))


def fuse(df: DataFrame) -> DataFrame:
    """Add the agreement flag and the fused final label."""
    return (df
            .withColumn("sentiment_match", L.sentiment_match("valence_sentiment", "polarity_sentiment"))
            .withColumn("final_sentiment", L.fuse_sentiment("valence_sentiment", "polarity_sentiment")))


def label_texts(df: DataFrame, lexicon: DataFrame, keys: list[str],
                rules: ScoringRules = DEFAULT_RULES, message: str = "message",
                lex: DataFrame | None = None) -> DataFrame:
    """Clean, score twice and fuse: every derived column of the enrichment."""
    return fuse(score_texts(df, lexicon, keys, rules, message, lex))
