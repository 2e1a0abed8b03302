"""Named queries over human labels: consensus, accuracy, tuning and learning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chatmood.functions import labels as L
from chatmood.functions.text import is_blank
from chatmood.operators import enrich as E
from chatmood.operators import gold as G
from chatmood.operators import learn as LR
from chatmood.operators.scoring import label_texts
from chatmood.plans import inputs as I
from chatmood.plans.enrichment import BLANK_CLASS_SQL
from chatmood.session import fresh_path


def _gold(spark, folder):
    return I.table(spark, folder, "gold_labels")


def gold_consensus(spark: SparkSession, folder: str) -> DataFrame:
    return G.consensus(_gold(spark, folder))


def gold_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    return G.disagreements(_gold(spark, folder))


def annotator_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return G.annotator_agreement(_gold(spark, folder))


def labeled_consensus(spark: SparkSession, folder: str) -> DataFrame:
    """Consensus texts with a label and a non-blank message, scored and
    fused like chat messages."""
    cons = (G.consensus(_gold(spark, folder))
            .filter(F.col("label").isNotNull() & ~is_blank("message"))
            .select("message", F.col("label").alias("gold")))
    return label_texts(cons, I.lexicon(spark, folder), ["message"])


def model_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """How often each scorer's label and the fused label match consensus."""
    scored = labeled_consensus(spark, folder)
    models = {"valence": "valence_sentiment", "polarity": "polarity_sentiment",
              "final": "final_sentiment"}
    wide = scored.agg(F.count(F.lit(1)).alias("n"),
                      *[F.count_if(F.col(c) == F.col("gold")).alias(m) for m, c in models.items()])
    rows = wide.unpivot("n", list(models), "model", "correct")
    return rows.select("model", "n", "correct",
                       F.when(F.col("n") > 0, F.col("correct") / F.col("n")).alias("accuracy"))


def tune_valence_threshold(spark: SparkSession, folder: str, steps: int = 50) -> DataFrame:
    """Accuracy of the valence label at thresholds 0.00, 0.01, ..., 0.50.

    For one text the thresholds that label it correctly form a contiguous
    run of grid points, found from its score alone: each text adds +1 where
    its run starts and -1 after it ends, and a running sum over the 51 grid
    points gives the correct counts. The work is one aggregate over texts;
    no text is paired with every threshold.
    """
    scored = labeled_consensus(spark, folder).select(
        "gold", (F.col("valence_score").cast("decimal(10,4)") * 100).alias("_s"))
    hi_pos = F.least(F.floor(F.col("_s")), F.lit(steps))
    hi_neg = F.least(F.floor(-F.col("_s")), F.lit(steps))
    lo_neu = F.floor(F.abs(F.col("_s"))) + 1
    lo = (F.when((F.col("gold") == L.POSITIVE) & (F.col("_s") >= 0), F.lit(0))
          .when((F.col("gold") == L.NEGATIVE) & (F.col("_s") < 0), F.lit(0))
          .when((F.col("gold") == L.NEUTRAL) & (lo_neu <= steps), lo_neu))
    hi = (F.when(F.col("gold") == L.POSITIVE, hi_pos)
          .when(F.col("gold") == L.NEGATIVE, hi_neg)
          .otherwise(F.lit(steps)))
    edges = scored.select(F.explode(F.when(
        lo.isNotNull(), F.array(F.struct(lo.cast("int").alias("k"), F.lit(1).alias("d")),
                                F.struct((hi + 1).cast("int").alias("k"), F.lit(-1).alias("d"))))
    ).alias("_e"))
    deltas = edges.groupBy(F.col("_e.k").alias("k")).agg(F.sum("_e.d").alias("d"))
    n = scored.select(F.count(F.lit(1))).scalar()
    grid = spark.range(0, steps + 1).select(F.col("id").cast("int").alias("k"))
    w = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    per_t = (grid.join(deltas, "k", "left")
             .withColumn("correct", F.sum(F.coalesce("d", F.lit(0))).over(w).cast("long"))
             .withColumn("n", n))
    acc = F.when(F.col("n") > 0, F.col("correct") / F.col("n"))
    best = Window.orderBy(F.col("accuracy").desc_nulls_last(), F.col("k"))
    return (per_t.withColumn("accuracy", acc)
            .withColumn("best", F.row_number().over(best) == 1)
            .select((F.col("k") / F.lit(100.0)).alias("t"), "n", "correct", "accuracy", "best"))


def fit_lexicon_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon word weights learned from positive and negative consensus
    texts by L2-regularized logistic regression; the row with a null word
    holds the intercept."""
    return LR.fit_lexicon_weights(G.consensus(_gold(spark, folder)), I.lexicon(spark, folder))


def expand_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated valences of the chat words and emoji that the lexicon lacks."""
    return LR.expand_lexicon(E.distinct_texts(I.valid_deliveries(spark, folder)), I.lexicon(spark, folder))


def train_sentiment_classifier(spark: SparkSession, folder: str,
                               out: str | None = None) -> DataFrame:
    """Train a three-class classifier on consensus labels, report its
    held-out accuracy next to the fused lexicon label's (``out``/holdout_report),
    save the model (``out``/model, missing where the fused label is as good)
    and label every distinct stored text."""
    base = out or fresh_path(spark, "classifier")
    labeled_consensus(spark, folder).withColumn("_held", LR.holdout_flag()).write.mode("overwrite").parquet(base + "/consensus")
    scored = spark.read.parquet(base + "/consensus")
    model = LR.choose_classifier(scored.filter(~F.col("_held")))
    if model is not None:
        model.write().overwrite().save(base + "/model")
    held = LR.predicted_labels(model, scored.filter(F.col("_held")))
    LR.accuracy_report(held).write.mode("overwrite").parquet(base + "/holdout_report")
    texts = label_texts(E.distinct_texts(I.valid_deliveries(spark, folder)), I.lexicon(spark, folder),
                        ["message"])
    return LR.predicted_labels(model, texts).select("message", "predicted_label")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the tests.

_COUNTED_SQL = f"""
SELECT * FROM (
  SELECT message, annotator_id,
         lower(regexp_replace(label, '^{BLANK_CLASS_SQL}+|{BLANK_CLASS_SQL}+$', '', 'g')) AS label
  FROM gold_labels)
WHERE label IN ('positive', 'negative', 'neutral')
"""

GOLD_CONSENSUS_SQL = f"""
SELECT message, judgements, positive, negative, neutral,
       CASE WHEN (positive = top)::INT + (negative = top)::INT + (neutral = top)::INT > 1 THEN NULL
            WHEN positive = top THEN 'positive' WHEN negative = top THEN 'negative'
            ELSE 'neutral' END AS label,
       top / judgements AS agreement
FROM (SELECT message, count(*) AS judgements,
             count(*) FILTER (WHERE label = 'positive') AS positive,
             count(*) FILTER (WHERE label = 'negative') AS negative,
             count(*) FILTER (WHERE label = 'neutral') AS neutral,
             greatest(count(*) FILTER (WHERE label = 'positive'),
                      count(*) FILTER (WHERE label = 'negative'),
                      count(*) FILTER (WHERE label = 'neutral')) AS top
      FROM ({_COUNTED_SQL}) GROUP BY message)
"""

GOLD_DISAGREEMENTS_SQL = f"""
SELECT message, count(*) AS judgements, list_sort(list(DISTINCT label)) AS labels
FROM ({_COUNTED_SQL}) GROUP BY message
HAVING count(*) >= 2 AND count(DISTINCT label) >= 2
"""

ANNOTATOR_AGREEMENT_SQL = f"""
WITH per AS (
  SELECT message, annotator_id, count(*) AS own_n,
         count(*) FILTER (WHERE label = 'positive') AS own_pos,
         count(*) FILTER (WHERE label = 'negative') AS own_neg,
         count(*) FILTER (WHERE label = 'neutral') AS own_neu
  FROM ({_COUNTED_SQL}) GROUP BY message, annotator_id),
others AS (
  SELECT *, sum(own_pos) OVER m - own_pos AS o_pos, sum(own_neg) OVER m - own_neg AS o_neg,
         sum(own_neu) OVER m - own_neu AS o_neu
  FROM per WINDOW m AS (PARTITION BY message)),
tops AS (
  SELECT *, greatest(o_pos, o_neg, o_neu) AS top,
         (o_pos = greatest(o_pos, o_neg, o_neu))::INT + (o_neg = greatest(o_pos, o_neg, o_neu))::INT
         + (o_neu = greatest(o_pos, o_neg, o_neu))::INT AS hits
  FROM others),
judged AS (
  SELECT annotator_id, own_n,
         CASE WHEN top > 0 AND hits = 1 THEN own_n ELSE 0 END AS comparable,
         CASE WHEN top = 0 OR hits > 1 THEN 0
              WHEN o_pos = top THEN own_pos WHEN o_neg = top THEN own_neg ELSE own_neu END AS agreed
  FROM tops)
SELECT annotator_id, sum(own_n) AS judgements, sum(comparable) AS comparable, sum(agreed) AS agreed,
       CASE WHEN sum(comparable) > 0 THEN sum(agreed) / sum(comparable) END AS agreement_rate
FROM judged GROUP BY annotator_id
"""
