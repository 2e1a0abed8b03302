"""Learning from human labels.

Lexicon weights: counts of lexicon words as sparse vectors, handed to Spark
ML's distributed logistic regression; only the words and their coefficients
reach the driver. New words get valences from the known words around them. The
three-class classifier reads hashed words and character n-grams beside the
scorers' labels.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatmood.functions import labels as L
from chatmood.functions import text as TX
from chatmood.operators.scoring import with_clean_text
from chatmood.session import checkpoint_root


def lexicon_features(texts: DataFrame, words: list[str]) -> DataFrame:
    """Texts with a sparse ``features`` vector: how often each word is among their valence tokens."""
    tokens = with_clean_text(texts).withColumn("_tokens", TX.valence_tokens("valence_text"))
    counter = CountVectorizerModel.from_vocabulary(words, inputCol="_tokens", outputCol="features")
    return counter.transform(tokens).select(*texts.columns, "features")


def fit_lexicon_weights(consensus: DataFrame, lexicon: DataFrame,
                        reg: float = 0.01) -> DataFrame:
    """Word weights and intercept minimizing mean logistic loss plus
    ``reg`` times the squared weights (intercept not penalized).

    Spark ML penalizes regParam/2 * ||w||^2 on the raw weights when
    standardization is off, so regParam = 2 * reg.
    """
    labeled = consensus.filter(F.col("label").isin(L.POSITIVE, L.NEGATIVE)).select(
        "message", (F.col("label") == L.POSITIVE).cast("double").alias("y"))
    # The words come to the driver, as the fitted weights do: one for each lexicon entry.
    words = sorted(r.word for r in lexicon.select("word").distinct().collect() if r.word is not None)
    lr = LogisticRegression(featuresCol="features", labelCol="y", regParam=2 * reg,
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=1000, tol=1e-12, family="binomial")
    model = lr.fit(lexicon_features(labeled, words))
    weights = [*zip(words, model.coefficients.toArray().tolist()), (None, float(model.intercept))]
    return consensus.sparkSession.createDataFrame(weights, "word string, weight double")


def expand_lexicon(texts: DataFrame, lexicon: DataFrame, tolerance: float = 1e-7) -> DataFrame:
    """Valences for the words of distinct ``texts`` that the lexicon lacks.

    A text's value is the mean weight of its distinct tokens, and a new word
    weighs half the mean value of the texts that hold it. This is a linear
    system with eigenvalues between 1/2 and 1, which Chebyshev iteration (Saad,
    Iterative Methods for Sparse Linear Systems, 12.3) solves in about ten
    steps at any size. It stops once no word misses its rule by more than
    ``tolerance``; no weight is then off by more than twice that.
    """
    checkpoint_root(texts.sparkSession)
    known = lexicon.filter(F.col("valence").isNotNull()).select("word", F.col("valence").cast("double")).distinct()
    # Texts with the same tokens count as one with several copies.
    tokens = F.array_sort(F.array_distinct(TX.valence_tokens("valence_text")))
    groups = (with_clean_text(texts).groupBy(tokens.alias("tokens")).agg(F.count("*").alias("copies"))
              .withColumn("group", F.monotonically_increasing_id()).checkpoint())
    members = (groups.select("group", "copies", F.size("tokens").alias("size"), F.explode("tokens").alias("word"))
               .join(known, "word", "left"))
    settled = members.groupBy("group").agg(F.coalesce(F.sum("valence"), F.lit(0.0)).alias("settled"))
    new = members.filter(F.col("valence").isNull()).drop("valence").join(settled, "group").checkpoint()

    def misses(state: DataFrame) -> DataFrame:
        """``state`` with how far each word's weight is from what the rule makes of all weights."""
        sums = new.join(state, "word").groupBy("group").agg(F.sum("weight").alias("rest"))
        value = (F.col("settled") + F.col("rest")) / F.col("size")
        ruled = (new.join(sums, "group").groupBy("word")
                 .agg((F.sum(value * F.col("copies")) / F.sum("copies") / 2).alias("ruled")))
        return state.join(ruled, "word").withColumn("miss", F.col("ruled") - F.col("weight")).drop("ruled")

    centre, radius = 0.75, 0.25
    state = new.groupBy("word").agg(F.sum("copies").alias("messages")).select(
        "word", "messages", F.lit(0.0).alias("weight"), F.lit(0.0).alias("step"))
    momentum, gain = 0.0, 1 / centre
    shrink = radius / centre
    while True:
        state = misses(state).checkpoint()
        if (state.agg(F.max(F.abs("miss"))).first()[0] or 0.0) <= tolerance:
            return state.select("word", "messages", F.col("weight").alias("valence"))
        step = F.col("step") * momentum + F.col("miss") * gain
        state = state.select("word", "messages", (F.col("weight") + step).alias("weight"), step.alias("step"))
        following = 1 / (2 * centre / radius - shrink)
        momentum, gain, shrink = following * shrink, 2 * following / radius, following


def holdout_flag(message: str = "message", percent: int = 25, seed: int = 7) -> F.Column:
    """A label-blind hold-out split: a seeded hash of the text."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(message)), F.lit(100)) < percent


# Features are hashed, so their number is fixed however many words chat has.
FEATURES = 1 << 16
# Characters per n-gram, which ties spellings such as "loool" and "looool".
GRAM = 3
# The model replaces the fused label only if it wins by this many standard deviations.
SURE = 2.0


def text_features(scored: DataFrame) -> DataFrame:
    """Add a sparse ``features`` vector to scored texts: words, character n-grams and both scorers' labels."""
    grams = F.transform(F.sequence(F.lit(1), F.greatest(F.length("valence_text") - GRAM + 1, F.lit(1))),
                        lambda at: F.concat(F.lit("g:"), F.substring("valence_text", at, F.lit(GRAM))))
    words = F.transform(TX.valence_tokens("valence_text"), lambda w: F.concat(F.lit("w:"), w))
    labels = F.array(F.concat(F.lit("v:"), "valence_sentiment"), F.concat(F.lit("p:"), "polarity_sentiment"),
                     F.concat(F.lit("f:"), "final_sentiment"))
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="_terms", outputCol="features")
    return hashing.transform(scored.withColumn("_terms", F.concat(words, grams, labels))).drop("_terms")


def fit_text_classifier(train: DataFrame, reg: float = 0.005) -> LogisticRegressionModel:
    """Multinomial logistic regression from text features to the three labels, in the order of ``LABELS``."""
    number = F.array_position(F.array(*map(F.lit, L.LABELS)), F.col("gold")) - 1
    regression = LogisticRegression(featuresCol="features", labelCol="_y", regParam=reg, family="multinomial",
                                    standardization=False, maxIter=200)
    return regression.fit(text_features(train).select("features", number.cast("double").alias("_y")))


def predicted_labels(model: LogisticRegressionModel | None, scored: DataFrame) -> DataFrame:
    """Label scored texts with the model; without one they keep the fused label."""
    if model is None:
        return scored.withColumn("predicted_label", F.col("final_sentiment"))
    names = F.array(*map(F.lit, L.LABELS))
    predicted = model.transform(text_features(scored)).withColumn("predicted_label", F.get(names, F.col("prediction").cast("int")))
    return predicted.drop("features", "rawPrediction", "probability", "prediction")


def choose_classifier(train: DataFrame) -> LogisticRegressionModel | None:
    """The text classifier, or none where it isn't surely better than the fused label.

    Both are compared on a quarter of the training texts that a first model
    didn't see. Only texts that one of them gets right count; their difference
    must exceed ``SURE`` standard deviations, at every size of the data.
    """
    test = holdout_flag(seed=11)
    if len(train.where(~test).select("gold").distinct().take(len(L.LABELS))) < len(L.LABELS):
        return None
    tried = predicted_labels(fit_text_classifier(train.where(~test)), train.where(test))
    model, fused = (F.col(c) == F.col("gold") for c in ("predicted_label", "final_sentiment"))
    won, lost = tried.agg(F.count_if(model & ~fused), F.count_if(fused & ~model)).first()
    return fit_text_classifier(train) if won - lost > SURE * (won + lost) ** 0.5 else None


def accuracy_report(predicted: DataFrame) -> DataFrame:
    """Held-out accuracy of the classifier and of the fused lexicon label."""
    return predicted.agg(
        F.count(F.lit(1)).alias("held_out"),
        F.avg((F.col("predicted_label") == F.col("gold")).cast("double")).alias("model_accuracy"),
        F.avg((F.col("final_sentiment") == F.col("gold")).cast("double")).alias("final_accuracy"))

