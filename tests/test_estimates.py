"""Queries without one exact answer: sketches, samples, learned models,
merges and physical plans, checked by their stated bounds."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatmood.operators import learn as LR
from chatmood.plans import dashboard, gold
from chatmood.plans import inputs as I
from conftest import folder, rows

SF = "sf0.01"


@pytest.fixture(scope="module")
def w():
    from model_world import MoreWorld
    return MoreWorld(folder(SF))


def test_sample_is_stratified_and_of_stored_rows(spark, w):
    got = rows(dashboard.sample_for_labeling(spark, folder(SF)))
    strata = Counter((r["video_id"], r["final_sentiment"]) for r in w.stored if r["video_id"] is not None)
    stored = {(r["video_id"], r["message"]): r for r in w.stored}
    per = Counter((r["video_id"], r["final_sentiment"]) for r in got)
    assert per == Counter({k: min(20, n) for k, n in strata.items()})
    for r in got:
        s = stored[(r["video_id"], r["message"])]
        assert (s["final_sentiment"], s["event_time"]) == (r["final_sentiment"], r["event_time"])


def test_lexicon_weights_reach_the_optimum(spark, w):
    import model as M
    got = {r["word"]: r["weight"] for r in rows(gold.fit_lexicon_weights(spark, folder(SF)))}
    words = sorted(w.lex)
    idx = {x: i for i, x in enumerate(words)}
    cons = [r for r in w.gold_consensus() if r["label"] in ("positive", "negative")]
    X = np.zeros((len(cons), len(words)))
    y = np.array([1.0 if r["label"] == "positive" else -1.0 for r in cons])
    for i, r in enumerate(cons):
        for t in M.valence_tokens(M.clean_valence(r["message"])):
            if t in idx:
                X[i, idx[t]] += 1
    # Newton's method on mean log-loss + 0.01 * |w|^2 (intercept unpenalized)
    A = np.hstack([X, np.ones((len(cons), 1))])
    theta = np.zeros(A.shape[1])
    pen = np.full(A.shape[1], 0.02)
    pen[-1] = 0.0
    for _ in range(100):
        z = y * (A @ theta)
        p = 1 / (1 + np.exp(z))
        grad = -(A.T @ (y * p)) / len(y) + pen * theta
        H = (A.T * (p * (1 - p))) @ A / len(y) + np.diag(pen) + 1e-12 * np.eye(len(theta))
        step = np.linalg.solve(H, grad)
        theta -= step
        if np.abs(step).max() < 1e-12:
            break
    for x, i in idx.items():
        assert got[x] == pytest.approx(theta[i], rel=1e-3, abs=1e-4)
    assert got[None] == pytest.approx(theta[-1], rel=1e-3, abs=1e-4)


def test_classifier_beats_lexicon_on_held_out_texts(spark, w):
    import tempfile
    base = tempfile.mkdtemp(prefix="classifier-test-")
    out = rows(gold.train_sentiment_classifier(spark, folder(SF), base))
    assert {r["message"] for r in out} == {r["message"] for r in w.valid}
    assert {r["predicted_label"] for r in out} <= {"positive", "negative", "neutral"}
    report = spark.read.parquet(base + "/holdout_report").first()
    assert report.held_out > 0
    assert report.model_accuracy >= report.final_accuracy


def test_classifier_learns_words_where_labels_suffice(spark):
    scored = gold.labeled_consensus(spark, folder("sf0.1")).withColumn("held", LR.holdout_flag()).checkpoint()
    model = LR.choose_classifier(scored.where("NOT held"))
    report = LR.accuracy_report(LR.predicted_labels(model, scored.where("held"))).first()
    assert model is not None and report.model_accuracy > report.final_accuracy + 0.05
    # Labels that follow the fused one exactly leave nothing to learn.
    assert LR.choose_classifier(scored.withColumn("gold", F.col("final_sentiment"))) is None


def test_rescore_with_same_lexicon_changes_nothing(spark, w):
    got = rows(dashboard.rescore_store_merge(spark, folder(SF)))
    assert not any(r["changed"] for r in got)
    assert len(got) == len(w.stored)


def test_enrichment_plan_is_one_shuffle_and_jvm_only(spark):
    plan = I.stored(spark, folder(SF))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # the per-video first arrival, which drops repeated deliveries on the way, is the only exchange
    assert plan.count("Exchange hashpartitioning") == 1


def test_each_task_that_writes_the_store_has_a_bounded_share_of_few_buckets(spark, tmp_path):
    from chatmood.operators.store import write_store

    rows = spark.range(0, 40_000, numPartitions=8).selectExpr("'v' AS video_id", "sha2(string(id), 256) AS message")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before, files = spark.conf.get(size), {}
    try:
        for limit in ("64m", "256k"):
            spark.conf.set(size, limit)
            write_store(rows, str(tmp_path / limit), buckets=4)
            assert spark.read.parquet(str(tmp_path / limit)).count() == 40_000
            files[limit] = len(list((tmp_path / limit).glob("bucket=*/*.parquet")))
    finally:
        spark.conf.set(size, before)
    assert files["64m"] == 4 < files["256k"]


def test_merge_after_a_lexicon_change_touches_only_changed_buckets(spark, w):
    import glob
    import os
    import tempfile

    from pyspark.sql import functions as F

    from chatmood.operators.enrich import enrich_by_video
    from chatmood.operators.store import rescore_and_merge, write_store

    base = tempfile.mkdtemp(prefix="store-merge-")
    store = os.path.join(base, "store")
    valid, lexicon = I.valid(spark, folder(SF)), I.lexicon(spark, folder(SF))
    write_store(enrich_by_video(valid, lexicon), store)
    before = {f: os.path.getmtime(f) for f in glob.glob(store + "/bucket=*/*.parquet")}

    changed_lexicon = lexicon.withColumn(
        "valence", F.when(F.col("word") == "awful", F.lit(3.5).cast("decimal(3,1)")).otherwise(F.col("valence")))
    rescore_and_merge(spark, store, changed_lexicon, os.path.join(base, "staging-1"))
    merged = spark.read.parquet(store)
    expected = enrich_by_video(valid, changed_lexicon).select("video_id", "message", "valence_score",
                                                              "final_sentiment")
    got = merged.select("video_id", "message", "valence_score", "final_sentiment")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    flagged = merged.filter("changed").collect()
    assert flagged and all("awful" in r.valence_text.split() for r in flagged)
    touched = {r.bucket for r in flagged}
    after = {f: os.path.getmtime(f) for f in glob.glob(store + "/bucket=*/*.parquet")}
    for f, t in before.items():
        bucket = int(f.split("bucket=")[1].split("/")[0])
        if bucket not in touched:
            assert after.get(f) == t

    rescore_and_merge(spark, store, changed_lexicon, os.path.join(base, "staging-2"))
    assert spark.read.parquet(store).filter("changed").count() == 0


def test_stored_rows_do_not_depend_on_input_order_or_partitioning(spark):
    from pyspark.sql import functions as F

    from chatmood.operators import decode as D
    from chatmood.operators.enrich import enrich_by_video
    from chatmood.sources.tables import read_table
    where = folder("odd")
    wire = read_table(spark, where, "chat_wire")
    lexicon = read_table(spark, where, "lexicon")
    shuffled = wire.repartition(13).orderBy(F.rand(5))
    a = enrich_by_video(D.valid_records(D.decode_chat_wire(wire)), lexicon)
    b = enrich_by_video(D.valid_records(D.decode_chat_wire(shuffled)), lexicon)
    cols = ["video_id", "message", "partition", "offset", "author", "valence_score", "final_sentiment"]
    assert sorted(map(tuple, a.select(*cols).collect()), key=str) == \
        sorted(map(tuple, b.select(*cols).collect()), key=str)
