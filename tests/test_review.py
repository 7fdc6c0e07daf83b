"""Stratified review sample and learned suspicion scores on the small tables."""

from __future__ import annotations

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from ledgerframe.operators.versions import completed_transactions
from ledgerframe.plans import alerts, review
from ledgerframe.sources.tables import Tables


def test_sample_is_reproducible_and_covers_every_stratum(spark, data_root):
    ledger = Tables(spark, os.path.join(data_root, "sf0.01")).ledger
    first = review.sample_ledger_for_review(ledger, fraction=0.05, min_per_stratum=5)
    second = review.sample_ledger_for_review(ledger, fraction=0.05, min_per_stratum=5)
    ids_a = {r.transaction_id for r in first.select("transaction_id").collect()}
    assert ids_a == {r.transaction_id for r in second.select("transaction_id").collect()}
    strata = completed_transactions(ledger, ["type", "created_at"]).groupBy(
        "type", F.to_date("created_at").alias("day")
    ).count()
    sampled = first.groupBy("type", "day").agg(F.count(F.lit(1)).alias("k"), F.first("stratum_size").alias("n"))
    joined = strata.join(sampled, ["type", "day"], "left").collect()
    assert all(r.k is not None and r.n == r["count"] for r in joined)
    done = completed_transactions(ledger, ["type"]).select("transaction_id")
    assert first.join(done, "transaction_id", "left_anti").count() == 0


def test_suspicion_model_generalises(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    t = Tables(spark, base)
    txns = completed_transactions(t.ledger, [*alerts.ALERT_COLUMNS, "currency"])
    feats = review.transaction_features(txns)
    train, test = feats.randomSplit([0.7, 0.3], seed=11)
    model = review.fit_suspicion_model(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
        model.transform(test)
    )
    assert test.where("label = 1").count() > 0 and auc > 0.8


def test_suspicion_model_scores_after_metrics_were_observed(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    rows = [(i, *[float(i % (k + 2)) for k in range(len(review.FEATURES))], float(i % 2)) for i in range(40)]
    feats = spark.createDataFrame(rows, ["transaction_id", *review.FEATURES, "label"])
    scores = review.score_transactions(review.fit_suspicion_model(feats), feats).collect()
    assert len(scores) == 40 and all(0 <= r.score <= 1 for r in scores)


def test_every_alert_has_a_score_and_its_place(spark, sf_small):
    t = Tables(spark, sf_small)
    ranked = review.learn_suspicion_scores(t.ledger, t.accounts).collect()
    kinds = lambda rows: sorted((r.activity_type, r.transaction_id or 0, r.created_at) for r in rows)
    assert kinds(ranked) == kinds(alerts.suspicious_activity(t.ledger, t.accounts).collect())
    scores = [r.score for r in ranked]
    assert None not in scores
    assert all(r.score_rank == 1 + sum(s > r.score for s in scores) for r in ranked)
    assert all(r.customer_id is not None for r in ranked if r.activity_type == "frequent")
