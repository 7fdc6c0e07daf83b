"""Compliance review: stratified sampling and learned suspicion scores."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.scalar import hour_start
from ledgerframe.operators.asof import fits_broadcast
from ledgerframe.operators.ranking import rank_desc
from ledgerframe.operators.versions import completed_transactions
from ledgerframe.plans import alerts
from ledgerframe.session import checkpoint_root, cut_lineage


def uniform_hash(key: str, seed: int) -> F.Column:
    """A reproducible pseudo-random number in [0, 1) derived from ``key`` and ``seed``."""
    return F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))


def sample_ledger_for_review(ledger: DataFrame, fraction: float = 0.01, min_per_stratum: int = 20,
                             seed: int = 2026) -> DataFrame:
    """Reproducible stratified sample of completed transactions by type and day.

    Each (type, day) stratum is sampled at rate ``max(fraction, min_per_stratum / n)``
    (capped at 1) with a hash of the transaction id as the coin, so the same
    inputs always give the same sample and no stratum is sorted or collected.
    ``sample_weight`` is the inverse of the stratum's rate.
    """
    txns = completed_transactions(
        ledger, ["type", "created_at", "amount_kzt", "from_account_id", "to_account_id"]
    ).withColumn("day", F.to_date("created_at"))
    strata = txns.groupBy("type", "day").agg(F.count(F.lit(1)).alias("stratum_size")).withColumn(
        "rate", F.least(F.lit(1.0), F.greatest(F.lit(fraction), F.lit(float(min_per_stratum)) / F.col("stratum_size")))
    )
    # One row per (type, day); broadcast after checking its size.
    side = F.broadcast(strata) if fits_broadcast(strata, 1_000_000) else strata
    return (
        txns.join(side, ["type", "day"])
        .where(uniform_hash("transaction_id", seed) < F.col("rate"))
        .select(
            "transaction_id", "type", "day", "created_at", "amount_kzt", "from_account_id", "to_account_id",
            "stratum_size", (F.lit(1.0) / F.col("rate")).alias("sample_weight"),
        )
    )


FEATURES = ["amount_z", "amount_to_max", "hour_count", "night", "foreign"]


def transaction_features(txns: DataFrame) -> DataFrame:
    """Per completed transaction: features from its account's history, and a rule label.

    The account is the sender's, or the receiver's of a deposit. History features come
    from per-account and per-(account, hour) aggregates joined back, so no per-account
    window or sort is needed. The amount itself is no feature, because it decides the
    label; its place among the account's amounts is.
    """
    pairs = alerts.rapid_from(txns)
    flagged = (
        alerts.large_from(txns).select("transaction_id")
        .union(pairs.select("transaction_id"))
        .union(pairs.select(F.col("next_transaction_id").alias("transaction_id")))
        .distinct()
        .withColumn("label", F.lit(1.0))
    )
    amount = F.coalesce(F.col("amount_kzt").cast("double"), F.lit(0.0))
    # Transactions without any account share one history.
    own = txns.select(
        "transaction_id", "created_at", "currency", amount.alias("_amount"),
        F.coalesce("from_account_id", "to_account_id", F.lit(0)).alias("account_id"),
        hour_start("created_at").alias("_hour"),
    )
    per_account = own.groupBy("account_id").agg(
        F.avg("_amount").alias("_mean"), F.stddev_pop("_amount").alias("_std"), F.max("_amount").alias("_max")
    )
    per_hour = own.groupBy("account_id", "_hour").agg(F.count("*").cast("double").alias("hour_count"))
    deviation = F.try_divide(F.col("_amount") - F.col("_mean"), F.col("_std"))
    return (
        own.join(per_account, "account_id")
        .join(per_hour, ["account_id", "_hour"])
        .join(flagged, "transaction_id", "left")
        .select(
            "transaction_id", "account_id", "created_at",
            F.coalesce(deviation, F.lit(0.0)).alias("amount_z"),
            F.coalesce(F.try_divide("_amount", "_max"), F.lit(0.0)).alias("amount_to_max"),
            "hour_count",
            (F.hour("created_at") < 6).cast("double").alias("night"),
            F.coalesce((F.upper(F.trim("currency")) != "KZT").cast("double"), F.lit(0.0)).alias("foreign"),
            F.coalesce("label", F.lit(0.0)).alias("label"),
        )
    )


def fit_suspicion_model(features: DataFrame):
    """Logistic regression from history features to the rule label (distributed training).

    The model is saved and read back, which leaves out its training summary. The summary
    holds the session, and a session that has observed metrics cannot be sent to tasks.
    """
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ])
    path = f"{checkpoint_root(features.sparkSession)}/model-{uuid.uuid4().hex}"
    pipeline.fit(features).save(path)
    return PipelineModel.load(path)


def score_transactions(model, features: DataFrame) -> DataFrame:
    """Each transaction's probability of being suspicious."""
    from pyspark.ml.functions import vector_to_array

    return model.transform(features).select("transaction_id", vector_to_array("probability")[1].alias("score"))


def learn_suspicion_scores(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """All alerts ranked by a learned suspicion score, the most suspicious first.

    A large transaction takes its own score, a rapid pair the higher score of its two
    debits, and a frequent hour the highest score among that customer's debits in it.
    """
    txns = cut_lineage(completed_transactions(ledger, [*alerts.ALERT_COLUMNS, "currency"]))
    features = cut_lineage(transaction_features(txns))
    scores = cut_lineage(score_transactions(fit_suspicion_model(features), features))
    following = scores.select(F.col("transaction_id").alias("next_transaction_id"), F.col("score").alias("next_score"))
    owners = accounts.select(F.col("account_id").alias("from_account_id"), "customer_id")
    columns = ["activity_type", "transaction_id", "customer_id", "created_at", "reason", "score"]

    def labelled(alert: DataFrame, kind: str, reason: str) -> DataFrame:
        return alert.withColumns({"activity_type": F.lit(kind), "reason": F.lit(reason)}).select(*columns)

    large = alerts.large_from(txns).join(scores, "transaction_id").join(owners, "from_account_id", "left")
    rapid = (
        alerts.rapid_from(txns).join(scores, "transaction_id").join(following, "next_transaction_id")
        .withColumn("score", F.greatest("score", "next_score"))
        .join(owners, "from_account_id", "left")
    )
    busy = alerts.frequent_from(txns, accounts).select("customer_id", F.col("hour_start").alias("created_at"))
    in_hour = (
        txns.select("transaction_id", "from_account_id", hour_start("created_at").alias("created_at"))
        .join(scores, "transaction_id")
        .groupBy("from_account_id", "created_at").agg(F.max("score").alias("score"))
        .join(owners, "from_account_id")
        .groupBy("customer_id", "created_at").agg(F.max("score").alias("score"))
    )
    frequent = busy.join(in_hour, ["customer_id", "created_at"]).withColumn("transaction_id", F.lit(None).cast("bigint"))
    ranked = (
        labelled(large, "large", alerts.REASON_LARGE)
        .unionByName(labelled(rapid, "rapid", alerts.REASON_RAPID))
        .unionByName(labelled(frequent, "frequent", alerts.REASON_FREQUENT))
        .withColumn("score", F.round("score", 6))
    )
    return rank_desc(ranked, "score", "score_rank").select(*columns, "score_rank")
