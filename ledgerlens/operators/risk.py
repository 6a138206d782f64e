"""The risk that a wallet will be overdrawn soon, learned from what happened before."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import nan_to_null
from ledgerlens.session import stored

WALLET = ["userId", "walletId"]
FEATURES = ["level", "lowest", "overdrawn_share", "below_zero", "drop", "activity"]


def _signed_log(amount: Column) -> Column:
    return F.signum(amount) * F.log1p(F.abs(amount))


def _at(moment: datetime) -> Column:
    return F.timestamp_micros(F.lit(int(moment.timestamp() * 1_000_000)))


def wallets_at(events: DataFrame, moment: datetime, horizon: timedelta) -> DataFrame:
    """Every wallet with its last balance before a moment, and features of its events until then."""
    recent = F.col("ts") >= _at(moment - horizon)
    wallets = events.where(F.col("ts") < _at(moment)).groupBy(*WALLET).agg(
        F.max(F.struct("ts", "requestId", "file", "block_no", "new"))["new"].alias("balance"),
        F.min("new").alias("least"), F.avg((F.col("new") < 0).cast("double")).alias("overdrawn_share"),
        F.avg(F.when(F.col("new") < F.col("old"), F.col("old") - F.col("new"))).alias("mean_drop"), F.count_if(recent).alias("lately"))
    return wallets.select(*WALLET, "balance", _signed_log(F.col("balance")).alias("level"), _signed_log(F.col("least")).alias("lowest"),
                          "overdrawn_share", (F.col("balance") < 0).cast("double").alias("below_zero"),
                          F.log1p(F.coalesce("mean_drop", F.lit(0.0))).alias("drop"), F.log1p(F.col("lately").cast("double")).alias("activity"))


def _outcomes(wallets: DataFrame, events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Add whether each wallet had a negative balance from ``start`` until before ``end``."""
    negative = events.where((F.col("ts") >= _at(start)) & (F.col("ts") < _at(end)) & (F.col("new") < 0)).select(*WALLET).distinct()
    return wallets.join(negative.withColumn("went_overdrawn", F.lit(True)), WALLET, "left").withColumn(
        "went_overdrawn", F.coalesce("went_overdrawn", F.lit(False)))


def overdraft_risk(ledger: DataFrame, cutoff: datetime, horizon: timedelta) -> DataFrame:
    """The risk from 0 to 1 that a wallet's balance falls below zero within ``horizon`` after ``cutoff``.

    A logistic regression learns from the period of the same length just before
    the cutoff: what the wallets looked like at its start, and which of them were
    overdrawn in it. It is then applied to the wallets as they are at the cutoff,
    so no later event influences a score; ``went_overdrawn`` tells what happened.
    While no wallet, or every wallet, was overdrawn in that period there is nothing to learn, and
    the risk only falls with the balance. NaN counts as null. Wallets without a
    known balance before the cutoff are left out.
    """
    events = stored(ledger.where("userId IS NOT NULL AND walletId IS NOT NULL AND ts IS NOT NULL").select(
        *WALLET, "ts", "requestId", "file", "block_no", nan_to_null("oldBalance").alias("old"), nan_to_null("newBalance").alias("new")).where("new IS NOT NULL"),
        "wallet-events")
    start = cutoff - horizon
    past = stored(_outcomes(wallets_at(events, start, horizon), events, start, cutoff).withColumn("label", F.col("went_overdrawn").cast("double")), "past-wallets")
    wallets = _outcomes(wallets_at(events, cutoff, horizon), events, cutoff, cutoff + horizon)
    if past.select("label").distinct().count() < 2:
        return wallets.select(*WALLET, "balance", "went_overdrawn", (1 / (1 + F.exp(F.col("level")))).alias("score"))
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features", withMean=True),
             LogisticRegression(regParam=0.01)]
    scored = Pipeline(stages=steps).fit(past).transform(wallets)
    return scored.select(*WALLET, "balance", "went_overdrawn", vector_to_array("probability")[1].alias("score"))
