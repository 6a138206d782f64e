"""Overdraft risk: as good as the balance alone, and blind to what comes after the cutoff."""

from datetime import datetime, timedelta, timezone

import numpy as np
from pyspark.sql import functions as F

from frames import data_dir
from ledgerlens.operators.risk import overdraft_risk
from ledgerlens.plans.ledger_jobs import overdraft_risk_scores

CUTOFF = datetime(2025, 3, 22, tzinfo=timezone.utc)


def ranked_right(scores, happened):
    """The share of pairs of an overdrawn and another wallet in which the overdrawn one scores higher; ties count half."""
    bad, good = scores[happened][:, None], scores[~happened]
    return (bad > good).mean() + (bad == good).mean() / 2


def test_quality_and_time_split(spark):
    folder = data_dir("sf0.01")
    found = overdraft_risk_scores(spark, folder).toPandas()
    assert found["score"].between(0, 1).all() and not found.duplicated(["userId", "walletId"]).any()
    happened = found["went_overdrawn"].to_numpy()
    assert min(happened.sum(), (~happened).sum()) >= 20
    assert ranked_right(found["score"].to_numpy(), happened) >= ranked_right(-found["balance"].to_numpy(), happened) - 0.05

    ledger = spark.read.parquet(f"{folder}/balance_ledger.parquet")
    later = F.col("ts") >= F.lit(CUTOFF)
    changed = ledger.withColumn("newBalance", F.when(later, -F.col("newBalance")).otherwise(F.col("newBalance")))
    again = overdraft_risk(changed, CUTOFF, timedelta(days=7)).toPandas()
    both = found.merge(again, on=["userId", "walletId"])
    assert len(both) == len(found) == len(again) and np.allclose(both["score_x"], both["score_y"], atol=1e-9)
    assert (both["went_overdrawn_x"] != both["went_overdrawn_y"]).any()


def test_nothing_to_learn(spark):
    ledger = spark.read.parquet(f"{data_dir('odd')}/balance_ledger.parquet")
    calm = overdraft_risk(ledger.where("newBalance >= 0"), CUTOFF, timedelta(days=7))
    assert calm.where("score IS NULL OR score < 0 OR score > 1 OR went_overdrawn").isEmpty() and not calm.isEmpty()
    assert overdraft_risk(ledger.limit(0), CUTOFF, timedelta(days=7)).isEmpty()
