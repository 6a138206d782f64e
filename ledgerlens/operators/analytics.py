"""Ledger analytics beyond the core audit: time buckets, wallet statements,
data-quality profiles, approximate statistics and ranking reports.

Each function takes a ledger (or audited ledger) DataFrame and returns a new
one; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import (
    is_true, nan_to_null, nulls_last_key, utc_day, utc_month_start)
from ledgerlens.operators.runs import ordered_scan
from ledgerlens.operators.summary import any_issue
from ledgerlens.schema import TIE_BREAK, WALLET_ORDER
from ledgerlens.session import stored

# White space as Python's str.strip() removes it.
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"
_ONLY_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]*$"


def _strip(c: str | Column) -> Column:
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, _EDGE_SPACE, "")


def _delta() -> Column:
    return nan_to_null("newBalance") - nan_to_null("oldBalance")


def _keyed_pair() -> Column:
    return F.col("userId").isNotNull() & F.col("walletId").isNotNull()


def _last_by(order: tuple[str, ...], value: Column, name: str) -> Column:
    return F.max(F.when(value.isNotNull(), F.struct(*nulls_last_key(*order), value.alias(name))))


def _first_by(order: tuple[str, ...], value: Column, name: str) -> Column:
    return F.min(F.when(value.isNotNull(), F.struct(*nulls_last_key(*order), value.alias(name))))


# --- row-level views -------------------------------------------------------

def action_sign_conflicts(audited: DataFrame) -> DataFrame:
    """Rows whose balance moved against their logged action.

    They pass the mismatch check, which compares magnitudes only.
    """
    against = (((F.col("action") == "debit") & (F.col("amount_sign") == 1.0))
               | ((F.col("action") == "credit") & (F.col("amount_sign") == -1.0)))
    return (audited.where(F.col("delta").isNotNull() & (F.col("delta") != 0) & against)
            .select("requestId", "file", "block_no", "userId", "walletId", "action", "amount",
                    "delta", "amount_sign"))


REASONS = (("overdraft", "overdraft_after"), ("mismatch", "mismatch"),
           ("flow_break", "flow_break"), ("anomaly", "delta_anomaly"))


def red_flag_reasons(audited: DataFrame) -> DataFrame:
    """One row per flagged row and issue, naming the issue."""
    reasons = F.array_compact(F.array(*[F.when(F.col(flag), F.lit(name)) for name, flag in REASONS]))
    return (audited.where(any_issue())
            .select("requestId", "file", "block_no", "userId", "walletId", "ts",
                    F.explode(reasons).alias("reason")))


def flow_break_gaps(audited_with_next_ts: DataFrame) -> DataFrame:
    """Missing amount and elapsed time at each continuity break."""
    micros = F.unix_micros("next_ts") - F.unix_micros("ts")
    return (audited_with_next_ts.where("flow_break")
            .select("requestId", "file", "block_no", "userId", "walletId", "ts", "newBalance",
                    "next_old", (F.col("next_old") - F.col("newBalance")).alias("gap"), "next_ts",
                    (micros / F.lit(1e6)).alias("gap_seconds")))


# --- per-user statistics ---------------------------------------------------

def mismatch_totals_per_user(audited: DataFrame) -> DataFrame:
    return (audited.where(F.col("mismatch") & F.col("userId").isNotNull())
            .groupBy("userId")
            .agg(F.count(F.lit(1)).alias("mismatches"),
                 F.sum(F.abs(F.col("delta") - F.col("expected_delta"))).alias("gap_total")))


def user_anomaly_statistics(audited: DataFrame, sigmas: float = 3.0) -> DataFrame:
    return (audited.where(F.col("userId").isNotNull())
            .groupBy("userId")
            .agg(F.count("delta").alias("n"), F.avg("delta").alias("mean"),
                 F.stddev_samp("delta").alias("sd"),
                 F.count_if("delta_anomaly").alias("anomalies"))
            .select("userId", "n", "mean", "sd", (F.col("sd") * sigmas).alias("threshold"),
                    "anomalies"))


def user_delta_baseline_scoring(ledger: DataFrame, cutoff: str = "2025-03-22T00:00:00Z",
                                min_deltas: int = 5, sigmas: float = 3.0) -> DataFrame:
    """Score events at or after ``cutoff`` against each user's earlier balance changes."""
    at = F.lit(cutoff).cast("timestamp")
    rows = ledger.where(F.col("userId").isNotNull()).withColumn("delta", _delta())
    model = (rows.where(F.col("ts") < at)
             .groupBy("userId")
             .agg(F.count("delta").alias("_n"), F.avg("delta").alias("_m"),
                  F.stddev_samp("delta").alias("_s"))
             .where((F.col("_n") >= min_deltas) & (F.col("_s") > 0)))
    z = (F.col("delta") - F.col("_m")) / F.col("_s")
    return (rows.where((F.col("ts") >= at) & F.col("delta").isNotNull())
            .join(model, "userId")
            .select("requestId", "file", "block_no", "userId", "ts", "delta", z.alias("z"),
                    (F.abs(z) > sigmas).alias("outlier")))


# --- time buckets ----------------------------------------------------------

def daily_issue_counts(audited: DataFrame) -> DataFrame:
    return (audited.where(F.col("ts").isNotNull())
            .groupBy(utc_day("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("userId").alias("users"),
                 F.count_if("overdraft_after").alias("overdrafts"),
                 F.count_if("overdraft_cross").alias("crossings"),
                 F.count_if("mismatch").alias("mismatches"),
                 F.count_if("flow_break").alias("flow_breaks"),
                 F.count_if("delta_anomaly").alias("anomalies"),
                 F.count_if(any_issue()).alias("red_flags")))


def hourly_event_counts(audited: DataFrame) -> DataFrame:
    """Tumbling one-hour windows aligned to the UTC hour."""
    return (audited.where(F.col("ts").isNotNull())
            .groupBy(F.window("ts", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if("overdraft_after").alias("overdrafts"),
                 F.count_if("mismatch").alias("mismatches"),
                 F.sum(nan_to_null("amount")).alias("amount_total"))
            .select(F.col("w.start").alias("window_start"), "events", "overdrafts", "mismatches",
                    "amount_total"))


def daily_action_totals(ledger: DataFrame) -> DataFrame:
    return (ledger.where(F.col("ts").isNotNull())
            .groupBy(utc_day("ts").alias("day"), "action", "transactionAction")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.sum(nan_to_null("amount")).alias("amount_total"),
                 F.count_distinct("userId").alias("users")))


def daily_wallet_closing_balance(ledger: DataFrame) -> DataFrame:
    order = (*WALLET_ORDER, *TIE_BREAK)
    nb = nan_to_null("newBalance")
    return (ledger.where(_keyed_pair() & F.col("ts").isNotNull())
            .groupBy("userId", "walletId", utc_day("ts").alias("day"))
            .agg(_last_by(order, nb, "nb").alias("_last"), F.count(F.lit(1)).alias("events"))
            .where(F.col("_last").isNotNull())
            .select("userId", "walletId", "day", F.col("_last.nb").alias("closing_balance"),
                    "events"))


def daily_balance_roll_forward(ledger: DataFrame) -> DataFrame:
    """The total of all wallet balances for every day, and what changed it since the day before.

    ``closing`` adds up the last known balance of each wallet, however old it is.
    The change since ``opening`` consists of the balances that wallets had before
    their first event (``brought_in``), of ``recorded`` changes, and of an
    ``unexplained`` rest. Each wallet is reduced to one row per active day before
    days are added up. Amounts are summed as decimals, so that the result does not
    depend on the order of rows; balances of 10^22 or more count as unknown.
    """
    money = {name: nan_to_null(c).try_cast("decimal(28,6)") for name, c in (("old", "oldBalance"), ("new", "newBalance"))}
    place = nulls_last_key(*WALLET_ORDER, *TIE_BREAK)
    known = F.col("new").isNotNull()
    active = (dedup_ledger(ledger).where(_keyed_pair() & F.col("ts").isNotNull())
              .withColumns({"day": utc_day("ts"), **money})
              .groupBy("userId", "walletId", "day")
              .agg(F.min(F.when(known, F.struct(*place, "old"))).alias("first"),
                   F.max(F.when(known, F.struct(*place, "new"))).alias("last"),
                   F.sum(F.col("new") - F.col("old")).alias("recorded")))
    earlier = Window.partitionBy("userId", "walletId").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("decimal(28,6)")
    before, after = F.coalesce("before", zero), F.coalesce("last.new", "before", zero)
    brought = F.when(F.col("before").isNull() & F.col("last").isNotNull(), F.col("first.old"))
    parts = {"change": after - before, "brought_in": brought, "recorded": F.col("recorded"),
             "overdrawn": (after < 0).cast("long") - (before < 0).cast("long"),
             "overdrawn_change": F.least(after, zero) - F.least(before, zero)}
    days = stored(active.withColumn("before", F.last("last.new", ignorenulls=True).over(earlier))
                  .groupBy("day").agg(*(F.sum(part).alias(name) for name, part in parts.items())), "daily-changes")
    calendar = days.agg(F.sequence(F.min("day"), F.max("day")).alias("days")).select(F.explode("days").alias("day"))
    # One row per day from here on.
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rolled = (calendar.join(days, "day", "left").fillna(0)
              .withColumns({"closing": F.sum("change").over(upto), "overdrawn_wallets": F.sum("overdrawn").over(upto),
                            "overdrawn_total": F.sum("overdrawn_change").over(upto)}))
    amount = lambda value, name: F.round(value, 2).cast("double").alias(name)
    return rolled.select(
        "day", amount(F.col("closing") - F.col("change"), "opening"), amount(F.col("brought_in"), "brought_in"),
        amount(F.col("recorded"), "recorded"),
        amount(F.col("change") - F.col("brought_in") - F.col("recorded"), "unexplained"),
        amount(F.col("closing"), "closing"), "overdrawn_wallets", amount(F.col("overdrawn_total"), "overdrawn_total"))


def wallet_balance_as_of(ledger: DataFrame, instant: str = "2025-03-15T00:00:00Z") -> DataFrame:
    order = (*WALLET_ORDER, *TIE_BREAK)
    nb = nan_to_null("newBalance")
    return (ledger.where(_keyed_pair() & (F.col("ts") <= F.lit(instant).cast("timestamp"))
                         & nb.isNotNull())
            .groupBy("userId", "walletId")
            .agg(_last_by(order, nb, "nb").alias("_last"))
            .select("userId", "walletId", F.col("_last.ts").alias("as_of_ts"),
                    F.col("_last.nb").alias("balance")))


def wallet_reconciliation(audited: DataFrame) -> DataFrame:
    """Opening and closing balances against the sum of recorded changes."""
    order = (*WALLET_ORDER, *TIE_BREAK)
    agg = (audited.where(_keyed_pair())
           .groupBy("userId", "walletId")
           .agg(_first_by(order, nan_to_null("oldBalance"), "v").alias("_open"),
                _last_by(order, nan_to_null("newBalance"), "v").alias("_close"),
                F.sum(_delta()).alias("sum_delta"), F.count(F.lit(1)).alias("events"),
                F.count_if("flow_break").alias("breaks")))
    opening, closing = F.col("_open.v"), F.col("_close.v")
    return agg.select("userId", "walletId", opening.alias("opening"), closing.alias("closing"),
                      "sum_delta", (closing - opening - F.col("sum_delta")).alias("gap"),
                      "events", "breaks")


def wallet_monthly_statement(ledger: DataFrame) -> DataFrame:
    """Monthly statement per wallet; exact repeated rows count once."""
    action = F.lower(_strip("action"))
    amount = F.abs(nan_to_null("amount"))
    ob, nb = nan_to_null("oldBalance"), nan_to_null("newBalance")
    rows = ledger.dropDuplicates().where(_keyed_pair() & F.col("ts").isNotNull())
    agg = (rows.groupBy("userId", "walletId", utc_month_start("ts").alias("month"))
           .agg(F.count(F.lit(1)).alias("events"),
                F.sum(F.when(action == "debit", amount)).alias("_debits"),
                F.sum(F.when(action == "credit", amount)).alias("_credits"),
                F.min(F.when(ob.isNotNull(), F.struct("ts", "requestId", ob.alias("v")))).alias("_o"),
                F.max(F.when(nb.isNotNull(), F.struct("ts", "requestId", nb.alias("v")))).alias("_c")))
    return agg.select("userId", "walletId", "month", "events",
                      F.coalesce("_debits", F.lit(0.0)).alias("debits"),
                      F.coalesce("_credits", F.lit(0.0)).alias("credits"),
                      F.col("_o.v").alias("opening_balance"), F.col("_c.v").alias("closing_balance"))


def overdraft_episodes(ledger: DataFrame, partitions: int | None = None) -> DataFrame:
    """Maximal runs of consecutive overdrawn events in each wallet's history."""
    nb = nan_to_null("newBalance")
    rows = (ledger.where(_keyed_pair() & nb.isNotNull())
            .select("userId", "walletId", "ts", "requestId", "file", "block_no",
                    nb.alias("nb"), (nb < 0).alias("neg")))
    order = (*WALLET_ORDER, *TIE_BREAK)
    scanned = ordered_scan(rows, ["userId", "walletId"], order, lag={"_prev_neg": "neg"},
                           partitions=partitions)
    starts = scanned.withColumn("_start", F.col("neg") & ~is_true(F.col("_prev_neg")))
    numbered = ordered_scan(starts, ["userId", "walletId"], order,
                            running_count={"episode_no": F.col("_start")}, partitions=partitions)
    key = F.struct(*nulls_last_key(*order))
    return (numbered.where("neg")
            .groupBy("userId", "walletId", "episode_no")
            .agg(F.min_by("ts", key).alias("start_ts"), F.max_by("ts", key).alias("end_ts"),
                 F.count(F.lit(1)).alias("events"), F.min("nb").alias("lowest")))


# --- data quality ----------------------------------------------------------

def exact_duplicate_rows(ledger: DataFrame) -> DataFrame:
    """Distinct rows that occur more than once, with their number of copies."""
    return (ledger.groupBy(*ledger.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def dedup_ledger(ledger: DataFrame) -> DataFrame:
    """One copy of every distinct row (copies are merged map-side first)."""
    return ledger.dropDuplicates()


def reused_request_ids(ledger: DataFrame) -> DataFrame:
    """Request ids carried by two or more distinct blocks, and whether balances conflict."""
    money = F.struct(*[nan_to_null(m).alias(m) for m in ("oldBalance", "newBalance", "amount")])
    agg = (ledger.groupBy("requestId")
           .agg(F.count(F.lit(1)).alias("rows"),
                F.count_distinct("file", "block_no").alias("blocks"),
                F.count_distinct("userId").alias("users"),
                F.min(money).alias("_lo"), F.max(money).alias("_hi")))
    return (agg.where(F.col("blocks") >= 2)
            .select("requestId", "rows", "blocks", "users",
                    (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting")))


def transaction_id_reuse(ledger: DataFrame) -> DataFrame:
    """Business transaction ids recorded by two or more distinct blocks."""
    blocks = ledger.where(F.col("id").isNotNull()).dropDuplicates(["file", "block_no", "id"])
    agg = (blocks.groupBy("id")
           .agg(F.count(F.lit(1)).alias("blocks"),
                F.count_distinct("requestId").alias("request_ids"),
                F.count_distinct("userId").alias("users"),
                F.count_distinct("walletId").alias("wallets"),
                F.sum(nan_to_null("amount")).alias("total_amount"),
                F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    return agg.where(F.col("blocks") >= 2)


def shared_wallets(ledger: DataFrame) -> DataFrame:
    """Wallets used by two or more users."""
    pairs = (ledger.where(F.col("walletId").isNotNull() & F.col("userId").isNotNull())
             .select("walletId", "userId").distinct())
    owners = (pairs.groupBy("walletId")
              .agg(F.count(F.lit(1)).alias("users"),
                   F.array_sort(F.collect_list("userId")).alias("user_ids"))
              .where(F.col("users") >= 2))
    activity = (ledger.where(F.col("walletId").isNotNull())
                .groupBy("walletId")
                .agg(F.count(F.lit(1)).alias("events"), F.min("ts").alias("first_ts"),
                     F.max("ts").alias("last_ts")))
    return (owners.join(activity, "walletId")
            .select("walletId", "users", "user_ids", "events", "first_ts", "last_ts"))


def users_with_several_emails(ledger: DataFrame) -> DataFrame:
    """Users whose events carry two or more addresses, ignoring case and edge white space."""
    address = F.lower(_strip("email"))
    pairs = (ledger.where(F.col("userId").isNotNull() & F.col("email").isNotNull())
             .select("userId", "email", address.alias("address"))
             .distinct())
    agg = (pairs.groupBy("userId")
           .agg(F.array_sort(F.collect_set(F.when(F.col("address") != "", F.col("address"))))
                .alias("addresses"),
                F.count_distinct("email").alias("raw_variants")))
    return (agg.withColumn("address_count", F.size("addresses").cast("long"))
            .where(F.col("address_count") >= 2)
            .select("userId", "addresses", "address_count", "raw_variants"))


def ledger_null_profile(ledger: DataFrame) -> DataFrame:
    """Nulls, NaN, blanks and distinct values of every column, one row per column."""
    types = dict(ledger.dtypes)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in ledger.columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        aggs.append((F.count_if(F.isnan(c)) if types[c] == "double" else F.lit(0).cast("long"))
                    .alias(f"{c}__nan"))
        aggs.append((F.count_if(F.col(c).rlike(_ONLY_SPACE)) if types[c] == "string"
                     else F.lit(0).cast("long")).alias(f"{c}__blank"))
        aggs.append(F.count_distinct(c).alias(f"{c}__distinct"))
    wide = ledger.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col("_rows").alias("rows"),
                 F.col(f"{c}__nulls").alias("nulls"), F.col(f"{c}__nan").cast("long").alias("nan"),
                 F.col(f"{c}__blank").cast("long").alias("blank"),
                 F.col(f"{c}__distinct").alias("distinct"))
        for c in ledger.columns])
    return wide.select(F.explode(rows).alias("r")).select("r.*")


# --- approximate statistics ------------------------------------------------

# HyperLogLog sketches with 2^14 buckets: about 0.8% standard error, and
# small sets are counted exactly before the sketch switches to estimation.
HLL_LG_K = 14
# Rank accuracy of quantile sketches: ranks are within n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _distinct_estimate(c: str) -> Column:
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(c, HLL_LG_K))).cast("double")


def approx_distinct_users_per_day(ledger: DataFrame) -> DataFrame:
    return (ledger.where(F.col("ts").isNotNull())
            .groupBy(utc_day("ts").alias("day"))
            .agg(_distinct_estimate("userId").alias("users_estimate"),
                 F.count(F.lit(1)).alias("events")))


def approx_distinct_wallets_per_user(ledger: DataFrame) -> DataFrame:
    return (ledger.where(F.col("userId").isNotNull())
            .groupBy("userId")
            .agg(F.coalesce(_distinct_estimate("walletId"), F.lit(0.0)).alias("wallets_estimate"),
                 F.count(F.lit(1)).alias("events")))


def approx_delta_quantiles_per_user(ledger: DataFrame) -> DataFrame:
    q = F.percentile_approx(_delta(), [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (ledger.where(F.col("userId").isNotNull() & _delta().isNotNull())
            .groupBy("userId")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("userId", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99")))


def top_wallets_by_events(ledger: DataFrame, top: int = 100) -> DataFrame:
    """The busiest wallets by row count (exact counts, which meet any error bound)."""
    counts = (ledger.where(F.col("walletId").isNotNull())
              .groupBy("walletId").agg(F.count(F.lit(1)).alias("events_estimate")))
    order = [F.col("events_estimate").desc(), F.col("walletId").asc()]
    best = counts.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                       "walletId", "events_estimate")

