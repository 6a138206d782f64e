"""Jobs over a balance ledger that is already a table.

Each job takes a Spark session and the folder holding the input tables and
returns a lazy DataFrame. The SQL constants state the same results in plain
SQL over a table named ``balance_ledger``; the test suite runs them in DuckDB
as an independent check of the DataFrame plans.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import analytics as A
from ledgerlens.operators import graph as G
from ledgerlens.operators import outliers as O
from ledgerlens.operators import summary as S
from ledgerlens.operators.checks import audit, row_checks
from ledgerlens.operators.ownership import recover_owners
from ledgerlens.operators.risk import overdraft_risk
from ledgerlens.sources.tables import balance_ledger


def audited(spark: SparkSession, folder: str) -> DataFrame:
    return audit(balance_ledger(spark, folder))


def audited_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Every ledger row with its balance-change, overdraft, continuity and outlier checks."""
    return audited(spark, folder)


def red_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows with any issue: overdraft, mismatch, flow break or outlier."""
    return S.red_flags(audited(spark, folder))


def overdraft_events(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows that leave a wallet with a negative balance."""
    return S.overdraft_events(audited(spark, folder))


def overdraft_crossings(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows where a wallet goes from non-negative or unknown to negative."""
    return S.overdraft_crossings(audited(spark, folder))


def mismatch_events(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows whose balance change disagrees with the amount."""
    return S.mismatch_events(audited(spark, folder))


def flow_break_events(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows whose closing balance differs from the wallet's next opening balance."""
    return S.flow_break_events(audited(spark, folder))


def anomaly_events(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows whose balance change is a three-sigma outlier for their user."""
    return S.anomaly_events(audited(spark, folder))


def audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The first 200 audited rows in canonical order, numbered."""
    return S.audit_sample(audited(spark, folder))


def user_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's events, issue counts and balances."""
    return S.user_summary(audited(spark, folder))


def user_last_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's last recorded closing balance in canonical order."""
    return S.user_last_balance(balance_ledger(spark, folder))


def users_ending_overdrawn(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose last recorded balance is negative."""
    return S.users_ending_overdrawn(user_summary(spark, folder))


def wallet_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each wallet's events, issue counts and balances."""
    return S.wallet_summary(audited(spark, folder))


def top_overdrawn_users(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 users with the deepest lowest balance."""
    return S.top_overdrawn_users(user_summary(spark, folder))


def top_overdraft_wallets(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 wallets with the most overdrawn events."""
    return S.top_overdraft_wallets(row_checks(balance_ledger(spark, folder)))


def action_sign_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose balance moved against their logged debit or credit action."""
    return A.action_sign_conflicts(row_checks(balance_ledger(spark, folder)))


def red_flag_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Every issue of every flagged row, one reason per row."""
    return A.red_flag_reasons(audited(spark, folder))


def flow_break_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missing amount and time gap at each balance continuity break."""
    return A.flow_break_gaps(audit(balance_ledger(spark, folder), with_next_ts=True))


def mismatch_totals_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """How far each user's balance changes stray from their amounts."""
    return A.mismatch_totals_per_user(row_checks(balance_ledger(spark, folder)))


def user_anomaly_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's outlier statistics: delta count, mean, deviation, threshold, flagged rows."""
    return A.user_anomaly_statistics(audited(spark, folder))


def user_delta_baseline_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score later balance changes against each user's earlier ones."""
    return A.user_delta_baseline_scoring(balance_ledger(spark, folder))


def daily_issue_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events and each kind of issue per UTC day."""
    return A.daily_issue_counts(audited(spark, folder))


def hourly_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events, overdrafts, mismatches and amounts per UTC hour."""
    return A.hourly_event_counts(row_checks(balance_ledger(spark, folder)))


def daily_action_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Amount totals per UTC day, action and transaction type."""
    return A.daily_action_totals(balance_ledger(spark, folder))


def daily_wallet_closing_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Each wallet's closing balance at the end of every UTC day it was active."""
    return A.daily_wallet_closing_balance(balance_ledger(spark, folder))


def daily_balance_roll_forward(spark: SparkSession, folder: str) -> DataFrame:
    """The total of all wallet balances rolled forward day by day, with recorded and unexplained changes."""
    return A.daily_balance_roll_forward(balance_ledger(spark, folder))


def wallet_balance_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each wallet's balance as of 2025-03-15T00:00:00Z (the job's default instant)."""
    return A.wallet_balance_as_of(balance_ledger(spark, folder))


def wallet_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each wallet's opening and closing balance against the sum of its changes."""
    return A.wallet_reconciliation(audited(spark, folder))


def wallet_monthly_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly statement per wallet: opening, closing, debits, credits, events."""
    return A.wallet_monthly_statement(balance_ledger(spark, folder))


def overdraft_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Each wallet's runs of consecutive overdrawn events."""
    return A.overdraft_episodes(balance_ledger(spark, folder))


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows that occur more than once, with their number of copies."""
    return A.exact_duplicate_rows(balance_ledger(spark, folder))


def dedup_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger with exact repeated rows removed."""
    return A.dedup_ledger(balance_ledger(spark, folder))


def reused_request_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Request ids carried by several distinct blocks, and whether balances conflict."""
    return A.reused_request_ids(balance_ledger(spark, folder))


def transaction_id_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """Business transaction ids recorded by several distinct blocks."""
    return A.transaction_id_reuse(balance_ledger(spark, folder))


def shared_wallets(spark: SparkSession, folder: str) -> DataFrame:
    """Wallets that more than one user has used."""
    return A.shared_wallets(balance_ledger(spark, folder))


def users_with_several_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose events carry more than one e-mail address."""
    return A.users_with_several_emails(balance_ledger(spark, folder))


def ledger_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, NaN, blanks and distinct values of every ledger column."""
    return A.ledger_null_profile(balance_ledger(spark, folder))


def approx_distinct_users_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct active users per UTC day."""
    return A.approx_distinct_users_per_day(balance_ledger(spark, folder))


def approx_distinct_wallets_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct wallets per user."""
    return A.approx_distinct_wallets_per_user(balance_ledger(spark, folder))


def approx_delta_quantiles_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 95th and 99th percentile balance change per user, within a rank error."""
    return A.approx_delta_quantiles_per_user(balance_ledger(spark, folder))


def approx_top_wallets_by_events(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 busiest wallets by event count."""
    return A.top_wallets_by_events(balance_ledger(spark, folder))


def issue_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Events and issues by day, action and transaction type, with all subtotals."""
    return S.issue_pivot(audited(spark, folder))


def recover_event_owners(spark: SparkSession, folder: str) -> DataFrame:
    """The likely owner of each event logged without a user or wallet, by the balance break that it fills."""
    return recover_owners(balance_ledger(spark, folder))


def overdraft_risk_scores(spark: SparkSession, folder: str, cutoff: datetime = datetime(2025, 3, 22, tzinfo=timezone.utc),
                          horizon: timedelta = timedelta(days=7)) -> DataFrame:
    """The learned risk of each wallet to be overdrawn within ``horizon`` after ``cutoff``, and whether it was."""
    return overdraft_risk(balance_ledger(spark, folder), cutoff, horizon)


def linked_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Users grouped into clusters linked by shared wallets or e-mail addresses."""
    return G.linked_accounts(balance_ledger(spark, folder))


def wallet_chain_order(spark: SparkSession, folder: str) -> DataFrame:
    """Each wallet's event order rebuilt by chaining closing to opening balances."""
    return G.wallet_chain_order(balance_ledger(spark, folder))


def wallet_chain_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Events where a wallet's balance chain has no unique next or previous event."""
    return G.wallet_chain_breaks(balance_ledger(spark, folder))


def robust_delta_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Balance-change outliers per user by repeated three-sigma clipping."""
    return O.robust_delta_outliers(balance_ledger(spark, folder))


def learned_event_outlier_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Unusualness score of each event from a k-means model of ledger features."""
    return O.learned_event_outlier_scores(balance_ledger(spark, folder))


# --- the same results in plain SQL ------------------------------------------

# The ledger with its ten check columns. NaN counts as null; flags are never null.
AUDITED_LEDGER_SQL = """
WITH base AS (
  SELECT *,
         CASE WHEN NOT isnan(oldBalance) THEN oldBalance END AS _ob,
         CASE WHEN NOT isnan(newBalance) THEN newBalance END AS _nb,
         CASE WHEN NOT isnan(amount) THEN amount END AS _amt
  FROM balance_ledger
), signed AS (
  SELECT *, _nb - _ob AS delta,
         CASE WHEN _nb - _ob IS NULL OR _amt IS NULL THEN NULL
              WHEN abs((_nb - _ob) - _amt) <= abs((_nb - _ob) + _amt) THEN CAST(1.0 AS DOUBLE)
              ELSE CAST(-1.0 AS DOUBLE) END AS amount_sign
  FROM base
), checked AS (
  SELECT *, _amt * amount_sign AS expected_delta,
         coalesce(abs(delta - _amt * amount_sign) > 1e-6, false) AS mismatch,
         coalesce(_ob < 0, false) AS overdraft_before,
         coalesce(_nb < 0, false) AS overdraft_after,
         CASE WHEN userId IS NOT NULL AND walletId IS NOT NULL THEN
           lead(_ob) OVER (PARTITION BY userId, walletId
                           ORDER BY ts ASC NULLS LAST, requestId ASC NULLS LAST, file, block_no)
         END AS next_old
  FROM signed
), stats AS (
  SELECT userId, count(delta) AS n, avg(delta) AS m, stddev_samp(delta) AS s
  FROM signed WHERE userId IS NOT NULL GROUP BY userId
)
SELECT c.requestId, c.file, c.block_no, c.start_ts, c.ts, c.paymentBalance,
       c.updatePaymentBalance, c.oldBalance, c.newBalance, c.amount, c.action,
       c.transactionAction, c.walletId, c.userId, c.email, c.id,
       c.delta, c.amount_sign, c.expected_delta, c.mismatch, c.overdraft_before,
       c.overdraft_after, c.overdraft_after AND NOT c.overdraft_before AS overdraft_cross,
       c.next_old, coalesce(abs(c._nb - c.next_old) > 1e-6, false) AS flow_break,
       coalesce(st.n >= 5 AND st.s > 0 AND abs(c.delta - st.m) > 3 * st.s, false) AS delta_anomaly
FROM checked c LEFT JOIN stats st ON c.userId = st.userId
"""


def _over_audited(select: str) -> str:
    return f"WITH audited AS ({AUDITED_LEDGER_SQL})\n{select}"


RED_FLAGS_SQL = _over_audited(
    "SELECT * FROM audited WHERE overdraft_after OR mismatch OR flow_break OR delta_anomaly")
OVERDRAFT_EVENTS_SQL = _over_audited("SELECT * FROM audited WHERE overdraft_after")
OVERDRAFT_CROSSINGS_SQL = _over_audited("SELECT * FROM audited WHERE overdraft_cross")
MISMATCH_EVENTS_SQL = _over_audited("SELECT * FROM audited WHERE mismatch")
FLOW_BREAK_EVENTS_SQL = _over_audited("SELECT * FROM audited WHERE flow_break")
ANOMALY_EVENTS_SQL = _over_audited("SELECT * FROM audited WHERE delta_anomaly")

# Per-user summary; the last balance follows canonical order (wallet, time,
# request id, nulls last, then file and block).
USER_SUMMARY_SQL = _over_audited("""
, nb AS (SELECT *, CASE WHEN NOT isnan(newBalance) THEN newBalance END AS _nb FROM audited)
SELECT userId, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS events,
       count(*) FILTER (WHERE overdraft_after) AS overdraft_events,
       count(*) FILTER (WHERE overdraft_cross) AS overdraft_crossings,
       count(*) FILTER (WHERE mismatch) AS mismatches,
       count(*) FILTER (WHERE flow_break) AS flow_breaks,
       arg_max(_nb, (walletId IS NULL, walletId, ts IS NULL, ts, requestId IS NULL, requestId,
                     file, block_no)) FILTER (WHERE _nb IS NOT NULL) AS last_balance,
       min(_nb) AS min_balance, max(_nb) AS max_balance,
       coalesce(arg_max(_nb, (walletId IS NULL, walletId, ts IS NULL, ts, requestId IS NULL,
                              requestId, file, block_no)) FILTER (WHERE _nb IS NOT NULL) < 0,
                false) AS final_overdraft
FROM nb WHERE userId IS NOT NULL GROUP BY userId
""")

USERS_ENDING_OVERDRAWN_SQL = (
    f"SELECT userId, last_balance, min_balance FROM ({USER_SUMMARY_SQL}) WHERE final_overdraft")

TOP_OVERDRAWN_USERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY min_balance, userId) AS BIGINT) AS rank,
       userId, min_balance, overdraft_events, final_overdraft
FROM ({USER_SUMMARY_SQL}) WHERE min_balance < 0
ORDER BY min_balance, userId LIMIT 20
"""

TOP_OVERDRAFT_WALLETS_SQL = _over_audited("""
, c AS (SELECT userId, walletId, count(*) AS overdrafts FROM audited
        WHERE overdraft_after AND userId IS NOT NULL AND walletId IS NOT NULL
        GROUP BY userId, walletId)
SELECT CAST(row_number() OVER (ORDER BY overdrafts DESC, userId, walletId) AS BIGINT) AS rank,
       userId, walletId, overdrafts
FROM c ORDER BY overdrafts DESC, userId, walletId LIMIT 20
""")

AUDIT_SAMPLE_SQL = _over_audited("""
SELECT CAST(row_number() OVER (ORDER BY userId ASC NULLS LAST, walletId ASC NULLS LAST,
                               ts ASC NULLS LAST, requestId ASC NULLS LAST, file, block_no)
            AS BIGINT) AS row_no, *
FROM audited
ORDER BY row_no LIMIT 200
""")

USER_LAST_BALANCE_SQL = """
WITH nb AS (SELECT *, CASE WHEN NOT isnan(newBalance) THEN newBalance END AS _nb
            FROM balance_ledger WHERE userId IS NOT NULL),
     last AS (SELECT userId,
                     arg_max({'walletId': walletId, 'ts': ts, 'nb': _nb},
                             (walletId IS NULL, walletId, ts IS NULL, ts, requestId IS NULL,
                              requestId, file, block_no)) FILTER (WHERE _nb IS NOT NULL) AS r
              FROM nb GROUP BY userId)
SELECT userId, r.walletId AS walletId, r.ts AS ts, r.nb AS last_balance FROM last
"""

WALLET_SUMMARY_SQL = _over_audited("""
, nb AS (SELECT *, CASE WHEN NOT isnan(newBalance) THEN newBalance END AS _nb FROM audited)
SELECT userId, walletId, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS events,
       count(*) FILTER (WHERE overdraft_after) AS overdraft_events,
       count(*) FILTER (WHERE mismatch) AS mismatches,
       count(*) FILTER (WHERE flow_break) AS flow_breaks,
       arg_max(_nb, (ts IS NULL, ts, requestId IS NULL, requestId, file, block_no))
         FILTER (WHERE _nb IS NOT NULL) AS last_balance,
       min(_nb) AS min_balance, max(_nb) AS max_balance
FROM nb WHERE userId IS NOT NULL AND walletId IS NOT NULL GROUP BY userId, walletId
""")

ACTION_SIGN_CONFLICTS_SQL = _over_audited("""
SELECT requestId, file, block_no, userId, walletId, action, amount, delta, amount_sign
FROM audited
WHERE delta IS NOT NULL AND delta <> 0
  AND ((action = 'debit' AND amount_sign = 1.0) OR (action = 'credit' AND amount_sign = -1.0))
""")

RED_FLAG_REASONS_SQL = _over_audited("""
SELECT requestId, file, block_no, userId, walletId, ts, 'overdraft' AS reason FROM audited WHERE overdraft_after
UNION ALL SELECT requestId, file, block_no, userId, walletId, ts, 'mismatch' FROM audited WHERE mismatch
UNION ALL SELECT requestId, file, block_no, userId, walletId, ts, 'flow_break' FROM audited WHERE flow_break
UNION ALL SELECT requestId, file, block_no, userId, walletId, ts, 'anomaly' FROM audited WHERE delta_anomaly
""")

MISMATCH_TOTALS_PER_USER_SQL = _over_audited("""
SELECT userId, count(*) AS mismatches, sum(abs(delta - expected_delta)) AS gap_total
FROM audited WHERE mismatch AND userId IS NOT NULL GROUP BY userId
""")

USER_ANOMALY_STATISTICS_SQL = _over_audited("""
SELECT userId, count(delta) AS n, avg(delta) AS mean, stddev_samp(delta) AS sd,
       3 * stddev_samp(delta) AS threshold, count(*) FILTER (WHERE delta_anomaly) AS anomalies
FROM audited WHERE userId IS NOT NULL GROUP BY userId
""")

DAILY_ISSUE_COUNTS_SQL = _over_audited("""
SELECT CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day, count(*) AS events,
       count(DISTINCT userId) AS users,
       count(*) FILTER (WHERE overdraft_after) AS overdrafts,
       count(*) FILTER (WHERE overdraft_cross) AS crossings,
       count(*) FILTER (WHERE mismatch) AS mismatches,
       count(*) FILTER (WHERE flow_break) AS flow_breaks,
       count(*) FILTER (WHERE delta_anomaly) AS anomalies,
       count(*) FILTER (WHERE overdraft_after OR mismatch OR flow_break OR delta_anomaly) AS red_flags
FROM audited WHERE ts IS NOT NULL GROUP BY 1
""")

HOURLY_EVENT_COUNTS_SQL = _over_audited("""
SELECT date_trunc('hour', make_timestamp(epoch_us(ts))) AS window_start, count(*) AS events,
       count(*) FILTER (WHERE overdraft_after) AS overdrafts,
       count(*) FILTER (WHERE mismatch) AS mismatches,
       sum(CASE WHEN NOT isnan(amount) THEN amount END) AS amount_total
FROM audited WHERE ts IS NOT NULL GROUP BY 1
""")

DAILY_ACTION_TOTALS_SQL = """
SELECT CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day, action, transactionAction,
       count(*) AS events, sum(CASE WHEN NOT isnan(amount) THEN amount END) AS amount_total,
       count(DISTINCT userId) AS users
FROM balance_ledger WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""

DAILY_WALLET_CLOSING_BALANCE_SQL = """
WITH r AS (SELECT *, CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day,
                  CASE WHEN NOT isnan(newBalance) THEN newBalance END AS _nb
           FROM balance_ledger
           WHERE userId IS NOT NULL AND walletId IS NOT NULL AND ts IS NOT NULL)
SELECT userId, walletId, day,
       arg_max(_nb, (ts, requestId IS NULL, requestId, file, block_no))
         FILTER (WHERE _nb IS NOT NULL) AS closing_balance,
       count(*) AS events
FROM r GROUP BY userId, walletId, day
HAVING count(_nb) > 0
"""

WALLET_BALANCE_AS_OF_SQL = """
WITH r AS (SELECT *, CASE WHEN NOT isnan(newBalance) THEN newBalance END AS _nb
           FROM balance_ledger
           WHERE userId IS NOT NULL AND walletId IS NOT NULL
             AND epoch_us(ts) <= epoch_us(TIMESTAMPTZ '2025-03-15 00:00:00+00'))
SELECT userId, walletId,
       arg_max(ts, (ts, requestId IS NULL, requestId, file, block_no)) AS as_of_ts,
       arg_max(_nb, (ts, requestId IS NULL, requestId, file, block_no)) AS balance
FROM r WHERE _nb IS NOT NULL GROUP BY userId, walletId
"""

WALLET_RECONCILIATION_SQL = _over_audited("""
, r AS (SELECT *, CASE WHEN NOT isnan(oldBalance) THEN oldBalance END AS _ob,
               CASE WHEN NOT isnan(newBalance) THEN newBalance END AS _nb
        FROM audited WHERE userId IS NOT NULL AND walletId IS NOT NULL),
g AS (SELECT userId, walletId,
             arg_min(_ob, (ts IS NULL, ts, requestId IS NULL, requestId, file, block_no))
               FILTER (WHERE _ob IS NOT NULL) AS opening,
             arg_max(_nb, (ts IS NULL, ts, requestId IS NULL, requestId, file, block_no))
               FILTER (WHERE _nb IS NOT NULL) AS closing,
             sum(_nb - _ob) AS sum_delta, count(*) AS events,
             count(*) FILTER (WHERE flow_break) AS breaks
      FROM r GROUP BY userId, walletId)
SELECT userId, walletId, opening, closing, sum_delta, closing - opening - sum_delta AS gap,
       events, breaks FROM g
""")

WALLET_MONTHLY_STATEMENT_SQL = """
WITH d AS (SELECT DISTINCT * FROM balance_ledger),
r AS (SELECT *, date_trunc('month', CAST(make_timestamp(epoch_us(ts)) AS DATE)) AS month,
             lower(trim(action)) AS act,
             abs(CASE WHEN NOT isnan(amount) THEN amount END) AS amt,
             CASE WHEN NOT isnan(oldBalance) THEN oldBalance END AS _ob,
             CASE WHEN NOT isnan(newBalance) THEN newBalance END AS _nb
      FROM d WHERE userId IS NOT NULL AND walletId IS NOT NULL AND ts IS NOT NULL)
SELECT userId, walletId, CAST(month AS DATE) AS month, count(*) AS events,
       coalesce(sum(amt) FILTER (WHERE act = 'debit'), 0) AS debits,
       coalesce(sum(amt) FILTER (WHERE act = 'credit'), 0) AS credits,
       arg_min(_ob, (ts, requestId, _ob)) FILTER (WHERE _ob IS NOT NULL) AS opening_balance,
       arg_max(_nb, (ts, requestId, _nb)) FILTER (WHERE _nb IS NOT NULL) AS closing_balance
FROM r GROUP BY userId, walletId, month
"""

FLOW_BREAK_GAPS_SQL = """
WITH a AS (%s),
nx AS (SELECT requestId, file, block_no, userId, walletId, ts, newBalance, next_old, flow_break,
              lead(ts) OVER (PARTITION BY userId, walletId
                             ORDER BY ts ASC NULLS LAST, requestId ASC NULLS LAST, file, block_no)
                AS next_ts
       FROM a)
SELECT requestId, file, block_no, userId, walletId, ts, newBalance, next_old,
       next_old - newBalance AS gap, next_ts,
       (epoch_us(next_ts) - epoch_us(ts)) / 1e6 AS gap_seconds
FROM nx WHERE flow_break
""" % AUDITED_LEDGER_SQL

OVERDRAFT_EPISODES_SQL = """
WITH r AS (SELECT userId, walletId, ts, requestId, file, block_no,
                  CASE WHEN NOT isnan(newBalance) THEN newBalance END AS nb
           FROM balance_ledger WHERE userId IS NOT NULL AND walletId IS NOT NULL),
o AS (SELECT *, nb < 0 AS neg,
             lag(nb < 0) OVER w AS prev_neg,
             row_number() OVER w AS pos
      FROM r WHERE nb IS NOT NULL
      WINDOW w AS (PARTITION BY userId, walletId
                   ORDER BY ts ASC NULLS LAST, requestId ASC NULLS LAST, file, block_no)),
s AS (SELECT *, sum(CASE WHEN neg AND NOT coalesce(prev_neg, false) THEN 1 ELSE 0 END)
                  OVER (PARTITION BY userId, walletId ORDER BY pos) AS episode_no
      FROM o)
SELECT userId, walletId, CAST(episode_no AS BIGINT) AS episode_no,
       arg_min_null(ts, pos) AS start_ts, arg_max_null(ts, pos) AS end_ts, count(*) AS events,
       min(nb) AS lowest
FROM s WHERE neg GROUP BY userId, walletId, episode_no
"""

EXACT_DUPLICATE_ROWS_SQL = """
SELECT *, count(*) AS copies FROM balance_ledger GROUP BY ALL HAVING count(*) > 1
"""

DEDUP_LEDGER_SQL = "SELECT DISTINCT * FROM balance_ledger"

REUSED_REQUEST_IDS_SQL = """
WITH r AS (SELECT requestId, file, block_no, userId,
                  CASE WHEN NOT isnan(oldBalance) THEN oldBalance END AS ob,
                  CASE WHEN NOT isnan(newBalance) THEN newBalance END AS nb,
                  CASE WHEN NOT isnan(amount) THEN amount END AS amt
           FROM balance_ledger)
SELECT requestId, count(*) AS rows, count(DISTINCT (file, block_no)) AS blocks,
       count(DISTINCT userId) AS users,
       count(DISTINCT (coalesce(CAST(ob AS VARCHAR), '~'), coalesce(CAST(nb AS VARCHAR), '~'),
                       coalesce(CAST(amt AS VARCHAR), '~'))) > 1 AS conflicting
FROM r GROUP BY requestId HAVING count(DISTINCT (file, block_no)) >= 2
"""

TRANSACTION_ID_REUSE_SQL = """
WITH b AS (SELECT DISTINCT ON (file, block_no, id) * FROM balance_ledger WHERE id IS NOT NULL)
SELECT id, count(*) AS blocks, count(DISTINCT requestId) AS request_ids,
       count(DISTINCT userId) AS users, count(DISTINCT walletId) AS wallets,
       sum(CASE WHEN NOT isnan(amount) THEN amount END) AS total_amount,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM b GROUP BY id HAVING count(*) >= 2
"""

USER_DELTA_BASELINE_SCORING_SQL = """
WITH r AS (SELECT *, CASE WHEN NOT isnan(newBalance) THEN newBalance END
                     - CASE WHEN NOT isnan(oldBalance) THEN oldBalance END AS delta
           FROM balance_ledger WHERE userId IS NOT NULL),
m AS (SELECT userId, avg(delta) AS mu, stddev_samp(delta) AS sd FROM r
      WHERE epoch_us(ts) < epoch_us(TIMESTAMPTZ '2025-03-22 00:00:00+00')
      GROUP BY userId HAVING count(delta) >= 5 AND stddev_samp(delta) > 0)
SELECT requestId, file, block_no, r.userId, ts, delta, (delta - mu) / sd AS z,
       abs((delta - mu) / sd) > 3 AS outlier
FROM r JOIN m ON r.userId = m.userId
WHERE epoch_us(ts) >= epoch_us(TIMESTAMPTZ '2025-03-22 00:00:00+00') AND delta IS NOT NULL
"""

USERS_WITH_SEVERAL_EMAILS_SQL = """
WITH a AS (SELECT userId, email,
                  lower(regexp_replace(email, '^[\\s\\x1c-\\x1f]+|[\\s\\x1c-\\x1f]+$', '', 'g')) AS address
           FROM balance_ledger WHERE userId IS NOT NULL AND email IS NOT NULL)
SELECT userId, list_sort(list(DISTINCT address) FILTER (WHERE address <> '')) AS addresses,
       count(DISTINCT address) FILTER (WHERE address <> '') AS address_count,
       count(DISTINCT email) AS raw_variants
FROM a GROUP BY userId HAVING count(DISTINCT address) FILTER (WHERE address <> '') >= 2
"""

SHARED_WALLETS_SQL = """
SELECT walletId, count(DISTINCT userId) AS users,
       list_sort(list(DISTINCT userId) FILTER (WHERE userId IS NOT NULL)) AS user_ids,
       count(*) AS events, min(ts) AS first_ts, max(ts) AS last_ts
FROM balance_ledger WHERE walletId IS NOT NULL
GROUP BY walletId HAVING count(DISTINCT userId) >= 2
"""

# Sketch results equal exact counts wherever the groups are small.
APPROX_TOP_WALLETS_BY_EVENTS_SQL = """
WITH c AS (SELECT walletId, count(*) AS events_estimate FROM balance_ledger
           WHERE walletId IS NOT NULL GROUP BY walletId)
SELECT CAST(row_number() OVER (ORDER BY events_estimate DESC, walletId) AS INTEGER) AS rank,
       walletId, events_estimate
FROM c ORDER BY events_estimate DESC, walletId LIMIT 100
"""

APPROX_DISTINCT_USERS_PER_DAY_SQL = """
SELECT CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day,
       CAST(count(DISTINCT userId) AS DOUBLE) AS users_estimate, count(*) AS events
FROM balance_ledger WHERE ts IS NOT NULL GROUP BY 1
"""

APPROX_DISTINCT_WALLETS_PER_USER_SQL = """
SELECT userId, CAST(count(DISTINCT walletId) AS DOUBLE) AS wallets_estimate, count(*) AS events
FROM balance_ledger WHERE userId IS NOT NULL GROUP BY userId
"""

WALLET_CHAIN_BREAKS_SQL = """
WITH e AS (SELECT DISTINCT userId, walletId, requestId, file, block_no, ts,
             CAST(round(CASE WHEN NOT isnan(oldBalance) THEN oldBalance END * 100) AS BIGINT) AS open_c,
             CAST(round(CASE WHEN NOT isnan(newBalance) THEN newBalance END * 100) AS BIGINT) AS close_c
           FROM balance_ledger WHERE userId IS NOT NULL AND walletId IS NOT NULL),
s AS (SELECT userId, walletId, min(ts) AS first_ts, max(ts) AS last_ts FROM e GROUP BY userId, walletId),
c AS (SELECT e.*, s.first_ts, s.last_ts,
             CASE WHEN close_c IS NOT NULL THEN
               (SELECT count(*) FROM e b WHERE b.userId = e.userId AND b.walletId = e.walletId
                  AND b.open_c = e.close_c AND NOT (b.file = e.file AND b.block_no = e.block_no)) END
               AS successors,
             CASE WHEN open_c IS NOT NULL THEN
               (SELECT count(*) FROM e b WHERE b.userId = e.userId AND b.walletId = e.walletId
                  AND b.close_c = e.open_c AND NOT (b.file = e.file AND b.block_no = e.block_no)) END
               AS predecessors
      FROM e JOIN s USING (userId, walletId)),
f AS (SELECT userId, walletId, requestId, file, block_no, ts, successors, predecessors,
             coalesce(successors = 0 AND coalesce(ts < last_ts, true), false) AS no_next,
             coalesce(predecessors = 0 AND coalesce(ts > first_ts, true), false) AS no_prev,
             coalesce(successors > 1, false) AS several_next,
             coalesce(predecessors > 1, false) AS several_prev,
             open_c IS NULL OR close_c IS NULL AS unknown_balance
      FROM c)
SELECT * FROM f WHERE no_next OR no_prev OR several_next OR several_prev OR unknown_balance
"""

ISSUE_PIVOT_SQL = _over_audited("""
, d AS (SELECT *, CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day FROM audited)
SELECT grouping(day) = 1 AS day_total, grouping(action) = 1 AS action_total, grouping(transactionAction) = 1 AS type_total,
       day, action, transactionAction, count(*) AS events, count(DISTINCT userId) AS users, count(DISTINCT walletId) AS wallets,
       sum(amount) FILTER (WHERE NOT isnan(amount)) AS amount_total,
       count(*) FILTER (WHERE overdraft_after) AS overdrafts, count(*) FILTER (WHERE mismatch) AS mismatches,
       count(*) FILTER (WHERE flow_break) AS flow_breaks, count(*) FILTER (WHERE delta_anomaly) AS anomalies,
       count(*) FILTER (WHERE overdraft_after OR mismatch OR flow_break OR delta_anomaly) AS red_flags
FROM d GROUP BY CUBE (day, action, transactionAction)
""")

# An event without an owner fits a break when time, balances and any known owner agree.
RECOVER_EVENT_OWNERS_SQL = f"""
WITH audited AS ({AUDITED_LEDGER_SQL.replace("FROM balance_ledger", "FROM (SELECT DISTINCT * FROM balance_ledger)")}),
a AS (SELECT *, CASE WHEN NOT isnan(oldBalance) THEN oldBalance END AS ob, CASE WHEN NOT isnan(newBalance) THEN newBalance END AS nb,
             lead(ts) OVER (PARTITION BY userId, walletId ORDER BY ts ASC NULLS LAST, requestId ASC NULLS LAST, file, block_no) AS next_ts
      FROM audited),
o AS (SELECT * FROM a WHERE userId IS NULL OR walletId IS NULL),
p AS (SELECT o.file, o.block_no, b.userId AS u, b.walletId AS w, count(*) OVER (PARTITION BY b.file, b.block_no) AS rivals
      FROM o JOIN (SELECT * FROM a WHERE flow_break) b
        ON o.ts BETWEEN b.ts AND b.next_ts AND abs(o.ob - b.nb) <= 1e-6 AND abs(o.nb - b.next_old) <= 1e-6
           AND coalesce(o.userId = b.userId, true) AND coalesce(o.walletId = b.walletId, true)),
f AS (SELECT file, block_no, count(*) AS n, max(rivals) AS rivals, min(u) AS u, min(w) AS w FROM p GROUP BY file, block_no)
SELECT o.file, o.block_no, o.requestId, o.ts, o.userId, o.walletId, coalesce(f.n, 0) AS candidates,
       CASE WHEN f.n = 1 AND f.rivals = 1 THEN f.u END AS "found_userId", CASE WHEN f.n = 1 AND f.rivals = 1 THEN f.w END AS "found_walletId"
FROM o LEFT JOIN f USING (file, block_no)
"""

# Every day's closing balances are looked up anew among all earlier rows.
DAILY_BALANCE_ROLL_FORWARD_SQL = """
WITH r AS (
  SELECT userId, walletId, CAST(make_timestamp(epoch_us(ts)) AS DATE) AS day,
         CASE WHEN NOT isnan(oldBalance) THEN oldBalance END AS ob, CASE WHEN NOT isnan(newBalance) THEN newBalance END AS nb,
         row_number() OVER (PARTITION BY userId, walletId ORDER BY ts, requestId NULLS LAST, file, block_no) AS place
  FROM (SELECT DISTINCT * FROM balance_ledger) WHERE userId IS NOT NULL AND walletId IS NOT NULL AND ts IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM r),
latest AS (SELECT days.day, max_by(nb, place) AS nb FROM days JOIN r ON r.day <= days.day AND nb IS NOT NULL GROUP BY days.day, userId, walletId),
closings AS (SELECT day, sum(nb) AS closing, count(*) FILTER (WHERE nb < 0) AS n, sum(nb) FILTER (WHERE nb < 0) AS total FROM latest GROUP BY day),
firsts AS (SELECT min_by(day, place) AS day, min_by(coalesce(ob, 0), place) AS ob FROM r WHERE nb IS NOT NULL GROUP BY userId, walletId),
brought AS (SELECT day, sum(ob) AS brought_in FROM firsts GROUP BY day),
moved AS (SELECT day, sum(nb - ob) AS recorded FROM r GROUP BY day),
amounts AS (
  SELECT day, coalesce(lag(closing) OVER (ORDER BY day), 0) AS opening, coalesce(brought_in, 0) AS brought_in,
         coalesce(recorded, 0) AS recorded, coalesce(closing, 0) AS closing, coalesce(n, 0) AS overdrawn_wallets, coalesce(total, 0) AS total
  FROM days LEFT JOIN closings USING (day) LEFT JOIN brought USING (day) LEFT JOIN moved USING (day))
SELECT day, round(opening, 2) AS opening, round(brought_in, 2) AS brought_in, round(recorded, 2) AS recorded,
       round(closing - opening - brought_in - recorded, 2) AS unexplained, round(closing, 2) AS closing,
       overdrawn_wallets, round(total, 2) AS overdrawn_total
FROM amounts
"""
