"""Jobs over raw log lines: request blocks, extracted ledger and diagnostics.

The input table ``log_lines`` holds one row per line with its file, the file's
modification time and the line's position in the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.patterns import STRIP_CHARS
from ledgerlens.operators import block_quality as Q
from ledgerlens.operators.blocks import DEFAULT_CHUNK_LINES, assemble_blocks, block_sizes, count_blocks, tag_lines
from ledgerlens.operators.checks import audit
from ledgerlens.operators.comparison import COMPARED, FINDINGS, reconcile, restatement
from ledgerlens.operators.concurrency import concurrent_updates, timed_requests
from ledgerlens.operators.fields import block_fields as capture_fields
from ledgerlens.operators.fields import ledger_from_blocks, unparseable_values as find_unparseable
from ledgerlens.operators.messages import LEVELS, block_messages, messages_behind_issues
from ledgerlens.plans.ledger_jobs import AUDITED_LEDGER_SQL
from ledgerlens.schema import LOG_LEDGER_COLUMNS, MONEY
from ledgerlens.session import stored
from ledgerlens.sources.tables import balance_ledger, log_lines

REQUEST_BLOCK_COLUMNS = ("file", "block_no", "requestId", "start_line", "start_ts", "text", "n_lines")


def blocks_of(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES, tasks: int | None = None) -> DataFrame:
    """Request blocks of raw log lines (how files are scanned: see ``tag_lines``)."""
    return assemble_blocks(tag_lines(lines, chunk_lines, tasks))


def ledger_of(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES, tasks: int | None = None) -> DataFrame:
    """Typed ledger of raw log lines, keyed by (file, block_no)."""
    return ledger_from_blocks(blocks_of(lines, chunk_lines, tasks)).select(*LOG_LEDGER_COLUMNS)


def stored_ledger_of(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """The ledger of raw log lines, written once to a fresh working folder and read back.

    The audit reads its input several times (the wallet scan, per-user
    statistics); reading a written table keeps it from re-parsing
    the logs for each pass, and cuts the lineage back to the log scan.
    """
    return stored(ledger_of(lines, chunk_lines), "ledger")


def request_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Raw log lines cut into request blocks opened by START markers."""
    return blocks_of(log_lines(spark, folder)).select(*REQUEST_BLOCK_COLUMNS)


def block_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The eleven raw field strings of each request block."""
    return capture_fields(blocks_of(log_lines(spark, folder))).drop("file_modified")


def ledger_from_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One typed balance-event row per request block of the raw log lines."""
    return ledger_of(log_lines(spark, folder))


def block_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of request blocks in the raw log lines."""
    return count_blocks(log_lines(spark, folder))


def audited_log_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger extracted from raw log lines with its ten audit checks."""
    return audit(stored_ledger_of(log_lines(spark, folder)))


def reconcile_ledger_with_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Events missing from the loaded ledger or from the raw logs, or recorded differently."""
    return reconcile(ledger_of(log_lines(spark, folder)), balance_ledger(spark, folder))


def late_delivery_restatement(spark: SparkSession, folder: str, close: str = "2025-04-01T00:00:00Z") -> DataFrame:
    """Audit findings that change once the files delivered at ``close`` or later are in."""
    ledger = ledger_from_blocks(blocks_of(log_lines(spark, folder))).select(*LOG_LEDGER_COLUMNS, "file_modified")
    return restatement(stored(ledger, "ledger"), close)


def concurrent_wallet_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of requests that changed the same wallet at the same time, and the change lost that way."""
    return concurrent_updates(timed_requests(blocks_of(log_lines(spark, folder))))


def log_messages_behind_issues(spark: SparkSession, folder: str) -> DataFrame:
    """How much more often each audit issue comes with each log message than without regard to messages."""
    lines = log_lines(spark, folder)
    flags = audit(stored_ledger_of(lines)).select("file", "block_no", *FINDINGS.values())
    return messages_behind_issues(block_messages(tag_lines(lines)), stored(flags, "issue-flags"))


def unclosed_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Request blocks that never reach their own END line."""
    return Q.unclosed_blocks(stored(block_sizes(log_lines(spark, folder)), "block-sizes"))


def foreign_end_lines(spark: SparkSession, folder: str) -> DataFrame:
    """END markers of other requests inside an open block."""
    tagged = tag_lines(log_lines(spark, folder))
    return Q.foreign_end_lines(tagged, assemble_blocks(tagged))


def file_block_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per log file: lines, blocks, unclosed blocks and lines outside any block."""
    lines = log_lines(spark, folder)
    return Q.file_block_stats(lines, block_sizes(lines))


def unparseable_values(spark: SparkSession, folder: str) -> DataFrame:
    """Captured money values and start times that fail to parse."""
    return find_unparseable(capture_fields(blocks_of(log_lines(spark, folder))))


def late_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks whose log file arrived more than 36 hours after they happened."""
    return Q.late_blocks(ledger_from_blocks(blocks_of(log_lines(spark, folder))))


def oversized_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Request blocks with more than 40 lines."""
    return Q.oversized_blocks(blocks_of(log_lines(spark, folder)))


# DuckDB statements of the blocks and of the ledger read from them.
REQUEST_BLOCKS_SQL = rf"""
WITH stripped AS (
  SELECT file, line_no, trim(line, '{STRIP_CHARS}') AS s,
         row_number() OVER (PARTITION BY file ORDER BY line_no, line) AS place
  FROM log_lines),
marked AS (
  SELECT *, nullif(regexp_extract(s, '^\d{{4}}-\d\d-\d\dT.*START RequestId:\s+([0-9a-f-]{{36}})', 1), '') AS opens,
         nullif(regexp_extract(s, '^\d{{4}}-\d\d-\d\dT.*END RequestId:\s+([0-9a-f-]{{36}})', 1), '') AS ends
  FROM stripped),
numbered AS (
  SELECT *, count(opens) OVER (PARTITION BY file ORDER BY place) AS block_no FROM marked),
owned AS (
  SELECT *, max(opens) OVER (PARTITION BY file, block_no) AS requestId FROM numbered WHERE block_no > 0),
bounded AS (
  SELECT *, min(CASE WHEN opens IS NULL AND ends = requestId THEN place END)
            OVER (PARTITION BY file, block_no) AS stop
  FROM owned)
SELECT file, block_no, requestId, min_by(s, place) AS start_line,
       CASE WHEN contains(min_by(s, place), 'Z') THEN split_part(min_by(s, place), 'Z', 1) || 'Z'
            ELSE left(min_by(s, place), 25) END AS start_ts,
       string_agg(s, chr(10) ORDER BY place) AS text, count(*) AS n_lines,
       max(line_no) AS last_line_no, stop IS NOT NULL AS closed
FROM bounded WHERE stop IS NULL OR place <= stop
GROUP BY file, block_no, requestId, stop
"""

_MONEY_SQL = ", ".join(
    rf"""CASE WHEN regexp_matches({m}, '^-?(\d+\.?\d*|\.\d+)$') THEN CAST({m} AS DOUBLE) END AS {m}""" for m in MONEY)

LEDGER_FROM_LOG_LINES_SQL = rf"""
WITH blocks AS ({REQUEST_BLOCKS_SQL}),
captured AS (
  SELECT file, block_no, requestId, start_ts,
         regexp_extract(text, 'paymentBalance:\s*([0-9.-]+)', 1) AS paymentBalance,
         nullif(regexp_extract(text, '(?i)updatePaymentBalance:\s*(true|false)', 1), '') AS updatePaymentBalance,
         regexp_extract(text, 'oldBalance:\s*([0-9.-]+)', 1) AS oldBalance,
         regexp_extract(text, 'newBalance:\s*([0-9.-]+)', 1) AS newBalance,
         regexp_extract(text, 'amount:\s*([0-9.-]+)', 1) AS amount,
         nullif(regexp_extract(text, 'action:\s*''([^'']+)''', 1), '') AS action,
         nullif(regexp_extract(text, 'transactionAction:\s*''([^'']+)''', 1), '') AS transactionAction,
         nullif(regexp_extract(text, '"walletId":"?([^",''}}]+)', 1), '') AS walletId,
         nullif(regexp_extract(text, 'userId:\s*''([^'']+)''', 1), '') AS userId,
         nullif(regexp_extract(text, '"email":"?([^",''}}]+)', 1), '') AS email,
         nullif(regexp_extract(text, '"id":"?([^",''}}]+)', 1), '') AS id
  FROM blocks)
SELECT * REPLACE ({_MONEY_SQL}),
       CASE WHEN regexp_matches(start_ts, '^\d{{4}}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?Z$')
            THEN TRY_CAST(regexp_replace(start_ts, 'T(\d\d:\d\d)Z$', 'T\1:00Z') AS TIMESTAMPTZ) END AS ts
FROM captured
"""

_VALUES_SQL = ", ".join(f"list_sort(list(DISTINCT coalesce(CAST({c} AS VARCHAR), '(none)'))) AS {c}" if c in ("userId", "walletId") else
                        f"list_sort(list(DISTINCT coalesce(CAST(nullif({c}, 'nan'::DOUBLE) + 0.0 AS VARCHAR), '(none)'))) AS {c}" for c in COMPARED)
_DIFFERING_SQL = ", ".join(f"CASE WHEN l.{c} != b.{c} THEN '{c}' END" for c in COMPARED)

RECONCILE_LEDGER_WITH_LOGS_SQL = f"""
WITH logged AS ({LEDGER_FROM_LOG_LINES_SQL}),
l AS (SELECT requestId, count(DISTINCT (file, block_no)) AS blocks, {_VALUES_SQL} FROM logged GROUP BY requestId),
b AS (SELECT requestId, count(DISTINCT (file, block_no)) AS blocks, {_VALUES_SQL} FROM balance_ledger GROUP BY requestId)
SELECT requestId, coalesce(l.blocks, 0) AS log_blocks, coalesce(b.blocks, 0) AS ledger_blocks,
       CASE WHEN l.blocks > 0 AND b.blocks > 0 THEN list_filter([{_DIFFERING_SQL}], lambda x: x IS NOT NULL) END AS differing,
       CASE WHEN b.blocks IS NULL THEN 'missing_in_ledger' WHEN l.blocks IS NULL THEN 'missing_in_logs'
            WHEN len(differing) > 0 THEN 'different' ELSE 'equal' END AS status
FROM l FULL JOIN b USING (requestId)
"""

# All pairs of requests to a wallet are compared.
CONCURRENT_WALLET_UPDATES_SQL = f"""
WITH blocks AS ({REQUEST_BLOCKS_SQL}), ledger AS ({LEDGER_FROM_LOG_LINES_SQL}),
r AS (SELECT l.userId, l.walletId, l.requestId AS id, l.ts AS s, l.oldBalance AS ob, l.newBalance AS nb,
             TRY_CAST(split_part(string_split(b.text, chr(10))[-1], 'Z', 1) || 'Z' AS TIMESTAMPTZ) AS e
      FROM ledger l JOIN blocks b USING (file, block_no) WHERE b.closed)
SELECT DISTINCT a.userId, a.walletId, a.id AS first_request, a.s AS first_start, a.e AS first_end,
       b.id AS second_request, b.s AS second_start, b.e AS second_end, CASE WHEN abs(a.ob - b.ob) <= 1e-6 THEN a.nb - a.ob END AS lost_change
FROM r a JOIN r b ON a.userId = b.userId AND a.walletId = b.walletId AND a.id != b.id AND a.s < b.e AND b.s < a.e
                 AND (a.e, a.s, a.id) < (b.e, b.s, b.id)
WHERE a.s <= a.e AND b.s <= b.e
"""

_ISSUES_SQL = " UNION ALL ".join(f"SELECT '{issue}' AS issue, file, block_no, {flag} AS flag FROM audited" for issue, flag in FINDINGS.items())

LOG_MESSAGES_BEHIND_ISSUES_SQL = f"""
WITH blocks AS ({REQUEST_BLOCKS_SQL}), ledger AS ({LEDGER_FROM_LOG_LINES_SQL}),
audited AS ({AUDITED_LEDGER_SQL.replace("FROM balance_ledger", "FROM ledger")}),
issues AS ({_ISSUES_SQL}),
shares AS (SELECT issue, avg(CAST(flag AS INT)) AS share FROM issues GROUP BY issue),
lines AS (SELECT file, block_no, string_split(unnest(string_split(text, chr(10))), chr(9)) AS parts FROM blocks),
messages AS (SELECT DISTINCT file, block_no, parts[2] AS level,
                    regexp_replace(array_to_string(parts[4:], chr(9)), '[A-Za-z_-]*[0-9][A-Za-z0-9_-]*', '#', 'g') AS message
             FROM lines WHERE len(parts) >= 4 AND parts[2] IN {LEVELS})
SELECT level, message, issue, count(*) AS blocks, count(*) FILTER (WHERE flag) AS flagged, flagged / blocks / nullif(any_value(share), 0) AS lift
FROM messages JOIN issues USING (file, block_no) JOIN shares USING (issue) GROUP BY level, message, issue
"""
