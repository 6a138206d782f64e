"""Fixed column sets of the audit tables.

The ledger schema is fixed rather than inferred: a field that never appears in
the logs is still a column, holding nulls.
"""

from __future__ import annotations

from pyspark.sql import types as T

FIELDS = (
    "paymentBalance", "updatePaymentBalance", "oldBalance", "newBalance", "amount",
    "action", "transactionAction", "walletId", "userId", "email", "id",
)

# Columns of a ledger as an upstream loader delivers it.
LEDGER_COLUMNS = (
    "requestId", "file", "block_no", "start_ts", "ts", *FIELDS,
)

# Columns of a ledger extracted from logs: keyed by file and block first.
LOG_LEDGER_COLUMNS = (
    "file", "block_no", "requestId", "start_ts", "ts", *FIELDS,
)

MONEY = ("paymentBalance", "oldBalance", "newBalance", "amount")

# The ten check columns added to every ledger row.
CHECK_COLUMNS = (
    "delta", "amount_sign", "expected_delta", "mismatch", "overdraft_before",
    "overdraft_after", "overdraft_cross", "next_old", "flow_break", "delta_anomaly",
)

# The four issues that make a row a red flag.
ISSUE_FLAGS = ("overdraft_after", "mismatch", "flow_break", "delta_anomaly")

# Canonical report order: user, wallet, time, request id (nulls last), then the
# block that recorded the row.
CANONICAL_ORDER = ("userId", "walletId", "ts", "requestId")
TIE_BREAK = ("file", "block_no")

# Order of a wallet's own history.
WALLET_ORDER = ("ts", "requestId")

LEDGER_SCHEMA = T.StructType([
    T.StructField("requestId", T.StringType()),
    T.StructField("file", T.StringType()),
    T.StructField("block_no", T.LongType()),
    T.StructField("start_ts", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("paymentBalance", T.DoubleType()),
    T.StructField("updatePaymentBalance", T.StringType()),
    T.StructField("oldBalance", T.DoubleType()),
    T.StructField("newBalance", T.DoubleType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("action", T.StringType()),
    T.StructField("transactionAction", T.StringType()),
    T.StructField("walletId", T.StringType()),
    T.StructField("userId", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("id", T.StringType()),
])

LOG_LEDGER_SCHEMA = T.StructType([LEDGER_SCHEMA[c] for c in LOG_LEDGER_COLUMNS])

LOG_LINES_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("file_modified", T.TimestampType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

USER_SUMMARY_COLUMNS = (
    "userId", "first_ts", "last_ts", "events", "overdraft_events", "overdraft_crossings",
    "mismatches", "flow_breaks", "last_balance", "min_balance", "max_balance", "final_overdraft",
)
