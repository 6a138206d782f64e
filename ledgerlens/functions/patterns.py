"""Regular expressions that recognise request markers and balance fields in log text.

All patterns are Java regular expressions evaluated by Spark's ``regexp_extract``.
They run with two flags so that they behave like the usual Python reading of the
same logs: ``U`` makes ``\\d`` and ``\\s`` Unicode-aware and ``d`` makes ``.`` stop
only at a line feed. Python also treats the control characters U+001C..U+001F as
white space, so every white-space class below adds them explicitly.
"""

from __future__ import annotations

FLAGS = "(?Ud)"

# White space as Python's str.isspace() understands it.
WS = r"[\s\x{1c}-\x{1f}]"

# Characters removed from both ends of every log line: white space as Python's
# str.isspace() understands it (tab to carriage return, U+001C..U+001F, space,
# U+0085, no-break space, the Unicode space separators, line and paragraph
# separators) and the byte-order mark. Spark's trim() removes a character set
# without a regular expression.
STRIP_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000\ufeff"
)

# Request markers: a line that begins with an ISO date and later carries
# "START RequestId:" (or "END RequestId:"), white space and a 36-character id.
# The greedy ".*" makes the last marker on a line supply the id.
START_MARKER = FLAGS + r"^\d{4}-\d{2}-\d{2}T.*START RequestId:" + WS + r"+([0-9a-f\-]{36})"
END_MARKER = FLAGS + r"^\d{4}-\d{2}-\d{2}T.*END RequestId:" + WS + r"+([0-9a-f\-]{36})"

# The eleven balance fields captured from a request block, in the order in which
# the ledger lists them. Keys are case-sensitive (except updatePaymentBalance) and
# carry no word boundary, so "vat_amount:" feeds amount and "transaction:" feeds
# action. Captures may cross line breaks wherever the character class allows it.
FIELD_PATTERNS: dict[str, str] = {
    "paymentBalance": FLAGS + r"paymentBalance:" + WS + r"*([0-9\.\-]+)",
    "updatePaymentBalance": "(?iUd)" + r"updatePaymentBalance:" + WS + r"*(true|false)",
    "oldBalance": FLAGS + r"oldBalance:" + WS + r"*([0-9\.\-]+)",
    "newBalance": FLAGS + r"newBalance:" + WS + r"*([0-9\.\-]+)",
    "amount": FLAGS + r"amount:" + WS + r"*([0-9\.\-]+)",
    "action": FLAGS + r"action:" + WS + r"*'([^']+)'",
    "transactionAction": FLAGS + r"transactionAction:" + WS + r"*'([^']+)'",
    "walletId": FLAGS + r'"walletId":"?([^",\'}]+)',
    "userId": FLAGS + r"userId:" + WS + r"*'([^']+)'",
    "email": FLAGS + r'"email":"?([^",\'}]+)',
    "id": FLAGS + r'"id":"?([^",\'}]+)',
}

NUMBER_FIELDS = ("paymentBalance", "oldBalance", "newBalance", "amount")

# A decimal number as the ledger accepts it: optional leading minus, digits with
# at most one dot, and at least one digit.
DECIMAL = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"

# An ISO-8601 UTC instant: date, 'T', time with optional fraction, 'Z'.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?Z$"
