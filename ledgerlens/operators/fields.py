"""Field capture and typing: request blocks to a balance ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import patterns as P
from ledgerlens.functions.columns import capture, parse_decimal, parse_instant
from ledgerlens.schema import FIELDS

# Columns of blocks that their fields keep.
CARRIED = ("file_modified", "end_ts", "open_lines")


def block_fields(blocks: DataFrame) -> DataFrame:
    """The eleven raw field strings of each block: first match in its text, else null.

    Each field is its own expression, so a query that needs only a few fields
    evaluates only those patterns.
    """
    extra = [c for c in CARRIED if c in blocks.columns]
    return blocks.select(
        "file", "block_no", "requestId", "start_ts",
        *[capture("text", P.FIELD_PATTERNS[f]).alias(f) for f in FIELDS], *extra)


def type_fields(fields: DataFrame) -> DataFrame:
    """Typed ledger from raw field strings.

    ``ts`` is ``start_ts`` read as an ISO-8601 UTC instant and the four money
    fields are read as plain decimals; text that does not parse becomes null.
    Other fields stay exactly as captured.
    """
    extra = [c for c in CARRIED if c in fields.columns]
    typed = {f: (parse_decimal(f) if f in P.NUMBER_FIELDS else F.col(f)).alias(f) for f in FIELDS}
    return fields.select(
        "file", "block_no", "requestId", "start_ts",
        parse_instant("start_ts").alias("ts"),
        *[typed[f] for f in FIELDS], *extra)


def ledger_from_blocks(blocks: DataFrame) -> DataFrame:
    """One typed balance-event row per request block."""
    return type_fields(block_fields(blocks))


def unparseable_values(fields: DataFrame) -> DataFrame:
    """Captured money values and start times that do not parse.

    One row per block and field whose captured string is present but whose
    typed value is null: ``file``, ``block_no``, ``requestId``, ``field``, ``raw``.
    """
    checked = [(f, F.col(f), parse_decimal(f)) for f in P.NUMBER_FIELDS]
    checked.append(("start_ts", F.col("start_ts"), parse_instant("start_ts")))
    pairs = F.array(*[
        F.when(raw.isNotNull() & typed.isNull(),
               F.struct(F.lit(name).alias("field"), raw.alias("raw")))
        for name, raw, typed in checked])
    return (fields
            .select("file", "block_no", "requestId", F.explode(F.array_compact(pairs)).alias("v"))
            .select("file", "block_no", "requestId", "v.field", "v.raw"))

