"""Requests that changed the same wallet at the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import TOLERANCE, nan_to_null, parse_instant
from ledgerlens.operators.fields import ledger_from_blocks
from ledgerlens.session import stored

# Requests are filed by duration, in slots of 2^6 = 64 seconds up to slots longer than all times there are.
SPANS = range(6, 43, 6)


def timed_requests(blocks: DataFrame) -> DataFrame:
    """The ledger of blocks that reach their own END line, with that line's time as ``end_ts``."""
    end_line = F.substring_index("text", "\n", -1)
    end = parse_instant(F.concat(F.substring_index(end_line, "Z", 1), F.lit("Z")))
    return ledger_from_blocks(blocks.where("closed").withColumn("end_ts", end))


def _slot(time: str, span: int) -> Column:
    return F.struct(F.lit(span).alias("span"), F.floor(F.unix_micros(time) / (1_000_000 << span)).alias("slot"))


def concurrent_updates(requests: DataFrame) -> DataFrame:
    """Pairs of requests to one wallet where each starts before the other ends.

    Takes the result of :func:`timed_requests`. Of two overlapping requests the
    later one starts while the earlier one runs. Every request is filed under the
    one or two time slots it touches, of a length that suits its duration, and looks
    for others in the slot of its own start, once for each length. So requests meet
    by equal wallet and slot, and a busy wallet spreads over many tasks.

    ``first`` is the request that ends first. If both read the same opening balance,
    the second overwrote the first one's change, which is ``lost_change``.
    """
    runs = stored(requests.where("ts <= end_ts AND userId IS NOT NULL AND walletId IS NOT NULL").select(
        "userId", "walletId", F.struct(
            "ts", "requestId", "end_ts", nan_to_null("oldBalance").alias("opening"),
            nan_to_null("newBalance").alias("closing")).alias("request")).distinct(), "timed-requests")
    seconds = (F.unix_micros("request.end_ts") - F.unix_micros("request.ts")) / 1_000_000
    touched = F.coalesce(*(F.when(seconds < 1 << span, F.array_distinct(F.array(_slot("request.ts", span), _slot("request.end_ts", span))))
                           for span in SPANS))
    running = runs.select("userId", "walletId", F.col("request").alias("earlier"), F.explode(touched).alias("place"))
    starting = runs.select("userId", "walletId", F.col("request").alias("later"),
                           F.explode(F.array(*(_slot("request.ts", span) for span in SPANS))).alias("place"))
    # Structs compare by start, then by request id.
    pairs = running.join(starting, ["userId", "walletId", "place"]).where(
        (F.col("earlier") < F.col("later")) & (F.col("earlier.requestId") != F.col("later.requestId"))
        & (F.col("later.ts") < F.col("earlier.end_ts")) & (F.col("earlier.ts") < F.col("later.end_ts")))
    in_order = F.col("earlier.end_ts") <= F.col("later.end_ts")
    named = pairs.select("userId", "walletId", F.when(in_order, F.col("earlier")).otherwise(F.col("later")).alias("first"),
                         F.when(in_order, F.col("later")).otherwise(F.col("earlier")).alias("second"))
    same_opening = F.abs(F.col("first.opening") - F.col("second.opening")) <= TOLERANCE
    return named.select(
        "userId", "walletId",
        *(F.col(f"{which}.{field}").alias(f"{which}_{name}") for which in ("first", "second")
          for field, name in (("requestId", "request"), ("ts", "start"), ("end_ts", "end"))),
        F.when(same_opening, F.col("first.closing") - F.col("first.opening")).alias("lost_change")).distinct()
