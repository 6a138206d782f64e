"""Log messages and the audit issues they come with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.comparison import FINDINGS

LEVELS = ("INFO", "WARN", "ERROR")
# A whole run of letters, digits, '_' and '-' that holds a digit: an id, a count or a time.
VARYING = r"(?<![A-Za-z0-9_-])[A-Za-z_-]*+[0-9][A-Za-z0-9_-]*+"


def block_messages(tagged: DataFrame) -> DataFrame:
    """The messages of each block: tab-separated time, level, request id and message, with varying words as '#'."""
    return (tagged.where((F.col("block_no") > 0) & ~F.col("ended"))
            .select("file", "block_no", F.split("s", "\t", 4).alias("parts"))
            .where((F.size("parts") == 4) & F.get("parts", F.lit(1)).isin(*LEVELS))
            .select("file", "block_no", F.get("parts", F.lit(1)).alias("level"),
                    F.regexp_replace(F.get("parts", F.lit(3)), VARYING, "#").alias("message")))


def messages_behind_issues(messages: DataFrame, flags: DataFrame) -> DataFrame:
    """How often blocks with a message have each issue, compared with all blocks.

    ``flags`` has one row per block with its four issue flags. ``lift`` is the
    share of flagged blocks among those with the message, divided by their share
    among all blocks: 1 for a message that has nothing to do with the issue.
    """
    shares = flags.agg(F.array(*(F.try_divide(F.count_if(flag), F.count("*")) for flag in FINDINGS.values()))).scalar()
    counts = (messages.join(flags, ["file", "block_no"]).dropDuplicates(["file", "block_no", "level", "message"])
              .groupBy("level", "message")
              .agg(F.count("*").alias("blocks"), F.array(*map(F.count_if, FINDINGS.values())).alias("flagged")))
    issues = F.arrays_zip(F.array(*map(F.lit, FINDINGS)).alias("issue"), F.col("flagged"), shares.alias("share"))
    return (counts.select("level", "message", "blocks", F.explode(issues).alias("found"))
            .select("level", "message", "found.issue", "blocks", "found.flagged",
                    (F.col("found.flagged") / F.col("blocks") / F.nullif("found.share", F.lit(0.0))).alias("lift")))
