"""Personal data: patterns propose spans, checksums confirm them, and nearby words adjust their score."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.text import fresh_name, whole_text
from ledgerlens.sources.tables import read_table

SPAN = "struct<kind:string,start:bigint,end:bigint,value:string,score:double>"
LETTERS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NEARBY = 40
BLOCK = 256
# Between two entries of a list: no words but a joining one, or the end of a short line.
LISTED = r"^(?:[^\p{L}]*(?:\b(?:and|or|und|oder|et|ou|y|o)\b[^\p{L}]*)?|[^\n]{0,40}\n[^\n]{0,40})$"


class Kind(NamedTuple):
    """How one kind of personal data is found.

    ``hint`` is a pattern that any match contains and that is quick to look for.
    ``least`` is the score a span needs; a confirmed span has 0.7 and words of
    ``context`` near it, or near an earlier entry of the same list, add 0.3.
    """

    name: str
    pattern: str
    hint: str
    confirmed: Callable[[Column], Column]
    context: str
    least: float = 0.0


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _remainder_97(value: Column) -> Column:
    """The account number's remainder by 97, its first four characters moved to the end and letters read as 10 to 35."""
    bare = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(bare, F.lit(5)), F.substring(bare, 1, 4))

    def add(total: Column, letter: Column) -> Column:
        number = F.instr(F.lit(LETTERS), letter) - 1
        return (total * F.when(number > 9, 100).otherwise(10) + number) % 97

    return F.aggregate(F.split(moved, ""), F.lit(0), add)


# Patterns that start with a run of characters begin only where the run begins or
# the last match ended, so a long run is read once rather than from each character.
# Card numbers are whole chains of digits with single spaces or hyphens between.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         lambda v: F.lit(True), "e-?mail|contact|write|@"),
    Kind("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]",
         lambda v: v.rlike(r"^0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})(?:\.0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})){3}$"),
         "ip|address|host|server|login"),
    Kind("card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}(?![ -]?[0-9])", r"[0-9][0-9 -]{14}",
         lambda v: F.call_function("luhn_check", _digits(v)), "card|visa|master|pay|credit"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]",
         lambda v: F.length(_digits(v)).between(8, 15), "phone|call|tel|mobile|fax"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         r"[A-Z]{2}[0-9]{2}", lambda v: _remainder_97(v) == 1, "iban|account|bank|transfer"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", r"[0-9]{3}-[0-9]{2}-",
         lambda v: ~v.rlike("^(?:000|666|9)|-00-|-0000$"), "ssn|social security|tax", 0.9),
    # Access keys with the published prefixes of their issuers, and heads of private keys.
    Kind("access_key", r"(?<![A-Za-z0-9])(?:A[KS]IA[0-9A-Z]{16}|AIza[0-9A-Za-z_-]{35}|gh[oprsu]_[0-9A-Za-z]{36}|glpat-[0-9A-Za-z_-]{20}|"
         r"xox[abeprs]-[0-9A-Za-z-]{10,250}+|[rs]k_live_[0-9A-Za-z]{24,99}+)(?![0-9A-Za-z])|-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----",
         r"A[KS]IA|AIza|gh[oprsu]_|glpat-|xox[abeprs]-|k_live_|PRIVATE KEY", lambda v: F.lit(True), "key|token|secret"),
    # Random strings of letters and digits, where a word near them says that they are secret.
    Kind("secret", r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{24,200}+={0,2}+(?![A-Za-z0-9+/_=-])", r"[A-Za-z0-9+/_-]{24}",
         lambda v: v.rlike("[0-9]") & v.rlike("[A-Za-z]") & ~v.rlike("[A-Za-z]{16}"), r"token|secret|passw|api.?key|credential|bearer", 0.9),
)
COUNTED = ("email", "ip", "card", "phone")


def _spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind, in order; positions count characters from 0, the end exclusive.

    The pieces between the matches give the positions by their lengths. The
    context reaches ``NEARBY`` characters to both sides, over other matches too.
    Spans gather in blocks, since every step copies those gathered so far.
    """
    following = kind.pattern + rf"(?=([\s\S]{{0,{NEARBY}}}))"
    pairs = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("value"),
                         F.regexp_extract_all(text, F.lit(following), F.lit(1)).alias("after"))

    def place(done: Column, pair: Column) -> Column:
        start = done["end"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["value"]), F.lit(0))
        before = F.right(F.concat(done["before"], pair["gap"]), F.lit(NEARBY))
        near = (F.lower(before).rlike(kind.context) | F.lower(F.coalesce(pair["after"], F.lit(""))).rlike(kind.context)
                | done["near"] & pair["gap"].rlike(LISTED))
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"),
                        pair["value"].alias("value"), F.when(near, 1.0).otherwise(0.7).alias("score"))
        return F.struct(end.alias("end"), F.concat(done["spans"], F.array(span.cast(SPAN))).alias("spans"),
                        F.right(F.concat(before, F.coalesce(pair["value"], F.lit(""))), F.lit(NEARBY)).alias("before"), near.alias("near"))

    def place_block(done: Column, block: Column) -> Column:
        last = done["last"]
        start = F.struct(last["end"].alias("end"), none.alias("spans"), last["before"].alias("before"), last["near"].alias("near"))
        return F.struct(F.aggregate(block, start, place).alias("last"), F.concat(done["full"], F.array(last["spans"])).alias("full"))

    none = F.array().cast(f"array<{SPAN}>")
    # The pairs are bound to a name first, so that the patterns run once and not for every block.
    blocks = F.transform(F.array(pairs), lambda p: F.transform(
        F.sequence(F.lit(0), ((F.size(p) - 1) / BLOCK).cast("int")), lambda i: F.slice(p, i * BLOCK + 1, F.lit(BLOCK))))[0]
    start = F.struct(F.lit(0).cast("long").alias("end"), none.alias("spans"), F.lit("").alias("before"), F.lit(False).alias("near"))
    placed = F.aggregate(blocks, F.struct(start.alias("last"), F.array().cast(f"array<array<{SPAN}>>").alias("full")), place_block,
                         lambda done: F.flatten(F.concat(done["full"], F.array(done["last"]["spans"]))))
    sure = F.filter(placed, lambda s: s["value"].isNotNull() & kind.confirmed(s["value"]) & (s["score"] >= kind.least))
    return F.when(text.rlike(kind.hint), sure).otherwise(none)


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def _of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def find_personal_data(docs: DataFrame, text_col: str = "text", into: str = "personal_data") -> DataFrame:
    """Add an array of spans (kind, start, end, value, score), by kind in the order of ``KINDS``, then by start.

    Matches of one kind do not overlap; those of different kinds may. A match
    that fails its check is left out. Null texts and texts without personal
    data get an empty array. An input column named ``into`` is replaced.
    """
    text = fresh_name(docs.columns, "whole")
    found = [fresh_name(docs.columns, f"spans_{k.name}") for k in KINDS]
    return (docs.withColumn(text, whole_text(text_col))
            .withColumns({c: _spans(F.col(text), k) for c, k in zip(found, KINDS)})
            .withColumn(into, F.concat(*found)).drop(text, *found))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, and the places found."""
    spans = F.col("personal_data")
    base = F.filter(spans, lambda s: s["kind"].isin(*COUNTED))
    docs = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    counts = [F.size(_of_kind(spans, kind)).cast("long").alias(f"n_{kind}") for kind in COUNTED]
    return docs.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans"))
