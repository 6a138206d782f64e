"""Exact deduplication: a Bloom filter of repeated hashes decides which rows are shuffled at all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.text import one_spaced
from ledgerlens.session import stored
from ledgerlens.sources.tables import read_table

# Bounds of the filter's size: 8 KB, and 8 MB to send to every task.
LEAST_BITS, MOST_BITS = 16, 26


def filter_size(rows: int) -> int:
    """Bits for a filter over so many rows: 8 to 16 for each, as a power of two within the bounds."""
    return 1 << min(max((8 * rows).bit_length(), LEAST_BITS), MOST_BITS)


def text_digest(text: Column | str) -> Column:
    """SHA-256 of a text in which each run of white space is one space; null counts as empty."""
    return F.sha2(one_spaced(text), 256)


def mark_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 filter_bits: int | None = None) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` to every row.

    Texts are equal when they are identical after each run of white space
    becomes one space; null counts as empty. Of equal texts the smallest id
    stays. The first pass stores the digests, sets two bits for each and keeps the
    bits set more than once. The second pass tests each row against them: a row with a
    bit of its own is unique and passes straight through; only the others are
    shuffled and meet the digests that really repeat. The filter grows with the
    number of rows up to 8 MB, or has ``filter_bits`` bits (a power of two). Beyond
    some ten million rows it fills up: more unique rows are shuffled then, and
    the result stays the same.

    Rows that share an id and text are one document: they are kept or dropped
    together. A null id stays only where its text has no other id. Columns of
    the input with one of the new names are replaced.
    """
    made = ("keep_id", "group_size", "kept", "text_sha256")
    docs = docs.drop(*[c for c in made if c not in (id_col, text_col)])
    keyed = docs.withColumn("text_sha256", text_digest(text_col))
    return _mark(keyed, stored(keyed.select(id_col, "text_sha256"), "text-digests"), id_col, filter_bits)


def _mark(keyed: DataFrame, digests: DataFrame, id_col: str, filter_bits: int | None = None) -> DataFrame:
    """The marks of rows that carry ``text_sha256``; ``digests`` holds the ids and digests of the same rows."""
    size = filter_bits or filter_size(digests.count())
    repeated = stored(_repeated_bits(digests, size), "repeated-bits")
    may_repeat = _all_set(repeated, size)
    groups = stored(digests.where(may_repeat).groupBy("text_sha256").agg(
        F.min(id_col).alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1"), "repeated-texts")
    alone = keyed.where(~may_repeat).withColumns({"keep_id": F.col(id_col), "group_size": F.lit(1).cast("long")})
    together = (keyed.where(may_repeat).join(groups, "text_sha256", "left")
                .withColumns({"keep_id": F.coalesce("keep_id", id_col), "group_size": F.coalesce("group_size", F.lit(1).cast("long"))}))
    return alone.unionByName(together).withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id")))


def _positions(filter_bits: int) -> list[Column]:
    """Two bit positions of a row, from separate digits of its digest."""
    digits = [F.conv(F.substring("text_sha256", start, 12), 16, 10).cast("long") for start in (1, 13)]
    return [F.pmod(d, F.lit(filter_bits)) for d in digits]


def _repeated_bits(keyed: DataFrame, filter_bits: int) -> DataFrame:
    """One row: the positions that two or more rows set, as 64-bit words."""
    hits = (keyed.select(F.explode(F.array(*_positions(filter_bits))).alias("bit"))
            .groupBy("bit").count().where("count > 1")
            .selectExpr("bit div 64 AS word", "shiftleft(1L, cast(bit % 64 AS int)) AS bits"))
    every = keyed.sparkSession.range(filter_bits // 64).selectExpr("id AS word", "0L AS bits")
    words = hits.unionByName(every).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    return words.agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).getField("bits").alias("words"))


def _all_set(repeated: DataFrame, filter_bits: int) -> Column:
    words = repeated.scalar()
    first, second = (F.getbit(F.get(words, (p / 64).cast("int")), (p % 64).cast("int")) == 1
                     for p in _positions(filter_bits))
    return F.coalesce(first & second, F.lit(True))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each text of the corpus, with group sizes and digests."""
    docs = read_table(spark, folder, "documents")
    digests = stored(docs.select("doc_id", text_digest("text").alias("text_sha256")), "text-digests")
    return _mark(digests, digests, "doc_id").select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
