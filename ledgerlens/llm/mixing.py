"""Mixing sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.text import whole_text, word_count
from ledgerlens.session import stored
from ledgerlens.sources.tables import read_table

WEIGHTS = (3, 1, 2)
KEY_BITS, DIGIT_BITS = 48, 8
ADDED = ("size", "source_size", "target", "taken")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5,
                most_epochs: int = 2, seed: int = 17, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` (all in words) to every row.

    Sources in code-point order, null last, take the ``weights`` in turn and
    share ``share`` times the corpus. No source is repeated more than
    ``most_epochs`` times; what it cannot use is shared again by weight.
    A source first takes all its documents for each complete epoch. For the
    remaining fraction every document draws an exponential key divided by its
    quality weight, and the smallest keys are taken until the budget is
    reached, to within half a document.

    Keys come from a hash of id and text, so reruns agree; identical rows share
    a key and are taken together. Empty and null texts have size 0 and take
    nothing. Input columns with one of the new names are replaced.
    """
    docs = docs.drop(*[c for c in ADDED if c not in (id_col, source_col, text_col)])
    drawn = docs.withColumns({"size": word_count(text_col), "_key": _key(id_col, text_col, seed)})
    keys = stored(drawn.select(F.col(source_col).alias("_source"), "size", "_key"), "mix-keys")
    sizes = keys.groupBy("_source").agg(F.sum("size").alias("source_size"))
    plan = stored(_cutoffs(keys, stored(_targets(sizes, weights, share, most_epochs), "mix-targets")), "mix-plan")
    chosen = F.col("epochs") + (F.col("_key") <= F.col("cutoff")).cast("long")
    return (drawn.join(plan, F.col(source_col).eqNullSafe(F.col("_source")))
            .withColumn("taken", F.col("size") * chosen)
            .select(*docs.columns, *ADDED))


def quality_weight(text: Column | str) -> Column:
    """1 for texts whose words have the length of prose, down to 0.25 for very short or long ones."""
    letters = F.length(whole_text(text)) / F.greatest(word_count(text), F.lit(1))
    return F.greatest(F.lit(0.25), F.least(F.lit(1.0), 1.5 - F.abs(letters - 6.0) / 8))


def _key(id_col: str, text_col: str, seed: int) -> Column:
    """The exponential key, mapped in order to whole numbers of KEY_BITS bits."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 12)
    uniform = (bits + 0.5) / F.lit(float(1 << 52))
    exponential = -F.log(uniform) / quality_weight(text_col)
    return F.floor((1 - F.exp(-exponential)) * float((1 << KEY_BITS) - 1)).cast("long")


def _targets(sizes: DataFrame, weights: Sequence[float], share: float, most_epochs: int) -> DataFrame:
    """Each source's words to take; one row per source, so plain windows over all of them do.

    With c the most a source can give and w its weight, the targets are
    min(c, level * w) for the level at which they sum to the whole. Sources
    fill up in order of c / w; the first that stays below its limit gives it.
    """
    in_order = Window.orderBy(F.col("_source").asc_nulls_last())
    everything = Window.partitionBy()
    filling = Window.orderBy("fills_at", "place")
    turn = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights)).cast("int"))
    full_before = F.coalesce(F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return (sizes.withColumn("place", F.row_number().over(in_order) - 1)
            .withColumn("weight", turn)
            .withColumn("most", F.col("source_size") * most_epochs)
            .withColumn("fills_at", F.col("most") / F.col("weight"))
            .withColumn("level", (share * F.sum("source_size").over(everything) - full_before) / weight_left)
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "place", "level")))
                        .over(everything).getField("level"))
            .withColumn("target", F.least(F.col("most").cast("double"),
                                          F.coalesce(F.col("level") * F.col("weight"), F.col("most").cast("double"))))
            .withColumn("epochs", F.coalesce(F.expr("floor(try_divide(target, source_size))"), F.lit(0)).cast("long"))
            .select("_source", "source_size", "target", "epochs",
                    (F.col("target") - F.col("epochs") * F.col("source_size")).alias("rest")))


def _cutoffs(keys: DataFrame, targets: DataFrame) -> DataFrame:
    """Each source's largest key that the fractional epoch takes.

    Word counts per leading digit of the keys, prefix-summed, show the digit in
    which the budget runs out; the next digit narrows it again. Only the few
    rows left are sorted, so a source of any size needs no sort of its own.
    """
    found = targets.withColumns({"prefix": F.lit(0).cast("long"), "before": F.lit(0).cast("long")})
    same = lambda: F.col("k._source").eqNullSafe(F.col("t._source"))
    for depth in (1, 2):
        shift = KEY_BITS - depth * DIGIT_BITS
        digit = F.shiftright("k._key", shift)
        inside = keys.alias("k").join(found.alias("t"), same() & (F.shiftright(digit, DIGIT_BITS) == F.col("t.prefix")))
        sums = inside.groupBy("t._source", digit.alias("digit")).agg(F.sum("k.size").alias("words"))
        running = F.sum("words").over(Window.partitionBy("_source").orderBy("digit"))
        cut = (sums.alias("s").withColumn("through", running).alias("k")
               .join(found.alias("t"), same())
               .where(F.col("t.before") + F.col("k.through") > F.col("t.rest"))
               .groupBy("k._source").agg(F.min(F.struct(
                   "k.digit", (F.col("t.before") + F.col("k.through") - F.col("k.words")).alias("before"))).alias("cut")))
        found = stored(targets.alias("t").join(cut.alias("k"), same(), "left")
                       .select("t.*", F.coalesce("cut.digit", F.lit(1 << (depth * DIGIT_BITS))).alias("prefix"),
                               F.coalesce("cut.before", F.lit(0)).alias("before")), "mix-digits")
    last = KEY_BITS - 2 * DIGIT_BITS
    rows = (keys.alias("k").join(found.alias("t"), same() & (F.shiftright("k._key", last) == F.col("t.prefix")))
            .select("t._source", "t.rest", "t.before", "k._key", "k.size"))
    running = F.sum("size").over(Window.partitionBy("_source").orderBy("_key"))
    taken = (rows.withColumn("through", F.col("before") + running)
             .where(F.col("through") - F.col("size") / 2 <= F.col("rest"))
             .groupBy("_source").agg(F.max("_key").alias("last_key")))
    return (found.alias("t").join(taken.alias("k"), same(), "left")
            .select("t._source", "t.source_size", "t.target", "t.epochs",
                    F.coalesce("k.last_key", F.shiftleft("t.prefix", last) - 1).alias("cutoff")))


def repeat_taken(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row as many times as it is taken."""
    times = F.expr("coalesce(taken div nullif(size, 0), 0)").cast("int")
    return (mixed.withColumn("_epoch", F.explode(F.array_repeat(F.lit(1), times)))
            .drop("_epoch", *ADDED))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document of the corpus."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", *ADDED)
