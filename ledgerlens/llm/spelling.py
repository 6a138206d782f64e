"""Spelling variants: words one edit apart, found over a reduced alphabet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.text import whole_text
from ledgerlens.session import stored

WORD = r"[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
SYMBOLS = "01234567"


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Each word of the texts, with A-Z in lower case, and how often it occurs."""
    spelled = docs.select(F.explode(F.regexp_extract_all(whole_text(text_col), F.lit(WORD), F.lit(0))).alias("word")).groupBy("word").count()
    return spelled.groupBy(F.translate("word", CAPITALS, CAPITALS.lower()).alias("word")).agg(F.sum("count").alias("n"))


def reduced(word: Column | str) -> Column:
    """The word with every letter replaced by one of a few symbols."""
    return F.translate(word, LETTERS, "".join(SYMBOLS[ord(c) % len(SYMBOLS)] for c in LETTERS))


def neighbourhood(word: Column | str) -> Column:
    """All reduced words within one edit of a reduced word that do not come after it.

    These are the word itself, the word without one symbol, and the word with a
    smaller symbol in one place. Of two neighbours, the longer or greater one thus
    reaches the other, and each pair is met once.
    """
    word = F.col(word) if isinstance(word, str) else word
    places = F.sequence(F.lit(1), F.length(word))
    before, after = (lambda at: F.substring(word, F.lit(1), at - 1)), (lambda at: F.substring(word, at + 1, F.length(word)))
    shorter = F.transform(places, lambda at: F.concat(before(at), after(at)))

    def smaller(symbol: str) -> Column:
        larger = F.filter(places, lambda at: F.substring(word, at, F.lit(1)) > symbol)
        return F.transform(larger, lambda at: F.concat(before(at), F.lit(symbol), after(at)))

    return F.array_distinct(F.concat(F.array(word), shorter, *map(smaller, SYMBOLS[:-1])))


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words (with their counts) that one inserted, deleted or replaced letter turns into each other, both ways round.

    Letters are first reduced to eight symbols. Each reduced word's neighbourhood
    is joined with the reduced vocabulary by hash, and the pairs that meet are
    compared letter by letter.
    """
    keyed = words.select("word", "n", reduced("word").alias("short"))
    reach = keyed.select("word", "n", F.xxhash64("short").alias("own"), F.explode(F.transform(neighbourhood("short"), lambda w: F.xxhash64(w))).alias("key"))
    known = keyed.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.xxhash64("short").alias("key"))
    pairs = (reach.join(known, "key").where((F.col("own") != F.col("key")) | (F.col("word") < F.col("other")))
             .where(F.levenshtein("word", "other", 1) == 1).select("word", "n", "other", "other_n"))
    both = F.array(F.struct("word", "n", "other", "other_n"),
                   F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    return pairs.select(F.explode(both).alias("pair")).select("pair.*")


def roots(forms: DataFrame) -> DataFrame:
    """The last form that each word leads to: word, root. Forms are more frequent than their words, so none leads back."""
    found = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(found.join(further, "root", "left"), "spelling-roots")
        found = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next IS NOT NULL").isEmpty():
            return found


def spelling_variants(docs: DataFrame, text_col: str = "text", least_letters: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """The usual form of every word that looks misspelled: word, form, root, n, n_near and form_n.

    Words are runs of letters with at least ``least_letters`` letters that occur at
    least ``least_count`` times. A word's form is the most frequent word one edit
    away (ties: the first in code-point order) if it occurs at least ``times`` as
    often, else null. ``root`` follows the forms to the last one; a word without a
    form is its own root. ``n_near`` counts all words one edit away. Null and empty
    texts have no words. Of the input's columns only the text is read.
    """
    words = stored(word_counts(docs, text_col).where((F.length("word") >= least_letters) & (F.col("n") >= least_count)), "vocabulary")
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("form")))
    near = stored(near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
                  .select("word", "n_near", F.when(-F.col("best.rank") >= times * F.col("n"), F.struct("best.form", (-F.col("best.rank")).alias("form_n"))).alias("found"))
                  .select("word", "n_near", "found.form", "found.form_n"), "near-words")
    last = roots(near.where("form IS NOT NULL"))
    return (words.join(near, "word", "left").join(last, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
