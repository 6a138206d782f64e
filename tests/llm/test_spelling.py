"""Spelling variants against all pairs of words compared in plain Python."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from ledgerlens.llm.spelling import spelling_variants


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    return any(a[:i] == b[:i] and a[i + (len(a) == len(b)):] == b[i + 1:] for i in range(len(b)))


def expected(texts, letters=6, least=5, times=5):
    lower = lambda run: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
    counts = Counter(lower(run) for t in texts if t for run in re.findall("[A-Za-zÀ-ÿ]+", t))
    words = {w: n for w, n in counts.items() if len(w) >= letters and n >= least}
    near = {w: [o for o in words if one_edit(w, o)] for w in words}
    best = {w: min(o, key=lambda x: (-words[x], x)) for w, o in near.items() if o}
    forms = {w: b for w, b in best.items() if words[b] >= times * words[w]}

    def root(word):
        while word in forms:
            word = forms[word]
        return word

    return sorted((w, forms.get(w), root(w), n, len(near[w]), words[forms[w]] if w in forms else None) for w, n in words.items())


def made_up_texts():
    """Texts made up for the test: a few words, misspelled more and more rarely, in two cases and with other letters."""
    draw = random.Random(4)
    letters = "abcdefghéÉ×"
    words = ["".join(draw.choice(letters) for _ in range(draw.randint(5, 8))) for _ in range(40)]
    found = Counter()
    for word in words:
        count = 700
        while count >= 4:
            found[word] += count
            at = draw.randrange(len(word))
            word = draw.choice([word[:at] + word[at + 1:], word[:at] + draw.choice(letters) + word[at + 1:], word[:at] + draw.choice(letters) + word[at:]])
            count //= draw.choice([2, 5, 6])
    runs = [draw.choice([w, w, w.capitalize()]) for w, n in found.items() for _ in range(n)]
    draw.shuffle(runs)
    return [" ".join(runs[i:i + 500]) for i in range(0, len(runs), 500)] + [None, "", "12 34", "a1b"]


def test_variants_equal_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(3)
    found = spelling_variants(docs).select("word", "form", "root", "n", "n_near", "form_n").collect()
    assert sorted(map(tuple, found), key=lambda r: r[0]) == expected(texts)
    assert any(r["form"] and r["root"] != r["form"] for r in found)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,), ("",)], "text string")).count() == 0
    assert spelling_variants(spark.range(3).select(F.lit("one two").alias("text")).limit(0)).count() == 0
