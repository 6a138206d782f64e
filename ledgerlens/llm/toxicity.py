"""Toxicity: a lexicon learned from labelled texts, matched despite typing errors and weighed by context."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.text import whole_text
from ledgerlens.session import stored
from ledgerlens.sources.tables import read_table

LABELLED_ROWS = 12_000
SAMPLE_TASKS = 16
STEM_LETTERS = (4, 5, 6)
LEAST_SURPRISE = 14.0  # of a likelihood ratio test: chance in two of ten thousand terms
ONE_WORD = 0.5
RIDGE, SWEEPS = 0.1, 100

TYPO_LETTERS, TYPO = 5, 0.9
WINDOW = 40
QUOTED, ADDRESSED = 0.3, 1.2
REMEMBERED = 200_000

# Digits and signs inside a word may stand for letters.
WORD = re.compile(r"[^\W_]+(?:[@$!*#+|][^\W_]+)*")
LETTERS = re.compile(r"[^\W\d_]+")
WORD_SQL, LETTERS_SQL = r"[\p{L}\p{N}]+(?:[@$!*#+|][\p{L}\p{N}]+)*", r"\p{L}+"
QUOTE_BEFORE = re.compile(r"[\"“„«][^\"”»]*$")
QUOTE_AFTER = re.compile(r"^[^\"“„«]*[\"”“»]")
REPORTING = re.compile(r"\b(?:said|says|called|wrote|quote|the word|the term|sagte|schrieb|das wort|le mot|a dit|dijo|la palabra)\b")
ADDRESS = re.compile(r"\b(?:you|your|you're|du|dein|ihr|tu|toi|vous|eres|ustedes)\b")


class Term(NamedTuple):
    """A word, or with ``stem`` the beginning of words, and how strongly it speaks for toxicity."""

    text: str
    stem: bool
    weight: float


class Lexicon(NamedTuple):
    """Terms, ordinary words that look like misspelled terms, and the log odds of a toxic text without terms."""

    terms: list[Term]
    ordinary: frozenset[str]
    prior: float


def learn_lexicon(labelled: DataFrame, most_rows: int = LABELLED_ROWS,
                  id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Lexicon:
    """The terms that speak for toxicity, from at most ``most_rows`` labelled texts, drawn by a hash of their ids.

    Each word, and each beginning of a longer one, is counted once per text. Terms
    whose excess in toxic texts could be chance are left out, and so are beginnings
    that owe most of their toxic texts to one whole word. The weights are fitted
    together, so that several weak terms add up. Words that match a term only with
    a typing error but also occur in clean texts are listed as ordinary. Rows whose
    label or text is null are left out; without toxic texts the lexicon is empty.
    """
    known = labelled.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    drawn = known.select(F.col(text_col).alias("text"), (F.col(label_col) == 1).cast("long").alias("toxic"), F.xxhash64(id_col).alias("draw"))
    last = drawn.select("draw").orderBy("draw").limit(most_rows).agg(F.max("draw")).first()[0]
    sample = stored(drawn.where(F.col("draw") <= F.lit(last).cast("long")), "labelled-sample")
    toxic, rows = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    clean = rows - toxic
    words = F.array_distinct(F.concat(*(F.regexp_extract_all(F.lower("text"), F.lit(p), F.lit(0)) for p in (LETTERS_SQL, WORD_SQL))))
    beginnings = lambda words, n: F.transform(F.filter(words, lambda w: F.length(w) > n), lambda w: F.concat(F.substring(w, 1, n), F.lit("*")))
    spelled = stored(sample.repartition(SAMPLE_TASKS).select("toxic", words.alias("words")), "sample-words")
    counts = stored(spelled.select("toxic", F.explode(F.array_distinct(F.concat("words", *(beginnings(F.col("words"), n) for n in STEM_LETTERS)))).alias("term"))
                    .groupBy("term").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).where("n > 1"), "term-counts")
    bad, good = F.col("bad"), F.col("n") - F.col("bad")
    surprise = 2 * (bad * F.log(bad / F.col("n") / (toxic / max(rows, 1)))
                    + F.when(good > 0, good * F.log(good / F.col("n") / (max(clean, 1) / max(rows, 1)))).otherwise(0))
    whole = ~F.endswith("term", F.lit("*"))
    commonest = (counts.where(whole & (bad > 0)).select("bad", F.explode(F.concat(*(beginnings(F.array("term"), n) for n in STEM_LETTERS))).alias("term"))
                 .groupBy("term").agg(F.max("bad").alias("one_word")))
    telling = (counts.where((surprise >= LEAST_SURPRISE) & (bad * max(rows, 1) > F.col("n") * toxic)).join(commonest, "term", "left")
               .where(whole | (F.coalesce("one_word", F.lit(0)) <= ONE_WORD * bad)))
    base = math.log((toxic + 0.5) / (clean + 0.5))
    alone = F.log((bad + 0.5) / (good + 0.5)) - base - F.sqrt(1 / (bad + 0.5) + 1 / (good + 0.5))
    top = telling.orderBy(F.desc(surprise), "term").select("term", alone.alias("weight")).collect()
    terms = [Term(r["term"].rstrip("*"), r["term"].endswith("*"), max(r["weight"], 0.0)) for r in top]

    @F.pandas_udf("array<long>")
    def present(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher(terms)
        for texts in batches:
            yield texts.map(lambda t: sorted({n for w in spellings(t.lower()) for n in matcher.exact(w)}))

    groups = sample.repartition(SAMPLE_TASKS).select("toxic", present("text").alias("found")).groupBy("toxic", "found").count().collect() if terms else []
    weights, prior = fit_weights([(r["found"], r["toxic"], r["count"]) for r in groups], [t.weight for t in terms], base)
    terms = [t._replace(weight=w) for t, w in zip(terms, weights) if w > 0]

    @F.pandas_udf("boolean")
    def misspelled(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher(terms, -prior)
        for words in batches:
            yield words.map(lambda w: matcher.weight(w) > 0 and not matcher.exact(w)).astype(bool)

    seen = counts.where((good > 0) & whole).where(misspelled("term"))
    return Lexicon(terms, frozenset(r["term"] for r in seen.select("term").collect()), prior)


def spellings(text: str) -> set[str]:
    """The words of a text, those with digits or signs both whole and as their runs of letters."""
    return {*WORD.findall(text), *LETTERS.findall(text)}


def fit_weights(groups: list[tuple[list[int], int, int]], alone: list[float], prior: float) -> tuple[list[float], float]:
    """Weights of 0 or more, and the log odds without terms, by ridge logistic regression.

    Weights stay near those that the terms have ``alone`` unless the texts speak
    against it, so an insult that mostly comes with others still counts by itself.
    A group is the terms present, whether toxic, and the number of such texts.
    One weight is fitted at a time, over the groups that have its term.
    """
    toxic, count = (np.array([g[i] for g in groups], dtype=float) for i in (1, 2))
    odds, weights = np.full(len(groups), prior), list(alone)
    having: list[list[int]] = [[] for _ in alone]
    for row, (found, _, _) in enumerate(groups):
        for term in found:
            having[term].append(row)
            odds[row] += alone[term]
    places = [np.array(h, dtype=int) for h in having]

    def change(at: np.ndarray | slice, excess: float, ridge: float) -> float:
        chance = 1 / (1 + np.exp(-np.clip(odds[at], -30, 30)))
        slope = (count[at] * (toxic[at] - chance)).sum() - ridge * excess
        return float(np.clip(slope / ((count[at] * chance * (1 - chance)).sum() + ridge), -1, 1))

    for _ in range(SWEEPS if groups else 0):
        step = change(slice(None), 0.0, 1e-6)
        odds, prior, largest = odds + step, prior + step, abs(step)
        for term, at in enumerate(places):
            step = max(change(at, weights[term] - alone[term], RIDGE), -weights[term])
            odds[at] += step
            weights[term] += step
            largest = max(largest, abs(step))
        if largest < 1e-3:
            break
    return weights, prior


class Matcher:
    """Finds the terms that a word matches, by running a Levenshtein automaton over the trie of all terms at once.

    A state is the set of trie nodes reachable with the letters so far, each
    with its least number of errors, at most one. States are made when first
    reached. Words match a term with one letter wrong, missing or added if the
    term has ``TYPO_LETTERS`` or more and weighs at least ``least``, as a weak term
    resembles too many ordinary words; beginnings must match exactly.
    """

    def __init__(self, terms: Iterable[Term], least: float = 0.0):
        self.terms, self.least = list(terms), least
        self.children: list[dict[str, int]] = [{}]
        self.depth, self.words, self.stems = [0], [-1], [-1]
        for number, term in enumerate(self.terms):
            node = 0
            for letter in term.text:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.depth.append(self.depth[node] + 1)
                    self.words.append(-1)
                    self.stems.append(-1)
                node = self.children[node][letter]
            (self.stems if term.stem else self.words)[node] = number
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.ends: list[int] = []
        self.wrong: list[int] = []
        self.passes: list[int] = []
        self.start = self._number({0: 0})

    def _number(self, reached: dict[int, int]) -> int:
        for node in [n for n, errors in reached.items() if not errors]:
            for child in self.children[node].values():
                reached.setdefault(child, 1)
        state = frozenset(reached.items())
        if state not in self.numbers:
            self.numbers[state] = len(self.states)
            self.states.append(state)
            self.steps.append({})
            right = next((n for n, errors in state if not errors), None)
            self.ends.append(-1 if right is None else self.words[right])
            self.passes.append(-1 if right is None else self.stems[right])
            self.wrong.append(max((self.words[n] for n, errors in state if errors and self.depth[n] >= TYPO_LETTERS and self.words[n] >= 0
                                   and self.terms[self.words[n]].weight >= self.least),
                                  key=lambda t: (self.terms[t].weight, t), default=-1))
        return self.numbers[state]

    def _step(self, number: int, letter: str) -> int:
        reached: dict[int, int] = {}
        for node, errors in self.states[number]:
            if letter in self.children[node]:
                child = self.children[node][letter]
                reached[child] = min(errors, reached.get(child, 1))
            if not errors:
                for other in (node, *self.children[node].values()):
                    reached.setdefault(other, 1)
        self.steps[number][letter] = found = self._number(reached)
        return found

    def _read(self, word: str) -> tuple[list[int], int]:
        """The terms that the word matches exactly, and the weightiest that it matches with an error, or -1."""
        state, found = self.start, []
        for letter in word:
            following = self.steps[state].get(letter)
            state = self._step(state, letter) if following is None else following
            if not self.states[state]:
                return found, -1
            if self.passes[state] >= 0:
                found.append(self.passes[state])
        if self.ends[state] >= 0:
            found.append(self.ends[state])
        return found, self.wrong[state]

    def exact(self, word: str) -> list[int]:
        """Numbers of the terms that the word matches without an error."""
        return self._read(word)[0]

    def match(self, word: str) -> dict[int, float]:
        """Numbers and weights of the terms that the word matches: exactly, or else one with an error."""
        found, wrong = self._read(word)
        if found or wrong < 0:
            return {n: self.terms[n].weight for n in found}
        return {wrong: TYPO * self.terms[wrong].weight}

    def weight(self, word: str) -> float:
        """The weights of all terms that the word matches, or 0."""
        return sum(self.match(word).values())


class Scorer:
    """Scores texts from 0 to 1; 0.5 and more speaks for toxicity."""

    def __init__(self, lexicon: Lexicon):
        self.matcher, self.prior = Matcher(lexicon.terms, -lexicon.prior), lexicon.prior
        self.ordinary = lexicon.ordinary
        self.harmless = set(self.ordinary)

    def _match(self, word: str) -> dict[int, float]:
        """The terms of a word, or of its runs of letters if these weigh more."""
        found = {} if word in self.ordinary else self.matcher.match(word)
        if not word.isalpha():
            parts: dict[int, float] = {}
            for part in set(LETTERS.findall(word)) - self.ordinary:
                for term, weight in self.matcher.match(part).items():
                    parts[term] = max(weight, parts.get(term, 0.0))
            found = max(found, parts, key=lambda f: sum(f.values()))
        return found

    def score(self, text: str) -> float:
        """Prior odds and the weight of each distinct term found, in the context where it weighs most."""
        lower = text.lower()
        hits = {}
        for word in set(WORD.findall(lower)):
            if word in self.harmless and word.isalpha():
                continue
            terms = self._match(word)
            if terms:
                hits[word] = terms
            elif word.isalpha():
                self.harmless.add(word)
        if len(self.harmless) > REMEMBERED:
            self.harmless = set(self.ordinary)
        found: dict[int, float] = {}
        if hits:
            for match in WORD.finditer(lower):
                terms = hits.get(match[0])
                if terms and any(found.get(t, 0.0) < ADDRESSED * w for t, w in terms.items()):
                    share = in_context(lower, match.start(), match.end())
                    for term, weight in terms.items():
                        found[term] = max(found.get(term, 0.0), share * weight)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.prior + sum(found.values())))))


def in_context(text: str, start: int, end: int) -> float:
    """Less than 1 where a word is quoted or reported, more where somebody is addressed."""
    before, after = text[max(0, start - WINDOW):start], text[end:end + WINDOW]
    if REPORTING.search(before) or QUOTE_BEFORE.search(before) and QUOTE_AFTER.search(after):
        return QUOTED
    return ADDRESSED if ADDRESS.search(before) or ADDRESS.search(after) else 1.0


def toxicity(text: Column | str, lexicon: Lexicon) -> Column:
    """A text's score from 0 to 1. Null counts as empty and, like any text without a term, gives the share of toxic ones among such texts."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(lexicon)
        for texts in batches:
            yield texts.map(scorer.score).astype("float64")

    return score(whole_text(text))


def held_out(doc_id: Column | str) -> Column:
    """Whether a document belongs to the fifth that no lexicon is learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % 5 == 0, F.lit(False))


def corpus_lexicon(spark: SparkSession, folder: str, docs: DataFrame) -> Lexicon:
    """The lexicon learned from labelled documents that are not held out.

    Their ids are drawn from the labels alone, so that only their texts are
    fetched; twice as many as needed, as some may have no text.
    """
    labels = read_table(spark, folder, "labels").where(~held_out("doc_id") & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    drawn = stored(labels.orderBy(F.xxhash64("doc_id")).limit(2 * LABELLED_ROWS), "labelled-ids")
    return learn_lexicon(stored(docs.select("doc_id", "text").where("text IS NOT NULL").join(drawn, "doc_id"), "labelled-texts"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document of the corpus."""
    docs = read_table(spark, folder, "documents")
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity("text", corpus_lexicon(spark, folder, docs)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
