"""The corpus pipeline: from raw documents to a mix of token sequences for training."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.exact_dedup import mark_repeats
from ledgerlens.llm.mixing import mix_sources, repeat_taken
from ledgerlens.llm.near_duplicates import drop_near_copies
from ledgerlens.llm.sentencepiece_bpe import encode_text, model_bytes
from ledgerlens.llm.toxicity import corpus_lexicon, toxicity
from ledgerlens.session import stored
from ledgerlens.sources.tables import read_table


READ = ("doc_id", "text", "source")


def with_others(step: Callable[[DataFrame], DataFrame], docs: DataFrame) -> DataFrame:
    """Apply a step that adds columns; those it does not read travel in one struct, so that no name can clash."""
    others = [c for c in docs.columns if c not in READ]
    if not others:
        return step(docs).select(docs.columns)
    done = step(docs.select(*READ, F.struct(*others).alias("others")))
    return done.select(*[F.col(c) if c in READ else F.col("others").getField(c).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below 0.5 for toxicity; empty texts stay."""
    return docs.where(toxicity("text", corpus_lexicon(spark, folder, docs)) < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, apart from white space: the one with the smallest id."""
    return with_others(lambda rows: mark_repeats(rows).where("kept"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of texts that share four fifths of their five-word sequences."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources in their target weights; a document comes as often as the mix takes it."""
    return with_others(lambda rows: repeat_taken(mix_sources(rows)), docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document of the mix, the end id last."""
    ids = encode_text("text", model_bytes())
    return docs.select("doc_id", "source", ids.alias("ids")).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_duplicates),
    ("source mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each stage's result is stored before the next one reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
