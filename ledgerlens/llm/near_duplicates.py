"""Near-duplicate detection: SetSketch registers propose pairs of texts, full shingle sets confirm them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected
from ledgerlens.session import stored
from ledgerlens.sources.tables import read_table

REGISTERS, BANDS, BAND = 512, 36, 7
BASE, RATE = 1.1, 20.0
CROWD = 1024
_ORDER = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.random.default_rng(5).integers(0, 2**63, REGISTERS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word sequences.

    Words are runs without ASCII white space, with A-Z in lower case. A text
    with fewer words is one sequence; a text without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    span = min(words, len(found))
    runs = np.full(len(found) - span + 1, span, np.uint64)
    for i in range(span):
        runs = runs * _ORDER + hashed[i:len(hashed) - span + 1 + i]
    return np.unique(runs)


def registers(hashes: np.ndarray) -> np.ndarray:
    """A SetSketch: per register the least of exponential values drawn from the hashes, cut to a power of BASE.

    Registers grow with the set, and the sketch of a union is the larger of
    the two at every place.
    """
    least = np.full(REGISTERS, 2**64 - 1, np.uint64)
    drawn = np.empty((min(len(hashes), 256), REGISTERS), np.uint64)
    for start in range(0, len(hashes), 256):
        part = hashes[start:start + 256]
        np.multiply(part[:, None], _FACTORS, out=drawn[:len(part)])
        np.minimum(least, drawn[:len(part)].min(axis=0), out=least)
    values = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64 * (1 - 2.0**-53)) / RATE
    return np.clip(np.floor(1 - np.log(values) / np.log(BASE)), 0, 255).astype(np.uint8)


def likely_similar(equal: np.ndarray, greater: np.ndarray, size: int, sizes: np.ndarray, level: float) -> np.ndarray:
    """Whether the most likely similarity of one set to others is at least ``level``.

    ``equal`` and ``greater`` count registers where the set's sketch equals or
    exceeds the other's. With both sizes known, the likelihood has one peak,
    which lies above ``level`` when it still rises there.
    """
    share = size / (size + sizes)
    mine, theirs = share - (1 - share) * level, (1 - share) - share * level
    possible = (mine > 0) & (theirs > 0)
    mine, theirs = np.where(possible, mine, 0.1), np.where(possible, theirs, 0.1)
    step = (BASE - 1) / BASE
    chance = lambda x: -np.log1p(-x * step) / np.log(BASE)
    slope = lambda x: step / (1 - x * step) / np.log(BASE)
    fall_mine, fall_theirs = (1 - share) * slope(mine), share * slope(theirs)
    same = np.maximum(1 - chance(mine) - chance(theirs), 1e-12)
    rises = (equal * (fall_mine + fall_theirs) / same - greater * fall_mine / chance(mine)
             - (REGISTERS - equal - greater) * fall_theirs / chance(theirs))
    return possible & (rises >= 0)


def _similar(sketches: np.ndarray, sizes: np.ndarray, sketch: np.ndarray, size: int, band: int, level: float) -> tuple[np.ndarray, np.ndarray]:
    """Which sketches look similar to one and share this band with it as their first, and the numbers of equal registers."""
    same = sketches == sketch
    equal = same.sum(axis=1)
    near = np.flatnonzero(likely_similar(equal, (sketches < sketch).sum(axis=1), size, sizes, level))
    earlier = same[near, :band * BAND].reshape(len(near), band, BAND).all(axis=2).any(axis=1)
    return near[~earlier], equal


def _between(sketches: np.ndarray, sizes: np.ndarray, groups: np.ndarray, band: int, level: float) -> Iterator[tuple[int, int]]:
    """Pairs of a crowd that look similar and belong to different groups."""
    for i in range(len(sketches) - 1):
        near, _ = _similar(sketches[i + 1:], sizes[i + 1:], sketches[i], sizes[i], band, level)
        near += i + 1
        yield from ((i, int(j)) for j in near[groups[near] != groups[i]])


def _forest(sketches: np.ndarray, sizes: np.ndarray, band: int, level: float) -> Iterator[tuple[int, int]]:
    """The most similar pairs that connect all texts of a crowd which look similar: at most one fewer than texts.

    Trees grow by the text most similar to any of theirs, so each text outside
    needs only its best link to them, whatever the number of similar pairs.
    """
    sketches, sizes, left = sketches.copy(), sizes.copy(), np.arange(len(sketches))
    best, link = np.zeros(len(left), np.int64), np.zeros(len(left), np.int64)
    chosen = 0
    for last in range(len(left) - 1, 0, -1):
        for values in (sketches, sizes, left, best, link):
            values[[chosen, last]] = values[[last, chosen]]
        near, equal = _similar(sketches[:last], sizes[:last], sketches[last], sizes[last], band, level)
        nearer = near[equal[near] > best[near]]
        best[nearer], link[nearer] = equal[nearer], left[last]
        chosen = int(best[:last].argmax())
        if best[chosen]:
            yield int(link[chosen]), int(left[chosen])


def _propose(batches: Iterator[pd.DataFrame], level: float) -> Iterator[pd.DataFrame]:
    """Pairs from crowds whose rows arrive one after another, ordered by crowd."""
    rest = None
    crowd = ["key", "part", "other"]

    def proposed(rows: pd.DataFrame) -> pd.DataFrame:
        sketches = np.frombuffer(b"".join(rows["registers"]), np.uint8).reshape(-1, REGISTERS)
        sizes, names, bands = rows["n_shingles"].to_numpy(), rows["content"].to_numpy(), rows["band"].to_numpy()
        groups = rows["component"].to_numpy() if "component" in rows else None
        keys = rows[crowd].to_numpy()
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(rows)]
        left, right = [], []
        for start, end in zip(cuts, cuts[1:]):
            if end - start > 1:
                own = slice(start, end)
                pairs = (_forest(sketches[own], sizes[own], bands[start], level) if groups is None
                         else _between(sketches[own], sizes[own], groups[own], bands[start], level))
                for i, j in pairs:
                    left.append(names[start + i])
                    right.append(names[start + j])
        return pd.DataFrame({"a": left, "b": right})

    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if len(rows):
            last = (rows[crowd] == rows[crowd].iloc[-1]).all(axis=1).to_numpy()
            yield proposed(rows[~last])
            rest = rows[last]
    if rest is not None:
        yield proposed(rest)


def _crowds(classes: DataFrame) -> DataFrame:
    """Texts that share a band of registers with others, one row per band and text.

    A crowd of more than CROWD texts is cut into parts, and every two parts
    meet in a task of their own, so no task holds more than two parts.
    """
    bands = [F.xxhash64(F.lit(i), F.substring("registers", BAND * i + 1, BAND)) for i in range(BANDS)]
    keys = classes.select("content", F.posexplode(F.array(*bands)).alias("band", "key"))
    shared = keys.groupBy("key").agg(F.ceil(F.count("*") / CROWD).cast("int").alias("parts"), F.count("*").alias("n")).where("n > 1")
    own = F.pmod(F.xxhash64("content"), F.col("parts")).cast("int")
    others = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda o: o != F.col("own")))
    met = (keys.join(shared.drop("n"), "key").withColumn("own", own).withColumn("met", F.explode(others))
           .select("content", "band", "key", F.least("own", "met").alias("part"), F.greatest("own", "met").alias("other")))
    return met.join(classes.select("content", "n_shingles", "registers"), "content")


def _pairs(crowds: DataFrame, level: float) -> DataFrame:
    crowd = ["key", "part", "other"]
    kind = "a binary, b binary"
    return (crowds.repartition(*crowd).sortWithinPartitions(*crowd)
            .mapInPandas(lambda batches: _propose(batches, level), kind))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets have an intersection of at least ``percent`` of the union."""
    both = (pairs.join(sets.select(F.col("content").alias("a"), F.col("hashes").alias("of_a")), "a")
            .join(sets.select(F.col("content").alias("b"), F.col("hashes").alias("of_b")), "b"))
    common = F.size(F.array_intersect("of_a", "of_b")).cast("long")
    return both.where(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b")


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of near copies: per row the id, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are linked when their sets of ``words``-word shingles have an
    intersection of at least ``percent`` of the union; ``component_id`` is the
    smallest id reachable over links, and that document is the one kept.
    Empty and null texts have no shingles and are linked with nothing.

    Texts with equal sets become one class. Classes that share a band of
    sketch registers meet, and a pair is looked at when its most likely
    similarity comes within four standard errors of the threshold. A pair that
    just reaches 80 % shares no band twice in ten thousand times, and one of
    85 % once in a million. Of each crowd, the most similar pairs that connect it are
    confirmed first. Then all remaining pairs between different groups are, so
    that large groups of copies never expand into all their pairs.

    Rows that share an id but not a text are compared as texts of their own.
    Of the input's columns only the id and the text are read.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    level = percent / 100 - 4 * (percent / 100 * (1 - percent / 100) / REGISTERS) ** 0.5

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            made = []
            for text in rows["text"]:
                hashes = shingle_hashes(text, words)
                made.append((len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), registers(hashes).tobytes()))
            yield pd.concat([rows[["id"]].reset_index(drop=True),
                             pd.DataFrame(made, columns=["n_shingles", "content", "registers"])], axis=1)

    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            sets = [shingle_hashes(text, words) for text in rows["text"]]
            yield pd.DataFrame({"content": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                                "hashes": [s.view(np.int64) for s in sets]})

    sketched = stored(docs.mapInPandas(sketch, f"id {kind}, n_shingles long, content binary, registers binary"), "sketches")
    classes = stored(sketched.where("n_shingles > 0").groupBy("content").agg(
        F.min("id").alias("least_id"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers")), "classes")
    crowds = stored(_crowds(classes), "crowds")
    first = stored(_pairs(crowds, level), "pairs")
    involved = first.select(F.explode(F.array("a", "b")).alias("content")).distinct()
    readers = classes.join(involved, "content").select(F.col("least_id").alias("id"))
    sets = stored(docs.join(readers, docs["id"].eqNullSafe(readers["id"]), "left_semi")
                  .mapInPandas(full_sets, "content binary, hashes array<long>").dropDuplicates(["content"]), "shingle-sets")
    links = stored(_confirmed(first, sets, percent), "links")
    groups = connected(links)
    named = lambda found: F.coalesce(found, F.col("content"))
    labelled = (crowds.join(involved, "content", "left_semi").join(groups.withColumnRenamed("node", "content"), "content", "left")
                .withColumn("component", named(F.col("component"))))
    more = stored(_confirmed(_pairs(labelled, level), sets, percent), "more-links")
    groups = connected(links.unionByName(more))
    members = classes.join(groups.withColumnRenamed("node", "content"), "content").select("content", "component", "least_id")
    least = members.groupBy("component").agg(F.min("least_id").alias("component_id"))
    linked = stored(members.join(least, "component").select("content", "component_id"), "linked")
    alone = classes.join(linked, "content", "left_anti").select("content", F.col("least_id").alias("component_id"))
    found = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return (sketched.select("id", "n_shingles", "content").join(linked.unionByName(alone), "content", "left")
            .select(F.col("id").alias(id_col), "n_shingles", found.alias("component_id"), F.col("id").eqNullSafe(found).alias("kept")))


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near copies: of each group the one with the smallest id stays.

    An id with several texts stays whole if any of them does.
    """
    found = near_copies(docs, words, percent, id_col, text_col)
    gone = found.groupBy(F.col(id_col).alias("gone")).agg(F.max("kept").alias("kept")).where(~F.col("kept")).select("gone")
    return docs.join(gone, docs[id_col].eqNullSafe(gone["gone"]), "left_anti")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_copies(read_table(spark, folder, "documents"), words=3, percent=85)
