"""The Merkle manifest against trees built in plain Python."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.merkle_manifest import folded, leaf, manifest, siblings


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree(nodes):
    """The root over the nodes, and per node the digests beside its way up."""
    ways, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, joined = [], []
        for start in range(0, len(nodes), 8):
            run, members = nodes[start:start + 8], groups[start:start + 8]
            for place, leaves in enumerate(members):
                for i in leaves:
                    ways[i] += run[:place] + run[place + 1:]
            above.append(sha(*run))
            joined.append([i for leaves in members for i in leaves])
        nodes, groups = above, joined
    return nodes[0], ways


def expected(rows):
    """(id, leaf, subroot, root, proof digest) of rows (id, lang, text)."""
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {}
    for ident, lang, text in rows:
        leaves.setdefault(lang, []).append((ident, sha(field(ident), field(lang), field(text))))
    langs = sorted(leaves, key=lambda l: (l is not None, (l or "").encode()))
    subs = {l: tree([d for _, d in sorted(leaves[l])]) for l in langs}
    root, tops = tree([subs[l][0] for l in langs])
    return sorted((ident, digest, subs[l][0], root, sha(*way, *top)) for l, top in zip(langs, tops)
                  for (ident, digest), way in zip(sorted(leaves[l]), subs[l][1]))


def made_up_documents(count, langs):
    return [(i * 3, langs[zlib.crc32(str(i).encode()) % len(langs)], None if i % 7 == 0 else f"Téxt {i} " * (i % 4)) for i in range(count)]


@pytest.mark.parametrize("count, langs, levels", [(1500, ["en", "en", "en", "", None, "zß"], 1), (700, ["en"], 2), (9, ["en", "de", None], 3),
                                                   (1, ["en"], 3), (40, [f"l{i}" for i in range(11)], 1)])
def test_manifest_equals_plain_trees(spark, count, langs, levels):
    rows = made_up_documents(count, langs)
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("leaf", leaf("doc_id", "lang", "text"))
    found = manifest(docs.drop("text"), "leaf", "lang", "doc_id", levels)
    assert found.where(folded("leaf", "proof") != F.col("root")).isEmpty()
    got = found.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings("proof"), 256)).collect()
    assert sorted(tuple(r) for r in got) == expected(rows)


def test_repeated_rows_clashing_names_and_empty_tables(spark):
    rows = [(1, "en", "a"), (1, "en", "a"), (None, "en", "b"), (2, None, None)]
    docs = (spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("leaf", leaf("doc_id", "lang", "text"))
            .withColumns({"part": F.lit("x"), "block": F.lit(5), "place": F.lit(6), "root": F.lit("old")}))
    found = manifest(docs, "leaf", "lang", "doc_id")
    assert found.count() == 4 and found.where((folded("leaf", "proof") != F.col("root")) | (F.col("part") != "x") | (F.col("root") == "old")).isEmpty()
    changed = found.withColumn("leaf", leaf("doc_id", "lang", F.concat("text", F.lit("!"))))
    assert changed.where(folded("leaf", "proof") != F.col("root")).count() == 3
    assert manifest(docs.limit(0), "leaf", "lang", "doc_id").count() == 0
