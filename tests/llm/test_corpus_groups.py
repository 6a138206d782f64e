"""Operators across rows: copies, near copies, source mixing, archives, vector search, and the pipeline."""

import hashlib
import io
import os
import random
import re
import zipfile
from collections import Counter, defaultdict

import pytest

from ledgerlens.llm import components, exact_dedup, mixing, near_duplicates, vector_search, web_archive
from ledgerlens.session import work_dir

SCHEMA = "doc_id long, text string, source string, size long, kept string, component long"


def frame(spark, texts, sources=("a",)):
    return spark.createDataFrame([(i, t, sources[i % len(sources)], 1, "x", 7) for i, t in enumerate(texts)], SCHEMA)


TEXTS = ["a  b", "a\tb", None, "", " ", "a b ", "one", "one", " a b", "long " * 30_000]


def test_filter_grows_with_the_rows_up_to_its_bound():
    assert [exact_dedup.filter_size(n) for n in (0, 10_000, 10**6, 10**12)] == [1 << 16, 1 << 17, 1 << 23, 1 << 26]


@pytest.mark.parametrize("bits", [64, None])
def test_exact_copies(spark, bits):
    rows = exact_dedup.mark_repeats(frame(spark, TEXTS), filter_bits=bits).collect()
    one_spaced = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in enumerate(TEXTS)}
    assert len(rows) == len(TEXTS)
    for r in rows:
        same = [i for i, t in one_spaced.items() if t == one_spaced[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (min(same), len(same), r.doc_id == min(same))
        assert r.text_sha256 == hashlib.sha256(one_spaced[r.doc_id].encode()).hexdigest()


def test_empty_tables(spark):
    none = frame(spark, ["x"]).limit(0)
    assert exact_dedup.mark_repeats(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert near_duplicates.near_copies(none).count() == 0


def test_mix_meets_targets(spark):
    random.seed(3)
    texts = ["w " * random.randint(0, 60) for _ in range(3000)] + [None, ""]
    docs = frame(spark, texts, (None, "b", "c", "d", "d", "d"))
    mixed = mixing.mix_sources(docs).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in mixed:
        assert r.size == len((texts[r.doc_id] or "").split()) and r.taken <= 2 * r.size and (not r.size or r.taken % r.size == 0)
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(min(1.5, 2) * sum(sizes.values()))
    for source in sizes:
        assert target[source] <= 2 * sizes[source] + 1e-6
        assert abs(taken[source] - target[source]) <= 60
    weights = {"b": 3, "c": 1, "d": 2, None: 3}
    free = [s for s in sizes if target[s] < 2 * sizes[s] - 1]
    assert len({round(target[s] / weights[s], 3) for s in free}) == 1
    assert sorted(mixed, key=lambda r: r.doc_id) == sorted(mixing.mix_sources(docs.repartition(7)).collect(), key=lambda r: r.doc_id)
    assert mixing.repeat_taken(mixing.mix_sources(docs)).count() == sum(r.taken // r.size for r in mixed if r.size)


def groups_by_hand(texts, words, percent):
    sets = {}
    for i, text in texts.items():
        found = (text or "").lower().split()
        sets[i] = {tuple(found[j:j + words]) for j in range(max(1, len(found) - words + 1))} if found else set()
    name = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and name[a] != name[b]:
                old, new = max(name[a], name[b]), min(name[a], name[b])
                name = {i: new if n == old else n for i, n in name.items()}
    return {i: (len(sets[i]), name[i]) for i in texts}


@pytest.mark.parametrize("crowd", [1024, 20])
def test_near_copies_equal_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(near_duplicates, "CROWD", crowd)
    random.seed(8)
    base = [f"w{random.randint(0, 5000)}" for _ in range(120)]
    texts = [None, "", "one two", "ONE  two", "x", " ".join(base)]
    for edits in range(90):
        copy = list(base)
        for _ in range(edits % 9):
            copy[random.randrange(len(copy))] = f"v{random.randint(0, 10**6)}"
        texts.append(" ".join(copy))
    chain = base
    for _ in range(12):
        chain = chain[3:] + [f"c{random.randint(0, 10**6)}" for _ in range(3)]
        texts.append(" ".join(chain))
    expected = groups_by_hand(dict(enumerate(texts)), 3, 85)
    rows = near_duplicates.near_copies(frame(spark, texts), words=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    stay = near_duplicates.drop_near_copies(frame(spark, texts), words=3, percent=85)
    assert sorted(r.doc_id for r in stay.collect()) == sorted(i for i, (_, c) in expected.items() if i == c)


def test_sketches_merge():
    import numpy as np
    a, b = (np.unique(np.random.default_rng(s).integers(0, 2**63, 500, np.uint64)) for s in (1, 2))
    union = near_duplicates.registers(np.union1d(a, b))
    assert (union == np.maximum(near_duplicates.registers(a), near_duplicates.registers(b))).all()


def test_connected_components(spark):
    links = [(i, i + 1) for i in range(0, 30)] + [(50, 40), (40, 45), (60, 60), (None, 3)]
    found = {r.node: r.component for r in components.connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(31), 0), **dict.fromkeys((40, 45, 50), 40), 60: 60}


def test_archive_round_trip(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "READ_BYTES", 400)
    pages = [(1, "http://x.example/ä b", "<p>ü</p>"), (2, None, "same"), (5, "u\r\nInjected: 1", "same"), (4, "u", "same"),
             (7, "u", None), (8, "u", ""), (9, "u", "a\r\n\r\nb" * 1000), (9, "u", "other")]
    folder = work_dir(spark, "test-archive")
    packages = web_archive.write_packages(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    rows = web_archive.read_packages(packages, folder).collect()
    largest = defaultdict(int)
    for page, _, html in pages:
        largest[html or ""] = max(largest[html or ""], page)
    expected = sorted((page, "response" if largest[html or ""] == page else "revisit", len((html or "").encode()),
                       web_archive.payload_digest((html or "").encode())) for page, _, html in pages)
    assert sorted((r.page_id, r.record_type, r.payload_bytes, r.payload_digest) for r in rows) == expected
    payloads = Counter(bytes(r.payload).decode() for r in rows if r.payload is not None)
    assert payloads == Counter(h or "" for p, _, h in pages if largest[h or ""] == p)
    assert {(r.page_id, r.refers_to) for r in rows if r.refers_to} == {(2, 5), (4, 5), (7, 8)}


@pytest.mark.parametrize("large", [False, True])
def test_members_of_zip_packages(monkeypatch, large):
    if large:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 5)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        package.writestr("a/b.txt", "hello world")
        package.writestr("é", b"x" * 100, zipfile.ZIP_DEFLATED)
        package.comment = b"a comment"
    found = web_archive.members(file, len(file.getvalue()))
    assert [m.name for m in found] == ["a/b.txt", "é"] and [m.stored for m in found] == [True, False]
    assert file.getvalue()[found[0].start:][:found[0].size] == b"hello world"
    with pytest.raises(ValueError):
        web_archive.members(io.BytesIO(b"no package"), 10)


def test_shards_stay_when_files_are_split_anew(spark, monkeypatch):
    """The second search reads the vectors in other splits, as after the loss of an executor."""
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 100)
    store, setting = vector_search.stored, "spark.sql.files.maxPartitionBytes"

    def store_and_split(df, purpose):
        table = store(df, purpose)
        if purpose == "first-matches":
            spark.conf.set(setting, "1000")
        return table

    monkeypatch.setattr(vector_search, "stored", store_and_split)
    random.seed(5)
    vectors = {i: [random.gauss(0, 1) for _ in range(6)] for i in range(500)}
    table = spark.createDataFrame([*vectors.items()], "vec_id long, embedding array<double>").repartition(7)
    whole = {i: [int(1024 * x // 1) for x in v] for i, v in vectors.items()}
    try:
        rows = vector_search.top_matches(table.where("vec_id % 20 = 0"), table).collect()
    finally:
        spark.conf.unset(setting)
    for query in range(0, 500, 20):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)[:10]
        assert [(-r.score, r.vec_id) for r in sorted(rows, key=lambda r: r["rank"]) if r.query_id == query] == scores


def test_top_matches_equal_all_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 150)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 4)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 10)
    random.seed(1)
    vectors = {i: [random.gauss(0, 1) for _ in range(6)] for i in range(500)}
    vectors |= {i: [1.0] * 6 for i in range(500, 540)}
    bad = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, []), (None, [1.0] * 6)]
    table = spark.createDataFrame([*vectors.items(), *bad], "vec_id long, embedding array<double>")
    whole = {i: [int(1024 * x // 1) for x in v] for i, v in vectors.items()}
    got = defaultdict(list)
    for r in sorted(vector_search.top_matches(table.where("vec_id % 50 = 0"), table).collect(), key=lambda r: r["rank"]):
        got[r.query_id].append((-r.score, r.vec_id))
    assert got == {q: sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:10]
                   for q in range(0, 540, 50)}


def test_fewer_candidates_than_asked_for(spark):
    table = spark.createDataFrame([(100, [1.0, 2.0]), (1, [1.0, 0.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in vector_search.top_matches(table.where("vec_id = 100"), table).collect()] == [(100, 1, 1, 1024 * 1024)]


def test_pipeline_stages_keep_columns(spark):
    import corpus_pipeline
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
    tokens = corpus_pipeline.run(spark, folder).collect()
    assert tokens and all(r.ids[-1] == 2 and len(r.ids) == r.n_tokens for r in tokens)


def test_stages_keep_columns_with_any_name(spark):
    import corpus_pipeline
    names = ["kept", "size", "epochs", "target", "taken", "source_size", "keep_id"]
    rows = [(i, f"text {i % 3}", "web", *range(i, i + len(names))) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} long" for n in names))
    assert sorted(map(tuple, corpus_pipeline.drop_exact_copies(spark, docs, "").collect())) == rows[:3]
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns and set(map(tuple, mixed.collect())) <= set(rows)
    plain = docs.select("doc_id", "text", "source")
    assert corpus_pipeline.mix(spark, plain, "").columns == plain.columns
