"""Operators on single texts and pages: licenses, personal data, main text, tokens, toxicity."""

import hashlib
import os
import re

import pandas as pd
import pytest
import sentencepiece

from ledgerlens.llm import licenses, main_text, personal_data, sentencepiece_bpe, toxicity

SCHEMA = "doc_id long, text string, spans string, score double, source string"

# Texts made up for these tests; the addresses, numbers and insults belong to nobody.
TEXTS = [
    None, "", " \n ", "MIT\nLicense, and the Apache-License! mit license", "mit licensed", "general public license " * 3,
    "Mail a.b@x.example.com, x@y@z.org or bad@host; ip 10.0.0.1.2.3.4 999.1.1.1 1.2.3",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 41111111111111111111111 and +49 (30) 1234-5678. +1 2 +1234567",
    "naïve ☃ 😀 café@example.com x" + "9" * 30, "word " * 30_000, "1.2.3.4" * 50, "a@b.c" * 40, "\u0000 tab\tand\r\nline",
    "SPDX-License-Identifier: (MIT OR GPL-2.0) AND BSD-3-Clause",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "old", 0.5, "s") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


def sample_texts():
    import duckdb
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    return duckdb.sql(f"SELECT doc_id, text FROM '{folder}/documents.parquet'").fetchall()


def base_spans(text):
    """Spans by the plain patterns, as kind:start:end."""
    def luhn(digits):
        return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(re.sub(r"\D", "", m)) <= 19 and luhn(re.sub(r"\D", "", m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub(r"\D", "", m)) <= 15),
    }
    return [f"{kind}:{m.start()}:{m.end()}" for kind, (pattern, check) in kinds.items()
            for m in re.finditer(pattern, text) if check(m[0])]


def test_personal_data_equals_plain_patterns(spark, docs):
    sample = spark.createDataFrame(sample_texts(), "doc_id long, text string")
    for frame in (docs, sample):
        found = personal_data.find_personal_data(frame, into="spans")
        for row in found.collect():
            got = [f"{s.kind}:{s.start}:{s.end}" for s in row.spans if s.kind in personal_data.COUNTED]
            assert got == base_spans(row.text or ""), row.doc_id
            assert all(row.text[s.start:s.end] == s.value for s in row.spans)


def test_checksums_confirm_account_numbers(spark):
    # Published example account numbers, the second with a wrong check digit.
    text = "Transfer to DE89 3704 0044 0532 0130 00 or GB83 WEST 1234 5698 7654 32"
    spans = personal_data.find_personal_data(spark.createDataFrame([(text,)], "text string")).first().personal_data
    assert [s.value for s in spans if s.kind == "iban"] == ["DE89 3704 0044 0532 0130 00"]


def test_context_of_listed_numbers(spark):
    # Made-up numbers in the form of national ids.
    texts = ["SSN: 219-09-9998, 219-09-9997", "219-09-9998 (SSN)", "SSN\n" + "219-09-9998\n" * 9, "Part 219-09-9998, 219-09-9997",
             "SSN 219-09-9998. Of the many parts that were sold here last year, the best was 219-09-9997"]
    rows = personal_data.find_personal_data(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")).collect()
    found = {r.i: sum(s.kind == "national_id" for s in r.personal_data) for r in rows}
    assert found == {0: 2, 1: 1, 2: 9, 3: 0, 4: 1}


def test_license_places_equal_a_word_by_word_search(docs):
    def expected(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        hits = sorted((i, label) for phrase, label in licenses.COUNTED.items() for i in range(len(words))
                      if words[i:i + len(phrase.split())] == phrase.split())
        starts = [i for i, _ in hits]
        return (len(words), len(hits), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in hits})))

    for row in docs.select("doc_id", "text", licenses.license_scan("text").alias("f")).collect():
        assert tuple(row.f)[:5] == expected(row.text), row.doc_id
        assert 0 <= row.f.score <= 1


@pytest.mark.parametrize("expression, labels, free", [
    ("MIT OR GPL-2.0", {"mit", "gpl"}, True), ("MIT AND GPL-2.0", {"mit", "gpl"}, False),
    ("GPL-2.0 WITH Classpath-exception-2.0 AND MIT", {"gpl", "mit"}, True),
    ("(MIT OR GPL-2.0) AND AGPL-3.0", {"mit", "gpl"}, False), ("Zlib OR GPL-2.0-or-later", {"zlib", "gpl"}, True),
    ("GPL-3.0+ WITH nothing", {"gpl"}, False), ("CC-BY-NC-SA-4.0", {"cc-by-nc"}, False), ("BSD-3-Clause", {"bsd"}, True),
    ("LicenseRef-own AND MIT", {"other", "mit"}, False), ("mitre-1.0", {"other"}, False)])
def test_license_expressions(expression, labels, free):
    assert licenses.read_expression(expression) == (labels, free)


def test_unreadable_license_expressions():
    assert licenses.read_expression("AND MIT") is None
    assert licenses.read_expression("(MIT") is None
    assert licenses.read_expression(" see the file LICENSE") is None


def test_the_longest_notice_counts():
    found = [licenses.scan_text(text, licenses._automaton())[5] for text in
             ("CC BY-SA 4.0", "cc-by", "CC BY-SA and CC BY", "GNU Affero General Public License", "see the MIT License")]
    assert found == ["cc-by-sa", "cc-by", "cc-by,cc-by-sa", "gpl", "mit"]


def test_long_license_tags_are_read_whole():
    tag = f"SPDX-License-Identifier: ({' AND '.join(['MIT'] * 200)}) AND GPL-2.0\nOR MIT"
    found = dict(zip((c.split()[0] for c in licenses.SCAN.split(", ")), licenses.scan_text(tag, licenses._automaton())))
    assert (found["labels"], found["score"], found["reusable"]) == ("gpl,mit", 1.0, False)


def test_tokens_equal_the_library_and_decode(docs):
    model = sentencepiece_bpe.model_bytes()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for row in docs.select("text", sentencepiece_bpe.encode_text("text", model).alias("ids"),
                           sentencepiece_bpe.token_digests("text", model).alias("d")).collect():
        ids = library.encode(row.text or "", add_eos=True)
        assert list(row.ids) == ids
        assert row.d.n_tokens == len(ids)
        assert row.d.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_no_words_stay_in_memory_after_encoding(spark):
    tasks = 4 * spark.sparkContext.defaultParallelism
    model = sentencepiece_bpe.model_bytes()
    texts = spark.range(0, 100 * tasks, 1, tasks).selectExpr("concat('word', id, ', next  ', id) AS text")

    def remembered(batches):
        for _ in batches:
            yield pd.DataFrame({"n": [sum(len(e.words) + len(e.parts) + len(e.fits) for e in sentencepiece_bpe._encoders.values())]})

    for encoded in (sentencepiece_bpe.encode_text("text", model), sentencepiece_bpe.token_digests("text", model)):
        assert texts.select(encoded.alias("ids")).where("ids IS NOT NULL").count() == 100 * tasks
        assert texts.mapInPandas(remembered, "n long").agg({"n": "max"}).first()[0] == 0


def test_tokens_of_sample_texts_equal_the_library():
    encoder = sentencepiece_bpe.encoder_for(sentencepiece_bpe.model_bytes())
    for doc_id, text in sample_texts():
        assert encoder.encode(text or "") == encoder.library.encode(text or ""), doc_id


PAGE = """<html><head><title>T</title></head><body class="has-sidebar"><header>Site name</header>
<ul class="menu"><li><a href="/">Home</a><li><a href="/x">News</a></ul><div id="cookie-notice">We use cookies</div>
<div class="text"><h1>A title &eacute;</h1><p>One, two,
   three<br>four<p>Fi<b>ve</b> six</p><ul><li>a<li>b</ul></div>
<div class="comments"><p>Long, long, long, long comment</p></div><form>Mail</form><footer>End</footer></body></html>"""


def test_main_text():
    assert main_text.main_text(PAGE) == "A title é One, two, three four Five six a b"
    assert main_text.main_text("<main><article><p>x</p><div class=ad>y</div><p>z") == "x z"
    assert main_text.main_text("text <!-- never closed <p>x</p>") == "text"
    assert main_text.main_text("<p>text &amp; more<a href='cut") == "text & more"
    assert main_text.main_text("") == main_text.main_text("<nav>only a menu</nav>") == ""


def test_comment_signs_in_scripts_and_attributes():
    for start in ('<script>var s="<!--";</script>', "<style>a{content:'<!--'}</style>", '<div title="<!--"></div>'):
        assert main_text.main_text(f"{start}<article><p>The story.</p></article>") == "The story."


def test_wrappers_named_like_side_parts_keep_the_article():
    story = "<p>One, two, three.</p><p>Four, five, six.</p>"
    for page in (f'<div class="content-sidebar-wrap"><main>{story}</main></div>', f'<form id="aspnetForm"><article>{story}</article></form>',
                 f'<form id="aspnetForm"><div>{story}</div></form>'):
        assert main_text.main_text(f"<body>{page}<div class=sidebar>Links</div></body>") == "One, two, three. Four, five, six."


def test_parts_beside_an_article_are_kept():
    page = "<main><h1>Title</h1><article><p>One, two, three.</p></article><div><article><p>Four.</p></article></div><p>End.</p></main>"
    assert main_text.main_text(page) == "Title One, two, three. Four. End."


def test_main_text_of_null_pages(spark):
    pages = spark.createDataFrame([(None,), ("",), ("<p>a</p>",)], "html string")
    assert [r[0] for r in pages.select(main_text.extract_main_text("html")).collect()] == ["", "", "a"]


# Mild insults, used only to test the scoring.
LEXICON = toxicity.Lexicon([toxicity.Term("moron", False, 9.0), toxicity.Term("idiot", False, 9.0), toxicity.Term("zork", True, 9.0)],
                           frozenset({"moon"}), -2.0)


def test_terms_match_with_one_typing_error():
    matcher = toxicity.Matcher(LEXICON.terms)
    assert matcher.weight("moron") == 9
    assert all(0 < matcher.weight(w) < 9 for w in ("mroron", "moro", "morxn", "xmoron", "oron"))
    assert all(not matcher.weight(w) for w in ("mo", "maran", "moronic", "zor", ""))
    assert matcher.weight("zorkish") == 9


def test_matching_equals_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
        return row[-1]

    matcher = toxicity.Matcher(LEXICON.terms[:2])
    letters = "mornidt"
    words = {"moron"[:i] + c + "moron"[j:] for i in range(6) for j in range(6) for c in ("", *letters)}
    for word in words:
        assert bool(matcher.weight(word)) == (min(distance(word, "moron"), distance(word, "idiot")) <= 1), word


def test_quotation_weighs_less_than_abuse():
    scorer = toxicity.Scorer(LEXICON)
    clean, quoted, abusive = (scorer.score(t) for t in ("A moon.", 'They read the entry "moron" aloud.', "you moron"))
    assert clean < quoted < abusive
    assert scorer.score("") == clean


def test_lexicon_is_learned_from_labels(spark):
    rows = [(i, f"common words here{' moron' if i % 4 == 0 else ''}", int(i % 4 == 0)) for i in range(400)]
    labelled = spark.createDataFrame([*rows, (999, None, 1), (998, "moron", None)], "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(labelled)
    assert "moron" in {t.text for t in lexicon.terms} and "common" not in {t.text for t in lexicon.terms}
    assert toxicity.learn_lexicon(labelled.limit(0)).terms == []
    scorer = toxicity.Scorer(lexicon)
    assert all(scorer.score(f"you {w}") >= 0.5 for w in ("moron", "morron", "m0ron", "mor@n"))
    assert scorer.score("you common words") < 0.5


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    languages = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").join(languages, "doc_id")
    rows = toxicity.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    right = sum(r.predicted == r.toxic for r in rows) / len(rows)
    assert right > 0.93
    assert sum(r.predicted and not r.toxic for r in rows) < 0.03 * len(rows)
    for lang in {r.lang for r in rows}:
        toxic, clean = ([r.predicted for r in rows if r.lang == lang and r.toxic == label] for label in (1, 0))
        assert sum(toxic) > 0.8 * len(toxic), lang
        assert sum(clean) < 0.05 * len(clean), lang


@pytest.mark.parametrize("name, stays", [("share-price", True), ("social-policy", True), ("related_work", True), ("menu-of-the-day", True),
                                         ("share-buttons", False), ("social", False), ("postComments", False), ("comment-list-2", False), ("widget related-posts", False)])
def test_names_that_only_sound_like_side_parts(name, stays):
    page = (f"<main><article><p>One long paragraph, with commas, about a matter.</p><div class='{name}'><p>A second one, which also belongs here.</p></div>"
            "<p>A third one, at the end.</p></article></main>")
    assert ("second" in main_text.main_text(page)) == stays


def test_text_spread_over_rows_and_nested_parts_is_kept():
    first, second = "<p>One, two, three, four, five.</p>", "<p>Six, seven, eight, nine, ten, eleven.</p>"
    whole = "One, two, three, four, five. Six, seven, eight, nine, ten, eleven."
    menu = "<div><a href=/>Home</a> <a href=/n>News</a></div>"
    for story in (f"<div class=row><div class=col>{first}</div></div><div class=row><div class=col>{second}</div></div>",
                  f"<div>{first}</div><div><div>{second}</div></div>"):
        assert main_text.main_text(f"<body>{menu}<div class=content>{story}</div></body>") == whole


def test_deep_pages_take_linear_time():
    import time
    start = time.perf_counter()
    assert main_text.main_text("<div>word, " * 10_000).count("word") == 10_000
    assert time.perf_counter() - start < 2


def test_many_matches_in_one_text(spark):
    text = " ".join(f"10.0.{i % 256}.{i % 199}" for i in range(100_000))
    found = personal_data.find_personal_data(spark.createDataFrame([(text,)], "text string")).first().personal_data
    assert [f"{s.kind}:{s.start}:{s.end}" for s in found] == base_spans(text)


def test_secrets(spark):
    # Made-up keys in the published forms.
    texts = {"AKIA" + "ABCDEFGHIJ234567": "access_key", 'token = "' + "0a1b2c3d" * 5 + '"': "secret", "commit " + "0a1b2c3d" * 5: None,
             "-----BEGIN RSA PRIVATE KEY-----": "access_key", "secret " + "internationalisation" * 3: None}
    rows = personal_data.find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r.text: next((s.kind for s in r.personal_data), None) for r in rows} == texts
