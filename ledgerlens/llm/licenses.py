"""License scan: an Aho-Corasick automaton finds notices, a shunting-yard parser reads identifier tags."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.text import whole_text
from ledgerlens.sources.tables import read_table

# Words of a notice and the label they stand for. Only places of the first three are counted.
COUNTED = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
NOTICES = {
    "bsd license": "bsd", "isc license": "isc", "zlib license": "zlib", "boost software license": "bsl",
    "artistic license": "artistic", "mozilla public license": "mpl", "eclipse public license": "epl",
    "european union public licence": "eupl", "common development and distribution license": "cddl",
    "sil open font license": "ofl", "open database license": "odbl", "free documentation license": "gfdl",
    "server side public license": "sspl", "business source license": "busl",
    "creative commons": "cc", "cc0": "cc0", "cc by": "cc-by", "cc by sa": "cc-by-sa", "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc", "cc by nc nd": "cc-by-nc", "cc by nd": "cc-by-nd",
    "public domain": "public-domain", "all rights reserved": "proprietary",
}
GRANTS = ("licensed under", "released under", "distributed under", "under the terms of")

# License families: identifiers without version and variant. Texts under the first may be reused freely;
# the others ask for the same license, or forbid changes or commercial use.
FREE = set("""0bsd afl antlr-pd apache artistic beerware blueoak boehm-gc bsd bsl bzip2 cc-by cc-pddc cc0 cnri-python curl
    ecl efl fsfap fsful ftl hpnd icu ijg info-zip intel isc jpnic json libpng libtiff mit mit-0 mulanpsl naist ncsa ntp odc-by
    ofl ogc oldap openssl pddl php postgresql psf public-domain python ruby sgi-b smlnj spencer tcl tcp-wrappers unicode unicode-dfs
    unicode-tou unlicense upl vim w3c wtfpl x11 xnet zend zlib zpl""".split())
BOUND = set("""agpl apsl busl cc-by-nc cc-by-nd cc-by-sa cddl cecill cpal cpl epl erlpl eupl gfdl gpl ipl lgpl lppl mpl ms-pl
    ms-rl npl odbl osl qpl rpl rpsl sissl sleepycat spl sspl watcom""".split())
SHARED_LABELS = {"lgpl": "gpl", "agpl": "gpl", "mit-0": "mit", "0bsd": "bsd"}
# Exceptions that let other works use a text are named so, with these besides.
EXCEPTIONS = ("linux-syscall-note", "shl-2.0", "shl-2.1")
BINDS = {"or": 1, "and": 2, "with": 3}

TAG = re.compile(r"SPDX-License-Identifier:", re.IGNORECASE)
TOKEN = re.compile(r"[()\r\n]|[A-Za-z0-9.+-]+")

# One byte each: A-Z in lower case, other ASCII but digits and letters as a space.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

SCAN = ("n_words long, n_base long, first_word long, last_word long, base_labels string, "
        "labels string, score double, reusable boolean")


def read_identifier(word: str) -> tuple[str, bool]:
    """Label and reusability of a license identifier in lower case, such as ``gpl-2.0-or-later`` or ``licenseref-own``.

    Identifiers of no known family have the label ``other``; a word without a digit
    or hyphen that is none is a KeyError.
    """
    family = word.rstrip("+")
    while family and family not in FREE and family not in BOUND:
        family = family.rpartition("-")[0]
    if not family and not re.search("[0-9-]", word):
        raise KeyError(word)
    return SHARED_LABELS.get(family, family or "other"), family in FREE


def read_expression(text: str, start: int = 0) -> tuple[set[str], bool] | None:
    """Labels and reusability of an expression such as ``(MIT OR GPL-2.0) AND BSD-3-Clause``.

    ``with`` binds tightest, then ``and``, then ``or``. A known exception added by
    ``with`` makes a license reusable. The expression begins at ``start`` and ends with
    its line or before the first word that cannot continue it; without a valid expression the result is None.
    """
    output: list[tuple[set[str], bool]] = []
    waiting: list[str] = []

    def apply(operator: str) -> None:
        right, left = output.pop(), output.pop()
        free = {"or": left[1] or right[1], "and": left[1] and right[1], "with": left[1] or right[1]}[operator]
        output.append((left[0] | right[0], free))

    operand_next = True
    try:
        for match in TOKEN.finditer(text, start):
            token = match[0]
            word = token.lower()
            if token in "\r\n":
                break
            if operand_next and token == "(":
                waiting.append(token)
            elif operand_next and token != ")" and word not in BINDS:
                if waiting and waiting[-1] == "with":
                    output.append((set(), "-exception" in word or word in EXCEPTIONS))
                else:
                    label, free = read_identifier(word)
                    output.append(({label}, free))
                operand_next = False
            elif not operand_next and token == ")" and "(" in waiting:
                while (top := waiting.pop()) != "(":
                    apply(top)
            elif not operand_next and word in BINDS:
                while waiting and waiting[-1] != "(" and BINDS[waiting[-1]] >= BINDS[word]:
                    apply(waiting.pop())
                waiting.append(word)
                operand_next = True
            else:
                break
        while waiting:
            apply(waiting.pop())
    except (IndexError, KeyError):
        return None
    return output[0] if len(output) == 1 else None


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in (COUNTED | NOTICES | dict.fromkeys(GRANTS, "")).items():
        found.add_word(f" {phrase} ", (phrase, label))
    found.make_automaton()
    return found


def scan_text(text: str, automaton: ahocorasick.Automaton) -> tuple:
    words = text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split(b" ")
    words = [w for w in words if w]
    line = f" {b' '.join(words).decode('utf-8', 'surrogatepass')} "
    starts, base, notices, granted = [], set(), {}, False
    place = counted = 0
    for end, (phrase, label) in automaton.iter(line):
        if phrase in COUNTED:
            start = end - len(phrase) - 1
            place += line.count(" ", counted, start) if start >= counted else -line.count(" ", start, counted)
            counted = start
            starts.append(place)
            base.add(label)
        granted |= not label
        if label:
            notices[end - len(phrase)] = label  # of notices that begin together, the longest comes last
    tags = [e for m in TAG.finditer(text) if (e := read_expression(text, m.end()))] if ":" in text else []
    labels = base.union(notices.values(), *(t[0] for t in tags))
    score = 1.0 if tags else (0.9 if granted else 0.6) if labels else 0.0
    free = all(t[1] for t in tags) if tags else bool(labels) and labels <= FREE
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), score, free)


def _scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    automaton = _automaton()
    names = [c.split()[0] for c in SCAN.split(", ")]
    for texts in batches:
        out = pd.DataFrame([scan_text(t, automaton) for t in texts], columns=names)
        yield out.astype({"first_word": "Int64", "last_word": "Int64"})


def license_scan(text: Column | str) -> Column:
    """What a text says about its license, as a struct.

    ``n_words`` counts runs of ASCII digits, letters and non-ASCII characters.
    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the
    places of the counted phrases, which may be parted by punctuation and line
    ends. ``labels`` adds other notices and the identifiers of license tags.
    ``score`` is 1 with a readable tag, 0.9 for a notice beside words that grant
    a license, 0.6 for a mere mention and 0 for none. ``reusable`` tells whether
    every tag, or else every label, allows free reuse. Null counts as empty.
    """
    return F.pandas_udf(_scan, SCAN)(whole_text(text))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of every document of the corpus."""
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", license_scan("text").alias("found")).select("doc_id", "found.*")
