"""SentencePiece encoding by backtracking, and decoding."""

from __future__ import annotations

import hashlib
import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import chain

import ahocorasick
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.text import whole_text
from ledgerlens.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
REMEMBERED = 200_000
TEXTS_AT_ONCE = 256


class PieceEncoder:
    """Encodes text exactly as merging the best-scored pair again and again would.

    A text has one segmentation in which no two neighbours would merge
    otherwise if they stood alone. It is found from the left: take the longest
    piece, check it against the piece before by merging the two anew, and go
    back to a shorter one when nothing fits; positions that failed are marked
    and never tried again. Words that no piece spans are encoded one by one
    and remembered, up to ``REMEMBERED`` of them.

    Made for models of type BPE with byte fallback whose only normalisation is
    to put a space before the text and to write spaces as U+2581.
    """

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib = self.library
        ordinary = [i for i in range(lib.vocab_size())
                    if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))]
        self.ids = {lib.id_to_piece(i): i for i in ordinary}
        self.scores = {lib.id_to_piece(i): lib.get_score(i) for i in ordinary}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.matches = ahocorasick.Automaton()
        for piece in self.ids:
            self.matches.add_word(piece, (len(piece) - 1, piece))
        self.matches.make_automaton()
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in self.ids), p[0])
                        for p in self.ids if len(p) > 1}
        self.chunks = _chunk_pattern(self.ids)
        self.plain = self.chunks is not None and not any("\n" in p for p in self.ids)
        self.fits: dict[tuple[str, str], bool] = {}
        self.words = _Remembered(self._word_ids)
        self.parts = _Remembered(self._part_ids)

    def encode(self, text: str) -> list[int]:
        """Ids of the text, without begin or end id."""
        if not text:
            return []
        if not self.plain or text[0] == " " or "  " in text:
            return self._marked_ids(SPACE + text.replace(" ", SPACE))
        self.words.trim()
        return list(chain.from_iterable(map(self.words.__getitem__, text.replace("\n", " \n").split(" "))))

    def _word_ids(self, word: str) -> list[int]:
        """Ids of a word and the one space before it, or of a line end and the word right after it.

        A word that is one part is remembered as a word only.
        """
        marked = word if word[:1] == "\n" else SPACE + word
        if len(self.chunks.findall(marked)) == 1:
            return self.parts.get(marked) or self._part_ids(marked)
        return self._marked_ids(marked)

    def _marked_ids(self, marked: str) -> list[int]:
        if self.chunks is None:
            return self._part_ids(marked)
        self.parts.trim()
        return list(chain.from_iterable(map(self.parts.__getitem__, self.chunks.findall(marked))))

    def _part_ids(self, part: str) -> list[int]:
        ids: list[int] = []
        for piece in self.pieces(part):
            known = self.ids.get(piece)
            ids += [known] if known is not None else [self.bytes[b] for b in piece.encode("utf-8")]
        return ids

    def forget(self) -> None:
        """Free the memory of all remembered words; the vocabulary stays."""
        for remembered in (self.words, self.parts, self.fits):
            remembered.clear()

    def decode(self, ids: list[int]) -> str:
        return self.library.decode(ids)

    def pieces(self, chunk: str) -> list[str]:
        """The chunk's pieces; characters outside the vocabulary are pieces of their own."""
        longest = list(chunk)
        for end, (back, piece) in self.matches.iter(chunk):
            longest[end - back] = piece
        size, fits, shorter = len(chunk), self.fits, self.shorter
        failed = bytearray(size + 1)
        taken: list[str] = []
        at, before, piece = 0, "", longest[0]
        while at < size:
            while piece is not None:
                end = at + len(piece)
                if not failed[end]:
                    fit = fits.get((before, piece))
                    if self._fits(before, piece) if fit is None else fit:
                        break
                piece = shorter.get(piece)
            if piece is not None:
                taken.append(piece)
                at, before = end, piece
                piece = longest[at] if at < size else None
            else:
                failed[at] = 1
                last = taken.pop()
                at, before, piece = at - len(last), taken[-1] if taken else "", shorter.get(last)
        return taken

    def _fits(self, left: str, right: str) -> bool:
        pair = (left, right)
        if len(self.fits) >= REMEMBERED:
            self.fits.clear()
        self.fits[pair] = found = self._merged(left + right) == [p for p in pair if p]
        return found

    def _merged(self, text: str) -> list[str]:
        parts, scores = list(text), self.scores
        while True:
            best, where = None, -1
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, where = score, i
            if best is None:
                return parts
            parts[where:where + 2] = [parts[where] + parts[where + 1]]


class _Remembered(dict):
    """Results by key, made when first asked for; ``trim`` starts anew when there are too many."""

    def __init__(self, make: Callable[[str], list[int]]):
        super().__init__()
        self.make = make

    def __missing__(self, key: str) -> list[int]:
        made = self.make(key)
        if len(key) <= 64:
            self[key] = made
        return made

    def trim(self) -> None:
        if len(self) > REMEMBERED:
            self.clear()


def _chunk_pattern(pieces: dict[str, int]) -> re.Pattern | None:
    """Cuts text where no piece reaches across: before spaces, and around marks that never join letters.

    None if some piece reaches across a space.
    """
    marks = {c for p in pieces for c in p if unicodedata.category(c)[0] in "CNPSZ"} | {"\n"}
    marks -= {SPACE}
    joined = {pair for p in pieces for pair in zip(p, p[1:])}
    if any(b == SPACE != a for a, b in joined):
        return None
    while crossing := {m for a, b in joined if a != SPACE and (a in marks) != (b in marks) for m in (a, b) if m in marks}:
        marks -= crossing
    inside = re.escape("".join(sorted(marks)))
    if not inside:
        return re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
    return re.compile(f"{SPACE}*(?:[^{SPACE}{inside}]+|[{inside}]+)|{SPACE}+")


def model_bytes(path: str | None = None) -> bytes:
    """A model file's content; without a path, the default model in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


_encoders: dict[bytes, PieceEncoder] = {}


def encoder_for(model: bytes) -> PieceEncoder:
    """This process's encoder for a model, so that later tasks need not build its vocabulary anew."""
    key = hashlib.sha256(model).digest()
    if key not in _encoders:
        _encoders[key] = PieceEncoder(model)
    return _encoders[key]


@contextmanager
def task_encoder(model: bytes) -> Iterator[PieceEncoder]:
    """An encoder that forgets its words when the task ends, as the process goes on to run tasks of other jobs."""
    encoder = encoder_for(model)
    try:
        yield encoder
    finally:
        encoder.forget()
        pa.default_memory_pool().release_unused()


def encode_text(text: Column | str, model: bytes) -> Column:
    """Ids of a text with the end id last, as an array. Null counts as empty and gives the end id alone.

    Texts are taken from Spark's batches, and ids go back, a few at a time, as both take far more memory in Python than there.
    """
    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with task_encoder(model) as encoder:
            end = [encoder.library.eos_id()]
            for texts in batches:
                for start in range(0, len(texts), TEXTS_AT_ONCE):
                    some = texts.slice(start, TEXTS_AT_ONCE).to_pylist()
                    yield pa.array([encoder.encode(t) + end for t in some], pa.list_(pa.int32()))

    return encode(whole_text(text))


def token_digests(text: Column | str, model: bytes) -> Column:
    """Number of ids and digests of ids and decoded text, as a struct, without sending the ids back to Spark."""
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        with task_encoder(model) as encoder:
            end = [encoder.library.eos_id()]
            names = [str(i) for i in range(encoder.library.vocab_size())]
            for texts in batches:
                rows = []
                for text in texts:
                    ids = encoder.encode(text) + end
                    rows.append((len(ids), hashlib.sha256(" ".join(map(names.__getitem__, ids)).encode()).hexdigest(),
                                 hashlib.sha256(encoder.decode(ids).encode("utf-8")).hexdigest()))
                yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(whole_text(text))


def tokenized(docs: DataFrame, model: bytes) -> DataFrame:
    """Token count and digests of each document."""
    return docs.select("doc_id", token_digests("text", model).alias("tokens")).select("doc_id", "tokens.*")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes and decodes every document of the corpus."""
    return tokenized(read_table(spark, folder, "documents"), model_bytes())
