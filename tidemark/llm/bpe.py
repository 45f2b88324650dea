"""Encode texts with a byte-pair vocabulary that marks word ends, by dynamic programming over prefixes, and decode them."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read

#: Added to the last byte of a word: bytes that end a word are symbols of their own.
END = 256

#: How texts are cut into words after normalisation: contractions, letters, single digits, other signs.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"


def _bytes_by_sign() -> dict[str, int]:
    """The byte that each sign of a vocabulary file stands for: printable ones stand for themselves, the others follow from sign 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordEncoder(dict):
    """Ids of words, worked out when a word is first asked for; the dictionary keeps up to ``keep`` of them.

    A token is the last one of a prefix exactly if it fits behind the last token of what precedes it, so each prefix has
    one last token, and following these back from the end of a word gives its ids.
    """

    def __init__(self, path: str, keep: int = 400_000) -> None:
        import ahocorasick
        import regex
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.keep, self.tokenizer = keep, Tokenizer.from_file(path)
        model, signs = spec["model"], _bytes_by_sign()
        suffix, vocab = model["end_of_word_suffix"], model["vocab"]
        #: By the rank of its merge, each token's two halves; tokens of one symbol have rank -1 and no halves.
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merged = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.halves = {vocab[a + b]: (rank, vocab[a], vocab[b]) for rank, (a, b) in enumerate(pairs)}
        self.fits = cache(self._fits)
        self.matches = ahocorasick.Automaton()
        for token, i in vocab.items():
            ends = token.endswith(suffix) and token != suffix
            symbols = [signs[c] for c in (token[: -len(suffix)] if ends else token)]
            symbols[-1] += END * ends
            if i not in self.halves or self._fits(*self.halves[i][1:], self.halves[i][0]):
                self.matches.add_word("".join(map(chr, symbols)), (len(symbols), i))
        self.matches.make_automaton()
        self.special = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in spec["added_tokens"]}
        self.cut = regex.compile("|".join(map(regex.escape, self.special)) or "(?!)")
        self.split, self.same, self.other = regex.compile(SPLIT), set(), set()

    def _fits(self, left: int, right: int, until: int | None = None) -> bool:
        """Whether two neighbouring tokens both stay as they are: no merge across their border comes before those that made them.

        From the finished tokens back in time, the later of the two merges next to the border is undone in turn.
        Merges of one rank run from left to right.  ``until`` is the rank at which both may merge with each other.
        """
        before = (len(self.merged) if until is None else until, 0)
        while True:
            if (self.merged.get((left, right), len(self.merged)), 1) < before:
                return False
            made_left, made_right = self.halves.get(left, (-1,)), self.halves.get(right, (-1,))
            if made_left[0] == made_right[0] == -1:
                return True
            if made_left[0] > made_right[0]:
                before, left = (made_left[0], 0), made_left[2]
            else:
                before, right = (made_right[0], 2), made_right[1]

    def __missing__(self, word: str) -> bytes:
        symbols = word.encode().decode("latin-1")
        symbols = symbols[:-1] + chr(ord(symbols[-1]) + END)
        last, size, fits = [-1] * (len(symbols) + 1), [0] * (len(symbols) + 1), self.fits
        for end, (length, token) in self.matches.iter(symbols):
            if last[end + 1] < 0 and (length == end + 1 or fits(last[end + 1 - length], token)):
                last[end + 1], size[end + 1] = token, length
        ids, at = [], len(symbols)
        while at:
            ids.append(last[at])
            at -= size[at]
        out = np.array(ids[::-1], "<u4").tobytes()
        if len(word) <= 64:
            if len(self) >= self.keep:
                self.clear()
            self[word] = out
        return out

    def words(self, text: str) -> list[str]:
        """The words of a text without special tokens, normalised as the vocabulary file says."""
        text = text.lower() if text.isascii() else self.tokenizer.normalizer.normalize_str(text)
        for sign in set(text) - self.same - self.other:
            # Unicode versions differ in what they count as letters and numbers.
            probe = f"a{sign}1{sign}."
            spans = [span for _, span in self.tokenizer.pre_tokenizer.pre_tokenize_str(probe)]
            (self.same if spans == [m.span() for m in self.split.finditer(probe)] else self.other).add(sign)
        if self.other and not self.other.isdisjoint(text):
            return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return self.split.findall(text)

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit numbers."""
        out, start = [], 0
        for special in self.cut.finditer(text):
            out += [*map(self.__getitem__, self.words(text[start : special.start()])), self.special[special[0]]]
            start = special.end()
        return b"".join([*out, *map(self.__getitem__, self.words(text[start:]))])

    def decode(self, ids: bytes) -> str:
        return self.tokenizer.decode(np.frombuffer(ids, "<u4").tolist(), skip_special_tokens=False)


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a worker process."""
    return WordEncoder(path)


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The ids of every text, and the text that they decode to: doc_id, ids (little-endian 32-bit numbers) and decoded.

    ``docs`` has doc_id (an integer) and text; other columns are ignored.  A null or empty text has no ids and decodes to an empty one.
    Every row gives one row, also if ids or texts repeat or are null.  ``tokenizer`` is the path of a JSON vocabulary that every executor
    can read: byte-pair merges with a suffix for word ends, over words cut as ``SPLIT`` says.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_encoder(tokenizer)
        for batch in batches:
            # A few texts at a time, so that the longest ones don't pile up.
            for part in (batch.slice(i, 256) for i in range(0, len(batch), 256)):
                ids = [words.encode(text.as_py() or "") for text in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary()), pa.array(map(words.decode, ids), pa.string())], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids binary, decoded string")


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's ids and decoded text.  The folder of the vocabulary defaults to the variable TOKENIZER_DIR."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode(read(spark, tables_dir, "documents"), tokenizer).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
