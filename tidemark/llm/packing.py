"""Pack tokenised documents into training sequences, in order, with little padding and few broken sentences."""

from __future__ import annotations

import base64
import os
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read


#: How byte-level BPE splits a text before merging: contractions, letters, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: The token between texts.  It takes the id after the last one of the file, also where a text spells it out.
BREAK = "<|endoftext|>"

#: White space of this length is encoded apart, as matching it with ``SPLIT`` can need more memory than the tokenizer allows.
LONG_GAP = 10_000


class Vocabulary:
    """A byte-level BPE tokenizer from a file with a line for each token, its bytes in base 64 and its id, and from ``BREAK``."""

    def __init__(self, path: str) -> None:
        import regex
        import tiktoken

        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        last = max(ranks.values()) + 1
        by_words = lambda pattern: tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=ranks, special_tokens={BREAK: last})
        self._encode = partial(by_words(SPLIT).encode, allowed_special="all")
        self._whole = by_words(r"[\s\S]+").encode_ordinary
        self._gaps = regex.compile(rf"\s{{{LONG_GAP},}}+")
        #: For each id, whether its token closes a sentence, a line or a text.
        self.ends = np.zeros(last + 1, bool)
        self.ends[last] = True
        self.ends[[i for t, i in ranks.items() if t.rstrip(b"\"')]*")[-1:] in (b".", b"!", b"?") or b"\n" in t]] = True

    def encode(self, text: str) -> list[int]:
        if len(text) < LONG_GAP:
            return self._encode(text)
        ids, start = [], 0
        for gap in self._gaps.finditer(text):
            # The last white-space sign before a word is split off with the word.
            end = gap.end() - (gap.end() < len(text) and not text.startswith(BREAK, gap.end()))
            ids += self._encode(text[start : gap.start()]) + self._whole(text[gap.start() : end])
            start = end
        return ids + self._encode(text[start:])


@cache
def vocabulary(path: str) -> Vocabulary:
    """One vocabulary for all tasks of a worker process."""
    return Vocabulary(path)


def best_cuts(places: np.ndarray, costs: np.ndarray, length: int) -> list[int]:
    """Cuts, among ascending ``places``, that end windows of at most ``length`` with the least padding plus cost of cuts.

    ``places`` starts at 0, ends at the last token and has no gap above ``length``.  The cheapest way to end a window
    at a place is its own cost plus the least (cost so far + start) among the starts within reach; a queue
    that only keeps rising values has that least one in front.
    """
    at, cost = places.tolist(), costs.tolist()
    total, before = [0.0] * len(at), [0] * len(at)
    queue = deque([(0.0, 0)])
    for j in range(1, len(at)):
        while at[queue[0][1]] < at[j] - length:
            queue.popleft()
        value, before[j] = queue[0]
        total[j] = value + length - at[j] + cost[j]
        value = total[j] + at[j]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = before[j]
    return cuts[::-1]


def _places(ids: np.ndarray, ends: np.ndarray, doc_ends: np.ndarray, length: int, sentence: float, word: float):
    """Places where a window may end, and what ending there costs; long stretches without any get evenly spaced ones."""
    free, docs = ends[ids], np.zeros(len(ids), bool)
    docs[doc_ends - 1] = True
    free |= docs
    places = np.concatenate([[0], np.flatnonzero(free) + 1])
    forced = np.zeros(len(ids), bool)
    for gap in np.flatnonzero(np.diff(places) > length // 8):
        forced[places[gap] + length // 16 - 1 : places[gap + 1] - 1 : length // 16] = True
    places = np.flatnonzero(free | forced)
    costs = np.where(docs[places], 0.0, np.where(forced[places], word, sentence))
    return np.concatenate([[0], places + 1]), np.concatenate([[0.0], costs])


def _pack(path: str, length: int, close: int, sentence: float, word: float, segment: int, apart: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        words = vocabulary(path)
        sequence = TaskContext.get().partitionId() << 33

        def flush(keys: list, docs: list) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            sizes = np.array([len(d) for d in docs])
            doc_ends, ids = np.cumsum(sizes), np.concatenate(docs)
            cuts = np.array(best_cuts(*_places(ids, words.ends, doc_ends, length, sentence, word), length))
            # A piece starts wherever a document or a sequence does.
            starts = np.union1d(np.concatenate([[0], doc_ends[:-1]]), cuts[:-1])
            stops = np.append(starts[1:], len(ids))
            doc, window = np.searchsorted(doc_ends, starts, "right"), np.searchsorted(cuts, starts, "right")
            data = ids.tobytes()
            yield pa.RecordBatch.from_arrays([
                pa.array([keys[d] for d in doc.tolist()], pa.int64()), pa.array(starts - (doc_ends - sizes)[doc]), pa.array(stops - starts),
                pa.array([data[4 * a : 4 * b] for a, b in zip(starts.tolist(), stops.tolist())], pa.binary()), pa.array(sizes[doc]),
                pa.array(sequence + window), pa.array(starts - np.concatenate([[0], cuts])[window])],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            sequence += len(cuts)

        def flush_all(keys: list, docs: list, starts: list) -> Iterator[pa.RecordBatch]:
            """A stretch in one piece or, if copies are kept apart, the first copy of each text, then the second ones, and so on."""
            copies, passes = Counter(), defaultdict(lambda: ([], []))
            for key, ids, start in zip(keys, docs, starts):
                name = start if key is None else key
                for column, value in zip(passes[copies[name]], (key, ids)):
                    column.append(value)
                copies[name] += apart
            for part in passes.values():
                yield from flush(*part)

        keys, docs, starts, held = [], [], [], 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                docs.append(np.array([*words.encode(text or ""), close], "<u4"))
                keys.append(key)
                starts.append((text or "")[:32])
                held += len(docs[-1])
                if held >= segment:
                    yield from flush_all(keys, docs, starts)
                    keys, docs, starts, held = [], [], [], 0
        yield from flush_all(keys, docs, starts)
    return run


def pack(docs: DataFrame, tokenizer: str, length: int = 2048, close: int = 1, sentence: float = 16, word: float = 64, segment: int = 1_000_000,
         copies_apart: bool = False) -> DataFrame:
    """Cuts documents, in order of doc_id, into pieces that fill sequences of at most ``length`` tokens.

    ``docs`` has doc_id (an integer) and text; other columns are ignored, a null text is empty.  ``tokenizer`` is the path of
    a byte-level BPE vocabulary that every executor can read (see ``Vocabulary``).  Each document ends with the id ``close``.  A sequence
    may end after a document at no cost, after a sentence at the price of ``sentence`` padding tokens, and inside
    a long sentence at that of ``word``.  Of all ways to cut about ``segment`` tokens, the cheapest is taken; only the last
    sequence of such a stretch can be short.  With ``copies_apart``, no sequence holds two texts with the same doc_id (without one, with the same
    beginning), at the price of more short sequences where ids repeat often.  Returns a row per piece: doc_id, start, length, ids (little-endian
    32-bit numbers), doc_tokens, sequence_id and offset.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    # The hash spreads rows without an id, or with one that many share.
    return docs.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text").mapInArrow(
        _pack(tokenizer, length, close, sentence, word, segment, copies_apart),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 2048 tokens.  The folder of the vocabulary defaults to the variable TOKENIZER_DIR."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(read(spark, tables_dir, "documents"), tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
