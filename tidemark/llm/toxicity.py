"""Tag toxic words with a linear-chain conditional random field, and score documents by them."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache, partial
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read

_TOKEN = re.compile(r"\w+")
_UPPER = {c: c + 32 for c in range(65, 91)}


def _lower(text: str) -> str:
    """The text in lower case, with every character at its old place."""
    lower = text.lower()
    return lower if len(lower) == len(text) else text.translate(_UPPER)


def _terms(word: str) -> list[str]:
    """What a word can be known by: itself, or a stem of 4 to 7 letters that also starts other words."""
    return [word, *[word[:n] + "*" for n in range(4, min(7, len(word)) + 1)]]


def _by_chance(toxic: int, clean: int, share: float) -> float:
    """How likely it is that of ``toxic`` + ``clean`` documents so many are toxic, when a ``share`` of all is."""
    n = toxic + clean
    ways = (lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1) + (n - k) * log(share) + k * log(1 - share) for k in range(clean + 1))
    return sum(map(exp, ways))


def vocabulary_groups(texts: list[list[str]], words: int = 300, groups: int = 9, rounds: int = 15, alike: float = 0.75, least: float = 0.02) -> list[int]:
    """Groups texts, given as words, by how often they use the most common words of all: in effect, by language.

    Each starting centre is the text least like the earlier ones, and texts move to their nearest centre until ``rounds`` are over.  Centres that are
    ``alike`` count as one, and those with fewer than a share ``least`` of the texts give them to the others.
    """
    common = {w: k for k, (w, _) in enumerate(Counter(w for text in texts for w in set(text)).most_common(words))}
    x = np.zeros((len(texts), len(common) + 1))
    for row, text in zip(x, texts):
        np.add.at(row, [common.get(w, -1) for w in text], 1)
    x = np.sqrt(x[:, :-1])
    unit = lambda v: v / np.maximum(np.linalg.norm(v, axis=-1, keepdims=True), 1e-9)
    known, x = (x > 0).sum(1) >= 3, unit(x)
    centres = unit(x.sum(0))[None]
    while len(centres) < groups and known.any():
        centres = np.vstack([centres, x[known][np.argmin((x[known] @ centres.T).max(1))]])
    for _ in range(rounds):
        near = np.argmax(x @ centres.T, 1)
        centres = np.array([unit(x[near == k].sum(0)) if (near == k).any() else c for k, c in enumerate(centres)])
    sizes, kept = np.bincount(np.argmax(x @ centres.T, 1), minlength=len(centres)), []
    for k in np.argsort(-sizes, kind="stable"):
        if not kept or sizes[k] >= least * len(texts) and (centres[kept] @ centres[k]).max() < alike:
            kept.append(k)
    return np.argmax(x @ centres[kept].T, 1).tolist()


def label_terms(toxic: list[list[str]], clean: list[list[str]], ratio: float = 20, wrong: float = 0.05) -> list[str]:
    """The words and stems that mark toxic documents of one language, the most frequent first.

    Candidates occur ``ratio`` times as often in toxic documents as in others.  Each is judged by the documents that hold it: it is known
    if chance would hardly make so many of them toxic, with a bound that lets a share ``wrong`` of the known terms be there by chance.
    So rare terms are known too, however frequent others are.  The most frequent is taken first, and its words no longer count for the rest.
    Documents that show a word between the same neighbours count once, so copies add nothing.
    """
    others = Counter(term for text in clean for term in {t for w in set(text) for t in _terms(w)})
    limit = (len(clean) + 1) / max(len(toxic), 1) / ratio
    places = defaultdict(dict)
    for text in toxic:
        for k, word in reversed(list(enumerate(text))):
            for term in _terms(word):
                if len(toxic) * limit >= others[term] + 0.5:
                    places[term][text[k - 1] if k else "", word, *text[k + 1 : k + 2]] = id(text)
    size = lambda term: len(set(places[term].values()))
    odds = cache(partial(_by_chance, share=(len(toxic) + 0.5) / (len(toxic) + len(clean) + 1)))
    counts = {t: n for t in places if (n := size(t)) >= 2 and n * limit >= others[t] + 0.5}
    ranked = sorted(odds(n, others[t]) for t, n in counts.items())
    bound = max((p for k, p in enumerate(ranked, 1) if p <= wrong * k / len(places)), default=0)
    known = lambda t: counts[t] >= 2 and counts[t] * limit >= others[t] + 0.5 and odds(counts[t], others[t]) <= bound
    counts = {t: n for t, n in counts.items() if known(t)}
    taken = []
    while counts:
        top = max(counts.values())
        # Of stems about as frequent, the one least used elsewhere, then the longest.
        best = max((t for t in counts if counts[t] >= 0.95 * top), key=lambda t: (-others[t], len(t), t))
        taken.append(best)
        gone = {x[1] for x in places[best]}
        del counts[best]
        for term in [t for t in counts if any(x[1] in gone for x in places[t])]:
            places[term] = {x: d for x, d in places[term].items() if x[1] not in gone}
            counts[term] = size(term)
            if not known(term):
                del counts[term]
    return taken


class Field:
    """A two-state chain (clean, toxic): a weight for each known word or stem, one for all other words, and one for each change of state."""

    def __init__(self, terms: list[str], context: int = 5) -> None:
        self.terms = {w: k + 1 for k, w in enumerate(terms)}
        self.find = re.compile(r"\b(?:" + "|".join(re.escape(t[:-1]) + r"\w*" if t[-1] == "*" else re.escape(t) + r"\b" for t in terms) + ")") if terms else re.compile(r"(?!)")
        self.context = context
        self.emit = np.zeros(len(terms) + 1)
        self.step = np.zeros((2, 2))

    def number(self, word: str) -> int:
        """The word's place among the known terms, 0 for other words."""
        return next((self.terms[t] for t in _terms(word) if t in self.terms), 0)

    def _marginals(self, tokens: np.ndarray):
        """Forward-backward over equally long rows of word numbers: P(toxic) by token, and P(state, next state) by step."""
        rows, length = tokens.shape
        node = np.stack([np.ones((rows, length)), np.exp(self.emit[tokens])], 2)
        step = np.exp(self.step)
        ahead, behind = np.empty((rows, length, 2)), np.ones((rows, length, 2))
        ahead[:, 0] = node[:, 0]
        for k in range(1, length):
            ahead[:, k] = (ahead[:, k - 1] @ step) * node[:, k]
            ahead[:, k] /= ahead[:, k].sum(1, keepdims=True)
        for k in range(length - 2, -1, -1):
            behind[:, k] = (behind[:, k + 1] * node[:, k + 1]) @ step.T
            behind[:, k] /= behind[:, k].sum(1, keepdims=True)
        both = ahead * behind
        pairs = ahead[:, :-1, :, None] * step * (node * behind)[:, 1:, None, :]
        return both[..., 1] / both.sum(2), pairs / pairs.sum((2, 3), keepdims=True)

    def fit(self, documents: list[tuple[list[str], bool]], steps: int = 300, decay: float = 1e-4) -> "Field":
        """Learns from tokens: those of a toxic document that are known words are toxic, all others are clean.

        Takes a stretch around each known word, and one from every document, and climbs the likelihood.
        """
        width = 2 * self.context + 1
        tokens, toxic = [], []
        known = {w: self.number(w) for w in {w for words, _ in documents for w in words}}
        for words, marked in documents:
            numbers = np.pad([known[w] for w in words] or [0], self.context)
            places = np.append(np.flatnonzero(numbers), self.context + len(words) // 2)
            for p in np.clip(places, self.context, len(numbers) - self.context - 1):
                tokens.append(numbers[p - self.context : p - self.context + width])
                toxic.append((tokens[-1] > 0) & marked)
        if not tokens or not self.terms:
            self.emit[:] = -8
            return self
        # Equal stretches count together.
        rows, times = np.unique(np.hstack([tokens, toxic]), axis=0, return_counts=True)
        tokens, toxic, each = rows[:, :width], rows[:, width:], np.repeat(times, width).astype(float)
        count = lambda x: np.bincount(tokens.ravel(), x.ravel() * each, len(self.emit))
        seen, times = count(toxic), times[:, None, None, None]
        steps_of = lambda a, b: ((toxic[:, :-1] == a) & (toxic[:, 1:] == b)) * times[:, :, 0, 0]
        moved = np.array([[steps_of(a, b).sum() for b in (0, 1)] for a in (0, 1)])
        held, scale = [np.zeros_like(self.emit), np.zeros_like(self.step)], [count(np.ones(tokens.shape)) + 1, each.sum()]
        for _ in range(steps):
            p, pairs = self._marginals(tokens)
            for value, slope, speed, n in zip((self.emit, self.step), (seen - count(p), moved - (pairs * times).sum((0, 1))), held, scale):
                speed *= 0.9
                speed += slope / n - decay * value
                value += speed
        return self

    def score(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """The highest P(toxic) of any token, and the stretches of tokens that are toxic rather than not: start, end, P.

        Other words all weigh the same, so a run of them is a power of one matrix.  Its effect settles after a few words,
        far within the 64 that are kept.
        """
        if not hasattr(self, "runs"):
            one = np.exp(self.step) * [1, np.exp(self.emit[0])]
            self.runs = [np.eye(2)]
            for _ in range(64):
                self.runs.append(self.runs[-1] @ one / (self.runs[-1] @ one).sum())
        text = _lower(text)
        run = lambda n: self.runs[min(n, 64)]
        known = [(m.start(), m.end(), self.number(m[0])) for m in self.find.finditer(text)]
        if not known:
            p = (np.array([1, np.exp(self.emit[0])]) @ run(64)) * run(64).sum(1)
            return float(p[1] / p.sum()), []
        edges = [0, *[x for start, end, _ in known for x in (start, end)], len(text)]
        between = [len(_TOKEN.findall(text, a, b)) for a, b in zip(edges[::2], edges[1::2])]
        step = np.exp(self.step)
        node = [np.array([1, np.exp(self.emit[n])]) for *_, n in known]
        ahead = [(np.array([1, np.exp(self.emit[0])]) @ run(between[0] - 1) @ step if between[0] else np.ones(2)) * node[0]]
        for k in range(1, len(known)):
            a = ahead[-1] @ run(between[k]) @ step * node[k]
            ahead.append(a / a.sum())
        behind = [run(between[-1]) @ np.ones(2)]
        for k in range(len(known) - 1, 0, -1):
            b = run(between[k]) @ step @ (node[k] * behind[-1])
            behind.append(b / b.sum())
        both = [a * b for a, b in zip(ahead, behind[::-1])]
        p = [float(x[1] / x.sum()) for x in both]
        spans: list = []
        for k, (start, end, _) in enumerate(known):
            if p[k] >= 0.5:
                if spans and not between[k] and p[k - 1] >= 0.5:
                    spans[-1] = (spans[-1][0], end, max(spans[-1][2], p[k]))
                else:
                    spans.append((start, end, p[k]))
        return max(p), spans


def _apply(field: Field):
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [field.score(t.as_py() or "") for t in batch.column(1)]
            spans = [[dict(zip(("start", "end", "score"), s)) for s in x[1]] for x in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x[0] for x in found], pa.float64()), pa.array(spans, kind)], ["doc_id", "score", "spans"])
    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, most: int = 2000, longest: int = 50_000) -> DataFrame:
    """Each document's toxicity from 0 to 1 and its toxic spans: rows of doc_id, score and spans (start, end, score; in characters).

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1; nulls are ignored); other columns are ignored.
    The tagger learns from at most ``most`` toxic and ``most`` other labelled documents, those with the lowest hash of their id, without
    texts of over ``longest`` characters.  Toxic terms are sought in each language apart, as far as the words of these texts tell it.
    Null and empty texts have no spans and a score near 0; every row is scored, also if ids or texts repeat.
    """
    known = labels.where("doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    order = (F.xxhash64("doc_id"), "doc_id")
    sample = known.where("toxic = 1").orderBy(*order).limit(most).union(known.where("toxic = 0").orderBy(*order).limit(most))
    texts = docs.select("doc_id", "text").where(F.length("text") <= longest).join(F.broadcast(sample), "doc_id").groupBy("doc_id").agg(F.min(F.struct("text", "toxic")).alias("row"))
    documents = [(_TOKEN.findall(_lower(r.text)), r.toxic == 1) for r in texts.select("doc_id", "row.*").orderBy("doc_id").collect()]
    languages = defaultdict(lambda: ([], []))
    for (words, toxic), language in zip(documents, vocabulary_groups([words for words, _ in documents]) if documents else []):
        languages[language][not toxic].append(words)
    terms = dict.fromkeys(term for _, (toxic, clean) in sorted(languages.items()) for term in label_terms(toxic, clean))
    field = Field(list(terms)).fit(documents)
    return docs.select("doc_id", "text").mapInArrow(
        _apply(field), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, spans array<struct<start:int,end:int,score:double>>")


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from four fifths of the labels; ``held_out`` marks the documents of the rest."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read(spark, tables_dir, "labels").where(~held_out)
    scores = score_toxicity(read(spark, tables_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
