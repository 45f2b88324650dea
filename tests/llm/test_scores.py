"""The toxic-span tagger and the quality rules against plain versions, and scores of odd rows."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import quality, toxicity


def test_marginals_match_a_sum_over_all_taggings():
    field = toxicity.Field(["bad", "wor*"])
    rng = np.random.default_rng(3)
    field.emit, field.step = rng.normal(size=3), rng.normal(size=(2, 2))
    tokens = np.array([[0, 1, 2, 0, 1], [2, 2, 0, 0, 0]])
    one, pairs = field._marginals(tokens)
    for row, words in enumerate(tokens):
        ways = {}
        for tags in itertools.product((0, 1), repeat=5):
            score = sum(field.emit[w] for w, t in zip(words, tags) if t) + sum(field.step[a, b] for a, b in zip(tags, tags[1:]))
            ways[tags] = np.exp(score)
        total = sum(ways.values())
        assert np.allclose(one[row], [sum(v for t, v in ways.items() if t[k]) / total for k in range(5)])
        assert np.allclose(pairs[row, 1, 0, 1], sum(v for t, v in ways.items() if t[1:3] == (0, 1)) / total)


def test_vocabularies_tell_languages_apart():
    rng = random.Random(1)  # made-up languages of 20 common words each and many rare ones
    text = lambda lang: [f"{lang}{rng.randint(0, 19)}" if rng.random() < 0.6 else f"{lang}rare{rng.randint(0, 9999)}" for _ in range(80)]
    langs = [rng.choice("xyz") for _ in range(300)]
    groups = toxicity.vocabulary_groups([text(lang) for lang in langs] + [[], ["x1"]])
    assert len({*zip(langs, groups)}) == 3 == len(set(groups[:300]))


def _made_up(spark):
    rng = random.Random(2)
    words = lambda n: " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))
    rows = [(i, words(30) + (" vileword " if i % 5 == 0 else " ") + words(9), int(i % 5 == 0)) for i in range(200)]
    docs = spark.createDataFrame([(i, t, "s", 0.5) for i, t, _ in rows] + [(1, rows[1][1], "s", None)] * 2 + [(900, None, None, None), (901, "", None, None), (None, "vileword", None, None)],
                                 "doc_id long, text string, spans string, score double")
    return docs, spark.createDataFrame([(i, y, 1 - y) for i, _, y in rows] + [(None, 1, 1), (5, None, None)], "doc_id long, toxic int, quality int")


def test_toxic_spans_of_odd_rows(spark):
    docs, labels = _made_up(spark)
    got = toxicity.score_toxicity(docs, labels).collect()
    assert len(got) == 205
    for r in got:
        if r.doc_id is None or (r.doc_id < 900 and r.doc_id % 5 == 0):
            assert r.score > 0.5 and r.spans
        else:
            assert r.score < 0.5 and not r.spans


def test_rules_as_an_expression_match_the_rules(spark):
    docs, labels = _made_up(spark)
    measured = quality.statistics(docs).toPandas()
    x = measured[list(quality.STATISTICS)].to_numpy(float)
    b, rules = quality.fit(x, (x[:, 0] > np.median(x[:, 0])).astype(int))
    plain = [1 / (1 + np.exp(-(b + sum(w for w, rule in rules if all((row[f] > cut) == above for f, above, cut in rule))))) for row in x]
    got = spark.createDataFrame(measured).select(quality.as_column(b, rules).alias("s")).toPandas()["s"]
    assert np.allclose(got, plain)
    scores = quality.score_quality(docs, labels)
    assert scores.count() == 205 and scores.where("score BETWEEN 0 AND 1").count() == 205
