"""Each corpus operator against a plain version of itself, on small tables with odd rows."""

import hashlib
import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from tidemark.llm import fingerprints, mixing, near, neighbours, packing, quality, repeats, shards, toxicity, warc

DOCS = "doc_id long, text string, source string, size string, row string"  # the last two clash with names used inside


def _words(rng, n):
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages, repeated rows, nulls, empty and very long texts."""
    rng = random.Random(4)
    shared = _words(rng, 120)
    texts = [_words(rng, rng.randint(1, 300)) for _ in range(60)]
    texts += [texts[0], texts[1] + " end", shared + " one", "two " + shared, "x " * 3000, "", None, "  ", _words(rng, 20_000)]
    out = [(i, t, rng.choice(["a", "b", None]), "s", "r") for i, t in enumerate(texts)]
    return [*out, out[3], out[3], (None, "no id", "a", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(4).cache()


def test_every_operator_takes_an_empty_table(spark):
    none = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for out in (mixing.mix(none), mixing.mixed_texts(none), shards.shard(none), fingerprints.compare_neighbours(none), repeats.remove_repeats(none),
                near.near_duplicates(none), quality.score_quality(none, labels), toxicity.score_toxicity(none, labels),
                neighbours.nearest_vectors(vectors, F.col("vec_id") > 0)):
        assert out.count() == 0


def test_mix_reaches_its_targets(docs):
    got = mixing.mix(docs).toPandas()
    total = got.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert (abs(total.taken - total.target) <= 3).all() and (total.target <= 2 * total["size"]).all()
    assert abs(total.target.sum() - 1.5 * total["size"].sum()) < 1
    texts = mixing.mixed_texts(docs)
    assert texts.columns == docs.columns
    assert texts.select(F.sum(mixing.count_words(F.col("text")))).first()[0] == got.taken.sum()


def test_shards_are_as_even_as_a_plain_search_makes_them(docs):
    got = shards.shard(docs, 5)
    slots = got.groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("s"), F.sum("size").alias("n")).collect()
    assert all(r.s == list(range(len(r.s))) for r in slots)
    assert got.groupBy("text_crc32").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0
    text = F.coalesce("text", F.lit(""))
    sizes = [r[1] for r in docs.groupBy(F.xxhash64(text)).agg(F.sum(F.octet_length(text) + 1)).sort(F.col("xxhash64(coalesce(text, ))")).collect()]

    def fits(limit):
        used, left = 1, limit
        for n in sizes:
            used, left = (used, left - n) if n <= left else (used + 1, limit - n)
        return used <= 5

    low, high = max(sizes), sum(sizes)
    while low < high:
        low, high = (low, (low + high) // 2) if fits((low + high) // 2) else ((low + high) // 2 + 1, high)
    assert max(r.n for r in slots) == low


def test_repeats_match_a_plain_count(docs, rows):
    window, texts = 100, [(r[1] or "").encode() for r in rows]
    seen = {}
    for t in texts:
        for i in range(len(t) - window + 1):
            seen[t[i : i + window]] = seen.get(t[i : i + window], 0) + 1
    want = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - window + 1):
            if seen[t[i : i + window]] > 1:
                gone[i : i + window] = b"\1" * window
        want.append(bytes(c for c, g in zip(t, gone) if not g))
    assert sorted(bytes(r.kept) for r in repeats.remove_repeats(docs, window).select("kept").collect()) == sorted(want)


def test_near_duplicates_match_all_pairs(docs, rows):
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        return frozenset([tuple(w)] if 0 < len(w) < 3 else [tuple(w[i : i + 3]) for i in range(len(w) - 2)])

    sets = [(r[0], shingles(r[1])) for r in rows if r[0] is not None]
    group = {i: i for i, _ in sets}
    for a, s in sets:
        for b, t in sets:
            if s and t and 100 * len(s & t) >= 85 * len(s | t) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    for block in (1000, 1):  # with 1, every loose group is cut into parts
        got = near.near_duplicates(docs, words=3, percent=85, block=block).where("doc_id IS NOT NULL").collect()
        assert {r.doc_id: r.component_id for r in got} == group
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_one_text_of_each_group_stays_without_clear_ids(spark):
    text, other = _words(random.Random(8), 200), _words(random.Random(9), 200)
    rows = [(None, text), (None, text + " a"), (None, text + " b"), (7, other), (7, other + " a"), (None, other), (8, "")]
    got = near.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text[:20]) for r in got) == [(0, text[:20]), (7, other[:20]), (8, "")]


def test_texts_that_share_a_passage_never_fill_one_task(spark, monkeypatch):
    rng, block, plain = random.Random(6), 10, near._compare
    passage = _words(rng, 60)
    texts = [passage + " " + _words(rng, 40) for _ in range(300)]  # made up: about 40% in common, so no near copies
    texts += [t + " end" for t in texts[:20]]

    def bounded(words, percent):
        run = plain(words, percent)

        def compare(table):
            assert len(table) <= 6 * block, f"{len(table)} texts in one task"
            return run(table)
        return compare

    monkeypatch.setattr(near, "_compare", bounded)
    got = near.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words=3, percent=85, block=block).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i % 300 for i in range(320)}


def test_fingerprints_see_the_edit(docs, rows):
    got = fingerprints.compare_neighbours(docs).collect()
    assert len(got) == len(rows)
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    text, after = next((r[1], n[1]) for r, n in zip(ordered, ordered[1:]) if r[0] == 10)
    half = len(text) // 2
    one = next(r for r in got if r.doc_id == 10)
    assert one.edited_sha256 == hashlib.sha256((text[: len(text) - half] + after[:half]).encode()).hexdigest()
    assert next(r for r in got if r.doc_id == 0).fingerprint == next(r for r in got if r.doc_id == 60).fingerprint


def test_packed_pieces_give_back_the_tokens(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encode = packing.Vocabulary(path).encode
    got = packing.pack(docs, path, length=256).toPandas().sort_values(["sequence_id", "offset"])
    used = got.groupby("sequence_id").length.sum()
    assert used.max() <= 256 and (got.groupby("sequence_id").length.cumsum() - got.length == got.offset).all()
    one = got[got.doc_id == 68].sort_values("start")
    assert b"".join(one.ids) == b"".join(i.to_bytes(4, "little") for i in [*encode(rows[68][1]), 1])


def test_a_text_break_inside_a_text_is_one_token(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    full = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["one <|endoftext|> two", "<|endoftext|><|endoftext|>", "a<|endoftext|>\n\n b", "<|endoftext| >"]  # made up for this test
    got = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), os.path.join(folder, "byte_bpe_50k.tiktoken")).collect()
    want = [[*full.encode(t, add_special_tokens=False).ids, 1] for t in texts]
    assert {r.doc_id: r.ids for r in got} == {k: b"".join(i.to_bytes(4, "little") for i in ids) for k, ids in enumerate(want)}
    assert 50256 in want[0] and len(want[0]) == 5


def test_best_cuts_match_a_full_search():
    import numpy as np

    rng = random.Random(1)
    places = np.cumsum([0, *[rng.randint(1, 9) for _ in range(40)]])
    costs = np.array([rng.choice([0, 2, 5]) for _ in places], float)
    best = [0.0] + [float("inf")] * 40
    for j in range(1, 41):
        best[j] = min(best[i] + 20 - (places[j] - places[i]) + costs[j] for i in range(j) if places[j] - places[i] <= 20)
    cuts = packing.best_cuts(places, costs, 20)
    found = sum(20 - (b - a) + costs[list(places).index(b)] for a, b in zip([0, *cuts], cuts))
    assert found == best[-1]


def test_vectors_reach_nine_tenths_of_the_nearest(spark):
    rng = random.Random(2)
    vectors = [(i, [rng.gauss(0, 1) for _ in range(16)]) for i in range(600)]
    odd = [(600, None), (601, [0.0] * 16), (602, [None] * 16), (603, [float("nan")] * 16), (604, []), (605, vectors[0][1]), (606, vectors[0][1])]
    got = neighbours.nearest_vectors(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, block=200).collect()
    good = [v for v in vectors + odd if v[0] not in range(600, 605)]
    cos = lambda a, b: sum(x * y for x, y in zip(a, b)) / (sum(x * x for x in a) * sum(y * y for y in b)) ** 0.5
    hits = 0
    for q, v in [v for v in good if v[0] % 20 == 0]:
        near_ids = sorted((i for i, _ in good if i != q), key=lambda i: (-round(cos(v, dict(good)[i]), 12), i))[:5]
        hits += len(set(near_ids) & {r.vec_id for r in got if r.query_id == q})
    assert hits >= 0.9 * 5 * 30
    assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == 0][:2] == [605, 606]


def test_few_vectors_of_a_length_find_all_their_nearest(spark):
    rng = random.Random(3)
    vectors = [(i, [rng.gauss(0, 1) for _ in range(8 if i < 20 else 16)]) for i in range(420)]
    got = neighbours.nearest_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), F.col("vec_id") < 20, block=20).collect()
    cos = lambda a, b: sum(x * y for x, y in zip(a, b)) / (sum(x * x for x in a) * sum(y * y for y in b)) ** 0.5
    for q, v in vectors[:20]:
        near_ids = sorted((i for i, _ in vectors[:20] if i != q), key=lambda i: -cos(v, vectors[i][1]))[:5]
        assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == near_ids


def test_scores_hold_on_documents_they_have_not_seen(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(os.path.join(tables, "labels.parquet"))
    for job, label in ((quality.score_document_quality, "quality"), (toxicity.score_document_toxicity, "toxic")):
        held = job(spark, tables).where("held_out").join(labels, "doc_id").select("predicted", label).toPandas()
        assert (held.predicted == held[label]).mean() > 0.95


def test_toxic_documents_are_found_in_every_language(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.1")
    labels, texts = (spark.read.parquet(os.path.join(tables, f"{t}.parquet")) for t in ("labels", "documents"))
    held = toxicity.score_document_toxicity(spark, tables).where("held_out").join(labels.where("toxic = 1"), "doc_id").join(texts, "doc_id")
    found = {r.lang: r.share for r in held.groupBy("lang").agg(F.avg("predicted").alias("share")).collect()}
    assert len(found) == 4 and min(found.values()) > 0.8


def test_derived_records_refer_to_their_source(spark):
    page = "<html><head><title>T &amp; U</title></head><body><script>a('<p>')</script><p title='>'>One &lt; two</p><p>Three</body></html>"
    row = ("<urn:uuid:1>", "http://a.example/", "2026-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nX: y\r\n", page)
    columns = "record_id string, target_uri string, date string, http_headers string, payload string"
    meta, text = sorted(warc.derive(spark.createDataFrame([row, (None, *row[1:]), ("<urn:uuid:2>", None, None, None, None)], columns)).where("refers_to = '<urn:uuid:1>'").collect(),
                        key=lambda r: r.type, reverse=True)
    assert text.block == "One < two\nThree" and "title: T & U\r\n" in meta.block and "http-header: X: y" in meta.block
    head, body = text.record.split("\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.split("\r\n")[1:])
    assert fields["WARC-Refers-To"] == row[0] and body.encode()[: int(fields["Content-Length"])].decode() == text.block
    assert text.source_digest == "sha256:" + hashlib.sha256(page.encode()).hexdigest()


def test_crc_of_packed_ids_is_unsigned(spark):
    assert spark.range(1).select(F.crc32(F.lit(b"abc"))).first()[0] == zlib.crc32(b"abc")
