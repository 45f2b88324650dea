"""Texts that never end what they begin, or repeat one sign for long, and copies that a mix makes."""

import os
import time

from tidemark.llm import packing, repeats, warc


def test_pages_with_unclosed_parts_are_read_in_one_pass():
    for part in ("<script>a ", "<!-- ", "<a<", "<title ", "</title ", "<a '", "<p>x", "<a \"x>", "</script "):  # made up: nothing of this ever ends
        for end in ("", "'\">", "</title>"):
            start = time.process_time()
            warc.page_text(part * 100_000 + end), warc.page_title(part * 100_000 + end)
            assert time.process_time() - start < 5, (part, end)
    assert warc.page_text("<p title='>'>a</p><!-- <b> --><STYLE>x</style >b<br>c") == "a\nb\nc"
    assert warc.page_text('one <a href="x>two</a> three') == "one two three"
    assert warc.page_title("<title>a</title><title>b</title>") == "a" and warc.page_title("<title>a") is None


def test_a_digest_that_the_response_carries_is_kept(spark):
    columns = "record_id string, target_uri string, date string, http_headers string, payload string, payload_digest string"
    rows = [("<urn:uuid:1>", None, None, None, "<p>a", "sha1:ABC"), ("<urn:uuid:2>", None, None, "A: b" + " " * 300_000 + "\r\n", None, None)]
    got = warc.derive(spark.createDataFrame(rows, columns)).collect()
    assert {r.source_digest for r in got if r.refers_to == "<urn:uuid:1>"} == {"sha1:ABC"}
    assert all(r.source_digest.startswith("sha256:") for r in got if r.refers_to == "<urn:uuid:2>")
    assert warc.derive(spark.createDataFrame([], columns)).count() == 0


def test_long_white_space_gives_the_ids_of_the_full_tokenizer():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    words, full = packing.Vocabulary(os.path.join(folder, "byte_bpe_50k.tiktoken")), Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in ("a" + " " * 2_000_000 + "b", "\n" * 2_000_000, "x" * 2_000_000, " " * 20_000 + "<|endoftext|>" + "\t" * 10_001 + "é", " " * 10_000 + "\n" * 10_000 + " b" + " " * 12_000):
        assert words.encode(text) == full.encode(text, add_special_tokens=False).ids


def test_copies_kept_apart_share_no_sequence(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = [(i // 2, f"text {i // 2} " * 20) for i in range(200)] + [(None, "no id " * 9)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = packing.pack(docs, path, length=512, copies_apart=True).where("start = 0").toPandas()
    assert len(got) == 203 and not got.duplicated(["sequence_id", "doc_id"]).any()
    assert packing.pack(docs, path, length=512).count() > 0 and packing.pack(docs.limit(0), path).count() == 0


def test_what_is_left_is_readable(spark, tmp_path):
    shared = "é" * 300
    spark.createDataFrame([(1, "a " + shared), (2, "b" + shared + " c"), (3, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in repeats.remove_repeated_strings(spark, str(tmp_path)).collect()}
    assert (got[1].text, got[2].text, got[3].text) == ("a ", "b c", "") and got[1].n_removed == 600
