"""Nulls, repeated rows, very long texts and columns with clashing names; all
rows are made up."""

import os

from centrik.llm import chat, language, line_dedup, ngram_join, packing, warc
from centrik.llm.byte_bpe import load_merges
from centrik.session import new_run_dir

TEXT = "one two three four five six seven"


def test_near_duplicates_with_missing_and_repeated_ids(spark):
    rows = [(1, TEXT), (1, TEXT), (2, TEXT), (None, TEXT), (3, None), (3, ""), (4, "word " * 200_000)]
    docs = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], "doc_id long, text string, item string, class_id string, links string")
    found = sorted(tuple(r) for r in ngram_join.near_duplicates(docs).collect())
    assert found == [(1, 1, 3, 0), (1, 1, 3, 0), (2, 1, 3, 0), (3, 3, 1, 0), (3, 3, 1, 0), (4, 4, 1, 0)]


def test_line_dedup_keeps_other_columns(spark):
    passage = "line a\nline b\nline c\n"
    docs = spark.createDataFrame([(1, passage, "p", None), (2, passage, "q", 5), (None, passage, "r", 6)], "doc_id long, text string, covered_lines string, covered_id long")
    rows = {tuple(r) for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert rows == {(1, passage, "p", None), (2, "", "q", 5), (None, passage, "r", 6)}


def test_chat_with_nulls_and_more_columns(spark):
    turns = [(None, 0, "user", "hi", 1), (7, None, None, None, 1), (7, 1, "user", "x" * 500_000, 1), (7, 1, "user", "x" * 500_000, 2)]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, turns int")
    rows = {r["conv_id"]: r["n_turns"] for r in chat.format_chats(table).collect()}
    assert rows == {None: 1, 7: 2}


def test_turns_without_conversation_stay_apart(spark):
    turns = [(None, 0, "user", "hi"), (None, 0, "user", "hi"), (None, 1, "assistant", "other"), (7, 0, "user", "hi")]
    rows = chat.format_chats(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    hi = "<|im_start|>user\nhi<|im_end|>\n"
    assert sorted((r["conv_id"] or 0, r["n_turns"], r["text"]) for r in rows) == [(0, 1, "<|im_start|>assistant\nother<|im_end|>\n"), (0, 1, hi), (0, 1, hi), (7, 1, hi)]


def test_languages_keep_clashing_columns_out(spark):
    docs = spark.createDataFrame([(1, "abc abc", "xx", "old"), (None, None, None, "old")], "doc_id long, text string, lang string, LANG_PRED string")
    found = language.identify(docs, language.learn_languages(docs))
    assert [c.lower() for c in found.columns] == ["doc_id", "text", "lang", "lang_pred", "score"]
    assert [r["lang_pred"] for r in found.orderBy("doc_id").collect()] == ["und", "xx"]


def test_packing_rows_without_id(spark):
    vocab = load_merges(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    docs = spark.createDataFrame([(None, "a", 1), (1, None, 2), (1, None, 2)], "doc_id long, text string, piece int")
    rows = packing.pack_documents(docs, vocab).collect()
    assert sorted((r["doc_id"] or 0, r["piece"], r["length"]) for r in rows) == [(0, 0, 2), (1, 0, 1), (1, 0, 1)]


def test_pages_without_id_are_archived(spark):
    pages = spark.createDataFrame([(None, None, "<p>"), (None, "u", "<p>"), (4, "u", "<p>"), (9, "u", "<p>")], "page_id long, url string, html string")
    path = new_run_dir(spark, "odd-archive-test")
    warc.write_archives(pages, path)
    rows = [(r["page_id"], r["record_type"], r["refers_to"]) for r in warc.read_archives(spark, path).collect()]
    assert sorted(rows, key=str) == sorted([(None, "response", None)] * 2 + [(4, "response", None), (9, "revisit", 4)], key=str)
