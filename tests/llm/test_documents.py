"""Tests for shared operator utilities: tokenizing in bounded memory and filtering documents without shuffling text."""

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from panelspark.llm import language_id, toxicity
from panelspark.llm.bloom import BloomFilter
from panelspark.llm.documents import select_document_keys, prefilter_documents, without
from panelspark.llm.templates import TemplateRule, TemplateTokens, WindowShapes
from panelspark.llm.warc import read_archives, write_archives
from panelspark.llm.words import Words, iter_word_batches
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
)


def test_tokenizer_keeps_numbers_whole_and_splits_units_and_unspaced_scripts():
    words = Words([text := "1,250.75 7km B52. 3, 苹果a é", None, "x"])
    tokens = [
        f"\n{text}\n\nx"[start:end] for start, end in zip(words.starts, words.ends)
    ]
    assert (
        tokens == "1,250.75 7 km B52 3 苹 果 a é x".split()
        and words.offsets.tolist() == [0, 9, 9, 10]
    )


def test_batched_tokenization_matches_unbatched():
    texts = ["a b", None, prose(1, 100_000), "", prose(2, 20_000), prose(3, 20_000)]
    hashes, text_indices = zip(
        *(
            (words.hashes(), text_indices)
            for words, text_indices in iter_word_batches(texts)
        )
    )
    assert len(hashes) > 3 and np.array_equal(
        np.concatenate(hashes), Words(texts).hashes()
    )
    assert np.array_equal(np.concatenate(text_indices), Words(texts).text)


def windows(text: str) -> list:
    empty_filter = BloomFilter(np.zeros(1, np.int64))
    shapes = WindowShapes([8], [8], 12)
    return list(
        TemplateTokens.long_document_windows(text, TemplateRule(), empty_filter, shapes)
    )


def terms(text: str) -> list:
    return list(toxicity._with_term_counts([pa.record_batch({"text": [text]})], (4, 6)))


@pytest.mark.parametrize("work", [language_id.count_ngrams, terms, windows])
def test_peak_memory_is_bounded_for_20_mb_text(work):
    text = prose(1, 100_000) * 28
    tracemalloc.start()
    try:
        work(text)
        assert len(text) > 20e6 and tracemalloc.get_traced_memory()[1] < 120e6
    finally:
        tracemalloc.stop()


def test_prefilter_limits_join_input_when_keys_cannot_be_broadcast(
    nothing_is_broadcast,
):
    rows = [*make_edge_case_rows(), *((n, str(n)) for n in range(900))]
    docs = add_conflicting_columns(documents(rows))
    rejected_keys = select_document_keys(
        docs.where("doc_id IS NULL OR doc_id % 10 = 1")
    )
    expected = Counter(
        row[:2] for row in rows if row[0] is not None and row[0] % 10 != 1
    )
    assert (
        Counter(without(docs, rejected_keys).select("doc_id", "text").collect())
        == expected
    )
    assert 92 <= prefilter_documents(docs, rejected_keys)[1].count() < 100


def test_detects_warc_revisits_without_broadcast(spark, tmp_path, nothing_is_broadcast):
    pages = documents([(n, prose(n % 8, 200)) for n in range(10)]).selectExpr(
        "doc_id page_id", "lang url", "text html"
    )
    write_archives(pages, str(tmp_path / "archives"))
    records = (
        read_archives(spark, str(tmp_path / "archives"))
        .select("page_id", "refers_to")
        .collect()
    )
    assert dict(records) == dict.fromkeys(range(10)) | {0: 8, 1: 9}
