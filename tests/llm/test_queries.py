"""Tests for the predefined LLM data queries on the sample tables."""

import hashlib
import html
import re
import zlib

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from panelspark.llm import queries
from panelspark.llm.clustering import VECTOR_CLUSTERS_SQL
from panelspark.llm.line_dedup import BOILERPLATE_REMOVAL_SQL
from panelspark.llm.quality_rules import DOCUMENT_QUALITY_SQL
from panelspark.llm.vector_codes import VECTOR_CODES_SQL
from tests.llm.corpus import load_reference_encoder
from tests.llm.test_simhash import reference_fingerprint
from tests.support import assert_same_rows, data_folder


def table(name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_folder('sf0.01')}/{name}.parquet")


@pytest.fixture
def run(spark):
    return lambda query: query(spark, data_folder("sf0.01")).toPandas()


def checksum(token_ids: list[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4"))


def test_page_texts_match_article_content(run):
    for page in run(queries.page_texts).merge(table("pages"), how="right").itertuples():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        assert (
            page.text.split() == html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )


def test_language_detection_accuracy_on_held_out_documents(run):
    result = run(queries.document_languages).merge(table("documents"), how="right")
    assert result.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in result.doc_id
    ]
    assert (result.lang == result.lang_pred)[
        result.held_out
    ].mean() > 0.98 and result.score.between(0, 1).all()


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(run):
    result = run(queries.toxicity_scores).merge(table("labels")).query("held_out")
    assert (
        result.query("toxic == 1").predicted.mean() > 0.7
        and result.query("toxic == 0").predicted.mean() < 0.02
    )


def test_archived_page_digests_match_html_sha1(run):
    result = run(queries.archived_pages).merge(table("pages"), how="right")
    assert result.payload_digest.tolist() == [
        hashlib.sha1(page.encode()).hexdigest() for page in result.html
    ]


def test_contaminated_documents_share_a_13_gram_with_benchmark(run):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(*map(extract_ngrams, table("benchmark").text))
    result = run(queries.contaminated_documents).merge(table("documents"), how="right")
    assert result.contaminated.tolist() == [
        not benchmark_ngrams.isdisjoint(extract_ngrams(text)) for text in result.text
    ]
    assert result.contaminated.any()


def test_exact_duplicates_share_component_id(run):
    result = run(queries.near_duplicates).merge(table("documents"), how="right")
    assert result.fingerprint[::20].tolist() == [
        f"{reference_fingerprint(text):016x}" for text in result.text[::20]
    ]
    assert (result.groupby("text").component_id.nunique() == 1).all()
    assert (
        result.groupby("component_id")
        .doc_id.transform("min")
        .equals(result.component_id)
    )


def test_stored_token_checksums_match_reference_encoder(run):
    result = run(queries.stored_tokens).sort_values("doc_id")
    encode = load_reference_encoder("byte_bpe_50k")
    assert result.ids_crc32.tolist() == [
        checksum([*encode(text), 2]) for text in table("documents").text
    ]
    assert result.start.equals(result.n_tokens.cumsum() - result.n_tokens)


def test_packed_segment_checksums_match_reference_encoder(run):
    result = run(queries.packed_sequences)
    encode = load_reference_encoder("word_bpe_49k")
    token_ids = {
        doc.doc_id: [*encode(doc.text), 1] for doc in table("documents").itertuples()
    }
    assert all(
        row.ids_crc32 == checksum(token_ids[row.doc_id][row.start :][: row.length])
        for row in result.itertuples()
    )
    seq_lengths = result.groupby("sequence_id").length.sum()
    assert (
        seq_lengths.sum() == sum(map(len, token_ids.values()))
        and seq_lengths.max() <= 2048
        and seq_lengths.mean() > 2030
    )


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.texts_without_boilerplate, BOILERPLATE_REMOVAL_SQL),
        (queries.embedding_codes, VECTOR_CODES_SQL),
        (queries.embedding_clusters, VECTOR_CLUSTERS_SQL),
        (queries.document_quality, DOCUMENT_QUALITY_SQL),
    ],
    ids=["boilerplate", "codes", "clusters", "quality"],
)
def test_query_matches_reference_sql(spark, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(
                f"{data_folder('sf0.01')}/{name}.parquet"
            ).create_view(name)
        expected = pa.table(connection.sql(sql))
    assert_same_rows(query(spark, data_folder("sf0.01")), expected)


def test_quality_rules_agree_with_labels(run):
    pass_rate = (
        run(queries.document_quality)
        .merge(table("labels"))
        .query("not base_failed")
        .groupby("quality")
        .kept.mean()
    )
    assert pass_rate[1] > 0.95 and pass_rate[0] < 0.5


def test_embedding_neighbours_meet_recall_target(run):
    result = run(queries.embedding_neighbours)
    vectors = np.stack(table("embeddings").sort_values("vec_id").embedding)
    nearest = {
        query_id: np.argsort(np.linalg.norm(vectors - vectors[query_id], axis=1))[1:11]
        for query_id in set(result.query_id)
    }
    assert len(result) == 10 * len(vectors[::100])
    assert (
        np.mean([row.vec_id in nearest[row.query_id] for row in result.itertuples()])
        >= 0.9
    )
