"""Predefined corpus queries. Each takes a SparkSession and the directory that contains the input tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html), ``labels`` (doc_id,
toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding, label). Tokenizer files are loaded from
the ``TOKENIZER_DIR`` directory. Unlike the operators, these entry points set a small Arrow batch size on the session
if none is configured.
"""

import os
import zlib
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelspark.llm.arrays import from_list_array
from panelspark.llm.clustering import cluster_vectors
from panelspark.llm.decontamination import flag_contamination
from panelspark.llm.html_extraction import extract_main_text
from panelspark.llm.language_id import fit_profiles, identify_languages
from panelspark.llm.line_dedup import remove_boilerplate
from panelspark.llm.neighbours import nearest_neighbours
from panelspark.llm.packing import pack_examples
from panelspark.llm.quality_rules import assess_quality
from panelspark.llm.simhash import find_near_duplicate_groups
from panelspark.llm.token_files import read_token_files, write_token_files
from panelspark.llm.toxicity import fit_and_score
from panelspark.llm.vector_codes import (
    encode_vectors,
    train_codebooks,
    with_label_errors,
)
from panelspark.llm.warc import read_archives, write_archives
from panelspark.session import set_default_arrow_batch_size
from panelspark.sources.scratch import scratch_path
from panelspark.sources.tables import read_table

TOXICITY_THRESHOLD = 0.7


def _load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    set_default_arrow_batch_size(spark)
    return read_table(spark, data_dir, table_name)


def _is_in_fold(fold: int, num_folds: int) -> str:
    """Return a SQL predicate for fold membership, based on the CRC32 of ``doc_id`` so other tools can reproduce it."""
    return f"(crc32(CAST(doc_id AS string)) % {num_folds} <=> {fold})"


def _tokenizer(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def _with_checksums(df: DataFrame) -> DataFrame:
    """Replace ``token_ids`` with ``ids_crc32``, the CRC32 of the ids encoded as little-endian 32-bit integers."""

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = from_list_array(batch["token_ids"])
            ids = ids.astype("<i4", copy=False)
            checksums = [
                zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())
            ]
            yield batch.drop_columns("token_ids").append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )

    return df.mapInArrow(
        compute_checksums, f"{df.drop('token_ids').schema.toDDL()}, ids_crc32 bigint"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing menus, ads and other boilerplate."""
    return extract_main_text(_load_table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` of training to measure accuracy."""
    docs = _load_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(2, 4)
    predictions = identify_languages(
        docs, fit_profiles(docs.where(f"NOT {is_held_out}"))
    )
    return predictions.selectExpr(
        "doc_id", f"{is_held_out} AS held_out", "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and supporting examples. A third of the labels are ``held_out``."""
    is_held_out = _is_in_fold(1, 3)
    train_labels = _load_table(spark, data_dir, "labels").where(f"NOT {is_held_out}")
    _, scores = fit_and_score(_load_table(spark, data_dir, "documents"), train_labels)
    prediction_expr = f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted"
    return scores.selectExpr(
        "doc_id", f"{is_held_out} AS held_out", "score", prediction_expr, "evidence"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read back the record metadata."""
    path = scratch_path(spark, "archives")
    write_archives(_load_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, either verbatim or with different parameters."""
    return flag_contamination(
        _load_table(spark, data_dir, "documents"),
        _load_table(spark, data_dir, "benchmark"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_load_table(spark, data_dir, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tokenized corpus and read back each document's start offset, token count and checksum."""
    path = scratch_path(spark, "token-files")
    write_token_files(
        _load_table(spark, data_dir, "documents"),
        path,
        _tokenizer("byte_bpe_50k.json"),
        end_id=2,
    )
    return _with_checksums(read_token_files(spark, path))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each segment's position and checksum."""
    docs = _load_table(spark, data_dir, "documents")
    segments = pack_examples(
        docs, _tokenizer("word_bpe_49k.json"), end_id=1, max_padding=16, as_bytes=True
    )
    checksum_expr = "crc32(token_ids) AS ids_crc32"
    return segments.selectExpr(
        "doc_id",
        "start",
        "length",
        checksum_expr,
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources, and return each document's text and removed line count."""
    docs = _load_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return remove_boilerplate(docs, count_as="lines_removed").drop("source")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    embeddings = _load_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.where("vec_id % 100 = 0")
    ).neighbours


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's hex-encoded 16-byte code, with per-vector and per-label quantization errors."""
    embeddings = _load_table(spark, data_dir, "embeddings")
    codes = with_label_errors(
        encode_vectors(embeddings, train_codebooks(embeddings), "label")
    )
    return codes.selectExpr(
        "vec_id", "lower(hex(code)) AS code", "error", "label_error", "codebooks_sha256"
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to the nearest of 16 centroids, and report per-cluster and overall inertia."""
    assignments = cluster_vectors(_load_table(spark, data_dir, "embeddings")).detailed()
    return assignments.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the default prose quality rules, with the counts that most often decide the result."""
    results = assess_quality(_load_table(spark, data_dir, "documents"))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return results.select("doc_id", *count_cols, "base_failed", "kept")
