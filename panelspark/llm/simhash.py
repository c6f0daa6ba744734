"""Find near-duplicate documents by their SimHash fingerprints (Charikar 2002).

Texts are scanned once. A partial aggregation deduplicates the fingerprints, so later stages process only distinct
64-bit values, regardless of how many rows share each one.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from panelspark.functions.frames import quote_identifier, aggregate_by, with_columns
from panelspark.llm.arrays import slice_batches_by_bytes
from panelspark.llm.components import connected_components
from panelspark.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    select_document_keys,
    document_join_condition,
    prefilter_documents,
    materialize_with_join_hint,
    without,
)
from panelspark.llm.hamming_trie import FINGERPRINT_BITS, find_hamming_edges
from panelspark.operators.joins import skew_aware_join
from panelspark.sources.scratch import materialize

_SHINGLES_PER_STEP = 1 << 15


@dataclass(frozen=True)
class SimHashRule:
    """SimHash settings: words per shingle, maximum Hamming distance between near duplicates, and hash seed."""

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42


def fingerprint(text: bytes, rule: SimHashRule = SimHashRule()) -> int:
    """Compute the signed 64-bit SimHash of a UTF-8 text: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. Repeated shingles count once per occurrence. A
    text shorter than one shingle is treated as a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(rule.shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(rule.seed))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_STEP), np.uint64)):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(chunk)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def fingerprint_documents(
    docs: DataFrame, rule: SimHashRule = SimHashRule()
) -> DataFrame:
    """Return the ``doc_id``, ``text_hash`` and ``fingerprint`` of each row."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches):
            hashes = [
                fingerprint(text or b"", rule)
                for text in batch["text"].cast(pa.large_binary()).to_pylist()
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(hashes, pa.int64())
            )

    return select_document_keys(docs, "text").mapInArrow(
        hash_batches, "doc_id bigint, text_hash bigint, fingerprint bigint"
    )


def find_near_duplicate_groups(
    docs: DataFrame, rule: SimHashRule = SimHashRule()
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and ``fingerprint`` with its connected component of near duplicates.

    ``component_id`` is the smallest id in the group, and ``is_representative`` marks that document. Null and blank
    texts have fingerprint zero and are matched like any other. A null id represents a group only if the group has no
    other id, and ties on id are broken by text hash. Duplicate input rows produce duplicate output rows, other columns
    are ignored, and empty input returns no rows. Texts are never truncated; all words of a text are held in memory at
    once, which takes about eight times the size of the text.
    """
    fingerprints = materialize(fingerprint_documents(docs, rule), "fingerprints")
    sort_key = "named_struct('is_null', doc_id IS NULL, 'doc_id', doc_id, 'text_hash', text_hash)"
    distinct = materialize(
        aggregate_by(
            fingerprints, ["fingerprint"], first=f"min({sort_key})", copies="count(*)"
        ),
        "unique-prints",
    )
    components = materialize_with_join_hint(
        connected_components(find_hamming_edges(distinct, rule.max_distance)),
        "linked-prints",
    )

    grouped = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    grouped = with_columns(
        grouped.where("root IS NOT NULL OR copies > 1"),
        root="coalesce(root, fingerprint)",
    )
    representatives = aggregate_by(
        grouped, ["root"], first="min(first)", key_rows="count(*)"
    )
    representatives = representatives.selectExpr(
        "root", "key_rows", "first.doc_id AS first_id", "first.text_hash AS first_hash"
    )
    members = skew_aware_join(
        grouped.select("fingerprint", "root", "copies"),
        representatives,
        "root",
        spread_by="fingerprint",
    )
    members = members.drop("root").withColumnRenamed("copies", "key_rows")
    return skew_aware_join(
        fingerprints, members, "fingerprint", spread_by="doc_id", how="left"
    ).selectExpr(
        *DOCUMENT_KEY_COLUMNS,
        "fingerprint",
        "coalesce(first_id, doc_id) AS component_id",
        "first_hash IS NULL OR (first_id <=> doc_id AND first_hash = text_hash) AS is_representative",
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimHashRule = SimHashRule()
) -> DataFrame:
    """Keep each group's representative with all its columns. If it has several rows, keep an arbitrary one."""
    groups = find_near_duplicate_groups(docs, rule)
    duplicate_keys = aggregate_by(
        groups, [*DOCUMENT_KEY_COLUMNS, "is_representative"], copies="count(*)"
    )
    duplicate_keys = materialize(
        duplicate_keys.where("copies > 1 OR NOT is_representative"),
        "duplicate-documents",
    )
    unique_docs = without(docs, duplicate_keys)
    repeated_keys = duplicate_keys.where("is_representative").select(
        *DOCUMENT_KEY_COLUMNS
    )
    if repeated_keys.isEmpty():
        return unique_docs
    _, candidates, repeated_keys = prefilter_documents(docs, repeated_keys)
    repeated_docs = candidates.join(
        repeated_keys, document_join_condition(candidates, repeated_keys), "left_semi"
    )
    deduplicated = aggregate_by(
        repeated_docs,
        ["doc_id", "text"],
        row=f"first(struct({', '.join(map(quote_identifier, docs.columns))}))",
    )
    return unique_docs.union(deduplicated.select("row.*"))
