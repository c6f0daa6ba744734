"""Read and write a tokenized corpus as ORC files sorted by ascending document id.

Token ids are stored in an integer array column, which ORC run-length encodes and bit-packs. Files are split into
stripes that tasks read in parallel. Each stripe has a row index with the document id range and a Bloom filter for each
row group, so a document lookup reads only metadata and the matching row group.

A corpus directory contains the shards in ``tokens`` and each shard's global token offset in ``manifest``. The manifest
is written last, so its presence means the corpus is complete.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from panelspark.functions.frames import (
    broadcast_if_small,
    require_columns,
    aggregate_by,
)
from panelspark.llm.arrays import slice_batches_by_bytes, to_list_array
from panelspark.llm.tokenization import SLICE_BYTES, TextEncoder, broadcast_tokenizer

_SHARD_SCHEMA = "doc_id bigint, shard int, shard_start bigint, n_tokens bigint, token_ids array<int>"
_MANIFEST_SCHEMA = "shard int, documents bigint, tokens bigint, tokens_before bigint"


@dataclass(frozen=True)
class OrcLayout:
    """ORC file settings. Targets ``shard_text_bytes`` of input text per file, with at least ``min_shards`` shards."""

    shard_text_bytes: int = 64 << 20
    min_shards: int = 12
    stripe_bytes: int = 8 << 20
    rows_per_index_entry: int = 1000
    bloom_false_positive_rate: float = 0.01
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str]:
        return {
            "compression": self.compression,
            # Format version 0.12 uses RLEv2 integer encoding.
            "orc.write.format": "0.12",
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.rows.between.memory.checks": "256",
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.rows_per_index_entry),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.bloom_false_positive_rate),
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each ``text`` without truncation, append ``end_id`` and write the corpus to a new directory.

    A null or empty text is encoded as just ``end_id``. Rows are not deduplicated. Null ids sort first, and rows with
    the same id are ordered by text hash. Other columns are ignored, and empty input produces an empty corpus.
    """
    require_columns(docs, ["doc_id", "text"], "documents")
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tokens_written = None, 0
        for batch in slice_batches_by_bytes(batches, SLICE_BYTES):
            encoder = encoder or TextEncoder(tokenizer.value)
            ids, offsets = encoder(batch["text"], end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(
                        len(batch), TaskContext.get().partitionId(), np.int32
                    ),
                    "shard_start": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": to_list_array(ids, offsets),
                }
            )
            tokens_written += len(ids)

    texts = docs.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "xxhash64(text) AS tie", "text"
    )
    text_bytes = (
        aggregate_by(
            texts, [], size="coalesce(sum(octet_length(text)), 0) + 8 * count(*)"
        )
        .first()
        .size
    )
    num_shards = max(layout.min_shards, math.ceil(text_bytes / layout.shard_text_bytes))
    sorted_texts = (
        texts.repartitionByRange(num_shards, "doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .drop("tie")
    )
    sorted_texts.mapInArrow(encode_partition, _SHARD_SCHEMA).write.options(
        **layout.writer_options()
    ).orc(f"{path}/tokens")

    shard_totals = aggregate_by(
        _read_shards(spark, path),
        ["shard"],
        documents="count(*)",
        tokens="sum(n_tokens)",
    )
    manifest = shard_totals.selectExpr(
        "*", "sum(tokens) OVER (ORDER BY shard) - tokens AS tokens_before"
    )
    manifest.write.orc(f"{path}/manifest")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).orc(f"{path}/tokens")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``token_ids``.

    Filters on ``doc_id`` are pushed down to ORC, which uses statistics and Bloom filters to skip stripes and row groups.
    """
    manifest = (
        spark.read.schema(_MANIFEST_SCHEMA)
        .orc(f"{path}/manifest")
        .select("shard", "tokens_before")
    )
    joined = _read_shards(spark, path).join(
        broadcast_if_small(manifest, 2 * manifest.count()), "shard"
    )
    return joined.selectExpr(
        "doc_id", "tokens_before + shard_start AS start", "n_tokens", "token_ids"
    )
