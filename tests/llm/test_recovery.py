"""Tests that jobs produce the same output when tasks fail partway through and are retried."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark import TaskContext

from panelspark.llm.packing import pack_examples
from panelspark.llm.token_files import read_token_files, write_token_files
from panelspark.llm.warc import read_archives, read_index, write_archives
from tests.llm.corpus import documents, prose, get_tokenizer_path


def inject_first_attempt_failure(df):
    """Pass rows through unchanged, failing each task's first attempt after it has yielded all its batches."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("This task is lost on purpose.")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def round_trip_archives(docs, path):
    write_archives(
        docs.selectExpr("doc_id AS page_id", "source AS url", "text AS html"), path
    )
    indexed_files = {row.file for row in read_index(docs.sparkSession, path).collect()}
    assert {file.name for file in Path(path).glob("*.warc.zst")} == indexed_files
    return read_archives(docs.sparkSession, path)


def round_trip_token_files(docs, path):
    write_token_files(docs, path, get_tokenizer_path("byte_bpe_50k"), end_id=2)
    return read_token_files(docs.sparkSession, path)


def round_trip_packed_sequences(docs, path):
    pack_examples(
        docs, get_tokenizer_path("word_bpe_49k"), end_id=1, pool_size=32
    ).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


@pytest.fixture
def small_batches(spark):
    """Reduce the Arrow batch size so that a task writes partial output before it fails."""
    original_value = spark.conf.get(
        conf_key := "spark.sql.execution.arrow.maxBytesPerBatch"
    )
    spark.conf.set(conf_key, "16k")
    yield
    spark.conf.set(conf_key, original_value)


@pytest.mark.parametrize(
    "job", [round_trip_archives, round_trip_token_files, round_trip_packed_sequences]
)
def test_task_retries_do_not_drop_or_duplicate_rows(job, tmp_path, small_batches):
    docs = documents([(n, prose(n % 500, 300)) for n in range(600)])
    baseline_df = job(docs, str(tmp_path / "calm"))
    retried_df = job(inject_first_attempt_failure(docs), str(tmp_path / "disturbed"))
    expected = Counter(map(str, baseline_df.collect()))
    assert len(expected) == 600 and Counter(map(str, retried_df.collect())) == expected
