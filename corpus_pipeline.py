"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last
preserve their input columns, including any extra ones, and all accept empty input. Texts are never truncated; the
most memory-intensive stages process long texts in chunks.
"""

import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from panelspark.functions.frames import aggregate_by, with_columns
from panelspark.llm.decontamination import drop_contaminated
from panelspark.llm.language_id import fit_profiles, filter_known_languages
from panelspark.llm.line_dedup import BoilerplateRule, remove_boilerplate
from panelspark.llm.packing import pack_examples
from panelspark.llm.simhash import drop_near_duplicates
from panelspark.session import set_default_arrow_batch_size
from panelspark.sources.filesystem import Folder
from panelspark.sources.scratch import scratch_path, scratch_scope
from panelspark.sources.stores import Journal
from panelspark.sources.tables import read_table

log = logging.getLogger(__name__)


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language profiles from the corpus's ``lang`` labels and drop documents that match none of them.

    Texts that are null, empty or contain no letters are dropped. Unlabeled documents and duplicate rows are
    classified like any other row.
    """
    set_default_arrow_batch_size(spark)
    return filter_known_languages(docs, fit_profiles(docs))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and recompute ``n_chars``.

    One copy of each long shared passage is retained so that syndicated stories stay in the corpus. No rows are
    dropped, even if their text is null or becomes empty: such texts are near-duplicates of each other.
    """
    cleaned_df = remove_boilerplate(docs, BoilerplateRule(spare_syndicated=True))
    return with_columns(cleaned_df, n_chars="CAST(char_length(text) AS bigint)")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ID. Null and blank texts form one cluster."""
    set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    set_default_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, returning one row per chunk with its token IDs.

    A null text is encoded as just the end-of-sequence token.
    """
    set_default_arrow_batch_size(spark)
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_examples(docs, tokenizer_path, end_id=1, max_padding=16)


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def _compute_run_signature(spark: SparkSession, sf_dir: str) -> list[str]:
    """Return the stage names and a digest of each input table's file paths, sizes and modification times."""
    hash_expr = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS entry"
    hash_dfs = (
        read_table(spark, sf_dir, name).selectExpr(hash_expr).distinct()
        for name in ("documents", "benchmark")
    )
    return [
        *dict(STAGES),
        *(
            str(aggregate_by(df, [], digest="bit_xor(entry)").first().digest)
            for df in hash_dfs
        ),
    ]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each stage's result under ``output``.

    Given the same ``output`` and unchanged inputs, an interrupted run resumes from its first incomplete stage. If
    ``output`` is omitted, results go to the shared scratch directory. Each checkpoint written by this run is deleted
    once the next one is complete.
    """
    signature = output and _compute_run_signature(spark, sf_dir)
    output = output or scratch_path(spark, "pipeline")
    journal = Journal(spark, f"{output}/journal")
    previous_checkpoint = None
    progress = journal.read()
    num_completed = (
        progress["finished"] if progress and progress["signature"] == signature else 0
    )
    docs = (
        spark.read.parquet(f"{output}/{progress['result']}")
        if num_completed
        else read_table(spark, sf_dir, "documents")
    )
    for stage_number, (name, stage) in enumerate(
        STAGES[num_completed:], num_completed + 1
    ):
        log.info("Running the stage %s.", name)
        result_dir = f"{name}-{uuid.uuid4().hex}"
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{output}/{result_dir}")
        journal.record(signature=signature, finished=stage_number, result=result_dir)
        if previous_checkpoint:
            previous_checkpoint.remove()
        docs = spark.read.parquet(f"{output}/{result_dir}")
        previous_checkpoint = Folder(spark, f"{output}/{result_dir}")
    return docs
