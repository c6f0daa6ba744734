from collections import Counter

import pytest

import corpus_pipeline
from panelspark.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    load_reference_encoder,
    prose,
    add_conflicting_columns,
)
from tests.support import Stopped, frame

ITEMS_SCHEMA = "item_id bigint, text string"
NOTICE, QUESTION = prose(700, 9), prose(701, 30)


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    valid_rows = [(n, f"{prose(n)}\n{NOTICE}", "aa", f"site {n}") for n in range(12)]
    invalid_rows = [
        (20, "12 34 !!"),
        (21, prose(3).upper()),
        (22, f"{prose(22)} {QUESTION}"),
    ]
    frame([(1, QUESTION)], ITEMS_SCHEMA).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    docs = input_docs = add_conflicting_columns(
        documents([*valid_rows, *invalid_rows, *make_edge_case_rows()])
    )

    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        previous_docs, docs = docs, materialize(
            stage(spark, docs, str(tmp_path)), "stage"
        )
        assert docs.dtypes == input_docs.dtypes
        removed_ids.append(
            sorted(
                row.doc_id
                for row in previous_docs.select("doc_id")
                .exceptAll(docs.select("doc_id"))
                .collect()
            )
        )
    assert removed_ids == [[20, 901, 902, 903], [], [21, 905], [22]]
    assert docs.where("doc_id = 3").select("text", "n_chars").collect() == [
        (prose(3), len(prose(3)))
    ]

    encode = load_reference_encoder("word_bpe_49k")
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    expected = Counter(
        (row.doc_id, token)
        for row in docs.collect()
        for token in [*encode(row.text), 1]
    )
    assert (
        Counter((chunk.doc_id, token) for chunk in chunks for token in chunk.token_ids)
        == expected
    )


def test_empty_tables_return_no_rows(spark, tmp_path):
    documents([]).write.parquet(str(tmp_path / "documents.parquet"))
    frame([], ITEMS_SCHEMA).write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_interrupted_run_resumes_from_checkpoint_unless_input_changed(
    spark, tmp_path, monkeypatch
):
    documents([(1, "a")]).write.parquet(str(tmp_path / "documents.parquet"))
    frame([], ITEMS_SCHEMA).write.parquet(str(tmp_path / "benchmark.parquet"))
    paths = (str(tmp_path), str(tmp_path / "out"))
    started_stages = []

    def make_stage(name: str):
        def append_name(spark, docs, folder):
            started_stages.append(name)
            if started_stages == [*"xyz"]:
                raise Stopped
            return docs.selectExpr(f"text || '{name}' AS text")

        return name, append_name

    monkeypatch.setattr(corpus_pipeline, "STAGES", [make_stage(name) for name in "xyz"])
    with pytest.raises(Stopped):
        corpus_pipeline.run(spark, *paths)
    assert [path.name[0] for path in (tmp_path / "out").glob("?-*")] == ["y"]
    assert [corpus_pipeline.run(spark, *paths).first().text for _ in range(2)] == [
        "axyz"
    ] * 2
    documents([(2, "b")]).write.parquet(
        str(tmp_path / "documents.parquet"), mode="append"
    )
    assert (
        corpus_pipeline.run(spark, *paths).count() == 2
        and "".join(started_stages) == "xyzzxyz"
    )
