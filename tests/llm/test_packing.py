from collections import Counter, defaultdict

import numpy as np
import pytest

from panelspark.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_examples,
    bin_pack_chunks,
)
from panelspark.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    load_reference_encoder,
    prose,
    get_tokenizer_path,
    add_conflicting_columns,
)
from tests.support import frame

TOKENIZER_NAME = "word_bpe_49k"


def group_rows(rows, group_key: str, sort_key: str) -> dict:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[sort_key]):
        groups[row[group_key]].append(row)
    return groups


def test_greedily_selects_fitting_chunk_with_largest_dot_product():
    rng = np.random.default_rng(0)
    lengths = rng.integers(1, 65, 200)
    demands = np.column_stack(
        [lengths, np.ones(200), rng.integers(0, 33, 200).clip(max=lengths)]
    ) / [64, 4, 32]
    pending = set(range(200))
    for sequence in bin_pack_chunks(
        lengths, demands[:, 2] * 32, SequenceLimits(64, 4, 32)
    ):
        remaining_capacity = np.ones(3)
        for chunk_index, *_ in sequence:
            assert demands[chunk_index] @ remaining_capacity == max(
                demands[n] @ remaining_capacity
                for n in pending
                if (demands[n] <= remaining_capacity).all()
            )
            pending.remove(chunk_index)
            remaining_capacity -= demands[chunk_index]
        assert (remaining_capacity >= 0).all() and not any(
            (demands[n] <= remaining_capacity).all() for n in pending
        )
    assert not pending


def test_breaks_ties_by_input_order():
    lengths = np.array([2, 4, 2, 4, 4, 2])
    sequences = bin_pack_chunks(lengths, lengths, SequenceLimits(6, 6, 6))
    assert [[segment.piece for segment in sequence] for sequence in sequences] == [
        [1, 0],
        [3, 2],
        [4, 5],
    ]


def test_sequences_at_segment_limit_need_no_padding():
    chunks = pack_examples(
        documents([(n, "a b") for n in range(3001)]),
        get_tokenizer_path(TOKENIZER_NAME),
        1,
        max_padding=16,
    )
    chunks = materialize(chunks, "pieces")
    expected_ids = [*load_reference_encoder(TOKENIZER_NAME)("a b"), 1]
    sequences = assemble_sequences(chunks, pad_id=0).collect()
    assert (
        sum(len(row.input_ids) for row in sequences) == 9003
        and max(len(row[-1]) for row in sequences) <= 256
    )
    for doc_chunks in group_rows(chunks.collect(), "doc_id", "start").values():
        assert [
            token for chunk in doc_chunks for token in chunk.token_ids
        ] == expected_ids


def test_limits_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        SequenceLimits(loss_tokens=0)


@pytest.mark.parametrize("max_padding", [None, 0])
def test_packs_instructions_within_token_segment_and_loss_limits(max_padding):
    # The instruction examples are synthetic.
    rows = [
        (n, prose(n, n % 50) or None, prose(n + 500, n * 7 % 23)) for n in range(400)
    ]
    examples = frame(rows, "doc_id bigint, question string, text string").coalesce(2)
    limits = SequenceLimits(tokens=96, segments=3, loss_tokens=40)
    packed_df = pack_examples(
        examples,
        get_tokenizer_path(TOKENIZER_NAME),
        1,
        limits,
        "question",
        max_padding,
        pool_size=64,
    )
    packed_df = materialize(packed_df, "pieces")
    chunks = packed_df.collect()
    encode = load_reference_encoder(TOKENIZER_NAME)

    for doc_id, segments in group_rows(chunks, "doc_id", "start").items():
        prompt = encode(rows[doc_id][1])
        answer = [*encode(rows[doc_id][2]), 1]
        assert [
            token for chunk in segments for token in chunk.token_ids
        ] == prompt + answer
        assert sum(chunk.loss_tokens for chunk in segments) == len(answer)
    chunks_by_sequence = group_rows(chunks, "sequence_id", "offset")
    for sequence in assemble_sequences(packed_df, pad_id=0, length=96).collect():
        segments = chunks_by_sequence.pop(sequence.sequence_id)
        token_ids = [token for chunk in segments for token in chunk.token_ids]
        assert [chunk.offset for chunk in segments] == np.cumsum(
            [0, *sequence.segment_lengths[:-1]]
        ).tolist()
        assert sequence.input_ids == (
            token_ids
            if len(token_ids).bit_count() == 1
            else token_ids + [0] * (96 - len(token_ids))
        )
        assert (
            len(token_ids) <= 96
            and len(segments) <= 3
            and sum(sequence.loss_mask) <= 40
        )
    assert not chunks_by_sequence and len({chunk.doc_id for chunk in chunks}) == 400


def test_edge_case_rows_preserve_all_tokens_with_low_padding():
    rows = [*make_edge_case_rows(), *((n, prose(n, 3 * n)) for n in range(300))]
    docs = add_conflicting_columns(documents(rows))
    encode = load_reference_encoder(TOKENIZER_NAME)
    chunks = pack_examples(
        docs, get_tokenizer_path(TOKENIZER_NAME), 1, max_padding=16
    ).collect()
    token_counts = Counter(
        (chunk.doc_id, token) for chunk in chunks for token in chunk.token_ids
    )
    assert token_counts == Counter(
        (row[0], token) for row in rows for token in [*encode(row[1]), 1]
    )
    assert token_counts.total() > 0.98 * 2048 * len(
        {chunk.sequence_id for chunk in chunks}
    )
    assert (
        pack_examples(documents([]), get_tokenizer_path(TOKENIZER_NAME), 1).collect()
        == []
    )
