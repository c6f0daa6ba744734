import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from panelspark.llm.components import connected_components
from panelspark.llm.hamming_trie import find_hamming_edges
from panelspark.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
)
from tests.support import frame

UINT64_MASK = 2**64 - 1


def reference_fingerprint(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = (
        [" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return set(components.values())


@settings(deadline=None, database=None)
@given(st.text("aBÉé \t\n\x0b\x1c\xa0\x00🐟", max_size=30))
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) & UINT64_MASK == reference_fingerprint(text)


@pytest.mark.parametrize("budget, node_capacity", [(2, 10_000), (3, 10_000), (2, 40)])
def test_hamming_trie_components_match_brute_force(budget, node_capacity):
    rng = random.Random(budget)
    fingerprints = [0, -1, *(rng.randrange(-(2**63), 2**63) for _ in range(100))]
    for _ in range(900):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(
            (
                ((rng.choice(fingerprints[:3] * 99 + fingerprints) ^ flip_mask) + 2**63)
                & UINT64_MASK
            )
            - 2**63
        )
    fingerprints = sorted(set(fingerprints))
    expected_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & UINT64_MASK).bit_count() <= budget
    ]
    edges = find_hamming_edges(
        frame(list(zip(fingerprints)), "fingerprint bigint").coalesce(2),
        budget,
        node_capacity,
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, expected_edges
    )


def test_connected_components_on_path_and_star_graphs():
    edges = [
        *pairwise(range(60)),
        *((100, spoke) for spoke in range(101, 160)),
        (7, 7),
        (200, 201),
        (201, 200),
    ]
    roots = connected_components(
        frame(edges, "a bigint, b bigint").coalesce(2)
    ).collect()
    nodes = {node for edge in edges for node in edge}
    assert len(roots) == len(nodes)
    assert {
        frozenset(r.node for r in roots if r.root == row.root) for row in roots
    } == find_connected_components(nodes, edges)


def test_hub_node_is_salted_when_broadcast_is_disabled(
    nothing_is_broadcast, monkeypatch
):
    monkeypatch.setattr("panelspark.operators.joins.ROWS_PER_SALT", 10)
    edges = [
        *((0, spoke) for spoke in range(1, 40)),
        *((spoke, 0) for spoke in range(30, 70)),
        (100, 101),
    ]
    roots = connected_components(
        frame(edges, "a bigint, b bigint").coalesce(2)
    ).collect()
    components = {
        frozenset(other.node for other in roots if other.root == row.root)
        for row in roots
    }
    assert len(roots) == 72 and components == {
        frozenset(range(70)),
        frozenset([100, 101]),
    }


def test_near_duplicate_groups_match_brute_force():
    texts = [prose(n % 6, 1500) + f" {prose(n, n // 6)}" for n in range(48)]
    fingerprints = [reference_fingerprint(text) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(48), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    expected = {
        (n, fingerprints[n], min(group), n == min(group))
        for group in find_connected_components(range(48), edges)
        for n in group
    }
    actual = find_near_duplicate_groups(documents(list(enumerate(texts)))).collect()
    assert {
        (
            row.doc_id,
            row.fingerprint & UINT64_MASK,
            row.component_id,
            row.is_representative,
        )
        for row in actual
    } == expected
    assert len({row.component_id for row in actual}) < len(set(fingerprints))


def test_drop_near_duplicates_keeps_one_row_per_group_for_edge_cases():
    docs = add_conflicting_columns(
        documents(
            [*make_edge_case_rows(), (None, prose(905)), (950, prose(907).upper())]
        )
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(
        row.doc_id for row in deduplicated_df.select("doc_id").collect()
    ) == {901: 1, 904: 1, 905: 1, 906: 2, None: 1}


def test_empty_input_returns_no_rows():
    assert (
        find_near_duplicate_groups(documents([])).collect()
        == drop_near_duplicates(documents([])).collect()
        == []
    )
