"""Tests for benchmark decontamination. All questions are synthetic."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from panelspark.llm.bloom import BloomFilter
from panelspark.llm.decontamination import (
    find_benchmark_matches,
    drop_contaminated,
    family_members,
    flag_contamination,
)
from panelspark.llm.templates import TemplateRule, TemplateTokens, WindowShapes
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
)
from tests.support import frame

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = "{} gives {} a rope of {} {}, and then {} asks {} how much of the rope is left over after the knot."
QUESTION = QUESTION_TEMPLATE.format("Tom", "Ann", "12.5", "meters", "Tom", "Ann")
SHORT_QUESTION = "which river runs through the valley"
CASES = {
    "as written": (QUESTION, (1, 24, 0)),
    "in capitals and respaced": (QUESTION.upper().replace(" ", "\n  "), (1, 24, 0)),
    "with other parameters": (
        QUESTION_TEMPLATE.format("Émile", "Li", "forty", "feet", "Émile", "Li"),
        (1, 24, 4),
    ),
    "with the roles mixed up": (
        QUESTION_TEMPLATE.format("Bo", "Li", "3", "km", "Li", "Max"),
        None,
    ),
    "with two names made one": (
        QUESTION_TEMPLATE.format("Bo", "Bo", "3", "km", "Bo", "Bo"),
        None,
    ),
    "with a slot of another type": (
        QUESTION_TEMPLATE.format("Bo", "Li", "Max", "7", "Bo", "Li")[:-25],
        None,
    ),
    "in large part": (" ".join(QUESTION.split()[3:17]), (1, 14, 0)),
    "as a mere phrase": (" ".join(QUESTION.split()[-9:]), None),
    "as a whole short item": (SHORT_QUESTION, (3, 6, 0)),
    "too short to tell": ("yes or no", None),
}


def flag_with_item_ids(
    docs, benchmark, rule: TemplateRule = TemplateRule()
) -> list[tuple]:
    """Return the contamination flags with the matched family IDs expanded to their member item IDs."""
    item_ids_by_family = defaultdict(set)
    for family_id, item_id in family_members(benchmark, rule).collect():
        item_ids_by_family[family_id].add(item_id)
    flags = flag_contamination(docs, benchmark, rule).collect()
    return [
        (*row[:-1], frozenset().union(*map(item_ids_by_family.get, row.family_ids)))
        for row in flags
    ]


@pytest.fixture(scope="module")
def benchmark():
    rows = [
        (2, QUESTION),
        *[(1, QUESTION)] * 2,
        (3, SHORT_QUESTION),
        (4, "yes or no"),
        (5, None),
        (None, prose(5, 20)),
    ]
    return add_conflicting_columns(frame(rows, ITEMS_SCHEMA))


@pytest.fixture(scope="module")
def flags(benchmark):
    docs = documents(
        [
            (n, f"{prose(n + 10)} {text} {prose(n + 50)}")
            for n, (text, _) in enumerate(CASES.values())
        ]
    )
    return dict(zip(CASES, sorted(flag_with_item_ids(docs, benchmark))))


@pytest.mark.parametrize("case", CASES)
def test_flags_item_embedded_in_document(flags, case):
    match = CASES[case][1]
    duplicate_item_ids = {1: {1, 2}, 3: {3}}
    assert flags[case][1:] == (
        (True, *match, duplicate_item_ids[match[0]])
        if match
        else (False, None, 0, 0, set())
    )


def test_drop_contaminated_handles_edge_case_rows(benchmark):
    words = QUESTION.split()
    partial_rows = [(1, " ".join(words[:12])), (2, " ".join(words[12:]))]
    contaminated_rows = [
        (906, f"{prose(1, 200_000)} {QUESTION}"),
        (None, QUESTION),
        *[(3, prose(5, 20))] * 2,
    ]
    docs = add_conflicting_columns(
        documents([*partial_rows, *make_edge_case_rows(), *contaminated_rows])
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert Counter(clean_df.select("doc_id", "text").collect()) == Counter(
        row[:2] for row in [*partial_rows, *make_edge_case_rows()]
    )


def test_handles_empty_tables(benchmark):
    assert flag_contamination(documents([]), benchmark).collect() == []
    assert flag_contamination(
        documents([(1, QUESTION)]), frame([], ITEMS_SCHEMA)
    ).collect() == [(1, False, None, 0, 0, [])]


def test_shared_passage_is_joined_once_and_flags_match_full_join():
    instruction = prose(600, 15)
    prefix = prose(601, 10)
    items = [
        *((n, f"{instruction} {prose(n, 12)}") for n in range(40)),
        *((n, f"{prefix} {prose(n, 12)}") for n in range(40, 80)),
        *(
            (n, QUESTION_TEMPLATE.format(f"A{n}", f"B{n}", n, "feet", f"A{n}", f"B{n}"))
            for n in range(80, 120)
        ),
    ]
    texts = [
        (1, instruction),
        (2, items[7][1]),
        (3, prefix),
        (None, f"{prefix} {prose(50, 3)}"),
        (5, QUESTION),
    ]
    docs = documents([*texts, (6, CASES["with two names made one"][0])])
    benchmark = frame(items, ITEMS_SCHEMA)
    full_join_flags = flag_with_item_ids(
        docs, benchmark, TemplateRule(family_size=len(items))
    )
    assert Counter(flag_with_item_ids(docs, benchmark)) == Counter(full_join_flags)
    matches = (
        find_benchmark_matches(docs, benchmark)
        .select("doc_id", "item_id", "matched_words")
        .collect()
    )
    assert Counter(matches) == Counter(
        [(1, 0, 15), (2, 0, 15), (2, 7, 27), (None, 50, 13), (5, 80, 24)]
    )


RACE_TEMPLATE = (
    "{} runs {} km in {} minutes and {} runs {} km in {} minutes. Who is faster?"
)
SUM_TEMPLATE = "Add {} kg, {} kg, {} kg and {} kg to {} kg."
MEAN_TEMPLATE = "what is the mean of {} when it is rounded down"


def make_number_sequence(start: int, count: int) -> str:
    return " ".join(map(str, range(start, start + count)))


def get_matches_by_case(cases: dict, items: list[str]) -> dict:
    docs = documents(
        [
            (n, f"{prose(n + 10)} {text} {prose(n + 50)}")
            for n, (text, _) in enumerate(cases.values())
        ]
    )
    rows = sorted(
        flag_contamination(docs, frame(list(enumerate(items)), ITEMS_SCHEMA)).collect()
    )
    return {
        case: row[2:5] if row.contaminated else None for case, row in zip(cases, rows)
    }


def test_slot_heavy_items_match_with_different_parameters():
    items = [
        RACE_TEMPLATE.format("Tom", 5, 30, "Ann", 8, 45),
        SUM_TEMPLATE.format(1, 2, 3, 4, 1),
        MEAN_TEMPLATE.format(make_number_sequence(0, 40)),
        f"put these in rising order: {make_number_sequence(0, 12)}",
        "Convert 5 km 300 m to feet.",
        make_number_sequence(500, 14),
    ]
    cases = {
        "dense throughout": (
            RACE_TEMPLATE.format("Bob", 7, 40, "Eve", 9, 50),
            (0, 18, 6),
        ),
        "with two names made one": (
            RACE_TEMPLATE.format("Bob", 7, 40, "Bob", 9, 50),
            None,
        ),
        "with other wording": (
            RACE_TEMPLATE.format("Bob", 7, 40, "Eve", 9, 50).replace("runs", "swims"),
            None,
        ),
        "two literal words": (SUM_TEMPLATE.format(5, 6, 7, 8, 5), (1, 13, 4)),
        "with a repeat broken": (SUM_TEMPLATE.format(5, 6, 7, 8, 9), None),
        "dense in the middle": (
            MEAN_TEMPLATE.format(make_number_sequence(100, 40)),
            (2, 50, 40),
        ),
        "broken off among the slots": (
            f"what is the mean of {make_number_sequence(100, 10)}",
            (2, 15, 10),
        ),
        "begun among the slots": (
            f"{make_number_sequence(100, 10)} when it is rounded down",
            (2, 15, 10),
        ),
        "dense at the end": (
            f"put these in rising order: {make_number_sequence(100, 12)}",
            (3, 17, 12),
        ),
        "shorter than a window": ("Convert 7 km 250 m to feet.", (4, 7, 2)),
        "only slots, as written": (make_number_sequence(500, 14), (5, 14, 0)),
        "an unrelated table": (make_number_sequence(100, 60), None),
    }
    assert get_matches_by_case(cases, items) == {
        case: match for case, (_, match) in cases.items()
    }


def test_family_of_slot_heavy_items_yields_single_match():
    items = [
        (n, RACE_TEMPLATE.format(f"A{n}", n, n + 100, f"B{n}", n + 200, n + 300))
        for n in range(40)
    ]
    docs = documents([(1, RACE_TEMPLATE.format("Bob", 77, 88, "Eve", 99, 66))])
    matches = find_benchmark_matches(docs, frame(items, ITEMS_SCHEMA))
    assert matches.select("doc_id", "item_id", "matched_words").collect() == [
        (1, 0, 18)
    ]


def test_counts_verbatim_words_despite_inconsistent_slot():
    baking_template = (
        "{} fills {} trays with rolls and later fills {} more trays with buns, then carries all of them down to the "
        "market and sells them before noon, so how many trays does she have to wash when she comes home?"
    )
    cases = {
        "one use of a number changed": (
            baking_template.format("Ann", 2, 5),
            (0, 40, 0),
        ),
        "both uses changed": (baking_template.format("Ann", 5, 5), (0, 41, 1)),
        "too few verbatim words": (
            " ".join(baking_template.format("Eve", 3, 5).split()[:22]),
            None,
        ),
    }
    assert get_matches_by_case(cases, [baking_template.format("Ann", 2, 2)]) == {
        case: match for case, (_, match) in cases.items()
    }


def test_lists_all_items_matched_by_document():
    items = [
        (9, QUESTION),
        (3, SHORT_QUESTION),
        (7, prose(7, 15)),
        (8, prose(8, 15)),
        (None, prose(5, 20)),
    ]
    multi_item_text = f"{QUESTION} {prose(1)} {prose(7, 15)} {SHORT_QUESTION} {prose(2)} {SHORT_QUESTION}"
    docs = documents(
        [(1, multi_item_text), (2, prose(3)), (3, f"{prose(5, 20)} {QUESTION}")]
    )
    rows = sorted(
        (row[0], row[2], row[-1])
        for row in flag_with_item_ids(docs, frame(items, ITEMS_SCHEMA))
    )
    assert rows == [(1, 9, {3, 7, 9}), (2, None, set()), (3, 9, {9, None})]


def test_matches_short_items_unspaced_scripts_and_multiword_parameters():
    chinese_template = (
        "小明有{}个苹果，他给了妹妹{}个，又从商店买了一些，请问他现在还剩多少个苹果？"
    )
    items = [
        "Who wrote Pride and Prejudice?",
        chinese_template.format(15, 3),
        RACE_TEMPLATE.format("Tom", 5, 30, "Ann", 8, 45),
        QUESTION,
    ]
    cases = {
        "five words": ("who wrote pride and prejudice", (0, 5, 0)),
        "five words with other names": ("Who wrote War and Peace?", None),
        "without spaces": (f"题目{items[1]}答案", (1, 34, 0)),
        "without spaces and with other numbers": (
            chinese_template.format("二十七", 4),
            (1, 34, 2),
        ),
        "a phrase without spaces": ("请问他现在还剩多少个苹果？又从商店买了一些", None),
        "units on their numbers": (
            RACE_TEMPLATE.replace(" km", "km").format("Bob", 7, 40, "Eve", 9, 50),
            (2, 18, 6),
        ),
        "several words": (
            RACE_TEMPLATE.format(
                "Mary Jane", "two hundred", "forty-five", "Jean-Luc", 9, "3:30"
            ),
            (2, 18, 6),
        ),
        "a capital before a name": (
            "Yesterday " + QUESTION_TEMPLATE.format("Bo", "Li", 3, "km", "Bo", "Li"),
            (3, 24, 5),
        ),
    }
    assert get_matches_by_case(cases, items) == {
        case: match for case, (_, match) in cases.items()
    }


def test_very_short_item_requires_whole_document_match(benchmark):
    docs = documents([(1, "Yes, or no?"), (2, "Say yes or no.")])
    assert find_benchmark_matches(docs, benchmark).select(
        "doc_id", "item_id"
    ).collect() == [(1, 4)]


def test_item_windows_grow_linearly_with_consecutive_slots():
    for count in (500, 4000):
        windows = TemplateTokens(
            [MEAN_TEMPLATE.format(make_number_sequence(0, count))], TemplateRule()
        ).item_windows()
        assert sum(len(batch["slots"].flatten()) for batch in windows) < 25 * count


def make_random_words(
    rng: random.Random, count: int, template: list[str] | None = None
) -> list[str]:
    """Sample words from a small vocabulary so items overlap, or copy ``template`` with new slot values and noise."""
    word_groups = [
        ["x", "y", "z", "w"],
        ["1", "2", "3"],
        ["Al1", "Bo", "Cy", "Di"],
        ["km", "kg"],
    ]
    if template is None:
        return [
            rng.choice(group)
            for group in rng.choices(
                word_groups, [rng.choice([3, 9]), 2, 1, 1], k=count
            )
        ]
    slot_mapping = {
        old: new
        for group in word_groups[1:]
        for old, new in zip(group, rng.sample(group, len(group)))
    }
    noise_mapping = {old: rng.choice(group) for group in word_groups for old in group}
    return [
        noise_mapping[word] if rng.random() < 0.05 else slot_mapping.get(word, word)
        for word in template
    ]


def reference_matched_word_count(item: list[str], doc: list[str]) -> int:
    """Count matched item words by brute force, checking every item window at every document position."""

    def tokenize(words: list[str]) -> list[tuple[str, list[int], tuple[str, ...]]]:
        tokens = []
        for position, word in enumerate(words):
            kind = (
                "NUMBER"
                if word.isdigit()
                else "NAME" if word.istitle() else "UNIT" if word[0] == "k" else word
            )
            extends_previous = (
                kind in ("NAME", "UNIT") and tokens and tokens[-1][0] == kind
            )
            _, positions, value = tokens.pop() if extends_previous else (kind, [], ())
            tokens.append((kind, [*positions, position], (*value, word)))
        return tokens

    def count_literals(start: int, end: int) -> int:
        return sum(kind.islower() for kind, _, _ in item_tokens[start:end])

    item_tokens, doc_tokens, windows = tokenize(item), tokenize(doc), set()
    for start in range(len(item_tokens) - 7):
        windows.update(
            [
                (start, end)
                for end in range(start + 8, len(item_tokens) + 1)
                if count_literals(start, end) >= 4
            ][:1]
        )
        windows.update(
            [
                (first, start + 8)
                for first in range(start + 1)
                if count_literals(first, start + 8) >= 4
            ][-1:]
        )
    if len(item_tokens) >= 6 and count_literals(0, len(item_tokens)) and not windows:
        windows.add((0, len(item_tokens)))
    doc_ngrams = {tuple(doc[start : start + 8]) for start in range(len(doc))}
    covered = {
        n + offset
        for n in range(len(item) - 7)
        if tuple(item[n : n + 8]) in doc_ngrams
        for offset in range(8)
    }
    windows = {
        (start, end)
        for start, end in windows
        if count_literals(start, end) < end - start
    }
    for shift in range(-len(item_tokens), len(doc_tokens)):
        kind_matches = [
            0 <= n + shift < len(doc_tokens)
            and item_tokens[n][0] == doc_tokens[n + shift][0]
            for n in range(len(item_tokens))
        ]
        aligned = {
            n
            for start, end in windows
            if all(kind_matches[start:end])
            for n in range(start, end)
        }
        pairs = {
            (item_tokens[n][0], item_tokens[n][2], doc_tokens[n + shift][2])
            for n in aligned
        }
        substitutions = {
            (old, new[-1] if kind == "NAME" else new) for kind, old, new in pairs
        }
        names = [new for kind, _, new in pairs if kind == "NAME"]
        if len(substitutions) == len(dict(substitutions)) and len(names) == len(
            set(names)
        ):
            covered.update(position for n in aligned for position in item_tokens[n][1])
    return len(covered)


def test_random_items_match_reference_with_shuffle_joins(nothing_is_broadcast):
    rng = random.Random(0)
    items = [make_random_words(rng, rng.randint(8, 24)) for _ in range(40)]
    docs = [
        make_random_words(rng, 4)
        + make_random_words(rng, 0, item)
        + make_random_words(rng, 3)
        for item in items * 3
    ]
    counts = {
        (d, i): reference_matched_word_count(item, doc)
        for d, doc in enumerate(docs)
        for i, item in enumerate(items)
    }
    expected = {
        pair: count
        for pair, count in counts.items()
        if count >= min(13, len(items[pair[1]]))
    }
    texts = (list(enumerate(map(" ".join, rows))) for rows in (docs, items))
    matches = find_benchmark_matches(
        documents(next(texts)), frame(next(texts), ITEMS_SCHEMA)
    ).collect()
    assert {
        (row.doc_id, row.item_id): row.matched_words for row in matches
    } == expected and 40 < len(expected) < 110


def test_chunked_windows_match_whole_document_windows():
    text = " ".join(make_random_words(random.Random(1), 900))
    rule = TemplateRule()
    shapes = WindowShapes([5, 8], [8, 11], 20)
    match_all_filter = BloomFilter(np.array([-1]))

    def get_distinct_windows(batches) -> set[str]:
        return {
            str(row)
            for batch in batches
            for row in batch.select(["window", "position", "slots"]).to_pylist()
        }

    chunked_windows = TemplateTokens.long_document_windows(
        text, rule, match_all_filter, shapes, step=70
    )
    assert get_distinct_windows(chunked_windows) == get_distinct_windows(
        TemplateTokens([text], rule, match_all_filter).document_windows(shapes)
    )
