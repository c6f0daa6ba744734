import random
import re
from collections import Counter

import pytest

from panelspark.llm.line_dedup import (
    BoilerplateRule,
    explode_hashed_lines,
    remove_boilerplate,
    find_boilerplate_lines,
)
from panelspark.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
)


def test_low_precision_sketches_find_exact_set_of_lines(spark):
    site_counts = [1, 10, *range(190, 211), 1500]
    pages = [
        (
            n,
            "\n".join(
                f"line {site_count}" for site_count in site_counts if n < site_count
            ),
            "aa",
            str(n),
        )
        for n in range(1500)
    ]
    rule = BoilerplateRule(min_sites=200, sketch_bits=7)
    boilerplate_lines = find_boilerplate_lines(
        explode_hashed_lines(documents(pages * 2), rule), rule
    ).collect()
    assert sorted(row.sites for row in boilerplate_lines if row.is_exact) == list(
        range(200, 211)
    )
    assert [row.sites > 1000 for row in boilerplate_lines if not row.is_exact] == [True]


def test_removes_only_lines_meeting_min_sites_with_edge_case_rows():
    cases = [
        ((1, "Cookies\nown\n\n  Cookies\r\ntwice", "aa", "a"), "own\n\ntwice", 2),
        *[((2, "Cookies", "aa", "b"), "", 1)] * 2,
        ((906, "\ntwice\nCookies\n", "aa", "c"), "\ntwice\n", 1),
        ((None, "Cookies\ntwice\ncookies", "aa", None), "twice\ncookies", 1),
        ((3, "own\nCookies\n" * 50_000, "aa", "a"), "own\n" * 50_000, 50_000),
    ]
    docs = add_conflicting_columns(
        documents([*make_edge_case_rows(), *(row for row, _, _ in cases)])
    )
    cleaned_df = remove_boilerplate(
        docs, BoilerplateRule(min_sites=3), count_as="removed"
    )
    assert cleaned_df.columns == [*docs.columns, "removed"]
    expected = [
        *((*row[:2], 0) for row in make_edge_case_rows()),
        *((row[0], text, count) for row, text, count in cases),
    ]
    assert Counter(cleaned_df.select("doc_id", "text", "removed").collect()) == Counter(
        expected
    )


def test_optionally_keeps_one_copy_of_syndicated_text():
    story = "Storm closes harbour\n\nNo ship was lost."
    cases = [
        *[((1, story, "aa", "a"), story)] * 2,
        *(
            ((doc_id, story, "aa", site), "")
            for doc_id, site in [(2, "b"), (3, "c"), (None, "d"), (4, None)]
        ),
        *(
            ((doc_id, "Cookies\nown", "aa", site), "own")
            for doc_id, site in [(5, "a"), (6, "b")]
        ),
        *(((doc_id, "Cookies", "aa", "c"), "") for doc_id in (7, 8)),
    ]
    docs = add_conflicting_columns(
        documents([*make_edge_case_rows(), *(row for row, _ in cases)])
    )
    cleaned_df = remove_boilerplate(
        docs, BoilerplateRule(min_sites=3, spare_syndicated=True)
    )
    expected = [
        *(row[:2] for row in make_edge_case_rows()),
        *((row[0], text) for row, text in cases),
    ]
    assert Counter(cleaned_df.select("doc_id", "text").collect()) == Counter(expected)


def reference_line_dedup(rows: list[tuple], min_sites: int) -> list[tuple[int, str]]:
    line_site_pairs = {
        (line.strip(" \t\r"), site)
        for _, text, _, site in rows
        for line in text.split("\n")
        if site
    }
    site_counts = Counter(line for line, _ in line_site_pairs if line)
    retained_lines = (
        [
            line
            for line in row[1].split("\n")
            if site_counts[line.strip(" \t\r")] < min_sites
        ]
        for row in rows
    )
    return list(enumerate(map("\n".join, retained_lines)))


@pytest.mark.parametrize("max_shipped_lines", [0, 1000], ids=["joined", "in place"])
def test_matches_reference_on_random_texts(nothing_is_broadcast, max_shipped_lines):
    rng = random.Random(0)
    lines = [f"{' ' * (n % 2)}{n // 2 or ''}" for n in range(400)]
    rows = [
        (n, "\n".join(rng.choices(lines, k=n % 7)), "aa", rng.choice([*"abcdef", None]))
        for n in range(300)
    ]
    rule = BoilerplateRule(min_sites=4, max_shipped_lines=max_shipped_lines)
    cleaned_df = remove_boilerplate(add_conflicting_columns(documents(rows)), rule)
    assert sorted(
        cleaned_df.select("doc_id", "text").collect()
    ) == reference_line_dedup(rows, 4)


@pytest.mark.parametrize("max_shipped_lines", [0, 1000], ids=["joined", "in place"])
def test_keeps_exactly_one_full_copy_of_story_with_different_bylines(max_shipped_lines):
    story = "\n\n".join(prose(n, 12) for n in range(20))
    rows = [(n, f"By writer {n}\n{story}", "aa", f"site {n}") for n in range(1, 13)]
    excerpt_row = (
        0,
        "\n".join(["Elsewhere:", *(prose(n, 12) for n in range(5))]),
        "aa",
        "digest",
    )
    rule = BoilerplateRule(spare_syndicated=True, max_shipped_lines=max_shipped_lines)
    texts = [
        row.text.strip()
        for row in sorted(
            remove_boilerplate(documents([*rows, excerpt_row]), rule).collect()
        )
    ]
    assert texts == [
        "Elsewhere:",
        f"By writer 1\n{story}",
        *(f"By writer {n}" for n in range(2, 13)),
    ]


def test_does_not_shuffle_text_when_all_documents_have_boilerplate(
    nothing_is_broadcast, capsys
):
    docs = materialize(
        documents([(n, f"Cookies\n{n}", "aa", str(n)) for n in range(30)]), "documents"
    )
    remove_boilerplate(docs).explain()
    assert not re.search("Exchange|Join", capsys.readouterr().out)


def test_empty_table_returns_no_rows():
    assert (
        remove_boilerplate(
            documents([]), BoilerplateRule(spare_syndicated=True)
        ).collect()
        == []
    )
