"""Tests for rule-based quality filtering. All low-quality texts are synthetic."""

import random
import re
from collections import Counter

import pytest

from panelspark.llm.quality_rules import QualityRule, assess_quality, filter_by_quality
from panelspark.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LINES = [f"The {prose(n, 4)} of {prose(n + 20, 4)}." for n in range(10)]
GOOD = "\n".join(LINES)
CASES = {
    "prose": (GOOD, []),
    "exactly fifty words": (" ".join(GOOD.split()[:50]), []),
    "one word fewer": (" ".join(GOOD.split()[:49]), ["too_short"]),
    "exactly half repeated": (" ".join([*LINES[:6], *LINES[:2]]), []),
    "mostly repeated": (" ".join([*LINES[:6], *LINES[:3]]), ["repetitive"]),
    "run-on words": (GOOD.replace(".", "x" * 70), ["word_length"]),
    "figures": (GOOD.replace(".", "1" * 40), ["few_letters"]),
    "decorated": (GOOD.replace(".", "$$"), ["symbols"]),
    "keywords": (prose(1, 60), ["few_stop_words"]),
    "a refrain": ("\nHey\n".join(LINES), ["repeated_lines"]),
    "a list": ("\n".join(f" • {line}" for line in LINES), ["bullet_lines"]),
    "teasers": (GOOD.replace(".", "...\r"), ["unfinished_lines"]),
}


def reference_quality_counts(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_each_rule_flags_only_expected_texts():
    rows = sorted(
        assess_quality(
            documents([(n, text) for n, (text, _) in enumerate(CASES.values())])
        ).collect()
    )
    assert dict(zip(CASES, (row.broken_rules for row in rows))) == {
        case: rules for case, (_, rules) in CASES.items()
    }
    assert all(row.kept == (not row.broken_rules) for row in rows)


def test_counts_match_reference_on_random_and_edge_case_rows():
    parts = [
        "a",
        "A",
        "b ",
        "🐟",
        "é",
        "#|",
        " ",
        " ",
        "\n",
        "\r\n",
        "\v",
        "\xa0",
        " ",
        "\0",
    ]
    rows = [(n, "".join(random.Random(n).choices(parts, k=n))) for n in range(400)]
    rows += [
        *make_edge_case_rows(),
        (1, "la " * 100_000),
        (2, "a a a"),
        (3, "a a a a"),
        (4, "ab c d a bc d"),
    ]
    quality_df = assess_quality(
        add_conflicting_columns(documents(rows)).selectExpr(
            "*", "1 AS words", "2 AS quality"
        )
    )
    assert Counter(quality_df.select(*BASE_COLUMNS).collect()) == Counter(
        reference_quality_counts(*row[:2]) for row in rows
    )
    assert assess_quality(documents([])).collect() == []


def test_custom_rules_and_stop_words_override_defaults_but_not_base_rules():
    docs = add_conflicting_columns(
        documents(
            [(1, GOOD), (2, GOOD.replace(" of ", " i ").replace(".", "$$")), (3, "i")]
        )
    )
    docs = docs.selectExpr("*", "struct(0 AS n_words) AS counts", "1 AS words")
    filtered_df = filter_by_quality(
        docs,
        [QualityRule("not_polish", "n_stop_words", minimum=1)],
        stop_words=["i", "się"],
    )
    assert filtered_df.columns == docs.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [2]
    with pytest.raises(ValueError, match="can measure only"):
        QualityRule("typo", "n_word", minimum=1)


def test_plan_is_a_projection_that_tokenizes_once(capsys):
    docs = materialize(documents([(1, GOOD)]), "documents")
    for result_df in (assess_quality(docs), filter_by_quality(docs)):
        result_df.explain()
        plan = capsys.readouterr().out
        assert not re.search("Exchange|Python|Arrow|Generate", plan)
        assert plan[: plan.index("FileScan")].count(r"[^\x20\x09-\x0D]+, 0)") == 1
