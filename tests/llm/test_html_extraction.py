"""Tests for HTML main text extraction. The pages defined here are synthetic."""

import re
from html import unescape

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelspark.llm.html_blocks import Page
from panelspark.llm.html_extraction import (
    BlockRules,
    BlockLabel,
    extract_main_text,
    label_block_context_free,
    extract_page_text,
)
from panelspark.llm.words import STOP_WORDS_BY_LANGUAGE
from tests.llm.corpus import add_conflicting_columns
from tests.support import data_folder, frame

PAGES_SCHEMA = "page_id bigint, url string, html string"
LONG_TEXT = " ".join(
    [
        "It was the first of the ships that came to this harbour in a storm, and all were glad of it."
    ]
    * 3
)
MEDIUM_TEXT = "It was the second of the ships that came to this harbour, and all of them were glad."
DIALOGUE_LINES = [
    "Who is at the gate?",
    "It is the pilot of the ship.",
    "Let him in, for it is late.",
]
KEYWORD_SPAM = " ".join(["cheap flights hotels deals"] * 10)
MENU_HTML = '<ul><li><a href="/a">Home</a><li><a href="/b">About the harbour</a></ul>'


@pytest.mark.parametrize(
    "html, label",
    [
        (LONG_TEXT, BlockLabel.GOOD),
        (MEDIUM_TEXT, BlockLabel.NEAR_GOOD),
        ("Yes.", BlockLabel.SHORT),
        (KEYWORD_SPAM, BlockLabel.BAD),
        (MENU_HTML, BlockLabel.BAD),
    ],
)
def test_context_free_labels_use_length_links_and_stop_words(html, label):
    assert label_block_context_free(Page(html).blocks[0], BlockRules()) == label


@pytest.mark.parametrize(
    "blocks, kept",
    [
        ([LONG_TEXT, "Yes.", LONG_TEXT], [LONG_TEXT, "Yes.", LONG_TEXT]),
        ([MENU_HTML, "Log in", LONG_TEXT, "Print", KEYWORD_SPAM], [LONG_TEXT]),
        (
            [LONG_TEXT, "Yes.", MEDIUM_TEXT, "Print", MENU_HTML],
            [LONG_TEXT, "Yes.", MEDIUM_TEXT],
        ),
        ([LONG_TEXT, MENU_HTML, MEDIUM_TEXT, KEYWORD_SPAM], [LONG_TEXT]),
        (
            [MENU_HTML, "<h1>Ships</h1>", LONG_TEXT, "<h2>More</h2>", MENU_HTML],
            ["Ships", LONG_TEXT],
        ),
        ([MENU_HTML, f"<p>{LONG_TEXT}<p>The end.", MENU_HTML], [LONG_TEXT, "The end."]),
        ([MENU_HTML, MEDIUM_TEXT], [MEDIUM_TEXT]),
        (
            [MENU_HTML, "<p>".join(["<h1>Ships</h1>", *DIALOGUE_LINES]), "Print"],
            ["Ships", *DIALOGUE_LINES],
        ),
        ([LONG_TEXT, MENU_HTML, "<p>cheap flights" * 20], [LONG_TEXT]),
    ],
)
def test_ambiguous_blocks_are_labelled_from_neighbours_without_markup_hints(
    blocks, kept
):
    assert (
        extract_page_text("".join(f"<div>{block}</div>" for block in blocks)).split(
            "\n"
        )
        == kept
    )


def test_removes_boilerplate_elements_containing_prose():
    boilerplate_by_tag = "".join(
        f"<{tag}><p>{LONG_TEXT}</p></{tag}>"
        for tag in ("header", "nav", "aside", "form", "footer")
    )
    boilerplate_by_class = "".join(
        f'<div class="x {name}">{LONG_TEXT}</div>'
        for name in ("cookie-notice", "userComments", "ad")
    )
    article = f"<article><header><h1>Ships</h1><p>By me</header><p>One.{boilerplate_by_class}<p>{KEYWORD_SPAM}<p hidden>No.</article>"
    head = '<title>T</title><script>x="</p>"</script><style>p{}</style>'
    page = f'{head}{boilerplate_by_tag}<div class="has-sidebar">{article}</div>'
    assert extract_page_text(page) == f"Ships\nOne.\n{KEYWORD_SPAM}"


def test_excludes_unmarked_prose_outside_dominant_article():
    article = f"<article><p>{LONG_TEXT}<p>{LONG_TEXT}<article>{MEDIUM_TEXT}</article></article>"
    page = f"<div>{LONG_TEXT}</div><form><main><h1>Ships</h1>{article}<div>Back to top</div></main></form>"
    assert extract_page_text(page).split("\n") == [
        "Ships",
        LONG_TEXT,
        LONG_TEXT,
        MEDIUM_TEXT,
    ]


STORY = f"<p>{LONG_TEXT}</p><p>{MEDIUM_TEXT}</p>"
ENTRIES = [f"At {hour} it was calm." for hour in range(5)]
UPDATES_HTML = "".join(f"<article><p>{entry}</p></article>" for entry in ENTRIES)
LAYOUT_CASES = {
    "a live blog": (
        f"<article><h1>Live</h1><p>{LONG_TEXT}</p>{UPDATES_HTML}</article>",
        ["Live", LONG_TEXT, *ENTRIES],
    ),
    "entries side by side": (
        f"<main><article><p>{LONG_TEXT}</p></article>{UPDATES_HTML}</main>",
        [LONG_TEXT, *ENTRIES],
    ),
    "a teaser": (
        f'<article>{STORY}</article><article><h3><a href="/x">Next</a></h3>{LONG_TEXT}</article>',
        [LONG_TEXT, MEDIUM_TEXT],
    ),
    "sections with ambiguous ids": (
        f'<article>{STORY}<section id="market-share"><h2 id="share"><a href="#s">Share</a></h2>{STORY}</section>'
        '<section id="related-work"><p>See below.</p></section></article>',
        [LONG_TEXT, MEDIUM_TEXT, "Share", LONG_TEXT, MEDIUM_TEXT, "See below."],
    ),
    "an ambiguous name among menus": (
        f'{STORY}{MENU_HTML}<div class="related-offers">{LONG_TEXT}</div>',
        [LONG_TEXT, MEDIUM_TEXT],
    ),
    "a name inside a sentence": (
        '<article>It closed at <span class="share-price">42 dollars</span> on <x-day>Friday</x-day>.</article>',
        ["It closed at 42 dollars on Friday."],
    ),
    "all in a form": (
        f"<form>{MENU_HTML}<div>{STORY}</div></form><div>© Harbour</div>",
        [LONG_TEXT, MEDIUM_TEXT],
    ),
    "a form in the story": (
        f"{STORY}<form>{MEDIUM_TEXT}</form>{STORY}",
        [LONG_TEXT, MEDIUM_TEXT] * 2,
    ),
    "all in a named wrapper": (
        f'<div class="content-sidebar-wrap"><div>{STORY}</div><div class="sidebar">{LONG_TEXT}</div></div>',
        [LONG_TEXT, MEDIUM_TEXT],
    ),
    "all in an advert's frame": (
        f'<div class="ad-wrapper"><h1>Ships</h1>{STORY}</div>',
        ["Ships", LONG_TEXT, MEDIUM_TEXT],
    ),
    "a tagged post": (
        f'<article class="post tag-social"><h2>Ships</h2>{STORY}</article>',
        ["Ships", LONG_TEXT, MEDIUM_TEXT],
    ),
    "more comments than story": (
        f'<div>{STORY}</div><ol class="commentlist"><li>{STORY * 5}</ol><div id="disqus_thread">{STORY * 5}</div>',
        [LONG_TEXT, MEDIUM_TEXT],
    ),
    "a site's own name for comments": (
        f'{STORY}<div class="acme-comments-feed">{STORY * 5}</div>',
        [LONG_TEXT, MEDIUM_TEXT],
    ),
    "a table about cookies": (
        '<article><section id="cookies"><table><tr class="header"><th>Name<tr><td>session</table></section></article>',
        ["Name", "session"],
    ),
    "a custom element": (
        f'<article>{STORY}<x-box class="acme-ad-unit">{LONG_TEXT}</x-box>End.',
        [LONG_TEXT, MEDIUM_TEXT, "End."],
    ),
}


@pytest.mark.parametrize("layout", LAYOUT_CASES)
def test_markup_is_treated_only_as_a_hint(layout):
    page, expected_blocks = LAYOUT_CASES[layout]
    assert extract_page_text(page).split("\n") == expected_blocks


@pytest.mark.parametrize(
    "sentence",
    [
        "Вчера вечером в гавань вошли три корабля, и жители города вышли на пристань, чтобы их встретить.",
        "Wczoraj wieczorem do portu wpłynęły trzy statki, a mieszkańcy wyszli na nabrzeże, aby je powitać.",
        "Satamaan saapui eilen illalla kolme laivaa, vaikka myrsky oli kova sekä näkyvyys erittäin huono.",
        "昨天晚上有三艘船驶入港口，城里的居民都来到码头上迎接他们。",
    ],
)
def test_extracts_article_from_plain_markup_with_or_without_stop_word_list(sentence):
    page = f"{MENU_HTML}<div>{sentence * 3}</div><div>{sentence}</div><div>Print</div>{MENU_HTML}<div>{MEDIUM_TEXT}</div>"
    assert extract_page_text(page) == f"{sentence * 3}\n{sentence}"


def reference_two_pass_extraction(blocks: list[tuple[str, bool]]) -> list[str]:
    """Apply the published two-pass algorithm, assuming no markup hints and that each block is a link or has none."""

    def stop_word_density(text: str) -> float:
        words = re.sub("[.,;:!?()\"'’]", " ", text.lower()).split() or [""]
        return max(
            sum(word in stop_words for word in words)
            for stop_words in STOP_WORDS_BY_LANGUAGE.values()
        ) / len(words)

    non_link_texts = [text for text, is_link in blocks if not is_link]
    sentences = [
        text for text in non_link_texts if set(text) & set(".!?")
    ] or non_link_texts
    has_stop_word_list, labels = (
        sum(
            len(text) if stop_word_density(text) >= 0.1 else -len(text)
            for text in sentences
        )
        >= 0,
        [],
    )
    for text, is_link in blocks:
        density = stop_word_density(text) if has_stop_word_list else 1
        density_label = (
            "good"
            if density >= 0.18 and len(text) >= 200
            else "near" if density >= 0.1 else "bad"
        )
        is_bad = is_link or ("©" in text and len(text) < 200)
        labels.append("bad" if is_bad else "short" if len(text) < 70 else density_label)
    if "good" not in labels:
        labels = [label.replace("near", "good") for label in labels]
    for ambiguous_label, min_good_neighbours in (("near", 1), ("short", 2)):
        contexts = ((labels[:n][::-1], labels[n + 1 :]) for n in range(len(labels)))
        neighbour_labels = [
            [
                next((other for other in side if other in ("good", "bad")), "bad")
                for side in pair
            ]
            for pair in contexts
        ]
        resolved_labels = (
            "good" if pair.count("good") >= min_good_neighbours else "bad"
            for pair in neighbour_labels
        )
        labels = [
            resolved if label == ambiguous_label else label
            for label, resolved in zip(labels, resolved_labels)
        ]
    return [text for (text, _), label in zip(blocks, labels) if label == "good"]


def test_sample_pages_match_reference_without_markup_hints():
    for html in pd.read_parquet(f"{data_folder('sf0.01')}/pages.parquet").html:
        parts = re.split(
            r"</?(?:p|div|h1|li|ul|nav|aside|article|footer)\b[^>]*>",
            html.partition("<body>")[2],
        )
        texts = (
            " ".join(unescape(re.sub("<[^>]*>", "", part.replace("<br>", " "))).split())
            for part in parts
        )
        blocks = [
            (text, part.startswith("<a ")) for text, part in zip(texts, parts) if text
        ]
        assert extract_page_text(
            "".join(f"<div>{part}</div>" for part in parts)
        ) == "\n".join(reference_two_pass_extraction(blocks))


@pytest.mark.parametrize(
    "opening, is_kept",
    [
        ('<div class="content-sidebar-wrap"><article>', True),
        ('<form><article class="post tag-social">', True),
        ("<aside><article>", False),
        ("<div hidden><article>", False),
    ],
)
def test_misleading_class_name_does_not_drop_the_only_article(opening, is_kept):
    page = f'{opening}<h1>Ships</h1><p>{LONG_TEXT}<div class="comments">{MEDIUM_TEXT}</div></article><div class="ad">{LONG_TEXT}'
    assert extract_page_text(page) == (f"Ships\n{LONG_TEXT}" if is_kept else "")


def test_handles_html_entities_whitespace_and_unclosed_tags():
    page = "<article><p><b>Fish &amp;\n\t chips&nbsp;&#x1F41F;<br>now<br> <br>A<i>B</b>C<!-- no --><p> &lt;p&gt; "
    assert extract_page_text(page) == "Fish & chips 🐟 now\nABC\n<p>"


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <a href> </a> <div> </div> <li> <![x <!-- <article> <b> </b> < & x".split()
        )
    )
)
def test_malformed_html_yields_trimmed_blocks(parts):
    text = extract_page_text("".join(parts))
    assert not text or all(
        block and block == block.strip() for block in text.split("\n")
    )


def test_handles_edge_case_rows():
    large_html = "<div>" * 5000 + f"<p>{LONG_TEXT}</p>" * 4000
    rows = [
        (1, None, None),
        (2, "u", ""),
        *[(3, "u", "<article>🐟</article>")] * 2,
        (None, "u", large_html),
    ]
    actual = extract_main_text(
        add_conflicting_columns(frame(rows, PAGES_SCHEMA).coalesce(1))
    ).collect()
    assert actual[:4] == [(1, None, "", 0), (2, "u", "", 0), *[(3, "u", "🐟", 1)] * 2]
    assert actual[4].text == "\n".join([LONG_TEXT] * 4000)
    assert extract_main_text(frame([], PAGES_SCHEMA)).collect() == []


@pytest.mark.parametrize("opening", ["<div>", "<span>"])
@pytest.mark.parametrize("depth", [0, 600, 50_000])
def test_markup_hints_apply_at_any_nesting_depth(opening, depth):
    boilerplate = "".join(
        f"<div {attribute}>{LONG_TEXT}</div>"
        for attribute in ('class="ad"', 'id="comments"', "hidden")
    )
    article = f'<article><h1>Ships</h1><p>One.</p>{boilerplate}<p>{MEDIUM_TEXT}<p><a href="/a">{LONG_TEXT}</a></article>'
    assert extract_page_text(opening * depth + article) == f"Ships\nOne.\n{MEDIUM_TEXT}"
