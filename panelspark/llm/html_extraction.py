"""Extract the main text of web pages by classifying their blocks in two passes, after Pomikálek (2011).

The first pass labels each block independently by its length, link density and stop-word density. The second pass
resolves short and borderline blocks, such as headings and one-line paragraphs, from their nearest good or bad
neighbours.

Both passes use markup as a prior. Blocks inside an article get more lenient thresholds, and the article boundary counts
as a good neighbour. Blocks clearly marked up as boilerplate are bad, and possible boilerplate is downgraded by one
label. A form or layout element that contains most of the page's prose is treated as a wrapper, regardless of its name.
"""

import enum
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from panelspark.functions.frames import require_columns, with_columns
from panelspark.llm.arrays import slice_batches_by_bytes
from panelspark.llm.html_blocks import HEADING_TAGS, TextBlock, BoilerplateLevel, Page
from panelspark.llm.words import STOP_WORDS_BY_LANGUAGE

_PUNCTUATION_PATTERN = re.compile(r"[.,;:!?()\"'’]")
_SENTENCE_END_PATTERN = re.compile(r"[.!?。！？।؟]")

# Kana, Han ideographs and Hangul syllables. Each carries about as much information as three letters.
_CJK_PATTERN = re.compile("[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af]+")


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for block classification.

    Lengths are in letters. The densities are tuned for ``stop_words`` lists of each language's most common words.
    """

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.10
    high_stop_density: float = 0.18
    max_link_density: float = 0.33
    max_article_link_density: float = 0.7
    stop_words: tuple[frozenset[str], ...] = tuple(STOP_WORDS_BY_LANGUAGE.values())

    def stop_density(self, text: str) -> float:
        """Return the highest stop-word density across the lists, stopping early at ``high_stop_density``.

        Returns 1.0 if there are no lists, so that all text counts as prose.
        """
        words = _PUNCTUATION_PATTERN.sub(" ", text.lower()).split()
        max_density = 0.0 if self.stop_words else 1.0
        for stop_list in self.stop_words:
            if (
                max_density := max(
                    max_density,
                    sum(map(stop_list.__contains__, words)) / max(len(words), 1),
                )
            ) >= self.high_stop_density:
                break
        return max_density


class BlockLabel(enum.IntEnum):
    BAD = enum.auto()
    SHORT = enum.auto()
    NEAR_GOOD = enum.auto()
    GOOD = enum.auto()


def _weighted_length(text: str) -> int:
    return (
        len(text)
        if text.isascii()
        else len(text) + 2 * sum(map(len, _CJK_PATTERN.findall(text)))
    )


def label_block_context_free(block: TextBlock, rules: BlockRules) -> BlockLabel:
    """Label a single block without considering its neighbours.

    Inside an article, low stop-word density gives ``NEAR_GOOD`` rather than ``BAD``, as it may be a listing or a table.
    """
    length = _weighted_length(block.text)
    if block.link_density > (
        rules.max_article_link_density if block.article else rules.max_link_density
    ):
        return BlockLabel.BAD
    if not block.article and "©" in block.text and length < rules.long_length:
        return BlockLabel.BAD
    if length < rules.short_length:
        return BlockLabel.SHORT
    density = rules.stop_density(block.text)
    if density >= rules.high_stop_density and length >= rules.long_length:
        return BlockLabel.GOOD
    return (
        BlockLabel.NEAR_GOOD
        if density >= rules.low_stop_density or block.article
        else BlockLabel.BAD
    )


def label_blocks(blocks: Sequence[TextBlock], rules: BlockRules) -> list[BlockLabel]:
    """Run the first pass. Consecutive short or near-good paragraphs, as in dialogue, are also labelled as one block."""

    def get_run_key(labelled: tuple[TextBlock, BlockLabel]) -> int | None:
        block, label = labelled
        return (
            block.parent
            if block.tag == "p" and label in (BlockLabel.SHORT, BlockLabel.NEAR_GOOD)
            else None
        )

    labels = []
    for parent, run in groupby(
        ((block, label_block_context_free(block, rules)) for block in blocks),
        get_run_key,
    ):
        paragraphs, run_labels = zip(*run)
        merged_label = BlockLabel.BAD
        if parent is not None and len(paragraphs) > 1:
            merged_label = label_block_context_free(
                paragraphs[0]._replace(
                    text=" ".join(block.text for block in paragraphs)
                ),
                rules,
            )
        labels += [max(label, merged_label) for label in run_labels]
    return labels


def _find_nearest_labelled(
    is_labelled: Sequence[bool],
) -> list[tuple[int | None, int | None]]:
    """For each position, return the nearest labelled positions at or before it and at or after it."""
    positions = [
        position if has_label else None
        for position, has_label in enumerate(is_labelled)
    ]
    before, after = (
        list(accumulate(ordered, lambda acc, x: acc if x is None else x))
        for ordered in (positions, positions[::-1])
    )
    return list(zip(before, after[::-1]))


def label_by_neighbours(
    blocks: Sequence[TextBlock],
    labels: Sequence[BlockLabel],
    boundary_label: BlockLabel,
) -> list[BlockLabel]:
    """Run the second pass, assuming ``boundary_label`` before the first block and after the last.

    A near-good block needs one good neighbour. A short block needs two, or one related good neighbour: a block with
    the same parent element or, for a heading, the text that follows it.
    """
    labels = list(labels)

    def is_good(position: int | None) -> bool:
        return (
            boundary_label if position is None else labels[position]
        ) == BlockLabel.GOOD

    for position, neighbours in enumerate(
        _find_nearest_labelled(
            [label in (BlockLabel.GOOD, BlockLabel.BAD) for label in labels]
        )
    ):
        if labels[position] == BlockLabel.NEAR_GOOD:
            labels[position] = (
                BlockLabel.GOOD if any(map(is_good, neighbours)) else BlockLabel.BAD
            )
    for position, (before, after) in enumerate(
        _find_nearest_labelled([label != BlockLabel.SHORT for label in labels])
    ):
        if labels[position] == BlockLabel.SHORT:
            block = blocks[position]
            good_neighbours = [
                neighbour for neighbour in (before, after) if is_good(neighbour)
            ]
            if block.tag in HEADING_TAGS:
                is_related = is_good(after) or (
                    before is None and boundary_label == BlockLabel.GOOD
                )
            else:
                is_related = any(
                    neighbour is not None and blocks[neighbour].parent == block.parent
                    for neighbour in good_neighbours
                )
            labels[position] = (
                BlockLabel.GOOD
                if len(good_neighbours) == 2 or is_related
                else BlockLabel.BAD
            )
    return labels


def _compute_content_weights(blocks: Sequence[TextBlock]) -> list[float]:
    """Weight each block by its non-link text length, boosted in an article or main element, more so if it has an h1."""
    titled_regions = {
        region
        for block in blocks
        if block.tag == "h1"
        for region in (block.article, block.main)
        if region
    }

    def get_boost(*regions: int) -> int:
        return 9 if titled_regions.intersection(regions) else 3 if any(regions) else 1

    return [
        get_boost(block.article, block.main)
        * len(block.text)
        * max(1 - block.link_density, 0)
        for block in blocks
    ]


def _resolve_boilerplate_levels(
    page: Page, rules: BlockRules
) -> list[BoilerplateLevel]:
    """Return the effective boilerplate level of the text directly inside each candidate element, exempting wrappers."""
    candidates = page.suspects
    titled_indices = {block.suspect for block in page.blocks if block.tag == "h1"}
    for index in range(len(candidates) - 1, 0, -1):
        if index in titled_indices:
            titled_indices.add(candidates[index].outer)
    is_certain = [False]
    for index, (level, parent, is_by_name) in enumerate(candidates[1:], 1):
        is_certain.append(
            is_certain[parent]
            or (
                level == BoilerplateLevel.CERTAIN
                and not (is_by_name and index in titled_indices)
            )
        )

    uncertain_blocks = [block for block in page.blocks if not is_certain[block.suspect]]
    weights, lengths = Counter(), Counter()
    for block, weight in zip(
        uncertain_blocks, _compute_content_weights(uncertain_blocks)
    ):
        weights[block.suspect] += weight
        lengths[block.suspect] += len(block.text) * (block.tag not in HEADING_TAGS)
    for index in range(len(candidates) - 1, 0, -1):
        weights[candidates[index].outer] += weights[index]
        lengths[candidates[index].outer] += lengths[index]

    levels = [BoilerplateLevel.NONE]
    for index, (level, parent, _) in enumerate(candidates[1:], 1):
        is_wrapper = (
            2 * weights[index] > weights[0] and lengths[index] >= rules.short_length
        )
        levels.append(
            max(levels[parent], BoilerplateLevel.NONE if is_wrapper else level)
        )
    return levels


def _drop_teasers(blocks: Sequence[TextBlock], rules: BlockRules) -> list[TextBlock]:
    """Drop teaser articles (a linked heading with a brief summary) if the page has other substantial text."""

    def is_teaser(run_blocks: list[TextBlock]) -> bool:
        has_linked_heading = next(
            (
                block.link_density > 0.9
                for block in run_blocks
                if block.tag in HEADING_TAGS
            ),
            False,
        )
        return (
            bool(run_blocks[0].article)
            and has_linked_heading
            and sum(len(block.text) >= rules.short_length for block in run_blocks) <= 1
        )

    runs = [list(run) for _, run in groupby(blocks, attrgetter("article"))]
    remaining = [block for run in runs if not is_teaser(run) for block in run]
    return (
        remaining
        if any(len(block.text) >= rules.short_length for block in remaining)
        else list(blocks)
    )


def _filter_to_content_regions(blocks: Sequence[TextBlock]) -> list[TextBlock]:
    """Keep only articles, the main element and an h1 directly before them, if they have over twice the rest's weight.

    The main element is itself treated as an article if its own text outweighs the articles.
    """
    weights = Counter()
    for block, weight in zip(blocks, _compute_content_weights(blocks)):
        weights[
            "article" if block.article else "main" if block.main else "rest"
        ] += weight
    if weights["article"] + weights["main"] > 2 * weights["rest"]:
        in_content = [bool(block.article or block.main) for block in blocks]
        flagged_blocks = zip(blocks, in_content, [*in_content[1:], False])
        blocks = [
            block
            for block, is_content, precedes_content in flagged_blocks
            if is_content or (precedes_content and block.tag == "h1")
        ]
    if weights["main"] > weights["article"]:
        return [block._replace(article=block.main or block.article) for block in blocks]
    return list(blocks)


def _label_blocks_with_fallback(
    blocks: Sequence[TextBlock], rules: BlockRules
) -> list[BlockLabel]:
    """Run :func:`label_blocks`, falling back to length and link density if no stop-word list matches most sentences."""
    labels = label_blocks(blocks, rules)
    prose_blocks = [
        block for block in blocks if block.link_density <= rules.max_link_density
    ]

    def covers_majority(texts: Iterable[str]) -> bool:
        return 2 * sum(map(_weighted_length, texts)) >= sum(
            map(_weighted_length, sentences)
        )

    sentences = [
        block.text for block in prose_blocks if _SENTENCE_END_PATTERN.search(block.text)
    ] or [block.text for block in prose_blocks]
    good_texts = (
        block.text for block, label in zip(blocks, labels) if label == BlockLabel.GOOD
    )
    if covers_majority(good_texts) or covers_majority(
        text for text in sentences if rules.stop_density(text) >= rules.low_stop_density
    ):
        return labels
    return label_blocks(blocks, replace(rules, stop_words=()))


def extract_page_text(html: str | None, rules: BlockRules = BlockRules()) -> str:
    """Return the text of a page's good blocks, joined by newlines."""
    page = Page(html or "")
    levels = _resolve_boilerplate_levels(page, rules)

    def is_boilerplate(block: TextBlock) -> bool:
        is_title = block.tag in HEADING_TAGS and bool(block.article or block.main)
        return levels[block.suspect] >= (
            BoilerplateLevel.STRONG if is_title else BoilerplateLevel.HEADER
        )

    blocks = _filter_to_content_regions(
        _drop_teasers(
            [block for block in page.blocks if not is_boilerplate(block)], rules
        )
    )
    first_pass = zip(blocks, _label_blocks_with_fallback(blocks, rules))
    labels = [
        BlockLabel(
            label
            - (
                levels[block.suspect] == BoilerplateLevel.SLIGHT
                and label > BlockLabel.SHORT
            )
        )
        for block, label in first_pass
    ]
    if BlockLabel.GOOD not in labels and not any(block.article for block in blocks):
        # A short page has no long block to act as a good neighbour, so promote its near-good blocks.
        labels = [
            BlockLabel.GOOD if label == BlockLabel.NEAR_GOOD else label
            for label in labels
        ]

    refined_labels = []
    for article, run in groupby(
        zip(blocks, labels), lambda labelled: labelled[0].article
    ):
        run_blocks, run_labels = zip(*run)
        refined_labels += (
            label_by_neighbours(run_blocks, run_labels, BlockLabel.GOOD)
            if article
            else run_labels
        )
    final_labels = label_by_neighbours(blocks, refined_labels, BlockLabel.BAD)
    return "\n".join(
        block.text
        for block, label in zip(blocks, final_labels)
        if label == BlockLabel.GOOD
    )


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` extracted from ``html`` and its ``n_chars``, without a shuffle.

    Each input row produces one output row, including duplicates and rows with null ids or URLs. Null, empty and
    content-free pages produce an empty text, and malformed markup is parsed on a best-effort basis. Pages are never
    truncated, and each needs a few times its size in memory. Other columns are ignored. Empty input returns no rows.
    """
    require_columns(pages, ["page_id", "url", "html"], "pages")

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches):
            texts = pa.array(
                [extract_page_text(html, rules) for html in batch["html"].to_pylist()],
                batch["html"].type,
            )
            yield batch.drop_columns("html").append_column("text", texts)

    html_df = pages.selectExpr("CAST(page_id AS bigint) AS page_id", "url", "html")
    text_df = html_df.mapInArrow(
        extract_partition, "page_id bigint, url string, text string"
    )
    return with_columns(text_df, n_chars="CAST(char_length(text) AS bigint)")
