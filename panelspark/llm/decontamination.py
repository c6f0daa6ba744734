"""Detect documents that contain a benchmark item, even if its numbers, names or units were changed.

Texts are normalized to templates in which each number, name and unit is a typed placeholder (slot). Document template
windows are hash-joined with benchmark windows. Windows that match an item at the same offset form an alignment, which
counts only if its slots are filled consistently: values repeated in the item are repeated in the document, and distinct
names stay distinct. Verbatim windows are also joined and always count. This catches copies where a change of case
prevents name detection, and near duplicates in which only one occurrence of a value differs.

Matches are reported per *family*: all items with identical text, or the passage shared by a large group of items. An
instruction that prefixes a thousand questions therefore yields one match per document instead of a thousand. A Bloom
filter removes nearly all non-matching windows before the join, and document text is never shuffled.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from panelspark.functions.frames import require_columns, aggregate_by, with_columns
from panelspark.llm.arrays import rebatch, slice_batches_by_bytes
from panelspark.llm.bloom import BloomFilter
from panelspark.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    select_document_keys,
    materialize_with_join_hint,
    without,
)
from panelspark.llm.shipping import broadcast_model
from panelspark.llm.templates import (
    WINDOW_SCHEMA,
    SlotKind,
    TemplateRule,
    TemplateTokens,
    WindowShapes,
)
from panelspark.llm.words import CHUNK_CHARS
from panelspark.operators.joins import skew_aware_join
from panelspark.sources.scratch import materialize

_FILTER_BITS_PER_WINDOW = 256
_WINDOWS_PER_BATCH = 10_000
_LONGEST_MATCH_EXPR = (
    "min(struct(-matched_words AS order, item_id, matched_words, changed_slots))"
)


def _attach_row_columns(
    windows: pa.RecordBatch, rows: pa.RecordBatch
) -> pa.RecordBatch:
    """Replace each window's row index (its ``text`` column) with the non-text columns of that source row."""
    source_rows = rows.drop_columns("text").take(windows["text"])
    windows = windows.drop_columns("text")
    return pa.record_batch(
        [*source_rows.columns, *windows.columns],
        [*source_rows.column_names, *windows.column_names],
    )


def _build_item_windows(benchmark: DataFrame, rule: TemplateRule) -> DataFrame:
    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slice_batches_by_bytes(batches):
            yield from (
                _attach_row_columns(windows, rows)
                for windows in TemplateTokens(
                    rows["text"].to_pylist(), rule
                ).item_windows()
            )

    require_columns(benchmark, ["item_id", "text"], "benchmark")
    items = aggregate_by(benchmark, ["text"], item_id="CAST(min(item_id) AS bigint)")
    items = items.selectExpr("item_id", "xxhash64(text) AS item_hash", "text")
    schema = f"item_id bigint, item_hash bigint, {WINDOW_SCHEMA}, width bigint, needed_words bigint"
    return materialize(items.mapInArrow(extract_windows, schema), "benchmark-windows")


def _build_family_windows(item_windows: DataFrame, rule: TemplateRule) -> DataFrame:
    """Return each item's windows for every family it belongs to, with ``family_id``, ``is_leader`` and ``is_rarest``.

    Windows are bucketed into tiers by how many items share them. For each of its tiers, an item belongs to the family
    defined by its windows at that tier and above, along with the items that have the same window spacing and slot
    repetition pattern. A document is compared with a family only if it contains one of the family's ``is_rarest``
    windows. No match is lost, because the family of the rarest matching window includes all the item's other matching
    windows, while a common window fans out to only a few families.
    """
    item_counts = aggregate_by(
        item_windows, ["window"], items="count(DISTINCT item_hash)"
    ).where(f"items > {rule.family_size}")
    common_windows = materialize_with_join_hint(
        item_counts.selectExpr(
            "window", f"1 + floor(log(4, items / {rule.family_size})) AS tier"
        ),
        "tiers",
    )
    if common_windows.isEmpty():
        return with_columns(
            item_windows, family_id="item_hash", is_leader="true", is_rarest="true"
        )
    tiered = item_windows.join(common_windows, "window", "left").fillna({"tier": 0})
    levels = tiered.selectExpr("item_hash", "tier AS level").distinct()
    windows = tiered.join(levels, "item_hash").where("tier >= level")

    signatures = aggregate_by(
        windows.where("level > 0"),
        ["item_id", "item_hash", "level", "needed_words"],
        parts="array_sort(collect_list(struct(first_word, end_word, position, window, slots.value AS fillers)))",
        origin="min(position) FILTER (WHERE size(slots) > 0)",
    )
    signatures = with_columns(signatures, fillers="flatten(parts.fillers)")
    offset_expr = "IF(size(p.fillers) > 0, p.position - origin, -1)"
    layout_expr = f"transform(parts, p -> array(p.first_word - parts[0].first_word, p.end_word - p.first_word, {offset_expr}))"
    slot_pattern_expr = "transform(array(array_distinct(fillers)), seen -> transform(fillers, f -> array_position(seen, f)))"
    family_id_expr = f"xxhash64(parts.window, {layout_expr}, {slot_pattern_expr}, needed_words) AS family_id"
    members = materialize(
        signatures.selectExpr("item_id", "item_hash", "level", family_id_expr),
        "family-members",
    )
    leader_expr = "min(struct(item_id IS NULL, item_id, item_hash)).item_hash"
    families = aggregate_by(
        members, ["family_id"], leader=leader_expr, key_rows="count(*)"
    )
    members = skew_aware_join(
        members.drop("item_id"), families, "family_id", spread_by="item_hash"
    )
    return with_columns(
        windows.join(members, ["item_hash", "level"], "left"),
        family_id="coalesce(family_id, item_hash)",
        is_leader="coalesce(leader = item_hash, true)",
        is_rarest="tier = level",
    ).drop("tier", "level", "leader")


def _build_document_windows(
    docs: DataFrame, item_windows: DataFrame, rule: TemplateRule
) -> DataFrame:
    """Return the document windows that pass a Bloom filter built from ``item_windows``."""
    # Widening a document window never matches an item with too few literal words, so extract that item's exact width.
    is_fixed_expr = f"size(slots) > 0 AND (width <= {rule.window_words} OR width - size(slots) < {rule.min_literal_words})"
    window_count, *widths = aggregate_by(
        item_windows,
        [],
        windows="count(*)",
        verbatim="collect_set(end_word - first_word) FILTER (WHERE size(slots) = 0)",
        fixed=f"collect_set(width) FILTER (WHERE {is_fixed_expr})",
        widest="coalesce(max(width), 0)",
    ).first()
    shapes = WindowShapes(*widths)
    fetch_filter = broadcast_model(
        docs.sparkSession,
        BloomFilter.of(item_windows, "window", window_count, _FILTER_BITS_PER_WINDOW),
    )

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slice_batches_by_bytes(batches):
            texts, bloom_filter = [
                text or "" for text in rows["text"].to_pylist()
            ], fetch_filter()
            short_doc_tokens = TemplateTokens(
                [text if len(text) <= CHUNK_CHARS else None for text in texts],
                rule,
                bloom_filter,
            )
            yield from (
                _attach_row_columns(windows, rows)
                for windows in short_doc_tokens.document_windows(shapes)
            )
            for row_index in (
                i for i, text in enumerate(texts) if len(text) > CHUNK_CHARS
            ):
                for windows in TemplateTokens.long_document_windows(
                    texts[row_index], rule, bloom_filter, shapes
                ):
                    yield _attach_row_columns(windows, rows[row_index : row_index + 1])

    def extract_and_rebatch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for windows in rebatch(
            filter(len, extract_windows(batches)), _WINDOWS_PER_BATCH
        ):
            yield from windows.combine_chunks().to_batches()

    doc_windows = select_document_keys(docs, "text").mapInArrow(
        extract_and_rebatch, f"doc_id bigint, text_hash bigint, {WINDOW_SCHEMA}"
    )
    document_key_expr = f"struct({', '.join(DOCUMENT_KEY_COLUMNS)}) AS document"
    return doc_windows.selectExpr(
        document_key_expr, "window", "position AS doc_position", "slots AS doc_slots"
    )


def _match_windows(doc_windows: DataFrame, family_windows: DataFrame) -> DataFrame:
    """Join document windows with each family's rarest windows, then with the remaining windows of matched families."""
    window_counts = aggregate_by(doc_windows, ["window"], key_rows="count(*)")
    rarest_windows = family_windows.where("is_rarest").join(window_counts, "window")
    rarest_matches = skew_aware_join(
        doc_windows,
        rarest_windows,
        "window",
        "document, doc_position",
        array_cells="3 * size(slots)",
    )
    candidates = (
        rarest_matches.select("document", "family_id")
        .distinct()
        .join(family_windows.where("NOT is_rarest"), "family_id")
    )
    return rarest_matches.unionByName(
        doc_windows.join(candidates, ["document", "window"])
    )


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Return one row per contaminated document and ``family_id``, with ``matched_words`` and ``changed_slots``.

    ``item_id`` is the smallest in the family; use :func:`family_members` for the rest. Null and empty items never match.
    """
    item_windows = _build_item_windows(benchmark, rule)
    doc_windows = materialize(
        _build_document_windows(docs, item_windows, rule), "document-windows"
    )
    substitution_expr = (
        "struct(item.kind, item.value AS old, doc.value AS new, doc.short)"
    )
    group_keys = [*DOCUMENT_KEY_COLUMNS, "family_id", "item_id", "needed_words"]
    matches = _match_windows(
        doc_windows, _build_family_windows(item_windows, rule).where("is_leader")
    ).selectExpr(
        "document.*",
        *group_keys[len(DOCUMENT_KEY_COLUMNS) :],
        "IF(size(slots) > 0, doc_position - position, NULL) AS shift",
        "struct(first_word, end_word) AS span",
        f"explode_outer(zip_with(slots, doc_slots, (item, doc) -> {substitution_expr})) AS filling",
    )

    def count_distinct(array_expr: str, *fields: str) -> str:
        key = ", ".join(f"f.{name}" for name in fields)
        return f"size(array_distinct(transform({array_expr}, f -> xxhash64({key}))))"

    # The collected sets are bounded by the length of one item and one document. Verbatim windows have no slot values.
    alignments = aggregate_by(
        matches,
        [*group_keys, "shift"],
        spans="collect_set(span)",
        fillings="collect_set(filling)",
    )
    alignments = with_columns(
        alignments, names=f"filter(fillings, f -> f.kind = {SlotKind.NAME.value})"
    )
    consistent_slots_expr = f"{count_distinct('fillings', 'old', 'short')} = {count_distinct('fillings', 'old')}"
    distinct_names_expr = (
        f"{count_distinct('names', 'old', 'new')} = {count_distinct('names', 'new')}"
    )
    merge_exprs = {
        name: f"flatten(collect_set(sort_array({name})))"
        for name in ("spans", "fillings")
    }
    merged_alignments = aggregate_by(
        alignments.where(f"{consistent_slots_expr} AND {distinct_names_expr}"),
        group_keys,
        **merge_exprs,
    )

    # Fold over the sorted spans, accumulating the maximum end offset and the number of words covered.
    new_words_expr = "greatest(s.end_word - greatest(s.first_word, so_far[0]), 0)"
    accumulate_expr = (
        f"array(greatest(so_far[0], s.end_word), so_far[1] + {new_words_expr})"
    )
    return (
        with_columns(
            merged_alignments,
            matched_words=f"bigint(aggregate(sort_array(spans), array(0, 0), (so_far, s) -> {accumulate_expr})[1])",
            changed_slots=f"bigint({count_distinct('filter(fillings, f -> f.old != f.new)', 'old', 'new')})",
        )
        .where("matched_words >= needed_words")
        .drop("needed_words", *merge_exprs)
    )


def family_members(
    benchmark: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Return the ``(family_id, item_id)`` pairs for every family that a document can match."""
    families = (
        _build_family_windows(_build_item_windows(benchmark, rule), rule)
        .select("family_id", "item_hash")
        .distinct()
    )
    item_ids = benchmark.selectExpr(
        "xxhash64(text) AS item_hash", "CAST(item_id AS bigint) AS item_id"
    )
    return (
        families.join(item_ids, "item_hash").select("family_id", "item_id").distinct()
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, longest match and sorted matching ``family_ids``.

    Ties for the longest match go to the smallest item id. Null and empty texts are never flagged, and an empty
    benchmark flags nothing. Long texts are scanned in full, in overlapping chunks. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input returns no rows.
    """
    matches = find_benchmark_matches(docs, benchmark, rule)
    best_matches = aggregate_by(
        matches,
        DOCUMENT_KEY_COLUMNS,
        best=_LONGEST_MATCH_EXPR,
        family_ids="sort_array(collect_set(family_id))",
    )
    best_matches = best_matches.selectExpr(
        "doc_id AS id", "text_hash AS hash", "best.*", "family_ids"
    ).drop("order")
    doc_keys = select_document_keys(docs)
    best_matches = materialize(best_matches, "contaminated")
    return doc_keys.join(
        best_matches,
        doc_keys.doc_id.eqNullSafe(best_matches.id)
        & (doc_keys.text_hash == best_matches["hash"]),
        "left",
    ).selectExpr(
        "doc_id",
        "hash IS NOT NULL AS contaminated",
        "item_id",
        "coalesce(matched_words, 0) AS matched_words",
        "coalesce(changed_slots, 0) AS changed_slots",
        "coalesce(family_ids, array()) AS family_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Drop the rows that :func:`flag_contamination` would flag, keeping all columns."""
    return without(docs, find_benchmark_matches(docs, benchmark, rule))
