"""Remove boilerplate, defined as lines that appear on many distinct sites.

A line repeated within one site is treated as content, while a line found on many unrelated sites is typically a cookie
notice or a licence. Distinct sites per line hash are estimated with a HyperLogLog sketch. Sketches merge during
aggregation, so even the most frequent line costs one small sketch per task. Only lines with an estimate close to the
threshold are counted exactly. Detection shuffles only hashes, which are then broadcast so lines are removed map-side.
"""

import math
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.frames import (
    create_empty_df,
    quote_identifier,
    require_columns,
    aggregate_by,
    with_columns,
)
from panelspark.functions.series import SeriesWindow
from panelspark.llm.arrays import from_list_array, find_sorted_positions, to_list_array
from panelspark.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    select_document_keys,
    document_join_condition,
    prefilter_documents,
)
from panelspark.llm.shipping import broadcast_model
from panelspark.operators.joins import skew_aware_join
from panelspark.sources.scratch import materialize

_TRIMMED_LINES_EXPR = r"transform(split(text, '\n'), line -> btrim(line, ' \t\r'))"

# A single hash identifying a (line, document) pair.
_OCCURRENCE_HASH_EXPR = "line_hash ^ xxhash64(doc_id, text_hash)"


@dataclass(frozen=True)
class BoilerplateRule:
    """Classify lines on ``min_sites`` or more sites as boilerplate, using sketches of ``2 ** sketch_bits`` registers.

    Every line of a widely syndicated article meets that threshold, so all copies would be removed. With
    ``spare_syndicated``, such a line is preserved in one document along with its contiguous passage. The document with
    the longest passage is chosen, with ties broken by smallest id. This applies to documents that would lose at least
    ``min_spared_chars``, regardless of their other content, and to shorter texts that are a whole document on several
    sites.

    Up to ``max_shipped_lines`` hashes are broadcast to every task. Above that limit, affected documents are joined with
    the line positions to remove, which gives the same result.
    """

    min_sites: int = 10
    site_column: str = "source"
    sketch_bits: int = 10
    spare_syndicated: bool = False
    min_spared_chars: int = 250
    max_shipped_lines: int = 16_000_000

    @property
    def margin(self) -> float:
        """The error margin around the threshold for sketch estimates: six standard errors, and at least one site."""
        return max(1.0, 6 * 1.04 / math.sqrt(2**self.sketch_bits) * self.min_sites)


def explode_hashed_lines(
    docs: DataFrame, rule: BoilerplateRule = BoilerplateRule()
) -> DataFrame:
    """Return one row per non-blank line, with its document key, its ``position``, and hashes of its text and site.

    With ``spare_syndicated``, also include its ``length`` and ``number`` among the ``line_count`` non-blank lines.
    """
    require_columns(docs, [rule.site_column], "documents")
    site_col = quote_identifier(rule.site_column)
    indexed_lines_expr = f"filter(transform({_TRIMMED_LINES_EXPR}, (line, position) -> struct(line, position)), own -> own.line != '')"
    text_df = select_document_keys(
        docs, f"IF({site_col} IS NULL, NULL, xxhash64({site_col})) AS site", "text"
    )
    lines_df = with_columns(
        with_columns(text_df, lines=indexed_lines_expr), line_count="size(lines)"
    )
    lines_df = lines_df.selectExpr(
        *DOCUMENT_KEY_COLUMNS,
        "site",
        "line_count",
        "posexplode(lines) AS (number, own)",
    )
    passage_exprs = (
        ["char_length(own.line) AS length", "number", "line_count"]
        if rule.spare_syndicated
        else []
    )
    return lines_df.selectExpr(
        *DOCUMENT_KEY_COLUMNS,
        "site",
        "own.position",
        "xxhash64(own.line) AS line_hash",
        *passage_exprs,
    )


def find_boilerplate_lines(
    lines_df: DataFrame, rule: BoilerplateRule = BoilerplateRule()
) -> DataFrame:
    """Return each boilerplate ``line_hash`` with its row count ``key_rows``, site count ``sites`` and ``is_exact``."""
    estimate_expr = f"hll_sketch_estimate(hll_sketch_agg(site, {rule.sketch_bits}))"
    estimates_df = aggregate_by(
        lines_df, ["line_hash"], key_rows="count(*)", sites=estimate_expr
    )
    candidates_df = materialize(
        estimates_df.where(f"sites >= {rule.min_sites - rule.margin}"), "line-spread"
    )
    is_certain = f"sites > {rule.min_sites + rule.margin}"
    borderline_df = candidates_df.where(f"NOT {is_certain}").select(
        "line_hash", "key_rows"
    )
    occurrences_df = skew_aware_join(
        lines_df, borderline_df, "line_hash", spread_by="doc_id, position"
    )
    exact_counts_df = aggregate_by(
        occurrences_df, ["line_hash"], key_rows="count(*)", sites="count(DISTINCT site)"
    )
    certain_df = candidates_df.where(is_certain).selectExpr("*", "false AS is_exact")
    return certain_df.union(
        exact_counts_df.where(f"sites >= {rule.min_sites}").selectExpr(
            "*", "true AS is_exact"
        )
    )


def _find_preserved_occurrences(
    occurrences_df: DataFrame, rule: BoilerplateRule
) -> DataFrame:
    """Return the occurrence hash (``sighting``) of each boilerplate line in a passage selected for preservation."""
    deduplicated_df = aggregate_by(
        occurrences_df,
        [*DOCUMENT_KEY_COLUMNS, "number", "line_count", "line_hash", "length"],
        site="min(site)",
    )
    doc_window = SeriesWindow(DOCUMENT_KEY_COLUMNS, "number")
    passage_window = SeriesWindow((*DOCUMENT_KEY_COLUMNS, "passage"), "number")
    lines_df = with_columns(
        deduplicated_df,
        passage=f"number - {doc_window.row_number()}",
        lost=doc_window.whole("sum(length)"),
    )
    meets_min_chars = f"lost >= {rule.min_spared_chars}"
    is_whole_doc = f"{passage_window.whole('count(*)')} = line_count"
    lines_df = with_columns(
        lines_df, unbroken=passage_window.whole("sum(length)"), is_whole=is_whole_doc
    )
    lines_df = with_columns(
        lines_df.where(f"{meets_min_chars} OR is_whole"),
        passage=f"xxhash64({', '.join(passage_window.keys)})",
    )
    lines_df = materialize(lines_df, "passages")
    best_passages_df = aggregate_by(
        lines_df,
        ["line_hash"],
        passage="min_by(passage, struct(-unbroken, doc_id IS NULL, doc_id, text_hash, number))",
        is_syndicated=f"max({meets_min_chars}) OR min(site) != max(site)",
    )
    preserved_passages_df = best_passages_df.where("is_syndicated").select("passage")
    return lines_df.join(preserved_passages_df, "passage", "left_semi").selectExpr(
        f"{_OCCURRENCE_HASH_EXPR} AS sighting"
    )


def _lookup_positions_to_remove(
    boilerplate_df: DataFrame, preserved_df: DataFrame
) -> Column:
    """Look up the line positions to remove in sorted, broadcast hash arrays. Only hashes are sent to Python."""
    sorted_hashes = [
        np.sort(df.toArrow()[0].to_numpy()) for df in (boilerplate_df, preserved_df)
    ]
    get_sorted_hashes = broadcast_model(boilerplate_df.sparkSession, sorted_hashes)

    @F.arrow_udf("array<int>")
    def find_positions(doc_hashes: pa.Array, line_hashes: pa.Array) -> pa.Array:
        (hashes, offsets), (boilerplate_hashes, preserved_hashes) = (
            from_list_array(line_hashes),
            get_sorted_hashes(),
        )
        match_indices = np.flatnonzero(
            find_sorted_positions(boilerplate_hashes, hashes) >= 0
        )
        doc_indices = offsets.searchsorted(match_indices, "right") - 1
        should_remove = (
            find_sorted_positions(
                preserved_hashes,
                hashes[match_indices] ^ doc_hashes.to_numpy()[doc_indices],
            )
            < 0
        )
        return to_list_array(
            (match_indices - offsets[doc_indices])[should_remove].astype(np.int32),
            match_indices[should_remove].searchsorted(offsets),
        )

    doc_hash = F.expr("xxhash64(CAST(doc_id AS bigint), xxhash64(text))")
    return find_positions(
        doc_hash, F.expr(f"transform({_TRIMMED_LINES_EXPR}, line -> xxhash64(line))")
    )


def _remove_lines(text: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), positions
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    # Wrapping the lines in a one-element array binds them to a lambda variable, so that the text is split only once.
    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]


def remove_boilerplate(
    docs: DataFrame,
    rule: BoilerplateRule = BoilerplateRule(),
    count_as: str | None = None,
) -> DataFrame:
    """Return all rows and columns of ``docs``, with every occurrence of a boilerplate line removed from ``text``.

    Text is split on line feeds, and lines are compared after trimming spaces, tabs and carriage returns. Blank lines
    are kept, null text stays null, and all-boilerplate text becomes empty unless the rule preserves it. Null sites are
    not counted, but their documents are still cleaned. Duplicate rows are kept and do not affect site counts.
    ``count_as`` names a column to add or replace with the number of lines removed. Texts are never truncated, and empty
    input returns no rows.
    """

    def apply_removals(
        df: DataFrame, source_df: DataFrame, positions: Column
    ) -> DataFrame:
        columns = {name: source_df[quote_identifier(name)] for name in docs.columns}
        num_removed = F.coalesce(F.array_size(positions), F.lit(0))
        columns["text"] = F.when(num_removed == 0, source_df["text"]).otherwise(
            _remove_lines(source_df["text"], positions)
        )
        if count_as:
            columns[count_as] = num_removed.cast("bigint")
        return df.select(*(column.alias(name) for name, column in columns.items()))

    def find_occurrences() -> DataFrame:
        return skew_aware_join(
            lines_df, boilerplate_df, "line_hash", spread_by="doc_id, position"
        )

    lines_df = materialize(explode_hashed_lines(docs, rule), "line-hashes")
    boilerplate_df = materialize(
        find_boilerplate_lines(lines_df, rule).select("line_hash", "key_rows"),
        "boilerplate",
    )
    preserved_df = create_empty_df(docs.sparkSession, "sighting bigint")
    if rule.spare_syndicated:
        preserved_df = materialize(
            _find_preserved_occurrences(find_occurrences(), rule), "spared-lines"
        )
    if boilerplate_df.count() + preserved_df.count() <= rule.max_shipped_lines:
        temp_col = f"positions_{uuid.uuid4().hex}"
        annotated_df = docs.withColumn(
            temp_col,
            _lookup_positions_to_remove(
                boilerplate_df.select("line_hash"), preserved_df
            ),
        )
        return apply_removals(annotated_df, annotated_df, annotated_df[temp_col])

    lines_to_remove_df = with_columns(
        find_occurrences(), sighting=_OCCURRENCE_HASH_EXPR
    ).join(preserved_df, "sighting", "left_anti")
    removals_df = aggregate_by(
        lines_to_remove_df, DOCUMENT_KEY_COLUMNS, positions="collect_set(position)"
    )
    unmatched_df, candidates_df, removals_df = prefilter_documents(
        docs, removals_df, array_cells="size(positions)"
    )
    cleaned_df = apply_removals(
        candidates_df.join(
            removals_df, document_join_condition(candidates_df, removals_df), "left"
        ),
        candidates_df,
        removals_df["positions"],
    )
    return cleaned_df.union(
        apply_removals(unmatched_df, unmatched_df, F.lit(None).cast("array<int>"))
    )


# Equivalent DuckDB query for the default rule, using exact counts.
BOILERPLATE_REMOVAL_SQL = """
WITH lines AS (
    SELECT doc_id, source, position, line, trim(line, ' ' || chr(9) || chr(13)) AS trimmed
    FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS parts(line, position)
), boilerplate AS (
    SELECT trimmed, true AS goes FROM lines WHERE trimmed != '' GROUP BY trimmed HAVING count(DISTINCT source) >= 10
), cleaned AS (
    SELECT doc_id, count(goes) AS lines_removed,
           coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (goes IS NULL), '') AS text
    FROM lines LEFT JOIN boilerplate USING (trimmed) GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(lines_removed, 0) AS lines_removed FROM documents LEFT JOIN cleaned USING (doc_id)
"""
