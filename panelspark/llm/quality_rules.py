"""Assess document quality with threshold rules on simple text ratios, following Rae et al. (2021).

The rules compile to a single expression over the text, so the whole job is a projection on the scan: there is no
shuffle, and no data leaves the JVM. All words of a document are held in memory at once, which takes about twenty times
the size of its text.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.functions.frames import require_columns
from panelspark.functions.scalars import double, text
from panelspark.llm.words import STOP_WORDS

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_BULLET_LINE_PATTERN = r"\A\s*[-*•‣◦●]"
_ELLIPSIS_LINE_PATTERN = r"(?:\.\.\.|…)\s*\z"

# Metrics that a rule can reference. Only lines with at least one word are counted.
COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_letters",
    "n_stop_words",
    "n_lines",
    "n_bullet_lines",
    "n_unfinished_lines",
)

# A trigram's sort key stores its position in the low bits and part of its hash in the remaining bits.
_POSITION_BITS = 30


@dataclass(frozen=True)
class QualityRule:
    """Inclusive ``minimum`` and ``maximum`` bounds on one of the :data:`COUNT_FIELDS`, or on its ratio ``per`` another.

    A ratio with a zero denominator never violates the rule.
    """

    name: str
    count: str
    per: str | None = None
    minimum: float | None = None
    maximum: float | None = None

    def __post_init__(self):
        if (
            self.count not in COUNT_FIELDS
            or self.per not in (*COUNT_FIELDS, None)
            or self.minimum is self.maximum is None
        ):
            raise ValueError(
                f"A rule needs a limit, and can measure only {', '.join(COUNT_FIELDS)}: {self}."
            )

    def is_broken(self, counts: str) -> str:
        """Return a SQL predicate over the ``counts`` struct that is true when the rule is violated."""
        value = f"try_divide({counts}.{self.count}, {f'{counts}.{self.per}' if self.per else 1})"
        return f"coalesce({value} < {double(self.minimum)} OR {value} > {double(self.maximum)}, false)"


# Mandatory rules, applied to every document in addition to the configured ones.
BASE_RULES = (
    QualityRule("too_short", "n_words", minimum=50),
    QualityRule("repetitive", "n_repeat_words", "n_words", maximum=0.5),
)

PROSE_RULES = (
    QualityRule("word_length", "word_chars", "n_words", minimum=3, maximum=10),
    QualityRule("few_letters", "n_letters", "word_chars", minimum=0.6),
    QualityRule("symbols", "n_symbols", "n_words", maximum=0.1),
    QualityRule("few_stop_words", "n_stop_words", "n_words", minimum=0.04),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", maximum=0.3),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", maximum=0.9),
    QualityRule("unfinished_lines", "n_unfinished_lines", "n_lines", maximum=0.3),
)


def _let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body``. Unlike a column alias, the binding is never inlined by the optimizer."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _filter_duplicate_items(array_expr: str, equality_template: str) -> str:
    """Build SQL that sorts an array and keeps the items that match an adjacent item under ``equality_template``."""
    equals_prev, equals_next = (
        equality_template.format("item", f"get(ordered, place {sign} 1)")
        for sign in "-+"
    )
    return _let(
        "ordered",
        f"sort_array({array_expr})",
        f"filter(ordered, (item, place) -> {equals_prev} OR {equals_next})",
    )


def _count_repeated_words(words: str) -> str:
    """Build SQL that counts the words covered by a repeated trigram.

    Candidates are found by hash and then verified by comparing their words, which rules out hash collisions.
    """
    trigram = f"{words}[start], {words}[start + 1], {words}[start + 2]"
    sort_key = f"shiftleft(xxhash64({trigram}), {_POSITION_BITS}) + start"
    sort_keys = (
        f"transform(slice({words}, 3, size({words})), (third, start) -> {sort_key})"
    )
    candidates = _filter_duplicate_items(
        sort_keys, f"shiftright({{0}} ^ {{1}}, {_POSITION_BITS}) = 0"
    )
    starts = f"transform({candidates}, key -> int(key & {2**_POSITION_BITS - 1}))"
    phrases = f"transform({starts}, start -> struct(concat_ws(' ', {trigram}) AS phrase, start))"
    repeated = _filter_duplicate_items(phrases, "{0}.phrase = {1}.phrase")
    return f"size(array_distinct(flatten(transform({repeated}.start, start -> array(start, start + 1, start + 2)))))"


def _build_counts_expr(text_expr: str, stop_words: Collection[str]) -> str:
    case_variants = sorted(
        {
            "",
            *(
                form
                for word in stop_words
                for form in (word, word.capitalize(), word.upper())
            ),
        }
    )
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "char_length(array_join(words, ''))",
        "n_symbols": f"regexp_count({text_expr}, {text(_SYMBOL_PATTERN)})",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _count_repeated_words("words"),
        "n_letters": f"char_length(regexp_replace({text_expr}, {text(r'[^\p{L}\p{M}]+')}, ''))",
        "n_stop_words": f"size(filter(words, word -> word IN ({', '.join(map(text, case_variants))})))",
        "n_lines": "size(lines)",
        "n_bullet_lines": f"size(filter(lines, line -> line RLIKE {text(_BULLET_LINE_PATTERN)}))",
        "n_unfinished_lines": f"size(filter(lines, line -> line RLIKE {text(_ELLIPSIS_LINE_PATTERN)}))",
    }
    struct_expr = f"struct({', '.join(f'bigint({count_exprs[name]}) AS {name}' for name in COUNT_FIELDS)})"
    lines_expr = (
        rf"filter(split({text_expr}, '\n'), line -> line RLIKE {text(_WORD_PATTERN)})"
    )
    return _let(
        "words",
        f"regexp_extract_all({text_expr}, {text(_WORD_PATTERN)}, 0)",
        _let("lines", lines_expr, struct_expr),
    )


def compile_rules(
    rules: Sequence[QualityRule] = PROSE_RULES, stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """Compile the rules into a single struct column computed from ``text``.

    The struct has the :data:`COUNT_FIELDS`, ``base_failed``, ``kept``, and the names of all ``broken_rules``.
    """
    base_failed = " OR ".join(rule.is_broken("counts") for rule in BASE_RULES)
    violations = ", ".join(
        f"IF({rule.is_broken('counts')}, {text(rule.name)}, NULL)"
        for rule in (*BASE_RULES, *rules)
    )
    fields = ", ".join(f"counts.{name} AS {name}" for name in COUNT_FIELDS)
    struct_expr = f"struct({fields}, {base_failed} AS base_failed, size(broken) = 0 AS kept, broken AS broken_rules)"
    result_expr = _let(
        "broken", f"filter(array({violations}), name -> name IS NOT NULL)", struct_expr
    )
    return F.expr(
        _let(
            "counts", _build_counts_expr("coalesce(text, '')", stop_words), result_expr
        )
    )


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id`` with the fields of :func:`compile_rules`, computed on the full, untruncated text.

    Words are split on ASCII whitespace and compared without normalization. Lines are split on line feeds.
    ``stop_words`` should cover the languages of the corpus; the default covers English, German, French and Spanish.
    Null or empty text has zero counts and fails as too short. Thresholds are inclusive. Duplicate rows and null ids
    pass through, other columns are ignored, and empty input produces an empty result.
    """
    require_columns(docs, ["doc_id", "text"], "documents")
    return docs.select(
        "doc_id", compile_rules(rules, stop_words).alias("quality")
    ).select("doc_id", "quality.*")


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with all their columns."""
    require_columns(docs, ["text"], "documents")
    return docs.where(compile_rules(rules, stop_words)["kept"])


# Equivalent DuckDB query for the base counts and the pass/fail result of the default rules, grouping words and lines.
DOCUMENT_QUALITY_SQL = rf"""
WITH parsed AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '{_WORD_PATTERN}') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '{_WORD_PATTERN}')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parsed)
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeated
    FROM (SELECT * FROM windows QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1), range(3) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars,
       len(regexp_extract_all(body, '{_SYMBOL_PATTERN}')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND word_chars BETWEEN 3 * n_words AND 10 * n_words AND 10 * n_symbols <= n_words
       AND 10 * length(regexp_replace(body, '[^\pL\pM]', '', 'g')) >= 6 * word_chars
       AND 25 * len([w FOR w IN words IF lower(w) IN {tuple(sorted(STOP_WORDS))}
                     AND w IN (upper(w), w[1] || lower(w[2:]))]) >= n_words
       AND 10 * n_dup_lines <= 3 * len(lines)
       AND 10 * len([line FOR line IN lines IF regexp_matches(line, '{_BULLET_LINE_PATTERN}')]) <= 9 * len(lines)
       AND 10 * len([line FOR line IN lines IF regexp_matches(line, '{_ELLIPSIS_LINE_PATTERN}')]) <= 3 * len(lines) AS kept
FROM parsed LEFT JOIN repeats USING (doc_id)
"""
