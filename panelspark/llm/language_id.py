"""Identify languages by rank-order profiles of character n-grams, after Cavnar and Trenkle (1994).

A profile ranks the most frequent n-grams of one to three characters. A document is assigned the language whose profile
is nearest to its own by out-of-place distance: the sum of the rank differences over the document's n-grams. An n-gram
missing from the language profile incurs a penalty equal to the profile length.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelspark.functions.frames import (
    broadcast_if_small,
    require_columns,
    aggregate_by,
    with_columns,
)
from panelspark.llm.arrays import concat_ranges, slice_batches_by_bytes
from panelspark.llm.documents import select_document_keys, without
from panelspark.llm.shipping import broadcast_model
from panelspark.llm.words import to_characters, to_code_points, split_text_chunks
from panelspark.sources.scratch import materialize

UNDETERMINED_LANGUAGE = "und"

_SPACE_CODE_POINT = ord(" ")
_CODE_POINT_BITS = 21


def _count_chunk_ngrams(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams that end after the first two code points, which only provide context."""
    is_letter = np.char.isalpha(to_characters(code_points))
    code_points = np.where(is_letter, code_points, _SPACE_CODE_POINT).astype(np.int64)
    bigrams = code_points[:-1] << _CODE_POINT_BITS | code_points[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | code_points[2:]
    ngrams = [
        code_points[2:][is_letter[2:]],
        bigrams[1:][is_letter[1:-1] | is_letter[2:]],
        trigrams[is_letter[1:-1]],
    ]
    return np.unique(np.concatenate(ngrams), return_counts=True)


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams of a text's lower-cased, space-padded words, and their counts.

    Each n-gram is encoded by packing its code points into one integer. Any non-letter is a word separator. Long texts
    are processed in chunks.
    """
    window, ngrams, counts = "  ", None, None
    for chunk in split_text_chunks(f"{text} "):
        new_ngrams, new_counts = _count_chunk_ngrams(
            to_code_points(window := window[-2:] + chunk.lower())
        )
        if ngrams is not None:
            new_ngrams, inverse_indices = np.unique(
                np.append(ngrams, new_ngrams), return_inverse=True
            )
            new_counts = np.bincount(
                inverse_indices, np.append(counts, new_counts)
            ).astype(np.int64)
        ngrams, counts = new_ngrams, new_counts
    return ngrams, counts


@dataclass(frozen=True)
class LanguageProfiles:
    """Language profiles stored as parallel arrays of n-gram, language index and rank, sorted by ``ngrams``."""

    languages: tuple[str, ...]
    length: int
    ngrams: np.ndarray
    language_numbers: np.ndarray
    ranks: np.ndarray

    def nearest(self, text: str | None, doc_profile_length: int) -> tuple[str, float]:
        """Return the nearest language and its score, ``1 - distance / maximum possible distance``."""
        ngrams, counts = count_ngrams(text or "")
        if not len(ngrams) or not self.languages:
            return UNDETERMINED_LANGUAGE, 0.0
        profile = ngrams[
            np.argsort(-counts, kind="stable")[: min(doc_profile_length, self.length)]
        ]
        starts = self.ngrams.searchsorted(profile)
        ends = self.ngrams.searchsorted(profile, "right")
        entry_indices = concat_ranges(starts, ends)
        out_of_place = np.abs(
            self.ranks[entry_indices]
            - np.repeat(np.arange(len(profile)), ends - starts)
        )
        similarities = np.bincount(
            self.language_numbers[entry_indices],
            self.length - out_of_place,
            len(self.languages),
        )
        return self.languages[similarities.argmax()], float(
            similarities.max() / (self.length * len(profile))
        )


def fit_profiles(
    examples: DataFrame, profile_length: int = 1000, max_entries: int = 2_000_000
) -> LanguageProfiles:
    """Fit a profile for each ``lang`` from all of its texts, ignoring rows with a null in either column.

    Counts are pre-aggregated within tasks, so a dominant language does not skew the shuffle. Frequency ties are broken
    by n-gram length, then by code point. Empty input produces no profiles. Profiles are broadcast to every task, so
    fitting fails if they total more than ``max_entries`` n-grams. The defaults allow two thousand languages.
    """
    require_columns(examples, ["lang", "text"], "language examples")

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches):
            texts_by_language = defaultdict(list)
            for language, text in zip(
                batch["lang"].to_pylist(), batch["text"].to_pylist()
            ):
                texts_by_language[language].append(text)
            for language, texts in texts_by_language.items():
                ngrams, counts = count_ngrams(" ".join(texts))
                lang_column = pa.repeat(
                    pa.scalar(language, batch["lang"].type), len(ngrams)
                )
                yield pa.record_batch(
                    {"lang": lang_column, "ngram": ngrams, "uses": counts}
                )

    counts_df = (
        examples.select("lang", "text")
        .dropna()
        .mapInArrow(count_partition_ngrams, "lang string, ngram bigint, uses bigint")
    )
    totals_df = aggregate_by(counts_df, ["lang", "ngram"], uses="sum(uses)")
    ranked_df = with_columns(
        totals_df,
        rank="row_number() OVER (PARTITION BY lang ORDER BY uses DESC, ngram)",
    )
    entries = (
        ranked_df.where(f"rank <= {profile_length}")
        .limit(max_entries + 1)
        .toArrow()
        .sort_by("ngram")
    )
    if len(entries) > max_entries:
        raise ValueError(
            f"The profiles exceed max_entries of {max_entries}. Does lang really hold languages?"
        )
    languages, language_indices = np.unique(
        entries["lang"].to_numpy(), return_inverse=True
    )
    ranks = entries["rank"].to_numpy() - 1
    return LanguageProfiles(
        tuple(languages),
        profile_length,
        entries["ngram"].to_numpy(),
        language_indices,
        ranks,
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, doc_profile_length: int = 300
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``lang_pred`` and a ``score`` from 0 to 1 for each row, based on its full text.

    The prediction is ``und`` with score 0 if the text is null or has no letters, or if there are no profiles. Ties go
    to the first language by name. Long texts are processed in chunks. Duplicate rows and null ids pass through, other
    columns are ignored, and empty input returns no rows.
    """
    return _with_language_predictions(
        select_document_keys(docs, "text"), profiles, doc_profile_length
    )


def _with_language_predictions(
    text_df: DataFrame, profiles: LanguageProfiles, doc_profile_length: int = 300
) -> DataFrame:
    get_profiles = broadcast_model(text_df.sparkSession, profiles)

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = get_profiles()
        for batch in slice_batches_by_bytes(batches):
            languages, scores = zip(
                *(
                    model.nearest(text, doc_profile_length)
                    for text in batch["text"].to_pylist()
                )
            )
            predictions = batch.drop_columns("text").append_column(
                "lang_pred", pa.array(languages, batch["text"].type)
            )
            yield predictions.append_column("score", pa.array(scores))

    return text_df.mapInArrow(
        predict_partition,
        f"{text_df.drop('text').schema.toDDL()}, lang_pred string, score double",
    )


def filter_known_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_score_ratio: float = 0.5
) -> DataFrame:
    """Keep the rows, with all their columns, whose score is high enough for their predicted language.

    A score must be at least ``min_score_ratio`` times the median of the texts whose ``lang`` label matches that
    prediction or, if there are none, of all texts with that prediction. Random letters, encoded data and unknown
    languages score about a third. Texts without letters are always dropped. With no profiles, all others are kept.
    """
    if not profiles.languages:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    lang_expr = "lang" if "lang" in docs.columns else "string(NULL) AS lang"
    scores_df = materialize(
        _with_language_predictions(
            select_document_keys(docs, lang_expr, "text"), profiles
        ),
        "language-scores",
    )
    # Rounding limits the percentile aggregate to about a thousand distinct values.
    median_expr = "percentile(round(score, 3), 0.5)"
    medians_df = aggregate_by(
        scores_df,
        ["lang_pred"],
        usual=f"coalesce({median_expr} FILTER (WHERE lang = lang_pred), {median_expr})",
    )
    joined_df = scores_df.join(
        broadcast_if_small(medians_df, 2 * len(profiles.languages)), "lang_pred"
    )
    return without(
        docs, joined_df.where(f"score = 0 OR score < {min_score_ratio} * usual")
    )
