"""Score toxicity with a weighted k-nearest-neighbour classifier, returning the neighbours as evidence.

Each text is a TF-IDF vector of all its words and their stems, so inflected forms share features in any language. Every
term of every sampled example is indexed, and the top-k cosine similarity search is exact. A few insults make a long
text toxic but barely affect plain cosine similarity, so terms are also weighted by their odds ratio for the toxic label
(Lan et al. 2009). This only ever increases a weight: no term is dropped. Votes are weighted by similarity and
calibrated to probabilities by Platt scaling on out-of-fold votes.

The model is bounded in size and broadcast to every task, so scoring needs no shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelspark.functions.frames import require_columns, aggregate_by, with_columns
from panelspark.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    find_sorted_positions,
    rebatch,
    find_run_starts,
    slice_batches_by_bytes,
    to_list_array,
)
from panelspark.llm.block_max import BlockMaxIndex, Postings
from panelspark.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    select_document_keys,
    materialize_with_join_hint,
)
from panelspark.llm.sampling import hash_sample
from panelspark.llm.shipping import broadcast_model
from panelspark.llm.words import iter_word_batches

_EVIDENCE_TYPE = pa.list_(
    pa.struct({"example_id": pa.int64(), "toxic": pa.int32(), "cosine": pa.float64()})
)
_SCORE_SCHEMA = "vote double, score double, evidence array<struct<example_id: bigint, toxic: int, cosine: double>>"

# Term hashes drop their low bits, so the index of a text within its batch can be packed into the same integer.
_TEXT_INDEX_BITS = 16

# Limits on each search batch: the number of texts, and the size of their terms in bytes.
_SEARCH_BATCH_ROWS = 1024
_SEARCH_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class ToxicitySettings:
    """Model settings. Training uses a hash sample of at most ``max_examples`` labelled rows and ``max_postings`` terms.

    A term's IDF is multiplied by its odds ratio for the toxic label raised to the power ``emphasis``; zero gives plain
    TF-IDF. The odds ratio is taken two standard errors below the estimate and clipped to at least one. ``abstention``
    is the weight of a non-toxic pseudo-neighbour, which stops a few weak matches from producing a high score. ``folds``
    is the number of cross-validation folds used to calibrate the votes.
    """

    neighbours: int = 15
    stem_lengths: tuple[int, ...] = (4, 6)
    emphasis: float = 1.0
    abstention: float = 0.5
    folds: int = 5
    max_examples: int = 500_000
    max_postings: int = 5_000_000


def _count_terms(texts: list[str | None], stem_lengths: tuple[int, ...]) -> Postings:
    """Return the term frequencies of each text as postings sorted by term. Terms are hashes, not vocabulary indices."""
    posting_keys = [np.empty(0, np.int64)]
    counts = [np.empty(0, np.int64)]
    for words, text_indices in iter_word_batches(texts):
        keys = [words.hashes() >> _TEXT_INDEX_BITS << _TEXT_INDEX_BITS | text_indices]
        for length in stem_lengths:
            word_indices, stems = words.stems(length)
            keys.append(
                stems >> _TEXT_INDEX_BITS << _TEXT_INDEX_BITS
                | text_indices[word_indices]
            )
        for acc, batch_values in zip(
            (posting_keys, counts), np.unique(np.concatenate(keys), return_counts=True)
        ):
            acc.append(batch_values)
    order = np.argsort(posting_keys := np.concatenate(posting_keys), kind="stable")
    starts = find_run_starts(posting_keys := posting_keys[order])
    counts = np.add.reduceat(np.concatenate(counts)[order], starts).astype(np.int32)
    return Postings(
        posting_keys[starts].astype(np.uint16),
        posting_keys[starts] >> _TEXT_INDEX_BITS,
        counts,
    )


def _with_term_counts(
    batches: Iterable[pa.RecordBatch], stem_lengths: tuple[int, ...]
) -> Iterator[pa.RecordBatch]:
    """Replace the ``text`` column of each batch with the list columns ``terms`` and ``counts``."""
    for batch in slice_batches_by_bytes(batches):
        postings = _count_terms(batch["text"].to_pylist(), stem_lengths)
        postings = postings.take(np.argsort(postings.vectors, kind="stable"))
        offsets = lengths_to_offsets(
            np.bincount(postings.vectors, minlength=len(batch))
        )
        terms_batch = batch.drop_columns("text").append_column(
            "terms", to_list_array(postings.terms, offsets)
        )
        yield terms_batch.append_column(
            "counts", to_list_array(postings.values, offsets)
        )


def _to_postings(table: pa.Table) -> Postings:
    """Convert the output of :func:`_with_term_counts` back to postings, sorted by term for faster lookups."""
    (terms, offsets), (counts, _) = (
        from_list_array(table[name].combine_chunks()) for name in ("terms", "counts")
    )
    return Postings(
        np.arange(len(table), dtype=np.int32).repeat(np.diff(offsets)), terms, counts
    ).take(terms.argsort())


def _compute_tfidf_vectors(counts: Postings, term_weights: np.ndarray) -> Postings:
    """Multiply log-scaled term frequencies by the term weights and L2-normalise each vector."""
    weights = np.log(counts.values) + 1
    weights *= term_weights[counts.terms]
    weights /= np.sqrt(np.bincount(counts.vectors, weights * weights))[counts.vectors]
    return counts._replace(values=weights)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class _Jury:
    """A k-NN classifier over the indexed examples. The last of the ``term_weights`` is for out-of-vocabulary terms."""

    settings: ToxicitySettings
    toxic: np.ndarray
    term_weights: np.ndarray
    index: BlockMaxIndex

    @classmethod
    def of(
        cls,
        counts: Postings,
        toxic: np.ndarray,
        idf: np.ndarray,
        settings: ToxicitySettings,
    ) -> "_Jury":
        labels = toxic[np.bincount(counts.vectors).nonzero()]
        log_odds = 0.0
        variance = 0.0
        for label, sign in ((True, 1), (False, -1)):
            present = (
                np.bincount(
                    counts.terms[(toxic == label)[counts.vectors]], minlength=len(idf)
                )
                + 0.5
            )
            absent = np.count_nonzero(labels == label) + 1 - present
            log_odds = log_odds + sign * np.log(present / absent)
            variance = variance + 1 / present + 1 / absent
        weights = idf * np.exp(
            settings.emphasis * np.maximum(log_odds - 2 * np.sqrt(variance), 0)
        )
        weights[-1] = idf[-1]
        return cls(
            settings,
            toxic,
            weights,
            BlockMaxIndex.build(_compute_tfidf_vectors(counts, weights), len(idf)),
        )

    def vote(
        self, counts: Postings, num_texts: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's toxic vote share, neighbours and cosine similarities. Term -1 is out of vocabulary."""
        queries = _compute_tfidf_vectors(counts, self.term_weights).take(
            counts.terms >= 0
        )
        neighbours, cosines = self.index.search(
            queries, num_texts, self.settings.neighbours
        )
        weights = (cosines := cosines.clip(max=1)) ** 2
        total_weight = np.maximum(
            weights.sum(axis=1) + self.settings.abstention, np.finfo(float).tiny
        )
        return (
            (weights * np.append(self.toxic, False)[neighbours]).sum(axis=1)
            / total_weight,
            neighbours,
            cosines,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the examples' term ``counts`` over the sorted ``vocabulary``, and Platt scaling coefficients."""

    settings: ToxicitySettings
    vocabulary: np.ndarray
    idf: np.ndarray
    example_ids: np.ndarray
    toxic: np.ndarray
    counts: Postings
    slope: float = 0.0
    intercept: float = 0.0

    @cached_property
    def jury(self) -> _Jury:
        """The k-NN classifier. Each worker builds its own index, since broadcasting counts takes a fifth of the bytes."""
        return _Jury.of(self.counts, self.toxic, self.idf, self.settings)

    def judge(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Score each batch, replacing its ``text`` column with ``vote``, ``score`` and ``evidence``."""
        for table in rebatch(
            _with_term_counts(batches, self.jury.settings.stem_lengths),
            _SEARCH_BATCH_ROWS,
            _SEARCH_BATCH_BYTES,
        ):
            counts = _to_postings(table)
            indexed_counts = counts._replace(
                terms=find_sorted_positions(self.vocabulary, counts.terms)
            )
            votes, neighbours, cosines = self.jury.vote(indexed_counts, len(table))
            example_indices = neighbours[neighbours >= 0]
            columns = (
                self.example_ids[example_indices],
                self.jury.toxic[example_indices].astype(np.int32),
                cosines[neighbours >= 0],
            )
            evidence = pa.StructArray.from_arrays(
                columns, fields=list(_EVIDENCE_TYPE.value_type)
            )
            scored = table.drop_columns(["terms", "counts"]).append_column(
                "vote", [votes]
            )
            scored = scored.append_column(
                "score", [_sigmoid(self.slope * votes + self.intercept)]
            )
            evidence_lists = to_list_array(
                evidence, lengths_to_offsets((neighbours >= 0).sum(axis=1))
            )
            yield from scored.append_column(
                "evidence", evidence_lists
            ).combine_chunks().to_batches()


def _sample_examples(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> pa.Table:
    """Collect the ``doc_id``, ``toxic``, ``terms`` and ``counts`` of a deduplicated sample of texts, sorted by id."""
    require_columns(labels, ["doc_id", "toxic"], "labels")
    valid_labels = labels.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "int(toxic) > 0 AS toxic"
    ).dropna()
    sampled_labels = hash_sample(
        aggregate_by(valid_labels, ["doc_id"], toxic="max(toxic)"),
        settings.max_examples,
        "doc_id",
    )

    def join_term_counts(selected: DataFrame, join_keys: list[str]) -> DataFrame:
        texts = (
            select_document_keys(docs, "text")
            .join(materialize_with_join_hint(selected, "toxicity-examples"), join_keys)
            .select(*DOCUMENT_KEY_COLUMNS, "toxic", "text")
        )
        schema = "doc_id bigint, text_hash bigint, toxic boolean, terms array<bigint>, counts array<int>"
        return texts.mapInArrow(
            lambda batches: _with_term_counts(batches, settings.stem_lengths), schema
        )

    posting_counts = with_columns(
        join_term_counts(sampled_labels, ["doc_id"]), postings="size(terms)"
    )
    texts = aggregate_by(
        posting_counts,
        ["text_hash"],
        doc_id="min(doc_id)",
        toxic="max(toxic)",
        postings="max(postings)",
    )
    # The unpartitioned window only processes one narrow row per sampled label.
    within_limit = texts.where(f"postings <= {settings.max_postings}")
    running_totals = with_columns(
        within_limit, total="sum(postings) OVER (ORDER BY text_hash)"
    )
    selected = running_totals.where(f"total <= {settings.max_postings}").select(
        *DOCUMENT_KEY_COLUMNS, "toxic"
    )
    examples = (
        join_term_counts(selected, list(DOCUMENT_KEY_COLUMNS)).distinct().toArrow()
    )
    return examples.sort_by([(name, "ascending") for name in DOCUMENT_KEY_COLUMNS])


def _compute_idf(
    docs: DataFrame, vocabulary: np.ndarray, settings: ToxicitySettings
) -> np.ndarray:
    """Return each term's smoothed IDF over all documents, followed by the IDF for a document frequency of one."""
    fetch_vocabulary = broadcast_model(docs.sparkSession, vocabulary)

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, num_texts = fetch_vocabulary(), 0
        doc_freqs = np.zeros(len(terms) + 1, np.int64)
        for batch in slice_batches_by_bytes(batches):
            batch_terms = _count_terms(
                batch["text"].to_pylist(), settings.stem_lengths
            ).terms
            starts = find_run_starts(batch_terms)
            num_texts = num_texts + len(batch)
            doc_freqs[find_sorted_positions(terms, batch_terms[starts])] += np.diff(
                starts, append=len(batch_terms)
            )
        doc_freqs[-1] = num_texts
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "documents": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_doc_freqs, "term bigint, documents bigint"
    )
    totals = aggregate_by(
        partial_counts, ["term"], documents="sum(documents)"
    ).toArrow()
    doc_freqs = np.bincount(
        totals["term"].to_numpy(), totals["documents"].to_numpy(), len(vocabulary) + 1
    )
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + np.append(doc_freqs[:-1], 1)))


def _compute_out_of_fold_votes(
    counts: Postings,
    toxic: np.ndarray,
    idf: np.ndarray,
    settings: ToxicitySettings,
    fold: int,
):
    """Yield the votes for one stratified fold, which is held out from both the index and the odds-ratio weights."""
    in_fold = (
        np.where(toxic, toxic.cumsum(), (~toxic).cumsum()) % settings.folds == fold
    )
    is_held_out = in_fold[counts.vectors]
    classifier = _Jury.of(counts.take(~is_held_out), toxic, idf, settings)
    held_out = counts.take(is_held_out)
    row_indices = (in_fold.cumsum() - 1)[held_out.vectors]
    labels = toxic[in_fold]
    for start in range(0, len(labels), _SEARCH_BATCH_ROWS // 2):
        batch_labels = labels[start : start + _SEARCH_BATCH_ROWS // 2]
        batch_counts = held_out._replace(vectors=row_indices - start).take(
            (row_indices >= start) & (row_indices < start + len(batch_labels))
        )
        yield pa.record_batch(
            {
                "vote": classifier.vote(batch_counts, len(batch_labels))[0],
                "toxic": batch_labels,
            }
        )


def _fit_platt_scaling(votes: DataFrame) -> dict[str, float]:
    """Fit Platt scaling with smoothed targets to labelled votes, binned to three decimal places."""
    bins = aggregate_by(
        with_columns(votes, vote="round(vote, 3)"),
        ["vote", "toxic"],
        examples="count(*)",
    ).toArrow()
    votes, toxic, bin_counts = (
        column.to_numpy() for column in bins.sort_by("vote").columns
    )
    num_positive = bin_counts @ toxic
    num_negative = bin_counts @ ~toxic
    targets = np.where(
        toxic, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    features = np.column_stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(50):
        predicted = _sigmoid(features @ coefficients)
        hessian = features.T * (
            bin_counts * predicted * (1 - predicted)
        ) @ features + 1e-6 * np.eye(2)
        step = np.linalg.solve(
            hessian, features.T @ (bin_counts * (targets - predicted))
        )
        coefficients += step / max(1.0, np.abs(step).max() / 4)
    return {"slope": float(coefficients[0]), "intercept": float(coefficients[1])}


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a toxicity model on the documents listed in ``labels``, which has the columns ``doc_id`` and ``toxic``.

    Document frequencies come from all of ``docs``. Null labels are ignored. Identical texts are deduplicated into one
    example, which is toxic if any of its labels is. With no examples, as for empty tables, every score is 0.5.
    """
    examples = _sample_examples(docs, labels, settings)
    counts = _to_postings(examples)
    example_ids = examples["doc_id"].to_numpy()
    toxic = examples["toxic"].to_numpy()
    del examples
    vocabulary = counts.terms[find_run_starts(counts.terms)]
    counts = counts._replace(
        terms=vocabulary.searchsorted(counts.terms).astype(np.int32)
    )
    model = ToxicityModel(
        settings,
        vocabulary,
        _compute_idf(docs, vocabulary, settings),
        example_ids,
        toxic,
        counts,
    )
    fetch_training_data = broadcast_model(
        docs.sparkSession, (counts, toxic, model.idf, settings)
    )

    def cross_validate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fold in (fold for batch in batches for fold in batch["id"].to_pylist()):
            yield from _compute_out_of_fold_votes(*fetch_training_data(), fold)

    folds = docs.sparkSession.range(0, settings.folds, 1, settings.folds)
    return replace(
        model,
        **_fit_platt_scaling(
            folds.mapInArrow(cross_validate, "vote double, toxic boolean")
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, raw ``vote``, ``score`` from 0 to 1, and ``evidence``, nearest first.

    The score depends only on the full text; long texts are processed in chunks. An out-of-vocabulary term contributes
    to the vector norm as if its document frequency were one. Ties between neighbours are broken by the smaller id. A
    text that is null, empty or shares no term with any example has no evidence and gets the score of a zero vote.
    Duplicate rows and null ids pass through, other columns are ignored, and empty input gives empty output.
    """
    fetch_model = broadcast_model(docs.sparkSession, model)
    schema = f"doc_id bigint, text_hash bigint, {_SCORE_SCHEMA}"
    return select_document_keys(docs, "text").mapInArrow(
        lambda batches: fetch_model().judge(batches), schema
    )


def fit_and_score(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> tuple[ToxicityModel, DataFrame]:
    """Run :func:`fit_toxicity`, then :func:`score_toxicity` on the same documents, and return the model and scores."""
    model = fit_toxicity(docs, labels, settings)
    return model, score_toxicity(docs, model)
