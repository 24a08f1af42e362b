"""Language identification for multilingual documents.

Based on Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual
Documents" (TACL 2014). Each word is assumed to come from one language, with a likelihood given by
its character n-grams. Expectation-maximisation (EM) estimates the share of each language in a
document. Languages are then added greedily to the document's set, provided each improves the
log-likelihood by more than a penalty.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, size

from tillwise.llm.batches import (
    SLICE_BYTES,
    Columns,
    expand_ranges,
    map_batches,
    lengths_to_offsets,
    temp_column_name,
    apply_text_udf,
    text_slices,
    sanitize_text,
    with_struct_fields,
)
from tillwise.llm.words import ASCII_NON_LETTERS, hash_ngrams, split_words, wrap_texts

UNDETERMINED = "und"
PENALTY = 8.0
MIN_SCORE = 0.3
# With one float per language and bucket, this caps the broadcast model at 128 MB.
MAX_LANGUAGES = 256

_NGRAM_ORDERS = (1, 2, 3, 4)
_BUCKET_BITS = 17
_BUCKETS = 1 << _BUCKET_BITS
# Interpolation weight of the mean over all languages, so that no n-gram has zero probability.
_SMOOTHING = 0.01
# Cap the per-word likelihood ratio between the best language and any other at e ** 12.
_WORD_EVIDENCE = 12.0
# Longer runs of letters are weighted as multiple words, to handle scripts without spaces.
_WORD_BYTES = 16
_EM_STEPS = 20
_EM_TOLERANCE = 0.003

_LETTER_PATTERN = r"\pL"
_RESULT_SCHEMA = (
    "lang_pred string, score double, languages array<struct<lang string, share double>>"
)


class LanguageModel(NamedTuple):
    """Per-language log-probabilities of hashed n-grams, and a mask of letters seen in training."""

    languages: list[str]
    log_probabilities: np.ndarray
    is_known_letter: np.ndarray


def fit_language_model(
    documents: DataFrame, *, text: str = "text", label: str = "lang"
) -> LanguageModel:
    """Fit a model from the n-gram counts of labelled texts, without truncation or deduplication.

    Rows with a null label or no letters are ignored, and an empty table produces a model with no
    languages. Counts are pre-aggregated per task, so a dominant language does not become a hot key.
    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    labelled_df = documents.filter(isnotnull(label)).select(
        col(label).cast("string").alias("lang"), sanitize_text(text).alias("text")
    )
    if labelled_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"A model has at most {MAX_LANGUAGES} languages.")
    counts_df = map_batches(
        labelled_df, _count_ngrams, "lang string, bucket int, n long, letter boolean"
    )
    agg_exprs = F.sum("n").alias("n"), bool_or("letter").alias("letter")
    totals = counts_df.groupBy("lang", "bucket").agg(*agg_exprs).toArrow()

    languages = sorted(totals["lang"].unique().to_pylist())
    lang_indices = pc.index_in(
        totals["lang"], pa.array(languages, totals["lang"].type)
    ).to_numpy()
    frequencies = np.zeros((len(languages), _BUCKETS + 1), np.float32)
    frequencies[lang_indices, totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    frequencies /= frequencies.sum(axis=1, keepdims=True)
    background = (frequencies.sum(axis=0) + 1 / _BUCKETS) / (len(languages) + 1)
    smoothed = (1 - _SMOOTHING) * frequencies + _SMOOTHING * background
    letter_buckets = totals["bucket"].filter(totals["letter"]).to_numpy()
    return LanguageModel(
        languages, np.log(smoothed), np.isin(np.arange(_BUCKETS), letter_buckets)
    )


def with_languages(
    documents: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    penalty: float = PENALTY,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages`` using only the full text, without a shuffle.

    ``languages`` lists each selected ``lang`` and its ``share`` of the words, sorted by descending
    share and then by name. ``lang_pred`` is the first entry. Each additional language must improve
    the log-likelihood by more than ``penalty`` plus half the log of the word count. ``score``, from
    0 to 1, is the product of the primary language's share, its posterior probability given the
    words attributed to it, and the fraction of the text written in letters seen in training.

    Texts that are null or have no letters get ``und``, a score of 0 and no languages. The same
    applies to every text if the model has no languages.
    """
    return with_struct_fields(
        documents, _language_prediction_column(text, model, penalty)
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    wanted: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows whose primary language is in ``wanted`` (default: all of the model's languages).

    Texts with no letters are dropped, as are those scoring below ``min_score``, such as heavily
    mixed-language text or a script not seen in training. The schema is unchanged.
    """
    pred_col = temp_column_name()
    predictions_df = documents.withColumn(
        pred_col, _language_prediction_column(text, model, PENALTY)
    )
    is_wanted = col(pred_col).lang_pred.isin(
        list(model.languages if wanted is None else wanted)
    )
    is_confident = (col(pred_col).score >= min_score) & (
        size(col(pred_col).languages) > 0
    )
    return predictions_df.filter(is_wanted & is_confident).drop(pred_col)


def has_letter(text: str | Column) -> Column:
    """Return whether the text contains a Unicode letter; false for null."""
    return sanitize_text(text).rlike(_LETTER_PATTERN)


def _language_prediction_column(
    text: str, model: LanguageModel, penalty: float
) -> Column:
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> Columns:
        return _identify_languages(texts, broadcast_model.value, penalty)

    # Scale the slice size to bound memory: likelihoods need one float per word and language.
    slice_bytes = SLICE_BYTES * 8 // max(8, len(model.languages))
    return apply_text_udf(text, _RESULT_SCHEMA, lambda: predict_batch, slice_bytes)


class _Evidence(NamedTuple):
    """Word weights and likelihoods (one row per language) for a batch of documents."""

    likelihoods: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    def per_document(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, lengths_to_offsets(self.sizes)[:-1], axis=-1)

    def of(self, doc_indices: np.ndarray) -> "_Evidence":
        sizes = self.sizes[doc_indices]
        word_indices = expand_ranges(lengths_to_offsets(self.sizes)[doc_indices], sizes)
        return _Evidence(
            self.likelihoods.take(word_indices, 1), self.weights[word_indices], sizes
        )

    def attribute(self, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run the E-step: return each word's weighted responsibilities and mixture likelihood."""
        joint = np.repeat(shares, self.sizes, axis=1)
        joint *= self.likelihoods
        marginal = joint.sum(axis=0)
        joint *= self.weights / marginal
        return joint, marginal

    def fit(self, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over the ``allowed`` languages; return each document's shares and log-likelihood.

        Convergence is checked per document, so results do not depend on the rest of the batch.
        """
        shares = (allowed / allowed.sum(axis=0)).astype(np.float32)
        active = np.arange(len(self.sizes))
        evidence = self
        for _ in range(_EM_STEPS):
            counts = evidence.per_document(evidence.attribute(shares[:, active])[0])
            new_shares = counts / counts.sum(axis=0)
            unconverged = (
                np.abs(new_shares - shares[:, active]).max(axis=0) > _EM_TOLERANCE
            )
            shares[:, active] = new_shares
            if not unconverged.any():
                break
            if not unconverged.all():
                active = active[unconverged]
                evidence = evidence.of(np.flatnonzero(unconverged))
        return shares, self.per_document(
            self.weights * np.log(self.attribute(shares)[1])
        )


def _identify_languages(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> Columns:
    shares = np.zeros((len(model.languages), len(texts)))
    scores = np.zeros(len(texts))
    word_ids, vocabulary, doc_offsets = _tokenize_words(texts)
    if model.languages and len(word_ids):
        has_words = np.diff(doc_offsets) > 0
        likelihoods, weights, known_ratio = (
            arr.take(word_ids, -1) for arr in _score_vocabulary(vocabulary, model)
        )
        evidence = _Evidence(likelihoods, weights, np.diff(doc_offsets)[has_words])
        shares[:, has_words] = fitted_shares = _select_languages(evidence, penalty)
        coverage = evidence.per_document(weights * known_ratio) / evidence.per_document(
            weights
        )
        scores[has_words] = (
            fitted_shares.max(axis=0)
            * _compute_confidence(evidence, fitted_shares)
            * coverage
        )

    ranking = np.argsort(-shares.T, axis=1, kind="stable")
    sorted_shares = np.take_along_axis(shares.T, ranking, axis=1)
    labels = pa.array(model.languages, pa.string()).take(ranking[sorted_shares > 0])
    offsets = lengths_to_offsets((sorted_shares > 0).sum(axis=1))
    mixture = pa.StructArray.from_arrays(
        [labels, sorted_shares[sorted_shares > 0]], ["lang", "share"]
    )
    primary = labels.take(pa.array(offsets[:-1], mask=np.diff(offsets) == 0)).fill_null(
        UNDETERMINED
    )
    return primary, scores.clip(0, 1), pa.ListArray.from_arrays(offsets, mixture)


def _select_languages(evidence: _Evidence, penalty: float) -> np.ndarray:
    """Start from the best single language and greedily add others in descending order of share."""
    monolingual_loglik = evidence.per_document(
        evidence.weights * np.log(evidence.likelihoods)
    )
    is_selected = np.arange(len(monolingual_loglik))[
        :, None
    ] == monolingual_loglik.argmax(axis=0)
    shares = is_selected.astype(np.float32)
    best_loglik = monolingual_loglik.max(axis=0)
    full_shares, upper_bound = evidence.fit(np.ones_like(is_selected))
    min_gain = penalty + np.log(evidence.per_document(evidence.weights)) / 2
    for candidates in np.argsort(
        np.where(is_selected, 1, -full_shares), axis=0, kind="stable"
    )[:-1]:
        # The mixture of all languages gives an upper bound on the log-likelihood of any subset.
        active = np.flatnonzero(upper_bound - best_loglik > min_gain)
        if not len(active):
            break
        allowed = is_selected[:, active]
        allowed[candidates[active], np.arange(len(active))] = True
        trial_shares, trial_loglik = evidence.of(active).fit(allowed)
        accepted = trial_loglik - best_loglik[active] > min_gain[active]
        improved = active[accepted]
        is_selected[:, improved], shares[:, improved] = (
            allowed[:, accepted],
            trial_shares[:, accepted],
        )
        best_loglik[improved] = trial_loglik[accepted]
    return shares


def _compute_confidence(evidence: _Evidence, shares: np.ndarray) -> np.ndarray:
    """Return the posterior of each document's primary language given the words attributed to it."""
    primary = shares.argmax(axis=0)[None]
    primary_weights = np.take_along_axis(
        evidence.attribute(shares)[0], np.repeat(primary, evidence.sizes, 1), 0
    )
    loglik = evidence.per_document(primary_weights * np.log(evidence.likelihoods))
    odds = np.exp(loglik - loglik.max(axis=0))
    return np.take_along_axis(odds, primary, 0)[0] / odds.sum(axis=0)


def _score_vocabulary(
    vocabulary: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, ...]:
    """Return each word's per-language likelihood, weight and fraction of known letters."""
    buckets, offsets = hash_ngrams(vocabulary, _NGRAM_ORDERS, _BUCKET_BITS)
    char_loglik = (
        log_probs[buckets].sum(axis=0) for log_probs in model.log_probabilities
    )
    word_loglik = np.stack([np.add.reduceat(row, offsets[:-1]) for row in char_loglik])
    lengths = pc.binary_length(vocabulary).to_numpy().astype(np.float32)
    weights = np.maximum(1, lengths / _WORD_BYTES)
    # All n-gram orders cover the same characters, so average their log-likelihoods rather than sum.
    log_ratios = (word_loglik - word_loglik.max(axis=0)) / (
        len(_NGRAM_ORDERS) * weights
    )
    n_unknown = np.add.reduceat(
        ~model.is_known_letter[buckets[0]], offsets[:-1], dtype=np.float32
    )
    known_ratio = 1 - n_unknown / (np.diff(offsets) - len("  "))
    return (
        np.exp(np.maximum(log_ratios, -_WORD_EVIDENCE)),
        weights,
        known_ratio.astype(np.float32),
    )


def _tokenize_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the ids of words containing a letter, the vocabulary, and the per-text offsets.

    Vocabulary entries are lowercased and padded with a space on each side.
    """
    words = split_words(texts, ASCII_NON_LETTERS)
    word_ids, distinct_words = words.numbered()
    vocabulary = wrap_texts(
        pc.utf8_lower(distinct_words.view(pa.large_string())), " ", ""
    )
    is_word = pc.match_substring_regex(vocabulary, _LETTER_PATTERN).to_numpy(
        zero_copy_only=False
    )
    word_mask = is_word[word_ids]
    return word_ids[word_mask], vocabulary, lengths_to_offsets(word_mask)[words.bounds]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    totals = defaultdict(lambda: np.zeros(_BUCKETS + 1))
    is_letter = np.zeros(_BUCKETS, bool)
    for languages, texts in (batch.columns for batch in batches):
        for language in languages.unique():
            language_texts = texts.filter(pc.equal(languages, language))
            for text_slice in text_slices(language_texts):
                word_ids, vocabulary, _ = _tokenize_words(language_texts[text_slice])
                buckets, offsets = hash_ngrams(vocabulary, _NGRAM_ORDERS, _BUCKET_BITS)
                word_counts = np.bincount(word_ids, minlength=len(vocabulary)).astype(
                    float
                )
                weights = np.repeat(word_counts, np.diff(offsets))
                is_letter[buckets[0, weights > 0]] = True
                for row in buckets:
                    totals[language.as_py()] += np.bincount(row, weights, _BUCKETS + 1)
    for language, counts in totals.items():
        seen = np.flatnonzero(counts[:_BUCKETS])
        yield pa.repeat(language, len(seen)), seen, counts[seen].astype(
            np.int64
        ), is_letter[seen]
