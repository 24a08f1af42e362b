"""URL filtering with explicit allow/block rules and a classifier as the fallback.

The classifier is a logistic regression on hashed character n-grams of the host and path. It needs
only a small table of labelled URLs, and generalises to unseen hosts that contain the same keywords.
"""

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    lower,
    octet_length,
    regexp_extract,
    struct,
    translate,
    when,
    xxhash64,
)

from tillwise.llm.batches import (
    bounded_slices,
    offsets_to_parent_indices,
    apply_text_udf,
    sanitize_text,
    with_struct_fields,
)
from tillwise.llm.words import hash_ngrams

MAX_EXAMPLES = 50_000

_NGRAM_ORDERS = (3, 4, 5)
_BUCKET_BITS = 18
_BUCKETS = 1 << _BUCKET_BITS
# Average byte budget per training example. The sample is truncated if its URLs average more.
_EXAMPLE_BYTES = 200
_TRAINING_STEPS = 200
_LEARNING_RATE = 0.5


class UrlRule(NamedTuple):
    """A rule matching ``host`` (case-insensitive) and its subdomains, with path prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


class UrlModel(NamedTuple):
    """Model parameters: a weight per n-gram hash bucket and the baseline log-odds of blocking."""

    weights: np.ndarray
    bias: float


def fit_url_model(
    labelled_df: DataFrame,
    *,
    url: str = "url",
    label: str = "blocked",
    max_examples: int = MAX_EXAMPLES,
    regularisation: float = 0.02,
) -> UrlModel:
    """Train the classifier on URLs with a boolean or 0/1 ``label``, where true means block.

    Training uses a deterministic sample of at most ``max_examples`` distinct examples, fewer if
    they average over 200 bytes. Duplicates count once, and rows with a null URL or label are
    dropped. With no examples, the model scores every URL 0.5.
    """
    examples_df = labelled_df.filter(isnotnull(url) & isnotnull(label)).select(
        _normalize_url(*split_url(url)).alias("text"),
        col(label).cast("boolean").alias("blocked"),
    )
    sample_df = (
        examples_df.distinct()
        .orderBy(xxhash64("text"), "text", "blocked")
        .limit(max_examples)
    )
    table = sample_df.withColumn("size", octet_length("text")).toArrow()
    for batch_slice in bounded_slices(
        table["size"].to_numpy(), max_examples * _EXAMPLE_BYTES
    ):
        features = _Features.of(table["text"][batch_slice].combine_chunks())
        return _fit(features, table["blocked"][batch_slice].to_numpy(), regularisation)
    return UrlModel(np.zeros(_BUCKETS), 0.0)


def classify_urls(
    pages_df: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    *,
    url: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_score`` and ``verdict``, without a shuffle.

    The longest matching rule applies, with ties going to block rules. If no rule matches,
    ``rule`` is null and the URL is blocked when its predicted probability exceeds ``threshold``.
    A URL that is null or has no ``://`` is classified with an empty host and path. Duplicate rows
    are preserved.
    """
    host, path = split_url(url)
    parsed_df = pages_df.withColumns({"host": host, "path": path})
    broadcast_model = pages_df.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        return [_Features.of(texts).probabilities(broadcast_model.value)]

    normalized_url = _normalize_url(col("host"), col("path"))
    scored_df = with_struct_fields(
        parsed_df,
        apply_text_udf(normalized_url, "block_score double", lambda: score_batch),
    )
    matched_rule = _match_longest_rule(rules, col("host"), col("path"))
    model_verdict = when(col("block_score") > threshold, "block").otherwise("allow")
    verdict = coalesce(matched_rule["verdict"], model_verdict)
    return scored_df.withColumns({"rule": matched_rule["rule"], "verdict": verdict})


def split_url(url: str | Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host after the first ``://`` and the path up to ? or #."""
    host, path = (
        regexp_extract(sanitize_text(url), "://([^/?#]*)([^?#]*)", n) for n in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _match_longest_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("A rule says allow or block.")
    # Lowercase ASCII letters only, consistent with split_url.
    rules = [rule._replace(host=rule.host.encode().lower().decode()) for rule in rules]
    rule_exprs = []
    for rule in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    ):
        is_match = concat(lit("."), host).endswith(f".{rule.host}") & path.startswith(
            rule.path
        )
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        rule_exprs.append(
            when(is_match, struct(name.alias("rule"), verdict.alias("verdict")))
        )
    return coalesce(*rule_exprs, lit(None).cast("struct<rule string, verdict string>"))


def _normalize_url(host: Column, path: Column) -> Column:
    """Concatenate host and path with boundary markers, lowercase them and map all digits to 0."""
    text = lower(concat(lit("."), host, path, lit("$")))
    return translate(text, string.digits, "0" * len(string.digits))


class _Features(NamedTuple):
    """A sparse URL-by-bucket feature matrix, normalized so long URLs are not weighted higher."""

    rows: np.ndarray
    buckets: np.ndarray
    scales: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Features":
        buckets, offsets = hash_ngrams(texts, _NGRAM_ORDERS, _BUCKET_BITS)
        is_complete = buckets < _BUCKETS
        row_indices = np.broadcast_to(
            offsets_to_parent_indices(offsets), buckets.shape
        )[is_complete]
        ngram_counts = np.bincount(row_indices, minlength=len(texts))
        return cls(
            row_indices, buckets[is_complete], np.maximum(ngram_counts, 1) ** -0.5
        )

    def probabilities(self, model: UrlModel) -> np.ndarray:
        weight_sums = np.bincount(
            self.rows, model.weights[self.buckets], len(self.scales)
        )
        return (1 + np.tanh((weight_sums * self.scales + model.bias) / 2)) / 2


def _fit(features: _Features, labels: np.ndarray, regularisation: float) -> UrlModel:
    """Minimise L2-regularised log loss with AdaGrad, over the buckets seen in the training data."""
    active_buckets, bucket_indices = np.unique(features.buckets, return_inverse=True)
    features = features._replace(buckets=bucket_indices)
    # The bias is the last parameter.
    parameters = np.zeros(len(active_buckets) + 1)
    sum_sq_gradients = np.full(len(active_buckets) + 1, 1e-12)
    for _ in range(_TRAINING_STEPS):
        errors = features.probabilities(UrlModel(parameters, parameters[-1])) - labels
        weight_gradient = np.bincount(
            bucket_indices,
            (errors * features.scales)[features.rows],
            len(active_buckets),
        )
        gradient = (
            np.append(weight_gradient, errors.sum()) + regularisation * parameters
        )
        sum_sq_gradients += gradient**2
        parameters -= _LEARNING_RATE * gradient / np.sqrt(sum_sq_gradients)
    weights = np.zeros(_BUCKETS)
    weights[active_buckets] = parameters[:-1]
    return UrlModel(weights, float(parameters[-1]))
