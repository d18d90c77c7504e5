"""Toxic span tagging and document scoring with a conditional random field (Lafferty et al., 2001).

Tokens are lowercased runs of letters and digits. A token's emission score is computed from hashed
features: the word, its stems, and the previous and next words. Scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from marketloom.functions.draws import SEED, random_sort_key
from marketloom.llm import hashing
from marketloom.llm.batches import map_texts, slice_by_budget, make_struct_array
from marketloom.llm.crf import compute_marginals, iter_chunked_marginals
from marketloom.llm.token_labels import STEM_LENGTHS
from marketloom.llm.training import train_with_parameter_mixing

TOXICITY_THRESHOLD = 0.7

_BIAS, _COUPLING = -2, -1
_INITIAL_BIAS = -8.0
_TOKENS_PER_STEP = 4096
_STEEPNESS = 6


@dataclass(frozen=True)
class TaggerSettings:
    """Hyperparameters for a CRF with ``2 ** bucket_bits`` feature weights.

    Training uses at most `max_sequences` rows and runs `sweeps` rounds of parameter mixing. Each
    round makes `epochs` AdaGrad passes on the conditional log-likelihood.
    """

    bucket_bits: int = 20
    max_sequences: int = 9000
    sweeps: int = 2
    epochs: int = 4
    learning_rate: float = 0.7
    seed: int = SEED


@dataclass(frozen=True, eq=False)
class ToxicityTagger:
    """A trained CRF tagger.

    `weights` holds the feature weights, followed by the bias and the coupling (transition) weight
    between adjacent tags.
    """

    settings: TaggerSettings
    weights: np.ndarray

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, settings: TaggerSettings = TaggerSettings()
    ) -> ToxicityTagger:
        """Train on equal-length ``tokens`` and ``tags`` arrays (1 for toxic, otherwise 0).

        `derive_token_labels` builds such rows from document labels. Rows whose arrays are empty,
        contain nulls or differ in length are ignored. If the training data has no toxic tokens, the
        tagger predicts none.
        """
        train_df = labelled_df.select("tokens", "tags").filter(
            "size(tokens) > 0 AND size(tokens) = size(tags) "
            "AND size(array_compact(tokens)) + size(array_compact(tags)) = 2 * size(tokens)"
        )
        if train_df.count() > settings.max_sequences:
            train_df = _sample_sequences(train_df, settings)
        weights = np.zeros(2**settings.bucket_bits + 2, np.float32)
        weights[_BIAS] = _INITIAL_BIAS
        train_fn = partial(_train_shard, settings=settings)
        weights = train_with_parameter_mixing(
            train_df, weights, train_fn, settings.sweeps, settings.seed
        )
        return cls(settings, weights)

    def tag(self, spark: SparkSession) -> Column:
        """Return a struct of ``score`` and ``spans`` for the ``text`` column."""
        broadcast_weights = spark.sparkContext.broadcast(self.weights)
        bucket_bits = self.settings.bucket_bits
        schema = "score double, spans array<struct<start bigint, end bigint, probability double>>"
        return map_texts(
            lambda texts: _tag_texts(texts, broadcast_weights.value, bucket_bits),
            schema,
            lambda chunks: _tag_chunked_text(
                chunks, broadcast_weights.value, bucket_bits
            ),
        )


def toxic_spans(docs: DataFrame, tagger: ToxicityTagger) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the toxic ``spans`` for each row's full text.

    For a text of n tokens with marginal probabilities p, the evidence is ``sum(p ** 2)``. Squaring
    prevents many low probabilities from accumulating. The score is 0.5 when the evidence equals
    ``log10(n + 10) / 2``, which allows for incidental matches in longer texts, and rises steeply
    from there. One high-confidence token is therefore enough to flag a short message, two a page,
    and three a book chapter.

    A span is a run of tokens with p above 0.5. Its ``probability`` is its maximum p, and its
    offsets are in code points, with an exclusive end. Null texts and texts without tokens score 0.
    IDs are passed through and may be null, and duplicate rows are preserved.
    Extra columns are ignored, and empty input produces empty output.

    Very long texts are tagged in 1 MB chunks split at whitespace, with the same result. A task then
    needs under 100 MB in addition to the text and its spans, unless one word exceeds a chunk.
    """
    tagged_df = docs.select("doc_id", tagger.tag(docs.sparkSession).alias("found"))
    return tagged_df.select("doc_id", "found.score", "found.spans")


def drop_toxic(
    docs: DataFrame, tagger: ToxicityTagger, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows whose `toxic_spans` score is below `threshold`."""
    return docs.filter(tagger.tag(docs.sparkSession)["score"] < threshold)


def _sample_sequences(df: DataFrame, settings: TaggerSettings) -> DataFrame:
    """Sample one row for each of the `max_sequences` smallest random sort keys."""
    keyed_df = df.withColumn(
        "draw", random_sort_key(settings.seed + 1, "tokens", "tags")
    )
    sampled_keys = (
        keyed_df.select("draw").distinct().orderBy("draw").limit(settings.max_sequences)
    )
    return keyed_df.join(sampled_keys.hint("broadcast"), "draw").distinct().drop("draw")


def _normalize_code_points(codes: np.ndarray) -> np.ndarray:
    """Lowercase alphanumeric code points one-to-one, and map all others to zero."""
    lookup_table = np.bincount(codes).astype(np.uint32)
    for code in np.flatnonzero(lookup_table):
        lookup_table[code] = ord(chr(code).lower()[0]) if chr(code).isalnum() else 0
    return lookup_table[codes]


def _extract_features(
    codes: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    has_prev: np.ndarray,
    bucket_bits: int,
) -> np.ndarray:
    """Return the weight indices of each token's features, with shape (feature types, tokens)."""
    hasher = hashing.SpanHasher(codes)
    words = hasher(start, end)
    stems = [hasher(start, np.minimum(end, start + length)) for length in STEM_LENGTHS]
    neighbours = np.roll(words, 1) * has_prev, np.roll(words * has_prev, -1)
    feature_hashes = enumerate([words, *stems, *neighbours])
    return np.stack(
        [
            hashing.feature_buckets(hashes + 1, type_id, bucket_bits)
            for type_id, hashes in feature_hashes
        ]
    )


def _emission_scores(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return weights[features].sum(axis=0) + weights[_BIAS]


def _tag_marginals(
    weights: np.ndarray, features: np.ndarray, has_prev: np.ndarray
) -> tuple:
    return compute_marginals(
        _emission_scores(weights, features), has_prev, weights[_COUPLING]
    )


def _tokenize(texts: Sequence[str]) -> tuple[np.ndarray, ...]:
    """Return the normalized code points, token start and end offsets, and text start offsets."""
    codes, text_starts = hashing.to_code_points(texts)
    codes = _normalize_code_points(codes)
    return codes, *hashing.find_runs(codes > 0), text_starts


def _scores(evidence: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
    odds = (evidence / (np.log10(n_tokens + 10) / 2)) ** _STEEPNESS
    return odds / (1 + odds)


def _extract_spans(
    probs: np.ndarray, has_prev: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, pa.StructArray]:
    """Merge consecutive toxic tokens into spans, returning their first token indices and the spans."""
    is_toxic = probs > 0.5
    continues_span = is_toxic & np.roll(is_toxic, 1) & has_prev
    first_idx = np.flatnonzero(is_toxic & ~continues_span)
    last_idx = np.flatnonzero(is_toxic & ~np.roll(continues_span, -1))
    max_probs = np.maximum.reduceat(probs, first_idx)
    return first_idx, make_struct_array(
        start=start[first_idx], end=end[last_idx], probability=max_probs
    )


def _tag_texts(
    texts: pa.Array, weights: np.ndarray, bucket_bits: int
) -> pa.StructArray:
    codes, start, end, text_starts = _tokenize(hashing.decode_texts(texts))
    text_idx = np.searchsorted(text_starts, start, "right") - 1
    has_prev = np.diff(text_idx, prepend=-1) == 0
    probs, _ = _tag_marginals(
        weights, _extract_features(codes, start, end, has_prev, bucket_bits), has_prev
    )
    score = _scores(
        *(np.bincount(text_idx, values, len(texts)) for values in (probs**2, None))
    )
    first_idx, spans = _extract_spans(
        probs, has_prev, start - text_starts[text_idx], end - text_starts[text_idx]
    )
    offsets = np.searchsorted(start[first_idx], text_starts).astype(np.int32)
    return make_struct_array(
        score=score, spans=pa.ListArray.from_arrays(offsets, spans)
    )


def _tag_chunked_text(
    chunks: Sequence[memoryview], weights: np.ndarray, bucket_bits: int
) -> pa.StructArray:
    """Tag one chunked text, with the same result as `_tag_texts`.

    Each chunk is processed with one token of context on either side.
    """
    token_chunks = []
    offsets = []
    first_words = []
    last_words = []
    offset = 0
    for chunk in chunks:
        text = str(chunk, errors="replace")
        _, start, end, _ = _tokenize([text])
        if len(start):
            token_chunks.append(chunk)
            offsets.append(offset - 1)
            first_words.append(text[start[0] - 1 : end[0] - 1])
            last_words.append(text[start[-1] - 1 : end[-1] - 1])
        offset += len(text)

    def compute_emissions(i: int) -> np.ndarray:
        left_context = last_words[:i][-1:]
        right_context = first_words[i + 1 : i + 2]
        codes, start, end, _ = _tokenize(
            [*left_context, str(token_chunks[i], errors="replace"), *right_context]
        )
        features = _extract_features(
            codes, start, end, np.arange(len(start)) > 0, bucket_bits
        )
        return _emission_scores(weights, features)[
            len(left_context) : len(start) - len(right_context)
        ]

    evidence = np.zeros(1)
    n_tokens = 0
    toxic_tokens = [(np.zeros(0), *np.zeros((3, 0), np.int64))]
    for i, probs in enumerate(
        iter_chunked_marginals(compute_emissions, len(token_chunks), weights[_COUPLING])
    ):
        _, start, end, _ = _tokenize([str(token_chunks[i], errors="replace")])
        toxic_idx = np.flatnonzero(probs > 0.5)
        toxic_tokens.append(
            (
                probs[toxic_idx],
                n_tokens + toxic_idx,
                offsets[i] + start[toxic_idx],
                offsets[i] + end[toxic_idx],
            )
        )
        evidence = evidence + probs @ probs
        n_tokens = n_tokens + len(probs)
    probs, token_idx, start, end = map(np.concatenate, zip(*toxic_tokens))
    _, spans = _extract_spans(probs, np.diff(token_idx, prepend=-2) == 1, start, end)
    span_lists = pa.ListArray.from_arrays([0, len(spans)], spans)
    return make_struct_array(score=_scores(evidence, n_tokens), spans=span_lists)


def _train_shard(
    weights: np.ndarray, shard: pa.Table, sweep: int, settings: TaggerSettings
) -> None:
    """Update `weights` in place with AdaGrad, using observed minus expected feature counts."""
    batches = slice_by_budget(
        shard, pc.list_value_length(shard["tokens"]), _TOKENS_PER_STEP
    )
    minibatches = [_prepare_minibatch(batch, settings.bucket_bits) for batch in batches]
    grad_sq_sum = np.ones_like(weights)
    rng = np.random.default_rng([settings.seed, sweep])
    for _ in range(settings.epochs):
        for i in rng.permutation(len(minibatches)):
            weight_idx, features, has_prev, tags = minibatches[i]
            unary_marginals, pairwise_marginals = _tag_marginals(
                weights[weight_idx], features, has_prev
            )
            error = tags - unary_marginals
            gradient = np.bincount(
                features.ravel(), np.tile(error, len(features)), len(weight_idx)
            )
            gradient[_BIAS] = error.sum()
            gradient[_COUPLING] = (
                tags & np.roll(tags, 1) & has_prev
            ).sum() - pairwise_marginals.sum()
            grad_sq_sum[weight_idx] += gradient**2
            weights[weight_idx] += (
                settings.learning_rate * gradient / np.sqrt(grad_sq_sum[weight_idx])
            )


def _prepare_minibatch(sequences: pa.Table, bucket_bits: int) -> tuple[np.ndarray, ...]:
    """Return the active weight indices, features remapped to them, a has-previous mask and tags."""
    tokens = sequences["tokens"].combine_chunks()
    codes, starts = hashing.to_code_points(tokens.flatten().to_pylist())
    has_prev = np.diff(np.asarray(pc.list_parent_indices(tokens)), prepend=-1) == 0
    features = _extract_features(
        _normalize_code_points(codes),
        starts[:-1],
        starts[1:] - 1,
        has_prev,
        bucket_bits,
    )
    weight_idx, local_features = np.unique(features, return_inverse=True)
    tags = np.asarray(sequences["tags"].combine_chunks().flatten()) == 1
    return (
        np.append(weight_idx, [_BIAS, _COUPLING]),
        local_features.astype(np.int32),
        has_prev,
        tags,
    )
