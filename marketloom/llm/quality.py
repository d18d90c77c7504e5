"""A fastText-style quality classifier using supervised subword embeddings (Joulin et al., 2017).

Word and character n-grams are hashed to learned embeddings. A document is represented by its mean
embedding, which a softmax layer maps to label probabilities. Scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from marketloom.functions.draws import SEED
from marketloom.llm import hashing
from marketloom.llm.batches import dispatch_by_length, map_texts, text_bytes
from marketloom.llm.training import (
    train_with_parameter_mixing,
    drawn_labels,
    join_labelled_texts,
)

_NUM_LABELS = 2
_SPACE = ord(" ")
_DITTO = 1


@dataclass(frozen=True)
class SubwordSettings:
    """Feature, model size and training settings. Training uses at most `max_documents` rows.

    The table has ``2 ** bucket_bits`` embeddings. Each of the `sweeps` runs `epochs` passes of
    stochastic gradient descent, with a step size that decays linearly from `learning_rate` to zero.
    """

    word_ngrams: tuple[int, ...] = (1, 2, 3)
    character_ngrams: tuple[int, ...] = (3, 4, 5)
    bucket_bits: int = 18
    dimensions: int = 8
    max_documents: int = 9000
    sweeps: int = 2
    epochs: int = 5
    learning_rate: float = 0.2
    seed: int = SEED


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A classifier whose flat `weights` hold the embedding table, softmax layer and bias, in order."""

    settings: SubwordSettings
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: SubwordSettings = SubwordSettings(),
    ) -> QualityModel:
        """Train on the full texts of `docs` whose ``doc_id`` has a 0 or 1 ``label`` in `labels`.

        If there are no labelled rows, the model scores every text 0.5.
        """
        sample = join_labelled_texts(
            docs, drawn_labels(labels, settings.max_documents, settings.seed)
        )
        examples = sample.select(text_bytes().alias("text"), "label")
        num_params = (
            2**settings.bucket_bits + _NUM_LABELS
        ) * settings.dimensions + _NUM_LABELS
        weights = np.zeros(num_params, np.float32)
        _, output_layer, _ = _unpack_layers(weights, settings)
        init_std = settings.dimensions**-0.5
        output_layer[:] = np.random.default_rng(settings.seed).normal(
            0, init_std, output_layer.shape
        )
        train_fn = partial(_train_shard, settings=settings)
        weights = train_with_parameter_mixing(
            examples, weights, train_fn, settings.sweeps, settings.seed
        )
        return cls(settings, weights)

    def score(self, spark: SparkSession) -> Column:
        """Return the probability of label 1 for the ``text`` column."""
        settings = self.settings
        embeddings, output_layer, bias = _unpack_layers(self.weights, settings)
        # Averaging commutes with the linear output layer, so precompute one logit per bucket.
        broadcast_logits = spark.sparkContext.broadcast(
            embeddings @ (output_layer[1] - output_layer[0])
        )
        intercept = float(bias[1] - bias[0])

        def to_probabilities(
            logit_sums: np.ndarray, feature_counts: np.ndarray
        ) -> pa.Array:
            return pa.array(
                0.5
                + 0.5
                * np.tanh((intercept + logit_sums / np.maximum(feature_counts, 1)) / 2)
            )

        def score_batch(texts: pa.Array) -> pa.Array:
            logit_sums = np.zeros(len(texts))
            feature_counts = np.zeros(len(texts))
            for buckets, offsets in _extract_features(
                hashing.decode_texts(texts), settings
            ):
                sizes = np.diff(offsets)
                logits = broadcast_logits.value[buckets]
                logit_sums[sizes > 0] += np.add.reduceat(
                    logits, offsets[:-1][sizes > 0], dtype=float
                )
                feature_counts += sizes
            return to_probabilities(logit_sums, feature_counts)

        def score_chunks(chunks: Sequence[memoryview]) -> pa.Array:
            counts = _count_features_by_bucket(chunks, settings)
            return to_probabilities(counts[None] @ broadcast_logits.value, counts.sum())

        return map_texts(score_batch, "double", score_chunks)


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row, based only on its full text.

    Null, empty and blank texts have no features and are scored from the bias alone. Ids are passed
    through and may be null, and duplicate rows are preserved.
    Extra columns are ignored, and empty input gives empty output.

    Very long texts are processed in 1 MB chunks, split at whitespace, with the same result. A task
    then needs under 100 MB in addition to the text, unless a single word exceeds the chunk size.
    """
    return docs.select("doc_id", model.score(docs.sparkSession).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose quality score is at least `threshold`."""
    return docs.filter(model.score(docs.sparkSession) >= threshold)


def _unpack_layers(
    weights: np.ndarray, settings: SubwordSettings
) -> tuple[np.ndarray, ...]:
    """Return views of the embedding table, the softmax layer and the bias."""
    matrix = weights[:-_NUM_LABELS].reshape(-1, settings.dimensions)
    return matrix[:-_NUM_LABELS], matrix[-_NUM_LABELS:], weights[-_NUM_LABELS:]


def _extract_features(
    texts: Sequence[str], settings: SubwordSettings
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the hash buckets for each n-gram type, with the offsets that delimit each text.

    A character n-gram stays within one word and the space on either side. A word that repeats the
    previous one is replaced by the `_DITTO` token, so repetition is learned once for all words.
    """
    codes, text_starts = hashing.to_code_points(texts)
    codes = np.maximum(codes, _SPACE)
    in_word = codes > _SPACE
    word_starts, word_ends = hashing.find_runs(in_word)
    text_ids = np.searchsorted(text_starts, word_starts, "right")
    word_hashes = hashing.SpanHasher(codes)(word_starts, word_ends)
    word_hashes[1:][
        (word_hashes[1:] == word_hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    ] = _DITTO
    for n, hashes in hashing.rolling_hashes(word_hashes, settings.word_ngrams):
        positions = np.flatnonzero(text_ids[: len(hashes)] == text_ids[n - 1 :])
        buckets = hashing.feature_buckets(
            hashes[positions], 2 * n, settings.bucket_bits
        )
        yield buckets, np.searchsorted(word_starts[positions], text_starts)
    for n, hashes in hashing.rolling_hashes(codes, settings.character_ngrams):
        interior_masks = [
            in_word[shift : shift + len(hashes)] for shift in range(1, n - 1) or [0]
        ]
        positions = np.flatnonzero(np.logical_and.reduce(interior_masks))
        buckets = hashing.feature_buckets(
            hashes[positions], 2 * n + 1, settings.bucket_bits
        )
        yield buckets, np.searchsorted(positions, text_starts - 1)


def _count_features_by_bucket(
    chunks: Sequence[memoryview], settings: SubwordSettings
) -> np.ndarray:
    """Count the features of one chunked text per hash bucket.

    Each chunk is prefixed with the preceding words to capture n-grams that cross the boundary. The
    features of that context are then subtracted to avoid double counting.
    """
    counts = np.zeros(2**settings.bucket_bits, np.int64)
    context = ""
    for chunk in chunks:
        text = context + str(chunk, errors="replace")
        for sign, segment in ((1, text), (-1, context)):
            for buckets, _ in _extract_features([segment], settings):
                counts += sign * np.bincount(buckets, minlength=len(counts))
        word_spans = hashing.find_runs(hashing.to_code_points([text])[0] > _SPACE)
        context_spans = (
            np.transpose(word_spans)[-max(settings.word_ngrams, default=1) :] - 1
        )
        context = " ".join(text[start:end] for start, end in context_spans)
    return counts


def _iter_feature_bags(
    texts: pa.Array, settings: SubwordSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct hash buckets and their relative frequencies."""

    def count_batch_features(
        batch: pa.Array,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        features = _extract_features(hashing.decode_texts(batch), settings)
        for text_buckets in zip(
            *[np.split(buckets, offsets[1:-1]) for buckets, offsets in features]
        ):
            yield np.unique(
                np.concatenate(text_buckets).astype(np.int32), return_counts=True
            )

    def count_chunk_features(
        chunks: Sequence[memoryview],
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        counts = _count_features_by_bucket(chunks, settings)
        return [(np.flatnonzero(counts).astype(np.int32), counts[counts > 0])]

    for buckets, counts in chain.from_iterable(
        dispatch_by_length(texts, count_batch_features, count_chunk_features)
    ):
        yield buckets, (counts / max(counts.sum(), 1)).astype(np.float32)


def _train_shard(
    weights: np.ndarray, shard: pa.Table, sweep: int, settings: SubwordSettings
) -> None:
    """Update `weights` in place by SGD on the cross-entropy loss, one document per step.

    Averaging many embeddings gives each a tiny gradient. The embedding update is therefore scaled
    up so that any document's mean moves as far as a single embedding would.
    """
    embeddings, output_layer, bias = _unpack_layers(weights, settings)
    bags = list(_iter_feature_bags(shard["text"].combine_chunks(), settings))
    labels = shard["label"].to_pylist()
    rng = np.random.default_rng([settings.seed, sweep])
    doc_order = np.concatenate(
        [rng.permutation(len(bags)) for _ in range(settings.epochs)]
    )
    for step, doc_index in enumerate(doc_order):
        step_size = settings.learning_rate * (
            1 - (sweep + step / len(doc_order)) / settings.sweeps
        )
        buckets, freqs = bags[doc_index]
        feature_embeddings = embeddings.take(buckets, axis=0)
        mean_embedding = freqs @ feature_embeddings
        logits = output_layer @ mean_embedding + bias
        error = np.exp(logits - np.logaddexp.reduce(logits))
        error[labels[doc_index]] -= 1
        if len(buckets):
            embeddings[buckets] = feature_embeddings - np.outer(
                freqs, step_size / (freqs @ freqs) * error @ output_layer
            )
        output_layer -= step_size * np.outer(error, mean_embedding)
        bias -= step_size * error
