"""Toxicity classification using a bidirectional GRU with attention pooling over word and character features.

Each word is represented by its embedding concatenated with the pooled embeddings of its character n-grams, so
out-of-vocabulary spellings still carry signal. The network scores overlapping windows that cover the whole text, and
the text takes the maximum window score, so a single insult is not diluted by a long, otherwise clean text.

Labels are per document rather than per window, so training alternates between selecting each document's
highest-scoring window and fitting on those windows (multiple-instance learning).
"""

import string
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from millrace.llm.corpus import (
    release_memory_after,
    repartition_small_corpus,
    limit_arrow_batch_size,
    text_or_empty,
)
from millrace.llm.learning import Adam, sigmoid, sum_by, training_sample
from millrace.llm.recurrent import AttentiveGru
from millrace.llm.words import (
    counts_to_offsets,
    ngram_hashes,
    counts_to_group_ids,
    concat_ranges,
    text_slices,
    split_words,
    string_hashes,
    utf8_bytes,
)

THRESHOLD = 0.7

WINDOW_WORDS, WINDOW_STRIDE = 64, 48

_WORD_FEATURES, _CHAR_FEATURES, _HIDDEN = 8, 4, 12
_MAX_VOCABULARY = 2**18
_GRAM_BYTES = (4, 7)
_PUNCTUATION = string.punctuation + "«»„“”‘’¡¿…–—"

_WINDOWS_PER_PASS = 512

_WINDOWS_PER_STEP = 64
_NETWORK_RATE, _EMBEDDING_RATE = 0.02, 0.1

# Word dropout forces the network to learn from character n-grams as well.
_WORD_DROPOUT = 0.1


class _EncodedTexts(NamedTuple):
    """Texts encoded as windows of indices into the distinct ``words``, plus those words' n-grams (``grams``).

    The last entry of ``words`` is padding. Words and n-grams are stored as hashes until a model resolves them to
    embedding row indices.
    """

    windows: np.ndarray
    window_bounds: np.ndarray
    words: np.ndarray
    grams: np.ndarray
    gram_bounds: np.ndarray

    def grams_of(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened n-grams of the given words and the n-gram count per word."""
        counts = self.gram_bounds[word_indices + 1] - self.gram_bounds[word_indices]
        return self.grams[concat_ranges(self.gram_bounds[word_indices], counts)], counts


class Embedding(NamedTuple):
    """Maps hash ``vocabulary[i]`` to row ``i + 1`` of ``vectors``. Row 0 is the out-of-vocabulary row and stays zero."""

    vocabulary: np.ndarray
    vectors: np.ndarray

    def rows_of(self, hashes: np.ndarray) -> np.ndarray:
        return (
            pc.index_in(hashes, pa.array(self.vocabulary)).fill_null(-1).to_numpy() + 1
        )

    def move(self, rows: np.ndarray, updates: np.ndarray) -> None:
        np.add.at(self.vectors, rows, updates)
        self.vectors[0] = 0


class ToxicityModel(NamedTuple):
    words: Embedding
    grams: Embedding
    network: AttentiveGru

    def scores(self, texts: pa.Array) -> np.ndarray:
        encoded = self.resolve(_encode(texts))
        return sigmoid(
            np.maximum.reduceat(
                self.window_logits(encoded), encoded.window_bounds[:-1]
            ).astype(float)
        )

    def resolve(self, encoded: _EncodedTexts) -> _EncodedTexts:
        return encoded._replace(
            words=self.words.rows_of(encoded.words),
            grams=self.grams.rows_of(encoded.grams),
        )

    def window_logits(self, encoded: _EncodedTexts) -> np.ndarray:
        vectors = self.inputs(
            encoded.words, encoded.grams, np.diff(encoded.gram_bounds)
        )
        batches = np.split(
            encoded.windows,
            range(_WINDOWS_PER_PASS, len(encoded.windows), _WINDOWS_PER_PASS),
        )
        return np.concatenate(
            [
                self.network.logits(vectors.take(windows.T, axis=0))
                for windows in batches
            ]
        )

    def inputs(
        self, word_rows: np.ndarray, ngram_rows: np.ndarray, ngram_counts: np.ndarray
    ) -> np.ndarray:
        """Concatenate each word's embedding with the mean of its n-gram embeddings."""
        char_features = sum_by(
            counts_to_group_ids(ngram_counts),
            self.grams.vectors.take(ngram_rows, axis=0),
            len(word_rows),
        )
        char_features /= np.maximum(ngram_counts, 1)[:, None]
        return np.hstack([self.words.vectors[word_rows], char_features])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_rows: int = 6000,
    max_bytes: int = 24 * 2**20,
    seed: int = 0,
) -> ToxicityModel:
    """Train on a class-balanced sample of at most ``max_rows`` labelled documents and ``max_bytes`` of text.

    ``labels`` contains ``doc_id`` and the 0/1 column named by ``label``; see :func:`training_sample` for how invalid
    labels are handled. With no valid labels, the model scores every text 0.5 and so filters nothing out.
    """
    sample = training_sample(docs, labels, label, max_rows, max_bytes)
    model = train(sample["text"].combine_chunks(), sample["label"].to_numpy(), seed)
    # Arrow's memory pool would otherwise hold on to the training memory for the rest of the job.
    pa.default_memory_pool().release_unused()
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and the maximum window ``score`` (0 to 1) for every row, in a single pass over the texts.

    A text that is null or has no words is scored as one empty window. Null ids and duplicate rows are scored as usual.
    """
    df = repartition_small_corpus(docs)
    return df.select(
        col("doc_id").cast("long"), _toxicity_score(df, model).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    df = repartition_small_corpus(docs)
    return df.filter(_toxicity_score(df, model) < threshold)


def _toxicity_score(docs: DataFrame, model: ToxicityModel) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    np.empty(0),
                    *(
                        model.scores(texts[text_slice])
                        for text_slice in text_slices(texts)
                    ),
                ]
            )
        )

    @arrow_udf("double")
    def toxicity_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from release_memory_after(map(score_batch, batches))

    limit_arrow_batch_size(docs)
    return toxicity_udf(make_valid_utf8(text_or_empty(docs)))


def train(
    texts: pa.Array, labels: np.ndarray, seed: int = 0, phases: int = 4, steps: int = 80
) -> ToxicityModel:
    """Fit a model to a sample. Each phase reselects the most toxic windows and runs ``steps`` gradient steps."""
    rng = np.random.default_rng(seed)
    shard_indices = np.array_split(
        rng.permutation(len(texts)), max(1, len(list(text_slices(texts))))
    )
    shards, shard_labels = [
        _encode(texts.take(indices)) for indices in shard_indices
    ], [labels[indices] for indices in shard_indices]
    model = _initialize_model(shards, shard_labels, rng)
    if not len(texts):
        return model
    shards, optimizer = [model.resolve(shard) for shard in shards], Adam(
        model.network.parameters
    )
    for phase in range(phases):
        top_windows = [
            _most_toxic_windows(model, shard, trained=phase > 0) for shard in shards
        ]
        for step in range(phase * steps, (phase + 1) * steps):
            shard, lr_scale = step % len(shards), min(
                1.0, 2 * (1 - step / (phases * steps))
            )
            windows, targets = _sample_windows(
                shards[shard], top_windows[shard], shard_labels[shard], rng
            )
            _descend(
                model,
                optimizer,
                shards[shard]._replace(windows=windows),
                targets,
                lr_scale,
                rng,
            )
    return model


def _most_toxic_windows(
    model: ToxicityModel, encoded: _EncodedTexts, trained: bool
) -> np.ndarray:
    """Return the index of each text's highest-scoring window. If untrained, rank by maximum word evidence."""
    if trained:
        window_scores = model.window_logits(encoded)
    else:
        evidence = model.inputs(
            encoded.words, encoded.grams, np.diff(encoded.gram_bounds)
        ).sum(axis=1)
        window_scores = evidence[encoded.windows].max(axis=1)
    return np.lexsort(
        [-window_scores, counts_to_group_ids(np.diff(encoded.window_bounds))]
    )[encoded.window_bounds[:-1]]


def _sample_windows(
    encoded: _EncodedTexts,
    top_windows: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Sample a mini-batch of windows and their labels, oversampling the minority class."""
    weights = np.bincount(labels)[labels] ** -0.5
    doc_indices = rng.choice(len(labels), _WINDOWS_PER_STEP, p=weights / weights.sum())
    # Every window of a clean document is a valid negative, so use a random one instead of the top one half the time.
    use_random = (labels[doc_indices] == 0) & (rng.random(len(doc_indices)) < 0.5)
    random_windows = rng.integers(
        encoded.window_bounds[doc_indices], encoded.window_bounds[doc_indices + 1]
    )
    return (
        encoded.windows[np.where(use_random, random_windows, top_windows[doc_indices])],
        labels[doc_indices],
    )


def _descend(
    model: ToxicityModel,
    optimizer: Adam,
    batch: _EncodedTexts,
    labels: np.ndarray,
    lr_scale: float,
    rng: np.random.Generator,
) -> None:
    """Run one training step. Embeddings use plain SGD, which keeps updates to rare words small."""
    word_indices, inverse = np.unique(batch.windows.T, return_inverse=True)
    word_rows = batch.words[word_indices] * (
        rng.random(len(word_indices)) >= _WORD_DROPOUT
    )
    ngram_rows, ngram_counts = batch.grams_of(word_indices)
    param_grads, input_grads = model.network.gradients(
        model.inputs(word_rows, ngram_rows, ngram_counts)[inverse], labels
    )
    optimizer.step(param_grads, _NETWORK_RATE * lr_scale)

    updates = (
        -_EMBEDDING_RATE
        * lr_scale
        * sum_by(inverse.ravel(), input_grads.reshape(inverse.size, -1), len(word_rows))
    )
    model.words.move(word_rows, updates[:, :_WORD_FEATURES])
    ngram_to_word = counts_to_group_ids(ngram_counts)
    model.grams.move(
        ngram_rows,
        updates[ngram_to_word, _WORD_FEATURES:]
        / ngram_counts[ngram_to_word, None].astype(np.float32),
    )


def _initialize_model(
    shards: list[_EncodedTexts], labels: list[np.ndarray], rng: np.random.Generator
) -> ToxicityModel:
    """Create a model with embeddings initialized from the toxicity evidence of each individual word and n-gram.

    With random initialization and few labels, the network would overfit before learning features that generalize.
    """
    word_freqs = _DocumentFrequencies(np.uint64)
    ngram_freqs = _DocumentFrequencies(np.uint32)
    for shard, shard_labels in zip(shards, labels):
        doc_word_indices = [
            np.unique(shard.windows[start:end])
            for start, end in pairwise(shard.window_bounds)
        ]
        doc_word_indices = [
            indices[indices < len(shard.words) - 1] for indices in doc_word_indices
        ]
        word_freqs.add(
            [shard.words[indices] for indices in doc_word_indices], shard_labels
        )
        ngram_freqs.add(
            [
                np.unique_counts(shard.grams_of(indices)[0]).values
                for indices in doc_word_indices
            ],
            shard_labels,
        )
    network = AttentiveGru(_WORD_FEATURES + _CHAR_FEATURES, _HIDDEN, rng)
    return ToxicityModel(
        word_freqs.embedding(_WORD_FEATURES),
        ngram_freqs.embedding(_CHAR_FEATURES),
        network,
    )


class _DocumentFrequencies:
    """Accumulates the document frequency of each hash per class (clean and toxic)."""

    def __init__(self, dtype: type):
        self._hashes = np.empty(0, dtype)
        self._counts = np.empty((2, 0), np.int32)

    def add(self, hashes_per_doc: list[np.ndarray], labels: np.ndarray) -> None:
        for label in set(labels.tolist()):
            class_hashes, counts = np.unique_counts(
                np.concatenate(
                    [
                        doc_hashes
                        for doc_hashes, doc_label in zip(hashes_per_doc, labels)
                        if doc_label == label
                    ]
                )
            )
            merged_hashes = np.unique_counts(
                np.concatenate([self._hashes, class_hashes])
            ).values
            merged_counts = np.zeros((2, len(merged_hashes)), np.int32)
            merged_counts[:, np.searchsorted(merged_hashes, self._hashes)] = (
                self._counts
            )
            merged_counts[label, np.searchsorted(merged_hashes, class_hashes)] += counts
            self._hashes, self._counts = merged_hashes, merged_counts

    def embedding(self, embedding_dim: int) -> Embedding:
        """Build an embedding for hashes seen in at least two documents, with toxicity evidence in the first dimension."""
        doc_freqs = self._counts.sum(axis=0)
        vocab_indices = np.argsort(-doc_freqs, kind="stable")[
            : min(_MAX_VOCABULARY, np.count_nonzero(doc_freqs > 1))
        ]
        vectors = np.zeros((len(vocab_indices) + 1, embedding_dim), np.float32)
        vectors[1:, 0] = _toxicity_evidence(self._counts)[vocab_indices]
        return Embedding(self._hashes[vocab_indices], vectors)


def _toxicity_evidence(
    doc_freqs: np.ndarray, purity: float = 0.98, prior_odds: float = 1e-3
) -> np.ndarray:
    """Score how strongly each feature indicates toxicity (0 to 2), given its clean and toxic document frequencies.

    Compares two hypotheses: documents with the feature are toxic at the rate ``purity``, or at the base rate across
    all features. The log odds are tempered because duplicated documents are not independent observations.
    """
    clean_counts, toxic_counts = doc_freqs
    base_rate = min((toxic_counts.sum() + 1) / (doc_freqs.sum() + 2), purity)
    log_odds = (
        np.log(prior_odds)
        + toxic_counts * np.log(purity / base_rate)
        + clean_counts * np.log((1 - purity) / (1 - base_rate))
    )
    return 2 * sigmoid(log_odds / 1.5)


def _encode(texts: pa.Array) -> _EncodedTexts:
    words = split_words(texts)
    raw = words.values.dictionary_encode()
    normalized = (
        pc.utf8_trim(pc.utf8_lower(raw.dictionary), _PUNCTUATION)
        .cast(pa.string())
        .dictionary_encode()
    )
    padding_index = len(normalized.dictionary)
    word_indices = np.append(
        normalized.indices.to_numpy()[raw.indices.to_numpy()], np.int32(padding_index)
    )

    # Shift the last window back so that it aligns with the end of the text.
    last_start = np.maximum(words.counts - WINDOW_WORDS, 0)
    window_counts = -(-last_start // WINDOW_STRIDE) + 1
    text_ids = counts_to_group_ids(window_counts)
    starts = np.minimum(
        concat_ranges(np.zeros_like(window_counts), window_counts) * WINDOW_STRIDE,
        last_start[text_ids],
    )
    positions = (words.bounds[text_ids] + starts)[:, None] + np.arange(WINDOW_WORDS)
    positions[positions >= words.bounds[text_ids + 1, None]] = -1

    ngrams, ngram_counts = _char_ngram_hashes(normalized.dictionary)
    hashes = np.append(string_hashes(normalized.dictionary), np.uint64(0))
    return _EncodedTexts(
        word_indices[positions],
        counts_to_offsets(window_counts),
        hashes,
        ngrams,
        counts_to_offsets(np.append(ngram_counts, 0)),
    )


def _char_ngram_hashes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each word in boundary markers and return the flattened n-gram hashes and the n-gram count per word."""
    data, offsets = utf8_bytes(pc.binary_join_element_wise("<", words, ">", ""))
    padded = np.append(data, np.zeros(max(_GRAM_BYTES), np.uint8)).astype(np.uint64)
    ngrams = np.column_stack(
        [
            ngram_hashes(padded, width)[: len(data)].astype(np.uint32)
            for width in _GRAM_BYTES
        ]
    )
    bytes_left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    counts = np.maximum(np.diff(offsets)[:, None] - _GRAM_BYTES + 1, 0).sum(axis=1)
    return ngrams[bytes_left[:, None] >= _GRAM_BYTES], counts
