"""Toxicity classifier and training loop.

The recurrent network's input for each word is its embedding concatenated with the pooled embeddings
of its character n-grams. The network scores every window, and a text's score is the maximum.

Labels are document-level and may depend on a few words among thousands. With randomly initialized
embeddings, gradient descent would overfit to the documents long before finding those words. One
embedding dimension is therefore warm-started from a sparse linear model, and each step trains on
one window per document, sampled according to its current toxicity score.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from roadflow.llm import gru
from roadflow.llm.arrays import parent_indices
from roadflow.llm.word_features import KINDS, FeatureBags, TokenizedTexts
from roadflow.memory import retain_freed_memory, release_freed_memory

WINDOW_BATCH_SIZE = 512

# Initial input weight multiplier for the warm-started dimensions, relative to the random ones.
CUE_GAIN = 8


@dataclass(frozen=True)
class TrainingConfig:
    """Model dimensions and training hyperparameters.

    For each feature kind, embeddings are learned for the ``common_features`` most frequent features
    and the ``telling_features`` most over-represented in toxic documents.
    """

    window: int = 32
    stride: int = 24
    embedding: int = 8
    units: int = 16
    common_features: int = 2000
    telling_features: int = 1000
    sparsity: float = 2.0
    epochs: int = 3
    steps_per_epoch: int = 120
    batch: int = 96
    rate: float = 0.01
    embedding_rate: float = 0.1
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier. ``features`` and ``embeddings`` are keyed by feature kind."""

    settings: TrainingConfig
    features: dict[str, np.ndarray]
    embeddings: dict[str, np.ndarray]
    weights: gru.Weights

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        tokenized = TokenizedTexts.of(texts)
        bags = tokenized.known_bags(self.features)
        offsets, windows = tokenized.windows(self.settings.window, self.settings.stride)
        logits = self.window_logits(
            self.word_inputs(bags, len(tokenized.vocabulary) + 1), windows
        )
        return gru.sigmoid(np.maximum.reduceat(logits, offsets[:-1]).astype(np.float64))

    def word_inputs(self, bags: dict[str, FeatureBags], vocab_size: int) -> np.ndarray:
        """Return each word's input vector. Words with no known features map to zeros."""
        sums = [
            bags[kind].sum_by_word(row, vocab_size)
            for kind in KINDS
            for row in self.embeddings[kind]
        ]
        return np.tanh(np.stack(sums, axis=1, dtype=np.float32))

    def window_logits(self, word_inputs: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Run the forward pass in batches and return one logit per window."""
        retain_freed_memory()
        batches = np.split(
            windows, range(WINDOW_BATCH_SIZE, len(windows), WINDOW_BATCH_SIZE)
        )
        return np.concatenate(
            [
                gru.forward(self.weights, word_inputs[batch.T].mT).logits
                for batch in batches
            ]
        )

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        toxic: np.ndarray,
        importance: np.ndarray,
        settings: TrainingConfig = TrainingConfig(),
    ) -> Self:
        """Train on ``texts`` with boolean labels ``toxic`` and sample weights ``importance``.

        If either class has no examples, return an untrained model that scores every text 0.5.
        """
        rng = np.random.default_rng(settings.seed)
        weights = gru.initial_weights(
            rng, len(KINDS) * settings.embedding, settings.units
        )
        if toxic.all() or not toxic.any():
            empty_arrays = np.zeros(0, np.uint64), np.zeros((settings.embedding, 0))
            return cls(
                settings,
                *(dict.fromkeys(KINDS, empty) for empty in empty_arrays),
                weights
            )

        training_set = _TrainingSet(
            TokenizedTexts.of(texts), toxic, importance / importance.mean(), settings
        )
        release_freed_memory()
        coefs = training_set.sparse_cues()
        embeddings = {}
        for kind, features in training_set.features.items():
            embeddings[kind] = rng.normal(0, 0.01, (settings.embedding, len(features)))
            embeddings[kind][0] = coefs[kind]
        weights["bias"][:] = training_set.prior_logit
        weights["input"][:, :, :: settings.embedding] *= CUE_GAIN
        model = cls(settings, training_set.features, embeddings, weights)
        training_set.train(model, rng)
        return model


class _TrainingSet:
    """Labelled texts with their features."""

    def __init__(
        self,
        tokenized: TokenizedTexts,
        toxic: np.ndarray,
        importance: np.ndarray,
        settings: TrainingConfig,
    ):
        self.toxic = toxic
        self.importance = importance
        self.settings = settings
        self.words = len(tokenized.vocabulary) + 1
        self.offsets, self.windows = tokenized.windows(settings.window, settings.stride)
        self.prior_logit = np.log(importance[toxic].sum() / importance[~toxic].sum())
        pairs = np.sort(
            parent_indices(tokenized.offsets) * self.words + tokenized.codes
        )
        self.holders, self.held = np.divmod(
            pairs[np.diff(pairs, prepend=-1) > 0], self.words
        )

        self.features = {
            kind: self._chosen_features(tokenized.hashed_bags(kind)) for kind in KINDS
        }
        self.bags = tokenized.known_bags(self.features)

    def _chosen_features(self, batches: Iterable[FeatureBags]) -> np.ndarray:
        """Select predictive features by likelihood ratio test, then append other frequent ones."""
        in_toxic_doc = self.toxic[self.holders]
        doc_freqs = [
            np.bincount(self.held, weights, self.words)
            for weights in (None, in_toxic_doc)
        ]
        features, total_counts, toxic_counts = (
            np.zeros(0, np.uint64),
            np.zeros(0),
            np.zeros(0),
        )
        for batch in batches:
            features, inverse = np.unique(
                np.append(features, batch.features), return_inverse=True
            )
            total_counts, toxic_counts = (
                np.bincount(inverse, np.append(acc, counts[batch.words]))
                for acc, counts in zip((total_counts, toxic_counts), doc_freqs)
            )
        prior = (in_toxic_doc.sum() + 1) / (len(in_toxic_doc) + 2)
        p_toxic = np.maximum((toxic_counts + prior) / (total_counts + 1), prior)
        kl_div = p_toxic * np.log(p_toxic / prior) + (1 - p_toxic) * np.log(
            (1 - p_toxic) / (1 - prior)
        )
        predictive = np.argsort(-total_counts * kl_div, kind="stable")[
            : self.settings.telling_features
        ]
        frequent = np.argsort(-total_counts, kind="stable")[
            : self.settings.common_features
        ]
        return features[
            np.concatenate([predictive, np.setdiff1d(frequent, predictive)])
        ]

    def sparse_cues(self) -> dict[str, np.ndarray]:
        """Fit sparse, non-negative logistic regression coefficients for the predictive features."""
        predictive = np.arange(self.settings.telling_features)
        bags = {
            kind: all_bags.among(predictive) for kind, all_bags in self.bags.items()
        }
        is_predictive = np.isin(
            self.held, np.concatenate([bag.words for bag in bags.values()])
        )
        doc_indices = self.holders[is_predictive]
        word_ids = self.held[is_predictive]

        coefs = {
            kind: np.zeros(len(features)) for kind, features in self.features.items()
        }
        bias = np.log([self.toxic.mean() / (1 - self.toxic.mean())])
        optimizer = gru.Adam({**coefs, "bias": bias})
        for _ in range(300):
            word_scores = sum(
                bags[kind].sum_by_word(coefs[kind], self.words) for kind in KINDS
            )
            logits = bias + np.bincount(
                doc_indices, word_scores[word_ids], len(self.toxic)
            )
            errors = gru.sigmoid(logits) - self.toxic
            d_words = np.bincount(word_ids, errors[doc_indices], self.words)
            gradients = {
                kind: bags[kind].sum_by_feature(d_words, len(coefs[kind]))
                + self.settings.sparsity
                for kind in KINDS
            }
            optimizer.step({**gradients, "bias": errors.sum(keepdims=True)}, rate=0.1)
            for values in coefs.values():
                values.clip(min=0, out=values)
        return coefs

    def train(self, model: ToxicityModel, rng: np.random.Generator) -> None:
        """Train the network and its embeddings in place with linear learning rate decay."""
        settings = self.settings
        optimizer = gru.Adam(model.weights)
        inputs = model.word_inputs(self.bags, self.words)
        logits = CUE_GAIN * inputs[:, :: settings.embedding].max(axis=1)[
            self.windows
        ].max(axis=1)
        lr_schedule = np.linspace(
            1, 0, settings.epochs * settings.steps_per_epoch, endpoint=False
        )
        for epoch, epoch_schedule in enumerate(np.split(lr_schedule, settings.epochs)):
            if epoch:
                logits = model.window_logits(
                    model.word_inputs(self.bags, self.words), self.windows
                )
            max_logits = np.maximum.reduceat(logits, self.offsets[:-1])[
                parent_indices(self.offsets)
            ]
            cum_weights = np.concatenate(
                [[0], np.cumsum(np.exp(logits - max_logits), dtype=np.float64)]
            )
            for lr_scale in epoch_schedule.tolist():
                doc_indices = rng.integers(len(self.toxic), size=settings.batch)
                draws = rng.uniform(
                    cum_weights[self.offsets[doc_indices]],
                    cum_weights[self.offsets[doc_indices + 1]],
                )
                window_indices = (
                    np.searchsorted(cum_weights, draws, "right")[:, None] - 1
                )
                # Apply a random circular shift so the network sees each word at every position.
                shifts = rng.integers(settings.window, size=window_indices.shape)
                windows = self.windows[
                    window_indices, np.arange(settings.window) - shifts
                ]
                self._step(model, optimizer, doc_indices, windows, lr_scale)

    def _step(
        self,
        model: ToxicityModel,
        optimizer: gru.Adam,
        doc_indices: np.ndarray,
        windows: np.ndarray,
        lr_scale: float,
    ) -> None:
        word_ids, codes = np.unique(windows.T, return_inverse=True)
        bags = {
            kind: all_bags.of_words(word_ids) for kind, all_bags in self.bags.items()
        }
        inputs = model.word_inputs(bags, len(word_ids))
        outputs = gru.forward(model.weights, inputs[codes].mT, remember=True)
        errors = (
            (gru.sigmoid(outputs.logits) - self.toxic[doc_indices])
            * self.importance[doc_indices]
            / len(doc_indices)
        )
        gradients, d_inputs = gru.backward(
            model.weights, outputs, errors.astype(np.float32)
        )
        optimizer.step(gradients, lr_scale * self.settings.rate)

        embedding_rows = (
            (bags[kind], row) for kind in KINDS for row in model.embeddings[kind]
        )
        for dim, (bag, row) in enumerate(embedding_rows):
            d_words = np.bincount(codes.ravel(), d_inputs[:, dim].ravel()) * (
                1 - inputs[:, dim] ** 2
            )
            row -= (
                lr_scale
                * self.settings.embedding_rate
                * bag.sum_by_feature(d_words, len(row))
            )
