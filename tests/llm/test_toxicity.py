"""Tests for the toxicity classifier, including gradient checks and held-out accuracy."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from roadflow.llm import gru, queries
from roadflow.llm.corpus import read_corpus_table
from roadflow.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from roadflow.llm.toxicity_model import ToxicityModel
from roadflow.llm.word_features import TokenizedTexts
from tests.llm.support import SYLLABLES, make_df, generate_text


def make_toxic_text(seed, suffix=None):
    """Generate text containing a synthetic toxic term with a fixed stem."""
    rng = random.Random(seed)
    words = generate_text(seed, 100).split()
    words.insert(rng.randrange(100), "grolk" + (suffix or rng.choice(SYLLABLES)))
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    docs = [
        (i, make_toxic_text(i) if i % 4 == 0 else generate_text(i, 100))
        for i in range(400)
    ] + [(401, None)]
    labels = [(i, int(i % 4 == 0)) for i in range(402)] + [(None, 1), (3, None), (4, 0)]
    return make_df(spark, docs), make_df(spark, labels, "labels")


@pytest.fixture(scope="module")
def model(labelled):
    return fit_toxicity(*labelled)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: w + rng.normal(0, 0.1, w.shape)
        for name, w in gru.initial_weights(rng, 3, 2).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    d_logits = rng.normal(size=4)
    gradients, d_inputs = gru.backward(
        weights, gru.forward(weights, inputs, remember=True), d_logits
    )
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            baseline = gru.forward(weights, inputs).logits @ d_logits
            values[index] += 1e-7
            numerical_gradient = (
                gru.forward(weights, inputs).logits @ d_logits - baseline
            ) / 1e-7
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)


def test_windows_overlap_and_cover_every_word():
    tokenized = TokenizedTexts.of(pa.array(["a b c d e f g h", "", "A, b"]))
    offsets, windows = tokenized.windows(width=4, stride=3)
    assert offsets.tolist() == [0, 3, 4, 5]
    decoded = np.array([*tokenized.vocabulary.to_pylist(), "-"])[windows]
    assert list(map("".join, decoded)) == ["abcd", "defg", "efgh", "----", "ab--"]


def test_detects_unseen_variant_anywhere_in_long_text(model):
    long_text = generate_text("long", 50_000)
    toxic_texts = [
        make_toxic_text(900, "ish!"),
        f"{long_text} Grolkest",
        f"grolkan {long_text}",
    ]
    assert model.score(pa.array(toxic_texts)).min() > 0.7
    assert (
        model.score(
            pa.array(
                [long_text, "", *(generate_text(seed, 200) for seed in range(500, 600))]
            )
        ).max()
        < 0.3
    )


def test_rows_are_scored_independently(spark, model):
    docs = make_df(
        spark,
        [
            (1, make_toxic_text(700)),
            (1, "fine"),
            (None, "fine"),
            (2, None),
            (2, None),
            (3, ""),
        ],
    )
    scores = score_toxicity(docs, model).collect()
    assert len(scores) == 6 and all(0 <= row.score <= 1 for row in scores)
    filtered_docs = drop_toxic(docs, model)
    assert filtered_docs.columns == docs.columns and filtered_docs.count() == 5


def test_training_sample_is_bounded_and_independent_of_partitioning(
    labelled, monkeypatch
):
    samples = []
    monkeypatch.setattr(ToxicityModel, "fit", lambda *args: samples.append(args))
    docs, labels = labelled
    for num_partitions in (1, 5):
        fit_toxicity(
            docs.repartition(num_partitions),
            labels,
            documents_per_class=20,
            bytes_per_class=9000,
        )
    (texts, is_toxic, sample_weights, _), (repartitioned_texts, *_) = samples
    assert texts == repartitioned_texts and 20 < len(texts) < 40
    assert sample_weights[is_toxic].sum() == pytest.approx(101)


def test_single_class_training_gives_neutral_scores(labelled):
    docs, labels = labelled
    single_class_model = fit_toxicity(docs, labels.filter("toxic = 1"))
    assert set(single_class_model.score(pa.array([make_toxic_text(1), ""]))) == {0.5}


def test_held_out_precision_and_recall(spark, supplied_dir):
    labels = read_corpus_table(spark, supplied_dir, "labels")
    held_out = (
        queries.toxicity_scores(spark, supplied_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    true_positives, predicted_positives, actual_positives = held_out.agg(
        F.sum(col("predicted") * col("toxic")), F.sum("predicted"), F.sum("toxic")
    ).first()
    assert (
        true_positives / predicted_positives >= 0.85
        and true_positives / actual_positives >= 0.8
    )
