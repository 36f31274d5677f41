from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from arrears.llm import language_id, queries
from arrears.llm.language_id import (
    Network,
    TrainingConfig,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, frame

LABELLED_SCHEMA = "lang string, text string"
FAST_TRAINING = TrainingConfig(documents=40, steps=120)
# Two synthetic languages that share an alphabet and differ only in letter order.
SYLLABLES = {"up": ["abc", "def", "ghé"], "down": ["cba", "fed", "éhg"]}


def generate_language_text(language, num_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(num_words)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    shapes = [(256, 2), (6, 4), (4,), (4, 3), (3,)]
    network = Network(*(rng.normal(0, 0.5, shape) for shape in shapes))
    windows = rng.integers(0, 256, (5, language_id.WINDOW_BYTES))
    labels = np.arange(5) % 3

    def compute_loss(model):
        return -np.log(model.probabilities(windows)[np.arange(5), labels]).mean()

    for name, gradient in network.gradients(windows, labels)._asdict().items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        perturbed = network._replace(**{name: getattr(network, name) + step})
        assert compute_loss(perturbed) - compute_loss(network) == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_prediction_uses_full_text_and_handles_edge_cases(spark):
    examples = [("up", generate_language_text("up", 30, n)) for n in range(300)]
    examples += [("down", generate_language_text("down", 30, n)) for n in range(8)]
    examples += [examples[0]] * 100 + [
        (None, "no label"),
        ("mute", None),
        ("mute", "1 2 3"),
    ]
    model = train_language_model(frame(spark, examples, LABELLED_SCHEMA), FAST_TRAINING)
    assert model.languages == ["down", "up"]

    mixed_language_text = f"{generate_language_text('up', 5_000)} {generate_language_text('down', 50_000)}"
    texts = [mixed_language_text, generate_language_text("up", 9), *EDGE_CASE_TEXTS]
    rows = identify_languages(
        documents(spark, [(None, t) for t in texts * 2]), model
    ).collect()
    predictions = {row.text: (row.lang_pred, row.score) for row in rows}
    assert len(rows) == 2 * len(texts) and {row.answer for row in rows} == {"extra"}
    assert [predictions[text][0] for text in texts[:2]] == ["down", "up"]
    for text in EDGE_CASE_TEXTS:
        if any(map(str.isalpha, text or "")):
            assert (
                predictions[text][0] in SYLLABLES and 0.5 <= predictions[text][1] <= 1
            )
        else:
            assert predictions[text] == ("und", 0.0)


def test_predicts_undetermined_without_training_data(spark):
    model = train_language_model(frame(spark, [], LABELLED_SCHEMA), FAST_TRAINING)
    assert (
        identify_languages(documents(spark, [(1, "words")]), model).first().lang_pred
        == "und"
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


def test_held_out_accuracy_meets_threshold(spark, data_dir):
    input_dir = data_dir / "sf0.01"
    docs = pq.read_table(input_dir / "documents.parquet").to_pylist()
    labels = {doc["doc_id"]: doc["lang"] for doc in docs}
    rows = queries.document_languages(spark, str(input_dir)).collect()
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert (
        len(rows) == len(labels)
        and {row.doc_id for row in rows if row.held_out} == held_out_ids
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )
