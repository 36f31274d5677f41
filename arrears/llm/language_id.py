"""Language identification using a small convolutional network over UTF-8 bytes.

Filters of several widths are convolved over a window's byte embeddings, max-pooled, and passed to
a softmax classifier (after Kim, "Convolutional neural networks for sentence classification",
2014). The network is trained on a bounded sample and has a few thousand weights; Spark then
applies it to every window of every text, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from arrears.llm.columns import encode_utf8
from arrears.llm.frames import wrap_row_struct, unwrap_row_struct
from arrears.llm.shipping import prepare_workers
from arrears.operators.sizing import broadcast_if_small
from arrears.sources.scratch import materialize

UNDETERMINED = "und"
WINDOW_BYTES = 128

_LETTER_PATTERN = r"\p{L}"
# This byte never occurs in UTF-8.
_PAD_BYTE = 0xFF
_WINDOWS_PER_BATCH = 32
_MIN_CROP_BYTES = 8


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters.

    Training samples at most ``documents`` labelled texts, roughly balanced across languages, and
    ``windows_per_document`` random windows from each. This bounds the data collected to the driver.
    """

    documents: int = 8_000
    windows_per_document: int = 4
    widths: Sequence[int] = (2, 3, 4)
    filters_per_width: int = 16
    embedding_size: int = 8
    steps: int = 500
    batch_size: int = 64
    learning_rate: float = 0.02
    seed: int = 0


class Network(NamedTuple):
    """Network weights. Narrower filters are right-padded with zeros to the maximum width."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def _respond(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the padded windows and the convolution output, shaped (position, window, filter)."""
        embedding_size = self.embedding.shape[1]
        patch_size = len(self.filters)
        padded = np.full(
            (len(windows), WINDOW_BYTES + patch_size // embedding_size - 1),
            _PAD_BYTE,
            np.uint8,
        )
        padded[:, :WINDOW_BYTES] = windows
        embedded = self.embedding.take(padded, axis=0).reshape(len(windows), -1)
        patches = sliding_window_view(embedded, patch_size, axis=1)[
            :, ::embedding_size
        ].swapaxes(0, 1)
        activations = (
            np.ascontiguousarray(patches).reshape(-1, patch_size) @ self.filters
        )
        return padded, activations.reshape(WINDOW_BYTES, len(windows), -1)

    def _classify(self, activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the max-pooled features and the softmax probabilities."""
        features = np.maximum(activations.max(axis=0) + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Compute per-window language probabilities, in batches that fit in the CPU cache."""
        batches = np.split(
            windows, range(_WINDOWS_PER_BATCH, len(windows), _WINDOWS_PER_BATCH)
        )
        return np.concatenate(
            [self._classify(self._respond(batch)[1])[1] for batch in batches]
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> Network:
        """Compute mean cross-entropy gradients. Only each filter's argmax position contributes."""
        padded, activations = self._respond(windows)
        features, probs = self._classify(activations)
        rows = np.arange(len(windows))
        probs[rows, labels] -= 1
        grad_logits = probs / len(windows)
        grad_features = grad_logits @ self.output.T * (features > 0)
        kernel_offsets = np.arange(len(self.filters) // self.embedding.shape[1])
        patch_bytes = padded[
            rows[:, None, None], activations.argmax(axis=0)[:, :, None] + kernel_offsets
        ]
        patches = self.embedding[patch_bytes].reshape(*grad_features.shape, -1)
        grad_embedded = (grad_features[:, :, None] * self.filters.T).reshape(
            patch_bytes.size, -1
        )
        return Network(
            embedding=np.column_stack(
                [
                    np.bincount(patch_bytes.ravel(), grad, 256)
                    for grad in grad_embedded.T
                ]
            ),
            filters=np.einsum("wfp,wf->pf", patches, grad_features),
            filter_bias=grad_features.sum(axis=0),
            output=features.T @ grad_logits,
            output_bias=grad_logits.sum(axis=0),
        )


def fit_network(
    windows: np.ndarray, labels: np.ndarray, config: TrainingConfig
) -> Network:
    """Train with Adam, using class-balanced sampling and random crops to simulate short texts."""
    rng = np.random.default_rng(config.seed)
    class_counts = np.bincount(labels)
    widths = np.repeat(config.widths, config.filters_per_width) * config.embedding_size
    filter_mask = np.arange(widths.max())[:, None] < widths
    initial_weights = (
        rng.normal(0, 0.5, (256, config.embedding_size)),
        rng.normal(0, widths**-0.5, filter_mask.shape) * filter_mask,
        np.zeros(len(widths)),
        rng.normal(0, 0.1, (len(widths), len(class_counts))),
        np.zeros(len(class_counts)),
    )
    network = Network(*(weights.astype(np.float32) for weights in initial_weights))
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    sample_probs = 1 / class_counts[labels] / len(class_counts)
    batches = rng.choice(len(labels), (config.steps, config.batch_size), p=sample_probs)
    for step, batch in enumerate(batches, 1):
        crop_lengths = rng.integers(_MIN_CROP_BYTES, 3 * WINDOW_BYTES, (len(batch), 1))
        cropped = np.where(
            np.arange(WINDOW_BYTES) < crop_lengths, windows[batch], _PAD_BYTE
        )
        gradients = network.gradients(cropped, labels[batch])
        gradients.filters[~filter_mask] = 0
        learning_rate = config.learning_rate * (1 - (step - 1) / config.steps)
        for weights, gradient, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weights -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            )
    return network


def _build_byte_windows(texts: Sequence[bytes]) -> np.ndarray:
    """Split the texts into consecutive rows of ``WINDOW_BYTES``, padding each text's last row."""
    padded = b"".join(
        text + bytes([_PAD_BYTE]) * (-len(text) % WINDOW_BYTES) for text in texts
    )
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES)


@dataclass(frozen=True)
class LanguageModel:
    """A network and its output language labels. A model trained on no examples has neither."""

    languages: Sequence[str] = ()
    network: Network | None = None

    def predict(self, text: bytes | None) -> tuple[str, float]:
        """Return the most likely language and its byte-weighted mean probability across windows."""
        if not text or self.network is None:
            return UNDETERMINED, 0.0
        window_lengths = np.minimum(
            np.arange(len(text), 0, -WINDOW_BYTES), WINDOW_BYTES
        )
        scores = window_lengths @ self.network.probabilities(
            _build_byte_windows([text])
        )
        return self.languages[scores.argmax()], float(scores.max() / scores.sum())


def train_language_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, skipping rows with no label or no letters.

    The sample depends on the texts and the seed, not on partitioning, and is deduplicated.
    """
    examples = labelled_docs.select("lang", "text").where("lang IS NOT NULL")
    lang_counts = broadcast_if_small(materialize(examples.groupBy("lang").count()))
    # `turn` approximates a text's rank in a random ordering of the texts in its language.
    rank_expr = f"(xxhash64(text, {config.seed:d}) / pow(2, 64) + 0.5) * count AS turn"
    start_expr = f"1 + int(pmod(xxhash64(turn, n), greatest(length(bytes) - {WINDOW_BYTES - 1}, 1)))"
    sample = (
        examples.join(lang_counts, "lang")
        .selectExpr("*", rank_expr, "binary(text) AS bytes")
        .where((col("turn") <= config.documents) & col("text").rlike(_LETTER_PATTERN))
        .selectExpr(
            "turn",
            "lang",
            f"""transform(sequence(1, {config.windows_per_document:d}),
                n -> substring(bytes, {start_expr}, {WINDOW_BYTES})) AS windows""",
        )
        .distinct()
        .orderBy("turn", "lang")
        .take(config.documents)
    )
    if not sample:
        return LanguageModel()
    languages, labels = np.unique([row.lang for row in sample], return_inverse=True)
    windows = _build_byte_windows(
        [bytes(window) for row in sample for window in row.windows]
    )
    network = fit_network(
        windows, np.repeat(labels, config.windows_per_document), config
    )
    return LanguageModel(languages.tolist(), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, predicted from the full ``text`` only.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model
    is untrained. Ties go to the language that sorts first. Every row is scored, and duplicates get
    the same prediction. Existing ``lang_pred`` and ``score`` columns are replaced.
    """
    prepare_workers(docs.sparkSession)
    prediction_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.predict(text.as_py()) for text in texts], prediction_type
        )

    predictions = wrap_row_struct(
        docs,
        answer=predict(when(col("text").rlike(_LETTER_PATTERN), encode_utf8("text"))),
    )
    return unwrap_row_struct(
        predictions, lang_pred=col("answer.lang_pred"), score=col("answer.score")
    )
