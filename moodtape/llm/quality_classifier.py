"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Follow-the-regularised-leader (McMahan et al., 2013) keeps two accumulators per feature. In each epoch,
every shard starts from the shared accumulators, and Spark averages the per-shard deltas
(iterative parameter mixing; McDonald, Hall and Mann, 2010). Only the accumulators and weights are
collected or broadcast, and their size is bounded by the number of hash buckets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, lit, xxhash64

from moodtape.llm.batches import iter_block_slices, with_arrow_columns
from moodtape.llm.columns import text_or_empty
from moodtape.llm.ngram_features import SparseRows, ngram_features
from moodtape.sources.scratch import materialize

MAX_EXAMPLES = 20_000
MAX_HASH_BITS = 24


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for the features, regularisation and learning rate ``alpha / (beta + sqrt(squared gradients))``."""

    max_words: int = 2
    hash_bits: int = 18
    alpha: float = 20.0
    beta: float = 1.0
    l1: float = 0.01
    l2: float = 0.001
    epochs: int = 3
    shards: int = 4

    def __post_init__(self):
        if not 1 <= self.hash_bits <= MAX_HASH_BITS:
            raise ValueError(
                f"the weights are broadcast, so hash_bits must lie between 1 and {MAX_HASH_BITS}"
            )

    def features(self, texts: pa.Array) -> SparseRows:
        return ngram_features(texts, self.max_words, self.hash_bits)

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the FTRL weights from the adjusted gradient sums ``z`` and the squared gradient sums ``n``."""
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityModel:
    """A trained model. ``weights`` holds one weight per hash bucket, followed by the intercept."""

    settings: TrainingConfig
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the predicted probability of label 1, based only on the full, untruncated ``text``.

        Null text is scored as an empty string, and duplicate rows get the same score. Empty input
        produces empty output, and an existing ``score`` column is replaced.
        """
        settings = self.settings
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            return [
                _sigmoid(
                    settings.features(texts).dot(weights.value) + weights.value[-1]
                )
            ]

        return with_arrow_columns(
            docs, [text_or_empty("text")], "score double", lambda: score_batch
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    settings: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a model to predict ``quality`` (0 or 1) from ``text``, joining ``docs`` and ``labels`` on ``doc_id``.

    Samples the ``max_examples`` labelled ids with the lowest hashes. Null ids and labels are dropped,
    and multiple labels for an id are averaged. Documents are deduplicated by id, keeping the first
    text in sort order. With no training examples, every text scores 0.5. The model does not
    depend on the order or partitioning of the input.
    """
    labelled = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    sample = labelled.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = docs.select("doc_id", text_or_empty("text").alias("text")).join(
        broadcast(sample), "doc_id"
    )
    examples = materialize(
        texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    )

    state = np.zeros((2, 2**settings.hash_bits + 1))
    for epoch in range(settings.epochs):
        broadcast_state = docs.sparkSession.sparkContext.broadcast(state)
        shuffle_key = xxhash64(lit(epoch), "doc_id", "text")
        shuffled = examples.repartition(settings.shards, "doc_id").sortWithinPartitions(
            shuffle_key
        )
        run_shard = partial(_train_shard, start=broadcast_state, settings=settings)
        deltas = shuffled.mapInArrow(run_shard, "feature long, z double, n double")
        avg_deltas = (
            deltas.groupBy("feature")
            .agg(avg("z").alias("z"), avg("n").alias("n"))
            .toArrow()
        )
        broadcast_state.destroy()
        state[:, avg_deltas["feature"].to_numpy()] += [
            avg_deltas["z"].to_numpy(),
            avg_deltas["n"].to_numpy(),
        ]
    return QualityModel(settings, settings.weights(*state))


def _train_shard(
    batches: Iterator[pa.RecordBatch], start: Broadcast, settings: TrainingConfig
) -> Iterator[pa.RecordBatch]:
    """Apply one FTRL update per example and yield the accumulator deltas relative to ``start``."""
    z, n = state = start.value.copy()
    for batch in batches:
        for block in iter_block_slices(batch["text"]):
            rows = settings.features(batch["text"][block])
            for row_start, row_end, label in zip(
                rows.offsets, rows.offsets[1:], batch["label"][block].to_pylist()
            ):
                indices = np.append(rows.indices[row_start:row_end], -1)
                values = np.append(rows.values[row_start:row_end], 1.0)
                old_z, old_n = z[indices], n[indices]
                weights = settings.weights(old_z, old_n)
                gradient = (_sigmoid(weights @ values) - label) * values
                n[indices] = new_n = old_n + gradient**2
                z[indices] = (
                    old_z
                    + gradient
                    - weights * (np.sqrt(new_n) - np.sqrt(old_n)) / settings.alpha
                )
    state -= start.value
    changed = np.flatnonzero(state.any(axis=0))
    yield pa.record_batch({"feature": changed, "z": z[changed], "n": n[changed]})


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)
