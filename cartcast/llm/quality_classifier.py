"""Text quality scoring with logistic regression on hashed word n-grams.

N-grams are built from both words and word shapes, so all-caps text, symbol stuffing and repeated
words are detected even for unseen words. Weights are trained with FTRL-Proximal (McMahan et al.,
"Ad Click Prediction: a View from the Trenches", 2013): each task updates a copy of the optimiser
state on its own shard of documents (the ``lane`` column), and Spark averages the copies after each
round.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm.arrays import (
    GOLDEN_RATIO_64,
    SparseRows,
    from_binary,
    mix64,
    row_keys,
    segment_sums,
)
from cartcast.llm.labelled import sample_labelled_docs
from cartcast.llm.tasks import Columns, map_groups, iter_slices, with_computed_columns
from cartcast.llm.words import Words
from cartcast.scratch import materialize, scratch_scope

# The training state is broadcast; with this many bits it takes 64 MB.
MAX_HASH_BITS = 22

# Approximate text size per training shard (lane). A task holds its shard's features in memory.
_LANE_BYTES = 4 * 2**20

# Number of features a task averages at a time, reading at most 128 KB from each shard.
_FEATURES_PER_STRIPE = 2**14

# Byte-to-shape lookup: punctuation maps to itself, other bytes to their character class.
_BYTE_SHAPE_TABLE = np.arange(256, dtype=np.uint64)
for _first, _last in ("09", "AZ", "az", "\x80\xff"):
    _BYTE_SHAPE_TABLE[ord(_first) : ord(_last) + 1] = ord(_first)


@dataclass(frozen=True)
class FtrlSettings:
    """Classifier hyperparameters. Training uses at most ``max_rows`` labelled documents."""

    max_rows: int = 20_000
    hash_bits: int = 20
    longest_ngram: int = 2
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.002
    l2: float = 0.001
    rounds: int = 3
    passes_per_round: int = 2

    def __post_init__(self) -> None:
        if not 0 < self.hash_bits <= MAX_HASH_BITS:
            raise ValueError(f"Features are hashed to 1 to {MAX_HASH_BITS} bits")

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute FTRL weights from the sums of adjusted (``z``) and squared (``n``) gradients."""
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A fitted classifier with one weight per hashed feature, followed by the bias."""

    settings: FtrlSettings
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the sigmoid of each text's sparse dot product with the weights."""
        features = ngram_features(texts, self.settings)
        products = features.values * self.weights.take(features.columns)
        return _sigmoid(
            segment_sums(products, features.bounds, np.float64) + self.weights[-1]
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    settings: FtrlSettings = FtrlSettings(),
) -> QualityModel:
    """Fit a classifier for the 0/1 column ``label`` of ``labels``, joined to ``docs`` on ``doc_id``.

    See ``sample_labelled_docs`` for null and duplicate handling. The result is independent of
    partitioning. If there are no labelled documents, all weights are 0 and every score is 0.5.
    """
    state = np.zeros((2, 2**settings.hash_bits + 1))
    with scratch_scope(docs.sparkSession):
        sample_df = materialize(
            sample_labelled_docs(docs, labels, label, settings.max_rows)
        )
        (total_bytes,) = sample_df.selectExpr(
            "count(*) + nvl(sum(octet_length(text)), 0)"
        ).first()
        num_shards = ceil(total_bytes / _LANE_BYTES)
        sharded_df = sample_df.withColumn(
            "lane", F.pmod(F.hash("doc_id"), F.lit(num_shards))
        )
        for _ in range(settings.rounds if num_shards else 0):
            state += _compute_mean_update(
                sharded_df.repartitionById(num_shards, "lane"), state, settings
            )
    return QualityModel(settings, settings.weights(*state).astype(np.float32))


def with_quality_score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the predicted probability that the text has label 1.

    The score depends only on the text, so identical texts and duplicate rows score the same. Null
    or blank texts are scored by the bias alone, and long texts are not truncated. An existing
    ``score`` column is replaced, and empty input gives empty output. No shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        docs,
        "text",
        lambda texts: [broadcast_model.value.scores(texts)],
        "score double",
    )


def ngram_features(texts: pa.Array, settings: FtrlSettings) -> SparseRows:
    """Return the L2-normalised square roots of each text's hashed n-gram counts."""
    words, bits = Words(texts), settings.hash_bits
    first_words = words.bounds[:-1][np.diff(words.bounds) > 0]

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[first_words] = 0
        return shifted

    shapes = (words.hashes == lag(words.hashes)).astype(np.uint64)
    for offsets in (words.starts, words.starts + 1, words.ends - 1):
        shapes = shapes << 8 | _BYTE_SHAPE_TABLE.take(words.data.take(offsets))

    row_prefixes = row_keys(words.bounds, bits)
    keys = []
    for tokens in (words.hashes, mix64(shapes)):
        ngrams = tokens
        for context_size in range(settings.longest_ngram):
            ngrams = lag(ngrams) * GOLDEN_RATIO_64 + tokens if context_size else ngrams
            keys.append(
                row_prefixes | (ngrams >> (64 - bits)).astype(row_prefixes.dtype)
            )
    counts = SparseRows.counting(np.concatenate(keys), bits, len(texts))
    return counts.normalised(np.sqrt(counts.values, dtype=np.float32))


def _compute_mean_update(
    sample_df: DataFrame, state: np.ndarray, settings: FtrlSettings
) -> np.ndarray:
    """Run one training round and return the state delta averaged over all shards.

    Each shard emits its delta in stripes (contiguous feature ranges), each encoded as a bitmap of
    the updated features plus their values.
    """
    broadcast_state = sample_df.sparkSession.sparkContext.broadcast(state)
    stripes = [
        slice(n, n + _FEATURES_PER_STRIPE)
        for n in range(0, state.shape[1], _FEATURES_PER_STRIPE)
    ]

    def train_shard(shard: pa.Table) -> Columns:
        new_state = _train_ftrl(
            shard.sort_by("doc_id"), broadcast_state.value.copy(), settings
        )
        delta = (new_state - broadcast_state.value).astype(np.float32).T
        is_updated = delta.any(axis=1)
        return (
            [shard["lane"][0].as_py()] * len(stripes),
            [stripe.start for stripe in stripes],
            [np.packbits(is_updated[stripe]).tobytes() for stripe in stripes],
            [delta[stripe][is_updated[stripe]].tobytes() for stripe in stripes],
        )

    schema = "lane int, stripe int, touched binary, change binary"
    deltas_df = map_groups(sample_df, "lane", train_shard, schema)
    mean_deltas = map_groups(
        deltas_df, "stripe", _average_stripe, "stripe int, change binary"
    ).toArrow()
    broadcast_state.destroy()
    flat_deltas, _ = from_binary(
        mean_deltas.sort_by("stripe")["change"].combine_chunks(), np.float32
    )
    return flat_deltas.reshape(-1, 2)[: state.shape[1]].T


def _average_stripe(stripe: pa.Table) -> Columns:
    """Average one stripe's deltas, summing in shard order so the result is deterministic."""
    stripe = stripe.sort_by("lane")
    total = np.zeros((_FEATURES_PER_STRIPE, 2), np.float32)
    for bitmap, delta in zip(stripe["touched"], stripe["change"]):
        updated_indices = np.flatnonzero(
            np.unpackbits(np.frombuffer(bitmap.as_py(), np.uint8))
        )
        total[updated_indices] += np.frombuffer(delta.as_py(), np.float32).reshape(
            -1, 2
        )
    return [stripe["stripe"][0].as_py()], [(total / len(stripe)).tobytes()]


def _train_ftrl(
    shard: pa.Table, state: np.ndarray, settings: FtrlSettings
) -> np.ndarray:
    """Update ``state`` in place, one document at a time, in a seeded random order."""
    z, n = state
    examples = [
        (np.append(columns, len(z) - 1), np.append(values, np.float32(1)))
        for texts in iter_slices(shard["text"].combine_chunks())
        for columns, values in ngram_features(texts, settings).rows()
    ]
    labels = shard["label"].to_numpy()
    rng = np.random.default_rng(0)
    for _ in range(settings.passes_per_round):
        for index in rng.permutation(len(examples)):
            columns, values = examples[index]
            prev_z, prev_n = z[columns], n[columns]
            weights = settings.weights(prev_z, prev_n)
            gradient = (_sigmoid(weights @ values) - labels[index]) * values
            n[columns] = new_n = prev_n + gradient**2
            sigma = (np.sqrt(new_n) - np.sqrt(prev_n)) / settings.alpha
            z[columns] = prev_z + gradient - sigma * weights
    return state


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2
