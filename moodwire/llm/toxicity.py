"""Toxicity scoring with a bidirectional GRU over word and character n-gram features.

The full text is split into overlapping word windows, and its score is the maximum window score.
Labels exist only for whole texts, so training alternates between selecting each text's
highest-scoring window and fitting the network to those windows. The network is trained on a bounded
sample of the labelled rows and is small enough to ship with each task, so scoring needs no shuffle.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    lower,
    octet_length,
    xxhash64,
)

from moodwire.llm import gru, task_files
from moodwire.llm.arrays import lengths_to_offsets, concat_ranges, text_slices
from moodwire.llm.frames import prepare_workers
from moodwire.llm.word_features import Bags, Tokens, Vocabulary, build_vocabularies
from moodwire.sources.workspace import staged

# The overlap guarantees that any nine consecutive words fall within a single window.
WINDOW, STRIDE = 32, 24
CHANNELS = ("words", "grams")
SCORING_BATCH_SIZE = 512


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    At most ``sample_rows`` distinct labelled texts, totalling at most ``sample_bytes``, are
    collected. A third of each limit is reserved for toxic texts. ``context_penalty`` is an L2
    penalty on the embeddings of common words, so the network cannot use them to memorize texts.
    """

    sample_rows: int = 6000
    sample_bytes: int = 12 << 20
    embedding: int = 8
    hidden: int = 16
    phases: int = 3
    steps_per_phase: int = 120
    batch: int = 64
    rate: float = 0.01
    context_penalty: float = 0.3
    seed: int = 0


class TextWindows:
    """Sliding word windows over texts, used as network input. A text without words has none."""

    def __init__(self, tokens: Tokens, words: Vocabulary, grams: Vocabulary) -> None:
        self._numbers = tokens.numbers
        self.distinct_words = np.arange(len(tokens.hashes))
        self.bags = {
            "words": Bags.of_words(tokens, words),
            "grams": Bags.of_grams(tokens, grams),
        }
        lengths = np.diff(tokens.bounds)
        offsets = tokens.bounds
        counts = np.where(lengths > 0, 1 - np.minimum(WINDOW - lengths, 0) // STRIDE, 0)
        self.texts = np.repeat(np.arange(len(counts)), counts)
        self._starts = offsets[self.texts] + concat_ranges(0, counts) * STRIDE
        self._ends = offsets[self.texts + 1]
        self._bounds = lengths_to_offsets(counts[counts > 0])

    def words_in(
        self, window_indices: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ids per time step of the given windows, and a non-padding mask."""
        positions = self._starts[window_indices] + np.arange(WINDOW)[:, None]
        return (
            self._numbers.take(positions, mode="clip"),
            positions < self._ends[window_indices],
        )

    def embed(self, weights: gru.Weights, words: np.ndarray) -> np.ndarray:
        """Concatenate each word's embedding with the sum of its n-gram embeddings."""
        return np.hstack(
            [self.bags[name].sums(weights[name], words) for name in CHANNELS]
        )

    def logits(self, weights: gru.Weights) -> np.ndarray:
        """Run the forward pass in batches and return one logit per window."""
        embeddings = self.embed(weights, self.distinct_words)
        logits = np.empty(len(self.texts))
        for start in range(0, len(logits), SCORING_BATCH_SIZE):
            batch = slice(start, start + SCORING_BATCH_SIZE)
            words, mask = self.words_in(batch)
            inputs = np.ascontiguousarray(embeddings.take(words, axis=0).mT)
            logits[batch] = gru.ForwardPass(weights, inputs, mask).logits
        return logits

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of each text's highest-scoring window."""
        return np.lexsort((-scores, self.texts))[self._bounds[:-1]]


@dataclass(frozen=True)
class ToxicityModel:
    """Word and n-gram vocabularies, with their embeddings and the network weights."""

    words: Vocabulary
    grams: Vocabulary
    weights: gru.Weights

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        """Score lower-cased texts from 0 to 1. A text without words scores 0."""
        windows = TextWindows(Tokens.of(texts), self.words, self.grams)
        scores = np.zeros(len(texts))
        np.maximum.at(scores, windows.texts, gru.sigmoid(windows.logits(self.weights)))
        return scores

    def score(self, docs: DataFrame, text_column: str) -> Column:
        """Return a column expression that scores ``text_column`` for toxicity."""
        prepare_workers(docs.sparkSession)

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield from (
                    pa.array(self.score_texts(chunk)) for chunk in text_slices(texts)
                )

        return toxicity(_normalize_text(text_column))

    def save(self, path: str) -> None:
        """Save the model to a single file in NumPy ``.npz`` format."""
        arrays, buffer = dict(self.weights), io.BytesIO()
        for name, vocabulary in zip(CHANNELS, (self.words, self.grams)):
            arrays |= {
                f"{name}_keys": vocabulary.keys,
                f"{name}_evidence": vocabulary.evidence,
            }
        np.savez(buffer, **arrays)
        with task_files.creating(path) as stream:
            stream.write(buffer.getbuffer())

    @classmethod
    def load(cls, path: str) -> "ToxicityModel":
        """Load a saved model."""
        arrays = dict(np.load(io.BytesIO(task_files.read_buffer(path))))
        words, grams = (
            Vocabulary(arrays.pop(f"{name}_keys"), arrays.pop(f"{name}_evidence"))
            for name in CHANNELS
        )
        return cls(words, grams, arrays)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a model on a seeded sample of the texts labelled 0 or 1, bounded by ``config``.

    Other labels, null ids and texts without words are ignored, and texts are deduplicated per
    label. If the sample contains only one class, the model always predicts that class, and if it
    is empty, the model predicts non-toxic.
    """
    text = col(text_column).cast("string")
    label = col(label_column).try_cast("double")
    text_hash = xxhash64(lit(config.seed), text)
    texts = docs.select(id_column, text_hash, text).toDF("id", "ticket", "text")
    valid_labels = (
        labels.filter(label.isin(0, 1))
        .select(id_column, label == 1)
        .toDF("id", "label")
    )
    sample = _collect_training_sample(texts, valid_labels, config)
    return fit_network(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), config
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 for each full text, replacing any column of that name.

    Null texts and texts without words score 0. The score depends only on the text, so duplicate
    rows get the same score. Empty input produces empty output.
    """
    return docs.withColumn("toxicity", model.score(docs, text_column))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows scoring below the threshold unchanged, including null and empty texts."""
    return docs.filter(model.score(docs, text_column) < threshold)


def fit_network(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    """Fit a model on lower-cased texts and their boolean labels."""
    rng = np.random.default_rng(config.seed)
    tokens = Tokens.of(texts)
    vocabularies = dict(zip(CHANNELS, build_vocabularies(tokens, labels)))
    windows = TextWindows(tokens, **vocabularies)
    weights = gru.initialize_weights(2 * config.embedding, config.hidden, rng)
    evidence = 0
    for name, vocabulary in vocabularies.items():
        # Initialize embeddings along one axis by evidence, so learning transfers across features.
        shape = len(vocabulary.keys), config.embedding
        weights[name] = rng.normal(0, 0.02, shape).astype(np.float32)
        weights[name][:, 0] += vocabulary.evidence / 10
        evidence += windows.bags[name].sums(vocabulary.evidence, windows.distinct_words)
    model = ToxicityModel(**vocabularies, weights=weights)
    targets = labels[windows.texts]
    if targets.all() or not targets.any():
        weights["output"][:], weights["bias"][:] = 0, 10 if targets.any() else -10
        return model
    words, mask = windows.words_in(slice(None))
    top_windows = windows.worst((evidence[words] * mask).max(axis=0))
    optimizer = gru.Adam(weights)
    negatives = top_windows[:0]
    context_penalty = config.context_penalty * (model.words.evidence == 0)[:, None]
    for phase in range(config.phases):
        top_windows = windows.worst(windows.logits(weights)) if phase else top_windows
        positives = top_windows[targets[top_windows]]
        negatives = np.union1d(negatives, top_windows[~targets[top_windows]])
        for _ in range(config.steps_per_phase):
            num_positives = config.batch // 4
            batch = np.append(
                rng.choice(positives, num_positives),
                rng.choice(negatives, config.batch - num_positives),
            )
            gradients = _compute_gradients(weights, windows, batch, targets[batch])
            gradients["words"] += context_penalty * weights["words"]
            optimizer.step(gradients, config.rate / (phase + 1))
    return model


def _compute_gradients(
    weights: gru.Weights, windows: TextWindows, batch: np.ndarray, targets: np.ndarray
) -> gru.Weights:
    """Compute the gradients of the mean cross-entropy loss over a batch of windows."""
    words, mask = windows.words_in(batch)
    inputs = windows.embed(weights, words.ravel()).reshape(*words.shape, -1)
    forward = gru.ForwardPass(
        weights, np.ascontiguousarray(inputs.mT), mask, training=True
    )
    gradients, input_grads = forward.gradients(
        (gru.sigmoid(forward.logits) - targets) / len(batch)
    )
    channel_grads = np.hsplit(input_grads.mT.reshape(words.size, -1), len(CHANNELS))
    for name, word_grads in zip(CHANNELS, channel_grads):
        positions, features = windows.bags[name].pairs(words.ravel())
        gradients[name] = np.zeros_like(weights[name])
        np.add.at(gradients[name], features, word_grads[positions])
    return gradients


def _normalize_text(text_column: str) -> Column:
    return lower(col(text_column).cast("string"))


def _collect_training_sample(
    texts: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Select a stratified sample using text hashes and sizes, then collect only those texts."""
    sizes = texts.select("id", "ticket", octet_length("text").alias("size")).distinct()
    labelled = (
        sizes.join(labels.distinct(), "id").select("label", "ticket", "size").distinct()
    )
    selected = []
    with staged(labelled) as candidates:
        for label, fraction in ((True, 1 / 3), (False, 2 / 3)):
            remaining_bytes = fraction * config.sample_bytes
            class_candidates = candidates.filter(
                (col("label") == label) & (col("size") > 0)
            )
            for row in class_candidates.orderBy("ticket").take(
                int(fraction * config.sample_rows)
            ):
                if row.size <= remaining_bytes:
                    selected.append({"ticket": row.ticket, "label": label})
                    remaining_bytes -= row.size
    sample_keys = pa.Table.from_pylist(
        selected, pa.schema({"ticket": pa.int64(), "label": pa.bool_()})
    )
    sampled_texts = texts.join(
        broadcast(texts.sparkSession.createDataFrame(sample_keys)), "ticket"
    )
    sample = sampled_texts.select(
        "ticket", "label", _normalize_text("text").alias("text")
    ).distinct()
    return sample.toArrow().sort_by([("ticket", "ascending"), ("label", "ascending")])
