"""Log-bilinear language model, trained on all documents with noise-contrastive estimation.

The two words before a token are turned into vectors and weighted by position; the
product of their sum with the vector of an output, plus its bias, scores that output.
The frequent words are outputs of their own. All others share outputs by their last
two bytes (``SHAPES`` of them), and each takes the part of its output that its count
gives it. So every word of the corpus has a probability, and the model stays small.

Training compares true tokens with random ones, which needs no sum over outputs. It
takes each document once: in ``ROUNDS`` rounds, tasks train copies of the model on
documents of their own, and Spark averages the copies. Since a score is a sum over the
two context words, the sums over all outputs that normalise it are one matrix product.

Counts are exact. Those of the ``LISTED_WORDS`` most frequent words travel with the
model; texts look up the counts of their other words by a join.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.storage import Scratch

END = b"\n"
LISTED_WORDS, OWN_OUTPUTS, SHAPES = 200_000, 768, 256
OUTPUTS = OWN_OUTPUTS + SHAPES
DIMENSIONS, ROUNDS = 16, 4
BATCH, NOISE, STEP = 2048, 32, 0.1
TOKENS_PER_TRAINER, MAX_TRAINERS = 1_000_000, 2000


def words_of(text: str | None, piece: int = 1 << 22) -> Iterator[list[bytes]]:
    """The words of a text, A to Z in lower case, and the end token; long texts come in pieces."""
    data = (text or "").encode().lower()
    begin = 0
    while begin + piece < len(data):
        cut = re.compile(rb"[ \t-\r]|\Z").search(data, begin + piece).start()
        yield data[begin:cut].split()
        begin = cut
    yield [*data[begin:].split(), END]


def count_tokens(docs: DataFrame) -> DataFrame:
    """(word, n) of all texts, the end token of each text included."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                for words in words_of(text):
                    found.update(words)
                    if len(found) > 500_000:
                        yield pd.DataFrame({"word": [w.decode() for w in found], "n": list(found.values())})
                        found.clear()
        if found:
            yield pd.DataFrame({"word": [w.decode() for w in found], "n": list(found.values())})

    return docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class LanguageModel:
    """Counts and weights, as tasks need them. Outputs: the end token, frequent words, then the shapes."""

    words: list[bytes]
    counts: np.ndarray
    total: int
    distinct: int
    output_counts: np.ndarray
    output_words: np.ndarray
    weights: np.ndarray

    @cached_property
    def index(self) -> dict[bytes, int]:
        return {word: i for i, word in enumerate(self.words)}

    @cached_property
    def listed_outputs(self) -> np.ndarray:
        return np.array([i if i < OWN_OUTPUTS else shape_of(w) for i, w in enumerate(self.words)], np.int64)

    @cached_property
    def log_counts(self) -> np.ndarray:
        return np.log10(self.counts + 1.0)

    @cached_property
    def share_logs(self) -> np.ndarray:
        """What an output's words share it by: counts plus one each, and one for all unseen words. 0 for single words."""
        shares = np.log10(self.output_counts + self.output_words + 1.0)
        shares[:OWN_OUTPUTS] = 0
        return shares

    @cached_property
    def position_scores(self) -> tuple[np.ndarray, np.ndarray]:
        """Vectors of the context words, one array per position before the token."""
        context, _, _, position = unpacked(self.weights)
        return context * position[0], context * position[1]

    @cached_property
    def log_sums(self) -> np.ndarray:
        """Log of the summed scores of all outputs, for each pair of context words."""
        _, target, bias, _ = unpacked(self.weights)
        near, far = (p.astype(np.float64) @ target.T for p in self.position_scores)
        near += bias
        tops = near.max(1, keepdims=True), far.max(1, keepdims=True)
        return np.log(np.exp(near - tops[0]) @ np.exp(far - tops[1]).T) + tops[0] + tops[1].T

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Outputs of a text's tokens, places of its listed words in the list, and its other words."""
        outputs, listed, others = [], [], []
        for words in words_of(text):
            places = np.fromiter(map(self.index.get, words, repeat(-1)), np.int64, len(words))
            found = self.listed_outputs[places]
            for i in np.flatnonzero(places < 0):
                found[i] = shape_of(words[i])
                others.append(words[i])
            outputs.append(found.astype(np.uint16))
            listed.append(places[places >= 0].astype(np.int32))
        return np.concatenate(outputs), np.concatenate(listed), others

    def log_probabilities(self, outputs: np.ndarray) -> np.ndarray:
        """Natural log probability of each output after the two before it; a text begins after two end tokens."""
        _, target, bias, _ = unpacked(self.weights)
        near, far = contexts(outputs)
        first, second = self.position_scores
        scores = np.einsum("ij,ij->i", first[near] + second[far], target[outputs]) + bias[outputs]
        return scores - self.log_sums[near, far]


def shape_of(word: bytes) -> int:
    return OWN_OUTPUTS + zlib.crc32(word[-2:]) % SHAPES


def contexts(outputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    padded = np.concatenate([np.zeros(2, outputs.dtype), outputs])
    return padded[1:-1], padded[:-2]


def unpacked(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Context vectors, target vectors, biases and position weights, as views of one array."""
    n = OUTPUTS * DIMENSIONS
    context, target, bias, position = np.split(weights, [n, 2 * n, 2 * n + OUTPUTS])
    return context.reshape(OUTPUTS, -1), target.reshape(OUTPUTS, -1), bias, position.reshape(2, -1)


def train_step(weights: np.ndarray, squares: np.ndarray, noise: np.ndarray, log_noise: np.ndarray, batch: np.ndarray) -> None:
    """Move the weights towards telling the batch's tokens from the noise outputs; steps shrink with past gradients.

    ``batch`` holds tokens, the words before them and the words before those.
    ``log_noise`` is the log of how often each output is expected among the noise.
    """
    context, target, bias, position = unpacked(weights)
    token, near, far = batch
    near_vectors, far_vectors = context[near], context[far]
    predicted = near_vectors * position[0] + far_vectors * position[1]
    true_vectors, noise_vectors = target[token], target[noise]
    true_score = np.einsum("ij,ij->i", predicted, true_vectors) + bias[token] - log_noise[token]
    noise_score = predicted @ noise_vectors.T + (bias[noise] - log_noise[noise])
    pull = 1 / (1 + np.exp(true_score))
    push = -1 / (1 + np.exp(-noise_score))
    error = pull[:, None] * true_vectors + push @ noise_vectors

    columns = np.arange(DIMENSIONS)

    def gathered(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount((rows[:, None] * DIMENSIONS + columns).ravel(), values.ravel(), OUTPUTS * DIMENSIONS)

    gradient = np.concatenate(
        [
            gathered(near, error * position[0]) + gathered(far, error * position[1]),
            gathered(token, pull[:, None] * predicted) + gathered(noise, push.T @ predicted),
            np.bincount(token, pull, OUTPUTS) + np.bincount(noise, push.sum(0), OUTPUTS),
            (error * near_vectors).sum(0),
            (error * far_vectors).sum(0),
        ]
    ) / len(token)
    squares += gradient**2
    weights += STEP * gradient / np.sqrt(squares)


def _trained(docs: DataFrame, model: LanguageModel, trainers: int) -> np.ndarray:
    """The model's weights after each trainer went once through its documents' ``outputs``, averaged by tokens."""
    shares = (model.output_counts + 1.0) / (model.output_counts + 1.0).sum()
    start = model.weights

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, squares = start.copy(), np.full_like(start, 1e-4)
        rng, seen, size = np.random.default_rng(1), 0, 0
        edges, log_noise = shares.cumsum()[:-1], np.log(NOISE * shares).astype(np.float32)
        waiting: list[np.ndarray] = []

        def use() -> None:
            examples = np.concatenate(waiting, axis=1)
            waiting.clear()
            for i in range(0, examples.shape[1], BATCH):
                noise = np.searchsorted(edges, rng.random(NOISE))
                train_step(weights, squares, noise, log_noise, examples[:, i : i + BATCH])

        for batch in batches:
            for data in batch["outputs"]:
                outputs = np.frombuffer(data, np.uint16).astype(np.int64)
                waiting.append(np.stack([outputs, *contexts(outputs)]))
                seen += len(outputs)
                size += len(outputs)
                if size > 32 * BATCH:
                    use()
                    size = 0
        if waiting:
            use()
        if seen:
            yield pd.DataFrame({"i": np.arange(len(weights)), "value": weights.astype(np.float64) * seen, "seen": seen})

    # Exact sums, so that the order in which trainers finish does not matter.
    parts = docs.coalesce(trainers).mapInPandas(train, "i int, value double, seen long")
    mean = F.sum(F.col("value").cast("decimal(38,9)")).cast("double") / F.sum("seen")
    averaged = parts.groupBy("i").agg(mean.alias("value")).toArrow().to_pandas()
    if averaged.empty:
        return start
    return averaged.sort_values("i")["value"].to_numpy(np.float32)


@dataclass(frozen=True)
class TrainedModel:
    """A model and the table of all counts, (word, n)."""

    counts: DataFrame
    model: LanguageModel


def fit_model(docs: DataFrame) -> TrainedModel:
    """Learn from every ``text`` of ``docs``; NULL is an empty text. Other columns do not matter."""
    spark = docs.sparkSession
    scratch = Scratch(spark, "log-bilinear")
    counts = scratch.write(count_tokens(docs))
    end = END.decode()
    by_count = counts.where(F.col("word") != end).orderBy(F.desc("n"), "word").limit(LISTED_WORDS).toArrow().to_pandas()
    last_bytes = F.substring(F.col("word").cast("binary"), -2, 2)
    shapes = counts.where(F.col("word") != end).groupBy((F.crc32(last_bytes) % SHAPES).cast("int").alias("shape"))
    output_counts, output_words = np.zeros(OUTPUTS), np.zeros(OUTPUTS)
    for row in shapes.agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        output_counts[OWN_OUTPUTS + row.shape], output_words[OWN_OUTPUTS + row.shape] = row.n, row.words
    ends = counts.where(F.col("word") == end).agg(F.sum("n")).first()[0] or 0
    total, distinct = ends + int(output_counts.sum()), (ends > 0) + int(output_words.sum())

    words = [END, *(w.encode() for w in by_count["word"])]
    listed = np.array([ends, *by_count["n"]], np.int64)
    for i, word in enumerate(words[:OWN_OUTPUTS]):
        output_counts[i], output_words[i] = listed[i], 1
        if i:
            output_counts[shape_of(word)] -= listed[i]
            output_words[shape_of(word)] -= 1

    weights = np.random.default_rng(0).normal(0, 0.1, 2 * OUTPUTS * DIMENSIONS + OUTPUTS + 2 * DIMENSIONS)
    _, target, bias, position = unpacked(weights)
    target[:], position[:] = 0, 1
    bias[:] = np.log((output_counts + 1) / (output_counts + 1).sum())
    model = LanguageModel(words, listed, total, distinct, output_counts, output_words, weights.astype(np.float32))

    sent = spark.sparkContext.broadcast(model)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        dealt = 0
        for batch in batches:
            outputs = [sent.value.encode(text)[0].tobytes() for text in batch["text"]]
            yield pd.DataFrame({"round": (dealt + np.arange(len(outputs))) % ROUNDS, "outputs": outputs})
            dealt += len(outputs)

    encoded = scratch.write(docs.select("text").mapInPandas(encode, "round int, outputs binary"))
    trainers = min(MAX_TRAINERS, -(-total // (ROUNDS * TOKENS_PER_TRAINER))) or 1
    for i in range(ROUNDS):
        model = replace(model, weights=_trained(encoded.where(F.col("round") == i).select("outputs"), model, trainers))
    scratch.drop(encoded)
    return TrainedModel(counts, model)


def score_texts(docs: DataFrame, trained: TrainedModel) -> DataFrame:
    """How likely each row's text is: doc_id, n_tokens, n_known, train_tokens, base_score, score.

    Tokens are the text's words, A to Z in lower case, and one end token; a NULL text
    has the end token alone. ``n_known`` counts tokens seen in training, ``train_tokens``
    all tokens of training. ``base_score`` is the log10 probability by smoothed counts,
    ``score`` the one by the model. Rows that repeat an id are scored each for itself.
    After training on no text, the base gives every token probability 1.
    """
    model, spark = trained.model, docs.sparkSession
    scratch = Scratch(spark, "text-scores")
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("n_tokens long, n_known long, base double, score double, others array<string>")
    def rate(texts: pd.Series) -> pd.DataFrame:
        told, rows = sent.value, []
        for text in texts:
            outputs, listed, others = told.encode(text)
            counts = told.log_counts[listed]
            chosen = told.log_probabilities(outputs).sum() / np.log(10) - told.share_logs[outputs].sum()
            chosen += counts[listed >= OWN_OUTPUTS].sum()
            known = int((told.counts[listed] > 0).sum())
            rows.append((len(outputs), known, counts.sum(), chosen, [w.decode() for w in others]))
        return pd.DataFrame(rows, columns=["n_tokens", "n_known", "base", "score", "others"])

    rated = docs.select("doc_id", rate("text").alias("r"), F.monotonically_increasing_id().alias("row"))
    rated = scratch.write(rated.select("doc_id", "row", "r.*"))
    others = rated.select("row", F.explode("others").alias("word")).join(trained.counts, "word")
    others = others.groupBy("row").agg(F.count("*").alias("known"), F.sum(F.log10(F.col("n") + 1)).alias("logs"))
    known, logs = F.coalesce("known", F.lit(0)), F.coalesce("logs", F.lit(0.0))
    return rated.join(others, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + known).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * float(np.log10(model.total + model.distinct + 1))).alias("base_score"),
        (F.col("score") + logs).alias("score"),
    )
