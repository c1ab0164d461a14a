"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  What a line looks like, what its neighbours look like, and the label of
the line before it decide.  Training documents lend their label to all of their lines.  A document's
quality is the mean probability of its lines being good, weighted by their length, brought to the
scale of the labels by a logistic curve.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelake.llm.samples import bounded_sample, fold
from pacelake.llm.word_arrays import distinct_per_text, mix, slices, text_bytes, word_hashes

#: Labelled documents used for training, and steps of the fit.
TRAINING_DOCUMENTS, STEPS = 6000, 150
#: A document counts as good from this score on.
GOOD_FROM = 0.3

#: Byte classes: upper-case letters, other letters (bytes above 127 count as letters), digits, marks
#: of ordinary prose, and all other visible marks.
_CLASSES = np.zeros((256, 5), np.float32)
_CLASSES[0x41:0x5B, 0] = 1
_CLASSES[0x61:0x7B, 1] = 1
_CLASSES[0x80:, 1] = 1
_CLASSES[0x30:0x3A, 2] = 1
_CLASSES[[ord(c) for c in ".,;:'\"()-?"], 3] = 1
_CLASSES[0x21:0x7F, 4] = _CLASSES[0x21:0x7F].sum(axis=1) == 0
FEATURES = 10


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each run of values between two bounds."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.float64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, each line's length in bytes, and the bounds of each text's lines.

    A null or empty text is one empty line.
    """
    lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    bounds = lines.offsets.to_numpy().astype(np.int64)
    bounds, lines = bounds - bounds[0], lines.flatten()
    data, offsets = text_bytes(lines)
    length = np.diff(offsets)
    kinds = np.zeros((len(lines), 5))
    for lo, hi in slices(offsets):
        part, own = data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        for k in range(5):
            kinds[lo:hi, k] = _sums(_CLASSES[part, k], own)
    words, at = word_hashes(lines)
    count = np.diff(at)
    owner = np.repeat(np.arange(len(lines)), count)
    distinct = np.bincount(distinct_per_text(words, owner)[1], minlength=len(lines))
    # A line is a repeat when the same words stand on another line of its text.
    whole = np.zeros(len(lines), np.uint64)
    np.add.at(whole, owner, words)
    of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)).astype(np.uint64)
    _, back, times = np.unique(mix(whole + mix(of)), return_inverse=True, return_counts=True)
    letters = np.maximum(1, kinds[:, 0] + kinds[:, 1])
    size, n = np.maximum(1, length), np.maximum(1, count)
    features = np.column_stack(
        [
            np.ones(len(lines)),
            kinds[:, 0] / letters,
            kinds[:, 2] / size,
            kinds[:, 3] / n,
            kinds[:, 4] / n,
            np.log1p(length) / 5,
            letters / n / 10,
            distinct / n,
            np.log1p(count) * (1 - distinct / n),
            (times[back] > 1) & (count > 0),
        ]
    )
    return features, length, bounds


def with_neighbours(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Own features, then those of the line before and after; zeros beyond the text's ends."""
    before, after = np.zeros_like(features), np.zeros_like(features)
    before[1:], after[:-1] = features[:-1], features[1:]
    before[bounds[:-1]] = 0
    after[bounds[1:] - 1] = 0
    return np.hstack([features, before, after])


def chain_marginals(good: np.ndarray, bounds: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each line being good, and the expected number of each label pair in each text.

    ``good`` is each line's score for good (bad scores 0), ``change`` the 2 x 2 scores of label pairs.
    The recursion runs over line positions, for all texts that are long enough at once.
    """
    n = np.diff(bounds)
    order = np.argsort(-n, kind="stable")
    first, n = bounds[:-1][order], n[order]
    longest = int(n[0]) if n.size else 0
    active = np.searchsorted(-n, -np.arange(longest), side="left")
    unary = np.column_stack([np.zeros_like(good), good])
    ahead, back = unary.copy(), np.zeros_like(unary)
    for k in range(1, longest):
        at = first[: active[k]] + k
        for s in (0, 1):
            ahead[at, s] += np.logaddexp(ahead[at - 1, 0] + change[0, s], ahead[at - 1, 1] + change[1, s])
    for k in range(longest - 1, 0, -1):
        at = first[: active[k]] + k
        after = back[at] + unary[at]
        for s in (0, 1):
            back[at - 1, s] = np.logaddexp(after[:, 0] + change[s, 0], after[:, 1] + change[s, 1])
    both = ahead + back
    total = np.logaddexp(both[:, 0], both[:, 1])
    inner = np.ones(len(good), bool)
    inner[bounds[:-1][np.diff(bounds) > 0]] = False
    at = np.flatnonzero(inner)
    pairs = np.zeros((2, 2))
    for a in (0, 1):
        for b in (0, 1):
            pairs[a, b] = np.exp(ahead[at - 1, a] + change[a, b] + unary[at, b] + back[at, b] - total[at]).sum()
    return np.exp(both[:, 1] - total), pairs


@dataclass
class QualityModel:
    """Weights of the line features, scores of label pairs, and the final logistic curve."""

    weights: np.ndarray
    change: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def mean_good(self, texts: pa.Array) -> np.ndarray:
        """Length-weighted log-odds of a text's lines being good."""
        features, length, bounds = line_features(texts)
        good, _ = chain_marginals(with_neighbours(features, bounds) @ self.weights, bounds, self.change)
        weight = length + 1.0
        mean = np.clip(_sums(good * weight, bounds) / _sums(weight, bounds), 1e-6, 1 - 1e-6)
        return np.log(mean / (1 - mean))

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of each text's label being 1."""
        return 1 / (1 + np.exp(-(self.slope * self.mean_good(texts) + self.shift)))


def fit_quality(texts: pa.Array, labels: np.ndarray) -> QualityModel:
    """Fit the chain by gradient ascent on the likelihood of the lines' labels, then the curve.

    Without any labelled text, every text scores 0.5.
    """
    if not len(labels):
        return QualityModel(np.zeros(3 * FEATURES), np.zeros((2, 2)))
    x, _, bounds = line_features(texts)
    x, n = with_neighbours(x, bounds), np.diff(bounds)
    y = np.repeat(labels, n).astype(float)
    runs = n.sum() - len(n)
    seen = np.diag([((n - 1) * (labels == 0)).sum(), ((n - 1) * (labels == 1)).sum()]).astype(float)
    theta = np.zeros(x.shape[1] + 4)
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    # Every document counts alike, however many lines it has.
    for step in range(1, STEPS + 1):
        weights, change = theta[:-4], theta[-4:].reshape(2, 2)
        good, pairs = chain_marginals(x @ weights, bounds, change)
        slope = np.concatenate([x.T @ (y - good) / len(y), ((seen - pairs) / max(1, runs)).ravel()]) - 1e-3 * theta
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        theta += 0.1 * mean / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    del x  # scoring works out the features again, and one copy at a time is enough
    model = QualityModel(theta[:-4], theta[-4:].reshape(2, 2))
    odds = model.mean_good(texts)
    for _ in range(500):
        p = 1 / (1 + np.exp(-(model.slope * odds + model.shift)))
        model.slope += 0.1 * (float(((labels - p) * odds).mean()) - 1e-3 * model.slope)
        model.shift += 0.5 * float((labels - p).mean())
    return model


def learn_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> QualityModel:
    """Fit a model to about TRAINING_DOCUMENTS of the labelled documents."""
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label"))
    known = F.broadcast(bounded_sample(known, "_id", TRAINING_DOCUMENTS))
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text")).join(known, "_id")
    table = rows.select("_text", F.col("_label").cast("int")).toArrow()
    return fit_quality(table["_text"].combine_chunks(), table["_label"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """Add ``quality_score`` (0 to 1) to every document; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [shared.value.score(texts.slice(lo, 1024)) for lo in range(0, len(texts), 1024)]
        return pa.array(np.concatenate(parts or [np.zeros(0)]))

    return docs.select(*docs.columns, score(F.col(text_col).cast("string")).alias("quality_score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    held_out = fold("doc_id", 5) == 0
    model = learn_quality(docs, labels.where(~held_out))
    return score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD_FROM).cast("int").alias("predicted"),
    )
