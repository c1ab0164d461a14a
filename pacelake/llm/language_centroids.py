"""Language identification by the nearest of several centroids per language.

A text is a TF-IDF vector of hashed byte trigrams, scaled to length 1.  Each language's training
vectors are clustered by cosine into a few centroids.  A text takes the language of the centroid with
the highest cosine, and is rejected when that cosine is closer to what texts of unknown languages
reach than to what the language's own texts do.  The former is found by leaving out one training
language after the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacelake.llm.samples import bounded_sample_of_each, fold
from pacelake.llm.word_arrays import mix, slices, text_bytes

#: Hashed trigrams, centroids per language, and training documents for each language.
HASHED, CENTROIDS, TRAINING_DOCUMENTS = 4096, 4, 1500
#: The rejection limit lies midway, by ratio, between the cosine that this share of every left-out language's texts
#: stays below and the one that all but OWN_REJECTED of the language's own texts reach.  It is never above the latter.
UNKNOWN_REJECTED, OWN_REJECTED = 0.95, 0.01
#: With a single language none can be left out: the limit is this share of what its own texts reach.
SINGLE_LANGUAGE = 0.25
#: Texts with fewer distinct trigrams reach lower cosines, by the square root of their number.
FULL_TRIGRAMS = 100
UNDETERMINED = "und"


_LETTER = np.zeros(256, bool)
_LETTER[0x61:0x7B] = _LETTER[0x80:] = True


def trigram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """For runs of whole texts, one row of hashed trigram counts per text.

    Letters are lower-cased, and everything between two words counts as one space.
    """
    data, offsets = text_bytes(pc.utf8_lower(texts))
    table = mix(np.arange(3 * 256, dtype=np.uint64)).reshape(3, 256) >> np.uint64(32)
    for lo, hi in slices(offsets):
        part, own = data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        letter = _LETTER[part]
        keep = letter.copy()
        keep[1:] |= letter[:-1]
        own = np.concatenate(([0], np.cumsum(keep)))[own]
        part = np.where(letter, part, 0x20)[keep]
        n = max(0, part.size - 2)
        bucket = (table[0][part[:n]] ^ table[1][part[1 : n + 1]] ^ table[2][part[2:]]).astype(np.int64) % HASHED
        of = np.repeat(np.arange(hi - lo), np.diff(own))
        inside = of[:n] == of[2:]
        yield np.bincount(of[:n][inside] * HASHED + bucket[inside], minlength=(hi - lo) * HASHED).reshape(-1, HASHED)


def _unit(rows: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, length, out=np.zeros_like(rows), where=length > 0)


def _reach(rows: np.ndarray) -> np.ndarray:
    """By how much a text's few trigrams lower its cosines."""
    return np.sqrt(np.clip((rows > 0).sum(axis=1) / FULL_TRIGRAMS, 1 / FULL_TRIGRAMS, 1))


@dataclass
class LanguageModel:
    """Fitted centroids: one row each, with its language and that language's rejection threshold for long texts."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    thresholds: np.ndarray

    def vectors(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Unit TF-IDF vectors, in runs of texts."""
        for counts in trigram_counts(texts):
            yield _unit(np.log1p(counts.astype(np.float32)) * self.idf)

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of each text's nearest centroid, the cosine to it, and whether that is too low."""
        best, cosine, rejected = [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0, bool)]
        for rows in self.vectors(texts):
            near = rows @ self.centroids.T
            best.append(near.argmax(axis=1))
            cosine.append(near.max(axis=1))
            rejected.append(cosine[-1] < self.thresholds[best[-1]] * _reach(rows))
        return np.concatenate(best), np.concatenate(cosine), np.concatenate(rejected)


def _cluster(rows: np.ndarray, k: int) -> np.ndarray:
    """Centroids of rows of length 1 by cosine, started from rows far from each other."""
    centres = rows[:1]
    while len(centres) < min(k, len(rows)):
        centres = np.vstack([centres, rows[(rows @ centres.T).max(axis=1).argmin()]])
    for _ in range(10):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = _unit(np.vstack([rows[nearest == i].sum(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)]))
    return centres


def fit_languages(texts: pa.Array, languages: list[str]) -> LanguageModel:
    """Fit centroids to labelled texts; without any, no text's language can be told, and none is rejected."""
    if not languages:
        nothing = np.zeros((1, HASHED), np.float32)
        return LanguageModel(nothing[0], nothing, [UNDETERMINED], np.array([0.0]))
    names, seen = np.array(languages), np.zeros(HASHED, np.int64)
    for counts in trigram_counts(texts):
        seen += (counts > 0).sum(axis=0)
    idf = np.log((1 + len(names)) / (1 + seen)).astype(np.float32) + np.float32(0.1)
    model = LanguageModel(idf, np.zeros((0, HASHED), np.float32), [], np.zeros(0))
    # One language's vectors at a time, which bounds the memory.
    groups = {name: texts.take(pa.array(np.flatnonzero(names == name))) for name in sorted(set(languages))}
    for name, own in groups.items():
        centres = _cluster(np.vstack(list(model.vectors(own))), CENTROIDS).astype(np.float32)
        model.centroids = np.vstack([model.centroids, centres])
        model.languages += [name] * len(centres)
    of, reached, unknown = np.array(model.languages), {}, []
    for name, own in groups.items():
        near = np.vstack([rows @ model.centroids.T / _reach(rows)[:, None] for rows in model.vectors(own)])
        reached[name] = float(np.quantile(near[:, of == name].max(axis=1), OWN_REJECTED))
        if len(groups) > 1:
            unknown.append(float(np.quantile(near[:, of != name].max(axis=1), UNKNOWN_REJECTED)))
    limits = {name: min(own, (own * max(unknown)) ** 0.5) if unknown else SINGLE_LANGUAGE * own for name, own in reached.items()}
    model.thresholds = np.array([limits[name] for name in model.languages])
    return model


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit a model to the rows that have a text and a language.

    Of each language all rows are taken, or about TRAINING_DOCUMENTS if it has more, so that rare ones are learned too.
    """
    labelled = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    rows = bounded_sample_of_each(labelled, id_col, lang_col, TRAINING_DOCUMENTS).select(
        F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang")
    )
    table = rows.toArrow()
    return fit_languages(pa.array(table["text"].to_pylist(), pa.string()), table["lang"].to_pylist())


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (cosine, 0 to 1) and ``lang_rejected`` to every document.

    A null text, or one without any letter, is ``und`` with score 0, and rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double, rejected: boolean>")
    def nearest(texts: pa.Array) -> pa.Array:
        model = shared.value
        best, cosine, rejected = model.predict(texts)
        return pa.StructArray.from_arrays(
            [
                pa.array(model.languages).take(pa.array(best)),
                pa.array(np.clip(cosine, 0, 1).astype(np.float64)),
                pa.array(rejected),
            ],
            names=["lang", "score", "rejected"],
        )

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    lettered = text.rlike(r"\p{L}")
    found = docs.select(*docs.columns, nearest(text).alias("_nearest"), lettered.alias("_lettered"))
    return found.select(
        *docs.columns,
        F.when(F.col("_lettered"), F.col("_nearest.lang")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("_lettered"), F.col("_nearest.score")).otherwise(0.0).alias("lang_score"),
        (~F.col("_lettered") | F.col("_nearest.rejected")).alias("lang_rejected"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 5) == 0
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), F.col("lang_rejected").alias("rejected")
    )
