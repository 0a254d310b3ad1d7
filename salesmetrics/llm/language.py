"""Language identification learnt from labelled documents.

A sparse multinomial logistic regression on TF-IDF weighted character n-grams
(one to three characters, hashed). The weights are fitted with
follow-the-regularised-leader steps under L1 and L2 penalties. A temperature
fitted on rows that the weights have not seen turns scores into probabilities.

Document frequencies cover every labelled row. The weights are fitted on the
driver from a bounded sample of about ``fit_rows`` rows a language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hashed n-gram features.
FEATURES = 1 << 14
UNKNOWN = "und"


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashed features of a text and how often each occurs."""
    c = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4") * np.uint32(2654435761)
    pairs = c[:-1] * np.uint32(31) + c[1:]
    triples = pairs[:-1] * np.uint32(31) + c[2:]
    hashes = np.concatenate([c, pairs + np.uint32(7), triples + np.uint32(13)])
    hashes = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(2246822519) >> np.uint32(18)
    counts = np.bincount(hashes, minlength=FEATURES)
    used = np.flatnonzero(counts)
    return used, counts[used]


@dataclass
class LanguageModel:
    """Languages, inverse document frequencies, weights by feature and language, and temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, used: np.ndarray, counts: np.ndarray) -> np.ndarray:
        x = (1 + np.log(counts)) * self.idf[used]
        return x / max(np.sqrt(x @ x), 1e-12)

    def probabilities(self, used: np.ndarray, x: np.ndarray) -> np.ndarray:
        s = x @ self.weights[used] / self.temperature
        e = np.exp(s - s.max())
        return e / e.sum()

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without letters or languages."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        used, counts = ngrams(text)
        p = self.probabilities(used, self.features(used, counts))
        return self.languages[int(p.argmax())], float(p.max())


def fit_weights(model: LanguageModel, rows: list[tuple[np.ndarray, np.ndarray, int]], epochs: int, alpha: float,
                l1: float, l2: float) -> None:
    """FTRL-proximal steps over ``rows`` (features, values, language), with an elastic-net penalty."""
    z, n = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for _ in range(epochs):
        for used, x, language in rows:
            zs, root = z[used], np.sqrt(n[used])
            w = np.where(np.abs(zs) > l1, (np.sign(zs) * l1 - zs) / ((1 + root) / alpha + l2), 0)
            s = x @ w
            e = np.exp(s - s.max())
            p = e / e.sum()
            p[language] -= 1
            g = np.outer(x, p)
            grown = n[used] + g * g
            z[used] += g - (np.sqrt(grown) - root) / alpha * w
            n[used] = grown
    model.weights = np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((1 + np.sqrt(n)) / alpha + l2), 0)


def fit_temperature(model: LanguageModel, rows: list[tuple[np.ndarray, np.ndarray, int]]) -> None:
    """The temperature of least log loss on rows that were not fitted."""
    scores = [(x @ model.weights[used], language) for used, x, language in rows]

    def loss(t: float) -> float:
        return sum(np.log(np.exp((s - s.max()) / t).sum()) - (s[k] - s.max()) / t for s, k in scores)

    if scores:
        model.temperature = float(min(np.geomspace(0.1, 10, 81), key=loss))


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Number of ``texts(text)``, and of those with each feature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(FEATURES + 1, np.int64), 0
        for b in batches:
            for text in b.column(0):
                seen[ngrams(text.as_py())[0]] += 1
                n += 1
        seen[-1] = n
        yield pa.record_batch([pa.array(range(FEATURES + 1), pa.int64()), pa.array(seen)], names=["feature", "docs"])

    out = np.zeros(FEATURES + 1, np.int64)
    for feature, docs in texts.mapInArrow(run, "feature long, docs long").groupBy("feature").agg(F.sum("docs")).collect():
        out[feature] = docs  # one row a feature, whatever the corpus
    return int(out[-1]), out[:-1]


def train(labelled: DataFrame, fit_rows: int = 600, epochs: int = 4, alpha: float = 1.0,
          l1: float = 0.002, l2: float = 0.01) -> LanguageModel:
    """Fit a model on ``labelled(text, lang)``; rows without a label or a letter are left out.

    Every label is learnt. Statistics cover all rows; the weights see about ``fit_rows`` different texts of each
    label, however often each is repeated. A fifth of those is kept back for the temperature.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("text", "lang")
    place = F.pmod(F.xxhash64("text", "lang"), F.lit(1 << 62))
    sizes = rows.select("lang", place.alias("place")).distinct().groupBy("lang").count().collect()  # one row a label
    names = sorted(r["lang"] for r in sizes)
    n, seen = document_frequencies(rows.select("text"))
    model = LanguageModel(names, np.log((1 + n) / (1 + seen)) + 1, np.zeros((FEATURES, len(names))))
    if not names:
        return model
    share = F.element_at(F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], fit_rows / r["count"])]), F.col("lang"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [ngrams(x.as_py()) for x in b.column(0)]
            yield pa.record_batch([pa.array([f.astype("<u2").tobytes() for f, _ in found], pa.binary()),
                                   pa.array([c.astype("<u4").tobytes() for _, c in found], pa.binary()), b.column(1), b.column(2)],
                                  names=["features", "counts", "lang", "place"])

    sample = rows.where(place < share * float(1 << 62)).select("text", "lang", place.alias("place")).dropDuplicates(["lang", "place"]).mapInArrow(
        run, "features binary, counts binary, lang string, place long").toArrow()
    sample = sorted(zip(*(c.to_pylist() for c in sample.columns), strict=True), key=lambda r: (r[3] * 7919 % 1000003, r[2], r[0]))
    fitted = []
    for features, counts, lang, _ in sample:
        used = np.frombuffer(features, "<u2").astype(np.int64)
        fitted.append((used, model.features(used, np.frombuffer(counts, "<u4")), names.index(lang)))
    fit_weights(model, [r for i, r in enumerate(fitted) if i % 5], epochs, alpha, l1, l2)
    fit_temperature(model, fitted[::5])
    return model


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, text_hash, lang_pred, score) for every row of ``docs``, repeated ones too; the prediction sees the text alone.

    Null texts and those without a letter are ``und`` with a score of 0.
    """
    known, key = docs.sparkSession.sparkContext.broadcast(model), docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [known.value.predict(x.as_py()) for x in b.column(2)]
            yield pa.record_batch([b.column(0), b.column(1), pa.array([x for x, _ in found], pa.string()),
                                   pa.array([x for _, x in found], pa.float64())], names=["doc_id", "text_hash", "lang_pred", "score"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        run, f"doc_id {key}, text_hash long, lang_pred string, score double")


def held_out() -> F.Column:
    """A third of all documents, by the checksum of their id, that training never sees."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def keep_known_language(docs: DataFrame, model: LanguageModel, least_score: float = 0.4) -> DataFrame:
    """The rows of ``docs`` whose text is in a learnt language with at least ``least_score`` probability.

    Null texts and those without a letter go; repeated rows stay or go together.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [known.value.predict(x.as_py()) for x in b.column("text")]
            yield b.filter(pa.array([lang != UNKNOWN and score >= least_score for lang, score in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def document_languages(spark, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the two thirds that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = predict(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
