"""A convolutional text classifier for toxicity, trained with numpy.

Words are hashed into a table of short vectors. Filters of one, two and three words slide over the whole text, the
largest response of each filter is kept, and a logistic layer weighs these. The decision threshold is calibrated for
each language, recognised from the text itself, and is built into the score: 0.5 is the threshold everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from gateflow.llm.hashing import word_hashes
from gateflow.llm.language import LanguageFilters, fit_languages, identify_languages
from gateflow.llm.tables import sampled
from gateflow.sources.io import table_path

#: Labelled documents that are used for training, about.
TRAINING_ROWS = 8000
BUCKETS, WIDTH, FILTERS, SPANS = 1 << 20, 6, 6, (1, 2, 3)
#: Words that are looked at together.
PART = 1 << 16
#: ASCII other than letters and digits separates words.
_plain = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def word_buckets(text: bytes | None) -> np.ndarray:
    return (word_hashes((text or b"").translate(_plain)) & np.uint64(BUCKETS - 1)).astype(np.int32)


class ToxicityModel:
    """Trained in ``__init__``; ``score`` needs nothing but a text."""

    def __init__(self, texts: list[np.ndarray], toxic: list[int], languages: list[str], filters: LanguageFilters,
                 rounds: int = 6, step: float = 0.05) -> None:
        """``texts`` are word buckets, ``toxic`` holds 0 or 1, ``languages`` what ``filters`` predict. Half of the texts show how strongly each word hints at a label, which is where its
        vector starts; the other half trains the network and sets the thresholds."""
        self.filters = filters
        self.shift: dict[str, float] = {}
        random = np.random.default_rng(7)
        label = np.array(toxic, float)
        words = [np.pad(t, (0, max(SPANS))) for t in texts]
        self.vectors = random.normal(0, 0.05, (BUCKETS, WIDTH)).astype(np.float32)
        self.vectors[:, 0] = self._hints(words[::2], label[::2])
        self.weights = {s: random.normal(0, 0.3, (s, WIDTH, FILTERS)).astype(np.float32) for s in SPANS}
        for w in self.weights.values():
            w[0, 0] = np.abs(w[0, 0]) + 0.5
        self.out = np.full(len(SPANS) * FILTERS, 0.3)
        self.bias = -1.0
        rate = min(0.5, max(0.01, label.mean())) if len(label) else 0.5
        speed = {"out": np.full(len(self.out), 1e-3), "bias": 1e-3, **{s: np.full(w.shape, 1e-3) for s, w in self.weights.items()}}
        for i in np.concatenate([random.permutation(np.arange(1, len(words), 2)) for _ in range(rounds)]) if len(words) > 1 else []:
            pooled, at = self._pooled(words[i])
            chance = 1 / (1 + np.exp(-(pooled @ self.out + self.bias)))
            error = (chance - label[i]) * (0.5 / rate if label[i] else 0.5 / (1 - rate))
            back = error * self.out
            for k, s in enumerate(SPANS):
                seen = self.vectors[words[i][at[k][None] + np.arange(s)[:, None]]]  # span, filter, width
                slope = seen.transpose(0, 2, 1) * back[k * FILTERS:(k + 1) * FILTERS]
                speed[s] += slope ** 2
                self.weights[s] -= (step * slope / np.sqrt(speed[s])).astype(np.float32)
                np.add.at(self.vectors, words[i][at[k]], (-0.01 * step * back[k * FILTERS:(k + 1) * FILTERS, None]
                                                          * self.weights[s][0].T).astype(np.float32))
            speed["out"] += (error * pooled) ** 2
            speed["bias"] += error ** 2
            self.out -= step * error * pooled / np.sqrt(speed["out"])
            self.bias -= step * error / np.sqrt(speed["bias"])
        self._calibrate(np.array(languages[1::2]), words[1::2], label[1::2])

    @staticmethod
    def _hints(words: list[np.ndarray], label: np.ndarray) -> np.ndarray:
        """By how many standard deviations a word is in more toxic documents than chance would have it, from -1 to 1."""
        held = np.zeros((2, BUCKETS))
        for w, x in zip(words, label):
            held[int(x), np.unique(w)] += 1
        expected = held.sum(0) * (label.mean() if len(label) else 0)
        return np.clip((held[1] - expected) / np.sqrt(expected + 1) / 5, -1, 1)

    def _pooled(self, words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The largest response of each filter, and where it starts."""
        best, places = [], []
        n = len(words) - max(SPANS)
        seen = self.vectors[words]
        for s, w in self.weights.items():
            response = sum(seen[j:j + max(1, n)] @ w[j] for j in range(s))
            at = response.argmax(0)
            places.append(at)
            best.append(response[at, np.arange(FILTERS)])
        return np.concatenate(best).astype(float), places

    def _logit(self, words: np.ndarray) -> float:
        """Of a whole text; its parts overlap by a span, and each filter's largest response in any of them counts."""
        best = [self._pooled(words[start:start + PART + max(SPANS)])[0] for start in range(0, max(1, len(words) - max(SPANS)), PART)]
        return float(np.max(best, axis=0) @ self.out + self.bias)

    def _calibrate(self, languages: np.ndarray, words: list[np.ndarray], label: np.ndarray) -> None:
        """The threshold with the best F1 value for all texts, and for each language with 20 toxic texts or more."""
        logits = np.array([self._logit(w) for w in words])

        def best(own: np.ndarray) -> float:
            order = np.argsort(-logits[own])
            hits, ranked = np.cumsum(label[own][order]), logits[own][order]
            f1 = 2 * hits / (np.arange(len(ranked)) + 1 + label[own].sum())
            k = int(f1.argmax())
            return float(ranked[k] + (ranked[k + 1] if k + 1 < len(ranked) else ranked[k] - 1)) / 2

        if label.sum():
            self.shift[""] = best(np.ones(len(label), bool))
            for name in set(languages):
                if label[languages == name].sum() >= 20:
                    self.shift[name] = best(languages == name)

    def score(self, text: bytes | None) -> float:
        """From 0 to 1, higher if toxic is likelier; 0.5 is the threshold. A text without words gets 0."""
        words = word_buckets(text)
        if not len(words):
            return 0.0
        language = self.filters.predict(text)[0]
        logit = self._logit(np.pad(words, (0, max(SPANS))))
        return float(1 / (1 + np.exp(np.clip(self.shift.get(language, self.shift.get("", 0.0)) - logit, -60, 60))))


def fit_toxicity(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 lang_col: str = "lang", rows: int = TRAINING_ROWS) -> ToxicityModel:
    """A model from about ``rows`` of the rows that have a text and a label, the same ones each time.

    Texts stay in Spark; the driver gets their words as numbers.
    """
    @pandas_udf("binary")
    def buckets(texts: pd.Series) -> pd.Series:
        return pd.Series([word_buckets(t).tobytes() for t in texts], dtype=object)

    known = labelled.filter(F.col(text_col).isNotNull() & F.col(label_col).isin(0, 1))
    filters = fit_languages(known, id_col, text_col, lang_col)
    some = sampled(known, id_col, rows).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("toxic"))
    found = (identify_languages(some, filters).select("id", "toxic", "lang_pred", buckets(F.col("text").cast("binary")).alias("words"))
             .orderBy("id", "words").toPandas())
    return ToxicityModel([np.frombuffer(w, np.int32) for w in found.words], list(found.toxic), list(found.lang_pred), filters)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", column: str = "score") -> DataFrame:
    """``docs`` with the score of each whole text in ``column``, which is replaced if there; null and blank texts get 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return docs.withColumn(column, score(F.col(text_col).cast("binary")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document. A fifth of the documents, by hashed id, is held out from learning."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", "lang")
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(docs.filter(~held_out).join(labels, "doc_id"))
    return (score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
