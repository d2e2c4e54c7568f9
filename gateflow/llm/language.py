"""Language identification with bit-sliced Bloom filters of n-grams.

One array of bit masks serves all languages: bit l of a slot belongs to the filter of language l. The masks in an
n-gram's slots, combined by AND, give all languages that contain it at once. A text's n-grams are counted per
language bit, corrected for the rate at which that language's filter is hit by chance, and the largest count decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from gateflow.llm.hashing import PIECE, mix
from gateflow.llm.tables import freed, sampled, saved
from gateflow.sources.io import run_dir, table_path

UNDETERMINED = "und"
#: Training documents that are used, about.
TRAINING_ROWS = 6000
SLOT_BITS = 20
SLOTS = 1 << SLOT_BITS
_letter = regex.compile(r"\p{L}")
#: Lower case, and every other ASCII character than a letter as a space.
_fold = np.array([c + 32 if 65 <= c < 91 else c if 97 <= c < 123 or c > 127 else 32 for c in range(256)], np.uint8)


def gram_slots(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Both slots of every run of four bytes of the folded text, with a space at either end; a long text comes in parts."""
    padded = b" " + text + b"   "
    for start in range(0, len(text) + 1, PIECE):
        codes = _fold[np.frombuffer(padded, np.uint8, min(PIECE + 3, len(padded) - start), start)].astype(np.uint64)
        h = mix((codes[:-3] | codes[1:-2] << np.uint64(8) | codes[2:-1] << np.uint64(16) | codes[3:] << np.uint64(24)) + np.uint64(1))
        yield (h & np.uint64(SLOTS - 1)).astype(np.int64), (h >> np.uint64(40) & np.uint64(SLOTS - 1)).astype(np.int64)


class LanguageFilters:
    """The filters of all languages: for each 64 of them, a mask per slot."""

    def __init__(self, names: list[str], masks: np.ndarray) -> None:
        self.names, self.masks = names, masks
        self.chance = np.array([(masks[i >> 6] >> np.uint64(i & 63) & np.uint64(1)).mean() ** 2 for i in range(len(names))])

    def predict(self, text: bytes | None) -> tuple[str, float]:
        """The language and its part of all languages' hits; ``und`` and 0 for a text without a letter."""
        if not text or not self.names or not _letter.search(text.decode("utf-8", "replace")):
            return UNDETERMINED, 0.0
        hits, n = np.zeros(len(self.names)), 0
        for first, second in gram_slots(text):
            found = [m[first] & m[second] for m in self.masks]
            n += len(first)
            hits += [np.count_nonzero(found[i >> 6] & np.uint64(1 << (i & 63))) for i in range(len(self.names))]
        hits = np.maximum(0, (hits - n * self.chance) / (1 - self.chance))
        best = int(hits.argmax())
        return self.names[best], float(hits[best] / hits.sum()) if hits.sum() else 0.0


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(lang, place, n): how often each language has n-grams with the same two slots, over a few MB of text at a time."""
    def table(lang: str, held: list[np.ndarray]) -> pd.DataFrame:
        places, counts = np.unique(np.concatenate(held), return_counts=True)
        return pd.DataFrame({"lang": lang, "place": places, "n": counts})

    for batch in freed(batches):
        for lang, texts in batch.groupby("lang")["text"]:
            held, size = [], 0
            for first, second in chain.from_iterable(map(gram_slots, texts)):
                held.append(first << SLOT_BITS | second)
                size += len(first)
                if size >= 2 * PIECE:
                    yield table(lang, held)
                    held, size = [], 0
            if held:
                yield table(lang, held)


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  rows: int = TRAINING_ROWS, common: float = 0.1) -> LanguageFilters:
    """Filters of any number of languages, from the whole texts of about ``rows`` labelled rows, the same ones each time.

    An n-gram belongs to a language if it occurs there twice, and at least ``common`` times as frequently as anywhere
    else. Filters can't tell n-grams with the same slots apart, so these are counted together. Spark counts them; only
    the masks, at most one per slot and 64 languages, reach the driver. Rows without a text or a language are left out.
    """
    spark = labelled.sparkSession
    known = labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    texts = sampled(known, id_col, rows).select(F.col(text_col).cast("binary").alias("text"), F.col(lang_col).alias("lang"))
    counts = saved(texts.mapInPandas(_counted, "lang string, place long, n long").groupBy("lang", "place").agg(F.sum("n").alias("n")),
                   run_dir(spark, "languages"), "counts")
    totals = sorted((r["lang"], r["total"]) for r in counts.groupBy("lang").agg(F.sum("n").alias("total")).collect())
    masks = np.zeros((-(-len(totals) // 64), SLOTS), np.uint64)
    if totals:
        languages = spark.createDataFrame([(name, i, total) for i, (name, total) in enumerate(totals)], "lang string, i int, total long")
        slot = F.explode(F.array(F.shiftright("place", SLOT_BITS), F.col("place").bitwiseAND(F.lit(SLOTS - 1))))
        found = (counts.filter("n > 1").join(F.broadcast(languages), "lang").withColumn("share", F.col("n") / F.col("total"))
                 .withColumn("most", F.max("share").over(Window.partitionBy("place"))).filter(F.col("share") >= common * F.col("most"))
                 .select(slot.alias("slot"), F.expr("i div 64").alias("word"), F.expr("shiftleft(1L, i % 64)").alias("bit"))
                 .groupBy("word", "slot").agg(F.bit_or("bit").alias("mask")).toPandas())
        masks[found["word"].to_numpy(np.int64), found["slot"].to_numpy(np.int64)] = found["mask"].to_numpy(np.int64).view(np.uint64)
    return LanguageFilters([name for name, _ in totals], masks)


def identify_languages(docs: DataFrame, filters: LanguageFilters, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) of each whole text; columns of these names are replaced.

    A null text, or one without a letter, is ``und`` with score 0; so is every text if no language was learned.
    Languages with equal hits go by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    @pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    rows = docs.select(F.struct("*").alias("row"), predict(F.col(text_col).cast("binary")).alias("found"))
    kept = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    return rows.select(*kept, "found.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document. A quarter of the documents, by hashed id, is held out from learning."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    filters = fit_languages(docs.filter(~held_out))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), filters).drop("text")
