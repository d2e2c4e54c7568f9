"""Quality rules: repetition within a document, and lines that many documents of one host share.

Lines are normalised (lower case, digits and white space as one space) and hashed. For every host, the documents
that hold a line are counted; a line above the limits is boilerplate and is removed, and a document that loses most
of its words this way is rejected. Copies of a document must not turn its lines into boilerplate, so each distinct text
counts once. Texts that differ at all count each: pages of one template are often near copies of each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow.llm.tables import SPACE, WORD, let, saved, words_of
from gateflow.sources.io import run_dir, table_path

WINDOW = 8
MIN_WORDS = 20
#: A line is boilerplate if more than this many distinct texts of its host hold it, and more than this share of its documents.
LINE_DOCS, LINE_SHARE = 10, 0.01
#: A document is depleted if boilerplate leaves fewer than MIN_WORDS words, or less than this share of them.
LEAST_LEFT = 0.3


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of eight words that occur twice or more in the array."""
    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(placed, lambda s: F.filter(s, lambda x, i: F.coalesce(
            (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"]),
            F.get(s, i - 1)["h"] == x["h"], F.get(s, i + 1)["h"] == x["h"], F.lit(False))))
        starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
        return F.aggregate(starts, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total")),
                           lambda a, i: F.struct(i.alias("last"), (a["total"] + F.least(F.lit(WINDOW), i - a["last"])).alias("total")),
                           lambda a: a["total"])

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(hashes) - (WINDOW - 1))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))

    found = let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.when(F.size(h) > WINDOW, let(
        windows(h), lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)))))
    return F.coalesce(found, F.lit(0)).cast("long")


def line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(F.regexp_replace(F.lower(line), r"[\x20\x09-\x0D0-9]+", " ")))


def _measures(text: Column) -> dict[str, Column]:
    solid = F.regexp_replace(text, SPACE, "")
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(WORD))
    return {
        "word_chars": F.length(solid).cast("long"),
        "n_symbols": (F.length(solid) - F.length(F.translate(solid, "#*$%&|<>", ""))).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "lines": F.transform(lines, lambda x: F.struct(line_hash(x).alias("line"), F.size(words_of(x)).alias("words"))),
    }


def quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Measures and verdict of every row.

    Columns: the id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, then n_left (words
    outside boilerplate), boilerplate (hashes of the lines to remove) and text_hash. A null or blank text has no words
    and fails. Rows without a host share one. Repeated rows are judged alike. An empty table gives an empty one. Other
    columns are not read.
    """
    folder = run_dir(docs.sparkSession, "quality")
    counted = let(words_of(F.col(text_col)), lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    rows = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                             F.col(host_col).alias("host"), F.xxhash64(text_col).alias("text_hash"),
                             counted.alias("counted"), *(c.alias(k) for k, c in _measures(F.coalesce(F.col(text_col), F.lit(""))).items())), folder, "measures")

    held = rows.select("host", "text_hash", F.explode(F.array_distinct("lines.line")).alias("line")).distinct()
    hosts = rows.groupBy(F.col("host").alias("of")).agg(F.count("*").alias("host_docs"))
    common = (held.groupBy("host", "line").agg(F.count("*").alias("docs")).filter(F.col("docs") > LINE_DOCS)
              .join(hosts, F.col("host").eqNullSafe(F.col("of"))).filter(F.col("docs") > LINE_SHARE * F.col("host_docs"))
              .select("of", F.col("line").alias("common")))
    removed = (rows.select("row", "host", F.explode("lines").alias("x"))
               .join(saved(common, folder, "boilerplate"), F.col("host").eqNullSafe(F.col("of")) & (F.col("x.line") == F.col("common")))
               .groupBy("row").agg(F.sum("x.words").alias("lost"), F.collect_set("common").alias("boilerplate")))

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("lost", F.lit(0))
    return (rows.join(removed, "row", "left")
            .select(F.col("id").alias(id_col), "counted.n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "counted.n_repeat_words", "lost", "boilerplate", "text_hash")
            .withColumn("base_failed", failed).withColumn("n_left", left)
            .withColumn("kept", ~failed & (left >= MIN_WORDS) & (left >= LEAST_LEFT * F.col("n_words")))
            .select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                    "n_left", "boilerplate", "text_hash"))


def cleaned_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that the rules keep, with boilerplate lines removed from their texts."""
    verdicts = (quality_rules(docs, id_col, text_col, host_col).filter("kept")
                .select(F.col(id_col).alias("id"), "text_hash", "boilerplate").dropDuplicates(["id", "text_hash"]))
    rest = F.array_join(F.filter(F.split(text_col, "\n", -1), lambda x: ~F.array_contains("boilerplate", line_hash(x))), "\n")
    text = F.when(F.col("boilerplate").isNull(), F.col(text_col)).otherwise(rest)
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("own_id"), F.xxhash64(text_col).alias("own_hash"))
    kept = rows.join(verdicts, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("text_hash")))
    fields = [F.col(f"row.`{c}`") for c in docs.columns]
    return kept.select("boilerplate", F.col("row")).select("boilerplate", *fields).withColumn(text_col, text).select(docs.columns)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document; its source is its host."""
    return quality_rules(spark.read.parquet(table_path(data_dir, "documents"))).drop("boilerplate", "text_hash")
