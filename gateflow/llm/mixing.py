"""Mix sources to target weights by nested hash thresholds.

Every document has a fixed hash. A source's budget takes whole passes over all its documents, and one more copy of
those whose hash is below the source's threshold, so a larger budget always contains a smaller one. Thresholds come
from histograms: words are summed by source and hash bucket, and only the bucket in which a budget runs out is
summed again, more finely. No document is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gateflow.llm.tables import saved, words_of
from gateflow.sources.io import run_dir, table_path

HASH_BITS, LEVEL_BITS = 60, 12


def document_hash(id_col: str, text_col: str) -> Column:
    return F.pmod(F.xxhash64(id_col, text_col), F.lit(1 << HASH_BITS))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """(source, source_size, target): shares of all words by weight, none above ``most`` times its source's size.

    Weights repeat over the sources in code-point order, null last. What a full source leaves goes to the others by
    weight: all below their limit end at one level of words per unit of weight. The table has a row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    before = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = ((F.sum("source_size").over(everything) - before)
             / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
            .withColumn("limit", most * F.col("source_size")).withColumn("full_at", F.col("limit") / F.col("weight"))
            .withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size",
                    F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def source_thresholds(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                      weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes, and a row per source: its target, whole ``passes`` and the ``below`` threshold.

    A document of the source is taken ``passes`` times, and once more if its hash is less than ``below``.
    """
    folder = run_dir(docs.sparkSession, "mixing")
    sizes = saved(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                              F.size(words_of(F.col(text_col))).cast("long").alias("size"),
                              document_hash(id_col, text_col).alias("hash")), folder, "sizes")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = saved(source_targets(sizes, weights, most).withColumn("passes", passes), folder, "targets")

    edge = targets.select("source", F.lit(0).cast("long").alias("bucket"),
                          (F.col("target") - F.col("passes") * F.col("source_size")).alias("need"))
    shift = HASH_BITS
    while True:
        finer = shift - LEVEL_BITS
        inside = sizes.alias("s").join(edge.alias("e"), F.col("s.source").eqNullSafe(F.col("e.source"))
                                       & (F.shiftright("s.hash", shift) == F.col("e.bucket")))
        sums = (inside.groupBy("s.source", F.shiftright("s.hash", finer).alias("bucket"))
                .agg(F.sum("size").alias("words"), F.first("need").alias("need"), F.min("hash").alias("first"),
                     F.max("hash").alias("last")))
        taken = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
        edge = saved(sums.withColumn("need", F.col("need") - taken).filter("need >= 0 and need < words"),
                     folder, f"edge-{finer}")
        shift = finer
        if not shift or edge.filter("first < last").isEmpty():
            break
    # What is left at the edge is one hash value: take it if that brings the source nearer to its target.
    edge = edge.select(F.col("source").alias("at"), (F.col("first") + (2 * F.col("need") >= F.col("words")).cast("long")).alias("below"))
    plan = targets.join(edge, F.col("source").eqNullSafe(F.col("at")), "left").drop("at").fillna(0, ["below"])
    return sizes, saved(plan, folder, "plan")


def copies() -> Column:
    """How often the mix takes a row that has its ``hash`` and its source's plan."""
    return F.col("passes") + (F.col("hash") < F.col("below")).cast("long")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """(id, size, source_size, target, taken) of every row; ``taken`` counts its words as often as the mix repeats it.

    A null text has no words. Rows without a source form a source of their own. Rows equal in id and text are taken
    alike. No row is taken more than ``most`` times. An empty table gives an empty one. Other columns are not read.
    """
    sizes, plan = source_thresholds(docs, id_col, text_col, source_col, weights, most)
    return (sizes.alias("s").join(plan.alias("p"), F.col("s.source").eqNullSafe(F.col("p.source")))
            .select(F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * copies()).alias("taken")))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it."""
    _, plan = source_thresholds(docs, id_col, text_col, source_col, weights, most)
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("at"), document_hash(id_col, text_col).alias("hash"))
    return (rows.join(plan, F.col("at").eqNullSafe(F.col("source"))).filter(copies() > 0)
            .select("row", F.explode(F.sequence(F.lit(1).cast("long"), copies()))).select("row.*"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of each document: source weights 1, 2, 3 repeating, three passes at most."""
    return mix_sources(spark.read.parquet(table_path(data_dir, "documents")))
