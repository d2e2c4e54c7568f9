"""Secrets in texts: named assignments, access keys, hex strings, and tokens that look drawn at random.

A token's alphabet is inferred from its characters. Three tests then ask whether its symbols could be random draws: are
all symbols about equally frequent (chi-squared), do upper and lower halves of the alphabet alternate as often as they
should (runs), and are neighbours unrelated (serial correlation)? Random tokens have evenly spread probabilities, words and
paths have probabilities near 0. For each alphabet and length the corpus thus tells how many tokens above a threshold aren't
random, and the lowest threshold that keeps their share below a limit decides. Short tokens need a higher one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow.llm.tables import let
from gateflow.sources.io import table_path

ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
#: Least length of what is assigned.
ASSIGNED = 6
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
#: Alphabets by the characters of a token, the narrowest first; trailing = pads a token.
ALPHABETS = [(r"^[0-9]+$", "0123456789"), (r"^[0-9a-f]+$", "0123456789abcdef"), (r"^[0-9A-F]+$", "0123456789ABCDEF"),
             (r"^[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
             (r"^[A-Za-z0-9+/]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
             (r"^[A-Za-z0-9_-]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_")]
#: Lengths from which a token belongs to the next group.
LENGTHS = (20, 28, 40, 64, 128)
#: Probabilities are counted in this many equal steps.
STEPS = 64
#: At most this share of the tokens found may be something else than random.
FALSE_SHARE = 0.05


def spans(text: Column, pattern: str, kind: str, least: int = 0, group: int = 0) -> Column:
    """Matches from left to right as (start, kind number, end, token), in code points.

    ``split`` gives the lengths between matches. Matches whose ``group`` is shorter than ``least`` are dropped afterwards.
    """
    def placed(parts: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,kind:int,end:int,token:string>>").alias("found"))

        def add(state: Column, part: Column) -> Column:
            begin = state["at"] + F.length(part["gap"])
            end = begin + F.length(part["match"])
            span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"),
                            part["token"].alias("token"))
            keep = F.length(part["token"]) >= least
            return F.struct(end.alias("at"), F.when(keep, F.array_append(state["found"], span)).otherwise(state["found"]).alias("found"))

        return F.aggregate(parts, start, add, lambda state: state["found"])

    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    tokens = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    # The gap behind the last match has no match.
    parts = F.filter(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"), tokens.alias("token")),
                     lambda p: p["match"].isNotNull())
    return F.when(text.rlike(pattern), placed(parts)).otherwise(F.array())


def _normal_above(z: Column) -> Column:
    """Probability that a standard normal value lies above ``z``, by a logistic approximation (error below 0.0002)."""
    z = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def randomness(token: Column) -> Column:
    """(alphabet, group, probability): how likely random symbols of the token's alphabet are at least as uneven.

    The alphabet is null if none fits. The three tests' probabilities are combined by Fisher's method.
    """
    bare = F.rtrim(token, F.lit("="))
    alphabet = F.coalesce(*[F.when(token.rlike(pattern), F.lit(i)) for i, (pattern, _) in enumerate(ALPHABETS)])
    symbols = F.element_at(F.array(*[F.lit(a) for _, a in ALPHABETS]), alphabet + 1)

    def battery(x: Column, m: Column) -> Column:
        n, half = F.size(x).cast("double"), m / 2
        # Neighbours of the sorted codes are equal within a symbol: the sum of squared counts comes from their runs.
        squares = F.aggregate(F.array_sort(x), F.struct(F.lit(-1).alias("last"), F.lit(0).alias("run"), F.lit(0).alias("sum")),
                              lambda s, v: F.struct(v.alias("last"), F.when(s["last"] == v, s["run"] + 1).otherwise(1).alias("run"),
                                                    (s["sum"] + F.when(s["last"] == v, 2 * s["run"] + 1).otherwise(1)).alias("sum")),
                              lambda s: s["sum"].cast("double"))
        uneven = (squares * m / n - n - (m - 1)) / F.sqrt(2 * (m - 1) * (n - 1) / n)
        pairs = F.zip_with(F.slice(x, F.lit(1), F.size(x) - 1), F.slice(x, F.lit(2), F.size(x) - 1),
                           lambda a, b: F.struct(((a >= half) != (b >= half)).cast("double").alias("turn"),
                                                 ((a - (m - 1) / 2) * (b - (m - 1) / 2)).alias("product")))

        def total(name: str) -> Column:
            return F.aggregate(pairs, F.lit(0.0), lambda s, p: s + p[name])

        changes = (total("turn") - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
        related = total("product") / ((m * m - 1) / 12 * F.sqrt(n - 1))
        logs = -(F.log(_normal_above(uneven)) + F.log(2 * _normal_above(F.abs(changes))) + F.log(2 * _normal_above(F.abs(related))))
        return let(logs, lambda s: F.least(F.lit(1.0), F.exp(-s) * (1 + s + s * s / 2)))

    codes = F.transform(F.filter(F.split(bare, ""), lambda c: c != ""), lambda c: F.instr(symbols, c) - 1)
    group = sum((F.length(token) >= n).cast("int") for n in LENGTHS)
    return F.struct(alphabet.alias("alphabet"), group.alias("group"),
                    F.when(alphabet.isNotNull() & (F.length(bare) > 1), let(codes, lambda x: battery(x, F.length(symbols).cast("double"))))
                    .alias("probability"))


def thresholds(docs: DataFrame, text: str = "text") -> dict[tuple[int, int], float]:
    """For each alphabet and length group, the least probability at which a token counts as random.

    Random tokens are as frequent in every step of probability, so those above one half tell their number. A bounded table of
    counts reaches the Spark driver: steps x alphabets x length groups.
    """
    found = docs.select(F.explode(F.regexp_extract_all(F.col(text), F.lit(TOKEN), F.lit(0))).alias("token")).select(
        randomness(F.col("token")).alias("r")).filter("r.probability is not null")
    step = F.least(F.floor(F.col("r.probability") * STEPS), F.lit(STEPS - 1)).cast("int")
    counted: dict[tuple[int, int], list[int]] = {}
    for row in found.groupBy("r.alphabet", "r.group", step.alias("step")).count().collect():
        counted.setdefault((row["alphabet"], row["group"]), [0] * STEPS)[row["step"]] = row["count"]
    limits = {}
    for key, counts in counted.items():
        random_per_step = 2 * sum(counts[STEPS // 2:]) / STEPS
        for i in range(STEPS // 2):
            above = sum(counts[i:])
            if above and 1 - random_per_step * (STEPS - i) / above <= FALSE_SHARE:
                limits[key] = i / STEPS if i else 1 / (4 * STEPS)
                break
    return limits


def secret_spans(text: Column, limits: dict[tuple[int, int], float]) -> Column:
    """All spans of a text by start, then kind; random tokens that overlap a span of another kind are left out."""
    base = F.concat(spans(text, ASSIGN, "assign", ASSIGNED, 2), spans(text, ACCESS, "access"), spans(text, HEX, "hex"))
    if not limits:
        return F.array_sort(base)
    limit = F.create_map(*[F.lit(x) for (alphabet, group), p in limits.items() for x in (f"{alphabet} {group}", p)])

    def random(span: Column) -> Column:
        return let(randomness(span["token"]), lambda r: r["probability"] >= F.try_element_at(
            limit, F.concat_ws(" ", r["alphabet"], r["group"])))

    def both(known: Column) -> Column:
        fresh = F.filter(spans(text, TOKEN, "random"), lambda s: ~F.exists(
            known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
        return F.array_sort(F.concat(known, F.filter(fresh, random)))

    return let(base, both)


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: every span as (start, kind number, end, token).

    A null text has none. Repeated rows are scanned alike, though each counts for the thresholds; an empty table stays empty.
    """
    return docs.withColumn("secrets", secret_spans(F.coalesce(F.col(text), F.lit("")), thresholds(docs, text)))


def _listed(found: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: how many of each kind, a digest of those with a fixed form, and all spans."""
    found = scan(spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")).select("doc_id", "secrets")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] < KINDS.index("random"))
    return found.select("doc_id", *[count(k) for k in KINDS[:3]], F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
