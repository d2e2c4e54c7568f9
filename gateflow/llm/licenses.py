"""Find licence notices in texts with a positional index of rare words.

The index holds one word of each known notice with its position there: the word of its key phrase that is rarest in the
corpus. Each occurrence in a text says where the notice would start, and the other words of the notice are compared at
the same relative positions. A notice counts if enough words agree and its key phrase stands in its place; as the phrase
must agree in full, its rarest word leads to every such place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow.llm.tables import let
from gateflow.sources.io import table_path

#: What separates words: ASCII other than letters and digits.
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that name a licence, wherever they stand.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Standard notices in lower-case words, with the key phrase that must agree in full.
NOTICES = {
    "agpl-3.0": ("under the terms of the gnu affero general public license as published by the free software foundation",
                 "gnu affero general public license"),
    "apache-2.0": ("licensed under the apache license version 2 0", "apache license version 2 0"),
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted provided that"
            " the following conditions are met", "source and binary forms"),
    "cc-by-nc-4.0": ("licensed under cc by nc 4 0", "cc by nc 4 0"),
    "cc0-1.0": ("to the extent possible under law the author has dedicated all copyright and related and neighboring"
                " rights to this software to the public domain worldwide", "public domain worldwide"),
    "gpl-3.0": ("this work is licensed under the gnu general public license version 3",
                "gnu general public license version 3"),
    "isc": ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby"
            " granted", "with or without fee"),
    "lgpl": ("under the terms of the gnu lesser general public license as published by the free software foundation",
             "gnu lesser general public license"),
    "mit-text": ("permission is hereby granted free of charge to any person obtaining a copy of this software and"
                 " associated documentation files", "hereby granted free of charge"),
    "mit": ("released under the mit license", "mit license"),
    "mpl-2.0": ("this source code form is subject to the terms of the mozilla public license v 2 0",
                "mozilla public license v 2 0"),
    "unlicense": ("this is free and unencumbered software released into the public domain", "free and unencumbered software"),
}
#: The share of a notice's words that must agree.
AGREE = 0.7


def licence_words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATOR), lambda w: w != "")


def rarity(docs: DataFrame, text_col: str = "text") -> dict[str, int]:
    """In how many documents each word of the notices occurs, over all documents; a few dozen counts."""
    vocabulary = sorted({w for notice, _ in NOTICES.values() for w in notice.split()})
    held = F.array_distinct(F.filter(licence_words(F.col(text_col)), lambda w: w.isin(vocabulary)))
    counts = docs.select(F.explode(held).alias("word")).groupBy("word").count().collect()
    return dict.fromkeys(vocabulary, 0) | {r["word"]: r["count"] for r in counts}


def _agreement(words: Column, start: Column, notice: list[str]) -> Column:
    """How many words of the notice stand at their places if it starts at ``start``."""
    return reduce(Column.__add__, [F.coalesce((F.get(words, start + i) == w).cast("int"), F.lit(0)) for i, w in enumerate(notice)])


def _places(words: Column, hits: Column, phrase: list[str]) -> Column:
    return F.filter(hits, lambda h: _agreement(words, h, phrase) == len(phrase))


def anchor(name: str, held: dict[str, int]) -> str:
    """The word of a notice's key phrase that the fewest documents hold."""
    return min(NOTICES[name][1].split(), key=lambda w: held[w])


def notice_score(words: Column, hits: Column, name: str, held: dict[str, int]) -> Column:
    """The best share of agreeing words over all places where the notice's key phrase stands, or 0."""
    notice, phrase = NOTICES[name][0].split(), NOTICES[name][1].split()
    at = next(i for i in range(len(notice)) if notice[i:i + len(phrase)] == phrase)
    rarest = anchor(name, held)
    own = F.filter(hits, lambda h: F.get(words, h) == rarest)
    found = F.transform(own, lambda h: h - (at + phrase.index(rarest)))

    def share(start: Column) -> Column:
        whole = _agreement(words, start + at, phrase) == len(phrase)
        return F.when(whole, _agreement(words, start, notice) / len(notice)).otherwise(0.0)

    return F.coalesce(F.array_max(F.transform(found, share)), F.lit(0.0))


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence phrases and notices of every row.

    Columns: the id, n_words, n_base (places of PHRASES), first_word and last_word (their first and last start, from 0),
    base_labels, labels (those of notices as well; both sorted and joined by commas) and score: the best notice's share
    of agreeing words, or 0.5 at least if a phrase stands. A null text is empty; without a find, the places are null and
    the labels empty. Repeated rows give repeated rows; other columns are not read.
    """
    held = rarity(docs, text_col)
    firsts = {p.split()[0] for p in PHRASES}
    anchors = {anchor(n, held) for n in NOTICES}

    def scan(words: Column) -> Column:
        places = F.array_compact(F.transform(words, lambda w, i: F.when(w.isin(sorted(firsts | anchors)), i)))

        def found(hits: Column) -> Column:
            based = {p: _places(words, hits, p.split()) for p in PHRASES}
            return F.struct(
                F.map_from_arrays(F.array(*map(F.lit, PHRASES.values())), F.array(*based.values())).alias("base"),
                F.when(F.size(hits) > 0, F.map_from_arrays(F.array(*map(F.lit, NOTICES)), F.array(
                    *(notice_score(words, hits, n, held) for n in NOTICES)))).alias("notices"))

        return F.struct(F.size(words).cast("long").alias("n_words"), let(places, found).alias("found"))

    rows = docs.select(F.col(id_col), let(licence_words(F.col(text_col)), scan).alias("x"))
    starts = F.flatten(F.map_values("x.found.base"))
    base = F.map_keys(F.map_filter("x.found.base", lambda _, v: F.size(v) > 0))
    notices = F.coalesce(F.map_keys(F.map_filter("x.found.notices", lambda _, v: v >= AGREE)), F.array().cast("array<string>"))
    best = F.coalesce(F.array_max(F.map_values("x.found.notices")), F.lit(0.0))
    return (rows.select(id_col, "x.n_words", starts.alias("starts"), base.alias("base"), notices.alias("notices"), best.alias("best"))
            .select(id_col, "n_words", F.size("starts").cast("long").alias("n_base"),
                    F.array_min("starts").cast("long").alias("first_word"), F.array_max("starts").cast("long").alias("last_word"),
                    F.array_join(F.array_sort("base"), ",").alias("base_labels"),
                    F.array_join(F.array_sort(F.array_union("base", "notices")), ",").alias("labels"),
                    F.when(F.size("base") > 0, F.greatest("best", F.lit(0.5))).otherwise(F.col("best")).alias("score")))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licences(spark.read.parquet(table_path(data_dir, "documents")))
