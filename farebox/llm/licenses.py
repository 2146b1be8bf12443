"""Licence notices in documents, by a trained paragraph classifier.

A multinomial logistic regression on words and word pairs tells licence families and an
``unknown`` class apart.  Its features are those that notices are made of.  It is trained on
the notices below, each alone and beside words of the corpus, against every paragraph of the
corpus that holds none; paragraphs with equal features are one weighted example.  The
probability from which a paragraph is believed to hold a licence is calibrated on all of them
too.  A predicted family must then be confirmed: the paragraph has to hold most of
the n-grams of one of the family's templates.  A notice of several licences names each.

Paragraphs are lines.  Long ones are read in overlapping windows, so the words around a
notice cannot outvote it.  Each paragraph reports its best notice of every family found
there.  Null and empty texts have no notices; notices in repeated paragraphs are reported
once for each.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.tables import read, text_or_empty

#: Licence families with the wording of their public notices.
TEMPLATES = {
    "apache": [
        "the apache license",
        "licensed under the apache license version 2.0",
        "you may not use this file except in compliance with the license",
        "spdx license identifier apache 2.0",
    ],
    "mit": [
        "the mit license",
        "released under the mit license",
        "licensed under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
        "spdx license identifier mit",
    ],
    "bsd": [
        "licensed under the bsd 3 clause license",
        "redistribution and use in source and binary forms with or without modification are permitted",
        "spdx license identifier bsd 3 clause",
    ],
    "gpl": [
        "licensed under the gnu general public license",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
        "licensed under the gpl v3",
        "spdx license identifier gpl 3.0",
    ],
    "lgpl": [
        "licensed under the gnu lesser general public license",
        "licensed under the lgpl v3",
        "spdx license identifier lgpl 3.0",
    ],
    "agpl": [
        "licensed under the gnu affero general public license",
        "licensed under the agpl v3",
        "spdx license identifier agpl 3.0",
    ],
    "mpl": [
        "this source code form is subject to the terms of the mozilla public license",
        "licensed under the mozilla public license version 2.0",
    ],
    "cc-by": ["licensed under cc by 4.0", "licensed under a creative commons attribution 4.0 international license"],
    "cc-by-sa": ["licensed under cc by sa 4.0", "licensed under a creative commons attribution sharealike 4.0 international license"],
    "cc-by-nc": ["licensed under cc by nc 4.0", "licensed under a creative commons attribution noncommercial 4.0 international license"],
    "cc-by-nd": ["licensed under cc by nd 4.0", "licensed under a creative commons attribution noderivatives 4.0 international license"],
    "cc-by-nc-sa": ["licensed under cc by nc sa 4.0", "licensed under a creative commons attribution noncommercial sharealike 4.0 international license"],
    "cc-by-nc-nd": ["licensed under cc by nc nd 4.0", "licensed under a creative commons attribution noncommercial noderivatives 4.0 international license"],
    "public domain": ["dedicated to the public domain under cc0 1.0", "this work is in the public domain"],
    "proprietary": ["all rights reserved", "confidential and proprietary no part may be reproduced without permission"],
}

#: Words that are judged together, and from one window to the next; the longest template fits into what they share.
WINDOW = 40
STEP = 16
#: Words of notices that any text has; n-grams of nothing else are no features.
COMMON = frozenset("a all and any are be by can except in is it may no not of or the this to under use with without you".split())
#: Windows without a notice that may pass as a licence before templates are compared.
FALSE_SHARE = 0.005
#: Share of the chance of any licence that a family must have to be named beside others.
NAMED = 0.01
#: Share of a template's n-grams that a notice must hold.
CONFIRMED = 0.75


def words(paragraph: Column) -> Column:
    """Words in lower case; punctuation parts words, but not numbers."""
    plain = F.regexp_replace(F.lower(paragraph), r"[^\p{L}\p{N}.]+|\.(?!\p{N})", " ")
    return F.split(F.trim(plain), " +")


def ngrams(found: Column) -> Column:
    """Words and word pairs."""
    pairs = F.zip_with(found, F.slice(found, 2, F.greatest(F.size(found) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(found, F.filter(pairs, lambda pair: F.contains(pair, F.lit(" "))))


def paragraphs(documents: DataFrame) -> DataFrame:
    """``doc_id, line, paragraph`` of every line that holds a word."""
    return documents.select("doc_id", F.posexplode(F.split(text_or_empty(), "\n")).alias("line", "paragraph")).where(
        F.col("paragraph").rlike(r"\p{L}")
    )


def windows(lines: DataFrame) -> DataFrame:
    """``doc_id, line, row, start, words``: every stretch of ``WINDOW`` words; ``row`` tells repeated lines apart."""
    split = lines.select("doc_id", "line", F.monotonically_increasing_id().alias("row"), words(F.col("paragraph")).alias("all"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("all") - WINDOW + STEP - 1, F.lit(0)), F.lit(STEP))
    return split.select("doc_id", "line", "row", "all", F.explode(starts).alias("start")).select(
        "doc_id", "line", "row", "start", F.slice("all", F.col("start") + 1, WINDOW).alias("words")
    )


def _template_ngrams(template: str) -> set[str]:
    found = template.split()
    return {*found, *map(" ".join, zip(found, found[1:], strict=False))}


def _mistaken_for(family: str) -> list[str]:
    """Families whose notices, or parts of them, also pass as one of this family."""
    return [
        other for other, notices in TEMPLATES.items() if other != family and any(
            len(_template_ngrams(t) & _template_ngrams(n)) >= CONFIRMED * len(_template_ngrams(t))
            for t in TEMPLATES[family] for n in notices
        )
    ]


def _best_of_each(found: DataFrame) -> DataFrame:
    """The best window of each family in a line, without windows that cut a notice of another family."""
    clashes = F.lit([f"{family}>{other}" for family in TEMPLATES for other in _mistaken_for(family)])
    cut = lambda own, all_: F.exists(all_, lambda other: (
        (F.abs(other["start"] - own["start"]) < WINDOW) & (other["similarity"] > own["similarity"])
        & F.array_contains(clashes, F.concat_ws(">", own["family"], other["family"]))
    ))
    return (
        found.groupBy("doc_id", "line", "row").agg(F.collect_list(F.struct("family", "probability", "similarity", "start")).alias("all"))
        .select("doc_id", "line", "row", F.explode(F.filter("all", lambda own: ~cut(own, F.col("all")))).alias("own"))
        .groupBy("doc_id", "line", "row", "own.family").agg(F.max(F.struct("own.similarity", "own.probability")).alias("best"))
        .select("doc_id", "line", "family", "best.probability", "best.similarity")
    )


def _held(template: str, grams: Column) -> Column:
    """The share of a template's n-grams that ``grams`` holds."""
    wanted = sorted(_template_ngrams(template))
    return F.size(F.array_intersect(grams, F.lit(wanted))) / len(wanted)


def _tells(gram: str) -> bool:
    return not COMMON.issuperset(gram.split())


VOCABULARY = sorted({gram for family in TEMPLATES.values() for t in family for gram in _template_ngrams(t) if _tells(gram)})
#: No notice is confirmed with fewer features.
FEWEST = min(
    math.ceil(CONFIRMED * len(grams)) - sum(not _tells(gram) for gram in grams)
    for family in TEMPLATES.values() for grams in map(_template_ngrams, family)
)


def features(found: Column) -> Column:
    """The distinct words and word pairs that notices are made of, in order."""
    telling = [gram for gram in VOCABULARY if " " not in gram]
    pairs = F.zip_with(found, F.slice(found, 2, WINDOW), lambda a, b: F.when(a.isin(telling) | b.isin(telling), F.concat(a, F.lit(" "), b)))
    known = F.filter(F.concat(found, pairs), lambda gram: gram.isin(VOCABULARY))
    return F.when(F.exists(found, lambda word: word.isin(telling)), F.array_sort(F.array_distinct(known))).otherwise(F.array().cast("array<string>"))


def windows_without_notice(read_in: DataFrame) -> DataFrame:
    """``features, windows``: how many of all windows that hold no notice have these features."""
    grams = ngrams(F.col("words"))
    notice = F.greatest(*(_held(t, grams) for family in TEMPLATES.values() for t in family)) >= CONFIRMED
    return (
        read_in.select("words", features(F.col("words")).alias("features"))
        .where(F.when(F.size("features") >= FEWEST, ~notice).otherwise(True))
        .groupBy("features").agg(F.count(F.lit(1)).alias("windows"))
    )


def find_licenses(documents: DataFrame) -> DataFrame:
    """``doc_id, line, family, probability, similarity`` of every confirmed notice."""
    spark = documents.sparkSession
    vectors = CountVectorizerModel.from_vocabulary(VOCABULARY, inputCol="features", outputCol="vector").setBinary(True)
    read_in = windows(paragraphs(documents))
    # A window without any feature stands for corpora of nothing but notices.
    nothing = spark.createDataFrame([([], 1)], "features array<string>, windows long")
    others = windows_without_notice(read_in).union(nothing).checkpoint()
    total = others.agg(F.sum("windows")).first()[0]
    notices = [(t, float(k)) for k, family in enumerate(TEMPLATES.values()) for t in family]
    alone = spark.createDataFrame(notices, "notice string, label double").coalesce(1).select(
        features(words(F.col("notice"))).alias("features"), "label", F.lit(1.0).alias("weight")
    )
    around = others.select(F.explode("features").alias("gram"), "windows").groupBy("gram").agg((F.sum("windows") / total).alias("weight"))
    beside = alone.drop("weight").join(F.broadcast(around)).select(F.array_union("features", F.array("gram")).alias("features"), "label", "weight")
    # All other windows together weigh as much as the notices.
    against = others.select("features", F.lit(float(len(TEMPLATES))).alias("label"), (F.col("windows") * (len(notices) / total)).alias("weight"))
    model = LogisticRegression(featuresCol="vector", weightCol="weight", maxIter=40, regParam=1e-3, family="multinomial").fit(
        vectors.transform(alone.union(beside).union(against))
    )

    def scored(rows: DataFrame) -> DataFrame:
        chances = vector_to_array("probability")
        return model.transform(vectors.transform(rows)).withColumn("chances", chances).withColumn("licensed", 1 - F.element_at("chances", -1))

    level = scored(others).agg(F.percentile(F.round("licensed", 4), 1 - FALSE_SHARE, F.col("windows"))).first()[0]
    level = min(max(level, 0.2), 0.9)
    families = F.array(*(
        F.struct(F.lit(family).alias("family"), F.get("chances", k).alias("probability"), F.greatest(F.lit(0.0), *(_held(t, F.col("grams")) for t in family_notices)).alias("similarity"))
        for k, (family, family_notices) in enumerate(TEMPLATES.items())
    ))
    found = (
        scored(read_in.withColumn("features", features(F.col("words"))).where(F.size("features") >= FEWEST))
        .withColumn("grams", ngrams(F.col("words")))
        .where(F.col("licensed") >= level)
        .select("doc_id", "line", "row", "start", "licensed", F.inline(families))
        .where((F.col("similarity") >= CONFIRMED) & (F.col("probability") >= NAMED * F.col("licensed")))
    )
    return _best_of_each(found)


def find_licenses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return find_licenses(read(spark, data_dir, "documents"))
