"""Find licence statements in documents with a trained passage classifier.

A sparse logistic regression over words and word pairs names the licence family of a
passage or calls it unknown, and a comparison with the family's notices confirms it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import new_work_path

UNKNOWN = "unknown"

# Notices by which texts state their licence.
NOTICES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
    ],
    "bsd-3-clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted.",
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
    ],
    "cc-by-4.0": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ],
    "cc-by-nc-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "cc-by-sa-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "gpl-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "Licensed under the GPL v3.",
    ],
    "mit": [
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
    ],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
    UNKNOWN: [
        "A valid driver's license is required to rent a car.",
        "The court ruled on the copyright claim in version two of the complaint.",
        "All rights reserved by the publisher.",
        "The restaurant lost its liquor license in March.",
        "The public library is free and open on the weekend.",
        "You may not use the source of this report without permission.",
        "She was granted a licence to teach by the state.",
        "The warranty covers parts and labour for two years.",
        "A general version of the work was released in 2004.",
        "The terms of the international agreement are subject to change.",
    ],
}
MIN_TEMPLATE_SHARE = 0.6
# Telling words of the notices, in lower case.  What is left of a notice without them is too
# little to be confirmed, so a passage that has none needs no look.
CUES = (
    r"licen|redistribut|permission|apache|mozilla|\bbsd\b|\bgpl\b|\bcc\W+by\b|\bthe\W+mit\b"
    r"|general\W+public|creative\W+commons|free\W+software|binary\W+forms|hereby\W+granted|use\W+this\W+file"
    r"|source\W+code\W+(?:form|is\W+governed)|without\W+modification|free\W+of\W+charge|obtaining\W+a\W+copy"
    r"|project\W+is\W+released|under\W+the\W+terms|subject\W+to\W+the\W+terms"
)
# Sentences end at a blank line, which has no letter or digit, or before a capital.
SENTENCE_ENDS = r"\n[^\p{L}\p{N}]*\n|\r[^\p{L}\p{N}\n]*\r|(?<=[.!?])\s+(?:[#*/;%>-]+\s+)?(?=\p{Lu})"
NOTICE_WORDS = max(len(notice.split()) for notices in NOTICES.values() for notice in notices)


def _tokens(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda x: x != "")


def _pairs(tokens: Column) -> Column:
    return F.array_distinct(F.transform(F.sequence(F.lit(0), F.greatest(F.size(tokens) - 2, F.lit(0))), lambda i: F.array_join(F.slice(tokens, i + 1, 2), " ")))


def _examples(spark: SparkSession) -> DataFrame:
    """Each notice whole and with every one of its words left out; every fourth variant is held out."""
    rows = []
    for label, (family, notices) in enumerate(NOTICES.items()):
        for notice in notices:
            words = notice.split()
            variants = [words] + [words[:i] + words[i + 1 :] for i in range(len(words))]
            rows += [(float(label), family, " ".join(v), n % 4 == 3) for n, v in enumerate(variants)]
    return spark.createDataFrame(rows, "label double, family string, passage string, held_out boolean").coalesce(1)


def _judge(model: PipelineModel, passages: DataFrame) -> DataFrame:
    """Add the likeliest family and its probability."""
    names = F.array(*map(F.lit, NOTICES))
    scored = model.transform(passages).withColumn("chances", vector_to_array("probability"))
    top = F.array_max("chances")
    return scored.select(*passages.columns, F.element_at(names, F.array_position("chances", top).cast("int")).alias("guess"), top.alias("probability"))


def train_classifier(spark: SparkSession) -> tuple[PipelineModel, float]:
    """Fit the classifier and find the probability below which a guess counts as unknown.

    That bound is the highest chance which held-out passages without a licence give to one.
    """
    stages = [
        RegexTokenizer(inputCol="passage", outputCol="words", pattern=r"[^\p{L}\p{N}]+"),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(inputCol="words", outputCol="word_counts", numFeatures=1 << 12, binary=True),
        HashingTF(inputCol="pairs", outputCol="pair_counts", numFeatures=1 << 13, binary=True),
        VectorAssembler(inputCols=["word_counts", "pair_counts"], outputCol="features"),
        LogisticRegression(regParam=0.001, maxIter=40),
    ]
    examples = _examples(spark).cache()
    model = Pipeline(stages=stages).fit(examples.filter("not held_out"))
    wrong = _judge(model, examples.filter("held_out")).filter((F.col("family") == UNKNOWN) & (F.col("guess") != UNKNOWN))
    bound = wrong.agg(F.max("probability")).first()[0]
    examples.unpersist()
    return model, max(0.5, bound or 0.0)


def _passages(text: Column) -> Column:
    """Every line of every sentence, with the word before it and the words after it in the sentence.

    As many words follow as the longest notice has, so a notice that wraps is whole in its first line and these.
    """

    def place(lines: Column) -> Column:
        rest = lambda i: F.regexp_replace(F.array_join(F.slice(lines, i + 2, NOTICE_WORDS), " "), r"\s+(?:[#*/;%>-]+\s+)?", " ")
        return F.transform(
            lines,
            lambda line, i: F.struct(
                line.alias("line"),
                F.substring_index(F.rtrim(F.coalesce(F.get(lines, i - 1), F.lit(""))), " ", -1).alias("before"),
                F.substring_index(F.ltrim(rest(i)), " ", NOTICE_WORDS).alias("after"),
            ),
        )

    return F.flatten(F.transform(F.transform(F.split(text, SENTENCE_ENDS), lambda sentence: F.split(sentence, r"[\r\n]+")), place))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence statements of all documents, one row per passage with a licence word.

    A passage is a line, or the part of a sentence in it.  A notice that wraps over lines is
    one passage too: its first line and up to as many words after it as the longest notice has.
    Later lines of it that have a licence word also count on their own.  Returns doc_id,
    passage_no (from 0), passage, family, probability and template_share, the share of the
    nearest notice's word pairs that the passage has.  The family is ``unknown`` when the
    classifier isn't sure enough or no notice confirms it.  Null and empty texts and texts
    without a licence word give no rows.  Equal passages are judged once, so a notice that
    millions of documents repeat costs little.
    """
    spark = docs.sparkSession
    work = new_work_path(spark, "licenses")
    has_cue = lambda text: F.lower(text).rlike(CUES)
    place = ["line", "before", "after"]
    found = docs.filter(has_cue(F.col("text"))).select("doc_id", F.posexplode(_passages(F.col("text"))).alias("passage_no", "place"))
    found = found.select("doc_id", "passage_no", "place.*")
    found.filter(has_cue(F.concat_ws(" ", "line", "after"))).write.parquet(f"{work}/passages")
    passages = spark.read.parquet(f"{work}/passages")

    model, least = train_classifier(spark)
    wrapped = F.struct(F.lit(True).alias("wraps"), F.concat_ws(" ", "line", "after").alias("passage"))
    alone = F.struct(F.lit(False).alias("wraps"), F.col("line").alias("passage"))
    readings = passages.select(place).distinct().select(*place, F.explode(F.when(F.col("after") == "", F.array(alone)).otherwise(F.array(alone, wrapped))).alias("reading"))
    judged = _judge(model, readings.select(*place, "reading.*").filter(has_cue(F.col("passage"))))
    notices = spark.createDataFrame([(f, n) for f, all_ in NOTICES.items() if f != UNKNOWN for n in all_], "guess string, notice string")
    template = _pairs(_tokens(F.col("notice")))
    common = lambda *texts: F.size(F.array_intersect(_pairs(_tokens(F.concat_ws(" ", *texts))), template))
    # A wrapped notice begins in this line if the line adds to it and the word before doesn't.
    begins = ~F.col("wraps") | (common("after") < F.col("common")) & (common("before", "passage") == F.col("common"))
    sure = (F.col("probability") >= least) & (F.col("share") >= MIN_TEMPLATE_SHARE) & begins
    statement = F.struct("passage", F.when(F.col("sure"), F.col("guess")).otherwise(UNKNOWN).alias("family"), "probability", F.col("share").alias("template_share"))
    confirmed = (
        judged.join(F.broadcast(notices), "guess", "left")
        .withColumn("common", common("passage"))
        .withColumn("share", F.coalesce(F.col("common") / F.size(template), F.lit(0.0)))
        .withColumn("sure", F.coalesce(sure, F.lit(False)))
        .filter("sure or not wraps")
        .groupBy(place)
        .agg(F.max_by(statement, F.struct("sure", ~F.col("wraps"), "share")).alias("statement"))
    )
    confirmed.write.parquet(f"{work}/judged")
    return passages.join(spark.read.parquet(f"{work}/judged"), place).select("doc_id", "passage_no", "statement.*")
