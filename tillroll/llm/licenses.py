"""Licence notices in texts, by MinHash over overlapping windows.

Texts are cut into word pairs, and pairs that no notice has are dropped, since
they can't add to a match. Windows overlap so far that every notice lies wholly
in one of them. Minima of several hashes over a window's pairs are looked up
among those of the notices; what share of a notice's pairs the window holds then
decides. All of it is DataFrame operations.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Usual names of licences besides their SPDX identifiers, and the passages that
#: tell their standard notices and full texts. ``GPL``, ``LGPL``, ``AGPL`` and
#: ``BSD`` stand for notices that don't say which version or kind they mean.
_NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License", "Apache 2 License"],
    "BSD": ["BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "CC0-1.0": ["CC0", "CC0 1.0", "Creative Commons Zero", "Creative Commons CC0"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License", "Expat License"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
}
_PASSAGES = {
    "Apache-2.0": ["Apache License Version 2.0, January 2004"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"],
    "BSD-2-Clause": ["materials provided with the distribution. This software is provided by"],
    "BSD-3-Clause": ["nor the names of its contributors may be used to endorse or promote products derived from this software"],
    "CC0-1.0": ["Creative Commons Legal Code CC0 1.0 Universal", "CC0 1.0 Universal (CC0 1.0) Public Domain Dedication"],
    "ISC": ["Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "MPL-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0 1. Definitions"],
}
for _kind, _title in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                      "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                      "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    for _v, _form in {"4.0": "International", "3.0": "Unported"}.items():
        _NAMES[f"CC-{_kind}-{_v}"] = []
        _PASSAGES[f"CC-{_kind}-{_v}"] = [f"Creative Commons {_title} {_v}", f"{_title} {_v} {_form}"]
for _kind, _title, _versions in (("GPL", "General", ("2.0", "3.0")), ("LGPL", "Lesser General", ("2.1", "3.0")),
                                 ("AGPL", "Affero General", ("3.0",))):
    _full = f"GNU {_title} Public License"
    _NAMES[_kind] = [_full, f"GNU {_kind}"]
    _PASSAGES[_kind] = [f"terms of the {_full}"]
    for _v in _versions:
        _short = _v.removesuffix(".0")
        _NAMES[f"{_kind}-{_v}"] = [f"{_kind}v{_short}", f"{_kind} v{_short}", f"{_kind} version {_short}", f"{_kind} {_short}"]
        _PASSAGES[f"{_kind}-{_v}"] = [
            f"{_full}, version {_short}", f"{_full} v{_short}", f"{_full} {_v}", f"version {_short} of the {_full}",
            f"{_full} as published by the Free Software Foundation, either version {_short}",
            f"{_full} as published by the Free Software Foundation, version {_short}"]

#: Notices by SPDX identifier, as authors write them into texts.
NOTICES = {name: [*_PASSAGES[name], f"License: {name}", f"License-Identifier: {name}", f"under {name}",
                  *(f"{lead} {n}" for n in dict.fromkeys([f"{name} License", *names]) for lead in ("under", "under the"))]
           for name, names in _NAMES.items()}
#: Bands of one minimum each: a window meets a notice that makes up a fifth of
#: their pairs with a probability of 0.99998.
BANDS = 48


_BETWEEN = r"[^a-z0-9\x{80}-\x{10ffff}]+"


def _pairs(texts: DataFrame, words: list[str]) -> DataFrame:
    """The consecutive words of each text that are both among ``words``: ``at``,
    the place of the first one from 1, ``pair``, their hash, and ``number``,
    whether the second one is a number, besides the other columns."""
    other = [c for c in texts.columns if c != "text"]
    # Cut once, in a step of its own, since the words are used several times.
    own = texts.select(*other, F.split(F.lower("text"), _BETWEEN).alias("words"))
    size = F.greatest(F.size("words"), F.lit(0))
    zipped = F.arrays_zip(F.sequence(F.lit(1), F.greatest(size, F.lit(1))).alias("at"), F.col("words").alias("a"),
                          F.slice("words", 2, size).alias("b"))
    both = F.filter(zipped, lambda p: p["a"].isin(words) & p["b"].isin(words))
    return own.select(*other, F.inline(both)).select(
        *other, "at", F.xxhash64("a", "b").alias("pair"), F.col("b").rlike("^[0-9]+$").alias("number"))


def _minima() -> list[Column]:
    return [F.min(F.xxhash64("pair", F.lit(k))).alias(f"m{k}") for k in range(BANDS)]


def _bands() -> Column:
    return F.inline(F.array(*[F.struct(F.lit(k).alias("band"), F.col(f"m{k}").alias("least")) for k in range(BANDS)]))


def find_licenses(docs: DataFrame, notices: dict[str, list[str]] | None = None, containment: float = 0.9,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document and licence found in it: the id, ``license``,
    ``containment`` (the greatest share of one notice's word pairs) and
    ``first_word`` (where the first match begins, in words from 1).

    Documents without a notice, null and empty texts give no row. Rows that
    share an id, or have none, are searched as one document. Notices need two
    words at least; a licence with several is found by any of them. A notice
    counts with ``containment`` of its pairs or more, in a stretch at most a
    quarter longer than itself: short ones must be complete, and a notice's numbers, which
    tell versions apart, must all be there. A licence such as ``GPL`` is left out where one that says more, such as ``GPL-2.0``, is found.
    """
    spark = docs.sparkSession
    given = [(name, text.strip(string.punctuation + string.whitespace))
             for name, texts in (notices or NOTICES).items() for text in texts]
    words = sorted({w for _, t in given for w in re.split(r"[^a-z0-9\x80-\U0010ffff]+", t.lower())})
    listed = F.array(*[F.struct(F.lit(i).alias("notice"), F.lit(n).alias("license"), F.lit(t).alias("text"))
                       for i, (n, t) in enumerate(given)])
    templates = _pairs(spark.range(1).select(F.inline(listed)), words)
    reach = F.floor(F.max("at") * 1.25)  # from the first pair to the last, with words put between
    by_notice = templates.groupBy("notice", "license").agg(
        F.collect_set("pair").alias("wanted"), F.collect_set(F.when(F.col("number"), F.col("pair"))).alias("numbers"),
        reach.alias("reach"), *_minima())
    longest = templates.agg(reach).first()[0] + 1

    # The notices are an argument in the caller's code, so their tables are small.
    known = F.broadcast(templates.select("pair").distinct())
    pairs = _pairs(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), words).join(known, "pair")
    block = F.floor(F.col("at") / longest)
    windows = (pairs.withColumn("window", F.explode(F.array(block, block - 1)))
               .groupBy("id", "window").agg(F.collect_set(F.struct("at", "pair")).alias("found"), *_minima()))
    met = (windows.select("id", "window", "found", _bands())
           .join(F.broadcast(by_notice.select("notice", "license", "wanted", "numbers", "reach", _bands())), ["band", "least"])
           .dropDuplicates(["id", "window", "notice"]))
    shared = F.filter("found", lambda f: F.array_contains("wanted", f["pair"]))
    near = lambda f: F.filter("shared", lambda g: (g["at"] >= f["at"]) & (g["at"] < f["at"] + F.col("reach")))
    close = lambda f: F.array_distinct(F.transform(near(f), lambda g: g["pair"]))
    held = lambda f: F.when(F.size(F.array_except("numbers", close(f))) == 0, F.size(close(f)) / F.size("wanted")).otherwise(0.0)
    # The greatest share, and the first place that has it.
    best = F.array_max(F.transform("shared", lambda f: F.struct(held(f).alias("share"), (-f["at"]).alias("back"))))
    found = (met.select("id", "license", "wanted", "numbers", "reach", shared.alias("shared"))
             .filter(F.size("shared") >= containment * F.size("wanted")).select("id", "license", best.alias("best"))
             .filter(F.col("best.share") >= containment).groupBy("id", "license")
             .agg(F.max("best.share").alias("containment"), F.min(-F.col("best.back")).cast("long").alias("first_word")))
    others = F.collect_set("license").over(Window.partitionBy("id"))
    return (found.withColumn("others", others)
            .filter(~F.exists("others", lambda o: o.startswith(F.concat("license", F.lit("-")))))
            .drop("others").withColumnRenamed("id", id_column))


def run_find_licenses(spark, tables_dir: str) -> DataFrame:
    """The licence notices in all documents."""
    return find_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
