"""Recognise licence statements by their sentences.

Texts are cut into sentences, each sentence is normalised to lower-case words, and known
licence sentences are replaced by their identifiers. A licence is recognised when the
identifiers of one of its rules follow each other in a text. Everything is one projection over
the scan: no shuffle, no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowrank.sources.tables import read_table

#: Known licence sentences, normalised: identifier -> sentence. They are cut as ``SENTENCE_END``
#: cuts the original notices: the colon in the notice of GPL 3 parts it in two.
SENTENCES = {
    "mit-name": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software "
                 "and associated documentation files the software to deal in the software without restriction "
                 "including without limitation the rights to use copy modify merge publish distribute sublicense "
                 "and or sell copies of the software and to permit persons to whom the software is furnished to do "
                 "so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the software",
    "apache-2-name": "licensed under the apache license version 2 0",
    "apache-2-header": "licensed under the apache license version 2 0 the license",
    "apache-2-comply": "you may not use this file except in compliance with the license",
    "apache-2-notice": "licensed under the apache license version 2 0 the license you may not use this file except in "
                       "compliance with the license",
    "apache-2-asf": "the asf licenses this file to you under the apache license version 2 0 the license you may not "
                    "use this file except in compliance with the license",
    "gpl-3-name": "this work is licensed under the gnu general public license version 3",
    "gpl-program": "this program is free software",
    "gpl-3-terms": "you can redistribute it and or modify it under the terms of the gnu general public license as "
                   "published by the free software foundation either version 3 of the license or at your option any "
                   "later version",
    "gpl-2-terms": "you can redistribute it and or modify it under the terms of the gnu general public license as "
                   "published by the free software foundation either version 2 of the license or at your option any "
                   "later version",
    "gpl-free": "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                "general public license as published by the free software foundation either version 3 of the "
                "license or at your option any later version",
    "gpl-2-free": "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                  "general public license as published by the free software foundation either version 2 of the "
                  "license or at your option any later version",
    "gpl-warranty": "this program is distributed in the hope that it will be useful but without any warranty "
                    "without even the implied warranty of merchantability or fitness for a particular purpose",
    "cc-by-nc-4-name": "licensed under cc by nc 4 0",
    "cc-by-4-name": "licensed under cc by 4 0",
    "cc-by-4-work": "this work is licensed under a creative commons attribution 4 0 international license",
    "cc-by-sa-4-work": "this work is licensed under a creative commons attribution sharealike 4 0 international license",
    "bsd-redistribute": "redistribution and use in source and binary forms with or without modification are "
                        "permitted provided that the following conditions are met",
    "bsd-endorse": "neither the name of the copyright holder nor the names of its contributors may be used to "
                   "endorse or promote products derived from this software without specific prior written permission",
    "public-domain": "this is free and unencumbered software released into the public domain",
    "reserved": "all rights reserved",
}

#: Ordered rules: the first whose sentences follow each other names the licence they state.
#: A longer rule stands before the shorter ones that it contains.
RULES = [
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-name"]),
    ("MIT", ["mit-licensed"]),
    ("Apache-2.0", ["apache-2-header", "apache-2-comply"]),
    ("Apache-2.0", ["apache-2-notice"]),
    ("Apache-2.0", ["apache-2-asf"]),
    ("Apache-2.0", ["apache-2-name"]),
    ("GPL-3.0-or-later", ["gpl-program", "gpl-3-terms", "gpl-warranty"]),
    ("GPL-2.0-or-later", ["gpl-program", "gpl-2-terms", "gpl-warranty"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl-warranty"]),
    ("GPL-2.0-or-later", ["gpl-2-free", "gpl-warranty"]),
    ("GPL-3.0-only", ["gpl-3-name"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4-name"]),
    ("CC-BY-4.0", ["cc-by-4-name"]),
    ("CC-BY-4.0", ["cc-by-4-work"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4-work"]),
    ("BSD-3-Clause", ["bsd-redistribute", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-redistribute"]),
    ("Unlicense", ["public-domain"]),
]


#: Words of which every known sentence holds one; other texts need no closer look.
HINT = "(?i)licen[sc]e|permi[ts]|copyright|rights reserved|free software|without any warranty|unencumbered"

#: Where sentences end: at a mark before white space, or an empty line, so that wrapped lines
#: belong together.
SENTENCE_END = r"[.!?:]+[\"')]*(?=\s|$)|\n\s*\n"


def sentences(text: Column, end: str = SENTENCE_END) -> Column:
    """The normalised sentences of a text: lower-case ASCII words parted by one blank."""
    return F.transform(F.split(F.lower(text), end),
                       lambda s: F.trim(F.regexp_replace(s, r"[^a-z0-9]+", " ")))


def license_sentences(text: Column) -> Column:
    """The identifiers of the known licence sentences of a text, in order.

    Where marks follow single words, or a statement has no mark at its end, sentences can't be
    told; so lines are looked up too, and count where no known sentence covers them. Places are
    counted in letters and digits, which are the same for sentences and lines.
    """
    names = F.create_map(*[F.lit(x) for name, s in SENTENCES.items() for x in (s, name)])

    def known(end: str) -> Column:
        def add(state: Column, s: Column) -> Column:
            stop = state["at"] + F.length(F.replace(s, F.lit(" "), F.lit("")))
            piece = F.struct(state["at"].alias("start"), stop.alias("stop"), F.element_at(names, s).alias("name"))
            return F.struct(stop.alias("at"), F.when(s.isin(list(SENTENCES.values())), F.concat(
                state["found"], F.array(piece))).otherwise(state["found"]).alias("found"))
        none = F.array().cast("array<struct<start:int,stop:int,name:string>>")
        return F.aggregate(sentences(text, end), F.struct(F.lit(0).alias("at"), none.alias("found")), add)["found"]

    def add_line(found: Column, line: Column) -> Column:
        covered = F.exists(found, lambda s: (s["start"] < line["stop"]) & (line["start"] < s["stop"]))
        return F.when(covered, found).otherwise(F.concat(found, F.array(line)))
    found = F.array_sort(F.aggregate(known("\n"), known(SENTENCE_END), add_line))
    return F.when(text.rlike(HINT), F.transform(found, lambda s: s["name"]))


def find_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, sentence_ids and licenses.

    ``licenses`` holds each licence stated, in rule order; a rule's sentences are used up, so a
    shorter rule inside a longer one does not count again. A null or empty text, and one
    without known sentences, has empty lists. Repeated rows stay repeated.
    """
    found = docs.select("doc_id", F.coalesce(license_sentences(F.col("text")),
                                             F.array().cast("array<string>")).alias("sentence_ids"))
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(f"<{'><'.join(ids)}>").alias("ids"))
                      for name, ids in RULES])
    trail = F.concat(F.lit("<"), F.array_join("sentence_ids", "><"), F.lit(">"))
    start = F.struct(trail.alias("trail"), F.array().cast("array<string>").alias("names"))
    matched = F.aggregate(rules, start, lambda state, rule: F.when(
        F.contains(state["trail"], rule["ids"]),
        F.struct(F.replace(state["trail"], rule["ids"], F.lit("|")).alias("trail"),
                 F.array_union(state["names"], F.array(rule["name"])).alias("names"))).otherwise(state))
    return found.select("doc_id", "sentence_ids", F.when(F.size("sentence_ids") > 0, matched["names"])
                        .otherwise(F.array().cast("array<string>")).alias("licenses"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that every document states."""
    return find_licenses(read_table(spark, tables, "documents", ["doc_id", "text"]))
