"""Recognising licences by their sentences, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known licence sentences by identifier, in lower case without punctuation.
SENTENCES = {
    "mit-name": "released under the mit license",
    "mit-name-2": "licensed under the mit license",
    "mit-name-3": "this project is licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "as-is": "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-endorse": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "apache-name": "licensed under the apache license version 2 0",
    "apache-grant": "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "gpl3-name": "this work is licensed under the gnu general public license version 3",
    "gpl3-name-2": "licensed under the gnu general public license version 3",
    "gpl2-name": "licensed under the gnu general public license version 2",
    "gpl3-later": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl2-later": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    "gpl-warranty": "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose",
    "mpl2-name": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "cc0-name": "licensed under cc0 1 0",
    "cc-by-name": "licensed under cc by 4 0",
    "cc-by-sa-name": "licensed under cc by sa 4 0",
    "cc-by-nc-name": "licensed under cc by nc 4 0",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
}

#: Each known sentence has at least one of these; texts without them are passed over.
ANCHORS = ["license", "software", "redistribution", "warranty"]

#: Licences by the sentences that must follow each other; other text may lie between them.
RULES = [
    ("MIT", ["mit-name"]),
    ("MIT", ["mit-name-2"]),
    ("MIT", ["mit-name-3"]),
    ("MIT", ["mit-grant", "mit-notice", "as-is"]),
    ("ISC", ["isc-grant"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-grant", "apache-copy"]),
    ("Apache-2.0", ["apache-name"]),
    ("GPL-3.0", ["gpl3-name"]),
    ("GPL-3.0", ["gpl3-name-2"]),
    ("GPL-2.0", ["gpl2-name"]),
    ("GPL-3.0-or-later", ["gpl3-later", "gpl-warranty"]),
    ("GPL-2.0-or-later", ["gpl2-later", "gpl-warranty"]),
    ("MPL-2.0", ["mpl2-name"]),
    ("CC0-1.0", ["cc0-name"]),
    ("CC-BY-4.0", ["cc-by-name"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-name"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-name"]),
    ("Unlicense", ["unlicense-grant"]),
]

#: Behind a full stop except that of "v. 2.0", before a web address, and at a line without letters and digits.
STOP = r"(?<=[.!?])(?<!\b[vV]\.)\s+|\s+(?=https?://)|\n[^\p{L}\p{N}\n]*+\n"
PART_END = STOP + r"|(?<=[:;])\s+"
#: A line such as "Copyright (c) 2020 A. Name", which has no full stop.
COPYRIGHT_LINE = r"(?i)(?<![^\n])[^\p{L}\p{N}\n(©]*+(?:copyright|\(c\)|©) *[0-9(©\[<][^\n]*+"
#: The GPL notices name the program or say "this program".
PROGRAM_NAME = r"\A(?:\S+ ){1,8}?is (?=free software you can redistribute it|distributed in the hope that it will be useful)"


def normalised(sentence: Column) -> Column:
    plain = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))
    return F.regexp_replace(plain, PROGRAM_NAME, "this program is ")


def _rules(seen: Column) -> Column:
    """Rules whose sentences follow each other in a list of identifiers like ``|a|b|``, unless a longer match holds them."""
    marks = [f"|{'|'.join(ids)}|" for _, ids in RULES]

    def found(name: str, mark: str) -> Column:
        rest = seen
        for longer in marks:
            if mark in longer and mark != longer:
                rest = F.replace(rest, F.lit(longer), F.lit("||"))
        return F.when(rest.contains(mark), F.struct(F.lit(name).alias("licence"), F.lit(mark[1:-1].replace("|", " ")).alias("rule")))

    return F.array_compact(F.array(*[found(name, mark) for (name, _), mark in zip(RULES, marks)]))


def find_licences(docs: DataFrame) -> DataFrame:
    """``(doc_id, licence, rule)``: the licences that each whole text states, and the sentences that say so.

    A sentence ends behind ``.!?``, before a web address, and at a blank line
    or a copyright line; line breaks, colons and semicolons may end it or lie
    within it.  Case and punctuation don't matter.  Texts without a known licence, null and empty ones have no row;
    repeated rows of a document and repeated statements give one row; other
    columns are ignored.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame([(text, name) for name, text in SENTENCES.items()], "sentence string, name string")
    by_line = F.split("text", r"\n|" + PART_END)
    wrapped = F.regexp_replace("text", COPYRIGHT_LINE, "$0\n")
    ways = docs.where(F.lower("text").rlike("|".join(ANCHORS))).select("doc_id", F.posexplode(F.array(by_line, F.split(wrapped, PART_END), F.split(wrapped, STOP))).alias("way", "sentences"))
    cut = ways.select("doc_id", "way", F.posexplode("sentences").alias("at", "sentence"))
    named = cut.withColumn("sentence", normalised(F.col("sentence"))).join(F.broadcast(known), "sentence")
    order = F.array_sort(F.collect_set(F.struct("at", "name")))
    seen = named.groupBy("doc_id", "way").agg(F.concat(F.lit("|"), F.array_join(order["name"], "|"), F.lit("|")).alias("seen"))
    return seen.select("doc_id", F.inline(_rules(F.col("seen")))).distinct()
