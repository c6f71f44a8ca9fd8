"""Licence scan by sentence rules.

Comment marks around lines are removed, so that notices in source files read as
text. It is cut into sentences, and each is normalised: lower case, one space
between words, no punctuation at its ends, version numbers as ``#``. Known
licence sentences have identifiers. A licence is recognised when the
identifiers found in a document hold the licence's sequence in order, with or
without other sentences in between. A rule with more sentences outranks the
shorter ones that it contains.

Documents without a known sentence give no row; missing texts are such
documents. Texts may be of any length, and hold long runs of blanks or marks. Repeated sentences count once for each licence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GNU = {"gpl": "general", "lgpl": "lesser general", "lgpl-library": "library general", "agpl": "affero general"}
CREATIVE_COMMONS = {
    "by": "attribution",
    "by-sa": "attribution-sharealike",
    "by-nc": "attribution-noncommercial",
    "by-nd": "attribution-noderivatives",
    "by-nc-sa": "attribution-noncommercial-sharealike",
    "by-nc-nd": "attribution-noncommercial-noderivatives",
}

# Sentences that public licences and their notices are made of.
SENTENCES = {
    "apache-notice": "licensed under the apache license, version #",
    "apache-header": "licensed under the apache license, version # (the \"license",
    "apache-use": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    **{f"{i}-work": f"this work is licensed under the gnu {name} public license, version #" for i, name in GNU.items()},
    **{
        f"{i}-free": f"you can redistribute it and/or modify it under the terms of the gnu {name} public license as "
        "published by the free software foundation, either version # of the license, or (at your option) any later version"
        for i, name in GNU.items()
    },
    # Older notices have a semicolon before the version.
    **{
        f"{i}-terms": f"you can redistribute it and/or modify it under the terms of the gnu {name} public license as "
        "published by the free software foundation"
        for i, name in GNU.items()
    },
    "gnu-version": "either version # of the license, or (at your option) any later version",
    "gpl-hope": "this program is distributed in the hope that it will be useful, but without any warranty",
    "mit-released": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-title": "the mit license",
    "mit-grant": "permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the \"software\"), to deal in the software without restriction, including "
    "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
    "of the software, and to permit persons to whom the software is furnished to do so, subject to the following "
    "conditions",
    "as-is": "the software is provided \"as is\", without warranty of any kind, express or implied, including but not "
    "limited to the warranties of merchantability, fitness for a particular purpose and noninfringement",
    "bsd-use": "redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice, this list of conditions and "
    "the following disclaimer",
    "bsd-name": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission",
    **{f"cc-{i}": f"licensed under cc {i} #" for i in CREATIVE_COMMONS},
    **{
        f"cc-{i}-work": f"this work is licensed under a creative commons {name} # international license"
        for i, name in CREATIVE_COMMONS.items()
    },
    "mpl-terms": "this source code form is subject to the terms of the mozilla public license, v",
    "mpl-copy": "if a copy of the mpl was not distributed with this file, you can obtain one at http://mozilla.org/mpl/#",
    "mpl-copy-https": "if a copy of the mpl was not distributed with this file, you can obtain one at "
    "https://mozilla.org/mpl/#",
    "isc-grant": "permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
    "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-and": "permission to use, copy, modify, and distribute this software for any purpose with or without fee "
    "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "cc0": "to the extent possible under law, the author has waived all copyright and related or neighboring rights to "
    "this work",
}

# Licence, and the sentences that state it, in this order.
RULES = [
    ("Apache", ["apache-notice"]),
    ("Apache", ["apache-header"]),
    ("Apache", ["apache-header", "apache-use", "apache-copy"]),
    *[
        (i.split("-")[0].upper(), rule)
        for i in GNU
        for rule in ([f"{i}-work"], [f"{i}-free"], [f"{i}-terms"], [f"{i}-terms", "gnu-version"])
    ],
    ("GPL", ["gpl-free", "gpl-hope"]),
    ("GPL", ["gpl-terms", "gnu-version", "gpl-hope"]),
    ("MIT", ["mit-released"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-grant"]),
    ("MIT", ["mit-title", "mit-grant", "as-is"]),
    ("BSD-2-Clause", ["bsd-use", "bsd-source"]),
    ("BSD-3-Clause", ["bsd-use", "bsd-source", "bsd-name"]),
    *[(f"CC-{i.upper()}", [sentence]) for i in CREATIVE_COMMONS for sentence in (f"cc-{i}", f"cc-{i}-work")],
    ("MPL", ["mpl-terms"]),
    ("MPL", ["mpl-terms", "mpl-copy"]),
    ("MPL", ["mpl-terms", "mpl-copy-https"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-and"]),
    ("Unlicense", ["unlicense"]),
    ("CC0", ["cc0"]),
]

# Long runs of one kind of character occur in texts. Each pattern below either matches a run from its first character,
# or can't start inside one, so that the time grows with the length of the text only.
SENTENCE_END = r"(?<![.!?:;])[.!?:;]++(?=\s|$)"
# At the start of a line, and what closes a comment or its frame at the end of one.
COMMENT_START = r"(?m)^ ?(?:[#*;%!]++|//++!?|/\*++!?|--++|<!--++)"
COMMENT_END = r"(?m) ?(?:(?<!\*)\*++/|-->| (?<= )[*#]++)$"
VERSION = r"(?<![\w.])[0-9]++(?:\.[0-9]+)*+\b"
# All known sentences contain one of these words.
IN_ALL_SENTENCES = "(?i)licen[sc]|permission|warrant|redistribut|copyright|mpl|unencumbered"
LONGEST_SENTENCE = 2 * max(map(len, SENTENCES.values()))


def _lines(text: Column) -> Column:
    """One space for each run of blanks, and none at the ends of lines."""
    return F.regexp_replace(F.regexp_replace(text, r"[^\S\n]++", " "), r" ?\n ?", "\n")


def _normalised(sentence: Column) -> Column:
    words = F.regexp_replace(F.lower(sentence), r"\s++", " ")
    # No other characters at its ends.
    words = F.regexp_replace(words, r"^[^a-z0-9]++|(?<![^a-z0-9])[^a-z0-9]++$", "")
    return F.when(F.length(words) <= LONGEST_SENTENCE, F.regexp_replace(words, VERSION, "#"))


def known_sentences(docs: DataFrame) -> DataFrame:
    """Licence sentences in the documents: doc_id, row, place, sentence_id, version.

    Sentences end at punctuation and blank lines. Notices also stand on lines of their own next
    to text without punctuation, so single lines are looked up as well.
    """
    spark = docs.sparkSession
    # A fixed list of a few dozen sentences.
    known = F.broadcast(
        spark.createDataFrame([(text, name) for name, text in SENTENCES.items()], "sentence string, sentence_id string")
    )
    docs = docs.where(F.col("text").rlike(IN_ALL_SENTENCES))  # few texts do, and only they are cut
    text = _lines(F.col("text"))
    text = _lines(F.regexp_replace(F.regexp_replace(text, COMMENT_START, ""), COMMENT_END, ""))
    by_end = F.split(text, rf"{SENTENCE_END}|\n\n++")
    by_line = F.split(text, rf"\n++|{SENTENCE_END}")
    found = []
    for way, cut in enumerate((by_end, by_line)):
        pieces = docs.select("doc_id", F.xxhash64("text").alias("row"), F.posexplode(cut).alias("place", "raw")).where(
            F.col("raw").rlike(IN_ALL_SENTENCES)
        )
        found.append(
            pieces.withColumn("sentence", _normalised(F.col("raw")))
            .join(known, "sentence")
            .select("doc_id", "row", F.lit(way).alias("way"), "place", "sentence_id", F.regexp_extract("raw", VERSION, 0).alias("version"))
        )
    return found[0].union(found[1])


def _match(name: str, wanted: list[str]) -> Column:
    """The rule as a struct if ``found`` holds its sentences in order, else NULL."""
    in_order = F.array(*[F.lit(w) for w in wanted])
    reached = F.aggregate(
        "found", F.lit(0), lambda at, s: F.when(s["sentence_id"] == F.get(in_order, at), at + 1).otherwise(at)
    )
    versions = F.filter("found", lambda s: s["sentence_id"].isin(wanted) & (s["version"] != ""))
    rule = F.struct(
        F.lit(name).alias("license"),
        F.lit(len(wanted)).alias("n"),
        F.get(versions, 0)["version"].alias("version"),
        in_order.alias("sentences"),
    )
    return F.when(reached == len(wanted), rule)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences stated in each document: doc_id, license, version, sentences.

    ``sentences`` are the identifiers of the longest rule that matched;
    ``version`` is the one named first, NULL if none is.
    """
    seen = known_sentences(docs).groupBy("doc_id", "row", "way").agg(
        F.sort_array(F.collect_set(F.struct("place", "sentence_id", "version"))).alias("found")
    )
    matched = seen.select("doc_id", "row", F.explode(F.array_compact(F.array(*[_match(name, wanted) for name, wanted in RULES]))).alias("rule"))
    best = matched.groupBy("doc_id", "row", "rule.license").agg(F.max_by("rule", F.struct("rule.n", "rule.version", "rule.sentences")).alias("rule"))
    return best.select("doc_id", "license", "rule.version", "rule.sentences")
