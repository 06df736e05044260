"""Names the licences that texts state, from the order of known licence sentences in them.

Each sentence of a text is normalised and looked up among known ones. A licence
is recognised by a rule: an ordered list of sentences, between which others may
stand. A rule that is part of a longer one, as of the 2-clause in the 3-clause BSD licence, gives
way to it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm.common import bound, read_table

#: Identifier of each known sentence and its wording in published licences and notices.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-notice-full": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache-comply": "you may not use this file except in compliance with the License",
    "mit-notice": "Released under the MIT License",
    "mit-notice-licensed": "Licensed under the MIT License",
    "mit-notice-project": "This project is licensed under the MIT License",
    "mit-include": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
                "the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl-warranty": "See the GNU General Public License for more details",
    "gpl2-free": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
                 "the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "gpl2-only": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 "
                 "as published by the Free Software Foundation",
    "lgpl21-free": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
                 "the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version",
    "lgpl3-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
                 "the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "lgpl3-library": "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
                 "the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "agpl3-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by "
                 "the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
                 "the above copyright notice and this permission notice appear in all copies",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that "
                     "the above copyright notice and this permission notice appear in all copies",
    "cc0-notice": "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software "
                  "to the public domain worldwide",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "cc-by": "Licensed under CC BY 4.0",
    "cc-by-work": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
                   "this software without specific prior written permission",
}

#: Licence and the sentences that state it, in order.
RULES = [
    ("Apache-2.0", ["apache-notice"]), ("Apache-2.0", ["apache-notice-full", "apache-comply"]),
    ("MIT", ["mit-notice"]), ("MIT", ["mit-notice-licensed"]), ("MIT", ["mit-notice-project"]), ("MIT", ["mit-include"]),
    ("GPL-3.0-only", ["gpl3-notice"]), ("GPL-3.0-or-later", ["gpl-free", "gpl-warranty"]),
    ("GPL-2.0-or-later", ["gpl2-free"]), ("GPL-2.0-only", ["gpl2-only"]), ("LGPL-2.1-or-later", ["lgpl21-free"]),
    ("LGPL-3.0-or-later", ["lgpl3-free"]), ("LGPL-3.0-or-later", ["lgpl3-library"]), ("AGPL-3.0-or-later", ["agpl3-free"]),
    ("MPL-2.0", ["mpl2-notice"]), ("ISC", ["isc-grant"]), ("ISC", ["isc-grant-and"]), ("CC0-1.0", ["cc0-notice"]), ("Unlicense", ["unlicense"]),
    ("CC-BY-4.0", ["cc-by"]), ("CC-BY-4.0", ["cc-by-work"]), ("CC-BY-NC-4.0", ["cc-by-nc"]), ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source"]), ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-endorse"]),
]

#: Every known sentence has one of these; other texts are not cut into sentences.
CUE = r"(?i)licen|copyright|redistribut|permi|unencumbered"


def normalised(sentence: str) -> str:
    """Lower-case letters and digits with single spaces between words, as the column expression leaves them."""
    return re.sub("[^a-z0-9]+", " ", sentence.lower()).strip()


#: A name that holders put into a known sentence, and the words that the sentence has there.
NAMED = (r"^(neither the name) (?:[a-z0-9]+ ){1,16}?(nor the names)", "$1 of the copyright holder $2")

#: Parts that a sentence may be in, by line breaks and by stops within it.
MOST_PARTS = 10


def _known_sentences(text: Column) -> Column:
    """The known sentences of a text in order, as ``(at, id)``. A sentence ends at a stop before white space or at a line break, unless a line in lower case goes on.

    A known sentence may also be spread over parts that follow each other, as after a colon, before a line that begins
    with a capital or in the lines of a source comment. It has the number of its first part.
    """
    names = {normalised(v): k for k, v in SENTENCES.items()}
    table = F.create_map(*(F.lit(x) for pair in names.items() for x in pair))
    joined = F.regexp_replace(text, r"(?<![.:;!?\s])[ \t]*\r?\n[ \t]*(?=[a-z(])", " ")  # a sentence wrapped over lines
    plain = lambda s: F.btrim(F.regexp_replace(F.lower(s), "[^a-z0-9]+", " "))
    whole = F.split(joined, r"(?<=[.:;!?])\s+|[\r\n]+")
    begins = sorted({" ".join(name.split()[:n]) for name in names for n in (1, 2)})

    def known(parts: Column) -> Column:
        def at(s: Column, i: Column) -> Column:
            spans = [s, *(F.array_join(F.slice(parts, i + 1, n), " ") for n in range(2, MOST_PARTS + 1))]
            spans += [F.regexp_replace(x, *NAMED) for x in spans[:4]]
            name = F.when(F.substring_index(s, " ", 2).isin(begins), F.coalesce(*(F.when(x.isin(list(names)), x) for x in spans)))
            return F.struct(i.alias("at"), bound(name, lambda x: F.when(x.isNotNull(), table[x])).alias("id"))
        return F.filter(F.transform(parts, at), lambda x: x["id"].isNotNull())

    return bound(F.transform(whole, plain), known)


def licences(docs: DataFrame) -> DataFrame:
    """``(doc_id, licences, sentences, first_sentence)`` for each row of ``docs(doc_id, text)``.

    ``licences`` are the distinct names in the order of the rules, ``sentences`` the known sentences in
    the order of the text and ``first_sentence`` the number of the first one, from 0. Texts without known sentences,
    null and empty ones included, have empty lists and a null number. Repeated rows get equal results.
    """
    def judged(found: Column) -> Column:
        ids = F.transform(found, lambda x: x["id"])
        line = F.concat(F.lit("|"), F.array_join(ids, "|"), F.lit("|"))
        names = []
        for name, rule in RULES:
            hit = line.rlike(_pattern(rule))
            for _, longer in RULES:
                if len(longer) > len(rule) and re.search(_pattern(rule), f"|{'|'.join(longer)}|"):
                    hit = hit & ~line.rlike(_pattern(longer))
            names.append(F.when(hit, F.lit(name)))
        return F.struct(F.array_distinct(F.array_compact(F.array(*names))).alias("licences"), ids.alias("sentences"), F.get(found, F.lit(0))["at"].alias("first_sentence"))

    none = F.array().cast("array<struct<at:int,id:string>>")
    found = F.when(F.col("text").rlike(CUE), _known_sentences(F.col("text"))).otherwise(none)
    return docs.select("doc_id", bound(found, judged).alias("x")).select("doc_id", "x.*")


def _pattern(rule: list[str]) -> str:
    return r"\|" + r"\|(?:[^|]+\|)*".join(map(re.escape, rule)) + r"\|"


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states."""
    return licences(read_table(spark, data_dir, "documents"))
