"""Licence names of invented texts with licence sentences in and out of order."""

from __future__ import annotations

import re
import textwrap

from auditlake.llm.licences import CUE, RULES, SENTENCES, licences, normalised


def test_known_sentences_have_a_cue_and_rules_know_their_sentences():
    assert all(re.search(CUE, s) for s in SENTENCES.values())
    assert {s for _, rule in RULES for s in rule} <= set(SENTENCES)
    assert len({normalised(s) for s in SENTENCES.values()}) == len(SENTENCES)


def test_rules(spark):
    s = SENTENCES
    bsd = f"{s['bsd-grant']}:\n\n* {s['bsd-source']}.\n"
    texts = {
        0: (None, []), 1: ("", []), 2: ("A licence is discussed here. The MIT License.", []),
        3: ("Some text.\nReleased under the MIT License.", ["MIT"]), 4: ("licensed UNDER the apache license, version 2.0! More.", ["Apache-2.0"]),
        5: (bsd, ["BSD-2-Clause"]), 6: (bsd + "Other words.\n" + s["bsd-endorse"].replace("nor the", "nor\n the") + ".", ["BSD-3-Clause"]),
        7: (f"{s['bsd-source']}. {s['bsd-grant']}.", []), 8: ("Licensed under CC BY-NC 4.0. Released under the MIT License. " * 2000, ["MIT", "CC-BY-NC-4.0"]),
    }
    docs = spark.createDataFrame([(i, t, "x") for i, (t, _) in texts.items()], "doc_id long, text string, licences string")
    got = licences(docs).collect()
    assert {r.doc_id: r.licences for r in got} == {i: want for i, (_, want) in texts.items()}
    assert [r.first_sentence for r in got if r.doc_id in (0, 3)] == [None, 1]
    assert licences(docs.limit(0)).collect() == []


GPL3 = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.
"""


def test_the_gpl_notice_in_its_usual_lines(spark):
    got = licences(spark.createDataFrame([(1, GPL3)], "doc_id long, text string")).first()
    assert (got.licences, got.sentences, got.first_sentence) == (["GPL-3.0-or-later"], ["gpl-free", "gpl-warranty"], 0)


def test_every_rule_in_wrapped_lines_and_source_comments(spark):
    rows, want = [], {}
    for n, (name, rule) in enumerate(RULES):
        lines = [line for x in rule for line in textwrap.wrap(SENTENCES[x] + ".", 70)]
        for k, lead in enumerate(("", "# ", " * ", "// ")):
            rows.append((10 * n + k, "\n".join(lead + line for line in ["Some file.", *lines])))
            want[10 * n + k] = [name]
    got = licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.licences for r in got} == want


def test_sentences_with_names_of_holders_and_further_notices(spark):
    s = SENTENCES
    named = s["bsd-endorse"].replace("of the copyright holder", "of Example Inc.")  # a made-up company
    texts = {1: (f"{s['bsd-grant']}:\n\n* {s['bsd-source']}.\n* {named}.", "BSD-3-Clause"), 2: ("This project is licensed under the MIT License.", "MIT"),
             3: ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "CC-BY-4.0")}
    got = licences(spark.createDataFrame([(i, t) for i, (t, _) in texts.items()], "doc_id long, text string")).collect()
    assert {r.doc_id: r.licences for r in got} == {i: [want] for i, (_, want) in texts.items()}
