"""Test template automata against regexes, and license detection on published license texts."""

import re

import pytest

from casetrack.llm import queries
from casetrack.llm.license_scan import find_licenses
from casetrack.llm.license_texts import Template
from casetrack.llm.templates import Automaton
from tests.llm.corpora import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    write_tables,
)
from tests.support import assert_rows, plan_of, random_texts

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# The copyright holders in these texts are fictitious.
MIT = """# Copyright (c) 2019 Ana Exemplo and contributors
# Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
# associated documentation files (the "Software"), to deal in the Software without restriction,
# including without limitation the rights to use, copy, modify, merge, publish, distribute,
# sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
# furnished to do so, subject to the following conditions: The above copyright notice and this
# permission notice shall be included in all copies or substantial portions of the Software.
# The software is provided "as is", without warranty of any kind, express or implied, including but
# not limited to the warranties of merchantability, fitness for a particular purpose and
# noninfringement."""
BSD_LICENSE = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
* Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution. %s THIS SOFTWARE IS PROVIDED BY EXEMPLO LTDA "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR
A PARTICULAR PURPOSE ARE DISCLAIMED."""
BSD_THIRD_CLAUSE = """3. Neither the name of Exemplo nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""


def reference_phrase_matches(text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (pos, label)
        for phrase, label in PHRASES.items()
        for pos in range(len(words))
        if words[pos : pos + len(phrase.split())] == phrase.split()
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_phrases_match_reference_on_samples_and_edge_cases(spark, samples, tmp_path):
    extra_texts = [
        "CC-BY_NC cc by nc",
        "cc by",
        "nc",
        "cc by ncé",
        "Apache License, Version 2.0",
    ]
    extra_texts += [
        "apache license version 20",
        f"{generate_text(1, 30_000)} UNDER the\nMIT license",
    ]
    rows = (
        edge_case_rows()
        + read_sample_rows(spark, samples / "sf0.01")
        + list(enumerate(extra_texts, 5000))
    )
    labels_df = queries.license_labels(spark, write_tables(spark, tmp_path, rows))
    assert_rows(
        labels_df.drop("labels", "score"),
        [(n, *reference_phrase_matches(text)) for n, text in rows],
    )
    for row in labels_df.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)
    assert "Exchange" not in plan_of(labels_df)


def test_automata_agree_with_equivalent_regexes(spark):
    patterns = {
        "a [b [c]] a": r" a( b( c)?)? a ",
        "[a] {b c|c} <x:2> b": r"( a)?( b c| c)( \w){0,2} b ",
        "a <x:1> [b|c c] <y:1> a b": r" a( \w)?( b| c c)?( \w)? a b ",
        "c c <x:3>": r" c c ",
    }
    rows = list(enumerate(random_texts([" a", " b", " c", " d"], 3000)))
    templates = [Template(markup, "text", markup) for markup in patterns]
    expected = [
        (
            n,
            sorted(
                name
                for name, pattern in patterns.items()
                if re.search(pattern, f"{text} ")
            ),
        )
        for n, text in rows
    ]
    assert_rows(
        find_licenses(make_documents_df(spark, rows), templates)["doc_id", "labels"],
        expected,
    )


def test_mandatory_wording_must_match_exactly(spark):
    cases = {
        MIT: "mit",
        MIT.partition("\n")[2]: "mit",
        MIT.replace("and/or sell", ""): "",
        MIT.replace("# The software is", "Use it for good. The software is"): "",
        BSD_LICENSE % "": "bsd-2-clause",
        BSD_LICENSE % BSD_THIRD_CLAUSE: "bsd-3-clause",
        BSD_LICENSE % "3. All advertising materials must name the authors.": "",
        "This work is licensed under the GNU General Public License, version 3.": "gpl-3",
        "and/or modify it under the terms of the GNU General Public License as published by the "
        "Free Software Foundation; either version 2 of the License": "gpl-2",
        "// SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl",
        "available under the Creative Commons Attribution-ShareAlike 4.0 licence": "cc-by-sa",
        "Released under CC BY 4.0. © Exemplo, all rights reserved": "all-rights-reserved,cc-by",
        "She studied at MIT and has a driving license.": "",
    }
    results = sorted(
        find_licenses(make_documents_df(spark, list(enumerate(cases)))).collect()
    )
    assert [",".join(row.labels) for row in results] == list(cases.values())
    assert [(match.start, match.end) for match in results[0].matches] == [
        (0, results[0].n_words)
    ]
    assert 0.9 < results[1].score < results[0].score < 1


@pytest.mark.parametrize("markup", ["a [b", "a ] b", "a | b", "[a]", "[a] <x:3> b", ""])
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        Automaton.compile(markup)


def test_empty_input(spark):
    assert find_licenses(make_documents_df(spark, [])).collect() == []
