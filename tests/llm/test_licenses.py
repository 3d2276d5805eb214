"""Tests for license template matching. The copyright holders are fictional."""

import re
from random import Random

import pytest

from phreatic.llm.jobs import license_report
from phreatic.llm.license_templates import LICENSE_NAMES, LICENSE_TEMPLATES
from phreatic.llm.licenses import TemplateAutomaton, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_same_rows,
    documents,
    normalized_words,
    random_text,
    write_corpus,
)

MIT_LICENSE_TEXT = """
    # Copyright (c) 2031 Ada Example
    # Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    # associated documentation files (the "Software"), to deal in the Software without restriction, including
    # without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies"""
MIT = f"""{MIT_LICENSE_TEXT} of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
    following conditions: The above copyright notice and this permission notice shall be included in all copies or
    substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
    IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    NON-INFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
    LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
    SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
BSD_LICENSE_TEXT = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
    of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution. {} THIS SOFTWARE IS PROVIDED BY ADA EXAMPLE "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
    INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
    DISCLAIMED. IN NO EVENT SHALL ADA EXAMPLE BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
    CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
    DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT,
    STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE,
    EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
BSD_THIRD_CLAUSE = """3. Neither the name of Ada Example nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("x free to use by me only", [(1, 7, 5, {"who": "me"})]),
        (
            "a very free to use by you and me only now",
            [(0, 11, 8, {"who": "you and me"})],
        ),
        ("a free to use by me only", [(0, 7, 6, {"who": "me"})]),
        ("very free to use by me only", [(1, 7, 5, {"who": "me"})]),
        ("free to use by only", []),
        ("free to use by 7 only", []),
        ("free to sell by me only", []),
        ("free to use by me", []),
    ],
)
def test_template_matches_required_optional_and_variable_regions(text, expected):
    automaton = TemplateAutomaton(
        "<<beginOptional>>A <<beginOptional>>very<<endOptional>><<endOptional>> Free to use, by "
        '<<var;name="who";original="us";match="[a-z ]+">> only <<beginOptional>>now<<endOptional>>'
    )
    assert list(automaton.matches(text.encode().split())) == expected


@pytest.mark.parametrize(
    "markup", ["a <<beginOptional>>b", "a <<endOptional>>", "<<other>> a", "..."]
)
def test_invalid_markup_raises(markup):
    with pytest.raises(ValueError):
        TemplateAutomaton(markup)


def test_labels_only_unmodified_notices(spark):
    cases = {
        MIT_LICENSE_TEXT: ["mit-grant"],
        MIT_LICENSE_TEXT.replace("modify, ", ""): [],
        "the GNU General Public License as published by the Free Software Foundation, version 2.": [
            "gpl",
            "gpl-2.0",
        ],
        "GNU Lesser General Public License": ["lgpl"],
        "Under CC BY-NC-SA 4.0. All rights reserved.": [
            "all-rights-reserved",
            "cc-by",
            "cc-by-nc",
            "cc-by-sa",
        ],
        "Apache License, Version 2.0": ["apache", "apache-2.0"],
    }
    results = (
        scan_licenses(documents(spark, enumerate(cases))).orderBy("doc_id").collect()
    )
    assert [row.labels for row in results] == list(cases.values())
    assert results[0].matches[0].fields["holder"] == "c 2031 ada example"
    assert 1 > results[0].score > results[5].score > results[1].score == 0
    assert results[0].KEY == "KEY"


def test_distinguishes_full_licenses_and_rejects_modified_clauses(spark):
    cases = {
        MIT: ["mit-grant", "mit-text"],
        MIT.replace("this software and", random_text(1, 5000)): [
            "mit-grant",
            "mit-text",
        ],
        MIT.replace("shall be included", "need not be included"): ["mit-grant"],
        BSD_LICENSE_TEXT.format(""): ["bsd", "bsd-2-clause"],
        BSD_LICENSE_TEXT.format(BSD_THIRD_CLAUSE): ["bsd", "bsd-3-clause"],
        BSD_LICENSE_TEXT.format(
            BSD_THIRD_CLAUSE.replace("Ada Example", random_text(2, 200))
        ): ["bsd", "bsd-3-clause"],
        BSD_LICENSE_TEXT.format("3. No commercial use."): ["bsd"],
    }
    assert_same_rows(
        scan_licenses(documents(spark, enumerate(cases))).select("text", "labels"),
        cases.items(),
    )


def test_concatenated_licenses_are_matched_separately():
    words = [word.encode() for word in normalized_words(MIT)]
    matches = TemplateAutomaton(LICENSE_TEMPLATES["mit-text"]).matches(words * 2000)
    assert [match[:2] for match in matches] == [
        (i * len(words), (i + 1) * len(words)) for i in range(2000)
    ]


def test_random_templates_agree_with_equivalent_regexes():
    rng = Random(1)
    region_regexes = {
        ".+": "( [abc])+",
        "a|b b|": "( a| b b)?",
        "(c )*c": "( c)+",
        "a .* b": " a( [abc])+ b",
    }
    for _ in range(400):
        parts = [("a b", " a b")]
        for _ in range(3):
            word = rng.choice("abc")
            pattern = rng.choice(list(region_regexes))
            part = rng.choice(
                [
                    (word, f" {word}"),
                    (f'<<var;name="x";match="{pattern}">>', region_regexes[pattern]),
                ]
            )
            optional = f"<<beginOptional>>{part[0]}<<endOptional>>", f"({part[1]})?"
            parts.insert(rng.randint(0, len(parts)), rng.choice([part, optional]))
        markup_parts, regex_parts = zip(*parts)
        automaton = TemplateAutomaton(" ".join(markup_parts))
        for text in (
            " ".join(rng.choices("abc", k=rng.randint(0, 14))) for _ in range(30)
        ):
            assert any(automaton.matches(text.encode().split())) == bool(
                re.search("".join(regex_parts), f" {text}")
            )


def test_report_finds_all_license_name_occurrences(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "cc by CC-BY cc cc by"),
        (21, "MIT licensed, mit licenseé, MİT license"),
    ]
    rows += [
        (22, f"{random_text(1, 50_000)} Apache\nLICENSE_mit.license"),
        (None, "gnu general public license"),
    ]

    def reference_report(text):
        words = normalized_words(text)
        names = {label: normalized_words(name) for label, name in LICENSE_NAMES.items()}
        matches = {
            i: label
            for label, name in names.items()
            for i in range(len(words))
            if words[i : i + len(name)] == name
        }
        bounds = min(matches, default=None), max(matches, default=None)
        return (
            len(words),
            len(matches),
            *bounds,
            ",".join(sorted(set(matches.values()))),
        )

    report_df = license_report(
        spark,
        write_corpus(tmp_path, documents=[(*row, None, None, None) for row in rows]),
    )
    assert_same_rows(
        report_df.drop("labels", "score"),
        [(doc_id, *reference_report(text)) for doc_id, text in rows],
    )
