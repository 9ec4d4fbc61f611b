"""Base phrases against a plain search, and overlapping detections."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.licenses import BASE_PHRASES, SHORT_NAMES, Scanner, licenses, signatures

TEXTS = [
    None, "", "no words of that kind", "MIT License", "the mit   LICENSE, mit-license! Apache License 2.0 (general public license)",
    "mit licenses", "submit license", "mit license mit license", "x " * 50_000 + "mit license", "é mit license é",
    "GNU Lesser General Public License", "licensed under the GNU Affero General Public License version 3",
    "SPDX-License-Identifier: MPL-2.0", "See https://www.apache.org/licenses/LICENSE-2.0", "mit license " * 5000,
]


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    places = [(i, label) for phrase, label in BASE_PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_every_text(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, labels string")
    for r in docs.select("doc_id", licenses(F.col("text")).alias("l")).select("doc_id", "l.*").collect():
        assert tuple(r)[1:6] == plain(TEXTS[r.doc_id])
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1
    assert docs.limit(0).select(licenses(F.col("text"))).count() == 0


@pytest.mark.parametrize("text, labels", [
    ("licensed under the GNU Affero General Public License version 3", {"agpl"}),
    ("GNU Lesser General Public License", {"lgpl"}), ("SPDX-License-Identifier: MPL-2.0", {"mpl"}),
    ("https://www.apache.org/licenses/LICENSE-2.0", {"apache"}), ("Creative Commons Attribution-ShareAlike 4.0", {"cc-by-sa"}),
    ("released under a BSD-style license or the Eclipse Public License", {"bsd", "epl"}), ("a license to kill", set()),
])
def test_labels_after_suppression(text, labels):
    words = re.findall("[a-z0-9]+", text.lower())
    assert {rule.label for _, _, rule in Scanner().detections([w.encode() for w in words], f" {' '.join(words)} ".encode())} == labels


@pytest.mark.parametrize("text, labels", [
    ("BSD 3-Clause License", "bsd"), ("3-clause BSD license", "bsd"), ("Apache 2.0 license", "apache"), ("Apache License, Version 2.0", "apache"),
    ("the PHP 3.01 license", "php"), ("Boost Software License 1.0", "bsl"), ("GPLv3 license", "gpl"), ("an ISC-license", "isc"),
    ("licensed under the GPL v3", "gpl"), ("is released under MIT.", "mit"), ("distributed under the terms of the GNU LGPL 2.1", "lgpl"),
    ("available under GPLv2 or later", "gpl"), ("License: Apache-2.0", "apache"), ("license = 'MIT'", "mit"), ("License: 2-clause BSD", "bsd"),
    ("licensed under MPL 2.0", "mpl"), ("licensed under Ms-PL", "ms-pl"), ("released under BSD-3-Clause", "bsd"),
    ("CC BY-SA 4.0", "cc-by-sa"), ("CC BY 4.0", "cc-by"), ("photo: CC-BY-NC-ND", "cc-by-nc-nd"), ("CC BY-NC 3.0", "cc-by-nc"), ("CC BY-NC-SA", "cc-by-nc-sa"), ("CC0", "cc0"),
    ("eine License mit der Option", ""), ("she studied at MIT", ""), ("please cc by email", ""), ("Apache 2.0 was installed", ""), ("published by MIT Press", ""),
])
def test_short_names_versions_and_codes(text, labels):
    *_, found, score, spans = Scanner().scan(text.encode())
    assert found == labels and (score > 0) == bool(labels) == bool(spans)


@pytest.mark.parametrize("text, labels", [
    ("SPDX-License-Identifier: MIT OR Apache-2.0", "apache,mit"), ("SPDX-License-Identifier: (GPL-2.0-or-later AND BSD-3-Clause)", "bsd,gpl"),
    ("dual licensed under MIT or Apache-2.0", "apache,mit"), ("licensed under MIT, BSD-3-Clause and the GNU GPL v2 or later", "bsd,gpl,mit"),
    ("licensed under either of Apache License, Version 2.0 or MIT license at your option", "apache,mit"), ("License: MIT/Apache-2.0", "apache,mit"),
    ("License: GPL mit der Ausnahme", "gpl"), ("released under the MIT and he moved on", "mit"), ("she likes MIT or Apache", ""),
    ("https://mariadb.com/bsl11/", "busl"), ("MIT or Apache-2.0 are names, GPL too", ""),
])
def test_lists_of_names(text, labels):
    assert Scanner().scan(text.encode())[5] == labels


@pytest.mark.parametrize("text, version", [
    ("licensed under the GPL v3", "3"), ("GPLv2 license", "2"), ("GNU General Public License, version 3", "3"), ("Apache License 2.0", "2.0"),
    ("SPDX-License-Identifier: LGPL-2.1-only", "2.1"), ("https://www.apache.org/licenses/LICENSE-2.0", "2.0"), ("BSD 3-Clause License", "3"),
    ("MIT License", None), ("X11 license", None), ("CC0 1.0", "1.0"), ("CC BY-SA 4.0", "4.0"), ("MIT License 2019 Ann", None),
])
def test_versions_are_told_apart(text, version):
    assert {s["version"] for s in Scanner().scan(text.encode())[7]} == {version}


@pytest.mark.parametrize("text, labels", [
    ("Redistributions in binary form must reproduce the above copyright notice, this list", "bsd"),
    ("to permit persons to deal with the Software without restriction, including", "ncsa"), ("The Software shall be used for Good, not Evil.", "json"),
    ("Permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee, and without a written agreement is hereby granted", "postgresql"),
    ("You should have received a copy of the GNU Lesser General Public License along with this library", "gpl,lgpl"),  # the base phrase stays
    ("If a copy of the MPL was not distributed with this file, You can obtain one", "mpl"), ("you can buy me a beer in return", "beerware"),
    ("Open Government Licence v3.0", "ogl-uk"), ("Open Government Licence - Canada", "ogl-canada"), ("Llama 3.1 Community License Agreement", "llama"),
    ("PolyForm Noncommercial License 1.0.0", "polyform"), ("the files were placed in the public domain", "public-domain"),
    ("CreativeML Open RAIL-M License", "openrail"), ("The beer was good, not evil", ""), ("a fair license fee", ""), ("public mark of a domain", ""),
])
def test_sentences_and_titles(text, labels):
    assert Scanner().scan(text.encode())[5] == labels


def test_plain_signatures_find_their_own_words():
    scanner = Scanner()
    plain_ones = [rule for rule in signatures() if re.fullmatch("[a-z0-9 ]+", rule.pattern)]
    assert len(plain_ones) > 100
    for rule in plain_ones:
        assert rule.label in scanner.scan(rule.pattern.encode())[5].split(","), rule


def test_every_short_name_is_found_after_a_notice_and_after_license():
    scanner = Scanner()
    for line in SHORT_NAMES.strip().splitlines():
        label, firsts, rest = (x.strip() for x in f"{line} ".split(" |"))
        for first in firsts.split():
            name = f"3 clause {rest}" if first == "clause" else f"{first} {rest}" if rest.isalpha() else first
            for text in (f"released under the {name} 1.0", f"License: {name} 1.0"):
                assert label in scanner.scan(text.encode())[5].split(","), text


def test_spans_count_words():
    *_, spans = Scanner().scan(b"this is licensed under the MIT license and nothing else")
    assert [(s["label"], s["first"], s["words"]) for s in spans] == [("mit", 2, 5)]


def test_every_signature_has_its_keyword_among_its_words():
    rules = signatures()
    assert len(rules) > 450
    for rule in rules:
        assert re.search(rf"\b{rule.keyword}\b", rule.pattern.replace(r"\d", "0")), rule
