import re

import pytest

from bedside.llm.licences import PHRASES, evaluate, find_licences, in_postfix, notices
from bedside.llm.words import plain_words

TEXTS = [
    "Released under the MIT License. CC BY-NC 4.0, cc\nby", "mit license mit license", "admit license", "GNU  General-Public License, version 3",
    "", "É mit license é", "Apache License, Version 2.0 apache licenses", "cc by " * 2_000,
]


def test_notices_match_a_word_by_word_search(sample_texts):
    for text in [*TEXTS, *sample_texts]:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text))
        assert [w.decode() for w in plain_words(text)] == words
        expected = [
            (phrase, n) for phrase in PHRASES for n in range(len(words)) if words[n : n + phrase.count(" ") + 1] == phrase.split()
        ]
        assert sorted(notices(plain_words(text))) == sorted(expected), text[:80]


@pytest.mark.parametrize(("expression", "postfix"), [
    ("mit", "mit"), ("mit or isc and zlib", "mit isc zlib and or"), ("(mit or isc) and zlib", "mit isc or zlib and"),
    ("gpl-2.0 with classpath-exception-2.0 or mit", "gpl-2.0 classpath-exception-2.0 with mit or"), ("mit */", "mit"),
    ("mit license text", "mit"), ("mit or", "mit"), ("mit or (", "mit"), ("((mit and isc", "mit isc and"), ("mit) or isc", "mit"), ("or mit", ""), ("", ""),
])
def test_expressions_in_postfix_order(expression, postfix):
    assert in_postfix(re.findall(r"[()]|[a-z0-9.-]+", expression)) == postfix.split()


def test_evaluation():
    assert evaluate("mit or agpl-3.0") == (["mit", "agpl-3.0"], 0.2)
    assert evaluate("mit and agpl-3.0") == (["mit", "agpl-3.0"], 0.8)
    assert evaluate("gpl-2.0-only with classpath-exception-2.0") == (["gpl-2.0-only"], 0.5)
    assert evaluate("licenseref-own") == (["licenseref-own"], 1.0)
    assert evaluate("...") == ([], 0.0)


def test_documents(documents):
    tagged = "// é SPDX-License-Identifier: (MIT OR Apache-2.0) AND ISC\n# license-expression = GPL-3.0\n"
    rows = [(1, tagged), (2, "Released under the MIT License."), (3, None), (None, ""), (2, "nothing"), (4, "spdx license identifier")]
    found = {(r.doc_id, r.n_words): r for r in find_licences(documents(rows)).collect()}
    assert found[1, 16].licences == ["apache-2.0", "gpl-3.0", "isc", "mit"] and found[1, 16].restriction == 0.7
    assert [tuple(x) for x in found[2, 5].notices] == [("mit license", "mit", 3)] and found[2, 5].restriction == 0.2
    assert [found[key].restriction for key in ((3, 0), (None, 0), (2, 1), (4, 3))] == [0.0] * 4
    assert find_licences(documents([])).count() == 0
