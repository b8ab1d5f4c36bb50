"""Licences named in texts: notice phrases, identifier tags and the expressions behind them.

One Aho-Corasick automaton finds the words of all notice phrases and tags.  After
a tag such as ``SPDX-License-Identifier`` stands an expression of licence names with
``and``, ``or`` and ``with``, which a shunting-yard parser puts in order and
evaluates: of alternatives the freer one counts, of licences that hold together
the stricter one, and an exception frees a work that merely links to the licensed one.

``restriction`` tells how much all that was found restricts reuse, from 0 (nothing
found) to 1 (a licence that isn't known).

Words are runs of ASCII letters and digits and of all characters outside ASCII;
only A-Z are lower-cased.  A null or empty text has none.  Repeated rows give the
same result each.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedside.llm.words import plain_words

# Words of notices and the licences they name.
PHRASES = {
    "gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit",
    "gnu lesser general public license": "lgpl", "gnu affero general public license": "agpl",
    "general public license version 2": "gpl-2.0", "general public license version 3": "gpl-3.0",
    "apache license version 2 0": "apache-2.0", "mozilla public license": "mpl", "eclipse public license": "epl",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd", "bsd license": "bsd", "isc license": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "creative commons attribution": "cc-by", "cc by sa": "cc-by-sa", "cc by nd": "cc-by-nd", "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa", "cc by nc nd": "cc-by-nc-nd", "cc0": "cc0",
}
TAGS = ("spdx license identifier", "license expression")
# How much licences restrict reuse, by the beginning of their names; the longest that fits counts.
RESTRICTIONS = {
    "unlicense": 0.1, "cc0": 0.1, "0bsd": 0.1, "mit": 0.2, "bsd": 0.2, "isc": 0.2, "zlib": 0.2, "apache": 0.25, "cc-by": 0.25,
    "mpl": 0.5, "epl": 0.5, "lgpl": 0.5, "cc-by-sa": 0.6, "gpl": 0.7, "agpl": 0.8, "cc-by-nd": 0.85, "cc-by-nc": 0.9,
}
UNKNOWN = 1.0
LINKABLE = 0.5  # what an exception leaves of a stricter licence
OPERATORS = {"or": 1, "and": 2, "with": 3}  # and how tightly they bind
EXPRESSION_CHARS = 2_000  # a line behind a tag is read as an expression up to here
LEXEME = re.compile(r"[()]|[a-z0-9][a-z0-9.+:-]*")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def restriction_of(name: str) -> float:
    known = [start for start in RESTRICTIONS if name.startswith(start)]
    return RESTRICTIONS[max(known, key=len)] if known else UNKNOWN


def in_postfix(lexemes: list[str]) -> list[str]:
    """The longest beginning that makes an expression, operands before operators."""
    out, waiting, operand_next = [], [], True
    for lexeme in lexemes:
        if operand_next != (lexeme != ")" and lexeme not in OPERATORS):
            break
        if lexeme == "(":
            waiting.append(lexeme)
        elif lexeme == ")":
            if "(" not in waiting:
                break
            while (top := waiting.pop()) != "(":
                out.append(top)
        elif lexeme in OPERATORS:
            while waiting and OPERATORS.get(waiting[-1], 0) >= OPERATORS[lexeme]:
                out.append(waiting.pop())
            waiting.append(lexeme)
            operand_next = True
        else:
            out.append(lexeme)
            operand_next = False
    while operand_next and waiting and waiting.pop() not in OPERATORS:
        pass  # an operator without a second operand, and brackets behind it
    return out + [x for x in reversed(waiting) if x != "("]


def evaluate(expression: str) -> tuple[list[str], float]:
    """The licences that a lower-case expression names, and how much it restricts reuse (0 if it is none)."""
    values: list[tuple[list[str], float]] = []
    for lexeme in in_postfix(LEXEME.findall(expression)):
        if lexeme not in OPERATORS:
            values.append(([lexeme], restriction_of(lexeme)))
            continue
        (names, a), (others, b) = values[-2:]
        if lexeme == "with":
            value = names, min(a, LINKABLE)
        else:
            value = names + others, min(a, b) if lexeme == "or" else max(a, b)
        values[-2:] = [value]
    return values[0] if values else ([], 0.0)


@functools.cache
def _automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrase in (*PHRASES, *TAGS):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def notices(words: list[bytes]) -> list[tuple[str, int]]:
    """All phrases and tags, each with the number of its first word, by where they end."""
    text = f" {b' '.join(words).decode('latin-1')} "  # phrases are ASCII, so any reading of the other bytes will do
    out, counted, spaces = [], 0, 0
    for end, phrase in _automaton().iter(text):
        spaces += text.count(" ", counted, end)
        counted = end
        out.append((phrase, spaces - phrase.count(" ") - 1))
    return out


def expressions(text: str, after: list[int]) -> list[str]:
    """What stands on the line behind each of these words (ascending numbers), in lower case."""
    out, wanted = [], iter(after)
    number = next(wanted, None)
    for n, word in enumerate(WORD.finditer(text)):
        if n == number:
            line = re.match(r"[^\r\n]*", text[word.end() : word.end() + EXPRESSION_CHARS])
            out.append(line[0].lower())
            number = next(wanted, None)
            if number is None:
                break
    return out


def find_licences(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, the ``notices`` (phrase, label, word number), all ``licences`` and their ``restriction``."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for text in rows["text"]:
                words = plain_words(text)
                places = notices(words)
                named = [(phrase, PHRASES[phrase], word) for phrase, word in places if phrase in PHRASES]
                tags = [word + phrase.count(" ") for phrase, word in places if phrase in TAGS]
                licences = {label for _, label, _ in named}
                restriction = max(map(restriction_of, licences), default=0.0)
                for names, value in map(evaluate, expressions(text, tags) if tags else []):
                    licences.update(names)
                    restriction = max(restriction, value)
                listed = [{"phrase": phrase, "label": label, "word": word} for phrase, label, word in named]
                out.append((len(words), listed, sorted(licences), restriction))
            found = pd.DataFrame(out, columns=["n_words", "notices", "licences", "restriction"])
            found.insert(0, "doc_id", rows["doc_id"].to_numpy())
            yield found

    # The id travels as text: pandas would turn a column with nulls into floats.
    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    notice = "struct<phrase: string, label: string, word: long>"
    found = rows.mapInPandas(
        find, f"doc_id string, n_words long, notices array<{notice}>, licences array<string>, restriction double"
    )
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))
