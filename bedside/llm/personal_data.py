"""Personal data in texts: e-mail and network addresses, card and phone numbers.

Fixed patterns find the usual forms.  A character tagger (``tagger``) adds forms
that they miss, such as phone numbers without a country code.  Its spans may have
any form; they count where their digits or letters can make up a value of their
kind and they touch no span of the patterns.  The tagger is trained on snippets of
the documents into which made-up values, whose places are known, are inserted,
next to look-alikes such as dates and hashes.

Positions count code points; ends are exclusive.  A null or empty text has no
spans; a null id stays null.  Repeated rows give the same result each.
"""

from __future__ import annotations

import bisect
import itertools
import random
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedside.llm.tagger import WINDOW, Tagger, train

KINDS = ("email", "ip", "card", "phone")
SNIPPETS = 400  # documents that training snippets are cut from, about
SNIPPET_CHARS = 20 * WINDOW  # of each, from anywhere in its text
EXAMPLES = 3_000
Span = tuple[str, int, int]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def luhn(number: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return (doubled + sum(map(int, number[-1::-2]))) % 10 == 0


def _is_ip(text: str) -> bool:
    parts = [p.lstrip("0") for p in text.split(".")]
    return len(parts) == 4 and all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def _is_card(text: str) -> bool:
    return 12 <= len(number := digits(text)) <= 19 and luhn(number)


def _emails(text: str) -> Iterator[Span]:
    """Matches of a local part and ``DOMAIN``, looked for from each ``@`` so that long runs cost no more than once."""
    free = 0
    at = text.find("@")
    while at >= 0:
        begin = at
        while begin > free and text[begin - 1] in LOCAL:
            begin -= 1
        match = DOMAIN.match(text, at) if begin < at else None
        if match:
            yield "email", begin, match.end()
        free = match.end() if match else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by begin and then kind; matches that fail their check are dropped."""
    found = list(_emails(text))
    for kind, pattern, check in (
        ("ip", IP, _is_ip), ("card", CARD, _is_card), ("phone", PHONE, lambda x: 9 <= len(digits(x)) <= 15)
    ):
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if check(m[0])]
    return in_order(found)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


LETTER = re.compile(r"[^\W\d_]")


def _numbers(text: str) -> list[int]:
    return [int(x) for x in re.findall(r"[0-9]{1,20}", text)]


# What the characters of a tagged span must make up, whatever stands between them.
HOLDS: dict[str, Callable[[str], object]] = {
    "email": lambda x: x.count("@") == 1 and all(map(LETTER.search, x.split("@"))),
    "ip": lambda x: len(_numbers(x)) == 4 and max(_numbers(x)) <= 255 and not LETTER.search(x),
    "card": lambda x: _is_card(x) and not LETTER.search(x),
    "phone": lambda x: 9 <= len(digits(x)) <= 15 and not x.isdigit() and not LETTER.search(x),
}


def tagged_spans(text: str, tagger: Tagger, taken: list[Span]) -> list[Span]:
    """Spans of the tagger that can be values of their kind and overlap none of ``taken``, which are in order."""
    found, taken = [], sorted((a, b) for _, a, b in taken)
    reach = list(itertools.accumulate((b for _, b in taken), max, initial=0))  # the latest end of the first so many
    for kind, begin, end in tagger.spans(text):
        begin += len(text[begin:end]) - len(text[begin:end].lstrip(" ,.:;="))
        end -= len(text[begin:end]) - len(text[begin:end].rstrip(" ,.:;="))
        if HOLDS[kind](text[begin:end]) and reach[bisect.bisect_left(taken, (end, 0))] <= begin:
            found.append((kind, begin, end))
    return found


def made_up_value(rng: random.Random) -> tuple[str | None, str]:
    """A made-up value for training and its kind, or none for a look-alike."""
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    word = lambda: "".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(2, 9)))
    kind = rng.choice([*KINDS, *KINDS, None, None, None])
    if kind == "email":
        sign = rng.choice(["@", "@", " @ ", " @ ", "(@)", " (@) "])
        return kind, f"{word()}{rng.choice(['', '.', '_'])}{rng.choice(['', number(2)])}{sign}{word()}.{rng.choice(['com', 'org', 'example.net'])}"
    if kind == "ip":
        return kind, rng.choice([".", ".", " . "]).join(str(rng.randint(0, 255)) for _ in range(4))
    if kind == "card":
        body = rng.choice("3456") + number(14)
        whole = next(body + d for d in "0123456789" if luhn(body + d))
        return kind, rng.choice(["", " ", "-", ".", " - "]).join(whole[i : i + 4] for i in range(0, 16, 4))
    if kind == "phone":
        sizes = rng.choice([(3, 3, 4), (3, 3, 4), (3, 4, 4), (5, 6), (5, 3, 3), (2, 2, 2, 2, 2), (2, 2, 2, 2, 2), (2, 2, 2, 2, 2), (4, 3, 4), (4, 2, 3, 3), (3, 7), (2, 4, 4)])
        groups = [number(n) for n in sizes]
        if rng.random() < 0.4:
            groups[0] = "0" + groups[0][1:]
        if rng.random() < 0.3:
            groups[0] = f"({groups[0]})"
        return kind, rng.choice(["", "", "", f"+{rng.randint(1, 99)} "]) + rng.choice([" ", "-", ".", "/", " "]).join(groups)
    return None, rng.choice([
        f"20{number(2)}-0{rng.randint(1, 9)}-{rng.randint(10, 28)}", f"{rng.randint(10, 23)}:{rng.randint(10, 59)}:{rng.randint(10, 59)}",
        f"{number(2)}.{number(2)}", f"v{number(1)}.{number(2)}.{number(1)}", number(rng.randint(1, 9)), f"{number(3)},{number(3)}",
        "".join(rng.choice("0123456789abcdef") for _ in range(rng.randint(16, 40))), f"@{word()}", f"{number(4)}-{number(4)}",
        f"{number(1)}, {number(2)}, {number(2)}", f"{rng.randint(1, 9)},{number(3)},{number(3)},{number(3)}", f"{number(2)}/{number(2)}/20{number(2)}",
        f"{number(3)} + {number(3)} = {number(4)}",
    ])


def training_examples(snippets: list[str], count: int, seed: int = 11) -> list[tuple[str, list[Span]]]:
    """Texts of up to a window's length, cut from longer ones with made-up values at known places."""
    rng, out = random.Random(seed), []
    around = [s for s in snippets if len(s) >= WINDOW] or ["this text is here only to stand around the values " * 4]
    for _ in range(count):
        text, spans, skip = "", [], rng.randint(0, 30)
        source = rng.choice(around)
        while len(text) < skip + WINDOW:
            at = rng.randrange(len(source) - WINDOW + 1)
            text += re.sub(r"[0-9@]", "", source[at : at + rng.randint(0, 70)]) + rng.choice([" ", " ", "\n", ": ", " = "])
            kind, value = made_up_value(rng)
            if kind:
                spans.append((kind, len(text), len(text) + len(value)))
            text += value + rng.choice([" ", " ", ". ", ", ", "\n"])
        size = rng.choice([WINDOW, WINDOW, rng.randint(20, WINDOW)])  # texts may end within their last window
        moved = [(kind, max(0, a - skip), min(size, b - skip)) for kind, a, b in spans]
        out.append((text[skip : skip + size], [span for span in moved if span[1] < span[2]]))
    return out


def train_tagger(docs: DataFrame, snippets: int = SNIPPETS, examples: int = EXAMPLES) -> Tagger:
    """Train on snippets of about ``snippets`` documents, those whose hashed ids fall into that share.

    Only the chosen snippets reach the driver, however many documents or partitions there are.
    """
    texts = docs.select(F.xxhash64("doc_id").alias("hash"), "text").filter("text IS NOT NULL")
    share = min(1.0, snippets / max(1, texts.count()))
    begin = 1 + F.pmod(F.xxhash64("hash"), F.greatest(F.lit(1), F.char_length("text") - SNIPPET_CHARS))
    chosen = texts.filter(F.pmod("hash", F.lit(1_000_000_007)) < int(share * 1_000_000_007) + 1).select(
        F.substring("text", begin, F.lit(SNIPPET_CHARS)).alias("text")
    )
    # Twice the number only comes about where an id repeats.
    return train(training_examples(sorted(r["text"] for r in chosen.limit(2 * snippets).collect()), examples), KINDS)


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``doc_id`` with the ``pattern_spans`` and all ``spans`` of each text, as arrays of (kind, begin, end)."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row = lambda spans: [{"kind": k, "begin": a, "end": b} for k, a, b in spans]
        for rows in batches:
            base, every = [], []
            for text in rows.pop("text"):
                spans = pattern_spans(text or "")
                base.append(row(spans))
                every.append(row(in_order(spans + tagged_spans(text or "", tagger, spans))))
            yield rows.assign(pattern_spans=base, spans=every)

    spans = "array<struct<kind: string, begin: int, end: int>>"
    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    found = rows.mapInPandas(find, f"doc_id string, pattern_spans {spans}, spans {spans}")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))
