"""Toxicity scores from a weighted lexicon, matched by an Aho-Corasick automaton.

Texts are folded first: look-alike letters of other scripts, and digits and signs
that stand for letters, become the letters they imitate.  The lexicon is learned
from labelled documents: whole words and word beginnings that are much more
frequent in toxic ones, with their log odds as weights.  Phrases in which such a
word is harmless are matched by the same automaton and cancel it.  The summed
weight, also relative to the text's length, becomes a score between 0 and 1 by
a logistic curve fitted to the same documents.

A null or empty text has no matches and gets the lowest score.  Rows without a
label, or with a null text, teach nothing; without toxic examples every score
is 0.  Repeated rows are scored alike.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedside.session import materialize

TRAINING_ROWS = 8_000  # labelled documents that a lexicon is learned from, at most
LEXICON_ENTRIES = 2_000
STEM_LETTERS = range(4, 9)  # lengths of the word beginnings that may become entries
MIN_WEIGHT = 2.0
MIN_EVIDENCE = 14.0  # log-likelihood ratio against chance: one such entry in a million is accidental
# Harmless phrases of words that are otherwise often insults.
EXCEPTIONS = (
    "trash can", "trash bin", "trash bag", "trash collection", "clown fish", "circus clown", "pathetic fallacy",
    "stupid mistake of mine", "loser bracket", "pond scum",
)
# Letters of other scripts, digits and signs, each above or before the Latin letter it is used for.
IMITATIONS = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j", "к": "k",
    "м": "m", "т": "t", "в": "b", "н": "h", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p",
    "τ": "t", "υ": "u", "χ": "x", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a",
    "$": "s", "​": "", "­": "",
}
FOLD = str.maketrans(IMITATIONS)
WORDS = re.compile(r"[^\W_]+")


def fold(text: str | None) -> str:
    """Lower-case words with imitated letters restored, one space around each."""
    return f" {' '.join(WORDS.findall((text or '').lower().translate(FOLD)))} "


@dataclass(frozen=True)
class Lexicon:
    """Entries begin with a space; whole words and phrases end with one too.  Weight 0 marks an exception."""

    weights: dict[str, float]
    curve: tuple[float, float, float]

    @functools.cached_property
    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight))
        found.make_automaton()
        return found

    def features(self, text: str | None) -> tuple[float, float]:
        """Logarithms of the summed weight and of the weight per hundred words."""
        folded = fold(text)
        total, matches = 0.0, []
        if self.weights:
            matches = [(end - size + 1, end, weight) for end, (size, weight) in self.automaton.iter(folded)]
        harmless = [(a, b) for a, b, weight in matches if not weight]
        for a, b, weight in matches:
            if not any(x <= a and b <= y for x, y in harmless):
                total += weight
        return math.log1p(total), math.log1p(100 * total / max(20, folded.count(" ") - 1))

    def score(self, text: str | None) -> float:
        if not self.weights:
            return 0.0
        bias, plain, relative = self.curve
        a, b = self.features(text)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, bias + plain * a + relative * b))))


def _terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many toxic and other texts of each batch every word and word beginning occurs."""
    for rows in batches:
        counts = (Counter(), Counter())
        for text, toxic in zip(rows["text"], rows["toxic"]):
            words = set(fold(text).split())
            entries = {f" {w} " for w in words if len(w) > 2}
            counts[toxic].update(entries | {f" {w[:n]}" for w in words for n in STEM_LETTERS if len(w) >= n})
        good, bad = counts
        entries = list(good.keys() | bad.keys())
        yield pd.DataFrame({"entry": entries, "bad": [bad[e] for e in entries], "good": [good[e] for e in entries]})


def labelled_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text`` and ``toxic`` of the labelled documents, or of the ``TRAINING_ROWS`` with the smallest hashed ids."""
    chosen = (
        labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    )
    return docs.select("doc_id", "text").filter("text IS NOT NULL").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def _without_copies(examples: DataFrame) -> DataFrame:
    """One of each group of copies, or else all words of a text that is copied often would seem to tell something.

    Copies share their smallest hash of five words in a row, and near-copies mostly do.
    """

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import xxhash

        for rows in batches:
            words = [fold(text).split() for text in rows["text"]]
            least = [min(xxhash.xxh3_64_intdigest(" ".join(w[i : i + 5])) for i in range(max(1, len(w) - 4))) >> 1 for w in words]
            yield rows.assign(signature=np.array(least, np.int64))

    signed = examples.mapInPandas(sign, "text string, toxic int, signature long")
    return signed.dropDuplicates(["signature", "toxic"]).select("text", "toxic")


def learn_lexicon(
    examples: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS, max_entries: int = LEXICON_ENTRIES
) -> Lexicon:
    """Learn entries and curve from ``labelled_examples``; of more than ``max_entries`` the most telling ones stay."""
    chosen = materialize(_without_copies(examples), "toxicity-examples")
    n = {r["toxic"]: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    if not n.get(1) or not n.get(0):
        return Lexicon({}, (0.0, 0.0, 0.0))
    odds = F.log((F.col("bad") + 0.5) / (n[1] + 1)) - F.log((F.col("good") + 0.5) / (n[0] + 1))
    share = n[1] / (n[0] + n[1])
    surprise = lambda part, expected: F.when(F.col(part) > 0, F.col(part) * F.log(F.col(part) / (F.col("bad") + F.col("good")) / expected)).otherwise(0.0)
    found = (
        chosen.mapInPandas(_terms, "entry string, bad long, good long")
        .groupBy("entry").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .withColumn("weight", odds).filter(F.col("weight") >= MIN_WEIGHT)
        .filter(surprise("bad", share) + surprise("good", 1 - share) >= MIN_EVIDENCE)
        .orderBy(F.desc(F.col("bad") * F.col("weight")), F.desc(F.length("entry")), "entry").limit(4 * max_entries)
    )
    weights: dict[str, float] = {}
    for row in found.collect():
        entry = row["entry"]
        if len(weights) < max_entries and not any(w.startswith(entry.rstrip()) or entry.startswith(w.rstrip()) for w in weights):
            weights[entry] = row["weight"]
    weights |= {fold(phrase): 0.0 for phrase in exceptions}
    lexicon = Lexicon(weights, (0.0, 0.0, 0.0))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            values = [lexicon.features(text) for text in rows["text"]]
            yield pd.DataFrame(values, columns=["a", "b"]).assign(toxic=rows["toxic"].to_numpy())

    return Lexicon(weights, fit_curve(chosen.mapInPandas(measure, "a double, b double, toxic int").toPandas()))


def fit_curve(points: pd.DataFrame) -> tuple[float, float, float]:
    """Logistic regression of the label on both features, by Newton's method with a light penalty."""
    x = np.column_stack([np.ones(len(points)), points["a"], points["b"]])
    y, w = points["toxic"].to_numpy(float), np.zeros(3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag([1e-6, 0.1, 0.1])
        w += np.linalg.solve(hessian, x.T @ (y - p) - np.array([0, 0.1, 0.1]) * w)
    return tuple(float(v) for v in w)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` with their ``toxicity``; a column of that name is replaced."""
    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        return pd.Series([lexicon.score(x) for x in texts], dtype=float)

    return docs.withColumn("toxicity", toxicity(F.col("text")))
