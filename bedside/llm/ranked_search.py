"""Ranked lexical search: the best documents for many queries at once, exactly.

Scores are those of BM25 in whole numbers: a term weighs more the fewer documents
hold it, and counts more the oftener it stands in a short document.

Documents are first reduced to the counts of the terms that any query asks for.
Every task then indexes its documents in parts of bounded size.  The posting list
of a term is clustered by document similarity: each document joins the one most
similar to it among a few of the list.  A block keeps the greatest value of each
term over its documents, so a query's weights applied to that summary bound the
scores inside.  Blocks are skipped only where the bound stays below the query's
current last place; all other documents are scored in full.  Terms are taken
rarest first, and a query is done with a part once its remaining terms together
can't reach that place.  What a part leaves as last place holds for the next.

Terms are runs of ASCII letters and digits and of all characters outside ASCII;
only A-Z are lower-cased.  Null and empty texts have none and match nothing.
Equal scores go by ascending ``doc_id``, a null id last; repeated documents each
take a place.  Rows that repeat a query's id and text are one query; an id with
several texts gets a ranking for each.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bedside.llm.words import plain_words
from bedside.session import materialize

QUERY_CHARS = 1_000_000  # queries are answered in blocks of about so many characters
PART_CELLS = 16_000_000  # documents times terms of a part that is indexed at once
BLOCK_DOCS = 32  # in a block of a posting list, on average
NO_ID = 2**63 - 1  # stands for a null id, so that it sorts last


@dataclass(frozen=True)
class Query:
    number: int
    terms: np.ndarray  # rarest first
    weights: np.ndarray  # of each term, times its repeats


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, the number of all terms ``n``, and the numbers and counts of those in the vocabulary."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for text in rows["text"]:
                words = plain_words(text)
                counts = Counter(map(vocabulary.get, words))
                counts.pop(None, None)
                out.append((len(words), list(counts.keys()), list(counts.values())))
            found = pd.DataFrame(out, columns=["n", "terms", "counts"])
            found.insert(0, "doc_id", rows["doc_id"].to_numpy())
            yield found

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    return rows.mapInPandas(count, "doc_id long, n long, terms array<int>, counts array<long>")


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def term_values(counts: np.ndarray, lengths: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What a term with these counts in documents of these lengths is worth, before its weight."""
    stretch = 75 + 25 * lengths * documents // max(1, total)
    return 1_000_000_000 * counts // (1000 * counts + 12 * stretch)


class TopDocuments:
    """The best ``top`` documents of a query so far."""

    def __init__(self, top: int):
        self.top = top
        self.scores = self.ids = np.zeros(0, np.int64)

    @property
    def last_place(self) -> int:
        """The least score that can still enter."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.last_place
        scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
        best = np.lexsort((ids, -scores))[: self.top]
        self.scores, self.ids = scores[best], ids[best]


def blocks_of(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order the documents of a posting list (rows of ``values``) by similarity; return it and where each block begins."""
    some = np.linspace(0, len(values) - 1, -(-len(values) // BLOCK_DOCS)).astype(np.int64)
    lengths = np.sqrt((values.astype(np.float32) ** 2).sum(axis=1)) + 1
    unit = values / lengths[:, None].astype(np.float32)
    nearest = (unit @ unit[some].T).argmax(axis=1)
    order = np.argsort(nearest, kind="stable")
    return order, np.flatnonzero(np.diff(nearest[order], prepend=-1))


def search_part(values: np.ndarray, ids: np.ndarray, queries: list[Query], best: list[TopDocuments]) -> None:
    """Bring ``best`` up to date with these documents; ``values`` has a row for each and a column for each term."""
    greatest = values.max(axis=0).astype(np.int64)
    asking: dict[int, list[tuple[int, int]]] = {}  # term: queries, and the most that it and their rarer-to-come terms can add
    for q, query in enumerate(queries):
        ahead = np.cumsum((query.weights * greatest[query.terms])[::-1])[::-1]
        for term, bound in zip(query.terms.tolist(), ahead.tolist()):
            asking.setdefault(term, []).append((q, bound))
    seen = np.zeros((len(queries), len(ids)), bool)
    # Any order gives the same result; rare terms first raise the last places soonest.
    for term in sorted(asking, key=lambda t: (np.count_nonzero(values[:, t]), t)):
        if not greatest[term]:
            continue
        open_queries = [q for q, bound in asking[term] if bound >= best[q].last_place]
        if not open_queries:
            continue
        rows = np.flatnonzero(values[:, term])
        columns = np.unique(np.concatenate([queries[q].terms for q in open_queries]))
        listed = values[np.ix_(rows, columns)]
        order, begins = blocks_of(listed)
        rows, listed = rows[order], listed[order]
        summaries = np.maximum.reduceat(listed, begins)
        sizes = np.diff(begins, append=len(rows))
        for q in open_queries:
            own = np.searchsorted(columns, queries[q].terms)
            bounds = summaries[:, own].astype(np.int64) @ queries[q].weights
            wanted = np.flatnonzero(np.repeat(bounds >= best[q].last_place, sizes) & ~seen[q, rows])
            if len(wanted):
                seen[q, rows[wanted]] = True
                best[q].add(listed[np.ix_(wanted, own)].astype(np.int64) @ queries[q].weights, ids[rows[wanted]])


def _search_block(docs: DataFrame, texts: list[str], top: int) -> DataFrame:
    """``query`` (its place in ``texts``), ``doc_id`` and ``score`` of the best documents of every task."""
    asked = [Counter(plain_words(text)) for text in texts]
    vocabulary = {word: n for n, word in enumerate(sorted(set().union(*asked)))}
    counted = materialize(term_counts(docs, vocabulary), "term-counts")
    documents, total = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # one row a term
    weight = {term: term_weight(documents, n) for term, n in holding.items()}
    queries = []
    for number, words in enumerate(asked):
        known = sorted((holding[t], t, n) for word, n in words.items() if (t := vocabulary[word]) in holding)
        queries.append(Query(
            number, np.array([t for _, t, _ in known], np.int64), np.array([weight[t] * n for _, t, n in known], np.int64)
        ))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [TopDocuments(top) for _ in queries]
        size = max(1, PART_CELLS // max(1, len(vocabulary)))
        for rows in (batch[at : at + size] for batch in batches for at in range(0, len(batch), size)):
            held = rows["terms"].map(len).to_numpy()
            terms, counts = (np.concatenate(rows[name].to_list()).astype(np.int64) for name in ("terms", "counts"))
            values = np.zeros((len(rows), len(vocabulary)), np.int32)
            lengths = np.repeat(rows["n"].to_numpy(), held)
            values[np.repeat(np.arange(len(rows)), held), terms] = term_values(counts, lengths, documents, total)
            search_part(values, rows["doc_id"].to_numpy(), queries, best)
        for query, found in zip(queries, best):
            if len(found.ids):
                yield pd.DataFrame({"query": query.number, "doc_id": found.ids, "score": found.scores})

    if not vocabulary:
        return docs.sparkSession.createDataFrame([], "query int, doc_id long, score long")
    return counted.filter(F.size("terms") > 0).mapInPandas(search, "query int, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, top: int = 20) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``top`` best documents for each query (``item_id``, ``text``)."""
    asked = queries.select("item_id", "text").filter("text IS NOT NULL").distinct()
    blocks = 1 + (asked.agg(F.sum(F.char_length("text"))).first()[0] or 0) // QUERY_CHARS
    place = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    found = None
    for block in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        names = docs.sparkSession.createDataFrame(
            [(n, r["item_id"]) for n, r in enumerate(rows)], f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}"
        )
        ranked = (
            _search_block(docs, [r["text"] for r in rows], top).withColumn("rank", F.row_number().over(place))
            .filter(F.col("rank") <= top).join(F.broadcast(names), "query")
            .select("item_id", "rank", F.expr(f"nullif(doc_id, {NO_ID})").alias("doc_id"), "score")
        )
        found = ranked if found is None else found.unionByName(ranked)
    return found
