"""Secrets in texts, found through a trigram index, all in DataFrame functions.

Every rule is a regular expression, from which follows a Boolean query on
trigrams: of each group of literals that the expression can't do without, a text
must hold all trigrams of one.  The index lists, for each trigram of these
queries, the texts that hold it; the lists are intersected as the query says, and
only the candidates are verified with the expression itself.  A rule without
mandatory trigrams is verified on every text.

Positions count code points; ends are exclusive.  A null or empty text has no
secrets; repeated rows give the same result each.
"""

from __future__ import annotations

import functools
import operator
import re
import re._constants as C
import re._parser
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedside.session import materialize


@dataclass(frozen=True)
class Rule:
    """``pattern`` in the syntax that Java and Python share; a match counts if its group ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    least: int
    group: int = 0

    @functools.cached_property
    def needs(self) -> tuple[tuple[str, ...], ...]:
        """Groups of lower-case literals: every match holds one of each group, in some case."""
        return mandatory_literals(self.pattern)


RULES = (
    Rule(
        "assign", "(?i:(password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 6, 2,
    ),
    Rule("access", "AKIA[A-Z0-9]+", 20),
    # Shorter runs can't count, so they need not match.
    Rule("hex", "[0-9a-f]{24,}", 24),
    # Keys and signed tokens that the other rules cut short or miss.
    Rule("block", "-----BEGIN [A-Z ]*PRIVATE KEY-----", 1),
    Rule("signed", "eyJ[A-Za-z0-9_-]{10,}\\.eyJ[A-Za-z0-9_-]{10,}\\.[A-Za-z0-9_-]{10,}", 1),
)


MOST_LITERALS = 64  # alternatives that are told apart before a query is closed


def _spelled_out(parsed) -> set[str] | None:
    """All texts that a part of an expression matches, in lower case, or none if they are too many."""
    texts = {""}
    for op, value in parsed:
        if op is C.LITERAL:
            some = {chr(value).lower()}
        elif op is C.IN and all(kind is C.LITERAL for kind, _ in value):
            some = {chr(c).lower() for _, c in value}
        elif op is C.SUBPATTERN:
            some = _spelled_out(value[3])
        elif op is C.BRANCH:
            parts = [_spelled_out(part) for part in value[1]]
            some = None if None in parts else set().union(*parts)
        elif op in (C.MAX_REPEAT, C.MIN_REPEAT) and value[1] == 1:
            some = _spelled_out(value[2])
            some = some if value[0] or some is None else some | {""}
        else:
            some = None
        if some is None or len(texts) * len(some) > MOST_LITERALS:
            return None
        texts = {a + b for a in texts for b in some}
    return texts


def mandatory_literals(pattern: str) -> tuple[tuple[str, ...], ...]:
    """Groups of literals of three or more characters, one of each of which every match of ``pattern`` holds."""
    groups: list[set[str]] = []

    def walk(parsed) -> None:
        texts = {""}
        for item in [*parsed, None]:
            some = _spelled_out([item]) if item else None
            if some is not None and len(texts) * len(some) <= MOST_LITERALS:
                texts = {a + b for a in texts for b in some}
                continue
            groups.append(texts)
            texts = some or {""}
            if some is None and item and item[0] is C.SUBPATTERN:
                walk(item[1][3])
            elif some is None and item and item[0] in (C.MAX_REPEAT, C.MIN_REPEAT) and item[1][0]:
                walk(item[1][2])

    walk(re._parser.parse(pattern))
    # A literal that holds another of its group asks for nothing more.
    least = [sorted(x for x in group if not any(y != x and y in x for y in group)) for group in groups]
    return tuple(dict.fromkeys(tuple(group) for group in least if min(map(len, group)) > 2))


def trigrams(literal: str) -> list[str]:
    return sorted({literal[i : i + 3] for i in range(len(literal) - 2)})


def trigram_index(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """The posting lists: a row for each of the ``vocabulary``'s trigrams and text (``key``) that holds it."""
    lower = F.lower("text")
    held = F.array_compact(F.array(*[F.when(F.contains(F.col("lower"), F.lit(t)), F.lit(t)) for t in vocabulary]))
    return docs.select("key", lower.alias("lower")).select("key", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``key`` and ``kinds``: the rules with trigrams whose query each text meets."""
    vocabulary = sorted({t for rule in rules for group in rule.needs for literal in group for t in trigrams(literal)})
    postings = trigram_index(docs, vocabulary)
    has = {t: F.bool_or(F.col("trigram") == t).alias(f"has {t}") for t in vocabulary}
    lists = postings.groupBy("key").agg(*has.values())
    every = lambda literal: functools.reduce(operator.and_, [F.col(f"`has {t}`") for t in trigrams(literal)])
    one_of = lambda group: functools.reduce(operator.or_, map(every, group))
    queries = {rule.kind: functools.reduce(operator.and_, map(one_of, rule.needs)) for rule in rules if rule.needs}
    kinds = F.array_compact(F.array(*[F.when(query, F.lit(kind)) for kind, query in queries.items()]))
    return lists.select("key", kinds.alias("kinds")).filter(F.size("kinds") > 0)


def spans_of(rule: Rule, text: Column) -> Column:
    """All spans of a rule: (begin, end, rank among the rules), from the pieces of text around its matches."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    counted = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else matches
    lengths = F.transform(
        F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), matches.alias("match"), counted.alias("part")),
        lambda x: F.struct(
            F.length(x["gap"]).alias("gap"), F.coalesce(F.length(x["match"]), F.lit(0)).alias("size"),
            F.coalesce(F.length(x["part"]), F.lit(0)).alias("part"),
        ),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin:int,end:int>>").alias("found"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        end = begin + x["size"]
        one = F.array(F.struct(begin.alias("begin"), end.alias("end")))
        found = F.when(x["part"] >= rule.least, F.concat(state["found"], one)).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    spans = F.aggregate(lengths, start, step, lambda state: state["found"])
    return F.when(F.size(matches) > 0, spans).otherwise(start["found"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and an array of (begin, end) for each rule, named by its kind."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("key", F.xxhash64("doc_id", "text"))
    chosen = materialize(candidates(rows, rules), "secret-candidates")
    none = F.array().cast("array<struct<begin:int,end:int>>")
    everywhere = [spans_of(rule, F.col("text")).alias(rule.kind) for rule in rules if not rule.needs]
    verified = [
        F.when(F.array_contains("kinds", rule.kind), spans_of(rule, F.col("text"))).otherwise(none).alias(rule.kind)
        for rule in rules if rule.needs
    ]
    return rows.join(chosen, "key", "left").select("doc_id", *everywhere, *verified)
