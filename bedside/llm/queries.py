"""Jobs over whole tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

The folder holds ``documents``, ``pages``, ``benchmark`` and ``labels`` as
Parquet.  Tokenizer files are looked up in the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside.llm import (
    decontamination, exact_dedup, licences, packing, personal_data, ranked_search, runs, secret_scan, simhash, substring_dedup,
    token_counts, toxicity, warc,
)
from bedside.session import new_run_dir

CONTEXT_TOKENS = 4096


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _listed(spans: Column) -> Column:
    """Spans as ``kind:begin:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")


def _of_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(F.col(spans), lambda s: s["kind"] == kind)).cast("long")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and places by pattern, and all places with the tagger's."""
    docs = table(spark, tables_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.train_tagger(docs))
    return found.select(
        "doc_id", *[_of_kind("pattern_spans", kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(_listed(F.col("pattern_spans")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document that stays of every group with equal text, for each of its members."""
    index = exact_dedup.DigestIndex(new_run_dir(spark, "digest-index"))
    found = exact_dedup.deduplicate(table(spark, tables_dir, "documents"), index)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    counts = token_counts.token_counts(table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts and places by the base rules, and all places."""
    found = secret_scan.find_secrets(table(spark, tables_dir, "documents"))
    base = ("assign", "access", "hex")
    kinds = [*base, *(rule.kind for rule in secret_scan.RULES if rule.kind not in base)]

    def ranked(n: int, kind: str) -> Column:
        return F.transform(
            kind, lambda s: F.struct(s["begin"].alias("begin"), F.lit(n).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"))
        )

    def in_order(some: list[str]) -> Column:
        return _listed(F.array_sort(F.concat(*[ranked(n, kind) for n, kind in enumerate(some)])))

    return found.select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(in_order(list(base)), 256).alias("base_sha256"), in_order(kinds).alias("spans"),
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives and list the records read back from them."""
    folder = new_run_dir(spark, "archives")
    records = warc.read_archives(warc.write_archives(table(spark, tables_dir, "pages"), folder), folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, tokenised and packed into training sequences of up to 2048 tokens."""
    return packing.pack(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that are removed as repeats of earlier documents, and a digest of the rest."""
    found = substring_dedup.remove_repeats(table(spark, tables_dir, "documents"), window=50)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), "longest_removed")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and group of every document."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every copy of a benchmark passage in a document, with its place and number of edits."""
    return decontamination.find_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, from a lexicon learned on four fifths of the labels."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    lexicon = toxicity.learn_lexicon(toxicity.labelled_examples(docs, labels.filter(~_held_out())))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), lexicon)
    return scored.select(
        "doc_id", _held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


# The notices whose places are counted; the scan finds more.
COUNTED_NOTICES = ("gnu general public license", "apache license", "cc by", "mit license")


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in every document, the places of the commonest notices, and how much all of them restrict reuse."""
    found = licences.find_licences(table(spark, tables_dir, "documents")).withColumn(
        "base", F.filter("notices", lambda x: x["phrase"].isin(*COUNTED_NOTICES))
    )
    labels = F.array_join(F.array_sort(F.array_distinct(F.col("base.label"))), ",")
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"), labels.alias("base_labels"),
        F.array_join("licences", ",").alias("labels"), F.col("restriction").alias("score"),
    )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Number of periodic runs in each text, the one with most periods, and digests of all runs and of the collapsed text."""
    found = runs.find_runs(docs)

    def more_periods(x: Column, y: Column) -> Column:
        """Order by length / period, compared exactly, then by first word and period."""
        a, b = x["length"] * y["period"], y["length"] * x["period"]
        first = F.when(x["start"] != y["start"], x["start"] - y["start"]).otherwise(x["period"] - y["period"])
        return F.when(a != b, F.signum(b - a)).otherwise(F.signum(first)).cast("int")

    best = F.try_element_at(F.array_sort("runs", more_periods), F.lit(1))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that match each benchmark item best, for a look at where its words come from."""
    return ranked_search.search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), top=20)
