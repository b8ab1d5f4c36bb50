"""Exact deduplication against a persistent digest index.

The index is a table of text digests, bucketed and sorted by digest.  A new
batch is reduced to one candidate per digest, matched with the index by a
sort-merge anti-join that leaves the index where it lies, and only unseen
digests are appended.  Texts are equal when they are the same after all ASCII
white space is deleted; a null text counts as empty.

Within a batch the longest original text represents its group, then the
smallest id (a null id last).  A digest that an earlier batch stored keeps that
batch's id: when the stored document comes again it stays and its copies don't,
however long they are.  Rows that repeat the representative's id and text are
copies like any other: one row stays, the longest.  An empty batch gives an empty
result.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside.session import is_written, materialize, new_run_dir

BUCKET_DIGESTS = 500_000  # of the first batch, in a bucket
WHITE_SPACE = r"[ \t\n\x0B\f\r]+"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without ASCII white space, as 32 bytes."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256))


@dataclass(frozen=True)
class DigestIndex:
    """A bucketed digest table at ``path``, with as many buckets as suit its first batch."""

    path: str

    def buckets(self, spark: SparkSession, digests: int) -> int:
        """The table's number of buckets, chosen and noted down when it is new and about to get ``digests`` rows."""
        note = f"{self.path}/_buckets"  # readers of the table pass over such names
        if not is_written(spark, note):
            least = int(spark.conf.get("spark.sql.shuffle.partitions"))
            chosen = max(least, -(-digests // BUCKET_DIGESTS))
            spark.range(1).select(F.lit(chosen).alias("buckets")).write.mode("overwrite").parquet(note)
        return spark.read.schema("buckets int").parquet(note).first()["buckets"]

    def table(self, spark: SparkSession, buckets: int) -> str:
        """Register the folder in this session's catalog and return the table's name."""
        name = "digest_index_" + uuid.uuid5(uuid.NAMESPACE_URL, self.path).hex
        if not spark.catalog.tableExists(name):
            spark.sql(
                f"CREATE TABLE {name} (digest BINARY, keep_id BIGINT) USING parquet "
                f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{self.path}'"
            )
        return name


def deduplicate(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Match a batch with the index, append its unseen texts and return one row per input row.

    Columns: ``doc_id``, ``keep_id``, ``group_size`` (rows of this batch with an
    equal text), ``kept``, ``digest`` and ``points``, the text's length.
    """
    spark = docs.sparkSession
    keys = materialize(
        docs.select(
            F.col(id_col).cast("long").alias("doc_id"),
            text_digest(F.col(text_col)).alias("digest"),
            F.char_length(F.coalesce(F.col(text_col), F.lit(""))).alias("points"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "digests",
    )
    best = F.min(F.struct((-F.col("points")).alias("shortness"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    groups = materialize(
        keys.groupBy("digest").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size")), "digest-groups"
    )
    buckets = index.buckets(spark, groups.count())
    name = index.table(spark, buckets)
    unseen = groups.select("digest", F.col("best.doc_id").alias("keep_id")).join(
        spark.table(name).select("digest").hint("merge"), "digest", "left_anti"
    )
    (
        unseen.repartition(buckets, "digest")
        .write.mode("append").format("parquet").option("path", index.path)
        .bucketBy(buckets, "digest").sortBy("digest").saveAsTable(name)
    )
    decisions = materialize(
        groups.join(spark.table(name).hint("merge"), "digest").select(
            "digest", "keep_id", "group_size",
            F.when(F.col("best.doc_id").eqNullSafe(F.col("keep_id")), F.col("best.row")).alias("keep_row"),
        ),
        "digest-decisions",
    )
    # Texts that an earlier batch stored under another id than this batch's longest: their own document may be here too.
    stored = decisions.filter("keep_row IS NULL").select("digest", "keep_id")
    if not stored.isEmpty():
        again = keys.join(stored, "digest").filter(F.col("doc_id").eqNullSafe(F.col("keep_id"))).groupBy("digest").agg(
            F.min(F.struct(-F.col("points"), "row"))["row"].alias("stored_row")
        )
        decisions = materialize(
            decisions.join(again, "digest", "left").withColumn("keep_row", F.coalesce("keep_row", "stored_row")).drop("stored_row"),
            "digest-decisions",
        )
    return keys.join(decisions, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("row").eqNullSafe(F.col("keep_row")).alias("kept"), "digest", "points"
    )


def without_exact_copies(docs: DataFrame, index: DigestIndex | None = None) -> DataFrame:
    """The documents whose text is new, with all their columns; one row of each group of equal texts."""
    spark = docs.sparkSession
    index = index or DigestIndex(new_run_dir(spark, "digest-index"))

    def match(doc_id: Column, points: Column, digest: Column) -> Column:
        return F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(" "), points, F.lit(" "), F.hex(digest))

    kept = deduplicate(docs, index).filter("kept").select(match(F.col("doc_id"), F.col("points"), F.col("digest")).alias("__match"))
    length = F.char_length(F.coalesce(F.col("text"), F.lit("")))
    matched = docs.withColumn("__match", match(F.col("doc_id").cast("long"), length, text_digest(F.col("text"))))
    # One column for both steps, so that texts are shuffled once.
    return matched.join(kept, "__match", "left_semi").dropDuplicates(["__match"]).select(*docs.columns)
