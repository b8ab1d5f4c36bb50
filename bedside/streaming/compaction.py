"""Named daily files from the rows that the streaming export has written.

Every run compares the rows of each file name with the newest manifest and
rewrites only files that got new rows, into a folder of its own.  The new
manifest lists those and, where nothing changed, the files of earlier runs, all
of which stay readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside import schemas
from bedside.sinks import files
from bedside.streaming.export import StreamOutput

MANIFEST = "file_name string, path string, row_count long, byte_count long, generation long"


def _manifests(spark: SparkSession, publish_dir: str) -> DataFrame:
    """All manifests so far, numbered by ``published``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{publish_dir}/manifest")
    schema = f"{MANIFEST}, published long"
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{publish_dir}/manifest")


def newest_manifest(spark: SparkSession, publish_dir: str) -> DataFrame:
    """The current files: of each, the generation that wrote it last."""
    manifests = _manifests(spark, publish_dir)
    newest = manifests.agg(F.max("published")).first()[0] or 0
    return manifests.filter(F.col("published") == newest).drop("published")


def publish_daily_files(spark: SparkSession, out: StreamOutput, publish_dir: str) -> DataFrame:
    """Bring the named files under ``publish_dir`` up to date and return the newest manifest.

    A file of generation N lies at ``files/N/{path}``.  One run at a time.
    """
    manifests = _manifests(spark, publish_dir)
    newest = manifests.agg(F.max("published")).first()[0] or 0
    current = manifests.filter(F.col("published") == newest).drop("published")
    exports = out.exports(spark)
    counts = exports.groupBy("file_name").agg(F.count(F.lit(1)).alias("row_count"))
    # Rows are only ever added, so a file has new ones exactly if their number differs.
    touched = counts.join(current.select("file_name", "row_count"), ["file_name", "row_count"], "left_anti").select("file_name")
    if touched.isEmpty():
        return current
    generation, target = newest + 1, f"{publish_dir}/manifest/published={newest + 1}"
    written = files.write_named_files(exports.join(touched, "file_name", "left_semi"), f"{publish_dir}/files/{generation}")
    untouched = current.join(touched, "file_name", "left_anti")
    written.select(*schemas.FILE_MANIFEST.fieldNames()).withColumn("generation", F.lit(generation).cast("long")).unionByName(
        untouched
    ).write.mode("overwrite").parquet(target)
    return spark.read.schema(MANIFEST).parquet(target)
