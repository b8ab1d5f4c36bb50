"""The batch export job and the day-range backfill.

``run_batch_export`` classifies every message once and writes the result as a
Parquet rows table partitioned by outcome; the ``outcome=rejected`` partition is
the quarantine table.  The named CSV files are then written from the exported
partition.  Writing the rows table cuts the lineage: a lost executor costs a
re-read of that table, not a re-run of the decode and join.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside import schemas
from bedside.operators import asof, attribution
from bedside.plans import pipeline
from bedside.session import is_written
from bedside.sinks import files
from bedside.sources.lookup import LookupTables


class ReconciliationError(RuntimeError):
    """Exported plus rejected rows do not add up to the input rows."""


@dataclass(frozen=True)
class ExportRun:
    out_dir: str
    folder: str  # of this run, inside out_dir
    rows: DataFrame
    exports: DataFrame
    quarantine: DataFrame
    manifest: DataFrame
    counts: dict

    @property
    def files_dir(self) -> str:
        return f"{self.folder}/files"


# A manifest lists the current files; ``folder`` is where each one lies.
MANIFEST = "file_name string, path string, row_count long, byte_count long, folder string"


def _write_manifest(manifest: DataFrame, out_dir: str, generation: int) -> None:
    manifest.write.mode("overwrite").parquet(f"{out_dir}/manifests/{generation}")


def _manifest(spark: SparkSession, out_dir: str, generation: int) -> DataFrame:
    return spark.read.schema(MANIFEST).parquet(f"{out_dir}/manifests/{generation}")


def _next_generation(spark: SparkSession, out_dir: str) -> int:
    generation = 0
    while is_written(spark, f"{out_dir}/manifests/{generation}"):
        generation += 1
    return generation


def current_manifest(spark: SparkSession, out_dir: str) -> DataFrame:
    """The files that make up an export after all its backfills."""
    out_dir = out_dir.rstrip("/")
    return _manifest(spark, out_dir, _next_generation(spark, out_dir) - 1)


def open_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """The messages still set aside after all backfills and retries of an export, as rows of its row table."""
    out_dir = out_dir.rstrip("/")
    newest = _next_generation(spark, out_dir) - 1
    rows = pipeline.stored_rows(spark, f"{out_dir}/quarantines/{newest}" if newest else f"{out_dir}/rows")
    return rows.filter(F.col("outcome") == pipeline.REJECTED)


def rows_of_files(spark: SparkSession, manifest: DataFrame) -> DataFrame | None:
    """The rows behind the listed files, or none without files; they lie beside the folder of each file."""
    found = None
    for folder in [r["folder"] for r in manifest.select("folder").distinct().collect()]:  # one per run
        rows = pipeline.stored_rows(spark, f"{folder.removesuffix('/files')}/rows").filter(F.col("outcome") == pipeline.EXPORTED)
        part = rows.join(manifest.filter(F.col("folder") == folder).select("file_name"), "file_name", "left_semi")
        found = part if found is None else found.unionByName(part)
    return found


def publish(spark: SparkSession, out_dir: str, manifest: DataFrame, rejects: DataFrame) -> None:
    """Make a manifest and the messages still set aside the export's next generation."""
    generation = _next_generation(spark, out_dir)
    pipeline.store_rows(rejects, f"{out_dir}/quarantines/{generation}")
    _write_manifest(manifest, out_dir, generation)


def reconcile(spark: SparkSession, messages: DataFrame, rows: DataFrame) -> dict:
    """Count input, exported and rejected rows by reason; fail if they disagree."""
    counts = {r["k"]: r["n"] for r in rows.groupBy(F.coalesce("reject_reason", F.lit("exported")).alias("k")).agg(F.count(F.lit(1)).alias("n")).collect()}
    out = {
        "input_rows": messages.count(),
        "exported_rows": counts.get("exported", 0),
        "bad_payload": counts.get("bad_payload", 0),
        "bad_time": counts.get("bad_time", 0),
        "no_match": counts.get("no_match", 0),
    }
    total = out["exported_rows"] + out["bad_payload"] + out["bad_time"] + out["no_match"]
    if total != out["input_rows"]:
        raise ReconciliationError(f"exported plus rejected rows {total} != input rows {out['input_rows']}")
    return out


def run_batch_export(
    spark: SparkSession,
    messages: DataFrame,
    tables: LookupTables,
    out_dir: str,
    zone: str = "UTC",
    file_partitions: int | None = None,
    make_index: Callable[[LookupTables], asof.IntervalIndex] = attribution.visit_index,
) -> ExportRun:
    """Decode, attribute and export all messages; quarantine the rest.

    Writes ``rows`` (Parquet, by outcome), ``files`` (flat CSV files, one per
    file name) and their manifest (Parquet) under ``out_dir``, checks that
    exported plus rejected rows equal the input, and returns the tables read
    back.  ``make_index`` decides whose frames they are: by the latest visit, or by
    bed stay with ``attribution.occupancy_index``.  Where ``out_dir`` holds an export
    already, the new one becomes its next generation and lies in a folder of its own.
    """
    out_dir = out_dir.rstrip("/")
    generation = _next_generation(spark, out_dir)
    target = f"{out_dir}/exports/{generation}" if generation else out_dir
    index = make_index(tables)
    classified = pipeline.classify(messages, index, zone)
    rows = pipeline.write_rows(classified, f"{target}/rows")
    index.remove()
    counts = reconcile(spark, messages, rows)
    exported = rows.filter(F.col("outcome") == pipeline.EXPORTED)
    written = files.write_named_files(exported, f"{target}/files", file_partitions).withColumn("folder", F.lit(f"{target}/files"))
    if generation:
        publish(spark, out_dir, written, rows.filter(F.col("outcome") == pipeline.REJECTED))
    else:
        _write_manifest(written, out_dir, 0)
    return ExportRun(
        out_dir=out_dir,
        folder=target,
        rows=rows,
        exports=exported.select(*pipeline.EXPORT_ROW_COLUMNS),
        quarantine=rows.filter(F.col("outcome") == pipeline.REJECTED).select(*pipeline.QUARANTINE_COLUMNS),
        manifest=_manifest(spark, out_dir, generation).select(*schemas.FILE_MANIFEST.fieldNames()),
        counts=counts,
    )


def run_backfill(
    spark: SparkSession,
    messages: DataFrame,
    tables: LookupTables,
    out_dir: str,
    first_day: str,
    last_day: str,
    zone: str = "UTC",
) -> DataFrame:
    """Re-export the frames whose observation day is in ``[first_day, last_day]``.

    Against the tables as they are now.  The range is written as generation N
    under ``out_dir/backfills/N``: its rows table (quarantine included) and its
    named files.  The new manifest lists the current files of other days,
    whichever run or backfill wrote them, plus the new files of the range, so a
    day's files with no rows left drop out (``current_manifest``).  Nothing that
    was written earlier is modified or removed.  One backfill at a time.
    """
    out_dir = out_dir.rstrip("/")
    generation = _next_generation(spark, out_dir)
    lo, hi = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    index = attribution.visit_index(tables)
    classified = pipeline.classify(messages, index, zone)
    in_range = classified.filter(F.col("obs_date").between(lo, hi))
    target = f"{out_dir}/backfills/{generation}"
    fresh = pipeline.write_rows(in_range, f"{target}/rows")
    index.remove()
    exported = fresh.filter(F.col("outcome") == pipeline.EXPORTED)
    fresh_files = files.write_named_files(exported, f"{target}/files").withColumn("folder", F.lit(f"{target}/files"))
    day = F.to_date(F.substring("file_name", 1, 10))
    others = _manifest(spark, out_dir, generation - 1).filter(~day.between(lo, hi))
    waiting = open_rejects(spark, out_dir).filter(F.col("obs_date").isNull() | ~F.col("obs_date").between(lo, hi))
    rejects = waiting.unionByName(fresh.filter(F.col("outcome") == pipeline.REJECTED))
    publish(spark, out_dir, others.unionByName(fresh_files), rejects)
    return exported.select(*pipeline.EXPORT_ROW_COLUMNS)
