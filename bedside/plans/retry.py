"""A second try for messages that no visit claimed, once the patient tables have caught up.

The messages still set aside as unmatched are attributed again.  The files that
gain lines are written anew, with their earlier lines, as the export's next
generation; its quarantine no longer holds the exported messages.  Frames that
an earlier run exported stay as they are, and so do the earlier files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside import schemas
from bedside.operators import attribution, decode
from bedside.plans import batch, pipeline
from bedside.sinks import files
from bedside.sources.lookup import LookupTables


def retry_unmatched(spark: SparkSession, tables: LookupTables, out_dir: str, zone: str = "UTC") -> DataFrame:
    """Export what now finds a visit from the quarantine of the export in ``out_dir``; return those rows.

    Without any such row nothing new is published.  One run at a time.
    """
    out_dir = out_dir.rstrip("/")
    target = f"{out_dir}/retries/{uuid.uuid4().hex[:12]}"
    waiting = batch.open_rejects(spark, out_dir)
    unmatched = F.col("reject_reason") == decode.NO_MATCH
    messages = waiting.filter(unmatched).select(*schemas.MESSAGES.fieldNames())
    retried = pipeline.write_rows(pipeline.classify(messages, attribution.visit_index(tables), zone), f"{target}/retried")
    batch.reconcile(spark, messages, retried)
    matched = retried.filter(F.col("outcome") == pipeline.EXPORTED)
    if not matched.isEmpty():
        touched = matched.select("file_name").distinct()
        manifest = batch.current_manifest(spark, out_dir)
        earlier = batch.rows_of_files(spark, manifest.join(touched, "file_name", "left_semi"))
        whole = pipeline.store_rows(matched if earlier is None else matched.unionByName(earlier), f"{target}/rows")
        written = files.write_named_files(whole, f"{target}/files").withColumn("folder", F.lit(f"{target}/files"))
        still = waiting.filter(~unmatched).unionByName(retried.filter(F.col("outcome") == pipeline.REJECTED))
        batch.publish(spark, out_dir, manifest.join(touched, "file_name", "left_anti").unionByName(written), still)
    return matched.select(*pipeline.EXPORT_ROW_COLUMNS)
