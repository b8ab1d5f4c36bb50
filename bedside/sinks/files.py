"""Flat, named export files written by the executors.

Spark's file writers cannot choose file names, so the flat layout
``{day}.{csn}.{source}.{unit}.csv`` is written with ``mapInArrow``: rows are
shuffled on the file name, sorted within each partition by (file, observation
time, line) and streamed into one file at a time.  Each file is written under a
temporary name unique to the task attempt and then renamed into place, so a
retried or speculative task rewrites the same bytes and a reader never sees a
half-written file.  Only a file's own rows pass through its task, in Arrow
batches, written as whole buffer slices; nothing is collected on the driver.

Paths keep the name as written except ``/`` and control characters, which are
written as upper-case ``%XX``.

The partitioned layout, one folder per day, encounter, source and unit, is written
the same way: Spark's own writer moves every file once more when a job ends, one
after another on the driver, which takes far longer than writing so many small files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedside import schemas


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme: one without means the default file system, as in Spark's own writers."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hadoop).toString()


def _file_writer(root: str, part: str | None = None):
    """The per-partition writer, run by ``mapInArrow`` on sorted rows.

    With ``part``, names are partition folders (``key=value/...``, as ``_folder``
    makes them), and each gets a file of that name and the task's number.

    Lines arrive as Arrow string arrays whose UTF-8 bytes are contiguous, so
    each run of rows of one file is written as a single slice of the batch's
    data buffer: no per-row Python work.  The function is self-contained (no
    module-level helpers) so that Spark ships it to Python workers by value.
    """

    def write(batches):
        from urllib.parse import urlparse

        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc
        from pyarrow import fs
        from pyspark import TaskContext

        def escape(name):
            special = "/" if part is None else "\"#'*:?\\{[]^"
            return "".join("%%%02X" % ord(ch) if ch in special or ord(ch) < 0x20 or ord(ch) == 0x7F else ch for ch in name)

        parsed = urlparse(root)
        if parsed.scheme in ("", "file"):
            filesystem, base = fs.LocalFileSystem(), parsed.path
        else:
            scheme = {"s3a": "s3", "s3n": "s3"}.get(parsed.scheme, parsed.scheme)
            filesystem, base = fs.FileSystem.from_uri(parsed._replace(scheme=scheme).geturl())
        base = base.rstrip("/")
        ctx = TaskContext.get()
        attempt = f"{ctx.partitionId()}-{ctx.attemptNumber()}-{ctx.taskAttemptId()}" if ctx else "0"
        filesystem.create_dir(base, recursive=True)
        state = {"name": None, "stream": None, "tmp": None, "path": None, "rows": 0, "bytes": 0}
        done = []

        def start(name):
            path = escape(name)
            tmp = f".tmp-{attempt}-{path}"
            if part is not None:
                filesystem.create_dir(f"{base}/{path}", recursive=True)
                file = f"{part}-{ctx.partitionId():05d}.csv"
                path, tmp = f"{path}/{file}", f"{path}/.tmp-{attempt}-{file}"
            stream = filesystem.open_output_stream(f"{base}/{tmp}")
            state.update(name=name, stream=stream, tmp=f"{base}/{tmp}", path=path, rows=0, bytes=0)

        def finish():
            state["stream"].close()
            filesystem.move(state["tmp"], f"{base}/{state['path']}")
            done.append((state["name"], state["path"], state["rows"], state["bytes"]))

        def manifest():
            names, paths, rows, sizes = zip(*done)
            out = pa.RecordBatch.from_arrays(
                [pa.array(names), pa.array(paths), pa.array(rows, pa.int64()), pa.array(sizes, pa.int64())],
                names=["file_name", "path", "row_count", "byte_count"],
            )
            done.clear()
            return out

        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            names = batch.column(batch.schema.get_field_index("file_name"))
            lines = batch.column(batch.schema.get_field_index("line"))
            if isinstance(lines, pa.ChunkedArray):
                lines = lines.combine_chunks()
            if isinstance(names, pa.ChunkedArray):
                names = names.combine_chunks()
            wide = pa.types.is_large_string(lines.type) or pa.types.is_large_binary(lines.type)
            offsets = np.frombuffer(lines.buffers()[1], dtype=np.int64 if wide else np.int32)
            data = lines.buffers()[2]
            first = lines.offset
            if n > 1:
                changes = pc.not_equal(names.slice(1), names.slice(0, n - 1))
                cuts = [int(i) + 1 for i in pc.indices_nonzero(changes).to_pylist()]
            else:
                cuts = []
            starts = [0] + cuts
            ends = cuts + [n]
            for i, j in zip(starts, ends):
                name = names[i].as_py()
                if name != state["name"]:
                    if state["stream"] is not None:
                        finish()
                    start(name)
                lo, hi = int(offsets[first + i]), int(offsets[first + j])
                if data is not None and hi > lo:
                    state["stream"].write(data.slice(lo, hi - lo))
                state["rows"] += j - i
                state["bytes"] += hi - lo
            if done:
                yield manifest()
        if state["stream"] is not None:
            finish()
        if done:
            yield manifest()

    return write


def write_named_files(exports: DataFrame, out_dir: str, partitions: int | None = None) -> DataFrame:
    """Write one file per ``file_name`` into ``out_dir``; return the manifest.

    ``exports`` needs ``file_name``, ``observation_time`` and either ``line``
    or the six export cells (the line is then encoded here).  The returned
    DataFrame is lazy: writing happens when it is evaluated, so callers
    usually persist it as a table (see ``plans.batch``).
    """
    from bedside.functions.export import csv_line

    line = F.col("line") if "line" in exports.columns else csv_line()
    rows = exports.select("file_name", "observation_time", line.alias("line"))
    shuffled = rows.repartition(partitions, "file_name") if partitions else rows.repartition("file_name")
    ordered = shuffled.sortWithinPartitions("file_name", "observation_time", "line")
    return ordered.select("file_name", "line").mapInArrow(_file_writer(qualified(rows.sparkSession, out_dir)), schemas.FILE_MANIFEST)


def _folder(**keys: Column) -> Column:
    """The partition folder of a row, named as by Spark's writers once the file writer has escaped the rest."""
    parts = []
    for name, value in keys.items():
        value = F.when(value != "", value)
        for ch in "%/=":
            value = F.replace(value, F.lit(ch), F.lit("%%%02X" % ord(ch)))
        parts.append(F.concat(F.lit(f"{name}="), F.coalesce(value, F.lit("__HIVE_DEFAULT_PARTITION__"))))
    return F.concat_ws("/", *parts)


def write_partitioned_csv(rows: DataFrame, out_dir: str, mode: str = "append") -> None:
    """Append CSV lines under ``obs_date/csn/source/unit`` folders.

    The lines are written as they are (``line`` already holds the exact CSV
    text), so Spark's CSV dialect never re-quotes a cell.  Partition folders
    hold copies of the keys; the true values stay in the row, so a CSN ``007``
    reads back as ``007``.
    """
    from bedside.functions.export import csv_line

    spark = rows.sparkSession
    if mode == "overwrite":
        nothing = spark.range(0).selectExpr("'' AS value", "id").write.partitionBy("id").mode(mode)
        nothing.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").text(out_dir)
    folder = _folder(
        obs_date=F.col("obs_date").cast("string"), csn_key=F.col("csn"), source_key=F.col("source_name"), unit_key=F.col("unit_name")
    )
    line = F.col("line") if "line" in rows.columns else csv_line()
    keyed = rows.select(folder.alias("file_name"), line.alias("line"))
    dealt = keyed.hint("rebalance", "file_name")  # adaptive execution splits a key that is too large for a task
    write = _file_writer(qualified(spark, out_dir), f"part-{uuid.uuid4().hex[:12]}")
    dealt.sortWithinPartitions("file_name").mapInArrow(write, schemas.FILE_MANIFEST).write.format("noop").mode("overwrite").save()
    # Marks the folder as complete, and makes it where there are no rows.
    spark.range(0).selectExpr("'' AS value", "id").write.partitionBy("id").mode("append").text(out_dir)


def read_partitioned_csv(spark, out_dir: str) -> DataFrame:
    """Read the partitioned CSV back with an explicit all-text schema."""
    cells = schemas.EXPORT_TEXT
    df = (
        spark.read.schema(cells)
        .option("lineSep", "\r\n")
        .option("multiLine", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("recursiveFileLookup", "true")
        .csv(out_dir)
    )
    day = F.regexp_extract(F.col("_metadata.file_path"), r"obs_date=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in cells.fieldNames()], day.cast("date").alias("obs_date"))
