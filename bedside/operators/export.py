"""Export cells, file names and CSV lines of attributed frames.

The six cells are ``csn, mrn, units, samplingRate, observationTime,
waveformData``; the national number is never exported.  Numbers are printed
from their JSON tokens (``functions.numbers``), so ``300`` stays ``300`` and
``300.0`` stays ``300.0``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bedside.functions import export as fx
from bedside.functions import numbers, times
from bedside.operators import decode


def with_export_cells(attributed: DataFrame) -> DataFrame:
    """Add the export cells, ``file_name``, ``line`` and ``sample_count``.

    Expects the columns of ``pipeline.checked_frames`` and the attribution's match columns; the cells
    are null for frames without a match.
    """
    matched = F.col("hospital_visit_id").isNotNull()

    def when_matched(c):
        return F.when(matched, c)

    rate, samples = F.col(decode.RATE_TEXT), F.col(decode.SAMPLES_TEXT)
    # Most numbers print as they were decoded; only other bodies are parsed again, for their tokens.
    with_tokens = decode.with_number_tokens(attributed, matched & (rate.isNull() | samples.isNull())).withColumn(
        "_spaced", when_matched(numbers.spaced_list(samples))
    )
    spaced = F.col("_spaced")
    # A list is longer than its decoded text by a space for each comma.
    count = F.when(spaced.isNull(), decode.sample_count()).when(
        ~spaced.isin("", "[]"), F.octet_length(spaced) - F.octet_length(samples) + 1
    ).when(spaced == "[]", 0)
    with_cells = with_tokens.select(
        "*",
        when_matched(F.coalesce(F.col("mrn"), F.lit(""))).alias("mrn_cell"),
        when_matched(F.col("unit_cell")).alias("units"),
        when_matched(F.coalesce(rate, decode.sampling_rate_text())).alias("samplingRate"),
        when_matched(F.col("time_text")).alias("observationTime"),
        when_matched(F.coalesce(spaced, decode.waveform_text())).alias("waveformData"),
        when_matched(
            fx.file_name(times.day_text(F.col("obs_date")), F.col("csn"), F.col("source_name"), F.col("unit_name"))
        ).alias("file_name"),
        count.alias("_size"),
    )
    return with_cells.select(
        "*",
        when_matched(
            fx.csv_line(
                F.col("csn"),
                F.col("mrn_cell"),
                F.col("units"),
                F.col("samplingRate"),
                F.col("observationTime"),
                F.col("waveformData"),
            )
        ).alias("line"),
        F.col("_size").cast("int").alias("sample_count"),
    ).drop("_size", "_spaced", decode.TOKENS, decode.RATE_TEXT, decode.SAMPLES_TEXT)


def export_row(cells: DataFrame) -> DataFrame:
    """The six export cells of each matched frame (national number left out)."""
    return cells.filter(F.col("hospital_visit_id").isNotNull()).select(
        "message_id",
        "csn",
        F.col("mrn_cell").alias("mrn"),
        "units",
        "samplingRate",
        "observationTime",
        "waveformData",
    )
