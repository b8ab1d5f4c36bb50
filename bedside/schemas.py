"""Explicit schemas of the raw feed, the lookup tables and the outputs.

Nothing is ever inferred: every reader passes one of these schemas.
"""

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Raw feed: one JSON body per row, plus broker metadata.
MESSAGES = StructType(
    [
        StructField("message_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("value", StringType()),
    ]
)

MRN = StructType(
    [
        StructField("mrn_id", LongType()),
        StructField("mrn", StringType()),
        StructField("nhs_number", StringType()),
    ]
)

HOSPITAL_VISIT = StructType(
    [
        StructField("hospital_visit_id", LongType()),
        StructField("mrn_id", LongType()),
        StructField("encounter", StringType()),
        StructField("valid_from", TimestampNTZType()),
    ]
)

LOCATION_VISIT = StructType(
    [
        StructField("location_visit_id", LongType()),
        StructField("hospital_visit_id", LongType()),
        StructField("location_id", LongType()),
        StructField("admission_datetime", TimestampNTZType()),
        StructField("discharge_datetime", TimestampNTZType()),
    ]
)

BED_LOCATION = StructType(
    [
        StructField("location_id", LongType()),
        StructField("location_string", StringType()),
    ]
)

LOOKUP_SCHEMAS = {
    "mrn": MRN,
    "hospital_visit": HOSPITAL_VISIT,
    "location_visit": LOCATION_VISIT,
    "bed_location": BED_LOCATION,
}

# The six export cells, in file order, all text.
EXPORT_CELLS = ["csn", "mrn", "units", "samplingRate", "observationTime", "waveformData"]

EXPORT_TEXT = StructType([StructField(c, StringType()) for c in EXPORT_CELLS])

# Manifest returned by the named-file writer.
FILE_MANIFEST = StructType(
    [
        StructField("file_name", StringType()),
        StructField("path", StringType()),
        StructField("row_count", LongType()),
        StructField("byte_count", LongType()),
    ]
)
