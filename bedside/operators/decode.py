"""Decode, type-check and validate raw frame messages.

Each body is parsed once with ``try_parse_json`` into Spark's VARIANT type,
which rejects anything that is not strict JSON (single quotes, ``NaN``, ``{bad``).
The six fields the export uses are then looked up by path and type-checked from
the variant's own type names, so that, for example, ``"300"`` (a string) is told
apart from ``300`` (a number) and ``300.0`` (a non-integer token).  The
variants of the number fields are kept in hidden columns so that the export can
print each number exactly as it was sent.

Absent and JSON-null keys differ in the defaults (``field_defaults``), so the
decoded frame also keeps whether each key was present.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedside.functions import numbers, times

BAD_PAYLOAD = "bad_payload"
BAD_TIME = "bad_time"
NO_MATCH = "no_match"

# JSON keys of the body and the frame columns they feed.
BODY_KEYS = {
    "location_string": "mappedLocationString",
    "observation_time": "observationTime",
    "source_system": "sourceSystem",
    "unit": "unit",
    "sampling_rate": "samplingRate",
    "numeric_values": "numericValues",
}

# Hidden columns carried from decoding to export.
V_LOC, V_TIME, V_UNIT = "_v_location", "_v_time", "_v_unit"
# Texts of the sampling rate and the samples, empty without any and null where only the body's tokens tell them.
RATE_TEXT, SAMPLES_TEXT = "_rate_text", "_samples_text"
# Lists of only whole numbers and nulls.
_WHOLE_LISTS = [f"ARRAY<{kind}>" for kind in (*numbers.INTEGER_TYPES, "VOID")]


def _absent_or_null(v: Column) -> Column:
    return v.isNull() | F.is_variant_null(v)


def _is_string(v: Column) -> Column:
    return _absent_or_null(v) | (F.schema_of_variant(v) == F.lit("STRING"))


def _is_number(v: Column) -> Column:
    return _absent_or_null(v) | F.schema_of_variant(v).rlike(numbers.NUMBER_TYPE_PATTERN)


def _field(body: Column, key: str) -> Column:
    return F.try_variant_get(body, f"$.{key}", "variant")


def with_body(messages: DataFrame) -> DataFrame:
    """Add ``_body``, the parsed JSON of each message, null if it is none; of a repeated key the last value counts.

    Spark only accepts repeated keys by a setting of the session, so this sets
    ``spark.sql.variant.allowDuplicateKeys`` there.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return messages.withColumn("_body", F.try_parse_json(F.col("value")))


def decode_frames(messages: DataFrame) -> DataFrame:
    """Add ``decode_ok``, ``type_ok`` and the six typed frame fields.

    Keeps every input row and column.  When ``type_ok`` is false the six fields
    are null.
    """
    parsed = with_body(messages)
    b = F.col("_body")
    decode_ok = b.isNotNull() & F.col("value").rlike(r"^[ \t\r\n]*\{")

    loc = _field(b, BODY_KEYS["location_string"])
    ot = _field(b, BODY_KEYS["observation_time"])
    src = _field(b, BODY_KEYS["source_system"])
    unit = _field(b, BODY_KEYS["unit"])
    rate = _field(b, BODY_KEYS["sampling_rate"])
    values = _field(b, f"{BODY_KEYS['numeric_values']}.value")
    staged = parsed.select(
        "*",
        decode_ok.alias("decode_ok"),
        loc.alias("_f_loc"),
        ot.alias("_f_time"),
        src.alias("_f_source"),
        unit.alias("_f_unit"),
        rate.alias("_f_rate"),
        values.alias("_f_values"),
        F.when(values.isNull(), _field(b, BODY_KEYS["numeric_values"])).alias("_f_nv"),
        _field(b, "sourceStreamId").alias("_f_channel"),
    ).withColumn("_f_list", F.col("_f_values").cast("string"))
    plain = F.col("_f_plain")
    staged = staged.withColumn("_f_plain", numbers.is_plain_list(F.col("_f_values"), F.col("_f_list")))
    # The type of a list costs a look at each sample, which the text of a plain one has had.
    staged = staged.withColumn("_f_kind", F.when(~plain, F.schema_of_variant("_f_values")))
    nv_c, values = F.col("_f_nv"), F.col("_f_values")
    # A present ``value`` key proves numericValues is an object; only when it is
    # missing is the wrapper itself looked up, as that copies all samples.
    values_ok = _absent_or_null(values) | plain | F.col("_f_kind").rlike(numbers.NUMBER_ARRAY_PATTERN)
    wrapper_ok = F.when(values.isNotNull(), values_ok).otherwise(
        _absent_or_null(nv_c) | F.schema_of_variant(nv_c).startswith("OBJECT<")
    )
    type_ok = (
        F.col("decode_ok")
        & _is_string(F.col("_f_loc"))
        & _is_number(F.col("_f_time"))
        & _is_string(F.col("_f_source"))
        & _is_string(F.col("_f_unit"))
        & _is_number(F.col("_f_rate"))
        & wrapper_ok
    )
    typed = staged.withColumn("type_ok", F.coalesce(type_ok, F.lit(False)))
    ok = F.col("type_ok")

    def keep(c: Column) -> Column:
        return F.when(ok, c)

    out = typed.select(
        *[c for c in messages.columns],
        "decode_ok",
        "type_ok",
        keep(F.col("_f_loc").cast("string")).alias("location_string"),
        keep(numbers.variant_to_double(F.col("_f_time"))).alias("observation_time"),
        keep(F.col("_f_source").cast("string")).alias("source_system"),
        keep(F.col("_f_unit").cast("string")).alias("unit"),
        keep(numbers.variant_to_double(F.col("_f_rate"))).alias("sampling_rate"),
        F.when(
            F.schema_of_variant(F.col("_f_channel")) == F.lit("STRING"), F.col("_f_channel").cast("string")
        ).alias("channel"),
        keep(F.col("_f_loc")).alias(V_LOC),
        keep(F.col("_f_time")).alias(V_TIME),
        keep(F.col("_f_unit")).alias(V_UNIT),
        keep(
            F.when(_absent_or_null(F.col("_f_rate")), F.lit("")).otherwise(numbers.plain_number_text(F.col("_f_rate")))
        ).alias(RATE_TEXT),
        keep(
            F.when(_absent_or_null(values), F.lit("")).when(plain | F.col("_f_kind").isin(_WHOLE_LISTS), F.col("_f_list"))
        ).alias(SAMPLES_TEXT),
    )
    return out


def well_typed(decoded: DataFrame) -> DataFrame:
    """The frames whose fields have the right types.

    They are counted on the way (an observed metric).  Otherwise Spark would move the filter
    below the decoding, with all of it inlined: each body would be parsed again for every
    field, in as few tasks as the scan has.
    """
    counted = decoded.observe(f"well_typed_{uuid.uuid4().hex[:8]}", F.count_if("type_ok").alias("frames"))
    return counted.filter(F.col("type_ok"))


SAMPLE_SCHEMA = "struct<numericValues: struct<value: array<double>>>"


def with_samples(frames: DataFrame) -> DataFrame:
    """Add ``samples``, the sample list as doubles (null elements kept)."""
    parsed = F.from_json(F.col("value"), SAMPLE_SCHEMA)
    return frames.withColumn("samples", F.when(F.col("type_ok"), parsed["numericValues"]["value"]))


def frame_fields(decoded: DataFrame) -> DataFrame:
    """The public decode columns, hidden variants dropped."""
    return with_samples(decoded).select(
        "message_id",
        "decode_ok",
        "type_ok",
        "location_string",
        "observation_time",
        "source_system",
        "unit",
        "sampling_rate",
        "samples",
    )


def with_field_defaults(decoded: DataFrame) -> DataFrame:
    """Add the export's defaults, which differ for absent and JSON-null keys.

    ``location_key`` is the text looked up in the bed dictionary: an absent
    key becomes ``unknown``, a JSON null stays null (and never matches).
    """
    loc, unit = F.col(V_LOC), F.col(V_UNIT)
    return decoded.select(
        "*",
        F.when(loc.isNull(), F.lit("unknown")).otherwise(F.col("location_string")).alias("location_key"),
        F.coalesce(F.col("source_system"), F.lit("None")).alias("source_name"),
        F.coalesce(F.col("unit"), F.lit("")).alias("unit_cell"),
        F.when(unit.isNull(), F.lit(""))
        .when(F.is_variant_null(unit), F.lit("None"))
        .otherwise(F.col("unit"))
        .alias("unit_name"),
    )


# The samples come as one text, as a list of texts takes much longer to parse.
NUMBER_TOKENS = "struct<samplingRate: string, numericValues: struct<value: string>>"
TOKENS = "_number_tokens"


def with_number_tokens(frames: DataFrame, where: Column | None = None) -> DataFrame:
    """Add ``_number_tokens``: the sampling rate and samples of well-typed bodies as token text.

    Integer tokens keep their digits and other numbers come as Java prints
    their doubles, so ``24.0`` stays distinct from ``24`` and ``-0.0`` keeps its
    sign.  Kept as its own column so the narrow parse runs once per row, and
    only where ``where`` holds (for example, matched frames).
    """
    cond = F.col("type_ok") if where is None else F.col("type_ok") & where
    return frames.withColumn(TOKENS, F.when(cond, F.from_json(F.col("value"), NUMBER_TOKENS)))


def sampling_rate_text() -> Column:
    """``''`` when the rate is absent or null, else its number text."""
    return F.coalesce(numbers.token_number_text(F.col(TOKENS)["samplingRate"]), F.lit(""))


def _listed_samples() -> Column:
    return F.col(TOKENS)["numericValues"]["value"]


def waveform_text() -> Column:
    """``''`` when there are no samples, else the bracketed sample list."""
    return F.coalesce(numbers.listed_samples_text(_listed_samples()), F.lit(""))


def sample_count() -> Column:
    """Number of samples including nulls; null when there is no list."""
    return numbers.listed_count(_listed_samples())


def field_defaults(decoded: DataFrame) -> DataFrame:
    """One row per well-typed message with the defaulted location, source and unit."""
    typed = with_number_tokens(with_field_defaults(well_typed(decoded)))
    return typed.select(
        "message_id",
        F.col("location_key").alias("location_string"),
        "source_name",
        "unit_cell",
        "unit_name",
        sampling_rate_text().alias("sampling_rate_text"),
    )


def sample_extract(decoded: DataFrame) -> DataFrame:
    """The sample list of each well-typed message, with its length and nulls."""
    s = F.col("samples")
    return with_samples(well_typed(decoded)).select(
        "message_id",
        s.alias("samples"),
        F.size(s).alias("_n"),
        F.when(s.isNotNull(), F.size(F.filter(s, lambda x: x.isNull()))).alias("null_samples"),
    ).select(
        "message_id",
        "samples",
        F.when(s.isNotNull(), F.col("_n")).cast("int").alias("sample_count"),
        F.col("null_samples").cast("int"),
    )


def with_local_time(decoded: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add the rounded epoch microseconds and the local wall-clock time."""
    if "local_time" in decoded.columns:
        return decoded
    with_us = decoded.withColumn("_obs_us", times.epoch_micros(F.col("observation_time")))
    return with_us.withColumn("local_time", times.micros_to_local(F.col("_obs_us"), zone))


def with_reject_reason(decoded: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add the first reason that rules a frame out before the lookup, or null."""
    timed = with_local_time(decoded, zone)
    ot = F.col("observation_time")
    valid = times.valid_epoch(ot, zone, F.col("local_time"))
    reason = (
        F.when(~(F.col("decode_ok") & F.col("type_ok")), F.lit(BAD_PAYLOAD))
        .when(~F.coalesce(valid, F.lit(False)), F.lit(BAD_TIME))
        .otherwise(F.lit(None).cast("string"))
    )
    checked = timed.withColumn("reject_reason", reason)
    # Observed per-reason counts double as monitoring metrics and as a plan
    # boundary: a later filter on the reason stays above it instead of being
    # inlined into the decode, which keeps the generated code compact.
    metrics = checked.observe(
        f"frame_checks_{uuid.uuid4().hex[:8]}",
        F.count(F.lit(1)).alias("frames"),
        F.count_if(F.col("reject_reason") == BAD_PAYLOAD).alias(BAD_PAYLOAD),
        F.count_if(F.col("reject_reason") == BAD_TIME).alias(BAD_TIME),
    )
    return metrics


def with_frame_times(frames: DataFrame, zone: str = "UTC") -> DataFrame:
    """Local time, probe time, look-back start and file day of valid frames."""
    timed = with_local_time(frames, zone)
    probe = times.drop_fraction(F.col("local_time"), F.col("_obs_us"))
    return timed.select(
        "*",
        probe.alias("probe_time"),
    ).select(
        "*",
        times.lookback_start(F.col("probe_time")).alias("window_start"),
        times.local_date(F.col("local_time")).alias("obs_date"),
    )
