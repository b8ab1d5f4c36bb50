"""The core plans stay in the JVM and broadcast only what was measured small."""

from bedside.operators import attribution
from bedside.plans import pipeline
from bedside.sources import lookup, messages as msg


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_classification_plan(spark, data_root):
    d = f"{data_root}/sf0.001"
    index = attribution.visit_index(lookup.read_lookup_tables(spark, d))
    assert index.slices == 1 and not index.buckets.isEmpty()
    classified = pipeline.classify(msg.read_messages(spark, msg.messages_path(d)), index)
    text = plan_text(pipeline.row_table(classified))
    assert "BroadcastHashJoin" in text
    for slow in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert slow not in text
    # The frames are never windowed or sorted by bed.
    assert "Window" not in text


def test_each_body_is_parsed_once(spark, data_root):
    from bedside import queries

    for job in (queries.samples_to_text, queries.field_defaults, queries.sample_extract):
        assert plan_text(job(spark, f"{data_root}/sf0.001")).count("parseJson") == 1


def test_scan_prunes_columns(spark, data_root):
    d = f"{data_root}/sf0.001"
    df = msg.read_messages(spark, msg.messages_path(d)).select("message_id")
    assert "ReadSchema: struct<message_id:bigint>" in df._jdf.queryExecution().executedPlan().toString()


def test_a_null_parameter_matches_nothing(spark, data_root):
    from bedside import queries

    d = f"{data_root}/sf0.001"
    assert queries.location_filter(spark, d, None).count() == queries.patient_waveform_extract(spark, d, None).count() == 0
    assert queries.location_filter(spark, d).count() > 0 and queries.patient_waveform_extract(spark, d).count() > 0


def test_compaction_lists_the_named_files(spark, data_root):
    from bedside import queries

    d, columns = f"{data_root}/sf0.001", ["file_name", "path", "row_count", "byte_count"]
    published = queries.file_compaction(spark, d).select(*columns)
    assert sorted(published.collect()) == sorted(queries.named_file_export(spark, d).select(*columns).collect())
