"""Physical plans: JVM-side expressions, few exchanges, pruned scans."""

from __future__ import annotations

import pytest

from feedlane.plans import feed, keyed, topic


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    feed.json_decode, feed.keyword_filter, feed.first_per_id, feed.hashtag_counts,
    feed.phrase_match_counts, feed.latest_user_profile, topic.message_decode,
    topic.topic_value_formats, keyed.cells_decode, keyed.keyed_table_scan,
])
def test_no_python_in_plan(spark, smallest, job):
    text = plan(job(spark, smallest))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


@pytest.mark.parametrize("job", [feed.first_per_id, keyed.keyed_table_scan, keyed.cells_decode])
def test_single_exchange(spark, smallest, job):
    assert plan(job(spark, smallest)).count("Exchange hashpartitioning") == 1


def test_scan_reads_only_needed_columns(spark, smallest):
    text = plan(topic.duplicate_deliveries(spark, smallest))
    assert "ReadSchema: struct<key:binary,topic:string,partition:int,offset:bigint>" in text


@pytest.mark.parametrize("job", [feed.line_encode, feed.keyword_filter, feed.first_per_id,
                                 feed.ingest_funnel, topic.topic_value_formats])
def test_each_message_is_parsed_once(spark, smallest, job):
    assert plan(job(spark, smallest)).count("parseJson") == 1
