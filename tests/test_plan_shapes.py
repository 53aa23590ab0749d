"""Plan checks: which jobs stay in the JVM, what reaches the Parquet scan, and where the
shuffles are."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.functions import tokens
from tessera.operators.udf import java_space_split
from tessera.plans import keyvalue, messages, streams, text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow")


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    small = physical(keyvalue.kv_top_labels(spark, folder))
    assert "PushedFilters: [IsNotNull(foo), LessThan(foo,100)]" in small
    assert "TakeOrderedAndProject" in small
    offsets = physical(messages.msg_partition_offsets(spark, folder))
    assert "ReadSchema: struct<topic:string,part_no:int,msg_offset:bigint>" in offsets
    needle = physical(text.needle_filter(spark, folder, "the"))
    assert "ReadSchema: struct<line_id:bigint,value:string>" in needle


def test_counts_aggregate_before_the_shuffle(spark, data_root):
    plan = physical(text.word_count(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("HashAggregate") == 2 and plan.count("Exchange") == 1


def test_sessions_shuffle_twice_without_join(spark, data_root):
    plan = physical(streams.token_sessions_event_time(spark, os.path.join(data_root, "sf0.001")))
    assert "Join" not in plan and plan.count("Exchange") == 2


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="a \t", max_size=6), min_size=1, max_size=30))
def test_tokens_match_python_split(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, v string")
    got = {r.i: r.t for r in df.select("i", tokens("v").alias("t")).collect()}
    assert all(got[i] == java_space_split(v) for i, v in enumerate(lines))
