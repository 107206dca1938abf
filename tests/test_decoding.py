"""Tests for input validation, predicate pushdown and column pruning. The malformed inputs are synthetic."""

import json
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.awkward_site import INVALID_TIMESTAMPS, MALFORMED_JSON
from tests.support import to_multiset, get_executed_plan
from threadkin.functions.times import (
    parse_epoch_seconds,
    month_from_path,
    month_from_epoch,
    to_slot_start,
)
from threadkin.plans import front_end, serving
from threadkin.queries.archive import subreddit_comments
from threadkin.queries.batch import refresh_monthly_views
from threadkin.queries.site import SiteDataset
from threadkin.queries.stages import filter_from_month
from threadkin.sources.archive import decode_lines
from threadkin.sources.recordings import explode_messages
from threadkin.sources.topic import decode_records


def lines(spark, raw_lines):
    df = spark.createDataFrame(
        list(enumerate(raw_lines)), "line_id long, raw_line string"
    )
    return df.withColumn("source_file", F.lit("2015/RC_2015-01"))


def test_decode_lines_requires_single_valid_json_object(spark):
    raw_lines = [
        *MALFORMED_JSON,
        '{"id": "a"}}',
        '{"id": "a"},{"id": "b"}',
        '[{"id": "a"}]',
        '{"id": "a", "ups": NaN}',
    ]
    assert to_multiset(
        decode_lines(lines(spark, raw_lines)).select("raw_line", "status")
    ) == to_multiset((line, "malformed") for line in raw_lines)


def test_decoders_reject_trailing_content_after_json_value(spark):
    def try_parse_json(text):
        try:
            return json.loads(text)
        except ValueError:
            return None

    suffixes = [
        "",
        " ",
        "}",
        "]",
        ",",
        '"',
        '"x"',
        ":1",
        "{",
        "[",
        "\\",
        " junk",
        ',"x":1',
    ]
    raw_lines = [
        prefix + "".join(suffix)
        for prefix in ('{"id": "a"}', '[{"id": "a"}]', "")
        for suffix in product(suffixes, repeat=3)
    ]
    lines_df = lines(spark, raw_lines)
    records_df = lines_df.selectExpr(
        "line_id",
        "line_id AS topic_offset",
        "now() AS arrived_at",
        "raw_line AS payload",
    )
    for decoded_df, expected_type in (
        (decode_lines(lines_df), dict),
        (decode_records(records_df), dict),
        (explode_messages(lines_df), list),
    ):
        validity_df = decoded_df.selectExpr(
            "line_id", "status NOT IN ('malformed', 'not_an_array')"
        )
        # A recorded one-second array with no objects is valid, so it yields neither a message nor a rejected row.
        parsed_by_line = {
            line_id: value
            for line_id, value in enumerate(map(try_parse_json, raw_lines))
            if expected_type is dict or value not in ([], ["x"])
        }
        assert to_multiset(validity_df) == to_multiset(
            (line_id, isinstance(value, expected_type))
            for line_id, value in parsed_by_line.items()
        )


def test_type_mismatch_does_not_affect_other_fields(spark):
    fields = {
        "id": "é",
        "created_utc": 7,
        "score": "1",
        "ups": 2.0,
        "gilded": -3,
        "edited": 9,
    }
    decoded_df = decode_lines(
        lines(spark, [json.dumps({"reports": [{"id": "nested"}], **fields})])
    )
    assert to_multiset(decoded_df.select("status", *fields)) == to_multiset(
        [("ok", "é", "7", None, None, -3, None)]
    )


def test_non_object_elements_count_toward_per_second_limit(spark):
    messages_df = explode_messages(
        lines(spark, ['[null, {"a": null}, "{}", {"b": 1}]', "[]", "{}"]), per_second=3
    )
    assert to_multiset(
        messages_df.select("line_id", "status", "position", "payload")
    ) == to_multiset([(0, "ok", 1, '{"a":null}'), (2, "not_an_array", None, None)])


def test_parse_epoch_seconds_requires_one_to_ten_ascii_digits(spark):
    expected = dict.fromkeys(INVALID_TIMESTAMPS) | {
        "0": 0,
        "0000000007": 7,
        "9999999999": 9_999_999_999,
    }
    assert (
        dict(
            lines(spark, expected)
            .select("raw_line", parse_epoch_seconds("raw_line"))
            .collect()
        )
        == expected
    )


def test_month_from_path_matches_only_monthly_files(spark):
    invalid_paths = [
        "2015/RC_2015-01.tmp",
        "2015/_SUCCESS",
        "RC_2015-1",
        "RC_2015-01\n",
    ]
    expected = dict.fromkeys(invalid_paths) | {"a/RC_2014-12": "2014_12"}
    assert (
        dict(
            lines(spark, expected)
            .select("raw_line", month_from_path("raw_line"))
            .collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    "second, month, slot",
    [
        (1_451_606_399, "2015_12", 1_451_606_390),
        (1_451_606_400, "2016_01", 1_451_606_400),
        (-1, "1969_12", -10),
    ],
)
def test_months_and_slots_use_utc_regardless_of_session_time_zone(
    strained, second, month, slot
):
    result_df = strained.range(1).select(
        month_from_epoch(F.lit(second)),
        to_slot_start(F.timestamp_seconds(F.lit(second + 0.5))),
    )
    assert result_df.first() == (month, slot)


def test_subreddit_filter_is_pushed_down(spark, sample_dir):
    assert "EqualTo(subreddit_id,t5_zz0000)" in get_executed_plan(
        subreddit_comments(spark, sample_dir)
    )


def test_month_filters_are_pushed_down(spark, awkward_dir, written_plans):
    session = spark.newSession()
    pushed_filter = "GreaterThanOrEqual(source_file,2015/RC_2015-12)"
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    with written_plans() as plans:
        refresh_monthly_views(session, awkward_dir, "2015_12")
    assert any(
        pushed_filter in plan for plan in plans
    ) and pushed_filter in get_executed_plan(
        filter_from_month(session, awkward_dir, "2015_12")
    )


@pytest.mark.parametrize(
    "tables", [front_end.SOURCE_TABLES, serving.SOURCES], ids=["front_end", "serving"]
)
def test_batch_layer_build_joins_comments_to_posts_once(
    spark, awkward_dir, written_plans, tables
):
    with written_plans() as plans:
        SiteDataset(spark, awkward_dir).batch_layer(tables)
    assert sum(plan.count("Join [link_id") for plan in plans) == 1


def test_members_query_prunes_each_table_to_two_columns(spark, sample_dir):
    plan = get_executed_plan(SiteDataset(spark, sample_dir).members_by())
    assert "ReadSchema: struct<author:string,link_id:string>" in plan
    assert "ReadSchema: struct<name:string,url:string>" in plan
