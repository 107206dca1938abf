"""End-to-end tests of the CLI jobs, from raw files to served pages. The malformed input lines are synthetic."""

import json
from pathlib import Path

import pytest

from tests.support import to_multiset
from threadkin.cli import main
from threadkin.plans import batch_layer, front_end, ingest
from threadkin.plans.batch_layer import BatchLayer
from threadkin.sinks.serving import Folder
from threadkin.sources.archive import read_archive
from threadkin.sources.topic import (
    decode_records,
    parse_kafka_address,
    kafka_to_topic_records,
)
from threadkin.storage.store import Store
from threadkin.streaming import views
from threadkin.streaming.cache import lookup_cache_entries
from threadkin.streaming.live_layer import LiveLayer

JANUARY_SECOND = 1_420_156_800


def make_comment_json(
    comment_number: int, author: str, post_id: int, **overrides
) -> str:
    fields = {
        "id": f"c{comment_number}",
        "author": author,
        "link_id": f"t3_{post_id}",
        "created_utc": str(1_419_000_000 + comment_number),
    }
    return json.dumps(
        fields
        | {"retrieved_on": 1_420_000_000, "subreddit": "pottery", "body": "glazed"}
        | overrides
    )


def write_lines(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")


def read_json_lines(directory: Path) -> list:
    return [
        json.loads(line)
        for part in directory.rglob("part-*")
        for line in part.read_text("utf-8").split("\n")
        if line
    ]


@pytest.fixture
def run(spark, tmp_path):
    """Write sample input files and return a CLI runner that expands ``@name`` to ``--name <tmp_path>/name``."""
    write_lines(
        tmp_path / "archive/2014/RC_2014-12",
        make_comment_json(1, "ann", 1),
        make_comment_json(2, "bob", 1),
        '{"id": "cut',
        "",
    )
    write_lines(
        tmp_path / "archive/2015/RC_2015-01",
        make_comment_json(3, "bob", 2),
        make_comment_json(4, "[deleted]", 2),
        make_comment_json(5, "eve", 2, created_utc="soon"),
    )
    write_lines(
        tmp_path / "archive/2015/RC_2015-01.tmp", make_comment_json(6, "ghost", 1)
    )
    write_lines(tmp_path / "archive/2015/_SUCCESS", "")
    posts = [
        {"name": f"t3_{n}", "title": f"Café {n}", "url": f"p{n}", "score": n}
        for n in (1, 2, 3)
    ]
    write_lines(tmp_path / "pool/posts.json", *map(json.dumps, posts), "not JSON")

    def run_command(command: str) -> None:
        arg_groups = [
            (
                (f"--{token[1:]}", str(tmp_path / token[1:]))
                if token[0] == "@"
                else (token,)
            )
            for token in command.split()
        ]
        main([arg for group in arg_groups for arg in group])

    return run_command


def test_end_to_end_from_raw_files_to_recommendations(run, spark, tmp_path, capsys):
    def open_batch_layer():
        return BatchLayer(spark, str(tmp_path / "batch"))

    def get_recommendations(user):
        run(f"recommend @batch @live @output --user {user}")
        return to_multiset(
            Store(spark, str(tmp_path / "output"))
            .read(front_end.RECOMMENDATIONS)
            .select("rank", "other_user", "url", "title")
        )

    run("build @archive @pool @batch")
    assert to_multiset(
        open_batch_layer().read(batch_layer.QUARANTINE).select("reason")
    ) == {("malformed",): 2, ("bad_time",): 1}
    assert get_recommendations("ann") == to_multiset([(1, "bob", "p2", "Café 2")])
    assert get_recommendations("nobody") == to_multiset([(0, None, None, None)])
    assert capsys.readouterr().out.count('*","URL"') == 6
    assert get_recommendations(
        "bob"
    ) == {} and "|0|0|[]|" in capsys.readouterr().out.replace(" ", "")

    messages = [
        make_comment_json(10, "cat", 0, url="p1", title=None),
        make_comment_json(11, "cat", 0, url="p9", title="Fresh"),
        "{}",
    ]
    write_lines(tmp_path / "recordings/feed", f"[{','.join(messages)}]", "[")
    run(f"publish @recordings --destination {tmp_path}/source @quarantine")
    run("stream @source @batch @live @cache --once")
    live_layer = LiveLayer(open_batch_layer(), str(tmp_path / "live"))
    assert to_multiset(
        live_layer.read(views.QUARANTINE).select("reason", "payload")
    ) == to_multiset([("missing_key", "{}")])
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "quarantine")).select("raw_line")
    ) == to_multiset([("[",)])
    expected_combined = to_multiset(
        [(1, "cat", "p9", "Fresh"), (2, "bob", "p2", "Café 2")]
    )
    recommendations_df = front_end.serve_requests(
        live_layer, "ann", str(tmp_path / "by_name")
    ).read(front_end.RECOMMENDATIONS)
    assert (
        to_multiset(recommendations_df.select("rank", "other_user", "url", "title"))
        == expected_combined
    )

    run(f"unseen @batch @live --output {tmp_path}/unseen --user ann")
    unseen_df = spark.read.parquet(f"{tmp_path}/unseen")
    assert (
        to_multiset(unseen_df.select("rank", "other_user", "url", "title"))
        == expected_combined
    )
    assert (
        lookup_cache_entries(Folder(Store(spark, f"{tmp_path}/cache")), "p9")
        .filter("value = 'Fresh'")
        .count()
        == 1
    )

    run("roll-over @batch @live @cache")
    run("stream @source @batch @live --once")
    assert (
        LiveLayer(open_batch_layer(), str(tmp_path / "live"))
        .read(views.ACTIVITY)
        .isEmpty()
    )
    assert get_recommendations("ann") == expected_combined

    run(f"ego-graphs @batch --user ann --output {tmp_path}/graphs")
    (ego_graph,) = read_json_lines(tmp_path / "graphs")
    assert (
        ego_graph["center"],
        [node["name"] for node in ego_graph["document"]["nodes"]],
    ) == ("ann", ["ann", "cat", "bob"])


def test_daily_maintenance_jobs(run, spark, tmp_path, capsys):
    run("build @archive @pool @batch")
    recrawled_comments = [
        make_comment_json(7, "dan", 1, retrieved_on=JANUARY_SECOND),
        make_comment_json(2, "[deleted]", 1, retrieved_on=JANUARY_SECOND),
    ]
    write_lines(tmp_path / "archive/recrawl/RC_2014-12", *recrawled_comments)

    run("merge-day @archive @pool @batch --day 2015-01-02")
    run("withdraw @archive @batch")
    run("compact @batch")
    run("export @batch @folder")
    capsys.readouterr()
    run("look-up @batch --user ann")

    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|user_edges|ann|dan|1|" in stdout and "bob" not in stdout


def test_advance_slides_one_month_window(run, spark, tmp_path):
    def read_stored_ids():
        return {
            row.id
            for row in BatchLayer(spark, str(tmp_path / "batch"))
            .read(batch_layer.ACTIVITY)
            .collect()
        }

    run("build @archive @pool @batch --as-of 2014-12-19T14:40:02")
    assert read_stored_ids() == {"c1", "c2"}
    run("advance @archive @pool @batch --as-of 2015-01-19T14:40:01")
    assert read_stored_ids() == {"c2", "c3"}


def test_monthly_jobs_skip_marker_files_and_earlier_months(
    run, spark, tmp_path, capsys
):
    run("count-users @archive --from-month 2015_01")
    run(f"refresh @archive @pool --output {tmp_path}/monthly --from-month 2015_01")
    stdout = capsys.readouterr().out.replace(" ", "")
    assert (
        "|2015_01|2|0|" in stdout
        and "|2015_01|1|1|1|0|0|" in stdout
        and "2014_12" not in stdout
    )

    run("ingest @archive @output")
    statuses = to_multiset(
        ingest.read_line_statuses(Store(spark, str(tmp_path / "output"))).select(
            "status"
        )
    )
    assert statuses == {
        ("ok",): 4,
        ("malformed",): 2,
        ("bad_time",): 1,
        ("skipped_file",): 1,
    }
    with pytest.raises(SystemExit):
        run("count-users @archive --from-month 2015-1")


def test_read_archive_prunes_files_from_earlier_months(run, spark, tmp_path):
    archive_df = read_archive(spark, str(tmp_path / "archive"), "2015_01")
    (tmp_path / "archive/2014/RC_2014-12").unlink()
    assert archive_df.count() == 3


def test_random_posts_flag_assigns_posts_from_pool(run, spark, tmp_path):
    write_lines(
        tmp_path / "pool/posts.json", json.dumps({"title": "Only", "url": "p0"})
    )
    run("build @archive @pool @batch --random-posts")
    members_df = BatchLayer(spark, str(tmp_path / "batch")).read(batch_layer.MEMBERS)
    assert to_multiset(members_df) == to_multiset([("p0", "ann", 1), ("p0", "bob", 2)])


def test_record_and_publish_round_trip(run, spark, tmp_path, awkward_dir):
    feed_path = f"{awkward_dir}/live_comments.parquet"
    run(
        f"record --feed {feed_path} --output {tmp_path}/recordings --quarantine {tmp_path}/untimed"
    )
    run("publish @recordings @destination @quarantine")

    messages = read_json_lines(tmp_path / "destination")
    quarantined_df = spark.read.parquet(str(tmp_path / "untimed")).select(*messages[0])
    feed_df = spark.read.parquet(feed_path).select(*messages[0])
    assert len(messages[0]) == 10 and to_multiset(
        tuple(message.values()) for message in messages
    ) + to_multiset(quarantined_df) == to_multiset(feed_df)


def test_runs_query_by_name(run, spark, tmp_path, awkward_dir):
    run(f"query subreddit_overlap {awkward_dir} @output")
    assert spark.read.parquet(str(tmp_path / "output")).count() == 6


def test_kafka_rows_decode_as_topic_records(spark):
    kafka_df = spark.sql(
        "SELECT 7L AS offset, 2 AS partition, now() AS timestamp, binary('k') AS key, X'FF7B' AS value"
    )
    decoded_df = decode_records(kafka_to_topic_records(kafka_df)).select(
        "topic_partition", "topic_offset", "message_key", "status"
    )
    assert to_multiset(decoded_df) == to_multiset([(2, 7, "k", "malformed")])
    assert parse_kafka_address("kafka://one:9092,two:9092/comments") == (
        "one:9092,two:9092",
        "comments",
    )
