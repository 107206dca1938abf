"""Command line for the batch jobs, the live job and the ready-made queries."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from threadkin.functions.times import checked_month
from threadkin.operators.activity import build_archived_activity, get_deleted_ids
from threadkin.operators.reports import count_monthly_users
from threadkin.plans import front_end, recordings, serving
from threadkin.plans.batch_layer import BatchLayer, build_from_archive, merge_crawl_day
from threadkin.plans.ingest import ingest_archive, read_line_statuses
from threadkin.plans.monthly_views import MonthlyViews
from threadkin.queries.catalog import build_catalog
from threadkin.session import start_session
from threadkin.sinks.serving import (
    Destination,
    Folder,
    create_cassandra_sink,
    create_redis_sink,
)
from threadkin.sources import schemas
from threadkin.sources.archive import get_valid_records, read_archive, read_submissions
from threadkin.storage.store import Store
from threadkin.streaming.job import DEFAULT_INTERVAL
from threadkin.streaming.live_layer import (
    OPTIONAL_STEP_FACTORIES,
    LOOKUP_VIEWS,
    WEIGHTING_STEPS,
    LiveLayer,
    start_live_graph,
)

_PREVIEW_ROWS = 50

_LOCATION_HELP = {
    "archive": "folder tree of monthly RC_YYYY-MM files, or a .parquet table of their lines",
    "pool": "submissions as JSON lines, or as a .parquet table",
    "batch": "folder of the batch layer",
    "live": "folder of the live layer",
    "output": "folder to write to",
    "store": "folder that holds a _commits folder",
    "quarantine": "table for input that cannot be used",
    "feed": "table of decoded feed comments",
    "recordings": "files with one JSON array of messages per line, or a .parquet table of their lines",
    "source": "kafka://brokers/topic, a folder of JSON lines, or a .parquet folder of topic records",
    "destination": "kafka://brokers/topic, or a folder for JSON lines",
}


def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the raw archive into a typed table and a quarantine."""
    return (
        read_line_statuses(ingest_archive(spark, args.archive, args.output))
        .groupBy("status")
        .count()
    )


def count_users(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the distinct users of each monthly file."""
    return count_monthly_users(
        read_archive(spark, args.archive, args.from_month)
    ).orderBy("year_month")


def build(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the batch layer, from the whole archive or from the month up to --as-of."""
    build_from_archive(
        spark, args.archive, args.pool, args.batch, args.random_posts, args.as_of
    )


def advance(spark: SparkSession, args: Namespace) -> DataFrame:
    """Move the batch layer on to the month up to --as-of. The archive need hold only the new files."""
    activity = build_archived_activity(
        get_valid_records(read_archive(spark, args.archive)),
        read_submissions(spark, args.pool),
    )
    return BatchLayer(spark, args.batch).advance(activity, args.as_of)


def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the per-month views and graphs, leaving months before --from-month untouched."""
    comments = get_valid_records(read_archive(spark, args.archive, args.from_month))
    activity = build_archived_activity(comments, read_submissions(spark, args.pool))
    return (
        MonthlyViews(spark, args.output)
        .refresh(activity, args.from_month)
        .sizes()
        .orderBy("year_month")
    )


def merge_day(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge one day's crawl into the batch layer. The archive need hold only that day's files."""
    comments = get_valid_records(read_archive(spark, args.archive))
    day = (args.day - date(1970, 1, 1)).days
    return merge_crawl_day(
        BatchLayer(spark, args.batch), comments, read_submissions(spark, args.pool), day
    )


def withdraw(spark: SparkSession, args: Namespace) -> DataFrame:
    """Take comments that their latest crawl found deleted out of the batch layer."""
    return BatchLayer(spark, args.batch).withdraw(
        get_deleted_ids(get_valid_records(read_archive(spark, args.archive)))
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Fold the batch layer's increments into its tables."""
    BatchLayer(spark, args.batch).compact()


def list_unused(spark: SparkSession, args: Namespace) -> None:
    """Print the folders of a store that its latest commit no longer uses."""
    for folder in Store(spark, args.store).unused_folders():
        print(folder)


def export(spark: SparkSession, args: Namespace) -> None:
    """Upsert the batch layer into Cassandra and Redis, or into folders of the same layout."""
    if args.keyspace:
        destinations = create_cassandra_sink(spark, args.keyspace), create_redis_sink(
            spark
        )
    else:
        destinations = Folder(Store(spark, f"{args.folder}/wide")), Folder(
            Store(spark, f"{args.folder}/cache")
        )
    serving.export_batch_layer(BatchLayer(spark, args.batch), *destinations)


def serving_schema(spark: SparkSession, args: Namespace) -> None:
    """Print the CQL that creates the tables which export writes to."""
    print("\n".join(serving.build_create_statements(args.keyspace)))


def record(spark: SparkSession, args: Namespace) -> None:
    """Record a decoded feed as one JSON array per second."""
    recordings.record_feed(
        spark.read.schema(schemas.FEED_COMMENT_SCHEMA).parquet(args.feed),
        args.output,
        args.quarantine,
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish recorded feeds as JSON messages."""
    recordings.publish_recordings(
        spark, args.recordings, args.destination, args.quarantine, args.per_second
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep the live layer current from the comment topic."""
    interval = None if args.once else args.interval
    options = dict(option.split("=", 1) for option in args.option)
    layers = (args.batch, args.live)
    cache = _get_live_cache(spark, args)
    job = start_live_graph(
        spark,
        args.source,
        *layers,
        args.weighting,
        interval,
        args.extras,
        cache,
        **options,
    )
    job.awaitTermination()


def roll_over(spark: SparkSession, args: Namespace) -> None:
    """Fold the live layer into the batch layer and empty it. Stop the stream first."""
    LiveLayer(
        BatchLayer(spark, args.batch), args.live, cache=_get_live_cache(spark, args)
    ).roll_over()


def recommend(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recommend posts over both layers."""
    live = LiveLayer(BatchLayer(spark, args.batch), args.live)
    requests = _read_requests(spark, args)
    return front_end.build_response_pages(
        front_end.serve_requests(live, requests, args.output), requests
    )


def unseen(spark: SparkSession, args: Namespace) -> DataFrame:
    """List all posts of users' closest neighbors that they have not seen, over both layers."""
    live = LiveLayer(BatchLayer(spark, args.batch), args.live)
    front_end.get_all_unseen_posts(live, _read_requests(spark, args)).write.parquet(
        args.output
    )
    return spark.read.parquet(args.output)


def ego_graphs(spark: SparkSession, args: Namespace) -> None:
    """Write users' two-hop graphs as JSON lines."""
    front_end.export_ego_graphs(
        BatchLayer(spark, args.batch), _read_requests(spark, args), args.output
    )


def look_up(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show users' posts, the other users on those posts, and their edges."""
    return BatchLayer(spark, args.batch).lookup(_read_requests(spark, args))


def query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a ready-made query on a folder of tables."""
    result = build_catalog()[args.name].run(spark, args.data_dir)
    return result.write.parquet(args.output) if args.output else result


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show the first rows of its result if it has one."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("threadkin").setLevel(logging.INFO)
    result = args.run(start_session(), args)
    if result is not None:
        result.show(_PREVIEW_ROWS, truncate=False)


def _get_live_cache(spark: SparkSession, args: Namespace) -> Destination | None:
    if args.cache is None:
        return None
    return (
        create_redis_sink(spark)
        if args.cache == "redis"
        else Folder(Store(spark, args.cache))
    )


def _read_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.requests is None:
        return front_end.create_single_request(spark, args.user)
    return spark.read.schema(schemas.PAGE_REQUEST_SCHEMA).parquet(args.requests)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="threadkin", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *locations: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        for name in locations:
            added.add_argument(f"--{name}", required=True, help=_LOCATION_HELP[name])
        added.set_defaults(run=run)
        return added

    for add_commands in (
        _add_batch_commands,
        _add_feed_commands,
        _add_reading_commands,
    ):
        add_commands(command)
    return parser


def _add_batch_commands(command: Callable[..., argparse.ArgumentParser]) -> None:
    command(ingest, "archive", "output")
    building = command(build, "archive", "pool", "batch")
    building.add_argument(
        "--random-posts",
        action="store_true",
        help="draw posts from the pool, ignoring link_id",
    )
    for windowed in (building, command(advance, "archive", "pool", "batch")):
        windowed.add_argument(
            "--as-of",
            required=windowed is not building,
            type=datetime.fromisoformat,
            help="end of the month, in UTC",
        )
    for by_month in (
        command(count_users, "archive"),
        command(refresh, "archive", "pool", "output"),
    ):
        by_month.add_argument(
            "--from-month",
            type=checked_month,
            metavar="YYYY_MM",
            help="skip earlier months",
        )
    merging = command(merge_day, "archive", "pool", "batch")
    merging.add_argument(
        "--day",
        required=True,
        type=date.fromisoformat,
        metavar="YYYY-MM-DD",
        help="UTC crawl day",
    )
    command(withdraw, "archive", "batch")
    command(compact, "batch")
    command(list_unused, "store")
    command(serving_schema).add_argument("--keyspace", required=True)
    target = command(export, "batch").add_mutually_exclusive_group(required=True)
    target.add_argument(
        "--keyspace",
        help="Cassandra keyspace; both connectors are configured through Spark",
    )
    target.add_argument("--folder", help="folder to write Parquet tables to instead")


def _add_feed_commands(command: Callable[..., argparse.ArgumentParser]) -> None:
    command(record, "feed", "output", "quarantine")
    publishing = command(publish, "recordings", "destination", "quarantine")
    publishing.add_argument(
        "--per-second",
        type=int,
        default=recordings.MESSAGES_PER_SECOND,
        help="limit per line",
    )
    streaming = command(stream, "source", "batch", "live")
    streaming.add_argument(
        "--weighting",
        choices=WEIGHTING_STEPS,
        default="distinct",
        help="how comments add to weights",
    )
    streaming.add_argument(
        "--extras",
        nargs="*",
        choices=OPTIONAL_STEP_FACTORIES,
        default=LOOKUP_VIEWS,
        help="further tables to keep",
    )
    streaming.add_argument(
        "--interval", default=DEFAULT_INTERVAL, help="time between micro-batches"
    )
    streaming.add_argument(
        "--once", action="store_true", help="process what has arrived, then stop"
    )
    streaming.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="option of the source",
    )
    for caching in (streaming, command(roll_over, "batch", "live")):
        caching.add_argument(
            "--cache",
            help="redis, or a folder: where the front end reads the live entries",
        )


def _add_reading_commands(command: Callable[..., argparse.ArgumentParser]) -> None:
    for_users = [
        command(recommend, "batch", "live", "output"),
        command(unseen, "batch", "live", "output"),
        command(ego_graphs, "batch", "output"),
        command(look_up, "batch"),
    ]
    for added in for_users:
        asking = added.add_mutually_exclusive_group(required=True)
        asking.add_argument("--user", help="one user name")
        asking.add_argument("--requests", help="table with request_id and user_name")

    querying = command(query)
    querying.formatter_class = argparse.RawDescriptionHelpFormatter
    querying.epilog = "queries:\n" + "\n".join(
        f"  {name}: {entry.summary}" for name, entry in build_catalog().items()
    )
    querying.add_argument("name", choices=build_catalog(), metavar="name")
    querying.add_argument("data_dir", help="folder with the site's Parquet tables")
    querying.add_argument(
        "--output", help="write the whole result here instead of showing its first rows"
    )
