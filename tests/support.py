"""Helpers for comparing results against SQL and brute-force reference implementations."""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from itertools import permutations
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.awkward_site import SCHEMAS
from threadkin.queries.definitions import with_common_ctes


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against a site's tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def run_domain_query(data_dir: str, query: str) -> list[tuple]:
    """Run a query that references the common CTEs and return its rows."""
    return run_sql(data_dir, with_common_ctes(query))[1]


def to_multiset(rows: DataFrame | Iterable[Iterable]) -> Counter:
    """Convert rows to a multiset, rounding floats to 11 significant digits."""

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.11g}")
        return (
            tuple(map(normalize, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(normalize, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


@contextmanager
def running_ahead(
    queries: Mapping[object, Callable[[], DataFrame]],
) -> Iterator[Callable]:
    """Run queries concurrently in a thread pool, since planning dominates Spark's runtime on small inputs.

    Yields a function that takes a query key, blocks until that query finishes, and returns its DataFrame and rows.
    """

    def run_query(query):
        df = query()
        return df, df.collect()

    pool = ThreadPoolExecutor(6)
    futures = {key: pool.submit(run_query, query) for key, query in queries.items()}
    try:
        yield lambda key: futures[key].result()
    finally:
        pool.shutdown(cancel_futures=True)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def get_parquet_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every Parquet file under a directory."""
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def group_by_key(pairs: Iterable[tuple]) -> dict[object, set]:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def group_ranked_rows(rows: Iterable, key: str = "user_name") -> dict[str, list]:
    """Group rows by key in ``rank`` order, asserting that each group's ranks are consecutive from 1."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.rank):
        groups[row[key]].append(row)
        assert row.rank == len(groups[row[key]])
    return groups


class PlainGraph:
    """In-memory reference implementation of the archive's co-comment graph."""

    def __init__(self, members: list[tuple[str, str]]):
        self.users_of = group_by_key(members)
        self.posts_of = group_by_key((user, url) for url, user in members)
        self.weights = {user: Counter() for user in self.posts_of}
        for users in self.users_of.values():
            for user, neighbor in permutations(users, 2):
                self.weights[user][neighbor] += 1

    def closest(self, user: str) -> list[tuple[int, str]]:
        return sorted(
            ((weight, name) for name, weight in self.weights[user].items()),
            reverse=True,
        )[:6]

    def distances(self, source: str) -> dict[str, int]:
        distance_by_user, queue = {source: 0}, [source]
        for user in queue:
            for neighbor in self.weights[user].keys() - distance_by_user.keys():
                distance_by_user[neighbor] = distance_by_user[user] + 1
                queue.append(neighbor)
        return distance_by_user


@cache
def plain_graph(data_dir: str) -> PlainGraph:
    return PlainGraph(run_domain_query(data_dir, "SELECT url, author FROM members"))
