"""Group co-occurrences by user in a single shuffle, using the stripes pattern.

A *stripe* is one user with an array of members of one of their posts. Shuffling stripes by user moves
far fewer rows than shuffling pairs would, and downstream per-user operations need no further shuffle.
Co-occurrences are counted up front so that the load per task stays bounded as the data grows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadkin import settings
from threadkin.functions.columns import optimizer_barrier
from threadkin.operators.joins import HotKeys, repartition_for_fanout
from threadkin.storage.scratch import checkpoint

# The hot-user row threshold is this multiple of the hot-post threshold, since a user's cost is only linear.
_HOT_USER_FACTOR = 4

# As long as no post has more bands than this, a non-hot user's co-occurrences fit in one array.
_MAX_BANDS_PER_ARRAY = 2


def build_cooccurrences_by_user(
    members: DataFrame,
    traits: Sequence[str] = (),
    by: Sequence[str] = (),
    user_filter: Callable[[DataFrame], DataFrame] | None = None,
    once: bool = False,
) -> DataFrame:
    """Return one row per post and ordered pair of its members, partitioned by ``user_name`` and ``salt``.

    The other user is ``neighbor``, with ``neighbor_<trait>`` columns. ``user_filter`` restricts the users, and
    ``once`` keeps only neighbors whose name sorts after the user's.
    ``salt`` is 0 except for hot users, whose rows are salted by neighbor.
    """
    stripes, _ = _build_stripes_by_user(members, traits, by, user_filter, once)
    return _explode_stripes(stripes, traits, by)


def count_cooccurrences(
    members: DataFrame,
    traits: Sequence[str] = (),
    by: Sequence[str] = (),
    user_filter: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return one row per pair in ``build_cooccurrences_by_user``, with its co-occurrence count as ``weight``.

    Counting one user at a time avoids a hash table of all pairs in a task. Hash aggregation is used
    only when very large posts make a user's co-occurrences unbounded, since it can spill to disk.
    """
    stripes, hot_keys = _build_stripes_by_user(
        members, traits, by, user_filter, once=False
    )
    if hot_keys.most_bands > _MAX_BANDS_PER_ARRAY:
        cooccurrences = _explode_stripes(stripes, traits, by)
        return (
            cooccurrences.groupBy(*cooccurrences.columns)
            .agg(F.count("*").alias("weight"))
            .drop("salt")
        )

    user_cols = [*by, "user_name", *traits]
    grouped = stripes.groupBy(*user_cols, "salt").agg(
        F.sort_array(F.flatten(F.collect_list("others"))).alias("met")
    )
    run_ends = F.expr(
        "filter(sequence(1, size(met)), place -> NOT get(met, place) <=> get(met, place - 1))"
    )
    fields = ", ".join(f"met[place - 1].{name}" for name in ("user_name", *traits))
    runs = F.expr(
        f"transform(ends, (place, run) -> struct({fields}, place - coalesce(get(ends, run - 1), 0L)))"
    )
    neighbor_cols = F.inline(runs).alias(*_neighbor_columns(traits), "weight")
    return (
        grouped.withColumn("ends", optimizer_barrier(run_ends))
        .select(*user_cols, neighbor_cols)
        .filter("user_name != neighbor")
    )


def measure_workload(
    members: DataFrame, owners: DataFrame, by: Sequence[str] = ()
) -> tuple[HotKeys, int]:
    """Find hot posts and users, and count co-occurrences for the ``owners`` subset of ``members``, in one shuffle.

    For a hot user, ``bands`` is set to 2 only to flag the key as hot.
    """
    post_hash = F.xxhash64("url", *by)
    user_hash = F.xxhash64("user_name", *by)
    stacked_keys = F.stack(
        F.lit(2), post_hash, F.lit(True), user_hash, F.lit(False)
    ).alias("key_hash", "is_post")
    keys = members.select(
        stacked_keys,
        F.lit(1).alias("count"),
        F.lit(int(owners is members)).alias("owners"),
    )
    if owners is not members:
        keys = keys.union(owners.select(post_hash, F.lit(True), F.lit(0), F.lit(1)))
    counts = (
        keys.groupBy("key_hash")
        .agg(F.max("is_post"), F.sum("count"), F.sum("owners"))
        .toDF(*keys.columns)
    )

    num_tiles = F.ceil(F.col("count") / settings.TILE_ROWS.of(members.sparkSession))
    num_bands = F.when(F.col("is_post"), num_tiles).when(
        num_tiles > _HOT_USER_FACTOR, 2
    )
    # All non-hot keys collapse into groups with a null key.
    groups = counts.groupBy(
        F.when(num_bands > 1, F.col("key_hash")).alias("key_hash"),
        num_bands.alias("bands"),
    )
    key_stats = checkpoint(
        groups.agg(F.expr("sum(if(is_post, count * owners, 0)) AS meetings"))
    )
    num_cooccurrences = (
        key_stats.coalesce(1).agg(F.zeroifnull(F.sum("meetings"))).first()[0]
    )
    return HotKeys(key_stats.filter("bands > 1").drop("meetings")), num_cooccurrences


def partition_stripes_by_user(
    stripes: DataFrame,
    hot_keys: HotKeys,
    num_cooccurrences: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Repartition (``user_name``, ``others``) stripes by user and ``salt``, based on ``measure_workload`` results."""
    stripes = (
        _salt_hot_users(stripes, F.xxhash64("user_name", *by), hot_keys)
        if hot_keys
        else stripes.withColumn("salt", F.lit(0))
    )
    # One array per field is smaller than an array of structs, and compresses better.
    fields = {
        f"_{name}": F.col("others")[name]
        for name in stripes.schema["others"].dataType.elementType.names
    }
    partition_keys = ["user_name", *by, "salt"] if hot_keys else ["user_name", *by]
    shuffled = repartition_for_fanout(
        _pack_names(stripes.withColumns(fields).drop("others"), "_user_name"),
        partition_keys,
        num_cooccurrences,
    )
    # Making each user's rows contiguous keeps downstream hash tables and sorts within the CPU cache.
    sorted_stripes = _unpack_names(
        shuffled.sortWithinPartitions("user_name", *by), "_user_name"
    )
    others = F.arrays_zip(
        *[F.col(field).alias(field.removeprefix("_")) for field in fields]
    )
    return sorted_stripes.withColumn("others", others).drop(*fields)


def _pack_names(rows: DataFrame, names_col: str) -> DataFrame:
    """Encode a string array as newline-delimited ``_lines`` where lossless, avoiding array offsets and padding."""
    if dict(rows.dtypes)[names_col] != "array<string>":
        return rows
    encoded = F.array_join(names_col, "\n")
    packed = rows.withColumn(
        "_lines",
        optimizer_barrier(F.when(F.split(encoded, "\n") == F.col(names_col), encoded)),
    )
    return packed.withColumn(
        names_col, F.when(F.col("_lines").isNull(), F.col(names_col))
    )


def _unpack_names(rows: DataFrame, names_col: str) -> DataFrame:
    if "_lines" not in rows.columns:
        return rows
    return rows.withColumn(
        names_col, F.coalesce(names_col, F.split("_lines", "\n"))
    ).drop("_lines")


def _build_stripes_by_user(
    members: DataFrame,
    traits: Sequence[str],
    by: Sequence[str],
    user_filter: Callable[[DataFrame], DataFrame] | None,
    once: bool,
) -> tuple[DataFrame, HotKeys]:
    """Return the members' stripes, partitioned with ``partition_stripes_by_user``, and their hot keys."""
    hot_keys, num_cooccurrences = measure_workload(
        members, user_filter(members) if user_filter else members, by
    )
    entry = F.struct("user_name", *traits).alias("entry")
    entries = members.select(
        F.xxhash64("url", *by).alias("key_hash"), *by, "url", entry
    )
    blocks = (
        _tile_hot_posts(entries, hot_keys)
        if hot_keys
        else _build_small_post_stripes(entries)
    )

    stripes = blocks.select(*by, F.inline("owners"), "others")
    if user_filter:
        stripes = user_filter(stripes)
    if once:
        neighbors_after_user = F.filter(
            "others", lambda neighbor: neighbor["user_name"] > F.col("user_name")
        )
        stripes = stripes.withColumn(
            "others", optimizer_barrier(neighbors_after_user)
        ).filter("size(others) > 0")
    return partition_stripes_by_user(stripes, hot_keys, num_cooccurrences, by), hot_keys


def _explode_stripes(
    stripes: DataFrame, traits: Sequence[str], by: Sequence[str]
) -> DataFrame:
    neighbor_cols = F.inline("others").alias(*_neighbor_columns(traits))
    return stripes.select(*by, "user_name", *traits, "salt", neighbor_cols).filter(
        "user_name != neighbor"
    )


def _neighbor_columns(traits: Sequence[str]) -> list[str]:
    return ["neighbor", *[f"neighbor_{trait}" for trait in traits]]


def _build_small_post_stripes(entries: DataFrame) -> DataFrame:
    """Collect each post's members into both ``owners`` and ``others``. Use only for posts known to be small."""
    # Sorting makes the members after each owner share a common suffix, which compresses well.
    sorted_members = F.sort_array(F.collect_list("entry")).alias("others")
    return (
        entries.groupBy(*entries.drop("entry").columns)
        .agg(sorted_members)
        .withColumn("owners", F.col("others"))
    )


def _tile_hot_posts(entries: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Hash the members of hot posts into bands, and emit every pair of bands as ``owners`` and ``others``."""
    post_key = entries.drop("key_hash", "entry").columns
    return (
        hot_keys.mark_for_copying(entries)
        .withColumn("band", F.pmod(F.xxhash64("entry"), "bands"))
        .withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("bands") - 1)))
        .withColumns(
            {"low": F.least("band", "facing"), "high": F.greatest("band", "facing")}
        )
        .groupBy(F.xxhash64("key_hash", "low", "high"), *post_key, "low", "high")
        .agg(
            F.expr("collect_list(entry) FILTER (WHERE band = low) AS in_low"),
            F.expr("collect_list(entry) FILTER (WHERE band > low) AS in_high"),
        )
        .selectExpr(
            *post_key,
            "stack(2, in_low, if(low = high, in_low, in_high), in_high, in_low) AS (owners, others)",
        )
    )


def _salt_hot_users(
    stripes: DataFrame, user_hash: Column, hot_keys: HotKeys
) -> DataFrame:
    """Split the stripes of hot users into single-member stripes, each salted by that member."""
    is_hot = F.col("bands") > 1
    chunks = F.when(
        is_hot, F.transform("others", lambda neighbor: F.array(neighbor))
    ).otherwise(F.array("others"))
    return (
        hot_keys.mark(stripes.withColumn("key_hash", user_hash))
        .withColumn("others", F.explode(chunks))
        .select(
            *stripes.columns,
            F.when(is_hot, F.hash("others.user_name")).otherwise(0).alias("salt"),
        )
    )
