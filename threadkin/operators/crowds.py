"""Exact neighbor queries that avoid enumerating user pairs on the largest posts.

A post with m commenters produces m * (m - 1) / 2 pairs, so a few *large posts* can produce more pairs than
all other posts combined. Each large post is therefore encoded as one bit in a per-user bitmask, ``crowds``:

* Pairs that share an ordinary post are enumerated, and each bit their masks share adds one to their weight.
* Users who co-occur only on large posts are interchangeable with all others that have the same mask, so
  they are counted or compared per mask.

A mask holds up to 63 large posts. Any others are treated as ordinary and go through a tiled join. With that
many large posts, or too many distinct masks, top neighbors are computed in ``nominations`` instead.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadkin import settings
from threadkin.operators.graph import adjacency_of
from threadkin.operators.joins import tiled_join
from threadkin.storage.scratch import checkpoint

_MASK_BITS = 63
_SMALL_MASK_COUNT = 1024


def count_shared_large_posts(left_mask: str, right_mask: str) -> Column:
    """Count the large posts that two bitmask columns have in common."""
    return F.bit_count(F.col(left_mask).bitwiseAND(F.col(right_mask))).cast("bigint")


class LargePostSplit:
    """Splits materialized members into ``ordinary`` post rows and per-user large-post masks (``crowd_goers``).

    ``bits`` maps each large post's URL to its bit. If it is empty, there are no masks and all posts are ordinary.
    ``traits`` are user attribute columns, and each ``by`` group is a separate graph.
    """

    def __init__(
        self, members: DataFrame, traits: Sequence[str] = (), by: Sequence[str] = ()
    ):
        self.bits = {
            url: 1 << position
            for position, url in enumerate(find_large_posts(members, by))
        }
        self.traits, self.by = list(traits), list(by)
        self.carried = [*traits, "crowds"] if self.bits else self.traits
        self._members, self._user, self._in_crowd = (
            members,
            [*by, "user_name"],
            F.col("url").isin(*self.bits),
        )

    @cached_property
    def crowd_goers(self) -> DataFrame:
        """Users on at least one large post, with their bitmask."""
        bit = F.map_from_arrays(F.lit(list(self.bits)), self._all_bits())[F.col("url")]
        per_user = self._members.filter(self._in_crowd).groupBy(
            *self._user, *self.traits
        )
        return checkpoint(per_user.agg(F.bit_or(bit).alias("crowds")))

    @cached_property
    def ordinary(self) -> DataFrame:
        """Member rows of ordinary posts, with each user's bitmask if there are large posts."""
        if not self.bits:
            return self._members
        masks = self.crowd_goers.select(*self._user, "crowds")
        return checkpoint(
            self._members.filter(~self._in_crowd)
            .join(masks, self._user, "left")
            .fillna({"crowds": 0})
        )

    @property
    def has_few_masks(self) -> bool:
        """Whether the masks cover all large posts and are few enough for pairwise comparison."""
        if 2 ** len(self.bits) <= _SMALL_MASK_COUNT:
            return True
        return (
            len(self.bits) < _MASK_BITS
            and self.crowd_goers.select("crowds").distinct().count()
            <= _SMALL_MASK_COUNT
        )

    def listed(self, users: DataFrame | None = None) -> DataFrame:
        """Return neighbors that share an ordinary post. ``weight`` includes ``crowd_weight`` from large posts."""
        adjacency = adjacency_of(self.ordinary, users, self.carried, self.by)
        large_post_weight = (
            count_shared_large_posts("crowds", "neighbor_crowds")
            if self.bits
            else F.lit(0)
        )
        weighted = adjacency.withColumns(
            {
                "crowd_weight": large_post_weight,
                "weight": F.col("weight") + large_post_weight,
            }
        )
        return weighted.drop("crowds", "neighbor_crowds")

    def meetings(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Join rows with overlapping masks once per pair, on their lowest shared bit, and add ``crowd_weight``."""

        def explode_mask(df: DataFrame) -> DataFrame:
            return df.withColumn("crowd", F.explode(self._all_bits())).filter(
                "(crowds & crowd) != 0"
            )

        return (
            tiled_join(explode_mask(left), explode_mask(right), [*self.by, "crowd"])
            .filter("(a.crowds & b.crowds & (crowd - 1)) = 0")
            .withColumn(
                "crowd_weight", count_shared_large_posts("a.crowds", "b.crowds")
            )
        )

    def mask_pairs(self) -> DataFrame:
        """Return every ordered pair of overlapping masks.

        Each of the ``users`` with mask ``crowds`` shares exactly the ``common`` large posts with ``others`` users.
        """
        mask_counts = checkpoint(self.crowd_goers.groupBy(*self.by, "crowds").count())
        pairs = self.meetings(mask_counts, mask_counts).selectExpr(
            *self.by,
            "a.crowds",
            "a.count AS users",
            "b.count - int(a.crowds = b.crowds) AS others",
            "a.crowds & b.crowds AS common",
            "crowd_weight",
        )
        return pairs.filter("others > 0")

    def _all_bits(self) -> Column:
        return F.lit(list(self.bits.values())).cast("array<bigint>")


def find_large_posts(members: DataFrame, by: Sequence[str] = ()) -> list[str]:
    """Return the URLs of up to 63 posts with more than ``CROWD_SIZE`` members, largest first."""
    large = (
        members.groupBy(*by, "url")
        .count()
        .filter(F.col("count") > settings.CROWD_SIZE.of(members.sparkSession))
    )
    if by:
        large = large.groupBy("url").agg(F.sum("count").alias("count"))
    return [post.url for post in large.orderBy(F.desc("count"), "url").take(_MASK_BITS)]
