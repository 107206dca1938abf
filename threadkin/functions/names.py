"""Column expressions for user names and the cache keys built from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadkin.functions.columns import as_column

# The site's placeholder author for a deleted account or comment.
DELETED_AUTHOR = "[deleted]"


def is_user(author: Column | str) -> Column:
    """Check that the author is neither missing nor deleted. The result is never null."""
    return as_column(author).isNotNull() & (as_column(author) != DELETED_AUTHOR)


def ordered_pair(left: Column | str, right: Column | str) -> list[Column]:
    """Return two names in ascending order as ``user1`` and ``user2``."""
    return [F.least(left, right).alias("user1"), F.greatest(left, right).alias("user2")]


def edge_key(user: Column | str, neighbor: Column | str) -> Column:
    """Build the cache key of a directed edge. For export only: it is ambiguous when names contain spaces."""
    return F.concat_ws(" ", user, neighbor)


def pair_key(left: Column | str, right: Column | str) -> Column:
    """Build a cache key that is the same for both directions of an edge."""
    return edge_key(F.least(left, right), F.greatest(left, right))


def edge_cache_value(weight: Column | str, neighbor: Column | str) -> Column:
    """Build the cache value of an edge, such as ``"3 ann"``."""
    return F.concat_ws(" ", as_column(weight).cast("string"), neighbor)
