"""Compute roots and depths in parent-pointer forests, such as comment reply trees."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadkin.operators.activity import get_latest_versions
from threadkin.storage.scratch import materialize

# Prefixes that identify whether a parent_id refers to a submission or a comment.
SUBMISSION_PREFIX = "t3_"
COMMENT_PREFIX = "t1_"


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node``, given its ``parent`` (null for a root).

    Nodes whose ancestor chain reaches a missing parent or a cycle are dropped. Pointer jumping doubles
    the distance covered in each iteration, so a depth of n takes about log2(n) iterations.
    """
    pointers = materialize(
        nodes.selectExpr(
            "node",
            "coalesce(parent, node) AS root",
            "bigint(parent IS NOT NULL) AS depth",
            "parent IS NULL AS done",
        )
    )
    resolved = pointers.filter("done")
    while True:
        num_newly_resolved, num_pending = pointers.agg(
            F.count_if("done"), F.count_if(~F.col("done"))
        ).first()
        # If an iteration resolves no nodes, none of the pending nodes can reach a root.
        if not num_newly_resolved or not num_pending:
            return resolved.drop("done")
        pending = pointers.filter("NOT done")
        jumps = pending.alias("a").join(
            resolved.union(pending).alias("b"), F.col("a.root") == F.col("b.node")
        )
        pointers = materialize(
            jumps.selectExpr("a.node", "b.root", "a.depth + b.depth AS depth", "b.done")
        )
        resolved = resolved.union(pointers.filter("done"))


def compute_reply_depths(comments: DataFrame) -> DataFrame:
    """Return each comment's top-level ancestor and depth below it; both are null if the chain is broken."""
    latest_comments = materialize(
        get_latest_versions(comments.select("id", "retrieved_on", "parent_id")).drop(
            "retrieved_on"
        )
    )
    is_reply = (F.col("parent_id") != "") & ~F.col("parent_id").startswith(
        SUBMISSION_PREFIX
    )
    nodes = latest_comments.withColumns(
        {
            "node": F.concat(F.lit(COMMENT_PREFIX), "id"),
            "parent": F.when(is_reply, F.col("parent_id")),
        }
    )
    root_id = F.substr("root", F.lit(len(COMMENT_PREFIX) + 1)).alias("root_id")
    return nodes.join(find_roots(nodes), "node", "left").select("id", root_id, "depth")
