"""Payment graph reports. Users and counterparts are distinct nodes even when their IDs match."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txfeatures.functions.values import is_credit, is_debit
from txfeatures.operators.graph import connected_components, page_rank
from txfeatures.operators.skew import lookup_join
from txfeatures.schemas import USER


def payment_components(
    transactions: DataFrame, min_transactions: int = 3, max_users: int = 20
) -> DataFrame:
    """Return each user's connected component, identified by its lowest user ID, and its size.

    An edge between a user and a counterpart requires at least ``min_transactions`` transactions.
    Counterparts with more than ``max_users`` edges are hubs, such as large merchants, and are excluded.
    """
    pair_counts = transactions.groupBy("counterpart_id", USER).count()
    counterpart_window = Window.partitionBy("counterpart_id")
    # max_users + 1 edges are enough to detect a hub, so each task shuffles at most that many for it.
    edges = (
        pair_counts.filter(F.col("count") >= min_transactions)
        .withColumn("nth", F.row_number().over(counterpart_window.orderBy(USER)))
        .filter(F.col("nth") <= max_users + 1)
        .withColumns(
            {
                "users": F.max("nth").over(counterpart_window),
                "first": F.min(USER).over(counterpart_window),
            }
        )
    )
    members = connected_components(
        edges.filter(F.col("users") <= max_users).select(USER, "first")
    )

    component_sizes = members.groupBy("root").agg((F.count("*") + 1).alias("size"))
    members_with_size = lookup_join(
        members, component_sizes, ["root"], "inner"
    ).unionByName(component_sizes.withColumn("node", F.col("root")))
    users = transactions.select(USER).distinct()
    return users.join(
        members_with_size.withColumnRenamed("node", USER), USER, "left"
    ).select(
        USER,
        F.coalesce("root", USER).alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("component_users"),
    )


def money_flow_rank(
    transactions: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on the payment graph. Debits point to the counterpart and credits to the user."""
    user_node = F.col(USER).cast("long") * 2
    counterpart_node = F.col("counterpart_id").cast("long") * 2 + 1
    debit = is_debit(F.col("amount"))
    credit = is_credit(F.col("amount"))

    nodes = transactions.select(
        F.explode(F.array(user_node, counterpart_node)).alias("node")
    ).distinct()
    payer = F.when(debit, user_node).otherwise(counterpart_node).alias("node")
    payee = F.when(debit, counterpart_node).otherwise(user_node).alias("target")
    payments = transactions.filter(debit | credit)
    edges = payments.groupBy(payer, payee).agg(F.count("*").alias("weight"))
    return page_rank(nodes, edges, iterations, damping).select(
        F.when(F.col("node") % 2 == 0, "user")
        .otherwise("counterpart")
        .alias("node_kind"),
        F.shiftright("node", 1).cast("int").alias("node_id"),
        "score",
    )
