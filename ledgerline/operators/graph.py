"""Connected components, such as accounts that share cards, with DataFrame joins.

Accounts and cards form a bipartite graph.  Each round sends the smallest
known account label from accounts to their cards and back, then lets every
account adopt its label's own label (pointer jumping), which roughly halves
the remaining distance per round.  Every round is two aggregations and a join,
its result is checkpointed into the shared checkpoint folder so lineage stays
short, and the loop ends when no label changes.  Only whether a
label changed comes back to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def account_card_links(card: DataFrame) -> DataFrame:
    """Distinct (card_no, account_id) pairs of cards used by two or more accounts."""
    pairs = (card.where(F.col("card_no").isNotNull() & F.col("account_id").isNotNull())
             .select("card_no", "account_id").distinct())
    shared = (pairs.groupBy("card_no").agg(F.count(F.lit(1)).alias("_accounts"))
              .where(F.col("_accounts") >= 2).select("card_no"))
    return pairs.join(shared, "card_no", "left_semi")


def component_labels(links: DataFrame, node: str = "account_id",
                     hub: str = "card_no") -> DataFrame:
    """``(node, component_id)``: the smallest node of each connected component.

    ``links`` pairs nodes with the hubs they share.  Rounds go on until no label changes.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select(node, hub).checkpoint()
    labels = links.select(node).distinct().withColumn("component_id", F.col(node)).checkpoint()
    while True:
        hub_label = links.join(labels, node).groupBy(hub).agg(F.min("component_id").alias("_cl"))
        spread = links.join(hub_label, hub).groupBy(node).agg(F.min("_cl").alias("_l"))
        own = labels.select(node, F.col("component_id").alias("_old"))
        step = spread.join(own, node).select(node, F.least("_l", "_old").alias("_l"), "_old")
        # Pointer jumping: take the label of the label when it is smaller.
        hop = step.select(F.col(node).alias("_lab"), F.col("_l").alias("_ll"))
        jumped = (step.join(hop, step["_l"] == hop["_lab"], "left")
                  .select(node, F.least("_l", F.coalesce("_ll", "_l")).alias("component_id"), "_old")
                  .checkpoint())
        labels = jumped.select(node, "component_id")
        if jumped.where(F.col("component_id") != F.col("_old")).isEmpty():
            return labels


def card_sharing_components(card: DataFrame) -> DataFrame:
    """Accounts in components of two or more accounts linked by shared cards."""
    links = account_card_links(card)
    labels = component_labels(links)
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    shared = (links.join(labels, "account_id")
              .groupBy("component_id").agg(F.count_distinct("card_no").alias("shared_cards")))
    return (labels.join(sizes, "component_id").join(shared, "component_id", "left")
            .where(F.col("component_size") >= 2)
            .select("account_id", "component_id", "component_size",
                    F.coalesce("shared_cards", F.lit(0)).cast("long").alias("shared_cards")))
