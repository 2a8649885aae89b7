"""Identity resolution for employee IDs linked through shared badge numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from crewscore.folders import checkpoint
from crewscore.operators.graphs import connected_components
from crewscore.operators.joins import spread_join


def identity_groups(roster: DataFrame) -> DataFrame:
    """Map each ID to its group, identified by the group's smallest ID, with the group's ID and badge counts."""
    id_badge_pairs = checkpoint(roster.select("person_id", "sid").distinct())
    badge_holders = id_badge_pairs.filter("sid IS NOT NULL")
    # Linking each holder to the badge's smallest holder ID yields the same components as linking all pairs.
    badges = badge_holders.groupBy("sid").agg(F.min("person_id").alias("low"))
    links = spread_join(badge_holders, badges, ["sid"], ["person_id"]).selectExpr(
        "person_id AS high", "low"
    )
    roots = connected_components(checkpoint(links.filter("high != low"))).toDF(
        "person_id", "root"
    )

    self_links = id_badge_pairs.selectExpr(
        "person_id", "person_id AS root", "0 AS n_badges"
    )
    min_holders = badges.selectExpr("low", "low", "1")
    members = (
        self_links.union(min_holders)
        .union(roots.selectExpr("*", "0"))
        .groupBy("person_id")
        .agg(F.min("root").alias("group_id"), F.sum("n_badges").alias("n_badges"))
    )
    group_counts = members.groupBy("group_id").agg(
        count("*").alias("n_ids"), F.sum("n_badges").alias("n_group_badges")
    )
    return spread_join(
        members, group_counts.filter("n_ids > 1"), ["group_id"], ["person_id"], "left"
    ).selectExpr(
        "person_id",
        "group_id",
        "coalesce(n_ids, 1) AS n_ids",
        "coalesce(n_group_badges, n_badges) AS n_badges",
    )
