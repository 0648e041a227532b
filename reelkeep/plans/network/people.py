"""Graph analytics on the director-actor collaboration network."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, explode

from reelkeep.functions.titles import people
from reelkeep.operators.graph import (
    compute_hop_distances,
    page_rank,
    build_undirected_graph,
)
from reelkeep.operators.grouping import modularity_communities, label_groups
from reelkeep.plans.insights.talent import get_collaborations
from reelkeep.sources.tables import read_table
from reelkeep.storage.lake import Lake
from reelkeep.storage.scratch import Scratch, materialize, self_contained

log = logging.getLogger(__name__)


def build_collaboration_graph(published: DataFrame) -> DataFrame:
    """Build an undirected director-actor graph with edges weighted by shared title count.

    A title counts once per pair, even if both people direct and act in it.
    """
    dedup_filter = ~col("is_mutual") | (col("director") < col("actor"))
    return build_undirected_graph(
        get_collaborations(published).filter(dedup_filter), "director", "actor"
    )


@self_contained
def degrees_of_separation(published: DataFrame) -> DataFrame:
    """Return each person's title count and shortest-path distance from the most credited person.

    People who share a title are one hop apart. ``hops`` is null where there is no path.
    """
    credits = materialize(
        published.select(
            col("show_id").alias("group"), explode(people()).alias("member")
        ),
        "credits",
    )
    title_counts = credits.groupBy("member").count()
    source_node = title_counts.orderBy(desc("count"), "member").limit(1)
    distances = compute_hop_distances(credits, source_node)
    return title_counts.join(distances, "member", "left").toDF(
        "person", "n_titles", "hops"
    )


def people_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank centrality for each director and actor in the collaboration graph."""
    graph = build_collaboration_graph(read_table(spark, data_dir, "titles_published"))
    return page_rank(graph).toDF("person", "n_partners", "score")


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's degrees of separation from the catalogue's most credited person."""
    return degrees_of_separation(read_table(spark, data_dir, "titles_published"))


def collaboration_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the collaboration graph and label each by its first member."""
    graph = build_collaboration_graph(read_table(spark, data_dir, "titles_published"))
    store = Lake.fresh(spark, "communities").store("members")
    with Scratch(spark, "members"):
        communities = modularity_communities(graph)
        members = label_groups(communities.groups).toDF(
            "person", "community", "community_size"
        )
        store.publish(members, tags={"modularity": communities.modularity})
    log.info("the communities reach a modularity of %.3f", communities.modularity)
    return store.read()
