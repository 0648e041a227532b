"""Entity resolution for reissued titles, and title similarity based on shared credits."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from reelkeep.functions.titles import NATURAL_KEY, has_natural_key, natural_key, people
from reelkeep.operators.graph import build_undirected_graph
from reelkeep.operators.grouping import connected_components, label_groups
from reelkeep.operators.set_similarity import find_similar_pairs
from reelkeep.operators.skew import lookup_join
from reelkeep.sources.tables import read_table
from reelkeep.storage.scratch import materialize, self_contained

MIN_PEOPLE_SIMILARITY = Fraction(2, 5)


@self_contained
def id_clusters(raw: DataFrame) -> DataFrame:
    """Return each show_id with its cluster's minimum id and size.

    Clusters are the connected components of ids that share a natural key (title, year and type).
    Each id is linked only to the minimum id for a key, which yields the same components as linking
    all pairs.
    """
    rows_with_id = raw.filter(col("show_id") != "")
    id_keys = materialize(
        rows_with_id.select("show_id", *natural_key())
        .filter(has_natural_key())
        .distinct(),
        "id_keys",
    )
    duplicate_keys = (
        id_keys.groupBy(*NATURAL_KEY)
        .agg(F.min("show_id").alias("least_id"), count("*").alias("n_ids"))
        .filter(col("n_ids") > 1)
    )
    edges = lookup_join(id_keys, duplicate_keys, NATURAL_KEY).filter(
        "show_id != least_id"
    )
    clusters = label_groups(
        connected_components(build_undirected_graph(edges, "show_id", "least_id"))
    )
    return (
        rows_with_id.select("show_id")
        .distinct()
        .join(clusters.withColumnRenamed("node", "show_id"), "show_id", "left")
        .select(
            "show_id",
            coalesce("name", "show_id").alias("cluster_id"),
            coalesce("size", lit(1)).alias("cluster_size"),
        )
    )


def duplicate_id_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively resolve reissued and renamed titles to one canonical id."""
    return id_clusters(read_table(spark, data_dir, "titles_raw"))


def similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all title pairs whose credited people have a Jaccard similarity of at least 0.4."""
    titles = read_table(spark, data_dir, "titles_published").withColumn(
        "people", people()
    )
    pairs = find_similar_pairs(titles, "show_id", "people", MIN_PEOPLE_SIMILARITY)
    return pairs.withColumnsRenamed({"key_a": "show_id_a", "key_b": "show_id_b"})
