"""Sample the warehouse table for manual review."""

from pyspark.sql import DataFrame, SparkSession

from reelkeep.functions.titles import decade
from reelkeep.operators.sampling import stratified_sample
from reelkeep.sources.tables import read_table


def stratified_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a 1% sample stratified by type and decade that is largely stable across loads."""
    titles = read_table(spark, data_dir, "titles_published").select(
        "show_id", "title", "show_type", decade("release_year").alias("decade")
    )
    return stratified_sample(titles, ["show_type", "decade"], key="show_id", one_in=100)
