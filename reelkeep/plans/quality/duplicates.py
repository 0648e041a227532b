"""Reports on the duplicates that deduplication by id removes, and on those it misses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from reelkeep.functions.aggregates import sum_where
from reelkeep.functions.rows import concat_names_where
from reelkeep.functions.titles import NATURAL_KEY, natural_key
from reelkeep.operators.cleaning import drop_incomplete, is_complete
from reelkeep.operators.dedup import find_duplicate_values
from reelkeep.operators.skew import lookup_join
from reelkeep.sources.tables import read_table


def classify_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Classify the rows of each duplicate key as identical, complementary or conflicting.

    Complementary rows differ only in which columns are null. Conflicts are detected by comparing
    each column's min and max, which avoids a distinct count per column.
    """
    conflicts = {name: F.min(name) != F.max(name) for name in df.columns if name != key}
    classification = (
        when(col("n_versions") == 1, "identical")
        .when(col("conflicting_columns") != "", "conflicting")
        .otherwise("complementary")
    )
    duplicates = lookup_join(df, find_duplicate_values(df, key), [key], "semi")
    version_counts = duplicates.groupBy(*df.columns).count()
    return (
        version_counts.groupBy(key)
        .agg(
            sum_where("count").alias("n_rows"),
            count("*").alias("n_versions"),
            sum_where("count", where=is_complete(df)).alias("n_complete"),
            concat_names_where(conflicts).alias("conflicting_columns"),
        )
        .withColumn("verdict", classification)
    )


def find_natural_key_collisions(raw: DataFrame) -> DataFrame:
    """Find natural keys (title, year, type) that map to multiple ids among complete rows."""
    return (
        drop_incomplete(raw)
        .groupBy(*natural_key(), "show_id")
        .count()
        .groupBy(*NATURAL_KEY)
        .agg(
            count("*").alias("n_ids"),
            sum_where("count").alias("n_rows"),
            F.min("show_id").alias("first_id"),
            F.max("show_id").alias("last_id"),
        )
        .filter(col("n_ids") > 1)
    )


def duplicate_conflict_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ids and whether their rows have conflicting values."""
    return classify_duplicates(read_table(spark, data_dir, "titles_raw"), "show_id")


def natural_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find works delivered under multiple ids, which deduplication by id misses."""
    return find_natural_key_collisions(read_table(spark, data_dir, "titles_raw"))
