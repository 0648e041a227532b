"""Reports on missing values and the titles lost by dropping incomplete rows."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode_outer,
    isnull,
    lit,
    when,
)

from reelkeep.functions.rows import null_column_names
from reelkeep.functions.text import split_list
from reelkeep.operators.cleaning import drop_incomplete
from reelkeep.operators.skew import HotKeys
from reelkeep.sources.tables import read_table


def summarize_null_patterns(raw: DataFrame) -> DataFrame:
    """Count rows, ids, and ids with no complete row for each combination of null columns."""
    id_patterns = raw.groupBy(
        "show_id", null_column_names(raw.columns).alias("null_columns")
    ).count()
    # Each id is already aggregated to one row per pattern, so window partitions stay small.
    has_complete_row = bool_or(col("null_columns") == "").over(
        Window.partitionBy("show_id")
    )
    return (
        id_patterns.withColumn("lost_id", when(~has_complete_row, col("show_id")))
        .groupBy("null_columns")
        .agg(
            F.sum("count").alias("n_rows"),
            (F.sum("count") / raw.select(count("*")).scalar()).alias("row_share"),
            count("show_id").alias("n_ids"),
            count("lost_id").alias("n_ids_lost"),
        )
    )


def compute_loss_by_segment(raw: DataFrame) -> DataFrame:
    """Count total ids and ids with no complete row for each type and genre."""
    rows_with_id = raw.filter(col("show_id").isNotNull())
    title_segments = rows_with_id.select(
        "show_id", "show_type", explode_outer(split_list("listed_in")).alias("genre")
    ).distinct()
    retained_ids = (
        drop_incomplete(raw).select("show_id", lit(True).alias("is_saved")).distinct()
    )
    return (
        HotKeys.find(rows_with_id, ["show_id"])
        .join(title_segments, retained_ids, "left")
        .groupBy("show_type", "genre")
        .agg(count("*").alias("n_titles"), count_if(isnull("is_saved")).alias("n_lost"))
        .withColumn("loss_share", col("n_lost") / col("n_titles"))
    )


def missing_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fields are null together, and how many titles are lost for each pattern."""
    return summarize_null_patterns(read_table(spark, data_dir, "titles_raw"))


def cleaning_loss_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how dropping incomplete rows biases the catalogue, by type and genre."""
    return compute_loss_by_segment(read_table(spark, data_dir, "titles_raw"))
