"""Deterministic stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, row_number, sha2, struct, substring

from reelkeep.storage.scratch import materialize, self_contained

_BUCKET_HEX_DIGITS = 4


@self_contained
def stratified_sample(
    rows: DataFrame, strata: Sequence[str], key: str, one_in: int
) -> DataFrame:
    """Sample one in ``one_in`` rows per stratum (rounded up), taking the lowest ``key`` hashes.

    Adds ``stratum_size`` and a sampling ``weight`` that scales the sample to the population.
    ``key`` must be a unique string column.

    To avoid sorting a whole stratum, rows are bucketed by hash prefix. Cumulative counts give each
    bucket's offset, and only the buckets needed to fill the quota are ranked.
    """
    digest = sha2(key, 256)
    hashed_df = rows.withColumns(
        {
            "_stratum": struct(*strata),
            "_digest": digest,
            "_bucket": substring(digest, 1, _BUCKET_HEX_DIGITS),
        }
    )
    stratum_window = Window.partitionBy("_stratum")
    selected_buckets = (
        hashed_df.groupBy("_stratum", "_bucket")
        .agg(count("*").alias("_size"))
        .withColumn("stratum_size", F.sum("_size").over(stratum_window))
        .withColumn(
            "_before",
            F.sum("_size").over(stratum_window.orderBy("_bucket")) - col("_size"),
        )
        .withColumn("_quota", ceil(col("stratum_size") / one_in))
        .filter(col("_before") < col("_quota"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("_stratum", "_bucket").orderBy("_digest")
    )
    weight = col("stratum_size") / col("_quota")
    # Materialize the buckets so that Spark knows their size and can broadcast them if small.
    return (
        hashed_df.join(
            materialize(selected_buckets, "buckets"), ["_stratum", "_bucket"]
        )
        .withColumn("_place", col("_before") + rank_in_bucket)
        .filter(col("_place") <= col("_quota"))
        .select(*rows.columns, "stratum_size", weight.alias("weight"))
    )
