"""Typed and normalized analysis tables derived from the warehouse's string columns."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    explode,
    posexplode,
    row_number,
    shiftleft,
    xxhash64,
)

from reelkeep.functions.text import split_list
from reelkeep.functions.titles import (
    duration_minutes,
    duration_seasons,
    parse_date,
    people,
)
from reelkeep.operators.skew import lookup_join
from reelkeep.sources.tables import read_table
from reelkeep.storage.lake import Lake
from reelkeep.storage.snapshots import SnapshotStore

_COLLISION_BITS = 4


class OrphanedCreditsError(RuntimeError):
    """Raised when credits reference a person or title that does not exist."""


def typed_titles(published: DataFrame) -> DataFrame:
    """Parse string columns into dates, numeric durations and arrays; invalid values become null."""
    return published.select(
        "show_id",
        "show_type",
        "title",
        "release_year",
        parse_date("date_added").alias("added_on"),
        duration_minutes("duration").alias("minutes"),
        duration_seasons("duration").alias("seasons"),
        split_list("director").alias("directors"),
        split_list("cast_list").alias("actors"),
        split_list("country").alias("countries"),
        split_list("listed_in").alias("genres"),
    )


def build_people_table(published: DataFrame) -> DataFrame:
    """Return one row per credited name, with its person_id and title count.

    The surrogate key is a hash of the name, so it is stable across loads. Its low bits hold a
    sequence number that keeps it unique in the rare case of a hash collision.
    """
    base_id = shiftleft(xxhash64("person"), _COLLISION_BITS)
    collision_offset = (
        row_number().over(Window.partitionBy(base_id).orderBy("person")) - 1
    )
    return (
        published.select(explode(people()).alias("person"))
        .groupBy("person")
        .agg(count("*").alias("person_titles"))
        .select(
            (base_id + collision_offset).alias("person_id"), "person", "person_titles"
        )
    )


def explode_credits(published: DataFrame) -> DataFrame:
    """Return one row per title, role and person, with a 1-based billing order."""
    credit_lists = published.select(
        "show_id", "director", col("cast_list").alias("actor")
    )
    return (
        credit_lists.unpivot("show_id", None, "credit_role", "names")
        .select("*", posexplode(split_list("names")).alias("position", "person"))
        .select(
            "show_id",
            "credit_role",
            "person",
            (col("position") + 1).alias("billing_order"),
        )
    )


def check_credits(credits: DataFrame, persons: DataFrame, published: DataFrame) -> None:
    """Raise `OrphanedCreditsError` if any credit references a missing person or title."""
    for key, parent_df in (("person_id", persons), ("show_id", published)):
        if (
            n_orphans := credits.select(key)
            .distinct()
            .join(parent_df, key, "anti")
            .count()
        ):
            raise OrphanedCreditsError(
                f"{n_orphans} values of {key} are credited but do not exist"
            )


def publish_credits(
    published: DataFrame, people_store: SnapshotStore, credits_store: SnapshotStore
) -> None:
    """Stage the people and credits tables, check referential integrity, then publish both."""
    staged_people = people_store.stage(build_people_table(published))
    person_ids = people_store.read_staged(staged_people).select("person", "person_id")
    credits = lookup_join(
        explode_credits(published), person_ids, ["person"], "left"
    ).drop("person")
    staged_credits = credits_store.stage(credits)
    check_credits(credits_store.read_staged(staged_credits), person_ids, published)
    people_store.publish(staged_people)
    credits_store.publish(staged_credits)


def typed_title_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the published titles with parsed dates, numeric durations and array columns."""
    store = Lake.fresh(spark, "analysis").store("typed_titles")
    store.publish(typed_titles(read_table(spark, data_dir, "titles_published")))
    return store.read()


def build_credit_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish directors and cast as normalized people and credits tables; return them joined."""
    lake = Lake.fresh(spark, "credits")
    people_store = lake.store("people")
    credits_store = lake.store("credits")
    publish_credits(
        read_table(spark, data_dir, "titles_published"), people_store, credits_store
    )
    return lookup_join(credits_store.read(), people_store.read(), ["person_id"]).select(
        "show_id",
        "credit_role",
        "person",
        "billing_order",
        "person_titles",
        "person_id",
    )
