"""Parse CSV records into named columns using each file's header layout."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_position,
    col,
    concat_ws,
    from_csv,
    get,
    size,
    struct,
    transform,
    when,
)

from reelkeep.functions import csv

_POSITIONAL_FIELDS = [f"field_{position}" for position in range(20)]


def build_header_layout(
    header: Column,
    columns: Sequence[str],
    renames: Mapping[str, str] | None = None,
    keep_added: bool = False,
) -> Column:
    """Build a struct with the header's width and the first position of each of ``columns``.

    Positions are zero-based, or -1 if absent. ``renames`` maps header aliases to canonical names.
    With ``keep_added``, the layout also includes the name and position of each extra column.
    """
    resolved_names = csv.resolve_header_names(header, renames)
    positions = array(
        *((array_position(resolved_names, name) - 1).cast("int") for name in columns)
    )
    layout = struct(size(header).alias("width"), positions.alias("positions"))
    if not keep_added:
        return layout
    added_positions = array_except(transform(header, lambda _, i: i), positions)
    added_cols = transform(
        added_positions, lambda i: struct(header[i].alias("name"), i.alias("at"))
    )
    return layout.withField("added", added_cols)


def align_records(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the unparsed ``record`` and its ``layout`` with ``columns`` and ``is_complete``.

    If the layout includes added columns, ``added_fields`` lists them as ``name=value``.

    Columns missing from the header are null. A record is complete if it has a value for every
    column in its header, including those not in ``columns``.

    Simple records use Spark's parser, which is faster. It misparses unescaped quotes and
    fails on very wide lines, so the few remaining records fall back to `csv.field_values`.
    """
    passthrough_cols = [
        name for name in records.columns if name not in ("record", "layout")
    ]
    record = col("record")
    parsed_fields = col("_slots")
    width = col("layout.width")
    schema = ", ".join(f"{field} string" for field in _POSITIONAL_FIELDS)
    parse_expr = when(
        csv.is_simple_record(record, len(_POSITIONAL_FIELDS)),
        from_csv(record, schema, csv.CSV_QUOTE_OPTIONS),
    )
    values = when(parsed_fields.isNull(), csv.field_values(record)).otherwise(
        array(*(parsed_fields[field] for field in _POSITIONAL_FIELDS))
    )
    aligned_cols = [
        get("_values", col("layout.positions")[index]).alias(name)
        for index, name in enumerate(columns)
    ]
    if "added" in records.schema["layout"].dataType.names:
        added_fields = transform(
            "layout.added",
            lambda added: concat_ws("=", added["name"], get("_values", added["at"])),
        )
        aligned_cols.append(added_fields.alias("added_fields"))
    n_non_null = size(array_compact(F.slice("_values", 1, width)))
    return (
        records.withColumn("_slots", parse_expr)
        .withColumn("_values", values)
        .select(
            *passthrough_cols, *aligned_cols, (n_non_null == width).alias("is_complete")
        )
    )
