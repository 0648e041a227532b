"""Conform a DataFrame to a target schema using only lossless casts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StructField,
    StructType,
)

from reelkeep.functions.rows import column

# Each type can be widened losslessly to any later type in its chain.
_WIDENING_CHAINS = (
    (ByteType(), ShortType(), IntegerType(), LongType()),
    (FloatType(), DoubleType()),
)


class SchemaMismatchError(ValueError):
    """Raised when columns are incompatible with the target schema."""

    def __init__(self, columns: Sequence[str]) -> None:
        super().__init__(
            f"columns do not fit the declared schema: {', '.join(columns)}"
        )
        self.columns = list(columns)


def _is_compatible_type(source: DataType, target: DataType) -> bool:
    if source.simpleString() == target.simpleString() or source == NullType():
        return True
    return any(
        source in chain and target in chain[chain.index(source) :]
        for chain in _WIDENING_CHAINS
    )


def find_incompatible_columns(
    source_schema: StructType, target_schema: StructType
) -> list[str]:
    """Return target columns that have an incompatible source type or are required but missing."""
    source_types = {field.name: field.dataType for field in source_schema}

    def is_compatible(field: StructField) -> bool:
        return (
            _is_compatible_type(source_types[field.name], field.dataType)
            if field.name in source_types
            else field.nullable
        )

    return [field.name for field in target_schema if not is_compatible(field)]


def apply_column_aliases(df: DataFrame, renames: Mapping[str, str] | None) -> DataFrame:
    """Rename columns using ``renames``, skipping any whose new name already exists."""
    names = list(df.columns)
    for position, name in enumerate(names):
        if (new_name := (renames or {}).get(name, name)) not in names:
            names[position] = new_name
    return df.toDF(*names)


def conform_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Match columns by name, drop extra ones, fill missing ones with null and widen numeric types.

    Any other type conversion, such as string to numeric, raises `SchemaMismatchError` before any
    data is read.
    """
    if incompatible_columns := find_incompatible_columns(df.schema, target_schema):
        raise SchemaMismatchError(incompatible_columns)
    source_columns = set(df.columns)
    return df.select(
        *(
            (column(field.name) if field.name in source_columns else lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in target_schema
        )
    )
