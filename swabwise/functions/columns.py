"""Helpers for aliasing, exploding and unpivoting columns."""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column | str | int]) -> list[Column]:
    """Alias each column or literal with its key, for use in `select` or `agg`."""
    return [F.lit(column).alias(name) for name, column in columns.items()]


def explode_rows(rows: Iterable[Mapping[str, Column | str | int]]) -> Column:
    """Build a generator for `select` or `agg` that emits one row per name-to-value mapping.

    In `agg` it runs after aggregation, so long-format output costs no more than wide-format.
    """
    return F.inline(F.array(*[F.struct(*alias_columns(row)) for row in rows]))


def unpivot_columns(columns: Iterable[str]) -> Column:
    """Build a generator for `select` that emits one (name, value) row per column."""
    return explode_rows({"name": column, "value": F.col(column)} for column in columns)


def get_reserved_column_aliases(
    columns: Collection[str], reserved_names: Collection[str]
) -> dict[str, str]:
    """Map each column with a reserved name to an unused alias prefixed with `own_`."""
    existing_names = {column.lower() for column in columns}
    aliases = {}
    for column in columns:
        if column.lower() in reserved_names:
            aliases[column] = f"own_{column}"
            while aliases[column].lower() in existing_names:
                aliases[column] = f"own_{aliases[column]}"
    return aliases
