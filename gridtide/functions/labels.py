"""Build label and string columns from named conditions. Null conditions are treated as false."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def conditional_labels(conditions: Mapping[str, Column]) -> list[Column]:
    """Return one column per condition, containing its name when true and null otherwise."""
    return [F.when(condition, F.lit(name)) for name, condition in conditions.items()]


def first_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first true condition, falling back to ``otherwise``."""
    return F.coalesce(*conditional_labels(conditions), F.lit(otherwise))


def all_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the names of all true conditions in the given order, or an empty array if there are none."""
    return F.array_compact(F.array(*conditional_labels(conditions)))


def map_codes(code: Column, mapping: Mapping[str, str]) -> Column:
    """Map ``code`` to its label using a small static lookup table."""
    return F.coalesce(
        *(F.when(code == key, F.lit(label)) for key, label in mapping.items())
    )


def format_template(template: str, **columns: Column) -> Column:
    """Substitute columns for the template's ``{name}`` placeholders using plain concatenation."""
    parts = re.split(r"{(\w+)}", template)
    return F.concat(
        *(columns[part] if i % 2 else F.lit(part) for i, part in enumerate(parts))
    )


def is_true(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))
