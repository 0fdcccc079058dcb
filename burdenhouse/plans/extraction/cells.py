"""The common grouping key for aggregating source rows from any country."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_CELL_FIELD_TYPES = {
    "pair": "string",
    "cause_id": "int",
    "sex_code": "string",
    "age_group_code": "string",
    "year": "int",
    "year_id": "string",
}


def cell_key_when(counts: Column, **parts: Column) -> Column:
    """Return the cell key struct where `counts` is true, else null. Omitted fields are null."""
    fields = [
        (
            parts[name].alias(name)
            if name in parts
            else F.expr(f"CAST(NULL AS {data_type}) AS {name}")
        )
        for name, data_type in _CELL_FIELD_TYPES.items()
    ]
    return F.when(counts, F.struct(*fields))
