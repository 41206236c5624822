"""Rows carried whole through a job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def unfolded(row: str, names: list[str], **added: Column) -> list[Column]:
    """The fields ``names`` of a struct column as columns again, and the ``added`` ones.

    Carrying the caller's row as one struct keeps its column names apart from the names a job
    uses itself. A field with the name of an added column gives way to it.
    """
    kept = [F.col(row)[name].alias(name) for name in names if name.lower() not in added]
    return kept + [column.alias(name) for name, column in added.items()]
