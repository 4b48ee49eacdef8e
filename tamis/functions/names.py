"""Reference columns by literal name, since source file headers contain dots, spaces and accents."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(col: ColumnOrName) -> Column:
    """Return the column with this literal name. A ``Column`` is returned unchanged."""
    return F.col(quoted(col)) if isinstance(col, str) else col


def columns(cols: Iterable[ColumnOrName]) -> list[Column]:
    """Apply ``column`` to each of ``cols``."""
    return [column(col) for col in cols]
