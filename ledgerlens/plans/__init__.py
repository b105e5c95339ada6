"""Report and pipeline compositions over DataFrames."""

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent.parent
_SQL_FOLDERS = (_PACKAGE / "plans", _PACKAGE / "streaming")


def reference_sql(name: str) -> str:
    """The DuckDB reference SQL ``<name>.sql`` stored beside the code computing it.

    Each file states, over the tables registered as views under their names,
    what the query of that name returns with default parameters.  Tests
    compare the Spark result with it.
    """
    for folder in _SQL_FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(name)


def reference_sql_names():
    return sorted(p.stem for folder in _SQL_FOLDERS for p in folder.glob("*.sql"))
