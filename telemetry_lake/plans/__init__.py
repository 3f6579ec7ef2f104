"""Named jobs. Each takes a SparkSession and the folder holding the tables (one
``<table>.parquet`` per table) and returns a DataFrame. Jobs that write put their
output under the session's shared work folder (``spark.checkpoint.dir``).

Where a job's result can be stated in SQL, a ``<job>.sql`` file beside this module
states it for DuckDB over the same tables; the tests compare the two.
"""

from pathlib import Path

_HERE = Path(__file__).parent


def result_sql(name: str) -> str:
    """The SQL statement of a job's result, for an independent engine."""
    return (_HERE / f"{name}.sql").read_text()


def result_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
