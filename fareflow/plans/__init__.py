"""Jobs over a folder of input tables.

Every job is a function ``(spark, folder) -> DataFrame`` that reads the
tables it needs from ``folder`` (``<folder>/<table>.parquet``) and returns its
result lazily, except where the job's purpose is to write files, in which case
it writes them under the session's shared work folder and returns what it
wrote, read back from storage.

Some jobs have a DuckDB statement beside them
(``<job>.sql``), stating the same result over the same tables as plain SQL;
the tests compare each job with its statement.
"""

from importlib import resources


def job_statement(job: str) -> str:
    """The DuckDB statement that states ``job``'s result, from ``<job>.sql``."""
    return resources.files(__package__).joinpath(f"{job}.sql").read_text(encoding="utf-8")
