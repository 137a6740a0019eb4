"""Intermediate tables in the shared work folder.

A written table ends a plan's lineage: what follows reads finished files, so a
lost executor repeats a read and not the work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from haulmark.session import run_folder


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder for ``job`` in the shared work folder and read it back."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with its columns named ``c0, c1, ...``, and the new name of each.

    An operator can then add columns of its own to a table of any columns.
    """
    names = {name: f"c{i}" for i, name in enumerate(df.columns)}
    return df.toDF(*names.values()), names
