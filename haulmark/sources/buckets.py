"""Stored tables that several jobs change at the same time.

The tables of a store are kept in buckets by a key. A change writes the
buckets that it concerns anew, beside the old ones, and then publishes a
commit: a small file that names the folder of every bucket. Commits are
numbered, and only one job can publish a number. So readers always see whole
changes, a job that comes second repeats its change on top of the first, and
a change costs as much as the buckets that it touches.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulmark.sources.landing import create_once, list_children, read_text

#: Buckets of a new store. More of them let a small change read and write less.
BUCKETS = 8


@dataclass
class StoredTable:
    """``folders`` has the folder of every bucket that holds rows; ``schema`` is JSON."""

    key: str
    schema: str
    folders: dict[str, str] = field(default_factory=dict)


@dataclass
class Commit:
    """The tables by name, and the last batch that each writer applied."""

    number: int = 0
    buckets: int = BUCKETS
    tables: dict[str, StoredTable] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)

    @classmethod
    def from_text(cls, text: str) -> Commit:
        found = cls(**json.loads(text))
        found.tables = {name: StoredTable(**table) for name, table in found.tables.items()}
        return found


@dataclass(frozen=True)
class BucketStore:
    root: str
    buckets: int = BUCKETS

    def latest(self, spark: SparkSession) -> Commit:
        """The last commit; an empty one for a new store."""
        names = [n for n in list_children(spark, f"{self.root}/commits") if n.endswith(".json")]
        if not names:
            return Commit(buckets=self.buckets)
        return Commit.from_text(read_text(spark, f"{self.root}/commits/{max(names)}"))

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """All rows of a table as of the last commit."""
        return Change(self.root, spark, self.latest(spark)).read(name)

    def update(self, spark: SparkSession, writer: str, batch: int, change: Callable[[Change], None]) -> None:
        """Publish what ``change`` does to the tables as one commit.

        Batches of a writer have rising numbers, and one that was applied
        before is skipped. When another writer publishes first, ``change``
        runs again on what that one left.
        """
        while True:
            ours = Change(self.root, spark, self.latest(spark))
            if ours.commit.batches.get(writer, -1) >= batch:
                return
            change(ours)
            ours.commit.number += 1
            ours.commit.batches[writer] = batch
            if create_once(spark, f"{self.root}/commits/{ours.commit.number:012d}.json", json.dumps(asdict(ours.commit))):
                return


@dataclass
class Change:
    """Tables as a commit left them, and what one job does to them since."""

    root: str
    spark: SparkSession
    commit: Commit

    def has(self, name: str) -> bool:
        return name in self.commit.tables

    def read(self, name: str, buckets: list[int] | None = None) -> DataFrame:
        """Rows of a table, from some buckets or from all."""
        table = self.commit.tables[name]
        folders = [f for number, f in table.folders.items() if buckets is None or int(number) in buckets]
        schema = StructType.fromJson(json.loads(table.schema))
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def buckets_of(self, name: str, keys: DataFrame) -> list[int]:
        """Numbers of the buckets of a table that the keys in ``keys`` belong to."""
        return sorted(r[0] for r in keys.select(self._bucket(self.commit.tables[name].key)).distinct().collect())

    def create(self, name: str, key: str, rows: DataFrame) -> None:
        """Make ``rows`` a new table, or the whole contents of one, in buckets by ``key``."""
        self.commit.tables[name] = StoredTable(key, rows.schema.json(), self._written(rows.select("*", self._bucket(key))))

    def replace(self, name: str, buckets: list[int], rows: DataFrame, leaving: str | None = None) -> DataFrame:
        """Make ``rows`` the whole contents of these buckets, except those whose column ``leaving`` is true.

        Those are written beside the table in the same pass, and returned.
        """
        table = self.commit.tables[name]
        kept = {number: folder for number, folder in table.folders.items() if int(number) not in buckets}
        schema = StructType.fromJson(json.loads(table.schema))
        bucket = self._bucket(table.key)
        if leaving:
            bucket = F.when(F.col(leaving), F.lit(-1)).otherwise(bucket).alias("bucket")
        written = self._written(rows.select(*schema.names, bucket)) if buckets else {}
        left = written.pop("-1", None)
        table.folders = kept | written
        return self.spark.read.schema(schema).parquet(left) if left else self.spark.createDataFrame([], schema)

    def _bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.commit.buckets)).alias("bucket")

    def _written(self, rows: DataFrame) -> dict[str, str]:
        folder = f"{self.root}/data/{uuid.uuid4().hex}"
        # Every task writes its rows of each bucket, so a large bucket never has to fit one task.
        rows.write.partitionBy("bucket").parquet(folder)
        names = [n for n in list_children(self.spark, folder) if n.startswith("bucket=")]
        return {n.removeprefix("bucket="): f"{folder}/{n}" for n in names}
