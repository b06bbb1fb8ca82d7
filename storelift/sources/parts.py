"""Tables made of parts, one for each load or micro-batch.

A load writes its whole output as one part and replaces that part if it runs
again, so a load that was repeated or stopped half-way never doubles or loses
rows. Readers combine all parts.

Where parts can be combined into one, old ones are merged in levels: eight parts
into one, eight of those into a larger one, and so on. A table of many loads is
then read from a few parts for each level.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class PartTable:
    """Parquet rows under ``path``, partitioned by the load that wrote them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def replace(self, load: str, rows: DataFrame) -> None:
        """Write the rows of a load in place of what it wrote before."""
        rows.write.mode("overwrite").parquet(f"{self.path}/load=id-{load}")

    def replace_each(self, rows: DataFrame) -> None:
        """Write the rows of several loads, named in their column ``load``, in place of what those wrote before.

        Each load's folder appears as a whole, so after a stop it is complete or missing.
        """
        named = rows.withColumn("load", F.concat(F.lit("id-"), F.col("load")))
        # One load may hold most rows, so files are evened out by size.
        even = named.hint("rebalance", "load")
        even.write.partitionBy("load").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.path)

    def _read(self, path: str | None = None) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path or self.path)
        except AnalysisException as error:
            # A stop during the very first write leaves a folder without data.
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def part(self, load: str) -> DataFrame:
        """The rows that one load wrote."""
        return self.spark.read.parquet(f"{self.path}/load=id-{load}")

    def rows(self) -> DataFrame | None:
        """The rows of all loads, or None before the first one."""
        table = self._read()
        return None if table is None else table.drop("load")

    def loads(self) -> list[str]:
        """The loads that wrote rows, in order; their names come from the folders alone."""
        table = self._read()
        if table is None:
            return []
        # Shorter names first, so that numbers are in order.
        names = (r.load.removeprefix("id-") for r in table.select("load").distinct().collect())
        return sorted(names, key=lambda name: (len(name), name))


class LevelledTable(PartTable):
    """A table whose parts ``combine`` turns into one part that stands for all of them.

    Loads come in the order of their names, and only the newest may be written
    again. It is therefore never merged.
    """

    #: Parts that are merged into one.
    FAN = 8

    def __init__(self, spark: SparkSession, path: str, combine: Callable[[DataFrame], DataFrame]):
        super().__init__(spark, path)
        self.combine = combine

    def _merged(self) -> dict[tuple[int, int], str]:
        """Folders of finished merges by level and number; a merge that was stopped is not listed."""
        listed = self._read(f"{self.path}-merged/index")
        return {} if listed is None else {(r.level, r.number): r.folder for r in listed.collect()}

    def _paths(self, loads: list[str], merged: dict[tuple[int, int], str]) -> list[str]:
        """The fewest parts that hold all of the loads, which start at a multiple of the largest merge."""
        out, at = [], 0
        while at < len(loads):
            fitting = [(level, at // self.FAN**level) for level in range(1, 20) if at % self.FAN**level == 0]
            found = [key for key in fitting if key in merged and at + self.FAN ** key[0] <= len(loads)]
            out.append(merged[found[-1]] if found else f"{self.path}/load=id-{loads[at]}")
            at += self.FAN ** found[-1][0] if found else 1
        return out

    def _read_loads(self, loads: list[str], merged: dict[tuple[int, int], str]) -> DataFrame | None:
        return self.spark.read.parquet(*self._paths(loads, merged)) if loads else None

    def rows(self) -> DataFrame | None:
        return self._read_loads(self.loads(), self._merged())

    def merge(self) -> DataFrame | None:
        """Merge what is complete; returns the rows of all loads, so that these need not be listed again.

        Parts stay where they are, so a stop loses nothing.
        """
        loads, merged, level = self.loads(), self._merged(), 1
        closed = loads[:-1]
        while len(closed) >= self.FAN**level:
            size = self.FAN**level
            for number in range(len(closed) // size):
                if (level, number) in merged:
                    continue
                # A merge starts at a multiple of its size, where the merges below it fit.
                parts = self._paths(closed[: (number + 1) * size], merged)
                covered = self._paths(closed[: number * size], merged)
                folder = f"{self.path}-merged/{uuid.uuid4().hex}"
                self.combine(self.spark.read.parquet(*parts[len(covered) :])).write.parquet(folder)
                record = self.spark.createDataFrame([(level, number, folder)], "level int, number int, folder string")
                record.coalesce(1).write.mode("append").parquet(f"{self.path}-merged/index")
                merged[level, number] = folder
            level += 1
        return self._read_loads(loads, merged)
