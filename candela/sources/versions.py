"""Processed candles as numbered versions that share their unchanged parts.

A part holds the candles of one asset on one UTC day. Each version stores only
the parts that its load changed, with an entry for each in the manifest. The
parts of a version are the newest entries up to it. An entry also holds the
part's counts for the data checks, so a version is checked without reading its
candles.

A version exists once its commit is written, which happens last. Until then
readers don't see it, and publishing it again overwrites what was there.
Versions have to be published in order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.functions.timeparts import utc_date
from candela.operators import clean, quality

PART = ["asset", "day"]
VALUES = [*clean.PRICE_COLUMNS, "close_time", "market_cap"]
CANDLES = (
    "asset string, day date, open_time timestamp, open_price double, high_price double, low_price double, close_price double, "
    "volume double, close_time timestamp, market_cap double, change string, version int"
)
CHANGES = "rows long, added long, changed long, removed long"
ENTRIES = f"asset string, day date, {CHANGES}, last timestamp, {', '.join(f'{c} long' for c in quality.FAILURES)}, version int"


class CandleVersions:
    """The versions under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _read(self, table: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{table}")
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _write(self, df: DataFrame, table: str, version: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{table}/version={version}")

    def commits(self) -> DataFrame:
        """The versions that readers can open, with the day of their load."""
        return self._read("commits", "load_day date, version int")

    def latest(self) -> int | None:
        return self.commits().agg(F.max("version")).first()[0]

    def parts(self, version: int) -> DataFrame:
        """The manifest of a version: its parts, each with the version that stored it."""
        entries = self._read("manifest", ENTRIES).where(F.col("version") <= version)
        values = [c for c in entries.columns if c not in PART]
        newest = entries.groupBy(*PART).agg(F.max_by(F.struct(*values), "version").alias("_e"))
        return newest.select(*PART, "_e.*").where("rows > 0")

    def read(self, version: int, only: DataFrame | None = None) -> DataFrame:
        """All candles of a version or, with ``only``, those of some parts."""
        if self.commits().where(F.col("version") == version).isEmpty():
            raise ValueError(f"version {version} isn't published")
        parts = self.parts(version).select(*PART, "version")
        if only is not None:
            parts = parts.join(only, PART, "left_semi")
        stored = self._read("parts", CANDLES).where((F.col("version") <= version) & (F.coalesce("change", F.lit("")) != "removed"))
        return stored.join(parts, [*PART, "version"], "left_semi").select(*clean.KEY, *VALUES)

    def publish_first(self, candles: DataFrame) -> None:
        """Version 0: a whole processed layer."""
        self._commit(0, None, candles.select(*clean.KEY, *VALUES, utc_date("open_time").alias("day"), F.lit("added").alias("change")))

    def publish(self, version: int, load_day: dt.date, raw: DataFrame) -> None:
        """Version ``version``: the one before it with a load's raw rows, all of which arrived later.

        The last copy of a candle replaces it, or removes it if that copy is broken.
        """
        if version <= self.latest():
            return
        last = clean.dedupe_last(clean.coerce_candles(raw))
        complete = F.greatest(*[F.col(c).isNull().cast("int") for c in clean.REQUIRED]) == 0
        fresh = last.select(*clean.KEY, F.when(complete, F.struct(*VALUES)).alias("_new"), F.lit(True).alias("_touched"))
        touched = fresh.select("asset", utc_date("open_time").alias("day")).distinct()
        before = self.read(version - 1, touched).select(*clean.KEY, F.struct(*VALUES).alias("_old"))
        new, old = F.col("_new"), F.col("_old")
        change = (
            F.when(F.col("_touched").isNull() | new.eqNullSafe(old), None)
            .when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
        )
        # A removed candle stays in its part as a mark, so the part tells what the load did.
        rows = before.join(fresh, clean.KEY, "full").withColumn("change", change).select(
            *clean.KEY, F.coalesce("_new", "_old").alias("_v"), utc_date("open_time").alias("day"), "change"
        ).where("_v is not null")
        differs = F.count("change").over(Window.partitionBy(*PART)) > 0
        self._commit(version, load_day, rows.withColumn("_differs", differs).where("_differs").select(*clean.KEY, "_v.*", "day", "change"))

    def _commit(self, version: int, load_day: dt.date | None, rows: DataFrame) -> None:
        self._write(rows, "parts", version)
        stored = self.spark.read.parquet(f"{self.root}/parts/version={version}")
        kept = F.coalesce("change", F.lit("")) != "removed"
        fails = quality.failures(stored)
        entries = stored.groupBy(*PART).agg(
            F.count_if(kept).alias("rows"), *[F.count_if(F.col("change") == c).alias(c) for c in ("added", "changed", "removed")],
            F.max(F.when(kept, F.col("open_time"))).alias("last"), *[F.count_if(kept & fails[c]).alias(c) for c in quality.FAILURES],
        )
        self._write(entries, "manifest", version)
        self._write(self.spark.createDataFrame([(load_day,)], "load_day date"), "commits", version)

    def changes(self) -> DataFrame:
        """Per version and part that it changed: candles after the load, and how many are new, changed or gone."""
        counts = [c.split()[0] for c in CHANGES.split(", ")]
        return self._read("manifest", ENTRIES).join(self.commits(), "version").select("version", "load_day", *PART, *counts)

    def check_history(self, expected_assets: int, max_std: float) -> DataFrame:
        """The data checks of every version after the first, as of the end of its load's day.

        Results are stored per version, so only new versions are checked.
        """
        schema = "check string, passed boolean, failing_rows long, version int"
        checked = {r.version for r in self._read("checks", schema).select("version").distinct().collect()}
        for commit in self.commits().where("version > 0").orderBy("version").collect():
            if commit.version not in checked:
                end = dt.datetime.combine(commit.load_day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
                parts = self.parts(commit.version).withColumns({"dups": F.lit(0)})
                self._write(quality.results(parts, end, expected_assets, max_std, failing_rows=True), "checks", commit.version)
        history = self._read("checks", schema)
        before = F.lag("passed").over(Window.partitionBy("check").orderBy("version"))
        turned = F.coalesce(F.col("passed") != before, F.lit(False))
        return history.withColumn("turned", turned).join(self.commits(), "version").select(
            "version", "load_day", "check", "passed", "failing_rows", "turned"
        )
