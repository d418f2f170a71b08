"""Shared inputs and write helpers of the jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.indicators import indicator_frame
from tidemark.operators.metrics import load_rules
from tidemark.operators.performance import settled_trades
from tidemark.session import checkpoint_dir, run_folder
from tidemark.sources.tables import read_table


def ensure_utc(spark: SparkSession) -> None:
    """The engine's timestamps are UTC instants; pin the session zone to match."""
    if spark.conf.get("spark.sql.session.timeZone") not in ("UTC", "Etc/UTC"):
        spark.conf.set("spark.sql.session.timeZone", "UTC")


class Inputs:
    """Lazily read stored tables of one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        ensure_utc(spark)
        checkpoint_dir(spark)
        self.spark, self.root = spark, root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    @cached_property
    def wide(self) -> DataFrame:
        """Every stored candle with all indicator columns."""
        return indicator_frame(self.table("kline_bar"))

    def wide_for(self, keyed: DataFrame) -> DataFrame:
        """Indicator frame of only the series present in ``keyed``, over their full history.

        The semi-join runs before the kernel's shuffle, so series without
        any row of interest never reach Python; values are unchanged because
        each kept series keeps all of its bars.
        """
        series = keyed.select("symbol_id", "interval_id").distinct()
        return indicator_frame(self.table("kline_bar").join(series, ["symbol_id", "interval_id"], "left_semi"))

    @cached_property
    def rules(self):
        return load_rules(self.table("metric_rule"))

    @cached_property
    def trades(self) -> DataFrame:
        return settled_trades(self.table("trade_result"), self.table("trade_signal"))

    def folder(self, job: str) -> str:
        return run_folder(self.spark, job)


def read_back(spark: SparkSession, path: str, like: DataFrame, columns) -> DataFrame:
    """Read a written table with the writer's schema, columns in the given order."""
    return spark.read.schema(like.schema).parquet(path).select(*columns)
