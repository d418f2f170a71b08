"""Pattern-mining jobs: winning baskets, itemsets, rules and outcome rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import patterns as pt
from tidemark.plans.common import Inputs, read_back


def baskets(inp: Inputs) -> DataFrame:
    return pt.trade_baskets(inp.trades, inp.metric_value, inp.metric_rule)


def win_baskets(spark: SparkSession, root: str) -> DataFrame:
    return baskets(Inputs(spark, root)).where(F.col("is_win") == 1).select("signal_id", "items")


def _mined(inp: Inputs, min_support: float):
    wins = baskets(inp).where(F.col("is_win") == 1).select("items").checkpoint(eager=True)
    return wins, pt.frequent_itemsets(wins, min_support)


def win_patterns(spark: SparkSession, root: str, min_support: float = 0.10) -> DataFrame:
    """Frequent winning itemsets; the run's result replaces the pattern table."""
    inp = Inputs(spark, root)
    _, sets = _mined(inp, min_support)
    path = inp.folder("win_patterns") + "/fp_growth_win_patterns"
    sets.write.mode("overwrite").parquet(path)
    return read_back(spark, path, sets, ["items_hash", "items", "freq", "pattern_size"])


def rules_frame(inp: Inputs, min_support: float = 0.10, min_confidence: float = 0.60) -> DataFrame:
    wins, sets = _mined(inp, min_support)
    return pt.association_rules(sets.checkpoint(eager=True), wins.count(), min_confidence)


RULE_COLUMNS = ["antecedent_hash", "consequent_hash", "antecedent", "consequent", "confidence", "lift", "support"]


def win_rules(spark: SparkSession, root: str, min_support: float = 0.10, min_confidence: float = 0.60) -> DataFrame:
    """Association rules among winning baskets; the run's result replaces the rule table."""
    inp = Inputs(spark, root)
    rules = rules_frame(inp, min_support, min_confidence)
    path = inp.folder("win_rules") + "/fp_growth_win_rules"
    rules.write.mode("overwrite").parquet(path)
    return read_back(spark, path, rules, RULE_COLUMNS)


def outcome_rules(spark: SparkSession, root: str, min_support: float = 0.10) -> DataFrame:
    return pt.outcome_rules(baskets(Inputs(spark, root)), min_support)


def top_patterns(spark: SparkSession, root: str) -> DataFrame:
    return pt.top_patterns(rules_frame(Inputs(spark, root)))


def pattern_validation(spark: SparkSession, root: str) -> DataFrame:
    """Whether rule patterns of past trades keep winning in the trades that follow."""
    inp = Inputs(spark, root)
    return pt.pattern_validation(inp.trades, inp.metric_value, inp.metric_rule)
