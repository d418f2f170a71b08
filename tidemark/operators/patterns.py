"""Frequent winning rule patterns and association rules.

Baskets are the rule codes that fired at each trade's signal bar.  Spark ML's
distributed FP-Growth finds the candidate itemsets; support, confidence and
lift are then recomputed exactly from integer counts, because FP-Growth's
own cut (ceil(support * N)) can drop sets that sit exactly on the threshold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.config import DEFAULT
from tidemark.functions.columns import SERIES
from tidemark.operators.performance import walk_forward

RELAX = 1e-9


def itemset_key(items) -> F.Column:
    """Canonical text key of an itemset: JSON of the sorted list, no spaces."""
    c = F.col(items) if isinstance(items, str) else items
    return F.to_json(F.array_sort(c))


def trade_baskets(trades: DataFrame, values: DataFrame, rules: DataFrame) -> DataFrame:
    """signal_id, is_win and the sorted distinct codes that fired (inactive rules included)."""
    fired = (values.where(F.col("metric_value") == 1)
             .select(*SERIES, F.col("calculating_at").alias("signal_time"), "metric_id")
             .join(F.broadcast(rules.select("metric_id", "metric_code")), "metric_id"))
    j = trades.select("signal_id", *SERIES, "signal_time", "is_win").join(fired, [*SERIES, "signal_time"], "left")
    return j.groupBy("signal_id", "is_win").agg(
        F.array_sort(F.array_distinct(F.collect_list("metric_code"))).alias("items"))


def frequent_itemsets(baskets: DataFrame, min_support: float = DEFAULT.mining.min_support) -> DataFrame:
    """items_hash, items, freq, pattern_size for sets with freq / N >= min_support."""
    spark = baskets.sparkSession
    baskets = baskets.select("items").checkpoint(eager=True)
    n = baskets.count()
    schema = "items_hash string, items array<string>, freq int, pattern_size int"
    if n == 0 or baskets.where(F.size("items") > 0).isEmpty():
        return spark.createDataFrame([], schema)
    model = FPGrowth(itemsCol="items", minSupport=max(0.0, min_support - RELAX), minConfidence=1.0).fit(baskets)
    sets = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("long").alias("freq"))
    return (sets.where(F.col("freq") / F.lit(n) >= F.lit(min_support))
            .select(itemset_key("items").alias("items_hash"), "items", F.col("freq").cast("int").alias("freq"),
                    F.size("items").cast("int").alias("pattern_size")))


def association_rules(itemsets: DataFrame, n_baskets: int,
                      min_confidence: float = DEFAULT.mining.min_confidence) -> DataFrame:
    """Single-consequent rules X -> y from frequent sets, with exact ratios."""
    big = itemsets.where(F.col("pattern_size") >= 2)
    split = big.select("items", F.col("freq").alias("f_xy"), F.explode("items").alias("y")) \
        .select(F.array_remove("items", F.col("y")).alias("antecedent"), F.array("y").alias("consequent"), "f_xy")
    split = split.withColumn("antecedent_hash", itemset_key("antecedent")) \
        .withColumn("consequent_hash", itemset_key("consequent"))
    fx = itemsets.select(F.col("items_hash").alias("antecedent_hash"), F.col("freq").alias("f_x"))
    fy = itemsets.select(F.col("items_hash").alias("consequent_hash"), F.col("freq").alias("f_y"))
    r = split.join(fx, "antecedent_hash").join(fy, "consequent_hash")
    conf = F.col("f_xy") / F.col("f_x")
    n = F.lit(float(n_baskets))
    return (r.select("antecedent_hash", "consequent_hash", "antecedent", "consequent", conf.alias("confidence"),
                     (conf / (F.col("f_y") / n)).alias("lift"), (F.col("f_xy") / n).alias("support"))
            .where(F.col("confidence") >= F.lit(min_confidence)))


def outcome_rules(baskets: DataFrame, min_support: float = DEFAULT.mining.min_support) -> DataFrame:
    """Win probability of each frequent itemset among all trades, and its lift over the base rate.

    Itemsets come from FP-Growth over all baskets (their freq is the trade
    count).  Wins are counted with a containment join keyed on each set's
    first item: a basket item row meets only the sets that start with it.
    Equal baskets are counted first and meet the sets once.
    """
    baskets = baskets.checkpoint(eager=True)
    sets = frequent_itemsets(baskets, min_support)
    base = baskets.agg(F.avg(F.col("is_win").cast("double")).alias("b")).scalar()
    wins = (baskets.where(F.col("is_win") == 1).groupBy("items").agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("items").alias("basket"), "n", F.explode("items").alias("first")))
    heads = sets.select("items_hash", "items", F.element_at("items", 1).alias("first"))
    contained = (wins.join(heads, "first")
                 .where(F.size(F.array_except("items", "basket")) == 0)
                 .groupBy("items_hash").agg(F.sum("n").alias("wins")))
    out = sets.join(contained, "items_hash", "left").select(
        "items_hash", "items", F.col("freq").cast("long").alias("trades"),
        F.coalesce("wins", F.lit(0)).cast("long").alias("wins"))
    p = F.col("wins") / F.col("trades")
    return out.select("*", p.alias("p_win"), F.when(base != 0, p / base).alias("lift"))


def top_patterns(rules: DataFrame, min_confidence: float = DEFAULT.mining.min_confidence,
                 min_lift: float = DEFAULT.mining.min_lift, k: int = DEFAULT.mining.top_k) -> DataFrame:
    order = [F.col("confidence").desc(), F.col("lift").desc(), F.col("antecedent_hash").asc(),
             F.col("consequent_hash").asc()]
    best = rules.where((F.col("confidence") >= min_confidence) & (F.col("lift") >= min_lift)).orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "antecedent_hash",
                       "consequent_hash", "confidence", "lift")


def pattern_validation(trades: DataFrame, values: DataFrame, rules: DataFrame, cfg=DEFAULT.analytics, share: int = 10) -> DataFrame:
    """Patterns of each fold's train trades, beside how they do in the test trades that follow.

    A pattern is in at least one of ``share`` train baskets.  Patterns of all
    folds grow together, one code at a time in ascending order: each level
    extends the patterns that are still frequent by the codes left in their
    baskets.  Equal remainders are added up, so work follows the number of
    different baskets and not of trades; there are as many levels as codes in
    the longest pattern.
    """
    counts = ("train_trades", "train_wins", "test_trades", "test_wins")
    tested, trains, tests = walk_forward(trades, cfg)
    parts = [part.select("signal_id", F.col("fold").cast("int").alias("fold"), *[(n if c.startswith(name) else F.lit(0)).cast("long").alias(c) for c, n in zip(counts, (F.lit(1), F.col("is_win")) * 2)])
             for name, part in (("train", trains), ("test", tests))]
    items = trade_baskets(trades, values, rules).select("signal_id", "items")
    total = [F.sum(c).alias(c) for c in counts]
    kept = parts[0].unionByName(parts[1]).join(tested.select("fold"), "fold", "left_semi")  # the latest trades also fall into folds without a test
    baskets = kept.join(items, "signal_id").groupBy("fold", "items").agg(*total).checkpoint()
    folds = baskets.groupBy("fold").agg(*[F.sum(c).alias(f"all_{c}") for c in counts])

    level = baskets.select("fold", F.array().cast("array<string>").alias("pattern"), F.col("items").alias("rest"), *counts)
    found = []
    while not found or not found[-1].isEmpty():
        longer = level.select("fold", "pattern", "rest", *counts, F.posexplode("rest").alias("at", "code")).select(
            "fold", F.concat("pattern", F.array("code")).alias("pattern"), F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"), *counts)
        longer = longer.groupBy("fold", "pattern", "rest").agg(*total).checkpoint()
        sums = longer.groupBy("fold", "pattern").agg(*total).join(folds, "fold")
        found.append(sums.where((F.col("train_trades") > 0) & (F.col("train_trades") * share >= F.col("all_train_trades"))).checkpoint())
        level = longer.join(found[-1].select("fold", "pattern"), ["fold", "pattern"], "left_semi")

    out = reduce(DataFrame.unionByName, found)
    for name in ("train", "test"):
        base = F.try_divide(f"all_{name}_wins", f"all_{name}_trades")
        out = out.withColumn(f"{name}_p_win", F.try_divide(f"{name}_wins", f"{name}_trades")).withColumn(f"{name}_lift", F.try_divide(F.col(f"{name}_p_win"), base))
    return out.select("fold", itemset_key("pattern").alias("items_hash"), F.col("pattern").alias("items"), "train_trades", "train_p_win", "train_lift", "test_trades", "test_p_win", "test_lift",
                      F.when(F.col("train_lift").isNotNull() & F.col("test_lift").isNotNull(), (F.col("train_lift") > 1) & (F.col("test_lift") > 1)).alias("held"))
