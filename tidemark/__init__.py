"""tidemark: market analytics on Spark.

Candles, indicators, rule metrics, signals, backtest outcomes, performance
analytics, frequent winning patterns and news sentiment, written as
DataFrame transformations that Catalyst plans and Spark executes.
"""

import sys

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python workers need not have it installed."""
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
