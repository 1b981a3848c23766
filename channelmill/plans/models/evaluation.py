"""Report a model's holdout metric alongside that of a simple baseline."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill.lake import Lake
from channelmill.sinks.keyed import KeyedTable

logger = logging.getLogger(__name__)


def log_error(predicted: Column | str, actual: Column | str) -> Column:
    """Return the absolute log error between two counts, which weights small and large videos equally."""
    return F.abs(F.log1p(predicted) - F.log1p(actual))


def get_evaluation_table(lake: Lake, model_name: str) -> KeyedTable:
    return lake.keyed_table(f"{model_name}_evaluation", ["measure"])


def report_evaluation(
    lake: Lake,
    model_name: str,
    holdout: DataFrame,
    metric_name: str,
    model_metric: Column,
    baseline_metric: Column,
) -> None:
    """Store and log one row with the number of holdout `cases` and the model and baseline metrics."""
    table = get_evaluation_table(lake, model_name)
    aggregations = [
        F.count("*").alias("cases"),
        model_metric.alias("model"),
        baseline_metric.alias("baseline"),
    ]
    table.replace(holdout.agg(F.lit(metric_name).alias("measure"), *aggregations))
    if logger.isEnabledFor(logging.INFO):
        logger.info("%s: %s", model_name, table.read().first().asDict())
