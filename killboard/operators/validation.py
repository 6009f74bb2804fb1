"""Filters over a log DataFrame: each validity rule, and all of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from killboard.config import Rules
from killboard.functions import validation as V


def filter_not_null(log: DataFrame) -> DataFrame:
    """Rows whose four fields are all present."""
    return log.where(V.not_null())


def filter_uuid_v4(log: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Rows whose player and match ids are both wholly lower-case UUID v4."""
    return log.where(V.is_uuid_v4("player_id", rules) & V.is_uuid_v4("match_id", rules))


def filter_known_operator(log: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Rows whose operator is in the catalogue."""
    return log.where(V.known_operator(rules))


def filter_kill_range(log: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Rows whose kill count is within bounds, both inclusive."""
    return log.where(V.kills_in_range(rules))


def validate_log(log: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Keep rows passing every rule; drop the rest without repair or dedup."""
    return log.where(V.is_valid(rules))


def quarantine(log: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Invalid rows only, each tagged with the first rule it fails."""
    return (log.withColumn("reason", V.first_failed_rule(rules))
            .where(F.col("reason").isNotNull()))
