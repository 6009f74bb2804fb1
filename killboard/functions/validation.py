"""Column expressions for the validity rules of a log row.

A row is valid when all four fields are present, both ids are wholly
lower-case UUID v4, the operator is in the catalogue and the kill count is
within bounds.  Invalid rows are dropped silently, never repaired, and
repeated rows are kept.  Each rule is a plain Spark expression, so a filter
built from them stays inside whole-stage code generation and its null,
``IN`` and range parts reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from killboard.config import LOG_COLUMNS, Rules

# Rule names in the order rows are checked when a single reason is wanted.
RULE_ORDER = ("null_field", "bad_player_id", "bad_match_id", "unknown_operator",
              "kills_out_of_range")


def not_null(columns=LOG_COLUMNS) -> Column:
    """True when all the given columns are present."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def is_uuid_v4(column: str | Column, rules: Rules = Rules()) -> Column:
    """True when the value is wholly a lower-case UUID v4."""
    col = F.col(column) if isinstance(column, str) else column
    return col.rlike(rules.uuid_pattern)


def known_operator(rules: Rules = Rules(), column: str = "operator_id") -> Column:
    """True when the operator is in the catalogue."""
    return F.col(column).isin(list(rules.operator_ids))


def kills_in_range(rules: Rules = Rules(), column: str = "nb_kills") -> Column:
    """True when the kill count lies within bounds, both inclusive."""
    return F.col(column).between(rules.min_kills, rules.max_kills)


def is_valid(rules: Rules = Rules()) -> Column:
    """All four rules at once; null-safe (a null field makes it false)."""
    return (not_null() & known_operator(rules) & kills_in_range(rules)
            & is_uuid_v4("player_id", rules) & is_uuid_v4("match_id", rules))


def rule_failures(rules: Rules = Rules()) -> dict[str, Column]:
    """Each rule tested on its own, true when the row fails it.

    A null field fails only ``null_field``; the other rules look at
    present values only.
    """
    return {
        "null_field": ~not_null(),
        "bad_player_id": F.col("player_id").isNotNull() & ~is_uuid_v4("player_id", rules),
        "bad_match_id": F.col("match_id").isNotNull() & ~is_uuid_v4("match_id", rules),
        "unknown_operator": F.col("operator_id").isNotNull() & ~known_operator(rules),
        "kills_out_of_range": F.col("nb_kills").isNotNull() & ~kills_in_range(rules),
    }


def first_failed_rule(rules: Rules = Rules()) -> Column:
    """Name of the first rule in ``RULE_ORDER`` the row fails, else null."""
    fails = rule_failures(rules)
    expr = None
    for name in RULE_ORDER:
        expr = (F.when(fails[name], F.lit(name)) if expr is None
                else expr.when(fails[name], F.lit(name)))
    return expr.otherwise(F.lit(None).cast("string"))
