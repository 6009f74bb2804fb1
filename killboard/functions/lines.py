"""Parsing of raw log lines into typed log fields, as Spark expressions.

A line is one record; one trailing carriage return is not part of it.
Fields are separated by commas, and a field wholly in double quotes is
unquoted.  A quote that opens any field and is never closed makes the whole
line useless: it counts as having no fields.  Fields 1 to 4 are ``player_id``,
``match_id``, ``operator_id`` and ``nb_kills``; later fields are ignored
and missing or empty ones are null.  A number is an optional sign then
decimal digits (``+3`` and ``014`` are 3 and 14); anything else, such as
``3.0`` or `` 3``, is null.  The log date is the ``YYYYMMDD`` in the
file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from killboard.config import LOG_LINE_SCHEMA, Rules
from killboard.functions import validation as V

NUMBER_PATTERN = r"^[+-]?[0-9]+\z"

# Reasons a raw line gives no valid row, in the order they are checked.
LINE_REJECT_ORDER = ("blank", "too_few_fields") + V.RULE_ORDER


def log_date_from_file_name(file_name: Column) -> Column:
    """The last ``YYYYMMDD`` group of digits in a file name, as a date (null if none)."""
    digits = F.regexp_extract(file_name, r"(\d{8})\D*$", 1)
    return F.when(digits != "", F.try_to_timestamp(digits, F.lit("yyyyMMdd")).cast("date"))


def _number(text: Column) -> Column:
    """An optional sign then digits, as BIGINT; anything else is null."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("bigint"))


def parse_lines(lines: DataFrame, line_col: str = "line",
                file_col: str = "file_name") -> DataFrame:
    """Add ``log_date``, ``blank``, ``n_fields`` and the four log fields to each line.

    The fields come out of ``inline``, so a filter on them runs after the
    parsing. On plain columns Spark would move it before the parsing and work
    out each field anew wherever the filter names it.
    Numbers stay ``BIGINT`` here so that out-of-range values are seen and
    rejected by the rules rather than overflowing a narrower type.
    """
    text = F.regexp_replace(F.col(line_col), "\r\\z", "")
    closed_removed = F.when(text.contains('"'), F.regexp_replace(text, r'(^|,)(?:"[^"]*+")++', "$1")) \
        .otherwise(text)
    n_fields = F.when(F.col("_closed").rlike('(^|,)"'), 0).otherwise(
        F.size(F.split("_closed", ",", -1)))
    unquoted = F.transform(
        F.split(text, ",", 5),
        lambda f: F.nullif(F.when(f.startswith('"'), F.regexp_replace(f, r'^"(.*)"\z', "$1"))
                           .otherwise(f), F.lit("")))
    parsed = (lines
              .withColumn("log_date", log_date_from_file_name(F.col(file_col)))
              .withColumn("_blank", F.col(line_col).rlike("^\r?\\z"))
              .withColumn("_closed", closed_removed)
              .withColumn("_n", F.when(F.col("_blank"), 0).otherwise(n_fields))
              .withColumn("_f", F.when(F.col("_n") >= 4, unquoted)))
    fields = F.struct(F.col("_blank").alias("blank"), F.col("_n").alias("n_fields"),
                      F.get("_f", 0).alias("player_id"), F.get("_f", 1).alias("match_id"),
                      _number(F.get("_f", 2)).alias("operator_id"),
                      _number(F.get("_f", 3)).alias("nb_kills"))
    return parsed.select(*lines.columns, "log_date", F.inline(F.array(fields)))


def reject_reason(rules: Rules = Rules()) -> Column:
    """First reason a parsed line gives no valid row, or null when it does."""
    fails = {"blank": F.col("blank"), "too_few_fields": F.col("n_fields") < 4,
             **V.rule_failures(rules)}
    expr = F.when(fails[LINE_REJECT_ORDER[0]], LINE_REJECT_ORDER[0])
    for name in LINE_REJECT_ORDER[1:]:
        expr = expr.when(fails[name], name)
    return expr.otherwise(F.lit(None).cast("string"))


def valid_log_rows(parsed: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Valid rows of parsed lines, typed with the declared log-line schema."""
    typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in LOG_LINE_SCHEMA.fields]
    return (parsed.where(~F.col("blank") & (F.col("n_fields") >= 4) & V.is_valid(rules))
            .select("log_date", *typed))
