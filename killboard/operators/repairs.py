"""Trace damaged ids back to the real ids that they came from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from killboard.config import Rules
from killboard.functions.validation import is_uuid_v4

ID_LENGTH = 36
# Full-width forms of the printable ASCII characters lie 0xFEE0 above them.
_ASCII = "".join(map(chr, range(0x21, 0x7F)))
_FULL_WIDTH = "".join(chr(ord(c) + 0xFEE0) for c in _ASCII)


def clean_id(value: Column) -> Column:
    """An id without blanks around it, in narrow characters and lower case."""
    narrow = F.btrim(F.translate(value, _FULL_WIDTH, _ASCII), F.lit(" \t"))
    return F.translate(narrow, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _halves(text: str) -> Column:
    half = ID_LENGTH // 2
    return F.explode(F.array(F.concat(F.lit("1"), F.left(text, F.lit(half))),
                             F.concat(F.lit("2"), F.right(text, F.lit(half))))).alias("half")


def propose_id_repairs(log: DataFrame, rules: Rules = Rules(),
                       columns=("player_id", "match_id")) -> DataFrame:
    """Damaged ids that exactly one known id of the same column fits.

    A known id fits if it equals the cleaned value or differs from it in one
    replaced character. One of its halves is then unchanged, so ids meet by
    their halves and are never compared with all others.
    """
    ids = (log.select(F.explode(F.array(*(
        F.struct(F.lit(c).alias("id_column"), F.col(c).alias("id")) for c in columns))).alias("x"))
        .select("x.*").where("id is not null").groupBy("id_column", "id").agg(F.count("*").alias("n_rows")))
    known = ids.where(is_uuid_v4("id", rules)).select("id_column", F.col("id").alias("known"))
    damaged = (ids.where(~is_uuid_v4("id", rules)).withColumn("cleaned", clean_id(F.col("id")))
               .where(F.length("cleaned") == ID_LENGTH))
    met = (damaged.select("*", _halves("cleaned"))
           .join(known.select("*", _halves("known")), ["id_column", "half"])
           .where(F.levenshtein("cleaned", "known") <= 1))
    return (met.groupBy("id_column", F.col("id").alias("damaged_id"), "n_rows")
            .agg(F.min("known").alias("repaired_id"), F.max("known").alias("other"))
            .where("repaired_id = other")
            .select("id_column", "damaged_id", "repaired_id", "n_rows"))
