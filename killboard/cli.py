"""Command line for the daily jobs.

Run ``spark-submit killboard/__main__.py <action> ...`` on a cluster (ship the
package with ``--py-files``), or ``python -m killboard <action> ...`` locally.

Actions:

- ``process``: the daily run for one day, from the log table or a raw log file (validate, store both boards, roll
  the seven latest stored days, write both reports).
- ``generate-matches``: write a synthetic log as headerless CSV, optionally
  with a share of damaged rows.
- ``backfill``: store placeholder history, both boards of a log copied to
  earlier dates with fresh match ids.
"""

from __future__ import annotations

import argparse
import datetime as dt
import secrets

from killboard import config as C


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def parser() -> argparse.ArgumentParser:
    """Arguments of the three actions."""
    p = argparse.ArgumentParser(prog="killboard")
    sub = p.add_subparsers(dest="action", required=True)

    run = sub.add_parser("process", help="daily run for one day")
    source = run.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder of match_log and operator_catalogue")
    source.add_argument("--log", help="raw headerless log file or folder; all of it is the day's")
    run.add_argument("--store", required=True, help="board store folder")
    run.add_argument("--reports", required=True, help="folder for the two text reports")
    run.add_argument("--day", type=_date, default=C.DEFAULT_DAY)

    gen = sub.add_parser("generate-matches", help="write a synthetic log as CSV")
    gen.add_argument("--out", required=True)
    gen.add_argument("--matches", type=int, default=1000)
    gen.add_argument("--corruption", type=float, default=0.0)
    gen.add_argument("--seed", type=int, default=42)
    gen.add_argument("--day", type=_date, default=C.DEFAULT_DAY)
    gen.add_argument("--mode", choices=("overwrite", "append"), default="overwrite")

    back = sub.add_parser("backfill", help="store placeholder board history")
    back.add_argument("--tables", required=True)
    back.add_argument("--store", required=True)
    back.add_argument("--first-day", type=_date, default=C.BACKFILL_FIRST_DAY)
    back.add_argument("--last-day", type=_date, default=C.BACKFILL_LAST_DAY)
    return p


def main(argv: list[str] | None = None, spark=None) -> None:
    """Run one action; ``spark`` defaults to a new session."""
    from pyspark.sql import functions as F

    from killboard.operators import leaderboards as L
    from killboard.operators import synthetic as G
    from killboard.operators.validation import validate_log
    from killboard.plans.boards import process_daily_log
    from killboard.plans.ingest import parsed_valid_log, read_raw_log_files
    from killboard.session import build_session
    from killboard.sources import csv_files
    from killboard.sources import tables as T
    from killboard.sources.board_store import MATCH, OPERATOR, BoardStore

    args = parser().parse_args(argv)
    spark = spark or build_session()
    if args.action == "process":
        if args.log:
            rules = C.Rules()
            log = parsed_valid_log(read_raw_log_files(spark, args.log), rules).withColumn(
                "log_date", F.lit(args.day))
        else:
            log, rules = T.read_match_log(spark, args.tables), T.load_rules(spark, args.tables)
        process_daily_log(spark, log, rules, BoardStore(spark, args.store), args.day,
                          args.reports).write.format("noop").mode("overwrite").save()
    elif args.action == "generate-matches":
        log = G.generate_match_log(spark, args.matches, args.seed, day=args.day)
        if args.corruption > 0:
            log = G.inject_corruption(log, args.corruption, args.seed).drop("kind")
        csv_files.write_log_csv(log, args.out, mode=args.mode)
    elif args.action == "backfill":
        valid = validate_log(T.read_match_log(spark, args.tables),
                             T.load_rules(spark, args.tables))
        days = [args.first_day + dt.timedelta(days=i)
                for i in range((args.last_day - args.first_day).days + 1)]
        ops, matches = G.backfill_copies(L.operator_board(valid), L.match_board(valid), days,
                                         spark.conf.get("killboard.pseudonym.salt", None)
                                         or secrets.token_hex(16))
        store = BoardStore(spark, args.store)
        store.replace_days(OPERATOR, ops, days)
        store.replace_days(MATCH, matches, days)
