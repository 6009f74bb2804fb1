"""Leaderboards and log analytics for a team shooter game's match logs, on Spark.

``killboard.plans`` holds the jobs, each a function of a session and the
folder of tables that returns a DataFrame; ``killboard.operators`` the
DataFrame-to-DataFrame steps they are built from; ``killboard.sources``
the readers, the board store and the file sinks; ``killboard.streaming``
the streaming ingest and live boards; ``killboard.cli`` the command line.
"""
