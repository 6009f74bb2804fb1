"""Renaming and deleting files that a job has written, with the Hadoop file system API."""

from __future__ import annotations

import time
from urllib.parse import unquote

from pyspark.sql import SparkSession


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote in the same run."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def date_folders_in_order(spark: SparkSession, path: str) -> int:
    """Set the files' times so that a stream reads the folders under ``path`` by name.

    Each folder's files are a second later than those of the folder before; the
    last ones keep about the time of the call. The caller wrote all of them.
    Returns the number of files.
    """
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    top = hpath(path)
    fs = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = sorted((s.getPath() for s in fs.listStatus(top) if s.isDirectory()),
                     key=lambda p: p.getName())
    now, n_files = int(time.time() * 1000), 0
    for i, folder in enumerate(reversed(folders)):
        for file in fs.listStatus(folder):
            fs.setTimes(file.getPath(), now - 1000 * i, -1)
            n_files += 1
    return n_files


def rename_partition_files(spark: SparkSession, staged: str, column: str, target: str,
                           name_of) -> list[str]:
    """Move the part file of each ``column=value`` folder under ``staged`` to
    ``target/name_of(value)``.

    Each folder must hold one part file (write with one task per value).
    The staged folder, which the caller wrote in the same run, is removed
    afterwards.  Returns the new paths.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path
    staged_path = hpath(staged)
    fs = staged_path.getFileSystem(conf)
    fs.mkdirs(hpath(target))
    moved = []
    prefix = f"{column}="
    for folder in fs.listStatus(staged_path):
        name = folder.getPath().getName()
        if not name.startswith(prefix):
            continue
        value = unquote(name[len(prefix):])
        parts = [s.getPath() for s in fs.listStatus(folder.getPath())
                 if s.getPath().getName().startswith("part-")]
        for i, part in enumerate(parts):
            base = name_of(value)
            dest = f"{target.rstrip('/')}/{base}" if i == 0 else f"{target.rstrip('/')}/{i}-{base}"
            fs.rename(part, hpath(dest))
            moved.append(dest)
    fs.delete(staged_path, True)
    return moved
