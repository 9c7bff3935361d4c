"""Where jobs write their tables.

A job that must store results writes them as Parquet under a folder: the one
the caller passes, or a new folder for this run under the session's shared
checkpoint folder. Reading a written table back also cuts the lineage, so a lost
executor never forces the whole job to be recomputed.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from coursecast.session import data_key, file_states, fresh_path, list_names, read_lines, work_path, write_lines
from coursecast.sources.tables import table_path


def run_folder(spark: SparkSession, job: str, output: str | None = None) -> str:
    """The caller's output folder, or a new one for this run of ``job``."""
    return output if output else fresh_path(spark, "runs", job)


def lasting_folder(spark: SparkSession, job: str, data_dir: str, output: str | None = None,
                   feed: str = "purchases", fixed: tuple[str, ...] = ()) -> str:
    """The caller's output folder, or the one in which earlier runs of ``job`` can be continued.

    For jobs that go on where the last run stopped. The folder remembers the files of
    the table ``feed`` that were there at each run. It is used again while all of them
    are unchanged, so files may be added; after any other change a new folder starts
    over with the whole table. So does a change of what the job doesn't read bit by
    bit: ``fixed``, the paths of other tables or models.
    """
    if output:
        return output
    others = sorted(state for path in fixed for state in file_states(spark, path))
    version = hashlib.sha1("\n".join(others).encode()).hexdigest()[:16]
    base = work_path(spark, "lasting", job, data_key(spark, data_dir), version)
    files, known = file_states(spark, table_path(data_dir, feed)), {}
    for name in list_names(spark, base):
        notes = os.path.join(base, name, "_files")
        seen = set().union(*(read_lines(spark, os.path.join(notes, note)) for note in list_names(spark, notes) if not note.startswith(".")))
        if seen <= files:
            known[name] = seen
    name = max(known, key=lambda n: len(known[n]), default=uuid.uuid4().hex[:12])
    new = files - known.get(name, set())
    if new:
        write_lines(spark, os.path.join(base, name, "_files", uuid.uuid4().hex[:12]), new)
    return os.path.join(base, name)


def write_table(spark: SparkSession, df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet table ``name`` under ``folder`` and read it back."""
    path = os.path.join(folder, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Cuts the lineage like ``DataFrame.checkpoint`` but stores columnar, so the
    write and every later read are cheaper; used where a result feeds several
    jobs (statistics and their rows, the training matrix and every fit).
    """
    path = fresh_path(spark, "materialized", name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
