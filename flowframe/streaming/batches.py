"""Streams worked through batch by batch, with tables as the state between batches.

Each micro-batch is an ordinary DataFrame and so is what the job remembers, so all
operators for tables work on streams too, those that spread a large key over many
tasks included.  No task ever holds all rows of a key.

A finished batch is entered in a log beside the checkpoint, with the folders of its
output and state.  A batch that was cut off starts again from the state before it and
writes new folders; one that is in the log is skipped.  So after any stop each row
counts once.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flowframe.streaming.runner import run_available

#: What a batch turns into: its output, and the state for the next batch by name.
Step = Callable[[DataFrame, dict[str, DataFrame]], tuple[DataFrame, dict[str, DataFrame]]]


class BatchLog:
    """Which batches are finished, and where their output and state are."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, os.path.join(folder, "finished")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._files = self._path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def entries(self) -> dict[int, dict]:
        if not self._files.exists(self._path(self.folder)):
            return {}
        return {e["batch"]: e for e in (json.loads(r.value) for r in self.spark.read.text(self.folder).collect())}

    def add(self, entry: dict) -> None:
        """Enter a batch; the entry appears as a whole or not at all."""
        name = f"{entry['batch']:012d}"
        unfinished, finished = (self._path(os.path.join(self.folder, n)) for n in (f"_{name}-{uuid.uuid4().hex[:8]}", name))
        out = self._files.create(unfinished)
        out.write(json.dumps(entry).encode())
        out.close()
        if not self._files.rename(unfinished, finished):
            raise OSError(f"could not enter batch {entry['batch']} in {self.folder}")

    def forget(self, folders: list[str]) -> None:
        for folder in folders:
            self._files.delete(self._path(folder), True)


def run_steps(stream: DataFrame, step: Step, folder: str, output: str, state: dict[str, str],
              at_end: Callable[[dict[str, DataFrame]], DataFrame] | None = None) -> DataFrame:
    """Take all available batches of the stream through ``step``, then stop; returns the whole output.

    ``output`` and ``state`` give the columns, as DDL; the state is empty at first.
    With ``at_end`` the input ends here, and what it makes of the last state is part of
    the result.  It isn't entered in the log: a later run with the same ``folder`` goes
    on from the last batch, as if the input had not ended.
    """
    spark = stream.sparkSession
    log = BatchLog(spark, folder)
    own_states: list[list[str]] = []

    def known(session: SparkSession, entry: dict | None) -> dict[str, DataFrame]:
        return {name: session.read.schema(columns).parquet(entry["state"][name]) if entry else session.createDataFrame([], columns)
                for name, columns in state.items()}

    def save(df: DataFrame, kind: str, batch_id: int) -> str:
        path = os.path.join(folder, kind, f"{batch_id}-{uuid.uuid4().hex[:8]}")
        df.write.parquet(path)
        return path

    def work(batch: DataFrame, batch_id: int) -> None:
        entries = log.entries()
        if batch_id in entries:
            return
        rows, after = step(batch, known(batch.sparkSession, entries.get(batch_id - 1)))
        entry = {"batch": batch_id, "output": save(rows, "output", batch_id),
                 "state": {name: save(after[name].select(*batch.sparkSession.createDataFrame([], columns).columns), name, batch_id)
                           for name, columns in state.items()}}
        log.add(entry)
        own_states.append(list(entry["state"].values()))
        if len(own_states) > 2:  # the batch before may still be asked for
            log.forget(own_states.pop(0))

    run_available(stream, os.path.join(folder, "checkpoint"), batch_sink=work)
    entries = log.entries()
    outputs = [e["output"] for e in entries.values()]
    found = spark.read.schema(output).parquet(*outputs) if outputs else spark.createDataFrame([], output)
    if at_end is None:
        return found
    return found.unionByName(at_end(known(spark, entries[max(entries)] if entries else None)))
