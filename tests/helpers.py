"""Writing made-up rows as a folder of named Parquet tables for the jobs."""

from __future__ import annotations

import os
import tempfile


def tables(spark, **frames) -> str:
    folder = tempfile.mkdtemp(prefix="flowframe-fixture-")
    for name, df in frames.items():
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
