"""File sources and sinks: text lines, CSV, JSON lines, and named part files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# CSV options that keep text exactly as it is: no trimming on either side,
# RFC 4180 quoting (a quote inside a quoted field is doubled).
EXACT_CSV = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# For reading: a field may hold line breaks, and an empty text in quotes is no
# null.  Spark needs a mark for nulls that no text is equal to.
READ_CSV = EXACT_CSV | {"multiLine": "true", "nullValue": "\uE000", "emptyValue": ""}
# A file whose fields hold line breaks is read by one task, so files stay small.
CSV_FILE_ROWS = 1_000_000


def read_text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Text files, one row per line: ``file_name, line``."""
    return spark.read.text(paths).select(F.input_file_name().alias("file_name"),
                                         F.col("value").alias("line"))


def read_csv_text(spark: SparkSession, path: str, header: bool = True,
                  encoding: str = "UTF-8") -> DataFrame:
    """CSV with a header where every column stays text (no inference)."""
    return (spark.read.options(**READ_CSV).option("header", header).option("encoding", encoding)
            .option("inferSchema", "false").csv(path))


def read_csv_typed(spark: SparkSession, path: str, schema: StructType | str,
                   header: bool = True) -> DataFrame:
    """CSV under a declared schema."""
    return spark.read.options(**READ_CSV).option("header", header).schema(schema).csv(path)


def write_csv(df: DataFrame, path: str, header: bool = True) -> str:
    """CSV files with a header; fields holding separators or quotes are quoted."""
    (df.write.mode("overwrite").options(**EXACT_CSV).option("maxRecordsPerFile", CSV_FILE_ROWS)
       .option("header", header).csv(path))
    return path


def write_json_lines(df: DataFrame, path: str) -> str:
    """One JSON object per row; null fields are omitted and read back as null."""
    df.write.mode("overwrite").json(path)
    return path


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON lines, with an inferred schema unless one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def rename_parts(spark: SparkSession, folder: str, prefix: str, suffix: str,
                 tag: str = "") -> list[str]:
    """Give the part files Spark wrote in ``folder`` names
    ``{prefix}-{tag}{n:05d}{suffix}``; returns the new names.

    Only the committed ``part-*`` files of this folder are renamed, after the
    write has finished, so the rename never races the commit protocol.
    """
    fs, root, jvm = _fs(spark, folder)
    parts = sorted(st.getPath().getName() for st in fs.listStatus(root)
                   if st.getPath().getName().startswith("part-"))
    names = []
    for i, name in enumerate(parts):
        new = f"{prefix}-{tag}{i:05d}{suffix}"
        fs.rename(jvm.org.apache.hadoop.fs.Path(root, name), jvm.org.apache.hadoop.fs.Path(root, new))
        names.append(new)
    return names


def write_text_parts(df: DataFrame, folder: str, prefix: str = "part", suffix: str = ".txt",
                     max_records_per_file: int = 1_000_000, tag: str = "") -> list[str]:
    """Rows of one string column as rolling text part files with a name prefix
    and suffix; a file rolls over after ``max_records_per_file`` lines."""
    (df.write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file)
       .text(folder))
    return rename_parts(df.sparkSession, folder, prefix, suffix, tag)


def stream_text_parts(stream: DataFrame, folder: str, checkpoint: str, prefix: str = "part",
                      suffix: str = ".txt", max_records_per_file: int = 1_000_000) -> None:
    """Rows of one string column of a stream as text part files named
    ``{prefix}-{batch}-NNNNN{suffix}``, one sub-folder per micro-batch.

    A replayed batch rewrites its own sub-folder, so files are written once
    per batch id; renaming happens after Spark has committed the batch's files.
    """
    import os

    from flowframe.streaming.runner import run_available

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_text_parts(batch, os.path.join(folder, f"batch={batch_id}"), prefix, suffix,
                         max_records_per_file, tag=f"{batch_id}-")

    run_available(stream, checkpoint, batch_sink=sink)
