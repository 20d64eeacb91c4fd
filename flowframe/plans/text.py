"""Jobs over plain-text play scripts (table ``text_lines``).

Word counts, an insert/update changelog of running word counts, cutting files
into fixed-size topic messages, publishing lines as messages, and per-line
length and punctuation cleaning.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowframe.functions import text as T
from flowframe.operators.changelog import canal_json, changelog
from flowframe.operators.scan import Running, keyed_scan
from flowframe.session import scratch_dir
from flowframe.sources import files, topic
from flowframe.tables import read_table

# Lines of one file are cut into segments of this many lines for the ordered
# per-word and per-file scans, so a huge file or a very common word is spread
# over many tasks.
LINES_PER_SEGMENT = 4096
CHUNK_BYTES = 1024


def word_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``word, count`` over all whitespace-separated tokens (case and
    punctuation kept)."""
    return (lines.select(F.explode(T.tokens(F.col(line_col))).alias("word"))
                 .groupBy("word").agg(F.count("*").alias("count")))


def count_words_in_text_files(spark: SparkSession, text_paths, out_dir: str,
                              prefix: str = "wordcount", suffix: str = ".txt") -> DataFrame:
    """Read text files line by line, count words, write ``word<TAB>count``
    lines as part files named ``{prefix}-NNNNN{suffix}``; returns the counts
    read back from those files."""
    counts = word_counts(files.read_text_lines(spark, text_paths))
    files.write_text_parts(counts.select(F.concat_ws("\t", "word", F.col("count").cast("string"))),
                           out_dir, prefix, suffix)
    return read_word_count_parts(spark, out_dir)


def read_word_count_parts(spark: SparkSession, folder: str) -> DataFrame:
    parts = F.split(F.col("value"), "\t")
    return spark.read.text(folder).select(parts[0].alias("word"), parts[1].cast("bigint").alias("count"))


def word_count_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over every line of every file, written as text part files
    with a name prefix and suffix; the counts are returned as read back."""
    lines = read_table(spark, tables_dir, "text_lines").select("line")
    out = os.path.join(scratch_dir(spark, "word-count"), "counts")
    files.write_text_parts(word_counts(lines).select(
        F.concat_ws("\t", "word", F.col("count").cast("string"))), out, "wordcount", ".txt")
    return read_word_count_parts(spark, out)


WORD_COUNT_FILES_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(regexp_extract_all(line, '{T.TOKEN_PATTERN}')) AS word FROM text_lines)
GROUP BY word
"""


def token_occurrences(lines: DataFrame) -> DataFrame:
    """One row per token occurrence with its position ``(file_name, line_no, pos)``."""
    return lines.select("file_name", "line_no",
                        F.posexplode(T.tokens(F.col("line"))).alias("pos", "word"))


def running_word_changelog(lines: DataFrame) -> DataFrame:
    """Changelog of running word counts in (file_name, line_no, position) order:
    ``+I`` for a word's first occurrence, then a ``-U``/``+U`` pair per later
    one.

    A word's occurrences are counted per segment of a file before they are
    shuffled.  A running sum of those counts says which numbers the
    occurrences of each segment have, so very common words are still numbered
    in parallel."""
    block = F.floor(F.col("line_no") / LINES_PER_SEGMENT).alias("block")
    counts = token_occurrences(lines).groupBy("word", "file_name", block).agg(F.count("*").alias("n"))
    upto = keyed_scan(counts, ["word"], ["file_name", "block"], F.struct("file_name", "block"),
                      running={"last": Running("sum", F.col("n"))}, summed_up=True)
    ranked = upto.select("word", F.explode(F.sequence(F.col("last") - F.col("n") + 1, F.col("last"))).alias("k"))
    k = F.col("k")
    return changelog(ranked, ["word"], "k", {"count": k.cast("bigint")}, {"count": (k - 1).cast("bigint")})


def word_count_changelog_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running word counts as an insert/update changelog, kept as a table and
    written as Canal-JSON files (``+I``/``+U`` as INSERT, ``-U`` as DELETE)."""
    lines = (read_table(spark, tables_dir, "text_lines")
             .select("file_name", "line_no", F.col("line").cast("string").alias("line")))
    base = scratch_dir(spark, "word-changelog")
    log_path = os.path.join(base, "log")
    running_word_changelog(lines).write.mode("overwrite").parquet(log_path)
    log = spark.read.parquet(log_path)
    canal_json(log, ["word", "count"]).write.mode("overwrite").text(os.path.join(base, "canal-json"))
    return log.select("word", "count", "op", "seq")


WORD_COUNT_CHANGELOG_FILES_SQL = f"""
WITH occ AS (
  SELECT file_name, line_no, u.pos, u.word
  FROM text_lines,
       LATERAL (SELECT unnest(regexp_extract_all(line, '{T.TOKEN_PATTERN}')) AS word,
                       generate_subscripts(regexp_extract_all(line, '{T.TOKEN_PATTERN}'), 1) AS pos) u
), ranked AS (
  SELECT word, row_number() OVER (PARTITION BY word ORDER BY file_name, line_no, pos) AS k FROM occ
)
SELECT word, 1::BIGINT AS count, '+I' AS op, 1::BIGINT AS seq FROM ranked WHERE k = 1
UNION ALL
SELECT word, (k - 1)::BIGINT, '-U', (2 * k - 2)::BIGINT FROM ranked WHERE k > 1
UNION ALL
SELECT word, k::BIGINT, '+U', (2 * k - 1)::BIGINT FROM ranked WHERE k > 1
"""


def file_chunks(lines: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Cut each file's text (lines joined by newlines, no trailing newline)
    into ``chunk_bytes`` pieces: ``file_name, chunk_no, chunk``.

    No file is ever assembled in one place.  Each line is taken as its UTF-8
    bytes preceded by a newline; a running byte count per file (segmented
    scan) places it in the file's text, where the first line's leading newline
    falls at offset -1 and is dropped.  Each line contributes the slices of
    itself that fall into each chunk, and the slices of one chunk (at most
    ``chunk_bytes`` bytes in all) are concatenated in offset order.
    """
    seg = F.floor(F.col("line_no") / LINES_PER_SEGMENT)
    pieces = lines.select("file_name", "line_no",
                          F.encode(F.concat(F.lit("\n"), F.col("line")), "UTF-8").alias("bytes"))
    pieces = pieces.withColumn("piece_len", F.octet_length("bytes"))
    placed = keyed_scan(pieces, ["file_name"], ["line_no"], seg,
                        running={"end_byte": Running("sum", F.col("piece_len"))})
    end = F.col("end_byte") - 1
    start = end - F.col("piece_len")
    lo0 = F.greatest(start, F.lit(0))
    spans = placed.select("file_name", "bytes", start.alias("start"), end.alias("end"),
                          F.explode(F.sequence(F.floor(lo0 / chunk_bytes),
                                               F.floor((end - 1) / chunk_bytes))).alias("chunk_no")) \
                  .filter(F.col("end") > F.greatest(F.col("start"), F.lit(0)))
    lo = F.greatest(F.col("start"), F.lit(0), F.col("chunk_no") * chunk_bytes)
    hi = F.least(F.col("end"), (F.col("chunk_no") + 1) * chunk_bytes)
    sliced = spans.select("file_name", "chunk_no", lo.alias("off"),
                          F.substr(F.col("bytes"), (lo - F.col("start") + 1).cast("int"),
                                   (hi - lo).cast("int")).alias("part"))
    joined = F.aggregate(F.array_sort(F.collect_list(F.struct("off", "part"))),
                         F.lit(b"").cast("binary"), lambda acc, x: F.concat(acc, x["part"]))
    return (sliced.groupBy("file_name", "chunk_no").agg(joined.alias("chunk"))
                  .select("file_name", F.col("chunk_no").cast("bigint"), "chunk"))


def text_chunk_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut each text file into 1,024-byte messages and publish them to the
    ``play_text`` topic, keyed by file name, in chunk order."""
    lines = read_table(spark, tables_dir, "text_lines")
    chunks = file_chunks(lines)
    folder = os.path.join(scratch_dir(spark, "text-chunks"), "topic")
    topic.publish(chunks, "play_text", key=F.encode(F.col("file_name"), "UTF-8"), value=F.col("chunk"),
                  folder=folder, order_by=["file_name", "chunk_no"], extra=["file_name", "chunk_no"])
    return spark.read.parquet(folder).select("file_name", "chunk_no", F.col("value").alias("chunk"))


def line_messages(lines: DataFrame) -> DataFrame:
    """``line_id, key, value``: file name and line text as UTF-8 bytes."""
    return lines.select("line_id", F.encode("file_name", "UTF-8").alias("key"),
                        F.encode("line", "UTF-8").alias("value"))


def line_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every line as one message (key = file name), each file's lines
    in line order; returns the messages as stored by the topic sink."""
    lines = read_table(spark, tables_dir, "text_lines")
    folder = os.path.join(scratch_dir(spark, "line-publish"), "topic")
    topic.publish(lines, "lines", key=F.encode("file_name", "UTF-8"), value=F.encode("line", "UTF-8"),
                  folder=folder, order_by=["file_name", "line_no"], extra=["line_id"])
    return spark.read.parquet(folder).select("line_id", "key", "value")


LINE_PUBLISH_SQL = """
SELECT line_id, encode(file_name) AS key, encode(line) AS value FROM text_lines
"""


def line_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Characters (code points) and UTF-8 bytes of every line."""
    lines = read_table(spark, tables_dir, "text_lines")
    return lines.select("line_id", T.char_length(F.col("line")).cast("int").alias("n_chars"),
                        T.byte_length(F.col("line")).cast("int").alias("n_bytes"))


LINE_LENGTHS_SQL = """
SELECT line_id, length(line)::INT AS n_chars, octet_length(encode(line))::INT AS n_bytes FROM text_lines
"""


def line_punctuation_strip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with punctuation deleted (letters, numbers, ``_`` and
    whitespace kept)."""
    lines = read_table(spark, tables_dir, "text_lines")
    return lines.select("line_id", T.strip_punctuation(F.col("line")).alias("clean"))


LINE_PUNCTUATION_STRIP_SQL = f"""
SELECT line_id, regexp_replace(line, '{T.PUNCTUATION_PATTERN}', '', 'g') AS clean FROM text_lines
"""
