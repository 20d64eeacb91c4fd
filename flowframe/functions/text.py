"""Text column functions: cleaning, tokenising and per-text term statistics.

Everything here is a built-in Spark expression (regular expressions and
higher-order array functions), so it runs inside code generation, needs no
shuffle and works unchanged on streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The characters Python's str.split() treats as whitespace: ASCII tab to
# carriage return, the four information separators 0x1C-0x1F, space, NEL,
# no-break space, Ogham space, the en quad to hair space range, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# the ideographic space.  Written out so Spark (Java regex) and the SQL
# checks (RE2) agree character for character.
WHITESPACE_CLASS = (r"\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")

# A token is a maximal run of non-whitespace characters.
TOKEN_PATTERN = "[^" + WHITESPACE_CLASS + "]+"

# Punctuation is every character that is not a letter, a number, an
# underscore or whitespace; it is deleted, not replaced.
PUNCTUATION_PATTERN = r"[^\p{L}\p{N}_" + WHITESPACE_CLASS + "]"


def strip_punctuation(text: Column) -> Column:
    """Delete punctuation, keeping letters (any script), numbers, ``_`` and whitespace."""
    return F.regexp_replace(text, PUNCTUATION_PATTERN, "")


def tokens(text: Column) -> Column:
    """Whitespace-separated tokens of a text, in order, never empty."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), F.lit(0))


def split_literal(text: Column, sep: str) -> Column:
    """Split on a literal separator, keeping empty pieces (like ``str.split(sep)``)."""
    return F.split(text, _quote_regex(sep), -1)


def _quote_regex(s: str) -> str:
    return "".join("\\" + c if not c.isalnum() else c for c in s)


def _run_starts(sorted_col: str, same) -> Column:
    """Start indexes of the runs of equal neighbours in a sorted array column."""
    arr = F.col(sorted_col)
    n = F.size(arr)
    idx = F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0)))
    return F.when(n > 0, F.filter(idx, lambda i: (i == 0) | ~same(F.get(arr, i), F.get(arr, i - 1)))) \
            .otherwise(F.array().cast("array<int>"))


# The sorted array and its run starts are kept as columns of their own
# projection: referenced from inside a lambda, an expression would be
# re-evaluated for every element, turning O(n log n) into O(n^2 log n).

def with_term_counts(df: DataFrame, tokens_col: str, out: str = "terms") -> DataFrame:
    """Add ``out``: map of token -> occurrences, by sorting the tokens
    (O(n log n) per row, no shuffle)."""
    df = df.withColumn("__sorted", F.sort_array(F.col(tokens_col)))
    df = df.withColumn("__starts", _run_starts("__sorted", lambda a, b: a == b))
    srt, starts = F.col("__sorted"), F.col("__starts")
    entries = F.transform(starts, lambda st, j: F.struct(
        F.get(srt, st).alias("key"),
        (F.coalesce(F.get(starts, j + 1), F.size(srt)) - st).cast("bigint").alias("value")))
    return df.withColumn(out, F.map_from_entries(entries)).drop("__sorted", "__starts")


def with_top_term(df: DataFrame, tokens_col: str, word: str = "top_word",
                  count: str = "top_count") -> DataFrame:
    """Add the most frequent token and its count; ties go to the token seen
    first.  Both are null for a row without tokens."""
    pairs = F.transform(F.col(tokens_col), lambda w, i: F.struct(w.alias("w"), i.alias("p")))
    df = df.withColumn("__sorted", F.sort_array(pairs))
    df = df.withColumn("__starts", _run_starts("__sorted", lambda a, b: a["w"] == b["w"]))
    srt, starts = F.col("__sorted"), F.col("__starts")
    cands = F.transform(starts, lambda st, j: F.struct(
        (F.coalesce(F.get(starts, j + 1), F.size(srt)) - st).alias("c"),
        (-F.get(srt, st)["p"]).alias("np"),
        F.get(srt, st)["w"].alias("w")))
    df = df.withColumn("__best", F.array_max(cands))
    return (df.withColumn(word, F.col("__best.w")).withColumn(count, F.col("__best.c").cast("int"))
              .drop("__sorted", "__starts", "__best"))


def char_length(text: Column) -> Column:
    """Number of Unicode code points."""
    return F.char_length(text)


def byte_length(text: Column) -> Column:
    """Number of UTF-8 bytes."""
    return F.octet_length(text)


def lower_unicode(text: Column) -> Column:
    """Full Unicode lower-casing, independent of any locale."""
    return F.lower(text)


def is_blank(text: Column) -> Column:
    """True for null, empty or whitespace-only text."""
    return text.isNull() | F.regexp_like(text, F.lit("^[" + WHITESPACE_CLASS + "]*$"))
