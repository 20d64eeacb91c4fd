"""Known licence texts and notices in documents, found by the digest of their canonical form."""

from __future__ import annotations

import re
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowframe.tables import read_table

#: Spellings that mean the same in a licence, also within longer words.
SAME_SPELLINGS = {
    "license": "licence",
    "favor": "favour",
    "noncommercial": "non commercial",
    "noninfringement": "non infringement",
    "merchantibility": "merchantability",
    "authorisation": "authorization",
    "organisation": "organization",
    "https://": "http://",
}

#: A line that states whose copyright it is: with a sign or a year, or with a name in a paragraph of its own.
_YEAR = r"[\[<{(]?(?:\d{4}|yyyy|year)"
_START = r"^[^\p{L}\p{N}\n]*"
COPYRIGHT_LINE = (
    rf"(?im){_START}(?:copyright\s*(?:\(c\)|©|{_YEAR})|©|\(c\)\s*(?:copyright|{_YEAR}))[^\n]*"
    r"(?:\s+(?:all\s+)?(?:rights\s+)?reserved\.?[ \t\r]*$)?"
    r"|(?<![^\n]\n)(?<![^\n]\r\n)^[ \t]*copyright [^\n]*(?:\n[ \t]*all rights reserved\.?[ \t\r]*)?(?=\n[ \t\r]*\n|\z)")

#: Licence names (SPDX identifiers) and the texts that stand for them: notices, and two short licences.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "SPDX-License-Identifier: MIT",
        """MIT License

        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions:

        The above copyright notice and this permission notice shall be included in all copies or substantial portions of
        the Software.

        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
        THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
        AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
        CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
        DEALINGS IN THE SOFTWARE.""",
    ],
    "ISC": [
        "Released under the ISC License.",
        "SPDX-License-Identifier: ISC",
        """ISC License

        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.

        THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
        ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
        DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
        PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
        WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-only",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under CC BY 4.0.", "SPDX-License-Identifier: CC-BY-4.0"],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under CC BY-NC 4.0.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ],
}


def _layouts(text: str) -> set[str]:
    """The licence as it is, and without the parts that are often left out: title, list numbers, advice after the terms."""
    out = {text}
    title, _, rest = text.strip().partition("\n\n")
    if re.fullmatch(r"(?i)[^\n]{0,40}licen[cs]e", title):
        out.add(rest)
    if len(text) < 5000:
        out |= {re.sub(r"(?m)^\s*\d\.\s", "", x) for x in out}
    terms = re.match(r"(?is)(.*)^\s*end of terms and conditions\s*$", text, re.M)
    return out | ({terms[0], terms[1]} if terms else set())


def _known_texts() -> dict[str, list[str]]:
    """The notices, and every whole licence in ``licence_texts``, named ``<licence>.txt`` or ``<licence>.<variant>.txt``."""
    out = {name: list(texts) for name, texts in NOTICES.items()}
    for file in sorted(files("flowframe.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        name = re.sub(r"(\.[a-z]+)?\.txt$", "", file.name)
        out.setdefault(name, []).append(file.read_text("utf-8"))
        out[name] += [f"SPDX-License-Identifier: {name}"]
    return out


KNOWN_TEXTS = _known_texts()


def canonical(text: Column) -> Column:
    """Lower-case words without punctuation, in one spelling, between single spaces, however the lines are wrapped."""
    out = F.lower(text)
    for spelling, same in SAME_SPELLINGS.items():
        out = F.replace(out, F.lit(spelling), F.lit(same))
    # A single space between words stays as it is; everything else between words becomes one.
    return F.trim(F.regexp_replace(out, r" [^\p{L}\p{N}]+|[^\p{L}\p{N} ][^\p{L}\p{N}]*", " "))


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def without_copyright_lines(text: Column) -> Column:
    return F.regexp_replace(text, COPYRIGHT_LINE, "")


def known_digests(spark: SparkSession, texts: dict[str, list[str]] = KNOWN_TEXTS) -> DataFrame:
    """``(text_sha256, licence)`` of the known texts in their usual layouts, with and without copyright lines."""
    rows = [(name, layout) for name, known in texts.items() for text in known for layout in sorted(_layouts(text))]
    known = spark.createDataFrame(pa.table([pa.array(x) for x in zip(*rows)], ["licence", "text"]))
    return (known.select("licence", F.explode(F.array("text", without_copyright_lines(F.col("text")))).alias("text"))
            .select(digest(F.col("text")).alias("text_sha256"), "licence").distinct())


def find_licences(docs: DataFrame, texts: dict[str, list[str]] = KNOWN_TEXTS, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row for each known licence text: ``doc_id, line_no, licence, text_sha256``.

    Compared are every whole text (line_no is null) and every line that mentions
    a licence (line_no counts from 1).  Both must be the known text from start to
    end, but for case, punctuation, line breaks, copyright lines and spelling.  A
    text is first compared as it is, since licences also have copyright lines of
    their own.  Null, empty and wordless texts are no licence.  Repeated rows and
    rows without an id are found like others.  Other columns are ignored; no rows
    give no rows.
    """
    spark = docs.sparkSession
    known = [tuple(row) for row in known_digests(spark, texts).collect()]  # a few for each known text
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.transform(F.split(text, "\n"), lambda line, i: F.struct((i + 1).alias("line_no"), line.alias("part")))
    mentions = lambda part: part.rlike("(?i)licen[cs]")
    whole = F.array(F.struct(F.lit(None).cast("int").alias("line_no"), text.alias("part")))
    parts = docs.select(F.col(id_col).alias("doc_id"), F.inline(
        F.when(mentions(text), F.concat(whole, F.filter(lines, lambda line: mentions(line["part"])))).otherwise(whole)))
    parts = parts.withColumn("as_it_is", digest(F.col("part")))
    same = F.col("as_it_is").isin([sha for sha, _ in known]) | ~F.col("part").rlike(COPYRIGHT_LINE)
    found = F.when(same, F.col("as_it_is")).otherwise(digest(without_copyright_lines(F.col("part"))))
    table = spark.createDataFrame(pa.table([pa.array(x) for x in zip(*known)], ["text_sha256", "licence"]))
    return (parts.select("doc_id", "line_no", found.alias("text_sha256"))
            .join(F.broadcast(table), "text_sha256")
            .select("doc_id", "line_no", "licence", "text_sha256"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence texts and notices in the whole documents table."""
    return find_licences(read_table(spark, tables_dir, "documents"))
