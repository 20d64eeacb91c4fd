"""Document fingerprints: a Merkle tree over sections, paragraphs and passages.

A section ends at a blank line, a paragraph at a line break, and a passage at the
end of a sentence or after four words.  Every other character belongs to one passage.
Each node has the SHA-256 digest of its parts, so two texts are equal if their
roots are.  A fingerprint is text: the root's digest, a colon, and four
characters of each passage's digest, with commas between paragraphs and
semicolons between sections.  Where two fingerprints differ, the texts do.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Four words, or fewer up to the end of a sentence, with the white space around them.
_PASSAGE = r"[ \t\r]*+(?:[^ \t\r.!?]++[ \t\r]++){0,3}[^ \t\r]++[ \t\r]*+|[ \t\r]++"
_ROOT_CHARS = 64
#: Hexadecimal digits of a passage's digest in the fingerprint; they take four characters in base 64.
_PASSAGE_DIGITS = 6


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _sections(text: Column) -> Column:
    return F.when(F.contains(text, F.lit("\n\n")), F.split(text, "\n\n")).otherwise(F.array(text))


def _node(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text; null counts as empty, which has a root without passages."""
    passages = lambda paragraph: F.transform(F.regexp_extract_all(paragraph, F.lit(_PASSAGE), F.lit(0)),
                                             lambda passage: F.sha2(passage, 256))
    tree = F.transform(_bound(F.coalesce(text, F.lit("")), _sections),
                       lambda section: F.transform(F.split(section, "\n"), passages))
    short = lambda digests: F.base64(F.unhex(F.array_join(F.transform(digests, lambda d: F.left(d, F.lit(_PASSAGE_DIGITS))), "")))
    branches = lambda sections: F.array_join(F.transform(sections, lambda s: F.array_join(F.transform(s, short), ",")), ";")
    root = lambda sections: _node(F.transform(sections, lambda s: _node(F.transform(s, _node))))
    return _bound(tree, lambda sections: F.concat(root(sections), F.lit(":"), branches(sections)))


def _passages(fingerprints: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.substr(fingerprints, F.lit(_ROOT_CHARS + 2)), F.lit("[A-Za-z0-9+/]{4}"), F.lit(0)))


def likeness(one: Column, other: Column) -> Column:
    """From 0 to 1, how much of their distinct passages two fingerprints have in common; 1 if the roots are equal."""
    shared = lambda a, b: 2 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b))
    return (F.when(F.left(one, F.lit(_ROOT_CHARS)) == F.left(other, F.lit(_ROOT_CHARS)), 1.0)
            .otherwise(_bound(_passages(one), lambda a: _bound(_passages(other), lambda b: shared(a, b)))))


def edited_paragraphs(old: Column, new: Column) -> Column:
    """The numbers, from 0, of the new text's paragraphs that the old text hasn't."""
    paragraphs = lambda fingerprints: F.split(F.substr(fingerprints, F.lit(_ROOT_CHARS + 2)), "[,;]")
    return _bound(paragraphs(old), lambda known: F.filter(
        F.transform(paragraphs(new), lambda p, i: F.when(~F.array_contains(known, p), i)), lambda i: i.isNotNull()))
