"""Language identification with character models under interpolated Kneser-Ney smoothing.

A text is lower-cased and everything but letters becomes one space.  Each
language has a model of four-character sequences.  All languages share sorted
arrays of keys (a key is a sequence's four characters of 16 bits), with a row of
values per key, one for each language, so one binary search serves all languages.
The language with the lowest cross-entropy per character wins.  Texts that no
language explains about as well as its own held-back texts are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowframe.llm.chunk_table import whole_texts
from flowframe.tables import read_table

ORDER = 4
_SPACE = np.uint64(32)


@cache
def _keys() -> tuple[np.ndarray, np.ndarray]:
    """For each code point its key of 16 bits, and for each key whether it is a letter.

    Letters and the marks on them are their own keys, and everything else is a
    space.  The rarer ones beyond 16 bits share keys that no other character has.
    """
    import unicodedata

    kinds = np.array([unicodedata.category(chr(i))[0] for i in range(0x110000)])
    codes = np.arange(0x110000)
    keys = np.where(kinds == "L", 0xE000 + codes % 4096, np.where(kinds == "M", 0xF000 + codes % 2048, 32))
    keys[:1 << 16] = np.where(np.isin(kinds[:1 << 16], ["L", "M"]), codes[:1 << 16], 32)
    letters = kinds[:1 << 16] == "L"
    letters[0xE000:0xF000] = True
    return keys.astype(np.uint16), letters


def characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' characters in a row, and where each text begins and ends.

    Before each text stand ORDER - 1 spaces that belong to no text."""
    lowered = [text.lower() for text in texts.to_pylist()]
    codes = np.frombuffer((" " * (ORDER - 1)).join(["", *lowered]).encode("utf-32-le"), np.uint32)
    sizes = np.fromiter(map(len, lowered), np.int64, len(lowered))
    owner = np.repeat(np.arange(len(lowered)), sizes + ORDER - 1)
    keys = _keys()[0][codes].astype(np.uint64)
    lead = np.zeros(len(codes), bool)
    starts = np.cumsum(sizes + ORDER - 1) - sizes
    for k in range(1, ORDER):
        lead[starts - k] = True
    again = (keys == _SPACE) & np.concatenate(([False], keys[:-1] == _SPACE)) & ~lead
    keys, owner, lead = keys[~again], owner[~again], lead[~again]
    ends = np.cumsum(np.bincount(owner, minlength=len(lowered)))
    return keys, np.concatenate(([0], ends))


def _sequences(keys: np.ndarray) -> np.ndarray:
    """The key of the ORDER characters that end at each place from the ORDER-th on."""
    out = keys[ORDER - 1:].copy()
    for k in range(1, ORDER):
        out |= keys[ORDER - 1 - k:len(keys) - k] << np.uint64(16 * k)
    return out


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the keys are, and whether they are there."""
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


@dataclass
class Level:
    """Sequences of one length: their discounted shares, and what their contexts leave to shorter ones."""

    keys: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    rest: np.ndarray


@dataclass
class LanguageModel:
    languages: list[str]
    levels: list[Level]
    seen: np.ndarray = None
    bits: np.ndarray = None
    scale: float = 1.0
    most_bits: np.ndarray = None

    def probabilities(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Of the last character of each sequence after the others, for each language."""
        if order == 0:
            return np.full((len(keys), len(self.languages)), 1 / 2**16)
        keys = keys & np.uint64(2 ** (16 * order) - 1)
        level = self.levels[order - 1]
        at, known = _find(level.contexts, keys >> np.uint64(16))
        rest = np.where(known[:, None], level.rest[at], 1.0)
        at, known = _find(level.keys, keys)
        return np.where(known[:, None], level.shares[at], 0.0) + rest * self.probabilities(keys, order - 1)

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character of each text under each language, and its number of letters."""
        keys, ends = characters(texts)
        sequences = _sequences(keys)
        at, known = _find(self.seen, sequences)
        bits = self.bits[at]
        bits[~known] = -np.log2(self.probabilities(sequences[~known]))
        sizes = np.diff(ends) - (ORDER - 1)
        sums = np.zeros((len(sizes), len(self.languages)))
        letters = np.zeros(len(sizes), np.int64)
        filled = np.flatnonzero(sizes)
        if len(filled):
            # Sequences across two texts lie between the ranges that are summed up.
            borders = np.column_stack((ends[:-1][filled], ends[1:][filled] - (ORDER - 1))).ravel()
            inside = np.append(bits, np.zeros((1, bits.shape[1]), bits.dtype), axis=0)
            sums[filled] = np.add.reduceat(inside, borders, axis=0, dtype=np.float64)[::2]
            is_letter = np.append(_keys()[1][keys[ORDER - 1:]], False)
            letters[filled] = np.add.reduceat(is_letter, borders, dtype=np.int64)[::2]
        return sums / np.maximum(sizes, 1)[:, None], letters

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text the number of its language (-1 without a letter), a score from 0 to 1, and whether it is rejected."""
        if not self.languages:
            return np.full(len(texts), -1), np.zeros(len(texts)), np.ones(len(texts), bool)
        bits, letters = self.entropies(texts)
        best = bits.argmin(axis=1)
        lowest = bits[np.arange(len(best)), best]
        odds = np.exp2(-self.scale * (bits - lowest[:, None]))
        none = letters == 0
        score = np.where(none, 0.0, 1 / odds.sum(axis=1))
        return np.where(none, -1, best), score, none | (lowest > self.most_bits[best])


def _smoothed(counts: np.ndarray, keys: np.ndarray) -> Level:
    """A level from the sequences' counts, one column for each language."""
    once, twice = (counts == 1).sum(axis=0), (counts == 2).sum(axis=0)
    discount = np.where(once > 0, once / np.maximum(once + 2 * twice, 1), 0.5).clip(0.1, 0.9)
    contexts, of = np.unique(keys >> np.uint64(16), return_inverse=True)
    total, kinds = np.zeros((2, len(contexts), counts.shape[1]))
    np.add.at(total, of, counts)
    np.add.at(kinds, of, counts > 0)
    share = np.maximum(counts - discount, 0) / np.maximum(total, 1)[of]
    return Level(keys, share, contexts, np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0))


def _model(languages: list[str], keys: np.ndarray, counts: np.ndarray) -> LanguageModel:
    """From the counts of the longest sequences; a shorter one counts in how many ways it goes on to the left."""
    levels = [_smoothed(counts, keys)]
    for order in range(ORDER - 1, 0, -1):
        shorter, of = np.unique(keys & np.uint64(2 ** (16 * order) - 1), return_inverse=True)
        ways = np.zeros((len(shorter), len(languages)))
        np.add.at(ways, of, counts > 0)
        keys, counts = shorter, ways
        levels.insert(0, _smoothed(counts, keys))
    model = LanguageModel(languages, levels)
    model.seen = levels[-1].keys
    model.bits = -np.log2(model.probabilities(model.seen)).astype(np.float32)
    return model


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = pa.Table.from_batches([batch])
        for lang in table["lang"].unique().to_pylist():
            texts = table.filter(pa.compute.equal(table["lang"], lang))["text"].combine_chunks()
            for part in whole_texts(texts, 1 << 20):
                keys, ends = characters(part)
                ours = np.ones(max(len(keys) - ORDER + 1, 0), bool)
                for end in ends[1:-1]:
                    ours[end - ORDER + 1:end] = False
                found, n = np.unique(_sequences(keys)[ours], return_counts=True)
                yield pa.record_batch([pa.array([lang] * len(found)), pa.array(found.view(np.int64)), pa.array(n)],
                                      ["lang", "sequence", "n"])


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
          per_language: int = 1500) -> LanguageModel:
    """A model from about ``per_language`` labelled texts of each language, and a quarter as many to calibrate it.

    The sample is set by a hash of the id and the text, so repeated rows are in it
    together, and rows without an id apart.  Its size bounds the model, which is
    small enough for the driver and every task.  Rows without a label or a text
    teach nothing; from no others comes a model that knows no language.  Other
    columns are ignored.
    """
    rows = docs.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"),
        (F.pmod(F.xxhash64(F.col(id_col), F.col(text_col), F.lit(7)), F.lit(10**9)) / 1e9).alias("place"))
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], [])
    share = F.lit(0.0)
    for lang in languages:  # small languages give four fifths of their texts to the model
        share = F.when(F.col("lang") == lang, min(0.8, per_language / counts[lang])).otherwise(share)
    found = (rows.where(F.col("place") < share).select("lang", "text")
             .mapInArrow(_count, "lang string, sequence long, n long")
             .groupBy("lang", "sequence").agg(F.sum("n").alias("n")).toArrow())
    keys, at = np.unique(found["sequence"].to_numpy().view(np.uint64), return_inverse=True)
    table = np.zeros((len(keys), len(languages)))
    table[at, np.searchsorted(languages, found["lang"].to_pylist())] = found["n"].to_numpy()
    model = _model(languages, keys, table)
    held = rows.where((F.col("place") >= share) & (F.col("place") < share * 1.25)).select("lang", "text")
    _calibrate(model, held.mapInArrow(partial(_entropies, model), "lang string, bits array<double>").toArrow())
    return model


def _entropies(model: LanguageModel, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bits per character of each text with a letter under every language, beside its own one."""
    for batch in batches:
        first = 0
        for texts in whole_texts(batch.column(1), 1 << 20):
            bits, letters = model.entropies(texts)
            yield pa.record_batch([batch.column(0).slice(first, len(texts)), pa.array(list(bits), pa.list_(pa.float64()))],
                                  ["lang", "bits"]).filter(pa.array(letters > 0))
            first += len(texts)


def _calibrate(model: LanguageModel, held: pa.Table) -> None:
    """Set the score's scale to that with the best likelihood, and the bits beyond which a text is rejected.

    held: what :func:`_entropies` gives for texts that the model was not fitted to.
    A language's limit lies a quarter of the way from its own texts to those of
    the other languages, which stand for languages that the model does not know.
    """
    model.most_bits = np.full(len(model.languages), np.inf)
    if not held.num_rows:
        return
    bits = np.array(held["bits"].to_pylist())
    right = np.searchsorted(model.languages, held["lang"].to_pylist())
    own = bits[np.arange(len(right)), right]
    scales = 2.0 ** np.arange(-2, 6)
    likelihood = [-(np.log(np.exp2(-s * (bits - own[:, None])).sum(axis=1))).sum() for s in scales]
    model.scale = float(scales[int(np.argmax(likelihood))])
    for i in range(len(model.languages)):
        if (right == i).any():
            middle, high = np.quantile(own[right == i], [0.5, 0.99])
            model.most_bits[i] = high + 3 * (high - middle) + 1
            if (right != i).any():
                nearest = np.quantile(bits[right != i, i], 0.01)
                model.most_bits[i] = min(model.most_bits[i], high + max(nearest - high, 0) / 4)


def identify(model: LanguageModel) -> "callable":
    """A function from a text column to ``struct<lang, score, rejected>``.

    lang is ``und``, with score 0 and rejected, if a text is null or has no letter,
    or if the model knows no language.  Each row is judged alone, repeated or not.
    """
    names = pa.array([*model.languages, "und"])

    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct({"lang": pa.string(), "score": pa.float64(), "rejected": pa.bool_()})
        for column in columns:
            parts = [pa.array([], kind)]
            for texts in whole_texts(column, 1 << 20):
                best, score, rejected = model.judge(texts)
                parts.append(pa.StructArray.from_arrays(
                    [names.take(pa.array(np.where(best < 0, len(names) - 1, best))), pa.array(score), pa.array(rejected)],
                    ["lang", "score", "rejected"]).cast(kind))
            yield pa.concat_arrays(parts)

    return F.arrow_udf(predict, "struct<lang: string, score: double, rejected: boolean>").asNondeterministic()


def held_out(id_col: str) -> Column:
    """One document in five, by its id, that a model is never fitted to."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, from a model of those not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn(docs.where(~held_out("doc_id")))
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"), identify(model)("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected"))
