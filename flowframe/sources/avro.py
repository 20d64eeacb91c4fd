"""Avro-encoded message payloads for flat records.

When Spark's Avro module is on the classpath its ``to_avro``/``from_avro`` are
used.  Otherwise the payloads are produced and read by a vectorised step per
Arrow batch (``mapInPandas``) that implements the Avro binary encoding of a
flat record: ``int``/``long`` as zig-zag varints, ``float``/``double`` as
little-endian IEEE values, ``string`` as length plus UTF-8 bytes, ``boolean``
as one byte, ``timestamp-micros`` as a long, and ``["null", T]`` unions as a
branch index followed by the value.  Nested records are not supported, which
is all a flat topic schema needs.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SPARK_TO_AVRO = {"bigint": "long", "int": "int", "string": "string", "float": "float",
                  "double": "double", "boolean": "boolean", "timestamp": "timestamp-micros"}


def avro_schema(df: DataFrame, name: str = "Record", nullable: set[str] | None = None) -> str:
    """Avro schema JSON for the flat columns of ``df``; columns in ``nullable``
    (all columns when None) become ``["null", T]`` unions."""
    fields = []
    for col, typ in df.dtypes:
        a = _SPARK_TO_AVRO[typ]
        t = {"type": "long", "logicalType": "timestamp-micros"} if a == "timestamp-micros" else a
        if nullable is None or col in nullable:
            t = ["null", t]
        fields.append({"name": col, "type": t})
    return json.dumps({"type": "record", "name": name, "fields": fields})


def _fields(schema_json: str) -> list[tuple[str, str, bool]]:
    out = []
    for f in json.loads(schema_json)["fields"]:
        t, nullable = f["type"], False
        if isinstance(t, list):
            nullable = "null" in t
            t = [x for x in t if x != "null"][0]
        if isinstance(t, dict):
            t = t.get("logicalType") or t["type"]
        out.append((f["name"], t, nullable))
    return out


def _zigzag(n: int) -> bytes:
    n = (n << 1) ^ (n >> 63)
    out = bytearray()
    while n & ~0x7F:
        out.append((n & 0x7F) | 0x80)
        n >>= 7
    out.append(n)
    return bytes(out)


def _encode_value(t: str, v) -> bytes:
    if t in ("long", "int", "timestamp-micros"):
        return _zigzag(int(v))
    if t == "string":
        b = v.encode("utf-8")
        return _zigzag(len(b)) + b
    if t == "float":
        return struct.pack("<f", float(v))
    if t == "double":
        return struct.pack("<d", float(v))
    if t == "boolean":
        return b"\x01" if v else b"\x00"
    raise ValueError(f"unsupported Avro type {t}")


def _read_long(buf: bytes, i: int) -> tuple[int, int]:
    shift = result = 0
    while True:
        b = buf[i]
        i += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
    return (result >> 1) ^ -(result & 1), i


def _decode_value(t: str, buf: bytes, i: int):
    if t in ("long", "int", "timestamp-micros"):
        return _read_long(buf, i)
    if t == "string":
        n, i = _read_long(buf, i)
        return buf[i:i + n].decode("utf-8"), i + n
    if t == "float":
        return struct.unpack_from("<f", buf, i)[0], i + 4
    if t == "double":
        return struct.unpack_from("<d", buf, i)[0], i + 8
    if t == "boolean":
        return buf[i] == 1, i + 1
    raise ValueError(f"unsupported Avro type {t}")


_BUILTIN: dict[int, bool] = {}


def _builtin_avro(spark: SparkSession) -> bool:
    """Whether Spark's Avro functions are loaded (checked by analysing a
    one-row expression; no job runs)."""
    key = id(spark)
    if key not in _BUILTIN:
        try:
            from pyspark.sql.avro.functions import to_avro
            spark.range(1).select(to_avro(F.struct(F.col("id")))).schema
            _BUILTIN[key] = True
        except Exception:
            _BUILTIN[key] = False
    return _BUILTIN[key]


def _is_null(v) -> bool:
    return v is None or (isinstance(v, float) and v != v) or v is pd.NaT


def encode(df: DataFrame, schema_json: str, value_col: str = "value",
           keep: list[str] | None = None) -> DataFrame:
    """Each row's columns as one Avro datum in ``value_col`` (binary)."""
    spark = df.sparkSession
    keep = keep or []
    if _builtin_avro(spark):
        from pyspark.sql.avro.functions import to_avro
        cols = [f for f, _, _ in _fields(schema_json)]
        return df.select(*keep, to_avro(F.struct(*cols), schema_json).alias(value_col))
    fields = _fields(schema_json)
    ts_cols = [f for f, t, _ in fields if t == "timestamp-micros"]
    prepared = df.select(*[F.col(k).alias(f"__keep{i}") for i, k in enumerate(keep)],
                         *[F.unix_micros(F.col(f)).alias(f) if f in ts_cols else F.col(f)
                           for f, _, _ in fields])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            cols = [pdf[f].tolist() for f, _, _ in fields]
            datums = []
            for row in zip(*cols):
                parts = []
                for (name, t, nullable), v in zip(fields, row):
                    if nullable:
                        if _is_null(v):
                            parts.append(b"\x00")
                            continue
                        parts.append(b"\x02")
                    parts.append(_encode_value(t, v))
                datums.append(b"".join(parts))
            yield pd.DataFrame({**{k: pdf[f"__keep{i}"] for i, k in enumerate(keep)}, value_col: datums})

    types = dict(df.dtypes)
    ddl = ", ".join([f"`{k}` {types[k]}" for k in keep] + [f"`{value_col}` binary"])
    return prepared.mapInPandas(run, ddl)


def decode(df: DataFrame, schema_json: str, value_col: str = "value", ddl: str = "",
           keep: list[str] | None = None) -> DataFrame:
    """Avro datums in ``value_col`` back to columns; ``ddl`` gives their Spark types."""
    spark = df.sparkSession
    keep = keep or []
    fields = _fields(schema_json)
    if _builtin_avro(spark):
        from pyspark.sql.avro.functions import from_avro
        rec = from_avro(F.col(value_col), schema_json).alias("__r")
        return df.select(*keep, rec).select(*keep, "__r.*")
    ts_cols = [f for f, t, _ in fields if t == "timestamp-micros"]
    raw_ddl = ", ".join(f"`{f}` " + ("bigint" if f in ts_cols else t)
                        for (f, _, _), t in zip(fields, [x.split()[-1] for x in ddl.split(",")]))
    types = dict(df.dtypes)
    out_ddl = ", ".join([f"`{k}` {types[k]}" for k in keep] + [raw_ddl])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for buf in pdf[value_col].tolist():
                vals, i = [], 0
                for _, t, nullable in fields:
                    if nullable:
                        branch, i = _read_long(buf, i)
                        if branch == 0:
                            vals.append(None)
                            continue
                    v, i = _decode_value(t, buf, i)
                    vals.append(v)
                rows.append(vals)
            out = pd.DataFrame(rows, columns=[f for f, _, _ in fields])
            for k in keep:
                out.insert(len(out.columns) - len(fields), k, pdf[k].values)
            yield out

    decoded = df.select(*keep, value_col).mapInPandas(run, out_ddl)
    return decoded.select(*keep, *[F.timestamp_micros(F.col(f)).alias(f) if f in ts_cols else F.col(f)
                                   for f, _, _ in fields])
