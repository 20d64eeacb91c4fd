"""Jobs over contact JSON documents (tables ``contacts`` and ``contact_ages``).

Field extraction, in-place phone increments, nested filters, running and
changelog aggregates per country, top-2 per country, an accumulator-style
aggregate, lateral splitting, routing to several sinks, search-index actions
and a SQL-registered function.

Fields are read with JSON kinds respected: ``name`` only when a string,
``tel`` only when an integer (a quoted number is not one), ``country`` is
``$.addr.country`` as stored; a malformed document gives nulls.
"""

from __future__ import annotations

import logging
import os
import uuid

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from flowframe.functions import jsondoc as J
from flowframe.functions import text as T
from flowframe.operators import accumulate
from flowframe.operators.changelog import changelog
from flowframe.operators.scan import Running, keyed_scan, number_segment
from flowframe.session import scratch_dir, written
from flowframe.sources import index
from flowframe.tables import read_table

log = logging.getLogger(__name__)

# Contact ids are cut into blocks of this size for ordered per-country scans.
ID_BLOCK = 65_536


def _contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "contacts")


def fields(contacts: DataFrame) -> DataFrame:
    """``id, data, name, tel, country`` with typed fields from each document."""
    return (contacts.select("id", "data", J.contact_fields(F.col("data")).alias("f"))
                    .select("id", "data", "f.name", "f.tel", "f.country"))


_FIELDS_SQL = """
WITH c AS (SELECT id, data, CASE WHEN json_valid(data) THEN data END AS j FROM contacts),
p AS (SELECT id, data,
  CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN j ->> '$.name' END AS name,
  CASE WHEN json_type(j, '$.tel') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j ->> '$.tel' AS BIGINT) END AS tel,
  CASE WHEN json_type(j, '$.addr.country') = 'VARCHAR' THEN j ->> '$.addr.country' END AS country
  FROM c)
"""


def contact_json_fields(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Name, phone and country of every contact, added to a named sink table
    (created as Parquet at a shared location when it does not exist; without a
    name, a table of this run's own); returns the table."""
    table = table or f"contact_fields_{uuid.uuid4().hex[:12]}"
    rows = fields(_contacts(spark, tables_dir)).select("id", "name", "tel", "country")
    location = os.path.join(scratch_dir(spark, "contact-fields"), table)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (id BIGINT, name STRING, tel BIGINT, country STRING) "
              f"USING parquet LOCATION '{location}'")
    rows.write.insertInto(table)
    return spark.table(table)


CONTACT_JSON_FIELDS_SQL = _FIELDS_SQL + "SELECT id, name, tel, country FROM p"


# A document whose only "tel" key holds an integer: the text before the
# number, the number, and the rest.
TEL_SPLICE = r'(?s)^(.*?"tel"\s*:\s*)(-?[0-9]+)(.*)$'


def increment_tel(data: Column, by: int = 1) -> Column:
    """The document with its integer ``tel`` increased by ``by``.

    When the document has exactly one ``"tel"`` key, the number is replaced in
    the original text, so key order and spacing are kept exactly; otherwise
    the top level is re-serialised.  Documents without an integer ``tel``
    (missing, null, quoted, fractional) and malformed ones are unchanged.
    """
    v = J.parse(data)
    is_int = J.kind(v, "$.tel") == "BIGINT"
    single = F.size(F.split(data, '"tel"', -1)) == 2
    head = F.regexp_extract(data, TEL_SPLICE, 1)
    num = F.regexp_extract(data, TEL_SPLICE, 2)
    tail = F.regexp_extract(data, TEL_SPLICE, 3)
    spliced = F.concat(head, (num.cast("decimal(38,0)") + F.lit(by)).cast("decimal(38,0)").cast("string"), tail)
    return (F.when(is_int & single, spliced)
             .when(is_int, J.increment_field(data, "tel", by))
             .otherwise(data))


def contact_tel_increment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contact document with its phone number plus one, the rest kept."""
    return _contacts(spark, tables_dir).select("id", increment_tel(F.col("data")).alias("data"))


CONTACT_TEL_INCREMENT_SQL = _FIELDS_SQL + r"""
SELECT id, CASE WHEN tel IS NOT NULL AND len(string_split(data, '"tel"')) = 2 THEN
  regexp_extract(data, '^(.*?"tel"\s*:\s*)(-?[0-9]+)(.*)$', 1, 's')
  || (TRY_CAST(regexp_extract(data, '^(.*?"tel"\s*:\s*)(-?[0-9]+)(.*)$', 2, 's') AS BIGINT) + 1)::VARCHAR
  || regexp_extract(data, '^(.*?"tel"\s*:\s*)(-?[0-9]+)(.*)$', 3, 's')
  ELSE data END AS data
FROM p
"""


def contact_country_filter(spark: SparkSession, tables_dir: str, s: str = "Ald") -> DataFrame:
    """Incremented contact documents whose nested country contains ``s``
    (case-sensitive)."""
    bumped = contact_tel_increment(spark, tables_dir)
    country = J.string_at(J.parse(F.col("data")), "$.addr.country")
    return bumped.filter(F.contains(country, F.lit(s))).select("id", "data")


CONTACT_COUNTRY_FILTER_SQL = (
    "SELECT id, data FROM (" + CONTACT_TEL_INCREMENT_SQL + ") t WHERE json_valid(data) AND "
    "CASE WHEN json_valid(data) AND json_type(data, '$.addr.country') = 'VARCHAR' "
    "THEN contains(data ->> '$.addr.country', 'Ald') ELSE false END\n")


def running_tel(contacts: DataFrame) -> DataFrame:
    """Running sum of phone numbers per country in id order."""
    rows = fields(contacts).filter(F.col("country").isNotNull() & F.col("tel").isNotNull())
    return keyed_scan(rows, ["country"], ["id"], number_segment(F.col("id"), ID_BLOCK),
                      running={"running_tel": Running("sum", F.col("tel"))})


def contact_running_tel_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running phone sum per country, emitted after every contact in id order."""
    return running_tel(_contacts(spark, tables_dir)).select("id", "country", F.col("running_tel").cast("bigint"))


CONTACT_RUNNING_TEL_SUM_SQL = _FIELDS_SQL + """
SELECT id, country, sum(tel) OVER (PARTITION BY country ORDER BY id)::BIGINT AS running_tel
FROM p WHERE country IS NOT NULL AND tel IS NOT NULL
"""


def count_max_changelog(contacts: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Count and maximum phone per country as an insert/update changelog in
    id order (``+I`` first, then ``-U``/``+U`` pairs).  ``earlier`` has the last
    ``country, cnt, max_tel`` of contacts that came before, to go on from."""
    rows = fields(contacts).filter(F.col("country").isNotNull())
    scanned = keyed_scan(rows, ["country"], ["id"], number_segment(F.col("id"), ID_BLOCK),
                         running={"k": Running("count", F.lit(1)),
                                  "max_new": Running("max", F.col("tel")),
                                  "max_old": Running("max", F.col("tel"), inclusive=False)})
    if earlier is not None:
        scanned = (scanned.join(earlier, "country", "left")
                   .withColumns({"k": F.col("k") + F.coalesce("cnt", F.lit(0)), "max_new": F.greatest("max_new", "max_tel"),
                                 "max_old": F.greatest("max_old", "max_tel")}))
    k = F.col("k")
    return changelog(scanned, ["country"], "k",
                     {"cnt": k.cast("bigint"), "max_tel": F.col("max_new")},
                     {"cnt": (k - 1).cast("bigint"), "max_tel": F.col("max_old")})


def countries_after(contacts: DataFrame, earlier: DataFrame) -> DataFrame:
    """``country, cnt, max_tel`` of the contacts and those that came before."""
    new = fields(contacts).filter(F.col("country").isNotNull()).select("country", F.lit(1).cast("long").alias("cnt"), F.col("tel").alias("max_tel"))
    return new.unionByName(earlier).groupBy("country").agg(F.sum("cnt").alias("cnt"), F.max("max_tel").alias("max_tel"))


def contact_changelog_count_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and maximum phone per country as an update changelog."""
    return count_max_changelog(_contacts(spark, tables_dir))


CONTACT_CHANGELOG_COUNT_MAX_SQL = _FIELDS_SQL + """
, r AS (SELECT country,
   row_number() OVER w AS k,
   max(tel) OVER w AS mx,
   max(tel) OVER (PARTITION BY country ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS old_mx
  FROM p WHERE country IS NOT NULL WINDOW w AS (PARTITION BY country ORDER BY id ROWS UNBOUNDED PRECEDING))
SELECT country, 1::BIGINT AS cnt, mx AS max_tel, '+I' AS op, 1::BIGINT AS seq FROM r WHERE k = 1
UNION ALL SELECT country, (k - 1)::BIGINT, old_mx, '-U', (2 * k - 2)::BIGINT FROM r WHERE k > 1
UNION ALL SELECT country, k::BIGINT, mx, '+U', (2 * k - 1)::BIGINT FROM r WHERE k > 1
"""


def contact_distinct_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null countries, exact text."""
    return fields(_contacts(spark, tables_dir)).filter(F.col("country").isNotNull()).select("country").distinct()


CONTACT_DISTINCT_COUNTRIES_SQL = _FIELDS_SQL + "SELECT DISTINCT country FROM p WHERE country IS NOT NULL"


def contact_age_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts joined with their ages on id, both key columns kept."""
    contacts = _contacts(spark, tables_dir).select("id", "data")
    ages = read_table(spark, tables_dir, "contact_ages").select(F.col("id").alias("age_id"), "age")
    return contacts.join(ages, F.col("id") == F.col("age_id")).select("id", "data", "age_id", "age")


CONTACT_AGE_JOIN_SQL = """
SELECT c.id, c.data, a.id AS age_id, a.age FROM contacts c JOIN contact_ages a ON c.id = a.id
"""


def top_phones(contacts: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` largest phone numbers per country, duplicates kept.

    ``row_number() <= n`` is planned as a window group limit, which keeps the
    best ``n`` rows per country in every task before the shuffle, so a large
    country ships only ``n`` rows per task.
    """
    from pyspark.sql import Window
    rows = fields(contacts).filter(F.col("country").isNotNull() & F.col("tel").isNotNull())
    w = Window.partitionBy("country").orderBy(F.col("tel").desc(), F.col("id"))
    return (rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
                .select("country", F.col("rank").cast("int"), "tel"))


def contact_top2_tel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two largest phone numbers per country, keeping duplicates."""
    return top_phones(_contacts(spark, tables_dir))


CONTACT_TOP2_TEL_SQL = _FIELDS_SQL + """
SELECT country, rank::INT AS rank, tel FROM (
  SELECT country, tel, row_number() OVER (PARTITION BY country ORDER BY tel DESC, id) AS rank
  FROM p WHERE country IS NOT NULL AND tel IS NOT NULL) WHERE rank <= 2
"""


def contact_count_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts and phone sum per country by an accumulator-style aggregate
    (partial states per task, merged per country)."""
    rows = fields(_contacts(spark, tables_dir)).filter(F.col("country").isNotNull()).select("country", "tel")
    return accumulate.aggregate(rows, ["country"], accumulate.CountSum("tel", "cnt", "tel_sum"))


CONTACT_COUNT_SUM_SQL = _FIELDS_SQL + """
SELECT country, count(*)::BIGINT AS cnt, sum(tel)::BIGINT AS tel_sum FROM p WHERE country IS NOT NULL GROUP BY country
"""


def contact_name_split(spark: SparkSession, tables_dir: str, sep: str = "i") -> DataFrame:
    """Each contact name split on a literal letter, one row per piece (empty
    pieces kept); a lateral explode, no shuffle."""
    rows = fields(_contacts(spark, tables_dir))
    return (rows.select("id", F.posexplode(T.split_literal(F.col("name"), sep)).alias("pos", "piece"))
                .select("id", F.col("pos").cast("int"), "piece"))


CONTACT_NAME_SPLIT_SQL = _FIELDS_SQL + """
SELECT id, (generate_subscripts(string_split(name, 'i'), 1) - 1)::INT AS pos,
       unnest(string_split(name, 'i')) AS piece
FROM p WHERE name IS NOT NULL
"""


def contact_multi_sink(spark: SparkSession, tables_dir: str, max_id: int = 500,
                       s: str = "Aldoria") -> DataFrame:
    """Route contacts to two sinks, each with its own filter (a row may reach
    both); the input is read once and cached for the two writes.  Returns
    what the sinks hold, tagged with the route."""
    contacts = _contacts(spark, tables_dir).select("id", "data").persist()
    base = scratch_dir(spark, "contact-routes")
    routes = {"first": F.col("id") <= max_id, "second": F.contains(F.col("data"), F.lit(s))}
    try:
        for name, cond in routes.items():
            contacts.filter(cond).write.mode("overwrite").parquet(os.path.join(base, name))
    finally:
        contacts.unpersist()
    parts = [spark.read.parquet(os.path.join(base, n)).select(F.lit(n).alias("route"), "id", "data")
             for n in routes]
    return parts[0].unionByName(parts[1])


CONTACT_MULTI_SINK_SQL = """
SELECT 'first' AS route, id, data FROM contacts WHERE id <= 500
UNION ALL SELECT 'second', id, data FROM contacts WHERE contains(data, 'Aldoria')
"""


def index_actions(contacts: DataFrame, mode: str = "dynamic", index_name: str = "contacts") -> DataFrame:
    rows = fields(contacts)
    if mode == "static":
        return index.actions(rows, F.col("id"), F.col("data"), index=index_name)
    return index.actions(rows, F.col("id"), F.col("data"), index_from=F.col("country"))


def contact_index_actions(spark: SparkSession, tables_dir: str, mode: str = "dynamic",
                          index_name: str = "contacts", url: str | None = None) -> DataFrame:
    """Bulk index actions for contacts, by id, into a fixed index or one named
    by the country.  With ``url`` they are sent to the index's bulk endpoint
    with retries; otherwise the bulk request bodies are written as NDJSON
    files for a loader.  Returns the actions."""
    acts = index_actions(_contacts(spark, tables_dir), mode, index_name)
    if url:
        set_aside(index.load(acts, lambda: index.HttpBulkSender(url)))
    else:
        meta = F.to_json(F.struct(F.struct(F.col("index_name").alias("_index"),
                                           F.col("doc_id").alias("_id")).alias("index")))
        (acts.select(F.concat_ws("\n", meta, F.col("document")).alias("value"))
             .write.mode("overwrite").text(os.path.join(scratch_dir(spark, "contact-index"), "bulk")))
    return acts


def set_aside(loaded: DataFrame) -> DataFrame:
    """Write the documents that an index refused or was too busy for, unchanged, to a table of their own; returns it."""
    return written(loaded.where("status <> 'indexed'"), "not-indexed")


def contact_index_load(spark: SparkSession, tables_dir: str, sender_factory: Callable[[], index.Sender] | None = None,
                       batch_size: int = 1000, retries: int = 3) -> DataFrame:
    """Load all contact documents into a search index, and say what became of each.

    ``sender_factory`` makes the sender on each executor (see ``sources.index.load``);
    by default a stand-in checks the documents.  What isn't indexed is set aside.
    """
    acts = index_actions(_contacts(spark, tables_dir), "static")
    loaded = index.load(acts, sender_factory or (lambda: index.check_documents), batch_size, retries)
    log.warning("contact_index_load: %d documents not indexed", set_aside(loaded).count())
    return loaded.select("doc_id", "status", "reason")


CONTACT_INDEX_ACTIONS_SQL = _FIELDS_SQL + """
SELECT CASE WHEN country IS NULL OR lower(trim(country)) = '' THEN 'unknown' ELSE lower(trim(country)) END
         AS index_name, id::VARCHAR AS doc_id, data AS document FROM p
"""


@F.pandas_udf(StructType([StructField("n_chars", IntegerType()), StructField("n_bytes", IntegerType())]))
def doc_lengths(docs: pd.Series) -> pd.DataFrame:
    """Code points and UTF-8 bytes of each text (vectorised over a batch)."""
    return pd.DataFrame({"n_chars": docs.str.len().astype("Int32"),
                         "n_bytes": docs.map(lambda s: None if s is None else len(s.encode("utf-8")))
                                        .astype("Int32")})


def contact_data_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Character and byte length of each contact document, computed by a
    function registered for SQL and called from a SQL query."""
    spark.udf.register("doc_lengths", doc_lengths)
    _contacts(spark, tables_dir).createOrReplaceTempView("contacts_docs")
    return spark.sql("SELECT id, doc_lengths(data).n_chars AS n_chars, doc_lengths(data).n_bytes AS n_bytes "
                     "FROM contacts_docs")


CONTACT_DATA_LENGTHS_SQL = "SELECT id, length(data)::INT AS n_chars, octet_length(encode(data))::INT AS n_bytes FROM contacts"


def contact_name_pieces_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact names split on 'i' by a Python table function registered for
    SQL and applied with ``LATERAL`` to every contact."""
    from flowframe.operators import udfs
    udfs.register(spark)
    fields(_contacts(spark, tables_dir)).createOrReplaceTempView("contact_names")
    return spark.sql("SELECT c.id, p.pos, p.piece FROM contact_names c, LATERAL split_pieces(c.name, 'i') p")


CONTACT_NAME_PIECES_SQL_SQL = CONTACT_NAME_SPLIT_SQL


def contact_top_phones_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two largest phone numbers per country by a two-phase table aggregate
    (best rows per batch, merged per country)."""
    from flowframe.operators import udfs
    rows = fields(_contacts(spark, tables_dir)).filter(F.col("country").isNotNull() & F.col("tel").isNotNull())
    return udfs.top_n_rows(rows.select("country", "tel", "id"), ["country"], "tel", 2, ["id"]) \
               .select("country", "rank", "tel")


CONTACT_TOP_PHONES_AGGREGATE_SQL = CONTACT_TOP2_TEL_SQL


def directory_entry(contact: Column) -> Column:
    """A directory row from a whole contact row; the country without case and padding."""
    doc = J.parse(contact["data"])
    country = F.regexp_replace(J.string_at(doc, "$.addr.country"), r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")
    return F.struct(J.string_at(doc, "$.name").alias("name"), J.integer_at(doc, "$.tel").alias("tel"),
                    F.lower(country).alias("country"), J.string_at(doc, "$.addr.city").alias("city"))


def has_name_and_country(entry: Column) -> Column:
    return entry["name"].rlike(r"\P{IsWhite_Space}") & entry["country"].rlike(r"\P{IsWhite_Space}")


def directory(contacts: DataFrame, ages: DataFrame, quarantine: str, to_entry=directory_entry,
              accept=has_name_and_country) -> DataFrame:
    """A clean directory of the accepted contacts with their ages; the others go
    unchanged to a Parquet table at ``quarantine``.

    ``to_entry`` makes a struct from the whole contact row and ``accept`` judges
    it.  Both take and return a column, so they can be expressions or functions
    of the caller's own (see ``operators.udfs``).  A verdict of null refuses."""
    row = F.struct("id", "data")
    judged = written(contacts.select("id", "data", to_entry(row).alias("entry"))
                     .withColumn("accepted", F.coalesce(accept(F.col("entry")), F.lit(False))), "judged-contacts")
    judged.filter(~F.col("accepted")).select("id", "data").write.parquet(quarantine)
    return (judged.filter("accepted").select("id", "entry.*").join(ages.select("id", "age"), "id", "left"))


def contact_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contacts that have a name and a country, with their ages."""
    return directory(_contacts(spark, tables_dir), read_table(spark, tables_dir, "contact_ages"),
                     os.path.join(scratch_dir(spark, "contact-directory"), "quarantine"))


CONTACT_DIRECTORY_SQL = _FIELDS_SQL + """
, d AS (SELECT id, name, tel, lower(trim(country)) AS country,
        CASE WHEN json_valid(data) AND json_type(CASE WHEN json_valid(data) THEN data END, '$.addr.city') = 'VARCHAR'
             THEN data ->> '$.addr.city' END AS city FROM p)
SELECT d.id, name, tel, country, city, age FROM d LEFT JOIN contact_ages a ON a.id = d.id
WHERE trim(name) <> '' AND country <> ''
"""
