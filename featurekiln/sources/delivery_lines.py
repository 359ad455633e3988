"""Delivered CSV files, given as their records, read by the column names in their headers.

Each file has a header of its own, so columns may stand in any order, be missing, or be
unknown to the listings table.  A line that cannot be read is set aside with the first
reason that applies:

* ``bad_header``: the file's header is absent or malformed, repeats a name, or lacks a key column;
* ``malformed``: a quote is never closed or closes before its field ends, or the number of
  fields differs from the header's;
* ``bad_value``: a number, boolean or time of a listings column has another form or exceeds its type;
* ``missing_key``: a key column is empty.

Blank lines are neither data nor set aside.  Empty fields, quoted or not, are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featurekiln.functions.parsing import strip_space
from featurekiln.schema import LISTING_DDL
from featurekiln.sources.tables import checked_broadcast, materialize

KEYS = ("listing_key", "agency_id")
#: Columns that the delivery itself sets, whatever a file says.
DELIVERY_COLUMNS = ("batch_id", "received_at")
#: Options to read records as they are; quotes may hold line breaks.
RECORD_OPTIONS = {"multiLine": "true", "quote": '"', "escape": '"', "columnPruning": "false", "maxCharsPerColumn": "-1"}

# A quoted field, an unquoted one, or none.  No part gives back what it has matched, so long fields take linear time.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|)'

_FORMS = {
    "bigint": r"^-?[0-9]+$",
    "int": r"^-?[0-9]+$",
    "double": r"^(-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN|-?Infinity)$",
    "boolean": r"^(true|false)$",
    "timestamp": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}Z$",
}


def split_record(line: Column) -> Column:
    """The fields of a CSV record as written, or NULL if its quotes are malformed."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))
    # Text that belongs to no field was skipped, which makes the fields too short.
    return F.when(F.length(F.array_join(raw, ",")) == F.length(line), raw)


def field_text(field: Column) -> Column:
    """The text that a field stands for; NULL if it is empty."""
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(field.startswith('"'), inner).otherwise(field), F.lit(""))


def typed_value(text: Column, kind: str) -> Column:
    """The value of a text of the form that the type is delivered in, else NULL."""
    if kind == "string":
        return text
    value = text.try_cast(kind)
    if kind == "double":
        value = F.when(text.endswith("Infinity") | (F.abs(value) != F.lit(float("inf"))), value)
    return F.when(text.rlike(_FORMS[kind]), value)


def file_records(spark: SparkSession, path: str, staging: str) -> DataFrame:
    """The records of CSV files as (source_file, line_no, line), numbered from the file's header on.

    Almost no record has the one column that the reader is told to expect, and it keeps the
    text of all others.  The files are read once; their records are kept under ``staging``.
    """
    options = RECORD_OPTIONS | {"columnNameOfCorruptRecord": "record"}
    found = spark.read.options(**options).schema("first string, record string").csv(path)
    # A field that a quote without end has swallowed gets its quote back, so that it stays malformed.
    lone = F.when(F.col("first").rlike('[,"\n]'), F.concat(F.lit('"'), "first")).otherwise(F.col("first"))
    # A file with line breaks in quotes is read by one task, in order, so these ids count its records.
    numbered = found.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.monotonically_increasing_id().alias("id"),
        F.coalesce("record", lone, F.lit("")).alias("line"),
    )
    records = materialize(numbered, f"{staging}/records")
    firsts = records.groupBy("source_file").agg(F.min("id").alias("header_id"))
    return records.join(checked_broadcast(firsts), "source_file").select(
        "source_file", (F.col("id") - F.col("header_id") + 1).alias("line_no"), "line"
    )


def file_headers(lines: DataFrame, columns: list[str], keys: list[str], file: str) -> DataFrame:
    """For each file the number of its fields and the place of each of ``columns``, 0 if it lacks it.

    Both are NULL if the header can't be used.
    """
    names = F.transform(split_record(F.col("line")), lambda field: F.coalesce(field_text(field), F.lit("")))
    headers = lines.where("line_no = 1").select(file, names.alias("names"))
    usable = (F.size(F.array_distinct("names")) == F.size("names")) & F.forall(
        F.array(*map(F.lit, keys)), lambda key: F.array_contains("names", key)
    )
    places = F.transform(F.array(*map(F.lit, columns)), lambda name: F.array_position("names", name).cast("int"))
    return headers.select(file, F.when(usable, F.size("names")).alias("n_fields"), F.when(usable, places).alias("places"))


def read_delivery_lines(
    lines: DataFrame, ddl: str = LISTING_DDL, extra: tuple[str, ...] = (), file: str = "batch_id", given: tuple[str, ...] = DELIVERY_COLUMNS
) -> DataFrame:
    """Every data line with its typed columns, or with the reason why it is set aside.

    ``lines`` has the column ``file``, which tells files apart, line_no (1 is the header) and
    line.  The result has these, the columns of ``ddl`` but for those ``given`` with the
    delivery, the ``extra`` columns as text, and ``places``: where the file's header names
    each of them, 0 if it doesn't.  Write it before filtering by reason: that condition
    is long, and Spark would work it into every step.
    """
    types = {f.name: f.dataType.simpleString() for f in T.StructType.fromDDL(ddl) if f.name not in given}
    types |= dict.fromkeys(extra, "string")
    keys = [key for key in KEYS if key in types]
    headers = checked_broadcast(file_headers(lines, list(types), keys, file))
    data = lines.where((F.col("line_no") != 1) & (strip_space("line") != "")).select(file, "line_no", "line")
    split = data.join(headers, file, "left").withColumn("fields", split_record(F.col("line")))
    # A place of 0 asks for field -1, which is NULL.
    texts = split.withColumn("texts", F.transform("places", lambda place: field_text(F.get("fields", place - 1))))
    text = {name: F.get("texts", F.lit(i)) for i, name in enumerate(types)}
    values = texts.withColumns({f"value_{name}": typed_value(text[name], kind) for name, kind in types.items()})
    value = {name: F.col(f"value_{name}") for name in types}
    misfits = [text[name].isNotNull() & value[name].isNull() for name, kind in types.items() if kind != "string"]
    reason = (
        F.when(F.col("places").isNull(), "bad_header")
        .when(F.col("fields").isNull() | (F.size("fields") != F.col("n_fields")), "malformed")
        .when(F.exists(F.array(*misfits), lambda misfit: misfit), "bad_value")
        .when(F.array_contains(F.array(*(value[key].isNull() for key in keys)), True), "missing_key")
    )
    return values.select(file, "line_no", "line", reason.alias("reason"), "places", *(v.alias(n) for n, v in value.items()))


def manifest(batches: DataFrame) -> DataFrame:
    """The delivery manifest with repeated entries counted once."""
    return batches.dropDuplicates(["batch_id"])


def delivered_listings(read: DataFrame, batches: DataFrame, ddl: str = LISTING_DDL) -> DataFrame:
    """The lines that ``read_delivery_lines`` accepts, as rows of the listings table."""
    arrivals = checked_broadcast(manifest(batches).select("batch_id", "received_at"))
    return read.where("reason is null").join(arrivals, "batch_id", "left").select(*T.StructType.fromDDL(ddl).names)


def rejected_lines(read: DataFrame, batches: DataFrame) -> DataFrame:
    """The lines set aside, each with its reason, its file's manifest entry and how many lines the file got through."""
    accepted = read.groupBy("batch_id").agg(F.count_if(F.col("reason").isNull()).alias("accepted_rows"))
    files = accepted.join(manifest(batches).select("batch_id", "source_file", "declared_rows"), "batch_id", "left")
    rejected = read.where("reason is not null").select("batch_id", "line_no", "reason", "line")
    return rejected.join(checked_broadcast(files), "batch_id").select(
        "batch_id", "source_file", "line_no", "reason", "line", "declared_rows", "accepted_rows"
    )
