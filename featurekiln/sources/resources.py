"""The job's two text resources, read from their lines.

``equipment_type_array.csv`` holds the equipment vocabulary on one line:
comma-separated codes whose position is the vector slot.
``value_sparse_attribute.txt`` names one sparse-attribute column per line.
Both are stored as ``(resource, line_no, line)`` rows so they travel with
the data and version with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurekiln.functions.parsing import strip_space
from featurekiln.schema import SPARSE_ATTRIBUTE_RESOURCE, VOCABULARY_RESOURCE

# A resource is a few lines; anything larger is not a resource file.
MAX_RESOURCE_ENTRIES = 100_000


def _lines(resource_lines: DataFrame, resource: str) -> DataFrame:
    return resource_lines.filter(F.col("resource") == resource).dropDuplicates(["resource", "line_no"])


def vocabulary_table(resource_lines: DataFrame, resource: str = VOCABULARY_RESOURCE) -> DataFrame:
    """Vocabulary as ``(position, code)`` rows.

    The first line that is not blank holds the vocabulary; it is split on
    ',', each entry trimmed, empty entries dropped.  A non-integer entry
    raises an error when the result is evaluated.
    """
    lines = _lines(resource_lines, resource).filter(strip_space("line") != "")
    first = lines.groupBy().agg(F.min_by("line", "line_no").alias("line"))
    entries = first.select(F.posexplode(F.split("line", ",")).alias("raw_pos", "entry")).select(
        "raw_pos", strip_space("entry").alias("entry")
    ).filter(F.col("entry") != "")
    w = Window.orderBy("raw_pos")
    return entries.select(
        (F.row_number().over(w) - 1).cast("int").alias("position"),
        F.when(
            F.col("entry").rlike(r"^[+-]?[0-9]+$") & F.col("entry").try_cast("int").isNotNull(),
            F.col("entry").try_cast("int"),
        )
        .otherwise(F.raise_error(F.concat(F.lit("vocabulary entry is not an integer: "), F.col("entry"))))
        .cast("int")
        .alias("code"),
    )


def load_vocabulary(resource_lines: DataFrame, resource: str = VOCABULARY_RESOURCE) -> list[int]:
    """The vocabulary codes in slot order; an empty vocabulary is an error."""
    rows = vocabulary_table(resource_lines, resource).orderBy("position").limit(MAX_RESOURCE_ENTRIES + 1).collect()
    if len(rows) > MAX_RESOURCE_ENTRIES:
        raise ValueError(f"vocabulary has more than {MAX_RESOURCE_ENTRIES} entries")
    if not rows:
        raise ValueError(f"vocabulary resource {resource} is empty")
    return [int(r["code"]) for r in rows]


def sparse_attribute_table(resource_lines: DataFrame, resource: str = SPARSE_ATTRIBUTE_RESOURCE) -> DataFrame:
    """Sparse-attribute names as ``(position, column_name)``.

    Lines are trimmed, blank lines skipped, and a repeated name keeps only
    its first position.
    """
    names = _lines(resource_lines, resource).select("line_no", strip_space("line").alias("column_name"))
    firsts = names.filter(F.col("column_name") != "").groupBy("column_name").agg(F.min("line_no").alias("line_no"))
    return firsts.select(
        (F.row_number().over(Window.orderBy("line_no")) - 1).cast("int").alias("position"), "column_name"
    )


def load_sparse_attributes(resource_lines: DataFrame, resource: str = SPARSE_ATTRIBUTE_RESOURCE) -> list[str]:
    rows = sparse_attribute_table(resource_lines, resource).orderBy("position").limit(MAX_RESOURCE_ENTRIES + 1).collect()
    if len(rows) > MAX_RESOURCE_ENTRIES:
        raise ValueError(f"sparse attribute list has more than {MAX_RESOURCE_ENTRIES} entries")
    return [r["column_name"] for r in rows]
