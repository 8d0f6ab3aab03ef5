"""Readers for the plain-text layouts the batch jobs exchange.

Lines hold whitespace-separated fields: ``term doc freq`` for matrices,
``key value`` for lookup tables, with the value after a space or a tab.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numbers import whole_number
from tessera.operators.corpus import sum_repeated_cells

# Fields of matrix text are separated by runs of blanks or tabs.
FIELD_SEPARATOR_PATTERN = r"[ \t]+"


def read_matrix_text(spark: SparkSession, path: str) -> DataFrame:
    """Reads ``term doc freq`` lines back into cells ``(term, doc, freq)``.

    A line is used only when it has exactly three fields and the third is a
    whole number; other lines are skipped without failing the job. Repeated
    (term, doc) keys are summed with a partially aggregated group-by.
    """
    fields = F.split(F.col("value"), FIELD_SEPARATOR_PATTERN, -1)
    parsed = spark.read.text(path).select(fields.alias("f"))
    cells = parsed.filter(F.size("f") == 3).select(
        F.get("f", 0).alias("term"), F.get("f", 1).alias("doc"), whole_number(F.get("f", 2)).alias("freq")
    )
    return sum_repeated_cells(cells.filter(F.col("freq").isNotNull()))


def read_fields(spark: SparkSession, path: str, fields: list[tuple[str, str]], free: str | None = None,
                last_sep: str = " ") -> DataFrame:
    """Reads lines written by the key/value writers back into typed columns.

    ``fields`` lists ``(name, spark_type)`` in line order. Fields are separated
    by single spaces except the last, which follows ``last_sep``. The one field
    named ``free`` may itself contain blanks (a document path such as
    ``health/17 (copy).txt``); all others may not. Every line gives a row.
    """
    parts = []
    for i, (name, _) in enumerate(fields):
        if i == len(fields) - 1:
            parts.append(_escape(last_sep))
        elif i > 0:
            parts.append(" ")
        parts.append("(.*)" if name == free else r"(\S+)")
    pattern = "(?s)^" + "".join(parts) + "$"
    line = F.col("value")
    cols: list[Column] = []
    for i, (name, kind) in enumerate(fields):
        value = F.regexp_extract(line, pattern, i + 1)
        cols.append(value if kind == "string" else value.try_cast(kind))
        cols[-1] = cols[-1].alias(name)
    return spark.read.text(path).select(*cols)


def _escape(sep: str) -> str:
    return {"\t": r"\t", " ": " "}[sep]
