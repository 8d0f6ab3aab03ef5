"""Column expressions that read fields out of corpus document paths.

A corpus document is stored as ``<category>/<stem>.txt``; the category is the
folder and the stem is usually a zero-padded file number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def last_segments(path: Column | str, n: int = 2) -> Column:
    """The last ``n`` '/'-separated segments of a path, such as ``health/0123.txt``."""
    return F.substring_index(_col(path), "/", -n)


def path_category(doc: Column | str) -> Column:
    """The text before the first '/' of a document id: its category folder."""
    return F.substring_index(_col(doc), "/", 1)


def file_stem(doc: Column | str) -> Column:
    """The file name without its final ``.txt``."""
    name = F.substring_index(_col(doc), "/", -1)
    return F.regexp_replace(name, r"\.txt$", "")


def path_doc_no(doc: Column | str) -> Column:
    """The file stem as a whole number when it is only ASCII digits, else null.

    Leading zeros are allowed (``0123`` gives 123); stems such as ``notes-17``,
    ``17 (copy)`` or ``17.bak`` give null. ``try_cast`` turns an overflow into
    null instead of failing the job.
    """
    stem = file_stem(doc)
    return F.when(stem.rlike(r"^[0-9]+$"), stem.try_cast("bigint"))
