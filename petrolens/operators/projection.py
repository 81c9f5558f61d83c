"""Selecting and renaming columns by name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project_fields(df: DataFrame, fields: Mapping[str, T.DataType]) -> DataFrame:
    """Exactly ``fields``, in order: present columns as they are, absent ones
    as NULL of the given type; every other column is dropped."""
    present = set(df.columns)
    return df.select(*[F.col(f"`{n}`") if n in present else F.lit(None).cast(t).alias(n)
                       for n, t in fields.items()])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by ``mapping``; names not in the frame are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})
