"""Carrying along columns of any name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """A column name as SQL takes it, whatever characters it has."""
    return "`" + name.replace("`", "``") + "`"


def columns(df: DataFrame, *without: str) -> list[Column]:
    """All columns but those named, also ones with a dot in their name."""
    return [F.col(quoted(c)) for c in df.columns if c not in without]


def plain_names(df: DataFrame, *read: str) -> DataFrame:
    """The same columns in the same order, all but those ``read`` under names that no operator uses."""
    return df.toDF(*[c if c in read else f"carried_{i}" for i, c in enumerate(df.columns)])


def map_texts(df: DataFrame, task, added: str) -> DataFrame:
    """``mapInArrow`` for a task that reads ``text`` and appends the columns ``added`` (a schema).

    Columns of the same names are replaced. The others travel under plain names,
    as Spark can't hand columns with a dot in their name to a task.
    """
    new = [part.split()[0] for part in added.split(", ")]
    df = df.select(*columns(df, *new))
    travelling = plain_names(df, "text")
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in travelling.schema)
    return travelling.mapInArrow(task, f"{types}, {added}").toDF(*df.columns, *new)
