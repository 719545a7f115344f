"""Helpers shared by the corpus operators: stored intermediates and row keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.session import work_folder

LAST_ID = (1 << 63) - 1


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's shared checkpoint folder and read it back.

    The copy survives the loss of an executor, and a later join on it starts
    from plain files, so adaptive execution may split its hot keys.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def set_aside(df: DataFrame, *used: str) -> DataFrame:
    """``df`` with all columns but ``used`` in one struct, where no name that an operator adds can meet theirs."""
    others = [F.col(f"`{c}`") for c in df.columns if c not in used]
    return df.select(*used, *([F.struct(*others).alias("_others")] if others else []))


def put_back(df: DataFrame, columns: list[str], *used: str) -> list[Column]:
    """The ``columns`` that ``df`` had before ``set_aside``, in their order."""
    return [df[c] if c in used else df["_others"].getField(c).alias(c) for c in columns]


def order_id(doc_id: str | Column = "doc_id") -> Column:
    """The document's place in id order; documents without an id come last."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(column.cast("bigint"), F.lit(LAST_ID))


def text_key(text: str | Column = "text") -> Column:
    """A 64-bit hash of the whole text; with the id it names a row, also where ids repeat."""
    column = F.col(text) if isinstance(text, str) else text
    return F.xxhash64(F.coalesce(column, F.lit("")))
