"""Shared text conventions: what a word is, and how a row is told apart from others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words are maximal runs of anything but ASCII blanks (space, tab to carriage return).
BLANKS = "[\\x20\\x09-\\x0D]+"
WORD = "[^\\x20\\x09-\\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_key(text: Column) -> Column:
    """A 64-bit fingerprint that, with the id, tells rows with a repeated id apart."""
    return F.xxhash64(text)


#: Names of the two columns that ``with_row_key`` adds.
ROW_KEY = ["_row_key_1", "_row_key_2"]


def with_row_key(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Adds a 128-bit key over id and text: never null, the same only for repeated rows."""
    return df.withColumns({name: F.xxhash64(F.lit(k), F.col(id_col), F.col(text_col))
                           for k, name in enumerate(ROW_KEY)})


def first_of_key(df: DataFrame) -> DataFrame:
    """One row for each row key. After a join on the key this needs no further shuffle."""
    window = Window.partitionBy(*ROW_KEY).orderBy(ROW_KEY[0])
    return df.withColumn("_row_no", F.row_number().over(window)).where("_row_no = 1").drop("_row_no")
