"""Column expressions and byte tables that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.session import work_folder

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Everything in ASCII that is neither a letter nor a digit separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# The same rules as byte tables for bytes.translate(): A-Z becomes a-z.
FOLD_CASE = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
FOLD_WORDS = bytes(
    FOLD_CASE[b] if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)


def text_of(column: str | Column) -> Column:
    """The text, or an empty string where it is null."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, all other characters as they are."""
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def words_of(text: Column) -> Column:
    """The folded words of a text: runs of ASCII letters and digits and of
    any character beyond ASCII."""
    return F.array_remove(F.split(lower_ascii(text), SEPARATORS), "")


def written(frame: DataFrame, name: str) -> DataFrame:
    """The frame, written once to the shared work folder and read back.

    This cuts the lineage: later steps reread the files when an executor is
    lost, and the planner knows the table's true size."""
    spark = frame.sparkSession
    folder = work_folder(spark, name)
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)
