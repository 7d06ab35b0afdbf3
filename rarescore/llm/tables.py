"""Reading the corpus tables, and storing intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarescore.session import new_work_dir

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
# Stands for a missing id wherever ids are compared: smaller than every real one.
NO_ID = -(2**63)


def read_corpus(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written to a fresh folder under the shared one and read back.

    Cuts the lineage: tasks lost later reread the files instead of repeating
    the work, and the planner knows the table's true size.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def known_id(column: str) -> Column:
    """The id with nulls replaced by ``NO_ID``, so that a missing id joins and compares like any other."""
    return F.coalesce(F.col(column).cast("bigint"), F.lit(NO_ID))


def held_out(column: str = "doc_id") -> Column:
    """Whether a row is kept from every fit: a quarter of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % 4 == 2, F.lit(False))
