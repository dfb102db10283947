"""Publishing transforms for governed data: masking, row filters and column classes.

These shape data for non-privileged readers; they are transforms, not access
control.  Column classes travel in each column's metadata, which Parquet keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Data class per shopper column; every other column is 'none'.
COLUMN_CLASSES = {"customer_id": "pseudo_identifier", "age": "personal_data", "gender": "personal_data",
                  "country": "personal_data", "city": "personal_data", "email": "personal_data"}


def mask_columns(df: DataFrame, privileged: bool = False) -> DataFrame:
    """Age coarsened to its decade ((age div 10) * 10) unless privileged; nulls stay null."""
    if privileged:
        return df
    return df.withColumn("age", (F.expr("age DIV 10") * 10).cast("long"))


def filter_rows(df: DataFrame, privileged: bool = False, country: str = "BR") -> DataFrame:
    """Only rows whose country equals ``country`` exactly, unless privileged."""
    return df if privileged else df.filter(F.col("country") == country)


def classify_columns(df: DataFrame, classes=COLUMN_CLASSES) -> DataFrame:
    """Attach a data class and description to every column's metadata."""
    return df.select([F.col(c).alias(c, metadata={"data_class": classes.get(c, "none"),
                                                 "comment": f"{c} ({classes.get(c, 'none')})"})
                      for c in df.columns])


def column_classes(df: DataFrame) -> list[tuple[str, str]]:
    """(column_name, data_class) read back from the column metadata."""
    return [(f.name, f.metadata.get("data_class", "none")) for f in df.schema.fields]
