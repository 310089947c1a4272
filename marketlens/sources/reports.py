"""CSV report export and reading reports back as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> int:
    """Write ``df`` as CSV with a header line and no index column; returns the rows written.

    Text with commas or quotes is quoted, and an inner quote is doubled. Small
    ordered reports may ask for ``single_file``; per-user reports keep one
    file per task so no single task writes them whole.
    """
    written = Observation()
    out = (df.coalesce(1) if single_file else df).observe(written, F.count(F.lit(1)).alias("rows"))
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return written.get["rows"]


def read_report_text(spark: SparkSession, path: str) -> DataFrame:
    """A written report with every column as text, as a downstream reader sees it.

    A quoted empty field reads as empty text and an unquoted empty field as
    NULL, so blank labels and missing labels stay apart. Quoted text may span
    lines, so each file is parsed whole by one task; per-user reports are
    written one file per task, which keeps those files task-sized.
    """
    return (
        spark.read.option("header", True)
        .option("nullValue", "\u0001")
        .option("emptyValue", "")
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
