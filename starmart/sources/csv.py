"""Headed CSV text that round-trips exactly through Spark's distributed CSV writer and reader.

Written form: UTF-8, comma separated, a header in every part file; a field is quoted when it holds a
comma, quote or line break or is the empty string; quotes are doubled; null is written as nothing;
blanks are never trimmed. Reading binds columns by header name and tells an empty field (null)
from a quoted empty string (``""``). Quoted line breaks need ``multiLine``, which Spark reads one
file per task, so part files stay the unit of parallelism.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import DECIMAL_NUMBER_PATTERN, INTEGER_PATTERN, NULL_TOKENS, null_if_token

# A read-side null marker that no delivered text contains, so that only a truly empty field is null.
_NO_TEXT_IS_NULL = "\u0000"
# Rows in one part file, at most; further rows go to further files.
ROWS_PER_FILE = 200_000

_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv_text(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as headed CSV part files of at most ``ROWS_PER_FILE`` rows under ``path``."""
    writer = df.write.mode(mode).options(**_COMMON).option("maxRecordsPerFile", ROWS_PER_FILE)
    writer.option("nullValue", "").option("emptyValue", '""').csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV with every column as text, columns named by the header."""
    return (
        spark.read.options(**_COMMON)
        .option("inferSchema", "false")
        .option("multiLine", "true")
        .option("nullValue", _NO_TEXT_IS_NULL)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def bind_by_name(text: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Select ``types``' columns by header name, casting each to its type (``string`` stays text).

    A cast that cannot read its text fails the job."""
    cols = []
    for name, type_name in types.items():
        c = F.col(f"`{name}`")
        if type_name != "string":
            value = c.try_cast(type_name)
            c = F.when(c.isNotNull() & value.isNull(), F.raise_error(F.concat(F.lit(f"cannot read {name}: "), c))).otherwise(
                value
            )
        cols.append(c.alias(name))
    return text.select(*cols)


def infer_column_types(text: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Per column of an all-text table: the type a numeric reader would infer, and for integer columns
    how many cells a number would change (two or more digits with a leading zero, or a leading plus).

    Null tokens count as null. ``bigint`` when every non-null cell is an optionally signed digit run,
    else ``double`` when every one is a decimal number, else ``string`` (also for an all-null column).
    One pass: the columns are unpivoted and aggregated with a map-side combine.
    """
    cols = text.columns
    long_form = text.unpivot([], [F.col(f"`{c}`").alias(c) for c in cols], "column_name", "raw").select(
        "column_name", null_if_token(F.col("raw"), tokens).alias("value")
    )
    value = F.col("value")
    stats = long_form.groupBy("column_name").agg(
        F.count(value).alias("cells"),
        F.count_if(value.rlike(INTEGER_PATTERN)).alias("integers"),
        F.count_if(value.rlike(DECIMAL_NUMBER_PATTERN)).alias("decimals"),
        F.count_if(value.rlike(r"^0[0-9]+$") | value.rlike(r"^\+")).alias("changed"),
    )
    inferred = (
        F.when(F.col("cells") == 0, F.lit("string"))
        .when(F.col("integers") == F.col("cells"), F.lit("bigint"))
        .when(F.col("decimals") == F.col("cells"), F.lit("double"))
        .otherwise(F.lit("string"))
    )
    return stats.select(
        "column_name",
        inferred.alias("inferred_type"),
        F.when(inferred == "bigint", F.col("changed")).cast("long").alias("changed_values"),
    )
