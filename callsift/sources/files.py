"""File sinks: JSON records with explicit nulls, and report CSV files.

JSON output is a folder of JSON Lines part files written in parallel; every
field is present even when null and non-ASCII text is written as UTF-8.

A report CSV is one file with a header row, rows in report order, fields
quoted only when they hold a comma, quote or line break (quotes doubled), CR LF
line ends and nulls as empty fields. Numbers are written as plain text:
integers as digits, doubles as plain decimals that read back as the same number,
with at least one digit after the point (``37.5``, ``40.0``). Reports have one row per group, so the
single file holds a bounded number of rows; the job writes it through one task
and then moves the part file to its report name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callsift.session import FileSystem


#: Keeps microseconds; whole seconds are written without a fraction.
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def write_json_records(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write records as JSON Lines, replacing earlier output, with null fields kept.

    ``compression="gzip"`` suits whole tables: their JSON text is about ten times as large as the compressed files.
    """
    (df.write.mode("overwrite").option("ignoreNullFields", "false").option("timestampNTZFormat", TIME_FORMAT)
     .option("compression", compression).json(path))


def read_json_records(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Read JSON records back with an explicit schema; a malformed record fails the job."""
    return spark.read.schema(schema).option("mode", "FAILFAST").option("timestampNTZFormat", TIME_FORMAT).json(path)


def decimal_text(c: Column) -> Column:
    """A DOUBLE as plain decimal text with at least one digit after the point, which reads back as the same number.

    Spark writes small and large numbers as ``d.dddE-n``; here the point is moved
    instead. NaN and the infinities keep their names.
    """
    text = F.abs(c).cast("string")
    digits = F.regexp_replace(F.regexp_replace(text, r"E.*|\.", ""), "(?<=.)0+$", "")
    whole = F.regexp_extract(text, r"E(-?\d+)$", 1).try_cast("int") + 1  # digits before the point
    moved = (F.when(whole <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -whole), digits))
             .when(whole >= F.length(digits), F.concat(F.rpad(digits, whole, "0"), F.lit(".0")))
             .otherwise(F.concat(F.substring(digits, F.lit(1), whole), F.lit("."), F.substring(digits, whole + 1, F.length(digits)))))
    sign = F.when(c.cast("string").startswith("-"), F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, F.coalesce(moved, text))


def as_csv_text(df: DataFrame) -> DataFrame:
    """Every column as the text it is written as in a report CSV."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            out.append(decimal_text(c).alias(f.name))
        elif isinstance(f.dataType, T.BooleanType):
            out.append(F.when(c, F.lit("1")).when(~c, F.lit("0")).alias(f.name))
        else:
            out.append(c.cast("string").alias(f.name))
    return df.select(*out)


def write_report_csv(df: DataFrame, folder: str, file_name: str) -> None:
    """Write one report as ``<folder>/<file_name>``, replacing an earlier file of that name."""
    spark = df.sparkSession
    fs = FileSystem(spark, folder)
    fs.mkdirs(folder)
    staging = f"{folder}/.{file_name}.staging"
    (as_csv_text(df).coalesce(1).write.mode("overwrite")
     .option("header", "true").option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("emptyValue", "").option("nullValue", "").option("lineSep", "\r\n")
     .csv(staging))
    part = [n for n in fs.list_names(staging) if n.startswith("part-")]
    target = f"{folder}/{file_name}"
    if fs.exists(target):
        fs.delete(target)
    if part:
        fs.rename(f"{staging}/{part[0]}", target)
    else:
        fs.write_text(target, ",".join(df.columns) + "\r\n")
    fs.delete(staging)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a report CSV back as text columns, header checked by name."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return (spark.read.schema(schema).option("header", "true").option("enforceSchema", "false")
            .option("quote", '"').option("escape", '"').option("lineSep", "\r\n")
            .option("multiLine", "true").csv(path))
