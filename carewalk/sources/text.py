"""Delimited text I/O for raw inputs and job reports."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, concat_ws, count_if, from_csv, inline, lit
from pyspark.sql.types import StructType

from carewalk.sources import files

# Spark's default `nullValue` is the empty string, which would also read a quoted "" as null.
# Use two Unicode noncharacters instead, so that only unquoted empty fields are read as null.
_UNUSED_NULL_MARKER = chr(0xFFFF) + chr(0xFFFE)
# Marker file for outputs with embedded line breaks, where a row can span multiple lines.
_MULTILINE_MARKER = "_MULTILINE"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or folder of text files, plain or gzip, as one `line` per row.

    Blank lines are preserved. Gzip is not splittable, so supply large inputs as multiple files.
    """
    return spark.read.text(path).withColumnRenamed("value", "line")


def write_delimited(
    rows: DataFrame, path: str, delimiter: str = "\t", header: bool = False
) -> DataFrame:
    """Overwrite `path` with delimited text and return a DataFrame that reads it back.

    Sort order is preserved across part files in file name order. Nulls are written as empty
    fields. Empty strings and values containing the delimiter, a quote or a line break are quoted.
    With `header`, each file starts with the column names.
    """
    spark = rows.sparkSession
    observation = Observation()
    files.require_replaceable(spark, path)
    all_text = concat_ws(
        "", *(name for name, dtype in rows.dtypes if dtype == "string")
    )
    observed_df = rows.observe(
        observation, count_if(all_text.rlike("[\r\n]")).alias("n_rows")
    )
    observed_df.write.mode("overwrite").csv(
        path,
        sep=delimiter,
        escape='"',
        header=header,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    if observation.get["n_rows"]:
        files.write_record(spark, f"{path}/{_MULTILINE_MARKER}", observation.get)
    return read_delimited(spark, path, rows.schema, delimiter, header)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    delimiter: str = "\t",
    header: bool = False,
) -> DataFrame:
    """Read delimited text written by `write_delimited`.

    Large files are split across tasks unless the output has a multiline marker.
    """
    options = {"sep": delimiter, "escape": '"', "nullValue": _UNUSED_NULL_MARKER}
    reader = spark.read.schema(schema).options(**options, header=header)
    if files.size(spark, f"{path}/{_MULTILINE_MARKER}"):
        return reader.csv(path, multiLine=True, lineSep="\n")
    if header:
        return reader.csv(path)
    # Spark's CSV reader would skip an all-null, tab-separated row as a blank line.
    schema_ddl = schema if isinstance(schema, str) else schema.toDDL()
    parsed = array(from_csv("line", schema_ddl, options))
    return read_lines(spark, path).select(inline(parsed))


def write_number(spark: SparkSession, number: int | float, path: str) -> None:
    """Overwrite `path` with a text file containing a single number."""
    write_delimited(
        spark.range(1, numPartitions=1).select(lit(number).alias("value")), path
    )
