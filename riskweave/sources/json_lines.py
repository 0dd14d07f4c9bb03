"""Reader for record values archived as JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.text import utf8_text


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line of a directory's files as `value_text` for topic parsers, with `file_name`.

    A multi-part file written by Spark is a partition directory, `file_name=<name>`. Lines are read
    as text because Spark's JSON source would explode a top-level array into rows, and an array is
    not a valid record value.
    """
    lines = spark.read.text(path, lineSep="\n")
    if "file_name" in lines.columns:
        lines = spark.read.schema("value string, file_name string").text(
            path, lineSep="\n"
        )
    else:
        lines = lines.select("value", "_metadata.file_name")
    return lines.select("file_name", utf8_text(F.col("value")).alias("value_text"))
