"""Raw timing CSV files (`results_*.csv`) as `(source_csv, line_no, line)`.

Every file has its own header, so files are never read together by position:
the lines keep their file name and number and `meterworks.operators.run_logs`
lines the columns up by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterworks.sources.plug_csv import strip_cr
from meterworks.sources.text_lines import read_numbered_lines


def read_run_log_lines(spark: SparkSession, path: str, glob: str = "results_*.csv") -> DataFrame:
    """Lines of every matching CSV file under `path`; line 1 is the file's header."""
    lines = read_numbered_lines(spark, path, glob)
    return lines.select(F.col("file_name").alias("source_csv"), "line_no", strip_cr(F.col("line")).alias("line"))
