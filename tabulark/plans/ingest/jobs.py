"""Jobs over ``census_lines``, the raw lines of the census extract files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulark.session import new_work_dir
from tabulark.sources import extract_lines
from tabulark.sources.tables import read_table, write_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "census_lines")


def census_csv_ingest(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Typed train and test records parsed from the raw lines. Writes records/
    (by split) and, with their reason, the lines that do not parse
    (quarantine/) under ``output``, by default a new folder in the cluster's
    shared folder."""
    parsed = extract_lines.parse_lines(_lines(spark, folder))
    output = output or new_work_dir(spark, "extracts")
    write_table(parsed.quarantine, output, "quarantine")
    return write_table(parsed.records, output, "records", ["split"])


def csv_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that cannot be parsed, per file and reason."""
    return extract_lines.malformed_counts(_lines(spark, folder))


def numeric_text_cast(spark: SparkSession, folder: str) -> DataFrame:
    """The numeric fields of each well-formed line parsed as numbers."""
    return extract_lines.numeric_fields(_lines(spark, folder))
