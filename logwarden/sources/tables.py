"""Access to the stored input tables (one Parquet dataset per table under a folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ACCESS_LINES_SCHEMA = "record_id bigint, source string, line_no bigint, value string, received_at timestamp"
ASN_BLOCKS_SCHEMA = "network string, autonomous_system_number bigint, autonomous_system_organization string"
SUMMARY_LINES_SCHEMA = "file_name string, line_no bigint, line string"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads one stored table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw log lines as delivered: record_id, source, line_no, value, received_at."""
    return read_table(spark, tables_dir, "access_lines")


def asn_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ASN database rows: network, autonomous_system_number, autonomous_system_organization."""
    return read_table(spark, tables_dir, "asn_blocks")


def abuse_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reputation-feed export rows, every cell as text, with the export file name."""
    return read_table(spark, tables_dir, "abuse_reports")


def summary_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw text lines of stored daily per-IP summary CSV files."""
    return read_table(spark, tables_dir, "summary_lines")


def log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole access-log files as they land: file_name and content (bytes)."""
    return read_table(spark, tables_dir, "log_files")


def feed_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reputation-feed exports as workbook files: file_name and content (bytes)."""
    return read_table(spark, tables_dir, "feed_workbooks")
