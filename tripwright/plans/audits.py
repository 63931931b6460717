"""Data quality checks for trip files, trip history and topics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.operators import audits
from tripwright.sources.dataset import Dataset

MESSAGE_TABLES = ("raw_messages", "clean_messages", "prediction_messages")


def trip_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the header, empty, short, full and overlong lines in each input file."""
    return audits.audit_files(Dataset(spark, data_dir).trip_lines().read())


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips removed by each cleaning rule, per vendor."""
    return audits.cleaning_funnel(Dataset(spark, data_dir).history())


def history_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw history column: null, unparseable and distinct counts, and value range."""
    return audits.profile_columns(Dataset(spark, data_dir).history())


def repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trips, which carry extra weight in model training."""
    return audits.find_duplicate_trips(Dataset(spark, data_dir).history())


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and redelivered messages in each captured topic partition."""
    dataset = Dataset(spark, data_dir)
    tables = (
        dataset.topics(name).read().withColumn("source_table", F.lit(name))
        for name in MESSAGE_TABLES
    )
    return audits.audit_offsets(
        reduce(DataFrame.unionByName, tables), by=["source_table"]
    )


def event_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays and out-of-order live events per topic and hour."""
    return audits.event_delays(Dataset(spark, data_dir).topics("raw_messages").read())
