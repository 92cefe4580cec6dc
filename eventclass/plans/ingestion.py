"""Ingestion and data quality checks for labeled data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, unix_micros

from eventclass.functions.features import feature_columns, feature_vector
from eventclass.jobs.training_table import TrainingTable
from eventclass.jobs.validation import validate_transactions
from eventclass.operators.csv_profile import check_headers, infer_types
from eventclass.operators.csv_validation import load_verdicts, rejected_lines
from eventclass.operators.row_validation import cast_to_double, profile_feature_quality
from eventclass.runtime.workspace import new_folder, write_table
from eventclass.schema import CLASS_COLUMN
from eventclass.sources.landing import LandingArchive
from eventclass.sources.tables import read_with_inferred_schema, read_table


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write uploaded CSV lines that are invalid for training to a quarantine table, with the rejection reason."""
    rejected_df = rejected_lines(read_table(spark, data_dir, "csv_lines", spread=True))
    return write_table(rejected_df, new_folder(spark, "csv-quarantine"))


def csv_load_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows successfully loaded from each upload and report whether it is usable for training."""
    return load_verdicts(
        read_table(spark, data_dir, "uploads"),
        read_table(spark, data_dir, "csv_lines", spread=True),
    )


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads whose header differs from the declared schema, which would misalign their columns."""
    return check_headers(
        read_table(spark, data_dir, "uploads"), read_table(spark, data_dir, "csv_lines")
    )


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column of each upload from all its values."""
    return infer_types(read_table(spark, data_dir, "csv_lines", spread=True))


def upsert_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table from uploads up to the mean upload time, then upsert from the full landing zone."""
    landing = LandingArchive(spark, data_dir)
    table = TrainingTable(spark, new_folder(spark, "training-table"))
    uploads_df = landing.uploads()
    uploaded_micros = unix_micros("uploaded_at")
    table.merge(
        landing,
        uploads_df.filter(
            uploaded_micros <= uploads_df.agg(avg(uploaded_micros)).scalar()
        ),
    )
    table.merge(landing, uploads_df)
    features = feature_vector().alias("features")
    return table.read().select(
        "object_key", "line_no", "upload_id", features, CLASS_COLUMN, "file_version"
    )


def cast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the catalog table's string features to double, listing the columns that failed to parse in each row."""
    catalog_df = read_with_inferred_schema(spark, data_dir, "catalog_txns", spread=True)
    return cast_to_double(catalog_df, feature_columns(catalog_df.columns, ["row_id"]))


def txn_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split transactions into valid and rejected tables, and return the rejected rows with their validation errors."""
    _, rejected_df = validate_transactions(
        read_table(spark, data_dir, "card_txns"), new_folder(spark, "validation")
    )
    return rejected_df.select("txn_id", "batch_id", "reason", "bad_features")


def feature_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature per batch: null and non-finite counts, value range, and whether it is constant."""
    return profile_feature_quality(read_table(spark, data_dir, "card_txns"), "batch_id")
