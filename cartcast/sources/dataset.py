"""Readers for a dataset: a folder containing a shop's input tables as ``<name>.parquet``."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cartcast import schemas
from cartcast.errors import InputError

TABLE_SCHEMAS = {
    "event_log": schemas.EVENT_LOG_SCHEMA,
    "event_csv_lines": schemas.CSV_LINES_SCHEMA,
    "event_messages": schemas.MESSAGES_SCHEMA,
    "predict_requests": schemas.PREDICT_REQUESTS_SCHEMA,
    "recommend_requests": schemas.RECOMMEND_REQUESTS_SCHEMA,
    "candidate_forms": schemas.CANDIDATE_FORMS_SCHEMA,
    "online_features": schemas.ONLINE_FEATURES_SCHEMA,
    "index_documents": schemas.INDEX_DOCUMENTS_SCHEMA,
    "request_log": schemas.REQUEST_LOG_SCHEMA,
    "prediction_log": schemas.PREDICTION_LOG_SCHEMA,
    "model_trees": schemas.MODEL_TREES_SCHEMA,
}


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or folder with an explicit schema."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise InputError(f"There is no table at {path}") from error
        raise


def table_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` in the dataset, which may be a single file or a folder."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a dataset table using its schema from ``TABLE_SCHEMAS``."""
    return read_parquet(spark, table_path(data_dir, table), TABLE_SCHEMAS[table])
