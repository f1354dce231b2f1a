"""Names, schemas and readers of the platform's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The eleven fields of a sensor reading, in the order producers write them.
SENSOR_FIELDS = [
    "time", "readable_time", "acceleration", "acceleration_x", "acceleration_y",
    "acceleration_z", "battery", "humidity", "pressure", "temperature", "dev-id",
]
# The four measures that the window reports average, and their exclusive bounds.
MEASURES = ["temperature", "acceleration", "humidity", "pressure"]
AXES = ["acceleration_x", "acceleration_y", "acceleration_z"]
TRACE_FIELDS = ["app", "func", "end_timestamp", "duration"]

# Tenants whose topics and files carry function-invocation traces; every other
# tenant sends sensor readings.
TRACE_TENANTS = ("client2", "client6")

# Columns of the stored tables, in storage order.
SENSOR_STORE_COLUMNS = [
    "tenant_id", "dev_id", "readable_time", "time", "acceleration", "acceleration_x",
    "acceleration_y", "acceleration_z", "battery", "humidity", "pressure", "temperature",
]
SENSOR_KEY = ["tenant_id", "dev_id", "readable_time"]
TRACE_STORE_COLUMNS = ["tenant_id", "app", "func", "end_timestamp", "duration"]
TRACE_KEY = ["tenant_id", "app", "func", "end_timestamp"]

SENSOR_STORE_SCHEMA = T.StructType([
    T.StructField("tenant_id", T.StringType()),
    T.StructField("dev_id", T.StringType()),
    T.StructField("readable_time", T.TimestampType()),
    T.StructField("time", T.StringType()),
    T.StructField("acceleration", T.FloatType()),
    T.StructField("acceleration_x", T.IntegerType()),
    T.StructField("acceleration_y", T.IntegerType()),
    T.StructField("acceleration_z", T.IntegerType()),
    T.StructField("battery", T.IntegerType()),
    T.StructField("humidity", T.FloatType()),
    T.StructField("pressure", T.FloatType()),
    T.StructField("temperature", T.FloatType()),
])
TRACE_STORE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in TRACE_STORE_COLUMNS])

# Broker record layout (the same columns a Kafka source yields).
RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])
RECORD_ID = ["topic", "partition", "offset"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a folder of Parquet tables."""
    return spark.read.parquet(table_path(base_dir, name))


def read_by_tenant(spark: SparkSession, path: str) -> DataFrame:
    """A table written in one folder per tenant. Tenant ids stay text, also those
    that look like numbers, which Spark would otherwise take for such."""
    found = spark.read.option("basePath", path).parquet(path).schema
    fields = [T.StructField(f.name, T.StringType()) if f.name == "tenant_id" else f for f in found]
    return spark.read.schema(T.StructType(fields)).option("basePath", path).parquet(path)
