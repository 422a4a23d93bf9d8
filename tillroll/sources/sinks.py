"""Sinks: report export, message publishing and JDBC loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas


#: Keeps text as it is: outer spaces, empty strings beside nulls, line breaks.
#: Only a text of just ``\\N`` reads back as null.
CSV_OPTIONS = {"header": True, "nullValue": "\\N", "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False}


def export_report(df: DataFrame, path: str, fmt: str = "csv",
                  mode: str = "errorifexists", single_file: bool = False) -> str:
    """Write a result for outside tools: CSV with a header, JSON lines or Parquet.

    ``single_file`` coalesces to one file; use it only for small reports.
    """
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode(mode)
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    elif fmt == "json":
        writer.json(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported report format: {fmt}")
    return path


def read_report(spark: SparkSession, path: str, schema: T.StructType,
                fmt: str = "csv") -> DataFrame:
    """Read an exported report back with its schema."""
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.options(**CSV_OPTIONS, multiLine=True).csv(path)
    return reader.format(fmt).load(path)


def event_messages(events: DataFrame) -> DataFrame:
    """Serialise each event to an unkeyed JSON message.

    ``value`` holds the 14 envelope fields with nested ``geo_location`` and
    ``details``; null fields are omitted. ``key`` is always null.
    """
    envelope = F.struct(*[F.col(c) for c in schemas.ENVELOPE_FIELDS])
    return events.select(
        F.lit(None).cast("binary").alias("key"),
        F.to_json(envelope, {"ignoreNullFields": "true"}).alias("value"),
    )


def publish_messages(messages: DataFrame, topic: str | None = None,
                     servers: str | None = None, folder: str | None = None) -> None:
    """Send messages to the event topic, or write them as text lines to a folder."""
    if servers and topic:
        (messages.select("key", F.col("value").cast("binary").alias("value"))
         .write.format("kafka")
         .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
    elif folder:
        messages.select("value").write.mode("errorifexists").text(folder)
    else:
        raise ValueError("give either a topic and servers, or a folder")


def jdbc_ready(df: DataFrame) -> DataFrame:
    """Array, struct and map columns as JSON text, which any database accepts."""
    return df.select(*[
        F.to_json(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)) else F.col(f.name)
        for f in df.schema.fields])


def write_jdbc(tables: dict[str, DataFrame], url: str, properties: dict[str, str],
               num_partitions: int = 8, mode: str = "append") -> None:
    """Append tables to a database; array columns are sent as JSON text.

    Write parallelism is a parameter (``numPartitions`` caps the connections).
    """
    for name, df in tables.items():
        (jdbc_ready(df).write.format("jdbc").mode(mode)
         .option("url", url).option("dbtable", name)
         .option("numPartitions", str(num_partitions))
         .options(**properties).save())
