"""Reading the raw inputs with explicit schemas.

Parquet binds columns by name.  CSV is read as text with its header and then
selected by name and cast, because a supplied CSV schema binds by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starcube.sources import schemas


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
               rename: dict[str, str] | None = None) -> DataFrame:
    """Read one table with a fixed schema, binding columns by name.

    ``rename`` maps header names of a CSV file (for example 'Estação') to the
    schema's names.
    """
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt != "csv":
        raise ValueError(f"unsupported format: {fmt}")
    raw = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)
    by_name = {c: c for c in raw.columns}
    for header, name in (rename or {}).items():
        if header in by_name:
            by_name[name] = header
    return raw.select(*[
        (F.col(f"`{by_name[f.name]}`").try_cast(f.dataType) if f.name in by_name else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def read_csv_deliveries(spark: SparkSession, path: str, schema: T.StructType, rename: dict[str, str] | None = None) -> DataFrame:
    """Rows of a folder of CSV files, each bound to ``schema`` by its own header line.

    Files may have their columns in different orders, and more of them.  Every
    line is parsed as text, and joined with the header of its file, of which
    there is one row per file.  Empty fields are null.  ``reason`` names the first
    field that can't be read as its type (``bad_<column>``), or is
    ``wrong_number_of_fields``; it is null for a good row.  ``line`` keeps the raw text of the others.

    A file is UTF-8 text with one row per line: quoted fields can hold commas and
    quotes, but no line breaks, so that Spark can split large files.  A header
    must name every column of ``schema``; ``rename`` maps its names to those.  A
    file without such a header has ``no_header`` as the reason of all its rows.
    """
    names = {f.name: f.name for f in schema.fields} | {name: header for header, name in (rename or {}).items()}
    wanted = [names[f.name] for f in schema.fields]
    # A comma, then quoted text with its quotes doubled, or text up to the next comma.
    field = r',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*+)'
    text = lambda cell: F.when(cell.startswith('"') & cell.endswith('"') & (F.length(cell) > 1),
                               F.replace(F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"'))).otherwise(cell)
    rows = (spark.read.text(path).filter(F.col("value") != "")
            .select(F.col("_metadata.file_path").alias("file"), F.regexp_replace("value", "^\\uFEFF", "").alias("value"))
            .withColumn("cells", F.transform(F.regexp_extract_all(F.concat(F.lit(","), "value"), F.lit(field), 1),
                                             lambda cell: F.nullif(text(cell), F.lit("")))))
    is_header = F.size(F.array_except(F.array(*[F.lit(name) for name in wanted]), "cells")) == 0
    headers = (rows.filter(F.col("value").contains(wanted[0])).filter(is_header)
               .groupBy("file").agg(F.min("cells").alias("header")))
    bound = rows.filter(~(F.col("value").contains(wanted[0]) & is_header)).join(headers, "file", "left")
    raw = {f.name: F.get("cells", F.array_position("header", names[f.name]).cast("int") - 1) for f in schema.fields}
    bound = bound.select("value", "header", "cells", *[cell.alias(f"raw_{name}") for name, cell in raw.items()])
    read = {f.name: F.col(f"raw_{f.name}").try_cast(f.dataType) for f in schema.fields}
    reason = (F.when(F.col("header").isNull(), "no_header")
              .when(F.size("cells") != F.size("header"), "wrong_number_of_fields"))
    for name, value in read.items():
        reason = reason.when(F.col(f"raw_{name}").isNotNull() & value.isNull(), f"bad_{name}")
    return bound.select(*[value.alias(name) for name, value in read.items()], reason.alias("reason"),
                        F.when(reason.isNotNull(), F.col("value")).alias("line"))


def read_logical_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a source as a logical table: names ignore case, values are trimmed.

    Column names of the file are matched to the schema without regard to
    case, and leading and trailing whitespace is removed from every text value.
    """
    if fmt == "csv":
        raw = (spark.read.option("header", True).option("escape", '"')
               .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True).csv(path))
    else:
        raw = spark.read.parquet(path)
    by_lower = {c.strip().lower(): c for c in raw.columns}
    cols = []
    for f in schema.fields:
        source = by_lower.get(f.name.lower())
        if source is None:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        value = F.col(f"`{source}`")
        if isinstance(f.dataType, T.StringType) or isinstance(raw.schema[source].dataType, T.StringType):
            value = F.regexp_replace(value.cast("string"), r"(?U)^\s+|\s+$", "")
        cols.append(value.cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def read_lake_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "metadatalake"), schemas.LAKE_RAW)


def read_registry_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "data_provider"), schemas.REGISTRY_RAW)


def read_registry_updates_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "provider_updates"), schemas.REGISTRY_UPDATES_RAW)


def read_weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_logical_table(spark, table_path(data_dir, "weather_features"), schemas.WEATHER_FEATURES)


def lake_stream(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The raw lake as a stream: every ``metadatalake*.parquet`` in ``data_dir``, single files and folders of part files."""
    reader = spark.readStream.schema(schemas.LAKE_RAW)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/metadatalake*.parquet")
