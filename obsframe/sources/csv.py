"""CSV deliveries: untyped reads with inference, and typed reads that keep bad lines.

Readings may arrive as CSV text instead of Parquet. Both readers let Spark
resolve the path (globs, folders and remote file systems work) and fail when
it does not exist; neither skips any data line.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsframe.operators.shape import unpivot_wide

#: Text that stands for a missing value in delivered CSV files.
CSV_NULL_TEXT = "NULL"

#: Layout of reading times in delivered CSV files.
CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header, taking names from it and types by inference.

    Empty fields and the text ``NULL`` become null; ``NaN`` in a numeric
    column stays NaN. Outer spaces of text fields are kept. Times and dates
    stay the text that the file has, so a column's type does not depend on
    whether one of its times is malformed.
    """
    reader = spark.read.option("header", True).option("nullValue", CSV_NULL_TEXT).option("mode", "PERMISSIVE")
    found = reader.option("inferSchema", True).csv(path).schema
    times = (T.TimestampType, T.TimestampNTZType, T.DateType)
    return reader.option("inferSchema", False).schema(T.StructType([
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, times) else f.dataType) for f in found])).csv(path)


def reading_csv_schema(measure: str, value_type: T.DataType = T.DoubleType()) -> T.StructType:
    """Declared schema of a reading file: ``datetime`` (timestamp_ntz), ``city``, the measure."""
    return T.StructType(
        [
            T.StructField("datetime", T.TimestampNTZType()),
            T.StructField("city", T.StringType()),
            T.StructField(measure, value_type),
        ]
    )


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType,
                   corrupt_col: str = "corrupt_record", time_format: str = CSV_TIME_FORMAT) -> DataFrame:
    """Read CSV with a declared schema, keeping the raw text of malformed lines.

    The header must name the schema's fields in the same order; a mismatch is
    an error instead of a silent relabelling by position. A field that does
    not parse (for example an impossible time) becomes null and its whole
    line is kept in ``corrupt_col``; empty fields and ``NULL`` are plain
    nulls, not malformed. Times must match ``time_format`` exactly.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(corrupt_col, T.StringType())])
    df = (
        spark.read.schema(full)
        .option("header", True)
        .option("enforceSchema", False)
        # Without pruning, the header is checked however few columns a caller reads.
        .option("columnPruning", False)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", corrupt_col)
        .option("nullValue", CSV_NULL_TEXT)
        .option("timestampNTZFormat", time_format)
        .option("timestampFormat", time_format)
        .csv(path)
    )
    return df


def _headers(spark: SparkSession, path: str) -> list[tuple[str, str, list[str]]]:
    """Each file under ``path``, its path as rows report it, and its header; only first lines are read."""
    files = sorted(unquote(file) for file in spark.read.text(path).inputFiles())
    if not files:
        raise FileNotFoundError(f"no files under {path}")

    def header(file: str) -> tuple[str, str, list[str]]:
        *names, reported = spark.read.csv(file).select("*", "_metadata.file_path").first() or [file]
        return file, reported, [name or "" for name in names]

    with ThreadPoolExecutor(8) as threads:
        return list(threads.map(header, files))


def read_wide_readings(spark: SparkSession, path: str, measure: str, value_type: T.DataType,
                       time_col: str = "datetime") -> DataFrame:
    """Readings from CSV with a time column and one column per city, as ``datetime, city`` and the measure.

    Cities may be spread over several files: each file's columns are named by
    its own header, exactly as written there. Times stay text, for the same
    checks as readings from other files. Empty fields and ``NULL`` are null
    readings; any other text where a number is due is an error, as is a file
    without the time column.
    """
    alike: dict[tuple[int, int], list[tuple[str, str, list[str]]]] = {}
    for file, reported, names in _headers(spark, path):
        if time_col not in names:
            raise ValueError(f"{file} has no column {time_col}")
        time = names.index(time_col)
        if len(names) > 1:
            alike.setdefault((len(names), time), []).append((file, reported, [*names[:time], *names[time + 1:]]))
    parts = []
    for (width, time), found in alike.items():
        # By position, since names may differ in case only. Files of the same width are read together.
        fields = [f"c{at}" for at in range(width)]
        wide = (spark.read.schema(", ".join(f"{field} string" for field in fields))
                .option("header", True).option("nullValue", CSV_NULL_TEXT).csv([file for file, _, _ in found]))
        cities = F.broadcast(spark.createDataFrame([row[1:] for row in found], "reported string, cities array<string>"))
        named = wide.withColumn("path", F.col("_metadata.file_path")).join(cities, F.col("path") == F.col("reported"), "left").withColumn(
            "cities", F.coalesce("cities", F.raise_error(F.concat(F.lit("no header known for "), "path")).cast("array<string>")))
        cells = named.select(F.col(fields[time]).alias("datetime"), "cities", *[field for at, field in enumerate(fields) if at != time])
        parts.append(unpivot_wide(cells, ["datetime"], "city", measure, value_type=value_type, headers="cities"))
    if not parts:
        raise ValueError(f"no city columns under {path}")
    return reduce(DataFrame.union, parts)
