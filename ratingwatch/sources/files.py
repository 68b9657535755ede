"""Raw CSV and Parquet files: declared-schema reads and human-readable CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ratingwatch import schemas

# Raw export files: the two the pipeline needs, and those it reads when present.
REQUIRED_RAW = {"ratings": schemas.RAW_RATINGS, "movies": schemas.RAW_MOVIES}
OPTIONAL_RAW = ["tags", "links", "genome-scores", "genome-tags"]

# CSV dialect of the raw files: a header line, double-quoted fields where
# needed, quotes doubled inside, null as an empty unquoted field, an empty
# string as "" (Spark's default both ways), and text kept byte for byte (no
# trimming).
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


# Quoted empty fields ("") are read as this marker and turned back into empty
# strings, so that they stay apart from nulls (bare empty fields).
_EMPTY_MARK = "\u0001"


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """A Parquet file or folder under a declared schema; a missing path is an error."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark finds the path, on whatever file system it lies."""
    try:
        spark.read.text(path)
        return True
    except AnalysisException:
        return False


def read_raw_csv(spark: SparkSession, directory: str, table: str, schema=None) -> DataFrame | None:
    """Read ``{directory}/{table}.csv`` with a header under a declared schema.

    The ratings and movies files are required (a missing one raises
    FileNotFoundError); optional files give None when absent.
    """
    path = f"{directory.rstrip('/')}/{table}.csv"
    schema = schema or REQUIRED_RAW.get(table)
    if not _exists(spark, path):
        if table in REQUIRED_RAW:
            raise FileNotFoundError(f"required raw file {path} is missing")
        return None
    # Only text columns can hold line breaks; ratings are split among many tasks.
    reader = (spark.read.options(**CSV_OPTIONS).option("emptyValue", _EMPTY_MARK)
              .option("multiLine", str(table in ("movies", "tags", "genome-tags")).lower()))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "false")
    df = reader.csv(path)
    return df.select([
        F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema.fields])


def read_raw_export(spark: SparkSession, directory: str) -> dict[str, DataFrame]:
    """All raw files present: the required ones and any optional ones."""
    out = {name: read_raw_csv(spark, directory, name) for name in REQUIRED_RAW}
    for name in OPTIONAL_RAW:
        df = read_raw_csv(spark, directory, name)
        if df is not None:
            out[name] = df
    return out


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write with the raw-file dialect (header, quoting, no trimming)."""
    out = df.coalesce(1) if single_file else df
    opts = {k: v for k, v in CSV_OPTIONS.items() if k not in ("mode", "multiLine")}
    out.write.options(**opts).option("quoteAll", "false").csv(path)
