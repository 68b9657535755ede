"""A folder of Parquet tables, read and written under declared schemas.

Each table is delivered as ``{root}/{name}.parquet`` (a file or a folder of
part files).  A job that replaces a whole table writes a folder of its own and
then one small record that names it, so a crash leaves the old table or the
new one.  Records lie in ``{root}/_tables/{name}``; ``Store.location`` gives
the current folder.  Replaced folders stay until a retention policy removes
them.

Large tables are partitioned so that a job replaces only what it changed: the
buffer by ``batch_id``; the working set by ``data_split`` and a load tag, which
makes a promotion retry-safe.  A partition is dropped by a record too, without
touching the others.

A store may sit over a read-only ``base`` folder: a table not yet written
under ``root`` is read from ``base``, and the first write of a table copies
what it keeps from there.  That lets a job run against a delivered snapshot
without touching it.

Writes never read the table they replace in the same plan: the new content
is first written as Parquet under the shared checkpoint folder and read
back, which cuts the lineage to the old files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingwatch import schemas
from ratingwatch.session import new_work_dir
from ratingwatch.sources import records

# Storage-only partition columns, added on write and dropped on read.
STORAGE_PARTITIONS: dict[str, list[str]] = {
    "ratings": ["data_split", "load_tag"],
    "ratings_buffer": ["batch_id"],
    "quarantine": ["file_name"],
    "batch_metrics": ["batch_id"],
    "stream_checks": ["epoch"],
    "stream_files": ["file_name"],
}
INITIAL_LOAD_TAG = "initial"
# Spark reads an empty partition value back as null, so empty labels are stored as this control character,
# which folder names spell as below.
EMPTY_LABEL, EMPTY_FOLDER = "\x01", "%01"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order, cast, and add absent ones as nulls."""
    present = set(df.columns)
    return df.select([
        (F.col(f.name).cast(f.dataType) if f.name in present
         else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields])


def _relabelled(df: DataFrame, name: str, old: str, new: str) -> DataFrame:
    """Replace the label ``old`` in the text columns that partition the table."""
    texts = [c for c in STORAGE_PARTITIONS.get(name, []) if df.schema[c].dataType == T.StringType()]
    return df.withColumns({c: F.when(F.col(c) == old, new).otherwise(F.col(c)) for c in texts}) if texts else df


class Store:
    """Parquet tables under ``root``, optionally layered over a read-only ``base``."""

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base.rstrip("/") if base else None

    def _record(self, folder: str, name: str) -> dict:
        """What is current of a table: its folder, its generation and its dropped partitions."""
        start = {"folder": f"{name}.parquet", "generation": 0, "dropped": []}
        return start | (records.latest(self.spark, f"{folder}/_tables/{name}") or {})

    def _set(self, name: str, record: dict) -> None:
        records.add(self.spark, f"{self.root}/_tables/{name}", record)

    def location(self, name: str) -> str:
        """The folder that holds the table's current rows."""
        return f"{self.root}/{self._record(self.root, name)['folder']}"

    def generation(self, name: str) -> int:
        """How often the table has been emptied."""
        return self._record(self.root, name)["generation"]

    def version(self, name: str) -> int:
        """A number that grows whenever the table is replaced or a partition is dropped."""
        return self._record(self.root, name).get("number", 0)

    def _read_at(self, folder: str, name: str) -> DataFrame | None:
        record = self._record(folder, name)
        path = f"{folder}/{record['folder']}"
        if not records.exists(self.spark, path):
            return None
        schema = schemas.schema_of(name)
        parts = STORAGE_PARTITIONS.get(name, [])
        read_schema = T.StructType(schema.fields + [T.StructField(p, T.StringType()) for p in parts if p not in schema.fieldNames()])
        df = self.spark.read.schema(read_schema).parquet(path)
        if record["dropped"]:
            df = df.filter(~F.coalesce(F.col(parts[0]).isin(record["dropped"]), F.lit(False)))
        # Other tables are read as they are, so that filters on labels reach the scan unchanged.
        if parts and records.exists(self.spark, f"{path}/{parts[0]}={EMPTY_FOLDER}"):
            df = _relabelled(df, name, EMPTY_LABEL, "")
        return conform(df, schema)

    def has(self, name: str) -> bool:
        return records.exists(self.spark, self.location(name))

    def read(self, name: str) -> DataFrame:
        df = self._read_at(self.root, name)
        if df is None and self.base:
            df = self._read_at(self.base, name)
        if df is None:
            raise FileNotFoundError(f"table {name} not found under {self.root}")
        return df

    def exists(self, name: str) -> bool:
        """The table is under ``root`` or, failing that, under ``base``."""
        return self._folder(name) is not None

    def _folder(self, name: str) -> str | None:
        """Where the table is read from, if anywhere."""
        for folder in filter(None, (self.root, self.base)):
            path = f"{folder}/{self._record(folder, name)['folder']}"
            if records.exists(self.spark, path):
                return path
        return None

    def stored_schema(self, name: str) -> T.StructType:
        """The schema as stored, before conforming (for type checks of delivered files)."""
        path = self._folder(name)
        if path is None:
            raise FileNotFoundError(f"table {name} not found under {self.root}")
        return self.spark.read.parquet(path).schema

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` in the checkpoint folder so later writes cannot change it."""
        return self._staged(df)

    def read_or_empty(self, name: str) -> DataFrame:
        try:
            return self.read(name)
        except FileNotFoundError:
            return self.spark.createDataFrame([], schemas.schema_of(name))

    # ---- writes -------------------------------------------------------

    def _prepare(self, name: str, keep: Column | None = None) -> None:
        """Bring a stored table under ``root`` and into its partitioned layout before part of it is written.

        Spark ignores files outside the partition folders once there are
        some, so a table delivered as one file or a plain folder is rewritten
        first, once.  ``keep`` selects the old rows to carry over.
        """
        parts = STORAGE_PARTITIONS.get(name)
        if self.has(name):
            files = self.spark.read.schema(schemas.schema_of(name)).parquet(self.location(name)).inputFiles()
            if not parts or all(f"/{parts[0]}=" in file for file in files):
                return
        elif not self.exists(name):
            return
        old = self.read(name)
        self.replace(name, old if keep is None else old.filter(keep))

    def _staged(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet to a fresh folder under the shared checkpoint root
        and read it back: the result no longer depends on the tables it came from."""
        path = new_work_dir(self.spark, "staged")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _with_storage_columns(self, name: str, df: DataFrame, load_tag: str | None) -> DataFrame:
        df = conform(df, schemas.schema_of(name))
        if name == "ratings":
            df = df.withColumn("load_tag", F.lit(load_tag or INITIAL_LOAD_TAG))
        return _relabelled(df, name, "", EMPTY_LABEL)

    def _writer(self, name: str, df: DataFrame, mode: str, dynamic: bool):
        parts = STORAGE_PARTITIONS.get(name)
        # No repartition by the partition columns: one hot batch would land
        # in a single task.  Each task writes its own files per partition.
        writer = df.write.mode(mode).option(
            "partitionOverwriteMode", "dynamic" if dynamic else "static")
        if parts:
            writer = writer.partitionBy(*parts)
        return writer

    def replace(self, name: str, df: DataFrame, load_tag: str | None = None, staged: bool = False) -> None:
        """Replace the whole table with ``df``, staged first unless ``staged`` says that it doesn't read the table."""
        rows = self._with_storage_columns(name, df, load_tag)
        if not staged:
            rows = self._staged(rows)
        self._switch(name, rows)

    def _switch(self, name: str, rows: DataFrame, emptied: bool = False) -> None:
        """Write a new folder for the table, then make it the current one."""
        record = self._record(self.root, name)
        folder = f"{name}-{uuid.uuid4().hex[:12]}.parquet"
        self._writer(name, rows, "errorifexists", dynamic=False).parquet(f"{self.root}/{folder}")
        self._set(name, record | {"folder": folder, "dropped": [], "generation": record["generation"] + emptied})

    def append(self, name: str, df: DataFrame, load_tag: str | None = None,
               staged: bool = False) -> None:
        """Append rows; a table only in ``base`` is first copied under ``root``.

        ``staged`` says that ``df`` is already materialised and independent of
        the table, so it is written without another checkpoint.
        """
        self._prepare(name)
        if self._record(self.root, name)["dropped"]:
            # Rows added to a dropped partition would bring its old ones back.
            self.replace(name, self.read(name))
        rows = self._with_storage_columns(name, df, load_tag)
        if not staged:
            rows = self._staged(rows)
        self._writer(name, rows, "append", dynamic=False).parquet(self.location(name))

    def replace_partitions(self, name: str, df: DataFrame, keep: Column | None = None,
                           load_tag: str | None = None, staged: bool = False) -> None:
        """Replace only the partitions that ``df`` holds rows for.

        ``keep`` selects the old rows that survive when the table still has
        to be copied from ``base`` (it must drop the replaced partitions).
        """
        self._prepare(name, keep)
        rows = self._with_storage_columns(name, df, load_tag)
        if not staged:
            rows = self._staged(rows)
        self._writer(name, rows, "overwrite", dynamic=True).parquet(self.location(name))
        record = self._record(self.root, name)
        if record["dropped"]:
            part = STORAGE_PARTITIONS[name][0]
            back = {row[0] for row in rows.filter(F.col(part).isin(record["dropped"])).select(part).distinct().collect()}
            if back:
                self._set(name, record | {"dropped": [p for p in record["dropped"] if p not in back]})

    def drop_partition(self, name: str, label: str) -> None:
        """Drop a partition by its label, at once and without rewriting the others."""
        self._prepare(name, ~F.coalesce(F.col(STORAGE_PARTITIONS[name][0]) == label, F.lit(False)))
        record, label = self._record(self.root, name), label or EMPTY_LABEL
        if label not in record["dropped"]:
            self._set(name, record | {"dropped": [*record["dropped"], label]})

    def clear(self, name: str) -> None:
        """Empty the table, keeping its schema."""
        empty = self.spark.createDataFrame([], schemas.schema_of(name))
        self._switch(name, self._with_storage_columns(name, empty, None), emptied=True)
