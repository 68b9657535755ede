"""Small numbered records in the file system that holds the tables, each written whole or not at all."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    """The path and its file system, as Spark itself would open them."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    path, files = _file_system(spark, path)
    return files.exists(path)


def latest(spark: SparkSession, folder: str) -> dict | None:
    """The record with the highest number, or None."""
    path, files = _file_system(spark, folder)
    if not files.exists(path):
        return None
    names = [status.getPath().getName() for status in files.listStatus(path)]
    newest = max((int(name) for name in names if name.isdigit()), default=None)
    if newest is None:
        return None
    stream = files.open(_file_system(spark, f"{folder}/{newest}")[0])
    try:
        text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(text) | {"number": newest}


def add(spark: SparkSession, folder: str, record: dict) -> None:
    """Write the record under the number after ``record['number']``; another writer's record there is an error."""
    number = record.get("number", 0) + 1
    target, files = _file_system(spark, f"{folder}/{number}")
    draft = _file_system(spark, f"{folder}/.{uuid.uuid4().hex}")[0]
    stream = files.create(draft)
    stream.write(bytearray(json.dumps({k: v for k, v in record.items() if k != "number"}).encode()))
    stream.close()
    if files.exists(target) or not files.rename(draft, target):
        raise RuntimeError(f"{folder} was changed by another job")
