"""Files that tasks write and read by range in a store that all executors share."""

from __future__ import annotations

import uuid

from pyarrow import NativeFile, fs
from pyspark.sql import DataFrame, SparkSession

from limes.session import checkpoint_dir


def new_folder(spark: SparkSession, kind: str) -> str:
    """The address of a new folder for files of one run, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{kind}-{uuid.uuid4().hex}"


def open_store(address: str) -> tuple[fs.FileSystem, str]:
    """The file system (local, S3, GCS, HDFS, ...) and path that an address names."""
    return fs.FileSystem.from_uri(address.replace("s3a://", "s3://", 1))


def create_file(folder: str, name: str) -> tuple[NativeFile, str]:
    """A new file for writing and its address. The name has a random part, so a
    repeated task never touches the file of an earlier attempt."""
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}-{name}"
    return store.open_output_stream(f"{path}/{name}"), f"{folder}/{name}"


def one_task_each(files: DataFrame, order: str) -> DataFrame:
    """The rows of a written list of files, dealt so that each file is read by a task of its own."""
    return files.repartitionByRange(max(1, files.count()), order)
