"""Directory listing and marker file utilities for any Hadoop-compatible file system."""

import re

from pyspark.sql import SparkSession

# Matches path separators, glob syntax, control and non-ASCII characters, and hidden-file prefixes.
_UNSAFE_IN_FOLDER_NAME = re.compile(r"^[._]|[^A-Za-z0-9 &._+-]")


def encode_folder_name(text: str) -> str:
    """Percent-encode a data value as a single, non-hidden directory name."""
    if not text:
        return "%"
    return _UNSAFE_IN_FOLDER_NAME.sub(
        lambda match: "".join(f"%{byte:02X}" for byte in match.group().encode()), text
    )


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. The path must not already exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not publish {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
