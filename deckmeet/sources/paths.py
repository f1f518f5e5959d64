"""Path utilities that use the Hadoop FileSystem API to support local, HDFS and object store paths."""

from typing import Any

from pyspark.sql import SparkSession


def get_file_system(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return a fully qualified URI that ``pyarrow.fs`` resolves to the same directory as Spark."""
    fs, hadoop_path = get_file_system(spark, folder)
    return (
        fs.makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = get_file_system(spark, path)
    return fs.exists(hadoop_path)


def require_path_exists(spark: SparkSession, path: str, description: str) -> None:
    """Raise ``FileNotFoundError`` if a path or glob pattern has no matches."""
    fs, hadoop_path = get_file_system(spark, path)
    if not fs.globStatus(hadoop_path):
        raise FileNotFoundError(f"{description} not found: {path}")


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = get_file_system(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_folder_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = get_file_system(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()
