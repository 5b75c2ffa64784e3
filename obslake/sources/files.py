"""File system utilities for directory listings and marker files on any Hadoop-compatible file system."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and authority."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_subpath(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether the fully qualified `path` is under `folder`, which need not be qualified."""
    return path.startswith(f"{qualify_path(spark, folder).rstrip('/')}/")


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on a locally mounted file system, such as a disk or NFS share."""
    return _resolve(spark, path)[0].getUri().getScheme() == "file"


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    file_system, hadoop_path = _resolve(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    file_system, source = _resolve(spark, path)
    target = _resolve(spark, new_path)[1]
    file_system.mkdirs(target.getParent())
    if not file_system.rename(source, target):
        raise OSError(f"could not rename {path} to {new_path}")


class ManagedFolder:
    """A uniquely named directory owned by this run. The library deletes no other kind of path."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve(spark, self.path)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)
