"""Folder listings and small JSON records on any Hadoop-compatible file system."""

import hashlib
import json
from collections.abc import Sequence
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# File name prefixes found in complete or partially written Spark output.
_OUTPUT_PREFIXES = ("part-", "_", ".spark-staging")


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, path = resolve(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def size(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of the files and folders matching a path or glob."""
    file_system, path = resolve(spark, pattern)
    matches = file_system.globStatus(path) or []
    return sum(
        file_system.getContentSummary(match.getPath()).getLength() for match in matches
    )


def fingerprint(spark: SparkSession, uris: Sequence[str]) -> str:
    """Hash the files' paths, sizes and modification times for change detection."""
    digest, file_systems = hashlib.sha256(), {}
    for file in sorted(map(unquote, uris)):
        folder = file.rpartition("/")[0]
        if folder not in file_systems:
            file_systems[folder] = resolve(spark, file)[0]
        status = file_systems[folder].getFileStatus(
            spark._jvm.org.apache.hadoop.fs.Path(file)
        )
        digest.update(
            f"{file}\t{status.getLen()}\t{status.getModificationTime()}\n".encode()
        )
    return digest.hexdigest()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def require_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise if a folder contains anything but Spark output, to guard against mistyped paths."""
    unknown = [
        name
        for name in list_names(spark, folder)
        if not name.startswith(_OUTPUT_PREFIXES)
    ]
    if unknown:
        raise FileExistsError(
            f"{folder} is not a job's output: it holds {unknown[0]!r}."
        )


def write_record(
    spark: SparkSession, file: str, record: dict, replace: bool = True
) -> None:
    """Write `record` as one line of JSON. Fail if the file exists and `replace` is False."""
    file_system, path = resolve(spark, file)
    stream = file_system.create(path, replace)
    try:
        stream.write(f"{json.dumps(record)}\n".encode())
    finally:
        stream.close()


def read_record(spark: SparkSession, file: str) -> dict | None:
    """Read a record written by `write_record`, or return None if it is missing or incomplete."""
    file_system, path = resolve(spark, file)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    except Py4JJavaError as error:
        # The local file system uses sidecar checksum files, which a crash can leave out of sync.
        if error.java_exception.getClass().getSimpleName() == "ChecksumException":
            return None
        raise
    finally:
        stream.close()
