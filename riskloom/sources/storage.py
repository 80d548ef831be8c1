"""Read and write small text files and list directories on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write text to a new file, raising an error if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def list_committed_folders(
    spark: SparkSession, parent: str, marker: str = "_SUCCESS"
) -> list[str]:
    """List the direct subfolders of ``parent`` that contain a ``marker`` file, sorted by name."""
    fs, marker_glob = _get_filesystem_and_path(spark, f"{parent}/*/{marker}")
    statuses = fs.globStatus(marker_glob) or []
    return sorted(status.getPath().getParent().toString() for status in statuses)


def list_file_metadata(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """List the path, size and modification time of each file at or under ``path``.

    Return an empty list if ``path`` does not exist.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listFiles(hadoop_path, True)
    metadata = []
    while statuses.hasNext():
        status = statuses.next()
        metadata.append(
            (status.getPath().toString(), status.getLen(), status.getModificationTime())
        )
    return sorted(metadata)
