"""Path listing and completion markers for any file system that Spark can access.

The library never deletes or overwrites a folder. Results are written to a new folder that is used only once it
is marked complete, so readers never see partial output and a failed job leaves existing data intact.
"""

from pyspark.sql import SparkSession

COMPLETION_MARKER = "_COMPLETE"


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern. A literal path matches itself if it exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def first_data_file(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of one non-hidden file at or under the pattern's first match, without a full listing."""
    for match in glob_paths(spark, pattern)[:1]:
        fs, hadoop_path = _resolve_hadoop_path(spark, match)
        file_iterator = fs.listFiles(hadoop_path, True)
        while file_iterator.hasNext():
            name = file_iterator.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return name
    return None


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves the same way on every machine."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Publish a folder by writing its completion marker."""
    write_text(spark, f"{folder}/{COMPLETION_MARKER}", "")


def list_complete_folders(spark: SparkSession, parent: str) -> list[str]:
    """List the direct subfolders of ``parent`` that are marked complete, sorted by name."""
    return [
        path.removesuffix(f"/{COMPLETION_MARKER}")
        for path in glob_paths(spark, f"{parent}/*/{COMPLETION_MARKER}")
    ]


def _resolve_hadoop_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path
