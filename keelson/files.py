"""Small files of state on any storage that Spark can write to."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, a plain path or a URI."""
    storage, where = _at(spark, path)
    return storage.exists(where)


def is_folder(spark: SparkSession, path: str) -> bool:
    storage, where = _at(spark, path)
    return storage.exists(where) and storage.getFileStatus(where).isDirectory()


def version(spark: SparkSession, path: str) -> str:
    """Tells a single file from a later one at the same path; a folder keeps its version as files are added."""
    storage, where = _at(spark, path)
    status = storage.getFileStatus(where)
    return "" if status.isDirectory() else f"{status.getModificationTime()}-{status.getLen()}"


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file; None if there is none."""
    if not exists(spark, path):
        return None
    storage, where = _at(spark, path)
    source = storage.open(where)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes or replaces a small file."""
    storage, where = _at(spark, path)
    out = storage.create(where, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if there is no folder."""
    storage, where = _at(spark, path)
    return [x.getPath().getName() for x in storage.listStatus(where)] if storage.exists(where) else []


def publish(spark: SparkSession, staged: str, final: str) -> bool:
    """Gives a finished folder its final name in one step; False if that name is taken."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    _, source = _at(spark, staged)
    _, target = _at(spark, final)
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.NONE
    storage = hadoop.FileContext.getFileContext(target.toUri(), spark._jsc.hadoopConfiguration()) if target.toUri().getScheme() \
        else hadoop.FileContext.getFileContext(spark._jsc.hadoopConfiguration())
    try:
        storage.rename(source, target, options)
    except Exception:
        if exists(spark, final):
            return False
        raise
    return True
