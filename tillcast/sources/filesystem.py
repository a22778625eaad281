"""Path utilities built on the Hadoop FileSystem API, so they support any URI Spark can read."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace


def join(base_path: str, *parts: str) -> str:
    """Join path parts with slashes, preserving a scheme such as `s3a://`."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and fully qualified `Path` for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match the glob pattern, sorted by name."""
    fs, hadoop_path = resolve_path(spark, pattern)
    # Fetch the paths as one string, since a Py4J call per path would take longer than the listing.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.globStatus(hadoop_path)
    )
    joined = paths and spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return sorted(joined.split("\0")) if joined else []


def input_files(df: DataFrame) -> DataFrame:
    """Return the input file paths of `df` as a single column, without collecting them to Python."""
    spark = df.sparkSession
    paths = spark._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toSeq()
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    paths_df = DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    )
    return paths_df.select(regexp_replace("value", r"^(\w+):///", "$1:/"))


def hidden_files(spark: SparkSession, pattern: str) -> list[str]:
    """List files at or directly under the pattern that Spark ignores for a `_` or `.` prefix.

    Spark's own `_SUCCESS` markers are excluded.
    """
    paths = glob(spark, pattern) + glob(spark, join(pattern, "[_.]*"))
    names = {path: path.rpartition("/")[2] for path in paths}
    hidden = [
        path for path, name in names.items() if name[:1] in "_." and name != "_SUCCESS"
    ]
    return [path for path in hidden if _is_file(spark, path)]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    fs, source_path = resolve_path(spark, source)
    _, target_path = resolve_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}.")


def _is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()
