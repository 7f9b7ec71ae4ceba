"""Resolve paths through Spark's Hadoop filesystem, and access the same locations from Python tasks with Arrow."""

from __future__ import annotations

import re
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_filesystem(spark, path)
    return filesystem.exists(hadoop_path)


def glob_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the paths under the directory that match a glob pattern."""
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", directory)
    filesystem, hadoop_path = _resolve_hadoop_filesystem(
        spark, f"{escaped_dir}/{pattern}"
    )
    return [
        entry.getPath().toString() for entry in filesystem.globStatus(hadoop_path) or []
    ]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified location that Spark resolves `path` to, including its scheme."""
    filesystem, hadoop_path = _resolve_hadoop_filesystem(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def resolve_arrow_filesystem(location: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow filesystem for a location from `qualify_path`, and the path within it."""
    return arrow_fs.FileSystem.from_uri(
        quote(re.sub(r"\As3[an]:", "s3:", location), safe="/:@")
    )


def _resolve_hadoop_filesystem(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
