"""Path helpers: table locations, input fingerprints and the shared work folder."""

from __future__ import annotations

import hashlib
import json
import os
import re
import uuid

from pyspark.sql import SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; jobs keep their durable state there.

    On a cluster this must be a shared file system; it is read from the session and never
    invented here.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their state")
    return d.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``df.checkpoint()`` write under the session's work folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_dir(spark) + "/rdd-checkpoints")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job: ``<work>/<name>/<random id>``."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hp = _fs(spark, path)
    return bool(fs.exists(hp))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file through the Hadoop file system (works on any shared store)."""
    fs, hp = _fs(spark, path)
    out = fs.create(hp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that appears whole or not at all; fails if ``path`` exists already."""
    draft = f"{path}.{uuid.uuid4().hex}"
    write_text(spark, draft, text)
    fs, hp = _fs(spark, draft)
    target = _fs(spark, path)[1]
    if fs.exists(target) or not fs.rename(hp, target):
        raise FileExistsError(path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it doesn't exist."""
    fs, hp = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hp)] if fs.exists(hp) else []


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hp = _fs(spark, path)
    if not fs.exists(hp):
        return None
    stream = fs.open(hp)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def _listed(spark: SparkSession, path: str) -> list[tuple[str, str, str]]:
    """(path, length, modification time) of every file below ``path``; one call to the JVM lists a whole folder."""
    fs, hp = _fs(spark, path)
    listing = spark.sparkContext._jvm.scala.runtime.ScalaRunTime.stringOf(fs.listStatus(hp))
    found = []
    if "FileStatus{" in listing and "FileStatus{path=" not in listing:
        raise RuntimeError(f"can't read the file listing of {path}: {listing[:200]}")
    for name, folder, rest in re.findall(r"FileStatus\{path=(.*?); isDirectory=(true|false);(.*?)\}", listing):
        if folder == "true":
            found += _listed(spark, name)
        else:
            length, modified = (re.search(rf"\b{k}=(\d+)", rest)[1] for k in ("length", "modification_time"))
            found.append((name, length, modified))
    return found


def fingerprint(spark: SparkSession, paths: list[str], params: dict) -> str:
    """Hash of input files (name, length, modification time) and parameters.

    A materialised table is reused only when this matches, so a changed input or setting
    forces a rebuild.
    """
    items = []
    for p in paths:
        items += _listed(spark, p)
    items.sort()
    blob = json.dumps({"files": items, "params": params}, sort_keys=True, default=str)
    return hashlib.sha256(blob.encode()).hexdigest()[:24]


def broadcast_if_small(df, max_rows: int):
    """Broadcast ``df`` only after counting it: at most ``max_rows`` rows, else a plain join.

    Explicit hints skip Spark's own size estimate, so they are given only behind this check;
    above the bound the planner (and AQE at run time) chooses the strategy.
    """
    from pyspark.sql import functions as F
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
