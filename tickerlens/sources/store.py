"""Where jobs keep their tables, and how they publish them.

Work folders live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``). A session without one gets a folder under its
warehouse directory, which is shared storage on a cluster.

File-system calls go through Hadoop's FileSystem API, so they work the same
on HDFS, object stores and local disk. Publishing a new version is a rename
of a completed folder: readers see the old version or the new one, never a
half-written one.
"""

from __future__ import annotations

import uuid

from pyspark.errors import UnsupportedOperationException
from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_tickerlens_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job."""
    return f"{work_root(spark)}/tickerlens/{job}/{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not publish {src} as {dst}")


def staging_dir(root: str) -> str:
    return f"{root}/_staging-{uuid.uuid4().hex}"


def delete_made(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def join_files(spark: SparkSession, folder: str, target: str) -> None:
    """Join the part files of a folder, in the order of their names, to one file.

    File systems that can do so join them by their blocks alone; elsewhere
    their bytes are copied through a small buffer.
    """
    jvm = spark.sparkContext._jvm
    fs, out = _fs(spark, target)
    fs.mkdirs(out.getParent())
    parts = [_fs(spark, f"{folder}/{name}")[1] for name in list_children(spark, folder) if name.startswith("part-")]
    array = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(parts) - 1)
    for i, part in enumerate(parts[1:]):
        array[i] = part
    try:
        if len(parts) > 1:
            fs.concat(parts[0], array)
    except UnsupportedOperationException:
        stream = fs.create(out, False)
        for part in parts:
            source = fs.open(part)
            jvm.org.apache.hadoop.io.IOUtils.copyBytes(source, stream, 1 << 16, False)
            source.close()
        stream.close()
        return
    rename(spark, f"{folder}/{parts[0].getName()}", target)


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a file to a place where an earlier one may be, which it replaces at once."""
    jvm = spark.sparkContext._jvm
    fs, s = _fs(spark, source)
    _, t = _fs(spark, target)
    fs.mkdirs(t.getParent())
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(s), fs.makeQualified(t), overwrite)


VERSION_PREFIX = "v="


def versions(spark: SparkSession, root: str) -> list[int]:
    """Published version numbers under a folder, oldest first."""
    out = []
    for name in list_children(spark, root):
        if name.startswith(VERSION_PREFIX) and name[len(VERSION_PREFIX):].isdigit():
            out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def version_dir(root: str, v: int) -> str:
    return f"{root}/{VERSION_PREFIX}{v:012d}"


def latest_version_dir(spark: SparkSession, root: str) -> str | None:
    vs = versions(spark, root)
    return version_dir(root, vs[-1]) if vs else None


def publish(spark: SparkSession, staged: str, root: str, v: int | None = None) -> str:
    """Make a completely written folder the next (or the given) version under root."""
    if v is None:
        vs = versions(spark, root)
        v = (vs[-1] + 1) if vs else 1
    dst = version_dir(root, v)
    rename(spark, staged, dst)
    return dst
