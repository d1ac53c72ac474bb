"""Where jobs put what they write: logs, tables, quarantines, checkpoints.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir`` (read from the session), one new folder per run, so
executors on every host see it and reruns never collide. Callers can pass an
explicit location instead.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error when none is configured."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("no shared folder: set spark.checkpoint.dir for the session")
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder when it has no folder yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/logbridge/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def stream_glob(path: str) -> str:
    """A glob that matches exactly ``path``, file or folder.

    Spark's file stream source wants a folder or a glob; a table stored as a
    single Parquet file becomes streamable this way.
    """
    path = path.rstrip("/")
    if not path or path[-1] in "*?[]{}\\":
        return path
    return f"{path[:-1]}[{path[-1]}]"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_versions(spark: SparkSession, table_dir: str, kind: str = "v") -> list[int]:
    """Batch numbers of the complete versions (``<kind>=<n>`` with a success marker) of a table folder."""
    p, fs = _fs(spark, table_dir)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(f"{kind}="):
            if fs.exists(st.getPath().suffix("/_SUCCESS")):
                out.append(int(name[len(kind) + 1 :]))
    return sorted(out)


#: Kind of folder that holds everything up to its batch.
BASE = "base"
#: A table that is written batch by batch is folded into one folder every so many batches.
FOLD_EVERY = 32


def recent_versions(spark: SparkSession, table_dir: str, before: int | None = None) -> list[str]:
    """Complete folders that make up a table written batch by batch: the last fold, then the batches since.

    Only batches below ``before`` count. However many batches there were, at most
    about ``FOLD_EVERY`` folders are looked into.
    """
    p, fs = _fs(spark, table_dir)
    names = [s.getPath().getName().split("=") for s in fs.listStatus(p)] if fs.exists(p) else []
    numbers = {kind: sorted((int(n[1]) for n in names if n[0] == kind and (before is None or int(n[1]) < before)), reverse=True) for kind in (BASE, "v")}

    def complete(number: int, kind: str) -> bool:
        return fs.exists(_fs(spark, version_path(table_dir, number, kind) + "/_SUCCESS")[0])

    fold = next((n for n in numbers[BASE] if complete(n, BASE)), None)
    since = [n for n in reversed(numbers["v"]) if (fold is None or n > fold) and complete(n, "v")]
    folds = [] if fold is None else [version_path(table_dir, fold, BASE)]
    return folds + [version_path(table_dir, n) for n in since]


def version_path(table_dir: str, batch_id: int, kind: str = "v") -> str:
    return f"{table_dir}/{kind}={batch_id:012d}"
