"""Where jobs keep what they write: models, saved tables, stream checkpoints.

Everything goes under the cluster's shared checkpoint folder, the session
setting ``spark.checkpoint.dir``. Only a local-mode session without that setting
gets a fresh folder of its own, so tests and one-machine runs work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if it is missing."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_KEY} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.conf.set(CHECKPOINT_KEY, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialize a reused intermediate result to the reliable checkpoint folder.

    A lost executor then re-reads the saved files instead of recomputing the
    whole plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ensure_package_on_workers(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session.

    An installed package (in site-packages) is left alone. A source checkout is
    zipped once per application into the checkpoint folder and added with
    ``addPyFile`` when that folder is on a file system this process can write
    directly. With a remote checkpoint folder (a cluster) nothing is shipped:
    install the package on the executors or pass it with ``--py-files``.
    """
    import os
    import zipfile

    import review_insights

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(review_insights.__file__))
    if "site-packages" in package_dir or "dist-packages" in package_dir:
        _SHIPPED.add(app)
        return
    root = checkpoint_root(spark)
    local_root = root[len("file:") :] if root.startswith("file:") else root
    if "://" in local_root:
        # A remote checkpoint folder means a cluster: the package is expected to
        # be installed on the executors (or passed with --py-files).
        _SHIPPED.add(app)
        return
    os.makedirs(local_root, exist_ok=True)
    target = os.path.join(local_root, f"review_insights-{app}-{uuid.uuid4().hex[:8]}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        base = os.path.dirname(package_dir)
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, base))
    sc.addPyFile(target)
    _SHIPPED.add(app)
