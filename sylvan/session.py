"""Make the package importable by Python workers.

Operators that run pandas code on executors call ``ship_package`` first.  It
zips this package once per SparkContext and registers the archive with
``addPyFile``, which distributes it to every executor, so jobs work even when
the package is not installed on the cluster's Python workers.
"""

from __future__ import annotations

import os
import tempfile
import threading
import zipfile

from pyspark.sql import SparkSession

_lock = threading.Lock()
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    key = sc.applicationId
    with _lock:
        if key in _shipped:
            return
        root = os.path.dirname(os.path.abspath(__file__))
        staging = tempfile.mkdtemp(prefix="sylvan-pyfiles-")
        archive = os.path.join(staging, "sylvan.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(root):
                for name in files:
                    if name.endswith(".py"):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(root)))
        sc.addPyFile(archive)
        _shipped.add(key)
