"""Making this package importable inside Python workers.

Only the few operators that run Python inside tasks (the implied-volatility
solver and the corpus jobs' array code) need it. On a cluster, ship the
package with ``spark-submit --py-files candela.zip``. A local session with
no such setup gets a zip of the installed package added once per context.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def ensure_package_on_workers(spark: SparkSession) -> None:
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _shipped or not sc.master.startswith("local"):
        return
    package_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    folder = tempfile.mkdtemp(prefix="candela-py-")
    archive = os.path.join(folder, "candela.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for base, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _shipped.add(key)
