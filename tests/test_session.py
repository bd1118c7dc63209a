"""The work folder of a session that Spark's defaults tell nothing about."""

import os
import subprocess
import sys

SCRIPT = """
import sys
from candela.plans import series
from candela.session import local_session, work_dir
from tests.synthetic import bar_rows, write_root

spark = local_session(cores="2", shuffle_partitions=2)
assert spark.conf.get("spark.checkpoint.dir", None) is None
root = write_root(spark, {"daily_bars": bar_rows("AAA", 60, seed=1)})
assert series.all_indicators(spark, root).count() == 60
assert work_dir(spark) == work_dir(spark)
"""


def test_jobs_write_without_any_configuration(tmp_path):
    top = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join([top, os.environ.get("PYTHONPATH", "")])}
    done = subprocess.run([sys.executable, "-c", SCRIPT], env=env, cwd=top, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
