"""The work area: taken from the session's checkpoint setting, or a local folder when unset."""

import os
import subprocess
import sys
import tempfile

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = """
from pyspark.sql import SparkSession
from ledgerlens.session import checkpoint, work_area
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
first = work_area(spark)
assert work_area(spark) == first and os.path.isdir(first)
assert checkpoint(spark.range(5)).count() == 5
print("WORK_AREA", first)
spark.stop()
"""


def test_work_area_without_a_checkpoint_setting():
    env = dict(os.environ, SPARK_CONF_DIR=tempfile.mkdtemp(prefix="ledgerlens-noconf-"))
    done = subprocess.run([sys.executable, "-c", "import os\n" + SCRIPT], cwd=REPO, env=env,
                          capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "WORK_AREA" in done.stdout


def test_work_area_follows_the_checkpoint_setting(spark):
    from ledgerlens.session import run_folder, work_area
    area = work_area(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert area == configured.rstrip("/")
    assert work_area(spark) == area
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first != second and first.startswith(area + "/job-")
