"""A plain local session, without any Spark settings of its own, must run jobs that write working tables."""

import os
import subprocess
import sys
from pathlib import Path

JOB = """
import sys
from pyspark.sql import SparkSession
from payables.plans.catalog import supplier_entity_groups
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
assert spark.conf.get("spark.checkpoint.dir", None) is None
assert supplier_entity_groups(spark, sys.argv[1]).count() > 0
"""


def test_working_tables_need_no_settings(data_root, tmp_path):
    root = str(Path(__file__).parents[1])
    settings = {k: v for k, v in os.environ.items() if k not in ("PYSPARK_SUBMIT_ARGS", "SPARK_CONF_DIR")}
    settings |= {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])}
    done = subprocess.run([sys.executable, "-c", JOB, f"{data_root}/sf0.001"], env=settings, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
