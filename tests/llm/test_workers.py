"""Tasks run on executors that have no copy of the library."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import loanlens

SCRIPT = """
import os, sys
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", os.path.join(os.getcwd(), "shared")).getOrCreate())
def find(batches):
    import importlib.util, pyarrow as pa
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([importlib.util.find_spec("loanlens") is None])], ["absent"])
assert spark.range(1).mapInArrow(find, "absent boolean").first()[0], "workers see the library"
sys.path.insert(0, sys.argv[1])  # for this process alone
from loanlens.llm import license_scan, packing, token_alignment
docs = spark.createDataFrame([(i, "seven short words under the MIT License") for i in range(3000)], "doc_id long, text string")
pieces = packing.packed_documents(docs)
tokens, sequences = pieces.selectExpr("sum(length)", "count(distinct sequence_id)").first()
assert tokens / (2048 * sequences) > 0.95, (tokens, sequences)
docs.limit(5).write.parquet("documents.parquet")
assert token_alignment.document_alignment(spark, os.getcwd()).count() == 5
assert license_scan.document_licenses(spark, os.getcwd()).where("labels = 'mit'").count() == 5
"""


def test_tasks_need_no_copy_of_the_library(tmp_path):
    folder = str(Path(loanlens.__file__).parents[1])
    env = {name: value for name, value in os.environ.items() if not name.startswith(("SPARK_", "PYSPARK_"))}
    env["PYTHONPATH"] = os.pathsep.join(
        path for path in env.get("PYTHONPATH", "").split(os.pathsep) if path and os.path.abspath(path) != folder)
    done = subprocess.run([sys.executable, "-c", SCRIPT, folder], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-3000:]
