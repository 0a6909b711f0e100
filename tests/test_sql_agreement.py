"""Every query that plain SQL can state returns what its reference SQL returns.

The SQL runs in DuckDB over the same Parquet files, registered as views under
the table names. Both the small scale and the odd tables (nulls, repeated rows,
repeated keys) are checked.
"""

from __future__ import annotations

import pytest

from compare import compare, duckdb_result
from loanlens import jobs
from loanlens.oracles import ORACLE_SQL, RESULT_KEYS


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    got = getattr(jobs, name)(spark, data_dir).toPandas()
    want = duckdb_result(ORACLE_SQL[name], data_dir)
    problems = compare(got, want, RESULT_KEYS.get(name, ()), rel=1e-6, abs_=1e-6)
    assert not problems, "\n".join(problems)
