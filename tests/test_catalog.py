"""Header labels of every table column and free SQL over the registered tables."""

import os

from auditlens import jobs
from auditlens.schemas import SCHEMAS


def test_display_labels(spark, data_root):
    rows = {(r.table_name, r.column_name): r.label for r in jobs.display_labels(spark, os.path.join(data_root, "odd")).collect()}
    assert len(rows) == sum(len(s.fields) for s in SCHEMAS.values())
    assert rows[("query_audit", "time_of_exec")] == "Time Of Exec"
    assert rows[("query_audit", "query_sql")] == "Query Sql"
    assert rows[("api_calls", "url")] == "Url"
    assert rows[("slow_log", "rows_examined")] == "Rows Examined"


def test_sql_query_with_parameters(spark, data_root):
    folder = os.path.join(data_root, "odd")
    df = jobs.sql_query(spark, folder, "SELECT count(*) AS n FROM api_calls WHERE method = 'GET'")
    assert df.columns == ["n"] and df.first().n > 0
