"""Every report with a plain SQL statement returns exactly the statement's
rows and column names (DuckDB runs the SQL) on the sf0.01 sample tables and
on the small tables full of NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from gymledger.plans import reports
from gymledger.statements import statements
from tests.compare import assert_same, duck

CHECKED = sorted(n for n in statements() if callable(getattr(reports, n, None)))


def test_every_statement_has_a_report():
    helpers = {"charge_lines", "replayed_changes", "valid_slots"}
    assert set(statements()) - set(CHECKED) <= helpers


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_report_matches_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    sql = statements()[name]
    df = getattr(reports, name)(spark, root)
    want_cols = [d[0] for d in duck(root).execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert_same(df, root, sql, columns=want_cols)
