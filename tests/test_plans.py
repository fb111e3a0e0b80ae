"""Physical plan properties of the parsing stage."""

from __future__ import annotations

from wikirank.operators import parse as P
from wikirank.sources.records import read_page_records


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_parse_reads_two_columns_without_python_and_combines_map_side(spark, data_dir):
    recs = read_page_records(spark, f"{data_dir}/sf0.001/page_records.parquet")
    plan = _plan(P.link_records(recs))
    assert "ReadSchema: struct<record_id:bigint,xml:string>" in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "partial_first" in plan
    assert plan.count("Exchange hashpartitioning(record_id") == 1
