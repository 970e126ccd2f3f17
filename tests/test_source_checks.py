"""Source validation, change capture and current-row jobs against their reference SQL."""

import pandas as pd
import pytest

from table_rows import assert_same_rows, duck
from starmart.plans import ingest, source_checks
from starmart.plans.reference_sql import reference_sql

JOBS = {
    "ingest_source": ingest.ingest_source,
    "validate_source": ingest.validate_source,
    "quarantine_bad_rows": ingest.quarantine_bad_rows,
    "check_not_null": source_checks.check_not_null,
    "check_primary_key": source_checks.check_primary_key,
    "check_foreign_key": source_checks.check_foreign_key,
    "check_self_reference": source_checks.check_self_reference,
    "check_ranges": source_checks.check_ranges,
    "check_date_order": source_checks.check_date_order,
    "changed_orders": source_checks.changed_orders,
    "changed_customers": source_checks.changed_customers,
    "scan_source": source_checks.scan_source,
    "upsert_current_rows": source_checks.upsert_current_rows,
    "current_order_lines": source_checks.current_order_lines,
    "text_variants": source_checks.text_variants,
    "delivery_summary": source_checks.delivery_summary,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_job_matches_reference(spark, request, folder, name):
    source = request.getfixturevalue(folder)
    got = JOBS[name](spark, source)
    want = duck(source).execute(reference_sql(name)).fetchall()
    assert_same_rows(got, want)


def test_profile_matches_pandas(spark, odd):
    got = {
        (r.table_name, r.column_name): (r.rows, r.nulls, r.distinct_values)
        for r in source_checks.profile_source_tables(spark, odd).collect()
    }
    con = duck(odd)
    for table in ["src_customer", "src_order_details", "src_product", "src_personnel"]:
        pdf = con.execute(f"SELECT * FROM {table}").df()
        for c in pdf.columns:
            s = pdf[c]
            want = (len(s), int(s.isna().sum()), int(s.dropna().nunique()))
            assert got[(table, c)] == want, (table, c)
    assert len({t for t, _ in got}) == 8
