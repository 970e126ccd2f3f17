"""The business reports against their reference SQL, computed straight from the raw extracts."""

import pytest

from table_rows import assert_same_rows, duck
from starmart.plans import reports
from starmart.plans.reference_sql import reference_sql

REPORTS = [
    "top_products_in_month",
    "turnover_cube",
    "turnover_category_rollup",
    "turnover_cube_for_category",
    "freight_rollup",
    "top_seller_per_category",
    "category_max_as_written",
]


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_report_matches_reference(spark, request, folder, name):
    source = request.getfixturevalue(folder)
    got = getattr(reports, name)(spark, source)
    want = duck(source).execute(reference_sql(name)).fetchall()
    assert_same_rows(got, want)
