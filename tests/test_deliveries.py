"""New deliveries added to the stored source tables."""

import pytest

from starmart.model import SOURCE
from starmart.plans.deliveries import take_in_delivery
from starmart.plans.reference_sql import reference_sql
from starmart.sources.store import TableStore
from table_rows import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_delivery_is_checked_and_added_once(spark, request, tmp_path, folder):
    source, target = request.getfixturevalue(folder), str(tmp_path / "source")
    store = TableStore(spark, target, {})

    def stored():
        return {t: spark.read.parquet(*store.parts()[t]).count() for t in (*SOURCE, "_quarantine")}

    first = take_in_delivery(spark, source, target)
    assert_same_rows(first, duck(source).execute(reference_sql("take_in_delivery")).fetchall())
    after = stored()
    again = take_in_delivery(spark, source, target)
    assert again.where("accepted").count() == 0
    assert again.count() == first.count()
    assert {t: n for t, n in stored().items() if t != "_quarantine"} == {t: n for t, n in after.items() if t != "_quarantine"}
