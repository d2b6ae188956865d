"""Raw quotes survive a write and read in every supported format."""

import pytest

from tickframe.session import work_dir
from tickframe.sources import quotes, store


@pytest.mark.parametrize("fmt", quotes.FORMATS)
def test_quote_round_trip(spark, small_store, fmt):
    raw = store.read_table(spark, small_store, "raw_quotes")
    path = f"{work_dir(spark, 'quotes-' + fmt)}/q"
    quotes.write_quotes(raw, path, fmt)
    back = quotes.read_quotes(spark, path, fmt)
    assert back.schema == raw.schema
    a, b = back.groupBy(*raw.columns).count(), raw.groupBy(*raw.columns).count()
    assert a.subtract(b).count() == 0 and b.subtract(a).count() == 0


def test_new_store_has_the_seven_tables_with_comments(spark):
    from tickframe import schemas
    target = work_dir(spark, "new-store")
    store.create_store(spark, target)
    for name in schemas.STORE_TABLES:
        df = store.read_table(spark, target, name)
        assert df.count() == 0
        assert [f.name for f in df.schema.fields][:len(schemas.TABLES[name].fields)] == \
            schemas.TABLES[name].fieldNames()
    raw = spark.read.parquet(store.table_path(target, "pairs"))
    assert all(f.metadata.get("comment") for f in raw.schema.fields)
