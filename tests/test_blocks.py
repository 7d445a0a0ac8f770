import pytest

from reelhouse.plans import blocks
from tests.oracle import assert_same_rows, duck

CASES = [
    ("scan_table", blocks.scan_table, blocks.SCAN_TABLE_SQL),
    ("select_columns", blocks.select_columns, blocks.SELECT_COLUMNS_SQL),
    ("rename_columns", blocks.rename_columns, blocks.RENAME_COLUMNS_SQL),
    ("derive_columns", blocks.derive_columns, blocks.DERIVE_COLUMNS_SQL),
    ("join_shared_key", blocks.join_shared_key_address_city, blocks.JOIN_SHARED_KEY_SQL),
    ("join_mapped_key", blocks.join_mapped_key_store_manager, blocks.JOIN_MAPPED_KEY_SQL),
    ("flatten_hierarchy", blocks.flatten_hierarchy_locations, blocks.FLATTEN_HIERARCHY_SQL),
    ("join_natural_key", blocks.join_natural_key_staff_store, blocks.JOIN_NATURAL_KEY_SQL),
    ("star_join", blocks.star_join_rentals, blocks.STAR_JOIN_SQL),
    ("distinct_rows", blocks.distinct_rows_renter, blocks.DISTINCT_ROWS_SQL),
    ("group_count", blocks.group_count_customer_clerk, blocks.GROUP_COUNT_SQL),
    ("full_name", blocks.full_name_customers, blocks.FULL_NAME_SQL),
    ("date_key", blocks.date_key_rentals, blocks.DATE_KEY_SQL),
    ("calendar_date", blocks.calendar_date_rentals, blocks.CALENDAR_DATE_SQL),
    ("date_parts", blocks.date_parts_rentals, blocks.DATE_PARTS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_block_matches_sql(spark, sf0001, name, query, sql):
    assert_same_rows(query(spark, sf0001), duck(sf0001, sql))


def test_rename_ignores_absent_names(spark, sf0001):
    cols = blocks.rename_columns(spark, sf0001).columns
    assert "sk_film" in cols and "ignored" not in cols and "film_id" not in cols
