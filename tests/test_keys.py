"""Keys and links found in small tables whose keys are known."""

from support import data_dir
from tarmac.operators import keys
from tarmac.plans import lake


def test_keys_of_one_and_two_columns(spark):
    rows = [(i, i % 50, i // 50, i if i else None, "x") for i in range(1000)]
    df = spark.createDataFrame(rows, "id long, a long, b long, holes long, same string")
    assert keys.find_key(df.unionByName(df.limit(9))) == ["id"]  # copies of a row don't matter
    assert sorted(keys.find_key(df.drop("id", "holes"))) == ["a", "b"]
    assert keys.find_key(df.select("a", "same", "holes")) == [] == keys.find_key(df.filter("false"))


def test_links_count_orphans_and_unused_keys(spark):
    parent = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, None), (4, "A")], "k int, t string")
    child = spark.createDataFrame([(1, 1, "a"), (2, 1, "a"), (2, 1, "a"), (3, 9, "a"), (4, None, "a"), (5, 2, "b "), (6, 4, "A")], "id int, k int, t string")
    got = keys.audit_link(child, parent, {"k": "k", "t": "t"}).first().asDict()
    assert got == {"row_count": 6, "unlinked_rows": 1, "orphan_rows": 2, "unused_keys": 1, "max_rows_per_key": 2}


def test_source_tables_have_their_known_keys(spark):
    got = {r["table_name"]: r["key_columns"] for r in lake.table_keys(spark, data_dir("sf0.001")).collect()}
    assert len(got) == 12
    assert all(got[t] == "id" for t in ("app_users", "bookings", "payments", "airline_pax")) and got["crew_leaves"] == "leave_id"
