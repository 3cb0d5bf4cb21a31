"""JDBC helpers that need no database: partition predicates and column types."""

from shopstar.sources.jdbc import _spark_types, hash_bucket_predicates


def test_predicates_cover_each_bucket_once():
    preds = hash_bucket_predicates("LENGTH(sku_id)", 4)
    assert preds == [f"MOD(LENGTH(sku_id), 4) = {b}" for b in range(4)]


def test_ddl_maps_to_spark_types():
    ddl = "order_id varchar(20), quantity SMALLINT, order_date date, sales int, promotion float"
    assert _spark_types(ddl) == ["order_id string", "quantity smallint", "order_date date", "sales int",
                                 "promotion double"]
