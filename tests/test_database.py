"""JDBC append by column name, against an in-memory database inside the test's own JVM."""

from __future__ import annotations

import uuid

from tablekit.quality.constraints import PRODUCTS, typed
from tablekit.sinks.database import write_jdbc


def test_append_validated_rows_by_name(spark):
    url = f"jdbc:derby:memory:tk{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    text = spark.createDataFrame([("1", " 07", "lamp"), ("2", "12", "desk")], "product_id string, product_code string, product_description string")
    rows = typed(text, PRODUCTS).select("product_description", "product_id", "product_code")
    write_jdbc(rows, url, "products", columns=["product_id", "product_code", "product_description"],
               partitions=2, properties=props)
    write_jdbc(rows.where("product_id = 1"), url, "products", properties=props)
    back = spark.read.format("jdbc").option("url", url).option("dbtable", "products").options(**props).load()
    assert sorted(tuple(r) for r in back.collect()) == [(1, 7, "lamp"), (1, 7, "lamp"), (2, 12, "desk")]
