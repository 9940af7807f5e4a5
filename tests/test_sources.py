import hashlib
import os
import zipfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from emporium.operators import cleaning
from emporium.operators.contracts import CONTRACTS
from emporium.plans import catalog
from emporium.sources import files
from tests.conftest import data_root


def test_lineage_numbers_follow_stored_order(spark):
    root = os.path.join(data_root(), "odd")
    got = catalog.add_source_lineage(spark, root).select("order_id", "_source_row_number").collect()
    stored = pq.read_table(os.path.join(root, "mkt_orders.parquet"), columns=["order_id"]).column(0).to_pylist()
    by_id = {r.order_id: r._source_row_number for r in got}
    assert sorted(by_id.values()) == list(range(1, len(stored) + 1))
    assert [by_id[o] for o in stored] == list(range(1, len(stored) + 1))


def test_lineage_across_several_files(spark, tmp_path):
    root = os.path.join(data_root(), "sf0.001")
    out = str(tmp_path / "orders")
    spark.read.parquet(f"{root}/mkt_orders.parquet").repartition(3).write.parquet(out)
    from emporium.sources.lineage import add_lineage
    import datetime as dt

    df = add_lineage(spark.read.parquet(out), "mkt_orders", "b1", dt.datetime(2024, 1, 1))
    nums = sorted(r[0] for r in df.select("_source_row_number").collect())
    assert nums == list(range(1, len(nums) + 1))


def test_fingerprints_match_hashlib(spark):
    root = os.path.join(data_root(), "sf0.001")
    rows = catalog.fingerprint_source_files(spark, root).collect()
    assert len(rows) == 9
    for r in rows:
        with open(os.path.join(root, r.file_name), "rb") as f:
            data = f.read()
        assert r.sha256 == hashlib.sha256(data).hexdigest()
        assert r.bytes == len(data) and r.changed is False


def test_changed_file_is_flagged(spark, tmp_path):
    p = tmp_path / "t"
    p.mkdir()
    (p / "a.csv").write_text("x\n1\n")
    listed = files.list_files(spark, {"t": str(p)})
    before = files.hash_files(listed).collect()
    (p / "a.csv").write_text("x\n2\n")
    after = files.hash_files(listed)
    res = files.compare_fingerprints(spark.createDataFrame(before), after).collect()
    assert res[0].changed is True


def test_feed_files_csv_zip_and_aliases(spark, tmp_path):
    # Made-up feed rows for the test: alias headers, currency signs, thousands commas, cp1252 text.
    d = tmp_path / "feeds"
    d.mkdir()
    (d / "a.csv").write_bytes("ASIN,Title,Main Category,Discounted Price,Rating,Rating Count\nB1,Café Mug,Home,\"₹1,099\",4.2,\"1,250\"\n".encode("utf-8"))
    (d / "b.csv").write_bytes("sku,name,category,price,review_score,num_reviews\nS2,Crème Jar,Skincare,12.5,4.0,3\n".encode("cp1252"))
    with zipfile.ZipFile(d / "c.zip", "w") as z:
        z.writestr("inner.csv", "id,product,breadcrumbs,unit_price,average_rating,ratings_count\nZ3,Lamp,Home,20,3.5,7\n")
    raw = files.read_feed_files(spark, str(d))
    mapped = cleaning.parse_numbers(cleaning.resolve_feed_records(raw), ["price", "rating", "review_count"])
    got = {r.file.rsplit("/", 1)[-1]: r for r in mapped.collect()}
    a, b, c = got["a.csv"], got["b.csv"], got["c.zip"]
    assert (a.product_id, a.price, a.review_count) == ("B1", 1099.0, 1250.0)
    assert b.product_name == "Crème Jar" and b.rating == 4.0
    assert (c.product_id, c.category, c.price) == ("Z3", "Home", 20.0)
    wide = files.records_to_columns(raw, files.feed_headers(raw))
    one = cleaning.resolve_columns(wide.where(wide.file.endswith("a.csv")).drop("id", "sku", "product", "name"))
    assert one.collect()[0].product_id == "B1"


def test_clean_feed_rejects_and_keeps_first_valid(spark):
    # Made-up feed rows: blank id, bad rating, duplicate id, spaces and a tab to trim.
    rows = [
        (1, " P1 ", "Mug", "Home", 10.0, 4.0, 3.0),
        (2, "", "Cup", "Home", 10.0, 4.0, 3.0),
        (3, "P2", "Pan", "Home", 10.0, 6.0, 3.0),
        (4, "P1", "Mug again", "Home", 11.0, 4.0, 3.0),
        (5, "P3", "\tBowl\n", "Home", 2.675, 4.0, 1.0),
    ]
    df = spark.createDataFrame(rows, "pos int, product_id string, product_name string, category string, price double, rating double, review_count double")
    acc, rej = cleaning.clean_feed(df, "pos")
    got = {r.product_id: r for r in acc.collect()}
    assert set(got) == {"P1", "P3"} and got["P1"].product_name == "Mug" and got["P3"].product_name == "Bowl"
    assert {r.rejected_rows for r in got.values()} == {3}
    assert sorted(r.reject_reason for r in rej.collect()) == ["blank_id", "duplicate_id", "rating_out_of_range"]


def test_overlay_replaces_first_rows_by_position(spark):
    base = spark.createDataFrame(
        [(i, f"B{i}", "name", "Skincare", 100.0, 4.0, 1, 5, "synthetic") for i in range(10)],
        "pos int, product_id string, product_name string, category string, price double, rating double, review_count int, sold_count int, data_source_type string",
    )
    feed = spark.createDataFrame([(0, "F0", "feed0", "Makeup", 9.0, 3.0, 2), (1, "F1", "feed1", "Makeup", 8.0, 3.0, 2)],
                                 "pos int, product_id string, product_name string, category string, price double, rating double, review_count int")
    from pyspark.sql import functions as F

    out = cleaning.overlay_catalog(base, feed, [F.col("pos")], [F.col("pos")]).orderBy("pos").collect()
    assert len(out) == 10
    assert [r.product_id for r in out[:3]] == ["F0", "F1", "B2"]
    assert out[0].sold_count == 5 and out[0].data_source_type == "external_feed"

def test_csv_columns_are_found_by_name(spark, tmp_path):
    p = tmp_path / "t.csv"
    p.write_bytes("﻿extra,n,name\nx,1,a\ny,2,b\n".encode("utf-8"))
    got = files.read_typed_csv(spark, str(p), StructType.fromDDL("name string, n int"))
    assert [tuple(r) for r in got.orderBy("n").collect()] == [("a", 1), ("b", 2)]
    with pytest.raises(ValueError, match="missing columns other"):
        files.read_typed_csv(spark, str(p), StructType.fromDDL("name string, other int"))


def test_short_feed_rows_are_rejected_one_by_one(spark, tmp_path):
    # Made-up feed rows for the test: the second one lacks its last two fields.
    (tmp_path / "a.csv").write_text("id,name,category,price,rating,review_count\nA,Mug,Home,5,4,2\nB,Jar,Home,5\n")
    mapped = cleaning.resolve_feed_records(files.read_feed_files(spark, str(tmp_path)))
    accepted, rejected = cleaning.clean_feed(mapped, "row_number")
    assert [r.product_id for r in accepted.collect()] == ["A"]
    assert [(r.product_id, r.reject_reason) for r in rejected.collect()] == [("B", "rating_out_of_range")]


def test_drifted_exports_are_matched_by_header(spark, tmp_path):
    """Yearly exports made up for the test: columns move, come and go."""
    contract = CONTRACTS["category_translation"]
    a, b = contract.schema().names
    (tmp_path / "2021.csv").write_text(f"{a},{b}\nbebes,baby\n\"a\nb\",\n", encoding="utf-8")
    (tmp_path / "2022.csv").write_text(f"﻿note,{b},note,{a}\nx,\"to\"\"ys\",y,brinquedos\n", encoding="utf-8")
    (tmp_path / "2023.csv").write_text(f"{a},{b}\n", encoding="utf-8")
    rows = {tuple(r) for r in files.read_drifted_exports(spark, str(tmp_path), contract).collect()}
    assert rows == {("bebes", "baby"), ("a\nb", None), ("brinquedos", 'to"ys')}
    (tmp_path / "2024.csv").write_text(f"{a},other\nbebes,baby\n", encoding="utf-8")
    with pytest.raises(ValueError, match=f"2024.csv: missing columns {b}"):
        files.read_drifted_exports(spark, str(tmp_path), contract)
