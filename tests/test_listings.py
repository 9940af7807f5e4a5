"""Listing files against a plain reading of them, file by file and line by line."""

import csv
import datetime as dt
import io
import os
import re
import zipfile
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from emporium.operators import listings
from emporium.operators.cleaning import FIELD_ALIASES
from emporium.plans import listings as plans
from emporium.sources.listing_files import read_listing_files
from tests.conftest import data_root

SCHEMA = "file_id long, file_name string, modified_at timestamp_ntz, price_multiplier decimal(18,2), column_map array<string>, content binary"


def key(header):
    return re.sub("[^a-z0-9]+", "_", header.lower()).strip("_")


def number(text):
    found = re.search(r"[-+]?\d+(\.\d+)?", text.replace(",", ""))
    return float(found[0]) if found else None


def plain(files):
    """Every listing with its verdict, and the files that fail."""
    judged, failed, seen = [], set(), set()
    for f in sorted(files, key=lambda f: f["file_id"]):
        data = f["content"]
        if data[:4] == b"PK\x03\x04":
            archive = zipfile.ZipFile(io.BytesIO(data))
            members = [n for n in archive.namelist() if n.lower().endswith(".csv")]
            if len(members) != 1:
                failed.add(f["file_id"])
                continue
            data = archive.read(members[0])
        try:
            text = data.decode("utf-8-sig")
        except UnicodeDecodeError:
            text = data.decode("cp1252")
        header, *rows = [row for row in csv.reader(io.StringIO(text))] or [[]]
        at = {key(h): i for i, h in enumerate(header)}
        asked = dict(entry.split("=", 1) for entry in f["column_map"] or [])
        place = {}
        for field, names in FIELD_ALIASES.items():
            names = [asked[field]] if asked.get(field) else names
            place[field] = next((at[key(n)] for n in names if key(n) in at), None)
        if None in place.values():
            failed.add(f["file_id"])
            continue
        for n, row in enumerate((r for r in rows if r), 1):
            v = {field: row[i] if i < len(row) else "" for field, i in place.items()}
            ident = v["product_id"].strip()
            price, rating, reviews = (number(v[c]) for c in ("price", "rating", "review_count"))
            reason = None
            if not (ident and v["product_name"].strip() and v["category"].strip()):
                reason = "missing_text"
            elif price is None or price * float(f["price_multiplier"]) <= 0:
                reason = "invalid_price"
            elif rating is None or not 0 < rating <= 5:
                reason = "invalid_rating"
            elif reviews is None or reviews < 0 or reviews % 1:
                reason = "invalid_review_count"
            elif ident in seen:
                reason = "duplicate"
            seen |= set() if reason else {ident}
            cost = None if price is None else Decimal(str(round(price * float(f["price_multiplier"]), 2))).quantize(Decimal("0.01"))
            judged.append((f["file_id"], n, ident, reason, f["modified_at"], cost))
    return judged, failed


@pytest.fixture(params=["sf0.01", "odd"])
def root(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture
def files(root):
    return pq.read_table(f"{root}/feed_files.parquet").to_pylist()


def test_quarantine(spark, root, files):
    judged, failed = plain(files)
    found = {tuple(r) for r in plans.quarantine_feed_rows(spark, root).collect()}
    assert found == {j[:4] for j in judged if j[3]} | {(f, 0, None, "failed_file") for f in failed}
    assert {r["file_id"] for r in plans.resolve_feed_columns(spark, root).where("status = 'failed'").collect()} == failed
    assert failed and {"missing_text", "duplicate"} <= {j[3] for j in judged}


def test_price_history(spark, root, files):
    observed = defaultdict(dict)
    for _, _, ident, reason, time, price in plain(files)[0]:
        if reason in (None, "duplicate"):
            observed[ident].setdefault(time, price)
    expected = set()
    for ident, prices in observed.items():
        periods = []
        for time, price in sorted(prices.items()):
            if periods and periods[-1][1] == price:
                periods[-1][2] += 1
            else:
                periods.append([time, price, 1])
        for i, (time, price, n) in enumerate(periods):
            end = periods[i + 1][0] if i + 1 < len(periods) else None
            change = round(float(price / periods[i - 1][1]) - 1, 9) if i else None
            expected.add((ident, time, end, price, n, change))
    rows = plans.price_history(spark, root).collect()
    assert {(*r[:5], None if r[5] is None else round(r[5], 9)) for r in rows} == expected
    assert len(rows) == len(expected)


@pytest.mark.parametrize("query", [plans.ingest_product_feed, plans.overlay_catalog])
def test_overlay_keeps_the_catalogue(spark, root, files, query):
    base = pq.read_table(f"{root}/retail_products.parquet").to_pylist()
    out = query(spark, root).collect()
    assert len({r.product_id for r in out}) == len(out) == len(base)
    assert sorted(r.sold_count for r in out) == sorted(r["sold_count"] for r in base)
    assert all(0 <= r.hot_score <= 100 and 0 <= r.opportunity_score <= 100 for r in out)
    if query is plans.overlay_catalog:
        feed = sorted(pq.read_table(f"{root}/raw_products.parquet").to_pylist(), key=lambda r: r["feed_position"])[: len(base)]
        names = [r["product_name"] for r in feed]
    else:
        names = [j for j in plain(files)[0] if not j[3]][: len(base)]
    assert sum(r.data_source_type == "external_feed" for r in out) == len(names)
    if query is plans.overlay_catalog:
        taken = {r.sold_count: r.product_name for r in out if r.data_source_type == "external_feed"}
        assert taken[base[0]["sold_count"]] in names  # the first catalogue row gave way
        assert [r["product_id"] for r in base[len(names) :]] == [r["product_id"] for r in base[len(names) :] if r["product_id"] in {o.product_id for o in out}]


def archive(**members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, text in members.items():
            z.writestr(name.replace("_csv", ".csv"), text)
    return out.getvalue()


def test_odd_files(spark):
    """Listing files made up for the test."""
    header, row = "Id,Name,Category,Price,Rating,Num Reviews\n", "7,Cream,Skin,$5,4,1\n"
    now = dt.datetime(2026, 1, 1)
    contents = {
        1: (header + row).encode(),
        2: b"",
        3: b"\n" + (header + row).encode(),
        4: archive(a_csv=header + row, b_csv=header),
        5: archive(readme="x", a_csv=header + "\n\n8,Crème,Skin,1,5,0\n8 ,x,y\n"),
        6: b"PK\x03\x04 no archive",
        7: (header.replace("Name", "Label") + row).encode(),
        8: "Id,Name,Category,Price,Rating,Num Reviews\n9,Crème,Skin,2,5,0".encode("cp1252"),
        9: b"\x81" + "è".encode("cp1252"),
        10: ('Id,Id,Name,Category,Price,Price!,Rating,Num Reviews\nx,10,"a\nb",c,1,0,5,1\n').encode(),
    }
    rows = [(i, "f", now, Decimal(1), None, c) for i, c in contents.items()]
    rows.append((11, "f", now, Decimal(1), ["price=Cost", "rating="], (header.replace("Price", "Price,Cost") + "11,n,c,0,3,4,1\n").encode()))
    rows.append((12, "f", now, Decimal(1), ["price=Cost"], (header + row).encode()))
    mapped = listings.map_listing_columns(read_listing_files(spark.createDataFrame(rows, SCHEMA).repartition(3)))
    status = {r["file_id"]: r["problem"] for r in mapped.collect()}
    assert {i for i, problem in status.items() if problem} == {2, 3, 4, 6, 7, 9, 12}
    assert status[7] == "no column for product_name" and status[4] == "archive with 2 listings"
    judged = {(r.file_id, r.row_number): (r.product_id, r.reason, r.price) for r in listings.judge_listings(mapped).collect()}
    assert judged == {
        (1, 1): ("7", None, Decimal("5.00")),
        (5, 1): ("8", None, Decimal("1.00")),
        (5, 2): ("8", "invalid_price", None),
        (8, 1): ("9", None, Decimal("2.00")),
        (10, 1): ("10", "invalid_price", Decimal("0.00")),
        (11, 1): ("11", None, Decimal("3.00")),
    }
