"""Type-2 dimension and revenue mart against a plain-Python rebuild.

The brute force walks each key's rows in change order one by one, exactly as
the rules read, and builds the mart with dictionaries; curated and current
rows come from the independent DuckDB SQL.
"""

from __future__ import annotations

import datetime as dt
import decimal
from collections import defaultdict

from tallyhouse.jobs import curation_sql, warehouse
from tests.compare import duck, rows_of_spark

OPEN = dt.datetime(1900, 1, 1)


def _norm(v):
    return None if v is None else v.strip().lower()


def _walk_versions(rows, tracked):
    """rows: dicts sorted in change order for one key -> list of versions."""
    versions, open_v = [], None
    for r in rows:
        if r["is_del"]:
            if open_v is not None:
                open_v["valid_to"] = r["eff"]
                open_v = None
            continue
        pair = tuple(_norm(r[t]) if isinstance(r[t], str) or r[t] is None else r[t] for t in tracked)
        if open_v is not None and pair == open_v["pair"]:
            open_v["last"] = r
            continue
        if open_v is not None:
            open_v["valid_to"] = r["eff"]
        open_v = {"pair": pair, "start": r["eff"], "last": r, "valid_to": None}
        versions.append(open_v)
    for i, v in enumerate(versions):
        v["version"] = i + 1
        v["valid_from"] = OPEN if i == 0 else v["start"]
    return versions


def _ordered(con, sql, key, names):
    cols = ", ".join(names)
    q = (
        f"WITH h AS ({sql}) SELECT {key}, coalesce(_batch_date, CAST(load_date AS TIMESTAMP)) AS eff, "
        f"coalesce(_delta_type = 'DELETE', false) AS is_del, {cols} FROM h WHERE {key} IS NOT NULL "
        f"ORDER BY {key}, eff, load_date, _batch_id NULLS FIRST, source_file, is_del, "
        + ", ".join(f"{c} NULLS FIRST" for c in names)
    )
    res = con.execute(q)
    header = [d[0] for d in res.description]
    by_key = defaultdict(list)
    for row in res.fetchall():
        r = dict(zip(header, row))
        if isinstance(r["eff"], dt.datetime) and r["eff"].tzinfo is not None:
            r["eff"] = r["eff"].replace(tzinfo=None)
        by_key[r[key]].append(r)
    return by_key


def test_dim_customer_matches_brute_force(spark, sf001):
    from tallyhouse.contracts import CUSTOMERS

    con = duck(sf001)
    names = [c for c in CUSTOMERS.names if c != "customer_id"]
    by_key = _ordered(con, curation_sql.CURATE_CUSTOMERS_SQL, "customer_id", names)
    want = []
    for cid, rows in by_key.items():
        for v in _walk_versions(rows, ["customer_tier", "country"]):
            last = v["last"]
            want.append((cid, v["version"], v["pair"][0], v["pair"][1], last["email"], last["city"],
                         last["account_status"], v["valid_from"].isoformat(),
                         None if v["valid_to"] is None else v["valid_to"].isoformat(), v["valid_to"] is None))
    got = rows_of_spark(warehouse.customer_dimension(spark, sf001).select(
        "customer_id", "version", "customer_tier", "country", "email", "city", "account_status",
        "valid_from", "valid_to", "is_current"))
    assert got == sorted(want, key=repr)


def test_mart_revenue_matches_brute_force(spark, sf001):
    from tallyhouse.contracts import CUSTOMERS, PRODUCTS

    con = duck(sf001)
    cust = _ordered(con, curation_sql.CURATE_CUSTOMERS_SQL, "customer_id", [c for c in CUSTOMERS.names if c != "customer_id"])
    prod = _ordered(con, curation_sql.CURATE_PRODUCTS_SQL, "product_id", [c for c in PRODUCTS.names if c != "product_id"])
    cust_v = {k: _walk_versions(r, ["customer_tier", "country"]) for k, r in cust.items()}
    prod_v = {k: _walk_versions(r, ["category", "unit_price"]) for k, r in prod.items()}

    def valid(versions, ts, idx):
        if ts is None:
            return "unknown"
        for v in versions or []:
            if v["valid_from"] <= ts and (v["valid_to"] is None or ts < v["valid_to"]):
                return v["pair"][idx] if v["pair"][idx] is not None else "unknown"
        return "unknown"

    orders = {r[0]: (r[1], r[2]) for r in con.execute(
        f"SELECT order_id, customer_id, order_date FROM ({curation_sql.APPLY_DELTAS_SQL})").fetchall()}
    items = con.execute(
        f"SELECT order_id, product_id, quantity, unit_price_at_purchase FROM ({curation_sql.CURRENT_ORDER_ITEMS_SQL})").fetchall()
    revenue, order_sets = defaultdict(decimal.Decimal), defaultdict(set)
    for oid, pid, qty, price in items:
        if oid not in orders:
            continue
        cid, ts = orders[oid]
        if ts is None:
            continue
        key = (ts.date(), valid(cust_v.get(cid), ts, 1), valid(prod_v.get(pid), ts, 0))
        order_sets[key].add(oid)
        if qty is not None and price is not None:
            revenue[key] += decimal.Decimal(repr(qty * price)).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP)
        else:
            revenue[key] += 0
    want = sorted(((k[0].isoformat(), k[1], k[2], round(float(revenue[k]), 6), len(order_sets[k])) for k in order_sets), key=repr)
    got = rows_of_spark(warehouse.revenue_mart(spark, sf001).select(
        "order_date", "region", "product_category", "total_revenue", "order_count"))
    assert got == want
