"""SQL (DuckDB) stating curation and current state, written from the
contracts and the parsing rules independently of the DataFrame code; the
tests compare the jobs with it. Tables are registered as views by name."""

from __future__ import annotations

from tallyhouse.contracts import CUSTOMERS, DELTA_COLUMNS, ORDER_ITEMS, ORDERS, PRODUCTS, EntityContract
from tallyhouse.functions.parse import WHITESPACE

_DATE = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"
_TS = "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z'"
_TRIM = "'" + WHITESPACE.replace("'", "''") + "'"


def _parsed(col: str, type_name: str) -> str:
    v = f"c.{col}"
    if type_name == "bigint":
        return f"CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN TRY_CAST({v} AS BIGINT) END"
    if type_name == "double":
        return f"CASE WHEN regexp_full_match({v}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST({v} AS DOUBLE) END"
    if type_name == "boolean":
        return f"CASE lower({v}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    if type_name == "date":
        return (
            f"CASE WHEN regexp_full_match({v}, {_DATE}) THEN CAST(try_strptime({v}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({v}, {_TS}) AND try_strptime({v}, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL "
            f"THEN CAST(try_strptime(substr({v}, 1, 10), '%Y-%m-%d') AS DATE) END"
        )
    if type_name == "timestamp":
        return (
            f"CASE WHEN regexp_full_match({v}, {_TS}) THEN try_strptime({v}, '%Y-%m-%dT%H:%M:%SZ') "
            f"WHEN regexp_full_match({v}, {_DATE}) THEN try_strptime({v}, '%Y-%m-%d') END"
        )
    return v


def curated_sql(contract: EntityContract) -> str:
    """Curated history of one entity as DuckDB SQL."""
    texts = contract.names + [c for c, _ in DELTA_COLUMNS] + ["load_date"]
    cleaned = ", ".join(f"nullif(trim(CAST({c} AS VARCHAR), {_TRIM}), '') AS {c}" for c in texts)
    typed = ", ".join(f"{_parsed(c, t)} AS {c}" for c, t in contract.columns)
    keep = "coalesce(" + ", ".join(f"c.{c}" for c in contract.names) + ") IS NOT NULL"
    return (
        f"SELECT {typed}, upper(c._delta_type) AS _delta_type, c._batch_id, "
        f"{_parsed('_batch_date', 'timestamp')} AS _batch_date, c.load_type, "
        f"{_parsed('load_date', 'date')} AS load_date, c.source_file "
        f"FROM (SELECT {cleaned}, load_type, source_file FROM {contract.raw_table}) c WHERE {keep}"
    )


def current_sql(contract: EntityContract) -> str:
    """Live rows after applying changes: the last row per key in change order."""
    order = ", ".join(
        ["eff DESC", "load_date DESC", "_batch_id DESC NULLS LAST", "source_file DESC", "is_del DESC"]
        + [f"{c} DESC NULLS LAST" for c in contract.names]
    )
    cols = ", ".join(contract.names)
    return (
        f"WITH h AS ({curated_sql(contract)}), "
        f"o AS (SELECT *, coalesce(_batch_date, CAST(load_date AS TIMESTAMP)) AS eff, "
        f"coalesce(_delta_type = 'DELETE', false) AS is_del FROM h WHERE {contract.key} IS NOT NULL), "
        f"w AS (SELECT *, row_number() OVER (PARTITION BY {contract.key} ORDER BY {order}) AS rn FROM o) "
        f"SELECT {cols} FROM w WHERE rn = 1 AND NOT is_del"
    )


CURATE_CUSTOMERS_SQL = curated_sql(CUSTOMERS)
CURATE_PRODUCTS_SQL = curated_sql(PRODUCTS)
CURATE_ORDERS_SQL = curated_sql(ORDERS)
CURATE_ORDER_ITEMS_SQL = curated_sql(ORDER_ITEMS)
APPLY_DELTAS_SQL = current_sql(ORDERS)
CURRENT_CUSTOMERS_SQL = current_sql(CUSTOMERS)
CURRENT_PRODUCTS_SQL = current_sql(PRODUCTS)
CURRENT_ORDER_ITEMS_SQL = current_sql(ORDER_ITEMS)

RECONCILE_ORDER_TOTALS_SQL = f"""
WITH o AS ({APPLY_DELTAS_SQL}), i AS ({CURRENT_ORDER_ITEMS_SQL}),
lines AS (SELECT order_id, sum(CAST(round(line_total, 2) AS DECIMAL(18, 2))) AS total FROM i GROUP BY order_id),
money AS (
    SELECT o.order_id, CAST(round(subtotal, 2) AS DECIMAL(18, 2)) AS subtotal, CAST(coalesce(l.total, 0) AS DECIMAL(18, 2)) AS lines_total,
        CAST(round(total_amount, 2) AS DECIMAL(18, 2)) AS total_amount,
        CAST(round(subtotal, 2) AS DECIMAL(18, 2)) - CAST(round(discount_amount, 2) AS DECIMAL(18, 2))
            + CAST(round(tax_amount, 2) AS DECIMAL(18, 2)) + CAST(round(shipping_cost, 2) AS DECIMAL(18, 2)) AS expected_total,
        l.order_id IS NULL AS bare
    FROM o LEFT JOIN lines l USING (order_id)
)
SELECT order_id, subtotal, lines_total, total_amount, expected_total, issues
FROM (SELECT *, list_filter([
    CASE WHEN bare THEN 'no_lines' END, CASE WHEN subtotal <> lines_total THEN 'subtotal' END,
    CASE WHEN total_amount <> expected_total THEN 'total' END,
    CASE WHEN subtotal IS NULL OR total_amount IS NULL OR expected_total IS NULL THEN 'missing_amount' END
], lambda x: x IS NOT NULL) AS issues FROM money)
WHERE len(issues) > 0
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (
    SELECT DISTINCT i.order_id, i.product_id FROM ({CURRENT_ORDER_ITEMS_SQL}) i JOIN ({APPLY_DELTAS_SQL}) o USING (order_id)
    WHERE i.product_id IS NOT NULL
), n AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id)
SELECT a.product_id, c.product_id, count(*), any_value(na.n), any_value(nc.n),
    count(*) * (SELECT count(DISTINCT order_id) FROM b) / (CAST(any_value(na.n) AS DOUBLE) * any_value(nc.n))
FROM b a JOIN b c ON a.order_id = c.order_id AND a.product_id < c.product_id
JOIN n na ON na.product_id = a.product_id JOIN n nc ON nc.product_id = c.product_id
GROUP BY a.product_id, c.product_id
"""

ERASE_DELETED_CUSTOMERS_SQL = f"""
WITH h AS ({CURATE_CUSTOMERS_SQL}), live AS (SELECT customer_id FROM ({CURRENT_CUSTOMERS_SQL}))
SELECT * EXCLUDE (gone) REPLACE (
    CASE WHEN gone THEN NULL ELSE first_name END AS first_name, CASE WHEN gone THEN NULL ELSE last_name END AS last_name,
    CASE WHEN gone THEN NULL ELSE email END AS email
)
FROM (SELECT *, customer_id IS NOT NULL AND customer_id NOT IN (FROM live) AS gone FROM h)
"""


def compacted_sql(contract: EntityContract, cutoff: str) -> str:
    """Rows of each stored file of an entity before and after its history is compacted."""
    order = ", ".join(["eff DESC NULLS LAST", "load_date DESC", "_batch_id DESC NULLS LAST", "source_file DESC", "is_del DESC"] + [f"{c} DESC NULLS LAST" for c in contract.names])
    return f"""
WITH h AS (
    SELECT *, coalesce(_batch_date, CAST(load_date AS TIMESTAMP)) AS eff, coalesce(_delta_type = 'DELETE', false) AS is_del
    FROM ({curated_sql(contract)})
), marked AS (
    SELECT *, coalesce(eff >= TIMESTAMP '{cutoff}', false) AS late,
        row_number() OVER (PARTITION BY {contract.key}, coalesce(eff >= TIMESTAMP '{cutoff}', false) ORDER BY {order}) AS place
    FROM h
), counts AS (
    SELECT source_file, count(*) AS before, count(*) FILTER (late OR {contract.key} IS NULL OR place = 1) AS kept FROM marked GROUP BY source_file
)
SELECT '{contract.name}' AS entity_type, source_file, before, kept, CASE WHEN kept = before THEN 'keep' WHEN kept = 0 THEN 'delete' ELSE 'rewrite' END FROM counts
"""


COMPACT_HISTORY_SQL = f"{compacted_sql(ORDERS, '2025-10-02')} UNION ALL ({compacted_sql(ORDER_ITEMS, '2025-10-02')})"
