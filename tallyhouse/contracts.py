"""Entity contracts: ordered columns with types, keys and change columns.

A file carries the entity's columns in this exact order. Change files
(deltas) append the three change columns. Types are Spark SQL type names and
drive the casting rules in :mod:`tallyhouse.functions.parse`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass, replace

# Columns of each entity in file order, with their Spark types.
CUSTOMER_COLUMNS = [
    ("customer_id", "string"), ("first_name", "string"), ("last_name", "string"),
    ("email", "string"), ("phone", "string"), ("date_of_birth", "date"),
    ("gender", "string"), ("registration_date", "timestamp"), ("country", "string"),
    ("city", "string"), ("acquisition_channel", "string"), ("customer_tier", "string"),
    ("is_email_subscribed", "boolean"), ("is_sms_subscribed", "boolean"),
    ("preferred_device", "string"), ("preferred_category", "string"),
    ("loyalty_points", "bigint"), ("account_status", "string"),
    ("last_login_date", "timestamp"), ("referral_source_id", "string"),
    ("marketing_segment", "string"),
]

PRODUCT_COLUMNS = [
    ("product_id", "string"), ("sku", "string"), ("product_name", "string"),
    ("category", "string"), ("subcategory", "string"), ("brand", "string"),
    ("unit_cost", "double"), ("unit_price", "double"), ("discount_eligible", "boolean"),
    ("stock_quantity", "bigint"), ("weight_kg", "double"), ("supplier_id", "string"),
    ("is_active", "boolean"), ("created_date", "date"), ("last_updated_date", "date"),
    ("average_rating", "double"), ("review_count", "bigint"), ("return_rate", "double"),
    ("tags", "string"),
]

ORDER_COLUMNS = [
    ("order_id", "string"), ("customer_id", "string"), ("order_date", "timestamp"),
    ("order_status", "string"), ("payment_method", "string"), ("payment_status", "string"),
    ("shipping_address_country", "string"), ("shipping_address_city", "string"),
    ("shipping_method", "string"), ("shipping_cost", "double"), ("subtotal", "double"),
    ("discount_code", "string"), ("discount_amount", "double"), ("tax_amount", "double"),
    ("total_amount", "double"), ("session_id", "string"), ("device_type", "string"),
    ("acquisition_channel_at_order", "string"), ("coupon_used", "boolean"),
    ("is_first_order", "boolean"), ("fulfillment_center", "string"),
    ("estimated_delivery_date", "date"), ("actual_delivery_date", "date"),
]

ORDER_ITEM_COLUMNS = [
    ("order_item_id", "string"), ("order_id", "string"), ("product_id", "string"),
    ("quantity", "bigint"), ("unit_price_at_purchase", "double"),
    ("discount_applied", "double"), ("line_total", "double"), ("is_returned", "boolean"),
    ("return_reason", "string"), ("return_date", "date"),
]

# Columns appended by change files: change type, batch sequence id, effective time.
DELTA_COLUMNS = [("_delta_type", "string"), ("_batch_id", "string"), ("_batch_date", "timestamp")]

# Lineage columns every raw and curated row carries.
LINEAGE_COLUMNS = [("load_type", "string"), ("load_date", "date"), ("source_file", "string")]


@dataclass(frozen=True)
class EntityContract:
    """One entity: name, ordered typed columns, key and foreign keys."""

    name: str
    columns: tuple
    key: str
    raw_table: str
    references: tuple = ()

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def delta_names(self) -> list[str]:
        return self.names + [c for c, _ in DELTA_COLUMNS]

    def header(self, load_type: str) -> list[str]:
        """Expected header of a full or delta file."""
        return self.delta_names if load_type == "delta" else self.names

    @property
    def types(self) -> dict[str, str]:
        return dict(self.columns)


CUSTOMERS = EntityContract("customers", tuple(CUSTOMER_COLUMNS), "customer_id", "customer_rows")
PRODUCTS = EntityContract("products", tuple(PRODUCT_COLUMNS), "product_id", "product_rows")
ORDERS = EntityContract(
    "orders", tuple(ORDER_COLUMNS), "order_id", "order_rows",
    references=(("customer_id", "customers"),),
)
ORDER_ITEMS = EntityContract(
    "order_items", tuple(ORDER_ITEM_COLUMNS), "order_item_id", "order_item_rows",
    references=(("order_id", "orders"), ("product_id", "products")),
)

# Entities in full-refresh load order.
ENTITIES = {c.name: c for c in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)}


@dataclass(frozen=True)
class ContractChange:
    """A new version of an entity's columns from a day (UTC) on.

    ``renamed`` holds pairs of old and new names, ``added`` triples of name,
    type and the column that it follows, ``dropped`` names.
    """

    entity: str
    begins: dt.date
    renamed: tuple = ()
    added: tuple = ()
    dropped: tuple = ()

    def apply(self, columns: tuple) -> tuple:
        names = dict(self.renamed)
        out = [(names.get(c, c), t) for c, t in columns if c not in self.dropped]
        for name, kind, behind in self.added:
            out.insert([c for c, _ in out].index(behind) + 1, (name, kind))
        return tuple(out)


CONTRACT_CHANGES = (
    ContractChange("orders", dt.date(2026, 2, 2), renamed=(("total_amount", "amount"),)),
    ContractChange("customers", dt.date(2026, 2, 9), added=(("preferred_language", "string", "marketing_segment"),)),
    ContractChange("products", dt.date(2026, 2, 16), dropped=("subcategory",)),
)


@dataclass(frozen=True)
class Version:
    """One version of a contract. ``sources`` maps each column of the newest version to its name here, or to None."""

    number: int
    begins: dt.date
    contract: EntityContract
    sources: dict


def contract_versions(contract: EntityContract, changes: Iterable[ContractChange] = ()) -> list[Version]:
    """All versions of a contract, oldest first; without changes there is one."""
    steps = sorted((c for c in changes if c.entity == contract.name), key=lambda c: c.begins)
    shapes = [contract]
    for step in steps:
        shapes.append(replace(shapes[-1], columns=step.apply(shapes[-1].columns)))
    out, sources = [], {c: c for c in shapes[-1].names}
    for number in range(len(shapes), 0, -1):
        begins = steps[number - 2].begins if number > 1 else dt.date.min
        out.insert(0, Version(number, begins, shapes[number - 1], dict(sources)))
        if number > 1:
            old, new = {b: a for a, b in steps[number - 2].renamed}, {a for a, *_ in steps[number - 2].added}
            sources = {c: None if name in new else old.get(name, name) for c, name in sources.items()}
    return out
