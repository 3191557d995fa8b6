"""Small marketplace test datasets. All customers, orders and corrupted records are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lapsewatch.schemas import (
    BASE_TABLES,
    CATEGORY_TRANSLATION,
    CSV_RECORDS,
    CUSTOMERS,
    DOUBLE,
    GEOLOCATION,
    INT,
    ITEMS,
    MONEY,
    ORDER_UPDATES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    TEXT,
    TIMESTAMP,
    Table,
)

EDGE_CASE_TEXTS = (
    "plain",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    'both\\"',
    "two\nlines",
    "crlf\r\nhere",
    "lone\rreturn",
    "\nstarts with a break",
    "ends with a break\n",
    "gap\n\nbetween",
    "#hash",
    "são 📦",
    " ",
)


def parse_datetime(value: str | datetime | None) -> datetime | None:
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def write_rows(path: Path, table: Table, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file. Rows may omit trailing columns."""
    records = [dict(zip(table.columns, row)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(table.schema)), path)


class Tables:
    """Builder that accumulates rows for the marketplace tables, one order at a time."""

    def __init__(self):
        self.rows: dict[Table, list[tuple]] = defaultdict(list)

    def add(self, table: Table, *rows: tuple) -> Tables:
        self.rows[table].extend(rows)
        return self

    def order(
        self,
        order_id: str,
        customer_unique_id: str,
        purchased_at: str | datetime | None,
        items=(("10.00", "1.00"),),
        status: str | None = "delivered",
        state: str | None = "SP",
        payments=(),
        scores=(),
        arrived: str | datetime | None = None,
        promised: str | None = None,
        zip_code: int | None = 1000,
        product: str | None = None,
        seller: str | None = None,
    ) -> Tables:
        self.add(
            CUSTOMERS, (f"c-{order_id}", customer_unique_id, zip_code, "town", state)
        )
        timestamps = (
            parse_datetime(purchased_at),
            None,
            None,
            parse_datetime(arrived),
            parse_datetime(promised),
        )
        self.add(ORDERS, (order_id, f"c-{order_id}", status, *timestamps))
        for item_id, amounts in enumerate(items, start=1):
            decimal_amounts = (amount and Decimal(amount) for amount in amounts)
            self.add(
                ITEMS, (order_id, item_id, product, seller, None, *decimal_amounts)
            )
        self.add(
            PAYMENTS,
            *(
                (order_id, n, payment_type)
                for n, payment_type in enumerate(payments, start=1)
            ),
        )
        return self.add(REVIEWS, *(("r", order_id, score) for score in scores))

    def csv_file(self, filename: str, *records: str) -> Tables:
        for position, text in enumerate(("a header", *records)):
            self.add(
                CSV_RECORDS,
                (3 * len(self.rows[CSV_RECORDS]), filename, position == 0, text),
            )
        return self

    def write(self, output_dir: Path) -> str:
        for table in (*BASE_TABLES, ORDER_UPDATES, CSV_RECORDS):
            write_rows(output_dir / f"{table.name}.parquet", table, self.rows[table])
        return str(output_dir)


def make_tiny_shop() -> Tables:
    """The cancelled order sets the snapshot, so the churn line is 2020-07-04 12:00:00."""
    card = ["credit_card"]
    two_items = [("20.00", "2.00"), ("30.00", "3.00")]
    shop = Tables()
    shop.order("o1", "A", "2020-07-04 12:00:00", payments=card, scores=[5])
    shop.order("o2", "B", "2020-07-04 11:59:59", payments=card)
    shop.order(
        "o3",
        "C",
        "2020-01-31 23:00",
        two_items,
        payments=["voucher"] * 2,
        scores=[1, 2],
    )
    shop.order(
        "o4",
        "C",
        "2020-12-01 01:00",
        [("40", "5")],
        state="RJ",
        payments=card,
        scores=[3],
    )
    shop.order(
        "o5",
        "D",
        "2020-01-15",
        [("5", "0.5")],
        state="RJ",
        payments=["slip"],
        scores=[4],
    )
    shop.order("o6", "D", "2020-11-30", [], state="RJ", payments=["slip"])
    shop.order(
        "o7", "E", "2020-12-31 12:00", status="canceled", payments=card, scores=[1]
    )
    debit_kwargs = {"state": "MG", "payments": ["debit_card"]}
    shop.order(
        "o8", "F", "2020-01-31 23:59:59", [("7", "1")], scores=[1], **debit_kwargs
    )
    return shop.order("o9", "F", "2020-02-01", [("7", "1")], **debit_kwargs)


def make_edge_case_shop(seed: int = 7, n_orders: int = 400) -> Tables:
    """Generate random tables in which only the primary keys are guaranteed to be valid."""
    rng = _RandomCsvGenerator(seed)
    shop = Tables()
    order_ids = [f"o{n}" for n in range(n_orders)]
    customer_ids = [f"c{n}" for n in range(n_orders)]
    customer_unique_ids = [
        "",
        "É",
        "é",
        "￮",
        "📦",
        *(f"p{n}" for n in range(n_orders // 3)),
    ]
    categories = ["toys", "Toys", "toys ", "garden", "tools", "untranslated"]

    translations = {"toys": "play", "Toys": "play", "garden": None, "tools": "toys "}
    shop.add(CATEGORY_TRANSLATION, *translations.items())
    shop.add(
        SELLERS, *((f"s{n}", n, rng.text(), rng.pick("SP", "RJ")) for n in range(5))
    )
    shop.add(PRODUCTS, *((f"g{n}", rng.pick(*categories), n) for n in range(12)))
    for customer_id in customer_ids:
        customer_unique_id = (
            "guest" if rng.random() < 1 / 3 else rng.choice(customer_unique_ids)
        )
        location = rng.pick(1, 2, 3, 4), rng.text(), rng.pick("SP", "sp", "RJ", "")
        shop.add(CUSTOMERS, (customer_id, customer_unique_id, *location))

    def make_order_row(order_id: str) -> tuple:
        status = rng.pick(*["delivered"] * 12, "Delivered", "delivered ", "canceled")
        estimated_delivery = rng.time()
        delivered_at = estimated_delivery and estimated_delivery + timedelta(
            hours=rng.randint(-60, 260)
        )
        timestamps = (
            rng.time(),
            rng.time(),
            rng.time(),
            rng.pick(delivered_at),
            estimated_delivery,
        )
        return order_id, rng.pick(*customer_ids, "unknown"), status, *timestamps

    shop.add(ORDERS, *map(make_order_row, order_ids))
    for order_id in (*order_ids, "unknown"):
        for seq_num in range(rng.choice([0, 1, 1, 1, 2, 4])):
            product_and_seller = rng.pick(*(f"g{n}" for n in range(14))), rng.pick(
                *(f"s{n}" for n in range(6))
            )
            shop.add(
                ITEMS,
                (
                    order_id,
                    seq_num,
                    *product_and_seller,
                    rng.time(),
                    rng.money(),
                    rng.money(),
                ),
            )
        for seq_num in range(rng.choice([0, 1, 1, 3])):
            payment_type = rng.pick(
                "voucher", "Voucher", "voucher ", "credit_card", "", "çé/=x"
            )
            shop.add(
                PAYMENTS, (order_id, seq_num, payment_type, rng.pick(0, 1), rng.money())
            )
        for _ in range(rng.choice([0, 1, 1, 2])):
            review_fields = (
                rng.pick(-2, 1, 2, 4, 5, 9),
                rng.text(),
                rng.text(),
                rng.time(),
            )
            review = rng.pick("r"), rng.pick(order_id), *review_fields
            shop.add(REVIEWS, *[review] * rng.choice([1, 1, 2]))
    for _ in range(n_orders):
        edge_case_coords = [0.0, -0.0, 90.0, 200.0, float("nan"), float("inf")]
        lat, lng = (
            rng.pick(rng.uniform(-40, 5), rng.choice(edge_case_coords))
            for _ in range(2)
        )
        shop.add(
            GEOLOCATION, (rng.pick(1, 1, 2, 3, 9), lat, lng, rng.text(), rng.pick("SP"))
        )

    upsert_ids = [
        *rng.sample(order_ids, n_orders // 5),
        *(f"new{n}" for n in range(10)),
    ]
    for update_id in rng.sample(range(10_000), n_orders // 2):
        updated_at = datetime(2025, 1, rng.randint(1, 3))
        update = update_id, updated_at, *make_order_row(rng.choice(upsert_ids))
        shop.add(ORDER_UPDATES, *[update] * rng.choice([1, 1, 3]))
    shop.add(
        ORDER_UPDATES, (10_001, parse_datetime("2025-02-01"), *shop.rows[ORDERS][0])
    )
    shop.add(
        ORDER_UPDATES,
        (
            10_002,
            parse_datetime("2025-02-01"),
            "last",
            None,
            None,
            parse_datetime("2024-08-01"),
        ),
    )
    rng.shuffle(shop.rows[ORDER_UPDATES])

    for table in BASE_TABLES:
        shop.csv_file(
            f"a_{table.file_ending}", *(rng.record(table) for _ in range(n_orders // 3))
        )
    for filename in (
        "b_orders_dataset.csv",
        "a_orders_dataset.csv.bak",
        "A_ORDERS_DATASET.CSV",
    ):
        shop.csv_file(filename, *(rng.record(ORDERS) for _ in range(20)))
    return shop


# (valid, invalid) raw CSV field values for each data type.
_FIELD_TEXTS = {
    INT: (
        ["1", "01", "1.0", "2", "-0", "2147483647"],
        ["2147483648", "1.5", "+1", " 1", "1e1", "١"],
    ),
    MONEY: (
        ["19.995", "-0.005", "7", "99999999.994"],
        ["99999999.995", "1,5", ".5", "1.", "1\n"],
    ),
    DOUBLE: (
        ["-23.5", "1e-3", "2E+2", "0"],
        ["1e999", "Infinity", "1d", "0x10", "north"],
    ),
    TIMESTAMP: (
        ["2024-02-29", "2023-10-01 00:30:00", "0001-01-01"],
        [
            "2023-02-29",
            "0000-01-01",
            "2024-1-1",
            "2024-01-01T00:00:00",
            "2024-01-01 24:00:00",
        ],
    ),
}
_ID_PREFIXES = {
    "order_id": "o",
    "customer_id": "c",
    "product_id": "g",
    "seller_id": "s",
}


class _RandomCsvGenerator(random.Random):
    def pick(self, *values):
        """Return a random choice from ``values``, or None with 8% probability."""
        return None if self.random() < 0.08 else self.choice(values)

    def text(self) -> str | None:
        return self.pick(*EDGE_CASE_TEXTS, "", "NA")

    def money(self) -> Decimal | None:
        return self.pick(
            *map(Decimal, ("0.00", "9.99", "10.00", "10.00", "-25.50", "99999999.99"))
        )

    def time(self) -> datetime | None:
        """Return a random timestamp or None.

        Values favour a 30-day grid so that ties and gaps of exactly 180 days are common.
        """
        grid_time = datetime(2023, 1, 1) + timedelta(days=30 * self.randint(0, 17))
        month_start = datetime(2023, self.randint(1, 12), 1)
        jitter = timedelta(
            microseconds=self.choice([0, 0, 0, -1, -self.randrange(10**12)])
        )
        return self.pick(grid_time + jitter, grid_time + jitter, month_start + jitter)

    def record(self, table: Table) -> str:
        fields = [
            self._quoted(self._field(field.name, field.dataType))
            for field in table.schema
        ]
        text = ",".join(fields)
        malformed = [
            text + ",",
            ",".join(fields[1:]),
            '"' + text,
            text + '"x',
            text + "\nx",
            "",
        ]
        return self.choice(malformed) if self.random() < 0.1 else text

    def _field(self, name: str, data_type) -> str:
        if self.random() < 0.06:
            return self.choice(["", "NA", "N/A", "NULL", "null", "NaN"])
        if name in _ID_PREFIXES:
            return f"{self.choice([_ID_PREFIXES[name], 'new'])}{self.randrange(12)}"
        if name.endswith("_state"):
            return self.choice(["SP"] * 8 + ["📦📦", "SP ", "ABC"])
        if data_type == TEXT:
            return self.choice([*EDGE_CASE_TEXTS, "toys", "na"])
        valid_values, invalid_values = _FIELD_TEXTS[data_type]
        return self.choice(invalid_values if self.random() < 0.06 else valid_values)

    def _quoted(self, value: str) -> str:
        needs_quotes = (
            any(character in value for character in ',"\r\n') or self.random() < 0.1
        )
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value
