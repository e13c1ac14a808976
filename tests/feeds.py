"""Synthetic raw feed rows for tests. The malformed JSON, timestamps and CSV lines are intentional."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillworks.sources.feeds import (
    MAIN_FEEDS,
    PURCHASE_FILE_LINES,
    PURCHASE_UPDATES,
    Feed,
)

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

LANDED = datetime(2023, 6, 1)


def purchase(
    key,
    time="2023-05-10 12:00:00 Z",
    basket=(("tea", 1),),
    landed=LANDED,
    customer="ada",
    **fields,
) -> dict:
    """Build a purchase row. ``basket`` is a sequence of (item, count) pairs or a raw string."""
    if basket is not None and not isinstance(basket, str):
        basket = json.dumps(
            [{"item_key": item, "item_count": count} for item, count in basket]
        )
    return {
        "purchase_key": key,
        "customer_key": customer,
        "time_order_received_utc": time,
        "delivery_distance_line_meters": 1000,
        "service_fee": 0.5,
        "courier_base_fee": 2.0,
        "total_basket_value": 10.0,
        "item_basket_description": basket,
        "landed_at": landed,
        **fields,
    }


def item_log_row(
    log_id,
    item="tea",
    time="2023-01-01 00:00:00 Z",
    price=1.19,
    vat=19,
    landed=LANDED,
    **payload,
) -> dict:
    """Build an item log row. Extra keyword arguments override payload fields; ``text`` replaces the whole payload."""
    defaults = {
        "brand_name": "Acme",
        "item_category": "Drinks",
        "name": [
            {"lang": "de", "value": "Acme Tee"},
            {"lang": "en", "value": "Acme Tea"},
        ],
        "price_attributes": [
            {"product_base_price": price, "vat_rate_in_percent": vat, "currency": "EUR"}
        ],
        "time_item_created_in_source_utc": "2021-01-01 00:00:00 Z",
        "weight_in_grams": 100,
        "number_of_units": 1,
    }
    text = (
        payload["text"]
        if "text" in payload
        else json.dumps({**defaults, **payload}, ensure_ascii=False)
    )
    return {
        "log_item_id": log_id,
        "item_key": item,
        "time_log_created_utc": time,
        "payload": text,
        "landed_at": landed,
    }


def promo(start, end, discount="10", item="tea", promo_type="discount") -> dict:
    """Build a promotion row."""
    return {
        "promo_start_date": start,
        "promo_end_date": end,
        "item_key": item,
        "promo_type": promo_type,
        "discount_in_percentage": discount,
    }


def to_arrow_table(feed: Feed, rows) -> pa.Table:
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in feed.types.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def to_dataframe(spark: SparkSession, feed: Feed, rows) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(feed, rows), feed.schema)


def write(folder: Path, **rows_by_feed) -> str:
    """Write every feed to ``folder`` as Parquet. Omitted feeds are written as empty tables."""
    folder.mkdir(exist_ok=True)
    for feed in (*MAIN_FEEDS, PURCHASE_UPDATES, PURCHASE_FILE_LINES):
        pq.write_table(
            to_arrow_table(feed, rows_by_feed.get(feed.name, [])),
            folder / f"{feed.name}.parquet",
        )
    return str(folder)


ITEMS = [
    *(f"item{number:02}" for number in range(24)),
    "ITEM00",
    " item01",
    "",
    "  ",
    "größe",
    "😀",
]
ORDER_DAYS = [
    date(2021, 12, 31),
    *(date(2023, month, day) for month in (5, 7, 8, 11) for day in (1, 14, 15, 16, 30)),
    date(2024, 1, 31),
]
BAD_TIMES = [
    None,
    "",
    "unknown",
    "2023-02-30 10:00:00 Z",
    "2023-05-01 10:00:00",
    "2023-05-01T10:00:00 Z",
]
BAD_BASKETS = [
    *(None, "", "[]", "null"),
    '{"item_key":"item00"}',
    '[{"item_key":"item00","item_c',
    '[{"item_key":"item00"}] x',
    '[1, null, {"item_key":"item00","item_count":"2"}, {"item_count":true}]',
]


def generate_edge_case_feeds(seed: int = 7) -> dict[str, list[dict]]:
    """Generate feeds from low-cardinality, dirty values so that ties, boundary cases and collisions are common."""
    rng = random.Random(seed)

    def fuzz(default, *alternatives):
        return default if rng.random() < 0.85 else rng.choice(alternatives)

    def random_time() -> datetime:
        offset_micros = rng.choice(
            [0, 1, 43_200_000_000, 86_399_999_999, rng.randrange(86_400_000_000)]
        )
        return datetime.fromordinal(rng.choice(ORDER_DAYS).toordinal()) + timedelta(
            microseconds=offset_micros
        )

    def add_ingestion_delay(event_time: datetime) -> datetime:
        return event_time + fuzz(
            timedelta(minutes=15),
            timedelta(hours=24),
            timedelta(days=10),
            timedelta(days=130),
        )

    def random_purchase(key: str, attempt: int, **fields) -> dict:
        ordered_at = random_time()
        items = rng.choices(
            ITEMS,
            weights=range(len(ITEMS) + 2, 2, -1),
            k=rng.choice([1, 2, 2, 3, 4, 7, 16]),
        )
        basket = [
            (
                fuzz(item, item, None, "unlisted"),
                fuzz(rng.randint(1, 4), None, 0, -1, 2.5),
            )
            for item in items
        ]
        return purchase(
            key,
            fuzz(f"{ordered_at} Z", f"{ordered_at} Z", *BAD_TIMES),
            fuzz(
                basket,
                [("item00", 1), ("item01", 1), ("item02", 1), ("item03", 1)],
                *BAD_BASKETS,
            ),
            add_ingestion_delay(ordered_at) + timedelta(microseconds=2 * attempt),
            fuzz(
                rng.choice(
                    ["guest", f"c{rng.randrange(12)}", f"rare{rng.randrange(150)}"]
                ),
                None,
                "",
                "GUEST",
            ),
            delivery_distance_line_meters=fuzz(
                rng.randrange(12_000), None, -1, 2000, 5000, 10_000
            ),
            service_fee=fuzz(0.55, None, 0.0, -0.125, 1.005, float("nan")),
            courier_base_fee=fuzz(2.2, None, 2.675, float("inf")),
            total_basket_value=fuzz(
                rng.randrange(3000) / 100, None, 0.0, -12.0, 8.4449
            ),
            **fields,
        )

    def random_change(log_id: str, item: str, logged_at: datetime) -> dict:
        brand = rng.choice(["Acme", "Acme Plus", "Ünï", "a%_"])
        name = f"{brand}{rng.choice([' ', ', ', '', '-'])}" + rng.choice(
            ["", 'Tea "No. 1" | 😀', item]
        )
        names = [{"lang": "de", "value": "Tee"}, {"lang": "en", "value": name}]
        row = item_log_row(
            log_id,
            fuzz(item, item, item, None, rng.choice(ITEMS)),
            fuzz(f"{logged_at} Z", f"{logged_at} Z", *BAD_TIMES[:3]),
            fuzz(
                rng.randrange(50, 900) / 100, None, 0, -1.5, 0.004, 1.005, 1200, "n/a"
            ),
            fuzz(rng.choice([7, 19]), None, 19.6, -100, 45),
            add_ingestion_delay(logged_at),
            brand_name=fuzz(brand, None, None, ""),
            item_category=fuzz(
                "Sweets" if item < "item18" else "Drinks", None, "sweets"
            ),
            name=fuzz(
                names,
                [],
                None,
                names[:1],
                [{"lang": "EN", "value": "x"}, {"lang": "en", "value": None}],
            ),
            weight_in_grams=fuzz(100, None, 0, -5, 99.5, 1e12),
            number_of_units=fuzz(1, None, 0, 0.5),
        )
        return fuzz(
            row,
            row,
            row,
            {**row, "payload": None},
            {**row, "payload": row["payload"][:-25]},
        )

    def random_promo() -> dict:
        start = rng.choice(ORDER_DAYS)
        end = start + timedelta(days=rng.choice([1, 1, 2, 6, 15, 70, 0, -3]))
        return promo(
            fuzz(str(start), None, "2023-02-30", "2023-5-1", "1990-01-01"),
            fuzz(str(end), None, "open", "9999-12-31"),
            fuzz(
                rng.choice(["10", "25"]), None, "ten", "19.6", "-7.5", "0", "100", "120"
            ),
            fuzz(rng.choice(ITEMS), None, "unlisted"),
            fuzz("discount", None, "clearance"),
        )

    purchases = [
        random_purchase(f"p{key}", attempt)
        for key in range(900)
        for attempt in range(fuzz(1, 2, 3))
    ]
    purchases.append(
        purchase(
            "future", "2031-01-01 00:00:00 Z", [("item00", 1)], datetime(2024, 7, 1)
        )
    )
    events = [
        (item, ts)
        for item in ITEMS
        for ts in [datetime(2021, 6, 1), *(random_time() for _ in range(5))]
    ]
    changes = [
        random_change(f"log{n}", *event)
        for n, event in enumerate(events)
        for _ in range(rng.randint(1, 3))
    ]
    promos = [random_promo() for _ in range(160)]
    updates = [
        random_purchase(f"p{key}", attempt, courier_tip=fuzz(None, 1.2345))
        for key in range(860, 930)
        for attempt in range(fuzz(1, 2))
    ]
    return {
        "purchase_logs": purchases + purchases[:40],
        "item_logs": changes + changes[:15],
        "promos": promos + promos[:10],
        "purchase_updates": updates,
    }
