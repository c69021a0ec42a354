"""A small shop dataset covering edge cases. All IDs and texts are synthetic."""

import random
from datetime import date, datetime, time, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from recprep.queries.tables import SOURCE_CATEGORY, TARGET_CATEGORY

_RATING_FIELDS = [
    ("customer_id", pa.string()),
    ("product_id", pa.string()),
    ("star_rating", pa.int32()),
]
_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_REVIEW_FIELDS = [
    ("review_id", pa.int64()),
    *_RATING_FIELDS,
    ("helpful_votes", pa.int32()),
    ("total_votes", pa.int32()),
    ("verified_purchase", pa.bool_()),
    ("review_headline", pa.string()),
    ("review_body", pa.string()),
    ("review_date", pa.date32()),
    ("loaded_at", _TIMESTAMP_TYPE),
]
SCHEMAS = {
    "book_reviews": pa.schema(_REVIEW_FIELDS),
    "music_reviews": pa.schema(_REVIEW_FIELDS),
    "raw_reviews": pa.schema([*_REVIEW_FIELDS, ("product_category", pa.string())]),
    "review_changes": pa.schema(
        [
            ("change_id", pa.int64()),
            ("change_type", pa.string()),
            ("product_category", pa.string()),
            ("review_id", pa.int64()),
            *_RATING_FIELDS,
            ("review_date", pa.date32()),
            ("changed_at", _TIMESTAMP_TYPE),
        ]
    ),
    "domain_pairs": pa.schema(
        [
            ("pair_id", pa.int64()),
            ("source_domain", pa.string()),
            ("target_domain", pa.string()),
            ("minimum_reviews", pa.int32()),
            ("maximum_reviews", pa.int32()),
        ]
    ),
}

# The last two IDs sort in opposite orders in UTF-8 and UTF-16.
EDGE_CASE_IDS = [
    "",
    "7",
    " 7",
    "7 ",
    "7\xa0",
    "10",
    "a",
    "A",
    "é",
    "\N{FULLWIDTH TILDE}",
    "\N{CAT}",
]
EDGE_CASE_CATEGORIES = [
    SOURCE_CATEGORY.lower(),
    "Home & Küche",
    "a/../b=*",
    "007",
    "_",
    "",
]

REQUESTS = [
    (1, SOURCE_CATEGORY, TARGET_CATEGORY, None, 0),
    (2, SOURCE_CATEGORY, TARGET_CATEGORY, 40, 41),
    (3, "a/../b=*", "", -1, 4),
    (4, "007", "007", 1, 9),
    (5, "007", "7", 1, 9),
    (6, "007", "_", 51, None),
]


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all five tables as Parquet, leaving those missing from ``tables`` empty."""
    for name, schema in SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(arrow_table, output_dir / f"{name}.parquet", row_group_size=1500)
    return str(output_dir)


class _ShopDataGenerator:
    def __init__(self) -> None:
        self.random = random.Random(7)
        self.review_ids = count(1)
        self.tables: dict[str, list[dict]] = {name: [] for name in SCHEMAS}

    def review(self, table: str, customer, product, stars=5, **overrides) -> dict:
        review_date = date(2020, 11, 1) + timedelta(self.random.randrange(800))
        load_delay = timedelta(hours=self.random.choice([6, 18, 186, 192, 9000]))
        row = {
            "review_id": next(self.review_ids),
            "customer_id": customer,
            "product_id": product,
            "star_rating": stars,
            "helpful_votes": self.random.choice([None, 0, 3]),
            "total_votes": self.random.choice([None, 3, 2**31 - 1]),
            "verified_purchase": self.random.choice([None, True, False]),
            "review_headline": self.random.choice([None, "", "lorem"]),
            "review_body": self.random.choice([None, "", 'a "b"\n\t<i>ç</i>' * 40]),
            "review_date": None if self.random.random() < 0.02 else review_date,
            "loaded_at": datetime.combine(review_date, time(), timezone.utc)
            + load_delay,
            **overrides,
        }
        self.tables[table].append(row)
        return row

    def fan(self, customer: str, books: list[str], music: list[str]) -> None:
        for table, products in (("book_reviews", books), ("music_reviews", music)):
            for product in products:
                self.review(
                    table, customer, product, self.random.choice([4, 4, 5, 5, 5, 50])
                )

    def circles(self) -> None:
        """Add two customer clusters large enough to have popular products, with IDs in both domains."""
        niche_products = [*EDGE_CASE_IDS, *_ids("niche", 150)]
        customers = [*EDGE_CASE_IDS, *map(str, range(20, 269))]
        for index, customer in enumerate(customers):
            core_products = _ids(f"circle{index % 2}-", 14)
            books = [
                "bestseller",
                *self.random.sample(core_products, 12),
                *self.random.sample(niche_products, 3),
            ]
            music = [
                *self.random.sample(core_products, 10),
                *self.random.sample(niche_products, index % 4),
            ]
            self.fan(customer, books, music)
            for product in self.random.sample(niche_products, 2):
                self.review(
                    "book_reviews",
                    customer,
                    product,
                    self.random.choice([None, -1, 2, 3]),
                )

    def outsiders(self) -> None:
        """Add like-count boundary cases, a customer chain, an isolated identical pair and a hot key."""
        for num_books, num_music in [
            (11, 9),
            (12, 8),
            (12, 9),
            (55, 33),
            (56, 33),
            (55, 34),
        ]:
            self.fan(
                f"edge-{num_books}-{num_music}",
                _ids("niche", num_books),
                _ids("niche", num_music),
            )
        for link in range(3):
            bridge_products = [
                "niche0" if link == 0 else f"bridge{link}",
                f"bridge{link + 1}",
            ]
            self.fan(
                f"chain{link}",
                [*bridge_products, *_ids(f"c{link}-", 10)],
                _ids(f"c{link}-", 9),
            )
        for customer in ("twin1", "twin2"):
            self.fan(customer, _ids("island", 12), _ids("island", 9))
        self.fan("guest", _ids("niche", 1300), _ids("niche", 400))
        self.fan("no-product", [None], ["niche1"])
        self.fan(None, _ids("niche", 15), _ids("niche", 15))
        self.fan("loner", ["unread"], [])

    def categories(self) -> None:
        customers = [None, *EDGE_CASE_IDS, *map(str, range(20, 70)), *["guest"] * 20]
        products = [None, *EDGE_CASE_IDS, *_ids("thing", 30)]
        for category in [SOURCE_CATEGORY, TARGET_CATEGORY] * 4 + EDGE_CASE_CATEGORIES:
            for _ in range(80):
                customer = self.random.choice(customers)
                product = self.random.choice(products)
                stars = self.random.choice([None, 0, 2, 4, 5, 5, 5, 6])
                self.review(
                    "raw_reviews", customer, product, stars, product_category=category
                )

    def redeliveries(self) -> None:
        for table in ("book_reviews", "music_reviews", "raw_reviews"):
            rows = self.tables[table]
            for row in self.random.sample(rows, 60):
                rows += [
                    row,
                    {**row, "loaded_at": row["loaded_at"] + timedelta(days=400)},
                ]
            rows += [rows[0]] * 500
            self.random.shuffle(rows)

    def changes(self) -> None:
        change_log = self.tables["review_changes"]
        sampled_reviews = {
            "books": self.random.sample(self.tables["book_reviews"], 150),
            "music": self.random.sample(self.tables["music_reviews"], 150),
        }

        def append_change(change_type: str, category: str, row: dict) -> None:
            # Timestamps are independent of log order, so changes arrive out of order.
            changed_at = datetime(2025, 4, 1, tzinfo=timezone.utc) + timedelta(
                self.random.random()
            )
            metadata = {
                "change_id": len(change_log),
                "change_type": change_type,
                "changed_at": changed_at,
            }
            change_log.append({**row, **metadata, "product_category": category})

        for _ in range(400):
            category = self.random.choice(["books", "books", "music", "music", "Books"])
            row = dict(self.random.choice(sampled_reviews[category.lower()]))
            row["star_rating"] = self.random.choice([None, 1, 5, 5])
            row["product_id"] = self.random.choice(
                [row["product_id"], "new", "niche3", None]
            )
            if self.random.random() < 0.2:
                row["review_id"] = next(self.review_ids)
            append_change(
                self.random.choice(["insert", "update", "delete"]), category, row
            )
        new_review = {
            "customer_id": "edge-11-9",
            "product_id": "0-first",
            "star_rating": 5,
        }
        append_change(
            "update", "books", {**new_review, "review_id": next(self.review_ids)}
        )
        for category, table in (("books", "book_reviews"), ("music", "music_reviews")):
            for row in self.tables[table]:
                if row["customer_id"] == "chain2":
                    append_change("delete", category, {"review_id": row["review_id"]})
        change_log += self.random.sample(change_log, 30)
        self.random.shuffle(change_log)


def _ids(prefix: str, size: int) -> list[str]:
    return [f"{prefix}{index}" for index in range(size)]


def make_edge_case_tables() -> dict[str, list[dict]]:
    generator = _ShopDataGenerator()
    for populate in (
        generator.circles,
        generator.outsiders,
        generator.categories,
        generator.redeliveries,
        generator.changes,
    ):
        populate()
    columns = SCHEMAS["domain_pairs"].names
    return {
        **generator.tables,
        "domain_pairs": [dict(zip(columns, request)) for request in REQUESTS],
    }
