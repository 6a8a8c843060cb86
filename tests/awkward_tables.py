"""Small edge-case input tables with hot keys, frequent ties and duplicates.

All values are synthetic, including the deliberately malformed ones.
"""

import json
import random
from datetime import timedelta
from math import inf, nan

from stallwise.columns import LABELS, PLATFORMS
from stallwise.sources import tables
from tests.support import (
    NOON,
    make_crawl_file,
    listing,
    make_api_page,
    make_prediction,
    make_raw_record,
)

NUM_PRODUCTS = 150


class RecordGenerator(random.Random):
    """Seeded generator of synthetic records."""

    def one_of(self, *values):
        return self.choice(values)

    def mostly(self, typical_value, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.1 else typical_value

    def product(self):
        if self.random() < 1 / 3:
            return {"platform": "Alvio", "id": "hot"}
        product_id = self.mostly(str(self.randrange(NUM_PRODUCTS)), None, "None", "")
        return {"platform": self.choice(PLATFORMS), "id": product_id}

    def day(self):
        day = NOON.date() - timedelta(self.randrange(0, 500, 5))
        return self.mostly(str(day), None, "2026-13-01")

    def category(self):
        typical_value = self.one_of("Ốp lưng", "Ốp lưng", "Diều", "diều")
        return self.mostly(typical_value, None, "unknown", str(self.random()))

    def crawled(self):
        return {
            **self.product(),
            **self.mostly(
                {}, {"platform": None}, {"platform": "unknown"}, {"platform": "CHOVIA"}
            ),
            "crawl_date": self.day(),
            "category_name": self.category(),
            "price": self.mostly(
                self.randrange(1, 40) * 500, "12.000 ₫", "1 - 2", -5, 1e18, None
            ),
            "discount_rate": self.mostly(
                self.one_of(0, 5, 15, 30, 80), "-95%", "", 140, None
            ),
            "rating_average": self.mostly(
                self.one_of(3, 4.5, 5), "4,7", " 4.5 ", 0, 11
            ),
            "review_count": self.mostly(self.randrange(30), "2e1", 0.5, -3, 1e19),
            "quantity_sold_value": self.mostly(
                self.randrange(200), None, "n/a", 0, 0.9
            ),
            "quantity_sold_text": self.one_of(
                None, "1.2k", "2.345.678", "2.4.6K", "Mới"
            ),
            "brand": self.one_of(None, " NONE ", "Kespoq"),
        }

    def staged(self, record_no):
        return listing(
            record_no,
            **(
                self.product()
                | self.mostly({}, {"platform": None}, {"platform": "alvio"})
            ),
            crawl_date=self.day(),
            category=self.category(),
            product_name=self.one_of(None, "Ốp CHỐNG NƯỚC", "chống nắng"),
            current_price=self.mostly(
                self.randrange(1, 12) * 1000.5, nan, inf, 0, -10, 1e12
            ),
            discount_rate=self.mostly(
                self.one_of(0, 5, 15, 30, 62.5), 100, 120, -4, None
            ),
            rating_average=self.mostly(self.one_of(3, 4.5, 4.5, 4.875, 5), 0, 7, nan),
            num_reviews=self.mostly(self.one_of(0, 0, 1, 8, 40), -2, None),
            quantity_sold=self.mostly(self.randrange(300), 0, 10**12),
            brand=self.one_of(None, "No Brand", "no brand", "Kespoq"),
        )

    def stored_label(self, label_no):
        return {
            "label_no": label_no,
            **self.product(),
            "label": self.mostly(self.choice(LABELS), None, "normal"),
            "fold": self.mostly(self.one_of("train", "train", "test"), None, "TEST"),
            "labeled_at": NOON - timedelta(label_no),
        }

    def logged(self, prediction_id):
        tied_probabilities = self.one_of(
            [0.7, 0.1, 0.1, 0.1], [1, 0, 0, 0], [0, 0.5, 0.5, 0]
        )
        return make_prediction(
            prediction_id,
            self.mostly(self.choice(LABELS), None, "Other"),
            self.mostly(
                tied_probabilities, None, [], [1] * 5, [None, 1, 0, 0], [nan, 1, 0, 0]
            ),
            **self.product(),
            feature_set=self.mostly(self.one_of("realistic", "full"), 'odd, "set"'),
            model=self.one_of("KNN", "Decision Tree", "Boosting"),
            label_by_rule=self.one_of(None, False, True),
            scored_at=NOON + timedelta(hours=self.randrange(72)),
        )

    def item(self):
        product_id = self.mostly(self.randrange(9), None, "x")
        return {
            **dict.fromkeys(["itemid", "itemId", "id"], product_id),
            "price": self.one_of(None, 150_000, "1.500", 2.5, True),
            "item_rating": self.one_of(
                None, {}, {"rating_star": "4.56"}, {"rating_star": 4.99}
            ),
            "itemSoldCntShow": self.one_of(None, " 1,2K ", 15),
            "quantity_sold": self.one_of(None, 3, {"value": "7"}),
        }

    def fetched(self, page_id):
        items = [
            self.mostly(self.item(), None, "ad", {}) for _ in range(self.randrange(6))
        ]
        body = json.dumps({"items": items, "mods": {"listItems": items}, "data": items})
        return make_api_page(
            page_id,
            self.mostly(self.choice(PLATFORMS), "Dexmira"),
            self.mostly(body, None, body[:-1], body + "}", "[]"),
            crawl_id=self.randrange(4),
            http_status=self.mostly(200, None, 503),
        )

    def landed(self, file_no):
        records = [
            self.mostly(self.crawled(), None, [1]) for _ in range(self.randrange(20))
        ]
        folder = self.mostly("raw/categories/", "", "categories/x/")
        text = json.dumps(records)
        return make_crawl_file(
            f"{folder}{file_no}.json", self.mostly(text, None, "", text[:-1], "{}")
        )

    def with_repeats(self, records):
        return (
            records + self.choices(records, k=20) + [records[0]] * (len(records) // 2)
        )


def generate_edge_case_tables(seed=7):
    """Return a mapping from each input table to its generated records."""
    generator = RecordGenerator(seed)
    return {
        tables.RAW_LISTINGS: [
            make_raw_record(i, **generator.crawled()) for i in range(700)
        ],
        tables.STAGED_LISTINGS: [generator.staged(i) for i in range(900)],
        tables.LISTING_LABELS: [generator.stored_label(i) for i in range(900)],
        tables.PREDICTION_LOG: generator.with_repeats(
            [generator.logged(i) for i in range(600)]
        ),
        tables.API_PAGES: generator.with_repeats(
            [generator.fetched(i) for i in range(80)]
        ),
        tables.CRAWL_FILES: [generator.landed(i) for i in range(50)],
        tables.LATER_LISTINGS: [generator.staged(i) for i in range(400)],
    }
