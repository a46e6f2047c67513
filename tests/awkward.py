"""Small edge-case tables with far more ties, nulls, duplicates and hot keys than the samples.

All values, including the malformed JSON lines, are synthetic.
"""

import json
import random
from datetime import datetime, timedelta

EDGE_CASE_CITIES = [
    "Phx",
    " Phx\t",
    "phx",
    "Phoenix",
    "St. Louis",
    "",
    "\u00a0",
    "Unknown",
    "Élan",
    None,
]
EDGE_CASE_CATEGORIES = [
    "Restaurants, Thai",
    "RESTAURANTS,,  thai , Thai",
    "Taco, taco, TACO, restaurants",
    "\u3000restaurants ",
    "𠮷𠮷𠮷, Pubs, Pubs",
    "Ｚebra, Other",
    "Restaurants Supply",
    "",
    None,
]
EDGE_CASE_CUISINES = ["Noodle Houses", "Other", "nan", "a", "A ", "Ｚ", "𠮷", None]
EDGE_CASE_PRICES = [
    "2",
    "'3'",
    '"1"',
    "'\"4\"'",
    "\"'4'\"",
    " 2.9 ",
    "-0.5",
    "0",
    "1e1",
    "1e999",
    "2d",
    None,
]
EDGE_CASE_DATES = [
    "2024-02-29 04:59:59",
    "2024-03-10 02:30:00",
    "2023-06-03 11:00:00",
    "2021-01-01",
    "2025-01-05 20:00:00",
    "2023-02-29",
    "2023-01-01 24:00:00",
    "2023-1-1",
    "2023-01-01T10:00:00",
    "2023-01-01\n",
    "",
    None,
]
EDGE_CASE_SCORES = [
    0.0,
    0.1,
    0.2,
    0.3,
    0.5,
    0.6,
    0.7,
    0.9,
    1.0,
    0.30000000000000004,
    None,
]
MALFORMED_LINES = [
    "",
    "null",
    '"business_id"',
    '{"business_id": "b1"',
    '{"business_id": "b1", "city": "Ph',
    '{"business_id": 7, "categories": "Restaurants"}',
    '{"business_id": ["b1"], "categories": "Restaurants"}',
    '{"business_id": null}',
    '{"BUSINESS_ID": "b1"}',
    "{'business_id': 'b1'}",
    '[{"business_id": "b1"}]',
    '{"business_id": "b1"} trailing',
    '{"business_id": "b1"}{"business_id": "b2"}',
    '{"business_id": "b1"},{"business_id": "b2"}',
    '{"nested": {"business_id": "b1"}}',
]
EDGE_CASE_LINES = [
    ' {"stars": "many", "attributes": [1], "categories": "Restaurants", "business_id": "typo"} ',
    '{"business_id": "\\u0065scaped", "categories": "\\u0052estaurants", "city": "\\tPhx"}',
    '{"business_id": "", "categories": "restaurants"}',
]
START_TIME = datetime(2025, 3, 8, 22)


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all non-model tables. One hot key accounts for a third of each log."""
    rng = random.Random(seed)
    choice = rng.choice

    def make_skewed_key(prefix: str, cardinality: int) -> str:
        return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(cardinality)}"

    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.1 else value

    def make_timestamp() -> datetime:
        return START_TIME + timedelta(
            minutes=30 * rng.randrange(70), microseconds=choice([0, 0, 1])
        )

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rng.sample(rows + rows[:25] + rows[:1] * 40, len(rows) + 65)

    def make_business(business_id: str) -> dict:
        return {
            "business_id": business_id,
            "city": choice(EDGE_CASE_CITIES),
            "categories": choice(EDGE_CASE_CATEGORIES + EDGE_CASE_CATEGORIES[:3] * 3),
            "stars": maybe_null(choice([1.0, 3.5, 5.0])),
            "review_count": maybe_null(choice([-1, 0, 3, 2**31 - 1])),
            "latitude": maybe_null(rng.random()),
            "is_open": 1,
            "attributes": maybe_null(
                {
                    choice(["RestaurantsPriceRange2"] * 4 + ["Wifi"]): choice(
                        EDGE_CASE_PRICES
                    )
                }
            ),
        }

    def make_review(review_id: str) -> dict:
        return {
            "review_id": review_id,
            "user_id": maybe_null(make_skewed_key("u", 70)),
            "business_id": maybe_null(make_skewed_key("b", 420)),
            "stars": maybe_null(float(rng.randint(1, 5))),
            "review_date": choice(EDGE_CASE_DATES[:4] * 4 + EDGE_CASE_DATES[5:]),
        }

    def make_impression(impression_id: int) -> dict:
        shown_at = make_timestamp()
        delay = timedelta(seconds=choice([0, 0, 3600, 3601, 200_000, -7200]))
        return {
            "impression_id": impression_id,
            "shown_at": shown_at,
            "logged_at": shown_at + delay,
            "user_id": maybe_null(make_skewed_key("u", 70)),
            "business_id": maybe_null(make_skewed_key("b", 420)),
            "campaign_id": make_skewed_key("c", 11),
            "restaurant_city": choice(EDGE_CASE_CITIES + ["Orven Falls"]),
            "restaurant_cuisine": choice(EDGE_CASE_CUISINES),
            "campaign_city": choice(EDGE_CASE_CITIES),
            "time_of_day": choice(["lunch", "Lunch", None]),
            "day_of_week": "Monday",
            "ad_position": maybe_null(choice([0, 1, 1, 1, 2, 10])),
            "bid_amount": maybe_null(
                choice([0.0, 0.1, 0.1, 0.2, 0.5, 1.0, 1.5, 60.0, -0.3])
            ),
            "norm_rating": maybe_null(choice([0.0, 0.5, 1.0])),
            "cuisine_match": maybe_null(rng.randint(0, 1)),
            "is_evening": maybe_null(rng.randint(0, 1)),
            "is_weekend": 1,
            "click": maybe_null(int(rng.random() < 0.3)),
            "split": choice(["train", "train", "val", "test", "test", "Test", None]),
        }

    def make_candidate() -> dict | None:
        candidate = {
            "restaurant_id": make_skewed_key("r", 5),
            "business_id": make_skewed_key("b", 420),
            "campaign_id": choice(["c1", ""]),
            "bid": maybe_null(choice([0.0, 0.05, 1.0, 1.0, 2.0])),
            "bid_amount": maybe_null(3.0),
            "cuisine": maybe_null(choice([-4, 0, 1, 100, 101, 9999])),
            "city": maybe_null(choice([-1, 250, 251])),
            "norm_rating": maybe_null(0.5),
            "cuisine_match": maybe_null(1),
        }
        return choice([candidate] * 40 + [None, candidate | {"campaign_id": None}])

    impressions = [make_impression(i) for i in range(-5, 900)]
    lines = [
        ("business.json", json.dumps(make_business(make_skewed_key("b", 60))))
        for _ in range(90)
    ]
    lines += [("business.json", line) for line in MALFORMED_LINES + EDGE_CASE_LINES]
    lines += [
        (
            "review.json",
            json.dumps(
                make_review(make_skewed_key("v", 90))
                | {"business_id": maybe_null(make_skewed_key("b", 70))}
            ),
        )
        for _ in range(120)
    ]
    lines += [
        ("user.json", json.dumps({"user_id": make_skewed_key("u", 70)}))
        for _ in range(80)
    ]
    budgets = [12.0, 0.3, 0.0, -2.0, None, 1e-8, 1.0, 2.5, 61.0, 1000.0]
    return {
        "dump_lines": [
            {"line_id": i, "source_file": file, "raw_line": line}
            for i, (file, line) in enumerate(lines)
        ],
        "businesses": [make_business(f"b{i}") for i in range(400)],
        "site_users": [
            {
                "user_id": f"u{i}",
                "member_since": EDGE_CASE_DATES[i % len(EDGE_CASE_DATES)],
            }
            for i in range(60)
        ],
        "reviews": add_duplicates([make_review(f"v{i}") for i in range(500)]),
        "campaigns": [
            {
                "campaign_id": f"c{i}",
                "value_per_click": choice([None, 0.0, 4.0, 10.0, 120.0]),
            }
            | dict.fromkeys(
                ["daily_budget", "remaining_budget", "trial_budget"], budget
            )
            for i, budget in enumerate(budgets)
        ],
        "ad_impressions": add_duplicates(impressions),
        "scored_impressions": [
            row
            | {
                "click": row["click"] or 0,
                "y_prob": choice(EDGE_CASE_SCORES + [rng.random()] * 5),
            }
            for row in impressions
            if row["split"] in ("val", "test")
        ],
        "baseline_scores": [
            {
                "impression_id": i,
                "lr_prob": maybe_null(0.25),
                "gbt_prob": choice(EDGE_CASE_SCORES),
            }
            for i in range(100, 1000)
        ],
        "auction_bids": add_duplicates(
            [
                {
                    "request_id": request_id,
                    "list_index": bid_index * (400 if request_id % 10 == 0 else 1),
                    "requested_at": choice([requested_at] * 9 + [make_timestamp()]),
                    "campaign_id": make_skewed_key("c", 11),
                    "restaurant_id": make_skewed_key("r", 5),
                    "bid": maybe_null(
                        choice([0.0, 0.05, 0.5, 1.0, 2.0, 2.0, 4.0, 10.0, -0.25])
                    ),
                    "predicted_ctr": maybe_null(
                        choice([0.0, -0.1, 1e-9, 0.125, 0.25, 0.25, 0.5, 1.0])
                    ),
                }
                for request_id in range(150)
                for requested_at in [make_timestamp()]
                for bid_index in range(200 if request_id == 0 else rng.randint(1, 6))
            ]
        ),
        "ad_requests": add_duplicates(
            [
                {
                    "request_id": request_id,
                    "requested_at": maybe_null(make_timestamp()),
                    "user_id": maybe_null(make_skewed_key("u", 70)),
                    "user_profile": maybe_null(
                        {"cuisine": maybe_null(3), "city": maybe_null(4)}
                    ),
                    "page_context": maybe_null(
                        {
                            "city": maybe_null(5),
                            "time_of_day": maybe_null(7),
                            "ad_position": maybe_null(9),
                        }
                    ),
                    "candidates": maybe_null(
                        [make_candidate() for _ in range(rng.randrange(9))]
                    ),
                }
                for request_id in range(120)
            ]
        ),
    }
