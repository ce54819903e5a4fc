"""Small random tables covering the edge cases the schemas allow. All values are synthetic."""

from __future__ import annotations

import random

from adtally.tables import (
    AD_EVENTS,
    AD_USERS,
    ADVERTISERS,
    CAMPAIGN_INTERESTS,
    CAMPAIGNS,
    INTERESTS,
    LOCATIONS,
    RAW_CAMPAIGNS,
    RAW_EVENTS,
    RAW_USERS,
    USER_INTERESTS,
    Table,
)

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
# These two characters sort in opposite orders by code point and by UTF-16 code unit.
WIDE = "\N{FULLWIDTH LATIN CAPITAL LETTER A}"
ASTRAL = "\N{ROCKET}"

ADVERTISER_NAMES = ["Acme", "acme", " Acme", 'Bolt, "Ltd"', "Émile\\", WIDE, ASTRAL]
LOCATION_NAMES = ["USA", "UK", "India", "Korea, South", "usa"]
INTEREST_NAMES = [
    "Chess",
    "chess",
    "Yoga",
    "Agents",
    "Travel",
    "France",
    "UKulele",
    "Coding",
]
CAMPAIGN_NAMES = [
    "Spring",
    "spring",
    "Spring ",
    "Sale, big",
    'The "One"',
    "#1",
    WIDE,
    ASTRAL * 100,
    "Fall",
    "Winter",
]
DEVICES = [
    "Mobile",
    "Mobile",
    "Mobile",
    "mobile",
    "Mobile_2",
    "TV",
    " TV",
    "",
    None,
    WIDE,
    ASTRAL * 50,
]
AMOUNTS = ["0.00", "0.01", "0.05", "1.00", "1.01", "2.50", "7.77", "99999999.99", None]
BUDGETS = ["0.00", "0.01", "2.00", "10.00", "50.00", "1000.00", "9999999999.99", None]
DATES = [
    "2024-09-30",
    "2024-10-06",
    "2024-11-01",
    "2024-11-30",
    "2024-12-01",
    "2024-12-24",
    "2025-03-01",
    None,
]
# Every time boundary used by a query, the adjacent seconds, and a time in Sydney's daylight saving gap.
TIMESTAMPS = [
    "2024-02-29 12:00:00",
    "2024-09-30 23:59:59",
    "2024-10-01 00:00:00",
    "2024-10-06 01:59:59",
    "2024-10-06 02:30:00",
    "2024-10-31 23:59:59",
    "2024-11-01 00:00:00",
    "2024-11-12 03:01:36",
    "2024-11-12 03:01:37",
    "2024-11-29 00:00:01",
    "2024-11-30 00:00:00",
    "2024-11-30 00:00:01",
    "2024-11-30 23:59:59",
    "2024-12-01 00:00:00",
    "2024-12-24 11:59:59",
    "2024-12-24 12:00:00",
]
INVALID_TIMESTAMPS = [
    "",
    None,
    "soon",
    "2024-11-31 10:00:00",
    "2024-11-01 24:00:00",
    "2024-11-01",
    "2024-11-01 10:00:00Z",
]
INVALID_DATES = ["", "never", "2023-02-29", "2024-1-5", "0000-00-00", "2024-11-01 "]
AGE_RANGES = [
    "Age 18-35",
    "Age 18-35",
    "Age 0-120",
    "Age 30-121",
    "Age 99999999999-40",
    "Age 5-99999999999",
    "age 1-2",
]


def make_edge_case_tables(seed: int, num_events: int = 900) -> dict[Table, list[dict]]:
    """Generate rows for all raw and warehouse tables. One hot user and one hot campaign each get a third of events."""
    rng = random.Random(seed)
    choice = rng.choice

    def biased_choice(common: list, rare: list):
        return choice(rare) if rng.random() < 0.08 else choice(common)

    def skewed_choice(values: list):
        return values[0] if rng.random() < 1 / 3 else choice(values)

    def random_csv_list(words: list[str]) -> str | None:
        padded = [
            choice(["", " ", "\t", NO_BREAK_SPACE]) + choice(words) + choice(["", " "])
            for _ in range(rng.randrange(6))
        ]
        return biased_choice([",".join(padded)], [None, ",,"])

    user_ids = [7, -3, 0, 2**40, *range(100, 130)]
    campaign_ids = [5, 2**33, *range(10, 26)]
    interest_ids = [2, 10, 11, 30, 9, 100, 101]
    raw_campaign_names = [*CAMPAIGN_NAMES, "New", "Newer", "New\nline"]
    return {
        ADVERTISERS: [
            dict(advertiser_id=i, advertiser_name=name)
            for i, name in enumerate(ADVERTISER_NAMES[1:], 1)
        ],
        LOCATIONS: [
            dict(location_id=i, location_name=name)
            for i, name in enumerate(LOCATION_NAMES[:-1], 1)
        ],
        INTERESTS: [
            dict(interest_id=i, interest_name=name)
            for i, name in zip(interest_ids[:-1], INTEREST_NAMES)
        ],
        AD_USERS: [
            dict(
                user_id=user_id,
                age=choice([None, 9, 18, 20, 35, 36, 119]),
                gender=choice(["Male", "Female", "Non-Binary"]),
                location_id=choice([None, 1, 1, 2, 3, 99]),
                signup_date=choice(DATES),
            )
            for user_id in user_ids[:-6]
        ],
        CAMPAIGNS: [
            dict(
                campaign_id=campaign_id,
                advertiser_id=biased_choice([1, 1, 2, 3, 5, 6], [None, 99]),
                campaign_name=choice(CAMPAIGN_NAMES),
                start_date=choice(DATES),
                end_date=choice(DATES),
                budget=biased_choice(BUDGETS, ["-10.00"]),
                remaining_budget=choice(BUDGETS),
                targeting_age_min=choice([None, 18, 36]),
                targeting_age_max=choice([None, 35, 120]),
                targeting_location_id=choice([None, None, 1, 1, 2, 99]),
                ad_slot_size=choice([None, "300x250", "728x90"]),
            )
            for campaign_id in [*campaign_ids[:-2], 900]
        ],
        USER_INTERESTS: [
            dict(user_id=choice(user_ids), interest_id=choice(interest_ids))
            for _ in range(130)
        ],
        CAMPAIGN_INTERESTS: [
            dict(
                campaign_id=skewed_choice(campaign_ids),
                interest_id=choice(interest_ids),
            )
            for _ in range(45)
        ],
        AD_EVENTS: [
            dict(
                event_id=f"{choice(['e', 'e', 'E', WIDE, ASTRAL])}{i}",
                campaign_id=skewed_choice(campaign_ids),
                user_id=skewed_choice(user_ids),
                device=choice(DEVICES),
                location_name=choice([*LOCATION_NAMES, "", None]),
                ts=biased_choice(TIMESTAMPS, [None, "2024-11-30 00:00:00.000001"]),
                bid_amount=choice(AMOUNTS),
                ad_cost=biased_choice(AMOUNTS[:-2], ["-0.03", *AMOUNTS[-2:]]),
                ad_revenue=choice(AMOUNTS),
                was_clicked=rng.random() < 0.4,
                click_ts=biased_choice(TIMESTAMPS, [None]),
            )
            for i in range(num_events)
        ],
        RAW_EVENTS: [
            dict(
                src_order=3 * i - 50,
                event_id=biased_choice(
                    [f"e{rng.randrange(num_events // 2, 2 * num_events)}"],
                    [None, "", "x" * 37, ASTRAL * 36],
                ),
                advertiser_name=biased_choice(ADVERTISER_NAMES, [None, "", "a" * 101]),
                campaign_name=biased_choice(
                    [skewed_choice(raw_campaign_names)], [None, "", "Unknown"]
                ),
                campaign_start_date=biased_choice(DATES, INVALID_DATES),
                campaign_end_date=biased_choice(DATES, INVALID_DATES),
                ad_slot_size=choice([None, "", "300x250"]),
                user_id=biased_choice([skewed_choice(user_ids)], [None, 555]),
                device=biased_choice(DEVICES, ["d" * 51]),
                location_name=biased_choice(
                    LOCATION_NAMES, [None, "", "Peru", "p" * 101]
                ),
                event_time=biased_choice(
                    [choice(TIMESTAMPS).replace(" ", choice(" T"))], INVALID_TIMESTAMPS
                ),
                bid_amount=choice(AMOUNTS),
                ad_cost=biased_choice(AMOUNTS, ["-0.01"]),
                was_clicked=choice(
                    [
                        "True",
                        "tRUE",
                        "False",
                        "False",
                        "False",
                        "False",
                        "1",
                        " True",
                        "",
                        None,
                    ]
                ),
                click_time=choice([*TIMESTAMPS[:3], *INVALID_TIMESTAMPS]),
                ad_revenue=choice(AMOUNTS),
                budget=choice(BUDGETS),
            )
            for i in rng.sample(range(num_events), num_events)
        ],
        RAW_USERS: [
            dict(
                src_order=2**35 * i,
                user_id=biased_choice(user_ids, [None]),
                age=biased_choice([1, 30, 119, None], [0, 120, -4]),
                gender=biased_choice(
                    ["Male", "Female", "Non-Binary"], ["male", "", None]
                ),
                location_name=choice([*LOCATION_NAMES, "Chile", "", None]),
                interest_list=random_csv_list([*INTEREST_NAMES, "", "USA", "i" * 51]),
                signup_date=biased_choice(DATES, INVALID_DATES),
            )
            for i in rng.sample(range(90), 90)
        ],
        RAW_CAMPAIGNS: [
            dict(
                src_order=i,
                advertiser_name=biased_choice(ADVERTISER_NAMES, [None, "", "Solo"]),
                campaign_name=biased_choice(raw_campaign_names, [None, "", "n" * 101]),
                campaign_start_date=biased_choice(DATES, INVALID_DATES),
                campaign_end_date=biased_choice(DATES, INVALID_DATES),
                targeting_criteria=random_csv_list(
                    [
                        *AGE_RANGES,
                        *INTEREST_NAMES,
                        "India",
                        "UK",
                        "USA",
                        "Australia",
                        "t" * 51,
                    ]
                ),
                ad_slot_size=biased_choice(["300x250", "", None], ["s" * 51]),
                budget=biased_choice(BUDGETS, ["-0.01"]),
                remaining_budget=choice(BUDGETS),
            )
            for i in rng.sample(range(60), 60)
        ],
    }
