"""Small synthetic extracts covering the edge cases that the jobs must handle."""

import random
from itertools import accumulate

SKEWED_PLACEMENT_ID = 7
# Strings that differ only in case, whitespace or Unicode form, resemble a null or a fill value, or need quoting.
# The full-width letter sorts before the emoji by code point, but after it in UTF-16.
EDGE_CASE_TEXTS = [
    *(
        "plain",
        "Plain",
        " plain",
        "plain ",
        "café",
        "cafe\N{COMBINING ACUTE ACCENT}",
        "Ａ",
        "\U0001f381",
    ),
    *("", "NA", "null", "missing", "unknown_flag", None),
    *(
        'say "hi", twice',
        "back\\slash",
        "two\nlines",
        "cr\r\nlf",
        "it's ${x}",
        "a/b=c%20*",
    ),
]
EDGE_CASE_TIMES = [
    *(
        "2024 03 10 02:30:00",
        "2024 03 01 09:00:00+09:00",
        "2024 03 12 23:59:59-08:00",
        None,
        "",
        "pending",
    ),
    *(
        "2024 02 30 00:00:00",
        "2024 03 01 24:00:00",
        "2024 03 01 23:59:60",
        "2024 3 1 00:00:00",
    ),
    *(
        "2024 03 01 00:00",
        " 2024 03 01 00:00:00",
        "2024 03 01 00:00:00\n",
        "0000 01 01 00:00:00",
    ),
]
EDGE_CASE_DAYS = [
    "2024-02-29",
    "2023-02-29",
    "2024-3-1",
    "2024-03",
    "2024-03-01 ",
    "0000-01-01",
    "1969-12-28",
    "",
    None,
]
EDGE_CASE_COUNTS = [
    None,
    -1,
    0,
    9,
    10,
    11,
    99,
    100,
    1_000,
    10_000,
    99_999,
    100_000,
    1_000_000,
]
EDGE_CASE_GUARANTEES = [None, float("nan"), float("-inf"), 0.1]
EDGE_CASE_PREDICTIONS = [None, float("nan"), float("inf"), -0.5, 0.5, 1.5, 2.5, -3.0]
EDGE_CASE_LINES = {
    ("good.csv", "daily"): [
        *(
            '"impressions",feed,metrics_day,frozen_placement_id',
            '5,"a, b",2024-03-01,1',
            '5,"a, b",2024-03-01,1',
            "",
        ),
        *(
            '"NA",,n/a,-2',
            "impressions,feed,metrics_day,frozen_placement_id",
            "5,x,2024-02-30,1",
            "5,x,2024-03-01,",
        ),
        *(
            " 5,x,2024-03-01,1",
            "5,x,2024-03-01",
            '5,x"y,2024-03-01,1',
            '5,"x"y,2024-03-01,1',
            "+5,x,2024-03-01,1",
        ),
        *(
            "999999999999999999,x,2024-03-01,1",
            "1000000000000000000,x,2024-03-01,1",
            "٥,x,2024-03-01,1",
        ),
    ],
    ("twice.csv", "daily"): [
        "frozen_placement_id,metrics_day,impressions,impressions",
        "1,2024-03-01,5,5",
        "",
    ],
    ("lacking.csv", "daily"): ["frozen_placement_id,metrics_day", "1,2024-03-01"],
    ("blank_header.csv", "daily"): ["", "frozen_placement_id,metrics_day,impressions"],
    ("good.csv", "hourly"): [
        "1,5,2024 03 10 02:30:00+09:00",
        "1,NULL,",
        "1,2024 03 01 00:00:00,5",
        "NA,5,",
        "1,5",
    ],
    ("swapped.csv", "hourly_swapped"): [
        '"1","2024 03 01 00:00:00","5"',
        "1,2024 03 01 25:00:00,5",
        '1,"unclosed,5',
    ],
    ("ads.csv", "placement"): [
        "1,,missing,",
        "2,3,-0.5,zoë",
        "3,4,50%,x",
        "4,5,Missing,x",
        "5,x,1,x",
        "6,7,1.,x",
    ],
    ("contents.csv", "content"): [
        *(
            '1,"the ""other"", one", NA,Null',
            '2,"""","",#N/A',
            "x,a,b,c",
            "3,a,b,c,d",
            '4,"""a""",b,","',
        ),
        '5,"' + 'long ""field"", ' * 3_000 + '",b,c',
    ],
    ("other.txt", "unheard_of"): ["1,2,3", ""],
}


def make_edge_case_extracts(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all twelve extracts.

    One skewed placement holds a third of the metric rows, and impressions depend on site and guarantee.
    """
    rng = random.Random(seed)

    def maybe_edge_case(default, edge_cases: list, probability: float = 0.15):
        return rng.choice(edge_cases) if rng.random() < probability else default

    def random_text(*choices: str):
        return maybe_edge_case(rng.choice(choices), EDGE_CASE_TEXTS, 0.3)

    def make_line_numbers(count: int) -> list[int]:
        return list(
            accumulate(
                (
                    maybe_edge_case(1, [2**18, 2**41, 2**50], 0.02)
                    for _ in range(count - 1)
                ),
                initial=-(2**52),
            )
        )

    def random_placement_id() -> int:
        return SKEWED_PLACEMENT_ID if rng.random() < 1 / 3 else rng.randrange(125)

    def random_timestamp(days: range) -> str:
        return f"2024 03 {rng.choice(days):02d} {rng.randrange(24):02d}:00:00"

    metadata = {
        placement_id: {
            "frozen_placement_id": placement_id,
            "frozen_content_id": maybe_edge_case(
                rng.randrange(40), [None, 0, 999], 0.1
            ),
            "creative_id": maybe_edge_case(rng.randrange(8), [None, 999], 0.05),
            "guarantee_percentage": maybe_edge_case(
                rng.choice([0.0, 12.5, 50.0, 100.0]), EDGE_CASE_GUARANTEES
            ),
            "created_by": random_text("ann", "bo", "0"),
        }
        for placement_id in range(3, 120)
    }
    metadata[SKEWED_PLACEMENT_ID] |= {"frozen_content_id": 1, "creative_id": 1}
    placement_ids = [*range(115), SKEWED_PLACEMENT_ID, 8, 8, 9]
    properties = [
        {
            "property_line": line_number,
            "frozen_placement_id": placement_id,
            "container_id": random_text(*(f"page{page}" for page in range(30))),
            "site": random_text("north", "south", "east"),
            "weblab": (
                "missing"
                if placement_id == SKEWED_PLACEMENT_ID
                else maybe_edge_case("missing", [None, "Missing", "missing ", "T1"])
            ),
            "bullseye": rng.choice([None, None, 1, 2, 5, 8]),
            "start_date": maybe_edge_case(
                random_timestamp(range(1, 9)), EDGE_CASE_TIMES
            ),
            "end_date": maybe_edge_case(
                random_timestamp(range(20, 29)), EDGE_CASE_TIMES
            ),
            "language": rng.choice(["en", "EN", "de", "", "missing", None]),
        }
        | {
            name: random_text("one", "two")
            for name in (
                "container_type",
                "slot_names",
                "merchant_id",
                "customer_targeting",
            )
        }
        | {name: random_text("a,b") for name in ("parent_browse_nodes", "store_names")}
        for line_number, placement_id in zip(
            make_line_numbers(len(placement_ids)),
            rng.sample(placement_ids, len(placement_ids)),
        )
    ]
    site_by_placement = {row["frozen_placement_id"]: row["site"] for row in properties}

    def random_impressions(placement_id: int) -> int | None:
        is_guaranteed = (
            metadata.get(placement_id, {}).get("guarantee_percentage") == 100.0
        )
        baseline = {"north": 2, "south": 60, "east": 700}.get(
            site_by_placement.get(placement_id), 5
        ) * (20 if is_guaranteed else 1)
        return maybe_edge_case(
            rng.randrange(baseline, 2 * baseline), EDGE_CASE_COUNTS, 0.03
        )

    daily_keys = [
        (line_number, random_placement_id()) for line_number in make_line_numbers(3_400)
    ]
    hourly_keys = [
        (line_number, random_placement_id()) for line_number in make_line_numbers(1_500)
    ]
    tables = {
        "placement_metadata": list(metadata.values()),
        "placement_properties": properties,
        "placement_metrics": [
            {
                "metric_line": line_number,
                "extract_name": (
                    "only unknown"
                    if placement_id == 124
                    else ("", "w/1", "W 2é")[index * 3 // len(daily_keys)]
                ),
                "frozen_placement_id": placement_id,
                "metrics_day": maybe_edge_case(
                    f"2024-03-{rng.randrange(1, 20):02d}", EDGE_CASE_DAYS, 0.05
                ),
                "impressions": random_impressions(placement_id),
            }
            for index, (line_number, placement_id) in enumerate(daily_keys)
        ],
        "hourly_metrics": [
            {
                "hour_line": line_number,
                "frozen_placement_id": placement_id,
                "impressions": random_impressions(placement_id),
                "metrics_hour": maybe_edge_case(
                    random_timestamp(range(7, 12)), EDGE_CASE_TIMES, 0.05
                ),
            }
            for line_number, placement_id in hourly_keys
        ],
        "content_metadata": [
            {
                "frozen_content_id": content_id,
                "component_name": random_text("Tile", "Reel", "Stub", "stub"),
                "component_namespace": random_text("core", "labs"),
                "component_display_name": random_text(
                    "Tile", "A+ Tile", "A+", "a+ Tile", " A+", "Ａ+"
                ),
                "created_by": random_text("cy"),
            }
            for content_id in range(44)
        ],
        "creative_metadata": [
            {
                "creative_id": creative_id,
                "intent": random_text("deal"),
                "objective": random_text("reach"),
            }
            for creative_id in range(8)
        ],
        "content_language": [
            {
                "frozen_content_id": rng.choice([1, *range(50)]),
                "language_code": rng.choice(["en", "de", "", "missing", None]),
            }
            for _ in range(90)
        ],
        "prediction_log": [
            {
                "run_name": rng.choice(["a", "a", "A", "", "x/y"]),
                "learning_type": maybe_edge_case(
                    rng.choice(["classification", "regression"]),
                    ["Classification"],
                    0.05,
                ),
                "chunk_no": maybe_edge_case(
                    rng.randrange(4), [-1, 2**20, 2**45, 77], 0.03
                ),
                "frozen_placement_id": random_placement_id(),
                "actual": maybe_edge_case(rng.randrange(3), [None, 5]),
                "prediction": maybe_edge_case(
                    rng.uniform(0, 2), EDGE_CASE_PREDICTIONS, 0.3
                ),
            }
            for _ in range(900)
        ]
        + [
            dict(
                run_name=run_name,
                learning_type=learning_type,
                chunk_no=1,
                frozen_placement_id=1,
                actual=3,
                prediction=prediction,
            )
            for run_name, learning_type, prediction in [
                ("unscored", "classification", None),
                *[("flat", "regression", 0.1)] * 3,
            ]
        ],
        "known_containers": [
            {"container_id": name}
            for name in [
                *EDGE_CASE_TEXTS[::2],
                None,
                "page1",
                "page1",
                "page20",
                "gone",
            ]
        ],
        "category_values": [
            {"column_name": column, "category": category}
            for column in (
                "container_type",
                "site",
                "language_code",
                "slot_names",
                "component_name",
                "merchant_id",
            )
            for category in [
                *rng.choices(EDGE_CASE_TEXTS, k=8),
                "one",
                "north",
                "south",
                "east",
                "en",
                "Tile",
            ]
        ],
        "non_marketing_components": [
            {"component_name": name} for name in ("Stub", "plain", "Unused")
        ],
    }
    raw_lines = [
        (name, layout, line)
        for (name, layout), lines in EDGE_CASE_LINES.items()
        for line in lines
    ]
    tables["extract_lines"] = [
        {
            "file_line": line_number,
            "file_name": name,
            "layout": layout,
            "line_text": line,
        }
        for line_number, (name, layout, line) in zip(
            make_line_numbers(len(raw_lines)), raw_lines
        )
    ]
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
