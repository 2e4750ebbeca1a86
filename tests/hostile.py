"""Generate small tables with frequent edge cases and low cardinality to force key collisions.

All data is synthetic, including the deliberately malformed lines and JSON.
"""

import json
import random
from datetime import date, datetime
from pathlib import Path
from typing import Any

from strataweave.plans.profiling.lines import DELIMITED_FEEDS
from strataweave.sources.delimited import Dialect, Feed
from tests.support import add_rows, build_line_records

NAN = float("nan")
TITLE_IDS = ["", *(f"tt{number}" for number in range(30))]
PERSON_IDS = ["", *(f"nm{number}" for number in range(30))]
APP_IDS = ["", "a 1", "a_", *(f"a{number}" for number in range(12))]
PRODUCT_IDS = ["", *(f"p{number}" for number in range(40))]
NAMES = [
    "Dara Vel",
    "dara vel",
    "Dara Vel ",
    "Dána",
    "Ｄ",
    "😀",
    "Zed",
    "",
    " ",
    "unknown",
]
TITLES = [
    "Rain",
    "rain",
    "Rain ",
    "Café",
    "Cafe\u0301",
    'The "End"',
    "a,b",
    "",
    "\uffff",
    "😀",
]
GENRES = [
    "War",
    "war",
    " war",
    "DRAMA",
    "Épopée",
    "crime",
    "thriller",
    "Unknown",
    "",
    *"xyz",
]
CHARACTERS = [
    *(
        '["Self"]',
        '["A, B","C"]',
        '["\\"Old\\" [Tom]","\\u00e9\\\\"]',
        ' [ "a" , "a" ] ',
        '[""]',
    ),
    *(
        "[]",
        "[ ]",
        "",
        '["cut',
        "[1]",
        '["a",null]',
        '[["a"]]',
        '"a"',
        "null",
        '["a"] x',
        "['a']",
    ),
    *('["a",]', '["a\\x"]', '{"a":"b"}'),
]
PRICES = [0.0, -0.0, -3.0, 4.99, 9.0, 12.99, 49.0, NAN, float("inf")]
MALFORMED_NUMBERS = [
    "",
    " 1",
    "1 ",
    "+1",
    "1.",
    ".5",
    "1e3",
    "7,5",
    "٣",
    "9" * 19,
    "NaN",
    "1\r",
    "x",
]
VALID_VALUES_BY_TYPE = {
    "bigint": ["0", "-5", "007", "180", "2018", "999999"],
    "double": ["7", "7.1", "-0.50", "9.9"],
    "date": ["2020-02-29", "1500-01-31", "2019-12-31"],
}
MALFORMED_DATES = ["2019-02-29", "2020-13-01", "2020-1-01", "2020-01-01T", "0000-01-01"]


class _RandomDataGenerator(random.Random):
    def maybe(self, values: list) -> Any:
        return None if self.random() < 0.15 else self.choice(values)

    def several(self, values: list) -> list | None:
        return self.maybe([self.choices(values, k=self.randrange(6))])

    def comma_list(self, values: list) -> str | None:
        return self.maybe(
            [",".join(self.choices(values, k=self.choice([0, 1, 1, 1, 2, 4])))]
        )

    def with_copies(self, rows: list) -> list:
        return rows + self.choices(rows, k=len(rows) // 4) + rows[:1] * (len(rows) // 2)

    def record(self, **choices: list) -> dict[str, Any]:
        return {name: self.maybe(values) for name, values in choices.items()}


def _generate_film_tables(rng: _RandomDataGenerator) -> dict[str, list]:
    years = ["0079", "0100", "99", "", " 1", "1950", "2001"]
    runtimes = ["90", " +7 ", "-3", "90 min", "", "\t5", "1.5", "9" * 18, "9" * 19]
    people = [
        rng.record(
            primary_name=NAMES, birth_year=years, death_year=[*years, None, None, None]
        )
        | {"nconst": nconst, "known_for_titles": rng.comma_list(TITLE_IDS)}
        | {
            "primary_profession": rng.comma_list(
                ["actor", "actor", "actress", " actor", ""]
            )
        }
        for nconst in PERSON_IDS[:25]
    ]
    for person in people:
        if person["primary_profession"] == "actor" and person["primary_name"] is None:
            person["primary_name"] = "Zed"
    return {
        "title_basics": [
            rng.record(title_type=["movie", "Movie", "short"], primary_title=TITLES)
            | rng.record(is_adult=[0, 1])
            | rng.record(
                start_year=[1949, 1950, 2010, 2011, 2018], runtime_minutes=runtimes
            )
            | {"tconst": tconst, "genres": rng.comma_list(GENRES)}
            | {
                "directors": rng.comma_list(PERSON_IDS),
                "writers": rng.comma_list(PERSON_IDS),
            }
            for tconst in TITLE_IDS[:24]
        ],
        "title_akas": rng.with_copies(
            [
                rng.record(
                    title=TITLES, region_code=["US", "", "us"], language_code=["en", ""]
                )
                | {"title_id": rng.choice(TITLE_IDS), "ordering": ordering}
                for ordering in range(50)
            ]
        ),
        "title_ratings": [
            rng.record(
                average_rating=[1.0, 7.1, 7.2, 10.0], num_votes=[5, 500_000, 1_000_000]
            )
            | {"tconst": tconst}
            for tconst in TITLE_IDS[6:]
        ],
        "title_principals": rng.with_copies(
            [
                rng.record(
                    nconst=PERSON_IDS, category=["actor", "self", ""], job=["", "x"]
                )
                | {
                    "tconst": rng.choice(TITLE_IDS),
                    "ordering": ordering,
                    "characters": characters,
                }
                for ordering, characters in enumerate([None, *CHARACTERS] * 2)
            ]
        ),
        "name_basics": people,
        "regional_cinema": rng.with_copies(
            [
                rng.record(
                    performer_name=NAMES, height_cm=[150, 165, 180], debut_role=TITLES
                )
                | rng.record(
                    release_year=[1950, 1999], title=TITLES, release_month=["MAY", ""]
                )
                | {
                    "director": rng.comma_list(NAMES),
                    "cast_names": rng.comma_list(NAMES),
                }
                | {
                    "genre": rng.choice(
                        [rng.comma_list(GENRES)] * 5 + ["crime,thriller"]
                    )
                }
                | {
                    "sheet": rng.choice(
                        ["movies", "movies", "actors", "actresses", "Actors"]
                    )
                }
                for _ in range(90)
            ]
        ),
    }


def _generate_app_tables(rng: _RandomDataGenerator) -> dict[str, list]:
    sheets = [
        "categories",
        "apps_categories",
        "key_benefits",
        "pricing_plan_features",
        "other",
    ]
    titles = [
        "Trust and security",
        *["Premium Plan"] * 2,
        "premium plan",
        "",
        "a\nb\u2028",
    ]
    authors = [
        "Ana Vel",
        "AnaVel",
        "ana vel",
        "Ana\tVel",
        "",
        " ",
        "_",
        "Quillmoor Yarn Depot",
    ]
    dates = [date(2020, 1, 1), date(2020, 1, 31), date(2020, 2, 29), date(1500, 3, 1)]
    return {
        "apps": [
            rng.record(
                url=["", "u"],
                title=TITLES,
                developer=["Vantrixel Labs", "vantrixel labs"],
            )
            | rng.record(rating=[0.0, 4.9, 5.0, 5.5, NAN], reviews_count=[0, 7, 7, -1])
            | {"id": app_id}
            for app_id in APP_IDS[:12]
        ],
        "app_details": [
            rng.record(app_id=APP_IDS, category_id=["", *"abcdefghijklm"], title=titles)
            | rng.record(
                plan_id=PRODUCT_IDS, description=titles, price=PRICES, feature=titles
            )
            | {
                "row_no": row_no,
                "sheet": rng.choice([*sheets, "pricing_plans", "pricing_plans"]),
            }
            for row_no in rng.sample(range(-500_000, 900_000), 200)
        ],
        "app_reviews": [
            rng.record(
                app_id=APP_IDS, author=authors, rating=[1, 3, 4, 5], posted_at=dates
            )
            | {"row_no": row_no}
            for row_no in rng.sample(range(-500_000, 900_000), 200)
        ],
    }


def _generate_products(rng: _RandomDataGenerator) -> list:
    brands = [
        "Tolvane Pim's",
        "x Tolvane Pim's,y",
        "Tolvane Pim’s",
        "Z&Q's Brindok's",
        "z&q's",
    ]
    categories = ["Snacks", "snacks", "Chews", "Snacks, Candies", "", None]
    return [
        rng.record(
            code=["1", "2"], product_name=NAMES, creator=["bulk-import", "bulk-import "]
        )
        | rng.record(brands=[*brands, "Velmor Cocoa, Velmor", "Velmor Cocoa, Velmor "])
        | rng.record(
            categories=categories, packaging=["Plastic", "plastic", "Plastic,Box", ""]
        )
        | rng.record(
            manufacturing_places=["Dunmarrow, VX"], stores=["Greenhollow Pantry", "x"]
        )
        | rng.record(last_modified_t=[1601855999, 1601856000, 2**62, -1])
        | {"product_id": product_id, "category_tags": rng.several(categories)}
        for product_id in PRODUCT_IDS[:32]
    ]


def _generate_listings(rng: _RandomDataGenerator) -> list:
    ids = ["", "1", "2", "10"]
    reviews = [
        rng.record(
            review_id=PRODUCT_IDS, user_id=PERSON_IDS[:12] + ids, user_name=NAMES
        )
        for _ in range(80)
    ]
    amenities = ["Washer / Dryer", "Washer", "Dryer", "washer", "", "😀", "Ｄ", None]
    return [
        rng.record(
            listing_name=TITLES,
            price=PRICES,
            availability_365=[0, 9],
            bedrooms=[3, 3, 1],
        )
        | rng.record(
            host_id=ids[:3], host_location=NAMES, neighborhood_id=[*ids, *"abcd"]
        )
        | rng.record(neighborhood_name=["East", "east", "West", None])
        | {"listing_id": str(number), "amenities": rng.several(amenities)}
        | {
            "reviews": (
                reviews if number == 7 else rng.several([*reviews, None, None, None])
            )
        }
        for number in range(50)
    ]


def _generate_delimited_line(
    rng: _RandomDataGenerator, feed: Feed, flaw_rate: float
) -> str:
    def generate_field(column: str, data_type: str) -> str | None:
        if data_type != "string":
            malformed_values = (
                MALFORMED_DATES if data_type == "date" else MALFORMED_NUMBERS
            )
            return rng.maybe(
                malformed_values
                if rng.random() < flaw_rate
                else VALID_VALUES_BY_TYPE[data_type]
            )
        if column.endswith(("tconst", "title_id", "known_for_titles")):
            return rng.maybe(TITLE_IDS[:9])
        if column == "nconst":
            return rng.maybe(PERSON_IDS[:9])
        if column.startswith("genre"):
            return rng.comma_list(GENRES)
        return rng.maybe(
            NAMES if column.endswith("name") else [*TITLES, *CHARACTERS, "\\n", "\r"]
        )

    def format_csv_field(value: str | None) -> str:
        text = value or ""
        needs_quotes = '"' in text or "," in text or rng.random() < 0.2
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    values = [
        generate_field(column, data_type) for column, data_type in feed.columns.items()
    ]
    if rng.random() < 2 * flaw_rate:
        values = (values + [""])[: rng.randint(1, len(values) + 1)]
    if feed.dialect is Dialect.TAB:
        return "\t".join("\\N" if value is None else value for value in values)
    line = ",".join(map(format_csv_field, values))
    quote_pos = rng.randint(0, len(line))
    return (
        f'{line[:quote_pos]}"{line[quote_pos:]}' if rng.random() < flaw_rate else line
    )


def _generate_delimited_lines(
    rng: _RandomDataGenerator, feed: Feed, count: int, flaw_rate: float
) -> list[str]:
    return [_generate_delimited_line(rng, feed, flaw_rate) for _ in range(count)]


def _generate_change_line(rng: _RandomDataGenerator) -> str:
    change = rng.record(
        op=["insert", "replace", "remove"] * 3 + ["Insert"], code=["1", "", "é"]
    )
    change |= rng.record(
        product_id=PRODUCT_IDS[:3] * 5 + PRODUCT_IDS[25:], brands=TITLES
    )
    line = json.dumps(
        change | rng.choice([{}] * 9 + [{"x": "y"}, {"code": 1}, {"x": []}])
    )
    return rng.choice(
        [line] * 15 + [line[:-3], f"[{line}]", f"{line} x", f" {line} ", ""]
    )


def _generate_delivery(rng: _RandomDataGenerator) -> list:
    files = {
        f"product_changes-{n}.jsonl": [_generate_change_line(rng) for _ in range(120)]
        for n in (1, 0)
    }
    for feed in DELIMITED_FEEDS:
        separator = "\t" if feed.dialect is Dialect.TAB else ","
        header = separator.join(f"{name} (é😀)" for name in feed.columns)
        malformed_header = rng.choice(
            ["", "a", f"a{separator}", f"a{separator}\\N", '"a', '"a,b",c']
        )
        files |= {
            f"{feed.name}-0.txt": [
                header,
                *_generate_delimited_lines(rng, feed, 40, flaw_rate=0.1),
                "",
            ],
            f"{feed.name}-1.txt": [
                malformed_header,
                *_generate_delimited_lines(rng, feed, 9, flaw_rate=0.3),
            ],
            f"{feed.name}-2.txt": [
                header,
                *_generate_delimited_lines(rng, feed, 5, flaw_rate=0),
            ],
            f"{feed.name}-3.txt": [header],
        }
    batches = {
        "fresh": ["n1", "n2"],
        "taken": ["n3", "a1"],
        "one": ["n4", "n5"],
        "two": ["n5"],
    }
    batches |= {"twice": ["n6", "n6"], "blank": ["n7", ""]}
    for name, ids in batches.items():
        files[f"apps-{name}.csv"] = [
            "header",
            *(f'{key},u,"t,""1""",,,,4.5,3' for key in ids),
        ]
    files["apps-bad.csv"] = ["header", "n1,only two"]
    files["unheard_of-0.csv"] = ["header", '"']
    return build_line_records(files)


def _generate_relational_tables(rng: _RandomDataGenerator) -> dict[str, list]:
    timestamps = [
        datetime(2020, 3, 8, 2, 30),
        datetime(1999, 12, 31, 23, 59, 59, 999_999),
    ]
    return {
        "region": [{"r_regionkey": 0, "r_name": "North"}],
        "nation": [
            {"n_nationkey": n, "n_name": f"N{n}", "n_regionkey": n} for n in range(4)
        ],
        "customer": [
            rng.record(c_name=NAMES, c_nationkey=[0, 1, 9], c_acctbal=[0.5])
            | {"c_custkey": key}
            for key in range(20)
        ],
        "orders": [
            rng.record(
                o_custkey=[1, 2], o_orderstatus=["P", "p", "O", ""], o_totalprice=PRICES
            )
            | rng.record(
                o_orderdate=timestamps, o_orderpriority=["5-LOW", "5-low", "1-URGENT"]
            )
            | {"o_orderkey": key}
            for key in range(-10, 30)
        ],
    }


def write_edge_case_tables(data_dir: Path, seed: int) -> str:
    """Generate every edge-case table and write its rows in random order across three files."""
    rng = _RandomDataGenerator(seed)
    tables = (
        _generate_film_tables(rng)
        | _generate_app_tables(rng)
        | _generate_relational_tables(rng)
    )
    tables |= {
        "food_products": _generate_products(rng),
        "listings": _generate_listings(rng),
    }
    tables["dump_lines"] = _generate_delivery(rng)
    for table, rows in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            add_rows(data_dir, table, rows[part::3])
    return str(data_dir)
