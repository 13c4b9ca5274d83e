"""Generate a small synthetic snapshot dense in ties, nulls, boundary values and malformed text.

Values are sampled from short lists so that rows collide in every way the tables allow.
"""

import random
from datetime import date, datetime, timedelta

from stallbook.catalog import (
    CATEGORY_LATEST,
    CATEGORY_TREE,
    FEEDS,
    LOAD_LEDGER,
    MEASURES,
    SALES_LATEST,
    SALES_WEEKLY,
)

MAX_BIGINT = 2**63 - 1
LONG_ID = "é" * 99 + "🎁"
MARKETPLACES = ["us", "us", "us", "US", "", "u s/="]
ASINS = ["A", "A", "A", "a", "A ", "", "Ｂ", "🎁", *"CDEFGHIJKLMNOP"]
SELLER_LISTS = [
    *[
        None,
        "",
        "|",
        "||",
        "A",
        "A",
        "B",
        "a",
        " A",
        "A|",
        "|A",
        "A|A",
        "A||",
        "A||B",
        "B|A",
    ],
    *[
        "A|B|C",
        "A|\n",
        "Ｓ|🎁",
        f"{LONG_ID}x|{LONG_ID}y",
        "|".join("DEFGHIJKLMNOPQ"),
        "X|Y",
        "Y|Z",
    ],
]
BREADCRUMBS = [
    *[
        None,
        "",
        "|",
        "10",
        "10|",
        "9|1",
        "10|2",
        "10|2|3",
        "10|02",
        "10| 2",
        "10|x|3",
        "-1|4",
    ],
    *["10|1|2|3|4|5|6|7|8", "10|1.5|2e1|12abc", f"10|{MAX_BIGINT}0", "10|10"],
]
AMOUNTS = [
    None,
    "0",
    "0.01",
    "-0.05",
    "2.01",
    "3",
    "3",
    "7",
    "100",
    "999999999999999999.99",
]
TEXTS = [
    None,
    "",
    "Acme",
    "acme ",
    'a "b", c',
    "line\r\nbreak",
    "back\\slash\\",
    "Ｚ",
    "🎁",
]
DAYS = [
    date(2024, 12, 16) + timedelta(days)
    for days in (0, 7, 7, 14, 14, 16, 21, 35, 42, 49, 56)
]
LAUNCH_TIMES = [
    None,
    None,
    datetime(1, 1, 1),
    datetime(2024, 3, 31, 23, 59, 59),
    datetime(2024, 4, 1),
]
LOAD_TIMES = [
    datetime(2024, 11, 20),
    datetime(2024, 11, 20, 23, 59, 59),
    datetime(2024, 12, 1),
    datetime(2025, 1, 10, 1),
    datetime(2025, 3, 9, 2, 30),
]

NUMBER_TEXTS = [
    *[
        "1",
        "2",
        "7.25",
        "-3",
        "",
        " 4",
        "4 ",
        "+5",
        "$5",
        "1,299",
        ".5",
        "5.",
        "-2.5",
        "1.005",
    ],
    *[
        "1.2e3",
        "1e",
        "1e-3",
        "1e400",
        "-1e400",
        "1e-400",
        "0e400",
        "99.95",
        "9" * 25,
        "NaN",
        "٣",
    ],
    *["1.2500", "1200e-2", "-", "\\N", "NULL", "null"],
]
DATE_TEXTS = [
    *["2024-12-23"] * 12,
    *["2024-12-29"] * 12,
    *[
        "2025-03-09 02:30:00",
        "2025-03-09T02:30:00",
        "0001-01-01",
        "9999-12-31",
        "0000-01-01",
    ],
    *[
        "2025-02-30",
        "2025-1-6",
        "2025-01-06 24:00:00",
        " 2025-01-06",
        "2025-01-06\n",
        "",
        "\\N",
    ],
]
FIELD_TEXTS = {
    "string": [
        *filter(None, TEXTS),
        "",
        "\\N",
        "NULL",
        "A|B",
        '"',
        ",",
        "\n\n",
        "🎁" * 1001,
    ],
    "date": DATE_TEXTS,
    "timestamp_ntz": DATE_TEXTS,
    "boolean": ["true", "TRUE", "False", "1", "0", "0.4", "0.5", "yes", "", "\\N"],
}


def generate_edge_case_tables(seed):
    """Return rows for every table in a snapshot, keyed by table name."""
    rng = random.Random(seed)
    weekly_rows = _deduplicate([_random_sale(rng) for _ in range(900)], SALES_WEEKLY)
    latest_rows = _deduplicate(
        [_random_restatement(rng, weekly_rows) for _ in range(150)], SALES_LATEST
    )
    category_rows = [_random_category(rng) for _ in range(300)]
    return {
        "sales_weekly": weekly_rows,
        "sales_latest": latest_rows,
        "sales_staged": _random_staged_rows(rng, weekly_rows),
        "category_tree": _deduplicate(category_rows, CATEGORY_TREE),
        "category_latest": _deduplicate(category_rows, CATEGORY_LATEST),
        "load_ledger": _deduplicate(
            [_random_ledger_entry(rng) for _ in range(80)], LOAD_LEDGER
        ),
        "landing_files": list(
            {row["path"]: row for row in _random_landing_files(rng)}.values()
        ),
    }


def _deduplicate(rows, spec):
    return list({tuple(row[name] for name in spec.key): row for row in rows}.values())


def _random_audit_fields(rng):
    return {
        "created_datetime": rng.choice(LOAD_TIMES),
        "modified_datetime": rng.choice(LOAD_TIMES),
    }


def _random_week(rng, start_dates):
    start_date = rng.choice(start_dates)
    return {
        "marketplace": rng.choice(MARKETPLACES),
        "year": rng.choice([2024, 2025, 2025]),
        "week": rng.choice(["07", "07", "7", ""]),
        "start_date": start_date,
        "end_date": start_date + timedelta(rng.choice([6] * 12 + [0, -1, 70])),
    }


def _random_sale(rng):
    choices = {
        "root_category_id": [10, 10, 10, 10, 9, -1],
        "asin": ASINS,
        "is_available": [None, 0, 0, 0, 1, 2],
        "category_rank": [None, 0, 1, 5, 80, MAX_BIGINT, -MAX_BIGINT - 1],
        "subcategory_rank": [None, 1],
        "brand": TEXTS,
        "name": [None, "Acme kettle", "Acme kettle", 'a "b",\r\nc\\ 🎁'],
        "image_url": [None, None, "", "x.jpg"],
        "price": [None, "0", "-1", "5", "6.5", "99999999.99"],
        "review_count": [None, 3, MAX_BIGINT],
        "ratings": [None, "4.5", "-0.1", "5.1", "5.0"],
        "breadcrumb_path_category_ids": BREADCRUMBS,
        "first_date_available": LAUNCH_TIMES,
        "seller_ids": SELLER_LISTS,
        "seller_id_mode": SELLER_LISTS,
        "seller_types": [None, "1P"],
        **dict.fromkeys(MEASURES, AMOUNTS),
    }
    row = {name: rng.choice(options) for name, options in choices.items()}
    if row["asin"] in "CD":
        row |= dict.fromkeys(
            ["brand", "name", "breadcrumb_path_category_ids", "seller_id_mode"]
        )
    return row | _random_week(rng, DAYS) | _random_audit_fields(rng)


def _random_restatement(rng, weekly_rows):
    new_values = _random_sale(rng)
    changed_columns = rng.sample(sorted(new_values), rng.choice([0, 1, 3, 8]))
    return rng.choice(weekly_rows[:120]) | {
        name: new_values[name] for name in changed_columns
    }


def _random_staged_rows(rng, weekly_rows):
    new_rows = [_random_sale(rng) for _ in range(60)]
    rows = []
    for line_no in range(300):
        lineage = {
            "source_path": rng.choice(["a", "B", "Ｃ", "🎁"]),
            "line_no": line_no,
        }
        null_keys = dict.fromkeys(
            name for name in SALES_WEEKLY.key if rng.random() < 0.04
        )
        row = (
            _random_restatement(rng, rng.choice([weekly_rows, new_rows]))
            | lineage
            | null_keys
            | _random_audit_fields(rng)
        )
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _random_category(rng):
    ids = [0, 1, 2, 3, 4, 8, 10, -1, MAX_BIGINT]
    choices = {
        "category_id": ids,
        "preceding_category_id": [None, None, 77, *ids],
        "active": [None, True, True, False],
        "category_name": [None, "", "Toys", "toys"],
        "path_by_id": [None, "10", "10|2", "10|2|3", "2"],
        "category_tree_level": [None, 0, 1, 2, 2**31 - 1],
        "subcategory_count": [None, 0, 1],
    }
    week = _random_week(rng, DAYS[:4])
    week["end_date"] = week["start_date"] + timedelta(6)
    return (
        {name: rng.choice(options) for name, options in choices.items()}
        | week
        | _random_audit_fields(rng)
    )


def _random_ledger_entry(rng):
    choices = {
        "table_name": ["sales_weekly", "sales_weekly", "category_tree", "retired"],
        "marketplace": ["us", "0"],
        "root_category_id": [10, 9, -1],
        "year": [2025, 2025, 0],
        "week": ["04", "4", "004", "07", "0"],
        "file_name": ["old.csv", "gone.csv"],
    }
    return {
        name: rng.choice(options) for name, options in choices.items()
    } | _random_audit_fields(rng)


def _random_landing_files(rng):
    file_names = [
        "a.csv",
        "B.csv",
        "old.csv",
        "_h.csv",
        ".h.csv",
        "t 1:2.csv",
        "%41+[x]*é.csv",
        "x.CSV",
    ]
    partition_values = {
        "marketplace": ["us", "us", "u%73", "toolong"],
        "root_category_id": ["10", "10", "9.5x", ""],
        "year": ["2025", "2025", "1e99"],
        "week": ["07", "7"],
    }
    for feed in FEEDS:
        for _ in range(40 if feed is SALES_WEEKLY else 10):
            layout = [
                f"{key}={rng.choice(partition_values[key])}" for key in feed.folder_keys
            ]
            nonstandard_layouts = [
                [],
                layout[:1],
                layout[::-1],
                [*layout, "_retry"],
                [*layout, "batch=2"],
            ]
            malformed_layouts = [
                [*layout, "marketplace=de"],
                [*layout[:-1], f"{layout[-1]}=2"],
            ]
            folders = rng.choice(
                [layout] * 12 + nonstandard_layouts + malformed_layouts
            )
            arrived_at = datetime(2025, 3, rng.choice([11, 12, 13, 20]))
            corrupt_header = feed is SALES_LATEST and arrived_at.day == 20
            yield {
                "path": feed.folder + "/".join([*folders, rng.choice(file_names)]),
                "arrived_at": arrived_at,
                "modified_at": datetime(2020, 1, 1),
                "content": _random_file_content(rng, feed, folders, corrupt_header),
            }


def _random_file_content(rng, feed, folders, corrupt_header):
    partition_columns = [folder.partition("=")[0] for folder in folders]
    fields = [field for field in feed.fields if field.name not in partition_columns]
    if rng.random() < 0.2:
        fields[-6:] = reversed(fields[-6:])
    header = [field.name for field in fields]
    if corrupt_header:
        header = rng.choice(
            [[], header[1:], [*header, "asin", "Asin", ""], [";".join(header)]]
        )
        if not header:
            return ""
    records = [header]
    for _ in range(rng.choice([0, 3, 12])):
        record = [
            rng.choice(FIELD_TEXTS.get(field.type, NUMBER_TEXTS)) for field in fields
        ]
        if "asin" in header:
            record[header.index("asin")] = rng.choice(
                ["A", "A", "a", "", "\\N", "x" * 41]
            )
        records.append(
            (record + ["", "spare"])[: len(record) + rng.choice([0] * 9 + [2, -1, -9])]
        )
    return "\ufeff" * (rng.random() < 0.2) + as_csv(rng, records)


def as_csv(rng, records):
    """Serialize records as CSV with random optional quoting, line endings and blank lines."""

    def format_field(field, is_only_field):
        needs_quotes = set(field) & set(',"\r\n') or (is_only_field and not field)
        return (
            '"' + field.replace('"', '""') + '"'
            if needs_quotes or rng.random() < 0.2
            else field
        )

    line_endings = rng.choice(
        [["\n"], ["\r\n"], ["\n", "\r\n", "\n\n", "\r\n\r\n", "\n\r\n"]]
    )
    lines = [
        ",".join(format_field(field, len(record) == 1) for field in record)
        for record in records
    ]
    text = "".join(line + rng.choice(line_endings) for line in lines)
    return rng.choice([""] * 9 + line_endings) + rng.choice([text, text.rstrip("\r\n")])
