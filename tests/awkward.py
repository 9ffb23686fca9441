"""Small synthetic test tables with many nulls, ties, duplicates and skewed keys."""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tallyhouse.sources.tables import SCHEMAS
from tests.support import make_numbered_lines, write_rows

STARS = "*" * 29
STATUSES = [
    "COMPLETE",
    "PENDING",
    "PENDING",
    "HELD",
    "SUSPECT",
    "held",
    "HELD ",
    "",
    "É",
    "🌿",
    None,
]
TEXTS = [
    "plain",
    "",
    ' "quoted", ',
    "back\\slash\\",
    "小型 lamp 🌿",
    "null",
    "#1",
    None,
]
# Timestamps around midnight in UTC and New York, a DST transition and a year boundary.
EDGE_CASE_EPOCH_MS = [
    0,
    1394341199999,
    1394341200000,
    1404172799999,
    1404172800000,
    1420070399999,
]
START = datetime(2014, 7, 1)


def write_empty_tables(output_dir: Path) -> str:
    for table in SCHEMAS:
        write_rows(output_dir / f"{table}.parquet", table, [])
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    for table, rows in generate_edge_case_tables(seed).items():
        write_rows(output_dir / f"{table}.parquet", table, rows)
    return str(output_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    random = Random(seed)
    tables = {
        "order_records": _add_duplicates(
            random, [(n, *_random_order_values(random)) for n in range(1, 90)]
        ),
        "order_updates": _add_duplicates(
            random, [_random_update(random, n) for n in range(250)]
        ),
        "order_items": _add_duplicates(
            random, [_random_item(random, n) for n in range(1000)]
        ),
        "product_records": _add_duplicates(
            random, [_random_product(random, n) for n in range(1, 50)]
        ),
        "order_text": _random_export(random, _random_order_line),
        "product_text": _random_export(random, _random_product_line),
        "log_lines": log_lines(random),
        "log_files": [
            (
                path,
                "\n".join(_random_log_line(random) for _ in range(n_lines))
                + terminator,
            )
            for path, n_lines, terminator in [
                ("a/.hidden", 40, "\n"),
                ("a/_b/50% of it.log", 400, ""),
                ("é/x.gz", 9, "\r\n"),
                ("empty", 0, ""),
                ("empty too", 0, ""),
                ("blank", 0, "\n"),
                ("blank too", 0, "\n"),
            ]
        ],
        "search_terms": list(
            enumerate(["db", "db", "**", "(", "a.b", " ", "nowhere", "", None])
        ),
        "orders": [
            (
                n,
                random.choice(STATUSES),
                random.choice([None, START + timedelta(hours=n)]),
            )
            for n in range(60)
        ],
        "lineitem": [
            (
                random.randrange(70),
                random.choice([0.1, 59.970000000000006, -3.0, None, float("nan")]),
            )
            for _ in range(200)
        ],
    }
    for rows in tables.values():
        random.shuffle(rows)
    return tables


def log_lines(random: Random) -> list[tuple]:
    """Generate log lines with line number gaps, in files that span chunk and slice boundaries."""
    rows = []
    for path, start, n_lines in [
        ("big.log", 16_000, 900),
        ("é b.log", 3_950, 300),
        ("Z.log", 1, 200),
    ]:
        line_numbers = sorted(
            random.sample(range(start, start + n_lines * 11 // 10), n_lines)
        )
        rows += [(path, line_no, _random_log_line(random)) for line_no in line_numbers]
    rows += make_numbered_lines(
        "cut.log",
        ["db error: Exception", *["\tat deep(1)"] * 230, "db ERROR exception"],
    )
    return rows + make_numbered_lines("no entries.log", ["", "db", ""])


def _add_duplicates(random: Random, rows: list[tuple]) -> list[tuple]:
    return rows + random.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 4)


def _random_skewed_key(random: Random, max_key: int) -> int:
    return 1 if random.random() < 1 / 3 else random.randint(1, max_key)


def _random_order_values(random: Random) -> tuple:
    midnight = (
        1404187200000 + random.randrange(-20, 200, random.choice([1, 7])) * 86_400_000
    )
    date = random.choice(
        [midnight, midnight, midnight, random.choice(EDGE_CASE_EPOCH_MS), None]
    )
    return (
        date,
        random.choice([None, *[_random_skewed_key(random, 20)] * 9]),
        random.choice(STATUSES),
    )


def _random_update(random: Random, update_id: int) -> tuple:
    changed_at = START + timedelta(
        hours=24 * random.randint(-10, 20), seconds=random.choice([0, 0, 1])
    )
    delay = timedelta(minutes=random.choice([0, 60, 61, 9000]))
    return (
        update_id,
        _random_skewed_key(random, 100),
        *_random_order_values(random),
        changed_at,
        changed_at + delay,
    )


def _random_item(random: Random, item_id: int) -> tuple:
    quantity = random.choice([1, 1, 3, 0, -1, 12])
    price = random.choice([19.99, 0.1, 250.0])
    values = [
        _random_skewed_key(random, 110),
        _random_skewed_key(random, 55),
        quantity,
        quantity * price,
        price,
    ]
    if random.random() < 0.1:
        values[3] += 0.01
    return item_id, *(None if random.random() < 0.06 else value for value in values)


def _random_product(random: Random, product_id: int) -> tuple:
    price = random.choice([None, 0.0, -5.0, 100.0, 99.99, 99.99, 19.99, 4.25, 1999.0])
    text = random.choice([*TEXTS, "two\nlines", "cr\r\nlf\r"])
    return (
        product_id,
        random.choice([None, 1, 1, 2, 3]),
        text,
        random.choice(TEXTS),
        price,
        "u",
    )


def _random_export(random: Random, make_line) -> list[tuple]:
    paths = ["a", "a.txt", "B/_late.txt", "é 100%.txt", "z/z:1"]
    return [
        row
        for path in paths
        for row in make_numbered_lines(path, [make_line(random) for _ in range(70)])
    ]


def _random_numeric_field(random: Random, max_key: int) -> str:
    edge_cases = [
        " +007 ",
        "-0",
        "9223372036854775807",
        "9223372036854775808",
        "",
        "1.0",
        "\t1",
        "٣",
        "1_0",
    ]
    return (
        random.choice(edge_cases)
        if random.random() < 0.15
        else str(_random_skewed_key(random, max_key))
    )


def _random_delimited_line(random: Random, separator: str, fields: list) -> str:
    fields = ["null" if field is None else field for field in fields]
    return separator.join(
        random.choice([*[fields] * 8, [*fields, "extra", ""], fields[:-1], []])
    )


def _random_order_line(random: Random) -> str:
    dates = [
        "2014-07-01 00:00:00.0",
        "2014-06-30",
        "2013-07-09 1-2",
        "x2014-07",
        "2014/07",
        "",
        " -",
    ]
    fields = [
        _random_numeric_field(random, 100),
        random.choice([*dates, None]),
        _random_numeric_field(random, 20),
    ]
    return _random_delimited_line(
        random, ",", [*fields, random.choice([*STATUSES, "A" * 25, '"a"'])]
    )


def _random_product_line(random: Random) -> str:
    prices = [
        "19.99",
        " 4.25E1 ",
        "99.995",
        "99.994",
        "-0.005",
        "5.",
        ".5",
        "1e9",
        "NaN",
        "12,99",
        "",
    ]
    texts = random.choices(TEXTS, k=2)
    return _random_delimited_line(
        random,
        "|",
        [
            _random_numeric_field(random, 60),
            _random_numeric_field(random, 4),
            *texts,
            random.choice(prices),
            "u",
        ],
    )


def _random_log_line(random: Random) -> str:
    if random.random() < 0.35:
        traces = [
            "\tat a.b(line 3)",
            "\tat db.Pool.take(1)",
            "\tat ",
            "error db Exception",
            " \t",
            "",
        ]
        return random.choice(
            [*traces, STARS, STARS, STARS + STARS + "\r", STARS[1:], "2014-07-0"]
        )
    event_time = START + timedelta(
        minutes=10 * random.randrange(300), milliseconds=random.choice([0, 0, 1])
    )
    timestamp = event_time.isoformat(" ", "milliseconds")
    timestamp = random.choice(
        [*[timestamp] * 20, "2014-02-30 00:00:00.000", "2014-07-01 24:00:00.000"]
    )
    fields = [
        f"req={random.randrange(400):x} retry_of={random.randrange(400):x}",
        f"order={_random_skewed_key(random, 120)}",
        random.choice(["order=unknown", "order=" + "1" * 19]),
        f"took={random.choice([0, 5, 70_000, 10**17, 10**18, random.randrange(300)])}ms",
    ]
    messages = [
        "ddbb db\u00a0",
        "timeout \v",
        "db PoolException!",
        "db NoExceptions Exception",
        "é\rok",
    ]
    parts = [
        *(field for field in fields if random.random() < 0.3),
        random.choice(messages),
    ]
    level = random.choice(["INFO", "INFO", "ERROR", "ERRORS"])
    return f"{timestamp} {level} [{random.choice(['cart', 'cart', 'db', 'Cart'])}] {' '.join(parts)}"
