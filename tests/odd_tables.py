"""Small fuzzed tables of edge-case rows. All data, including the corrupted text, is synthetic."""

import gzip
import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from logweir.schemas import TABLE_SCHEMAS
from tests.builders import (
    START_TIME,
    make_arrow_table,
    make_log_line,
    record,
    run,
    stamp,
)

HOSTS = ["proxy.example"] * 6 + [
    "a.example",
    "A.example",
    "\xe9.example",
    "192.0.2.7",
    'q"[.example',
    "b",
    "c",
    "d",
]
PAGES = ["/"] * 4 + [
    "/a/",
    "/a/b.html",
    "/A/",
    "//a/",
    "/\xfc.html",
    "/q?x=/y/",
    "/z/1.html",
    "/z/2.html",
    "x.html",
]
PATHS = [*PAGES, "/i.png", "/a/b/c.png", "", "*", "/x\\y", "/c,d", "/" + "long" * 600]
EDGE_CASE_STRINGS = [
    "",
    " a",
    "a ",
    '"',
    'a""b',
    "a,b",
    "\\",
    '\\"',
    "#",
    "a\tb",
    "a\nb",
    "a\r\nb",
    "\x00",
    "\U0001f600",
]
STATUSES = [200] * 8 + [304, 404, 404, 500, 399, 400, 599, 600, 0, 40400]
SIZES = [0, 1, 1023, 1280, 1048575, -1, -1280, 2**32 + 5, 2**50 + 2**48]
TIMESTAMPS = [
    "31/Jun/2023:10:00:00 +0000",
    "29/Feb/2023:10:00:00 +0000",
    "29/Feb/2000:10:00:00 +0000",
    "29/Feb/1900:10:00:00 +0000",
    "99/Jul/2023:99:00:00 +0000",
    "01/May/2023:24:00:00 +0000",
    "01/May/2023:00:00:60 +0000",
    "01/May/2023:05:30:00 +0530",
    "01/May/2023:00:00:00 +9999",
    "01/May/2023:00:00:00 -1800",
    "01/May/2023:00:00:00 +1801",
    "01/May/2023:00:00:00 +0060",
    "01/Jan/1970:00:00:07 +0530",
    "10/Oct/1582:12:00:00 +0000",
    "01/Jan/0000:00:00:00 +0000",
    "12/Mar/2023:02:30:00 -0330",
]
NUMBERS = [
    "+200",
    "0200",
    "4_04",
    "4__04",
    "_1",
    "1_",
    "-",
    "--",
    "-0",
    "1.0",
    "1e3",
    "0x1",
    "\xb2",
    "0" * 30 + "7",
]
OUT_OF_RANGE = [
    "2147483647",
    "2147483648",
    "-2147483648",
    "-2147483649",
    "9223372036854775808",
]
REQUESTS = [
    "",
    " ",
    "GET",
    "GET /",
    "GET  /",
    "GET / ",
    "a b c d",
    "GET\t/ x",
    "GET /\xa0x",
    'GET /"q" x',
    "\x00 \x01",
]
RATES = [
    "1.25E-2",
    "5e-7",
    "1.5e-6",
    "0.00000050000000000001",
    ".5",
    "1.",
    "-0.25",
    "9999.9999995",
    "1e999",
    "NaN",
]
SAMPLES = [
    None,
    "[]",
    '["a"',
    '["a"] x',
    "[1]",
    '["a", null]',
    "['a']",
    '"a"',
    ' [ "\\u00e9\\n" , "" ] ',
    '[["a"]]',
]


def corrupt_text(random: Random, text: str) -> str:
    """Apply a random mutation, such as inserting, deleting or replacing a character, truncating or appending."""
    position = random.randrange(len(text) + 1)
    char = random.choice(' "[]\t\xa0\x85\x1c-_0x\\')
    mutations = [
        text[:position] + char + text[position:],
        text[:position] + text[position + 1 :],
        text[:position] + char + text[position + 1 :],
        text[:position],
        char + text + char,
        text + ' "-" "agent"',
        text + text,
        char * random.randrange(3),
    ]
    return random.choice(mutations)


def generate_fuzzed_line(random: Random) -> str:
    def maybe_choose(values: list, default=None):
        return random.choice(values) if random.random() < 0.12 else default

    line = make_log_line(
        random.choice(HOSTS),
        random.randrange(2 * 86400),
        random.choice(PATHS),
        maybe_choose(NUMBERS + OUT_OF_RANGE, random.choice(STATUSES)),
        maybe_choose(NUMBERS + OUT_OF_RANGE, random.choice(SIZES)),
        maybe_choose(REQUESTS),
        maybe_choose(TIMESTAMPS),
    )
    return corrupt_text(random, line) if random.random() < 0.35 else line


def _log_lines(random: Random) -> list[tuple]:
    fuzzed_lines = [generate_fuzzed_line(random) for _ in range(700)]
    lines_by_file = {
        -3: ["", "junk"],
        2: fuzzed_lines[:500],
        5: [make_log_line()],
        9: fuzzed_lines[:20],
        2**40: fuzzed_lines[500:],
    }
    return [
        (file_id, f"{file_id}.log", i * 997 - 2000, line)
        for file_id, lines in lines_by_file.items()
        for i, line in enumerate(lines)
    ]


def _log_uploads(random: Random) -> list[tuple]:
    def make_content(line_ending: str) -> bytes:
        return line_ending.join(generate_fuzzed_line(random) for _ in range(40)).encode(
            "latin-1"
        )

    plain_content = make_content("\n") + b"\n"
    gzip_content = gzip.compress(make_content("\r\n"))
    files = [
        ("a.log", plain_content),
        ("b.log.gz", gzip_content),
        ("copy.log", plain_content),
        (
            "members.gz",
            gzip.compress(make_content("\r") + b"\r")
            + gzip.compress(b"\n" + make_content("\n")),
        ),
        ("cut.gz", gzip_content[:-5]),
        ("plain.gz", plain_content),
        ("upper.GZ", gzip_content),
        ("empty.log", b""),
        ("empty.gz", b""),
        ("nothing.gz", gzip.compress(b"")),
        ("blank.log", b"\n\r\n\r"),
    ]
    return [(100 - 7 * i, *file) for i, file in enumerate(files)]


def _access_records(random: Random) -> list[dict]:
    rows, second = [], 0
    for _ in range(900):
        second += random.choice(
            [0] * 6 + [1, 2, 30, 59, 60] * 5 + [1799, 1800, 1801, 3600, 3601]
        )
        host, path = random.choice([*HOSTS, ""]), random.choice(
            PATHS + PAGES + ["a\tb", "/x\ny/"]
        )
        rows.append(
            record(host, second, path, random.choice(STATUSES), random.choice(SIZES))
        )
    for timestamp in [
        *TIMESTAMPS,
        "",
        "junk",
        stamp().upper(),
        stamp() + " ",
        stamp()[:-6],
    ]:
        day = random.choice(["2023-06-31", "1970-01-01", "2023-5-1"])
        hour = random.choice([-1, 100])
        rows += [
            record(status=500, log_timestamp=timestamp, log_date=day, log_hour=hour)
        ] * 5
    rows += [
        record("edge.example", 21600 + step * 1800 - 1, PAGES[3 + step])
        for step in range(4)
    ]
    for host in range(9):
        rows += [
            record(f"scan{host}", 9000, f"/{host // 4}-{host + step % 2}", 404)
            for step in range(5)
        ]
    rows += [
        record("island.example", step, f"/island/{step % 2}.html") for step in range(4)
    ]
    ids = random.sample(range(-(10**5), 10**5), len(rows))
    return [{"record_id": record_id, **row} for record_id, row in zip(ids, rows)]


def _make_tsv_line(random: Random, *fields) -> str:
    values = [
        (
            random.choice(NUMBERS + OUT_OF_RANGE + ["", " 1"])
            if random.random() < 0.06
            else str(f)
        )
        for f in fields
    ]
    return (
        corrupt_text(random, "\t".join(values))
        if random.random() < 0.15
        else "\t".join(values)
    )


def _staged_lines(random: Random) -> list[tuple]:
    def make_line() -> str:
        date_and_hour = (
            f"2023-04-0{random.randrange(3)}",
            random.choice([-1, 0, 23, 24]),
        )
        request = ("GET", random.choice(PATHS), "HTTP/1.0")
        return _make_tsv_line(
            random,
            random.choice(HOSTS),
            *date_and_hour,
            *request,
            random.choice(STATUSES),
            random.randrange(999),
        )

    return [(i % 3, -i, make_line()) for i in range(300)] + [
        (7, 1, " \t "),
        (8, 1, "x"),
    ]


def _legacy_records(random: Random) -> list[tuple]:
    values_by_type = {
        "string": [None, "", " x", "y"],
        "int": [None, 0, 200, -1],
        "bigint": [None, 0, 2**40],
        "timestamp_ntz": [
            None,
            None,
            None,
            datetime(2023, 3, 12, 2, 30),
            datetime(999, 1, 1, 23),
        ],
    }
    timestamp_strings = [
        None,
        "",
        "junk",
        *TIMESTAMPS,
        stamp().upper(),
        stamp().lower(),
        stamp()[:20],
        stamp()[:19],
        stamp()[1:],
    ]

    def make_document() -> dict:
        fields = TABLE_SCHEMAS["legacy_records"]["doc"].dataType
        values = {
            field.name: random.choice(values_by_type[field.dataType.simpleString()])
            for field in fields
        }
        return {**values, "ts_text": random.choice(timestamp_strings)}

    return [(i // 2, make_document()) for i in range(150)] + [(1, None)] * 2


def _run_id(random: Random) -> str:
    return random.choice(
        ["run0"] * 8 + [f"run{i}" for i in range(16)] + ["RUN0", "ghost"]
    )


def _result_lines(random: Random) -> list[tuple]:
    def make_fields(query_name: str) -> tuple:
        day = random.choice(["2022-01-01", "2022-02-30", "2022-1-1", ""])
        host_count = random.choice([3, 3, 2**31])
        if query_name == "q2":
            return random.choice(PATHS), 5, 70, host_count
        if query_name == "q3":
            return (
                day,
                random.choice([0, 23, 40000]),
                1,
                8,
                random.choice(RATES),
                host_count,
            )
        return day, random.choice(STATUSES), 5, 70

    query_names = [
        random.choice(["q1", "q2", "q3", "q3", "Q1", "q4"]) for _ in range(500)
    ]
    run_ids = [random.choice([_run_id(random), "run17", "run18"]) for _ in query_names]
    return [
        (run_ids[i], name, i, _make_tsv_line(random, *make_fields(name)))
        for i, name in enumerate(query_names)
    ]


def _run_tables(random: Random) -> dict[str, list]:
    def make_rows(num_rows: int, make_values) -> list[tuple]:
        ids = random.sample(range(-500, 500), num_rows)
        return [
            (
                row_id,
                _run_id(random),
                random.choice(["pig", "Pig", "mongodb"]),
                *make_values(),
            )
            for row_id in ids
        ]

    def pick_timestamp() -> datetime | None:
        return random.choice(
            [
                None,
                START_TIME,
                START_TIME + timedelta(seconds=8),
                START_TIME + timedelta(seconds=3),
            ]
        )

    def pick_date() -> date:
        return random.choice([date(2022, 1, 1), date(2022, 1, 2), date(1582, 10, 10)])

    def pick_hour() -> int:
        return random.choice([0, 100])

    def pick_count() -> int:
        return random.choice([0, 1, 1, 1234567, -1000])

    runs = [
        run(
            f"run{i}",
            random.choice([0, 9, 10, 100]),
            random.choice(["pig", "Pig", "mongodb"]),
            batch_size=random.choice([0, -1, 10]),
            total_records=random.choice([2, 3]),
            runtime_seconds=Decimal(random.choice(["0", "-1", "0.001", "2.5", "7"])),
        )
        for i in range(20)
    ]
    rates = [Decimal(text) for text in ("0", "0.012250", "0.012350", "1", "1234.5")]
    samples = [*SAMPLES, json.dumps(["x" * 90, "\U0001f600" * 81, " c ", "d"])]
    return {
        "etl_runs": runs,
        "run_batches": make_rows(
            70,
            lambda: (
                random.randrange(1, 5),
                10,
                pick_count(),
                pick_timestamp(),
                pick_timestamp(),
            ),
        ),
        "run_daily_traffic": make_rows(
            90,
            lambda: (
                "q1",
                pick_date(),
                random.choice([200, 404]),
                pick_count(),
                random.choice(SIZES),
            ),
        ),
        "run_top_resources": make_rows(
            120,
            lambda: (
                "q2",
                random.choice(EDGE_CASE_STRINGS),
                pick_count(),
                random.choice(SIZES),
                1,
            ),
        ),
        "run_hourly_errors": make_rows(
            90,
            lambda: (
                "q3",
                pick_date(),
                pick_hour(),
                pick_count(),
                pick_count(),
                random.choice(rates),
                1,
            ),
        ),
        "run_malformed": [
            (-n, f"run{n % 12}", "pig", *range(9), samples[n % len(samples)])
            for n in range(14)
        ],
    }


def generate_fuzzed_rows(seed: int = 1) -> dict[str, list]:
    random = Random(seed)
    builders = (
        _log_lines,
        _log_uploads,
        _access_records,
        _staged_lines,
        _legacy_records,
        _result_lines,
    )
    return {
        **{builder.__name__.lstrip("_"): builder(random) for builder in builders},
        **_run_tables(random),
    }


def write_tables(output_dir: Path, rows_by_table: dict[str, list]) -> Path:
    """Write every table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return output_dir
