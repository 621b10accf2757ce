"""Six small test tables of edge-case rows.

All records, names and malformed payloads are synthetic.
"""

import json
from datetime import timedelta
from itertools import cycle

from tests.support import at, b64

VALID_RECORDS = [
    '{"Year": 1901, "Category": "Physics", "Full Name": "A", "Sex": "Male", "Birth Country": "Old (New)"}',
    '{"Year": "1903", "Category": "Physics", "Full Name": "B", "Sex": "Female", "Birth Country": "A/B"}',
    '{"Year": "1903", "Category": "Physics", "Full Name": "B", "Sex": null, "Birth Country": "x=y%20"}',
    '{"Year": 1987.0, "Category": 7, "Full Name": true, "Sex": "", "Birth Country": ""}',
    '{"Year": "", "Category": "", "Full Name": "", "Birth Country": " "}',
    '{"Year": null, "Category": null, "Full Name": null, "Sex": null, "Birth Country": null}',
    r'{"Year": -5, "Full Name": "Señora \"Q\"\n", "Birth Country": "Côte d' "'" r'X"}',
    ' {"Birth Country": "Île", "Full Name": "名前 😀", "Category": "Peace", "Year": " 1910 "}\t',
    "{}",
    '{"Year": "+1920", "Category": "Peace", "Birth_Country": "Respelled", "Sex\\t": "Male"}',
    '{"Birth Country": null, "Birth_Country": "Second", "birth country": "Third", "SEX": "F", "sex": "M"}',
    '{" Birth Country ": "Padded", "category": "lower", "Año": 2025, "Source.Version": "1.2"}',
    '{"processing_date": {"inner": 1}, "_corrupt_record": 5, "": 1, "a`b": true, "${x}": 1, "line": 2}',
    '{"a/b": {"~": [[1, "x"], [], {"*": null}], "0": {}}, "Tags": ["x", "x", null], "Empty": {}}',
    '{"Big": 9223372036854775808, "Whole": 9223372036854775807, "Mixed": 1, "Never": null, "Tags": []}',
    '{"Mixed": "1", "Amount": 1, "Text": "{\\"Year\\": 1}", "Cased": {"a": 1, "A": 2}}',
    '{"Amount": 2.5, "Note": "] , NaN }", "Year": "99999999999", "Category": "Peace"}',
]

INVALID_RECORDS = [
    "",
    "   ",
    "{bad",
    "{'Year': 1}",
    '{"Year": 1,}',
    '{"Year": NaN}',
    '{"Year": 1, "Year": 2}',
    '{"a": {"b": 1, "b": 2}}',
    '{"Note": "raw\ttab"}',
    '{"Year": 1} junk',
    '{"Year": 1}] junk',
    '{"Year": 1},0] junk',
    '{"Year": 1}{"Year": 2}',
    '[{"Year": 1}]',
    '"{\\"Year\\": 1}"',
    "null",
    "12",
]

INDENTED_RECORD = (
    json.dumps(json.loads(VALID_RECORDS[0]), indent=2).replace("\n", "\r\n") + "\n"
)

# Timestamps around midnight and inside the DST gap of the test session's time zone.
TIMES = [
    at("2025-03-08 23:59:59.999"),
    at("2025-03-09 00:00:00"),
    at("2025-03-09 02:30:00"),
    at("2025-03-09 02:31:00"),
    at("2025-03-09 02:32:00.001"),
    at("2025-03-20 12:00:00"),
]
DATES = [f"2025-03-{day:02d}" for day in (1, 2, 3, 9, 13, 14, 15, 16, 20)]

_ENCODED_RECORD = b64(VALID_RECORDS[0])
BASE64_PAYLOADS = [
    *map(b64, [*VALID_RECORDS, INDENTED_RECORD, *INVALID_RECORDS]),
    f"{_ENCODED_RECORD[:76]}\r\n{_ENCODED_RECORD[76:]}\r\n",
    None,
    "!!!",
    "e30",
    "e3 0=",
    "e30 ",
    "/w==",
]

_ARRAYS = [
    "[" + ", ".join(VALID_RECORDS) + "]",
    f'[null, {VALID_RECORDS[1]}, [{VALID_RECORDS[0]}], "{{}}", 1, {INDENTED_RECORD}]',
    "[" + ", ".join(VALID_RECORDS) + "]",
    " [ ] ",
    "[1]",
    f"[{VALID_RECORDS[0]},]",
    f"[{VALID_RECORDS[0]}] junk",
    f"[{VALID_RECORDS[0]}, {INVALID_RECORDS[6]}]",
    f"{VALID_RECORDS[0]}\n{VALID_RECORDS[1]}",
    VALID_RECORDS[0],
    "",
    "",
]

_MESSAGES = [
    (100 - i, key, arrived_at, payload)
    for i, (payload, key, arrived_at) in enumerate(
        zip(
            [*VALID_RECORDS, INDENTED_RECORD, *INVALID_RECORDS, *VALID_RECORDS[:3]],
            cycle(["Physics", "Unknown", "", "7"]),
            cycle(TIMES),
        )
    )
]

_ELEMENTS = [
    {"record_id": record_id, "arrived_at": arrived_at, "data": data}
    for data, record_id, arrived_at in zip(
        BASE64_PAYLOADS,
        cycle(["a", "b", None, "c", "A"]),
        cycle([None, *TIMES, TIMES[0] + timedelta(microseconds=1)]),
    )
]

_YEARS = [
    "1901",
    "1903",
    " 1910 ",
    "1910",
    "1919.9",
    "+1920",
    "-5",
    "",
    None,
    "N/A",
    "1e3",
    ".5",
]
_YEARS += [
    "2147483647",
    "-2147483648",
    "2147483648",
    "1990.",
    "\t2000\n",
    "٢٠٠٠",
    "x" * 300,
]
_CATEGORIES = ["Physics", "Peace", "Physics ", "", None, " ", "Écologie"]
_NAMES = ["A", "B", "", None, "Anonymous", " ", "a", "名前 😀", "￿"]
_SEXES = ["Male", "Female", " female", "FEMALE", "F", "", None, " ", "Male"]
_COUNTRIES = [
    "New",
    "Old (New)",
    " new ",
    "Old ( New )",
    "A (B (C))",
    "()",
    "",
    None,
    " ",
    "A/B",
]
_COUNTRIES += [
    "x=y%20",
    "Côte d'X",
    "ÎLE",
    "île",
    "__HIVE_DEFAULT_PARTITION__",
    "é" * 200,
    "a\nb",
]

_LAUREATES = [
    (
        laureate_id,
        year,
        category,
        name,
        sex,
        birth_date,
        country,
        "1/1",
        motivation,
        date,
    )
    for _, laureate_id, year, category, name, sex, birth_date, country, motivation, date in zip(
        range(400),
        cycle([*range(-3, 30), None]),
        cycle(_YEARS),
        cycle(_CATEGORIES),
        cycle(_NAMES),
        cycle(_SEXES + ["Female"]),
        cycle([None, "", *[f"19{year}-00-00" for year in range(10, 61)]]),
        cycle(_COUNTRIES),
        cycle(["for light", "for peace 😀", "", None, "…"]),
        cycle(DATES + DATES[:2]),
    )
]

TABLES = {
    "source_files": [
        (f"drops/{i:02d}.json", modified_at, content)
        for i, (content, modified_at) in enumerate(
            zip(_ARRAYS, cycle([TIMES[1], TIMES[0]]))
        )
    ],
    "stream_messages": _MESSAGES + _MESSAGES[:5],
    "transform_requests": [
        ("all", TIMES[2], [*_ELEMENTS, None]),
        ("retry-earlier", TIMES[0], _ELEMENTS[:7]),
        ("retry-tied", TIMES[0], _ELEMENTS[3:9]),
        ("empty", TIMES[5], []),
    ],
    "failed_records": [
        (record_id, error_type, attempts, TIMES[0], failed_at, error_message, data)
        for data, record_id, error_type, attempts, failed_at, error_message in zip(
            BASE64_PAYLOADS * 2,
            cycle([f"r{i}" for i in range(21)]),
            cycle(["transform-failed", "other"]),
            cycle([1, 2, 3]),
            cycle(TIMES[:3]),
            cycle(["b", "a", None, "two\nlines", "a", None, "b"]),
        )
    ]
    + [("lone", "quiet", 1, None, TIMES[5], None, None)] * 2,
    "raw_lines": [
        (f"{date}-{i % 2}.json", i + 1, date, line)
        for i, (line, date) in enumerate(
            zip([*VALID_RECORDS, *INVALID_RECORDS, *VALID_RECORDS[:8]], cycle(DATES))
        )
    ],
    "laureates": _LAUREATES
    + _LAUREATES[:20]
    + [(1, "1901", "Physics", "A", "Other", None, "Only new", None, None, DATES[-1])],
}
