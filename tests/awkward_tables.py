"""Small tables of mostly edge-case rows. All data, including malformed text, is synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta

from swabwise.schema import ANSWERS, CASE_FILE_HEADER, CHECKBOX_TO_FEATURE, SYMPTOMS
from tests.support import write_tables

_INVALID_VALUES = [
    None,
    "",
    "None",
    "n/a",
    "1",
    "0",
    " true",
    "true ",
    "ＴＲＵＥ",
    "male\t",
    "yes ",
]
_VALUE_VARIANTS = {
    **dict.fromkeys(SYMPTOMS, ["true", "TRUE", "tRuE", "false", "False"]),
    "corona": ["positive", "negative", "negative", "positive", "Positive", "negative "],
    "age_60_above": ["yes", "YES", "No", "no"],
    "sex": ["male", "Male", "FEMALE", "female"],
    "known_contact": [
        "Contact with confirmed",
        "ABROAD",
        "abroad",
        "Other",
        'at "work", maybe',
    ],
}
_REMARKS = [
    None,
    None,
    "a, b",
    'says "no"',
    "rack A\\B\\",
    " padded ",
    '"',
    "38,4 °C " * 2000,
]
_FILE_NAMES = [
    "a.csv",
    "007",
    "b 1+1=2 100%.csv",
    "in/box/Île.csv",
    "_first",
    ".hidden",
    "[x]*",
    "",
]
_MODEL_NAMES = ["gate", "Gate", "card", "Pilot β", "", None]
_RISKS = [
    0.0,
    0.07,
    0.29,
    0.4999,
    0.5,
    0.57,
    0.0625,
    0.1875,
    1.0,
    -1.0,
    35.0,
    float("nan"),
    None,
]

# The longest file name most file systems allow, and lines with carriage returns as field data.
LONG_NAME = "é" * 125 + ".csv"
_CARRIAGE_RETURN_LINES = [
    "R1,,,TRUE,,,,positive,,,,a\rb",
    'R2,,,TRUE,,,,negative,,,,"a\r,b\r"',
    "R3,,,TRUE\r,,,,positive,,,,end\r",
    "R4,,,TRUE,,,,other,,,,x\rR5,,,TRUE,,,,positive",
]

_FIRST_ID = 2**40
_HOT_CASE_ID = _FIRST_ID


def write_edge_case_tables(data_dir, seed=7):
    """Write all six tables, skewed so one site, case and line each cover about a third of rows."""
    rng = random.Random(seed)
    return write_tables(
        data_dir,
        case_records=_generate_records(rng),
        case_file_lines=_generate_lines(rng),
        case_updates=_add_duplicates(
            rng, [_generate_update(rng, index) for index in range(300)]
        ),
        score_requests=_add_duplicates(
            rng, [_generate_request(rng, index) for index in range(300)]
        ),
        triage_scores=[_generate_score(rng, index) for index in range(1500)],
        test_sites=[
            (1, "A", "North"),
            (2, "A", "Île"),
            (3, None, None),
            (9, "Idle", "North"),
        ],
    )


def _random_answers(rng):
    return {
        name: rng.choice(
            _VALUE_VARIANTS[name] if rng.random() < 0.8 else _INVALID_VALUES
        )
        for name in ANSWERS
    }


def _random_timestamp(rng):
    """Return a timestamp around a month boundary or a daylight saving time gap."""
    start = rng.choice([datetime(2023, 1, 31, 23), datetime(2023, 3, 12, 1, 30)])
    return start + timedelta(minutes=30 * rng.randrange(5))


def _random_case_id(rng):
    return rng.choice(
        [_HOT_CASE_ID] * 3 + [None] + [_FIRST_ID + rng.randrange(700)] * 5
    )


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=40) + [rows[0]] * 100
    rng.shuffle(rows)
    return rows


def _generate_records(rng):
    test_dates = [
        None,
        date(1970, 1, 1),
        *(date(2023, 2, day) for day in (1, 2, 7, 8, 9, 20)),
    ]
    rows = [
        {
            "case_id": _FIRST_ID + index,
            "person_id": rng.choice([None, rng.randrange(200)]),
            "site_id": rng.choice([1, 1, 2, 3, 77, None]),
            "test_date": rng.choice(test_dates),
            "reported_at": _random_timestamp(rng),
            "remark": rng.choice(_REMARKS),
            **_random_answers(rng),
        }
        for index in range(600)
    ]
    rows[0].update(corona="positive", site_id=5)
    rng.shuffle(rows)
    return rows


def _generate_lines(rng):
    def generate_csv_line():
        record_ref = rng.choice(["T1", "#2", " T3", None])
        fields = [
            record_ref,
            "01-02-2023",
            *_random_answers(rng).values(),
            rng.choice(_REMARKS),
            "",
            "x",
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        num_fields = rng.choice([12] * 8 + [2, 7, 8, 9, 11, 13, 14])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
            fields[:num_fields]
        )
        return buffer.getvalue()

    hot_line = "T9,2023-02-01,TRUE,FALSE,FALSE,FALSE,FALSE,positive,Yes,male,Abroad,"
    invalid_lines = [
        "",
        " ",
        ",",
        CASE_FILE_HEADER,
        "﻿" + CASE_FILE_HEADER,
        hot_line.replace(",", ";"),
    ]
    lines = [
        (
            file_name,
            line_number,
            rng.choice(
                [
                    generate_csv_line(),
                    generate_csv_line(),
                    generate_csv_line(),
                    hot_line,
                    hot_line,
                    rng.choice(invalid_lines),
                ]
            ),
        )
        for file_name in _FILE_NAMES
        for line_number in range(1, 60)
    ]
    lines += [
        ("header_only.csv", 1, CASE_FILE_HEADER),
        ("no_header.csv", 1, hot_line),
        ("no_header.csv", 2, "T8,,true,,+1,1.5,,negative,,,"),
        ("numbers.csv", 1, "T7,,1,-0,+12,٣,1 ,1,0,0,2,"),
    ]
    lines += [
        (LONG_NAME, line_number, text)
        for line_number, text in enumerate(_CARRIAGE_RETURN_LINES, start=1)
    ]
    line_ids = rng.sample(range(10_000), len(lines))
    return [(line_id, *line) for line_id, line in zip(line_ids, lines)]


def _generate_update(rng, index):
    return {
        "update_id": index - 10,
        "case_id": _random_case_id(rng),
        "changed_at": rng.choice(
            [None, _random_timestamp(rng), _random_timestamp(rng)]
        ),
        "received_at": _random_timestamp(rng),
        "withdrawn": rng.choice([True, False, False, None]),
        **_random_answers(rng),
    }


def _generate_request(rng, index):
    contacts = [
        "Other",
        "Abroad",
        "Contact with confirmed",
        "abroad",
        "Abroad ",
        "",
        None,
    ]
    return {
        "request_id": _FIRST_ID + index,
        "submitted_at": rng.choice(
            [None, _random_timestamp(rng), datetime(1969, 12, 31, 22, 15)]
        ),
        "received_at": _random_timestamp(rng),
        **{
            checkbox: rng.choice([True, False] * 8 + [None])
            for checkbox in CHECKBOX_TO_FEATURE
        },
        "sex": rng.choice(["Male", "Male", "Female", "Other", "male", " Male", None]),
        "contact": rng.choice(contacts),
    }


def _generate_score(rng, index):
    risk = rng.choice([rng.choice(_RISKS), rng.random()])
    return (
        index,
        _random_case_id(rng),
        rng.choice(_MODEL_NAMES),
        rng.choice([None, _random_timestamp(rng)]),
        risk,
    )
