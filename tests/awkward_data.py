"""Generate a small, fully synthetic test dataset with a high rate of edge cases."""

import json
import math
import random
from datetime import timedelta

from tests.support import BASE_TIMESTAMP, write_tables

NBSP = "\N{NO-BREAK SPACE}"
POSTAL_CODES = [f"{code:05d}" for code in (501, 77, 123456, *range(20001, 20031))]
AREAS = [(code, "QB" if index % 3 else "XC") for index, code in enumerate(POSTAL_CODES)]
AREAS += [
    (POSTAL_CODES[1], "XC"),
    (POSTAL_CODES[3], "QB"),
    (POSTAL_CODES[3], "JH"),
    (POSTAL_CODES[4], "XC"),
]

EDGE_CASE_CODES = [
    None,
    "",
    "0",
    "99999",
    "501",
    "77",
    " 20001",
    "20002\t",
    "20001-4444",
    "Q2Z 8U0",
    "٢٠٠٠١",
    "30000",
]
EDGE_CASE_STATES = [None, "", "qb", f"{NBSP}Qb\t", " xc ", "ZZ"]
CITIES = [
    "Esk",
    " esk ",
    "Esk .",
    "Eske",
    "Eskes",
    "St. Orva",
    "st orva",
    "Saint Orva",
    "Orvå",
    "Straße",
    "Ul",
    "U",
]
EDGE_CASE_CITIES = [
    None,
    "",
    "...",
    f"{NBSP}Esk\n",
    "Orva\N{COMBINING RING ABOVE}",
    "新城",
    "E_s-k",
]
LABELS = [
    "Restaurants",
    "Food",
    "Shopping",
    "Health & Medical",
    "Bars",
    "Nightlife",
    "Crêpe Stands",
    "A/B = 100%",
]
EDGE_CASE_CATEGORIES = [
    None,
    "",
    ",",
    "food",
    "Fast Food",
    "Food;Bars",
    f"Food{NBSP},\tFood, ,Bars,",
    "It's \\ odd",
]
GROUPS = [
    ["Restaurants", "Bars"],
    ["Crêpe Stands"],
    ["A/B = 100%"],
    ["It's \\ odd"],
    ["Shopping", None, "Shopping", "Unheard Of"],
    ["Fast Food"],
    ["Fast", "Food"],
    ["Nobody"],
    [],
    None,
]


def write_edge_case_tables(path):
    rng, geo_rng = random.Random(7), random.Random(8)
    centre_areas = [
        *AREAS * 2,
        (None, "QB"),
        (POSTAL_CODES[0], None),
        *((f"5{code:04d}", "QB") for code in range(60)),
    ]
    return write_tables(
        path,
        listings=[
            _make_listing(rng) | _position(geo_rng) | {"src_order": n}
            for n in rng.sample(range(-500, 5000), 900)
        ],
        listing_updates=_make_updates(rng),
        income_brackets=_make_income_rows(rng),
        listing_lines=_make_archive_rows(_make_listing_files(rng)),
        income_lines=_make_archive_rows(_make_income_files(rng)),
        area_centres=[
            (index, *area, *_position(geo_rng).values())
            for index, area in enumerate(centre_areas)
        ],
        category_groups=list(enumerate(GROUPS)),
    )


def _usual_or_edge_case(rng, typical_value, edge_cases):
    return typical_value if rng.random() < 0.88 else rng.choice(edge_cases)


def _make_listing(rng):
    code, state = (
        AREAS[3] if rng.random() < 1 / 3 else rng.choice(AREAS[:-7] + AREAS[-4:])
    )
    return {
        "business_id": _usual_or_edge_case(
            rng, f"b{rng.randrange(700)}", [None, "", "B1", "hot", "hot"]
        ),
        "name": _usual_or_edge_case(
            rng, "Corner Shop", [None, 'The "Best"\nShop \\', "店"]
        ),
        "city": (
            _usual_or_edge_case(rng, rng.choice(CITIES), EDGE_CASE_CITIES)
            if code != POSTAL_CODES[9]
            else "?"
        ),
        "state": _usual_or_edge_case(rng, state, EDGE_CASE_STATES),
        "stars": _usual_or_edge_case(
            rng, rng.randrange(2, 11) / 2, [None, math.nan, math.inf, -1.0, 0.0]
        ),
        "review_count": _usual_or_edge_case(
            rng, rng.choice([0, 3, 8, 15, 255]), [None, -1, 2**63 - 1]
        ),
        "categories": _usual_or_edge_case(
            rng, ", ".join(rng.sample(LABELS, rng.randint(1, 3))), EDGE_CASE_CATEGORIES
        ),
        "postal_code": _usual_or_edge_case(rng, code, EDGE_CASE_CODES),
    }


def _position(rng):
    """Generate coordinates near a town, the date line or a pole, including duplicates, outliers and invalid values."""
    latitude, longitude = rng.choice(
        [(40, -100), (40, -100), (40.1, -100.2), (-17, 180), (89.95, 0)]
    )
    stddev = rng.choice([0, 1e-4, 0.05, 0.05, 0.2])
    coordinates = (
        min(latitude + rng.gauss(0, stddev), 90),
        (longitude + rng.gauss(0, stddev) + 180) % 360 - 180,
    )
    edge_cases = [
        (None, 0),
        (0, math.nan),
        (91, 0),
        (0, -181),
        (-90, 180),
        (rng.uniform(-60, 0), rng.uniform(0, 90)),
    ]
    return dict(
        zip(
            ("latitude", "longitude"), _usual_or_edge_case(rng, coordinates, edge_cases)
        )
    )


def _make_updates(rng):
    rows = []
    for update_id in rng.sample(range(-100, 5000), 400):
        changed_at = BASE_TIMESTAMP + timedelta(
            days=rng.choice([0, 7, 31, 45, 60, 152]),
            microseconds=rng.choice([-1, 0, 1]),
        )
        delay = timedelta(days=rng.choice([-1, 0, 0, 7, 40]))
        rows.append(
            _make_listing(rng)
            | {
                "update_id": update_id,
                "changed_at": _usual_or_edge_case(rng, changed_at, [None]),
                "received_at": changed_at + delay,
            }
            | {"removed": rng.choice([False, False, False, True, None])}
        )
    return rows + rng.choices(rows, k=60)


def _make_income_rows(rng):
    rows = []
    for code, state in [
        *AREAS,
        ("0", "QB"),
        ("0", "QB"),
        ("99999", "QB"),
        (POSTAL_CODES[5], "qb"),
        ("-3", "QB"),
    ]:
        for bracket in rng.choices(range(1, 7), k=8):
            values = [
                10.0 * rng.randint(1, 90),
                10.0 * rng.randint(1, 200),
                10.0 * rng.randint(0, 40),
            ]
            values = [
                _usual_or_edge_case(rng, value, [None, 0.0, math.nan, math.inf])
                for value in values
            ]
            rows.append(
                (
                    int(code),
                    state,
                    _usual_or_edge_case(rng, bracket, [None, 0, 7]),
                    *values,
                )
            )
    overrides = {
        (POSTAL_CODES[4], "XC"): [(1, 0.0, 50.0, 10.0)],
        AREAS[6]: [(1, 10.0, -20.0, 0.0)],
        AREAS[7]: [(1, 0.0, 0.0, 0.0)],
        **dict.fromkeys(AREAS[10:13], [(2, 30.0, 60.0, 10.0), (6, 10.0, 30.0, 10.0)]),
    }
    rows = [row for row in rows if (f"{row[0]:05d}", row[1]) not in overrides]
    rows += [
        (int(code), state, *values)
        for (code, state), brackets in overrides.items()
        for values in brackets
    ]
    return [*rows, (None, "QB", 1, 10.0, 10.0, 0.0), (501, None, 1, 10.0, 10.0, 0.0)]


def _make_listing_files(rng):
    def make_json_line():
        record = _make_listing(rng)
        record["stars"] = rng.choice([4, 3.5, "2.5", None])
        if rng.random() < 0.1:
            record |= {
                "postal_code": 501,
                "review_count": "12",
                "extra": {"city": [1, {"name": None}]},
            }
        return json.dumps(record, ensure_ascii=rng.random() < 0.5)

    # Deliberately malformed lines.
    malformed_lines = [
        "",
        " \t",
        "{bad",
        "[]",
        "42",
        make_json_line()[:40],
        make_json_line() + make_json_line(),
        '{"stars": "many"}',
        '{"name": 1.5}',
    ]
    mixed_lines = [make_json_line() for _ in range(200)] + malformed_lines
    rng.shuffle(mixed_lines)
    return {
        "a b+c.jsonl": [make_json_line() for _ in range(300)] + ["", "{}"],
        "B.jsonl": mixed_lines,
        "blank.jsonl": [""],
    }


def _make_income_files(rng):
    def format_field(value):
        return (
            ""
            if value is None
            else (
                "**"
                if isinstance(value, float) and not math.isfinite(value)
                else str(value)
            )
        )

    rows = [list(map(format_field, row)) for row in _make_income_rows(rng)[16:]] + [
        ["40000", "QB", "3", "10", "20", "0"]
    ]
    return {
        "plain.csv": [
            "zipcode,state,agi_stub,n1,n2,mars2",
            *map(",".join, rows[::2]),
            "",
            "501,QB",
            '1,"QB',
        ],
        "other 100%.csv": [
            'Note, MARS2 ,N2,N1,"AGI Stub",State,ZipCode,N1',
            *(",".join(['"a ""b"", c"', *reversed(row), "x"]) for row in rows[1::2]),
        ],
        "short.csv": ["zipcode,state,agi_stub,n1,n2", "501,QB,1,10,10"],
    }


def _make_archive_rows(files):
    lines = [(name, line) for name, content in files.items() for line in content]
    return [(3 * index, *line) for index, line in enumerate(lines)][::-1]
