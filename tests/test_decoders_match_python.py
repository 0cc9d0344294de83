"""Fuzz the decoders against Python's json and csv parsers using randomly corrupted synthetic lines."""

import csv
import json
import random
import re
from decimal import Decimal

from gapscout.schemas import ARCHIVED_LINES_SCHEMA, INCOME_FIELDS, LISTING_FIELDS
from gapscout.sources.income_files import read_income_records
from gapscout.sources.listing_files import decode_listing_lines
from gapscout.sources.raw_files import filter_valid_records
from tests.support import make_df, collect_sorted, write_files


def corrupt_line(rng, line, fragments):
    for _ in range(rng.randrange(4)):
        position = rng.randint(0, len(line))
        line = (
            line[:position]
            + rng.choice(fragments)
            + line[position + rng.randrange(3) :]
        )
    return line


def parse_valid_lines(parse, lines):
    """Return the records for the lines that ``parse`` accepts, in the same order as ``collect_sorted``."""
    records = []
    for line in lines:
        try:
            records.append(parse(line))
        except (ValueError, csv.Error):
            continue
    assert len(lines) / 10 < len(records) < len(lines) * 9 / 10
    return sorted(records, key=repr)


def require(condition):
    if not condition:
        raise ValueError


def parse_listing(line):
    def cast_value(value, dtype):
        if value is None or (dtype == "string" and isinstance(value, str)):
            return value
        require(type(value) in (int, float, str))
        require(
            re.fullmatch(
                r"-?\d+(\.\d+)?(e[-+]?\d+)?" if dtype == "double" else r"-?\d+",
                str(value),
            )
        )
        return {"string": str, "bigint": int, "double": float}[dtype](value)

    record = json.loads(line, parse_constant=lambda _: require(False))
    require(isinstance(record, dict))
    return tuple(
        cast_value(record.get(name), dtype) for name, dtype in LISTING_FIELDS.items()
    )


def parse_income(line):
    def cast_value(value, dtype):
        if dtype == "string" or not value:
            return value or None
        require(re.fullmatch(r" *[-+]?(\d+\.?\d*|\.\d+) *", value))
        require(dtype == "double" or Decimal(value) % 1 == 0)
        return float(value) if dtype == "double" else int(Decimal(value))

    [fields] = csv.reader([line], strict=True)
    # Unlike the csv module, the loader rejects a quote inside an unquoted field.
    require('"' not in re.sub(r'(?<![^,])"([^"]|"")*"(?![^,])', "", line))
    require(line.strip() and len(fields) <= len(INCOME_FIELDS))
    return tuple(
        map(cast_value, fields + [""] * len(INCOME_FIELDS), INCOME_FIELDS.values())
    )


def test_listing_decoder_matches_python_json(spark):
    rng = random.Random(0)
    values = [
        "x",
        'a"b\\',
        " é\n",
        "",
        "4.5",
        "12",
        12,
        -3,
        4.5,
        None,
        None,
        True,
        [1, "]"],
        {"name": "}"},
    ]
    fragments = [
        "",
        "",
        " ",
        "\t",
        *"{}[]\",:\\'",
        "7",
        ".",
        "null",
        "NaN",
        '"name":1,',
        "\\u0041",
        "}]}",
        ",{}",
    ]
    records = (
        {name: rng.choice(values) for name in rng.sample([*LISTING_FIELDS, "x"], 2)}
        for _ in range(20_000)
    )
    lines = [corrupt_line(rng, json.dumps(record), fragments) for record in records]
    decoded_df = decode_listing_lines(
        make_df(spark, [(0, "a", line) for line in lines], ARCHIVED_LINES_SCHEMA)
    )
    assert collect_sorted(
        filter_valid_records(decoded_df), *LISTING_FIELDS
    ) == parse_valid_lines(parse_listing, lines)


def test_income_decoder_matches_python_csv(folder):
    rng = random.Random(0)
    fragments = ["", "", " ", ",", '"', '""', ".", "0", "-", "+", "**", "e1", "\\"]
    valid_lines = ["00501,QB,1,200.0000,30,4.5", '"501.0","Q ""B"", C","6",,"10"']
    lines = [
        corrupt_line(rng, rng.choice(valid_lines), fragments) for _ in range(20_000)
    ]
    records_df = read_income_records(
        write_files(folder, {"a.csv": [",".join(INCOME_FIELDS), *lines]})
    )
    assert collect_sorted(records_df, *INCOME_FIELDS) == parse_valid_lines(
        parse_income, lines
    )
