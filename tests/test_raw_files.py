"""Tests for raw file validation and parsing. All malformed lines are synthetic."""

import gzip
import random
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from gapscout import schemas
from gapscout.cleaning.cities import count_votes_in_files
from gapscout.plans.stages import Stages
from gapscout.sources.archive import restore_files
from gapscout.sources.income_files import (
    decode_income_lines,
    read_income_records,
    get_rejected_input,
)
from gapscout.sources.listing_files import decode_listing_lines, profile_json_fields
from gapscout.sources.quarantine import RejectedInputError
from gapscout.sources.raw_files import (
    check_source,
    first_lines,
    filter_valid_records,
    read_lines,
)
from tests.support import (
    make_df,
    physical_plan,
    collect_sorted,
    run_jobs,
    write_files,
    write_tables,
)

HEADER = "zipcode,state,agi_stub,n1,n2,mars2"


def lines(spark, *texts):
    return make_df(
        spark,
        [(line_id, "a.jsonl", text) for line_id, text in enumerate(texts)],
        schemas.ARCHIVED_LINES_SCHEMA,
    )


def decode(spark, *texts):
    return sorted(decode_listing_lines(lines(spark, *texts)).collect())


def test_missing_or_empty_source_raises_with_source_name(folder):
    with pytest.raises(FileNotFoundError, match="'income' is missing"):
        check_source("income", folder / "nowhere")
    with pytest.raises(FileNotFoundError, match="'income' is empty"):
        check_source(
            "income", write_files(folder, {"empty.csv": [], "_SUCCESS": ["done"]})
        )


def test_check_source_ignores_marker_and_hidden_files(folder):
    write_files(
        folder, {"a": ["é"], "b": ["four"], "_SUCCESS": ["done"], ".hidden": ["x"]}
    )
    assert collect_sorted(check_source("listings", folder)) == [("listings", 2, 8, 5)]


def test_archived_files_are_restored_byte_for_byte(spark, folder):
    rows = [
        (9, "a b=100%.txt", "last"),
        (2, "a b=100%.txt", ' "é" '),
        (5, "a b=100%.txt", ""),
        (7, "b", "x"),
    ]
    restore_files(make_df(spark, rows, schemas.ARCHIVED_LINES_SCHEMA), folder)
    assert Path(folder.path, "a b=100%.txt").read_bytes() == ' "é" \n\nlast\n'.encode()
    assert {row.file_name for row in read_lines(folder).collect()} == {
        "a b=100%.txt",
        "b",
    }


def test_position_preserves_line_order_across_splits(folder, many_partitions):
    texts = [f"line {i}" for i in range(3000)]
    lines_df = read_lines(write_files(folder, {"long": texts}))
    assert lines_df.select("position.split").distinct().count() > 3
    assert [row.line_text for row in lines_df.orderBy("position").collect()] == texts


def test_large_file_among_small_files_is_split_across_tasks(folder):
    files = {f"{i}.csv": [HEADER, "1,XC"] for i in range(20)}
    files["large.csv"] = [
        f"note,{HEADER}",
        *(f"{'x' * 300},{code},QB" for code in range(10_000)),
    ]
    large_file_df = read_income_records(write_files(folder, files)).filter(
        "state = 'QB'"
    )
    partition_sizes = [
        row["count"]
        for row in large_file_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) < 6_000


def test_decoding_preserves_listing_values(spark):
    first, second = decode(
        spark,
        r'{"name": " \"A\\\" é\\", "postal_code": 501, "stars": "4.5", "review_count": "12", "city": ""} ',
        '{"city": "Old", "hours": {"name": "nested"}, "city": "New", "Name": "other", "stars": 4, "state": null}',
    )
    assert (first.name, first.postal_code, first.stars, first.review_count) == (
        ' "A\\" é\\',
        "501",
        4.5,
        12,
    )
    assert (first.city, second.city, second.name, second.stars, second.state) == (
        "",
        "New",
        None,
        4.0,
        None,
    )


def test_valid_line_requires_single_json_object_matching_schema(spark):
    lines_by_verdict = {
        "good": ["{}", '{"closing": ""}', '{"stars": "many", "stars": 1}'],
        "blank": ["", " \t"],
        "bad": [
            *(
                "{}{}",
                "{},{}",
                "{} x",
                "[{}]",
                "null",
                "42",
                '"text"',
                "{'name': 'x'}",
                '{"name": "cut',
            ),
            *(
                '{},{"closing":""}',
                '{}]}{"items":[{}',
                '{"name": 1.5}',
                '{"name": true}',
                '{"name": {}}',
            ),
            *(
                '{"stars": NaN}',
                '{"stars": "NaN"}',
                '{"review_count": 1.5}',
                '{"review_count": 9223372036854775808}',
            ),
        ],
    }
    expected = {
        text: verdict for verdict, texts in lines_by_verdict.items() for text in texts
    }
    assert (
        dict(zip(expected, (row.verdict for row in decode(spark, *expected))))
        == expected
    )


def test_field_profile_uses_last_value_of_duplicate_key(spark):
    profile_df = profile_json_fields(
        lines(
            spark,
            '{"a": 1, "a": "1", "stars": [{"b": 1}], "c": null}',
            '{"a": "x"}',
            '{"a": ',
        )
    )
    assert collect_sorted(profile_df) == [
        ("a", "string", 2, 1, False),
        ("c", "null", 1, 1, False),
        ("stars", "array", 1, 1, True),
    ]


def test_each_income_file_is_parsed_with_its_own_header(folder):
    files = {
        "a.csv": [HEADER, "00501, qb,1.0, 200.0000 ,30,", "", "502"],
        "b.csv": [
            'Note,N2, N1 ,"AGI Stub",MARS2,State,ZIPCODE,n1',
            '"x, ""y""",2,1,6,3,"Q,B",503.0,ignored',
        ],
    }
    assert collect_sorted(read_income_records(write_files(folder, files))) == [
        ("a.csv", 501, " qb", 1, 200, 30, None),
        ("a.csv", 502, None, None, None, None, None),
        ("b.csv", 503, "Q,B", 6, 1, 2, 3),
    ]


def test_malformed_income_lines_and_files_are_rejected(folder):
    bad_lines = [
        HEADER,
        "1,QB,1,**,1,1",
        "1,QB,1,1,1,1,",
        '1,"QB,1',
        "1.5,QB",
        "1,QB,3000000000",
        "1,QB,1,1e3",
        "1,QB,1,NaN",
    ]
    files = {
        "a.csv": [HEADER, *bad_lines],
        "short.csv": ["zipcode,state", "1,QB"],
        "late.csv": ["", HEADER, "1,QB"],
    }
    decoded_df = decode_income_lines(write_files(folder, files))
    rejected = get_rejected_input(decoded_df)
    assert filter_valid_records(decoded_df).isEmpty()
    assert sorted(
        row.line_text for row in rejected["bad_income_lines"].collect()
    ) == sorted(bad_lines)
    assert collect_sorted(rejected["refused_income_files"]) == [
        ("late.csv", 3),
        ("short.csv", 2),
    ]


def test_headers_are_detected_when_partitioning_changes_between_scans(
    folder, configure
):
    files = {f"{i}.csv": [HEADER, "501,QB"] for i in range(4)}
    decoded_df = decode_income_lines(write_files(folder, files))
    configure({"spark.sql.files.minPartitionNum": 1})
    assert collect_sorted(decoded_df.groupBy("verdict").count()) == [
        ("good", 4),
        ("header", 4),
    ]


def test_reads_gzipped_csv_with_bom_and_crlf(folder):
    Path(folder.path, "a.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\r\n501,QB,1,2,3,4\r\n".encode("utf-8-sig"))
    )
    assert collect_sorted(read_income_records(folder / "a.csv.gz")) == [
        ("a.csv.gz", 501, "QB", 1, 2, 3, 4)
    ]


def test_preserves_file_names_that_spark_would_skip_or_reject(spark, tmp_path):
    file_names = [
        "a.jsonl",
        "_b.jsonl",
        ".c.jsonl",
        "T10:00+01 %41.jsonl",
        "escaped~%41",
        "d._COPYING_",
        "_SUCCESS",
    ]
    data_dir = write_tables(
        tmp_path,
        listing_lines=[
            (line_id, name, "{}") for line_id, name in enumerate(file_names)
        ],
        income_lines=[
            (line_id, *line)
            for line_id, line in enumerate(product(file_names, [HEADER, "1"]))
        ],
    )
    reader_jobs = ["read_listing_files", "read_income_files", "strict_listing_load"]
    results = run_jobs(spark, data_dir, [*reader_jobs, "validate_sources"])
    for job_name in reader_jobs:
        assert sorted(results[job_name].result()["file_name"].to_pylist()) == sorted(
            file_names
        )
    assert sorted(results["validate_sources"].result()["total_bytes"].to_pylist()) == [
        7 * 3,
        7 * (len(HEADER) + 3),
    ]


def test_skipped_data_file_is_logged_and_raises_in_strict_mode(folder, caplog):
    write_files(folder, {"a": ["x"], "_SUCCESS": ["done"], ".b.crc": ["x"]})
    check_source("listings", folder, strict=True)
    check_source("listings", write_files(folder, {"_b.jsonl": ["{}"]}))
    assert "1 files that are not read until renamed: _b.jsonl" in caplog.text
    with pytest.raises(RejectedInputError, match="_b.jsonl"):
        check_source("listings", folder, strict=True)


def test_first_lines_does_not_read_entire_file(folder):
    # The gzip file is truncated well past the header, so a full read would fail.
    body = random.Random(0).randbytes(30_000_000).hex("\n", 20)
    Path(folder.path, "a.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{body}".encode(), 0)[:-100]
    )
    assert collect_sorted(first_lines(write_files(folder, {"b.csv": ["b", "c"]}))) == [
        ("a.csv.gz", HEADER),
        ("b.csv", "b"),
    ]


def test_vote_count_on_decoded_listings_uses_column_pruning_and_hash_aggregation(
    folder,
):
    source = write_files(
        folder / "raw", {"a.jsonl": ['{"postal_code": "1", "city": "Esk"}']}
    )
    records_df = Stages(folder / "staging", folder / "marts").decode_listing_files(
        source
    )
    pre_shuffle_plan = physical_plan(count_votes_in_files(records_df)).rpartition(
        "Exchange"
    )[2]
    assert "HashAggregate" in pre_shuffle_plan and "Sort" not in pre_shuffle_plan
    assert (
        "FileScan parquet" in pre_shuffle_plan and "business_id" not in pre_shuffle_plan
    )


def test_extra_fields_are_null_on_schema_mismatch(spark):
    extra_fields = {
        "is_open": "bigint",
        "verdict": "string",
        "hours": {"sunday": "string"},
    }
    cases = {
        r'{"is_open": "1", "verdict": 7, "hours": {"sunday": "x", "sunday": "\"9\\", "a": 1}}': (
            1,
            "7",
            ('"9\\',),
        ),
        '{"is_open": 1.5, "verdict": [], "hours": {"sunday": true, "Sunday": "x"}}': (
            None,
            None,
            (None,),
        ),
        r'{"Is_open": 1, "hours": "{\"sunday\": \"x\"}"}': (None, None, None),
        '{"hours": [{"sunday": "x"}]}': (None, None, None),
    }
    decoded_rows = (
        decode_listing_lines(lines(spark, *cases), extra_fields)
        .orderBy("line_id")
        .collect()
    )
    assert [(row.verdict, row.further) for row in decoded_rows] == [
        ("good", values) for values in cases.values()
    ]
