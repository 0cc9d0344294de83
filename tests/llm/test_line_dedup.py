"""Test that duplicate three-line windows are removed and the first occurrence is kept."""

from gapscout.llm.line_dedup import remove_duplicate_lines
from gapscout.llm.queries import line_dedup
from tests.llm.support import collect_by_id, documents, odd_rows, read_sample_table
from tests.support import physical_plan, collect_sorted


def sequential_dedup(texts):
    seen = set()
    for text in texts:
        lines, duplicate_indices = text.split("\n"), set()
        for start, window in enumerate(zip(lines, lines[1:], lines[2:])):
            if window in seen and "".join(window).strip():
                duplicate_indices.update(range(start, start + 3))
            seen.add(window)
        yield "\n".join(
            line for index, line in enumerate(lines) if index not in duplicate_indices
        )


def test_removes_duplicate_windows(spark):
    cases = [
        ("a\nb\nc\nd", "a\nb\nc\nd"),
        ("x\na\nb\nc\nd\ny", "x\ny"),
        ("a\nb\nz\nc\nd", "a\nb\nz\nc\nd"),
        ("b\nc\nd", ""),
        ("p\nq\nr\nm\np\nq\nr", "p\nq\nr\nm"),
        ("s\ns\ns\ns\ns", "s"),
        ("t\n\n\n\nu\n\n\n\nv", "t\n\n\n\nu\n\n\n\nv"),
        ("ab\n\nc", "ab\n\nc"),
    ]
    result = remove_duplicate_lines(documents(spark, [text for text, _ in cases]))
    assert [text for _, text in collect_sorted(result, "doc_id", "text")] == [
        expected for _, expected in cases
    ]
    assert collect_sorted(
        result.filter("doc_id = 1"), "n_lines", "n_removed_lines"
    ) == [(6, 4)]
    assert "Python" not in physical_plan(result) and "Arrow" not in physical_plan(
        result
    )


def test_window_shared_by_all_documents_is_kept_only_in_first(spark, many_partitions):
    result = remove_duplicate_lines(
        documents(spark, [f"{doc_id}\nhome\nabout\ncontact" for doc_id in range(3000)])
    )
    assert collect_sorted(result.filter("text != string(doc_id)"), "doc_id") == [(0,)]


def test_query_matches_sequential_reference(spark, sample_dir):
    rows = sorted(
        read_sample_table(sample_dir, "documents"), key=lambda row: row["doc_id"]
    )
    result = collect_by_id(line_dedup(spark, sample_dir))
    assert [result[row["doc_id"]].text for row in rows] == list(
        sequential_dedup(row["text"] for row in rows)
    )


def test_handles_edge_cases_and_empty_input(spark):
    source_df = documents(
        spark, [*odd_rows(), (9, "\n".join(map(str, range(100_000))))]
    )
    assert collect_sorted(
        remove_duplicate_lines(source_df), *source_df.columns
    ) == collect_sorted(source_df)
    assert collect_sorted(
        remove_duplicate_lines(documents(spark, ["x\n" * 100_000])), "text"
    ) == [("x\n",)]
    assert remove_duplicate_lines(documents(spark, [])).count() == 0


def test_downstream_filter_does_not_cause_per_line_recomputation(spark):
    result = remove_duplicate_lines(documents(spark, ["a\nb\nc"])).filter(
        "n_removed_lines < n_lines"
    )
    assert physical_plan(result).count("sort_array") == 1
