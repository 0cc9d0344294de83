"""Test helpers for building small inputs, running the reference SQL and comparing results."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from gapscout import schemas, statements
from gapscout.jobs import discover_jobs

TABLE_SCHEMAS = {
    "listings": f"{schemas.RAW_LISTINGS_SCHEMA}, {schemas.POSITION_SCHEMA}",
    "area_centres": schemas.AREA_CENTRES_SCHEMA,
    "listing_updates": schemas.LISTING_UPDATES_SCHEMA,
    "income_brackets": schemas.RAW_INCOME_SCHEMA,
    "listing_lines": schemas.ARCHIVED_LINES_SCHEMA,
    "income_lines": schemas.ARCHIVED_LINES_SCHEMA,
    "category_groups": schemas.GROUP_CATALOG_SCHEMA,
}
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
    "array<int>": pa.list_(pa.int32()),
}
BASE_TIMESTAMP = datetime(2024, 1, 1, tzinfo=UTC)

# Synthetic baseline listing. Each test overrides only the fields it exercises.
DEFAULT_LISTING = {
    "business_id": "b",
    "name": "Corner Shop",
    "city": "Esk",
    "state": "QB",
    "stars": 4.0,
    "review_count": 9,
    "categories": "Shopping",
    "postal_code": "10001",
}


def arrow_table(rows, ddl):
    """Build an Arrow table from dicts, or from tuples in schema order."""
    schema = pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, ddl.split(", "))
    )
    return pa.Table.from_pylist(
        [r if isinstance(r, dict) else dict(zip(schema.names, r)) for r in rows], schema
    )


def make_df(spark, rows, ddl):
    return spark.createDataFrame(arrow_table(rows, ddl))


def listings(spark, *row_overrides):
    """Build a raw listings DataFrame with one row per dict of overrides, in the given order."""
    rows = [
        DEFAULT_LISTING | {"src_order": src_order} | overrides
        for src_order, overrides in enumerate(row_overrides)
    ]
    return make_df(spark, rows, schemas.RAW_LISTINGS_SCHEMA)


def update(update_id, day, **overrides):
    """Build a listing update that occurred and was received ``day`` days after ``BASE_TIMESTAMP``."""
    timestamp = BASE_TIMESTAMP + timedelta(days=day)
    return (
        DEFAULT_LISTING
        | {
            "update_id": update_id,
            "changed_at": timestamp,
            "received_at": timestamp,
            "removed": False,
        }
        | overrides
    )


def updates(spark, *rows):
    return make_df(spark, rows, schemas.LISTING_UPDATES_SCHEMA)


def write_tables(path, **rows_by_table):
    """Write the input tables to a data directory as Parquet. Omitted tables are written empty."""
    Path(path).mkdir(exist_ok=True)
    for name, ddl in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(rows_by_table.get(name, []), ddl),
            Path(path) / f"{name}.parquet",
            row_group_size=200,
        )
    return str(path)


def write_files(folder, files):
    """Write text files from a mapping of file names to lists of lines."""
    Path(folder.path).mkdir(exist_ok=True)
    for name, lines in files.items():
        Path(folder.path, name).write_text(
            "".join(line + "\n" for line in lines), encoding="utf-8"
        )
    return folder


def files_in(folder):
    """Map each file under a folder to its modification time, so tests can check that none changed."""
    return {
        file: file.stat().st_mtime_ns
        for file in Path(folder.path).rglob("*")
        if file.is_file()
    }


@cache
def expected(statement, data_dir):
    """Run a reference SQL statement on a data directory in DuckDB and return an Arrow table."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return pa.table(conn.sql(statements.compose_query(statement)))


def run_jobs(spark, data_dir, job_names):
    """Return futures of the jobs' Arrow results. Jobs run concurrently because query planning dominates small jobs."""
    jobs = discover_jobs()
    with ThreadPoolExecutor(8) as pool:
        return {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), jobs[name])
            for name in job_names
        }


def index_by_area(table):
    """Convert an Arrow table to a pandas DataFrame indexed and sorted by the area keys."""
    return table.to_pandas().set_index(list(schemas.AREA_KEYS)).sort_index()


def squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def reference_kmeans(points, centroids):
    """Run Lloyd's k-means from the given centroids and return the final labels and centroids."""
    labels = None
    while not np.array_equal(
        labels, labels := squared_distances(points, centroids).argmin(axis=1)
    ):
        centroids = np.array(
            [
                points[labels == j].mean(axis=0) if j in labels else c
                for j, c in enumerate(centroids)
            ]
        )
    return labels, centroids


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_largest_sort_rows(df):
    """Execute a DataFrame and return the input row count of the largest sort in its physical plan."""

    def get_children(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return [node.executedPlan()]
        if node.nodeName().endswith("QueryStage"):
            return [node.plan()]
        return [node.children().apply(i) for i in range(node.children().size())]

    def count_output_rows(node):
        metric = node.metrics().get("numOutputRows")
        return (
            metric.get().value()
            if metric.isDefined()
            else sum(map(count_output_rows, get_children(node)))
        )

    def get_max_sort_rows(node):
        return max(
            [
                count_output_rows(node) if node.nodeName() == "Sort" else 0,
                *map(get_max_sort_rows, get_children(node)),
            ]
        )

    df.collect()
    return get_max_sort_rows(df._jdf.queryExecution().executedPlan())


def collect_sorted(df, *columns):
    """Collect a DataFrame, or the given columns of it, as tuples sorted by ``repr``."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=repr
    )


def assert_same_rows(actual, reference):
    """Assert that both inputs have the same columns and rows, ignoring row order and within floating-point tolerance."""
    actual, reference = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, reference)
    )
    assert actual.column_names == reference.column_names
    assert actual.num_rows == reference.num_rows

    def sort_key(row):
        non_float_values = [value for value in row if not isinstance(value, float)]
        return repr(non_float_values), [
            f"{value:.6e}" if isinstance(value, float) else "" for value in row
        ]

    def to_sorted_rows(table):
        return sorted((list(row.values()) for row in table.to_pylist()), key=sort_key)

    nullable_schema = pa.schema(field.with_nullable(True) for field in actual.schema)
    for got, want in zip(
        to_sorted_rows(actual), to_sorted_rows(reference.cast(nullable_schema))
    ):
        assert all(map(_values_match, got, want)), f"{got} is not {want}"


def _values_match(got, want):
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(want)
        )
    return got == want
