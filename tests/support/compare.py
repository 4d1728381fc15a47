"""Helpers for comparing job output with expected rows or DuckDB query results."""

import math
from collections import defaultdict
from inspect import isfunction

import duckdb

from lexmill.sources.tables import SCHEMAS

SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def _group_floats_by_exact_values(rows):
    groups = defaultdict(list)
    for row in rows:
        hashable_values = [
            tuple(value) if isinstance(value, list) else value for value in row
        ]
        key = tuple(
            float if isinstance(value, float) else value for value in hashable_values
        )
        groups[key].append([value for value in row if isinstance(value, float)])
    return groups


def assert_rows_equal(df, expected_rows, schema=None, tolerance=1e-9):
    """Assert that the rows match, ignoring order but counting duplicates; check ``schema`` if given."""
    if schema is not None:
        assert ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes) == schema
    actual = _group_floats_by_exact_values(df.collect())
    expected = _group_floats_by_exact_values(expected_rows)
    unexpected = [
        key for key in actual if len(actual[key]) > len(expected.get(key, []))
    ]
    missing = [key for key in expected if len(expected[key]) > len(actual.get(key, []))]
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:5]}, missing: {missing[:5]}"
    for key in expected:
        for actual_floats, expected_floats in zip(
            sorted(actual[key]), sorted(expected[key])
        ):
            for actual_value, expected_value in zip(actual_floats, expected_floats):
                is_close = math.isclose(
                    actual_value, expected_value, rel_tol=tolerance, abs_tol=1e-12
                )
                assert is_close, f"{key}: {actual_floats} != {expected_floats}"


def run_sql(sql, data_dir):
    """Run a DuckDB query over the tables in ``data_dir`` and return its schema and rows."""
    with duckdb.connect() as db:
        for table in SCHEMAS:
            db.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        result = db.sql(sql)
        dtypes = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return ", ".join(map(" ".join, zip(result.columns, dtypes))), result.fetchall()


def assert_matches_sql(df, sql, data_dir):
    """Assert that the DataFrame has the same schema and rows as a DuckDB query result."""
    schema, rows = run_sql(sql, data_dir)
    assert_rows_equal(df, rows, schema)


def get_jobs_with_sql(jobs_module, sql_module):
    """Return the names of public jobs that have a matching uppercase constant in ``sql_module``."""
    job_names = [
        name
        for name, job in vars(jobs_module).items()
        if isfunction(job) and name[0] != "_"
    ]
    return [name for name in job_names if hasattr(sql_module, name.upper())]
