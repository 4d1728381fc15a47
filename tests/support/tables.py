"""Helpers for reading and writing input tables without Spark."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lexmill.sources.tables import SCHEMAS

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def read_rows(data_dir, table):
    """Read a table's rows as dictionaries."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def get_arrow_schema(table):
    """Convert a table's declared schema to an Arrow schema."""
    columns = [column.split() for column in SCHEMAS[table].split(", ")]
    return pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns])


def write_rows(path, table, rows):
    """Write tuples or dictionaries to a single Parquet file using the table's schema."""
    schema = get_arrow_schema(table)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def append_rows(data_dir, table, rows):
    """Append rows as a new Parquet file to a table stored as a directory."""
    table_dir = Path(data_dir, f"{table}.parquet")
    write_rows(table_dir / f"{len(list(table_dir.glob('*'))):04d}.parquet", table, rows)


def read_text_output(output_dir):
    """Read the lines of all part files in ``output_dir``, in filename order."""
    content = b"".join(
        part.read_bytes() for part in sorted(Path(output_dir).glob("part-*"))
    )
    return content.decode().split("\n")[:-1]
