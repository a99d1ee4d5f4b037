"""Test helpers for building small source datasets, running SQL specifications and comparing results."""

from __future__ import annotations

import contextlib
import csv
import io
import math
import os
import re
import tempfile
from collections.abc import Callable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lendlake.session import build_session
from lendlake.sources.schemas import MEXICAN_TABLES, SCHEMAS
from lendlake.specs import load_spec_sql

# Each status is its own code. C33 is the loan extension code; C01 has no portfolio status.
STATUSES = (
    "PL",
    "RPL",
    "CPL",
    "NPL",
    "CPR",
    "CPS",
    "CS",
    "IMP",
    "Impairment",
    "LLR",
    "Amortized",
)
STATUS_CODES = {
    **{status: status for status in STATUSES},
    "C33": "Amortized",
    "C01": None,
}

# Owner names are synthetic test data.
OWNERS = {1: "Cartera propia", 2: "SPV One", 3: 'Fund, "B"', 4: None, 5: "spv lower"}

# Simulate a large table with a few thousand rows by disabling broadcast joins and lowering the AQE skew threshold.
SMALL_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}

# Maps each source file name to the table whose schema it uses.
_STORED_TABLES = {
    **{table: table for table in SCHEMAS},
    **{file_stem: table for table, file_stem in MEXICAN_TABLES.items()},
}

_TYPES = {
    "BIGINT": (pa.int64(), int),
    "INT": (pa.int32(), int),
    "STRING": (pa.string(), str),
    "DATE": (pa.date32(), lambda value: date.fromisoformat(str(value))),
    "TIMESTAMP_NTZ": (
        pa.timestamp("us"),
        lambda value: datetime.fromisoformat(str(value)),
    ),
    "DECIMAL(12, 2)": (pa.decimal128(12, 2), lambda value: Decimal(str(value))),
    "DECIMAL(5, 2)": (pa.decimal128(5, 2), lambda value: Decimal(str(value))),
}


def get_local_session() -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="warehouse-"),
    }
    spark = build_session("local[*]", conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_sample_data_path(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    """Write a source table to Parquet. Omitted columns are null; dates and amounts may be passed as strings."""
    columns = dict(re.findall(r"(\w+) (DECIMAL\(\d+, \d+\)|\w+)", SCHEMAS[table]))
    assert all(set(row) <= set(columns) for row in rows), f"unknown column for {table}"
    arrays = {}
    for name, sql_type in columns.items():
        arrow_type, convert = _TYPES[sql_type]
        arrays[name] = pa.array(
            [None if row.get(name) is None else convert(row[name]) for row in rows],
            arrow_type,
        )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(arrays), path)


def write_source(folder: Path, **tables: list[dict]) -> str:
    """Write a source dataset from the given rows. Omitted lookup tables get defaults; other omitted tables are empty."""
    tables.setdefault(
        "contratosestados",
        [{"codigo_estado": c, "statusen": s} for c, s in STATUS_CODES.items()],
    )
    tables.setdefault(
        "def_p2p",
        [{"id": owner_id, "nombrepq": name} for owner_id, name in OWNERS.items()],
    )
    for file_stem, table in _STORED_TABLES.items():
        write_table(folder / f"{file_stem}.parquet", table, tables.get(file_stem, []))
    return str(folder)


def make_loan(
    loan_id: int, disbursed_on: str | None = "2024-10-10", amount=1000, **columns
) -> dict:
    return {
        "id": loan_id,
        "idproductos": 3,
        "estado": 1,
        "fechabanco": disbursed_on,
        "importe": amount,
        **columns,
    }


def make_installment(
    row_id: int, owner_id: int, due: str, paid_on: str | None = None, **columns
) -> dict:
    dates = {"fecha": due, "fechapago": paid_on, "fechapagoefectiva": paid_on}
    return {
        "id": row_id,
        "idcontratos": owner_id,
        "estado": "1" if paid_on else "0",
        **dates,
        **columns,
    }


def make_log_row(
    row_id: int, loan_id: int, at: str, left: str | None, entered: str | None, **columns
) -> dict:
    codes = {"estado_anteriorv2": left, "nuevo_estadov2": entered}
    return {
        "id": row_id,
        "id_contrato": loan_id,
        "fecha": at[:10],
        "fecha_completa": at,
        **codes,
        **columns,
    }


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples."""
    return sorted(
        (tuple(row) for row in (df.select(*columns) if columns else df).collect()),
        key=_sort_key,
    )


def get_latest_version_path(folder: Path) -> Path:
    """Return the path of the latest complete version of an output."""
    return max(folder.glob("version=*/_COMPLETE")).parent


def read_csv_rows(folder: Path, report: str = "") -> list[dict]:
    """Read the CSV rows of an export, or of one report in a report pack, without Spark."""
    rows = []
    for part_path in sorted((get_latest_version_path(folder) / report).glob("*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def get_modified_times(folder: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each data file under ``folder``."""
    return {path: path.stat().st_mtime_ns for path in folder.rglob("part-*")}


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_max_codegen_method_size(df: DataFrame) -> int:
    """Return the size in bytes of the largest generated method in a non-adaptive plan. The JVM's JIT limit is 8,000."""
    stages = df._jdf.queryExecution().debug().codegenToSeq()
    return max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))


def get_largest_task_share(df: DataFrame, column_expr: str) -> float:
    """Return the fraction of rows produced by the largest task in the final stage."""
    partition_ids = df.selectExpr(
        "spark_partition_id() AS task", column_expr
    ).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def run_sql(source_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in _STORED_TABLES:
            conn.read_parquet(f"{source_dir}/{table}.parquet").create_view(table)
        return conn.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles use a tolerance well below one cent."""
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    actual_rows, expected_rows = (
        sorted(zip(*table.to_pydict().values()), key=_sort_key)
        for table in (actual, expected)
    )
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if a != b and not all(map(_values_match, a, b))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual_rows)} and {len(expected_rows)} rows differ, first {mismatches[:2]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_meets_spec(spark: SparkSession, job: Callable, source_dir: str) -> int:
    """Assert that a job matches its SQL specification on the same source data, and return the row count."""
    df = job(spark, source_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_query_plan(df)
    )
    result = df.toArrow()
    assert_same_table(result, run_sql(source_dir, load_spec_sql(job)))
    return result.num_rows


def _values_match(a, b) -> bool:
    return (
        a == b
        or isinstance(a, float)
        and isinstance(b, float)
        and math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-9)
    )


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    )
