"""Builders for small billing tables and exports. All names and amounts are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from spendlake.functions.months import shift_month
from spendlake.schemas import STAGED_TABLES, STAR_TABLES, TABLE_SCHEMAS
from spendlake.sources.export_format import FIELDS

Row = Mapping[str, object]

HEADER = "Billing account name," + ",".join(FIELDS[1:])

# Star schema tables loaded outside this library have no lineage columns.
_LINEAGE_COLUMNS = {"file_name", "line_no", "source_file"}


def make_charge(
    cost: object = 1, invoice_date: object = "2024-01-31", **values: object
) -> dict:
    """Build a default charge (project p, service s, SKU k). Amounts and dates may be strings."""
    return {
        "cost_type": "Usage",
        "usage_start_date": "2024-01-01",
        "usage_end_date": "2024-01-31",
        "usage_amount": 1,
        "usage_unit": "hour",
        "project_id": "p",
        "service_id": "s",
        "sku_id": "k",
        "unrounded_cost": cost,
        "cost": cost,
        "invoice_date": invoice_date,
    } | values


def make_monthly_charges(costs: Iterable[object], **values: object) -> list[dict]:
    """Build one month-end charge per cost, starting in January 2023. None skips a month."""
    return [
        make_charge(
            cost,
            shift_month(date(2023, 2, 1), month_offset) - timedelta(days=1),
            **values,
        )
        for month_offset, cost in enumerate(costs)
        if cost is not None
    ]


def make_staged_charge(
    file_name: str, line_no: int, cost: object = 1, **values: object
) -> dict:
    lineage = {"file_name": file_name, "line_no": line_no, "landed_at": "2024-02-01"}
    return make_charge(cost, **(lineage | values))


def make_export_line(cost: str = "1.00", **fields: str) -> str:
    """Build a CSV data line. Fields are written verbatim, so callers must supply any quoting."""
    names = {
        "project_name": "P",
        "project_hierarchy": "org",
        "service_name": "S",
        "sku_name": "K",
    }
    values = make_charge(cost, account_name="Acme", account_id="A1", **names) | fields
    return ",".join(str(values.get(field, "")) for field in FIELDS)


def make_export(*lines: str, invoice_date: str = "2024-01-31") -> list[str]:
    """Build the lines of a valid export. Data starts at line 4."""
    return ["Invoice number,1,", f"Invoice date,{invoice_date},", HEADER, *lines]


def to_export_line_rows(exports: Mapping[str, list[str]]) -> list[Row]:
    """Convert exports to rows of the export_lines table."""
    return [
        {
            "file_name": name,
            "line_no": line_no,
            "line_text": text,
            "landed_at": "2024-02-01",
        }
        for name, lines in exports.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def write_exports(folder: Path, exports: Mapping[str, list[str]]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in exports.items():
        (folder / name).write_bytes("".join(line + "\n" for line in lines).encode())
    return str(folder)


def write_table(path: Path, table: str, rows: Iterable[Row | tuple]) -> None:
    """Write mappings or schema-ordered tuples to Parquet. cost_id defaults to the row number."""
    excluded_cols = _LINEAGE_COLUMNS if table in STAR_TABLES else {"fault"}
    schema = pa.schema(
        f for f in to_arrow_schema(TABLE_SCHEMAS[table]) if f.name not in excluded_cols
    )
    records = []
    for row_number, row in enumerate(rows, start=1):
        row_dict = dict(zip(schema.names, row) if isinstance(row, tuple) else row)
        values = {"cost_id": row_number} | row_dict
        records.append(
            {f.name: _cast_value(values.get(f.name), f.type) for f in schema}
        )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **tables: Iterable[Row | tuple]) -> str:
    """Write all input tables. Omitted tables are empty, except for dimension rows p, s and k."""
    defaults = {
        "projects": [("p", "P", "org")],
        "services": [("s", "S")],
        "skus": [("k", "K")],
    }
    for table in (*STAR_TABLES, *STAGED_TABLES, "export_lines"):
        write_table(
            folder / f"{table}.parquet", table, (defaults | tables).get(table, [])
        )
    return str(folder)


def _cast_value(value: object, data_type: pa.DataType) -> object:
    if value is None:
        return None
    if pa.types.is_decimal(data_type):
        return Decimal(str(value)).quantize(Decimal("0.01"))
    if pa.types.is_date(data_type):
        return date.fromisoformat(str(value))
    if pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(str(value)).replace(tzinfo=timezone.utc)
    return value
