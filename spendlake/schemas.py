"""Schemas and join keys of the billing tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DATE = DateType()
BIGINT = LongType()
AMOUNT = DecimalType(15, 2)
TOTAL = DecimalType(25, 2)


@dataclass(frozen=True)
class Dimension:
    """Metadata for one of the three dimension tables that map a charge's ids to names."""

    label: str
    table: str
    key: str
    name: str
    hierarchy: str | None = None

    @property
    def attributes(self) -> tuple[str, ...]:
        return (self.name, self.hierarchy) if self.hierarchy else (self.name,)

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key, *self.attributes)

    @property
    def staged_table(self) -> str:
        return f"staged_{self.table}"


PROJECT = Dimension(
    "project", "projects", "project_id", "project_name", "project_hierarchy"
)
SERVICE = Dimension("service", "services", "service_id", "service_name")
SKU = Dimension("sku", "skus", "sku_id", "sku_name")
DIMENSIONS = (PROJECT, SERVICE, SKU)

STAR_TABLES = (*(dimension.table for dimension in DIMENSIONS), "cost_facts")
STAGED_TABLES = (*(dimension.staged_table for dimension in DIMENSIONS), "staged_costs")

# The charge fields of an invoice line.
CHARGE_COLUMNS = {
    "credit_type": TEXT,
    "cost_type": TEXT,
    "usage_start_date": DATE,
    "usage_end_date": DATE,
    "usage_amount": AMOUNT,
    "usage_unit": TEXT,
    "project_id": TEXT,
    "service_id": TEXT,
    "sku_id": TEXT,
    "unrounded_cost": AMOUNT,
    "cost": AMOUNT,
    "invoice_date": DATE,
}

# A row's source file and line number. Together they also define the load order.
LINEAGE_COLUMNS = {"file_name": TEXT, "line_no": BIGINT}

DIMENSION_KEYS = tuple(dimension.key for dimension in DIMENSIONS)

# Unique key of the fact table. Rows with a null in any key column are exempt.
CHARGE_KEY = (
    "credit_type",
    "cost_type",
    "usage_start_date",
    "usage_end_date",
    *DIMENSION_KEYS,
)

# A charge with a null in any of these columns cannot be stored.
REQUIRED_COLUMNS = (
    "usage_start_date",
    "usage_end_date",
    "unrounded_cost",
    "cost",
    "invoice_date",
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _dimension_column_types(dimension: Dimension) -> dict[str, DataType]:
    return dict.fromkeys(dimension.columns, TEXT)


# Lineage columns in the star schema are null for rows that were not loaded by this library.
TABLE_SCHEMAS: dict[str, StructType] = {
    # Star schema.
    **{
        d.table: _build_schema(**_dimension_column_types(d), source_file=TEXT)
        for d in DIMENSIONS
    },
    "cost_facts": _build_schema(cost_id=BIGINT, **CHARGE_COLUMNS, **LINEAGE_COLUMNS),
    # Inputs: archived export files, and typed rows staged for merging. `fault` is set on a staged
    # charge if its line could not be fully parsed.
    "export_lines": _build_schema(
        **LINEAGE_COLUMNS, line_text=TEXT, landed_at=TimestampType()
    ),
    "staged_costs": _build_schema(
        **LINEAGE_COLUMNS, **CHARGE_COLUMNS, landed_at=TimestampType(), fault=TEXT
    ),
    "staged_rejects": _build_schema(**LINEAGE_COLUMNS, reason=TEXT, line_text=TEXT),
    "unread_files": _build_schema(file_name=TEXT, reason=TEXT),
    **{
        d.staged_table: _build_schema(file_name=TEXT, **_dimension_column_types(d))
        for d in DIMENSIONS
    },
    # Audit tables: per-file load results and rejected records.
    "loaded_files": _build_schema(
        file_name=TEXT,
        status=TEXT,
        staged_rows=BIGINT,
        bad_rows=BIGINT,
        first_bad_line=BIGINT,
        loaded_rows=BIGINT,
    ),
    "rejected_lines": _build_schema(**LINEAGE_COLUMNS, reason=TEXT, line_text=TEXT),
    "rejected_costs": _build_schema(**LINEAGE_COLUMNS, reason=TEXT, **CHARGE_COLUMNS),
    "rejected_dimensions": _build_schema(
        dimension=TEXT,
        file_name=TEXT,
        reason=TEXT,
        entity_id=TEXT,
        entity_name=TEXT,
        hierarchy=TEXT,
    ),
    "restatements": _build_schema(
        project_id=TEXT,
        invoice_date=DATE,
        file_name=TEXT,
        removed_rows=BIGINT,
        removed_cost=TOTAL,
        added_rows=BIGINT,
        added_cost=TOTAL,
    ),
    "withdrawn_files": _build_schema(file_name=TEXT),
    # Tables maintained by the streaming jobs.
    "landed_files": _build_schema(file_name=TEXT, status=TEXT, line_count=BIGINT),
    "landed_charges": _build_schema(**LINEAGE_COLUMNS, **CHARGE_COLUMNS),
    "landed_rejects": _build_schema(**LINEAGE_COLUMNS, reason=TEXT, line_text=TEXT),
    "service_months": _build_schema(
        service_name=TEXT, month=DATE, row_count=BIGINT, service_cost=TOTAL
    ),
    "latest_invoices": _build_schema(
        project_id=TEXT,
        invoice_date=DATE,
        cost=TOTAL,
        previous_invoice_date=DATE,
        previous_cost=TOTAL,
        percent_change=BIGINT,
    ),
    "spend_balances": _build_schema(
        project_id=TEXT, month=DATE, balance=TOTAL, alerted=BooleanType()
    ),
    "spend_alerts": _build_schema(
        project_id=TEXT,
        month=DATE,
        **LINEAGE_COLUMNS,
        landed_at=TimestampType(),
        running_cost=TOTAL,
    ),
}
