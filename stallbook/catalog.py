"""Table definitions: schemas, keys, partitioning and, for feeds, the landing folder.

Every loader and writer takes a `TableSpec`, so adding a feed only requires a new spec.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from decimal import Decimal


@dataclass(frozen=True)
class Field:
    """A column. `width` is the maximum length in characters; `default` fills missing values."""

    name: str
    type: str
    width: int | None = None
    default: str | int | None = None


AUDIT_FIELDS = (
    Field("created_datetime", "timestamp_ntz"),
    Field("modified_datetime", "timestamp_ntz"),
)
AUDIT_COLUMNS = tuple(field.name for field in AUDIT_FIELDS)


@dataclass(frozen=True)
class TableSpec:
    """A table definition, with fields declared in feed file column order.

    `partition_by` must be part of the key, so rows with the same key always share a partition
    and a write only scans the affected partitions. Tables are append-only unless `updatable`.
    `by_row` enables row-level updates, for changes scattered across large partitions. `audited`
    appends the audit columns. Feed files land in `folder`, usually nested under one `key=value`
    partition folder for each of the `folder_keys`.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    folder: str | None = None
    folder_keys: tuple[str, ...] = ()
    updatable: bool = False
    by_row: bool = False
    audited: bool = True

    def __post_init__(self) -> None:
        undeclared_keys = sorted(set(self.key) - set(self.declared))
        if undeclared_keys:
            raise ValueError(
                f"{self.name}: key columns {undeclared_keys} are not declared"
            )
        if self.partition_by and self.partition_by not in (self.key or self.declared):
            raise ValueError(f"{self.name}: cannot partition by {self.partition_by}")
        if not set(self.folder_keys) <= set(self.key):
            raise ValueError(f"{self.name}: folder keys must belong to the key")
        if self.folder is not None and not self.folder.endswith("/"):
            raise ValueError(f"{self.name}: the feed folder must end with '/'")

    @property
    def declared(self) -> tuple[str, ...]:
        """Column names, excluding the audit columns."""
        return tuple(field.name for field in self.fields)

    @property
    def values(self) -> tuple[str, ...]:
        """Names of the declared non-key columns."""
        return tuple(name for name in self.declared if name not in self.key)

    @property
    def stored_fields(self) -> tuple[Field, ...]:
        """The declared fields followed by the audit fields, if the table has them."""
        return self.fields + AUDIT_FIELDS if self.audited else self.fields

    @property
    def columns(self) -> tuple[str, ...]:
        """Names of all stored columns, in schema order."""
        return tuple(field.name for field in self.stored_fields)

    @property
    def schema(self) -> str:
        """The stored schema as a Spark DDL string."""
        return ", ".join(f"{field.name} {field.type}" for field in self.stored_fields)

    def field(self, name: str) -> Field:
        """Look up a stored field by name."""
        return {field.name: field for field in self.stored_fields}[name]


def _typed_fields(type_name: str, *names: str) -> tuple[Field, ...]:
    return tuple(Field(name, type_name) for name in names)


def _string_fields(width: int, *names: str) -> tuple[Field, ...]:
    return tuple(Field(name, "string", width) for name in names)


def _copy_fields(spec: TableSpec, *names: str) -> tuple[Field, ...]:
    return tuple(spec.field(name) for name in names)


def _fields_without_year_week(spec: TableSpec) -> tuple[Field, ...]:
    return tuple(field for field in spec.fields if field.name not in ("year", "week"))


# Revenue and units sold: total, first-party (1p, the marketplace itself) and third-party (3p).
MEASURES = ("revenue", "revenue_1p", "revenue_3p", "sales", "sales_1p", "sales_3p")
MEASURE_TYPE = "decimal(20,2)"
TOTAL_TYPE = "decimal(38,2)"
ROOT_KEY = ("marketplace", "root_category_id")
PRODUCT_KEY = (*ROOT_KEY, "asin")
BREADCRUMB = "breadcrumb_path_category_ids"
CATEGORY_IDS = tuple(f"category_id{level}" for level in range(7))
SELLER_ID = Field("seller_id", "string", width=100, default="")

# The value that lenient type coercion clamps an overflowing price to.
CLAMPED_PRICE = Decimal("99999999.99")

# The four feeds: column order, types, keys and folder names are fixed by the data vendor.
SALES_WEEKLY = TableSpec(
    name="sales_weekly",
    fields=(
        Field("marketplace", "string", 5),
        Field("root_category_id", "bigint"),
        Field("year", "int"),
        Field("week", "string", 3),
        *_typed_fields("date", "start_date", "end_date"),
        Field("asin", "string", 40),
        Field("is_available", "int"),
        *_typed_fields("bigint", "category_rank", "subcategory_rank"),
        *_string_fields(1000, "brand", "name", "image_url"),
        Field("price", "decimal(10,2)"),
        Field("review_count", "bigint"),
        Field("ratings", "decimal(3,1)"),
        *_string_fields(1000, BREADCRUMB, "ranking_category_ids"),
        Field("first_date_available", "timestamp_ntz"),
        *_typed_fields(MEASURE_TYPE, *MEASURES),
        *_string_fields(1000, "seller_ids", "seller_id_mode"),
        Field("seller_types", "string", 100),
    ),
    key=(
        "marketplace",
        "root_category_id",
        "year",
        "week",
        "start_date",
        "end_date",
        "asin",
    ),
    partition_by="start_date",
    folder="version=2/format=csv/table=sales_estimates_weekly_v2/",
    folder_keys=("marketplace", "root_category_id", "year", "week"),
    updatable=True,
)

SALES_LATEST = TableSpec(
    name="sales_latest",
    fields=_fields_without_year_week(SALES_WEEKLY),
    key=("marketplace", "root_category_id", "start_date", "end_date", "asin"),
    partition_by="start_date",
    folder="version=2/format=csv/table=sales_estimates_weekly_v2_latest/",
    folder_keys=("marketplace", "root_category_id"),
)

CATEGORY_TREE = TableSpec(
    name="category_tree",
    fields=(
        *_copy_fields(
            SALES_WEEKLY, "marketplace", "year", "week", "end_date", "start_date"
        ),
        Field("category_id", "bigint"),
        Field("active", "boolean"),
        Field("category_name", "string", 768),
        *_typed_fields("bigint", "preceding_category_id", "root_category_id"),
        *_string_fields(768, "root_category_name", "path_by_id", "path_by_name"),
        *_string_fields(768, "path_by_id_array", "path_by_name_array"),
        *_typed_fields("int", "category_tree_level", "subcategory_count"),
        Field("updated_at", "date"),
    ),
    key=("marketplace", "year", "week", "end_date", "category_id"),
    partition_by="end_date",
    folder="version=2/format=csv/table=category_tree_v2/",
    folder_keys=("marketplace", "year", "week"),
)

CATEGORY_LATEST = TableSpec(
    name="category_latest",
    fields=_fields_without_year_week(CATEGORY_TREE),
    key=("marketplace", "end_date", "start_date", "category_id"),
    partition_by="end_date",
    folder="version=2/format=csv/table=category_tree_v2_latest/",
    folder_keys=("marketplace",),
)

FEEDS = (SALES_WEEKLY, SALES_LATEST, CATEGORY_TREE, CATEGORY_LATEST)

# Defaults apply when a partition value is missing from the file path.
LOAD_LEDGER = TableSpec(
    name="load_ledger",
    fields=(
        Field("table_name", "string", 100),
        Field("marketplace", "string", 50, default="0"),
        Field("root_category_id", "bigint", default=-1),
        Field("year", "int", default=0),
        Field("week", "string", 10, default="0"),
        Field("file_name", "string", 255),
    ),
    key=("table_name", "marketplace", "root_category_id", "year", "week", "file_name"),
    partition_by="table_name",
    updatable=True,
)

# Cleaning status values for the dimension's data_type column.
UNCLEANED, CLEANED = 0, 1

PRODUCT_DIM = TableSpec(
    name="product_dim",
    fields=(
        *_copy_fields(SALES_WEEKLY, *PRODUCT_KEY),
        SELLER_ID,
        *_copy_fields(SALES_WEEKLY, "brand", "name", "image_url"),
        *_string_fields(1000, "category_name", "category_path"),
        *_typed_fields("bigint", *CATEGORY_IDS),
        SALES_WEEKLY.field("first_date_available"),
        Field("seller_num", "int", default=0),
        SALES_WEEKLY.field("seller_types"),
        Field("data_type", "int", default=UNCLEANED),
    ),
    key=(*PRODUCT_KEY, "seller_id"),
    partition_by="marketplace",
    updatable=True,
    by_row=True,
)

WEEKLY_FACT = TableSpec(
    name="weekly_fact",
    fields=(
        *_copy_fields(SALES_WEEKLY, *SALES_WEEKLY.key),
        SELLER_ID,
        *_copy_fields(
            SALES_WEEKLY, "is_available", "category_rank", "subcategory_rank"
        ),
        *_copy_fields(SALES_WEEKLY, "price", "review_count", "ratings", *MEASURES),
        *_typed_fields(MEASURE_TYPE, *(f"{measure}_org" for measure in MEASURES)),
    ),
    key=(*SALES_WEEKLY.key, "seller_id"),
    partition_by="start_date",
    updatable=True,
)

TABLES = (*FEEDS, LOAD_LEDGER, PRODUCT_DIM, WEEKLY_FACT)

# Typed weekly sales bulk-loaded without a primary key, and the columns that define load order.
SALES_STAGED = TableSpec(
    name="sales_staged",
    fields=(
        Field("source_path", "string"),
        Field("line_no", "bigint"),
        *SALES_WEEKLY.fields,
    ),
)
STAGED_ORDER_COLUMNS = ("created_datetime", "source_path", "line_no")

# Staged rows without a valid weekly sales key, retained for repair.
SALES_UNKEYED = replace(
    SALES_STAGED, name="sales_unkeyed", key=("source_path", "line_no")
)

# The legacy weekly layout, with a nullable unique key that excludes start_date.
SALES_LEGACY = replace(
    SALES_STAGED,
    name="sales_legacy",
    key=("marketplace", "root_category_id", "year", "week", "end_date", "asin"),
    partition_by="end_date",
)

# Append-only log of fact rows, with no primary key.
WEEKLY_FACT_LOG = replace(WEEKLY_FACT, name="weekly_fact_log", key=(), updatable=False)

SELLER_TOTALS = TableSpec(
    name="seller_totals",
    fields=(
        *_copy_fields(WEEKLY_FACT, "marketplace", "seller_id", "start_date"),
        Field("fact_rows", "bigint"),
        *_typed_fields(TOTAL_TYPE, "revenue", "sales"),
    ),
    key=("marketplace", "seller_id", "start_date"),
    partition_by="start_date",
    updatable=True,
    by_row=True,
    audited=False,
)

CURRENT_LISTINGS = TableSpec(
    name="current_listings",
    fields=(
        *_copy_fields(
            SALES_WEEKLY, *PRODUCT_KEY, "start_date", "end_date", "is_available"
        ),
        *_copy_fields(SALES_WEEKLY, "category_rank", "price", "seller_id_mode"),
        *_copy_fields(SALES_STAGED, *STAGED_ORDER_COLUMNS),
    ),
    key=PRODUCT_KEY,
    partition_by="marketplace",
    updatable=True,
    by_row=True,
    audited=False,
)

# The current representative sales row for each product, with the columns the dimension uses.
REPRESENTATIVE_SALES = TableSpec(
    name="chosen_sales",
    fields=(
        *_copy_fields(SALES_WEEKLY, *SALES_WEEKLY.key, "brand", "name", "image_url"),
        *_copy_fields(SALES_WEEKLY, BREADCRUMB, "first_date_available"),
        *_copy_fields(SALES_WEEKLY, "seller_id_mode", "seller_types"),
    ),
    key=PRODUCT_KEY,
    partition_by="marketplace",
    updatable=True,
    by_row=True,
)

# The snapshot representation of a landing folder, with one row per file.
LANDING_FILES = TableSpec(
    name="landing_files",
    fields=(
        Field("path", "string"),
        *_typed_fields("timestamp_ntz", "arrived_at", "modified_at"),
        Field("content", "string"),
    ),
    key=("path",),
    audited=False,
)

# Files quarantined after failing header validation.
QUARANTINE = TableSpec(
    name="quarantine",
    fields=_typed_fields("string", "path", "table_name", "reason"),
    key=("path", "reason"),
)


def failures_table_spec(feed: TableSpec) -> TableSpec:
    """Return the spec of the table that logs each read failure for a feed's validated files."""
    return TableSpec(
        name=f"{feed.name}_failures", fields=_typed_fields("string", "path", "error")
    )


def rejects_of(feed: TableSpec) -> TableSpec:
    """Return the spec of the table that stores a feed's rejected records in raw form."""
    return TableSpec(
        name=f"{feed.name}_rejects",
        fields=(
            Field("path", "string"),
            Field("record_no", "bigint"),
            Field("reason", "string"),
            Field("fields", "array<string>"),
        ),
        key=("path", "record_no"),
    )
