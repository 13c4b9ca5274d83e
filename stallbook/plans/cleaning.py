"""Clean the stored product dimension. Refreshing a row reverts this and marks it as uncleaned."""

from __future__ import annotations

from pyspark.sql import functions as F

from stallbook.catalog import CLEANED, PRODUCT_DIM
from stallbook.models.brands import build_brand_mapping
from stallbook.operators.joins import lookup_join
from stallbook.sinks.writes import upsert
from stallbook.warehouse import Warehouse


def unify_brands(warehouse: Warehouse) -> int:
    """Standardize brand spellings, mark every row as cleaned, and return the changed row count."""
    table = warehouse.table(PRODUCT_DIM)
    products = table.read()
    cleaned = lookup_join(
        products, build_brand_mapping(products), ["brand"], "left"
    ).withColumns(
        {"brand": F.coalesce("unified_brand", "brand"), "data_type": F.lit(CLEANED)}
    )
    return upsert(table, cleaned, partitions=table.partitions())
