"""Roll back a bad weekly sales load, which first-write-wins loading cannot correct."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import functions as F

from stallbook.catalog import (
    REPRESENTATIVE_SALES,
    LOAD_LEDGER,
    PRODUCT_DIM,
    PRODUCT_KEY,
    SALES_WEEKLY,
    WEEKLY_FACT,
)
from stallbook.functions.basics import timestamp_ntz_literal
from stallbook.operators.joins import filter_by_groups
from stallbook.plans.marts import select_representative_rows, build_dimension_rows
from stallbook.scratch import staged
from stallbook.session import run_concurrently
from stallbook.sinks.writes import replace_rows
from stallbook.warehouse import Warehouse


def roll_back_load(warehouse: Warehouse, day: date) -> int:
    """Delete the weekly sales loaded on `day` and return the number of deleted rows.

    First delete their fact rows and rebuild the affected products from the remaining sales. The
    sales rows identify what to repair, so they are deleted afterwards. Ledger entries are deleted
    last, allowing the files to be reloaded. This order makes an interrupted rollback safe to retry.
    """
    sales = warehouse.table(SALES_WEEKLY)
    ledger = warehouse.table(LOAD_LEDGER)
    loaded_at = F.col("created_datetime")
    start = datetime.combine(day, time())
    in_bad_load = (loaded_at >= timestamp_ntz_literal(start)) & (
        loaded_at < timestamp_ntz_literal(start + timedelta(days=1))
    )
    history = sales.read()
    keys_to_delete = history.filter(in_bad_load).select(*SALES_WEEKLY.key)
    with staged(keys_to_delete, count=F.count("*")) as (keys_to_delete, metrics):
        if metrics["count"]:
            product_keys = keys_to_delete.select(*PRODUCT_KEY).distinct()
            remaining = filter_by_groups(
                history.filter(~in_bad_load), product_keys, PRODUCT_KEY
            )
            with staged(
                select_representative_rows(
                    remaining.select(*REPRESENTATIVE_SALES.columns)
                )
            ) as (representative_rows, _):
                replacements = {
                    WEEKLY_FACT: (keys_to_delete, None),
                    REPRESENTATIVE_SALES: (product_keys, representative_rows),
                    PRODUCT_DIM: (
                        product_keys,
                        build_dimension_rows(representative_rows),
                    ),
                }
                run_concurrently(
                    warehouse.spark,
                    *(
                        partial(replace_rows, warehouse.table(spec), *args)
                        for spec, args in replacements.items()
                    ),
                )
            replace_rows(sales, keys_to_delete)
    replace_rows(
        ledger,
        ledger.read([SALES_WEEKLY.name]).filter(in_bad_load).select(*LOAD_LEDGER.key),
    )
    return metrics["count"]
