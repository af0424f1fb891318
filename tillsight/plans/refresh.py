"""The daily metrics refresh as a job over the retail landing table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillsight.session import checkpoint_dir
from tillsight.sources.tables import read_retail_lines
from tillsight.streaming.incremental import refresh_customer_metrics, rescored

# A backfill merges up to this many landing days per commit; a daily run merges one.
BACKFILL_DATES_PER_BATCH = 31


def incremental_rfm_refresh(spark: SparkSession, data_dir: str, store_dir: str | None = None,
                            dates_per_batch: int = BACKFILL_DATES_PER_BATCH) -> DataFrame:
    """Merge every landed day into a stored customer table, then rescore all customers.

    Without ``store_dir`` the store is a new folder under the session's shared
    checkpoint folder, so the run starts from an empty table.
    """
    store = store_dir or f"{checkpoint_dir(spark).rstrip('/')}/rfm-refresh-{uuid.uuid4().hex}"
    refresh_customer_metrics(spark, read_retail_lines(spark, data_dir), store, dates_per_batch=dates_per_batch)
    return rescored(spark, store)
