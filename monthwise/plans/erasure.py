"""Erase clients from everything a store holds, and keep them out.

The clients are noted first; from then on no job stages their rows. Then every
table loses them, day by day: only days that hold such rows are written again.
Erasing can be repeated, and a run that stopped is finished by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthwise.functions.transactions import CLIENT
from monthwise.plans.store import STAGE_DAY, STAGING_ASSET, FeatureStore
from monthwise.sources.tables import DayTable

OTHER_DATASETS = ("geo", "dialog")


def erase_clients(spark: SparkSession, store: FeatureStore, clients: DataFrame) -> dict[str, int]:
    """Remove all stored rows of the clients in ``clients.client_id``.

    Null ids erase nothing. Returns how many rows each dataset and feature table
    has lost.
    """
    noted = clients.select(CLIENT).where(f"{CLIENT} is not null").distinct()
    noted.write.mode("append").parquet(store.erased_path())
    erased = store.erased(spark)
    others = {name: DayTable.existing(spark, store.path(name), STAGE_DAY) for name in OTHER_DATASETS}
    tables = [(STAGING_ASSET, table, False) for table in store.stages(spark)] + [(name, table, False) for name, table in others.items() if table]
    tables += [(asset, table, True) for asset, table, _ in store.feature_tables(spark)]
    removed: dict[str, int] = {}
    for name, table, derived in tables:
        removed[name] = removed.get(name, 0) + table.remove_matching(erased, derived)
    # Copies that are no longer read, and totals, hold the same rows again.
    for table in (*store.streamed(spark).ever_used(), store.totals(spark)):
        if table:
            table.remove_matching(erased)
    return removed
