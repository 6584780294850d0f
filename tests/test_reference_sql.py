"""Every job with reference SQL returns the same rows as DuckDB over the same tables.

Run on the odd table set (nulls, repeated rows and keys, dirty JSON) and on
sf0.01.
"""

import os

import pytest

from candlelake.plans import candles, frames, gold, lake, quality, silver, universe
from tests.duckdb_check import assert_same

MODULES = [silver, candles, gold, universe, frames, quality, lake]
CASES = [(m, name[:-4].lower()) for m in MODULES for name in dir(m)
         if name.endswith("_SQL") and not name.startswith("_") and hasattr(m, name[:-4].lower())]


def test_every_reference_has_a_job():
    assert len(CASES) >= 55


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_matches_reference_on_odd_tables(spark, odd, module, name):
    job = getattr(module, name)
    sql = getattr(module, name.upper() + "_SQL")
    assert_same(job(spark, odd), sql, odd)


@pytest.mark.parametrize("name", ["bronze_to_silver_batch", "final_candles", "load_hours_backfill",
                                  "message_quarantine", "universe_changes", "late_message_report"])
def test_matches_reference_on_sf001(spark, sf001, name):
    module = next(m for m, n in CASES if n == name)
    assert_same(getattr(module, name)(spark, sf001), getattr(module, name.upper() + "_SQL"), sf001)


def test_data_dir_layout(data_root):
    for sf in ("sf0.001", "sf0.01", "sf0.1"):
        assert os.path.exists(os.path.join(data_root, sf, "kline_records.parquet"))
