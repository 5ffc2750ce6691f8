import math
from decimal import Decimal

import pandas as pd
import pytest
from faultlens.operators.cohorts import watch_list
from faultlens.plans import cohorts, prediction
from tests.factories import unit


def test_stratified_split_is_unbiased_across_stations(spark, sample_dir):
    split_pdf = prediction.stratified_split(spark, sample_dir).toPandas()
    runs_pdf = split_pdf.merge(pd.read_parquet(f"{sample_dir}/test_run.parquet"))
    for _, station_pdf in runs_pdf.groupby("station_id"):
        holdout_count = (station_pdf.split == "test").sum()
        assert (
            abs(holdout_count - len(station_pdf) / 4)
            <= 2.2 * math.sqrt(len(station_pdf)) + 3
        )


def test_audit_cohort_is_unbiased_across_sites(spark, large_sample_dir):
    unit_sites = pd.read_parquet(
        f"{large_sample_dir}/built_unit.parquet"
    ).manufacturing_site
    sampled_sites = (
        cohorts.sample_cohort(spark, large_sample_dir).toPandas().manufacturing_site
    )
    assert len(sampled_sites) == len(unit_sites) // 10
    for site, n_units in unit_sites.value_counts().items():
        assert (
            abs((sampled_sites == site).sum() - n_units / 10)
            <= 1.5 * math.sqrt(n_units) + 3
        )


def test_sampled_unit_weight_matches_risk_factors(spark, sample_dir):
    units_pdf, lots_pdf, runs_pdf = (
        pd.read_parquet(f"{sample_dir}/{name}.parquet")
        for name in ("built_unit", "supplier_lot", "test_run")
    )
    suspect_lot_ids = lots_pdf.supplier_lot_id[lots_pdf.optic_vendor == "OptiCore"]
    serials_by_weight = {
        "2.2": set(
            units_pdf.unit_serial[units_pdf.supplier_lot_id.isin(suspect_lot_ids)]
        ),
        "1.4": set(runs_pdf.unit_serial[runs_pdf.temp_c >= 75]),
        "1.2": set(runs_pdf.unit_serial[runs_pdf.ripple_mv >= 35]),
    }
    sampled_rows = cohorts.sample_by_risk(spark, sample_dir).collect()
    assert len(sampled_rows) == 55 * len(units_pdf) // 1_000
    for _, serial, weight in sampled_rows:
        assert weight == 1 + sum(
            Decimal(w) for w in serials_by_weight if serial in serials_by_weight[w]
        )


@pytest.mark.parametrize("built, watched", [(3, 3), (70, 50), (3_049, 60)])
def test_watch_list_falls_back_to_sample_when_no_units_are_flagged(
    tables_of, built, watched
):
    rows = watch_list(
        tables_of(built_unit=[unit(f"U{i}") for i in range(built)])
    ).collect()
    assert len({row.unit_serial for row in rows}) == len(rows) == watched
    assert not any(row.in_hot or row.in_vendor for row in rows)
