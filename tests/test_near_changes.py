import random

from petrichor.columns import DAY_KEY, RAW_MEASURES, RAW_SCHEMA
from petrichor.operators.features import (
    select_recompute_rows,
    labelled_features,
    prune_recompute_rows,
)
from petrichor.plans.refresh import diff_features
from petrichor.sources.workspace import materialize
from tests.builders import day, make_df
from tests.support import assert_same_rows


def test_recompute_skips_unaffected_rows_between_changes(spark):
    rng = random.Random(5)

    def make_row(station: int, offset: int) -> dict:
        values = {name: rng.uniform(1, 30) for name in RAW_MEASURES}
        values["precipitation_sum"] = rng.choice([0.0, 0.5, 0.0, 4.0, 9.0, None])
        observed = {
            name: value for name, value in values.items() if rng.random() > 0.02
        }
        return {"station_id": station, "obs_date": day(offset), **observed}

    existing = {
        (station, n): make_row(station, n)
        for station in range(20)
        for n in range(1500)
        if n != 700
    }
    upserts = {
        (station, n): make_row(station, n)
        for station in range(20)
        for n in (40, 700, 702, 1490)
    }
    before_df, upserts_df, after_df = (
        make_df(spark, RAW_SCHEMA, list(rows.values()))
        for rows in (existing, upserts, existing | upserts)
    )
    pruned_df = materialize(
        prune_recompute_rows(select_recompute_rows(after_df, upserts_df), upserts_df)
    )
    assert pruned_df.count() < len(existing) / 3

    affected_df = pruned_df.filter("affected")
    full_rebuild_df = materialize(labelled_features(after_df))
    recomputed_df = (
        labelled_features(pruned_df, keep=["affected"])
        .filter("affected")
        .drop("affected")
    )
    assert_same_rows(
        recomputed_df, full_rebuild_df.join(affected_df, list(DAY_KEY), "left_semi")
    )
    diff_df = diff_features(labelled_features(before_df), full_rebuild_df)
    assert diff_df.join(affected_df, list(DAY_KEY), "left_anti").isEmpty()
