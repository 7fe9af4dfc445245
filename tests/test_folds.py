from datetime import date, timedelta

import pytest

from petrichor.operators.folds import expanding_folds, split_balance, yearly_folds
from petrichor.sources.workspace import create_local_df
from tests.builders import day
from tests.support import collect_column


def make_labelled_df(spark, rows):
    return create_local_df(spark, rows, "obs_date date, next_day_rain int")


def years(spark, rows_per_year):
    rows = [
        (date(year, 1, 1) + timedelta(days=n), int(n % 3 == 0))
        for year, row_count in rows_per_year.items()
        for n in range(row_count)
    ]
    return make_labelled_df(spark, rows)


def test_class_weights_use_training_split_only(spark):
    df = make_labelled_df(
        spark, [(day(-1), 0)] * 6 + [(day(-1), 1)] * 4 + [(day(0), 1)]
    )
    test, train = sorted(split_balance(df).collect())
    assert train == pytest.approx(("train", 10, 4, 40, 1.5, 10 / 12, 1.25))
    assert test == ("test", 1, 1, 100, None, None, None)


def test_balanced_weight_is_null_for_missing_class(spark):
    test, train = sorted(
        split_balance(make_labelled_df(spark, [(day(-1), 0)] * 3)).collect()
    )
    assert train == ("train", 3, 0, 0, 3, 0.5, None)
    assert test == ("test", 0, 0, None, None, None, None)


def test_yearly_folds_backtest_second_half_of_long_history(spark):
    folds_df = yearly_folds(years(spark, dict.fromkeys(range(1980, 2024), 30)))
    assert collect_column(folds_df, "test_year", "test_year") == list(range(2002, 2024))


def test_year_with_too_few_rows_is_used_for_training_only(spark):
    rows_per_year = dict.fromkeys(range(2000, 2005), 30)
    assert yearly_folds(years(spark, rows_per_year)).count() == 0
    (fold,) = yearly_folds(years(spark, rows_per_year | {2005: 29, 2008: 30})).collect()
    assert fold == (2008, 179, 30, 119 / 60)


def test_expanding_folds_split_on_distinct_dates(spark):
    df = make_labelled_df(spark, [(day(n), 0) for n in range(10)] + [(day(4), 1)] * 5)
    assert sorted(expanding_folds(df).collect()) == [
        (0, day(0), day(3), day(4), day(5), 4, 7),
        (1, day(0), day(5), day(6), day(7), 11, 2),
        (2, day(0), day(7), day(8), day(9), 13, 2),
    ]
    assert (
        expanding_folds(
            make_labelled_df(spark, [(day(n), 0) for n in range(3)])
        ).count()
        == 0
    )
