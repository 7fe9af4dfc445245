"""CLI for the end-to-end pipelines: ``python -m petrichor DATA_DIR OUTPUT_DIR``."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from petrichor.plans import runs
from petrichor.plans.forecast import in_words, published_forecast
from petrichor.plans.training import STANDARD, Recipe
from petrichor.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected pipeline and print the forecast for the first few stations."""
    parser = argparse.ArgumentParser(prog="petrichor", description=runs.__doc__)
    parser.add_argument("data_dir", help="folder of the input tables")
    parser.add_argument(
        "output_dir", help="folder for tables, model, reports and forecast"
    )
    parser.add_argument(
        "--retrain", action="store_true", help="rebuild all from landed responses"
    )
    parser.add_argument(
        "--predict", action="store_true", help="only forecast; overrides --retrain"
    )
    parser.add_argument(
        "--rain-threshold",
        type=float,
        default=STANDARD.rain_threshold,
        help="train for more than this many millimetres a day (default: %(default)s)",
    )
    parser.add_argument(
        "--holdout-start",
        type=date.fromisoformat,
        default=STANDARD.holdout_start,
        help="train before this date and test from it on (default: %(default)s)",
    )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("petrichor").setLevel(logging.INFO)
    spark = build_session()
    dirs = (args.data_dir, args.output_dir)
    if args.predict:
        runs.predict_only(spark, *dirs)
    else:
        run = runs.retrain_run if args.retrain else runs.full_run
        run(spark, *dirs, Recipe(args.holdout_start, args.rain_threshold))
    forecast = published_forecast(spark, args.output_dir).sort(
        "station_id", "prediction_date"
    )
    forecast.select("station_id", *in_words()).show()


if __name__ == "__main__":
    main()
