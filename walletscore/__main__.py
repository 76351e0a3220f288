"""Command-line entry point for the scoring job: ``python -m walletscore --input PATH --output PATH``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from datetime import datetime

from walletscore.ml.regressors import COMPACT_GRIDS, FULL_GRIDS
from walletscore.plans.scoring_job import ScoringJob
from walletscore.session import build_session

GRIDS = {"full": FULL_GRIDS, "compact": COMPACT_GRIDS}


def main(arguments: Sequence[str] | None = None) -> None:
    """Score the wallets in some JSON files and print the run's report."""
    parser = argparse.ArgumentParser(prog="walletscore", description=main.__doc__)
    parser.add_argument(
        "--input", required=True, help="JSON file, folder or glob with the transactions"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the score file and the analysis"
    )
    parser.add_argument(
        "--models", help="folder of the saved models (default: OUTPUT/models)"
    )
    training_group = parser.add_mutually_exclusive_group()
    training_group.add_argument(
        "--retrain", action="store_true", help="train even if saved models exist"
    )
    training_group.add_argument(
        "--score-only", action="store_true", help="fail rather than train if none exist"
    )
    parser.add_argument(
        "--json-lines", action="store_true", help="the input has one record per line"
    )
    parser.add_argument(
        "--grids", choices=GRIDS, default="full", help="how many settings to tune over"
    )
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="stands in for unreadable times (default: now)",
    )
    options = parser.parse_args(arguments)

    job = ScoringJob(
        input_path=options.input,
        output_path=options.output,
        model_path=options.models,
        json_lines=options.json_lines,
        run_time=options.run_time,
        grids=GRIDS[options.grids],
    )
    spark = build_session()
    result = (
        job.score_only(spark) if options.score_only else job.run(spark, options.retrain)
    )
    print(result.report())


if __name__ == "__main__":
    main()
