"""Command-line entry point: ``python -m recprep --job NAME ...``."""

import argparse
import logging
from collections.abc import Sequence

from recprep.plans.jobs import JOBS, run_job
from recprep.plans.settings import JobError, Settings
from recprep.session import build_session
from recprep.sources.schemas import SchemaError


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="recprep",
        description="Prepare cross-domain recommendation data from product reviews.",
        epilog="jobs:\n"
        + "\n".join(f"  {name:<14}{job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add_arg = parser.add_argument
    add_arg(
        "--job",
        required=True,
        choices=JOBS,
        metavar="NAME",
        help="one of the jobs below",
    )
    add_arg(
        "--settings",
        metavar="FILE",
        help="JSON settings, which the other options override",
    )
    add_arg("--output_path", help="folder to write under")
    add_arg("--store_path", help="reviews of all categories")
    add_arg("--requests_path", help="table of requested category pairs")
    add_arg("--changes_path", help="log of review changes to take in")
    add_arg("--category", help="category to extract")
    add_arg("--source_domain", help="source category of a pair")
    add_arg("--target_domain", help="target category of a pair")
    add_arg(
        "--minimum_reviews",
        type=int,
        help="fewest reviews per shared customer and category",
    )
    add_arg(
        "--maximum_reviews",
        type=int,
        help="most reviews per shared customer and category",
    )
    add_arg("--seed", type=int, help="seed of bins, splits and negatives")
    add_arg("--max_files", type=int, help="most files to write the dense users in")
    add_arg(
        "--resume",
        action="store_true",
        help="keep the stages that a stopped run finished",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    job_name = args.pop("job")
    settings_file = args.pop("settings")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("recprep").setLevel(logging.INFO)
    try:
        settings = Settings.from_file(settings_file) if settings_file else Settings()
        run_job(build_session(settings=settings.spark), job_name, settings, **args)
    except (JobError, SchemaError) as error:
        parser.error(str(error))


if __name__ == "__main__":
    main()
