"""Run a job from the command line: ``python -m riskloom JOB DATA_DIR``."""

import argparse
import inspect
import logging
from datetime import date

from riskloom.catalog import jobs, get_job_summary
from riskloom.runtime.session import build_session


def main(argv: list[str] | None = None) -> None:
    jobs_by_name = jobs()
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Run one analytics job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs_by_name.items():
        summary = get_job_summary(job).replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        subparser.add_argument("data_dir", help="the folder of source tables")
        subparser.add_argument(
            "--save", help="write the returned rows to this new Parquet folder"
        )
        _add_job_options(subparser, job)
    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    save_path = options.pop("save")

    logging.basicConfig(format="%(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    result_df = jobs_by_name[name](build_session(name), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show()


def _add_job_options(parser: argparse.ArgumentParser, job) -> None:
    """Add a CLI option for each optional job parameter that can be parsed from a string."""
    converters = {
        int: int,
        float: float,
        str: str,
        str | None: str,
        date: date.fromisoformat,
    }
    for parameter in inspect.signature(job).parameters.values():
        if (
            parameter.default is not parameter.empty
            and parameter.annotation in converters
        ):
            parser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=converters[parameter.annotation],
                default=parameter.default,
                help="default: %(default)s",
            )


if __name__ == "__main__":
    main()
