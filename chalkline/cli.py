"""Command-line interface: ``python -m chalkline JOB --data FOLDER [options]``.

Each job's keyword-only parameters become its options, and its docstring becomes its help text.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Mapping, Sequence
from itertools import chain

from chalkline.jobs import JOBS_BY_SUBJECT, Job
from chalkline.session import build_session

JobsBySubject = Mapping[str, Sequence[Job]]

PREVIEW_ROWS = 20

OPTION_HELP = {
    "corrected": "build from the stored pitches, with all revisions merged in",
    "day": "only this day, as year-month-day",
    "files_per_batch": "take in at most this many files at a time",
    "first_day": "first day to include, as year-month-day",
    "first_season": "first season to include",
    "game_day": "only games on this day, as year-month-day",
    "last_day": "last day to include, as year-month-day",
    "last_season": "last season to include",
    "lookback_days": "days of history that count as recent",
    "lookbacks": "lengths of history to compare, in days",
    "min_pa": "plate appearances needed to qualify",
    "name_first": "the player's first name",
    "name_last": "the player's surname",
    "per_pitcher": "pitches to show for each pitcher",
    "player_id": "the player's id in the feed",
    "poll_seconds": "keep running, and look for new files this often",
    "published_since": "take in only what was published on or after this day",
    "rank_file": "file with the ranks of a byte-level vocabulary",
    "require_history": "leave out games in which a starter or a whole lineup has no form",
    "season": "only this season",
    "sheets": "folder of exported sheets to load instead of the odds table",
    "side": "only the home or the away side",
    "steps": "features to choose",
    "table": "name of the table",
    "team": "only this team, by its code",
    "ties": "how equally busy batters rank: average or first",
    "warehouse": "folder of the stored tables",
}


def summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def _format_job_list(subjects: JobsBySubject) -> str:
    sections = [
        "\n".join(
            [f"{subject}:", *[f"  {job.__name__:<26}{summary(job)}" for job in jobs]]
        )
        for subject, jobs in subjects.items()
    ]
    return "\n\n".join(sections)


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    parser.add_argument(
        "--output", help="new folder to write the result to, instead of a preview"
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            parser.add_argument(
                f"--{name.replace('_', '-')}", **_argument_kwargs(parameter)
            )


def _argument_kwargs(parameter: inspect.Parameter) -> dict:
    annotation = parameter.annotation
    help_text = OPTION_HELP[parameter.name]
    if annotation is bool:
        return {"action": "store_true", "help": help_text}
    has_default = parameter.default not in (None, parameter.empty)
    return {
        "type": int if int in (annotation, *typing.get_args(annotation)) else str,
        "nargs": "+" if typing.get_origin(annotation) is Sequence else None,
        "required": parameter.default is parameter.empty,
        "default": parameter.default,
        "help": f"{help_text} (default: %(default)s)" if has_default else help_text,
    }


def build_parser(subjects: JobsBySubject = JOBS_BY_SUBJECT) -> argparse.ArgumentParser:
    fmt_kwargs = {"formatter_class": argparse.RawDescriptionHelpFormatter}
    parser = argparse.ArgumentParser(
        "chalkline", epilog=_format_job_list(subjects), **fmt_kwargs
    )
    commands = parser.add_subparsers(metavar="JOB", required=True)
    for job in chain(*subjects.values()):
        command = commands.add_parser(
            job.__name__, description=inspect.getdoc(job), **fmt_kwargs
        )
        command.set_defaults(job=job)
        _add_options(command, job)
    return parser


def main(
    argv: Sequence[str] | None = None, subjects: JobsBySubject = JOBS_BY_SUBJECT
) -> None:
    options = vars(build_parser(subjects).parse_args(argv))
    job = options.pop("job")
    data_dir = options.pop("data")
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("chalkline").setLevel(logging.INFO)
    result = job(build_session(), data_dir, **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(PREVIEW_ROWS)
