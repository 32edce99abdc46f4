"""CLI entry point for the corpus jobs: `python -m tickertone.llm JOB DATA_DIR RESULT_DIR`."""

import argparse
from collections.abc import Sequence

from tickertone.llm import jobs
from tickertone.session import build_session, temporary_stages

JOBS = (
    jobs.score_quality,
    jobs.dedup_lines,
    jobs.classify_near_duplicates,
    jobs.plan_curriculum,
    jobs.tokenize,
    jobs.score_language,
    jobs.nearest_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result to a new Parquet directory."""
    jobs_by_name = {job.__name__: job for job in JOBS}
    job_help = [
        f"  {name:26}{job.__doc__.splitlines()[0]}"
        for name, job in jobs_by_name.items()
    ]
    parser = argparse.ArgumentParser(
        prog="python -m tickertone.llm",
        description="Prepare a text corpus for training, on Spark.",
        epilog="\n".join(["jobs:", *job_help]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs_by_name, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="folder with the input tables"
    )
    parser.add_argument(
        "result_dir", metavar="RESULT_DIR", help="new folder for the result"
    )
    args = parser.parse_args(argv)
    spark = build_session(f"tickertone {args.job}")
    with temporary_stages():
        jobs_by_name[args.job](spark, args.data_dir).write.parquet(args.result_dir)


if __name__ == "__main__":
    main()
