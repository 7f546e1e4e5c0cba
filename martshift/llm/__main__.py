"""Apply one operator to a corpus folder and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from martshift.llm import queries
from martshift.session import session_builder

COMMANDS = (
    queries.quality_scores,
    queries.line_dedup,
    queries.jaccard_join,
    queries.substring_dedup,
    queries.decontamination,
    queries.mixing_rates,
    queries.language_model_scores,
    queries.token_counts,
    queries.nearest_neighbours,
    queries.warc_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``. Existing output is never overwritten."""
    parser = argparse.ArgumentParser("python -m martshift.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"),
            help=query.__doc__,
            description=query.__doc__,
        )
        subparser.add_argument("--data", required=True, help="the corpus folder")
        subparser.add_argument(
            "--out", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(session_builder().getOrCreate(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
