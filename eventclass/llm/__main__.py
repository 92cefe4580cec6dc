"""Run one corpus operator on a directory of Parquet tables."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from eventclass.llm import queries
from eventclass.runtime.session import build_session
from eventclass.runtime.workspace import write_table

_COMMANDS = {
    "extract": queries.page_texts,
    "toxicity": queries.toxicity_scores,
    "quality": queries.quality_scores,
    "dedup-lines": queries.deduplicated_lines,
    "near-duplicates": queries.near_duplicate_groups,
    "mix": queries.source_mix,
    "pack": queries.packed_pieces,
    "neighbours": queries.nearest_neighbours,
    "top-k": queries.top_inner_products,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and write its result."""
    parser = ArgumentParser("python -m eventclass.llm", description=__doc__)
    subparsers = parser.add_subparsers(title="commands", dest="command", required=True)
    for name, query in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(query).replace("%", "%%")
        )
        subparser.add_argument("--data", required=True, help="folder of Parquet tables")
        subparser.add_argument(
            "--output", required=True, help="folder to write to; it must not exist yet"
        )
    args = parser.parse_args(argv)
    write_table(
        _COMMANDS[args.command](build_session(f"corpus {args.command}"), args.data),
        args.output,
    )


if __name__ == "__main__":
    main()
