"""Command-line interface: `python -m obslake --lake FOLDER COMMAND`. Each command runs as one Spark application."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json

from obslake.cli.parser import build_parser
from obslake.errors import LakeError
from obslake.reporting import log
from obslake.session import session_builder
from obslake.sources.json_lines import to_json_compatible
from obslake.sources.lake import Lake


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and output its result as JSON Lines. On `LakeError` or `ValueError`, log it and return 1."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        lake = Lake(
            session_builder().getOrCreate(),
            options.lake,
            options.database,
            options.kept_releases,
        )
        result = options.command(lake, options)
    except (LakeError, ValueError) as error:
        log.error("%s", error)
        return 1
    if result is not None:
        _write_result(result, options.output)
    return 0


def _write_result(df: DataFrame, output_folder: str | None) -> None:
    """Write JSON Lines to a new folder from the executors, or print one partition at a time if no folder is given."""
    lines = to_json_compatible(df).select(
        to_json(struct("*"), {"ignoreNullFields": "false"})
    )
    if output_folder:
        lines.write.text(output_folder)
    else:
        for (line,) in lines.toLocalIterator():
            print(line)
