"""Command-line interface: ``python -m volute.llm <job> <data_dir> [options]``."""

from volute.cli import Program, main
from volute.jobs import discover_jobs
from volute.llm import queries

CORPUS = Program(
    "volute.llm",
    "Preparing text corpora for language-model training.",
    discover_jobs([queries]),
)

if __name__ == "__main__":
    main(program=CORPUS)
