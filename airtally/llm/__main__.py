"""Run a corpus job from the command line: `python -m airtally.llm JOB DATA_DIR --save PATH`."""

from airtally.llm.cli import main

main()
