"""Apply an operator to a corpus folder: ``python -m shelftide.llm COMMAND FOLDER [options]``."""

from shelftide.cli import main
from shelftide.llm.queries import COMMANDS

main(commands=COMMANDS, program="shelftide.llm")
