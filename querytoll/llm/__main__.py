"""Run a built-in corpus query on a data folder: python -m querytoll.llm <query> <data_dir> [options]."""

import inspect
import sys

from querytoll.cli import main
from querytoll.llm import queries

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}

if __name__ == "__main__":
    sys.exit(main(queries=QUERIES))
