"""Run one job from the command line and write its result as Parquet.

    python -m quarry JOB TABLES_FOLDER OUTPUT_FOLDER
    python -m quarry --list

JOB is the name of a job function in ``quarry.plans`` (for example
``songs_between_home_visits``).  The output folder must not exist yet.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import sys

import quarry.plans
from quarry.session import get_session


def jobs() -> dict[str, object]:
    """Every public function of ``quarry.plans`` taking (spark, root)."""
    found = {}
    for mod in pkgutil.iter_modules(quarry.plans.__path__):
        module = importlib.import_module(f"quarry.plans.{mod.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "root"]:
                    found[name] = fn
    return found


def main(argv: list[str]) -> int:
    registry = jobs()
    if argv[:1] == ["--list"]:
        print("\n".join(sorted(registry)))
        return 0
    if len(argv) != 3 or argv[0] not in registry:
        print(__doc__, file=sys.stderr)
        return 2
    name, root, out = argv
    spark = get_session(f"quarry-{name}")
    registry[name](spark, root).write.mode("errorifexists").parquet(out)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
