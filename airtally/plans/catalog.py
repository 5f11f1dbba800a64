"""Look up built-in jobs and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

_PLANS_DIR = Path(__file__).parent


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all `jobs` modules in this package, keyed by name."""
    subpackages = sorted(path.parent.name for path in _PLANS_DIR.glob("*/jobs.py"))
    modules = [
        import_module(f"{__package__}.{subpackage}.jobs") for subpackage in subpackages
    ]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def has_sql(name: str) -> bool:
    return name in _sql_files()


def sql(name: str) -> str:
    """Load `<name>.sql`, inlining each `{{other}}` reference to another file as a subquery."""
    template = _sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"({sql(match[1])})", template)


@cache
def _sql_files() -> dict[str, Path]:
    return {path.stem: path for path in _PLANS_DIR.rglob("*.sql")}
