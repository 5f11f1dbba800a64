"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

import re
from pathlib import Path


def sql(name: str) -> str:
    """Load `<name>.sql`, recursively inlining each `{{other}}` file reference as a subquery."""
    template = Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"({sql(match[1])})", template)
