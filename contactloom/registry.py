"""Discover the named queries and the reference SQL that defines their expected results."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

QUERY_PACKAGES = (
    "operators",
    "jobs",
    "reports",
    "audits",
    "catalog",
    "streaming",
    "learning",
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``queries`` module by name. All take ``(spark, data_dir)``."""
    modules = [
        import_module(f"{__package__}.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def expected_sql() -> dict[str, str]:
    """Load each package's ``sql/NAME.sql`` DuckDB statements, expanding ``{OTHER}`` placeholders into subqueries."""
    folders = [
        resources.files(f"{__package__}.{package}") / "sql"
        for package in QUERY_PACKAGES
    ]
    templates = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for folder in folders
        if folder.is_dir()
        for file in folder.iterdir()
    }

    def expand_template(name: str) -> str:
        return re.sub(
            r"\{([a-z]\w+)\}",
            lambda match: f"(\n{expand_template(match[1])})",
            templates[name],
        )

    return {name: expand_template(name) for name in sorted(templates)}
