"""DuckDB SQL stating what each report returns, used to test the Spark plans.

Each ``<name>.sql`` file reads the raw tables as views named after them (``cafes``,
``menu_items``, ``cafe_orders``, ``cafe_order_lines``, ``api_responses``) and computes the
same result as the Spark function of the same name, written independently."""

from importlib import resources


def available() -> list[str]:
    """Names with result SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def result_sql(name: str) -> str:
    """The result SQL of ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
