"""DuckDB SQL reference implementations of the built-in queries.

The statements run against views named after the input tables. They favour readability over speed
and share no logic with the Spark code; the tests compare the two. ``${name}`` expands to the
statement in ``name.sql``, located in this package or in ``parts``.
"""

from importlib.resources import files
from string import Template

_SQL_FOLDER = files(__name__)


def has_statement(name: str) -> bool:
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    folder = _SQL_FOLDER if has_statement(name) else _SQL_FOLDER / "parts"
    return expand_template((folder / f"{name}.sql").read_text(encoding="utf-8"))


def expand_template(text: str) -> str:
    template = Template(text)
    return template.safe_substitute(
        {name: load_statement(name) for name in template.get_identifiers()}
    )
