"""What the queries return, stated a second time in DuckDB SQL so that the two can be compared.

``<query>.sql`` expects the input tables as views under their names. A line ``-- include <name>`` stands for
the common table expressions in ``shared/<name>.sql``; ``key=value`` pairs after the name fill in that
file's ``${key}`` placeholders.
"""

import re
from importlib.resources import files
from string import Template

_INCLUDE_PATTERN = re.compile(r"^ *-- include (\w+)(.*)$", re.MULTILINE)


def _expand_includes(sql: str) -> str:
    def shared_part(line: re.Match) -> str:
        template = Template(
            (files(__package__) / "shared" / f"{line[1]}.sql").read_text("utf-8")
        )
        return _expand_includes(
            template.safe_substitute(
                dict(pair.split("=", 1) for pair in line[2].split())
            )
        )

    return _INCLUDE_PATTERN.sub(shared_part, sql)


def expected_sql() -> dict[str, str]:
    """The complete statement for each query whose result is fixed exactly."""
    statements = (
        file for file in files(__package__).iterdir() if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): _expand_includes(file.read_text("utf-8"))
        for file in statements
    }
