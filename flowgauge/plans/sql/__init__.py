"""DuckDB SQL stating what some jobs return, used as independent checks.

Each `<job>.sql` file in this folder is one job's expected result over the
capture tables registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def expected_result_sql() -> dict[str, str]:
    """Job name -> SQL text, for every .sql file here."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
