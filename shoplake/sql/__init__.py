"""Reference SQL (DuckDB dialect) stating what some reports return, used to test the Spark jobs.

Each ``<name>.sql`` file answers the query of that name over the input
tables registered as views. A file may name another file's query as
``{other}``; it is inlined as a common table expression body.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_REF = re.compile(r"\{([a-z_]+)\}")


def _text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The complete SQL of one query, with referenced queries inlined."""
    return _REF.sub(lambda m: reference_sql(m.group(1)), _text(name))


def oracle_queries() -> dict[str, str]:
    """Query name -> complete SQL, for every ``<name>.sql`` beside this module."""
    return {p.stem: reference_sql(p.stem) for p in sorted(_HERE.glob("*.sql"))}
