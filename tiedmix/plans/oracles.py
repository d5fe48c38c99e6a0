"""DuckDB SQL stating the results of the queries that SQL can express.

Each ``sql/<query>.sql`` file computes, over the tables registered as views under their own
names, what the query of that name returns with its default parameters. Tests compare every
query with its SQL; queries whose result depends on a random seed or on iterated training have
none.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

ORACLES: dict[str, str] = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
