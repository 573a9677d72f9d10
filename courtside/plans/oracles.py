"""Reference SQL (DuckDB dialect) that states exactly what some jobs return.

Each ``sql/<job>.sql`` file reads the data folder's tables as views named after them
(``tour_matches``, ``lower_tier_matches``, ``player_register``, ``roster``,
``predict_requests``).  A first line ``-- with: _a, _b`` prefixes the query with the
shared common table expressions of ``sql/_a.sql`` and ``sql/_b.sql`` (cleaning, player
rows, numbering, rolling form, career, player lookup, matchups, split), in that order.
Tests run the SQL and the Spark job on the same folder and compare the results.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
TABLES = ("tour_matches", "lower_tier_matches", "player_register", "roster", "predict_requests")


def assemble(text: str) -> str:
    lines = text.strip().splitlines()
    if not lines or not lines[0].startswith("-- with:"):
        return text.strip()
    parts = [p.strip() for p in lines[0][len("-- with:"):].split(",") if p.strip()]
    ctes = ",\n".join((SQL_DIR / f"{p}.sql").read_text().strip() for p in parts)
    body = "\n".join(lines[1:]).strip()
    joiner = "\n" if body.startswith(",") else "\n"
    return f"WITH {ctes}{joiner}{body}"


# Jobs whose reference SQL agrees only up to rounding of exact halves (either way is right).
APPROXIMATE = ("pick_winner",)


def load_all() -> dict[str, str]:
    return {p.stem: assemble(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}


ALL_SQL = load_all()
ORACLE_SQL = {k: v for k, v in ALL_SQL.items() if k not in APPROXIMATE}
