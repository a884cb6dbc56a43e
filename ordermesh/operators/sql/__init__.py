"""DuckDB statements that state what several jobs return, used to test them.

Each ``NAME.sql`` file computes the table of the same name from the raw tables
(registered as views under their own names), written in the plain multi-scan
form rather than the single-pass form the Spark operators use, so the two
check each other. A first line ``-- needs: a, b`` names other statements the
file reads as tables; :func:`statement` prepends them as common table
expressions.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def body(name: str) -> str:
    """The statement of ``name`` as written, its dependencies not inlined."""
    return (_DIR / f"{name}.sql").read_text()


def needs(name: str) -> list[str]:
    """The statements ``name`` reads as tables, from its ``-- needs:`` line."""
    for line in body(name).splitlines():
        if line.startswith("-- needs:"):
            return [n.strip() for n in line.split(":", 1)[1].split(",") if n.strip()]
    return []


def add_dependencies(name: str, seen: dict[str, None]) -> None:
    """Add the transitive dependencies of ``name`` to ``seen``, each after its own dependencies."""
    for dep in needs(name):
        if dep not in seen:
            add_dependencies(dep, seen)
            seen[dep] = None


def statement(name: str) -> str:
    """The self-contained statement for ``name``, its dependencies inlined."""
    deps: dict[str, None] = {}
    add_dependencies(name, deps)
    text = body(name)
    if not deps:
        return text
    ctes = ",\n".join(f"{d} AS (\n{body(d)}\n)" for d in deps)
    stripped = "\n".join(line for line in text.splitlines() if not line.startswith("--")).lstrip()
    if stripped[:4].upper() == "WITH":
        return f"WITH {ctes},\n{stripped[4:].lstrip()}"
    return f"WITH {ctes}\n{stripped}"
