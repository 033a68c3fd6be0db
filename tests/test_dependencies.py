"""Check that the library imports only declared dependencies. Users supply the runtime for their own network."""

from __future__ import annotations

import ast
import re
import sys
import tomllib
from pathlib import Path

ROOT = Path(__file__).parents[1]


def test_library_imports_only_declared_dependencies():
    project = tomllib.loads((ROOT / "pyproject.toml").read_text())["project"]
    requirements = [*project["dependencies"], *project["optional-dependencies"]["llm"]]
    allowed = {
        project["name"],
        *sys.stdlib_module_names,
        *(re.match(r"\w+", line)[0] for line in requirements),
    }
    nodes = [
        node
        for path in (ROOT / "lesionlake").rglob("*.py")
        for node in ast.walk(ast.parse(path.read_bytes()))
    ]
    imported = [
        alias.name
        for node in nodes
        if isinstance(node, ast.Import)
        for alias in node.names
    ]
    imported += [
        node.module
        for node in nodes
        if isinstance(node, ast.ImportFrom) and not node.level
    ]
    assert {name.partition(".")[0] for name in imported} - allowed == set()
