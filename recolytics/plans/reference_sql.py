"""Reference SQL of the jobs whose result plain SQL can state, for checking them on another engine.

Each `sql/<name>.sql` file computes what the job of the same name returns,
over views named after the input tables (action_log, event_catalog,
member_profiles, target_members, prefecture_regions). A file may include
another with a `/*include:<name>*/` comment, which is replaced by that file's
text. The SQL is written for DuckDB.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_INCLUDE = re.compile(r"/\*include:(\w+)\*/")

# Jobs whose result equals another job's reference SQL.
SAME_RESULT = {
    "stream_pair_strongest_action": "strongest_action",
    "stream_popularity_top20": "popularity_top20",
}

# Files that are only included by others.
FRAGMENTS = ("popularity_list", "activity_rows", "centered_activity_fit", "event_vectors")


@cache
def _text(name: str) -> str:
    return resources.files("recolytics.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    """The SQL of job `name` with every include expanded."""
    text = _text(SAME_RESULT.get(name, name))
    for _ in range(20):
        expanded = _INCLUDE.sub(lambda m: _text(m.group(1)).rstrip().rstrip(";") + "\n", text)
        if expanded == text:
            return text
        text = expanded
    raise ValueError(f"includes of {name} nest too deep")


def jobs_with_sql() -> list[str]:
    """Names of the jobs that have reference SQL."""
    files = sorted(p.name[:-4] for p in resources.files("recolytics.plans").joinpath("sql").iterdir()
                   if p.name.endswith(".sql"))
    return sorted([f for f in files if f not in FRAGMENTS] + list(SAME_RESULT))
