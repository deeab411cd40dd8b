"""Reference SQL for queries whose result SQL can state exactly.

Each ``sql/NAME.sql`` file (beside the plans and streaming modules) is plain ANSI-style SQL over the shop tables
registered as views under their own names.  It is the test oracle for the
DataFrame job of the same name: the job must return the same rows.
Parameters are written ``:as_of`` (a date), ``:year``, ``:batch`` or
``:cutoff`` in the files.
"""

from __future__ import annotations

import datetime as dt
from importlib import resources


PACKAGES = ("storeboard.plans", "storeboard.streaming")


def _files() -> dict:
    out = {}
    for pkg in PACKAGES:
        folder = resources.files(pkg) / "sql"
        if folder.is_dir():
            for p in folder.iterdir():
                if p.name.endswith(".sql"):
                    out[p.name[:-4]] = p
    return out


def available() -> list[str]:
    return sorted(_files())


def reference_sql(name: str, as_of: dt.date | str, **params) -> str:
    """The reference SQL of query ``name`` with its parameters filled in."""
    text = _files()[name].read_text()
    as_of = dt.date.fromisoformat(str(as_of))
    year = params.get("year", as_of.year)
    text = text.replace(":as_of", f"DATE '{as_of.isoformat()}'").replace(":year", str(int(year)))
    for key, value in params.items():
        text = text.replace(f":{key}", str(value))
    return text
