"""Physical plans of the jobs: Python runs only in page extraction and in the
search for comparable listings, and no window gathers a whole table into one
partition."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from estatelens.plans import cleaning, extraction, reports


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("extended")
    return buf.getvalue()


def jobs(module):
    names = [n for n in dir(module) if not n.startswith("_")]
    return [
        (module.__name__.rsplit(".", 1)[-1], n)
        for n in names
        if callable(getattr(module, n))
        and getattr(getattr(module, n), "__module__", "") == module.__name__
        and list(inspect.signature(getattr(module, n)).parameters) == ["spark", "folder"]
        and n not in {"extract_listings_from_pages", "listing_identity_clusters"}
    ]


CASES = jobs(cleaning) + jobs(reports) + jobs(extraction)
MODULES = {"cleaning": cleaning, "reports": reports, "extraction": extraction}


@pytest.mark.parametrize("module,name", CASES, ids=[f"{m}.{n}" for m, n in CASES])
def test_plan(spark, sf0001, module, name):
    text = plan_text(getattr(MODULES[module], name)(spark, sf0001))
    physical = text.split("== Physical Plan ==")[-1]
    python_steps = [s for s in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas") if s in physical]
    if module == "extraction" and name != "expand_page_urls":
        assert python_steps == ["MapInPandas"]
    elif name == "comparable_listings":
        assert python_steps == ["FlatMapGroupsInPandas"]
    else:
        assert not python_steps
    lines = physical.splitlines()
    for i, line in enumerate(lines):
        if line.strip().lstrip("+-: ").startswith("Window "):
            # Window [functions], [partition keys], [order keys]
            assert "], [], [" not in line, line
        if "Exchange SinglePartition" in line:
            # Only a final aggregate over partial aggregates may gather
            # into one partition (one small row per input partition).
            assert "partial_" in lines[i + 1], line
