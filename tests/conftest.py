"""Shared fixtures: one local Spark session and the table folders.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1
table folders (and the small ``odd`` folder of dirty rows).
"""

from __future__ import annotations

import math
import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

DATA_DIR = os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    from chatmood.session import build_session
    s = build_session("local[4]", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s


FOLDERS = [n for n in ("sf0.01", "odd") if os.path.isdir(folder(n))]


@pytest.fixture(scope="session", params=FOLDERS)
def world(request):
    from model_world import MoreWorld
    return MoreWorld(folder(request.param))


def same(a, b, tol=1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(same(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_rows(got: list[dict], expected: list[dict], key: tuple, tol=1e-9):
    """Compare two row lists keyed by ``key`` column by column."""
    def k(r):
        return tuple((v is None, "" if v is None else v) for v in (r[c] for c in key))
    g = {k(r): r for r in got}
    e = {k(r): r for r in expected}
    assert len(g) == len(got), "duplicate keys in result"
    missing = [x for x in e if x not in g]
    extra = [x for x in g if x not in e]
    assert not missing and not extra, f"missing {missing[:3]} extra {extra[:3]} of {len(e)}"
    bad = []
    for x, er in e.items():
        gr = g[x]
        for c, v in er.items():
            if not same(gr[c], v, tol):
                bad.append((x, c, gr[c], v))
    assert not bad, f"{len(bad)} differences, first: {bad[:3]}"


def rows(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


os.environ["TZ"] = "UTC"
if hasattr(__import__("time"), "tzset"):
    __import__("time").tzset()
