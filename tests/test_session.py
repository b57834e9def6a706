"""Shipping the package to Python workers."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

from creditlens import session


def test_fits_that_start_together_ship_one_archive(monkeypatch):
    monkeypatch.setattr(session, "_shipped", set())
    sent = []
    context = SimpleNamespace(addPyFile=lambda path: (time.sleep(0.2), sent.append(path)))
    with ThreadPoolExecutor(5) as pool:
        list(pool.map(session.ship_library, [SimpleNamespace(sparkContext=context)] * 5))
    assert len(sent) == 1
