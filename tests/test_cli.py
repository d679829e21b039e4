"""The command line lists every catalog query and rejects unknown ones."""

from __future__ import annotations

import pytest

from optsense.__main__ import available, main
from optsense.plans import catalog


def test_lists_every_query(capsys):
    names = available()
    assert {"daily_sentiment", "forest_stress"} <= set(names) and "quotes_path" not in names
    assert all(names[name] is getattr(catalog, name) for name in names)
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in names)


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        main(["no_such_query", "/nowhere"])
