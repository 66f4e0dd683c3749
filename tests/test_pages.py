"""Reading HTML and the texts that pages mark; all pages are made up for the tests."""

from __future__ import annotations

import time

import pytest

from logwarden.functions import markup


def test_deep_pages_with_stray_tags_take_little_time():
    started = time.monotonic()
    events = list(markup.read("<div>" * 20_000 + "a" + "</section></p>" * 20_000 + "<" * 20_000))
    assert len(events) == 60_002 and time.monotonic() - started < 5
