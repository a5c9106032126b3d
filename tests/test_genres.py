"""Genres of every video against a plain-Python reading of the ordered rules."""

from __future__ import annotations

import re

import pytest

from snapdelta.operators import genres
from snapdelta.plans import catalog
from tests.conftest import data_dir


def py_genre(playlists, title):
    target = " / ".join(playlists) if playlists else (title or "")
    for genre, patterns in genres.GENRE_RULES:
        if any(re.search(p, target, flags=re.IGNORECASE) for p in patterns):
            return genre
    return genres.UNCLASSIFIED


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_genres_match_python_rules(spark, scale):
    root = data_dir(scale)
    titles = {}
    for r in catalog.build_playlist_map(spark, root).collect():
        if r.playlist_title is not None:
            titles.setdefault(r.video_id, set()).add(r.playlist_title)
    for r in catalog.attach_genres(spark, root).collect():
        want_lists = sorted(titles.get(r.video_id, set()))
        assert list(r.playlists) == want_lists
        assert r.genre == py_genre(want_lists, r.title), (r.video_id, r.playlists_str, r.title)
