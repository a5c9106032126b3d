"""Licence notices in text, found with a generalised suffix automaton of licence words.

The automaton holds every run of words that occurs in a notice.  A file's words stream through it and give,
at each word, the longest run ending there that some notice contains.  Long runs are chained where they follow
each other in one notice, and a chain that covers enough of the notice is a span of that licence.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Phrases whose words name a licence wherever they stand together.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Common notices, each with the licence that it states.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
            "to permit persons to whom the Software is furnished to do so, subject to the following conditions"),
    ("mit", "Released under the MIT License"),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
               "compliance with the License. You may obtain a copy of the License at"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
            "option) any later version"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
            "distributed with this file, You can obtain one at"),
    ("unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
                  "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, "
                  "for any purpose, commercial or non-commercial, and by any means"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
]
LEAST_RUN = 4
MOST_SKIPPED = 8
LEAST_COVER = 0.75
# Letters become lower case, digits and all bytes of other characters stay, the rest separates words.
WORD_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def words_of(text: str) -> list[bytes]:
    """The words of a whole text in UTF-8, A-Z in lower case."""
    return text.encode("utf-8", "replace").translate(WORD_BYTES).split()


class NoticeAutomaton:
    """A suffix automaton over the words of all notices."""

    def __init__(self, notices: list[tuple[str, str]]) -> None:
        self.labels = [label for label, _ in notices]
        texts = [words_of(text) for _, text in notices]
        self.sizes = [len(words) for words in texts]
        self.numbers = {word: n for n, word in enumerate(sorted({w for words in texts for w in words}))}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.longest, self.ends = [-1], [0], [set()]
        for notice, words in enumerate(texts):
            state = 0
            for at, word in enumerate(words):
                state = self._extend(state, self.numbers[word])
                self.ends[state].add((notice, at))
        for state in sorted(range(1, len(self.link)), key=lambda s: -self.longest[s]):
            self.ends[self.link[state]] |= self.ends[state]

    def _new(self, longest: int, moves: dict[int, int], link: int) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.longest.append(longest)
        self.ends.append(set())
        return len(self.link) - 1

    def _split(self, state: int, target: int, word: int) -> int:
        """The part of ``target`` no longer than ``state`` and ``word``, as a state of its own."""
        if self.longest[target] == self.longest[state] + 1:
            return target
        part = self._new(self.longest[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = part
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, state: int, word: int) -> int:
        if word in self.next[state]:
            return self._split(state, self.next[state][word], word)
        added = self._new(self.longest[state] + 1, {}, 0)
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = added
            state = self.link[state]
        if state >= 0:
            self.link[added] = self._split(state, self.next[state][word], word)
        return added

    def runs(self, words: list[int], start: int) -> Iterator[tuple[int, int, int]]:
        """Maximal runs of at least ``LEAST_RUN`` words: (last word in the text, length, state)."""
        state = length = 0
        for at, word in enumerate(words, start):
            if word not in self.next[state]:
                if length >= LEAST_RUN:
                    yield at - 1, length, state
                while state and word not in self.next[state]:
                    state = self.link[state]
                    length = self.longest[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
        if length >= LEAST_RUN:
            yield start + len(words) - 1, length, state

    def spans(self, words: list[bytes]) -> list[tuple[str, int, int, float]]:
        """Covered notices: (label, first word, word after the last, share of the notice covered)."""
        numbers = np.fromiter(map(self.numbers.get, words, repeat(-1)), dtype=np.int32, count=len(words))
        edges = np.flatnonzero(np.diff(np.concatenate([[0], numbers >= 0, [0]])))
        # Per notice, the open chain: its first and last word in the text, its last word in the notice, words covered.
        chains: dict[int, tuple[int, int, int, int]] = {}
        found: list[tuple[str, int, int, float]] = []

        def close(notice: int) -> None:
            first, last, _, covered = chains.pop(notice)
            if covered >= LEAST_COVER * self.sizes[notice]:
                found.append((self.labels[notice], first, last + 1, covered / self.sizes[notice]))

        for a, b in edges.reshape(-1, 2)[np.diff(edges)[::2] >= LEAST_RUN]:
            for last, length, state in self.runs(numbers[a:b].tolist(), int(a)):
                for notice, at in sorted(self.ends[state]):
                    chain = chains.get(notice)
                    new = min(length, at - chain[2], last - chain[1]) if chain else 0
                    if new > 0 and last - length - chain[1] <= MOST_SKIPPED:
                        chains[notice] = (chain[0], last, at, chain[3] + new)
                    else:
                        if chain:
                            close(notice)
                        chains[notice] = (last - length + 1, last, at, length)
        for notice in list(chains):
            close(notice)
        return sorted(found, key=lambda span: (span[1], span[0]))


def phrase_places(words: list[bytes]) -> list[tuple[int, str]]:
    """Where the words of each phrase stand together: (first word, label)."""
    line = b" " + b" ".join(words) + b" "
    places = []
    for phrase, label in PHRASES.items():
        sought, at, word = f" {phrase} ".encode(), 0, 0
        while (hit := line.find(sought, at)) >= 0:
            word += line.count(b" ", at, hit)
            places.append((word, label))
            word, at = word + 1, hit + 1
    return places


def scan(text: Column, notices: list[tuple[str, str]] = NOTICES) -> Column:
    """Licences in every whole text, by ``notices`` (label, text), which may be whole licences.

    A struct of n_words, n_base, first_word and last_word (places of the phrases), base_labels, labels (with those
    of covered notices), score (the best cover of a notice, 1 for a phrase, else 0) and spans of notices.  Null
    texts count as empty.
    """
    automaton = NoticeAutomaton(notices)

    def one(text: str | None) -> tuple:
        words = words_of(text or "")
        places, spans = phrase_places(words), automaton.spans(words)
        at, labels = [word for word, _ in places], {label for _, label in places}
        return (len(words), len(places), min(at, default=None), max(at, default=None), ",".join(sorted(labels)),
                ",".join(sorted(labels | {s[0] for s in spans})), 1.0 if places else max((s[3] for s in spans), default=0.0),
                [{"label": s[0], "start": s[1], "end": s[2], "cover": s[3]} for s in spans])

    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"]

    @F.pandas_udf("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
                  "spans array<struct<label: string, start: long, end: long, cover: double>>")
    def found(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([one(x) for x in texts], columns=names).astype({"first_word": "Int64", "last_word": "Int64"})

    return found(text)
