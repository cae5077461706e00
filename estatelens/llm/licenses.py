"""Licence notices in documents, found with a suffix automaton.

The automaton holds every run of words of all licence templates.  A document
is streamed through it word by word; at each word it knows the longest run that
ends there and also stands in a template.  Long runs of one template, in its
order, are chained, and the share of the template they cover is its score."""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.common import FOLD_WORDS, text_of
from estatelens.session import ship_package

# Phrases that settle a licence wherever their words stand together.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Notices by which the licences are usually declared.
NOTICES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without restriction""",
    "apache-2": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
        fee is hereby granted""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the
        GNU General Public License as published by the Free Software Foundation""",
    "gpl-3": "licensed under the GNU General Public License, version 3",
    "lgpl": "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by": "licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa": "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "cc-by-nd": "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    "cc-by-nc": "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "cc-by-nc-sa": "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    "cc-by-nc-nd": "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    "unlicense": "This is free and unencumbered software released into the public domain",
}
LEAST_RUN = 3  # words of the shortest run that counts towards a notice
LEAST_COVER = 0.75
WIDEST_GAP = 8  # words that may stand between two runs of a notice
# In notices up to this length, a single word more or less makes another licence
# of it, so they count only as they stand.
EXACT_WORDS = 14


def words_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and of any byte beyond ASCII, folded."""
    return text.translate(FOLD_WORDS).split()


class LicenseScanner:
    """A generalised suffix automaton over the words of phrases and notices."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, str]):
        self.step: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.longest = [0]
        # For each state, the templates its runs stand in and where they end.
        self.ends: list[dict[int, int]] = [{}]
        self.phrase_at: dict[int, list[int]] = {}
        self.templates = [(words_of(p.encode()), label, True) for p, label in phrases.items()]
        self.templates += [(words_of(n.encode()), label, False) for label, n in notices.items()]
        self.exact = {label for words, label, phrase in self.templates if not phrase and len(words) <= EXACT_WORDS}
        for words, _, _ in self.templates:
            last = 0
            for word in words:
                last = self._add(last, word)
        for number, (words, _, _) in enumerate(self.templates):
            state = 0
            for at, word in enumerate(words):
                state = self.step[state][word]
                up = state
                while up > 0:
                    self.ends[up].setdefault(number, at + 1)
                    up = self.link[up]
        for number, (words, _, is_phrase) in enumerate(self.templates):
            for state in range(1, len(self.step)) if is_phrase else ():
                up = state
                while up > 0 and not (self.ends[up].get(number) == len(words) == self.longest[up]):
                    up = self.link[up]
                if up > 0:
                    self.phrase_at.setdefault(state, []).append(number)

    def _new(self, longest: int, link: int, step: dict[bytes, int]) -> int:
        self.step.append(step)
        self.link.append(link)
        self.longest.append(longest)
        self.ends.append({})
        return len(self.step) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """A copy of target for its runs that end with `word` after `state`."""
        copy = self._new(self.longest[state] + 1, self.link[target], dict(self.step[target]))
        self.link[target] = copy
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = copy
            state = self.link[state]
        return copy

    def _add(self, last: int, word: bytes) -> int:
        """Appends a word to the run that ends in state `last`."""
        target = self.step[last].get(word)
        if target is not None:
            fits = self.longest[target] == self.longest[last] + 1
            return target if fits else self._split(last, word, target)
        made = self._new(self.longest[last] + 1, 0, {})
        state = last
        while state >= 0 and word not in self.step[state]:
            self.step[state][word] = made
            state = self.link[state]
        if state >= 0:
            target = self.step[state][word]
            fits = self.longest[target] == self.longest[state] + 1
            self.link[made] = target if fits else self._split(state, word, target)
        return made

    def scan(self, text: bytes) -> tuple[int, int, int | None, int | None, str, str, float]:
        """n_words, the number of phrases, the first and last word where one
        starts, the phrases' labels, all labels, and the best cover."""
        words = words_of(text)
        step, link, longest, phrase_at = self.step, self.link, self.longest, self.phrase_at
        places: list[tuple[int, str]] = []
        runs: list[tuple[int, int, int]] = []  # end, length, state of runs that can't be extended
        state = length = 0
        first = step[0]
        for at, word in enumerate(words):
            after = step[state].get(word)
            if after is None:
                if not state:
                    continue
                if length >= LEAST_RUN:
                    runs.append((at, length, state))
                while after is None and state > 0:
                    state = link[state]
                    length = longest[state]
                    after = step[state].get(word) if state else first.get(word)
                if after is None:
                    state = length = 0
                    continue
            state, length = after, length + 1
            if state in phrase_at:
                for number in phrase_at[state]:
                    size = len(self.templates[number][0])
                    if length >= size:
                        places.append((at - size + 1, self.templates[number][1]))
        if length >= LEAST_RUN:
            runs.append((len(words), length, state))
        covers = self._covers(runs) if runs else {}
        base = sorted({label for _, label in places})
        well = {label for label, cover in covers.items() if cover >= (1 if label in self.exact else LEAST_COVER)}
        labels = sorted({*base, *well})
        starts = [start for start, _ in places]
        score = 1.0 if places else max(covers.values(), default=0.0)
        ends = (min(starts), max(starts)) if starts else (None, None)
        return len(words), len(places), *ends, ",".join(base), ",".join(labels), score

    def _covers(self, runs: list[tuple[int, int, int]]) -> dict[str, float]:
        """For each notice the largest share of its words that a chain covers."""
        best: dict[str, float] = {}
        chains: dict[int, tuple[int, int, int]] = {}  # words covered, ends in document and notice
        for end, length, state in runs:
            for number, reached in self.ends[state].items():
                words, label, is_phrase = self.templates[number]
                if is_phrase:
                    continue
                covered, before, upto = chains.get(number, (0, 0, 0))
                gap = 0 if label in self.exact else WIDEST_GAP
                if reached <= upto or end - length - before > gap:
                    covered, upto = 0, 0
                covered += min(length, reached - upto)
                chains[number] = (covered, end, reached)
                best[label] = max(best.get(label, 0.0), covered / len(words))
        return best


@lru_cache(maxsize=1)
def _scanner() -> LicenseScanner:
    return LicenseScanner(PHRASES, NOTICES)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """The licences that every row of docs (doc_id, text) declares.

    Returns doc_id, n_words, n_base (places of a phrase), first_word and
    last_word (where the first and the last of them start, counted in words
    from 0, else null), base_labels, labels (with those of well-covered notices;
    distinct, sorted, comma-joined) and score (the best cover, 0 to 1).  A null
    text counts as empty; other columns are ignored."""
    ship_package(docs.sparkSession)
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    @F.pandas_udf(
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    )
    def scan(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([_scanner().scan(bytes(t)) for t in texts], columns=names)
        return found.astype({"first_word": "Int64", "last_word": "Int64"})

    found = docs.select("doc_id", scan(text_of("text").cast("binary")).alias("found"))
    return found.select("doc_id", "found.*")
