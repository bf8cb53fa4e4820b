"""Licences named or quoted in texts, found through the rarest words of known wordings.

A wording is a licence's name or the start of its notice, with key phrases that must stand in
it.  An index lists, for the rarest words of each wording's key phrases, where in the wording they
stand.  Words are rare or frequent by the number of texts that have them, so that words
like "the" or "mit" (German for "with") are looked at as little as possible.  In a text every
indexed word points at a place where its wording would begin; where all indexed words of a
wording point at the same place, the key phrases are compared word by word.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words, once A to Z are folded.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Indexed words of each wording.
INDEXED = 2


@dataclass(frozen=True)
class Wording:
    """Words of a licence text and the phrases in it that must not differ."""

    label: str
    text: str
    keys: tuple[str, ...]


def name(label: str, text: str) -> Wording:
    """A name, which must stand as it is."""
    return Wording(label, text, (text,))


NAMES = [
    name("gpl", "gnu general public license"), name("apache", "apache license"), name("cc-by", "cc by"),
    name("mit", "mit license"),
]
#: Other names, and how the notices of common licences begin.
NOTICES = [
    name("lgpl", "gnu lesser general public license"), name("agpl", "gnu affero general public license"),
    name("mpl", "mozilla public license"), name("bsd", "bsd license"), name("cc-by-nc", "cc by nc"),
    name("cc-by-sa", "cc by sa"), name("cc0", "cc0 1 0 universal"),
    Wording("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files the software to deal in the software without restriction",
            ("permission is hereby granted free of charge", "to deal in the software without restriction")),
    Wording("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
            "provided that the following conditions are met",
            ("redistribution and use in source and binary forms", "provided that the following conditions are met")),
    Wording("apache", "you may not use this file except in compliance with the license you may obtain a copy of the "
            "license at http www apache org licenses", ("except in compliance with the license", "apache org licenses")),
    Wording("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
            "general public license as published by the free software foundation",
            ("redistribute it and or modify it under the terms of the gnu general public license",)),
    Wording("cc-by", "this work is licensed under a creative commons attribution 4 0 international license",
            ("creative commons attribution 4 0 international license",)),
]


def license_words(text: Column) -> Column:
    """Runs of letters, digits and characters beyond ASCII, A to Z folded (null: none)."""
    folded = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(folded, SEPARATORS), "")


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed a single time, as the element of an outer array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _place(words: Sequence[str], phrase: Sequence[str]) -> int:
    return next(i for i in range(len(words)) if words[i:i + len(phrase)] == phrase)


def texts_with_words(documents: DataFrame, wordings: Sequence[Wording], text_column: str = "text") -> Mapping[str, int]:
    """How many texts have each word of the key phrases; words that none has are missing."""
    known = sorted({w for x in wordings for key in x.keys for w in key.split()})
    found = documents.select(F.explode(F.array_intersect(
        license_words(F.col(text_column)), F.array(*map(F.lit, known)))).alias("word"))
    return {r["word"]: r["n"] for r in found.groupBy("word").agg(F.count("*").alias("n")).collect()}


def rare_words(wording: Wording, texts: Mapping[str, int]) -> dict[str, int]:
    """The rarest words of the key phrases and where each stands in the wording."""
    words, places = wording.text.split(), {}
    for key in wording.keys:
        phrase = key.split()
        for i, word in enumerate(phrase, _place(words, phrase)):
            places.setdefault(word, i)
    return dict(sorted(places.items(), key=lambda x: (texts.get(x[0], 0), x[1]))[:INDEXED])


def _places(words: Column, hits: Column, wording: Wording, rare: Mapping[str, int]) -> Column:
    """``array<struct<start, share>>`` of the places where a wording stands."""
    def pointed(word: str, place: int) -> Column:
        return F.transform(F.filter(hits, lambda h: h["word"] == word), lambda h: h["at"] - place)

    expected = wording.text.split()

    def has_keys(start: Column) -> Column:
        checks = []
        for key in wording.keys:
            phrase = key.split()
            first = start + _place(expected, phrase)
            checks.append(F.when(first >= 0, F.slice(words, first + 1, len(phrase)) == F.array(*map(F.lit, phrase)))
                          .otherwise(False))
        return reduce(Column.__and__, checks)

    def share(start: Column) -> Column:
        if wording.keys == (wording.text,):
            return F.lit(1.0)
        same = F.zip_with(F.array(*map(F.lit, expected)), F.sequence(F.lit(0), F.lit(len(expected) - 1)),
                          lambda w, i: F.when(F.get(words, F.when(start + i >= 0, start + i)) == w, 1).otherwise(0))
        return F.aggregate(same, F.lit(0), lambda a, b: a + b) / len(expected)

    starts = reduce(F.array_intersect, [pointed(*x) for x in rare.items()])
    return F.transform(F.filter(starts, has_keys), lambda s: F.struct(F.greatest(s, F.lit(0)).alias("start"), share(s).alias("share")))


def find_licenses(documents: DataFrame, wordings: Sequence[Wording] = (*NAMES, *NOTICES),
                  text_column: str = "text") -> DataFrame:
    """``documents`` with ``licenses``: ``struct<n_words, places>``, where ``places`` holds for each
    of ``wordings`` the places where it stands: its first word, counted from 0, and the
    share of its words that are found there.

    Null and empty texts have no words.  Repeated rows are judged each on its own, and all
    columns are kept; one named ``licenses`` is replaced.
    """
    texts = texts_with_words(documents, wordings, text_column)
    index = [rare_words(x, texts) for x in wordings]
    indexed = sorted({word for rare in index for word in rare})

    def judged(words: Column) -> Column:
        hits = F.filter(F.transform(words, lambda w, i: F.when(w.isin(indexed), F.struct(i.alias("at"), w.alias("word")))),
                        lambda h: h.isNotNull())
        places = _once(hits, lambda h: F.array(*[_places(words, h, *x) for x in zip(wordings, index, strict=True)]))
        return F.struct(F.size(words).alias("n_words"), places.alias("places"))

    return documents.withColumn("licenses", _once(license_words(F.col(text_column)), judged))


def labels_of(places: Column, wordings: Sequence[Wording]) -> Column:
    """Sorted distinct labels of the wordings that stand in a text, comma-joined."""
    found = [F.when(F.size(F.get(places, F.lit(i))) > 0, F.lit(x.label)) for i, x in enumerate(wordings)]
    return F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*found)))), ",")
