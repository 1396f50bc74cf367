"""Finding licence texts: an exact join of text blocks with licence notices on shared words.

A notice stands in a block if the block holds at least ``share`` of the notice's
different words.  The blocks of a notice of m words are the stretches of 2m words that
start at every m-th word, so each passage as long as the notice lies whole in one block.

Words are put into one order for the whole corpus, those in the fewest documents first.
A block that holds enough of a notice must hold one of the notice's first words in that
order (prefix filter), so only blocks around such rare words are looked at.  Of those, a
block needs enough words that any notice has (length filter), and enough of them from the
first shared word on (positional filter).  What is left is counted exactly.  No filter
loses a block, and the work stays within a document's own row: nothing but the counts of
the notices' words is shuffled.

Phrases are looked up beside the notices: places where their words stand consecutively.

Case of A-Z doesn't count; words are runs of digits, letters a-z and all characters beyond
ASCII.  A null or empty text has no words, no places and no notices.  Texts of any length
are searched whole.  Repeated rows and rows without id are judged by their own text; an
empty table gives an empty result.  Other columns stay, but those named like a new one
are replaced.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slipyard.llm.columns import let

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Passage(NamedTuple):
    """A licence notice or phrase and the label it stands for."""
    text: str
    label: str

    def words(self) -> list[str]:
        return "".join(c if c.isalnum() else " " for c in self.text.lower()).split()


# Short ones must be there whole, longer ones may differ in a tenth of their words.
NOTICES = [
    Passage("GNU General Public License version 2", "gpl-2.0"),
    Passage("GNU General Public License version 3", "gpl-3.0"),
    Passage("GNU Lesser General Public License", "lgpl"),
    Passage("GNU Affero General Public License", "agpl"),
    Passage("Apache License Version 2.0", "apache-2.0"),
    Passage("CC BY-NC", "cc-by-nc"),
    Passage("CC BY-SA", "cc-by-sa"),
    Passage("CC BY-ND", "cc-by-nd"),
    Passage("Creative Commons Attribution", "cc-by"),
    Passage("Mozilla Public License", "mpl"),
    Passage("Released under the MIT License", "mit"),
    Passage("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction", "mit"),
    Passage("Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met", "bsd"),
    Passage("Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
            "fee is hereby granted", "isc"),
    Passage("This is free and unencumbered software released into the public domain", "unlicense"),
]


def text_words(text: Column) -> Column:
    """The words of a text in lower case, as an array."""
    # Only A-Z may turn into a-z; the Kelvin sign would become a k as well.
    plain = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ĸ")))
    return F.array_remove(F.split(plain, SEPARATORS), "")


def by_rarity(docs: DataFrame, words: set[str]) -> list[str]:
    """``words`` in the order of how many documents hold them, fewest first."""
    held = F.filter(F.array_distinct(text_words(F.col("text"))), lambda w: w.isin(*words))
    found = docs.select(F.explode(held).alias("word")).groupBy("word").count()
    count = {r["word"]: r["count"] for r in found.collect()}
    return sorted(words, key=lambda w: (count.get(w, 0), w))


def _strings(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def _notice_blocks(words: Column, hits: Column, notice: Passage, order: list[str], share: float) -> Column:
    """(label, start, share) of the blocks that hold enough of a notice."""
    own = sorted(set(notice.words()), key=order.index)
    need, step = math.ceil(share * len(own) - 1e-9), len(notice.words())
    first = own[:len(own) - need + 1]
    near = F.filter(hits, lambda h: h["word"].isin(*first))
    starts = F.array_distinct(F.flatten(F.transform(near, lambda h: let(
        F.floor(h["at"] / step).cast("int") * step, lambda s: F.array(F.greatest(s - step, F.lit(0)), s)))))

    def judge(start: Column) -> Column:
        known = F.array_intersect(_strings(order), F.slice(words, start + 1, F.lit(2 * step)))
        return let(known, lambda k: let(F.array_intersect(_strings(own), k), lambda both: F.when(
            (F.size(k) >= need)
            & (F.size(k) - F.array_position(k, F.get(both, F.lit(0))) + 1 >= need)
            & (F.size(both) >= need),
            F.struct(F.lit(notice.label).alias("label"), start.alias("start"),
                     (F.size(both) / len(own)).alias("share")))))

    return F.filter(F.transform(starts, judge), lambda m: m.isNotNull())


def _phrase_places(words: Column, hits: Column, phrase: Passage, order: list[str]) -> Column:
    """(label, start) of the places where a phrase's words stand consecutively."""
    own = phrase.words()
    rare = min(own, key=order.index)
    start = lambda h: h["at"] - own.index(rare)
    here = F.filter(hits, lambda h: (h["word"] == rare) & (start(h) >= 0) & (
        F.slice(words, F.greatest(start(h), F.lit(0)) + 1, F.lit(len(own))) == _strings(own)))
    return F.transform(here, lambda h: F.struct(F.lit(phrase.label).alias("label"), start(h).alias("start")))


def scan(docs: DataFrame, phrases: list[Passage], notices: list[Passage] = NOTICES, share: float = 0.9) -> DataFrame:
    """The documents with ``n_words``, ``places`` of phrases (label, start) in text order and
    ``notices`` found (label, start of the block, share of the notice's words); words count from 0.

    A phrase must not repeat its rarest word.
    """
    order = by_rarity(docs, {w for p in [*phrases, *notices] for w in p.words()})
    anchors = {min(p.words(), key=order.index) for p in phrases}
    for n in notices:
        own = sorted(set(n.words()), key=order.index)
        anchors.update(own[:len(own) - math.ceil(share * len(own) - 1e-9) + 1])

    def search(words: Column) -> Column:
        at = F.transform(words, lambda w, i: F.when(w.isin(*anchors), F.struct(w.alias("word"), i.alias("at"))))
        return let(F.filter(at, lambda h: h.isNotNull()), lambda hits: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.array_sort(F.concat(*[_phrase_places(words, hits, p, order) for p in phrases]),
                         lambda a, b: a["start"] - b["start"]).alias("places"),
            F.concat(*[_notice_blocks(words, hits, n, order, share) for n in notices]).alias("notices")))

    found = let(text_words(F.col("text")), search)
    return (docs.withColumn("_found", found).withColumns(
        {name: F.col("_found")[name] for name in ("n_words", "places", "notices")}).drop("_found"))
