"""Licence notices in texts, by the Dice coefficient over word bigrams.

Texts and templates are normalised to lower-case words without punctuation. A
notice is a passage, shorter or longer than its template, whose bigrams overlap
enough with it. The number of a text's bigrams that a template has at all bounds
what any passage can reach, so most templates drop out before passages are looked
at. Where notices of several licences overlap, as those of two versions do, the
closest counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import ngram_hashes, word_hashes

LEAST = 0.8

# opening or characteristic sentences of common licences
TEMPLATES = {
    "MIT": "Released under the MIT License.",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                "documentation files (the \"Software\"), to deal in the Software without restriction",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-text": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation",
    "BSD-text": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                "the following conditions are met",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "All-rights-reserved": "All rights reserved.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "LGPL-text": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
                 "Public License as published by the Free Software Foundation",
    "AGPL-text": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
                 "Public License as published by the Free Software Foundation",
    "BSD-2-Clause": "Licensed under the BSD 2-Clause License.",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License.",
    "ISC": "Licensed under the ISC License.",
    "ISC-text": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
                "provided that the above copyright notice and this permission notice appear in all copies",
    "Unlicense-text": "This is free and unencumbered software released into the public domain.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "Zlib": "Licensed under the zlib License.",
    "Zlib-text": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
                 "liable for any damages arising from the use of this software.",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "CC-BY-NC-text": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "CC-BY-ND-4.0": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
}

_PLAIN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def _bigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Bigrams of all texts in order, and where each text's begin (a text of n words has n - 1)."""
    words, bounds = word_hashes(pa.array([(t or "").encode().translate(_PLAIN) for t in texts], pa.binary()))
    return ngram_hashes(words, 2), bounds


def _candidates(pairs: np.ndarray, own: np.ndarray, gram: np.ndarray, length: int, least: float) -> list[tuple[float, int, int]]:
    """(Dice coefficient, begin, end) of the best passage from each bigram in ``own`` on, if it reaches ``least``.

    A passage that reaches it has ``least / (2 - least)`` of the template's bigrams, and is at most longer by the inverse.
    """
    need, longest = max(1, math.ceil(least / (2 - least) * len(gram) - 1e-9)), math.floor(length * (2 - least) / least + 1e-9)
    if len(own) < need:
        return []
    found = []
    for first in own[:len(own) - need + 1][own[need - 1:] - own[:len(own) - need + 1] < longest].tolist():
        passage = pairs[first:min(first + longest, own[-1] + 1)]
        distinct, at = np.unique(passage, return_index=True)
        new, shared = np.zeros(len(passage), np.int64), np.zeros(len(passage), np.int64)
        new[at], shared[at] = 1, np.isin(distinct, gram, assume_unique=True)
        dice = 2 * shared.cumsum() / (new.cumsum() + len(gram))
        best = int(dice.argmax())
        if dice[best] >= least:
            found.append((float(dice[best]), first, first + best + 1))
    return found


def _passages(templates: dict[str, str], least: float):
    names = list(templates)
    pairs, bounds = _bigrams(list(templates.values()))
    grams = [np.unique(pairs[a:b - 1]) for a, b in zip(bounds[:-1], bounds[1:])]
    lengths = [int(b - a - 1) for a, b in zip(bounds[:-1], bounds[1:])]
    every = np.unique(np.concatenate(grams))
    has = np.stack([np.isin(every, g) for g in grams])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, bounds = _bigrams(batch.column(1).to_pylist())
            place = np.minimum(np.searchsorted(every, pairs), len(every) - 1)
            hits = np.flatnonzero(every[place] == pairs)
            owner = np.searchsorted(bounds, hits, side="right") - 1
            inside = hits < bounds[owner + 1] - 1  # not across two texts
            hits, owner = hits[inside], owner[inside]
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for doc in np.unique(owner):
                at = hits[owner == doc] if len(owner) < 64 else hits[np.searchsorted(owner, doc):np.searchsorted(owner, doc, side="right")]
                near = {}
                for name, gram, length, mine in zip(names, grams, lengths, has):
                    if passages := _candidates(pairs, at[mine[place[at]]], gram, length, least):
                        near[name] = passages
                if not near:
                    continue
                start = bounds[doc]
                closest = np.zeros(bounds[doc + 1] - start)  # by place, of all licences
                for dice, first, end in chain.from_iterable(near.values()):
                    np.maximum(closest[first - start:end - start], dice, out=closest[first - start:end - start])
                for name, passages in near.items():
                    best = max((dice for dice, first, end in passages if dice >= closest[first - start:end - start].max()), default=0.0)
                    if best:
                        found[doc].append({"licence": name, "dice": best})
            kind = pa.list_(pa.struct([("licence", pa.string()), ("dice", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["id", "licences"])
    return run


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: dict[str, str] | None = None,
                  least: float = LEAST) -> DataFrame:
    """(``id_col``, licences) for every row: the licences whose notice occurs in the text, with the best Dice coefficient.

    A null or empty text has none. Repeated rows are each returned; other
    columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    found = rows.mapInArrow(_passages(templates or TEMPLATES, least), "id bigint, licences array<struct<licence: string, dice: double>>")
    return found.withColumnRenamed("id", id_col)


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in the ``documents`` table: (doc_id, licences, n_licences)."""
    found = find_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.withColumn("n_licences", F.size("licences").cast("bigint"))
