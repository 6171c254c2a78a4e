"""Find license notices and license texts by ordered signature rules, with built-in functions only.

Texts are reduced to lower-case words with single blanks between them, so a
rule is a plain regular expression over words.  Rules come from three lists:
passages of license texts, the names of licenses in each way of citing them, and
names that say enough alone.  Several hundred rules arise.  A rule runs only on
texts that hold its keywords, and none runs on texts without any keyword.

Rules overlap: "released under the mit license" also contains "mit license".
Detections are swept from left to right, and one that lies inside another of
the same or a better priority is dropped.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.llm.rows import carried

#: Phrases that name a license for certain.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

_REDISTRIBUTION = "redistribution and use in source and binary forms(?: with or without modification)?(?: are| is)? permitted"
_PERMISSION = "permission is hereby granted free of charge to any person obtaining a copy of this software"
_CREDIT = "you must give appropriate credit provide a link to the licen[cs]e and indicate if changes were made"
_NO_SALE = ".{0,400}? you may not use the material for commercial purposes"
_SAME_TERMS = ".{0,600}? you must distribute your contributions under the same licen[cs]e"
_UNCHANGED = ".{0,600}? you may not distribute the modified material"
_REDISTRIBUTE = "you can redistribute (?:it|this \\w+) and or modify it under the terms of (?:version [23](?: [01])? of )?the gnu"
_PUBLISHED = "general public license(?: version [23](?: [01])?)? as published by the free software foundation(?: either)?"

#: Label, keyword and pattern of passages that only one license text has.  Where texts begin alike,
#: the one with more conditions reaches further, and so contains the detection of the other.
TEXTS = (
    ("mit", "permission is hereby granted", _PERMISSION),
    ("mit-0", "permission is hereby granted", _PERMISSION + ".{0,500}? furnished to do so the software is provided"),
    ("boost", "permission is hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("ofl", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("bsd", "redistribution", "redistributions of source code must retain the above copyright notice"),
    ("bsd-2-clause", "redistribution", _REDISTRIBUTION + "(?:.{0,700}? redistributions in binary form must reproduce)?"),
    ("bsd-3-clause", "redistribution", _REDISTRIBUTION + ".{0,1200}? (?:neither the names?|may not be used to endorse)"),
    ("bsd-4-clause", "redistribution", _REDISTRIBUTION + ".{0,1200}? all advertising materials mentioning features"
                                       "(?:.{0,900}? neither the names? of)?"),
    ("isc", "is hereby granted", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("hpnd", "is hereby granted", "permission to use copy modify(?: and)? distribute (?:and sell )?this software and its documentation"
                                  " for any purpose (?:and )?(?:is hereby granted )?without fee"),
    ("postgresql", "is hereby granted", "permission to use copy modify and distribute this software and its documentation"
                                        " for any purpose without fee and without a written agreement is hereby granted"),
    ("apache-2", "unless required by applicable law", "unless required by applicable law or agreed to in writing software distributed under the license"
                                                     " is distributed on an as is basis"),
    ("apache-1", "apache software foundation", "this product includes software developed by the apache software foundation"),
    ("gpl", "free software foundation", f"{_REDISTRIBUTE} {_PUBLISHED}"),
    ("gpl-2", "free software foundation", f"{_REDISTRIBUTE} {_PUBLISHED} version 2"),
    ("gpl-3", "free software foundation", f"{_REDISTRIBUTE} {_PUBLISHED} version 3"),
    ("lgpl", "free software foundation", f"{_REDISTRIBUTE} (?:lesser|library) {_PUBLISHED}"),
    ("lgpl-2", "free software foundation", f"{_REDISTRIBUTE} (?:lesser|library) {_PUBLISHED} version 2(?: 1)?"),
    ("lgpl-3", "free software foundation", f"{_REDISTRIBUTE} lesser {_PUBLISHED} version 3"),
    ("agpl-3", "free software foundation", f"{_REDISTRIBUTE} affero {_PUBLISHED} version 3"),
    ("gpl-2", "take away your freedom", "the licenses for most software are designed to take away your freedom to share and change it"),
    ("gpl-3", "free copyleft license", "the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("agpl-3", "free copyleft license", "the gnu affero general public license is a free copyleft license for software and other kinds of works"),
    ("mpl-2", "source code form", "this source code form is subject to the terms of the mozilla public license"),
    ("zlib", "altered source versions", "altered source versions must be plainly marked as such and must not be misrepresented"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "what the fuck", "you just do what the fuck you want to"),
    ("beerware", "buy me a beer", "you think this stuff is worth it you can buy me a beer"),
    ("json", "good not evil", "the software shall be used for good not evil"),
    ("openssl", "openssl", "this product includes software developed by the openssl project"),
    ("python", "licensee", "psf hereby grants licensee a nonexclusive royalty free world ?wide license"),
    ("cc0", "neighboring rights", "waiv(?:ed|es|ing) all (?:of (?:his or her|their|its) rights to the work worldwide under copyright law including all related and"
                                  "|copyright and related or) neighboring rights"),
    ("cc-by", "appropriate credit", _CREDIT),
    ("cc-by-sa", "appropriate credit", _CREDIT + _SAME_TERMS),
    ("cc-by-nd", "appropriate credit", _CREDIT + _UNCHANGED),
    ("cc-by-nc", "appropriate credit", _CREDIT + _NO_SALE),
    ("cc-by-nc-sa", "appropriate credit", _CREDIT + _NO_SALE + _SAME_TERMS),
    ("cc-by-nc-nd", "appropriate credit", _CREDIT + _NO_SALE + _UNCHANGED),
    ("all-rights-reserved", "may be reproduced", "no part of this \\w+ may be reproduced(?: stored| distributed| transmitted| in any form)"),
    ("proprietary", "strictly prohibited", "unauthori[sz]ed copying of this \\w+ via any medium is strictly prohibited"),
)

#: Label, keyword that every text with the name holds at the start of a word, and a pattern for the name in words.
LICENSES = (
    ("mit", " mit ", "mit"),
    ("mit", " expat ", "expat"),
    ("mit-0", " mit ", "mit (?:no attribution|0)"),
    ("apache-2", "apache", "apache(?: software)?(?: license)?(?: version| v)? ?2(?: 0)?"),
    ("apache-1", "apache", "apache(?: software)?(?: license)?(?: version| v)? ?1(?: [01])?"),
    ("bsd-2-clause", "bsd", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("bsd-2-clause", "freebsd", "freebsd"),
    ("bsd-3-clause", "bsd", "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)"),
    ("bsd-4-clause", "bsd", "(?:bsd 4 clause|4 clause bsd|original bsd)"),
    ("bsd", "bsd", "(?:bsd|bsd style)"),
    ("gpl-2", "gpl", "(?:gnu )?gpl(?: version| v)? ?2(?: 0)?"),
    ("gpl-2", "general public license", "gnu general public license(?: version| v)? ?2(?: 0)?"),
    ("gpl-3", "gpl", "(?:gnu )?gpl(?: version| v)? ?3(?: 0)?"),
    ("gpl-3", "general public license", "gnu general public license(?: version| v)? ?3(?: 0)?"),
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("gpl", "general public license", "gnu general public license"),
    ("lgpl-2", "lgpl", "(?:gnu )?lgpl(?: version| v)? ?2(?: [01])?"),
    ("lgpl-2", "general public license", "gnu (?:lesser|library) general public license(?: version| v)? ?2(?: [01])?"),
    ("lgpl-3", "lgpl", "(?:gnu )?lgpl(?: version| v)? ?3(?: 0)?"),
    ("lgpl-3", "lesser general public license", "gnu lesser general public license(?: version| v)? ?3(?: 0)?"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("lgpl", "general public license", "gnu (?:lesser|library) general public license"),
    ("agpl-3", "agpl", "(?:gnu )?agpl(?: version| v)? ?3(?: 0)?"),
    ("agpl-3", "affero general public license", "gnu affero general public license(?: version| v)? ?3(?: 0)?"),
    ("agpl", "agpl", "(?:gnu )?agpl"),
    ("agpl", "affero general public license", "gnu affero general public license"),
    ("agpl", "affero gpl", "affero gpl"),
    ("mpl-1", " mpl", "mpl(?: version| v)? ?1(?: [01])?"),
    ("mpl-1", "mozilla public license", "mozilla public license(?: version| v)? ?1(?: [01])?"),
    ("mpl-2", " mpl", "mpl(?: version| v)? ?2(?: 0)?"),
    ("mpl-2", "mozilla public license", "mozilla public license(?: version| v)? ?2(?: 0)?"),
    ("epl-1", " epl", "epl(?: version| v)? ?1(?: 0)?"),
    ("epl-1", "eclipse public license", "eclipse public license(?: version| v)? ?1(?: 0)?"),
    ("epl-2", " epl", "epl(?: version| v)? ?2(?: 0)?"),
    ("epl-2", "eclipse public license", "eclipse public license(?: version| v)? ?2(?: 0)?"),
    ("cddl", "cddl", "cddl(?: 1 [01])?"),
    ("cddl", "common development", "common development and distribution license"),
    ("eupl", "eupl", "eupl(?: 1 [12])?"),
    ("isc", " isc ", "isc"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("boost", "boost", "boost software(?: license)?(?: 1 0)?"),
    ("boost", " bsl 1 0 ", "bsl 1 0"),
    ("busl", "business source", "business source(?: license)?(?: 1 1)?"),
    ("busl", " busl ", "busl(?: 1 1)?"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("artistic-2", "artistic", "artistic(?: license)?(?: version)? 2(?: 0)?"),
    ("artistic", "artistic", "(?:(?:perl|clarified|original) )?artistic"),
    ("python", " psf ", "psf"),
    ("python", "python software", "python software foundation"),
    ("postgresql", "postgresql", "postgresql"),
    ("ofl", "ofl", "(?:sil )?ofl(?: 1 [01])?"),
    ("ofl", "open font", "(?:sil )?open font"),
    ("odbl", "odbl", "odbl(?: 1 0)?"),
    ("odbl", "open database", "open database"),
    ("gfdl", "free documentation", "gnu free documentation"),
    ("cc0", "cc0", "cc0(?: 1 0)?"),
    ("cc0", "public domain", "(?:cc0 )?public domain dedication"),
    ("cc-by", "cc by", "cc by(?: [1-4] [05])?"),
    ("cc-by-sa", "cc by", "cc by sa(?: [1-4] [05])?"),
    ("cc-by-nd", "cc by", "cc by nd(?: [1-4] [05])?"),
    ("cc-by-nc", "cc by", "cc by nc(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc by", "cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "cc by", "cc by nc nd(?: [1-4] [05])?"),
    ("cc-by", "creative commons", "creative commons attribution(?: [1-4] [05])?"),
    ("cc-by-sa", "creative commons", "creative commons attribution share ?alike(?: [1-4] [05])?"),
    ("cc-by-nc", "creative commons", "creative commons attribution non ?commercial(?: [1-4] [05])?"),
    ("cc-by-nd", "creative commons", "creative commons attribution no ?deriv(?:ative)?s(?: [1-4] [05])?"),
    ("all-rights-reserved", "all rights", "all rights reserved"),
    ("proprietary", "proprietary", "proprietary(?: and confidential)?"),
)

_TERMS = "(?:the )?(?:terms (?:and conditions )?of )?(?:the )?"
#: Ways of citing a license, best first: priority, how sure it is, a keyword, and the pattern around the name.
CITATIONS = (
    (0, 1.0, "spdx license identifier", "spdx license identifier {name}"),
    # The further parts of an expression, such as "(MIT OR Apache-2.0)".
    (0, 1.0, "spdx license identifier", "(?<= (?:or|and) )(?<= spdx license identifier [a-z0-9 ]{1,60} (?:or|and) ){name}"),
    (1, 1.0, " under ", "(?:licensed|released|distributed|published|available|provided|covered)(?: \\w+)? under "
                        f"{_TERMS}{{name}}(?: licen[cs]e)?(?: version [0-9](?: [0-9])?)?"),
    (1, 1.0, " by ", f"(?:licensed|covered|governed)(?: \\w+)? by {_TERMS}{{name}}(?: licen[cs]e)?(?: version [0-9](?: [0-9])?)?"),
    (2, 0.9, " licen", f"(?:subject to|under) {_TERMS}{{name}} licen[cs]e"),
    (3, 0.8, " licen", "licen[cs]e(?:d)? (?:is )?(?:the )?{name}"),
    (4, 0.6, " licen", "{name} licen[cs]e"),
)
#: Names that are ordinary words as well: they need more than "license" beside them.
_ORDINARY = ("artistic",)
_SURE = 2
#: Names that are a notice without any words around them.
ALONE = (5, 0.5, "{name}")
_STANDS_ALONE = ("public license", "all rights", "creative commons", "public domain", "common development")

_MARK = "\x01"
_DETECTION = "struct<start:int,until:int,priority:int,general:int,label:string,score:double>"


def _rules() -> list[tuple[str, str, str, int, str, float]]:
    """Keyword of the license, keyword of the citation, pattern, priority, label and score of every rule."""
    texts = [(keyword, "", pattern, 0, label, 1.0) for label, keyword, pattern in TEXTS]
    cited = [
        (keyword, hint, form.replace("{name}", name), priority, label, score)
        for priority, score, hint, form in CITATIONS
        for label, keyword, name in LICENSES
        if priority <= _SURE or label not in _ORDINARY
    ]
    priority, score, form = ALONE
    alone = [
        (keyword, "", form.replace("{name}", name), priority, label, score)
        for label, keyword, name in LICENSES
        if keyword.endswith(_STANDS_ALONE)
    ]
    return sorted(texts + cited + alone, key=lambda rule: rule[:2])


def _marked(words: Column) -> Column:
    """For each rule that matches: its priority, label and score, and the text with marks around the matches.

    Patterns are constants of their own, so each is compiled once per task.
    """

    def when_has(keyword: str, found: Column) -> Column:
        return F.when(F.contains(words, F.lit(keyword)), found) if keyword else found

    by_keyword = []
    for keyword, rules in groupby(_rules(), key=lambda rule: rule[0]):
        by_hint = [
            when_has(
                hint,
                F.array(
                    *(
                        F.struct(
                            F.regexp_replace(words, F.lit(f" (?:{pattern})(?= )"), F.lit(f"{_MARK}$0{_MARK}")).alias("marked"),
                            F.lit(priority).alias("priority"),
                            F.lit(label).alias("label"),
                            F.lit(score).alias("score"),
                        )
                        for _, _, pattern, priority, label, score in cited
                    )
                ),
            )
            for hint, cited in groupby(rules, key=lambda rule: rule[1])
        ]
        by_keyword.append(when_has(keyword, F.flatten(F.array_compact(F.array(*by_hint)))))
    every = F.flatten(F.array_compact(F.array(*by_keyword)))
    return F.filter(every, lambda rule: F.contains(rule["marked"], F.lit(_MARK)))


def _places(rule: Column) -> Column:
    """All detections of a rule.  Between marks, every second part is a match; the lengths give the positions."""
    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("matched"), F.array().cast(f"array<{_DETECTION}>").alias("found"))

    def step(state: Column, part: Column) -> Column:
        until = state["at"] + F.length(part)
        detection = F.struct(
            state["at"].alias("start"),
            # Longer matches come first among those with the same start.
            (-until).alias("until"),
            rule["priority"].alias("priority"),
            # Of equal spans, "gpl-3" says more than "gpl".
            (-F.length(rule["label"])).alias("general"),
            rule["label"].alias("label"),
            rule["score"].alias("score"),
        )
        found = F.when(state["matched"], F.array_append(state["found"], detection)).otherwise(state["found"])
        return F.struct(until.alias("at"), (~state["matched"]).alias("matched"), found.alias("found"))

    return F.aggregate(F.split(rule["marked"], _MARK, -1), start, step, lambda state: state["found"])


def _resolve(detections: Column) -> Column:
    """Labels and best score of the detections that no other of the same or a better priority contains.

    Detections come by their start, so one is contained if an earlier one of such
    a priority reaches as far.  For each priority, the furthest end so far is kept.
    """
    start = F.struct(
        F.array_repeat(F.lit(0), ALONE[0] + 1).alias("reached"),
        F.array().cast("array<string>").alias("labels"),
        F.lit(0.0).alias("score"),
    )

    def step(state: Column, found: Column) -> Column:
        until = -found["until"]
        inside = F.exists(F.slice(state["reached"], F.lit(1), found["priority"] + 1), lambda end: end >= until)
        return F.struct(
            F.transform(
                state["reached"], lambda end, priority: F.when(priority == found["priority"], F.greatest(end, until)).otherwise(end)
            ).alias("reached"),
            F.when(inside, state["labels"]).otherwise(F.array_union(state["labels"], F.array(found["label"]))).alias("labels"),
            F.when(inside, state["score"]).otherwise(F.greatest(state["score"], found["score"])).alias("score"),
        )

    return F.aggregate(F.array_sort(detections), start, step)


def _count_words(words: Column) -> Column:
    """Words of a text in which each word has a blank before it."""
    return (F.octet_length(words) - F.octet_length(F.replace(words, F.lit(" "), F.lit("")))).cast("long")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per input row: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score, others.

    ``n_base`` counts the places of ``PHRASES``; first and last word are the
    smallest and largest word number at which one starts, from 0.  ``labels``
    adds what the signature rules find.  Labels are sorted and joined by commas.

    A null or empty text has no words and no labels.  Repeated rows get equal
    results.  An empty table gives an empty table.
    """
    docs = carried(docs, "doc_id", "text")
    text = F.lower(F.coalesce("text", F.lit("")))
    plain = F.trim(F.regexp_replace(text, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    docs = docs.select("doc_id", "others", plain.alias("plain"))
    docs = docs.select("doc_id", "others", F.concat(F.lit(" "), "plain", F.lit(" ")).alias("words"), (F.col("plain") == "").alias("blank"))
    words = F.col("words")

    counts, firsts, lasts, labels = [], [], [], []
    n_words = F.when(F.col("blank"), F.lit(0).cast("long")).otherwise(_count_words(words) - 1)
    for phrase, label in PHRASES.items():
        padded = f" {phrase} "
        has = F.contains(words, F.lit(padded))
        length = phrase.count(" ") + 1
        counts.append(F.when(has, F.regexp_count(words, F.lit(f" {phrase}(?= )"))).otherwise(0))
        firsts.append(F.when(has, _count_words(F.substring_index(words, padded, 1))))
        lasts.append(F.when(has, n_words - length - _count_words(F.substring_index(words, padded, -1))))
        labels.append(F.when(has, F.lit(label)))
    # One pass over the text for all keywords, which costs less than a search for each.
    keywords = sorted({keyword.lstrip() for _, keyword, _ in (*TEXTS, *LICENSES)})
    spotted = F.rlike(words, F.lit(f" (?:{'|'.join(keywords)})"))
    detections = F.flatten(F.transform(_marked(words), _places))
    scanned = docs.select(
        "doc_id",
        n_words.alias("n_words"),
        sum(counts[1:], counts[0]).cast("long").alias("n_base"),
        F.least(*firsts).alias("first_word"),
        F.greatest(*lasts).alias("last_word"),
        F.array_compact(F.array(*labels)).alias("base"),
        F.when(spotted, _resolve(detections)).alias("signatures"),
        "others",
    )
    more = F.coalesce("signatures.labels", F.array().cast("array<string>"))
    certain = F.when(F.size("base") > 0, 1.0).otherwise(0.0)
    return scanned.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join(F.array_sort(F.array_distinct("base")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", more)), ",").alias("labels"),
        F.greatest(certain, F.coalesce("signatures.score", F.lit(0.0))).alias("score"),
        "others",
    )
