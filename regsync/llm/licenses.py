"""Find licence statements with ordered signature rules.

A rule is a regular expression over a text's words, with a label and a
priority.  Few texts hold any of the words by which rules are found, and only
around those words are the rules tried.  A detection that lies inside another
one of the same or a higher priority is dropped.  Everything is column
expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Phrases that always count, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Label, the word by which it is found, its name in words, and its versions.
LICENSES = (
    ("agpl", "affero", "(?:gnu )?affero general public licen[sc]e", ("1.0", "3.0")),
    ("agpl", "agpl", "(?:gnu )?agpl", ("1.0", "3.0")),
    ("apache", "apache", "apache(?: software)?(?: licen[sc]e)?", ("1.0", "1.1", "2.0")),
    ("artistic", "artistic", "artistic licen[sc]e", ("1.0", "2.0")),
    ("bsd", "bsd", "(?:(?:2|3|4|two|three|four) clause )?bsd(?: (?:2|3|4) clause)?", ()),
    ("bsl", "boost", "boost software licen[sc]e", ("1.0",)),
    ("cc-by", "attribution", "creative commons attribution(?: international)?", ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc-by", "cc", "cc by", ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nc", "nc", "cc by nc", ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nc-nd", "nc", "cc by nc nd", ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nc-sa", "nc", "cc by nc sa", ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nd", "nd", "cc by nd", ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc-by-sa", "sa", "cc by sa", ("1.0", "2.0", "2.5", "3.0", "4.0")),
    ("cc0", "cc0", "cc0", ("1.0",)),
    ("cddl", "cddl", "cddl", ("1.0", "1.1")),
    ("cecill", "cecill", "cecill", ("1.0", "2.0", "2.1")),
    ("epl", "eclipse", "eclipse public licen[sc]e", ("1.0", "2.0")),
    ("eupl", "eupl", "eupl", ("1.0", "1.1", "1.2")),
    ("gfdl", "documentation", "gnu free documentation licen[sc]e", ("1.1", "1.2", "1.3")),
    ("gpl", "gnu", "gnu general public licen[sc]e", ("1.0", "2.0", "3.0")),
    ("gpl", "gpl", "(?:gnu )?gpl", ("1.0", "2.0", "3.0")),
    ("isc", "isc", "isc", ()),
    ("lgpl", "lesser", "(?:gnu )?lesser general public licen[sc]e", ("2.1", "3.0")),
    ("lgpl", "lgpl", "(?:gnu )?lgpl", ("2.1", "3.0")),
    ("mit", "mit", "mit", ()),
    ("mpl", "mozilla", "mozilla public licen[sc]e", ("1.0", "1.1", "2.0")),
    ("ms-pl", "microsoft", "microsoft public licen[sc]e", ()),
    ("odbl", "database", "open database licen[sc]e", ("1.0",)),
    ("ofl", "font", "(?:sil )?open font licen[sc]e", ("1.0", "1.1")),
    ("public-domain", "domain", "public domain", ()),
    ("unlicense", "unlicense", "unlicense", ()),
    ("zlib", "zlib", "zlib(?: libpng)?", ()),
)

#: Ways to state a licence, by priority: explicit identifiers, grants, then mere mentions.
STATEMENTS = (
    (3, "spdx licen[sc]e identifier {name}"),
    (2, "(?:licen[sc]ed|released|distributed|available|published|dedicated) (?:under|to) (?:the |a )?(?:terms of the )?{name}"),
    (1, "(?:the )?{name} licen[sc]e"),
)
#: Families whose name alone is a statement; others are common words or end in "licence" anyway.
NAMES_ALONE = ("agpl", "cc-by", "cc-by-nc", "cc-by-nc-nd", "cc-by-nc-sa", "cc-by-nd", "cc-by-sa", "cc0", "eupl", "gpl", "lgpl")
#: Passages of licence texts, file headers, notices and addresses: label, the word by which it is found, pattern.
SIGNATURES = (
    ("0bsd", "0bsd", "0bsd"),
    ("0bsd", "bsd", "(?:bsd )?zero clause bsd"),
    ("agpl-3.0", "affero", "gnu affero general public license as published by the free software foundation either version 3"),
    ("agpl-3.0", "agpl", "gnu org licenses agpl(?: 3 0)?"),
    ("apache-1.1", "apache", "this product includes software developed by the apache software foundation"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("apache-2.0", "compliance", "you may not use this file except in compliance with the license"),
    ("apache-2.0", "reproduction", "terms and conditions for use reproduction and distribution"),
    ("artistic", "artistic", "(?:perl )?artistic license"),
    ("beerware", "beerware", "(?:the )?beerware license"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", "redistributions", "redistributions of source code must retain the above copyright notice"),
    ("bsd", "redistributions", "redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-3-clause", "endorse", "may be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", "acknowledgement", "must display the following acknowledgement"),
    ("bsl-1.0", "accompanying", "any person or organization obtaining a copy of the software and accompanying documentation"),
    ("bsl-1.0", "boost", "boost org license 1 0(?: txt)?"),
    ("busl-1.1", "busl", "busl 1 1"),
    ("cc-by", "creativecommons", "creativecommons org licenses by(?: [1-4] [05])?"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa(?: [1-4] [05])?"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd(?: [1-4] [05])?"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa(?: [1-4] [05])?"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero 1 0"),
    ("cc-by", "commons", "creative commons attribution(?: [1-4] [05])?"),
    ("cc-by-nc", "commons", "creative commons attribution non ?commercial(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "commons", "creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "commons", "creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?"),
    ("cc-by-nd", "commons", "creative commons attribution no ?deriv(?:ative)?s(?: [1-4] [05])?"),
    ("cc-by-sa", "commons", "creative commons attribution share ?alike(?: [1-4] [05])?"),
    ("cc0", "waived", "waived all copyright and related or neighbou?ring rights"),
    ("cddl", "cddl", "common development and distribution license cddl"),
    ("cecill", "cecill", "cecill info"),
    ("curl", "curl", "(?:the )?curl license"),
    ("elastic-2.0", "elastic", "elastic license(?: v?2 ?0?)?"),
    ("epl", "eclipse", "eclipse org legal epl(?: v?[12]0?)?"),
    ("gfdl", "invariant", "with no invariant sections"),
    ("gnu", "verbatim", "everyone is permitted to copy and distribute verbatim copies of this license document"),
    ("gpl-2.0", "gnu", "gnu general public license as published by the free software foundation either version 2"),
    ("gpl-2.0", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu", "gnu general public license as published by the free software foundation either version 3"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl 3 0"),
    ("gpl", "redistribute", "is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl-exception", "exception", "as a special exception the copyright holders"),
    ("hpnd", "supporting", "that both that copyright notice and this permission notice appear in supporting documentation"),
    ("ijg", "jpeg", "based in part on the work of the independent jpeg group"),
    ("isc", "fee", "distribute this software for any purpose with or without fee is hereby granted"),
    ("json", "evil", "shall be used for good not evil"),
    ("lgpl-2.1", "lesser", "gnu lesser general public license as published by the free software foundation either version 2 1"),
    ("lgpl-3.0", "lesser", "gnu lesser general public license as published by the free software foundation either version 3"),
    ("lgpl-2.0", "library", "gnu library general public license"),
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", "sublicense", "use copy modify merge publish distribute sublicense and or sell copies of the software"),
    ("mit", "opensource", "opensource org licenses mit"),
    ("mpl-1.1", "mozilla", "mozilla org mpl(?: mpl 1 1)?"),
    ("mpl-2.0", "mozilla", "mozilla org mpl 2 0"),
    ("mpl-2.0", "incompatible", "incompatible with secondary licenses"),
    ("ms-rl", "reciprocal", "microsoft reciprocal license"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa open source license"),
    ("ofl-1.1", "reserved", "with reserved font name"),
    ("openssl", "openssl", "software developed by the openssl project"),
    ("php", "php", "(?:the )?php license(?: version)?(?: 3 0?1)?"),
    ("postgresql", "postgresql", "(?:the )?postgresql licen[sc]e"),
    ("proprietary", "unauthorized", "unauthorized (?:copying|use|reproduction|distribution) of this (?:file|software|document|work)"),
    ("proprietary", "proprietary", "proprietary and confidential|confidential and proprietary"),
    ("psf", "python", "python software foundation license"),
    ("public-domain", "dedicate", "dedicate any and all copyright interest in the software to the public domain"),
    ("sspl-1.0", "server", "server side public license"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("upl-1.0", "universal", "universal permissive license"),
    ("w3c", "w3c", "w3c software (?:notice and license|and document license)"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented"),
    ("zpl", "zope", "zope public license"),
)
#: How sure a detection of each priority is.
CERTAINTY = {0: 0.5, 1: 0.7, 2: 0.9, 3: 1.0}

#: Words taken before and after the word that led to a rule; no statement reaches further from its word.
REACH = 20
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    word: str
    pattern: str
    label: str
    priority: int


def signature_rules() -> list[Rule]:
    """All rules: the signatures, and each statement of each licence, with every version and without one."""
    rules = [Rule(word, rf"(?<= )(?:{pattern})(?= )", label, 2) for label, word, pattern in SIGNATURES]
    for label, word, name, versions in LICENSES:
        ways = list(STATEMENTS)
        if label in NAMES_ALONE or name.endswith("licen[sc]e"):
            ways.append((0, "{name}"))
        for version in ("", *versions):
            number = version.removesuffix(".0").replace(".", " ")
            end = rf"(?: licen[sc]e)?(?: version| v)? v?{number}{'(?: 0)?' if version.endswith('.0') else ''}" if version else ""
            for priority, way in ways:
                full = label + (f"-{version}" if version else "")
                rules.append(Rule(word, rf"(?<= ){way.format(name=name)}{end}(?= )", full, priority))
    return rules


def _any_word(words: set[str]) -> str:
    """A pattern for any of the words, sorted by first letter so that most words of a text fail at once."""
    endings: dict[str, list[str]] = {}
    for word in sorted(words):
        endings.setdefault(word[0], []).append(word[1:])
    return f" (?:{'|'.join(f'{first}(?:{'|'.join(rest)})' for first, rest in endings.items())}) "


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _phrase_places(words: Column, phrase: str) -> Column:
    """How often a phrase's words stand together, and its first and last place (NULL without any)."""
    parts = F.split(words, rf"(?<= ){phrase}(?= )", -1)
    n = F.size(parts) - 1
    after = _spaces(F.element_at(parts, -1)) + phrase.count(" ")
    found = F.struct(
        n.cast("long").alias("n"),
        (_spaces(parts[0]) - 1).cast("long").alias("first"),
        (_spaces(words) - after - 1).cast("long").alias("last"),
    )
    return F.when(F.contains(words, F.lit(f" {phrase} ")), found)


def _detections(rules: list[Rule]) -> str:
    """SQL for all detections in the word list ``_list``, sorted by place."""
    by_word: dict[str, list[Rule]] = {}
    for rule in rules:
        by_word.setdefault(rule.word, []).append(rule)
    row = "named_struct('pattern', r'{0.pattern}', 'label', '{0.label}', 'priority', {0.priority})"
    table = ", ".join(f"'{w}', array({', '.join(row.format(r) for r in own)})" for w, own in by_word.items())
    known = ", ".join(f"'{w}'" for w in by_word)
    spaces = "transform({0}, x -> length(x) - length(replace(x, ' ', '')))"
    near = f"""named_struct('from', greatest(i - {REACH}, 0), 'text', concat(' ', array_join(
      slice(_list, greatest(i - {REACH}, 0) + 1, least(i, {REACH}) + {REACH + 1}), ' '), ' '))"""
    # The words between all matches of a rule and within them give each one's place.
    matches = f"""named_struct(
      'between', {spaces.format("split(c.text, r.pattern, -1)")},
      'within', {spaces.format("regexp_extract_all(c.text, r.pattern, 0)")})"""
    ahead = """c.from + aggregate(slice(m.between, 1, k + 1), 0, (a, x) -> a + x)
      + aggregate(slice(m.within, 1, k), 0, (a, x) -> a + x)"""
    places = f"""transform(m.within, (n, k) -> named_struct(
      'start', {ahead} - 1, 'end', {ahead} + n, 'priority', r.priority, 'label', r.label))"""
    by_rule = f"""transform(filter(map({table})[_list[i]], r -> c.text rlike r.pattern),
      r -> transform(array({matches}), m -> {places})[0])"""
    return f"""array_sort(array_distinct(flatten(transform(
      filter(sequence(0, size(_list) - 1), i -> array_contains(array({known}), _list[i])),
      i -> transform(array({near}), c -> flatten({by_rule}))[0]))))"""


def license_statements(docs: DataFrame) -> DataFrame:
    """Add what licences each ``text`` states.

    - ``n_words``: runs of ASCII letters and digits and of anything beyond ASCII; A-Z equals a-z
    - ``phrases``: for each of ``PHRASES`` its label, count, first and last place; only those found
    - ``detections``: rules that matched, as first word (from 0), end, priority and label,
      without those inside another one of the same or a higher priority
    - ``certainty``: how sure the surest statement is, 0 to 1

    A NULL text is an empty one.  Other columns pass through; those named like
    the new ones are replaced.
    """
    docs = docs.drop("n_words", "phrases", "detections", "certainty")
    lowered = F.translate(F.coalesce("text", F.lit("")), _UPPER, _LOWER)
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(lowered, _SEPARATORS, " ")), F.lit(" "))
    docs = docs.withColumn("_words", words).withColumn(
        "n_words", F.when(F.col("_words") == "  ", 0).otherwise(_spaces(F.col("_words")) - 1).cast("long")
    )
    phrases = F.filter(
        F.array(
            *(
                F.struct(F.lit(label).alias("label"), _phrase_places(F.col("_words"), phrase).alias("at"))
                for phrase, label in PHRASES.items()
            )
        ),
        lambda p: p["at"].isNotNull(),
    )
    # No rule matches without its word.
    rules = signature_rules()
    listed = F.when(F.col("_words").rlike(_any_word({rule.word for rule in rules})), F.split(F.trim("_words"), " "))
    # Detections are sorted by place and none is longer than its surroundings, so only neighbours can hold each other.
    outermost = """
    filter(_found, (x, i) -> not exists(slice(_found, greatest(i - 63, 1), 128), y ->
      y.start <= x.start and x.end <= y.end and y.priority >= x.priority
      and (y.start < x.start or x.end < y.end or y.priority > x.priority
           or length(y.label) > length(x.label))))
    """
    kind = "array<struct<start: int, end: int, priority: int, label: string>>"
    sure = F.transform(
        "detections", lambda d: F.element_at(F.create_map(*(F.lit(x) for kv in CERTAINTY.items() for x in kv)), d["priority"])
    )
    return (
        docs.withColumn("phrases", phrases)
        .withColumn("_list", listed)
        .withColumn("_found", F.when(F.col("_list").isNotNull(), F.expr(_detections(rules))))
        .withColumn("detections", F.coalesce(F.expr(outermost), F.array()).cast(kind))
        .withColumn(
            "certainty",
            F.greatest(F.coalesce(F.array_max(sure), F.lit(0.0)), F.when(F.size("phrases") > 0, 0.5).otherwise(0.0)),
        )
        .drop("_words", "_list", "_found")
    )


def license_summary(docs: DataFrame) -> DataFrame:
    """One row per document: places of the fixed phrases, and all labels of phrases and rules."""
    base = F.array_sort(F.col("phrases.label"))
    labels = F.array_sort(F.array_union(F.col("phrases.label"), F.col("detections.label")))
    return license_statements(docs.select("doc_id", "text")).select(
        "doc_id",
        "n_words",
        F.aggregate("phrases.at.n", F.lit(0).cast("long"), lambda a, b: a + b).alias("n_base"),
        F.array_min("phrases.at.first").alias("first_word"),
        F.array_max("phrases.at.last").alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.col("certainty").alias("score"),
    )
