"""Find licences that texts name, abbreviate or quote, by ordered signature rules.

A rule is a regular expression over a text's lower-case words, with the licence it
shows, a keyword or phrase without which it can't match, and a place in the order. Where one
rule's match lies inside another's, the outer one counts; of equal spans the rule
that comes first does. Everything runs as SQL functions; texts without a general
keyword skip the rules.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Licence label, words that all of its names have in common, and the names under which texts mention it, in lower-case words.
LICENSES = [
    ("agpl", "affero", "gnu affero general public license|affero general public license|affero gpl"),
    ("lgpl", "lesser g", "gnu lesser general public license|lesser general public license|gnu lesser gpl"),
    ("lgpl", "library general", "gnu library general public license|library general public license"),
    ("gfdl", "free documentation", "gnu free documentation license|free documentation license"),
    ("gpl", "general public license", "gnu general public license|general public license"),
    ("agpl", "agpl", "(?:gnu )?agpl(?:v?[0-9])?"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl(?:v?[0-9])?"),
    ("gpl", "gpl", "(?:gnu )?gpl(?:v?[0-9])?"),
    ("apache", "apache", "apache software license|apache license|apache public license"),
    ("mit", "mit licen", "mit licen[sc]e"),
    ("mit", "mit x11", "mit x11 license"),
    ("mit", "expat license", "(?:mit )?expat license"),
    ("x11", "x11 license", "x11 license"),
    ("bsd", "bsd", "bsd license|bsd [0-4] clause license|[0-4] clause bsd license|new bsd license|simplified bsd license"),
    ("isc", "isc license", "isc license"),
    ("mpl", "mozilla", "mozilla public license"),
    ("epl", "eclipse public", "eclipse public license"),
    ("edl", "eclipse distribution", "eclipse distribution license"),
    ("cddl", "development and distribution", "common development and distribution license"),
    ("cpl", "common public", "common public license"),
    ("eupl", "european union public", "european union public license|european union public licence"),
    ("artistic", "artistic license", "artistic license|perl artistic license"),
    ("zlib", "zlib", "zlib license|zlib libpng license"),
    ("boost", "boost", "boost software license"),
    ("unlicense", "unlicense", "the unlicense|unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("psf", "python software", "python software foundation license"),
    ("psf", "psf license", "psf license"),
    ("php", "php license", "php license"),
    ("ruby", "ruby license", "ruby license"),
    ("openssl", "openssl license", "openssl license"),
    ("ms-pl", "microsoft public", "microsoft public license"),
    ("ms-rl", "microsoft reciprocal", "microsoft reciprocal license"),
    ("ofl", "open font", "sil open font license|open font license"),
    ("odbl", "database license", "open database license|open data commons open database license"),
    ("odc-by", "data commons attribution", "open data commons attribution license"),
    ("cc0", "cc0", "cc0|cc0 1 0 universal"),
    ("cc-by-nc-nd", "cc by nc nd", "cc by nc nd"),
    ("cc-by-nc-sa", "cc by nc sa", "cc by nc sa"),
    ("cc-by-nc", "cc by nc", "cc by nc"),
    ("cc-by-nd", "cc by nd", "cc by nd"),
    ("cc-by-sa", "cc by sa", "cc by sa"),
    ("cc-by", "cc by", "cc by"),
    ("cc-by-nc-nd", "creative commons attribution", "creative commons attribution non ?commercial no ?deriv(?:ative)?s"),
    ("cc-by-nc-sa", "creative commons attribution", "creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "creative commons attribution", "creative commons attribution non ?commercial"),
    ("cc-by-nd", "creative commons attribution", "creative commons attribution no ?deriv(?:ative)?s"),
    ("cc-by-sa", "creative commons attribution", "creative commons attribution share ?alike"),
    ("cc-by", "creative commons attribution", "creative commons attribution"),
    ("public-domain", "public domain", "public domain"),
    ("afl", "academic free", "academic free license"),
    ("osl", "open software license", "open software license"),
    ("ecl", "educational community", "educational community license"),
    ("ncsa", "ncsa open source", "(?:university of illinois )?ncsa open source license"),
    ("postgresql", "postgresql license", "postgresql license"),
    ("upl", "universal permissive", "universal permissive license"),
    ("sspl", "server side public", "server side public license"),
    ("busl", "business source", "business source license"),
    ("elastic", "elastic license", "elastic license"),
    ("json", "json license", "json license"),
    ("curl", "curl license", "curl license"),
    ("vim", "vim license", "vim license"),
    ("zpl", "zope public", "zope public license"),
    ("w3c", "w3c software", "w3c software (?:notice and )?license"),
    ("sleepycat", "sleepycat", "sleepycat license"),
    ("beerware", "ware license", "beer ?ware license"),
    ("cecill", "cecill", "cecill (?:[abc] )?licen[sc]e"),
    ("qpl", "q public license", "q public license"),
    ("spl", "sun public", "sun public license"),
    ("sissl", "sun industry", "sun industry standards source license"),
    ("apsl", "apple public source", "apple public source license"),
    ("cpal", "common public attribution", "common public attribution license"),
    ("lppl", "latex project", "latex project public license"),
    ("mulan", "mulan", "mulan permissive software license"),
    ("fal", "free art", "free art license"),
    ("fal", "art libre", "licence art libre"),
    ("fsfap", "all permissive", "(?:gnu |fsf )all permissive license"),
    ("ntp", "ntp license", "ntp license"),
    ("tcl", "tcl", "tcl (?:tk )?license"),
    ("unicode", "unicode license", "unicode license"),
    ("icu", "icu license", "icu license"),
    ("xfree86", "xfree86", "xfree86 license"),
    ("zend", "zend license", "zend license"),
    ("naumen", "naumen", "naumen public license"),
    ("rpsl", "realnetworks", "realnetworks public source license"),
    ("rpl", "reciprocal public", "reciprocal public license"),
    ("oclc", "oclc", "oclc research public license"),
    ("ipl", "ibm public", "ibm public license"),
    ("intel", "intel open source", "intel open source license"),
    ("efl", "eiffel forum", "eiffel forum license"),
    ("frameworx", "frameworx", "frameworx open license"),
    ("lpl", "lucent public", "lucent public license"),
    ("motosoto", "motosoto", "motosoto open source license"),
    ("multics", "multics", "multics license"),
    ("ngpl", "nethack", "nethack general public license"),
    ("nokia", "nokia open source", "nokia open source license"),
    ("ogtsl", "open group test", "open group test suite license"),
    ("simpl", "simple public", "simple public license"),
    ("watcom", "open watcom", "sybase open watcom public license"),
    ("wxwindows", "wxwindows", "wxwindows library licen[sc]e"),
    ("vsl", "vovida", "vovida software license"),
    ("blueoak", "blue oak", "blue oak model license"),
    ("cern-ohl", "cern open hardware", "cern open hardware licen[sc]e"),
    ("solderpad", "solderpad", "solderpad hardware licen[sc]e"),
    ("parity", "parity public", "parity public license"),
    ("hippocratic", "hippocratic", "hippocratic license"),
    ("polyform", "polyform", "polyform (?:noncommercial|strict|shield|small business|free trial) license"),
    ("prosperity", "prosperity public", "prosperity public license"),
    ("confluent", "confluent community", "confluent community license"),
    ("ogl-uk", "open government", "open government licen[sc]e"),
    ("etalab", "licence ouverte", "licence ouverte"),
    ("cdla", "community data license", "community data license agreement"),
    ("opl", "open publication", "open publication license"),
    ("ogl", "open game license", "open game license"),
    ("aal", "attribution assurance", "attribution assurance license"),
    ("entessa", "entessa", "entessa public license"),
    ("catosl", "computer associates trusted", "computer associates trusted open source license"),
    ("cua-opl", "cua office", "cua office public license"),
    ("fair", "fair license", "fair license"),
    ("interbase", "interbase public", "interbase public license"),
    ("npl", "netscape public", "netscape public license"),
    ("cnri-python", "cnri python", "cnri python license"),
    ("rscpl", "ricoh source code", "ricoh source code public license"),
    ("sugarcrm", "sugarcrm", "sugarcrm public license"),
    ("erlang", "erlang public", "erlang public license"),
    ("imagemagick", "imagemagick license", "imagemagick license"),
    ("libpng", "libpng license", "(?<!zlib )libpng license"),
    ("ijg", "independent jpeg", "independent jpeg group license"),
    ("openldap", "openldap public", "openldap public license"),
    ("info-zip", "info zip", "info zip license"),
    ("bittorrent", "bittorrent open source", "bittorrent open source license"),
    ("ypl", "yahoo public", "yahoo public license"),
]

#: What may stand around a licence's name and belongs to the mention. A mention with any of it is a statement, and
#: surer than a bare name.
BEFORE = (
    "(?:(?:licensed|released|distributed|published|available) under (?:the |a )?(?:terms (?:and conditions )?of (?:the )?)?"
    "|(?:subject to|governed by|covered by|use of) (?:the )?(?:terms of (?:the )?)?|(?:see|read|copy of|under) the )"
)
AFTER = r"(?: (?:international )?(?:version |v)?[0-9]+(?: [0-9]+)?(?: or later| or any later version| only| international)?)"
STATED = f"^{BEFORE}|{AFTER}$"
NAMED, SAID = 0.7, 0.95
#: Matches gathered at a time.
BLOCK = 128

#: Wordings that reserve rights instead of naming a licence.
RESERVED = [
    ("all-rights-reserved", "all rights reserved", 0.6, "all rights reserved"),
    ("proprietary", "proprietary", 0.6, "(?:proprietary and confidential|proprietary license)"),
    ("no-redistribution", "redistribution", 0.6, "redistribution (?:is )?(?:prohibited|not permitted|forbidden)"),
]
#: What a text must hold for any rule to match.
GENERAL = (
    r"licen[sc]e|gpl|\bcc|creative ?commons|public domain|reserved|proprietary|redistribution|wtfpl|apache|bsd"
    r"|hereby granted|under (?:the )?(?:mit|epl)\b|\bmpl|\bepl v|cddl|eupl|odbl|held liable|the fuck you|openssl project|waived all"
)

#: SPDX identifiers in lower-case words, with their licences; the names above find those of Creative Commons.
SPDX = [
    ("mit", "mit(?: 0)?"), ("apache", "apache [12] [01]"), ("bsd", "0bsd|bsd [1-4] clause"), ("isc", "isc"), ("x11", "x11"),
    ("gpl", "gpl [1-3] 0"), ("lgpl", "lgpl [23] [01]"), ("agpl", "agpl [13] 0"), ("gfdl", "gfdl 1 [1-3]"),
    ("mpl", "mpl [12] [01]"), ("epl", "epl [12] 0"), ("cddl", "cddl 1 [01]"), ("cpl", "cpl 1 0"), ("eupl", "eupl 1 [0-2]"),
    ("artistic", "artistic [12] 0"), ("zlib", "zlib"), ("boost", "bsl 1 0"), ("unlicense", "unlicense"), ("wtfpl", "wtfpl"),
    ("psf", "(?:psf|python) 2 0"), ("php", "php 3 01?"), ("ruby", "ruby"), ("openssl", "openssl"), ("ms-pl", "ms pl"),
    ("ms-rl", "ms rl"), ("ofl", "ofl 1 [01]"), ("odbl", "odbl 1 0"), ("odc-by", "odc by 1 0"), ("ncsa", "ncsa"),
    ("postgresql", "postgresql"), ("busl", "busl 1 1"), ("afl", "afl [1-3] [0-2]"), ("osl", "osl [1-3] [01]"),
    ("upl", "upl 1 0"), ("sspl", "sspl 1 0"), ("elastic", "elastic 2 0"), ("curl", "curl"), ("vim", "vim"), ("json", "json"),
]
#: The SPDX mark and up to five identifiers before another one of the same expression. Optional parts stand one
#: after the other, as a pattern that looks back can't repeat parts of varying length.
SPDX_BEFORE = "spdx license identifier " + 5 * (
    "(?:[^ ]{1,20}(?: [0-9]{1,2})?(?: [0-9]{1,2})?(?: clause| only| or later)?"
    "(?: with [^ ]{1,20} (?:[^ ]{1,20} )?(?:exception|note)(?: [0-9])?(?: [0-9])?)? (?:or|and) )?"
)

#: Abbreviations, addresses and sentences of the licences' own texts: licence, keyword, how sure, and pattern.
#: "mit" is also a German word, so it counts only in wordings that German lacks.
SIGNATURES = [
    ("mit", "mit licensed", 0.8, "mit licensed"),
    ("mit", "under mit", 0.8, "(?:licensed|released|distributed|published|available) under mit"),
    ("mit", "under the mit", 0.8, "(?:licensed|released|distributed|published|available) under the mit"),
    ("mit", "mit style", 0.7, "mit style licen[sc]e"),
    ("mit", "mit or apache", 0.8, "mit or(?= apache)"),
    ("mit", "or mit", 0.8, "(?<=apache 2 0 )or mit"),
    ("mit", "opensource org licenses mit", 0.9, "opensource org licenses mit(?: license)?(?: php| html)?"),
    ("mit", "permission is hereby granted free of charge", 0.95,
     "permission is hereby granted free of charge to any person obtaining a copy"
     "(?! of the )(?! of this software and associated documentation files the software to deal with )"
     "(?: of this software and associated documentation files)?"),
    ("ncsa", "to deal with the software", 0.95,
     "permission is hereby granted free of charge to any person obtaining a copy"
     " of this software and associated documentation files the software to deal with the software"),
    ("boost", "person or organization obtaining", 0.95,
     "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("ofl", "copy of the font software", 0.95,
     "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("bsd", "bsd", 0.8, "0bsd|bsd [0-4] clause|[0-4] clause bsd|bsd licensed|bsd (?:style|like|type) licen[sc]e"),
    ("bsd", "bsd licen", 0.8, "(?:modified|revised|original) bsd licen[sc]e|bsd licence"),
    ("bsd", "redistribution and use in source and binary forms", 0.95,
     "redistribution and use in source and binary forms(?: with or without modification)?(?: are permitted)?"),
    ("isc", "for any purpose with or without fee is hereby granted provided", 0.95,
     "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided"),
    ("bsd", "for any purpose with or without fee is hereby granted the", 0.95,
     "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted the software"),
    ("apache", "apache", 0.8,
     "apache ?(?:version |v)?2(?: 0)? licen[sc]ed?|apache licensed|apache (?:version |v)?2 0(?! (?:[0-9]|web|http|server|module))"),
    ("apache", "apache org licenses", 0.9, "apache org licenses(?: license [12] [01])?"),
    ("apache", "unless required by applicable law or agreed to in writing", 0.9,
     "unless required by applicable law or agreed to in writing software distributed under the license"),
    ("mpl", "mpl", 0.8, "mpl (?:version |v)?[12] [01]|mozilla org mpl|copy of the mpl"),
    ("epl", "epl v", 0.8, "epl v(?:ersion )?[12] 0"),
    ("epl", "under the epl", 0.8, "under the epl"),
    ("cddl", "cddl", 0.8, "cddl"),
    ("eupl", "eupl", 0.8, "eupl"),
    ("odbl", "odbl", 0.8, "odbl"),
    ("zlib", "authors be held liable for any damages arising from the use", 0.95,
     "in no event will the authors be held liable for any damages arising from the use of this software"),
    ("unlicense", "free and unencumbered", 0.95, "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "do what the fuck you want to", 0.95, "do what the fuck you want to(?: public license)?"),
    ("openssl", "openssl project", 0.8, "software developed by the openssl project"),
    ("cc0", "waived all copyright", 0.9, "waived all copyright and related or neighbou?ring rights"),
    ("cc0", "creativecommons org publicdomain zero", 0.9, "creativecommons org publicdomain zero"),
    *((f"cc-{kind}", "creativecommons org licenses", 0.9, f"creativecommons org licenses {kind.replace('-', ' ')}(?: [1-4] [05])?")
      for kind in ("by-nc-nd", "by-nc-sa", "by-nc", "by-nd", "by-sa", "by")),
]

#: Phrases that always count as a mention, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def rules() -> list[dict]:
    """All rules in their order: licence names, SPDX identifiers, signatures, then the reservations."""
    named = [(label, keyword, NAMED, f"{BEFORE}?(?:{names}){AFTER}?") for label, keyword, names in LICENSES]
    # the name is looked for first, as looking back from every word would be slow
    spdx = [(label, "spdx license identifier", 0.99, f"(?:{name})(?<={SPDX_BEFORE}(?:{name}))") for label, name in SPDX]
    return [
        {"place": place, "label": label, "keyword": keyword, "weight": weight, "pattern": f"(?<![^ ])(?:{pattern})(?![^ ])"}
        for place, (label, keyword, weight, pattern) in enumerate(named + spdx + SIGNATURES + RESERVED)
    ]


def words_of(text: Column) -> Column:
    """The text's words in lower-case ASCII, joined by single spaces; null gives none."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.btrim(F.regexp_replace(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _count(text: Column) -> Column:
    """Number of words, where single spaces join them."""
    return F.when(text == "", 0).otherwise(_spaces(text) + 1)


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _running(items: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """What ``step`` makes of each item and of a number that it hands on, which starts at 0.

    ``step`` gives the next number and an array of no or one result of the type
    ``kind``. Results are gathered in blocks, as adding to one long array would copy
    it for every item.
    """
    nothing, lists = F.array().cast(f"array<{kind}>"), F.array().cast(f"array<array<{kind}>>")
    last = F.floor((F.size(items) - 1) / BLOCK).cast("int")
    numbers = F.when(F.size(items) > 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))

    def add(state: Column, item: Column) -> Column:
        number, result = step(state["number"], item)
        return F.struct(number.alias("number"), F.concat(state["done"], result).alias("done"))

    def add_block(state: Column, block: Column) -> Column:
        start = F.struct(state["number"].alias("number"), nothing.alias("done"))
        whole = F.aggregate(F.slice(items, block * BLOCK + 1, BLOCK), start, add)
        return _once(whole, lambda w: F.struct(
            w["number"].alias("number"), F.array_append(state["done"], w["done"]).alias("done")))

    return F.flatten(F.aggregate(numbers, F.struct(F.lit(0).alias("number"), lists.alias("done")), add_block)["done"])


def _detections(words: Column) -> Column:
    """Every match of every rule whose keyword occurs: begin, end (negative), place, label and weight."""
    table = F.from_json(F.lit(json.dumps(rules())),
                        "array<struct<place int, label string, weight double, keyword string, pattern string>>")

    def place(at: Column, piece: Column) -> tuple[Column, Column]:
        """Where a match stands, from the text before it and its own."""
        begin = at + F.length(piece["before"])
        end = begin + F.length(piece["match"])
        said = F.rlike(piece["match"], F.lit(STATED))
        return end, F.array(F.struct(begin.alias("begin"), (-end).alias("stop"), said.alias("said")))

    def matches(rule: Column) -> Column:
        found = F.regexp_extract_all(words, rule["pattern"], F.lit(0))
        pieces = F.filter(
            F.arrays_zip(F.split(words, rule["pattern"], -1).alias("before"), found.alias("match")), lambda p: p["match"].isNotNull())
        spans = _once(pieces, lambda items: _running(items, "struct<begin:int,stop:int,said:boolean>", place))
        return F.transform(spans, lambda s: F.struct(
            s["begin"].alias("begin"), s["stop"].alias("stop"), rule["place"].alias("place"), rule["label"].alias("label"),
            F.when(s["said"], F.greatest(rule["weight"], F.lit(SAID))).otherwise(rule["weight"]).alias("weight")))

    return F.flatten(F.transform(F.filter(table, lambda r: F.contains(words, r["keyword"])), matches))


def _outermost(found: Column) -> Column:
    """The detections that lie in no other one, and of equal spans the first rule's.

    In the order of their beginnings, longer ones first, a detection lies in an
    earlier one just when it ends before the furthest end so far.
    """
    kind = "struct<label:string,weight:double,begin:int,end:int>"

    def keep(until: Column, one: Column) -> tuple[Column, Column]:
        end = -one["stop"]
        span = F.struct(one["label"].alias("label"), one["weight"].alias("weight"), one["begin"].alias("begin"), end.alias("end"))
        return F.greatest(until, end), F.when(end > until, F.array(span)).otherwise(F.array().cast(f"array<{kind}>"))

    return _once(F.sort_array(found), lambda ordered: _running(ordered, kind, keep))


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with the licences that its whole text mentions.

    Returns ``key``, ``n_words``, ``n_base`` (places of the base phrases),
    ``first_word`` and ``last_word`` (where the first and last such place start, in
    words from 0, else null), ``base_labels``, ``labels`` (the rules' too),
    ``detections`` (label, weight and span in the joined words, outermost only) and
    ``score``, the surest detection's weight. Null and empty texts have no words.
    """
    phrase = f"(?<![^ ])(?:{'|'.join(PHRASES)})(?![^ ])"
    of_phrase = F.create_map(*[F.lit(x) for pair in PHRASES.items() for x in pair])
    nothing = F.array().cast("array<struct<label:string,weight:double,begin:int,end:int>>")
    marked = docs.select(F.col(key).alias("key"), words_of(F.col(text)).alias("words"))
    found = F.when(F.rlike("words", F.lit(GENERAL)), F.struct(
        F.split("words", phrase, -1).alias("between"),
        F.regexp_extract_all("words", F.lit(phrase), F.lit(0)).alias("phrases"),
        _detections(F.col("words")).alias("rules"),
    ))
    scanned = (
        marked.select("key", _count(F.col("words")).cast("bigint").alias("n_words"), found.alias("found"))
        .withColumn("hits", F.coalesce(_outermost(F.col("found.rules")), nothing))
    )
    base = F.coalesce(F.size("found.phrases"), F.lit(0))
    last = F.col("n_words") - _spaces(F.element_at("found.between", -1)) - _count(F.element_at("found.phrases", -1))
    base_labels = F.coalesce(F.transform("found.phrases", lambda p: of_phrase[p]), F.array().cast("array<string>"))
    hits = F.col("hits")
    sure = F.coalesce(F.array_max(F.transform(hits, lambda d: d["weight"])), F.lit(0.0))
    return scanned.select(
        F.col("key").alias(key), "n_words",
        F.greatest(base, F.lit(0)).cast("bigint").alias("n_base"),
        F.when(base > 0, _spaces(F.element_at("found.between", 1))).cast("bigint").alias("first_word"),
        F.when(base > 0, last).cast("bigint").alias("last_word"),
        _joined(base_labels).alias("base_labels"),
        _joined(F.concat(base_labels, F.transform(hits, lambda d: d["label"]))).alias("labels"),
        hits.alias("detections"),
        F.when(base > 0, F.greatest(sure, F.lit(0.7))).otherwise(sure).alias("score"),
    )
