"""Find license notices in text by ordered signature rules.

A rule is a pattern of words with a license, a keyword and a confidence.  Most
texts have none of a few gate words and are done after one search; the others
are put in a plain form and tried only with the rules whose keyword and name they have.
Where notices overlap, one inside another gives way to it, and of two in the
same place the earlier rule stays.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: License, keyword, and a pattern of the names it goes by, in plain form.
#: Stricter names come first: they win where two rules match the same words.
LICENSES = [
    ("agpl-3", "affero", r"(?:gnu )?affero general public license(?: (?:version|v) ?3| v3)?"),
    ("agpl-3", "agpl", r"(?:gnu )?agpl ?(?:v?3(?: 0)?)?"),
    ("lgpl-3", "lesser", r"(?:gnu )?lesser general public license (?:version 3|v3)"),
    ("lgpl-2", "lesser", r"(?:gnu )?lesser general public license(?: version 2(?: 1)?| v2(?: 1)?)?"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl ?(?:v?[23](?: [01])?)?"),
    ("gpl-3", "general", r"(?:gnu )?general public license (?:version 3|v3)"),
    ("gpl-2", "general", r"(?:gnu )?general public license (?:version 2|v2)"),
    ("gpl", "general", r"(?:gnu )?general public license"),
    ("gpl-3", "gpl", r"(?:gnu )?gpl ?v?3(?: 0)?"),
    ("gpl-2", "gpl", r"(?:gnu )?gpl ?v?2(?: 0)?"),
    ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("apache-2", "apache", r"apache(?: software)?(?: license)?(?: version)? v?2(?: 0)?"),
    ("apache", "apache", r"apache(?: software)? license"),
    ("mit-0", "mit", r"mit no attribution(?: license)?"),
    ("mit", "mit", r"mit license"),
    ("mit", "expat", r"expat license"),
    ("bsd-4", "bsd", r"(?:4|four) clause bsd(?: license)?"),
    ("bsd-3", "bsd", r"(?:3|three) clause bsd(?: license)?"),
    ("bsd-2", "bsd", r"(?:2|two) clause bsd(?: license)?"),
    ("bsd-4", "bsd", r"(?:original bsd|bsd (?:4|four) clause)(?: license)?"),
    ("bsd-3", "bsd", r"bsd (?:3|three) clause(?: license)?"),
    ("bsd-2", "bsd", r"bsd (?:2|two) clause(?: license)?"),
    ("0bsd", "0bsd", r"0bsd"),
    ("0bsd", "bsd", r"(?:zero|0) clause bsd(?: license)?"),
    ("bsd-3", "bsd", r"(?:new|revised|modified) bsd license"),
    ("bsd-2", "bsd", r"(?:simplified|freebsd) bsd license"),
    ("bsd", "bsd", r"bsd license"),
    ("isc", "isc", r"isc license"),
    ("mpl-2", "mozilla", r"mozilla public license(?: version| v)? 2(?: 0)?"),
    ("mpl", "mozilla", r"mozilla public license(?: 1 [01])?"),
    ("mpl-2", "mpl", r"mpl ?v?2(?: 0)?"),
    ("mpl", "mpl", r"mpl ?v?1(?: [01])?"),
    ("epl", "epl", r"epl ?v?[12](?: 0)?"),
    ("eupl", "eupl", r"eupl(?: ?v?1(?: [0-2])?)?"),
    ("cddl", "cddl", r"cddl(?: ?v?1(?: [01])?)?"),
    ("cddl", "common", r"common development and distribution license"),
    ("gfdl", "gfdl", r"gfdl(?: ?v?1(?: [1-3])?)?"),
    ("gfdl", "free", r"(?:gnu )?free documentation license"),
    ("odbl", "odbl", r"odbl(?: ?v?1(?: 0)?)?"),
    ("odbl", "open", r"open database license"),
    ("sspl", "server", r"server side public license"),
    ("busl", "business", r"business source license"),
    ("psf", "python", r"python software foundation license"),
    ("ms-pl", "microsoft", r"microsoft public license"),
    ("ms-rl", "microsoft", r"microsoft reciprocal license"),
    ("afl", "academic", r"academic free license"),
    ("osl", "open", r"open software license"),
    ("ncsa", "ncsa", r"ncsa open source license"),
    ("lppl", "latex", r"latex project public license"),
    ("upl", "universal", r"universal permissive license"),
    ("postgresql", "postgresql", r"postgresql license"),
    ("php", "php", r"php license"),
    ("x11", "x11", r"x11 license"),
    ("epl", "eclipse", r"eclipse public license(?: (?:version |v)?[12](?: 0)?)?"),
    ("eupl", "european", r"european union public licen[cs]e"),
    ("artistic", "artistic", r"artistic license(?: 2 0)?"),
    ("boost", "boost", r"boost software license"),
    ("zlib", "zlib", r"zlib(?: libpng)? license"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("cc0", "cc0", r"cc0(?: 1 0)?"),
    ("cc-by-nc-nd", "cc", r"cc by nc nd(?: [1-4] \d)?"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa(?: [1-4] \d)?"),
    ("cc-by-nc", "cc", r"cc by nc(?: [1-4] \d)?"),
    ("cc-by-nd", "cc", r"cc by nd(?: [1-4] \d)?"),
    ("cc-by-sa", "cc", r"cc by sa(?: [1-4] \d)?"),
    ("cc-by", "cc", r"cc by(?: [1-4] \d)?"),
    ("cc-by-nc", "creative", r"creative commons attribution non ?commercial"),
    ("cc-by-sa", "creative", r"creative commons attribution share ?alike"),
    ("cc-by", "creative", r"creative commons attribution"),
    ("ofl", "sil", r"sil open font license"),
    ("public-domain", "domain", r"public domain"),
    ("proprietary", "rights", r"all rights reserved"),
]
#: Names too short to tell by themselves; they count after the first phrases only.
SHORT = [
    ("mit-0", "mit", r"mit 0"),
    ("mit", "mit", r"mit"),
    ("mit", "expat", r"expat"),
    ("apache", "apache", r"apache"),
    ("bsd", "bsd", r"bsd"),
    ("isc", "isc", r"isc"),
    ("zlib", "zlib", r"zlib"),
    ("artistic", "artistic", r"artistic(?: [12] 0)?"),
    ("boost", "bsl", r"bsl 1 0"),
    ("boost", "boost", r"boost"),
    ("busl", "busl", r"busl 1 1"),
    ("sspl", "sspl", r"sspl(?: 1 0)?"),
    ("ofl", "ofl", r"ofl(?: 1 [01])?"),
    ("psf", "psf", r"psf(?: 2 0)?"),
    ("psf", "python", r"python 2 0"),
    ("ms-pl", "ms", r"ms pl"),
    ("ms-rl", "ms", r"ms rl"),
    ("afl", "afl", r"afl(?: [1-3] [0-2])?"),
    ("osl", "osl", r"osl(?: [1-3] [01])?"),
    ("ncsa", "ncsa", r"ncsa"),
    ("lppl", "lppl", r"lppl(?: 1 [0-3][ac]?)?"),
    ("upl", "upl", r"upl(?: 1 0)?"),
    ("postgresql", "postgresql", r"postgresql"),
    ("php", "php", r"php 3 01?"),
    ("x11", "x11", r"x11"),
]
#: Sentences that only the text of one license, or of one family, has.
SENTENCES = [
    ("mit", "permission", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("boost", "permission", r"permission is hereby granted free of charge to any person or organization "
                            r"obtaining a copy"),
    ("isc", "permission", r"permission to use copy modify and(?: or)? distribute this software for any "
                          r"purpose with or without fee is hereby granted"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms"
                              r"(?: with or without modification are permitted)?"),
    ("bsd-3", "endorse", r"may be used to endorse or promote products derived from this software"),
    ("bsd-4", "advertising", r"all advertising materials mentioning features or use of this software "
                             r"must display"),
    ("zlib", "authors", r"in no event will the authors be held liable for any damages arising from the "
                        r"use of this software"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "fuck", r"do what the fuck you want to(?: public license)?"),
    ("cc0", "waived", r"waived all copyright and related or neighboring rights"),
    ("proprietary", "unauthorized", r"unauthorized copying of this file via any medium is strictly prohibited"),
]
#: Rarer licenses by their full names, which tell without a phrase before them.
RARE = [
    ("aal", "attribution", r"attribution assurance license"),
    ("aladdin", "aladdin", r"aladdin free public license"),
    ("apl", "adaptive", r"adaptive public license"),
    ("apsl", "apple", r"apple public source license"),
    ("beerware", "beer", r"beer ?ware license"),
    ("bittorrent", "bittorrent", r"bittorrent open source license"),
    ("blueoak", "blue", r"blue oak model license"),
    ("cal", "cryptographic", r"cryptographic autonomy license"),
    ("catosl", "computer", r"computer associates trusted open source license"),
    ("cdla-permissive", "community", r"community data license agreement permissive"),
    ("cdla-sharing", "community", r"community data license agreement sharing"),
    ("cecill", "cecill", r"cecill(?: [bc])?(?: free software)? license"),
    ("cern-ohl", "cern", r"cern open hardware licen[cs]e"),
    ("clartistic", "clarified", r"clarified artistic license"),
    ("commons-clause", "commons", r"commons clause"),
    ("condor", "condor", r"condor public license"),
    ("cpal", "common", r"common public attribution license"),
    ("cpl", "common", r"common public license"),
    ("cua-opl", "cua", r"cua office public license"),
    ("curl", "curl", r"curl license"),
    ("ecl", "educational", r"educational community license"),
    ("efl", "eiffel", r"eiffel forum license"),
    ("elastic", "elastic", r"elastic license"),
    ("entessa", "entessa", r"entessa public license"),
    ("erlpl", "erlang", r"erlang public license"),
    ("eudatagrid", "eu", r"eu datagrid software license"),
    ("frameworx", "frameworx", r"frameworx open license"),
    ("fsfap", "gnu", r"gnu all permissive license"),
    ("ftl", "freetype", r"freetype(?: project)? license"),
    ("hippocratic", "hippocratic", r"hippocratic license"),
    ("ibm-pl", "ibm", r"ibm public license"),
    ("imagemagick", "imagemagick", r"imagemagick license"),
    ("info-zip", "info", r"info zip license"),
    ("intel", "intel", r"intel open source license"),
    ("ipa", "ipa", r"ipa font license"),
    ("jabber", "jabber", r"jabber open source license"),
    ("lal", "free", r"free art license"),
    ("libpng", "libpng", r"libpng license"),
    ("libtiff", "libtiff", r"libtiff license"),
    ("llama", "llama", r"llama(?: \d)? community license"),
    ("llgpl", "lisp", r"lisp lesser general public license"),
    ("lpl", "lucent", r"lucent public license"),
    ("miros", "miros", r"miros licen[cs]e"),
    ("motosoto", "motosoto", r"motosoto open source license"),
    ("mulan", "mulan", r"mulan permissive software license"),
    ("multics", "multics", r"multics license"),
    ("naumen", "naumen", r"naumen public license"),
    ("ngpl", "nethack", r"nethack general public license"),
    ("nokia", "nokia", r"nokia open source license"),
    ("npl", "netscape", r"netscape public license"),
    ("nposl", "non", r"non profit open software license"),
    ("oclc", "oclc", r"oclc research public license"),
    ("odc-by", "open", r"open data commons attribution license"),
    ("ogl", "open", r"open government licen[cs]e"),
    ("ogtsl", "open", r"open group test suite license"),
    ("oldap", "openldap", r"openldap public license"),
    ("openssl", "openssl", r"openssl license"),
    ("opl", "open", r"open publication license"),
    ("parity", "parity", r"parity public license"),
    ("pddl", "open", r"open data commons public domain dedication and license"),
    ("polyform-nc", "polyform", r"polyform noncommercial license"),
    ("polyform-sb", "polyform", r"polyform small business license"),
    ("prosperity", "prosperity", r"prosperity public license"),
    ("qpl", "q", r"q public license"),
    ("rail", "responsible", r"responsible ai license"),
    ("realnetworks", "realnetworks", r"realnetworks public source license"),
    ("ricoh", "ricoh", r"ricoh source code public license"),
    ("rpl", "reciprocal", r"reciprocal public license"),
    ("ruby", "ruby", r"ruby license"),
    ("sgi-b", "sgi", r"sgi free software license"),
    ("simpl", "simple", r"simple public license"),
    ("sissl", "sun", r"sun industry standards source license"),
    ("sleepycat", "sleepycat", r"sleepycat license"),
    ("spl", "sun", r"sun public license"),
    ("tcl", "tcl", r"tcl tk license"),
    ("ufl", "ubuntu", r"ubuntu font licen[cs]e"),
    ("unicode", "unicode", r"unicode license agreement"),
    ("vim", "vim", r"vim license"),
    ("vsl", "vovida", r"vovida software license"),
    ("w3c", "w3c", r"w3c software(?: notice and)? license"),
    ("watcom", "sybase", r"sybase open watcom public license"),
    ("zend", "zend", r"zend license"),
    ("zpl", "zope", r"zope public license"),
    # Sentences of license texts.
    ("apache-2", "compliance", r"you may not use this file except in compliance with the license"),
    ("beerware", "retain", r"as long as you retain this notice you can do whatever you want with this stuff"),
    ("hpnd", "documentation", r"distribute this software and its documentation for any purpose and without "
                              r"fee is hereby granted"),
    ("json", "evil", r"the software shall be used for good not evil"),
    ("ncsa", "disclaimers", r"redistributions of source code must retain the above copyright notice this list "
                            r"of conditions and the following disclaimers"),
    ("postgresql", "written", r"without a written agreement is hereby granted"),
    ("proprietary", "proprietary", r"proprietary and confidential"),
    ("proprietary", "reproduced", r"no part of this publication may be reproduced"),
    ("x11", "consortium", r"the name of the x consortium shall not be used in advertising"),
]
#: How a notice leads up to a license's name, and how sure that makes it.
PHRASES = [
    (r"(?:is |are )?(?:licen[cs]ed|released|distributed|available|published) under (?:the )?"
     r"(?:terms of (?:the )?)?", 1.0),
    (r"(?:spdx )?licen[cs]e identifier ", 1.0),
    (r"licen[cs]e (?:is )?(?:the )?", 0.8),
    (r"under (?:the )?(?:terms of (?:the )?)?", 0.95),
    (r"subject to (?:the )?(?:terms of (?:the )?)?", 0.9),
    (r"(?:see|read) (?:the )?", 0.8),
    (r"", 0.7),
]
#: So many of the phrases are clear enough for a short name.
CLEAR = 3
#: All rules: pattern, confidence, license, keyword, and the part of the pattern without
#: the phrase.
RULES = [(phrase + name, sure, license_, keyword, name)
         for k, (phrase, sure) in enumerate(PHRASES)
         for license_, keyword, name in LICENSES + (SHORT if k < CLEAR else [])]
RULES += [(sentence, 0.95, license_, keyword, sentence) for license_, keyword, sentence in SENTENCES + RARE]
#: Phrases that always count, whatever stands around them.
BASE = [("mit", "under the mit license"), ("apache-2", "apache license version 2"),
        ("cc-by-nc", "cc by nc")]

#: Named classes: the same characters as ranges take several times as long.
_WORD = r"[\p{Alnum}\P{ASCII}]+"
_BREAK = r"[\p{ASCII}&&\P{Alnum}]+"
#: A text without any of these has no notice.
_GATE = ["licen", "gpl", "apache", "wtfpl", "cc", "creative", "public", "rights", "clause",
         "hereby", "redistribution", "endorse", "advertising", "liable", "unencumbered", "fuck",
         "waived", "unauthorized", "attribution", "not evil", "proprietary", "whatever you want"]
#: Nor without any of these as a word.
_GATE_WORDS = r"(?<![a-z0-9])(?:0?bsd|mpl|epl|eupl|cddl|gfdl|odbl)(?![a-uw-z])"


def _plain(text: Column) -> Column:
    """Words in lower case (A-Z), each after one space, and a final space."""
    spaced = F.regexp_replace(F.concat(F.lit(" "), text, F.lit(" ")), _BREAK, " ")
    return F.translate(spaced, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


#: Notices in one list while those inside others are dropped.
_AT_ONCE = 64


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _places(plain: Column, pattern: Column) -> Column:
    """(start, end) in words of each match of a pattern of words."""
    pattern = F.concat(F.lit(" ((?:"), pattern, F.lit("))(?= )"))

    def placed(hits: Column) -> Column:
        # A sign that no word has marks the first word of each match.
        words = F.split(F.regexp_replace(plain, pattern, F.lit(" \x01$1")), " ")
        starts = F.filter(F.transform(words, lambda w, i: F.when(F.startswith(w, F.lit("\x01")), i - 1)),
                          lambda i: i.isNotNull())
        return F.zip_with(starts, hits, lambda i, h: F.struct(i.alias("start"), (i + _spaces(h)).alias("end")))
    none = F.array().cast("array<struct<start: int, end: int>>")
    return _let(F.regexp_extract_all(plain, pattern, F.lit(0)),
                lambda hits: F.when(F.size(hits) == 0, none).otherwise(placed(hits)))


def _phrase(plain: Column, license_: str, phrase: str) -> Column:
    return F.transform(_places(plain, F.lit(phrase)), lambda p: F.struct(
        p["start"].alias("start"), p["end"].alias("end"), F.lit(license_).alias("license"),
        F.lit(1.0).alias("confidence")))


def _notices(plain: Column) -> Column:
    """Notices by all rules: (start, -end, rank, license, confidence), sorted,
    without those inside another."""
    rules = defaultdict(list)
    for rank, (pattern, sure, license_, keyword, name) in enumerate(RULES):
        rules[keyword, name].append(F.struct(
            F.lit(rank).alias("rank"), F.lit(license_).alias("license"),
            F.lit(pattern).alias("pattern"), F.lit(sure).alias("sure")))
    # A name that the text doesn't have needs no search with each phrase before it.
    names = F.array(*(
        F.struct(F.lit(f" {keyword}").alias("keyword"), F.lit(f" (?:{name}) ").alias("name"),
                 F.array(*same).alias("rules"))
        for (keyword, name), same in rules.items()))
    tried = F.flatten(F.filter(
        names, lambda n: F.contains(plain, n["keyword"]) & F.rlike(plain, n["name"]))["rules"])
    found = F.array_sort(F.flatten(F.transform(tried, lambda r: F.transform(
        _places(plain, r["pattern"]), lambda p: F.struct(
            p["start"].alias("start"), (-p["end"]).alias("minus_end"), r["rank"].alias("rank"),
            r["license"].alias("license"), r["sure"].alias("sure"))))))
    return _let(found, _outermost)


def _outermost(found: Column) -> Column:
    """The notices that are in no other one.  In their order, a notice is inside an
    earlier one if that reaches as far.

    Each notice kept copies the list of those before it; so lists are made for a few
    notices at a time.
    """
    kind = "array<struct<start: int, end: int, license: string, confidence: double>>"

    def add(state: Column, n: Column) -> Column:
        return F.when(-n["minus_end"] <= state["end"], state).otherwise(F.struct(
            (-n["minus_end"]).alias("end"), F.concat(state["kept"], F.array(F.struct(
                n["start"].alias("start"), (-n["minus_end"]).alias("end"),
                n["license"].alias("license"), n["sure"].alias("confidence")))).alias("kept")))

    def add_some(state: Column, first: Column) -> Column:
        start = F.struct(state["end"].alias("end"), F.array().cast(kind).alias("kept"))
        return _let(F.aggregate(F.slice(found, first, F.lit(_AT_ONCE)), start, add), lambda new: F.struct(
            new["end"].alias("end"), F.concat(state["kept"], F.array(new["kept"])).alias("kept")))
    start = F.struct(F.lit(0).alias("end"), F.array().cast(f"array<{kind}>").alias("kept"))
    parts = F.sequence(F.lit(1), F.greatest(F.size(found), F.lit(1)), F.lit(_AT_ONCE))
    return F.aggregate(parts, start, add_some, lambda state: F.flatten(state["kept"]))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License notices in every text.

    Returns (id, n_words, base, notices), one row per document.  ``base`` holds
    the places of the phrases in ``BASE`` and ``notices`` those found by the
    rules, as (start, end, license, confidence) in words from 0, in order of
    their start.  Words are runs of digits, letters and non-ASCII characters.

    A null text counts as empty and has no notices; null and repeated ids are
    kept as they are.  An empty table gives an empty result; other columns are
    not read.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    base = F.sort_array(F.concat(*(_phrase(F.col("plain"), *b) for b in BASE)))
    counted = docs.select(F.col(id_col), F.regexp_count(text, F.lit(_WORD)).cast("long").alias("n_words"),
                          text.alias("text"), F.lower(text).alias("lower"))
    gate = reduce(or_, (F.contains("lower", F.lit(word)) for word in _GATE)) | F.col("lower").rlike(_GATE_WORDS)
    gated = counted.select(id_col, "n_words", F.when(gate, _plain(F.col("text"))).alias("plain"))
    none = F.array().cast("array<struct<start: int, end: int, license: string, confidence: double>>")
    return gated.select(id_col, "n_words",
                        F.when(F.col("plain").isNull(), none).otherwise(base).alias("base"),
                        F.when(F.col("plain").isNull(), none)
                        .otherwise(_notices(F.col("plain"))).alias("notices"))


def document_licenses(spark, root: str) -> DataFrame:
    """The licenses that each document of the corpus mentions."""
    found = scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(spans["license"])), ",")
    both = F.concat("base", "notices")
    starts = F.col("base")["start"]
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        labels(F.col("base")).alias("base_labels"), labels(both).alias("labels"),
        F.coalesce(F.array_max(both["confidence"]), F.lit(0.0)).alias("score"))
