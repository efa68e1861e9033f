"""Signature rules for licences and rights statements.

Each pattern is a regular expression over normalized text: lowercased, stripped of punctuation and
joined by single spaces, so "Apache-2.0" becomes `apache 2 0`. Patterns must match whole words. A
rule is only evaluated on texts that contain its keyword, so every match must include that keyword.
"""

from __future__ import annotations

from typing import NamedTuple

# Priorities, lowest to highest: a licence name alone, a name with a version or variant, a licence
# grant or excerpt from the licence text, and a statement that a licence does not apply.
NAME, VERSION, WORDING, DENIAL = 1, 2, 3, 4

# Confidence that a text contains licence terms, by detection priority.
CONFIDENCE = {NAME: 0.6, VERSION: 0.8, WORDING: 0.95, DENIAL: 0.0}


class Rule(NamedTuple):
    """A signature rule. A rule without a label only suppresses overlapping matches."""

    label: str | None
    priority: int
    keyword: str
    pattern: str


_LICENSE = "licen[cs]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_LICENSING_VERBS = "(?:licen[cs]ed|released|distributed|available|published)"
_LICENSED_UNDER = f"{_LICENSING_VERBS} under (?:the terms of )?(?:the )?"
_OR_LATER = f"(?:of the {_LICENSE} )?or (?:at your option )?(?:any )?later(?: version)?"
_FSF = "(?:as published by the free software foundation )?(?:either )?"
_GPL = f"general public {_LICENSE}"
_CC = "creative commons attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"

# Exact matches for the three most common licence names.
PLAIN_NAME_RULES = (
    Rule("mit", NAME, "license", "mit license"),
    Rule("apache", NAME, "apache", "apache license"),
    Rule("gpl", NAME, "general", "general public license"),
)

_PERMISSIVE_RULES = (
    Rule("mit", NAME, "licence", "mit licence"),
    Rule("mit", NAME, "licensed", "mit licensed"),
    Rule("mit", NAME, "expat", f"expat {_LICENSE}"),
    Rule("mit", VERSION, "spdx", "spdx license identifier mit(?! 0)"),
    Rule("mit", VERSION, "opensource", "opensource org licenses? mit"),
    Rule(
        "mit",
        WORDING,
        "under",
        f"{_LICENSED_UNDER}mit(?! 0| no attribution)(?: {_LICENSE})?",
    ),
    Rule(
        "mit",
        WORDING,
        "hereby",
        "permission is hereby granted free of charge to any person",
    ),
    Rule(
        "mit", WORDING, "substantial", "included in all copies or substantial portions"
    ),
    Rule("mit-0", VERSION, "attribution", "mit no attribution"),
    Rule("mit-0", VERSION, "0", "(?:identifier|under) mit 0"),
    Rule("x11", NAME, "x11", f"x11 {_LICENSE}"),
    Rule("x11", WORDING, "consortium", "name of the x consortium shall not be used"),
    Rule("apache", NAME, "apache", f"apache (?:licence|software {_LICENSE})"),
    Rule(
        "apache-1.0",
        VERSION,
        "apache",
        f"apache (?:software )?(?:{_LICENSE} )?{_VERSION_PREFIX}1 0",
    ),
    Rule(
        "apache-1.1",
        VERSION,
        "apache",
        f"apache (?:software )?(?:{_LICENSE} )?{_VERSION_PREFIX}1 1",
    ),
    Rule(
        "apache-1.1",
        WORDING,
        "apache",
        "includes software developed by the apache software",
    ),
    Rule(
        "apache-2.0",
        VERSION,
        "apache",
        f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    Rule(
        "apache-2.0",
        VERSION,
        "apache",
        f"apache {_VERSION_PREFIX}2(?: 0)? {_LICENSE}d?",
    ),
    Rule(
        "apache-2.0", VERSION, "apache", f"(?:identifier|under|{_LICENSE}) apache 2 0"
    ),
    Rule("apache-2.0", VERSION, "apache", "apache org licenses license 2 0"),
    Rule(
        "apache-2.0",
        WORDING,
        "asf",
        "licensed to the apache software foundation asf under",
    ),
    Rule("llvm-exception", VERSION, "llvm", "with llvm exceptions?"),
    Rule("bsd", NAME, "bsd", f"bsd (?:style )?{_LICENSE}d?"),
    Rule(
        "bsd",
        WORDING,
        "redistribution",
        "redistribution and use in source and binary forms",
    ),
    Rule("0bsd", VERSION, "0bsd", "0bsd"),
    Rule(
        "0bsd", VERSION, "zero", f"(?:bsd zero clause|zero clause bsd)(?: {_LICENSE})?"
    ),
    Rule("bsd-2-clause", VERSION, "bsd", "bsd (?:2|two) clause"),
    Rule(
        "bsd-2-clause",
        VERSION,
        "bsd",
        f"(?:(?:2|two) clause|simplified) bsd(?: {_LICENSE})?",
    ),
    Rule("bsd-2-clause", VERSION, "freebsd", f"freebsd {_LICENSE}"),
    Rule(
        "bsd-2-clause-patent", VERSION, "patent", "bsd (?:2 clause )?(?:plus )?patent"
    ),
    Rule("bsd-3-clause", VERSION, "bsd", "bsd (?:3|three) clause"),
    Rule("bsd-3-clause", VERSION, "bsd", f"(?:3|three) clause bsd(?: {_LICENSE})?"),
    Rule("bsd-3-clause", VERSION, "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    Rule(
        "bsd-3-clause",
        WORDING,
        "endorse",
        "may be used to endorse or promote products derived",
    ),
    Rule(
        "bsd-3-clause-clear",
        VERSION,
        "clear",
        f"bsd 3 clause clear|clear bsd {_LICENSE}",
    ),
    Rule(
        "bsd-4-clause", VERSION, "bsd", f"bsd (?:4|four) clause|original bsd {_LICENSE}"
    ),
    Rule(
        "bsd-4-clause",
        WORDING,
        "advertising",
        "all advertising materials mentioning features",
    ),
    Rule("isc", NAME, "isc", f"isc {_LICENSE}|identifier isc"),
    Rule(
        "isc",
        WORDING,
        "fee",
        "this software for any purpose with or without fee is hereby",
    ),
    Rule("zlib", NAME, "zlib", f"zlib (?:libpng )?{_LICENSE}|identifier zlib"),
    Rule(
        "zlib",
        WORDING,
        "misrepresented",
        "origin of this software must not be misrepresented",
    ),
    Rule("libpng", NAME, "libpng", f"libpng {_LICENSE}"),
    Rule(
        "bsl-1.0",
        VERSION,
        "boost",
        f"boost software {_LICENSE}(?: {_VERSION_PREFIX}1 0)?",
    ),
    Rule("bsl-1.0", VERSION, "bsl", "bsl 1 0"),
    Rule("bsl-1.0", VERSION, "boost", "boost org license 1 0"),
    Rule(
        "bsl-1.0",
        WORDING,
        "organization",
        "permission is hereby granted free of charge to any person or organization",
    ),
    Rule("ncsa", NAME, "ncsa", f"ncsa (?:open source )?{_LICENSE}"),
    Rule("postgresql", NAME, "postgresql", f"postgresql {_LICENSE}"),
    Rule("psf", NAME, "python", f"python software foundation {_LICENSE}"),
    Rule("psf", NAME, "psf", f"psf (?:{_LICENSE}|2 0)"),
    Rule("php", NAME, "php", f"php {_LICENSE}"),
    Rule(
        "php-3.01",
        VERSION,
        "php",
        f"php {_LICENSE} {_VERSION_PREFIX}3 01|3 01 of the php {_LICENSE}",
    ),
    Rule("ruby", NAME, "ruby", f"ruby (?:s )?{_LICENSE}"),
    Rule("perl", WORDING, "perl", "under the same terms as perl(?: 5)?(?: itself)?"),
    Rule("artistic", NAME, "artistic", f"(?:under the|perl) artistic {_LICENSE}"),
    Rule(
        "artistic-1.0",
        VERSION,
        "artistic",
        f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}1 0",
    ),
    Rule(
        "artistic-2.0",
        VERSION,
        "artistic",
        f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}2 0",
    ),
    Rule("openssl", NAME, "openssl", f"openssl {_LICENSE}"),
    Rule(
        "openssl",
        WORDING,
        "openssl",
        "includes software developed by the openssl project",
    ),
    Rule("openldap", NAME, "openldap", f"openldap public {_LICENSE}"),
    Rule("curl", NAME, "curl", f"curl {_LICENSE}|identifier curl"),
    Rule("icu", NAME, "icu", f"icu {_LICENSE}"),
    Rule(
        "unicode", NAME, "unicode", f"unicode (?:inc )?{_LICENSE}|unicode dfs 201[56]"
    ),
    Rule(
        "w3c",
        NAME,
        "w3c",
        f"w3c (?:software|document) (?:and document |notice and )?{_LICENSE}",
    ),
    Rule("zpl", NAME, "zope", f"zope public {_LICENSE}"),
    Rule("afl", NAME, "academic", f"academic free {_LICENSE}"),
    Rule(
        "afl-3.0",
        VERSION,
        "0",
        f"(?:afl|academic free {_LICENSE}) {_VERSION_PREFIX}3 0",
    ),
    Rule("ecl", NAME, "educational", f"educational community {_LICENSE}"),
    Rule("upl", NAME, "permissive", f"universal permissive {_LICENSE}"),
    Rule("blueoak", NAME, "oak", f"blue oak model {_LICENSE}"),
    Rule("mulan", NAME, "mulan", f"mulan (?:psl|permissive software {_LICENSE})"),
    Rule("ms-pl", NAME, "microsoft", f"microsoft public {_LICENSE}"),
    Rule("ms-pl", VERSION, "pl", "(?:identifier|under(?: the)?) ms pl"),
    Rule("ftl", NAME, "freetype", f"freetype (?:project )?{_LICENSE}"),
    Rule(
        "ijg",
        WORDING,
        "jpeg",
        "based in part on the work of the independent jpeg group",
    ),
    Rule("hpnd", NAME, "historical", "historical permission notice and disclaimer"),
    Rule("vim", NAME, "vim", f"vim {_LICENSE}"),
    Rule("json", WORDING, "evil", "software shall be used for good not evil"),
    Rule("beerware", NAME, "ware", f"beer ware {_LICENSE}"),
    Rule("beerware", WORDING, "beer", "you can buy me a beer in return"),
    Rule(
        "fsfap",
        WORDING,
        "royalty",
        "are permitted in any medium without royalty provided",
    ),
)

_COPYLEFT_RULES = (
    Rule("gpl", NAME, "licence", "general public licence"),
    Rule("gpl", NAME, "gpl", f"gnu gpl|gpl {_LICENSE}d?|under (?:the )?gpl"),
    Rule("gpl", NAME, "gnu", "gnu org (?:licenses|copyleft) gpl"),
    Rule("gpl", NAME, "publique", "licence publique g[éÉe]n[éÉe]rale"),
    Rule("gpl", NAME, "licencia", "licencia p[úÚu]blica general"),
    Rule("gpl", NAME, "lizenz", "allgemeinen? [öÖ]ffentlichen? (?:gnu )?lizenz"),
    Rule("gpl-1.0", VERSION, "1", f"(?:gpl|{_GPL}) {_FSF}{_VERSION_PREFIX}1(?: 0)?"),
    Rule("gpl-2.0", VERSION, "general", f"{_GPL} {_FSF}{_VERSION_PREFIX}2(?: 0)?"),
    Rule("gpl-2.0", VERSION, "gpl", f"gpl {_VERSION_PREFIX}2(?: 0)?(?: only)?"),
    Rule("gpl-2.0", VERSION, "gplv2", "gplv2"),
    Rule("gpl-2.0", VERSION, "gnu", f"version 2 of the gnu {_GPL}"),
    Rule(
        "gpl-2.0-or-later",
        VERSION,
        "later",
        f"(?:gpl ?|{_GPL} ){_FSF}{_VERSION_PREFIX}2 (?:0 )?{_OR_LATER}",
    ),
    Rule("gpl-3.0", VERSION, "general", f"{_GPL} {_FSF}{_VERSION_PREFIX}3(?: 0)?"),
    Rule("gpl-3.0", VERSION, "gpl", f"gpl {_VERSION_PREFIX}3(?: 0)?(?: only)?"),
    Rule("gpl-3.0", VERSION, "gplv3", "gplv3"),
    Rule("gpl-3.0", VERSION, "gnu", f"version 3 of the gnu {_GPL}"),
    Rule(
        "gpl-3.0-or-later",
        VERSION,
        "later",
        f"(?:gpl ?|{_GPL} ){_FSF}{_VERSION_PREFIX}3 (?:0 )?{_OR_LATER}",
    ),
    Rule("classpath-exception", VERSION, "classpath", "classpath exception"),
    Rule("gcc-exception", VERSION, "gcc", "gcc (?:runtime library )?exception"),
    Rule(
        "font-exception",
        WORDING,
        "font",
        "if you create a document which uses this font",
    ),
    Rule("lgpl", NAME, "general", f"(?:lesser|library) {_GPL}"),
    Rule("lgpl", NAME, "lgpl", "lgpl"),
    Rule(
        "lgpl-2.0",
        VERSION,
        "library",
        f"library {_GPL} {_FSF}{_VERSION_PREFIX}2(?: 0)?(?: {_OR_LATER})?",
    ),
    Rule("lgpl-2.0", VERSION, "lgpl", f"lgpl {_VERSION_PREFIX}2 0"),
    Rule(
        "lgpl-2.1", VERSION, "lesser", f"lesser {_GPL} {_FSF}{_VERSION_PREFIX}2(?: 1)?"
    ),
    Rule("lgpl-2.1", VERSION, "1", f"lgpl ?{_VERSION_PREFIX}2 1"),
    Rule(
        "lgpl-2.1-or-later",
        VERSION,
        "later",
        f"(?:lgpl|lesser {_GPL}) {_FSF}{_VERSION_PREFIX}2 1 {_OR_LATER}",
    ),
    Rule(
        "lgpl-3.0", VERSION, "lesser", f"lesser {_GPL} {_FSF}{_VERSION_PREFIX}3(?: 0)?"
    ),
    Rule("lgpl-3.0", VERSION, "lgpl", f"lgpl {_VERSION_PREFIX}3(?: 0)?"),
    Rule("lgpl-3.0", VERSION, "lgplv3", "lgplv3"),
    Rule(
        "lgpl-3.0-or-later",
        VERSION,
        "later",
        f"(?:lgpl|lesser {_GPL}) {_FSF}{_VERSION_PREFIX}3 (?:0 )?{_OR_LATER}",
    ),
    Rule("agpl", NAME, "affero", f"affero (?:gpl|{_GPL})"),
    Rule("agpl", NAME, "agpl", "agpl"),
    Rule(
        "agpl-3.0",
        VERSION,
        "affero",
        f"affero (?:gpl|{_GPL}) {_FSF}{_VERSION_PREFIX}3(?: 0)?",
    ),
    Rule("agpl-3.0", VERSION, "agpl", f"agpl {_VERSION_PREFIX}3(?: 0)?"),
    Rule("agpl-3.0", VERSION, "agplv3", "agplv3"),
    Rule(
        "agpl-3.0-or-later",
        VERSION,
        "later",
        f"(?:agpl|affero {_GPL}) {_FSF}{_VERSION_PREFIX}3 (?:0 )?{_OR_LATER}",
    ),
    Rule("mpl", NAME, "mozilla", f"mozilla public {_LICENSE}"),
    Rule(
        "mpl-1.1",
        VERSION,
        "1",
        f"(?:mpl|mozilla public {_LICENSE}) {_VERSION_PREFIX}1 1",
    ),
    Rule(
        "mpl-2.0",
        VERSION,
        "mozilla",
        f"mozilla public {_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    Rule("mpl-2.0", VERSION, "mpl", f"mpl {_VERSION_PREFIX}2 0"),
    Rule(
        "mpl-2.0",
        WORDING,
        "mpl",
        "if a copy of the mpl was not distributed with this file",
    ),
    Rule("npl", NAME, "netscape", f"netscape public {_LICENSE}"),
    Rule("epl", NAME, "eclipse", f"eclipse public {_LICENSE}"),
    Rule(
        "epl-1.0",
        VERSION,
        "0",
        f"(?:epl|eclipse public {_LICENSE}) {_VERSION_PREFIX}1 0",
    ),
    Rule("epl-1.0", VERSION, "epl", "eclipse org legal epl v10"),
    Rule(
        "epl-2.0",
        VERSION,
        "0",
        f"(?:epl|eclipse public {_LICENSE}) {_VERSION_PREFIX}2 0",
    ),
    Rule("edl", NAME, "eclipse", f"eclipse distribution {_LICENSE}"),
    Rule("cpl", NAME, "common", f"common public {_LICENSE}"),
    Rule("cpal", NAME, "attribution", f"common public attribution {_LICENSE}"),
    Rule("ipl", NAME, "ibm", f"ibm public {_LICENSE}"),
    Rule(
        "cddl", NAME, "distribution", f"common development and distribution {_LICENSE}"
    ),
    Rule("cddl-1.0", VERSION, "cddl", f"cddl {_VERSION_PREFIX}1 0"),
    Rule("cddl-1.1", VERSION, "cddl", f"cddl {_VERSION_PREFIX}1 1"),
    Rule("spl", NAME, "sun", f"sun public {_LICENSE}"),
    Rule("eupl", NAME, "european", f"european union public {_LICENSE}"),
    Rule("eupl", NAME, "eupl", "eupl"),
    Rule("eupl-1.1", VERSION, "eupl", f"eupl {_VERSION_PREFIX}1 1"),
    Rule("eupl-1.2", VERSION, "eupl", f"eupl {_VERSION_PREFIX}1 2"),
    Rule("cecill", NAME, "cecill", "cecill"),
    Rule("cecill-2.1", VERSION, "cecill", f"cecill {_VERSION_PREFIX}2 1"),
    Rule("cecill-b", VERSION, "cecill", "cecill b"),
    Rule("cecill-c", VERSION, "cecill", "cecill c"),
    Rule("osl", NAME, "open", f"open software {_LICENSE}"),
    Rule(
        "osl-3.0",
        VERSION,
        "0",
        f"(?:osl|open software {_LICENSE}) {_VERSION_PREFIX}3 0",
    ),
    Rule("ms-rl", NAME, "reciprocal", f"microsoft reciprocal {_LICENSE}"),
    Rule("rpl", NAME, "reciprocal", f"reciprocal public {_LICENSE}"),
    Rule("apsl", NAME, "apple", f"apple public source {_LICENSE}"),
    Rule("qpl", NAME, "q", f"q public {_LICENSE}"),
    Rule("sleepycat", NAME, "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    Rule("lppl", NAME, "latex", f"latex project public {_LICENSE}"),
    Rule("lppl-1.3", VERSION, "lppl", f"lppl {_VERSION_PREFIX}1 3[abc]?"),
    Rule("nasa", NAME, "nasa", "nasa open source agreement"),
    Rule("cern-ohl", NAME, "cern", f"cern (?:ohl|open hardware {_LICENSE})"),
)

_CONTENT_AND_DATA_RULES = (
    Rule("cc", NAME, "commons", "creative commons (?:licen[cs]ed?|lizenz)"),
    Rule("cc", NAME, "commons", "(?:licence|licencia) creative commons"),
    Rule(
        "cc-by",
        VERSION,
        "cc",
        "cc by [1-4] [05]|under (?:a |the )?cc by(?! nc| nd| sa)",
    ),
    Rule("cc-by", VERSION, "commons", _CC),
    Rule("cc-by", VERSION, "creativecommons", "creativecommons org licenses by"),
    Rule("cc-by", VERSION, "namensnennung", "creative commons namensnennung"),
    Rule(
        "cc-by",
        VERSION,
        "commons",
        "creative commons (?:atribuci[óÓo]n|reconocimiento)",
    ),
    Rule("cc-by-sa", VERSION, "cc", "cc by sa"),
    Rule("cc-by-sa", VERSION, "commons", f"{_CC} {_SA}"),
    Rule("cc-by-sa", VERSION, "creativecommons", "creativecommons org licenses by sa"),
    Rule(
        "cc-by-sa",
        VERSION,
        "weitergabe",
        "creative commons namensnennung weitergabe unter",
    ),
    Rule(
        "cc-by-sa", VERSION, "partage", f"{_CC} partage dans les m[êÊe]mes conditions"
    ),
    Rule(
        "cc-by-sa",
        VERSION,
        "commons",
        "creative commons atribuci[óÓo]n compartir ?igual",
    ),
    Rule("cc-by-nd", VERSION, "cc", "cc by nd"),
    Rule("cc-by-nd", VERSION, "commons", f"{_CC} {_ND}"),
    Rule("cc-by-nd", VERSION, "creativecommons", "creativecommons org licenses by nd"),
    Rule("cc-by-nc", VERSION, "cc", "cc by nc"),
    Rule("cc-by-nc", VERSION, "commons", f"{_CC} {_NC}"),
    Rule("cc-by-nc", VERSION, "creativecommons", "creativecommons org licenses by nc"),
    Rule(
        "cc-by-nc",
        VERSION,
        "namensnennung",
        "creative commons namensnennung nicht ?kommerziell",
    ),
    Rule("cc-by-nc", VERSION, "commerciale", f"{_CC} pas d[ ’]utilisation commerciale"),
    Rule("cc-by-nc-sa", VERSION, "cc", "cc by nc sa"),
    Rule("cc-by-nc-sa", VERSION, "commons", f"{_CC} {_NC} {_SA}"),
    Rule(
        "cc-by-nc-sa",
        VERSION,
        "creativecommons",
        "creativecommons org licenses by nc sa",
    ),
    Rule("cc-by-nc-nd", VERSION, "cc", "cc by nc nd"),
    Rule("cc-by-nc-nd", VERSION, "commons", f"{_CC} {_NC} {_ND}"),
    Rule(
        "cc-by-nc-nd",
        VERSION,
        "creativecommons",
        "creativecommons org licenses by nc nd",
    ),
    Rule("gfdl", NAME, "documentation", f"free documentation {_LICENSE}"),
    Rule("gfdl", NAME, "gfdl", "gfdl"),
    Rule(
        "gfdl", WORDING, "invariant", "with no invariant sections no front cover texts"
    ),
    Rule(
        "gfdl-1.2",
        VERSION,
        "2",
        f"(?:gfdl|free documentation {_LICENSE}) {_VERSION_PREFIX}1 2",
    ),
    Rule(
        "gfdl-1.3",
        VERSION,
        "3",
        f"(?:gfdl|free documentation {_LICENSE}) {_VERSION_PREFIX}1 3",
    ),
    Rule("opl", NAME, "publication", f"open publication {_LICENSE}"),
    Rule("free-art", NAME, "art", f"free art {_LICENSE}|licence art libre"),
    Rule("ofl", NAME, "font", f"open font {_LICENSE}"),
    Rule("ofl-1.1", VERSION, "1", f"(?:ofl|open font {_LICENSE}) {_VERSION_PREFIX}1 1"),
    Rule("odbl", NAME, "database", f"open database {_LICENSE}"),
    Rule("odbl", NAME, "odbl", "odbl"),
    Rule("odc-by", NAME, "commons", f"open data commons attribution {_LICENSE}"),
    Rule("odc-by", NAME, "odc", "odc by"),
    Rule("cdla", NAME, "community", f"community data {_LICENSE} agreement"),
    Rule(
        "cdla-permissive",
        VERSION,
        "permissive",
        "(?:cdla|data license agreement) permissive",
    ),
    Rule("cdla-sharing", VERSION, "sharing", "(?:cdla|data license agreement) sharing"),
    Rule("ogl", NAME, "government", f"open government {_LICENSE}"),
    Rule("ogl", WORDING, "sector", "contains public sector information licensed under"),
    Rule("etalab", NAME, "ouverte", "licence ouverte"),
    Rule("dl-de", NAME, "datenlizenz", "datenlizenz deutschland"),
    Rule("openrail", NAME, "openrail", "openrail(?: m)?"),
    Rule("openrail", NAME, "responsible", f"responsible ai {_LICENSE}"),
)

_PUBLIC_DOMAIN_RULES = (
    Rule(
        "cc0",
        VERSION,
        "cc0",
        "cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?",
    ),
    Rule("cc0", VERSION, "zero", "creative commons zero"),
    Rule("cc0", VERSION, "publicdomain", "creativecommons org publicdomain zero"),
    Rule(
        "cc0",
        WORDING,
        "waived",
        "waived all copyright and related or neighbou?ring rights",
    ),
    Rule(
        "pddl", VERSION, "dedication", f"public domain dedication (?:and )?{_LICENSE}"
    ),
    Rule("unlicense", NAME, "unlicense", "(?:the|identifier) unlicense|unlicense org"),
    Rule(
        "unlicense",
        WORDING,
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    Rule("wtfpl", NAME, "wtfpl", "wtfpl"),
    Rule("public-domain", NAME, "domain", "public domain (?:mark|dedication)"),
    Rule(
        "public-domain",
        VERSION,
        "publicdomain",
        "creativecommons org publicdomain mark",
    ),
    Rule(
        "public-domain",
        WORDING,
        "domain",
        "(?:released|placed) in(?:to)? the public domain",
    ),
    Rule(
        "public-domain",
        WORDING,
        "domain",
        "this (?:work|file|code) is in the public domain",
    ),
    Rule(
        "public-domain",
        WORDING,
        "disclaims",
        "author disclaims copyright to this source code",
    ),
    Rule("public-domain", WORDING, "gemeinfrei", "(?:werk|datei|text) ist gemeinfrei"),
    Rule("public-domain", WORDING, "domaine", "est dans le domaine public"),
    Rule(
        "public-domain",
        WORDING,
        "dominio",
        "(?:es de|est[áÁa] en el) dominio p[úÚu]blico",
    ),
)

_RESTRICTED_RULES = (
    Rule("busl", NAME, "business", f"business source {_LICENSE}"),
    Rule("busl", VERSION, "busl", "busl 1 1"),
    Rule("sspl", NAME, "server", f"server side public {_LICENSE}"),
    Rule("sspl", VERSION, "sspl", f"sspl {_VERSION_PREFIX}1(?: 0)?"),
    Rule("elastic", NAME, "elastic", f"elastic {_LICENSE}"),
    Rule("fsl", NAME, "functional", f"functional source {_LICENSE}"),
    Rule("commons-clause", NAME, "clause", "commons clause"),
    Rule(
        "polyform",
        NAME,
        "polyform",
        "polyform (?:noncommercial|shield|strict|small business)",
    ),
    Rule("hippocratic", NAME, "hippocratic", f"hippocratic {_LICENSE}"),
    Rule("eula", NAME, "agreement", f"end user {_LICENSE} agreement"),
    Rule("eula", NAME, "eula", "(?:this|the) eula"),
    Rule("all-rights-reserved", NAME, "reserved", "all rights reserved"),
    Rule("all-rights-reserved", NAME, "vorbehalten", "alle rechte vorbehalten"),
    Rule("all-rights-reserved", NAME, "droits", "tous droits r[éÉe]serv[éÉe]s"),
    Rule("all-rights-reserved", NAME, "derechos", "todos los derechos reservados"),
    Rule("all-rights-reserved", NAME, "diritti", "tutti i diritti (?:sono )?riservati"),
    Rule("all-rights-reserved", NAME, "direitos", "todos os direitos reservados"),
    Rule("all-rights-reserved", NAME, "rechten", "alle rechten voorbehouden"),
    Rule("proprietary", WORDING, "proprietary", "proprietary and confidential"),
    Rule(
        "proprietary",
        WORDING,
        "proprietary",
        "confidential and proprietary information",
    ),
    Rule(
        "proprietary",
        WORDING,
        "copying",
        "unauthori[sz]ed copying of this (?:file|software)",
    ),
    Rule(
        "proprietary", WORDING, "reproduced", "no part of this [a-z]+ may be reproduced"
    ),
    Rule(
        "proprietary", WORDING, "rewritten", "may not be published broadcast rewritten"
    ),
    Rule(
        "non-commercial",
        WORDING,
        "only",
        f"for (?:personal )?{_NC} (?:use|purposes) only",
    ),
    Rule(
        "non-commercial",
        WORDING,
        "commercial",
        "commercial use is (?:prohibited|not permitted)",
    ),
    Rule(
        "research-only",
        WORDING,
        "research",
        "for (?:academic )?research (?:use|purposes) only",
    ),
    Rule("no-training", WORDING, "train", "(?:may|must) not be used to train"),
    Rule(
        "no-training",
        WORDING,
        "mining",
        "text and data mining is (?:prohibited|reserved)",
    ),
)

_DENIAL_RULES = (
    Rule(None, DENIAL, "not", f"not {_LICENSED_UNDER}(?:gnu )?[^ ]+"),
    Rule(None, DENIAL, "longer", f"no longer {_LICENSED_UNDER}(?:gnu )?[^ ]+"),
    Rule(
        None,
        DENIAL,
        "incompatible",
        "incompatible with the (?:gnu )?(?:gpl|general|apache|mit)",
    ),
)

# If two rules of equal priority match the same span, the earlier rule takes precedence.
RULES = (
    *PLAIN_NAME_RULES,
    *_PERMISSIVE_RULES,
    *_COPYLEFT_RULES,
    *_CONTENT_AND_DATA_RULES,
    *_PUBLIC_DOMAIN_RULES,
    *_RESTRICTED_RULES,
    *_DENIAL_RULES,
)
