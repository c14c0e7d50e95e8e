"""Detection rules for licenses and restrictive notices.

Patterns are matched against normalized text: lowercase words joined by single spaces, so "GPL-3.0"
becomes "gpl 3 0". A match must begin and end at word boundaries. A rule's keyword is a whole word
that every match contains, and acts as a prefilter: the rule runs only on texts that contain it.
"""

from dataclasses import dataclass

# Literal phrases that are always counted and labelled, even where other rules match the same span.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

LICENSE = "licen[sc]e"
VERSION_PREFIX = "(?:version |v ?)?"
GPL = f"(?:gnu )?general public {LICENSE}"
BY_FSF = "as published by the free software foundation (?:either )?version"
CC = "creative commons attribution"
CC_VERSION = "(?: [1-4] [05])?"
CC_URL = "creativecommons org licenses"
NC = "non ?commercial"
SA = "share ?alike"
ND = "no ?deriv(?:s|atives|ative works)"
SPDX = "spdx license identifier"
VERSION_SCOPE = "(?: only| or later)?"

# Each entry is (label, keyword, pattern).
SPDX_IDENTIFIERS = (
    ("0bsd", "spdx", f"{SPDX} 0bsd"),
    ("afl-3.0", "spdx", f"{SPDX} afl 3 0"),
    ("agpl-3.0", "spdx", f"{SPDX} agpl 3 0{VERSION_SCOPE}"),
    ("apache-1.1", "spdx", f"{SPDX} apache 1 1"),
    ("apache-2.0", "spdx", f"{SPDX} apache 2 0(?: with llvm exception)?"),
    ("artistic-2.0", "spdx", f"{SPDX} artistic 2 0"),
    ("bsd-2-clause", "spdx", f"{SPDX} bsd 2 clause(?: patent| freebsd)?"),
    ("bsd-3-clause", "spdx", f"{SPDX} bsd 3 clause(?: clear)?"),
    ("bsd-4-clause", "spdx", f"{SPDX} bsd 4 clause"),
    ("bsl-1.0", "spdx", f"{SPDX} bsl 1 0"),
    ("busl-1.1", "spdx", f"{SPDX} busl 1 1"),
    ("cc-by", "spdx", f"{SPDX} cc by [1-4] [05]"),
    ("cc-by-nc", "spdx", f"{SPDX} cc by nc [1-4] [05]"),
    ("cc-by-sa", "spdx", f"{SPDX} cc by sa [1-4] [05]"),
    ("cc0", "spdx", f"{SPDX} cc0 1 0"),
    ("cddl", "spdx", f"{SPDX} cddl 1 [01]"),
    ("epl-1.0", "spdx", f"{SPDX} epl 1 0"),
    ("epl-2.0", "spdx", f"{SPDX} epl 2 0"),
    ("eupl", "spdx", f"{SPDX} eupl 1 [012]"),
    ("gfdl", "spdx", f"{SPDX} gfdl 1 [123]{VERSION_SCOPE}"),
    ("gpl-2.0", "spdx", f"{SPDX} gpl 2 0{VERSION_SCOPE}"),
    ("gpl-3.0", "spdx", f"{SPDX} gpl 3 0{VERSION_SCOPE}"),
    ("isc", "spdx", f"{SPDX} isc"),
    ("lgpl-2.1", "spdx", f"{SPDX} lgpl 2 1{VERSION_SCOPE}"),
    ("lgpl-3.0", "spdx", f"{SPDX} lgpl 3 0{VERSION_SCOPE}"),
    ("mit", "spdx", f"{SPDX} mit"),
    ("mit-0", "spdx", f"{SPDX} mit 0"),
    ("mpl-2.0", "spdx", f"{SPDX} mpl 2 0"),
    ("ms-pl", "spdx", f"{SPDX} ms pl"),
    ("odbl", "spdx", f"{SPDX} odbl 1 0"),
    ("ofl", "spdx", f"{SPDX} ofl 1 [01]"),
    ("postgresql", "spdx", f"{SPDX} postgresql"),
    ("unlicense", "spdx", f"{SPDX} unlicense"),
    ("zlib", "spdx", f"{SPDX} zlib"),
)

LICENSE_PHRASES = (
    (
        "0bsd",
        "fee",
        "for any purpose with or without fee is hereby granted the software is",
    ),
    ("agpl-3.0", "affero", f"gnu affero {GPL} {BY_FSF} 3"),
    (
        "agpl-3.0",
        "remotely",
        "offer all users interacting with it remotely through a computer",
    ),
    (
        "apache-1.1",
        "apache",
        "includes software developed by the apache software foundation",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "artistic",
        "semblance",
        "copyright holder maintains some semblance of artistic control",
    ),
    ("beerware", "beer", "think this stuff is worth it you can buy me a beer"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    (
        "bsd",
        "retain",
        "redistributions of source code must retain the (?:above )?copyright",
    ),
    (
        "bsd-3-clause",
        "endorse",
        r"neither the names? of (?:\S+ ){1,20}be used to endorse",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this",
    ),
    (
        "bsl-1.0",
        "organization",
        "free of charge to any person or organization obtaining a copy",
    ),
    (
        "cc0",
        "waived",
        "ha(?:s|ve) waived all copyright and related or neighbou?ring rights",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    ("gpl-2.0", "foundation", f"{GPL} {BY_FSF} 2"),
    ("gpl-3.0", "foundation", f"{GPL} {BY_FSF} 3"),
    (
        "isc",
        "fee",
        "for any purpose with or without fee is hereby granted provided that",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("lgpl-2.0", "library", f"gnu library {GPL} {BY_FSF} 2"),
    ("lgpl-2.1", "lesser", f"gnu lesser {GPL} {BY_FSF} 2 1"),
    ("lgpl-3.0", "lesser", f"gnu lesser {GPL} {BY_FSF} 3"),
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "portions",
        "shall be included in all copies or substantial portions of the software",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("ofl", "font", "neither the font software nor any of its individual components"),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    (
        "postgresql",
        "agreement",
        "for any purpose without fee and without a written agreement",
    ),
    ("public-domain", "blessing", "in place of a legal notice here is a blessing"),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
)

LICENSE_URLS = (
    ("agpl-3.0", "agpl", "gnu org licenses agpl(?: 3 0)?"),
    ("apache-1.1", "apache", "apache org licenses license 1 1"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("apache-2.0", "opensource", "opensource org licenses? apache 2 0"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("bsl-1.0", "boost", "boost org license 1 0 txt"),
    ("cc-by", "creativecommons", f"{CC_URL} by{CC_VERSION}"),
    ("cc-by-nc", "creativecommons", f"{CC_URL} by nc{CC_VERSION}"),
    ("cc-by-nc-nd", "creativecommons", f"{CC_URL} by (?:nc nd|nd nc){CC_VERSION}"),
    ("cc-by-nc-sa", "creativecommons", f"{CC_URL} by nc sa{CC_VERSION}"),
    ("cc-by-nd", "creativecommons", f"{CC_URL} by nd{CC_VERSION}"),
    ("cc-by-sa", "creativecommons", f"{CC_URL} by sa{CC_VERSION}"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("gfdl", "fdl", "gnu org (?:licenses|copyleft) fdl"),
    ("gpl", "gpl", "gnu org (?:licenses|copyleft) gpl"),
    ("gpl-2.0", "gpl", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gpl", "gnu org licenses gpl 3 0"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("lgpl", "lgpl", "gnu org licenses lgpl"),
    ("lgpl-2.1", "lgpl", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "lgpl", "gnu org licenses lgpl 3 0"),
    ("lppl", "lppl", "latex project org lppl"),
    ("mit", "opensource", "opensource org licenses? mit(?: license)?"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("ofl", "ofl", "scripts sil org ofl"),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("unlicense", "unlicense", "unlicense org"),
)

EXACT_NAMES = (
    ("0bsd", "clause", "(?:zero|0) clause bsd|bsd (?:zero|0) clause"),
    (
        "afl-3.0",
        "academic",
        f"academic free {LICENSE} (?:afl )?{VERSION_PREFIX}3(?: 0)?",
    ),
    ("agpl-3.0", "affero", f"(?:gnu )?affero {GPL} (?:agpl )?{VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0", "agpl", f"(?:gnu )?agpl {VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0", "agplv3", "(?:gnu )?agplv3"),
    ("apache-1.1", "apache", f"apache (?:software )?{LICENSE} {VERSION_PREFIX}1 1"),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software |public )?{LICENSE} {VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-2.0", "apache", f"apache {VERSION_PREFIX}2(?: 0)? {LICENSE}d?"),
    ("artistic-2.0", "artistic", f"artistic {LICENSE} {VERSION_PREFIX}2(?: 0)?"),
    ("blueoak-1.0", "oak", f"blue oak model {LICENSE}"),
    ("bsd-2-clause", "clause", "(?:two|2) clause bsd|bsd (?:two|2) clause"),
    ("bsd-2-clause", "simplified", f"simplified bsd {LICENSE}"),
    ("bsd-2-clause", "freebsd", f"freebsd {LICENSE}"),
    ("bsd-3-clause", "clause", "(?:three|3) clause bsd|bsd (?:three|3) clause"),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {LICENSE}"),
    ("bsd-4-clause", "clause", "(?:four|4) clause bsd|bsd (?:four|4) clause"),
    ("bsd-4-clause", "bsd", f"(?:original|old) bsd {LICENSE}"),
    ("bsl-1.0", "boost", f"boost software {LICENSE}(?: {VERSION_PREFIX}1 0)?"),
    ("busl-1.1", "business", f"business source {LICENSE}(?: {VERSION_PREFIX}1 1)?"),
    ("cc-by", "cc", "cc by [1-4] [05]"),
    ("cc-by", "attribution", f"{CC}{CC_VERSION}"),
    ("cc-by", "namensnennung", f"creative commons namensnennung{CC_VERSION}"),
    (
        "cc-by",
        "commons",
        f"creative commons (?:atribución|reconocimiento|paternité){CC_VERSION}",
    ),
    ("cc-by-nc", "nc", f"cc by nc{CC_VERSION}"),
    ("cc-by-nc", "attribution", f"{CC} {NC}{CC_VERSION}"),
    ("cc-by-nc", "namensnennung", "creative commons namensnennung nicht ?kommerziell"),
    ("cc-by-nc", "commerciale", f"{CC} pas d.utilisation commerciale"),
    (
        "cc-by-nc",
        "commons",
        "creative commons (?:atribución|reconocimiento) no ?comercial",
    ),
    ("cc-by-nc-nd", "cc", f"cc by (?:nc nd|nd nc){CC_VERSION}"),
    ("cc-by-nc-nd", "attribution", f"{CC} {NC} {ND}{CC_VERSION}"),
    ("cc-by-nc-sa", "cc", f"cc by (?:nc sa|sa nc){CC_VERSION}"),
    ("cc-by-nc-sa", "attribution", f"{CC} {NC} {SA}{CC_VERSION}"),
    ("cc-by-nd", "cc", f"cc by nd{CC_VERSION}"),
    ("cc-by-nd", "attribution", f"{CC} {ND}{CC_VERSION}"),
    ("cc-by-sa", "cc", f"cc by sa{CC_VERSION}"),
    ("cc-by-sa", "attribution", f"{CC} {SA}{CC_VERSION}"),
    (
        "cc-by-sa",
        "gleichen",
        "creative commons namensnennung weitergabe unter gleichen",
    ),
    ("cc-by-sa", "partage", f"{CC} partage dans les mêmes conditions"),
    (
        "cc-by-sa",
        "commons",
        "creative commons (?:atribución|reconocimiento) compartir ?igual",
    ),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?"),
    ("cc0", "zero", "(?:creative commons|cc) zero"),
    (
        "cdla-permissive",
        "permissive",
        f"(?:community data {LICENSE} agreement|cdla) permissive",
    ),
    ("cdla-sharing", "sharing", f"(?:community data {LICENSE} agreement|cdla) sharing"),
    (
        "ecl-2.0",
        "educational",
        f"educational community {LICENSE} {VERSION_PREFIX}2(?: 0)?",
    ),
    ("elastic-2.0", "elastic", f"elastic {LICENSE} {VERSION_PREFIX}2(?: 0)?"),
    (
        "epl-1.0",
        "eclipse",
        f"eclipse public {LICENSE} (?:epl )?{VERSION_PREFIX}1(?: 0)?",
    ),
    (
        "epl-2.0",
        "eclipse",
        f"eclipse public {LICENSE} (?:epl )?{VERSION_PREFIX}2(?: 0)?",
    ),
    ("gpl-1.0", "general", f"{GPL} (?:gpl )?{VERSION_PREFIX}1(?: 0)?"),
    ("gpl-2.0", "general", f"{GPL} (?:gpl )?{VERSION_PREFIX}2(?: 0)?"),
    ("gpl-2.0", "general", f"version 2 of the {GPL}"),
    ("gpl-2.0", "gpl", f"(?:gnu )?gpl {VERSION_PREFIX}2(?: 0)?"),
    ("gpl-2.0", "gplv2", "(?:gnu )?gplv2"),
    ("gpl-3.0", "general", f"{GPL} (?:gpl )?{VERSION_PREFIX}3(?: 0)?"),
    ("gpl-3.0", "general", f"version 3 of the {GPL}"),
    ("gpl-3.0", "gpl", f"(?:gnu )?gpl {VERSION_PREFIX}3(?: 0)?"),
    ("gpl-3.0", "gplv3", "(?:gnu )?gplv3"),
    ("lgpl-2.0", "library", f"(?:gnu )?library {GPL}(?: {VERSION_PREFIX}2(?: 0)?)?"),
    ("lgpl-2.1", "lesser", f"(?:gnu )?lesser {GPL} (?:lgpl )?{VERSION_PREFIX}2 1"),
    ("lgpl-2.1", "lgpl", f"(?:gnu )?lgpl {VERSION_PREFIX}2 1"),
    ("lgpl-2.1", "lgplv2", "(?:gnu )?lgplv2 1"),
    ("lgpl-3.0", "lesser", f"(?:gnu )?lesser {GPL} (?:lgpl )?{VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-3.0", "lgpl", f"(?:gnu )?lgpl {VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-3.0", "lgplv3", "(?:gnu )?lgplv3"),
    ("mit-0", "attribution", f"mit no attribution(?: {LICENSE})?"),
    ("mpl-1.1", "mozilla", f"mozilla public {LICENSE} (?:mpl )?{VERSION_PREFIX}1 1"),
    (
        "mpl-2.0",
        "mozilla",
        f"mozilla public {LICENSE} (?:mpl )?{VERSION_PREFIX}2(?: 0)?",
    ),
    ("mpl-2.0", "mpl", f"mpl {VERSION_PREFIX}2 0"),
    ("ms-pl", "microsoft", f"microsoft (?:public|permissive) {LICENSE}"),
    ("ms-rl", "reciprocal", f"microsoft reciprocal {LICENSE}"),
    (
        "mulan-2.0",
        "mulan",
        f"mulan (?:permissive software {LICENSE}|psl) {VERSION_PREFIX}2",
    ),
    (
        "osl-3.0",
        "software",
        f"open software {LICENSE} (?:osl )?{VERSION_PREFIX}3(?: 0)?",
    ),
    ("polyform-noncommercial", "polyform", f"polyform {NC}(?: {LICENSE})?"),
    ("upl-1.0", "permissive", f"universal permissive {LICENSE}"),
)

FAMILY_NAMES = (
    ("afl", "academic", f"academic free {LICENSE}"),
    ("agpl", "affero", f"(?:gnu )?affero (?:{GPL}|gpl)"),
    ("agpl", "agpl", f"gnu agpl|agpl {LICENSE}d?|under (?:the )?agpl"),
    ("apache", "apache", f"apache (?:software |public )?{LICENSE}"),
    (
        "artistic",
        "perl",
        f"perl artistic {LICENSE}|under the same terms as perl itself",
    ),
    ("beerware", "beerware", f"beerware {LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style |like )?{LICENSE}d?"),
    ("cddl", "distribution", f"common development and distribution {LICENSE}"),
    ("cecill", "cecill", f"cecill(?: [bc])? {LICENSE}|{LICENSE} cecill"),
    ("cpl", "common", f"common public {LICENSE}"),
    (
        "creative-commons",
        "commons",
        f"creative commons (?:public )?(?:{LICENSE}|lizenz)",
    ),
    ("creative-commons", "commons", "(?:licence|licencia) creative commons"),
    ("epl", "eclipse", f"eclipse public {LICENSE}"),
    ("eupl", "european", f"european union public {LICENSE}"),
    ("eupl", "eupl", f"eupl {VERSION_PREFIX}1 [012]|under the eupl"),
    ("gfdl", "documentation", f"(?:gnu )?free documentation {LICENSE}"),
    ("gfdl", "gfdl", f"gfdl {VERSION_PREFIX}1 [123]|under (?:the )?gfdl"),
    ("gpl", "general", GPL),
    ("gpl", "gpl", f"gnu gpl|gpl {LICENSE}d?|under (?:the )?gpl"),
    (
        "gpl",
        "gnu",
        "(?:licence publique générale|licencia pública general(?: de)?) gnu",
    ),
    ("isc", "isc", f"isc {LICENSE}d?"),
    ("lgpl", "lesser", f"(?:gnu )?lesser (?:{GPL}|gpl)"),
    ("lgpl", "lgpl", f"gnu lgpl|lgpl {LICENSE}d?|under (?:the )?lgpl"),
    ("lppl", "latex", f"latex project public {LICENSE}"),
    ("mit", "mit", f"mit (?:style |x11 )?{LICENSE}d?"),
    ("mit", "under", "(?:licensed|released|distributed) under (?:the )?mit"),
    ("mit", "expat", f"expat {LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {LICENSE}"),
    ("odbl", "database", f"open database {LICENSE}"),
    ("odc-by", "attribution", f"open data commons attribution {LICENSE}"),
    ("ofl", "font", f"(?:sil )?open font {LICENSE}"),
    ("ogl", "government", f"open government {LICENSE}"),
    ("openrail", "openrail", f"openrail(?: [dms])? {LICENSE}|creativeml openrail"),
    ("openssl", "openssl", f"openssl {LICENSE}"),
    ("pddl", "dedication", f"public domain dedication and {LICENSE}"),
    ("php", "php", f"the php {LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {LICENSE}"),
    ("psf", "python", f"python software foundation {LICENSE}"),
    ("sspl", "server", f"server side public {LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document|software and document) (?:notice and )?{LICENSE}",
    ),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("zlib", "zlib", f"zlib (?:libpng )?{LICENSE}"),
    ("zpl", "zope", f"zope public {LICENSE}"),
)

NOTICES = (
    ("all-rights-reserved", "reserved", "all rights (?:are )?reserved"),
    (
        "all-rights-reserved",
        "vorbehalten",
        "alle rechte (?:sind |bleiben )?vorbehalten",
    ),
    ("all-rights-reserved", "droits", "tous (?:les )?droits r[ée]serv[ée]s"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("confidential", "confidential", "proprietary (?:and )?confidential"),
    ("confidential", "confidential", "confidential (?:and )?proprietary"),
    ("confidential", "internal", "for internal use only"),
    ("eula", "agreement", f"end user {LICENSE} agreement"),
    (
        "no-ai-training",
        "train",
        "not be used to train (?:any )?(?:ai|artificial|machine)",
    ),
    ("no-ai-training", "mining", "including (?:those|rights) for text and data mining"),
    (
        "no-redistribution",
        "reproduced",
        r"no part of this (?:\S+ ){1,3}may be reproduced",
    ),
    ("no-redistribution", "redistributed", r"may not be (?:\S+ ){0,5}redistributed"),
    (
        "no-redistribution",
        "prohibited",
        r"unauthori[sz]ed copying (?:\S+ ){0,9}prohibited",
    ),
    (
        "no-redistribution",
        "reproduced",
        r"not be reproduced (?:\S+ ){0,9}written permission",
    ),
    (
        "non-commercial",
        "only",
        f"for (?:personal (?:and )?)?{NC} (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "commercial",
        "not (?:be used )?for commercial (?:use|purposes)",
    ),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    ("public-domain", "domain", r"this \S+ is in the public domain"),
    ("public-domain", "gemeinfrei", "(?:ist|sind) gemeinfrei"),
    ("public-domain", "domaine", "(?:est|placée?) dans le domaine public"),
    ("public-domain", "dominio", "(?:es de|está en el) dominio público"),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
)


@dataclass(frozen=True)
class Rule:
    """A license detection rule. `confidence` ranges from 0 to 1 and also sets its priority."""

    label: str
    keyword: str
    pattern: str
    confidence: float


RULES = tuple(
    Rule(*entry, confidence)
    for entries, confidence in (
        (SPDX_IDENTIFIERS, 1.0),
        (LICENSE_PHRASES, 0.95),
        (LICENSE_URLS, 0.9),
        (EXACT_NAMES, 0.85),
        (FAMILY_NAMES, 0.7),
        (NOTICES, 0.6),
    )
    for entry in entries
)
