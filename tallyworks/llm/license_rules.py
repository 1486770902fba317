"""License detection rules, in order of precedence.

Each rule is a regular expression matched against normalized text: lowercased, stripped of ASCII
punctuation and joined by single spaces, so "GPL-3.0+" becomes ``gpl 3 0``. A rule only runs on
texts that contain its keyword, so every match must contain that keyword.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import IntEnum


class Priority(IntEnum):
    """Confidence of a rule category, in percent. The higher value wins when detections overlap."""

    HINT = 30
    FAMILY = 60
    NOTICE = 70
    NAME = 90
    WORDING = 95
    ADDRESS = 100


@dataclass(frozen=True)
class LicenseRule:
    """Detects ``label`` where ``pattern`` matches whole words in a text containing ``keyword``."""

    label: str
    keyword: str
    pattern: str
    priority: int


def _rules(priority: Priority, *specs: tuple[str, str, str]) -> tuple[LicenseRule, ...]:
    return tuple(LicenseRule(*spec, priority) for spec in specs)


_LICENSE_PATTERN = "licen[cs]e"
_VERSION_PREFIX_PATTERN = "(?:version |ver |v ?)?"
_EITHER_VERSION_PATTERN = "(?:[^ ]+ ){,8}either version"
_CC = "(?:cc by|creative commons attribution)"
_NC = "non ?commercial"
_ND = "no ?deriv(?:s|atives|ative works)"
_SA = "share ?alike"

# Baseline literal phrases that every scan reports, even when a more specific rule also matches.
BASE_RULES = _rules(
    Priority.FAMILY,
    ("cc-by", "cc by", "cc by"),
    ("gpl", "general public license", "general public license"),
    ("reserved", "all rights reserved", "all rights reserved"),
)

# URLs of published license texts.
_URL_RULES = _rules(
    Priority.ADDRESS,
    ("apache-2.0", "apache org", "apache org licenses license 2 0"),
    ("agpl", "gnu org", "gnu org licenses agpl"),
    ("lgpl", "gnu org", "gnu org (?:licenses (?:old licenses )?lgpl|copyleft lesser)"),
    ("gpl", "gnu org", "gnu org (?:licenses (?:old licenses )?|copyleft )gpl"),
    ("gfdl", "gnu org", "gnu org (?:licenses|copyleft) fdl"),
    (
        "cc-by-nc-nd",
        "creativecommons",
        "creativecommons org licenses by (?:nc nd|nd nc)",
    ),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("mit", "opensource org", "opensource org licenses? mit"),
    ("isc", "opensource org", "opensource org licenses? isc"),
    ("bsd-2-clause", "opensource org", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource org", "opensource org licenses? bsd 3 clause"),
    ("mpl-2.0", "mozilla org", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "eclipse org", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse org", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1.0", "boost org", "boost org license 1 0"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("ofl", "sil org", "scripts sil org ofl"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
)

# Distinctive phrases from the license texts.
_LICENSE_TEXT_RULES = _rules(
    Priority.WORDING,
    (
        "mit",
        "free of charge",
        "permission is hereby granted free of charge to any person(?! or)",
    ),
    (
        "mit",
        "permission notice",
        "this permission notice shall be included in all copies",
    ),
    (
        "bsl-1.0",
        "free of charge",
        "free of charge to any person or organization obtaining a copy",
    ),
    (
        "isc",
        "without fee",
        "distribute this software for any purpose with or without fee",
    ),
    (
        "hpnd",
        "without fee",
        "software and its documentation for any purpose and without fee",
    ),
    (
        "postgresql",
        "without fee",
        "without fee and without a written agreement is hereby granted",
    ),
    ("bsd", "binary forms", "redistribution and use in source and binary forms"),
    (
        "bsd-3-clause",
        "endorse or promote",
        "be used to endorse or promote products derived from",
    ),
    (
        "bsd-4-clause",
        "advertising materials",
        "all advertising materials mentioning features",
    ),
    (
        "apache-2.0",
        "in compliance",
        "not use this file except in compliance with the license",
    ),
    ("apache-2.0", "apache software", "licensed to the apache software foundation"),
    (
        "mpl-2.0",
        "of the mpl",
        "if a copy of the mpl was not distributed with this file",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("json", "not evil", "the software shall be used for good not evil"),
    ("beerware", "a beer", "you can buy (?:me|us) a beer in return"),
    ("blessing", "a blessing", "in place of a legal notice here is a blessing"),
    (
        "fsfap",
        "without royalty",
        "are permitted in any medium without royalty provided",
    ),
    (
        "fsful",
        "unlimited permission",
        "gives unlimited permission to copy (?:and or )?distribute",
    ),
    ("gfdl", "invariant sections", "with no invariant sections no front cover texts"),
    ("ofl", "font name", "with reserved font names?"),
    ("cc0", "waived all", "waived all copyright and related or neighbou?ring rights"),
    (
        "curl",
        "in advertising",
        "the name of a copyright holder shall not be used in advertising",
    ),
    (
        "openssl",
        "openssl project",
        "includes software developed by the openssl project",
    ),
)

# Names and short identifiers of specific licenses.
_NAME_RULES = _rules(
    Priority.NAME,
    (
        "agpl-3.0",
        "affero",
        f"affero (?:general public {_LICENSE_PATTERN}|gpl) {_VERSION_PREFIX_PATTERN}3(?: 0)?",
    ),
    ("agpl-3.0", "agpl", f"agpl ?{_VERSION_PREFIX_PATTERN}3(?: 0)?"),
    ("agpl-1.0", "agpl", f"agpl ?{_VERSION_PREFIX_PATTERN}1(?: 0)?"),
    (
        "lgpl-3.0",
        "lesser",
        f"lesser (?:general public {_LICENSE_PATTERN}|gpl) {_VERSION_PREFIX_PATTERN}3(?: 0)?",
    ),
    (
        "lgpl-2.1",
        "lesser",
        f"lesser (?:general public {_LICENSE_PATTERN}|gpl) {_VERSION_PREFIX_PATTERN}2 1",
    ),
    (
        "lgpl-2.0",
        "library general",
        f"library general public {_LICENSE_PATTERN} {_VERSION_PREFIX_PATTERN}2(?: 0)?",
    ),
    ("lgpl-3.0", "lgpl", f"lgpl ?{_VERSION_PREFIX_PATTERN}3(?: 0)?"),
    ("lgpl-2.1", "lgpl", f"lgpl ?{_VERSION_PREFIX_PATTERN}2 1"),
    ("lgpl-2.0", "lgpl", f"lgpl ?{_VERSION_PREFIX_PATTERN}2(?: 0)?"),
    (
        "gpl-3.0",
        "general public",
        f"general public {_LICENSE_PATTERN} {_VERSION_PREFIX_PATTERN}3(?: 0)?",
    ),
    (
        "gpl-2.0",
        "general public",
        f"general public {_LICENSE_PATTERN} {_VERSION_PREFIX_PATTERN}2(?: 0)?",
    ),
    (
        "gpl-1.0",
        "general public",
        f"general public {_LICENSE_PATTERN} {_VERSION_PREFIX_PATTERN}1(?: 0)?",
    ),
    (
        "agpl-3.0",
        "either version",
        f"affero general public {_LICENSE_PATTERN} {_EITHER_VERSION_PATTERN} 3",
    ),
    (
        "lgpl-3.0",
        "either version",
        f"lesser general public {_LICENSE_PATTERN} {_EITHER_VERSION_PATTERN} 3",
    ),
    (
        "lgpl-2.1",
        "either version",
        f"lesser general public {_LICENSE_PATTERN} {_EITHER_VERSION_PATTERN} 2",
    ),
    (
        "gpl-3.0",
        "either version",
        f"general public {_LICENSE_PATTERN} {_EITHER_VERSION_PATTERN} 3",
    ),
    (
        "gpl-2.0",
        "either version",
        f"general public {_LICENSE_PATTERN} {_EITHER_VERSION_PATTERN} 2",
    ),
    ("gpl-3.0", " gpl", f"gpl ?{_VERSION_PREFIX_PATTERN}3(?: 0)?"),
    ("gpl-2.0", " gpl", f"gpl ?{_VERSION_PREFIX_PATTERN}2(?: 0)?"),
    (
        "gfdl-1.3",
        "free documentation",
        f"free documentation {_LICENSE_PATTERN} {_VERSION_PREFIX_PATTERN}1 3",
    ),
    (
        "gfdl-1.2",
        "free documentation",
        f"free documentation {_LICENSE_PATTERN} {_VERSION_PREFIX_PATTERN}1 2",
    ),
    (
        "apache-2.0",
        " apache ",
        f"apache (?:software )?(?:{_LICENSE_PATTERN} )?{_VERSION_PREFIX_PATTERN}2(?: 0)?(?! [0-9])",
    ),
    (
        "apache-1.1",
        " apache ",
        f"apache (?:software )?(?:{_LICENSE_PATTERN} )?{_VERSION_PREFIX_PATTERN}1 1",
    ),
    ("mit-0", "mit no attr", "mit no attribution"),
    ("mit", "mit licen", f"mit {_LICENSE_PATTERN}d?"),
    ("mit", "identifier mit", f"spdx {_LICENSE_PATTERN} identifier mit"),
    ("mit", "under mit", f"(?:{_LICENSE_PATTERN}d|released|distributed) under mit"),
    ("mit", "expat licen", f"expat {_LICENSE_PATTERN}"),
    ("x11", "x11 licen", f"(?:mit )?x11 {_LICENSE_PATTERN}"),
    ("isc", "isc licen", f"isc {_LICENSE_PATTERN}d?"),
    ("0bsd", "bsd", "0bsd|bsd zero clause|zero clause bsd"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: {_LICENSE_PATTERN})?",
    ),
    ("bsd-2-clause", "bsd licen", f"(?:simplified |free)bsd {_LICENSE_PATTERN}"),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {_LICENSE_PATTERN})?",
    ),
    ("bsd-3-clause", "bsd licen", f"(?:new|modified|revised) bsd {_LICENSE_PATTERN}"),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd 4 clause|4 clause bsd|original bsd {_LICENSE_PATTERN}",
    ),
    (
        "mpl-2.0",
        "mozilla public",
        f"mozilla public {_LICENSE_PATTERN} {_VERSION_PREFIX_PATTERN}2(?: 0)?",
    ),
    (
        "mpl-1.1",
        "mozilla public",
        f"mozilla public {_LICENSE_PATTERN} {_VERSION_PREFIX_PATTERN}1 1",
    ),
    ("mpl-2.0", " mpl", f"mpl ?{_VERSION_PREFIX_PATTERN}2(?: 0)?"),
    ("mpl-1.1", " mpl", f"mpl ?{_VERSION_PREFIX_PATTERN}1 1"),
    (
        "epl-2.0",
        "eclipse public",
        f"eclipse public {_LICENSE_PATTERN} {_VERSION_PREFIX_PATTERN}2(?: 0)?",
    ),
    (
        "epl-1.0",
        "eclipse public",
        f"eclipse public {_LICENSE_PATTERN} {_VERSION_PREFIX_PATTERN}1(?: 0)?",
    ),
    ("epl-2.0", " epl ", f"epl {_VERSION_PREFIX_PATTERN}2 0"),
    ("epl-1.0", " epl ", f"epl {_VERSION_PREFIX_PATTERN}1 0"),
    ("edl-1.0", "eclipse distr", f"eclipse distribution {_LICENSE_PATTERN}"),
    ("eupl-1.2", " eupl ", f"eupl {_VERSION_PREFIX_PATTERN}1 2"),
    ("eupl-1.1", " eupl ", f"eupl {_VERSION_PREFIX_PATTERN}1 1"),
    ("cddl-1.1", "cddl", f"cddl {_VERSION_PREFIX_PATTERN}1 1"),
    ("cddl-1.0", "cddl", f"cddl {_VERSION_PREFIX_PATTERN}1 0"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    (
        "artistic-2.0",
        "artistic",
        f"artistic (?:{_LICENSE_PATTERN} )?{_VERSION_PREFIX_PATTERN}2 0",
    ),
    (
        "artistic-1.0",
        "artistic",
        f"artistic (?:{_LICENSE_PATTERN} )?{_VERSION_PREFIX_PATTERN}1 0",
    ),
    (
        "afl-3.0",
        "academic free",
        f"academic free {_LICENSE_PATTERN} {_VERSION_PREFIX_PATTERN}3(?: 0)?",
    ),
    (
        "osl-3.0",
        "open software",
        f"open software {_LICENSE_PATTERN} {_VERSION_PREFIX_PATTERN}3(?: 0)?",
    ),
    (
        "ecl-2.0",
        "educational community",
        f"educational community {_LICENSE_PATTERN} {_VERSION_PREFIX_PATTERN}2(?: 0)?",
    ),
    (
        "ofl-1.1",
        "open font",
        f"open font {_LICENSE_PATTERN} {_VERSION_PREFIX_PATTERN}1 1",
    ),
    ("bsl-1.0", "boost software", f"boost software {_LICENSE_PATTERN}"),
    ("cpl-1.0", "common public", f"common public {_LICENSE_PATTERN}"),
    ("cpal-1.0", "common public", f"common public attribution {_LICENSE_PATTERN}"),
    ("ipl-1.0", "ibm public", f"ibm public {_LICENSE_PATTERN}"),
    ("ms-pl", "microsoft public", f"microsoft public {_LICENSE_PATTERN}"),
    ("ms-rl", "microsoft reciprocal", f"microsoft reciprocal {_LICENSE_PATTERN}"),
    ("upl-1.0", "universal permissive", f"universal permissive {_LICENSE_PATTERN}"),
    ("blueoak-1.0", "blue oak", f"blue oak model {_LICENSE_PATTERN}"),
    ("ncsa", "ncsa open", f"ncsa open source {_LICENSE_PATTERN}"),
    ("psf", "python software", f"python software foundation {_LICENSE_PATTERN}"),
    ("postgresql", "postgresql licen", f"postgresql {_LICENSE_PATTERN}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE_PATTERN}"),
    ("openssl", "openssl licen", f"openssl {_LICENSE_PATTERN}"),
    ("openldap", "openldap public", f"openldap public {_LICENSE_PATTERN}"),
    ("php", "php licen", f"php {_LICENSE_PATTERN}"),
    ("ruby", "ruby licen", f"ruby {_LICENSE_PATTERN}"),
    ("vim", "vim licen", f"vim {_LICENSE_PATTERN}"),
    (
        "w3c",
        "w3c ",
        f"w3c (?:software|document) (?:and document )?(?:notice and )?{_LICENSE_PATTERN}",
    ),
    ("unicode", "unicode ", f"unicode (?:inc )?{_LICENSE_PATTERN}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "ware licen", f"beer ?ware {_LICENSE_PATTERN}"),
    ("sspl", "server side public", f"server side public {_LICENSE_PATTERN}"),
    ("busl", "business source", f"business source {_LICENSE_PATTERN}"),
    ("fsl", "functional source", f"functional source {_LICENSE_PATTERN}"),
    ("elastic", "elastic licen", f"elastic {_LICENSE_PATTERN}"),
    ("commons-clause", "commons clause", "commons clause"),
    ("polyform-noncommercial", "polyform", f"polyform {_NC}"),
    ("hippocratic", "hippocratic licen", f"hippocratic {_LICENSE_PATTERN}"),
    ("cc-by-nc-nd", "cc by n", "cc by (?:nc nd|nd nc)"),
    ("cc-by-nc-sa", "cc by nc", "cc by nc sa"),
    ("cc-by-nc", "cc by nc", "cc by nc"),
    ("cc-by-nd", "cc by nd", "cc by nd"),
    ("cc-by-sa", "cc by sa", "cc by sa"),
    (
        "cc-by-nc-nd",
        "attribution non",
        f"(?:creative commons )?attribution {_NC} {_ND}",
    ),
    (
        "cc-by-nc-sa",
        "attribution non",
        f"(?:creative commons )?attribution {_NC} {_SA}",
    ),
    ("cc-by-nc", "attribution non", f"(?:creative commons )?attribution {_NC}"),
    ("cc-by-nd", "attribution no", f"(?:creative commons )?attribution {_ND}"),
    ("cc-by-sa", "attribution share", f"(?:creative commons )?attribution {_SA}"),
    ("cc-by-nc", "namensnennung", "namensnennung nicht ?kommerziell"),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nc", "attribution pas", "attribution pas d[ ’]utilisation commerciale"),
    (
        "cc-by-sa",
        "attribution partage",
        "attribution partage dans les mêmes conditions",
    ),
    ("cc-by-nc", "comercial", "(?:atribución|reconocimiento) no ?comercial"),
    ("cc-by-sa", "compartir", "(?:atribución|reconocimiento) compartir ?igual"),
    ("cc-by-4.0", "4 0 ", f"{_CC} {_VERSION_PREFIX_PATTERN}4 0"),
    ("cc-by-3.0", "3 0 ", f"{_CC} {_VERSION_PREFIX_PATTERN}3 0"),
    ("cc-by-2.0", "2 0 ", f"{_CC} {_VERSION_PREFIX_PATTERN}2 0"),
    ("cc0", "cc0", "cc0(?: 1 0)?"),
    ("cc0", " zero ", "(?:cc|creative commons) zero"),
    ("odbl", "odbl", "odbl"),
    ("odbl", "open database", f"open database {_LICENSE_PATTERN}"),
    ("odc-by", "data commons", f"open data commons attribution {_LICENSE_PATTERN}"),
    ("pddl", "domain dedication", f"public domain dedication and {_LICENSE_PATTERN}"),
    (
        "cdla-permissive",
        "permissive",
        f"(?:cdla|community data {_LICENSE_PATTERN} agreement) permissive",
    ),
    (
        "cdla-sharing",
        " sharing",
        f"(?:cdla|community data {_LICENSE_PATTERN} agreement) sharing",
    ),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("etalab", "licence ouverte", "licence ouverte"),
)

# Rights notices that do not name a license.
_NOTICE_RULES = _rules(
    Priority.NOTICE,
    ("reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("reserved", "tous droits", "tous droits r[eé]serv[eé]s"),
    (
        "reserved",
        "derechos",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("reserved", "direitos", "todos os direitos reservados"),
    ("reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("reserved", "wszelkie", "wszelkie prawa zastrzeżone"),
    ("reserved", "защищены", "[Вв]се права защищены"),
    (
        "no-copying",
        "no part of",
        "no part of this [^ ]+ may be (?:reproduced|copied|used)",
    ),
    ("no-copying", "prohibited", "unauthori[sz]ed copying(?: [^ ]+){,9} prohibited"),
    (
        "no-copying",
        "prohibited",
        "unauthori[sz]ed reproduction(?: [^ ]+){,9} prohibited",
    ),
    (
        "no-copying",
        "be published",
        "may not be published broadcast rewritten or redistributed",
    ),
    ("no-copying", "distribution", "not for (?:re|public )distribution"),
    ("no-copying", "distribute", "do not (?:copy or )?distribute"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "trade secret", "contains (?:[^ ]+ ){,4}trade secrets?"),
    ("eula", "end user licen", f"end user {_LICENSE_PATTERN} agreement"),
    (
        "non-commercial",
        "commercial",
        f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "commercial use",
        "not for commercial use|commercial use is prohibited",
    ),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    (
        "no-mining",
        "data mining",
        "text and data mining (?:[^ ]+ ){,6}(?:prohibited|reserved)",
    ),
    (
        "no-mining",
        "to train",
        "not be used to train (?:ai|machine learning|language models)",
    ),
    (
        "public-domain",
        "public domain",
        "(?:released|placed) (?:in|to|into) the public domain",
    ),
    ("public-domain", "public domain", "dedicated to the public domain"),
    (
        "public-domain",
        "public domain",
        "(?:work|file|text|code|image) is in the public domain",
    ),
    ("public-domain", "known copyright", "no known copyright(?: restrictions)?"),
    ("public-domain", "states government", "work of the united states government"),
)

# License families, named without a version or variant.
_FAMILY_RULES = _rules(
    Priority.FAMILY,
    ("agpl", "affero", f"affero (?:general public {_LICENSE_PATTERN}|gpl)"),
    ("agpl", "agpl", "agpl"),
    ("lgpl", "general public", f"(?:lesser|library) general public {_LICENSE_PATTERN}"),
    ("lgpl", "lgpl", "lgpl"),
    ("gpl", "general public licence", "general public licence"),
    ("gpl", " gpl", f"gnu gpl|gpl {_LICENSE_PATTERN}d?|under (?:the )?gpl"),
    ("gfdl", "free documentation", f"free documentation {_LICENSE_PATTERN}"),
    ("gfdl", "fdl", "gfdl|gnu fdl"),
    ("apache", " apache ", f"apache (?:software )?{_LICENSE_PATTERN}d?"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE_PATTERN}d?"),
    ("mpl", "mozilla public", f"mozilla public {_LICENSE_PATTERN}"),
    ("npl", "netscape public", f"netscape public {_LICENSE_PATTERN}"),
    ("epl", "eclipse public", f"eclipse public {_LICENSE_PATTERN}"),
    ("eupl", "union public", f"european union public {_LICENSE_PATTERN}"),
    (
        "cddl",
        "common development",
        f"common development and distribution {_LICENSE_PATTERN}",
    ),
    ("cecill", "cecill", "cecill"),
    ("artistic", "artistic licen", f"(?:perl|under the) artistic {_LICENSE_PATTERN}"),
    ("artistic", "perl itself", "same terms as perl itself"),
    ("afl", "academic free", f"academic free {_LICENSE_PATTERN}"),
    ("osl", "open software", f"open software {_LICENSE_PATTERN}"),
    ("apsl", "apple public", f"apple public source {_LICENSE_PATTERN}"),
    ("qpl", "q public", f"q public {_LICENSE_PATTERN}"),
    ("zpl", "zope public", f"zope public {_LICENSE_PATTERN}"),
    ("lppl", "latex project", f"latex project public {_LICENSE_PATTERN}"),
    ("mulan", "mulan ", f"mulan (?:permissive software {_LICENSE_PATTERN}|psl)"),
    ("ofl", "open font", f"open font {_LICENSE_PATTERN}"),
    ("ogl", "open government", f"open government {_LICENSE_PATTERN}"),
    ("opl", "open publication", f"open publication {_LICENSE_PATTERN}"),
    ("open-game", "open gam", f"open gam(?:e|ing) {_LICENSE_PATTERN}"),
    ("free-art", " art li", f"free art {_LICENSE_PATTERN}|licence art libre"),
    ("cern-ohl", "cern o", f"cern (?:ohl|open hardware {_LICENSE_PATTERN})"),
    ("rail", "openrail", "openrail"),
    ("rail", "responsible ai", f"responsible ai {_LICENSE_PATTERN}"),
    ("cc-by", "commons attribution", "creative commons attribution"),
)

# Weak signals that license terms apply, without identifying them.
_HINT_RULES = _rules(
    Priority.HINT,
    ("creative-commons", "creative commons", "creative commons"),
    ("creative-commons", "some rights", "some rights reserved"),
    ("copyright", "copyright", "copyright (?:c |© ?)?(?:19|20)[0-9]{2}"),
    ("copyright", "©", "© ?(?:19|20)[0-9]{2}"),
    ("copyright", "by copyright", "protected by copyright"),
    (
        "license-file",
        " file",
        f"see (?:the )?(?:(?:{_LICENSE_PATTERN}|copying) file|file (?:{_LICENSE_PATTERN}|copying))",
    ),
    ("terms-of-use", "terms of", "subject to (?:our|the) terms of (?:use|service)"),
    ("no-warranty", "without warrant", "as is without warrant(?:y|ies) of any kind"),
    (
        "by-permission",
        " permission",
        "(?:reprinted|reproduced) (?:with|by) (?:kind )?permission",
    ),
)

RULES = (
    *_URL_RULES,
    *_LICENSE_TEXT_RULES,
    *_NAME_RULES,
    *_NOTICE_RULES,
    *BASE_RULES,
    *_FAMILY_RULES,
    *_HINT_RULES,
)
