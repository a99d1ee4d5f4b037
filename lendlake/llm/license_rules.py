"""Regex signatures for licence detection.

A signature is a regular expression matched against normalised text: lower-cased words joined by single spaces.
For example, ``GPL-2.0+`` becomes ``gpl 2 0`` regardless of punctuation and line breaks. Upper-case words in a
signature are prefilter keywords: every match contains one, and the regex only runs on texts that contain one.
Each table row holds a label and a signature. Tables and rows are listed in priority order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass


@dataclass(frozen=True)
class Rule:
    """A detection rule: a signature with its licence ``label``, evidence ``kind`` and confidence score."""

    label: str
    signature: str
    kind: str = "name"
    confidence: float = 0.8

    @property
    def keywords(self) -> frozenset[str]:
        return frozenset(
            word.lower()
            for word in re.findall(r"\b[0-9]*[A-Z][A-Z0-9]*\b", self.signature)
        )

    @property
    def pattern(self) -> str:
        """The whole-word regex, with ``license`` expanded to also match the British spelling."""
        expanded = re.sub(r"\blicense", "licen[cs]e", self.signature).replace(
            "~", "(?:version |ver |v ?)?"
        )
        return f"(?<![^ ])(?:{expanded.encode().lower().decode()})(?![^ ])"


# In all tables, ~ stands for an optional "version" or "v" before a number.

# Statements that a licence does not apply. These matches span the licence name, which suppresses its detection.
_DENIAL_PATTERNS = """
none  not (?:LICENSED|LICENCED|RELEASED|DISTRIBUTED) under (?:[a-z0-9]+ ){1,5}?license(?: ~[0-9](?: [0-9])?)?
none  not (?:LICENSED|LICENCED|RELEASED|DISTRIBUTED) under (?:the )?(?:gnu )?[al]?gpl(?: ?~[0-9](?: [0-9])?)?
none  not COVERED by (?:the |a |an )?(?:[a-z0-9]+ ){1,4}?license(?: ~[0-9](?: [0-9])?)?
"""

# Excerpts from licence texts.
_TEXT_PATTERNS = """
mit  permission is HEREBY granted free of charge to any person obtaining a copy of this software
mit  the above copyright notice and this permission notice shall be included in all copies or SUBSTANTIAL portions
x11  the name of the x CONSORTIUM shall not be used in advertising
ncsa  to deal with the software without RESTRICTION including without limitation
bsl-1.0  permission is HEREBY granted free of charge to any person or organization obtaining a copy of the software
ofl  permission is HEREBY granted free of charge to any person obtaining a copy of the font software
unicode  permission is hereby granted free of charge to any person obtaining a copy of the UNICODE data files
isc  for any purpose with or without fee is HEREBY granted provided that the above copyright notice
0bsd  for any purpose with or without fee is HEREBY granted the software is provided as is
postgresql  for any purpose without fee and without a written agreement is HEREBY granted
hpnd  and its documentation for any purpose and without fee is HEREBY granted
bsd  REDISTRIBUTION and use in source and binary forms with or without modification are permitted
bsd-3-clause  neither the name of (?:[^ ]+ ){1,12}?nor the names of its contributors may be used to ENDORSE
bsd-3-clause-clear  no express or implied licenses to any party s PATENT rights are granted by this license
bsd-4-clause  all ADVERTISING materials mentioning features or use of this software must display
zlib  the origin of this software must not be MISREPRESENTED
openssl  includes software developed by the OPENSSL project
apache-1.1  includes software developed by the APACHE software foundation
apache-2.0  unless required by APPLICABLE law or agreed to in writing software distributed under the license
gpl-2.0  the licenses for most software are designed to take away your FREEDOM to share and change it
gpl-3.0  the GNU general public license is a free copyleft license for software
agpl-3.0  specifically designed to ensure COOPERATION with the community in the case of network server software
lgpl-3.0  INCORPORATES the terms and conditions of version 3 of the gnu general public license
gfdl  with no INVARIANT sections no front cover texts and no back cover texts
fsfap  are permitted in any medium without ROYALTY provided the copyright notice and this notice are preserved
fsful  the free software foundation gives UNLIMITED permission to copy
mpl-2.0  if a copy of the MPL was not distributed with this file
epl  the ACCOMPANYING program is provided under the terms of this eclipse public license
artistic  maintains some SEMBLANCE of artistic control over the development of the package
unlicense  this is free and UNENCUMBERED software released into the public domain
cc0-1.0  has WAIVED all copyright and related or neighbou?ring rights
beerware  you can buy me a BEER in return
json  the software shall be used for good not EVIL
blessing  in place of a legal notice here is a BLESSING
libpng  the PNG reference library is supplied as is
ijg  based in part on the work of the independent JPEG group
"""

# Licence URLs.
_LINK_PATTERNS = """
apache-2.0  APACHE org licenses license 2 0
apache-1.1  APACHE org licenses license 1 1
mit  OPENSOURCE org licenses? mit(?: license)?
mit  MIT license org
isc  OPENSOURCE org licenses? isc
bsd-2-clause  OPENSOURCE org licenses? bsd 2 clause
bsd-3-clause  OPENSOURCE org licenses? bsd 3 clause
gpl  GNU org (?:licenses|copyleft) gpl(?! [0-9])
lgpl  GNU org (?:licenses lgpl|copyleft lesser)(?! [0-9])
agpl  GNU org licenses agpl(?! [0-9])
gfdl  GNU org (?:licenses|copyleft) fdl(?! [0-9])
mpl-2.0  MOZILLA org (?:en us )?mpl 2 0
epl-1.0  ECLIPSE org legal epl v10
epl-2.0  ECLIPSE org legal epl (?:v20|2 0)
bsl-1.0  BOOST org license 1 0
unlicense  UNLICENSE org
wtfpl  WTFPL net
ofl  scripts sil org OFL
php-3.01  PHP net license 3 01
lppl  latex project org LPPL
cc0-1.0  CREATIVECOMMONS org publicdomain zero(?: 1 0)?
public-domain  CREATIVECOMMONS org publicdomain mark
odbl  OPENDATACOMMONS org licenses odbl
odc-by  OPENDATACOMMONS org licenses by
pddl  OPENDATACOMMONS org licenses pddl
ogl-uk  NATIONALARCHIVES gov uk doc open government license
"""

# Names that identify a specific licence version or variant.
_VERSION_PATTERNS = """
apache-2.0  APACHE (?:software )?(?:license )?~2 0
apache-2.0  APACHE (?:software )?license ~2
apache-2.0  (?:APACHE2|ASL ~2(?: 0)?|APACHE ~2) licensed?
apache-2.0  (?:licencia|lizenz|license) APACHE ~2 0|APACHE lizenz ~2 0
apache-1.1  APACHE (?:software )?license ~1 1
apache-1.0  APACHE (?:software )?license ~1 0
mit-0  MIT (?:0|no attribution)(?: license)?
0bsd  0BSD|zero clause BSD(?: license)?|BSD zero clause(?: license)?
bsd-1-clause  BSD (?:1|one) clause(?: license)?
bsd-2-clause-patent  BSD 2 clause (?:plus )?patent
bsd-2-clause  BSD (?:2|two) clause(?: license)?|(?:2|two) clause BSD(?: license)?
bsd-2-clause  simplified BSD(?: license)?|FREEBSD license
bsd-3-clause-clear  BSD 3 clause clear|clear BSD license
bsd-3-clause  BSD (?:3|three) clause(?: license)?|(?:3|three) clause BSD(?: license)?
bsd-3-clause  (?:new|modified|revised) BSD license
bsd-4-clause  BSD (?:4|four) clause(?: license)?|(?:4|four) clause BSD(?: license)?
bsd-4-clause  (?:original|old) BSD license
mpl-2.0  (?:MOZILLA public license|MPL) ~2(?: 0)?|MPL2|MPLV2
mpl-1.1  (?:MOZILLA public license|MPL) ~1 1
mpl-1.0  (?:MOZILLA public license|MPL) ~1 0
epl-2.0  (?:ECLIPSE public license|EPL) ~2 0
epl-1.0  (?:ECLIPSE public license|EPL) ~1 0
cddl-1.1  (?:common development and DISTRIBUTION license|CDDL) ~1 1
cddl-1.0  (?:common development and DISTRIBUTION license|CDDL) ~1 0
eupl-1.2  (?:EUROPEAN union public license|EUPL) ~1 2
eupl-1.1  (?:EUROPEAN union public license|EUPL) ~1 1
artistic-2.0  ARTISTIC (?:license )?~2 0
artistic-1.0  ARTISTIC (?:license )?~1 0
afl-3.0  (?:ACADEMIC free license|AFL) ~3 0
afl-2.1  (?:ACADEMIC free license|AFL) ~2 1
osl-3.0  (?:open SOFTWARE license|OSL) ~3 0
osl-2.1  (?:open SOFTWARE license|OSL) ~2 1
ecl-2.0  (?:EDUCATIONAL community license|ECL) ~2 0
bsl-1.0  BOOST software license(?: ~1 0)?|BSL 1 0
busl-1.1  BUSINESS source license(?: ~1 1)?|BUSL 1 1
sspl-1.0  SERVER side public license(?: ~1(?: 0)?)?|SSPL ~1(?: 0)?
elastic-2.0  ELASTIC license ~2(?: 0)?|ELV2
ofl-1.1  (?:(?:sil )?open FONT license|OFL) ~1 1
lppl-1.3  (?:LATEX project public license|LPPL) ~1 3[abc]?
php-3.01  PHP license ~3 01
zpl-2.1  (?:ZOPE public license|ZPL) ~2 1
apsl-2.0  (?:APPLE public source license|APSL) ~2 0
cecill-2.1  CECILL (?:license )?~2 1
cecill-b  CECILL b
cecill-c  CECILL c
upl-1.0  universal PERMISSIVE license(?: ~1 0)?|UPL 1 0
mulanpsl-2.0  MULAN (?:psl|permissive software license) ~2|MULANPSL 2 0
blueoak-1.0.0  blue OAK model license|BLUEOAK 1 0 0
cdla-permissive  CDLA permissive|community data license AGREEMENT permissive
cdla-sharing  CDLA sharing|community data license AGREEMENT sharing
polyform-noncommercial  POLYFORM noncommercial
polyform-shield  POLYFORM shield
polyform-small-business  POLYFORM small business
polyform-strict  POLYFORM strict
ogl-uk-3.0  open GOVERNMENT license ~3(?: 0)?|OGL uk 3 0
ogl-canada  open GOVERNMENT license canada
dl-de-by-2.0  DATENLIZENZ deutschland namensnennung|DL de by 2 0
dl-de-zero-2.0  DATENLIZENZ deutschland zero|DL de zero 2 0
etalab-2.0  license OUVERTE ~2 0|ETALAB 2 0
cc0-1.0  CC0(?: 1 0)?(?: universal)?(?: public domain dedication)?|(?:CC|creative COMMONS) zero
classpath-exception  CLASSPATH exception
llvm-exception  LLVM exceptions?
gcc-exception  GCC (?:runtime library )?exception
bison-exception  BISON (?:parser skeleton )?exception
autoconf-exception  AUTOCONF (?:configure script )?exception
linux-syscall-note  linux SYSCALL note
commons-clause  COMMONS clause
"""

# Licence and licence family names.
_NAME_PATTERNS = """
agpl  (?:gnu )?AFFERO (?:gnu )?(?:general public license|gpl)
lgpl  (?:gnu )?(?:LESSER|LIBRARY) (?:gnu )?(?:general public license|gpl)
gpl  GNU (?:general )?public license|GENERAL public license|GNU gpl
gpl  license PUBLIQUE générale gnu
gpl  LICENCIA pública general (?:de )?gnu
gpl  GNU allgemeine öffentliche lizenz
gfdl  (?:gnu )?free DOCUMENTATION license|GNU fdl
apache  APACHE (?:software )?licensed?
mit  MIT (?:x11 |expat |style )?licensed?|EXPAT license
mit  (?:licensed|released|distributed|available) under (?:the )?MIT(?: license)?
mit  (?:licencia|license) MIT
x11  X11 license
bsd  BSD (?:style |like )?licensed?
isc  ISC licensed?
zlib  ZLIB (?:libpng )?license
libpng  LIBPNG license
ncsa  NCSA (?:open source )?license
postgresql  POSTGRESQL license
openssl  OPENSSL license|SSLEAY license
openldap  OPENLDAP public license
curl  CURL license
icu  ICU license
unicode  UNICODE (?:data files and software )?license
python  PYTHON software foundation license|PSF license|PYTHON license
php  PHP license
ruby  RUBY (?:s )?license
perl  same terms as PERL(?: 5)? itself
tcl  TCL tk license
vim  VIM license
json  JSON license
w3c  W3C (?:software |document )?(?:and document )?(?:notice and )?license
hpnd  HISTORICAL permission notice and disclaimer
sleepycat  SLEEPYCAT (?:public )?license
imagemagick  IMAGEMAGICK license
freetype  FREETYPE (?:project )?license
wxwindows  WXWINDOWS (?:library )?license
mpl  MOZILLA public license
npl  NETSCAPE public license
epl  ECLIPSE public license
edl  ECLIPSE distribution license
cpl  COMMON public license
cpal  common public ATTRIBUTION license
ipl  IBM public license
cddl  common development and DISTRIBUTION license
spl  SUN public license
sissl  sun industry STANDARDS source license
eupl  EUROPEAN union public license
cecill  CECILL (?:free software )?license|license CECILL
artistic  ARTISTIC license
afl  ACADEMIC free license
osl  open SOFTWARE license
ecl  EDUCATIONAL community license
efl  EIFFEL forum license
erlpl  ERLANG public license
ms-pl  MICROSOFT public license|MS pl license
ms-rl  MICROSOFT reciprocal license|MS rl license
apsl  APPLE public source license
qpl  q PUBLIC license
rpl  RECIPROCAL public license
rpsl  REALNETWORKS public source license
nasa  NASA open source agreement
nokia  NOKIA open source license
zpl  ZOPE public license
lppl  LATEX project public license
ofl  (?:sil )?open FONT license
ipa  IPA font license
ufl  UBUNTU font license
cern-ohl  CERN (?:open hardware license|ohl)
tapr-ohl  TAPR open hardware license
solderpad  SOLDERPAD (?:hardware )?license
cal  CRYPTOGRAPHIC autonomy license
parity  PARITY public license
prosperity  PROSPERITY public license
hippocratic  HIPPOCRATIC license
elastic  ELASTIC license
confluent  CONFLUENT community license
rsal  REDIS source available license
fsl  FUNCTIONAL source license
openrail  OPENRAIL(?: m)?|open RAIL m|RESPONSIBLE ai license
llama  LLAMA (?:[0-9] ){0,2}community license
odbl  open DATABASE license
odc-by  open data COMMONS attribution(?: license)?|ODC by
pddl  public domain DEDICATION and license
ogl-uk  open GOVERNMENT license
nlod  NORWEGIAN license for open government data
etalab  license OUVERTE
opl  open PUBLICATION license
ogl-games  open GAME license
free-art  free ART license|license ART libre
unlicense  the UNLICENSE
wtfpl  do what the [^ ]+ you want to PUBLIC license
beerware  BEERWARE|BEER ware license
cc  creative COMMONS (?:public )?(?:license|lizenz)|(?:license|licencia) creative COMMONS
"""

# Rights notices that do not name a licence.
_NOTICE_PATTERNS = """
public-domain  (?:released|placed|dedicated|put) (?:in|into|to) the public DOMAIN
public-domain  (?:work|file|code|software|image|text) is in the public DOMAIN
public-domain  public DOMAIN (?:mark|dedication)
public-domain  no known COPYRIGHT restrictions
public-domain  GEMEINFREI|dans le DOMAINE public|(?:de|en el) DOMINIO público
all-rights-reserved  all rights RESERVED
all-rights-reserved  alle rechte VORBEHALTEN
all-rights-reserved  tous DROITS r(?:é|É|e)serv(?:é|É|e)s
all-rights-reserved  todos los derechos RESERVADOS|RESERVADOS todos los derechos
all-rights-reserved  todos os direitos RESERVADOS
all-rights-reserved  tutti i diritti (?:sono )?RISERVATI
all-rights-reserved  alle rechten VOORBEHOUDEN
proprietary  PROPRIETARY and confidential|confidential and PROPRIETARY
proprietary  (?:UNAUTHORIZED|UNAUTHORISED) (?:copying|reproduction|distribution|use) (?:[^ ]+ ){0,8}?prohibited
proprietary  may (?:not )?be REPRODUCED (?:[^ ]+ ){0,30}?without (?:[a-z]+ ){0,3}written (?:permission|consent)
proprietary  end user license AGREEMENT
non-commercial  for (?:personal (?:and |or )?)?(?:non COMMERCIAL|NONCOMMERCIAL) (?:use|purposes) only
non-commercial  not for COMMERCIAL use|COMMERCIAL use is (?:strictly )?(?:prohibited|not permitted)
research-only  for (?:academic |non commercial )?RESEARCH (?:use|purposes) only
no-model-training  (?:may|must|shall) not be used (?:to TRAIN|for TRAINING) (?:[^ ]+ ){0,3}?(?:models?|systems?)
no-model-training  text and data MINING (?:rights )?(?:is |are )?(?:reserved|prohibited)
"""

# Standalone abbreviations, which can be ambiguous.
_ABBREVIATION_PATTERNS = """
agpl  AGPL
lgpl  LGPL
gpl  GPL
gfdl  GFDL
cddl  CDDL
eupl  EUPL
lppl  LPPL
odbl  ODBL
sspl-1.0  SSPL
wtfpl  WTFPL
proprietary  EULA
"""

_GNU_FAMILIES = {
    "agpl": ("(?:gnu )?AFFERO general public license", ("3.0", "1.0")),
    "lgpl": (
        "(?:gnu )?(?:LESSER|LIBRARY) general public license",
        ("3.0", "2.1", "2.0"),
    ),
    "gpl": ("(?:gnu )?GENERAL public license", ("3.0", "2.0", "1.0")),
    "gfdl": ("(?:gnu )?free DOCUMENTATION license", ("1.3", "1.2", "1.1")),
}
_CC_TERMS = {
    "nc": "non ?commercial",
    "nd": "no ?deriv(?:s|atives|ative works)",
    "sa": "share ?alike",
}
_CC_VERSIONS = ("4.0", "3.0", "2.5", "2.0", "1.0")


def _parse_rules(table: str, kind: str, confidence: float) -> Iterator[Rule]:
    for line in table.strip().splitlines():
        yield Rule(*line.split(maxsplit=1), kind, confidence)


def _gnu_version_rules() -> Iterator[Rule]:
    """Yield rules for each GNU licence version, by name or abbreviation, with and without "or later"."""
    published_by = "(?:as published by the free software foundation )?(?:either )?"
    or_later = "(?: of the license)? or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"
    for family, (name, versions) in _GNU_FAMILIES.items():
        for version in versions:
            abbrev, (major, minor) = family.upper(), version.split(".")
            minor_suffix = "(?: 0)?" if minor == "0" else f" {minor}"
            compact_name = f"(?:gnu )?(?:{abbrev}V{major}|{abbrev}{major})"
            pattern = f"(?:(?:{name}|(?:gnu )?{abbrev}) {published_by}~{major}|{compact_name}){minor_suffix}"
            yield Rule(
                f"{family}-{version}-or-later", pattern + or_later, "version", 0.95
            )
            yield Rule(
                f"{family}-{version}",
                f"{pattern}|version {major}{minor_suffix} of the {name}",
                "version",
                0.95,
            )


def _creative_commons_rules() -> Iterator[Rule]:
    """Yield versioned and unversioned rules for each Creative Commons variant, by abbreviation, full name or URL."""
    for terms in (("nc", "nd"), ("nc", "sa"), ("nc",), ("nd",), ("sa",), ()):
        label = "-".join(["cc-by", *terms])
        abbrev = " ".join(["by", *terms])
        full_name = " ".join(["attribution", *(_CC_TERMS[term] for term in terms)])
        pattern = f"(?:(?:CC|CREATIVECOMMONS org licenses) {abbrev}|creative COMMONS (?:{abbrev}|{full_name}))"
        for version in _CC_VERSIONS:
            yield Rule(
                f"{label}-{version}",
                f"{pattern} (?:license )?~{version.replace('.', ' ')}",
                "version",
                0.95,
            )
        yield Rule(label, pattern)


RULES = (
    *_parse_rules(_DENIAL_PATTERNS, "denial", 1.0),
    *_parse_rules(_TEXT_PATTERNS, "text", 1.0),
    *_parse_rules(_LINK_PATTERNS, "link", 0.95),
    *_parse_rules(_VERSION_PATTERNS, "version", 0.95),
    *_gnu_version_rules(),
    *_creative_commons_rules(),
    *_parse_rules(_NAME_PATTERNS, "name", 0.8),
    *_parse_rules(_NOTICE_PATTERNS, "notice", 0.6),
    *_parse_rules(_ABBREVIATION_PATTERNS, "abbreviation", 0.4),
)
