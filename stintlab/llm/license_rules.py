"""Signature rules for licenses and other rights statements, in descending priority.

Each line has the format `label: keywords: pattern`. Patterns are regular expressions over whole
lowercase words separated by single spaces, so "GPL-2.0" is `gpl 2 0`. An underscore matches any
single word. Every match of a pattern must contain one of its keywords as a whole word.
"""

from typing import NamedTuple


class Signature(NamedTuple):
    """A detection rule. `confidence` is how reliably a match means the text is under its terms."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    confidence: float


# Machine-readable SPDX tags.
TAG_RULES = """
0bsd: 0bsd: spdx license identifier 0bsd
agpl-3.0: spdx: spdx license identifier agpl 3 0( only| or later)?
apache-2.0: spdx: spdx license identifier apache 2 0
bsd-2-clause: spdx: spdx license identifier bsd 2 clause
bsd-3-clause: spdx: spdx license identifier bsd 3 clause
bsl-1.0: spdx: spdx license identifier bsl 1 0
cc0-1.0: spdx: spdx license identifier cc0 1 0
epl-2.0: spdx: spdx license identifier epl 2 0
gpl-2.0: spdx: spdx license identifier gpl 2 0( only| or later)?
gpl-3.0: spdx: spdx license identifier gpl 3 0( only| or later)?
isc: spdx: spdx license identifier isc
lgpl-2.1: spdx: spdx license identifier lgpl 2 1( only| or later)?
lgpl-3.0: spdx: spdx license identifier lgpl 3 0( only| or later)?
mit: spdx: spdx license identifier mit
mit-0: spdx: spdx license identifier mit 0
mpl-2.0: spdx: spdx license identifier mpl 2 0
unlicense: spdx: spdx license identifier unlicense
zlib: spdx: spdx license identifier zlib
"""

# Excerpts from license texts, and license URLs.
LICENSE_TEXT_RULES = r"""
0bsd: hereby: for any purpose with or without fee is hereby granted the software is provided
agpl-3.0: remotely: offer all users interacting with it remotely through a computer network
agpl-3.0: agpl: gnu org licenses agpl 3 0
apache-1.1: apache: this product includes software developed by the apache software foundation
apache-2.0: apache: apache org licenses license 2 0
apache-2.0: reproduction: terms and conditions for use reproduction and distribution
artistic: semblance: maintains some semblance of artistic control
beerware: beer: you can buy me a beer in return
blueoak-1.0.0: everyone: gives everyone as much permission to work with this software as possible
bsd: redistribution: redistribution and use in source and binary forms with or without modification
bsd-3-clause: endorse: neither the name of (_ ){1,12}may be used to endorse or promote products
bsd-3-clause-clear: patent: no express or implied licenses to any party s patent rights are granted
bsd-4-clause: advertising: all advertising materials mentioning features or use of this software
bsl-1.0: organization: to any person or organization obtaining a copy of the software
bsl-1.0: boost: boost org license 1 0 txt
busl-1.1: grant: may make an additional use grant above permitting limited production use
cc-by: creativecommons: creativecommons org licenses by [1-4] [05]
cc-by-nc: creativecommons: creativecommons org licenses by nc [1-4] [05]
cc-by-nc-nd: creativecommons: creativecommons org licenses by (nc nd|nd nc) [1-4] [05]
cc-by-nc-sa: creativecommons: creativecommons org licenses by nc sa [1-4] [05]
cc-by-nd: creativecommons: creativecommons org licenses by nd [1-4] [05]
cc-by-sa: creativecommons: creativecommons org licenses by sa [1-4] [05]
cc0-1.0: creativecommons: creativecommons org publicdomain zero 1 0
cc0-1.0: waived: waived all copyright and related or neighbou?ring rights
elastic-2.0: hosted: may not provide the software to third parties as a hosted or managed service
epl-1.0: eclipse: eclipse org legal epl v10
epl-2.0: eclipse: eclipse org legal epl (2 0|v20)
fsfap: royalty: are permitted in any medium without royalty provided the copyright notice
fsful: unlimited: gives unlimited permission to copy (distribute and modify|and or distribute) it
gfdl: invariant: with no invariant sections (with )?no front cover texts
gpl-2.0: gpl: gnu org licenses (old licenses )?gpl 2 0
gpl-2.0: freedom: licenses for most software are designed to take away your freedom
gpl-3.0: gpl: gnu org licenses gpl 3 0
gpl-3.0: copyleft: gnu general public license is a free copyleft license for software
hpnd: supporting: copyright notice and this permission notice appear in supporting documentation
ijg: jpeg: based in part on the work of the independent jpeg group
isc: hereby: for any purpose with or without fee is hereby granted provided that
json: evil: the software shall be used for good not evil
lgpl-2.1: lgpl: gnu org licenses (old licenses )?lgpl 2 1
lgpl-3.0: lgpl: gnu org licenses lgpl 3 0
libpng: png: the png reference library is supplied as is
mit: hereby: permission is hereby granted free of charge to any person obtaining a copy of this
mit: opensource: opensource org licenses? mit
mpl-2.0: mpl: if a copy of the mpl was not distributed with this file
mpl-2.0: mpl: mozilla org mpl 2 0
ncsa: deal: to deal with the software without restriction
odbl-1.0: opendatacommons: opendatacommons org licenses odbl
ofl-1.1: font: to any person obtaining a copy of the font software
ogl-uk: nationalarchives: nationalarchives gov uk doc open government licence
openssl: openssl: developed by the openssl project for use in the openssl toolkit
postgresql: hereby: without fee and without a written agreement is hereby granted
public-domain: creativecommons: creativecommons org publicdomain mark 1 0
sqlite-blessing: blessing: in place of a legal notice here is a blessing
sspl-1.0: functionality: make the functionality of the program or a modified version available
unicode: unicode: obtaining a copy of the unicode data files
unlicense: unencumbered: free and unencumbered software released into the public domain
w3c: w3: w3 org consortium legal (\d{4} )?copyright software
zlib: misrepresented: the origin of this software must not be misrepresented
"""

# License names that specify a version or variant.
VERSIONED_NAME_RULES = """
afl-3.0: academic afl: (academic free licen[cs]e|afl) (version |v ?)?3( 0)?
agpl-3.0: affero: (gnu )?affero (general public licen[cs]e|gpl) (_ ){0,9}?(version |v ?)3( 0)?
agpl-3.0: agpl agpl3 agplv3: agpl ?v?3( 0)?
apache-1.1: apache: apache (software )?(licen[cs]e )?(version |v ?)?1 1
apache-2.0: apache: apache (software )?licen[cs]e (version |v ?)?2( 0)?
apache-2.0: apache: apache v?2 0
apsl-2.0: apple apsl: (apple public source licen[cs]e|apsl) (version |v ?)?2( 0)?
artistic-1.0: artistic: artistic (licen[cs]e )?(version |v ?)?1 0
artistic-2.0: artistic: artistic (licen[cs]e )?(version |v ?)?2 0
bsd-2-clause: bsd: bsd (2|two) clause( licen[cs]e)?|(2|two) clause bsd( licen[cs]e)?
bsd-2-clause: bsd freebsd: (simplified bsd|freebsd) licen[cs]e
bsd-3-clause: bsd: bsd (3|three) clause( licen[cs]e)?|(3|three) clause bsd( licen[cs]e)?
bsd-3-clause: bsd: (new|modified|revised) bsd licen[cs]e
bsd-3-clause-clear: bsd: clear bsd licen[cs]e|bsd 3 clause clear
bsd-4-clause: bsd: bsd (4|four) clause|(4 clause|four clause|original) bsd licen[cs]e
0bsd: bsd: bsd zero clause( licen[cs]e)?|zero clause bsd( licen[cs]e)?
cc-by: attribution: creative commons attribution [1-4] [05]
cc-by-nc: nc: cc by nc( [1-4] [05])?
cc-by-nc: attribution: (creative commons )?attribution non ?commercial
cc-by-nc: namensnennung: namensnennung (nicht kommerziell|keine kommerzielle nutzung)
cc-by-nc: commerciale: attribution pas d( |’)utilisation commerciale
cc-by-nc: atribución reconocimiento: (atribución|reconocimiento) no ?comercial
cc-by-nc-nd: nc: cc by nc nd( [1-4] [05])?
cc-by-nc-nd: attribution: (creative commons )?attribution non ?commercial no ?deriv(s|atives?)
cc-by-nc-sa: nc: cc by nc sa( [1-4] [05])?
cc-by-nc-sa: attribution: (creative commons )?attribution non ?commercial share ?alike
cc-by-nd: cc: cc by nd( [1-4] [05])?
cc-by-nd: attribution: (creative commons )?attribution no ?deriv(s|atives?)
cc-by-nd: namensnennung: namensnennung keine bearbeitung(en)?
cc-by-sa: cc: cc by sa( [1-4] [05])?
cc-by-sa: attribution: (creative commons )?attribution share ?alike
cc-by-sa: namensnennung: namensnennung weitergabe unter gleichen bedingungen
cc-by-sa: partage: attribution partage dans les mêmes conditions
cc-by-sa: atribución reconocimiento: (atribución|reconocimiento) compartir ?igual
cddl-1.0: cddl development: (common development and distribution licen[cs]e|cddl) (version )?1 0
cddl-1.1: cddl development: (common development and distribution licen[cs]e|cddl) (version )?1 1
cecill-2.1: cecill: cecill (licen[cs]e )?(version |v ?)?2 1
cecill-b: cecill: cecill b
cecill-c: cecill: cecill c
ecl-2.0: ecl educational: (educational community licen[cs]e|ecl) (version |v ?)?2 0
elastic-2.0: elastic: elastic licen[cs]e (version |v ?)?2( 0)?
epl-1.0: eclipse epl: (eclipse public licen[cs]e|epl) (version |v ?)?1( 0)?
epl-2.0: eclipse epl: (eclipse public licen[cs]e|epl) (version |v ?)?2( 0)?
eupl-1.1: eupl european: (european union public licen[cs]e|eupl) (version |v ?)?1 1
eupl-1.2: eupl european: (european union public licen[cs]e|eupl) (version |v ?)?1 2
gfdl-1.2: gfdl gnu: (gnu free documentation licen[cs]e|gfdl) (version |v ?)?1 2
gfdl-1.3: gfdl gnu: (gnu free documentation licen[cs]e|gfdl) (version |v ?)?1 3
gpl-1.0: gnu: gnu general public licen[cs]e (_ ){0,9}?(version |v ?)1( 0)?
gpl-2.0: gnu: gnu general public licen[cs]e (_ ){0,9}?(version |v ?)2( 0)?
gpl-2.0: gpl gpl2 gplv2: (gnu )?gpl( version | ?v?)2( 0)?
gpl-2.0: gnu: version 2 of the gnu general public licen[cs]e
gpl-3.0: gnu: gnu general public licen[cs]e (_ ){0,9}?(version |v ?)3( 0)?
gpl-3.0: gpl gpl3 gplv3: (gnu )?gpl( version | ?v?)3( 0)?
gpl-3.0: gnu: version 3 of the gnu general public licen[cs]e
lgpl-2.0: library: (gnu )?library general public licen[cs]e (_ ){0,9}?(version |v ?)2( 0)?
lgpl-2.1: lesser: (gnu )?lesser general public licen[cs]e (_ ){0,9}?(version |v ?)2 1
lgpl-2.1: lgpl lgpl2 lgplv2: lgpl( version | ?v?)2 1
lgpl-3.0: lesser: (gnu )?lesser general public licen[cs]e (_ ){0,9}?(version |v ?)3( 0)?
lgpl-3.0: lgpl lgpl3 lgplv3: lgpl( version | ?v?)3( 0)?
lppl-1.3: latex lppl: (latex project public licen[cs]e|lppl) (either )?(version |v ?)?1 3[a-c]?
mit-0: attribution: mit no attribution( licen[cs]e)?
mpl-1.1: mozilla mpl: (mozilla public licen[cs]e|mpl) (version |v ?)?1 1
mpl-2.0: mozilla mpl: (mozilla public licen[cs]e|mpl) (version |v ?)?2( 0)?
mulanpsl-2.0: mulan: mulan (psl|permissive software licen[cs]e) (version |v ?)?2
odbl-1.0: database odbl: (open database licen[cs]e|odbl) (version |v ?)?1 0
ofl-1.1: font ofl: ((sil )?open font licen[cs]e|ofl) (version |v ?)?1 1
osl-3.0: osl software: (open software licen[cs]e|osl) (version |v ?)?3 0
upl-1.0: permissive upl: (universal permissive licen[cs]e|upl) (version |v ?)?1 0
zpl-2.1: zope zpl: (zope public licen[cs]e|zpl) (version |v ?)?2 1
"""

# Names of licenses and license families.
NAME_RULES = """
afl: academic: academic free licen[cs]e
agpl: affero: (gnu )?affero (general public licen[cs]e|gpl)
agpl: agpl: agpl
apache: apache: apache (software )?licen[cs]e
apsl: apple: apple public source licen[cs]e
artistic: artistic: (perl|under the) artistic licen[cs]e
beerware: beer beerware: beer ?ware licen[cs]e
blueoak-1.0.0: oak: blue oak model licen[cs]e
bsd: bsd: bsd (style )?licen[cs]ed?
bsl-1.0: boost: boost software licen[cs]e
busl-1.1: business: business source licen[cs]e
cc-by: cc: cc by
cc-by: attribution: creative commons attribution
cc-by: namensnennung: creative commons namensnennung
cc0-1.0: cc0 commons: cc0|creative commons zero
cddl: development: common development and distribution licen[cs]e
cdla: cdla community: community data licen[cs]e agreement|cdla (permissive|sharing)
cecill: cecill: cecill
commons-clause: commons: commons clause licen[cs]e condition
cnri-python: cnri: cnri (python |open source )?licen[cs]e
cpal-1.0: attribution: common public attribution licen[cs]e
cpl-1.0: common: common public licen[cs]e
cpol: project: code project open licen[cs]e
dl-de: datenlizenz: datenlizenz deutschland
ecl: educational: educational community licen[cs]e
edl-1.0: eclipse: eclipse distribution licen[cs]e
elastic: elastic: elastic licen[cs]e
epl: eclipse: eclipse public licen[cs]e
erlpl: erlang: erlang public licen[cs]e
etalab: ouverte: licence ouverte
eupl: european: european union public licen[cs]e
free-art: art: free art licen[cs]e|licence art libre
fsl: functional: functional source licen[cs]e
ftl: freetype: freetype (project )?licen[cs]e
gfdl: gfdl gnu: gnu free documentation licen[cs]e|gfdl|gnu fdl
gpl: general: general public license
gpl: gnu: gnu (general )?public licence|gnu public license|gnu gpl
gpl: gpl: (under|licen[cs]e) (the )?gpl|gpl licen[cs]ed?
gpl: gnu: licen(ce publique générale|cia pública general)( de)? gnu
hippocratic: hippocratic: hippocratic licen[cs]e
imagemagick: imagemagick: imagemagick licen[cs]e
ipa-font: ipa: ipa font licen[cs]e
ipl-1.0: ibm: ibm public licen[cs]e
isc: isc: isc licen[cs]ed?
lgpl: lesser library: (gnu )?(lesser|library) (general public licen[cs]e|gpl)
lgpl: lgpl: lgpl
lppl: latex: latex project public licen[cs]e
mit: licence licenced license licensed: (mit|expat) (style )?licen[cs]ed?
mit: licence license: licen[cs]e mit
mit: under: (licen[cs]ed|released|distributed) under (the )?mit
mit: lizenz: unter der mit lizenz
mpl: mozilla: mozilla public licen[cs]e
ms-pl: microsoft: microsoft (public|permissive) licen[cs]e
ms-rl: microsoft: microsoft reciprocal licen[cs]e
nasa-1.3: nasa: nasa open source agreement
ncsa: ncsa: ncsa open source licen[cs]e
npl: netscape: netscape public licen[cs]e
odbl: database: open database licen[cs]e
odc-by: commons: open data commons attribution licen[cs]e
ofl: font: (sil )?open font licen[cs]e
ogl-uk: government: open government licen[cs]e
openldap: openldap: openldap public licen[cs]e
openrail: openrail responsible: openrail|responsible ai licen[cs]e
openssl: openssl: openssl licen[cs]e
opl: publication: open publication licen[cs]e
osl: software: open software licen[cs]e
pddl-1.0: dedication: public domain dedication (and )?licen[cs]e
php: php: php licen[cs]e
polyform: polyform: polyform (noncommercial|shield|small business|strict)
postgresql: postgresql: postgresql licen[cs]e
psf: psf python: (python software foundation|psf) licen[cs]e
qpl-1.0: q: q public licen[cs]e
ruby: ruby: ruby (s )?licen[cs]e
sleepycat: sleepycat: sleepycat (public )?licen[cs]e
spl-1.0: sun: sun public licen[cs]e
sspl-1.0: server sspl: server side public licen[cs]e|sspl
unicode: unicode: unicode (inc )?licen[cs]e
unlicense: unlicense: the unlicense|unlicense org
vim: vim: vim licen[cs]e
w3c: w3c: w3c (software|document) (and document )?(notice and )?licen[cs]e
wtfpl: wtfpl: wtfpl
x11: x11: (mit )?x11 licen[cs]e
zlib: zlib: zlib (libpng )?licen[cs]e
zpl: zope: zope public licen[cs]e
"""

# Rights statements that do not name a license.
STATEMENT_RULES = r"""
copyright: copyright: copyright (c |© ?)?(19|20)\d\d
copyright: ©: © (19|20)\d\d
copyright: urheberrechtlich: urheberrechtlich geschützt
creative-commons: commons: creative commons
no-derivatives: derivative: no derivative works
no-mining: mining: (rights (for|of) )?text and data mining (is prohibited|ai training|are reserved)
no-mining: train: (may|must) not be used to train (_ ){0,3}(ai|models?)
no-reproduction: reproduced: no part of this _ may be reproduced
no-reproduction: rewritten: may not be published broadcast rewritten or redistributed
no-reproduction: prohibited: unauthori[sz]ed (copying|reproduction|use) (_ ){0,8}prohibited
non-commercial: only: for (personal (and )?)?non ?commercial (use|purposes) only
non-commercial: commercial: not for commercial use|commercial use is (strictly )?prohibited
proprietary: proprietary: proprietary and confidential|confidential and proprietary
proprietary: agreement: end user licen[cs]e agreement
public-domain: domain: (released|placed|dedicated|is) (in|into|to) the public domain
public-domain: gemeinfrei: gemeinfrei
public-domain: domaine dominio: dans le domaine public|(de|en el) dominio público
research-only: research: for (academic )?research (use|purposes) only
reserved: reserved: all rights reserved
reserved: vorbehalten: alle rechte vorbehalten
reserved: réservés: tous droits réservés
reserved: reservados: todos (los derechos|os direitos) reservados
reserved: riservati: tutti i diritti (sono )?riservati
reserved: voorbehouden: alle rechten voorbehouden
some-reserved: reserved: some rights reserved
us-government: government: work of the (u s|united states) (federal )?government
"""


def parse_signatures(lines: str, priority: int, confidence: float) -> list[Signature]:
    """Parse a block of rule lines into signatures with the given priority and confidence."""
    fields = (line.split(": ", 2) for line in lines.strip().splitlines())
    return [
        Signature(label, tuple(keywords.split()), pattern, priority, confidence)
        for label, keywords, pattern in fields
    ]


SIGNATURES = (
    *parse_signatures(TAG_RULES, 5, 1.0),
    *parse_signatures(LICENSE_TEXT_RULES, 4, 0.95),
    *parse_signatures(VERSIONED_NAME_RULES, 3, 0.9),
    *parse_signatures(NAME_RULES, 2, 0.7),
    *parse_signatures(STATEMENT_RULES, 1, 0.5),
)
