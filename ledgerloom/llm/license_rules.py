"""License detection rules, written as regular expressions over lowercase words separated by single spaces.

Punctuation is stripped before matching, so `Apache-2.0` becomes `apache 2 0` and a URL is split into words. Every
pattern starts with a literal word, used as its prefilter keyword, and matches at most `MAX_RULE_WORDS` words. The
macro `<v>` matches an optional version prefix, `<l>` both "license" and "licence", and `<later>` forms of "or later".
"""

from __future__ import annotations

import re
from typing import NamedTuple

MAX_RULE_WORDS = 24

# Label for rules that only suppress the matches they contain or overlap.
VETO_LABEL = "-"

_PATTERN_MACROS = {
    "<v>": "(?:version |ver |v ?)?",
    "<l>": "licen[sc]e",
    "<later>": "or (?:at your option )?(?:any )?(?:later|newer|higher)",
}


class LicenseRule(NamedTuple):
    """A license detection rule. When two detections overlap, the lower `priority` value takes precedence."""

    label: str
    pattern: str
    priority: int
    confidence: float

    @property
    def keyword(self) -> str:
        match = re.match(r"[^\W_]+(?= |$|\(\?: )", self.pattern)
        if not match:
            raise ValueError(
                f"A pattern must begin with a whole plain word: {self.pattern}"
            )
        return match[0]


# False positives: phrases that match a license pattern but do not grant a license.
_NEGATION_RULES = """
-  not (?:licen[sc]ed|released|distributed|available|published) under (?:the |a |an )?(?:gnu )?[^ ]+
-  no longer (?:licen[sc]ed|released|distributed|available) under (?:the |a |an )?(?:gnu )?[^ ]+
-  not (?:in|part of) the public domain
-  not covered by (?:the |a |an )?(?:gnu )?[^ ]+
-  incompatible with (?:the )?(?:gnu )?[^ ]+
-  compatible with (?:the )?(?:gnu )?[^ ]+
-  public domain (?:names?|suffix(?:es)?|registry|controllers?)
"""

# SPDX identifiers and license URLs.
_SPDX_TAG_RULES = """
mit           spdx <l> identifier mit
mit-0         spdx <l> identifier mit 0
isc           spdx <l> identifier isc
zlib          spdx <l> identifier zlib
x11           spdx <l> identifier x11
ncsa          spdx <l> identifier ncsa
curl          spdx <l> identifier curl
json          spdx <l> identifier json
ruby          spdx <l> identifier ruby
vim           spdx <l> identifier vim
w3c           spdx <l> identifier w3c
openssl       spdx <l> identifier openssl
postgresql    spdx <l> identifier postgresql
unlicense     spdx <l> identifier unlicense
apache-2      spdx <l> identifier apache 2 0
python-2      spdx <l> identifier (?:python|psf) 2 0
php-3         spdx <l> identifier php 3 01?
mit           opensource org licenses? mit
isc           opensource org licenses? isc
bsd-2-clause  opensource org licenses? bsd 2 clause
bsd-3-clause  opensource org licenses? bsd 3 clause
zlib          opensource org licenses? zlib
apache-2      apache org licenses license 2 0
apache-1.1    apache org licenses license 1 1
gpl           gnu org (?:licenses|copyleft) gpl
gpl-2         gnu org licenses (?:old licenses )?gpl 2 0
gpl-3         gnu org licenses gpl 3 0
lgpl          gnu org (?:licenses|copyleft) (?:lgpl|lesser)
lgpl-2.1      gnu org licenses (?:old licenses )?lgpl 2 1
lgpl-3        gnu org licenses lgpl 3 0
agpl-3        gnu org licenses agpl(?: 3 0)?
gfdl          gnu org (?:licenses|copyleft) fdl
mpl-2         mozilla org (?:en us )?mpl 2 0
mpl-1.1       mozilla org (?:en us )?mpl (?:mpl )?1 1
epl-1         eclipse org legal epl v10
epl-2         eclipse org legal epl (?:2 0|v20)
bsl-1         boost org license 1 0
unlicense     unlicense org
wtfpl         wtfpl net
ofl           scripts sil org ofl
ofl           openfontlicense org
odbl          opendatacommons org licenses odbl
odc-by        opendatacommons org licenses by
pddl          opendatacommons org licenses pddl
ogl-uk        nationalarchives gov uk doc open government licence
cc-by         creativecommons org licenses by
cc-by-sa      creativecommons org licenses by sa
cc-by-nd      creativecommons org licenses by nd
cc-by-nc      creativecommons org licenses by nc
cc-by-nc-sa   creativecommons org licenses by nc sa
cc-by-nc-nd   creativecommons org licenses by (?:nc nd|nd nc)
cc0           creativecommons org publicdomain zero
public-domain creativecommons org publicdomain mark
"""

# Excerpts from license texts and standard notices.
_NOTICE_RULES = """
mit           permission is hereby granted free of charge to any person obtaining a copy of this software
mit           above copyright notice and this permission notice shall be included in all copies or substantial
bsl-1         permission is hereby granted free of charge to any person or organi[sz]ation obtaining a copy
ofl           permission is hereby granted free of charge to any person obtaining a copy of the font software
unicode       permission is hereby granted free of charge to any person obtaining a copy of (?:the unicode )?data
isc           distribute this software for any purpose with or without fee is hereby granted provided that
0bsd          distribute this software for any purpose with or without fee is hereby granted the software is
hpnd          distribute this software and its documentation for any purpose and without fee is hereby granted
postgresql    documentation for any purpose without fee and without a written agreement is hereby granted
bsd           redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause  endorse or promote products derived from this software without specific prior written permission
bsd-4-clause  advertising materials mentioning features or use of this software must display
openssl       software developed by the openssl project for use in the openssl toolkit
zlib          origin of this software must not be misrepresented
zlib          altered source versions must be plainly marked as such
json          software shall be used for good not evil
apache-2      licensed to the apache software foundation (?:asf )?under one or more contributor
mpl-2         source code form is subject to the terms of the mozilla public <l>(?: v 2 0)?
unlicense     free and unencumbered software released into the public domain
beerware      buy me a beer in return
blessing      author disclaims copyright to this source code
fsfap         copying and distribution of this file with or without modification are permitted in any medium
gfdl          invariant sections no front cover texts and no back cover texts
cc0           waived all copyright and related or neighbou?ring rights
artistic      same terms as perl(?: 5)?(?: itself| programming language)
lppl          lppl maintenance status
public-domain dedicated (?:this work |it )?to the public domain
public-domain placed (?:in|into) the public domain
public-domain released (?:in|into|to) the public domain
public-domain work of the (?:united states|u s|us) (?:federal )?government
proprietary   unauthorized (?:copying|reproduction|distribution)(?: [^ ]+){0,10}? (?:is|are) strictly prohibited
proprietary   unauthorised (?:copying|reproduction|distribution)(?: [^ ]+){0,10}? (?:is|are) strictly prohibited
proprietary   part of this (?:publication|book|work|document) may be reproduced
proprietary   published broadcast rewritten or redistributed
proprietary   reproduced(?: [^ ]+){0,10}? without (?:the )?(?:prior |express )+written (?:permission|consent)
"""

# Names that identify a specific license.
_NAME_RULES = """
mit           under the mit <l>
mit           under the terms of the mit <l>
mit           licensed under (?:the )?mit
mit           mit (?:expat |x11 |style )?licen[sc]ed?
mit           mit lizenz
mit           licence mit
mit           licencia mit
mit           license mit
mit           expat <l>
mit-0         mit no attribution
apache-2      apache (?:software )?<l> <v>2(?: 0)?
apache-2      apache <v>2 0
apache-2      apache <v>2 licen[sc]ed?
apache-2      apache2 licen[sc]ed?
apache-2      apache lizenz <v>2(?: 0)?
apache-2      asl <v>2 0
apache-1.1    apache (?:software )?<l> <v>1 1
apache-1.0    apache (?:software )?<l> <v>1 0
bsd-1-clause  bsd (?:1|one) clause
bsd-2-clause  bsd (?:2|two) clause
bsd-2-clause  2 clause bsd(?: <l>)?
bsd-2-clause  two clause bsd(?: <l>)?
bsd-2-clause  simplified bsd <l>
bsd-2-clause  freebsd <l>
bsd-3-clause  bsd (?:3|three) clause
bsd-3-clause  3 clause bsd(?: <l>)?
bsd-3-clause  three clause bsd(?: <l>)?
bsd-3-clause  new bsd <l>
bsd-3-clause  modified bsd <l>
bsd-3-clause  revised bsd <l>
bsd-3-clause  eclipse distribution <l>
bsd-4-clause  bsd (?:4|four) clause
bsd-4-clause  original bsd <l>
bsd-clear     clear bsd <l>
bsd-clear     bsd 3 clause clear
bsd-patent    bsd 2 clause (?:plus )?patent
0bsd          0bsd
0bsd          bsd zero clause
0bsd          zero clause bsd(?: <l>)?
isc           isc licen[sc]ed?
x11           x11 <l>
zlib          zlib (?:libpng )?<l>
libpng        libpng <l>
bsl-1         boost software <l>
bsl-1         bsl 1 0
ncsa          illinois ncsa open source <l>
postgresql    postgresql <l>
openssl       openssl <l>
openldap      openldap public <l>
python-2      python software foundation <l>
python-2      psf <l>(?: agreement)?
php-3         php <l> <v>3(?: 01?)?
ruby          ruby <l>
zpl           zope public <l>
w3c           w3c software (?:and document )?(?:notice and )?<l>
unicode       unicode (?:inc )?<l>(?: agreement| v3)?
upl           universal permissive <l>
blueoak       blue oak model <l>
mulan-psl     mulan (?:psl|permissive software <l>)
afl           academic free <l>
ecl           educational community <l>
ms-pl         microsoft public <l>
ms-rl         microsoft reciprocal <l>
wtfpl         wtfpl
beerware      beer ware <l>
beerware      beerware
unlicense     unlicense
artistic-1    artistic (?:<l> )?<v>1 0
artistic-2    artistic (?:<l> )?<v>2 0
gpl-1         general public <l> (?:gpl )?<v>1(?: 0)?
gpl-2         general public <l> (?:gpl )?<v>2(?: 0)?
gpl-3         general public <l> (?:gpl )?<v>3(?: 0)?
gpl-2+        general public <l> (?:gpl )?<v>2(?: 0)? <later>
gpl-3+        general public <l> (?:gpl )?<v>3(?: 0)? <later>
gpl-2         general public <l> as published by the free software foundation version 2
gpl-3         general public <l> as published by the free software foundation version 3
gpl-2+        general public <l> as published by the free software foundation either version 2
gpl-3+        general public <l> as published by the free software foundation either version 3
gpl-2         version 2 of the gnu general public <l>
gpl-3         version 3 of the gnu general public <l>
gpl-2         gpl <v>2(?: 0)?
gpl-3         gpl <v>3(?: 0)?
gpl-2+        gpl <v>2(?: 0)? <later>
gpl-3+        gpl <v>3(?: 0)? <later>
gpl-2         gplv2
gpl-3         gplv3
gpl-2+        gplv2 <later>
gpl-3+        gplv3 <later>
gpl-2         gpl2
gpl-3         gpl3
lgpl-2        lgpl <v>2(?: 0)?
lgpl-2.1      lgpl <v>2 1
lgpl-3        lgpl <v>3(?: 0)?
lgpl-2        lgplv2
lgpl-2.1      lgplv2 1
lgpl-3        lgplv3
agpl-1        agpl <v>1(?: 0)?
agpl-3        agpl <v>3(?: 0)?
agpl-3        agplv3
gfdl-1.2      free documentation <l> <v>1 2
gfdl-1.3      free documentation <l> <v>1 3
gfdl-1.2      gfdl <v>1 2
gfdl-1.3      gfdl <v>1 3
mpl-1.1       mozilla public <l> <v>1 1
mpl-2         mozilla public <l> <v>2(?: 0)?
mpl-1.1       mpl <v>1 1
mpl-2         mpl <v>2 0
mpl-2         mplv2
npl           netscape public <l>
epl-1         eclipse public <l> <v>1 0
epl-2         eclipse public <l> <v>2 0
epl-1         epl <v>1 0
epl-2         epl <v>2 0
cpl           common public <l>
cpal          common public attribution <l>
ipl           ibm public <l>
cddl          common development and distribution <l>
cddl          cddl <v>1 [01]
eupl          european union public <l>
eupl          eupl <v>1 [012]
cecill        cecill (?:<v>[12]|<l>|free software)
cecill-b      cecill b
cecill-c      cecill c
osl           open software <l> <v>[123]
apsl          apple public source <l>
qpl           q public <l>
rpl           reciprocal public <l>
lppl          latex project public <l>
nasa          nasa open source agreement
sleepycat     sleepycat <l>
ofl           open font <l>
ofl           ofl 1 [01]
sspl          server side public <l>
sspl          sspl <v>1
busl          business source <l>
busl          busl 1 1
elastic-2     elastic <l> <v>2(?: 0)?
fsl           functional source <l>
commons-clause commons clause (?:<l> )?(?:condition|restriction)
polyform      polyform (?:noncommercial|shield|strict|perimeter|small business|free trial|internal use)
hippocratic   hippocratic <l>
openrail      openrail(?: m)?
openrail      open rail m
openrail      responsible ai <l>
cc-by         cc by (?:[1-4] [05]|licen[sc]ed?|lizenz)
cc-by-sa      cc by sa
cc-by-nd      cc by nd
cc-by-nc      cc by nc
cc-by-nc-sa   cc by nc sa
cc-by-nc-nd   cc by (?:nc nd|nd nc)
cc-by         creative commons attribution
cc-by-sa      creative commons attribution share ?alike
cc-by-nd      creative commons attribution no ?deriv(?:s|atives?)
cc-by-nc      creative commons attribution non ?commercial
cc-by-nc-sa   creative commons attribution non ?commercial share ?alike
cc-by-nc-nd   creative commons attribution non ?commercial no ?deriv(?:s|atives?)
cc-by-sa      creative commons attribution partage dans les mêmes conditions
cc-by-nc      creative commons attribution pas d[ ’]utilisation commerciale
cc-by         creative commons namensnennung
cc-by-sa      creative commons namensnennung weitergabe unter gleichen bedingungen
cc-by-nc      creative commons namensnennung (?:nicht ?kommerziell|keine kommerzielle nutzung)
cc-by         creative commons (?:atribución|reconocimiento)
cc-by-sa      creative commons (?:atribución|reconocimiento) compartir ?igual
cc-by-nc      creative commons (?:atribución|reconocimiento) no ?comercial
cc0           cc0
cc0           cc zero
cc0           creative commons (?:zero|cc0|public domain dedication)
odbl          open database <l>
odbl          odbl
odc-by        open data commons attribution
pddl          public domain dedication and <l>
cdla-permissive community data <l> agreement permissive
cdla-sharing  community data <l> agreement sharing
ogl-uk        open government licence <v>[123] 0
etalab        licence ouverte
dl-de         datenlizenz deutschland
fal           free art <l>
fal           licence art libre
opl           open publication <l>
"""

# LGPL and AGPL names contain the GPL's name, so these rules must take precedence over the GPL rules.
_QUALIFIED_NAME_RULES = """
lgpl          lesser (?:gnu )?general public <l>
lgpl          library general public <l>
lgpl          lesser gpl
lgpl-2        library general public <l> (?:as published by the free software foundation (?:either )?)?<v>2
lgpl-2.1      lesser general public <l> (?:as published by the free software foundation (?:either )?)?<v>2 1
lgpl-3        lesser general public <l> (?:as published by the free software foundation (?:either )?)?<v>3
agpl          affero (?:gnu )?(?:general public <l>|gpl)
agpl-3        affero general public <l> (?:as published by the free software foundation (?:either )?)?<v>3
"""

# Unversioned license families and rights-reserved statements.
_MENTION_RULES = """
gpl           general public <l>
gpl           gnu gpl
gpl           gnu public <l>
gpl           gpl licen[sc]ed?
gpl           licence publique générale
gpl           licencia pública general
lgpl          lgpl
agpl          agpl
gfdl          free documentation <l>
gfdl          gfdl
apache        apache (?:software )?licen[sc]ed?
bsd           bsd (?:style |like )?licen[sc]ed?
mpl           mozilla public <l>
epl           eclipse public <l>
artistic      perl artistic <l>
ogl           open government licence
cc            creative commons
cc            some rights reserved
public-domain public domain
public-domain gemeinfrei
public-domain domaine public
public-domain dominio público
proprietary   all rights reserved
proprietary   alle rechte vorbehalten
proprietary   tous droits réservés
proprietary   todos los derechos reservados
proprietary   todos os direitos reservados
proprietary   tutti i diritti (?:sono )?riservati
proprietary   alle rechten voorbehouden
proprietary   proprietary and confidential
proprietary   confidential and proprietary
eula          end user <l> agreement
non-commercial noncommercial (?:use|purposes) only
non-commercial non commercial (?:use|purposes) only
non-commercial personal use only
"""


def _parse_rules(
    rules_text: str, priority: int, confidence: float
) -> list[LicenseRule]:
    expanded = re.sub(
        "|".join(_PATTERN_MACROS), lambda match: _PATTERN_MACROS[match[0]], rules_text
    )
    return [
        LicenseRule(*line.split(maxsplit=1), priority, confidence)
        for line in expanded.strip().splitlines()
    ]


RULES = (
    *_parse_rules(_NEGATION_RULES, 0, 0.0),
    *_parse_rules(_SPDX_TAG_RULES, 1, 1.0),
    *_parse_rules(_NOTICE_RULES, 2, 0.95),
    *_parse_rules(_QUALIFIED_NAME_RULES, 3, 0.9),
    *_parse_rules(_NAME_RULES, 4, 0.9),
    *_parse_rules(_MENTION_RULES, 5, 0.6),
)
