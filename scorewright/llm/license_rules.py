"""Rules that match licences and terms of use, listed in tie-breaking order.

Each line holds a label and a regular expression. Patterns match whole words in text normalised to
lower-case words separated by single spaces, so "GPL-2.0" becomes ``gpl 2 0``. Each pattern needs at
least one literal word outside all groups; these words are its keywords. The label ``-`` marks false
positives: wording that only resembles a licence statement.
"""

from __future__ import annotations

import re
from typing import NamedTuple

MAX_KEYWORDS = 3
NO_LABEL = "-"

# Mentions of a licence family.
_MENTION_RULES = """
mit            mit licen[sc](e|es|ed)
mit            licen[sc]e mit
mit            under (the )?mit terms
mit            expat licen[sc]e
apache         apache (software )?licen[sc](e|es|ed)
apache         licen[sc]e apache
gpl            (gnu )?general public licen[sc]es?
gpl            gnu gpl
gpl            gpl licen[sc](e|es|ed)
gpl            licen[sc]e gpl
gpl            under the gpl
gpl            licence publique g[ée]n[ée]rale
gpl            licencia p[úu]blica general
lgpl           (gnu )?(lesser|library) general public licen[sc]e
lgpl           lgpl
agpl           affero general public licen[sc]e
agpl           affero gpl
agpl           agpl
gfdl           (gnu )?free documentation licen[sc]e
gfdl           gfdl
bsd            bsd (style |like )?licen[sc](e|es|ed)
bsd            licen[sc]e bsd
bsd            berkeley software distribution licen[sc]e
mpl            mozilla public licen[sc]e
epl            eclipse public licen[sc]e
edl            eclipse distribution licen[sc]e
cpl            common public licen[sc]e
cddl           common development and distribution licen[sc]e
cddl           cddl
eupl           european union public licen[sc]e
eupl           eupl
cecill         cecill
isc            isc licen[sc](e|ed)
zlib           zlib (libpng )?licen[sc]e
boost          boost software licen[sc]e
artistic       perl artistic licen[sc]e
artistic       under the artistic licen[sc]e
python         python software foundation licen[sc]e
python         psf licen[sc]e
php            php licen[sc]e
ruby           ruby licen[sc]e
openssl        openssl licen[sc]e
postgresql     postgresql licen[sc]e
ncsa           ncsa open source licen[sc]e
x11            x11 licen[sc]e
vim            vim licen[sc]e
w3c            w3c (software|document|software and document) (notice and )?licen[sc]e
unicode        unicode (data files and software )?licen[sc]e
ofl            (sil )?open font licen[sc]e
lppl           latex project public licen[sc]e
afl            academic free licen[sc]e
osl            open software licen[sc]e
ecl            educational community licen[sc]e
ms-pl          microsoft public licen[sc]e
ms-rl          microsoft reciprocal licen[sc]e
apsl           apple public source licen[sc]e
ipl            ibm public licen[sc]e
npl            netscape public licen[sc]e
zpl            zope public licen[sc]e
upl            universal permissive licen[sc]e
mulan          mulan (permissive software licen[sc]e|psl)
blueoak        blue oak model licen[sc]e
sspl           server side public licen[sc]e
sspl           sspl
busl           business source licen[sc]e
elastic        elastic licen[sc]e
polyform       polyform (noncommercial|shield|perimeter|strict|small business|free trial)
commons-clause commons clause
hippocratic    hippocratic licen[sc]e
rail           responsible ai licen[sc]e
rail           openrail
wtfpl          wtfpl
beerware       beer ware licen[sc]e
beerware       beerware
unlicense      the unlicense
cc             creative commons
cc0            cc0
odbl           open database licen[sc]e
odbl           odbl
odc-by         open data commons attribution
pddl           public domain dedication and licen[sc]e
cdla           community data licen[sc]e agreement
ogl            open government licen[sc]e
etalab         licence ouverte
dl-de          datenlizenz deutschland
fal            free art licen[sc]e
fal            licence art libre
public-domain  (in|into|to) the public domain
public-domain  gemeinfrei
public-domain  (dans|du) (le )?domaine public
public-domain  dominio p[úu]blico
eula           end user licen[sc]e agreement
eula           eula
proprietary    all rights reserved
proprietary    alle rechte vorbehalten
proprietary    tous droits r[ée]serv[ée]s
proprietary    todos los derechos reservados
proprietary    todos os direitos reservados
proprietary    tutti i diritti riservati
proprietary    alle rechten voorbehouden
proprietary    proprietary and confidential
proprietary    confidential and proprietary
"""

# Mentions of a specific licence version or variant.
_VERSION_RULES = """
apache-2.0     apache (software )?(licen[sc]e )?(version |v ?)?2 0
apache-2.0     apache (licen[sc]e )?(version |v ?)2
apache-1.1     apache (software )?licen[sc]e (version |v ?)?1 1
apache-2.0     apache org licenses license 2 0
gpl-1.0        (gnu )?general public licen[sc]e (version |v ?)1( 0)?
gpl-2.0        (gnu )?general public licen[sc]e (version |v ?)2( 0)?
gpl-3.0        (gnu )?general public licen[sc]e (version |v ?)3( 0)?
gpl-2.0        gpl (version |v ?)?2( 0)?
gpl-3.0        gpl (version |v ?)?3( 0)?
gpl-2.0        gplv2
gpl-3.0        gplv3
lgpl-2.0       (gnu )?library general public licen[sc]e (version |v ?)2( 0)?
lgpl-2.1       (gnu )?lesser general public licen[sc]e (version |v ?)2 1
lgpl-3.0       (gnu )?lesser general public licen[sc]e (version |v ?)3( 0)?
lgpl-2.1       lgpl (version |v ?)?2 1
lgpl-3.0       lgpl (version |v ?)?3( 0)?
lgpl-2.1       lgplv2 1
lgpl-3.0       lgplv3
agpl-3.0       affero general public licen[sc]e (version |v ?)3( 0)?
agpl-3.0       agpl (version |v ?)?3( 0)?
agpl-3.0       agplv3
gfdl-1.2       free documentation licen[sc]e (version |v ?)1 2
gfdl-1.3       free documentation licen[sc]e (version |v ?)1 3
bsd-2-clause   bsd (2|two) clause
bsd-3-clause   bsd (3|three) clause
bsd-4-clause   bsd (4|four) clause
bsd-2-clause   (2|two) clause bsd
bsd-3-clause   (3|three) clause bsd
bsd-4-clause   (4|four) clause bsd
bsd-2-clause   simplified bsd licen[sc]e
bsd-2-clause   freebsd licen[sc]e
bsd-3-clause   (new|revised|modified) bsd licen[sc]e
bsd-4-clause   original bsd licen[sc]e
0bsd           0bsd
0bsd           zero clause bsd
mit-0          mit no attribution
mpl-1.1        mozilla public licen[sc]e (version |v ?)?1 1
mpl-2.0        mozilla public licen[sc]e (version |v ?)?2 0
mpl-2.0        mpl (v ?)?2 0
epl-1.0        eclipse public licen[sc]e (version |v ?)?1 0
epl-2.0        eclipse public licen[sc]e (version |v ?)?2 0
epl-2.0        epl 2 0
eupl-1.1       eupl (version |v ?)?1 1
eupl-1.2       eupl (version |v ?)?1 2
cddl-1.0       cddl (version |v ?)?1 0
cddl-1.1       cddl (version |v ?)?1 1
cecill-b       cecill b
cecill-c       cecill c
artistic-2.0   artistic licen[sc]e (version |v ?)?2 0
ofl-1.1        open font licen[sc]e (version |v ?)?1 1
afl-3.0        academic free licen[sc]e (version |v ?)?3 0
osl-3.0        open software licen[sc]e (version |v ?)?3 0
cc-by          cc by [1-4] [05]
cc-by          cc by licen[sc]e
cc-by-sa       cc by sa
cc-by-nd       cc by nd
cc-by-nc       cc by nc
cc-by-nc-sa    cc by nc sa
cc-by-nc-nd    cc by nc nd
cc-by          creative commons attribution
cc-by-sa       creative commons attribution (share ?alike)
cc-by-nd       creative commons attribution (no ?deriv(s|atives|ative works))
cc-by-nc       creative commons attribution (non ?commercial)
cc-by-nc-sa    creative commons attribution (non ?commercial) (share ?alike)
cc-by-nc-nd    creative commons attribution (non ?commercial) (no ?deriv(s|atives|ative works))
cc-by          creative commons namensnennung
cc-by-sa       creative commons namensnennung weitergabe unter gleichen bedingungen
cc-by-nc       creative commons namensnennung nicht kommerziell
cc-by          creativecommons org licenses by
cc-by-sa       creativecommons org licenses by sa
cc-by-nd       creativecommons org licenses by nd
cc-by-nc       creativecommons org licenses by nc
cc-by-nc-sa    creativecommons org licenses by nc sa
cc-by-nc-nd    creativecommons org licenses by nc nd
cc0            creativecommons org publicdomain zero
cc0            creative commons (zero|cc0)
public-domain  creativecommons org publicdomain mark
mit            opensource org licenses? mit
isc            opensource org licenses? isc
unlicense      unlicense org
mit            spdx license identifier mit
mit-0          spdx license identifier mit 0
isc            spdx license identifier isc
zlib           spdx license identifier zlib
boost          spdx license identifier bsl 1 0
busl           spdx license identifier busl 1 1
unlicense      spdx license identifier unlicense
python         spdx license identifier (python|psf) 2 0
"""

# Wording from the text of a licence or of its standard notice.
_LICENSE_TEXT_RULES = """
mit            permission is hereby granted free of charge to any person obtaining a copy
mit            this permission notice shall be included in all copies or substantial portions
isc            distribute this software for any purpose with or without fee is hereby granted
bsd            redistribution and use in source and binary forms with or without modification
bsd            redistributions of source code must retain the above copyright notice
bsd-3-clause   may be used to endorse or promote products derived from this software
bsd-4-clause   all advertising materials mentioning features or use of this software
apache         unless required by applicable law or agreed to in writing software distributed
apache         licensed to the apache software foundation (asf )?under one or more contributor
apache-2.0     terms and conditions for use reproduction and distribution
gpl            should have received a copy of the gnu general public license
lgpl           should have received a copy of the gnu (lesser|library) general public license
agpl           should have received a copy of the gnu affero general public license
gpl-2.0        gnu general public license as published by the free ([a-z]+ ){2,3}version 2
gpl-3.0        gnu general public license as published by the free ([a-z]+ ){2,3}version 3
gpl-3.0        is a free copyleft license for software and other kinds of works the licenses
gfdl           permission is granted to copy distribute and or modify this document
gfdl           with no invariant sections no front cover texts
mpl-2.0        if a copy of the mpl was not distributed with this file
epl            this program and the accompanying materials are made available under the terms
cddl           include this cddl header in each file
zlib           the origin of this software must not be misrepresented
zlib           altered source versions must be plainly marked as such
boost          free of charge to any person or organization obtaining a copy of the software
postgresql     for any purpose without fee and without a written agreement is hereby granted
json           the software shall be used for good not evil
artistic       under the same terms as perl itself
ofl            this font software is licensed under
unlicense      free and unencumbered software released into the public domain
cc0            has waived all copyright and related or neighbou?ring rights
beerware       you can buy me a beer in return
cc-by          permits unrestricted use distribution and reproduction in any medium
proprietary    no part of this (publication|book|work|document) may be reproduced
proprietary    unauthori[sz]ed (copying|reproduction) ([a-z]+ ){0,6}is strictly prohibited
proprietary    may not be published broadcast rewritten or redistributed
proprietary    without the (express |prior ){1,2}written (permission|consent) of the publishers?
"""

# False positives: negated statements and names unrelated to licences.
_EXCLUSION_RULES = """
-              (not|never|no longer) (licen[sc]ed|released|available) under the mit licen[sc]e
-              (not|never|no longer) (licen[sc]ed|released|available) under the apache licen[sc]e
-              (not|never|no longer) (licen[sc]ed|released|available) under the (gnu )?[al]?gpl
-              (not|never|no longer) (licen[sc]ed|released) under the (gnu )?general public
-              not (yet )?in the public domain
-              mit license plates?
-              apache (http server|httpd|tomcat|spark|kafka) (version )?2 0
-              creative commons (summit|board|staff|community|movement)
"""

# (rules, confidence) pairs in ascending priority, from the weakest evidence to the strongest.
RULE_TIERS = (
    (_MENTION_RULES, 0.7),
    (_VERSION_RULES, 0.9),
    (_LICENSE_TEXT_RULES, 1.0),
    (_EXCLUSION_RULES, 0.0),
)


class Rule(NamedTuple):
    """A licence detection rule. When detections overlap, the higher ``priority`` wins."""

    label: str
    pattern: str
    priority: int = 0
    confidence: float = RULE_TIERS[0][1]

    def keywords(self) -> list[str]:
        """Return the longest literal words that every match must contain."""
        masked, n_replaced = self.pattern, 1
        while n_replaced:
            masked, n_replaced = re.subn(r"\([^()]*\)|\[[^\[\]]*\]| [?*{]", "#", masked)
        words = [
            word for word in masked.split(" ") if word.isalnum() and "|" not in masked
        ]
        if not words:
            raise ValueError(
                f"No keyword stands outside the groups of {self.pattern!r}"
            )
        return sorted(words, key=len, reverse=True)[:MAX_KEYWORDS]


RULES = tuple(
    Rule(*line.split(maxsplit=1), priority, confidence)
    for priority, (lines, confidence) in enumerate(RULE_TIERS)
    for line in lines.strip().splitlines()
)
