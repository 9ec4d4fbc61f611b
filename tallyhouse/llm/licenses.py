"""License detection with ordered signature rules.

A signature is a regular expression over the normalised text: lower-case words
joined by single spaces. It only runs on texts that hold its keyword, so
ordinary prose costs one pass over its words. Where detections overlap, one
that lies inside another of the same or a higher priority is dropped: the
title "general public license" inside an affero notice is no finding of its
own.

Signatures are expressions for the forms in which a license is declared: an
identifier tag, a notice, an address, its title, or a sentence that only its text
has. Short names such as "GPL v3" are also used for other things, so they count
after a notice or the word "license", or before it, and in a list that a notice
begins: "MIT OR Apache-2.0" has two labels. Each span tells the version named.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.common import encoded
from tallyhouse.sources.tables import read_table

# Phrases that always count, wherever they stand, and their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# ASCII letters become lower case, digits and bytes of other scripts stay, all else separates words.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


@dataclass(frozen=True)
class Signature:
    label: str
    keyword: str
    pattern: str
    priority: int
    score: float


# Label, keyword, title, identifier and address of each license, as expressions over normalised text.
LICENSES = """
0bsd          | bsd        | (?:zero clause|0) bsd license                           | 0bsd               | opensource org licenses 0bsd
afl           | academic   | academic free license                                   | afl \\d \\d        | opensource org licenses afl
agpl          | affero     | affero general public license                           | agpl \\d \\d       | gnu org licenses agpl
apache        | apache     | apache (?:software )?licen[sc]e                         | apache \\d \\d     | apache org licenses license
apsl          | apple      | apple public source license                             | apsl \\d \\d       | opensource apple com apsl
artistic      | artistic   | artistic license                                        | artistic \\d \\d   | perlfoundation org artistic
beerware      | beerware   | beerware license                                        | beerware           | people freebsd org phk
blueoak       | blue       | blue oak model license                                  | blueoak \\d \\d \\d | blueoakcouncil org license
bsd           | bsd        | (?:(?:new|modified|simplified|revised|original|2 clause|3 clause|4 clause) )*bsd (?:style |\\d clause )?(?:(?:new|modified|simplified|revised|original|clear) )?licen[sc]e | bsd \\d clause | opensource org licenses bsd
bsl           | boost      | boost software license                                  | bsl 1 0            | boost org license
busl          | business   | business source license                                 | busl 1 1           | mariadb com bsl\\d*
cc-by         | attribution | creative commons attribution(?! (?:share|non|no))      | cc by \\d \\d      | creativecommons org licenses by \\d
cc-by-nc      | attribution | creative commons attribution non ?commercial(?! (?:share|no)) | cc by nc \\d \\d | creativecommons org licenses by nc \\d
cc-by-nc-nd   | attribution | creative commons attribution non ?commercial no ?deriv\\w+ | cc by nc nd \\d \\d | creativecommons org licenses by nc nd
cc-by-nc-sa   | attribution | creative commons attribution non ?commercial share ?alike | cc by nc sa \\d \\d | creativecommons org licenses by nc sa
cc-by-nd      | attribution | creative commons attribution no ?deriv\\w+             | cc by nd \\d \\d   | creativecommons org licenses by nd
cc-by-sa      | attribution | creative commons attribution share ?alike              | cc by sa \\d \\d   | creativecommons org licenses by sa
cc0           | cc0        | cc0 (?:1 0 )?(?:universal|public domain dedication|license) | cc0 1 0        | creativecommons org publicdomain zero
cddl          | distribution | common development and distribution license           | cddl \\d \\d       | opensource org licenses cddl
cecill        | cecill     | cecill (?:free software )?licen[sc]e                    | cecill \\d \\d     | cecill info licences
cpal          | attribution | common public attribution license                      | cpal 1 0           | opensource org licenses cpal
cpl           | common     | common public license                                   | cpl 1 0            | opensource org licenses cpl
ecl           | educational | educational community license                          | ecl \\d \\d        | opensource org licenses ecl
elastic       | elastic    | elastic license                                         | elastic \\d \\d    | elastic co licensing elastic license
epl           | eclipse    | eclipse public license                                  | epl \\d \\d        | eclipse org legal epl
eupl          | european   | european union public licen[sc]e                        | eupl \\d \\d       | joinup ec europa eu \\w+ eupl
fdl           | documentation | free documentation license                           | gfdl \\d \\d       | gnu org licenses fdl
ftl           | freetype   | freetype (?:project )?license                           | ftl                | freetype org license
gpl           | general    | (?<!affero )(?<!lesser )(?<!library )general public licen[sc]e | gpl \\d \\d | gnu org licenses gpl
hpnd          | historical | historical permission notice and disclaimer             | hpnd               | opensource org licenses hpnd
icu           | icu        | icu license                                             | icu                | source icu project org repos icu
ijg           | jpeg       | independent jpeg group(?: s)? license                   | ijg                | ijg org
ipl           | ibm        | ibm public license                                      | ipl 1 0            | opensource org licenses ipl
isc           | isc        | isc license                                             | isc                | opensource org licenses isc
lgpl          | general    | (?:lesser|library) general public licen[sc]e            | lgpl \\d \\d       | gnu org licenses lgpl
lpl           | lucent     | lucent public license                                   | lpl 1 \\d+         | opensource org licenses lpl
lppl          | latex      | latex project public license                            | lppl 1 \\d         | latex project org lppl
miros         | miros      | miros licen[sc]e                                        | miros              | mirbsd org mirlicense
mit           | mit        | mit licen[sc]e                                          | mit                | opensource org licenses mit
mpl           | mozilla    | mozilla public licen[sc]e                               | mpl \\d \\d        | mozilla org mpl
ms-pl         | microsoft  | microsoft public license                                | ms pl              | opensource org licenses ms pl
ms-rl         | microsoft  | microsoft reciprocal license                            | ms rl              | opensource org licenses ms rl
mulan         | mulan      | mulan (?:psl|permissive software license)               | mulanpsl \\d \\d   | license coscl org cn mulanpsl
ncsa          | illinois   | university of illinois ncsa open source license         | ncsa               | opensource org licenses ncsa
odbl          | database   | open (?:data commons open )?database license            | odbl 1 0           | opendatacommons org licenses odbl
ofl           | font       | (?:sil )?open font license                              | ofl 1 \\d          | scripts sil org ofl
openssl       | openssl    | openssl licen[sc]e                                      | openssl            | openssl org source license
osl           | open       | open software license                                   | osl \\d \\d        | opensource org licenses osl
php           | php        | php license                                             | php \\d \\d+       | php net license
postgresql    | postgresql | postgresql licen[sc]e                                   | postgresql         | postgresql org about licence
psf           | python     | python (?:software foundation )?license                 | psf \\d \\d        | docs python org \\w+ license
qpl           | q          | q public license                                        | qpl 1 0            | opensource org licenses qpl
ruby          | ruby       | ruby(?: s)? license                                     | ruby               | ruby lang org \\w+ about license
sspl          | server     | server side public license                              | sspl 1 0           | mongodb com licensing server side
tcl           | tcl        | tcl(?: tk)? license                                     | tcl                | tcl tk software tcltk license
unicode       | unicode    | unicode (?:inc )?license agreement                      | unicode dfs \\d+   | unicode org copyright
unlicense     | unlicense  | the unlicense                                           | unlicense          | unlicense org
upl           | universal  | universal permissive license                            | upl 1 0            | oss oracle com licenses upl
vim           | vim        | vim license                                             | vim                | vimhelp org uganda
w3c           | w3c        | w3c software (?:notice and )?(?:document )?license      | w3c                | w3 org consortium legal
wtfpl         | want       | do what the \\w+ you want to public license             | wtfpl              | wtfpl net
x11           | x11        | x11 license                                             | x11                | xfree86 org \\w+ license
zlib          | zlib       | zlib(?: libpng)? license                                | zlib               | zlib net zlib license
zpl           | zope       | zope public license                                     | zpl \\d \\d        | opensource org licenses zpl
"""

# Further licenses by title alone: label, keyword and expression.
TITLES = """
adobe          | adobe       | adobe (?:glyph list|utopia|systems incorporated open source) license
aladdin        | aladdin     | aladdin free public licen[sc]e
anti-996       | 996         | anti 996 license
apl            | adaptive    | adaptive public license
arphic         | arphic      | arphic public license
attribution-assurance | assurance | attribution assurance license
bittorrent     | bittorrent  | bittorrent open source license
bitstream-vera | vera        | bitstream vera (?:fonts? )?(?:copyright|license)
bzip2          | bzip2       | bzip2 (?:and libbzip2 )?license
catosl         | trusted     | computer associates trusted open source license
cc-pdm         | mark        | (?:creative commons )?public domain mark
cdla-permissive | permissive | community data license agreement permissive
cdla-sharing   | sharing     | community data license agreement sharing
commons-clause | commons     | commons clause (?:license )?(?:condition|restriction)
condor         | condor      | condor public license
cryptix        | cryptix     | cryptix general license
cua            | cua         | cua office public license
curl           | curl        | curl license
dsl            | science     | design science license
ecos           | ecos        | (?:red hat )?ecos (?:public )?license
efl            | forum       | eiffel forum license
entessa        | entessa     | entessa public license
erlang         | erlang      | erlang public license
etalab         | ouverte     | licence ouverte
etalab         | etalab      | etalab (?:open )?licen[sc]e
eudatagrid     | datagrid    | eu datagrid software license
fair           | fair        | the fair license
fal            | libre       | licence art libre
fal            | art         | free art licen[sc]e
fraunhofer     | fdk         | fdk aac (?:codec library )?(?:for android )?license
frameworx      | frameworx   | frameworx open license
gemma          | gemma       | gemma (?:terms of use|license)
gust           | gust        | gust font license
hippocratic    | hippocratic | hippocratic license
imagemagick    | imagemagick | imagemagick license
info-zip       | zip         | info zip license
intel          | intel       | intel (?:simplified software|open source|sample source code) license
interbase      | interbase   | interbase public license
ipa            | ipa         | ipa font license
jabber         | jabber      | jabber open source license
jasper         | jasper      | jasper license
json           | json        | json license
leptonica      | leptonica   | leptonica license
libpng         | libpng      | libpng license
libtiff        | libtiff     | libtiff license
llama          | llama       | llama (?:\\d (?:\\d )?)?community license
motosoto       | motosoto    | motosoto open source license
mulan-publ     | mulan       | mulan public license
multics        | multics     | multics license
nasa           | nasa        | nasa open source agreement
naumen         | naumen      | naumen public license
netcdf         | netcdf      | netcdf license
nethack        | nethack     | nethack general public license
nokia          | nokia       | nokia open source license
npl            | netscape    | netscape public license
nposl          | profit      | non profit open software license
ntp            | ntp         | ntp license
nvidia         | nvidia      | nvidia (?:software|source code|open model) license
oclc           | oclc        | oclc research public license
odc-by         | attribution | open data commons attribution license
ogl-uk         | government  | open government licen[sc]e(?! (?:canada|ontario|alberta))
ogl-canada     | canada      | open government licen[sc]e canada
ogtsl          | suite       | open group test suite license
openldap       | openldap    | openldap public license
openrail       | rail        | (?:creativeml |bigscience |bigcode )?open rail(?: ?[+ ]?[dams]+)? license
openrail       | openrail    | (?:creativeml |bigscience |bigcode )?openrail(?: [dams]+)?(?: license)?
opl            | publication | open publication license
oracle-bcl     | oracle      | oracle binary code license
oracle-otn     | oracle      | oracle technology network license
parity         | parity      | parity public license
pddl           | dedication  | (?:open data commons )?public domain dedication and licen[sc]e
polyform       | polyform    | polyform (?:noncommercial|small business|shield|strict|perimeter|internal use|free trial)(?: license)?
prosperity     | prosperity  | prosperity public license
rpl            | reciprocal  | reciprocal public license
rpsl           | realnetworks | realnetworks public source license
rscpl          | ricoh       | ricoh source code public license
sax-pd         | sax         | sax (?:2 0 )?(?:is free|public domain)
sendmail       | sendmail    | sendmail (?:open source )?license
sgi-b          | sgi         | sgi free software license b
simpl          | simple      | simple public license
sissl          | sun         | sun industry standards source license
sleepycat      | sleepycat   | sleepycat license
smlnj          | jersey      | standard ml of new jersey (?:copyright|license)
spl            | sun         | sun public license
squeak         | squeak      | squeak license
sugarcrm       | sugarcrm    | sugarcrm public license
ubuntu-font    | ubuntu      | ubuntu font licen[sc]e
unrar          | unrar       | unrar license
vovida         | vovida      | vovida software license
watcom         | watcom      | (?:sybase )?open watcom public license
wxwindows      | wxwindows   | wxwindows library licen[sc]e
xfree86        | xfree86     | xfree86 license
xnet           | net         | x net license
yahoo          | yahoo       | yahoo public license
zed            | zed         | zed license
zend           | zend        | zend (?:engine )?license
zimbra         | zimbra      | zimbra public license
"""

# Sentences that stand in one license, or in the notice that it asks for.
TEXTS = """
mit     | hereby      | permission is hereby granted free of charge to any person obtaining a copy of this software
isc     | hereby      | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd     | retain      | redistributions of source code must retain the above copyright notice this list of conditions
bsl     | hereby      | permission is hereby granted free of charge to any person or organization obtaining a copy of the software
zlib    | misrepresented | the origin of this software must not be misrepresented
gpl     | redistribute | you can redistribute it and or modify it under the terms of the gnu general public license
lgpl    | redistribute | you can redistribute it and or modify it under the terms of the gnu lesser general public license
agpl    | affero      | you can redistribute it and or modify it under the terms of the gnu affero general public license
apache  | compliance  | you may not use this file except in compliance with the license
mpl     | mozilla     | this source code form is subject to the terms of the mozilla public license
unlicense | unencumbered | this is free and unencumbered software released into the public domain
mit     | sublicense  | to use copy modify merge publish distribute sublicense and or sell copies of the software
mit     | substantial | this permission notice shall be included in all copies or substantial portions of the software
ncsa    | restriction | to deal with the software without restriction
json    | evil        | the software shall be used for good not evil
x11     | consortium  | the name of the x consortium shall not be used in advertising
hpnd    | documentation | permission to use copy modify and distribute this software and its documentation for any purpose
postgresql | documentation | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
tcl     | documentation | the authors hereby grant permission to use copy modify distribute and license this software and its documentation
upl     | hereby      | permission is hereby granted free of charge to any person obtaining a copy of this software associated documentation and or data
unicode | hereby      | permission is hereby granted free of charge to any person obtaining a copy of the unicode data files
ofl     | hereby      | permission is hereby granted free of charge to any person obtaining a copy of the font software
bsd     | reproduce   | redistributions in binary form must reproduce the above copyright notice
bsd     | endorse     | nor the names of its contributors may be used to endorse or promote products derived from this software
bsd     | advertising | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
openssl | openssl     | this product includes software developed by the openssl project
apache  | asf         | licensed to the apache software foundation asf under one or more contributor license agreements
apache  | contributor | each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license
apache  | writing     | unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis
gpl     | received    | you should have received a copy of the gnu general public license
lgpl    | received    | you should have received a copy of the gnu (?:lesser|library) general public license
agpl    | affero      | you should have received a copy of the gnu affero general public license
gpl     | copyleft    | the gnu general public license is a free copyleft license for software and other kinds of works
agpl    | copyleft    | the gnu affero general public license is a free copyleft license for software and other kinds of works
lgpl    | incorporates | this version of the gnu lesser general public license incorporates the terms and conditions of version 3
fdl     | documentation | copy distribute and or modify this document under the terms of the gnu free documentation license
mpl     | mpl         | if a copy of the mpl was not distributed with this file
mpl     | mozilla     | the contents of this file are subject to the mozilla public license
cddl    | distribution | the contents of this file are subject to the terms of the common development and distribution license
epl     | eclipse     | made available under the terms of the eclipse public license
epl     | eclipse     | the accompanying program is provided under the terms of this eclipse public license
cpl     | accompanying | the accompanying program is provided under the terms of this common public license
artistic | semblance  | such that the copyright holder maintains some semblance of artistic control
ruby    | verbatim    | you may make and give away verbatim copies of the source form of the software without restriction
artistic | verbatim   | you may make and give away verbatim copies of the source form of the standard version of this package
zlib    | altered     | altered source versions must be plainly marked as such
zlib    | altered     | this notice may not be removed or altered from any source distribution
bsl     | solely      | unless such copies or derivative works are solely in the form of machine executable object code
unlicense | compile   | anyone is free to copy modify publish use compile sell or distribute this software
wtfpl   | just        | you just do what the \\w+ you want to
beerware | beer       | you can buy me a beer in return
cc0     | waived      | has waived all copyright and related or neighbou?ring rights
cc0     | deed        | the person who associated a work with this deed has dedicated the work to the public domain
ofl     | reserved    | with reserved font names?
php     | php         | this source file is subject to version \\d \\d+ of the php license
php     | php         | this product includes php software
psf     | psf         | psf hereby grants licensee a nonexclusive royalty free world wide license
vim     | charityware | vim is charityware
ijg     | jpeg        | based in part on the work of the independent jpeg group
ftl     | freetype    | portions of this software are copyright (?:c )?(?:\\d+ )?the freetype project
w3c     | licensee    | by obtaining using and or copying this work you the licensee agree
cecill  | cecill      | governed by the cecill (?:[bc] )?license under french law
lppl    | latex       | distributed and or modified under the conditions of the latex project public license
zpl     | zope        | subject to the provisions of the zope public license
sspl    | functionality | if you make the functionality of the program or a modified version available to third parties as a service
busl    | production  | make non production use of the licensed work
elastic | hosted      | you may not provide the software to third parties as a hosted or managed service
commons-clause | sell | the license does not grant to you the right to sell the software
public-domain | domain | (?:placed|released|dedicated|put) (?:in|into|to) the public domain
proprietary | prohibited | unauthori[sz]ed copying of this file via any medium is strictly prohibited
proprietary | reproduced | no part of this (?:book|work|publication|document) may be reproduced
proprietary | rights   | all rights reserved(?! redistribution)
proprietary | confidential | proprietary and confidential
"""

# Label, first words and the rest of short names; a version may follow each.
SHORT_NAMES = """
0bsd        | 0bsd                                      |
afl         | afl                                       |
agpl        | agpl agplv3 agpl3                         |
apache      | apache apache2 apachev2                   | (?! (?:software|licen|foundation|http))
artistic    | artistic                                  | (?= (?:v|version )?\\d| licen)
bsd         | bsd                                       | (?: \\d clause| style)?
bsd         | clause                                    | bsd
bsl         | bsl                                       | (?= 1 0)
busl        | busl                                      |
cc0         | cc0                                       |
cddl        | cddl                                      |
cecill      | cecill                                    |
cpal        | cpal                                      |
ecl         | ecl                                       |
epl         | epl                                       |
eupl        | eupl                                      |
fdl         | gfdl fdl                                  |
gpl         | gpl gplv1 gplv2 gplv3 gpl2 gpl3           |
hpnd        | hpnd                                      |
isc         | isc                                       |
lgpl        | lgpl lgplv2 lgplv3 lgpl2 lgpl3            |
lppl        | lppl                                      |
mit         | mit                                       |
mpl         | mpl mplv1 mplv2 mpl2                      |
ms-pl       | ms                                        | pl
ms-rl       | ms                                        | rl
mulan       | mulanpsl                                  |
ncsa        | ncsa                                      |
odbl        | odbl                                      |
ofl         | ofl                                       |
osl         | osl                                       |
psf         | psf                                       |
qpl         | qpl                                       |
sspl        | sspl                                      |
unlicense   | unlicense                                 |
upl         | upl                                       |
wtfpl       | wtfpl                                     |
zlib        | zlib                                      |
zpl         | zpl                                       |
"""

# Codes that name a license wherever they stand. "CC by" may also be a copy to someone, so it needs a version.
CODES = """
cc-by       | cc  | cc by \\d(?: \\d)?
cc-by-nc    | cc  | cc by nc(?! (?:sa|nd))(?: \\d \\d)?
cc-by-nc-nd | cc  | cc by nc nd(?: \\d \\d)?
cc-by-nc-sa | cc  | cc by nc sa(?: \\d \\d)?
cc-by-nd    | cc  | cc by nd(?: \\d \\d)?
cc-by-sa    | cc  | cc by sa(?: \\d \\d)?
cc0         | cc0 | cc0(?: 1 0)?
"""

VERSION = r"(?: (?:version |v ?)?\d+(?: \d+){0,2})?"

NOTICE = (
    r"(?:licen[sc]ed|released|distributed|available|published|provided|covered|governed) (?:\w+ ){0,3}?(?:under|by) "
    r"(?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?(?:gnu )?"
)


# Before a short name. "License mit" followed by an article is German for "license with".
DECLARED = (
    r"(?:(?:licen[sc]ed|released|distributed|available|published|provided|covered) (?:\w+ ){0,3}?under "
    r"(?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?(?:gnu )?(?:[234] )?"
    r"|licen[sc]e (?:is |type |name )?(?:the )?(?:gnu )?(?:[234] )?(?!mit (?:de[rmn]|die|das|[dms]?eine?[mnrs]?|allen?|vielen?) ))"
)


# Between the names of a list, as in "MIT or Apache-2.0". Without such a word "mit" is no name: it is German for "with".
_NEXT_NAME = re.compile(rb"(?: licen[sc]es?)?(?: (?:or|and|und|oder|ou|et|y)(?: (?:the|an?|gnu))*| (?!mit ))(?: |(?<= ))(?=(\w+) )")

_INSIDE = re.compile(rb"(?:^| |v|gpl|mpl|apache)([1-9]\d?(?: \d\d?){0,2})(?= |$)")
_AFTER = re.compile(rb"(?: (?:version|v) ?([1-9](?: \d\d?){0,2})| ([1-9] \d))(?= )")


def version_of(joined: bytes, start: int, end: int) -> str | None:
    """The version named in a detection or right after it ("3.0"), or the number of clauses of a BSD license."""
    found = _INSIDE.search(joined[start:end]) or _AFTER.match(joined, end)
    return next(g for g in found.groups() if g).decode().replace(" ", ".") if found else None


def _short_names() -> list[tuple[str, str, str]]:
    """Label, first word and expression of each short name."""
    names = []
    for line in SHORT_NAMES.strip().splitlines():
        label, firsts, rest = (x.strip() for x in f"{line} ".split(" |"))
        for first in firsts.split():
            names.append((label, first, first + (rest if rest.startswith("(") else f" {rest}" if rest else "") + VERSION + "(?: only| or later)?"))
    return names


def signatures() -> list[Signature]:
    """All signatures: four for each license, two for each short name and one for each title, code and sentence."""
    made = []
    for line in LICENSES.strip().splitlines():
        label, keyword, title, tag, address = (x.strip() for x in line.split(" | "))
        # A version may stand before the last word, as in "Apache 2.0 license".
        title = re.sub(r" (licen(?:\[sc\]|s)e)$", lambda m: f"{VERSION} {m[1]}", title)
        made += [
            Signature(label, "spdx", rf"spdx license identifier {tag}(?: only| or later)?", 4, 1.0),
            Signature(label, keyword, NOTICE + title, 3, 0.9),
            Signature(label, address.split(" ")[-1] if address.replace(" ", "").isalnum() else address.split(" ")[0], address, 2, 0.8),
            Signature(label, keyword, title, 1, 0.6),
        ]
    for label, first, name in _short_names():
        made += [Signature(label, first, DECLARED + name, 3, 0.9), Signature(label, first, rf"{name} licen[sc]e", 1, 0.6)]
    for line in TITLES.strip().splitlines():
        label, keyword, title = (x.strip() for x in line.split(" | "))
        made.append(Signature(label, keyword, title, 2, 0.6))
    for line in CODES.strip().splitlines():
        label, keyword, code = (x.strip() for x in line.split(" | "))
        made.append(Signature(label, keyword, code, 1, 0.6))
    for line in TEXTS.strip().splitlines():
        label, keyword, text = (x.strip() for x in line.split(" | "))
        made.append(Signature(label, keyword, text, 5, 0.3 if label == "proprietary" else 1.0))
    return made


class Scanner:
    """Compiled signatures by keyword."""

    def __init__(self, rules: list[Signature] | None = None):
        self.by_keyword: dict[bytes, list[tuple[re.Pattern, Signature]]] = {}
        for rule in signatures() if rules is None else rules:
            compiled = re.compile(rb"(?<= )(?:" + rule.pattern.encode() + rb")(?= )")
            self.by_keyword.setdefault(rule.keyword.encode(), []).append((compiled, rule))
        self.names: dict[bytes, list[tuple[re.Pattern, str]]] = {}
        for label, first, name in _short_names() if rules is None else ():
            self.names.setdefault(first.encode(), []).append((re.compile(rb"(?:" + name.encode() + rb")(?= )"), label))

    def listed(self, joined: bytes, end: int, rule: Signature) -> Iterator[tuple[int, int, Signature]]:
        """Further short names in the list that a declaration begins, as in "licensed under MIT, BSD or GPL"."""
        while link := _NEXT_NAME.match(joined, end):
            matches = ((pattern.match(joined, link.end()), label) for pattern, label in self.names.get(link[1], ()))
            found = next(((m, label) for m, label in matches if m), None)
            if not found:
                return
            end = found[0].end()
            yield found[0].start(), end, replace(rule, label=found[1])

    def detections(self, words: list[bytes], joined: bytes) -> list[tuple[int, int, Signature]]:
        """``(start, end, signature)`` of what is left after suppression, in text order."""
        found = [
            (m.start(), m.end(), rule)
            for keyword in self.by_keyword.keys() & set(words)
            for pattern, rule in self.by_keyword[keyword]
            for m in pattern.finditer(joined)
        ]
        found += [name for _, end, rule in found if rule.priority in (3, 4) for name in self.listed(joined, end, rule)]
        found.sort(key=lambda d: (d[0], -d[1], -d[2].priority, d[2].label))
        kept, open_ = [], []
        for start, end, rule in found:
            open_ = [o for o in open_ if o[1] > start]
            if not any(o[1] >= end and o[2].priority >= rule.priority for o in open_):
                kept.append((start, end, rule))
                open_.append(kept[-1])
        return kept

    def scan(self, text: bytes) -> tuple:
        """Word count, base places with their first and last word, base labels, all labels, score and spans in words."""
        words = text.translate(_WORDS).split()
        if self.by_keyword.keys().isdisjoint(words) and b"license" not in words:
            return len(words), 0, None, None, "", "", 0.0, []
        joined = b" " + b" ".join(words) + b" "
        places, base = [], set()
        for phrase, label in BASE_PHRASES.items():
            at, word, done = joined.find(f" {phrase} ".encode()), 0, 0
            while at >= 0:
                word += joined.count(b" ", done, at)
                done = at
                places.append(word)
                base.add(label)
                at = joined.find(f" {phrase} ".encode(), at + 1)
        spans, labels, score, word, done = [], set(base), 0.0, 0, 1
        for start, end, rule in self.detections(words, joined):
            word += joined.count(b" ", done, start)
            done = start
            spans.append({"label": rule.label, "version": version_of(joined, start, end), "first": word, "words": joined.count(b" ", start, end) + 1, "score": rule.score})
            labels.add(rule.label)
            score = max(score, rule.score)
        if base:
            score = max(score, 0.6)
        first, last = (min(places), max(places)) if places else (None, None)
        return len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), score, spans


FIELDS = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    "spans array<struct<label string, version string, first long, words long, score double>>"
)


def licenses(text: Column, rules: list[Signature] | None = None) -> Column:
    """What ``Scanner.scan`` says of a text, as one struct; a null counts as an empty text."""
    scanner = Scanner(rules)

    @F.pandas_udf(FIELDS)
    def scan(texts: pd.Series) -> pd.DataFrame:
        names = [f.split()[0] for f in FIELDS.split(", ")[:8]]
        found = pd.DataFrame([scanner.scan(t) for t in encoded(texts)], columns=names)
        return found.astype({"first_word": "Int64", "last_word": "Int64"})

    return scan(text)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases, labels and detected spans of every document under ``root``."""
    return read_table(spark, root, "documents").select("doc_id", licenses(F.col("text")).alias("l")).select("doc_id", "l.*")
