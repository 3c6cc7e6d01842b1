"""Signatures of software and content licenses, one rule a line: label, keyword, pattern.

Patterns match lower-cased words with one blank between them; punctuation is gone, so
"GPL-3.0+" reads ``gpl 3 0``.  ``{v}`` stands for an optional "v" or "version", ``{the}`` for
an optional "the".  A rule is tried only on texts that hold its keyword, which every match of
the pattern contains.  Earlier rules take precedence over later ones.
"""

#: Sentences of license texts and notices, which leave no doubt.
NOTICES = """
mit permission permission is hereby granted free of charge to any person obtaining a copy of this software
mit noninfringement merchantability fitness for a particular purpose and noninfringement in no event shall the authors
mit-0 furnished to whom the software is furnished to do so the software is provided as is
isc permission permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided
0bsd permission permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software
hpnd permission permission to use copy modify and distribute this software and its documentation for any purpose and without fee
bsd-2-clause redistributions redistributions in binary form must reproduce the above copyright notice
bsd-3-clause endorse neither the names? of (?:[^ ]+ ){1,16}may be used to endorse or promote products
bsd-4-clause advertising all advertising materials mentioning features or use of this software must display
apache-2 apache licensed under the apache license version 2 0 the license you may not use this file except in compliance
apache-1.1 apache the names apache (?:[^ ]+ ){1,8}must not be used to endorse
gpl-2 gnu you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2
gpl-3 gnu you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3
lgpl-2.1 gnu you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1
lgpl-3 gnu you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3
agpl-3 gnu you can redistribute it and or modify it under the terms of the gnu affero general public license
gfdl gnu permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
mpl-2 mozilla this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1 mozilla the contents of this file are subject to the mozilla public license version 1 1
epl-2 eclipse this program and the accompanying materials are made available under the terms of the eclipse public license {v}2
epl-1 eclipse this program and the accompanying materials are made available under the terms of the eclipse public license {v}1
cddl-1 distribution the contents of this file are subject to the terms of the common development and distribution license
unlicense unencumbered this is free and unencumbered software released into the public domain
zlib misrepresented the origin of this software must not be misrepresented
bsl-1 organization permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
artistic-2 artistic everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed (?:[^ ]+ ){0,8}artistic
ofl-1.1 font this font software is licensed under the sil open font license {v}1 1
vim vim there are no restrictions on distributing unmodified copies of vim
beerware beer if we meet some day and you think this stuff is worth it you can buy me a beer
json evil the software shall be used for good not evil
postgresql postgresql permission to use copy modify and distribute this software and its documentation for any purpose without fee (?:[^ ]+ ){0,40}postgresql
openssl openssl this product includes software developed by the openssl project
curl curl copyright (?:[^ ]+ ){1,12}permission to use copy modify and distribute this software (?:[^ ]+ ){1,30}curl
proprietary proprietary this software is (?:the )?(?:confidential and )?proprietary
proprietary confidential unauthorized copying of this file via any medium is strictly prohibited proprietary and confidential
proprietary reserved copyright (?:[^ ]+ ){1,10}all rights reserved
"""

#: Names with a version or a variant, and short identifiers.
NAMES = """
mit spdx spdx license identifier mit
apache-2 spdx spdx license identifier apache 2 0
gpl-2 spdx spdx license identifier gpl 2 0(?: only| or later)?
gpl-3 spdx spdx license identifier gpl 3 0(?: only| or later)?
lgpl-2.1 spdx spdx license identifier lgpl 2 1(?: only| or later)?
lgpl-3 spdx spdx license identifier lgpl 3 0(?: only| or later)?
agpl-3 spdx spdx license identifier agpl 3 0(?: only| or later)?
bsd-2-clause spdx spdx license identifier bsd 2 clause
bsd-3-clause spdx spdx license identifier bsd 3 clause
isc spdx spdx license identifier isc
mpl-2 spdx spdx license identifier mpl 2 0
unlicense spdx spdx license identifier unlicense
cc0 spdx spdx license identifier cc0 1 0
mit license {the}mit(?: x11| expat)? license
mit licence {the}mit(?: x11| expat)? licence
mit expat {the}expat licen[cs]e
mit-0 attribution mit no attribution(?: license)?
x11 x11 {the}x11 license
isc isc {the}isc licen[cs]e
icu icu {the}icu license
ncsa ncsa (?:university of illinois )?ncsa(?: open source)? license
apache-2 apache {the}apache(?: software)? licen[cs]e {v}2(?: 0)?
apache-2 apache apache {v}2(?: 0)?(?: licen[cs]e)?
apache-2 asl2 asl2
apache-1.1 apache {the}apache(?: software)? licen[cs]e {v}1 1
apache-1 apache {the}apache(?: software)? licen[cs]e {v}1 0
gpl-1 gnu gnu general public licen[cs]e {v}1(?: 0)?
gpl-2 gnu gnu general public licen[cs]e {v}2(?: 0)?(?: only| or later)?
gpl-3 gnu gnu general public licen[cs]e {v}3(?: 0)?(?: only| or later)?
gpl-2 gnu gnu gpl {v}2(?: 0)?(?: only| or later)?
gpl-3 gnu gnu gpl {v}3(?: 0)?(?: only| or later)?
gpl-2 gpl gpl {v}2(?: 0)?(?: only| or later)?
gpl-3 gpl gpl {v}3(?: 0)?(?: only| or later)?
gpl-2 gplv2 gplv2(?: 0)?(?: only| or later)?
gpl-3 gplv3 gplv3(?: 0)?(?: only| or later)?
gpl-2 gpl2 gpl2
gpl-3 gpl3 gpl3
lgpl-2 gnu gnu library general public licen[cs]e(?: {v}2(?: 0)?)?
lgpl-2.1 gnu gnu lesser general public licen[cs]e {v}2 1(?: only| or later)?
lgpl-3 gnu gnu lesser general public licen[cs]e {v}3(?: 0)?(?: only| or later)?
lgpl-2.1 lgpl (?:gnu )?lgpl {v}2 1(?: only| or later)?
lgpl-3 lgpl (?:gnu )?lgpl {v}3(?: 0)?(?: only| or later)?
lgpl-2.1 lgplv2 lgplv2(?: 1)?
lgpl-3 lgplv3 lgplv3
agpl-3 affero (?:gnu )?affero general public licen[cs]e(?: {v}3(?: 0)?)?
agpl-3 agpl (?:gnu )?agpl {v}3(?: 0)?(?: only| or later)?
agpl-3 agplv3 agplv3
gfdl documentation gnu free documentation licen[cs]e(?: {v}1 [123])?
gfdl gfdl gfdl(?: {v}1 [123])?
bsd-2-clause bsd bsd 2 clause(?: license)?
bsd-3-clause bsd bsd 3 clause(?: license)?
bsd-4-clause bsd bsd 4 clause(?: license)?
bsd-2-clause bsd (?:2|two) clause bsd(?: license)?
bsd-3-clause bsd (?:3|three) clause bsd(?: license)?
bsd-4-clause bsd (?:4|four) clause bsd(?: license)?
bsd-2-clause simplified simplified bsd license
bsd-2-clause freebsd {the}freebsd license
bsd-3-clause bsd (?:new|revised|modified) bsd license
bsd-4-clause bsd (?:original|old) bsd license
0bsd 0bsd 0bsd
0bsd bsd (?:zero|0) clause bsd(?: license)?
bsd-patent patent bsd(?: 2 clause)? plus patent(?: license)?
mpl-1 mozilla mozilla public licen[cs]e {v}1 0
mpl-1.1 mozilla mozilla public licen[cs]e {v}1 1
mpl-2 mozilla mozilla public licen[cs]e {v}2(?: 0)?
mpl-1.1 mpl mpl {v}1 1
mpl-2 mpl mpl {v}2(?: 0)?
epl-1 eclipse eclipse public licen[cs]e {v}1(?: 0)?
epl-2 eclipse eclipse public licen[cs]e {v}2(?: 0)?
epl-1 epl epl {v}1(?: 0)?
epl-2 epl epl {v}2(?: 0)?
edl-1 eclipse eclipse distribution license(?: {v}1(?: 0)?)?
eupl-1.1 eupl eupl {v}1 1
eupl-1.2 eupl eupl {v}1 2
eupl-1.2 european european union public licen[cs]e {v}1 2
eupl-1.1 european european union public licen[cs]e {v}1 1
cddl-1 cddl cddl {v}1 0
cddl-1.1 cddl cddl {v}1 1
cddl-1 distribution common development and distribution license(?: {v}1 0)?
cpl-1 common common public license(?: {v}1 0)?
cpal-1 attribution common public attribution license(?: {v}1 0)?
ipl-1 ibm ibm public license(?: {v}1 0)?
osl-3 software open software license {v}3 0
afl-3 academic academic free license(?: {v}3 0)?
ecl-2 educational educational community license(?: {v}2 0)?
artistic-1 artistic {the}artistic license 1 0
artistic-2 artistic {the}artistic license {v}2 0
bsl-1 boost boost software license(?: {v}1(?: 0)?)?
busl-1.1 business business source license(?: {v}1 1)?
sspl-1 server server side public license(?: {v}1)?
elastic-2 elastic elastic license {v}2(?: 0)?
ms-pl microsoft microsoft public license
ms-rl microsoft microsoft reciprocal license
ms-pl pl ms pl
ofl-1.1 sil sil open font license(?: {v}1 1)?
ofl-1.1 ofl ofl {v}1 1
zlib zlib {the}zlib(?: libpng)? license
libpng libpng {the}libpng license(?: {v}2)?
psf-2 psf {the}psf license(?: agreement)?(?: {v}2)?
psf-2 python python software foundation license(?: {v}2)?
ruby ruby {the}ruby license
php-3 php {the}php license(?: {v}3(?: 01| 0)?)?
zpl-2.1 zope zope public license(?: {v}2 [01])?
w3c w3c w3c software(?: and document)?(?: notice and)? license
unicode unicode unicode(?: inc)? license(?: agreement)?
ijg jpeg independent jpeg group(?: s)? license
postgresql postgresql {the}postgresql license
openssl openssl {the}openssl license
upl-1 universal universal permissive license(?: {v}1 0)?
bluoak-1 oak blue oak model license(?: 1 0 0)?
mulanpsl-2 mulan mulan psl(?: {v}2)?
mulanpsl-2 mulan mulan permissive software license(?: {v}2)?
cecill-2.1 cecill cecill(?: [abc])?(?: {v}2(?: 1)?)?
hippocratic hippocratic hippocratic license
parity parity parity public license
polyform polyform polyform (?:noncommercial|small business|strict|shield|perimeter) license
commons-clause clause commons clause(?: license)?
llama llama llama (?:[23](?: [123])? )?community license(?: agreement)?
openrail openrail (?:creativeml |bigscience |bigcode )?(?:open)?openrail(?: m)?
gemma gemma gemma terms of use
wtfpl wtfpl wtfpl
unlicense unlicense {the}unlicense
cc0 cc0 cc0(?: 1 0)?(?: universal)?
cc0 zero creative commons zero(?: {v}1 0)?
cc-by cc cc by(?: [1-4] [05])?
cc-by-sa cc cc by sa(?: [1-4] [05])?
cc-by-nd cc cc by nd(?: [1-4] [05])?
cc-by-nc cc cc by nc(?: [1-4] [05])?
cc-by-nc-sa cc cc by nc sa(?: [1-4] [05])?
cc-by-nc-nd cc cc by nc nd(?: [1-4] [05])?
cc-by commons creative commons attribution(?: [1-4] [05])?(?: international| unported)?(?: license)?
cc-by-sa commons creative commons attribution share ?alike(?: [1-4] [05])?(?: international| unported)?(?: license)?
cc-by-nd commons creative commons attribution no ?deriv(?:ative)?s(?: works)?(?: [1-4] [05])?(?: international| unported)?(?: license)?
cc-by-nc commons creative commons attribution non ?commercial(?: [1-4] [05])?(?: international| unported)?(?: license)?
cc-by-nc-sa commons creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?(?: international| unported)?(?: license)?
cc-by-nc-nd commons creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: works)?(?: [1-4] [05])?(?: international| unported)?(?: license)?
cc-by creativecommons creativecommons org licenses by [1-4] [05]
cc-by-sa creativecommons creativecommons org licenses by sa [1-4] [05]
cc-by-nd creativecommons creativecommons org licenses by nd [1-4] [05]
cc-by-nc creativecommons creativecommons org licenses by nc [1-4] [05]
cc-by-nc-sa creativecommons creativecommons org licenses by nc sa [1-4] [05]
cc-by-nc-nd creativecommons creativecommons org licenses by nc nd [1-4] [05]
cc0 creativecommons creativecommons org publicdomain zero 1 0
cc-pdm creativecommons creativecommons org publicdomain mark 1 0
odbl odbl odbl(?: {v}1 0)?
odbl database open database licen[cs]e(?: {v}1 0)?
odc-by odc odc by(?: {v}1 0)?
odc-by data open data commons attribution license(?: {v}1 0)?
pddl dedication public domain dedication and license(?: {v}1 0)?
cdla-permissive community community data license agreement permissive(?: {v}[12] 0)?
cdla-sharing community community data license agreement sharing(?: {v}1 0)?
ogl-3 government open government licen[cs]e(?: {v}3(?: 0)?)?
etalab-2 ouverte licence ouverte(?: {v}2 0)?
dl-de-by-2 datenlizenz datenlizenz deutschland namensnennung(?: {v}2 0)?
free-art art free art license(?: 1 3)?
mit opensource opensource org licenses mit(?: license)?
apache-2 apache apache org licenses license 2 0
gpl-3 gnu gnu org licenses gpl 3 0
gpl-2 gnu gnu org licenses (?:old licenses )?gpl 2 0
lgpl-3 gnu gnu org licenses lgpl 3 0
agpl-3 gnu gnu org licenses agpl 3 0
mpl-2 mozilla mozilla org mpl 2 0
"""

#: Names that leave the version or the exact license open.
FAMILIES = """
apache apache {the}apache(?: software)? licen[cs]e
gpl gnu gnu general public licen[cs]e
gpl gpl (?:gnu )?gpl(?: licen[cs]ed?)?
lgpl gnu gnu lesser general public licen[cs]e
lgpl lgpl (?:gnu )?lgpl(?: licen[cs]ed?)?
agpl agpl (?:gnu )?agpl(?: licen[cs]ed?)?
bsd bsd {the}bsd(?: style)? licen[cs]e
bsd bsd licensed under {the}bsd
mpl mozilla mozilla public licen[cs]e
epl eclipse eclipse public licen[cs]e
eupl european european union public licen[cs]e
artistic artistic {the}artistic license
perl perl under the same terms as perl(?: itself)?
cc commons creative commons licen[cs]ed?
cc commons licen[cs]ed under (?:a )?creative commons
public-domain domain (?:released |placed |dedicated )(?:in|to|into) the public domain
proprietary proprietary proprietary licen[cs]e
proprietary commercial commercial licen[cs]e(?: agreement)?
proprietary eula end user licen[cs]e agreement eula
proprietary reserved all rights reserved
"""
