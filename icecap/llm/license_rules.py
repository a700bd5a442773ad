"""License signatures, strongest first.

Texts are compared as lower-case words joined by single spaces, so ``Apache-2.0`` reads
``apache 2 0``. Each line holds a keyword (a word that every match contains), the label, and a
regular expression for whole words. Of two detections where one lies within the other, the
rule of the stronger group wins.
"""

#: Always reported, whatever else matches around them.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Sentences of the license texts themselves.
TEXTS = r"""
granted mit permission is hereby granted free of charge to any person obtaining a copy of this software
noninfringement mit the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement
redistribution bsd redistribution and use in source and binary forms with or without modification are permitted provided
endorse bsd-3-clause neither the name of .{1,120}? may be used to endorse or promote products derived from this software
advertising bsd-4-clause all advertising materials mentioning features or use of this software must display the following acknowledge?ment
fee isc permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted
fee mit-0 permission to use copy modify and(?: or)? distribute this software for any purpose without fee is hereby granted
redistribute gpl you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation
redistribute lgpl you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license as published by the free software foundation
redistribute agpl you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation
compliance apache-2 you may not use this file except in compliance with the license
subject mpl-2 this source code form is subject to the terms of the mozilla public license v(?:ersion)? ?2 0
subject mpl-1-1 the contents of this file are subject to the mozilla public license version 1 1
subject cddl-1 the contents of this file are subject to the terms of the common development and distribution license
unencumbered unlicense this is free and unencumbered software released into the public domain
misrepresented zlib the origin of this software must not be misrepresented you must not claim that you wrote the original software
accompanying bsl-1 permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
dedicated cc0-1 (?:has|have) dedicated .{1,80}? to the public domain
waived cc0-1 has waived all copyright and related or neighboring rights
want wtfpl you just do what the fuck you want to
accompanying epl this program and the accompanying materials are made available under the terms of the eclipse public license
invariant gfdl with no invariant sections no front cover texts and no back cover texts
retain beerware as long as you retain this notice you can do whatever you want with this stuff
verbatim gpl everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed
reserved ofl-1-1 this font software is licensed under the sil open font license .{0,80}?reserved font name
"""

#: Machine-readable tags: the identifier after ``SPDX-License-Identifier:``.
TAG = "spdx license identifier"
TAGS = """
0bsd 0bsd; aal aal; afl-3 afl 3 0; agpl-1 agpl 1 0; agpl-3 agpl 3 0; apache-1 apache 1 0; apache-1-1 apache 1 1
apache-2 apache 2 0; apsl-2 apsl 2 0; artistic-1 artistic 1 0; artistic-2 artistic 2 0; beerware beerware
blueoak-1 blueoak 1 0 0; bsd-1-clause bsd 1 clause; bsd-2-clause bsd 2 clause; bsd-3-clause bsd 3 clause
bsd-4-clause bsd 4 clause; bsl-1 bsl 1 0; busl-1-1 busl 1 1; cc-by-1 cc by 1 0; cc-by-2 cc by 2 0
cc-by-2-5 cc by 2 5; cc-by-3 cc by 3 0; cc-by-4 cc by 4 0; cc-by-nc-3 cc by nc 3 0; cc-by-nc-4 cc by nc 4 0
cc-by-nc-nd-4 cc by nc nd 4 0; cc-by-nc-sa-4 cc by nc sa 4 0; cc-by-nd-4 cc by nd 4 0; cc-by-sa-3 cc by sa 3 0
cc-by-sa-4 cc by sa 4 0; cc0-1 cc0 1 0; cddl-1 cddl 1 0; cddl-1-1 cddl 1 1; cecill-2-1 cecill 2 1
cecill-b cecill b; cecill-c cecill c; cpal-1 cpal 1 0; cpl-1 cpl 1 0; curl curl; ecl-2 ecl 2 0; efl-2 efl 2 0
epl-1 epl 1 0; epl-2 epl 2 0; eupl-1-1 eupl 1 1; eupl-1-2 eupl 1 2; ftl ftl; gfdl-1-2 gfdl 1 2; gfdl-1-3 gfdl 1 3
gpl-1 gpl 1 0; gpl-2 gpl 2 0; gpl-3 gpl 3 0; hpnd hpnd; icu icu; ijg ijg; ipl-1 ipl 1 0; isc isc; lgpl-2 lgpl 2 0
lgpl-2-1 lgpl 2 1; lgpl-3 lgpl 3 0; libpng libpng; lpl-1-02 lpl 1 02; lppl-1-3c lppl 1 3c; mit mit; mit-0 mit 0
mpl-1 mpl 1 0; mpl-1-1 mpl 1 1; mpl-2 mpl 2 0; ms-pl ms pl; ms-rl ms rl; mulan-psl-2 mulanpsl 2 0; ncsa ncsa
nposl-3 nposl 3 0; odbl-1 odbl 1 0; odc-by-1 odc by 1 0; ofl-1-1 ofl 1 1; openssl openssl; osl-3 osl 3 0; pddl-1 pddl 1 0
php-3-01 php 3 01; postgresql postgresql; psf-2 psf 2 0; python-2 python 2 0; ruby ruby; sspl-1 sspl 1 0
tcl tcl; unicode-3 unicode 3 0; unlicense unlicense; upl-1 upl 1 0; vim vim; w3c w3c; wtfpl wtfpl; x11 x11; zlib zlib
zpl-2-1 zpl 2 1
"""

#: Names with a version, and addresses of license texts.
VERSIONED = r"""
apache apache-2 apache (?:software )?licen[cs]e (?:v|version )?2(?: 0)?
apache apache-2 apache org licenses license 2 0
apache apache-1-1 apache (?:software )?licen[cs]e (?:v|version )?1 1
affero agpl-3 (?:gnu )?affero general public licen[cs]e (?:v|version )?3
agpl agpl-3 (?:gnu )?agpl ?(?:v|version )?3
agplv3 agpl-3 agplv3
lesser lgpl-3 (?:gnu )?lesser general public licen[cs]e (?:v|version )?3
lesser lgpl-2-1 (?:gnu )?lesser general public licen[cs]e (?:v|version )?2 1
library lgpl-2 (?:gnu )?library general public licen[cs]e (?:v|version )?2
lgpl lgpl-3 (?:gnu )?lgpl (?:v|version )?3
lgpl lgpl-2-1 (?:gnu )?lgpl (?:v|version )?2 1
lgplv3 lgpl-3 lgplv3
lgplv2 lgpl-2-1 lgplv2 1
general gpl-3 (?:gnu )?general public licen[cs]e (?:v|version )?3
general gpl-2 (?:gnu )?general public licen[cs]e (?:v|version )?2
gpl gpl-3 (?:gnu )?gpl (?:v|version )?3
gpl gpl-2 (?:gnu )?gpl (?:v|version )?2
gplv3 gpl-3 gplv3
gplv2 gpl-2 gplv2
free gfdl-1-3 (?:gnu )?free documentation licen[cs]e version 1 3
free gfdl-1-2 (?:gnu )?free documentation licen[cs]e version 1 2
mozilla mpl-2 mozilla public licen[cs]e (?:v|version )?2(?: 0)?
mozilla mpl-1-1 mozilla public licen[cs]e (?:v|version )?1 1
mozilla mpl-2 mozilla org (?:en us )?mpl 2 0
eclipse epl-2 eclipse public licen[cs]e (?:v|version )?2(?: 0)?
eclipse epl-1 eclipse public licen[cs]e (?:v|version )?1(?: 0)?
clause bsd-2-clause (?:bsd 2 clause|2 clause bsd)(?: licen[cs]e)?
clause bsd-3-clause (?:bsd 3 clause|3 clause bsd)(?: licen[cs]e)?
clause bsd-4-clause (?:bsd 4 clause|4 clause bsd)(?: licen[cs]e)?
simplified bsd-2-clause simplified bsd licen[cs]e
revised bsd-3-clause revised bsd licen[cs]e
new bsd-3-clause new bsd licen[cs]e
boost bsl-1 boost software licen[cs]e(?: version)?(?: 1 0)?
business busl-1-1 business source licen[cs]e(?: version)?(?: 1 1)?
server sspl-1 server side public licen[cs]e
artistic artistic-2 artistic licen[cs]e (?:version )?2(?: 0)?
union eupl-1-2 european union public licen[cs]e (?:v|version )?1 2
union eupl-1-1 european union public licen[cs]e (?:v|version )?1 1
academic afl-3 academic free licen[cs]e (?:v|version )?3 0
open osl-3 open software licen[cs]e (?:v|version )?3 0
permissive upl-1 universal permissive licen[cs]e(?: version)?(?: 1 0)?
sil ofl-1-1 sil open font licen[cs]e(?: version)?(?: 1 1)?
database odbl-1 open database licen[cs]e
attribution odc-by-1 open data commons attribution licen[cs]e
dedication pddl-1 public domain dedication and licen[cs]e
cc0 cc0-1 cc0(?: 1 0)?(?: universal)?
publicdomain cc0-1 creativecommons org publicdomain zero 1 0
creativecommons cc-by-nc-nd creativecommons org licenses by nc nd [1-4] [05]
creativecommons cc-by-nc-sa creativecommons org licenses by nc sa [1-4] [05]
creativecommons cc-by-nc creativecommons org licenses by nc [1-4] [05]
creativecommons cc-by-nd creativecommons org licenses by nd [1-4] [05]
creativecommons cc-by-sa creativecommons org licenses by sa [1-4] [05]
creativecommons cc-by creativecommons org licenses by [1-4] [05]
"""

#: Names alone.
NAMES = r"""
mit mit mit (?:x11 )?licen[cs]ed?
mit mit opensource org licenses mit
x11 x11 x11 licen[cs]e
isc isc isc licen[cs]e
bsd bsd bsd(?: style)? licen[cs]ed?
apache apache apache (?:software )?licen[cs]ed?
affero agpl (?:gnu )?affero general public licen[cs]e
lesser lgpl (?:gnu )?lesser general public licen[cs]e
library lgpl (?:gnu )?library general public licen[cs]e
general gpl (?:gnu )?general public licen[cs]e
gpl gpl (?:gnu gpl|gpl licen[cs]ed?|under the gpl)
lgpl lgpl (?:gnu lgpl|lgpl licen[cs]ed?|under the lgpl)
agpl agpl (?:gnu agpl|agpl licen[cs]ed?|under the agpl)
free gfdl (?:gnu )?free documentation licen[cs]e
mozilla mpl mozilla public licen[cs]e
eclipse epl eclipse public licen[cs]e
distribution cddl common development and distribution licen[cs]e
common cpl common public licen[cs]e
artistic artistic artistic licen[cs]e
unlicense unlicense (?:the unlicense|unlicense org|under unlicense)
wtfpl wtfpl wtfpl
zlib zlib zlib(?: libpng)? licen[cs]e
python psf python software foundation licen[cs]e
postgresql postgresql postgresql licen[cs]e
openssl openssl openssl licen[cs]e
php php php licen[cs]e
ruby ruby ruby licen[cs]e
vim vim vim licen[cs]e
ware beerware beer ware licen[cs]e
zope zpl zope public licen[cs]e
microsoft ms-pl microsoft public licen[cs]e
microsoft ms-rl microsoft reciprocal licen[cs]e
apple apsl apple public source licen[cs]e
ibm ipl ibm public licen[cs]e
latex lppl latex project public licen[cs]e
educational ecl educational community licen[cs]e
illinois ncsa university of illinois(?: ncsa)? open source licen[cs]e
mulan mulan-psl mulan permissive software licen[cs]e
nc cc-by-nc-nd cc by nc nd
nc cc-by-nc-sa cc by nc sa
nd cc-by-nd cc by nd
sa cc-by-sa cc by sa
cc cc-by cc by (?:[1-4] [05]|licen[cs]e)
noncommercial cc-by-nc-nd creative commons attribution noncommercial noderiv(?:ative)?s
noncommercial cc-by-nc-sa creative commons attribution noncommercial sharealike
noncommercial cc-by-nc creative commons attribution noncommercial
commercial cc-by-nc creative commons attribution non commercial
noderivatives cc-by-nd creative commons attribution noderivatives
sharealike cc-by-sa creative commons attribution sharealike
share cc-by-sa creative commons attribution share alike
attribution cc-by creative commons attribution
"""

#: Hints that name no certain license.
HINTS = r"""
creative creative-commons creative commons licen[cs]ed?
domain public-domain (?:released|placed|dedicated) (?:in|into|to) the public domain
reserved proprietary all rights reserved
proprietary proprietary proprietary and confidential
evaluation proprietary for evaluation purposes only
copyleft copyleft copyleft licen[cs]ed?
"""
