"""Signature rules for licences.

Patterns apply to text in lower case whose words (letters and digits) stand one blank apart: "GPL-3.0" reads
"gpl 3 0". Each line of NAMES has a label, the keyword without which the pattern cannot match, and the pattern.
"""

#: Phrases that are always reported, with their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: label | keyword | pattern of the licence's names
NAMES = r"""
afl-2.1         | academic    | academic free licen[cs]e (version |v ?)?2 1
afl-3.0         | academic    | academic free licen[cs]e (version |v ?)?3( 0)?
agpl-1.0        | affero      | affero general public licen[cs]e (version |v ?)?1( 0)?
agpl-3.0        | affero      | (gnu )?affero general public licen[cs]e( (version |v ?)?3( 0)?)?
agpl-3.0        | agpl        | (gnu )?agpl ?v?3?( 0)?( only| or later)?
apache-1.0      | apache      | apache (software )?licen[cs]e (version |v ?)?1 0
apache-1.1      | apache      | apache (software )?licen[cs]e (version |v ?)?1 1
apache-2.0      | apache      | apache (software )?licen[cs]e (version |v ?)?2( 0)?
apache-2.0      | apache      | apache 2( 0)?( licen[cs]e)?
apsl-2.0        | apple       | apple public source licen[cs]e( (version |v ?)?2( 0)?)?
artistic-1.0    | artistic    | artistic licen[cs]e (version |v ?)?1( 0)?
artistic-2.0    | artistic    | artistic licen[cs]e (version |v ?)?2( 0)?
artistic-perl   | perl        | same terms as perl( 5)?( itself)?
beerware        | beer        | beer ?ware licen[cs]e
blueoak-1.0.0   | blue        | blue oak model licen[cs]e( 1 0 0)?
bsd-0           | zero        | zero clause bsd( licen[cs]e)?
bsd-0           | 0bsd        | 0bsd
bsd-1           | bsd         | (1|one) clause bsd( licen[cs]e)?
bsd-2           | bsd         | (2|two) clause bsd( licen[cs]e)?
bsd-2           | bsd         | bsd 2 clause( licen[cs]e)?
bsd-2           | simplified  | simplified bsd licen[cs]e
bsd-2           | freebsd     | freebsd licen[cs]e
bsd-3           | bsd         | (3|three) clause bsd( licen[cs]e)?
bsd-3           | bsd         | bsd 3 clause( licen[cs]e)?
bsd-3           | bsd         | (new|modified|revised) bsd licen[cs]e
bsd-3           | new bsd     | new bsd licen[cs]e
bsd-4           | bsd         | (4|four) clause bsd( licen[cs]e)?
bsd-4           | bsd         | (original|old) bsd licen[cs]e
bsd             | bsd         | bsd( style)? licen[cs]e
bsl-1.0         | boost       | boost software licen[cs]e( (version |v ?)?1( 0)?)?
busl-1.1        | business    | business source licen[cs]e( (version |v ?)?1 1)?
cc0-1.0         | cc0         | cc0( 1 0)?( universal)?
cc0-1.0         | zero        | creative commons zero( (version |v ?)?1( 0)?)?
cc-pdm-1.0      | mark        | public domain mark( 1 0)?
cc-by           | cc          | cc by( [1-4] [05])?
cc-by           | attribution | creative commons attribution( [1-4] [05])?( international| unported)?( licen[cs]e)?
cc-by-nc        | cc          | cc by nc( [1-4] [05])?
cc-by-nc        | attribution | creative commons attribution non ?commercial( [1-4] [05])?( international| unported)?( licen[cs]e)?
cc-by-nc-nd     | cc          | cc by nc nd( [1-4] [05])?
cc-by-nc-nd     | attribution | creative commons attribution non ?commercial no ?deriv(ative)?s( works)?( [1-4] [05])?
cc-by-nc-sa     | cc          | cc by nc sa( [1-4] [05])?
cc-by-nc-sa     | attribution | creative commons attribution non ?commercial share ?alike( [1-4] [05])?
cc-by-nd        | cc          | cc by nd( [1-4] [05])?
cc-by-nd        | attribution | creative commons attribution no ?deriv(ative)?s( works)?( [1-4] [05])?
cc-by-sa        | cc          | cc by sa( [1-4] [05])?
cc-by-sa        | attribution | creative commons attribution share ?alike( [1-4] [05])?
cc              | commons     | creative commons licen[cs]e
cddl-1.0        | development | common development and distribution licen[cs]e( (version |v ?)?1( 0)?)?
cddl-1.0        | cddl        | cddl( 1 0)?
cecill-2.1      | cecill      | cecill( free software licen[cs]e( agreement)?)?( (version |v ?)?2( [01])?)?
cecill-b        | cecill      | cecill b( licen[cs]e)?
cecill-c        | cecill      | cecill c( licen[cs]e)?
clear-bsd       | clear       | clear bsd licen[cs]e
cpal-1.0        | attribution | common public attribution licen[cs]e( (version |v ?)?1( 0)?)?
cpl-1.0         | common      | common public licen[cs]e( (version |v ?)?1( 0)?)?
curl            | curl        | curl licen[cs]e
ecl-2.0         | educational | educational community licen[cs]e( (version |v ?)?2( 0)?)?
efl-2.0         | eiffel      | eiffel forum licen[cs]e( (version |v ?)?2( 0)?)?
elastic-2.0     | elastic     | elastic licen[cs]e( (version |v ?)?2( 0)?)?
epl-1.0         | eclipse     | eclipse public licen[cs]e (version |v ?)?1( 0)?
epl-2.0         | eclipse     | eclipse public licen[cs]e( (version |v ?)?2( 0)?)?
etalab-2.0      | etalab      | (licence ouverte )?etalab( 2 0)?
eupl-1.1        | european    | european union public licen[cs]e (version |v ?)?1 1
eupl-1.2        | european    | european union public licen[cs]e( (version |v ?)?1 2)?
eupl-1.2        | eupl        | eupl( 1 2)?
fdl-1.1         | documentat  | (gnu )?free documentation licen[cs]e (version |v ?)?1 1
fdl-1.2         | documentat  | (gnu )?free documentation licen[cs]e (version |v ?)?1 2
fdl-1.3         | documentat  | (gnu )?free documentation licen[cs]e( (version |v ?)?1 3)?
fdl             | gfdl        | (gnu )?gfdl( 1 [123])?
freetype        | freetype    | freetype (project )?licen[cs]e
gpl-1.0         | general     | (gnu )?general public licen[cs]e (version |v ?)?1( 0)?
gpl-2.0         | general     | (gnu )?general public licen[cs]e (version |v ?)?2( 0)?( only| or( any)? later( version)?)?
gpl-2.0         | gpl         | (gnu )?gpl ?v?2( 0)?( only| or later)?
gpl-3.0         | general     | (gnu )?general public licen[cs]e (version |v ?)?3( 0)?( only| or( any)? later( version)?)?
gpl-3.0         | gpl         | (gnu )?gpl ?v?3( 0)?( only| or later)?
gpl             | general     | gnu general public licen[cs]e
gpl             | gnu gpl     | gnu gpl
hpnd            | historical  | historical permission notice and disclaimer
icu             | icu         | icu licen[cs]e
ijg             | jpeg        | independent jpeg group licen[cs]e
ipl-1.0         | ibm         | ibm public licen[cs]e( (version |v ?)?1( 0)?)?
isc             | isc         | isc licen[cs]e
json            | json        | json licen[cs]e
lgpl-2.0        | library     | (gnu )?library general public licen[cs]e( (version |v ?)?2( 0)?)?
lgpl-2.1        | lesser      | (gnu )?lesser general public licen[cs]e (version |v ?)?2 1
lgpl-3.0        | lesser      | (gnu )?lesser general public licen[cs]e (version |v ?)?3( 0)?
lgpl            | lesser      | (gnu )?lesser general public licen[cs]e
lgpl            | lgpl        | (gnu )?lgpl ?v?([23])?( [01])?( only| or later)?
lppl-1.3c       | latex       | latex project public licen[cs]e( (version |v ?)?1 3c?)?
mit             | mit         | mit( style)? licen[cs]e
mit             | expat       | expat licen[cs]e
mit-0           | mit         | mit (0|no attribution)( licen[cs]e)?
mit-x11         | x11         | (mit )?x11 licen[cs]e
mpl-1.0         | mozilla     | mozilla public licen[cs]e (version |v ?)?1 0
mpl-1.1         | mozilla     | mozilla public licen[cs]e (version |v ?)?1 1
mpl-2.0         | mozilla     | mozilla public licen[cs]e( (version |v ?)?2( 0)?)?
mpl-2.0         | mpl         | mpl ?v?2 0
ms-pl           | microsoft   | microsoft public licen[cs]e
ms-rl           | microsoft   | microsoft reciprocal licen[cs]e
mulan-psl-2.0   | mulan       | mulan (psl|permissive software licen[cs]e)( (version |v ?)?2)?
nasa-1.3        | nasa        | nasa open source agreement( 1 3)?
ncsa            | illinois    | university of illinois( ncsa)? open source licen[cs]e
npl-1.1         | netscape    | netscape public licen[cs]e( (version |v ?)?1 [01])?
odbl-1.0        | database    | open (data commons open )?database licen[cs]e( (version |v ?)?1 0)?
odbl-1.0        | odbl        | odbl( 1 0)?
odc-by-1.0      | commons     | open data commons attribution licen[cs]e( (version |v ?)?1 0)?
ofl-1.1         | font        | (sil )?open font licen[cs]e( (version |v ?)?1 [01])?
ogl-3.0         | government  | open government licen[cs]e( (version |v ?)?[123]( 0)?)?
openldap        | openldap    | openldap public licen[cs]e( (version |v ?)?2 8)?
openssl         | openssl     | openssl licen[cs]e
osl-3.0         | open        | open software licen[cs]e( (version |v ?)?3( 0)?)?
pddl-1.0        | dedication  | public domain dedication and licen[cs]e( 1 0)?
php-3.01        | php         | php licen[cs]e( (version |v ?)?3( 01?)?)?
postgresql      | postgresql  | postgresql licen[cs]e
psf-2.0         | python      | python software foundation licen[cs]e( (version |v ?)?2)?
public-domain   | domain      | (in|into|to) the public domain
qpl-1.0         | q public    | q public licen[cs]e( (version |v ?)?1 0)?
rpl-1.5         | reciprocal  | reciprocal public licen[cs]e( (version |v ?)?1 [15])?
ruby            | ruby        | ruby licen[cs]e
sspl-1.0        | server      | server side public licen[cs]e( (version |v ?)?1)?
sspl-1.0        | sspl        | sspl( 1 0)?
sleepycat       | sleepycat   | sleepycat licen[cs]e
unicode-3.0     | unicode     | unicode licen[cs]e( (version |v ?)?3)?
unlicense       | unlicense   | (the )?unlicense
upl-1.0         | universal   | universal permissive licen[cs]e( (version |v ?)?1( 0)?)?
vim             | vim         | vim licen[cs]e
w3c             | w3c         | w3c software( notice and)? licen[cs]e
wtfpl           | wtfpl       | wtfpl( (version |v ?)?2)?
zlib            | zlib        | zlib( libpng)? licen[cs]e
zpl-2.1         | zope        | zope public licen[cs]e( (version |v ?)?2( [01])?)?
proprietary     | rights      | all rights reserved
proprietary     | proprietary | proprietary (and confidential|licen[cs]e|software)
non-commercial  | commercial  | for non ?commercial use only
"""

#: label | keyword | pattern of a sentence from the licence's own text
TEXTS = r"""
apache-2.0      | compliance  | you may not use this file except in compliance with the license
bsd             | redistribut | redistribution and use in source and binary forms with or without modification are permitted
bsd-3           | endorse     | may be used to endorse or promote products derived from this software
bsl-1.0         | execute     | to use reproduce display distribute execute and transmit the software
cc0-1.0         | waived      | waived all copyright and related or neighboring rights
gpl             | redistribut | you can redistribute it and or modify it under the terms of the gnu general public license
lgpl            | redistribut | you can redistribute it and or modify it under the terms of the gnu lesser general public license
isc             | copy        | permission to use copy modify and or distribute this software for any purpose with or without fee
mit             | granted     | permission is hereby granted free of charge to any person obtaining a copy
mpl-2.0         | subject     | this source code form is subject to the terms of the mozilla public license
unlicense       | unencumber  | this is free and unencumbered software released into the public domain
wtfpl           | fuck        | do what the fuck you want to public license
zlib            | warranty    | this software is provided as is without any express or implied warranty
zlib            | altered     | altered source versions must be plainly marked as such
proprietary     | prohibited  | (unauthori[sz]ed )?(copying|reproduction|distribution) (of this file )?is (strictly )?prohibited
"""

#: How a notice may introduce a licence's name: keyword, pattern before the name, and how sure the notice is
NOTICES = (
    ("spdx", "spdx license identifier ", 1.0),
    (
        "under",
        r"(re)?(licen[cs]ed|released|distributed|published|available|provided) under (the )?(terms of )?(the )?",
        0.9,
    ),
)
TEXT_SCORE = 1.0
NAME_SCORE = 0.6
