"""Signature rules for license texts, in order of priority.

Rules match texts in lower case whose words are separated by single blanks. A rule
applies only to texts that hold its keyword. ``NAMES`` gives for each license its label,
a keyword and a pattern of its name; every name is looked for alone, in a notice
("licensed under ...") and in an identifier line. ``SHORT_FORMS`` are looked for alone and
in a notice, ``PASSAGES`` of headers and license texts as they stand.
"""

from __future__ import annotations

#: (label, keyword, name pattern, identifier pattern)
NAMES = [
    ("apache-2.0", "apache", r"apache (?:software )?license(?: version)? 2(?: 0)?", r"apache 2 0"),
    ("apache-1.1", "apache", r"apache (?:software )?license(?: version)? 1 1", r"apache 1 1"),
    ("mit", "mit", r"mit license", r"mit"),
    ("mit", "expat", r"expat license", r"expat"),
    ("mit-0", "mit", r"mit no attribution(?: license)?", r"mit 0"),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd|bsd 2 clause|2 clause bsd)(?: license)?", r"bsd 2 clause"),
    ("bsd-3-clause", "bsd", r"(?:new bsd|modified bsd|bsd 3 clause|3 clause bsd)(?: license)?", r"bsd 3 clause"),
    ("bsd-4-clause", "bsd", r"(?:original bsd|bsd 4 clause|4 clause bsd)(?: license)?", r"bsd 4 clause"),
    ("0bsd", "bsd", r"(?:zero clause bsd|bsd zero clause)(?: license)?", r"0bsd"),
    ("gpl-1.0", "general public", r"general public license(?: gpl)?(?: version| v) ?1(?: 0)?", r"gpl 1 0(?: only| or later)?"),
    ("gpl-2.0", "general public", r"general public license(?: gpl)?(?: version| v) ?2(?: 0)?", r"gpl 2 0(?: only| or later)?"),
    ("gpl-3.0", "general public", r"general public license(?: gpl)?(?: version| v) ?3(?: 0)?", r"gpl 3 0(?: only| or later)?"),
    ("lgpl-2.0", "general public", r"library general public license(?: version| v) ?2(?: 0)?", r"lgpl 2 0(?: only| or later)?"),
    ("lgpl-2.1", "general public", r"lesser general public license(?: version| v) ?2 1", r"lgpl 2 1(?: only| or later)?"),
    ("lgpl-3.0", "general public", r"lesser general public license(?: version| v) ?3(?: 0)?", r"lgpl 3 0(?: only| or later)?"),
    ("agpl-3.0", "general public", r"affero general public license(?: version| v) ?3(?: 0)?", r"agpl 3 0(?: only| or later)?"),
    ("gfdl-1.3", "documentation", r"free documentation license(?: version| v) ?1 3", r"gfdl 1 3(?: only| or later)?"),
    ("gfdl-1.2", "documentation", r"free documentation license(?: version| v) ?1 2", r"gfdl 1 2(?: only| or later)?"),
    ("mpl-1.1", "mozilla", r"mozilla public license(?: version| v)? ?1 1", r"mpl 1 1"),
    ("mpl-2.0", "mozilla", r"mozilla public license(?: version| v)? ?2(?: 0)?", r"mpl 2 0"),
    ("epl-1.0", "eclipse", r"eclipse public license(?: version| v)? ?1(?: 0)?", r"epl 1 0"),
    ("epl-2.0", "eclipse", r"eclipse public license(?: version| v)? ?2(?: 0)?", r"epl 2 0"),
    ("cddl-1.0", "development and distribution", r"common development and distribution license(?: version)?(?: 1(?: 0)?)?", r"cddl 1 0"),
    ("cpl-1.0", "common public", r"common public license(?: version)?(?: 1(?: 0)?)?", r"cpl 1 0"),
    ("eupl-1.2", "european union", r"european union public licen[cs]e(?: v(?:ersion)?)? ?1 2", r"eupl 1 2"),
    ("isc", "isc", r"isc license", r"isc"),
    ("zlib", "zlib", r"zlib(?: libpng)? license", r"zlib"),
    ("boost-1.0", "boost", r"boost software license(?: version)?(?: 1(?: 0)?)?", r"bsl 1 0"),
    ("artistic-1.0", "artistic", r"artistic license(?: version)? 1(?: 0)?", r"artistic 1 0"),
    ("artistic-2.0", "artistic", r"artistic license(?: version)? 2(?: 0)?", r"artistic 2 0"),
    ("python-2.0", "python", r"python software foundation license(?: version 2)?", r"(?:psf|python) 2 0"),
    ("php-3.01", "php", r"php license(?: version)? 3 0 ?1", r"php 3 01"),
    ("unlicense", "unlicense", r"the unlicense", r"unlicense"),
    ("wtfpl", "want to", r"do what the fuck you want to public license", r"wtfpl"),
    ("openssl", "openssl", r"openssl license", r"openssl"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e", r"postgresql"),
    ("ofl-1.1", "open font", r"sil open font license(?: version)?(?: 1 1)?", r"ofl 1 1"),
    ("odbl-1.0", "open data", r"open data commons open database license", r"odbl 1 0"),
    ("odc-by-1.0", "open data", r"open data commons attribution license", r"odc by 1 0"),
    ("pddl-1.0", "open data", r"open data commons public domain dedication and license", r"pddl 1 0"),
    ("ms-pl", "microsoft", r"microsoft public license", r"ms pl"),
    ("ms-rl", "microsoft", r"microsoft reciprocal license", r"ms rl"),
    ("elastic-2.0", "elastic", r"elastic license(?: 2(?: 0)?)?", r"elastic 2 0"),
    ("sspl-1.0", "server side", r"server side public license", r"sspl 1 0"),
    ("busl-1.1", "business source", r"business source license(?: 1 1)?", r"busl 1 1"),
    ("upl-1.0", "universal permissive", r"universal permissive license", r"upl 1 0"),
    ("afl-3.0", "academic free", r"academic free license(?: version)?(?: 3(?: 0)?)?", r"afl 3 0"),
    ("osl-3.0", "open software", r"open software license(?: version)?(?: 3(?: 0)?)?", r"osl 3 0"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa(?: open source)? license", r"ncsa"),
    ("cecill-2.1", "cecill", r"cecill(?: free software)? license(?: agreement)?", r"cecill 2 1"),
    ("mulan-psl-2.0", "mulan", r"mulan permissive software license(?: version 2)?", r"mulanpsl 2 0"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?", r"cc0 1 0"),
    ("cc-by-nc-nd", "cc by", r"cc by nc nd(?: [1-4] [05])?", r"cc by nc nd [1-4] [05]"),
    ("cc-by-nc-sa", "cc by", r"cc by nc sa(?: [1-4] [05])?", r"cc by nc sa [1-4] [05]"),
    ("cc-by-nc", "cc by", r"cc by nc(?: [1-4] [05])?", r"cc by nc [1-4] [05]"),
    ("cc-by-nd", "cc by", r"cc by nd(?: [1-4] [05])?", r"cc by nd [1-4] [05]"),
    ("cc-by-sa", "cc by", r"cc by sa(?: [1-4] [05])?", r"cc by sa [1-4] [05]"),
    ("cc-by-nc-nd", "creative commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: [1-4] [05])?", r"creative commons by nc nd"),
    ("cc-by-nc-sa", "creative commons", r"creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?", r"creative commons by nc sa"),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial(?: [1-4] [05])?", r"creative commons by nc"),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike(?: [1-4] [05])?", r"creative commons by sa"),
    ("cc-by-nd", "creative commons", r"creative commons attribution no ?deriv(?:ative)?s(?: [1-4] [05])?", r"creative commons by nd"),
    ("cc-by-4.0", "creative commons", r"creative commons attribution(?: [1-4] [05])?(?: international)?", r"creative commons by"),
]

#: Common short forms of names: (label, keyword, pattern).
SHORT_FORMS = [
    ("apache-2.0", "apache", r"apache(?: version)? v?2(?: 0)?"),
    ("apache-2.0", "asl", r"asl ?v?2(?: 0)?"),
    ("apache-1.1", "apache", r"apache(?: version)? v?1 1"),
    ("gpl-1.0", "gpl", r"gpl(?: version)? ?v?1(?: 0)?(?: only| or later)?"),
    ("gpl-2.0", "gpl", r"gpl(?: version)? ?v?2(?: 0)?(?: only| or later)?"),
    ("gpl-3.0", "gpl", r"gpl(?: version)? ?v?3(?: 0)?(?: only| or later)?"),
    ("lgpl-2.0", "lgpl", r"lgpl(?: version)? ?v?2(?: 0)?(?: only| or later)?"),
    ("lgpl-2.1", "lgpl", r"lgpl(?: version)? ?v?2 1(?: only| or later)?"),
    ("lgpl-3.0", "lgpl", r"lgpl(?: version)? ?v?3(?: 0)?(?: only| or later)?"),
    ("agpl-3.0", "agpl", r"agpl(?: version)? ?v?3(?: 0)?(?: only| or later)?"),
    ("gpl", "gnu gpl", r"gnu gpl"),
    ("lgpl", "gnu lgpl", r"gnu lgpl"),
    ("agpl", "gnu agpl", r"gnu agpl"),
    ("gfdl", "gfdl", r"gfdl"),
    ("mpl-1.1", "mpl", r"mpl ?v?1 1"),
    ("mpl-2.0", "mpl", r"mpl ?v?2(?: 0)?"),
    ("epl-1.0", "epl", r"epl ?v?1(?: 0)?"),
    ("epl-2.0", "epl", r"epl ?v?2(?: 0)?"),
    ("cddl-1.0", "cddl", r"cddl(?: ?v?1(?: 0)?)?"),
    ("eupl-1.2", "eupl", r"eupl ?v?1 2"),
    ("bsd-2-clause", "freebsd", r"freebsd license"),
    ("bsd", "bsd", r"bsd(?: style)? licen[cs]ed?"),
    ("mit", "mit", r"mit licensed"),
    ("mit", "x11", r"x11 license"),
    ("sspl-1.0", "sspl", r"sspl(?: ?v?1(?: 0)?)?"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("odbl-1.0", "odbl", r"odbl(?: ?v?1(?: 0)?)?"),
]

#: Phrases that count wherever they stand, whatever else is found there: (label, phrase).
PHRASES = [("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved")]

#: Passages of license texts and other signs of terms: (label, keyword, pattern).
PASSAGES = [
    ("mit", "permission is hereby", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission to use", r"permission to use copy modify and or distribute this software for any purpose"),
    ("bsd-3-clause", "endorse", r"neither the name of .{1,80}? may be used to endorse or promote products"),
    ("bsd-2-clause", "redistribution", r"redistribution and use in source and binary forms with or without modification"),
    ("gpl", "redistribute it", r"you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "redistribute it", r"you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license"),
    ("agpl", "redistribute it", r"you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("gpl", "should have received", r"you should have received a copy of the gnu general public license"),
    ("lgpl", "should have received", r"you should have received a copy of the gnu (?:lesser|library) general public license"),
    ("agpl", "should have received", r"you should have received a copy of the gnu affero general public license"),
    ("gfdl", "permission is granted", r"permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("apache-2.0", "except in compliance", r"you may not use this file except in compliance with the license"),
    ("apache-2.0", "unless required", r"unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"),
    ("mit", "the above copyright", r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("ofl-1.1", "permission is hereby", r"permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("boost-1.0", "permission is hereby", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("bsd", "redistributions", r"redistributions of source code must retain the above copyright notice"),
    ("bsd", "redistributions", r"redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-4-clause", "advertising materials", r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("mpl-2.0", "source code form", r"this source code form is subject to the terms of the mozilla public license"),
    ("mpl-1.1", "the contents of", r"the contents of this file are subject to the mozilla public license version 1 1"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
    ("zlib", "altered source", r"altered source versions must be plainly marked as such"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("cc0-1.0", "possible under law", r"to the extent possible under law .{1,80}? waived all copyright"),
    ("proprietary", "unauthorized", r"unauthorized (?:copying|reproduction|distribution|use) .{1,80}? strictly prohibited"),
    ("proprietary", "no part of", r"no part of this (?:publication|book|document|work) may be reproduced"),
    ("public-domain", "public domain", r"(?:dedicated to|released into|placed in) the public domain"),
    ("proprietary", "confidential", r"proprietary and confidential"),
    ("proprietary", "without permission", r"(?:may not|not to) be (?:copied|reproduced) without permission"),
]

#: What introduces a license by name, and what introduces an identifier.
NOTICE = r"(?:licen[cs]ed|released|distributed|available|published) under (?:the )?(?:terms of )?(?:the )?(?:gnu )?"
IDENTIFIER = r"spdx license identifier "

#: One of these stands in every normalised text that a rule can match.
SIGNS = ["licen", "rights", "cc0", "cc by", "no attribution", "public domain", "confidential", "permission", "redistribut", "endorse", "spdx", "creative", "bsd",
         "gpl", "apache", " asl", "gfdl", " mpl", " epl", "cddl", "eupl", "sspl", "wtfpl", "odbl", "copyright", "advertising materials",
         "misrepresented", "altered source", "unencumbered", "unauthorized", "no part of"]


def rules() -> list[tuple[int, str, str, str]]:
    """All rules as (priority, label, keyword, pattern); a higher priority wins."""
    found = [(4, label, "spdx", IDENTIFIER + spdx) for label, _, _, spdx in NAMES]
    found += [(3, label, keyword, NOTICE + name) for label, keyword, name, _ in NAMES]
    found += [(2, label, keyword, name) for label, keyword, name, _ in NAMES]
    found += [(3, label, keyword, NOTICE + name) for label, keyword, name in SHORT_FORMS]
    found += [(2, label, keyword, pattern) for label, keyword, pattern in [*SHORT_FORMS, *PASSAGES]]
    found += [(1, label, phrase, phrase) for label, phrase in PHRASES]
    return found
