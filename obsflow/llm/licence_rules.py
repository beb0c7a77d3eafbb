"""Normalisation rules, sentence patterns and matching rules for licence detection.

Sentences come from the public texts and standard notices of the licences, which are named by SPDX identifier.
Patterns are Java regular expressions over normalised sentences: lower-case words and version numbers separated by
single spaces. ``$1`` in a sentence identifier or licence name refers to its pattern's first capture group.
"""

# Regex replacements that map equivalent wordings to a canonical form, applied in order.
NORMALISATION_RULES = {
    r"licenc(?=e|ing)": "licens",
    r"\b(?:version|ver|v) ?(?=\d)": "",
    r"\b(?:gnu )?(?:lesser|library) general public license\b": "lgpl",
    r"\b(?:gnu )?affero general public license\b": "agpl",
    r"\b(?:gnu )?general public license\b": "gpl",
    r"\b(?:gnu )?([la]?gpl)(?: \1)?(?: ?v?(?=\d)| |$)": "$1 ",
    r"\bmozilla public license\b": "mpl",
    r"\beclipse public license\b": "epl",
    r"\bcreative commons\b": "cc",
    r"\bcc attribution\b": "cc by",
    r"\bnon ?commercial\b": "nc",
    r"\bshare ?alike\b": "sa",
    r"\bno ?deriv(?:ative)?s\b": "nd",
}

# Matches the phrase that precedes the licence name in a notice, such as "licensed under the".
_LICENSED_UNDER = (
    r"\b(?:(?:licensed|released|distributed|published|provided|available|shared|covered|modify it)(?: to you)? under"
    r"|(?:covered|governed) by|subject to) (?:the terms (?:and conditions )?of )?(?:the |an? )?"
)
_ISC_GRANT = (
    r"\bpermission to use copy modify and (?:or )?distribute this software"
    r" for any purpose with or without fee is hereby granted\b"
)
_PUBLISHER = (
    r"(?: license)?(?: as published by the free software foundation)?(?: either)?"
)
_OR_LATER = r"(?: of the license)? or (?:at your option )?(?:any )?(?:later|newer)"

# (identifier, pattern) for each known sentence. If two match at the same word, the first listed takes precedence.
SENTENCE_PATTERNS = [
    ("copyright", r"\bcopyright (?:c )?(?:19|20)\d\d\b"),
    ("rights-reserved", r"\ball rights reserved\b"),
    ("denial", r"\b(?:not|never|no longer|isn t) (?:be )?(?=" + _LICENSED_UNDER + ")"),
    ("mit-notice", _LICENSED_UNDER + r"(?:mit|expat)(?: style)? license\b"),
    (
        "mit-grant",
        r"\bpermission is hereby granted free of charge to any person obtaining a copy of this software\b",
    ),
    (
        "mit-condition",
        r"\bthe above copyright notice and this permission notice .{0,40}shall be included\b",
    ),
    (
        "mit-warranty",
        r"\bthe software is provided as is without warranty of any kind\b",
    ),
    ("isc-notice", _LICENSED_UNDER + r"isc license\b"),
    ("isc-grant", _ISC_GRANT + r" provided that the above copyright notice\b"),
    ("zero-grant", _ISC_GRANT),
    (
        "isc-warranty",
        r"\bthe software is provided as is and .{1,60} disclaims? all warranties\b",
    ),
    ("bsd-notice:$1", _LICENSED_UNDER + r"(?:bsd ([234]) clause)\b"),
    ("bsd-notice:$1", _LICENSED_UNDER + r"([234]) clause bsd\b"),
    (
        "bsd-grant",
        r"\bredistribution and use in source and binary forms with or without modification are permitted\b",
    ),
    (
        "bsd-source",
        r"\bredistributions of source code must retain the above copyright notice\b",
    ),
    (
        "bsd-binary",
        r"\bredistributions in binary form must reproduce the above copyright notice\b",
    ),
    (
        "bsd-advertising",
        r"\ball advertising materials mentioning features or use of this software must display\b",
    ),
    (
        "bsd-endorsement",
        r"\bbe used to endorse or promote products derived from this software without\b",
    ),
    (
        "apache-notice:$1",
        _LICENSED_UNDER + r"apache (?:software )?(?:license )?([12]\.[01])\b",
    ),
    ("apache-notice:2.0", _LICENSED_UNDER + r"apache (?:software )?(?:license )?2\b"),
    (
        "apache-notice:2.0",
        r"\blicenses this file to you under the apache license 2\.0\b",
    ),
    (
        "apache-compliance",
        r"\byou may not use this file except in compliance with the license\b",
    ),
    ("apache-address", r"\bapache org licenses license 2\.0\b"),
    (
        "gnu-later:$1-$2",
        _LICENSED_UNDER + r"([la]?gpl)" + _PUBLISHER + r" ([123]\.[01])" + _OR_LATER,
    ),
    (
        "gnu-later:$1-$2.0",
        _LICENSED_UNDER + r"([la]?gpl)" + _PUBLISHER + r" ([123])" + _OR_LATER,
    ),
    (
        "gnu-only:$1-$2",
        _LICENSED_UNDER + r"([la]?gpl)" + _PUBLISHER + r" ([123]\.[01])\b",
    ),
    ("gnu-only:$1-$2.0", _LICENSED_UNDER + r"([la]?gpl)" + _PUBLISHER + r" ([123])\b"),
    ("gnu-any:$1", _LICENSED_UNDER + r"([la]?gpl)\b"),
    ("versioned-notice:$1-$2", _LICENSED_UNDER + r"(mpl|epl) ([12]\.[01])\b"),
    ("versioned-notice:bsl-1.0", _LICENSED_UNDER + r"boost software license 1\.0\b"),
    ("versioned-notice:cc0-1.0", _LICENSED_UNDER + r"(?:cc )?(?:cc0|cc zero)\b"),
    (
        "versioned-notice:cc-$1-$2",
        _LICENSED_UNDER + r"cc (by(?: nc)?(?: sa| nd)?)(?: license)? ([1-4]\.[05])\b",
    ),
    ("cc-any:$1", _LICENSED_UNDER + r"cc (by(?: nc)?(?: sa| nd)?)\b"),
    (
        "zlib-warranty",
        r"\bthis software is provided as is without any express or implied warranty\b",
    ),
    (
        "zlib-grant",
        r"\bpermission is granted to anyone to use this software for any purpose including commercial\b",
    ),
    ("zlib-origin", r"\bthe origin of this software must not be misrepresented\b"),
    (
        "unlicense-release",
        r"\bthis is free and unencumbered software released into the public domain\b",
    ),
    (
        "unlicense-grant",
        r"\banyone is free to copy modify publish use compile sell or distribute this software\b",
    ),
    (
        "public-domain",
        r"\b(?:this \w+ is|hereby) (?:placed |released |dedicated )?(?:in|into|to) the public domain\b",
    ),
]

# Case-insensitive prefilter: every known sentence contains one of these, so texts and sentences with none are skipped.
LICENCE_KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "software",
    "redistribut",
    "domain",
    "under",
    "governed",
    "covered",
    "subject",
)
# Unrecognised sentences that match this pattern are reported, to help discover new wordings.
LEGAL_WORDING = r"\b(?:licensed|license agreement|under the .{1,40} license)\b"

# (licence, required sequence of sentence identifiers). Rules apply in order and consume the sentences they match, so
# a licence that extends another must come before it. The first rule names no licence: it consumes negated notices.
RULES = [
    ("", [r"denial [^ .]\S*"]),
    (
        "BSD-4-Clause",
        ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorsement"],
    ),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-$1-Clause", [r"bsd-notice:(\d)"]),
    ("Unlicense", ["unlicense-release", "unlicense-grant"]),
    ("MIT", ["mit-grant", "mit-condition", "mit-warranty"]),
    ("MIT-0", ["mit-grant", "mit-warranty"]),
    ("MIT", ["mit-notice"]),
    ("ISC", ["isc-grant", "isc-warranty"]),
    ("ISC", ["isc-notice"]),
    ("0BSD", ["zero-grant", "isc-warranty"]),
    ("Zlib", ["zlib-warranty", "zlib-grant", "zlib-origin"]),
    ("Apache-$1", [r"apache-notice:(\S+)"]),
    ("Apache-2.0", ["apache-compliance", "apache-address"]),
    ("$1-or-later", [r"gnu-later:(\S+)"]),
    ("$1-only", [r"gnu-only:(\S+)"]),
    ("LicenseRef-$1", [r"gnu-any:(\S+)"]),
    ("$1", [r"versioned-notice:(\S+)"]),
    ("LicenseRef-CC-$1", [r"cc-any:(\S+)"]),
    ("$1", [r"spdx:(\S+)"]),
    ("LicenseRef-Public-Domain", ["(?:public-domain|unlicense-release)"]),
]
# "All rights reserved" is a fallback, used as a document's licence only when no other licence is detected.
RESERVATION = "rights-reserved"
RESERVED = "LicenseRef-All-Rights-Reserved"
