"""Sentence patterns for licence statements, and the sentence sequences that identify each licence.

Sentence patterns are regular expressions over normalised text: lower-case words and numbers
separated by single spaces. For example, "Version 2.0" is normalised to ``version 2 0``.
"""

from typing import NamedTuple

# An unrecognised sentence containing one of these keywords may modify the licence terms.
LEGAL_KEYWORDS = (
    *(
        "licen",
        "copyright",
        "©",
        "reserv",
        "réserv",
        "vorbehalten",
        "permission",
        "warrant",
    ),
    *(
        "redistribut",
        "public domain",
        "creative",
        "cc by",
        "cc-by",
        "cc0",
        "gpl",
        "software",
    ),
    "notice",
)
# Any text matching ``SENTENCE_PATTERNS`` contains one of these keywords or a word that starts with
# one of ``SHORT_NAMES``, regardless of spelling. Other text can skip normalisation and matching.
TRIGGER_KEYWORDS = (
    *LEGAL_KEYWORDS,
    "(c)",
    "domain",
    "basis",
    "gnu",
    "gfdl",
    "bsd",
    "apache",
)
SHORT_NAMES = ("mit", "isc", "mpl", "epl", "cc")

# Regex replacements that map spelling variants to a canonical form, applied in order.
NORMALIZATION_RULES = (
    (r"©|\(c\)(?= *\d{4})", " copyright "),
    (r"(?<=\d)\+", " or later "),
    (r"n['’]t\b", " not"),
    (r"[^\p{L}\p{N}]+", " "),
    (r"licenc", "licens"),
    (r"(?:\b|(?<=gpl))v(?:er)? ?(?=\d)", " version "),
    (r"\bnon commercial\b|\bnoncommercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(?:ative works|atives|s)\b", "nd"),
    (r"\bcreative commons attribution\b|\bcreativecommons org licenses by\b", "cc by"),
    (r"\b(?:lesser|library) general public license\b", "lgpl"),
    (r"\baffero general public license\b", "agpl"),
    (r"\bgeneral public license\b", "gpl"),
    (r"\bfree documentation license\b", "gfdl"),
    (r" +", " "),
)

# Phrases that grant the licence named after them, unless negated. Merely mentioning a licence does
# not count as a grant.
_GRANT = (
    r"(?:(?=under|subject|governed|covered)(?<!\b(?:not|never) \w{0,12} ?\w{0,12} ?)"
    r"(?:under|subject to|governed by|covered by)(?: the terms(?: and conditions)? of)?"
    r"|license(?: identifier)?) "
)
_ARTICLES = r"(?:(?:either of|either|both|the|an?|gnu) ){0,3}"
_GRANT_PREFIX = _GRANT + _ARTICLES
# A licence name, including its version and qualifiers.
_LICENSE_NAME = (
    _ARTICLES
    + r"(?:mit|expat|isc|(?:[23] clause |simplified |new |modified |revised )?bsd|apache"
    r"|(?:mozilla|eclipse) public|[me]pl|unlicense|creative commons(?: cc0| zero)|cc0|cc by"
    r"|[al]?gpl|gfdl)\b"
    r"(?: (?:license|software|style|clause|version|\d+|only|nc|sa|nd|international|either"
    r"|as published by the free software foundation|of the license|with \w+ exception"
    r"|or (?:at your option )?(?:any )?later)\b){0,16}+"
)
_CONJUNCTION = r"(?: (?:and|or|with|at your option|alternatively)\b){0,3} "
_MONTH = "january|february|march|april|may|june|july|august|september|october|november|december"

# Regex replacements that put each granted licence on its own line. A bare name counts as a grant
# only if it is a whole sentence or heading, and a grant applies to every name in a list.
CLAUSES = (
    (
        rf"^(?!{_ARTICLES}(?:mit|isc)\b(?! license))"
        rf"(?={_LICENSE_NAME}(?:{_CONJUNCTION}{_LICENSE_NAME}){{0,8}}(?:$| copyright| (?:{_MONTH}) \d{{4}}))",
        "under ",
    ),
    (
        rf"((?:\b{_GRANT}|\G(?!^)){_LICENSE_NAME}){_CONJUNCTION}(?={_LICENSE_NAME})",
        "$1\nunder ",
    ),
)

_VERSION = r"(?: license)?(?: as published by the free software foundation)?(?: either)?(?: version)?"
_GNU_VERSIONS = {
    "GPL": ("1.0", "2.0", "3.0"),
    "LGPL": ("2.0", "2.1", "3.0"),
    "AGPL": ("3.0",),
    "GFDL": ("1.1", "1.2", "1.3"),
}
_CC_CATEGORIES = {
    "CC-BY": "permissive",
    "CC-BY-SA": "copyleft",
    "CC-BY-ND": "restricted",
    "CC-BY-NC": "restricted",
    "CC-BY-NC-SA": "restricted",
    "CC-BY-NC-ND": "restricted",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _number(version: str) -> str:
    major, minor = version.split(".")
    return rf"{major}(?: 0|(?! \d\b))" if minor == "0" else f"{major} {minor}"


def _words(name: str) -> str:
    return name.lower().replace("-", " ")


_VERSIONED_LICENSE = r"(?:[al]?gpl|gfdl|apache(?: software)?|mpl|epl|public license|cc by(?: nc)?(?: sa| nd)?)"
_VERSION_NUMBERS = ("1.0", "1.1", "1.2", "1.3", "2.0", "2.1", "2.5", "3.0", "4.0")

SENTENCE_PATTERNS = {
    "copyright": r"copyright (?:\d{4}|by)",
    "rights_reserved": (
        r"all rights reserved|alle rechte vorbehalten|tous droits réservés"
        r"|todos los derechos reservados"
    ),
    "public_domain": (
        r"(?<!not )(?:is|are|released|placed|dedicated) (?:in|into|to) the public domain"
    ),
    "unlicense_grant": r"this is free and unencumbered software",
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"the above copyright notice and this permission notice .{0,40}shall be included",
    "isc_grant": r"permission to use copy modify and (?:or )?distribute this software for any",
    "isc_notice": r"provided that the above copyright notice and this permission notice appear",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification",
    "bsd_source": r"redistributions of source code must retain",
    "bsd_binary": r"redistributions in binary form must reproduce",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software",
    "zlib_grant": r"permission is granted to anyone to use this software for any purpose",
    "zlib_origin": r"the origin of this software must not be misrepresented",
    "as_is": r"software is provided (?:by .{1,80} )?as is|distributed on an as is basis",
    "no_warranty": r"distributed in the hope that it will be useful but without any warranty",
    "license_copy": r"(?:should have received|may obtain) a copy of the (?:gnu|license)",
    "under_mit": _GRANT_PREFIX + r"(?:(?:mit|expat) license|mit ?$)",
    "under_isc": _GRANT_PREFIX + r"isc(?: license| ?$)",
    "under_bsd_2": _GRANT_PREFIX + r"(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "under_bsd_3": _GRANT_PREFIX
    + r"(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
    "under_bsd": _GRANT_PREFIX + r"bsd (?:style )?license",
    "under_apache": _GRANT_PREFIX + r"apache(?: software)?(?: license| version| \d)",
    "under_mpl": _GRANT_PREFIX + r"(?:mozilla public license|mpl)",
    "under_epl": _GRANT_PREFIX + r"(?:eclipse public license|epl)",
    "under_unlicense": _GRANT_PREFIX + r"unlicense",
    "under_cc0": _GRANT_PREFIX + r"(?:creative commons )?(?:cc0|creative commons zero)",
    **{f"under_{name.lower()}": _GRANT_PREFIX + name.lower() for name in _GNU_VERSIONS},
    **{
        f"under_{name.lower()}": rf"(?:{_GRANT_PREFIX}|https? ){_words(name)}(?! (?:nc|sa|nd)\b)"
        for name in _CC_CATEGORIES
    },
    # These matches start after the licence name, so their IDs sort after the licence's sentence ID.
    **{
        f"version_{version}": rf"(?<=\b{_VERSIONED_LICENSE}){_VERSION} {_number(version)}"
        for version in _VERSION_NUMBERS
    },
    "or_later": r"or(?<=(?:gpl|gfdl).{0,120}) (?:at your option )?(?:any )?later",
}

# Ordered from most to least restrictive.
CATEGORIES = ("restricted", "copyleft", "permissive", "public_domain")
# Many licence headers reserve all rights and then grant some, so this category applies only when
# no other category matches.
ALL_RIGHTS_RESERVED = "all_rights_reserved"


class Rule(NamedTuple):
    """Maps a sequence of consecutive sentence IDs to a licence and its category."""

    license: str
    category: str
    sentences: str


def _build_license_rules(
    name: str, category: str, versions: tuple[str, ...]
) -> list[Rule]:
    grant_id = f"under_{name.lower()}"
    versioned_rules = [
        Rule(f"{name}-{version}", category, f"{grant_id} version_{version}")
        for version in versions
    ]
    return [*versioned_rules, Rule(name, category, grant_id)]


def _build_gnu_rules(name: str, versions: tuple[str, ...]) -> list[Rule]:
    grant_id = f"under_{name.lower()}"
    versioned_rules = [
        Rule(
            f"{name}-{version}-{spdx_suffix}",
            "copyleft",
            f"{grant_id} version_{version}{sequence_suffix}",
        )
        for version in versions
        for spdx_suffix, sequence_suffix in (("or-later", " or_later"), ("only", ""))
    ]
    return [*versioned_rules, Rule(name, "copyleft", grant_id)]


# A rule consumes the sentences it matches, so longer sequences must precede those they contain.
# Licences are named by SPDX identifier, without the version suffix if the text specifies none.
RULES = (
    Rule(
        "BSD-4-Clause", "permissive", "bsd_grant bsd_source bsd_binary bsd_advertising"
    ),
    Rule(
        "BSD-3-Clause", "permissive", "bsd_grant bsd_source bsd_binary bsd_endorsement"
    ),
    Rule("BSD-2-Clause", "permissive", "bsd_grant bsd_source bsd_binary"),
    Rule("MIT", "permissive", "mit_grant mit_notice"),
    Rule("MIT-0", "permissive", "mit_grant as_is"),
    Rule("ISC", "permissive", "isc_grant isc_notice"),
    Rule("0BSD", "permissive", "isc_grant as_is"),
    Rule("Zlib", "permissive", "zlib_grant zlib_origin"),
    Rule("Unlicense", "public_domain", "unlicense_grant public_domain"),
    *(
        rule
        for name, versions in _GNU_VERSIONS.items()
        for rule in _build_gnu_rules(name, versions)
    ),
    *(
        rule
        for name, category in _CC_CATEGORIES.items()
        for rule in _build_license_rules(name, category, _CC_VERSIONS)
    ),
    *_build_license_rules("Apache", "permissive", ("1.1", "2.0")),
    *_build_license_rules("MPL", "copyleft", ("1.1", "2.0")),
    *_build_license_rules("EPL", "copyleft", ("1.0", "2.0")),
    Rule("MIT", "permissive", "under_mit"),
    Rule("ISC", "permissive", "under_isc"),
    Rule("BSD-3-Clause", "permissive", "under_bsd_3"),
    Rule("BSD-2-Clause", "permissive", "under_bsd_2"),
    Rule("BSD", "permissive", "under_bsd"),
    Rule("Unlicense", "public_domain", "under_unlicense"),
    Rule("CC0-1.0", "public_domain", "under_cc0"),
    Rule("LicenseRef-Public-Domain", "public_domain", "public_domain"),
    Rule("LicenseRef-All-Rights-Reserved", ALL_RIGHTS_RESERVED, "rights_reserved"),
)
