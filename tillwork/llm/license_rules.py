"""Sentence patterns for license notices, and rules that map sentence sequences to licenses.

Patterns match normalised sentences: lowercased, with the spelling "license", and with single spaces between runs of
letters or digits and at both ends. Version prefixes are also removed, so "GPLv3, v. 2.0" becomes "gpl 3 2 0". Licenses
are named by SPDX identifier, or by license family if the notice gives no version.
"""

# Prefilter: every sentence that matches a pattern contains one of these keywords, so texts without any are skipped.
KEYWORDS = tuple(
    "licen copyright © reserved permission warrant liable distribut domain under governed subject".split()
)

# A sentence that matches no pattern is reported as unknown if it contains one of these terms.
LEGAL_TERMS_PATTERN = " (?:licensed|licenses?|copyrighted|warranty) "

# The grant phrase that precedes a license name. A mere mention or a negated phrase does not count as a grant.
_GRANT_PATTERN = (
    "(?<! not)(?<! never)(?<! no longer)(?<!n t)(?<! not be) (?:"
    "(?:licensed|released|distributed|published|available|provided|modify it) under|governed by|subject to"
    "|license identifier|(?<=^ )license"
    ")(?: (?:the|an?|either|terms|and|conditions|of|gnu|license)){0,12}"
)
# Optionally skips the first license in a dual-license grant so that the second can match.
_ALTERNATIVE_PATTERN = r"(?:(?: \w+){1,8}? (?:or|and)(?: (?:under|the|an?|gnu)){0,4})??"

_GNU_FAMILIES = {
    "AGPL": "(?:affero general public license|agpl)",
    "LGPL": "(?:(?:lesser|library) general public license|lgpl)",
    "GPL": "(?:general public license|gpl)",
}
_GNU_VERSIONS = {"AGPL": ("3.0",), "LGPL": ("2.0", "2.1", "3.0"), "GPL": ("2.0", "3.0")}
_GNU_PUBLISHER_PATTERN = (
    "(?: [al]?gpl)?+(?: as published by the free software foundation)?+(?: either)?+"
)
_OR_LATER_PATTERN = "(?: of the license)? or (?:at your option )?(?:any )?later"
_CC_NAME_PATTERN = "(?:(?:creative commons )?cc by|creative commons attribution)"
_CC_TERMS = {
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv[a-z]*)",
    "SA": "(?:sa|share ?alike)",
}
_CC_VARIANTS = ((), ("SA",), ("ND",), ("NC",), ("NC", "SA"), ("NC", "ND"))
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _build_version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return f" {major}(?: 0|(?! [1-9] ))" if minor == "0" else f" {major} {minor}"


def _build_license_name_patterns() -> dict[str, str]:
    """Map each license to the pattern that matches its name after a grant phrase."""
    patterns = {
        "MIT": "(?:mit|expat)",
        "ISC": "isc",
        "Apache-2.0": f"apache(?: software)?(?: license)?{_build_version_pattern('2.0')}",
        "Apache": "apache(?: software)?+(?: license)?+(?! 2 )",
        "BSD-2-Clause": "(?:bsd 2 clause|2 clause bsd|simplified bsd)",
        "BSD-3-Clause": "(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
        "BSD": "bsd(?! [23] clause)",
        "MPL-2.0": f"(?:mozilla public license|mpl){_build_version_pattern('2.0')}",
        "EPL-2.0": f"(?:eclipse public license|epl){_build_version_pattern('2.0')}",
        "BSL-1.0": f"(?:boost software license|bsl{_build_version_pattern('1.0')})",
        "Zlib": "zlib",
        "Unlicense": "unlicense",
        "CC0-1.0": "(?:cc 0|creative commons (?:cc 0|zero))",
    }
    for family, name_pattern in _GNU_FAMILIES.items():
        for version in _GNU_VERSIONS[family]:
            versioned_pattern = f"{name_pattern}{_GNU_PUBLISHER_PATTERN}(?>{_build_version_pattern(version)})"
            patterns[f"{family}-{version}-or-later"] = (
                versioned_pattern + _OR_LATER_PATTERN
            )
            patterns[f"{family}-{version}-only"] = (
                f"{versioned_pattern}(?!{_OR_LATER_PATTERN})"
            )
        patterns[family] = f"{name_pattern}{_GNU_PUBLISHER_PATTERN}(?! [23] )"
    for terms in _CC_VARIANTS:
        family = "-".join(["CC-BY", *terms])
        name_pattern = " ".join([_CC_NAME_PATTERN, *map(_CC_TERMS.get, terms)])
        patterns |= {
            f"{family}-{version}": name_pattern + _build_version_pattern(version)
            for version in _CC_VERSIONS
        }
        patterns[family] = (
            f"{name_pattern}(?! (?:[234]|{'|'.join(_CC_TERMS.values())}) )"
        )
    return patterns


_LICENSE_NAME_PATTERNS = _build_license_name_patterns()

# Patterns by sentence id: the standard sentences of full license texts, followed by the grants.
SENTENCE_PATTERNS = {
    "copyright": "(?:^| )copyright (?:c )?(?:copyright )?(?:19|20)[0-9]{2} ",
    "rights-reserved": " all rights reserved ",
    "mit-permission": " permission is hereby granted free of charge to any person obtaining a copy of this software ",
    "mit-notice": " the above copyright notice and this permission notice .{0,40}shall be included in all copies ",
    "isc-permission": " permission to use copy modify and (?:or )?distribute this software for any purpose with or ",
    "bsd-permission": " redistribution and use in source and binary forms with or without modification are permitted ",
    "bsd-source": " redistributions of source code must retain the above copyright notice ",
    "bsd-binary": " redistributions in binary form must reproduce the above copyright notice ",
    "bsd-endorsement": " be used to endorse or promote products derived from this software without .{0,30}permission ",
    "zlib-permission": " permission is granted to anyone to use this software for any purpose including commercial ",
    "unlicense-dedication": " this is free and unencumbered software released into the public domain ",
    "public-domain": "(?<! not)(?<! software) (?:released into|dedicated to|placed in|work is in) the public domain ",
    "apache-copy": " you may obtain a copy of the license at ",
    "gnu-copy": " you should have received a copy of the gnu .{0,30}license ",
    "no-warranty": " (?:as is .{0,60}warrant(?:y|ies)|without any warranty) ",
    "no-liability": " in no event (?:shall|will) .{0,120} be (?:held )?liable ",
    **{
        f"grant-{name.lower()}": f"{_GRANT_PATTERN}{_ALTERNATIVE_PATTERN} {pattern} "
        for name, pattern in _LICENSE_NAME_PATTERNS.items()
    },
}

# Pairs of license and required sentence sequence. A rule consumes the sentences it matches, so specific rules go first.
RULES = (
    ("BSD-3-Clause", ("bsd-permission", "bsd-source", "bsd-binary", "bsd-endorsement")),
    ("BSD-2-Clause", ("bsd-permission", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-permission", "mit-notice")),
    ("MIT-0", ("mit-permission", "no-warranty")),
    ("ISC", ("isc-permission", "no-warranty")),
    ("Zlib", ("no-liability", "zlib-permission")),
    ("Unlicense", ("unlicense-dedication",)),
    *((name, (f"grant-{name.lower()}",)) for name in _LICENSE_NAME_PATTERNS),
    ("Public-Domain", ("public-domain",)),
    ("All-Rights-Reserved", ("rights-reserved",)),
)
