"""Signature rules for licence detection.

Each pattern is a regular expression over normalized text: lower-case words separated by single spaces, so "GPL-3.0"
becomes ``gpl 3 0``. Angle brackets mark the rule's keyword, a single word that every match must contain.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

# Number of words on each side of the keyword that a pattern is matched against.
CONTEXT_WORDS = 24

_KEYWORD = re.compile(r"<([^ <>()|!=]+)>")


@dataclass(frozen=True)
class Rule:
    """A licence detection rule. The higher ``priority`` wins when detections overlap; ``confidence`` is in [0, 1]."""

    label: str
    pattern: str
    priority: int = 0
    confidence: float = 0.9

    def __post_init__(self):
        if len(_KEYWORD.findall(self.pattern)) != 1:
            raise ValueError(f"a pattern needs exactly one <keyword>: {self.pattern}")

    @property
    def keyword(self) -> str:
        return _KEYWORD.search(self.pattern)[1]


def _version_pattern(version: str) -> str:
    """Build a regex for the version suffix that follows a licence name."""
    digits = f"{version}(?: 0|(?! [1-9]\\b))" if version.isdigit() else version
    return f"(?:as published by the free software foundation )?(?:either )?(?:version |ver |v ?)?{digits}"


def _build_rule_tier(
    priority: int, confidence: float, patterns_by_label: Mapping[str, Sequence[str]]
) -> Iterator[Rule]:
    return (
        Rule(label, pattern, priority, confidence)
        for label, patterns in patterns_by_label.items()
        for pattern in patterns
    )


_LICENSE = "licen[sc]e"
_SPDX = f"spdx {_LICENSE} identifier"
_LICENSED_UNDER = "(?:licen[sc]ed|released|distributed|available|published) under (?:the terms of )?(?:the |an? )?"
_NC = "non ?commercial"
_ND = "no ?deriv(?:s|atives|ative works)"
_SA = "share ?alike"
_NOT_LICENSED_UNDER = "(?:not|never|no longer) (?:licen[sc]ed|released|distributed|available|covered) (?:under|by) (?:the |an? )?"

# Statements that a licence does not apply.
_NEGATION_PATTERNS = {
    "denied": (
        f"{_NOT_LICENSED_UNDER}<mit>",
        f"{_NOT_LICENSED_UNDER}<apache>",
        f"{_NOT_LICENSED_UNDER}<bsd>",
        f"{_NOT_LICENSED_UNDER}(?:gnu )?<gpl>",
        f"{_NOT_LICENSED_UNDER}<gnu> (?:affero |lesser |library )?general public",
        f"{_NOT_LICENSED_UNDER}<mozilla> public",
        f"{_NOT_LICENSED_UNDER}<cc> by",
        f"{_NOT_LICENSED_UNDER}creative <commons>",
    ),
}

# Exceptions and riders, which quote the licence that they modify.
_EXCEPTION_PATTERNS = {
    "autoconf-exception": ("<autoconf> (?:configure script )?exception",),
    "bison-exception": ("<bison> (?:parser )?exception",),
    "classpath-exception": ("<classpath> exception",),
    "commons-clause": (f"<commons> clause (?:{_LICENSE} condition|restriction)",),
    "font-exception": (
        "<font> exception 2 0",
        "if you create a document which uses this <font> and embed",
    ),
    "gcc-exception": ("<gcc> (?:runtime library )?exception",),
    "linux-syscall-note": ("linux <syscall> note",),
    "llvm-exception": ("<llvm> exceptions?",),
    "openssl-exception": ("<openssl> (?:linking )?exception",),
    "universal-foss-exception": ("universal <foss> exception",),
}

# Excerpts from the licence texts.
_LICENSE_TEXT_PATTERNS = {
    "0bsd": (
        "distribute this software for any purpose with or without fee is <hereby> granted the software is",
    ),
    "apache-2": (
        f"licensed to the <apache> software foundation asf under one or more contributor {_LICENSE} agreements",
    ),
    "beerware": ("you can buy me a <beer> in return",),
    "boost-1": (
        "permission is <hereby> granted free of charge to any person or organization obtaining a copy",
    ),
    "bsd": (
        "<redistribution> and use in source and binary forms with or without modification are permitted",
    ),
    "bsd-3-clause": (
        "be used to <endorse> or promote products derived from this software without",
    ),
    "bsd-4-clause": (
        "all <advertising> materials mentioning features or use of this software must display",
    ),
    "cc0-1": (
        "(?:has|have) <waived> all copyright and related or neighbou?ring rights",
    ),
    "fsfap": (
        "with or without modification are permitted in any medium without <royalty> provided",
    ),
    "fsful": ("the free software foundation gives <unlimited> permission to copy",),
    "hpnd": (
        "and its documentation for any purpose and without fee is <hereby> granted provided",
    ),
    "isc": (
        "distribute this software for any purpose with or without fee is <hereby> granted provided",
    ),
    "json": ("the software shall be used for good not <evil>",),
    "mit": (
        "permission is <hereby> granted free of charge to any person obtaining a copy of this software",
    ),
    "mpl-2": ("if a copy of the <mpl> was not distributed with this file",),
    "ofl-1.1": (
        "permission is <hereby> granted free of charge to any person obtaining a copy of the font",
    ),
    "postgresql": ("without fee and without a written agreement is <hereby> granted",),
    "sqlite-blessing": ("in place of a legal notice here is a <blessing>",),
    "unlicense": (
        "this is free and <unencumbered> software released into the public domain",
    ),
    "zlib": ("the origin of this software must not be <misrepresented>",),
}

# Names, identifiers and URLs that identify a specific licence.
_LICENSE_NAME_PATTERNS = {
    "0bsd": ("<0bsd>", "zero clause <bsd>", "<bsd> zero clause"),
    "afl-2.1": (f"<academic> free {_LICENSE} {_version_pattern('2 1')}", "<afl> 2 1"),
    "afl-3": (f"<academic> free {_LICENSE} {_version_pattern('3')}", "<afl> 3 0"),
    "agpl-1": (
        f"<affero> general public {_LICENSE} {_version_pattern('1')}",
        f"<agpl> {_version_pattern('1')}",
    ),
    "agpl-3": (
        f"<affero> (?:general public {_LICENSE}|gpl) {_version_pattern('3')}",
        f"<agpl> {_version_pattern('3')}",
        "<agplv3>",
        "<agpl3>",
    ),
    "apache-1": (f"<apache> (?:software )?{_LICENSE} {_version_pattern('1')}",),
    "apache-1.1": (
        f"<apache> (?:software )?{_LICENSE} {_version_pattern('1 1')}",
        f"{_SPDX} <apache> 1 1",
    ),
    "apache-2": (
        f"<apache> (?:software |public )?{_LICENSE} {_version_pattern('2')}",
        f"<apache> {_version_pattern('2')} {_LICENSE}d?",
        f"(?:{_SPDX} |{_LICENSED_UNDER}|{_LICENSE} )<apache> {_version_pattern('2')}",
        "<apache> org licenses license 2 0",
    ),
    "apsl-2": (
        f"<apple> public source {_LICENSE} {_version_pattern('2')}",
        "<apsl> 2 0",
    ),
    "artistic-1": (
        f"<artistic> {_LICENSE} {_version_pattern('1')}",
        "<artistic> 1 0",
        "under the same terms as <perl> itself",
    ),
    "artistic-2": (f"<artistic> {_LICENSE} {_version_pattern('2')}", "<artistic> 2 0"),
    "beerware": ("<beerware>", f"<beer> ware {_LICENSE}"),
    "blueoak-1": (f"blue <oak> model {_LICENSE}", "<blueoak> 1 0 0"),
    "boost-1": (f"<boost> software {_LICENSE}", "<bsl> 1 0", "<boost> org license 1 0"),
    "bsd-2-clause": (
        "<bsd> (?:2|two) clause",
        "(?:2|two) clause <bsd>",
        "simplified <bsd>",
        f"<freebsd> {_LICENSE}",
    ),
    "bsd-2-clause-patent": ("<bsd> 2 clause (?:plus )?patent",),
    "bsd-3-clause": (
        "<bsd> (?:3|three) clause",
        "(?:3|three) clause <bsd>",
        f"(?:new|modified|revised) <bsd> {_LICENSE}",
    ),
    "bsd-3-clause-clear": ("<bsd> 3 clause clear", f"clear <bsd> {_LICENSE}"),
    "bsd-4-clause": (
        "<bsd> (?:4|four) clause",
        "(?:4|four) clause <bsd>",
        f"original <bsd> {_LICENSE}",
    ),
    "busl-1.1": (f"<business> source {_LICENSE}", "<busl> 1 1"),
    "cc-by": (
        "<cc> by [1-4] [05]",
        f"{_LICENSED_UNDER}<cc> by(?! (?:nc|nd|sa)\\b)",
        "creative <commons> attribution",
        "<creativecommons> org licenses by",
        "<namensnennung> [1-4] 0",
    ),
    "cc-by-nc": (
        "<cc> by nc",
        f"(?:creative commons )?<attribution> {_NC}",
        "<creativecommons> org licenses by nc",
        "<namensnennung> nicht ?kommerziell",
        "<atribución> no ?comercial",
        "<attribution> pas d[ ’]utilisation commerciale",
    ),
    "cc-by-nc-nd": (
        "<cc> by nc nd",
        f"(?:creative commons )?<attribution> {_NC} {_ND}",
        "<creativecommons> org licenses by nc nd",
        "<namensnennung> nicht ?kommerziell keine bearbeitung(?:en)?",
        "<atribución> no ?comercial sin ?derivadas",
        "<attribution> pas d[ ’]utilisation commerciale pas de modification",
    ),
    "cc-by-nc-sa": (
        "<cc> by nc sa",
        f"(?:creative commons )?<attribution> {_NC} {_SA}",
        "<creativecommons> org licenses by nc sa",
        "<namensnennung> nicht ?kommerziell weitergabe unter gleichen bedingungen",
        "<atribución> no ?comercial compartir ?igual",
        "<attribution> pas d[ ’]utilisation commerciale partage dans les mêmes conditions",
    ),
    "cc-by-nd": (
        "<cc> by nd",
        f"(?:creative commons )?<attribution> {_ND}",
        "<creativecommons> org licenses by nd",
        "<namensnennung> keine bearbeitung(?:en)?",
        "<atribución> sin ?derivadas",
        "<attribution> pas de modification",
    ),
    "cc-by-sa": (
        "<cc> by sa",
        f"(?:creative commons )?<attribution> {_SA}",
        "<creativecommons> org licenses by sa",
        "<namensnennung> weitergabe unter gleichen bedingungen",
        "<atribución> compartir ?igual",
        "<attribution> partage dans les mêmes conditions",
    ),
    "cc0-1": (
        "<cc0>",
        "creative <commons> zero",
        "<creativecommons> org publicdomain zero",
    ),
    "cddl-1": (
        f"common development and <distribution> {_LICENSE} (?:cddl )?{_version_pattern('1')}",
        f"<cddl> {_version_pattern('1')}",
    ),
    "cddl-1.1": (
        f"common development and <distribution> {_LICENSE} (?:cddl )?{_version_pattern('1 1')}",
        "<cddl> 1 1",
    ),
    "cdla-permissive": (
        "<cdla> permissive",
        f"community data {_LICENSE} agreement <permissive>",
    ),
    "cdla-sharing": (
        "<cdla> sharing",
        f"community data {_LICENSE} agreement <sharing>",
    ),
    "cecill-2.1": (
        f"<cecill> (?:free software {_LICENSE} agreement )?{_version_pattern('2 1')}",
    ),
    "cecill-b": ("<cecill> b",),
    "cecill-c": ("<cecill> c",),
    "cern-ohl": ("<cern> ohl", f"<cern> open hardware {_LICENSE}"),
    "cpal-1": (f"common public <attribution> {_LICENSE}", "<cpal> 1 0"),
    "cpl-1": (f"<common> public {_LICENSE}", "<cpl> 1 0"),
    "dl-de-by-2": ("<datenlizenz> deutschland namensnennung(?: (?:version )?2 0)?",),
    "ecl-2": (f"<educational> community {_LICENSE}", "<ecl> 2 0"),
    "elastic-2": (f"<elastic> {_LICENSE} {_version_pattern('2')}", "<elv2>"),
    "epl-1": (
        f"<eclipse> public {_LICENSE} {_version_pattern('1')}",
        "<epl> 1 0",
        "<eclipse> org legal epl v10",
    ),
    "epl-2": (f"<eclipse> public {_LICENSE} {_version_pattern('2')}", "<epl> 2 0"),
    "etalab-2": ("<etalab> 2 0", f"licence <ouverte> {_version_pattern('2')}"),
    "eupl-1.1": (
        f"<european> union public {_LICENSE} {_version_pattern('1 1')}",
        f"<eupl> {_version_pattern('1 1')}",
    ),
    "eupl-1.2": (
        f"<european> union public {_LICENSE} {_version_pattern('1 2')}",
        f"<eupl> {_version_pattern('1 2')}",
    ),
    "ftl": (f"<freetype> (?:project )?{_LICENSE}",),
    "gfdl-1.2": (
        f"<gnu> free documentation {_LICENSE} {_version_pattern('1 2')}",
        f"<gfdl> {_version_pattern('1 2')}",
    ),
    "gfdl-1.3": (
        f"<gnu> free documentation {_LICENSE} {_version_pattern('1 3')}",
        f"<gfdl> {_version_pattern('1 3')}",
    ),
    "gpl-1": (
        f"<general> public {_LICENSE} {_version_pattern('1')}",
        f"<gpl> {_version_pattern('1')}",
        "<gplv1>",
    ),
    "gpl-2": (
        f"<general> public {_LICENSE} {_version_pattern('2')}",
        f"version 2 of the <gnu> general public {_LICENSE}",
        f"<gpl> {_version_pattern('2')}",
        "<gplv2>",
        "<gpl2>",
    ),
    "gpl-3": (
        f"<general> public {_LICENSE} {_version_pattern('3')}",
        f"version 3 of the <gnu> general public {_LICENSE}",
        f"<gpl> {_version_pattern('3')}",
        "<gplv3>",
        "<gpl3>",
    ),
    "hippocratic": (f"<hippocratic> {_LICENSE}",),
    "icu": (f"<icu> {_LICENSE}",),
    "ijg": (f"independent <jpeg> group (?:s )?{_LICENSE}",),
    "imagemagick": (f"<imagemagick> {_LICENSE}",),
    "ipl-1": (f"<ibm> public {_LICENSE}",),
    "isc": (
        f"<isc> {_LICENSE}d?",
        f"(?:{_SPDX} |{_LICENSED_UNDER})<isc>",
        "opensource org licenses? <isc>",
    ),
    "lal": ("licence art <libre>", f"free <art> {_LICENSE}"),
    "lgpl-2": (
        f"<library> general public {_LICENSE} {_version_pattern('2')}",
        f"<lgpl> {_version_pattern('2')}",
        "<lgplv2>",
    ),
    "lgpl-2.1": (
        f"<lesser> (?:general public {_LICENSE}|gpl) {_version_pattern('2 1')}",
        f"<lgpl> {_version_pattern('2 1')}",
        "<lgplv2> 1",
    ),
    "lgpl-3": (
        f"<lesser> (?:general public {_LICENSE}|gpl) {_version_pattern('3')}",
        f"<lgpl> {_version_pattern('3')}",
        "<lgplv3>",
    ),
    "libpng": (f"<libpng> {_LICENSE}",),
    "lppl": (f"<latex> project public {_LICENSE}", "<lppl>"),
    "miros": (f"<miros> {_LICENSE}",),
    "mit": (
        f"<mit> (?:style |x11 |expat )?{_LICENSE}d?",
        f"(?:{_SPDX} |{_LICENSED_UNDER})<mit>(?! 0| no attribution)",
        "opensource org licenses? <mit>",
        f"<expat> {_LICENSE}",
    ),
    "mit-0": ("<mit> no attribution", f"(?:{_SPDX} |{_LICENSED_UNDER})<mit> 0"),
    "mpl-1": (f"<mozilla> public {_LICENSE} {_version_pattern('1')}", "<mpl> 1 0"),
    "mpl-1.1": (f"<mozilla> public {_LICENSE} {_version_pattern('1 1')}", "<mpl> 1 1"),
    "mpl-2": (
        f"<mozilla> public {_LICENSE} {_version_pattern('2')}",
        f"<mpl> {_version_pattern('2')}",
        "<mplv2>",
    ),
    "ms-pl": (f"<microsoft> public {_LICENSE}", f"{_SPDX} <ms> pl"),
    "ms-rl": (f"<microsoft> reciprocal {_LICENSE}", f"{_SPDX} <ms> rl"),
    "mulanpsl-2": (
        f"<mulan> (?:psl|permissive software {_LICENSE}) {_version_pattern('2')}",
        "<mulanpsl> 2 0",
    ),
    "nasa-1.3": ("<nasa> open source agreement",),
    "ncsa": (f"<ncsa> (?:open source )?{_LICENSE}",),
    "npl": (f"<netscape> public {_LICENSE}",),
    "odbl-1": ("<odbl>", f"open <database> {_LICENSE}"),
    "odc-by-1": ("<odc> by", f"open data <commons> attribution {_LICENSE}"),
    "ofl-1.1": (f"open <font> {_LICENSE}", "<ofl> 1 1", "scripts <sil> org ofl"),
    "ogl": (f"open <government> {_LICENSE}", "<ogl> (?:uk|canada) [1-3] 0"),
    "openldap": (f"<openldap> public {_LICENSE}", "<oldap> 2 8"),
    "openrail": ("<openrail>", f"open <rail> (?:m )?{_LICENSE}"),
    "openssl": (f"<openssl> {_LICENSE}", f"<ssleay> {_LICENSE}"),
    "opl": (f"open <publication> {_LICENSE}",),
    "osl-3": (f"open <software> {_LICENSE} {_version_pattern('3')}", "<osl> 3 0"),
    "pddl-1": ("<pddl> 1 0", f"public domain <dedication> and {_LICENSE}"),
    "php-3": (
        f"<php> {_LICENSE} {_version_pattern('3 01?')}",
        f"version 3 01? of the <php> {_LICENSE}",
    ),
    "polyform-noncommercial": ("<polyform> noncommercial",),
    "polyform-small-business": ("<polyform> small business",),
    "postgresql": (f"<postgresql> {_LICENSE}",),
    "psf-2": (f"<python> software foundation {_LICENSE}", f"<psf> (?:{_LICENSE}|2 0)"),
    "qpl-1": (f"<q> public {_LICENSE}", "<qpl> 1 0"),
    "rpl": (f"<reciprocal> public {_LICENSE}",),
    "ruby": (f"<ruby> {_LICENSE}", "under the same terms as <ruby>"),
    "sleepycat": (f"<sleepycat> {_LICENSE}",),
    "sspl-1": (f"<server> side public {_LICENSE}", "<sspl>"),
    "unicode": (f"<unicode> (?:inc )?{_LICENSE}", "<unicode> dfs 201[56]"),
    "unlicense": ("the <unlicense>", "<unlicense> org", f"{_SPDX} <unlicense>"),
    "upl-1": (f"universal <permissive> {_LICENSE}", "<upl> 1 0"),
    "vim": (f"<vim> {_LICENSE}",),
    "w3c": (
        f"<w3c> (?:software|document)(?: and document)?(?: notice and)? {_LICENSE}",
    ),
    "wtfpl": ("<wtfpl>",),
    "x11": (f"<x11> {_LICENSE}",),
    "zlib": (f"<zlib> (?:libpng )?{_LICENSE}", f"{_SPDX} <zlib>"),
    "zpl": (f"<zope> public {_LICENSE}", "<zpl> 2 [01]"),
}

# Licence family names that do not specify a version.
_LICENSE_FAMILY_PATTERNS = {
    "agpl": (f"(?:gnu )?<affero> (?:general public {_LICENSE}|gpl)", "<agpl>"),
    "apache": (f"<apache> (?:software )?{_LICENSE}d?",),
    "artistic": (f"{_LICENSED_UNDER}<artistic> {_LICENSE}",),
    "bsd": (f"<bsd> (?:style |like )?{_LICENSE}d?", f"{_LICENSED_UNDER}<bsd>"),
    "cddl": (
        f"common development and <distribution> {_LICENSE}",
        f"{_LICENSED_UNDER}<cddl>",
    ),
    "cecill": ("<cecill>",),
    "creative-commons": ("creative <commons>", "<creativecommons> org"),
    "epl": (f"<eclipse> public {_LICENSE}",),
    "eupl": (f"<european> union public {_LICENSE}", "<eupl>"),
    "gfdl": (f"<gnu> free documentation {_LICENSE}", "<gfdl>"),
    "gpl": (
        f"<general> public {_LICENSE}",
        "gnu <gpl>",
        f"{_LICENSED_UNDER}<gpl>",
        f"<gpl> {_LICENSE}d?",
    ),
    "lgpl": (
        f"<lesser> (?:general public {_LICENSE}|gpl)",
        f"<library> general public {_LICENSE}",
        "<lgpl>",
    ),
    "mpl": (f"<mozilla> public {_LICENSE}",),
}

# Rights notices and waivers that do not name a licence.
_NOTICE_PATTERNS = {
    "all-rights-reserved": (
        "all rights <reserved>",
        "alle rechte <vorbehalten>",
        "tous droits <réservés>",
        "todos los derechos <reservados>",
        "todos os direitos <reservados>",
        "tutti i diritti <riservati>",
        "alle rechten <voorbehouden>",
    ),
    "no-redistribution": (
        "(?:may|must|shall) not be (?:copied |published |broadcast |rewritten |reproduced |or )*<redistributed>",
        "no part of this [^ ]+ may be <reproduced>",
    ),
    "no-training": (
        "(?:may|must|shall) not be used (?:to train|for training) (?:any )?<machine> learning",
    ),
    "non-commercial": (
        "for (?:personal (?:and |or )?)?non <commercial> (?:use|purposes) only",
        "not for <commercial> use",
    ),
    "proprietary": (
        "<proprietary> and confidential",
        "confidential and <proprietary>",
        f"end user {_LICENSE} <agreement>",
    ),
    "public-domain": (
        "(?:released|placed|dedicated) (?:in|into|to) the public <domain>",
        "public <domain> (?:mark|dedication)",
        "ist <gemeinfrei>",
    ),
    "research-only": (
        "for (?:academic (?:and |or )?)?<research> (?:use|purposes) only",
    ),
}

RULES = (
    *_build_rule_tier(6, 0.3, _NEGATION_PATTERNS),
    *_build_rule_tier(5, 0.9, _EXCEPTION_PATTERNS),
    *_build_rule_tier(4, 1.0, _LICENSE_TEXT_PATTERNS),
    *_build_rule_tier(3, 0.9, _LICENSE_NAME_PATTERNS),
    *_build_rule_tier(2, 0.7, _LICENSE_FAMILY_PATTERNS),
    *_build_rule_tier(1, 0.5, _NOTICE_PATTERNS),
)
