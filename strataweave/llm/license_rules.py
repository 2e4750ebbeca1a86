"""Signatures for detecting licenses and rights statements.

Patterns match whole words in normalized text: runs of letters and digits joined by single spaces,
ignoring the case of A-Z. For example, "CC BY-NC 4.0" normalizes to `cc by nc 4 0`.
Each signature has a keyword that appears in every match of its pattern.
"""

from collections.abc import Iterator
from enum import IntEnum
from typing import NamedTuple


class Priority(IntEnum):
    """The precedence of a signature type. When matches overlap, the higher priority is kept."""

    MENTION = 1
    NAME = 2
    WORDING = 3
    TAG = 4


class Signature(NamedTuple):
    """A regular expression mapped to a label. If `pinned`, its matches are never suppressed."""

    label: str
    keyword: str
    pattern: str
    priority: Priority = Priority.NAME
    pinned: bool = False


def _parse_signatures(priority: Priority, lines: str) -> list[Signature]:
    """Parse one signature per line from a whitespace-separated label, keyword and pattern."""
    return [
        Signature(*line.split(maxsplit=2), priority)
        for line in lines.strip().splitlines()
    ]


# Phrases from license texts and their standard notices.
_WORDINGS = _parse_signatures(
    Priority.WORDING,
    r"""
    0bsd           fee            for any purpose with or without fee is hereby granted the software
    afl            licensor       licensor hereby grants you a world wide royalty free non exclusive
    agpl-3         affero         under the terms of the gnu affero general public licen[sc]e
    agpl-3         cooperation    ensure cooperation with the community in the case of network server
    apache-1.1     apache         this product includes software developed by the apache software
    apache-2       asf            licensed to the apache software foundation asf under one or more
    apache-2       apache         apache org licenses license 2 0
    apache-2       reproduction   terms and conditions for use reproduction and distribution
    apache-2       sublicense     publicly display publicly perform sublicense and distribute the work
    apsl           apple          contains original code and or modifications of original code as defined in and that are subject to the apple
    artistic-1     semblance      copyright holder maintains some semblance of artistic control
    artistic-2     package        terms under which a given free software package may be copied
    beerware       beer           this stuff is worth it you can buy me a beer
    blue-oak-1     contributors   as much permission to work with this software as possible while protecting contributors
    boost-1        organization   permission is hereby granted free of charge to any person or organization
    boost-1        boost          boost org license 1 0 txt
    bsd            binary         redistribution and use in source and binary forms with or without
    bsd-3-clause   endorse        contributors may be used to endorse or promote products derived
    bsd-3-clause-clear patent         no express or implied licenses to any party s patent rights are granted by this license
    bsd-4-clause   advertising    all advertising materials mentioning features or use of this software
    bsd-4-clause   berkeley       includes software developed by the university of california berkeley
    busl-1.1       licensor       the licensor may make an additional use grant
    cc0-1          waived         has waived all copyright and related or neighbou?ring rights
    cc0-1          publicdomain   creativecommons org publicdomain zero 1 0
    cc0-1          affirmer       affirmer hereby overtly fully permanently irrevocably and unconditionally waives
    cddl           cddl           include this cddl header in each file
    cecill         cecill         governed by the cecill (?:[bc] )?license under french law
    commons-clause sell           the license does not grant to you the right to sell the software
    elastic        hosted         you may not provide the software to third parties as a hosted or managed service
    epl            accompanying   the accompanying materials are made available under the terms of the eclipse
    epl-1          eclipse        eclipse org legal epl v10
    epl-2          eclipse        eclipse org legal epl (?:2 0|v20)
    eupl           eupl           approved by the european commission subsequent versions of the eupl
    fair           instrument     usage of the works is permitted provided that this instrument is retained
    fsf-permissive royalty        are permitted in any medium without royalty provided the copyright
    fsf-unlimited  unlimited      gives unlimited permission to copy (?:and or )?distribute
    ftl            freetype       subject to the terms of the freetype project license
    gfdl           invariant      with no invariant sections no front cover texts
    gpl            gnu            under the terms of the gnu general public licen[sc]e as published
    gpl-2          foundation     gnu general public licen[sc]e as published by the free software foundation (?:either )?version 2
    gpl-2          franklin       gnu general public license along with this program if not write to the free software foundation inc 51 franklin
    gpl-3          foundation     gnu general public licen[sc]e as published by the free software foundation (?:either )?version 3
    gpl-3          copyleft       is a free copyleft license for software and other kinds of works
    gpl-classpath-exception independent    give you permission to link this library with independent modules
    gpl-gcc-exception gcc            gcc runtime library exception
    hpnd           documentation  software and its documentation for any purpose and without fee is hereby granted
    ijg            jpeg           based in part on the work of the independent jpeg group
    isc            fee            for any purpose with or without fee is hereby granted provided that
    json           evil           the software shall be used for good not evil
    lgpl           lesser         a copy of the gnu lesser general public license along with
    lgpl-2.1       foundation     gnu lesser general public licen[sc]e as published by the free software foundation (?:either )?version 2 1
    lgpl-3         foundation     gnu lesser general public licen[sc]e as published by the free software foundation (?:either )?version 3
    libpng         png            the png reference library is supplied as is
    llvm-exception llvm           with llvm exceptions?
    lppl           lppl           this work has the lppl maintenance status
    mit            obtaining      permission is hereby granted free of charge to any person obtaining
    mit            substantial    shall be included in all copies or substantial portions of the software
    mit            opensource     opensource org licenses? mit
    mpl-1.1        mozilla        the contents of this file are subject to the mozilla public license version 1 1
    mpl-2          mpl            if a copy of the mpl was not distributed with this file
    mpl-2          mozilla        mozilla org mpl 2 0
    ms-pl          accompanying   this license governs use of the accompanying software if you use the software you accept this license
    ncsa           restriction    to deal with the software without restriction
    ntp            publicity      not be used in advertising or publicity pertaining to distribution of the software
    odbl-1         odbl           opendatacommons org licenses odbl
    ofl-1.1        font           neither the font software nor any of its individual components
    ogl            nationalarchives nationalarchives gov uk doc open government licence
    openssl        openssl        developed by the openssl project for use in the openssl toolkit
    perl           perl           under the same terms as perl itself
    php            php            this source file is subject to version \d \d+ of the php license
    postgresql     agreement      without fee and without a written agreement is hereby granted
    public-domain  publicdomain   creativecommons org publicdomain mark 1 0
    public-domain  blessing       in place of a legal notice here is a blessing
    public-domain  government     work of the u(?:nited)? s(?:tates)? government and is not subject to copyright
    sspl-1         functionality  if you make the functionality of the program or a modified version available to third parties as a service
    tcl            authors        the authors hereby grant permission to use copy modify distribute and license this software
    unicode        unicode        a copy of the unicode data files and any associated documentation
    unlicense      unencumbered   free and unencumbered software released into the public domain
    vim            uganda         vim is charityware(?: \w+){0,30} uganda
    w3c            w3c            distributed under the w3c software license in the hope that it will be useful
    x11            consortium     the name of the x consortium shall not be used in advertising
    zlib           misrepresented the origin of this software must not be misrepresented
    """,
)

# Licenses referenced by name.
_NAMES = _parse_signatures(
    Priority.NAME,
    r"""
    0bsd             bsd            (?:bsd zero clause|zero clause bsd)(?: licen[sc]e)?
    aal              assurance      attribution assurance licen[sc]e
    afl              academic       academic free licen[sc]e
    apl-1            adaptive       adaptive public licen[sc]e
    apsl             apple          apple public source licen[sc]e
    arphic           arphic         arphic public licen[sc]e
    beerware         beer           beer ware licen[sc]e
    bitstream-vera   bitstream      bitstream vera (?:fonts? )?licen[sc]e
    bittorrent       bittorrent     bittorrent open source licen[sc]e
    blue-oak-1       oak            blue oak model licen[sc]e
    boost-1          boost          boost software licen[sc]e
    bsd-2-clause     bsd            bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd
    bsd-2-clause     freebsd        freebsd licen[sc]e
    bsd-3-clause     bsd            bsd (?:3|three) clause|(?:3|three) clause bsd
    bsd-3-clause     bsd            (?:new|modified|revised) bsd licen[sc]e
    bsd-4-clause     bsd            bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd licen[sc]e
    busl-1.1         business       business source licen[sc]e
    cal-1            cryptographic  cryptographic autonomy licen[sc]e
    cc0-1            cc0            cc0(?: 1 0)?(?: universal)?
    cc0-1            commons        creative commons zero
    cddl             development    common development and distribution licen[sc]e
    cdla-permissive  permissive     (?:cdla|community data licen[sc]e agreement) permissive
    cdla-sharing     sharing        (?:cdla|community data licen[sc]e agreement) sharing
    cecill           cecill         licen[sc]e cecill|cecill (?:[bc] )?(?:free software )?licen[sc]e
    cern-ohl         cern           cern (?:ohl|open hardware licen[sc]e)
    commons-clause   commons        commons clause licen[sc]e condition
    cpal-1           attribution    common public attribution licen[sc]e
    cpl-1            common         common public licen[sc]e
    cpol             project        code project open licen[sc]e
    dbcl-1           database       database contents licen[sc]e
    dl-de            datenlizenz    datenlizenz deutschland
    dsl              science        design science licen[sc]e
    ecl              educational    educational community licen[sc]e
    edl-1            eclipse        eclipse distribution licen[sc]e
    efl              eiffel         eiffel forum licen[sc]e
    elastic          elastic        elastic licen[sc]e
    erlpl            erlang         erlang public licen[sc]e
    etalab           ouverte        licence ouverte
    free-art         art            free art licen[sc]e|licence art libre
    fsl              functional     functional source licen[sc]e
    hippocratic      hippocratic    hippocratic licen[sc]e
    imagemagick      imagemagick    imagemagick licen[sc]e
    iodl             italian        italian open data licen[sc]e
    ipa-font         ipa            ipa font licen[sc]e
    ipl-1            ibm            ibm public licen[sc]e
    isc              isc            isc licen[sc]e
    lpl              lucent         lucent public licen[sc]e
    lppl             latex          latex project public licen[sc]e
    miros            miros          miros licen[sc]e
    mit              mit            (?:the|under|an) mit licen[sc]e|mit licensed
    mit              mit            (?:sous|la) licen[sc](?:e|ia) mit|unter der mit lizenz
    mit              expat          expat licen[sc]e
    mit-0            attribution    mit no attribution
    ms-pl            microsoft      microsoft public licen[sc]e
    ms-rl            microsoft      microsoft reciprocal licen[sc]e
    mulan            mulan          mulan (?:psl|permissive software licen[sc]e)
    nasa             nasa           nasa open source agreement
    ncsa             ncsa           ncsa open source licen[sc]e
    ngpl             nethack        nethack general public licen[sc]e
    nlod             norwegian      norwegian licen[sc]e for open government data
    npl              netscape       netscape public licen[sc]e
    o-uda            agreement      open use of data agreement
    odbl-1           database       open database licen[sc]e
    odc-by-1         commons        open data commons attribution licen[sc]e
    ofl-1.1          font           (?:sil )?open font licen[sc]e
    ogl              government     open government licen[sc]e
    open-game        game           open game licen[sc]e
    open-publication publication    open publication licen[sc]e
    openldap         openldap       openldap public licen[sc]e
    openrail         openrail       openrail(?: m)? licen[sc]e
    openssl          openssl        openssl licen[sc]e
    osl              software       open software licen[sc]e
    parity           parity         parity public licen[sc]e
    pddl-1           dedication     public domain dedication and licen[sc]e
    php              php            php licen[sc]e
    polyform         polyform       polyform (?:noncommercial|shield|strict|perimeter|small business)
    postgresql       postgresql     postgresql licen[sc]e
    prosperity       prosperity     prosperity public licen[sc]e
    psf              python         python software foundation licen[sc]e
    qpl-1            q              q public licen[sc]e
    rpl              reciprocal     reciprocal public licen[sc]e
    ruby             ruby           ruby licen[sc]e
    sissl            standards      sun industry standards source licen[sc]e
    sleepycat        sleepycat      sleepycat (?:public )?licen[sc]e
    solderpad        solderpad      solderpad hardware licen[sc]e
    spl-1            sun            sun public licen[sc]e
    sspl-1           server         server side public licen[sc]e
    tapr-ohl         tapr           tapr open hardware licen[sc]e
    ubuntu-font      ubuntu         ubuntu font licen[sc]e
    unicode          unicode        unicode (?:inc )?licen[sc]e
    unlicense        unlicense      the unlicense|unlicense org
    upl-1            permissive     universal permissive licen[sc]e
    vim              vim            vim licen[sc]e
    w3c              w3c            w3c (?:software|document)(?: and document)?(?: notice and)? licen[sc]e
    watcom-1         watcom         open watcom public licen[sc]e
    wtfpl            wtfpl          wtfpl
    wxwindows        wxwindows      wxwindows library licen[sc]e
    x11              x11            x11 licen[sc]e
    zlib             zlib           zlib(?: libpng)? licen[sc]e
    zpl              zope           zope public licen[sc]e
    """,
)

# Rights statements that do not name a specific license.
_MENTIONS = _parse_signatures(
    Priority.MENTION,
    r"""
    all-rights-reserved reserved       all rights reserved
    all-rights-reserved vorbehalten    alle rechte vorbehalten
    all-rights-reserved droits         tous (?:les )?droits r[eéÉ]serv[eéÉ]s
    all-rights-reserved reservados     todos (?:los derechos|os direitos) reservados
    all-rights-reserved riservati      tutti i diritti (?:sono )?riservati
    all-rights-reserved voorbehouden   alle rechten voorbehouden
    bsd                 bsd            bsd (?:style )?licen[sc]ed?
    confidential        confidential   proprietary and confidential|confidential and proprietary
    confidential        internal       for internal use only
    creative-commons    commons        creative commons licen[sc]e|licen[sc](?:e|ia) creative commons
    no-ai-training      train          may not be used to train (?:ai|artificial intelligence|machine)
    no-ai-training      mining         reserved including those for text and data mining
    no-ai-training      training       not (?:be used )?for (?:ai|machine learning|model) training
    no-redistribution   unauthorized   unauthorized (?:copying|reproduction|distribution)(?: \w+){0,8} prohibited
    no-redistribution   reproduced     no part of this \w+ may be reproduced
    no-redistribution   redistributed  may not be published broadcast rewritten or redistributed
    no-redistribution   nachdruck      nachdruck (?:\S+ ){0,4}(?:verboten|nur mit genehmigung)
    no-redistribution   interdite      reproduction (?:\S+ ){0,6}interdite
    non-commercial      commercial     for non commercial (?:use|purposes) only|not for commercial use
    non-commercial      personal       for personal use only
    public-domain       domain         (?:released|placed|dedicated) (?:in|into|to) the public domain
    public-domain       domain         this (?:work|file|code|software) is in the public domain
    public-domain       gemeinfrei     (?:ist|sind) gemeinfrei
    research-only       research       for (?:academic )?research (?:use|purposes) only
    """,
)

# Versioned license families: label, keyword, name pattern, abbreviation (if unambiguous), versions.
_FAMILIES = (
    ("agpl", "affero", "(?:gnu )?affero general public licen[sc]e", "agpl", ("1", "3")),
    ("apache", "apache", "apache(?: software)? licen[sc]e", None, ("1", "1.1", "2")),
    (
        "artistic",
        "artistic",
        "(?:perl|under the) artistic licen[sc]e",
        None,
        ("1", "2"),
    ),
    ("epl", "eclipse", "eclipse public licen[sc]e", None, ("1", "2")),
    ("eupl", "european", "european union public licen[sc]e", "eupl", ("1.1", "1.2")),
    ("gfdl", "gnu", "gnu free documentation licen[sc]e", "gfdl", ("1.1", "1.2", "1.3")),
    ("gpl", "gnu", "gnu (?:general )?public licen[sc]e", "gpl", ("1", "2", "3")),
    (
        "lgpl",
        "general",
        "(?:lesser|library) general public licen[sc]e",
        "lgpl",
        ("2", "2.1", "3"),
    ),
    ("mpl", "mozilla", "mozilla public licen[sc]e", "mpl", ("1", "1.1", "2")),
)

# Creative Commons variants, their versions, and patterns for their full condition names.
_CC_VARIANTS = ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd")
_CC_VERSIONS = ("1", "2", "2.5", "3", "4")
_CC_CONDITION_PATTERNS = {
    "by": "attribution",
    "nc": "non ?commercial",
    "nd": "no ?deriv(?:s|atives|ative works)",
    "sa": "share ?alike",
}

# Licenses whose label matches their SPDX identifier, ignoring a trailing ".0".
_SPDX_LABELS = """
    0bsd agpl-3 apache-1.1 apache-2 artistic-2 bsd-2-clause bsd-3-clause bsd-4-clause busl-1.1
    cc-by-4 cc-by-nc-4 cc-by-sa-4 cc0-1 epl-1 epl-2 eupl-1.2 gpl-2 gpl-3 isc lgpl-2.1 lgpl-3 mit
    mit-0 mpl-2 ms-pl ncsa odbl-1 ofl-1.1 postgresql sspl-1 unlicense upl-1 wtfpl zlib
""".split()


def _version_pattern(version: str) -> str:
    """Return a regex for a version number. '2' matches '2' and '2.0', but not '2.1'."""
    return version.replace(".", " ") if "." in version else rf"{version}(?: 0|(?! \d ))"


def _build_versioned_signatures(
    label: str, keyword: str, name: str, versions: tuple
) -> Iterator[Signature]:
    yield Signature(label, keyword, name, Priority.MENTION)
    for version in versions:
        pattern = f"{name} (?:version |v ?)?{_version_pattern(version)}"
        yield Signature(f"{label}-{version}", keyword, pattern)


def _build_family_signatures() -> Iterator[Signature]:
    for label, keyword, name, abbrev, versions in _FAMILIES:
        yield from _build_versioned_signatures(label, keyword, name, versions)
        for version in versions if abbrev else ():
            version_regex = _version_pattern(version)
            versioned_keyword = f"{abbrev}v{version[0]}"
            yield Signature(
                f"{label}-{version}",
                abbrev,
                f"{abbrev} (?:version |v ?)?{version_regex}",
            )
            yield Signature(
                f"{label}-{version}", versioned_keyword, f"{abbrev}v{version_regex}"
            )
    for conditions in _CC_VARIANTS:
        label = "cc-" + conditions.replace(" ", "-")
        full_name = "creative commons " + " ".join(
            map(_CC_CONDITION_PATTERNS.get, conditions.split())
        )
        yield from _build_versioned_signatures(
            label, "cc", f"cc {conditions}", _CC_VERSIONS
        )
        yield from _build_versioned_signatures(
            label, "commons", full_name, _CC_VERSIONS
        )


def _build_spdx_signatures() -> Iterator[Signature]:
    for label in _SPDX_LABELS:
        pattern = f"spdx license identifier {label.replace('-', ' ')}"
        yield Signature(
            label, "spdx", pattern + "(?: 0)?" * label[-1].isdigit(), Priority.TAG
        )


# Order matters: if two matches have the same span and priority, the earlier signature is kept.
SIGNATURES = (
    *_build_spdx_signatures(),
    *_WORDINGS,
    *_NAMES,
    *_build_family_signatures(),
    *_MENTIONS,
)
