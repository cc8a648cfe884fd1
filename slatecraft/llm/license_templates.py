"""Licence notice templates used to detect a text's licence."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One notice variant for a licence. Licences in the same `family` have near-identical wording."""

    license: str
    family: str
    text: str


# GNU licences as (SPDX identifier, title, version, date).
_GNU_LICENSES = (
    ("GPL-1.0", "GNU General Public License", "1", "February 1989"),
    ("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.0", "GNU Library General Public License", "2", "June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
)
_GNU_NOTICES = (
    "{title} Version {version}, {date}",
    "licensed under the {title}, version {version}",
    "under the terms of the {title} version {version} as published by the Free Software Foundation",
    """is free software: you can redistribute it and/or modify it under the terms of the {title} as
    published by the Free Software Foundation, either version {version} of the License, or (at your
    option) any later version.""",
    """under the terms of the {title} as published by the Free Software Foundation; version
    {version} of the License""",
    "under the terms of version {version} of the {title}",
    "text of the {title} version {version}",
    "text of version {version} of the {title}",
)
# Version 2 of the LGPL is often cited by its later title.
_LGPL_2_RENAMED_FIELDS = dict(
    title="GNU Lesser General Public License", version="2", date="June 1991"
)

# Licences that packages reference via /usr/share/common-licenses, as (licence, filename). LGPL-2.0
# is omitted because its filename is a prefix of the LGPL-2.1 filename.
_COMMON_LICENSE_FILES = (
    ("Apache-2.0", "Apache-2.0"),
    ("CC0-1.0", "CC0-1.0"),
    ("GFDL-1.2", "GFDL-1.2"),
    ("GFDL-1.3", "GFDL-1.3"),
    ("GPL-1.0", "GPL-1"),
    ("GPL-2.0", "GPL-2"),
    ("GPL-3.0", "GPL-3"),
    ("LGPL-2.1", "LGPL-2.1"),
    ("LGPL-3.0", "LGPL-3"),
    ("MPL-1.1", "MPL-1.1"),
    ("MPL-2.0", "MPL-2.0"),
)

# GNU Free Documentation License releases as (version, date).
_GFDL_VERSIONS = (
    ("1.1", "March 2000"),
    ("1.2", "November 2002"),
    ("1.3", "3 November 2008"),
)
_GFDL_NOTICES = (
    "GNU Free Documentation License Version {version}, {date}",
    "under the terms of the GNU Free Documentation License, Version {version}",
)

# Creative Commons licences as (short name, long name).
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
_CREATIVE_COMMONS_NOTICES = (
    "licensed under CC {short} 4.0",
    "Creative Commons {long} 4.0 International License",
)

# One-line notices and the opening sentences of other common licences.
_OTHER_NOTICES = (
    ("All-Rights-Reserved", "All rights reserved."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        """Unless required by applicable law or agreed to in writing, software distributed under the
        License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied.""",
    ),
    (
        "BSD",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    ("MPL-2.0", "is subject to the terms of the Mozilla Public License, v. 2.0."),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    (
        "CC0-1.0",
        """have dedicated all copyright and related and neighboring rights to this software to the
        public domain worldwide.""",
    ),
    (
        "CC0-1.0",
        """The laws of most jurisdictions throughout the world automatically confer exclusive
        Copyright and Related Rights (defined below) upon the creator and subsequent owner(s)""",
    ),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-1.1", "are subject to the Mozilla Public License Version 1.1"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("PSF-2.0", "Python Software Foundation License Version 2"),
    (
        "Artistic-1.0",
        """The intent of this document is to state the conditions under which a Package may be
        copied, such that the Copyright Holder maintains some semblance of artistic control""",
    ),
    (
        "Zlib",
        """Permission is granted to anyone to use this software for any purpose, including
        commercial applications, and to alter it and redistribute it freely""",
    ),
)

_NOTICE_TEMPLATES = (
    *(
        LicenseTemplate(
            name, "GNU", notice.format(title=title, version=version, date=date)
        )
        for name, title, version, date in _GNU_LICENSES
        for notice in _GNU_NOTICES
    ),
    # Skip notices that end with the version, since they would also match version 2.1 notices.
    *(
        LicenseTemplate("LGPL-2.0", "GNU", notice.format(**_LGPL_2_RENAMED_FIELDS))
        for notice in _GNU_NOTICES
        if not notice.endswith("{version}")
    ),
    *(
        LicenseTemplate(
            f"GFDL-{version}", "GFDL", notice.format(version=version, date=date)
        )
        for version, date in _GFDL_VERSIONS
        for notice in _GFDL_NOTICES
    ),
    *(
        LicenseTemplate(
            f"CC-{short_name}-4.0",
            "CC",
            notice.format(short=short_name, long=long_name),
        )
        for short_name, long_name in _CREATIVE_COMMONS
        for notice in _CREATIVE_COMMONS_NOTICES
    ),
    *(LicenseTemplate(name, name, text) for name, text in _OTHER_NOTICES),
)
_FAMILIES = {name: family for name, family, _ in _NOTICE_TEMPLATES}
_REFERENCES = (
    *((name, f"SPDX-License-Identifier: {name}") for name in _FAMILIES),
    *(
        (name, f"/usr/share/common-licenses/{filename}")
        for name, filename in _COMMON_LICENSE_FILES
    ),
)

TEMPLATES = (
    *_NOTICE_TEMPLATES,
    *(LicenseTemplate(name, _FAMILIES[name], text) for name, text in _REFERENCES),
)
