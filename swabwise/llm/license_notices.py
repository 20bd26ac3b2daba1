"""Default notices for license scanning."""

from typing import NamedTuple


class Notice(NamedTuple):
    """A license name (its SPDX identifier, if it has one) and a phrase that indicates it."""

    license: str
    text: str


# Short names and full titles of the GNU licenses, with the versions in use.
_GNU_LICENSES = (
    ("GPL", "GNU General Public License", ("2", "3")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
    ("AGPL", "GNU Affero General Public License", ("3",)),
)

# Codes and full titles of the Creative Commons licenses.
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

# Standard one-line notices and distinctive excerpts from the license texts.
_OTHER_NOTICES = (
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "www.apache.org/licenses/LICENSE-2.0"),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    ("CC0-1.0", "CC0 1.0 Universal"),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    ("MIT", "under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    ("MPL-2.0", "Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("all-rights-reserved", "All rights reserved"),
)


def get_common_notices() -> list[Notice]:
    """Return notices for common software and content licenses, plus all-rights-reserved."""
    notices = [Notice(*notice) for notice in _OTHER_NOTICES]
    for code, title, versions in _GNU_LICENSES:
        for version in versions:
            license_id = f"{code}-{float(version)}"
            header = (
                f"{title} as published by the Free Software Foundation, either version"
            )
            notices.append(Notice(license_id, f"{title}, version {version}"))
            notices.append(Notice(license_id, f"{header} {version}"))
    for code, title in _CREATIVE_COMMONS:
        phrases = (f"CC {code} 4.0", f"Creative Commons {title} 4.0")
        notices += [Notice(f"CC-{code}-4.0", phrase) for phrase in phrases]
    return notices
