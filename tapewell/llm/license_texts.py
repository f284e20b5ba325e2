"""Notice templates for well-known licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license notice. Templates in a `family` have similar wording, so a block matches only the top-scoring ones."""

    label: str
    family: str
    text: str


_GNU_NAME = "GNU {} Public License version {}"
_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
    "published by the Free Software Foundation, either version {} of the License, or (at your option) any later version"
)
_GNU_LICENSES = {
    "gpl-2": ("General", "2"),
    "gpl-3": ("General", "3"),
    "lgpl-2.1": ("Lesser General", "2.1"),
    "lgpl-3": ("Lesser General", "3"),
    "agpl-3": ("Affero General", "3"),
}
_CREATIVE_COMMONS = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES = (
    LicenseTemplate("mit", "mit", "under the MIT License"),
    LicenseTemplate(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate(
        "apache-2", "apache", "Licensed under the Apache License, Version 2.0"
    ),
    LicenseTemplate(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseTemplate(
        "mpl-2",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("cc0", "cc0", "CC0 1.0 Universal"),
    LicenseTemplate("all-rights-reserved", "reserved", "All rights reserved"),
    *(
        LicenseTemplate(label, "gnu", _GNU_NOTICE.format(*terms))
        for label, terms in _GNU_LICENSES.items()
    ),
    *(
        LicenseTemplate(label, "gnu", _GNU_NAME.format(*terms))
        for label, terms in _GNU_LICENSES.items()
    ),
    *(LicenseTemplate(label, "cc", f"{label} 4.0") for label in _CREATIVE_COMMONS),
    *(
        LicenseTemplate(label, "cc", f"Creative Commons {terms} 4.0")
        for label, terms in _CREATIVE_COMMONS.items()
    ),
)
