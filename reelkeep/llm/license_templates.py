"""Default license names and standard notices for the license scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Text that identifies a license. Names must match word for word; notices are fuzzy-matched."""

    label: str
    text: str
    is_name: bool = False


# Names of the four most common license families.
FAMILY_NAMES = (
    LicenseTemplate("gpl", "gnu general public license", is_name=True),
    LicenseTemplate("apache", "apache license", is_name=True),
    LicenseTemplate("cc-by", "cc by", is_name=True),
    LicenseTemplate("mit", "mit license", is_name=True),
)

# Other license names and short rights statements.
OTHER_NAMES = (
    LicenseTemplate("agpl", "gnu affero general public license", is_name=True),
    LicenseTemplate("all-rights-reserved", "all rights reserved", is_name=True),
    LicenseTemplate("bsd", "bsd license", is_name=True),
    LicenseTemplate("cc-by", "creative commons attribution", is_name=True),
    LicenseTemplate("cc-by-nc", "cc by nc", is_name=True),
    LicenseTemplate(
        "cc-by-nc", "creative commons attribution noncommercial", is_name=True
    ),
    LicenseTemplate("cc-by-nd", "cc by nd", is_name=True),
    LicenseTemplate(
        "cc-by-nd", "creative commons attribution noderivatives", is_name=True
    ),
    LicenseTemplate("cc-by-sa", "cc by sa", is_name=True),
    LicenseTemplate(
        "cc-by-sa", "creative commons attribution sharealike", is_name=True
    ),
    LicenseTemplate("cc0", "cc0 1.0", is_name=True),
    LicenseTemplate("gfdl", "gnu free documentation license", is_name=True),
    LicenseTemplate("lgpl", "gnu lesser general public license", is_name=True),
    LicenseTemplate("mpl", "mozilla public license", is_name=True),
)

# Opening sentences of the standard notices that these licenses ask authors to include.
NOTICES = (
    LicenseTemplate(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
        " except in compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met: Redistributions of source code"
        " must retain the above copyright notice, this list of conditions and the following"
        " disclaimer.",
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU General Public License as published by the Free Software Foundation, either"
        " version 3 of the License, or (at your option) any later version.",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify,"
        " merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to"
        " copy, modify, publish, use, compile, sell, or distribute this software, either in source"
        " code form or as a compiled binary, for any purpose, commercial or non-commercial, and by"
        " any means.",
    ),
)

DEFAULT_TEMPLATES = (*FAMILY_NAMES, *OTHER_NAMES, *NOTICES)
