"""Default templates for the license scanner: common one-line notices and standard headers."""

NOTICES = {
    "AGPL": (
        "GNU Affero General Public License",
        "SPDX-License-Identifier: AGPL",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. '
        "See the License for the specific language governing permissions and limitations under the License.",
    ),
    "BSD": (
        "SPDX-License-Identifier: BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "BSL-1.0": (
        "Boost Software License, Version 1.0",
        "SPDX-License-Identifier: BSL-1.0",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0",
        "Creative Commons Attribution 4.0 International",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    "CC-BY-NC-ND-4.0": (
        "Licensed under CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International",
    ),
    "CC-BY-NC-SA-4.0": (
        "Licensed under CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
    ),
    "CC-BY-ND-4.0": (
        "Licensed under CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "EPL": (
        "under the terms of the Eclipse Public License",
        "SPDX-License-Identifier: EPL",
    ),
    "GFDL": (
        "GNU Free Documentation License",
        "SPDX-License-Identifier: GFDL",
    ),
    "GPL": (
        "licensed under the GNU General Public License",
        "under the terms of the GNU General Public License",
        "SPDX-License-Identifier: GPL",
    ),
    "ISC": (
        "Licensed under the ISC License",
        "SPDX-License-Identifier: ISC",
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "SPDX-License-Identifier: LGPL",
    ),
    "MIT": (
        "Released under the MIT License",
        "Licensed under the MIT License",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "Proprietary": ("All rights reserved",),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
}
