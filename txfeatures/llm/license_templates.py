"""Short declaration templates for common licences, keyed by SPDX identifier."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PROPRIETARY = "LicenseRef-Proprietary"

# Common names for each licence.
LICENSE_NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0"],
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPLv3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "Unlicense": ["Unlicense"],
}

# Generic declaration templates, formatted with a licence name.
DECLARATIONS = (
    "{}",
    "Licensed under the {}",
    "Released under the {}",
    "This work is licensed under {}",
)

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {} Public License as published by the Free Software Foundation, either version {} "
    "of the License, or (at your option) any later version."
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following disclaimer."
)

# Distinctive excerpts from standard headers and licence texts.
NOTICES = {
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use '
    "this file except in compliance with the License. You may obtain a copy of the License at",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    'software and associated documentation files (the "Software"), to deal in the Software '
    "without restriction, including without limitation the rights to use, copy, modify, merge",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with "
    "or without fee is hereby granted",
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": "Neither the name of the copyright holder nor the names of its contributors "
    "may be used to endorse or promote products derived from this software without specific prior "
    "written permission.",
    "GPL-2.0": _GNU_NOTICE.format("General", "2"),
    "GPL-3.0": _GNU_NOTICE.format("General", "3"),
    "LGPL-2.1": _GNU_NOTICE.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_NOTICE.format("Lesser General", "3"),
    "AGPL-3.0": _GNU_NOTICE.format("Affero General", "3"),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, "
    "v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    PROPRIETARY: "All rights reserved.",
}


def build_standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in templates as a DataFrame with ``license`` and ``text`` columns."""
    rows = list(NOTICES.items())
    for spdx_id, names in LICENSE_NAMES.items():
        rows.append((spdx_id, f"SPDX-License-Identifier: {spdx_id}"))
        rows += [
            (spdx_id, template.format(name))
            for name in names
            for template in DECLARATIONS
        ]
    # Use a literal, since a list passed to createDataFrame would be read by Python workers.
    rows_array = F.from_json(F.lit(json.dumps(rows)), "array<array<string>>")
    return spark.tvf.explode(rows_array).selectExpr(
        "col[0] AS license", "col[1] AS text"
    )
