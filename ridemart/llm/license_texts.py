"""Notices by which works are put under common licences, as their authors or stewards word them.

Where the notices of several licences differ by a word, that word and its neighbours stand in one
notice of at most twelve words, so that they can be told apart.
"""

_CREATIVE_COMMONS = {
    "CC-BY": "Attribution",
    "CC-BY-NC": "Attribution-NonCommercial",
    "CC-BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "CC-BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "CC-BY-ND": "Attribution-NoDerivatives",
    "CC-BY-SA": "Attribution-ShareAlike",
}
_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def _creative_commons(name: str) -> list[str]:
    """The notice in full, by its short name and by its address, for every version."""
    texts = []
    for version, area in _VERSIONS.items():
        title = _CREATIVE_COMMONS[name] if version == "4.0" else _CREATIVE_COMMONS[name].replace("Derivatives", "Derivs")
        texts.append(f"licensed under a Creative Commons {title} {version} {area} License")
        texts.append(f"{name} {version}")
        texts.append(f"creativecommons.org/licenses/{name[3:].lower()}/{version}")
    return texts


def _gnu(name: str) -> list[str]:
    return [f"Licensed under the {name}, version 3.", f"under the terms of the {name} as published"]


LICENSE_TEXTS = {
    "AGPL": _gnu("GNU Affero General Public License"),
    "All-Rights-Reserved": ["All rights reserved."],
    "Apache-1.1": ["Licensed under the Apache License, Version 1.1."],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "GPL": _gnu("GNU General Public License"),
    "LGPL": _gnu("GNU Lesser General Public License"),
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    **{name: _creative_commons(name) for name in _CREATIVE_COMMONS},
}
