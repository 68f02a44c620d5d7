"""Templates for common license notices. See `licenses.Template` for the markup syntax."""

from boardwatch.llm.licenses import Template

# Short phrases that suggest a license regardless of context.
PHRASES = (
    Template("cc-by", "CC BY"),
    Template("gpl", "General Public License"),
    Template("reserved", "All rights reserved"),
)

_VERSION = "[as published by the Free Software Foundation,] [either] version"

# Standard notices recommended by the license stewards, and their common short forms.
NOTICES = (
    Template(
        "apache-2.0",
        """[Licensed under the] Apache License, [Version] 2.0 [(the "License"); you may not use
        {work:1-4} except in compliance with the License]""",
    ),
    Template(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: {bullet:0-1} Redistributions of
        source code must retain the [above] copyright notice""",
    ),
    Template(
        "bsd-3-clause",
        """Neither the name of {holder:1-12} nor the names of {whose:0-3} contributors may be used
        to endorse or promote products derived from this {work:1-2} without specific prior written
        permission""",
    ),
    Template("cc-by-4.0", "[Licensed under [the]] CC BY 4.0"),
    Template("cc-by-4.0", "Creative Commons Attribution 4.0 [International] [License]"),
    Template("cc-by-nc-4.0", "[Licensed under [the]] CC BY-NC 4.0"),
    Template(
        "cc-by-nc-4.0", "Creative Commons Attribution-NonCommercial 4.0 [International]"
    ),
    Template("cc-by-sa-4.0", "[Licensed under [the]] CC BY-SA 4.0"),
    Template(
        "cc-by-sa-4.0", "Creative Commons Attribution-ShareAlike 4.0 [International]"
    ),
    Template(
        "cc0-1.0", "[Creative Commons] CC0 1.0 [Universal] [Public Domain Dedication]"
    ),
    Template(
        "copyright", "Copyright [(c)] {years_and_holder:1-12} All rights reserved"
    ),
    Template("agpl-3.0", f"GNU Affero General Public License {_VERSION} 3"),
    Template("gpl-2.0", f"GNU General Public License {_VERSION} 2"),
    Template("gpl-3.0", f"GNU General Public License {_VERSION} 3"),
    Template("lgpl-2.1", f"GNU Lesser General Public License {_VERSION} 2.1"),
    Template("lgpl-3.0", f"GNU Lesser General Public License {_VERSION} 3"),
    Template(
        "isc",
        """Permission to use, copy, modify, and[/or] distribute this {work:1-2} for any purpose
        with or without fee is hereby granted""",
    ),
    Template("mit", "[Released] [Licensed] under [the terms of] the MIT License"),
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of
        {work:1-12} to deal in the {work:1-2} without restriction""",
    ),
    Template(
        "mpl-2.0",
        "[subject to the terms of the] Mozilla Public License, [v.] [Version] 2.0",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered {work:1-2} released into the public domain",
    ),
)
