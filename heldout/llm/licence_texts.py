"""Wordings of licences: the notices that projects put into file headers, the grants that licence files open with, short statements.

Each has the SPDX identifier of its licence. Licence files of the longer
licences hold the notice too, in their instructions for use.
"""

_GNU_NOTICE = ("{program} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} as published by "
               "the Free Software Foundation, {version}")
_LATER = "either version {} of the License, or (at your option) any later version."

TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
     License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to
     in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either
     express or implied. See the License for the specific language governing permissions and limitations under the License."""),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
     (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
     distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
     following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
     Software."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided
     that the above copyright notice and this permission notice appear in all copies."""),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-2-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
     conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
     disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
     in the documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND
     CONTRIBUTORS "AS IS" """),
    ("BSD-3-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
     conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
     disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
     in the documentation and/or other materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of its
     contributors may be used to endorse or promote products derived from this software without specific prior written permission."""),
    ("GPL-2.0-only", "This program is free software under the GNU General Public License, version 2"),
    ("GPL-2.0-only", _GNU_NOTICE.format(program="This program", kind="General Public License", version="version 2 of the License.")),
    ("GPL-2.0-or-later", _GNU_NOTICE.format(program="This program", kind="General Public License", version=_LATER.format(2))),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0-only", _GNU_NOTICE.format(program="This program", kind="General Public License", version="version 3 of the License.")),
    ("GPL-3.0-or-later", _GNU_NOTICE.format(program="This program", kind="General Public License", version=_LATER.format(3))),
    ("LGPL-2.1-or-later", _GNU_NOTICE.format(program="This library", kind="Lesser General Public License", version=_LATER.format("2.1"))),
    ("LGPL-3.0-or-later", _GNU_NOTICE.format(program="This library", kind="Lesser General Public License", version=_LATER.format(3))),
    ("AGPL-3.0-or-later", _GNU_NOTICE.format(program="This program", kind="Affero General Public License", version=_LATER.format(3))),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed
     with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
)
